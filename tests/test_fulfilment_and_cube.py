"""Sales cube, delivery map, daily backlog and cancellations."""

import datetime as dt
import math

import pytest

from compare import assert_same, data_dir, duck
from retail_insight.operators import cube, delivery, fulfilment
from retail_insight.plans import jobs, pipeline


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql, key", [
    (jobs.delivery_map, delivery.DELIVERY_MAP_SQL, ["zip"]),
    (jobs.fulfilment_backlog, fulfilment.FULFILMENT_BACKLOG_SQL, ["day", "stage"]),
    (pipeline.sales_cube, cube.SALES_CUBE_SQL, list(("level", *cube.DIMENSIONS)))])
def test_same_as_sql(spark, job, sql, key, tables):
    assert_same(job(spark, data_dir(tables)), duck(data_dir(tables)), sql, key=key)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_cancellations(spark, tables):
    got = jobs.cancellation_sources(spark, data_dir(tables)).cache()
    con = duck(data_dir(tables))
    assert_same(got.drop("p", "q"), con, fulfilment.CANCELLATION_COUNTS_SQL, key=["kind", "name"])
    chance = con.execute("""SELECT avg((order_status = 'canceled')::INT) FROM shop_orders
                            WHERE order_id IN (SELECT order_id FROM order_items)""").fetchone()[0]
    for kind in ("seller", "category"):
        rows = [r for r in got.collect() if r["kind"] == kind]
        for r in rows:
            exact = 1 - math.fsum(math.comb(r["orders"], k) * chance ** k * (1 - chance) ** (r["orders"] - k) for k in range(r["canceled"]))
            assert r["p"] == pytest.approx(exact, rel=1e-6, abs=1e-12)
            corrected = min(len(rows) * s["p"] / sum(t["p"] <= s["p"] for t in rows) for s in rows if s["p"] >= r["p"])
            assert r["q"] == pytest.approx(corrected)


def test_binomial_tails():
    assert fulfilment.binomial_tail(2, 10, 0.01) == pytest.approx(0.0042662, abs=1e-7)
    assert [fulfilment.binomial_tail(*x) for x in ((0, 5, 0.0), (1, 5, 0.0), (5, 5, 1.0), (5, 5, 0.5))] == pytest.approx([1, 0, 1, 1 / 32])
    assert fulfilment.binomial_tail(500_000, 1_000_000, 0.5) == pytest.approx(0.5004, abs=1e-4)


def test_a_backlog_by_hand(spark):
    day = lambda d, h=0: dt.datetime(2018, 1, d, h)
    rows = [("shipped", day(1, 12), day(1, 13), day(3, 0), None, day(2)),  # with the seller on days 1 and 2, then on its way for good
            ("delivered", day(1, 6), day(1, 6), day(1, 7), day(1, 9), day(9)),  # never open at midnight
            ("created", day(4), None, None, None, day(4)), ("canceled", day(1), None, None, None, day(1)), ("delivered", day(9), None, None, None, day(9))]
    columns = ["order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date", "order_estimated_delivery_date"]
    orders = spark.createDataFrame(rows, "order_status string, " + ", ".join(f"{c} timestamp_ntz" for c in columns))
    got = {(r["day"].day, r["stage"]): tuple(r)[2:] for r in fulfilment.fulfilment_backlog(orders).collect()}
    open_ones = {(1, "seller"): (1, 0, 0.5), (2, "seller"): (1, 1, 1.5), (3, "transport"): (1, 1, 2.5), (4, "transport"): (1, 1, 3.5), (4, "approval"): (1, 1, 1.0)}
    assert got == {(d, s): open_ones.get((d, s), (0, 0, None)) for d in range(1, 5) for s in fulfilment.STAGES}
    assert fulfilment.fulfilment_backlog(orders.limit(0)).count() == 0


def test_a_backlog_of_many_orders(spark):
    times = ["timestamp_ntz'2018-01-01 12:00:00' AS order_purchase_timestamp", "timestamp_ntz'2018-01-02' AS order_estimated_delivery_date"]
    never = [f"cast(null AS timestamp_ntz) AS {c}" for c in ("order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date")]
    orders = spark.range(20_000).selectExpr("'created' AS order_status", *times, *never)
    got = fulfilment.fulfilment_backlog(orders).where("stage = 'approval'").collect()
    assert [tuple(r)[2:] for r in got] == [(20_000, 0, 0.5)]


def test_city_names():
    assert [delivery.clean_name(x) for x in (" São  PAULO ", "sao paulo", " \t", None, "D'Oeste")] == ["sao paulo", "sao paulo", None, None, "d'oeste"]


def test_no_lines_give_no_totals(spark):
    i = jobs.Inputs(spark, data_dir("sf0.001"))
    assert cube.sales_cube(i.master_plan, i.raw.order_items.limit(0), i.raw.products, i.raw.category_names).count() == 0
