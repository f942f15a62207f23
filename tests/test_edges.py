"""Edges of the reports on small hand-built tables with worked answers."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from retail_insight.operators import eda, growth, hypotheses, ordered, sellers, stats
from retail_insight.plans import jobs
from retail_insight.sources import warehouse
from retail_insight.sources.schemas import RAW_SCHEMAS
from retail_insight.streaming import repeat_window
from compare import assert_same, data_dir, duck

DAY = dt.datetime(2018, 1, 1)


def test_equal_samples_have_p_one(spark):
    df = spark.createDataFrame([(v, s) for v in (1.0, 2.0, 3.0) for s in "ab"], "v double, s string")
    assert stats.mann_whitney(df, "v", F.col("s")).first()["p"] == 1.0


def test_quantiles_of_nothing_are_one_row(spark):
    row = ordered.exact_quantiles(spark.createDataFrame([], "v double"), "v", {"m": 0.5}).collect()
    assert [tuple(r) for r in row] == [(0, None)]
    empty = spark.createDataFrame([], "late_pct double, mean_estimated_days double, mean_delivery_days double")
    assert hypotheses.late_cause(empty).count() == 1


def test_both_promotion_groups_are_listed(spark):
    master = spark.createDataFrame([("o", "p", DAY, 5.0, False, 4.0)],
                                   "order_id string, customer_unique_id string, order_purchase_timestamp timestamp_ntz, "
                                   "total_value double, is_late boolean, review_score double")
    rows = {r["group"]: r["orders"] for r in eda.promo_month_comparison(master).collect()}
    assert rows == {"promo": 0, "normal": 1}


def test_gap_bins(spark):
    rows = [(f"p{k}", n + 1, DAY + dt.timedelta(days=gap * n)) for k, gap in enumerate((0, 30, 31, 95)) for n in (0, 1)]
    got = growth.repeat_gap_distribution(spark.createDataFrame(
        rows, "customer_unique_id string, order_rank int, order_purchase_timestamp timestamp_ntz")).orderBy("bin").collect()
    assert [r["persons"] for r in got] == [2, 1, 0, 1] and got[0]["q50"] == 30.5
    assert [(r["day_from"], r["day_to"]) for r in got][:2] == [(0, 30), (31, 60)] and got[-1]["cum_share"] == 1.0


def test_exact_state_quantiles(spark):
    master = spark.createDataFrame([("SP", d) for d in (1, 2, 2, 9)], "customer_state string, delivery_days int")
    got = {r["percent"]: r for r in eda.state_delivery_quantiles_exact(master).collect()}
    assert got[50]["exact_days"] == 2 and got[90]["exact_days"] == 9 and got[50]["rank_error"] == 0


def test_scorecard_matches_sql(spark, data_root):
    base = data_dir("sf0.01")
    from retail_insight.operators.master import ORDERS_MASTER_SQL
    assert_same(jobs.seller_scorecard(spark, base), duck(base), sellers.SELLER_SCORECARD_TEMPLATE.format(master=ORDERS_MASTER_SQL),
                key=["seller_id"])


def test_unreadable_commit_log_is_no_empty_table(spark, tmp_path):
    location = str(tmp_path / "t")
    warehouse.write_version(spark.range(3), location)
    assert warehouse.current_version(spark, location)["rows"] == 3
    assert warehouse.current_version(spark, str(tmp_path / "none")) is None
    for part in (tmp_path / "t" / warehouse.COMMITS).glob("*.parquet"):
        part.write_bytes(b"made up for the test: no Parquet file")
    with pytest.raises(Exception):
        warehouse.current_version(spark, location)


def test_repeat_window_takes_late_rows_and_returning_buyers(spark, tmp_path):
    people = spark.createDataFrame([(f"c{k}", "p") for k in range(4)], "customer_id string, customer_unique_id string")
    source, out = str(tmp_path / "orders"), str(tmp_path / "out")
    for k, day in enumerate((100, 500, 90, 0)):  # the first purchase comes last and very late
        row = {f.name: None for f in RAW_SCHEMAS["shop_orders"]} | {
            "order_id": f"o{k}", "customer_id": f"c{k}", "order_status": "delivered",
            "order_purchase_timestamp": DAY + dt.timedelta(days=day), "order_estimated_delivery_date": DAY}
        spark.createDataFrame([tuple(row.values())], RAW_SCHEMAS["shop_orders"]).coalesce(1).write.mode("append").parquet(source)
        repeat_window.run(spark, source, people, out)
    got = repeat_window.result(spark, out).collect()
    assert [(r["first_ts"], r["second_ts"], r["repurchased_30"], r["closed"]) for r in got] == [
        (DAY, DAY + dt.timedelta(days=90), False, True)]
