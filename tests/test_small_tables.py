"""Operators on small hand-built tables with known answers (all rows made up for the tests)."""

import datetime as dt
from decimal import Decimal


from retail_insight.functions.columns import floor_days
from retail_insight.operators import master, text

TS = dt.datetime


def test_floor_days_floors_negative_and_ignores_zone(spark):
    df = spark.createDataFrame([(TS(2017, 1, 2, 11, 0), TS(2017, 1, 2, 23, 0)),
                                (TS(2017, 1, 3, 1, 0), TS(2017, 1, 2, 23, 0)),
                                (TS(2017, 10, 16, 12, 0), TS(2017, 10, 14, 12, 0))],
                               "a timestamp_ntz, b timestamp_ntz")
    assert [r[0] for r in df.select(floor_days("a", "b")).collect()] == [-1, 0, 2]


def test_master_null_policy_and_payment_text(spark):
    orders = spark.createDataFrame([
        ("o1", "c1", "delivered", TS(2017, 3, 1, 10), TS(2017, 3, 5, 9), TS(2017, 3, 4)),
        ("o2", "c2", "delivered", TS(2017, 3, 1, 10), None, TS(2017, 3, 4)),
        ("o3", "c9", "delivered", TS(2016, 12, 31, 23, 59, 59), TS(2017, 1, 5), TS(2017, 1, 9)),
        ("o4", "c1", "Delivered", TS(2017, 5, 1), TS(2017, 5, 2), TS(2017, 5, 9)),
    ], "order_id string, customer_id string, order_status string, order_purchase_timestamp timestamp_ntz, "
       "order_delivered_customer_date timestamp_ntz, order_estimated_delivery_date timestamp_ntz")
    customers = spark.createDataFrame([("c1", "p1", "x", "SP")],
                                      "customer_id string, customer_unique_id string, customer_city string, customer_state string")
    items = spark.createDataFrame([("o1", 1, Decimal("10.00"), Decimal("1.50")), ("o1", 1, Decimal("10.00"), Decimal("1.50"))],
                                  "order_id string, order_item_id int, price decimal(10,2), freight_value decimal(10,2)")
    pays = spark.createDataFrame([("o1", "voucher", 1, Decimal("5.00")), ("o1", "credit_card", 3, Decimal("20.00")),
                                  ("o1", "voucher", 1, Decimal("1.00"))],
                                 "order_id string, payment_type string, payment_installments int, payment_value decimal(10,2)")
    revs = spark.createDataFrame([("o1", 5, None), ("o1", 4, "")],
                                 "order_id string, review_score int, review_comment_message string")
    m = {r["order_id"]: r for r in master.build_orders_master(orders, customers, items, pays, revs).collect()}
    assert set(m) == {"o1", "o2"}
    o1, o2 = m["o1"], m["o2"]
    assert (o1["item_count"], o1["total_value"]) == (2, Decimal("23.00"))
    assert o1["payment_type"] == "credit_card/voucher" and o1["payment_total"] == Decimal("26.00")
    assert (o1["review_score"], o1["has_comment"]) == (4, 1)
    assert (o1["delivery_days"], o1["estimated_days"], o1["is_late"]) == (3, 2, True)
    assert o1["customer_unique_id"] == "p1"
    assert (o2["item_count"], o2["total_value"], o2["payment_type"], o2["review_score"]) == (0, Decimal("0.00"), None, 0)
    assert o2["delivery_days"] is None and o2["is_late"] is False and o2["customer_unique_id"] is None


def test_top_words_letters_only_and_stop_words(spark):
    # made-up review comments
    rows = [(1, "Produto RUIM. produto ruim!! péssimo produto 😡"),
            (2, "nao chegou\nNÃO chegou   ainda"),
            (1, "ok! muito demora demora"),
            (5, "produto ótimo")]
    df = spark.createDataFrame(rows, "review_score int, review_comment_message string")
    got = [(r["word"], r["n"]) for r in text.low_score_top_words(df, stop=["ainda", "muito", "não"]).collect()]
    # "RUIM." and "ruim!!" carry punctuation, so they are dropped, not stripped
    assert got == [("produto", 3), ("chegou", 2), ("demora", 2), ("péssimo", 1)]
