"""Orders on their way and orders lost: the daily backlog per stage, and who loses orders to cancellation."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import MICROS_PER_DAY
from .eda import with_category

STAGES = ("approval", "seller", "transport")


def _epoch_micros(ts: str | Column) -> Column:
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col(ts) if isinstance(ts, str) else ts)


def fulfilment_backlog(orders: DataFrame) -> DataFrame:
    """Open orders per day and stage at the midnight that ends the day, how many are overdue, and their mean age in days.

    An order waits for approval, then for its seller, then for transport, until it reaches the customer; a missing time
    means that the step has not happened.  Canceled and unavailable orders, and delivered ones without a delivery
    time, are left out.

    Each order only says on which days it enters and leaves a stage.  Running sums over these changes, which are
    folded to one row per day and stage first, give the backlog, however long an order stays open.
    """
    known = orders.where(~F.col("order_status").isin("canceled", "unavailable")
                         & ~((F.col("order_status") == "delivered") & F.col("order_delivered_customer_date").isNull()))
    days = known.select(
        F.to_date("order_purchase_timestamp").alias("bought"), F.to_date("order_approved_at").alias("approved"),
        F.to_date("order_delivered_carrier_date").alias("handed"), F.to_date("order_delivered_customer_date").alias("delivered"),
        # a promise that is not made for midnight runs out one midnight later
        F.to_date(F.col("order_estimated_delivery_date") + F.expr("interval 1 day - interval 1 microsecond")).alias("due"),
        _epoch_micros("order_purchase_timestamp").cast("decimal(20,0)").alias("at"))

    # least and greatest skip nulls: what has not happened yet ends nothing
    spans = {"approval": (F.lit(True), F.col("bought"), F.least("approved", "handed", "delivered")),
             "seller": (F.col("approved").isNotNull(), F.greatest("bought", "approved"), F.least("handed", "delivered")),
             "transport": (F.col("handed").isNotNull(), F.greatest("bought", "handed"), F.col("delivered"))}

    def change(there: Column, day: Column, stage: str, n: int, overdue: int) -> Column:
        return F.when(there, F.struct(day.alias("day"), F.lit(stage).alias("stage"), F.lit(n).alias("n"), F.lit(overdue).alias("overdue"),
                                      (F.col("at") * n).alias("at")))

    changes = []
    for stage, (reached, start, end) in spans.items():
        late = F.greatest(start, F.col("due"))
        for first, n, overdue in ((start, 1, 0), (late, 0, 1)):
            there = reached & (end.isNull() | (first < end))
            changes += [change(there, first, stage, n, overdue), change(there & end.isNotNull(), end, stage, -n, -overdue)]
    per_day = (days.select(F.inline(F.array_compact(F.array(*changes)))).groupBy("day", "stage")
               .agg(F.sum("n").alias("n"), F.sum("overdue").alias("overdue"), F.sum("at").alias("at")))
    calendar = (days.agg(F.min("bought").alias("first"), F.max("bought").alias("last"))
                .select(F.explode(F.sequence("first", "last")).alias("day"))
                .select("day", F.explode(F.array(*map(F.lit, STAGES))).alias("stage")))
    so_far = Window.partitionBy("stage").orderBy("day")  # one row per day
    total = lambda c: F.coalesce(F.sum(c).over(so_far), F.lit(0))
    open_orders, midnight = total("n"), _epoch_micros(F.date_add("day", 1).cast("timestamp_ntz"))
    # as decimals: a few thousand open orders times the microseconds since 1970 exceed a bigint
    waited = (open_orders.cast("decimal(18,0)") * midnight.cast("decimal(19,0)")).cast("decimal(38,0)") - total("at").cast("decimal(38,0)")
    return calendar.join(per_day, ["day", "stage"], "left").select(
        "day", "stage", open_orders.alias("open_orders"), total("overdue").alias("overdue_orders"),
        F.try_divide(waited.cast("double") / MICROS_PER_DAY, open_orders).alias("mean_age_days"))


def binomial_tail(hits: int, trials: int, chance: float) -> float:
    """Probability of at least ``hits`` in ``trials`` independent tries that succeed with ``chance``."""
    if hits <= 0:
        return 1.0
    if chance <= 0 or hits > trials:
        return 0.0
    if chance >= 1:
        return 1.0
    above = hits > trials * chance  # add up the side that does not hold the peak, from its largest term on
    k = hits if above else hits - 1
    term = math.exp(math.lgamma(trials + 1) - math.lgamma(k + 1) - math.lgamma(trials - k + 1)
                    + k * math.log(chance) + (trials - k) * math.log1p(-chance))
    total, odds = 0.0, chance / (1 - chance)
    while term > total * 1e-17:
        total += term
        term *= (trials - k) / (k + 1) * odds if above else k / (trials - k + 1) / odds
        k += 1 if above else -1
    return min(1.0, total) if above else max(0.0, 1 - total)


@F.pandas_udf(T.DoubleType())
def _binomial_tails(hits: pd.Series, trials: pd.Series, chance: pd.Series) -> pd.Series:
    return pd.Series([binomial_tail(*row) for row in zip(hits, trials, chance)], dtype="float64")


def excess_tests(counts: DataFrame) -> DataFrame:
    """Per kind, ``orders`` and ``canceled`` (with ``chance`` and ``n``, how many rows have them): p and its corrected value q.

    ``p`` is the exact probability of that many cancellations or more, ``q`` corrects it for all rows of the kind
    (Benjamini-Hochberg).  Rows with equal counts share one test.  As their orders add up to all orders, the number of
    different counts grows far more slowly than the data, so that one window per kind can hold them.
    """
    tested = counts.withColumn("p", _binomial_tails("canceled", "orders", "chance"))
    up = Window.partitionBy("kind").orderBy("p")
    down = Window.partitionBy("kind").orderBy(F.col("p").desc())
    ranked = tested.withColumn("_k", F.sum("n").over(up)).withColumn("_m", F.sum("n").over(Window.partitionBy("kind")))
    return ranked.withColumn("q", F.min(F.col("_m") * F.col("p") / F.col("_k")).over(down)).select("kind", "orders", "canceled", "p", "q")


def cancellation_counts(orders: DataFrame, items: DataFrame, products: DataFrame, category_names: DataFrame) -> DataFrame:
    """Per seller and per category: orders with their lines, canceled ones, and the value of their lines in these."""
    lines = items.groupBy("order_id", "seller_id", "product_id").agg(F.sum(F.col("price") + F.col("freight_value")).alias("value"))
    status = orders.select("order_id", (F.col("order_status") == "canceled").alias("lost"))
    owners = F.inline(F.array(F.struct(F.lit("seller").alias("kind"), F.col("seller_id").alias("name")),
                              F.struct(F.lit("category").alias("kind"), F.col("category").alias("name"))))
    per_order = (with_category(lines, products, category_names).join(status, "order_id").select("order_id", "lost", "value", owners)
                 .groupBy("kind", "name", "order_id", "lost").agg(F.sum("value").alias("value")))
    return per_order.groupBy("kind", "name").agg(
        F.count(F.lit(1)).alias("orders"), F.count_if("lost").alias("canceled"),
        F.coalesce(F.sum(F.when(F.col("lost"), F.col("value"))), F.lit(0)).cast("decimal(20,2)").alias("lost_value"))


def cancellation_sources(counts: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """``cancellation_counts`` with p and q: how likely that many cancellations are if all orders run the same risk."""
    risk = orders.join(items.select("order_id"), "order_id", "left_semi").agg(
        F.avg((F.col("order_status") == "canceled").cast("double")).alias("chance"))
    tests = excess_tests(counts.groupBy("kind", "orders", "canceled").agg(F.count(F.lit(1)).alias("n")).crossJoin(F.broadcast(risk)))
    return counts.join(tests, ["kind", "orders", "canceled"]).select("kind", "name", "orders", "canceled", "lost_value", "p", "q")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).
# ---------------------------------------------------------------------------

FULFILMENT_BACKLOG_SQL = """
WITH o AS (SELECT * FROM shop_orders WHERE order_status NOT IN ('canceled', 'unavailable')
           AND NOT (order_status = 'delivered' AND order_delivered_customer_date IS NULL)),
d AS (SELECT unnest(generate_series(min(order_purchase_timestamp)::DATE, max(order_purchase_timestamp)::DATE, INTERVAL 1 DAY)) AS day FROM o),
s AS (SELECT day::DATE AS day, day + INTERVAL 1 DAY AS t, unnest(['approval', 'seller', 'transport']) AS stage FROM d),
x AS (SELECT s.day, o.*, s.t, CASE WHEN order_delivered_carrier_date < t THEN 'transport' WHEN order_approved_at < t THEN 'seller' ELSE 'approval' END AS stage
      FROM (SELECT DISTINCT day, t FROM s) s JOIN o ON order_purchase_timestamp < t AND (order_delivered_customer_date < t) IS NOT TRUE)
SELECT s.day, s.stage, count(x.order_id) AS open_orders,
       count(*) FILTER (x.order_estimated_delivery_date + INTERVAL 24 HOUR <= x.t) AS overdue_orders,
       avg(epoch_us(x.t) - epoch_us(x.order_purchase_timestamp)) / 86400e6 AS mean_age_days
FROM s LEFT JOIN x ON x.day = s.day AND x.stage = s.stage GROUP BY ALL
"""

#: Without the columns of the test.
CANCELLATION_COUNTS_SQL = """
WITH l AS (SELECT i.*, o.order_status = 'canceled' AS lost, coalesce(t.product_category_name_english, 'unknown') AS category
           FROM order_items i JOIN shop_orders o USING (order_id) LEFT JOIN products p ON p.product_id = i.product_id
           LEFT JOIN category_names t ON t.product_category_name = p.product_category_name),
k AS (SELECT 'seller' AS kind, seller_id AS name, * FROM l UNION ALL SELECT 'category', category, * FROM l)
SELECT kind, name, count(DISTINCT order_id) AS orders, count(DISTINCT order_id) FILTER (lost) AS canceled,
       CAST(coalesce(sum(price + freight_value) FILTER (lost), 0) AS DECIMAL(20,2)) AS lost_value
FROM k GROUP BY ALL
"""
