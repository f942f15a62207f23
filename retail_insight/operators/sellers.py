"""Seller management: what each seller sells, how punctual it is, and whether its buyers come back."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import mean_of_flag, ratio


def seller_scorecard(master: DataFrame, items: DataFrame, sellers: DataFrame) -> DataFrame:
    """Per seller: GMV, orders, late rate, mean score, buyers, and the share of buyers with several orders from it.

    An order with several sellers counts for each of them; GMV only takes the seller's own lines.  Sellers without
    valid orders come with zeros, and with nulls for means over nothing.
    """
    lines = items.select("order_id", "seller_id", (F.col("price") + F.col("freight_value")).alias("value")).join(
        master.select("order_id", "is_late", "review_score", "customer_unique_id"), "order_id")
    sold = lines.groupBy("seller_id").agg(F.sum("value").cast("decimal(20,2)").alias("gmv"),
                                          (100 * mean_of_flag("is_late")).alias("late_pct"))
    orders = lines.groupBy("seller_id", "order_id").agg(F.first("review_score").alias("score"),
                                                        F.first("customer_unique_id").alias("person"))
    buyers = orders.groupBy("seller_id", "person").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.when(F.col("score") > 0, F.col("score"))).alias("score"),
        F.count(F.when(F.col("score") > 0, 1)).alias("scored"))
    known = F.col("person").isNotNull()
    about = buyers.groupBy("seller_id").agg(
        F.sum("n").alias("orders"), F.sum("score").alias("_score"), F.sum("scored").alias("_scored"),
        F.count(F.when(known, 1)).alias("buyers"), F.count(F.when(known & (F.col("n") >= 2), 1)).alias("_back"))
    everyone = sellers.select("seller_id").union(sold.select("seller_id")).distinct()
    return (everyone.join(sold, "seller_id", "left").join(about, "seller_id", "left").select(
        "seller_id", F.coalesce("gmv", F.lit(0)).cast("decimal(20,2)").alias("gmv"),
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"), "late_pct", ratio("_score", "_scored").alias("mean_score"),
        F.coalesce("buyers", F.lit(0)).cast("bigint").alias("buyers"), (100 * ratio("_back", "buyers")).alias("returning_pct")))


SELLER_SCORECARD_TEMPLATE = """
WITH l AS (SELECT i.seller_id, i.order_id, i.price + i.freight_value AS value, m.is_late, m.review_score, m.customer_unique_id AS person
           FROM order_items i JOIN ({master}) m USING (order_id)),
o AS (SELECT DISTINCT seller_id, order_id, review_score, person FROM l),
b AS (SELECT seller_id, person, count(*) AS n FROM o WHERE person IS NOT NULL GROUP BY ALL),
s AS (SELECT seller_id FROM sellers UNION SELECT seller_id FROM l)
SELECT seller_id, coalesce((SELECT sum(value) FROM l WHERE l.seller_id = s.seller_id), 0) AS gmv,
       (SELECT count(*) FROM o WHERE o.seller_id = s.seller_id) AS orders,
       (SELECT 100.0 * avg(is_late::INT) FROM l WHERE l.seller_id = s.seller_id) AS late_pct,
       (SELECT avg(review_score) FROM o WHERE o.seller_id = s.seller_id AND review_score > 0) AS mean_score,
       (SELECT count(*) FROM b WHERE b.seller_id = s.seller_id) AS buyers,
       (SELECT 100.0 * avg((n >= 2)::INT) FROM b WHERE b.seller_id = s.seller_id) AS returning_pct
FROM s
"""
