"""The sales cube: every total by month, customer state and category."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import display_label, month_text
from .eda import master_lines
from .master import MASTER_LINES_SQL, ORDERS_MASTER_SQL

DIMENSIONS = ("ym", "customer_state", "category")
TOTAL = "all"


def sales_cube(master: DataFrame, items: DataFrame, products: DataFrame, category_names: DataFrame) -> DataFrame:
    """Lines, GMV, orders and persons for all eight subsets of month, state and category.

    ``level`` tells which dimensions a row is split by (4 month, 2 state, 1 category); the others show 'all'.  Orders
    without lines are left out, unknown states and categories are called 'unknown'.

    Lines are first folded to one row per order and category.  One of these rows stands for the whole order wherever
    categories are put together, so orders are summed and only persons are counted as distinct values.
    """
    parts = (master_lines(master, items, products, category_names)
             .groupBy("order_id", display_label("category").alias("category"))
             .agg(F.sum("lines").alias("lines"), F.sum("line_value").alias("gmv"))
             .groupBy("order_id").agg(F.collect_list(F.struct("category", "lines", "gmv")).alias("parts"))
             .select("order_id", F.posexplode("parts").alias("at", "part")).select("order_id", "at", "part.*"))
    orders = master.select("order_id", "customer_unique_id", month_text("order_purchase_timestamp").alias("ym"),
                           F.coalesce("customer_state", F.lit("unknown")).alias("customer_state"))
    totals = parts.join(orders, "order_id").cube(*DIMENSIONS).agg(
        F.grouping_id().alias("_left_out"), F.sum("lines").alias("lines"), F.sum("gmv").cast("decimal(20,2)").alias("gmv"),
        F.count(F.lit(1)).alias("_parts"), F.count_if(F.col("at") == 0).alias("_orders"),
        F.countDistinct("customer_unique_id").alias("persons"))
    level = F.lit(7) - F.col("_left_out")
    return totals.select(
        level.cast("int").alias("level"),
        *[F.when(level.bitwiseAND(bit) > 0, F.col(c)).otherwise(TOTAL).alias(c) for c, bit in zip(DIMENSIONS, (4, 2, 1))],
        "lines", "gmv", F.when(level.bitwiseAND(1) > 0, F.col("_parts")).otherwise(F.col("_orders")).alias("orders"), "persons")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).
# ---------------------------------------------------------------------------

SALES_CUBE_SQL = f"""
WITH l AS (SELECT strftime(m.order_purchase_timestamp, '%Y-%m') AS ym, coalesce(m.customer_state, 'unknown') AS customer_state,
                  replace(l.category, '_', ' ') AS category, l.price + l.freight_value AS value, m.order_id, m.customer_unique_id
           FROM ({MASTER_LINES_SQL}) l JOIN ({ORDERS_MASTER_SQL}) m USING (order_id))
SELECT CAST(7 - grouping(ym, customer_state, category) AS INTEGER) AS level, coalesce(ym, 'all') AS ym,
       coalesce(customer_state, 'all') AS customer_state, coalesce(category, 'all') AS category, count(*) AS lines,
       CAST(sum(value) AS DECIMAL(20,2)) AS gmv, count(DISTINCT order_id) AS orders, count(DISTINCT customer_unique_id) AS persons
FROM l GROUP BY CUBE (ym, customer_state, category) HAVING count(*) > 0
"""
