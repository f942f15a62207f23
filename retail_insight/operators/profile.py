"""Per-person profiles and their roll-up to RFM segments and stages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import mean_of_flag, ratio
from .eda import master_lines
from .master import MASTER_LINES_SQL, ORDERS_MASTER_SQL

def _first_key():
    """Order of a person's orders: purchase time, then order id."""
    return F.struct("order_purchase_timestamp", "order_id")


def _persons(master: DataFrame) -> DataFrame:
    return master.where(F.col("customer_unique_id").isNotNull())


def person_metrics(master: DataFrame) -> DataFrame:
    """One groupBy over the master: order counts, spend, first order, lateness, delivery, score, state."""
    return _persons(master).groupBy("customer_unique_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("total_value").cast("decimal(20,2)").alias("total"),
        F.min_by("total_value", _first_key()).cast("decimal(20,2)").alias("first_value"),
        mean_of_flag("is_late").alias("late_rate"),
        F.avg("delivery_days").alias("mean_delivery_days"),
        F.avg(F.when(F.col("review_score") > 0, F.col("review_score"))).alias("score"),
        F.min_by("customer_state", _first_key()).alias("state"),
        F.avg(F.col("total_value").cast("double")).alias("mean_value"),
        F.percentile(F.col("total_value").cast("double"), F.lit(0.5)).alias("median_value"),
        F.percentile(F.col("installments_max").cast("double"), F.lit(0.5)).alias("median_installments"),
        F.avg("item_count").alias("mean_items"),
        mean_of_flag(F.dayofweek("order_purchase_timestamp").isin(1, 7)).alias("weekend_share"))


PROFILE = ("median_value", "mean_value", "mean_items", "median_installments", "mean_delivery_days", "on_time_rate", "mean_score", "weekend_share")


def customer_profile(master: DataFrame) -> DataFrame:
    """Per person: median/mean order value, mean items, median instalments, delivery, on-time, score, weekend."""
    return _profile(master).select("customer_unique_id", *PROFILE)


def _profile(master: DataFrame) -> DataFrame:
    return person_metrics(master).withColumn("on_time_rate", 1 - F.col("late_rate")).withColumnRenamed("score", "mean_score")


def person_categories(master: DataFrame, items: DataFrame, products: DataFrame, category_names: DataFrame) -> DataFrame:
    """Lines per person and category."""
    lines = master_lines(master, items, products, category_names)
    person = _persons(master).select("order_id", "customer_unique_id")
    return lines.join(person, "order_id", "inner").groupBy("customer_unique_id", "category").agg(F.sum("lines").alias("n"))


def _top_category():
    return F.min_by("category", F.struct(-F.col("n"), F.col("category"))).alias("top_category")


def held_categories(per_category: DataFrame) -> DataFrame:
    """Per person: the most bought category and the set of all known ones."""
    return per_category.groupBy("customer_unique_id").agg(
        _top_category(), F.collect_set(F.when(F.col("category") != "unknown", F.col("category"))).alias("held"))


def next_category_recommendation(held: DataFrame) -> DataFrame:
    """Per person: the category not yet bought that most buyers of the person's top category also have.

    Pairs are counted per set of categories, and sets are as short as the shop's list of categories.
    """
    sets = held.groupBy(F.array_sort("held").alias("held")).agg(F.count(F.lit(1)).alias("n"))
    pairs = (sets.select("held", "n", F.explode("held").alias("top_category"))
             .select("top_category", "n", F.explode("held").alias("category"))
             .groupBy("top_category", "category").agg(F.sum("n").alias("n")))
    same = F.col("category") == F.col("top_category")
    ranked = pairs.groupBy("top_category").agg(
        F.max(F.when(same, F.col("n"))).alias("holders"),
        F.array_sort(F.collect_list(F.when(~same, F.struct((-F.col("n")).alias("less"), "category")))).alias("others"))
    best = F.get(F.filter("others", lambda x: ~F.array_contains("held", x["category"])), F.lit(0))
    return held.join(ranked, "top_category", "left").withColumn("best", best).select(
        "customer_unique_id", "top_category", F.col("best.category").alias("next_category"),
        (-F.col("best.less")).alias("both_persons"), ratio(-F.col("best.less"), "holders").alias("confidence"))


def customer_top_category(master: DataFrame, items: DataFrame, products: DataFrame,
                          category_names: DataFrame) -> DataFrame:
    """Per person: category with most lines (ties alphabetical), its share, distinct categories, lines."""
    per_cat = person_categories(master, items, products, category_names)
    g = per_cat.groupBy("customer_unique_id").agg(
        _top_category(),
        F.max("n").alias("_top_n"), F.count(F.lit(1)).alias("n_categories"),
        F.sum("n").alias("lines"))
    return g.select("customer_unique_id", "top_category", ratio("_top_n", "lines").alias("top_share"),
                    "n_categories", F.col("lines").cast("bigint").alias("lines"))


def _mode(df: DataFrame, group_cols, value_col: str, out: str) -> DataFrame:
    """Most frequent non-null value per group; ties go to the smallest value."""
    counts = (df.where(F.col(value_col).isNotNull())
              .groupBy(*group_cols, value_col).agg(F.count(F.lit(1)).alias("_c")))
    return counts.groupBy(*group_cols).agg(
        F.min_by(value_col, F.struct(-F.col("_c"), F.col(value_col))).alias(out))


def segment_profile(master: DataFrame, segments: DataFrame, items: DataFrame, products: DataFrame,
                    category_names: DataFrame) -> DataFrame:
    """Per RFM segment: persons, mean profile metrics, states covered, modal category and state."""
    top = customer_top_category(master, items, products, category_names)
    p = (segments.select("customer_unique_id", "stage", "segment")
         .join(_profile(master).select("customer_unique_id", "state", *PROFILE), "customer_unique_id", "left")
         .join(top.select("customer_unique_id", "top_category", "top_share", "n_categories"),
               "customer_unique_id", "left"))
    keys = ["stage", "segment"]
    metrics = [*PROFILE, "top_share", "n_categories"]
    g = p.groupBy(*keys).agg(F.count(F.lit(1)).alias("persons"),
                             *[F.avg(c).alias(c) for c in metrics],
                             F.countDistinct("state").alias("states"))
    return (g.join(_mode(p, keys, "top_category", "modal_category"), keys, "left")
            .join(_mode(p, keys, "state", "modal_state"), keys, "left")
            .select(*keys, "persons", *metrics, "states", "modal_category", "modal_state"))


def stage_contrast(master: DataFrame, segments: DataFrame, items: DataFrame, products: DataFrame,
                   category_names: DataFrame) -> DataFrame:
    """Single versus repeat buyers: categories, spend, score, late rate and delivery per person."""
    pm = person_metrics(master)
    top = customer_top_category(master, items, products, category_names).select(
        "customer_unique_id", "n_categories")
    p = (segments.select("customer_unique_id", "stage")
         .join(pm, "customer_unique_id", "left").join(top, "customer_unique_id", "left")
         .withColumn("n_categories", F.coalesce("n_categories", F.lit(1))))
    return p.groupBy("stage").agg(
        F.count(F.lit(1)).alias("persons"), F.avg("n_categories").alias("mean_categories"),
        F.avg(F.col("total").cast("double")).alias("mean_spend"), F.avg("score").alias("mean_score"),
        (100 * F.avg("late_rate")).alias("late_pct"), F.avg("mean_delivery_days").alias("mean_delivery_days"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).
# ---------------------------------------------------------------------------

_CUSTOMER_PROFILE_TEMPLATE = """
SELECT customer_unique_id, quantile_cont(total_value::DOUBLE, 0.5) AS median_value,
       avg(total_value::DOUBLE) AS mean_value, avg(item_count) AS mean_items,
       quantile_cont(installments_max, 0.5) AS median_installments, avg(delivery_days) AS mean_delivery_days,
       1 - avg(is_late::INT) AS on_time_rate, avg(review_score) FILTER (WHERE review_score > 0) AS mean_score,
       avg((dayofweek(order_purchase_timestamp) IN (0, 6))::INT) AS weekend_share
FROM ({master}) m WHERE customer_unique_id IS NOT NULL GROUP BY 1
"""

_CUSTOMER_TOP_CATEGORY_TEMPLATE = """
WITH pc AS (
  SELECT m.customer_unique_id, l.category, count(*) AS n
  FROM ({lines}) l JOIN ({master}) m ON m.order_id = l.order_id
  WHERE m.customer_unique_id IS NOT NULL GROUP BY 1, 2)
SELECT customer_unique_id, arg_min(category, (-n, category)) AS top_category,
       max(n)::DOUBLE / sum(n) AS top_share, count(*) AS n_categories, CAST(sum(n) AS BIGINT) AS lines
FROM pc GROUP BY 1
"""

CUSTOMER_PROFILE_SQL = _CUSTOMER_PROFILE_TEMPLATE.format(master=ORDERS_MASTER_SQL)
CUSTOMER_TOP_CATEGORY_SQL = _CUSTOMER_TOP_CATEGORY_TEMPLATE.format(master=ORDERS_MASTER_SQL, lines=MASTER_LINES_SQL)

NEXT_CATEGORY_RECOMMENDATION_SQL = f"""
WITH h AS (SELECT DISTINCT m.customer_unique_id AS person, l.category FROM ({MASTER_LINES_SQL}) l JOIN ({ORDERS_MASTER_SQL}) m USING (order_id)
           WHERE m.customer_unique_id IS NOT NULL AND l.category <> 'unknown'),
b AS (SELECT x.category AS top_category, y.category AS next_category, count(*) AS n FROM h x JOIN h y USING (person) GROUP BY ALL),
r AS (SELECT t.customer_unique_id, b.next_category, b.n,
             b.n / (SELECT n FROM b s WHERE s.top_category = t.top_category AND s.next_category = t.top_category) AS confidence
      FROM ({CUSTOMER_TOP_CATEGORY_SQL}) t JOIN b USING (top_category)
      WHERE NOT EXISTS (FROM h WHERE person = t.customer_unique_id AND category = b.next_category)
      QUALIFY row_number() OVER (PARTITION BY t.customer_unique_id ORDER BY b.n DESC, b.next_category) = 1)
SELECT t.customer_unique_id, t.top_category, r.next_category, r.n AS both_persons, r.confidence
FROM ({CUSTOMER_TOP_CATEGORY_SQL}) t LEFT JOIN r USING (customer_unique_id)
"""
