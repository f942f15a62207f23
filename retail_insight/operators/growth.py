"""Order ranks, first-versus-repeat growth split and cohort retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import floor_days, month_text, ratio
from .master import ORDERS_MASTER_SQL
from .ordered import exact_quantiles, running_totals


def order_rank(master: DataFrame) -> DataFrame:
    """Number each person's orders by (purchase time, order_id); first versus repeat; cohort month.

    Ranks come from running counts bucketed by purchase day, so a person with
    a very long history is never sorted in a single task.
    """
    m = (master.where(F.col("customer_unique_id").isNotNull())
         .select("order_id", "customer_unique_id", "order_purchase_timestamp", "total_value")
         .withColumn("_one", F.lit(1))
         .withColumn("_day", F.to_date("order_purchase_timestamp")))
    ranked = running_totals(m, "order_purchase_timestamp", ["_one"], ["customer_unique_id"],
                            tiebreak_cols=["order_id"], bucket_col="_day")
    first = (m.groupBy("customer_unique_id")
             .agg(F.min("order_purchase_timestamp").alias("_first_ts")))
    return (ranked.join(first, "customer_unique_id", "left")
            .select("order_id", "customer_unique_id", "order_purchase_timestamp",
                    F.col("cum__one").cast("int").alias("order_rank"),
                    F.when(F.col("cum__one") == 1, "first_order").otherwise("repeat_order").alias("order_type"),
                    month_text("_first_ts").alias("cohort_ym"),
                    month_text("order_purchase_timestamp").alias("ym"),
                    "total_value"))


def growth_decomposition(ranked: DataFrame) -> DataFrame:
    """Monthly GMV of first orders versus repeat orders (input: ``order_rank`` with total_value)."""
    first = F.col("order_type") == "first_order"
    g = ranked.groupBy("ym").agg(
        F.sum(F.when(first, F.col("total_value")).otherwise(F.lit(0))).cast("decimal(20,2)").alias("first_gmv"),
        F.sum(F.when(~first, F.col("total_value")).otherwise(F.lit(0))).cast("decimal(20,2)").alias("repeat_gmv"),
        F.count(F.when(first, 1)).alias("new_persons"),
        F.count(F.when(~first, 1)).alias("repeat_orders"))
    return g.withColumn("new_share_pct", F.try_divide(
        F.col("first_gmv").cast("double") * 100, (F.col("first_gmv") + F.col("repeat_gmv")).cast("double")))


def growth_totals(decomposition: DataFrame) -> DataFrame:
    """Whole-period totals of the growth split."""
    t = decomposition.agg(
        F.sum("first_gmv").cast("decimal(20,2)").alias("first_gmv"),
        F.sum("repeat_gmv").cast("decimal(20,2)").alias("repeat_gmv"),
        F.sum("new_persons").alias("new_persons"),
        F.sum("repeat_orders").alias("repeat_orders"))
    share = F.try_divide(F.col("first_gmv").cast("double") * 100,
                         (F.col("first_gmv") + F.col("repeat_gmv")).cast("double"))
    return t.withColumn("new_share_pct", share).withColumn("repeat_gmv_pct", 100 - F.col("new_share_pct"))


def _month_offset(from_ym: str, to_ym: str):
    a = F.to_date(F.concat(F.col(from_ym), F.lit("-01")))
    b = F.to_date(F.concat(F.col(to_ym), F.lit("-01")))
    return (F.year(b) * 12 + F.month(b) - F.year(a) * 12 - F.month(a)).cast("int")


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Long cohort matrix: active persons per (cohort month, month) and retention to cohort size.

    Each person is folded to the first month and the set of active months, so orders are shuffled once, by person.
    """
    persons = orders.where(F.col("customer_unique_id").isNotNull()).groupBy("customer_unique_id").agg(
        month_text(F.min("order_purchase_timestamp")).alias("cohort_ym"), F.collect_set(month_text("order_purchase_timestamp")).alias("months"))
    active = persons.select("cohort_ym", F.explode("months").alias("ym")).groupBy("cohort_ym", "ym").agg(F.count(F.lit(1)).alias("active"))
    size = active.where(F.col("cohort_ym") == F.col("ym")).select(
        "cohort_ym", F.col("active").alias("cohort_size"))
    return (active.join(size, "cohort_ym", "left")
            .select("cohort_ym", "ym", _month_offset("cohort_ym", "ym").alias("month_offset"),
                    "active", "cohort_size",
                    F.try_divide(F.col("active").cast("double"), F.col("cohort_size").cast("double"))
                    .alias("retention")))


def retention_at_offset(retention: DataFrame, offset: int = 3, n: int = 6) -> DataFrame:
    """Retention of the ``n`` earliest cohorts ``offset`` months after their first purchase."""
    cohorts = (retention.where(F.col("month_offset") == 0)
               .select("cohort_ym", "cohort_size").orderBy("cohort_ym").limit(n))
    at = retention.where(F.col("month_offset") == offset).select("cohort_ym", F.col("active").alias("_a"))
    return (cohorts.join(at, "cohort_ym", "left")
            .select("cohort_ym", "cohort_size", F.coalesce("_a", F.lit(0)).cast("bigint").alias("active"),
                    F.try_divide(F.coalesce("_a", F.lit(0)).cast("double"), F.col("cohort_size").cast("double"))
                    .alias("retention")))


def cohort_matrix(retention: DataFrame, cohorts: int = 12, months: int = 12) -> DataFrame:
    """Wide slice: the earliest ``cohorts`` cohorts by month offsets 0..months-1 (null where inactive)."""
    first = (retention.where(F.col("month_offset") == 0)
             .select("cohort_ym", "cohort_size").orderBy("cohort_ym").limit(cohorts))
    cells = (retention.join(first.select("cohort_ym"), "cohort_ym", "left_semi")
             .where(F.col("month_offset").between(0, months - 1)))
    wide = (cells.groupBy("cohort_ym")
            .pivot("month_offset", list(range(months)))
            .agg(F.first("retention")))
    out = first.join(wide, "cohort_ym", "left")
    return out.select("cohort_ym", "cohort_size",
                      *[F.col(str(i)).cast("double").alias(f"m{i}") for i in range(months)])


def repeat_gap_distribution(ranked: DataFrame, width: int = 30) -> DataFrame:
    """Days between first and second order: persons per bin of ``width`` days, cumulative share, exact quantiles.

    Bin 0 also holds gap 0, so its upper end is the repurchase window.  Empty bins below the longest gap are
    listed; without any second order there are no rows.
    """
    first_two = ranked.where(F.col("order_rank") <= 2).groupBy("customer_unique_id").agg(
        F.min(F.when(F.col("order_rank") == 1, F.col("order_purchase_timestamp"))).alias("one"),
        F.min(F.when(F.col("order_rank") == 2, F.col("order_purchase_timestamp"))).alias("two"))
    gaps = first_two.where(F.col("two").isNotNull()).select(floor_days("two", "one").alias("gap"))
    bins = gaps.groupBy(F.greatest(F.ceil(F.col("gap") / width) - 1, F.lit(0)).cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("persons"))
    grid = bins.agg(F.max("bin").alias("top")).where("top is not null").select(F.explode(F.sequence(F.lit(0), "top")).alias("bin"))
    quantiles = exact_quantiles(gaps, "gap", {"q25": 0.25, "q50": 0.5, "q75": 0.75, "q90": 0.9})
    # one row per bin: a few dozen
    upto = Window.orderBy("bin").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (grid.join(bins, "bin", "left").na.fill(0, ["persons"]).withColumn("_upto", F.sum("persons").over(upto))
            .crossJoin(F.broadcast(quantiles)).select(
        "bin", F.when(F.col("bin") == 0, 0).otherwise(F.col("bin") * width + 1).cast("int").alias("day_from"),
        ((F.col("bin") + 1) * width).cast("int").alias("day_to"), "persons", ratio("_upto", "n").alias("cum_share"),
        "q25", "q50", "q75", "q90"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).
# ---------------------------------------------------------------------------

_RANKED_SQL = f"""
SELECT order_id, customer_unique_id, order_purchase_timestamp,
       CAST(row_number() OVER (PARTITION BY customer_unique_id ORDER BY order_purchase_timestamp, order_id) AS INTEGER) AS order_rank,
       strftime(min(order_purchase_timestamp) OVER (PARTITION BY customer_unique_id), '%Y-%m') AS cohort_ym,
       strftime(order_purchase_timestamp, '%Y-%m') AS ym, total_value
FROM ({ORDERS_MASTER_SQL}) m WHERE customer_unique_id IS NOT NULL
"""

ORDER_RANK_SQL = f"""
SELECT order_id, customer_unique_id, order_purchase_timestamp, order_rank,
       CASE WHEN order_rank = 1 THEN 'first_order' ELSE 'repeat_order' END AS order_type, cohort_ym, ym
FROM ({_RANKED_SQL}) r
"""

GROWTH_DECOMPOSITION_SQL = f"""
SELECT ym, CAST(sum(CASE WHEN order_rank = 1 THEN total_value ELSE 0 END) AS DECIMAL(20,2)) AS first_gmv,
       CAST(sum(CASE WHEN order_rank > 1 THEN total_value ELSE 0 END) AS DECIMAL(20,2)) AS repeat_gmv,
       count(*) FILTER (WHERE order_rank = 1) AS new_persons, count(*) FILTER (WHERE order_rank > 1) AS repeat_orders,
       100.0 * sum(CASE WHEN order_rank = 1 THEN total_value ELSE 0 END)::DOUBLE
         / nullif(sum(total_value), 0)::DOUBLE AS new_share_pct
FROM ({_RANKED_SQL}) r GROUP BY ym
"""

GROWTH_TOTALS_SQL = f"""
SELECT CAST(sum(first_gmv) AS DECIMAL(20,2)) AS first_gmv, CAST(sum(repeat_gmv) AS DECIMAL(20,2)) AS repeat_gmv,
       sum(new_persons) AS new_persons, sum(repeat_orders) AS repeat_orders,
       100.0 * sum(first_gmv)::DOUBLE / (sum(first_gmv) + sum(repeat_gmv))::DOUBLE AS new_share_pct,
       100 - 100.0 * sum(first_gmv)::DOUBLE / (sum(first_gmv) + sum(repeat_gmv))::DOUBLE AS repeat_gmv_pct
FROM ({GROWTH_DECOMPOSITION_SQL}) g
"""

COHORT_RETENTION_SQL = f"""
WITH a AS (SELECT cohort_ym, ym, count(DISTINCT customer_unique_id) AS active FROM ({_RANKED_SQL}) r GROUP BY 1, 2),
s AS (SELECT cohort_ym, active AS cohort_size FROM a WHERE cohort_ym = ym)
SELECT a.cohort_ym, a.ym,
       CAST(date_diff('month', strptime(a.cohort_ym || '-01', '%Y-%m-%d'), strptime(a.ym || '-01', '%Y-%m-%d')) AS INTEGER) AS month_offset,
       a.active, s.cohort_size, a.active::DOUBLE / s.cohort_size AS retention
FROM a LEFT JOIN s USING (cohort_ym)
"""

RETENTION_AT_OFFSET_SQL = f"""
WITH c AS ({COHORT_RETENTION_SQL}),
f AS (SELECT cohort_ym, cohort_size FROM c WHERE month_offset = 0 ORDER BY cohort_ym LIMIT 6)
SELECT f.cohort_ym, f.cohort_size, coalesce(c.active, 0) AS active, coalesce(c.active, 0)::DOUBLE / f.cohort_size AS retention
FROM f LEFT JOIN c ON c.cohort_ym = f.cohort_ym AND c.month_offset = 3
"""

COHORT_MATRIX_12_SQL = f"""
WITH c AS ({COHORT_RETENTION_SQL}),
f AS (SELECT cohort_ym, cohort_size FROM c WHERE month_offset = 0 ORDER BY cohort_ym LIMIT 12)
SELECT f.cohort_ym, f.cohort_size,
""" + ",\n".join(f"       max(c.retention) FILTER (WHERE c.month_offset = {i}) AS m{i}" for i in range(12)) + """
FROM f LEFT JOIN c ON c.cohort_ym = f.cohort_ym GROUP BY f.cohort_ym, f.cohort_size
"""
