"""Diagnostic hypothesis tests over the order master.

H1  single versus repeat buyers differ in order value, score, lateness, breadth.
H2  the promotion month changes order values.
H4  shipping across states raises lateness.
H5  where lateness concentrates: states, categories, sellers, and its cause.
H6  the experience chain: lateness -> score -> repurchase.

Every test first reduces rows to per-person or per-cell counts with
aggregates; the rank and chi-square kernels in ``stats`` take it from there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import (effect_label_r, effect_label_v, mean_of_flag, month_text, ratio,
                                 right_closed_band, score_band)
from .eda import PROMO_MONTH
from .master import ORDERS_MASTER_SQL, product_categories
from .ordered import exact_quantiles, running_totals
from .profile import customer_top_category, person_metrics
from .rfm import RFM_BASE_SQL
from .stats import chi_square, dense_cells, finish_mann_whitney, mann_whitney

BAND_ORDER = {"low": 1, "mid": 2, "high": 3}
H1_METRICS = ("aov", "first_value", "score", "late_rate", "n_categories")
H1_TOP_CLASSES = {"top_category": 12, "state": 8}


def first_orders(master: DataFrame) -> DataFrame:
    """Each person's earliest valid order (purchase time, then order id) as one row."""
    cols = ["order_id", "order_purchase_timestamp", "review_score", "is_late", "total_value",
            "customer_state", "delivery_days", "estimated_days", "order_estimated_delivery_date"]
    return (master.where(F.col("customer_unique_id").isNotNull())
            .groupBy("customer_unique_id")
            .agg(F.min_by(F.struct(*cols), F.struct("order_purchase_timestamp", "order_id")).alias("_f"))
            .select("customer_unique_id", "_f.*"))


def _repeat_flag(segments: DataFrame) -> DataFrame:
    return segments.select("customer_unique_id", (F.col("stage") == "repeat").cast("int").alias("repeat"))


# --- rank tests --------------------------------------------------------------

def _two_sample(df: DataFrame, value_col: str, sample, medians: bool = False) -> DataFrame:
    """Counts, means (and medians) of samples a and b plus the Mann-Whitney result, one row."""
    s = df.select(F.col(value_col).cast("double").alias("_x"), sample.alias("_s")).where(
        F.col("_x").isNotNull() & F.col("_s").isin("a", "b"))
    mw = mann_whitney(s, "_x", F.col("_s"))
    means = s.agg(F.avg(F.when(F.col("_s") == "a", F.col("_x"))).alias("mean_a"),
                  F.avg(F.when(F.col("_s") == "b", F.col("_x"))).alias("mean_b"))
    out = mw.crossJoin(means)
    if medians:
        med = exact_quantiles(s, "_x", {"m": 0.5}, ["_s"])
        med = med.agg(F.max(F.when(F.col("_s") == "a", F.col("m"))).alias("median_a"),
                      F.max(F.when(F.col("_s") == "b", F.col("m"))).alias("median_b"))
        out = out.crossJoin(med)
    return out


def late_score_test(master: DataFrame) -> DataFrame:
    """Review scores of on-time (a) versus late (b) reviewed orders: U, r, p and effect label."""
    scored = master.where(F.col("review_score") > 0)
    sample = F.when(F.col("is_late"), "b").otherwise("a")
    t = _two_sample(scored, "review_score", sample)
    return t.select(F.col("n_a").cast("bigint").alias("n_a"), F.col("n_b").cast("bigint").alias("n_b"),
                    "mean_a", "mean_b", "u", "r", "p", effect_label_r("r").alias("effect"))


def lateness_score_link(master: DataFrame) -> DataFrame:
    """First link of the experience chain: the late-versus-on-time score test with a verdict."""
    t = late_score_test(master)
    verdict = F.when((F.abs("r") > 0.1) & (F.col("mean_b") < F.col("mean_a")), "late_lowers_score") \
        .otherwise("weak")
    return t.select("n_a", "n_b", "mean_a", "mean_b", "u", "r", "p", verdict.alias("verdict"))


def promo_aov_test(master: DataFrame, promo_ym: str = PROMO_MONTH) -> DataFrame:
    """Order values in the promotion month (a) against all other months (b)."""
    sample = F.when(month_text("order_purchase_timestamp") == promo_ym, "a").otherwise("b")
    t = _two_sample(master, "total_value", sample, medians=True)
    return t.select(F.col("n_a").cast("bigint").alias("n_a"), F.col("n_b").cast("bigint").alias("n_b"),
                    "mean_a", "mean_b", "median_a", "median_b", "u", "r", "p")


# --- H1: single versus repeat buyers ----------------------------------------

def h1_customer_metrics(master: DataFrame, segments: DataFrame, items: DataFrame, products: DataFrame,
                        category_names: DataFrame) -> DataFrame:
    """Per person: stage, orders, spend, first-order value, late rate, AOV, score, state, top category."""
    pm = person_metrics(master)
    top = customer_top_category(master, items, products, category_names).select(
        "customer_unique_id", "top_category", "n_categories")
    return (pm.join(segments.select("customer_unique_id", "stage"), "customer_unique_id", "left")
            .join(top, "customer_unique_id", "left")
            .select("customer_unique_id", "stage", "orders", "total", "first_value", "late_rate",
                    "mean_delivery_days", ratio("total", "orders").alias("aov"), "score", "state",
                    "top_category", "n_categories"))


def stage_value_counts(metrics: DataFrame) -> DataFrame:
    """How many single and repeat buyers have each value of each variable: (variable, number, name, single_n, repeat_n).

    ``number`` holds the values of the five person metrics, ``name`` those of top category and state.  Ranks, medians,
    means and shares of both stages all follow from this one table.
    """
    number = [F.struct(F.lit(m).alias("variable"), F.col(m).cast("double").alias("number"), F.lit(None).cast("string").alias("name"))
              for m in H1_METRICS]
    name = [F.struct(F.lit(v).alias("variable"), F.lit(None).cast("double").alias("number"), F.col(v).alias("name")) for v in H1_TOP_CLASSES]
    return (metrics.where(F.col("stage").isin("single", "repeat")).select("stage", F.inline(F.array(*number, *name)))
            .where(F.col("number").isNotNull() | F.col("name").isNotNull())
            .groupBy("variable", "number", "name").agg(F.count_if(F.col("stage") == "single").alias("single_n"),
                                                       F.count_if(F.col("stage") == "repeat").alias("repeat_n")))


def h1_continuous_tests(counts: DataFrame) -> DataFrame:
    """Mann-Whitney of five person metrics, single (a) versus repeat (b), one row per metric; reads ``stage_value_counts``."""
    numbers = counts.where(F.col("number").isNotNull()).select(F.col("variable").alias("metric"), "number", "single_n", "repeat_n")
    totals = numbers.groupBy("metric").agg(F.sum("single_n").alias("n_a"), F.sum("repeat_n").alias("n_b"))
    ranked = running_totals(numbers, "number", ["single_n", "repeat_n"], ["metric"]).join(totals, "metric")
    v, a, b, both = F.col("number"), F.col("single_n"), F.col("repeat_n"), (F.col("single_n") + F.col("repeat_n")).cast("double")

    def median(n: str, total: str) -> Column:
        at = lambda rank: F.max(F.when((F.col(f"cum_{n}") - F.col(n) <= rank) & (rank < F.col(f"cum_{n}")), v))
        return (at(F.floor((F.col(total) - 1) / 2)) + at(F.ceil((F.col(total) - 1) / 2))) / 2

    sums = ranked.groupBy("metric", "n_a", "n_b").agg(
        F.sum(a * (F.col("cum_repeat_n") - b / 2.0)).alias("u"), F.sum(both * both * both - both).alias("_ties"),
        F.try_divide(F.sum(v * a), F.col("n_a")).alias("mean_single"), F.try_divide(F.sum(v * b), F.col("n_b")).alias("mean_repeat"),
        median("single_n", "n_a").alias("median_single"), median("repeat_n", "n_b").alias("median_repeat"))
    return (finish_mann_whitney(sums)
            .select("metric", F.col("n_a").cast("bigint").alias("n_single"),
                    F.col("n_b").cast("bigint").alias("n_repeat"), "median_single", "median_repeat",
                    "mean_single", "mean_repeat", "u", "p", "r", effect_label_r("r").alias("effect"),
                    F.when(F.col("r") > 0, "repeat_higher").otherwise("repeat_lower").alias("direction")))


def h1_category_state_share(counts: DataFrame) -> DataFrame:
    """Counts and shares of top-category and state classes by stage; rare values pooled as 'other'; reads ``stage_value_counts``."""
    freq = counts.where(F.col("name").isNotNull()).withColumn("_c", F.col("single_n") + F.col("repeat_n"))
    # one row per distinct category or state: a few dozen rows per variable
    rank = F.row_number().over(Window.partitionBy("variable").orderBy(F.col("_c").desc(), F.col("name")))
    limit = F.create_map(*[x for k, v in H1_TOP_CLASSES.items() for x in (F.lit(k), F.lit(v))])
    pooled = freq.select("variable", F.when(rank <= limit[F.col("variable")], F.col("name")).otherwise("other").alias("class"),
                         "single_n", "repeat_n")
    other = freq.select("variable").distinct().select("variable", F.lit("other").alias("class"), F.lit(0).alias("single_n"), F.lit(0).alias("repeat_n"))
    wide = pooled.unionByName(other).groupBy("variable", "class").agg(F.sum("single_n").alias("single_n"), F.sum("repeat_n").alias("repeat_n"))
    tot = wide.groupBy("variable").agg(F.sum("single_n").alias("_ts"), F.sum("repeat_n").alias("_tr"))
    return (wide.join(tot, "variable")
            .select("variable", "class", F.col("single_n").cast("bigint").alias("single_n"),
                    F.col("repeat_n").cast("bigint").alias("repeat_n"),
                    ratio("single_n", "_ts").alias("single_share"), ratio("repeat_n", "_tr").alias("repeat_share"))
            .withColumn("lift", F.try_divide(F.col("repeat_share"),
                                             F.when(F.col("single_share") != 0, F.col("single_share")))))


def h1_categorical_tests(shares: DataFrame) -> DataFrame:
    """Chi-square of class against stage per variable, with Cramer's V and its label."""
    cells = shares.select("variable", "class", F.explode(F.array(
        F.struct(F.lit("single").alias("stage"), F.col("single_n").alias("n")),
        F.struct(F.lit("repeat").alias("stage"), F.col("repeat_n").alias("n")))).alias("_c")
    ).select("variable", "class", "_c.stage", "_c.n")
    t = chi_square(cells, "class", "stage", "n", ["variable"])
    return t.select("variable", F.col("n").cast("bigint").alias("n"), "df", "chi2", "p", "v",
                    effect_label_v("v").alias("effect"))


# --- H6: the experience chain -----------------------------------------------

def first_score_band_repeat(master: DataFrame, segments: DataFrame) -> DataFrame:
    """Repeat rate by score band of the first order (reviewed first orders), with a chi-square test."""
    f = (first_orders(master).where(F.col("review_score") > 0)
         .join(_repeat_flag(segments), "customer_unique_id", "left")
         .withColumn("repeat", F.coalesce("repeat", F.lit(0)))
         .withColumn("band", score_band("review_score")))
    g = f.groupBy("band").agg(F.count(F.lit(1)).alias("persons"), F.sum("repeat").alias("repeaters"))
    cells = dense_cells(f, "band", "repeat", col_values=[0, 1])
    test = chi_square(cells, "band", "repeat", "n")
    order = F.create_map(*[x for k, v in BAND_ORDER.items() for x in (F.lit(k), F.lit(v))])
    return (g.crossJoin(test)
            .orderBy(order[F.col("band")])
            .select("band", "persons", F.col("repeaters").cast("bigint").alias("repeaters"),
                    ratio("repeaters", "persons").alias("repeat_rate"), "chi2", "df", "p", "v"))


def first_score_alt_bands(master: DataFrame, segments: DataFrame) -> DataFrame:
    """Repeat rate by first-order score in right-closed bands (0,2], (2,4], (4,5]."""
    f = (first_orders(master).join(_repeat_flag(segments), "customer_unique_id", "left")
         .withColumn("band", right_closed_band("review_score")).where(F.col("band").isNotNull()))
    g = f.groupBy("band").agg(F.count(F.lit(1)).alias("persons"),
                              F.sum(F.coalesce("repeat", F.lit(0))).alias("repeaters"))
    return g.select("band", "persons", F.col("repeaters").cast("bigint").alias("repeaters"),
                    ratio("repeaters", "persons").alias("repeat_rate"))


def _two_by_two(df: DataFrame, row_col: str, col_col: str) -> DataFrame:
    cells = dense_cells(df, row_col, col_col, row_values=df.sparkSession.createDataFrame(
        [(False,), (True,)], f"{row_col} boolean"), col_values=[0, 1])
    return chi_square(cells, row_col, col_col, "n", yates=True)


def first_late_repeat(master: DataFrame, segments: DataFrame) -> DataFrame:
    """Repeat rate after a late versus an on-time first order, 2x2 chi-square with Yates correction."""
    f = (first_orders(master).join(_repeat_flag(segments), "customer_unique_id", "left")
         .withColumn("repeat", F.coalesce("repeat", F.lit(0)))
         .select(F.col("is_late").alias("late"), "repeat"))
    g = f.agg(F.count(F.when(~F.col("late"), 1)).alias("ontime_persons"),
              F.count(F.when(F.col("late"), 1)).alias("late_persons"),
              F.avg(F.when(~F.col("late"), F.col("repeat").cast("double"))).alias("ontime_repeat_rate"),
              F.avg(F.when(F.col("late"), F.col("repeat").cast("double"))).alias("late_repeat_rate"))
    t = _two_by_two(f, "late", "repeat")
    verdict = F.when((F.col("v") > 0.1) & (F.col("late_repeat_rate") < F.col("ontime_repeat_rate")),
                     "late_first_lowers_repeat").otherwise("weak")
    return g.crossJoin(t).select("ontime_persons", "late_persons", "ontime_repeat_rate", "late_repeat_rate",
                                 "chi2", "p", "v", verdict.alias("verdict"))


def experience_chain(master: DataFrame, segments: DataFrame) -> DataFrame:
    """The three links of the chain with metric pair, test, p, effect and verdict."""
    l1 = lateness_score_link(master).select(
        F.lit(1).alias("link_no"), F.lit("late_to_score").alias("link"), F.col("mean_a").alias("metric_a"),
        F.col("mean_b").alias("metric_b"), F.lit("mann_whitney").alias("test"), "p", "r",
        F.lit(None).cast("double").alias("v"), "verdict")
    bands = first_score_band_repeat(master, segments)
    l2 = bands.agg(F.max(F.when(F.col("band") == "low", F.col("repeat_rate"))).alias("metric_a"),
                   F.max(F.when(F.col("band") == "high", F.col("repeat_rate"))).alias("metric_b"),
                   F.max("p").alias("p"), F.max("v").alias("v")).select(
        F.lit(2).alias("link_no"), F.lit("first_score_to_repeat").alias("link"), "metric_a", "metric_b",
        F.lit("chi_square").alias("test"), "p", F.lit(None).cast("double").alias("r"), "v",
        F.when(F.col("v") > 0.1, "score_drives_repeat").otherwise("weak").alias("verdict"))
    l3 = first_late_repeat(master, segments).select(
        F.lit(3).alias("link_no"), F.lit("first_late_to_repeat").alias("link"),
        F.col("ontime_repeat_rate").alias("metric_a"), F.col("late_repeat_rate").alias("metric_b"),
        F.lit("chi_square").alias("test"), "p", F.lit(None).cast("double").alias("r"), "v", "verdict")
    return l1.unionByName(l2).unionByName(l3).withColumn("link_no", F.col("link_no").cast("int"))


# --- H4 / H5: where lateness comes from -------------------------------------

def _first_line(items: DataFrame, tiebreak: str) -> DataFrame:
    """The first item line of each order: smallest order_item_id, then smallest ``tiebreak``."""
    return items.groupBy("order_id").agg(
        F.min_by(F.col(tiebreak), F.struct("order_item_id", tiebreak)).alias(tiebreak))


def cross_state_late(master: DataFrame, items: DataFrame, sellers: DataFrame) -> DataFrame:
    """Late rate within the buyer's state versus across states (seller of the first line), 2x2 test.

    Orders are folded to (seller, buyer state, late) counts before the seller
    join, so a seller with a large share of all lines costs one row per state.
    """
    first = _first_line(items, "seller_id")
    counts = (master.select("order_id", "customer_state", "is_late").join(first, "order_id", "inner")
              .groupBy("seller_id", "customer_state", "is_late").agg(F.count(F.lit(1)).alias("_n")))
    j = counts.join(sellers.select("seller_id", "seller_state"), "seller_id", "inner")
    cross = F.col("customer_state").isNull() | ~F.col("customer_state").eqNullSafe(F.col("seller_state"))
    flagged = j.select(cross.alias("cross"), F.col("is_late").alias("late"), "_n")
    g = flagged.agg(
        F.sum(F.when(~F.col("cross"), F.col("_n"))).alias("same_n"),
        F.sum(F.when(F.col("cross"), F.col("_n"))).alias("cross_n"),
        F.sum(F.when(~F.col("cross") & F.col("late"), F.col("_n"))).alias("_sl"),
        F.sum(F.when(F.col("cross") & F.col("late"), F.col("_n"))).alias("_cl"))
    g = g.na.fill(0)
    cells = (flagged.groupBy("cross", "late").agg(F.sum("_n").alias("n")))
    grid = (flagged.sparkSession.createDataFrame([(a, b) for a in (False, True) for b in (False, True)],
                                                 "cross boolean, late boolean")
            .join(cells, ["cross", "late"], "left").withColumn("n", F.coalesce("n", F.lit(0))))
    t = chi_square(grid, "cross", "late", "n", yates=True)
    out = g.crossJoin(t).select(
        F.coalesce("same_n", F.lit(0)).cast("bigint").alias("same_n"),
        F.coalesce("cross_n", F.lit(0)).cast("bigint").alias("cross_n"),
        (100 * ratio("_sl", "same_n")).alias("same_late_pct"),
        (100 * ratio("_cl", "cross_n")).alias("cross_late_pct"),
        (100 * ratio("cross_n", F.col("same_n") + F.col("cross_n"))).alias("cross_share_pct"),
        "chi2", "p", "v")
    verdict = F.when((F.col("v") > 0.1) & (F.col("cross_late_pct") > F.col("same_late_pct")),
                     "cross_raises_late").otherwise("weak")
    return out.withColumn("verdict", verdict)


def _top_late(g: DataFrame, key: str, min_n: int, n: int) -> DataFrame:
    kept = g.where(F.col("orders") >= min_n)
    order = [F.col("late_pct").desc(), F.col(key).asc()]
    top = kept.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), key, "orders", "late_pct")


def late_by_state(master: DataFrame, min_n: int = 200, n: int = 5) -> DataFrame:
    """States with the highest late rate among those with at least ``min_n`` orders."""
    g = (master.where(F.col("customer_state").isNotNull()).groupBy("customer_state")
         .agg(F.count(F.lit(1)).alias("orders"), (100 * mean_of_flag("is_late")).alias("late_pct")))
    return _top_late(g, "customer_state", min_n, n)


def late_by_category(master: DataFrame, items: DataFrame, products: DataFrame, category_names: DataFrame,
                     min_n: int = 300, n: int = 5) -> DataFrame:
    """Categories (of the first line) with the highest late rate among those with >= ``min_n`` orders."""
    first = _first_line(items, "product_id")
    counts = (master.select("order_id", "is_late").join(first, "order_id", "inner")
              .groupBy("product_id").agg(F.count(F.lit(1)).alias("_n"),
                                         F.count(F.when(F.col("is_late"), 1)).alias("_late")))
    cats = product_categories(products, category_names)
    g = (counts.join(cats, "product_id", "inner").groupBy("category")
         .agg(F.sum("_n").alias("orders"), F.sum("_late").alias("_late"))
         .select("category", F.col("orders").cast("bigint").alias("orders"),
                 (100 * ratio("_late", "orders")).alias("late_pct")))
    return _top_late(g, "category", min_n, n)


def seller_late_stats(master: DataFrame, items: DataFrame, min_n: int = 30) -> DataFrame:
    """Per seller with at least ``min_n`` valid lines: late rate, mean promised and actual days."""
    lines = items.select("order_id", "seller_id").join(
        master.select("order_id", "is_late", "estimated_days", "delivery_days"), "order_id", "inner")
    return (lines.groupBy("seller_id")
            .agg(F.count(F.lit(1)).alias("lines"), (100 * mean_of_flag("is_late")).alias("late_pct"),
                 F.avg("estimated_days").alias("mean_estimated_days"),
                 F.avg("delivery_days").alias("mean_delivery_days"))
            .where(F.col("lines") >= min_n))


def late_cause(seller_stats: DataFrame) -> DataFrame:
    """Among top-decile late sellers: share with too tight promises versus share with slow delivery."""
    s = seller_stats.select(F.bround("late_pct", 2).alias("late"), F.bround("mean_estimated_days", 1).alias("est"),
                            F.bround("mean_delivery_days", 1).alias("dl"))
    q = (exact_quantiles(s, "est", {"med_est": 0.5}).select("med_est")
         .crossJoin(exact_quantiles(s, "dl", {"med_del": 0.5}).select("med_del"))
         .crossJoin(exact_quantiles(s, "late", {"cut": 0.9}).select("cut")))
    j = s.crossJoin(F.broadcast(q))
    high = F.col("late") >= F.col("cut")
    g = j.agg(
        F.count(F.lit(1)).alias("sellers"), F.count(F.when(high, 1)).alias("high_sellers"),
        F.count(F.when(high & (F.col("est") < F.col("med_est")) & (F.col("dl") <= F.col("med_del")), 1)).alias("_t"),
        F.count(F.when(high & (F.col("dl") > F.col("med_del")), 1)).alias("_s"))
    return g.crossJoin(F.broadcast(q)).select("sellers", "high_sellers", "med_est", "med_del", "cut",
                    ratio("_t", "high_sellers").alias("tight_promise_share"),
                    ratio("_s", "high_sellers").alias("slow_delivery_share"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).
# ---------------------------------------------------------------------------

_LATE_BY_STATE_TEMPLATE = """
SELECT CAST(row_number() OVER (ORDER BY late_pct DESC, customer_state) AS INTEGER) AS rank,
       customer_state, orders, late_pct FROM (
  SELECT customer_state, count(*) AS orders, 100.0 * avg(is_late::INT) AS late_pct
  FROM ({master}) m WHERE customer_state IS NOT NULL GROUP BY 1 HAVING count(*) >= 200) g
QUALIFY rank <= 5
"""

_LATE_BY_CATEGORY_TEMPLATE = """
WITH f AS (SELECT order_id, arg_min(product_id, (order_item_id, product_id)) AS product_id FROM order_items GROUP BY 1),
c AS (SELECT coalesce(t.product_category_name_english, 'unknown') AS category, m.is_late
      FROM ({master}) m JOIN f USING (order_id) JOIN products p ON p.product_id = f.product_id
      LEFT JOIN category_names t ON t.product_category_name = p.product_category_name)
SELECT CAST(row_number() OVER (ORDER BY late_pct DESC, category) AS INTEGER) AS rank, category, orders, late_pct FROM (
  SELECT category, count(*) AS orders, 100.0 * avg(is_late::INT) AS late_pct FROM c GROUP BY 1 HAVING count(*) >= 300) g
QUALIFY rank <= 5
"""

_SELLER_LATE_STATS_TEMPLATE = """
SELECT i.seller_id, count(*) AS lines, 100.0 * avg(m.is_late::INT) AS late_pct,
       avg(m.estimated_days) AS mean_estimated_days, avg(m.delivery_days) AS mean_delivery_days
FROM order_items i JOIN ({master}) m ON m.order_id = i.order_id GROUP BY 1 HAVING count(*) >= 30
"""

_FIRST_SCORE_ALT_BANDS_TEMPLATE = """
WITH f AS (SELECT customer_unique_id, arg_min(review_score, (order_purchase_timestamp, order_id)) AS s
           FROM ({master}) m WHERE customer_unique_id IS NOT NULL GROUP BY 1),
b AS (SELECT f.*, CASE WHEN s > 0 AND s <= 2 THEN '(0,2]' WHEN s > 2 AND s <= 4 THEN '(2,4]'
                       WHEN s > 4 AND s <= 5.1 THEN '(4,5]' END AS band,
             CASE WHEN r.frequency > 1 THEN 1 ELSE 0 END AS rep
      FROM f LEFT JOIN ({base}) r USING (customer_unique_id))
SELECT band, count(*) AS persons, sum(rep) AS repeaters, avg(rep) AS repeat_rate FROM b WHERE band IS NOT NULL GROUP BY 1
"""

LATE_BY_STATE_SQL = _LATE_BY_STATE_TEMPLATE.format(master=ORDERS_MASTER_SQL)
LATE_BY_CATEGORY_SQL = _LATE_BY_CATEGORY_TEMPLATE.format(master=ORDERS_MASTER_SQL)
SELLER_LATE_STATS_SQL = _SELLER_LATE_STATS_TEMPLATE.format(master=ORDERS_MASTER_SQL)
FIRST_SCORE_ALT_BANDS_SQL = _FIRST_SCORE_ALT_BANDS_TEMPLATE.format(master=ORDERS_MASTER_SQL, base=RFM_BASE_SQL)
