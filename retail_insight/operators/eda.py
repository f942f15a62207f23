"""Descriptive reports over the order master and raw tables.

Patterns used throughout: line-level tables are aggregated to the smallest
key that still answers the question (order, product) *before* joining to a
dimension, so a hot product or seller is folded map-side instead of skewing a
join; shares use a one-row total cross-joined to the grouped result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import floor_days, mean_of_flag, month_text, ratio
from .master import MASTER_LINES_SQL, ORDERS_MASTER_SQL, product_categories
from .ordered import exact_quantiles

# Fixed exchange rate used for the second-currency GMV headline.
USD_RATE = 4.5
PROMO_MONTH = "2017-11"


def _one_row_total(df: DataFrame, *aggs) -> DataFrame:
    return df.agg(*aggs)


def business_overview(master: DataFrame) -> DataFrame:
    """Orders, GMV, AOV, persons, one-time versus repeat persons, GMV in USD."""
    totals = master.agg(F.count(F.lit(1)).alias("orders"),
                        F.sum("total_value").cast("decimal(20,2)").alias("gmv"))
    per_person = (master.where(F.col("customer_unique_id").isNotNull())
                  .groupBy("customer_unique_id").agg(F.countDistinct("order_id").alias("n")))
    persons = per_person.agg(
        F.count(F.lit(1)).alias("persons"),
        F.count(F.when(F.col("n") == 1, 1)).alias("one_time_persons"),
        F.count(F.when(F.col("n") >= 2, 1)).alias("repeat_persons"),
        F.coalesce(F.sum(F.when(F.col("n") >= 2, F.col("n"))), F.lit(0)).alias("repeat_orders"))
    j = totals.crossJoin(persons)
    return j.select(
        "orders", "gmv", ratio("gmv", "orders").alias("aov"), "persons", "one_time_persons",
        "repeat_persons", ratio("repeat_persons", "persons").alias("repeat_share"),
        F.col("repeat_orders").cast("bigint").alias("repeat_orders"),
        ratio("repeat_orders", "orders").alias("repeat_order_share"),
        (F.col("gmv").cast("double") / USD_RATE).alias("gmv_usd"))


def order_facts(master: DataFrame) -> DataFrame:
    """Everything about orders that adds up, per month, state, score and lateness: a table of a few thousand rows.

    The reports by month, state and score, and their totals, are sums of these rows, so the master is read once for all.
    """
    return master.groupBy(month_text("order_purchase_timestamp").alias("ym"), "customer_state", "review_score", "is_late").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_value").alias("gmv"),
        F.sum("delivery_days").alias("days"), F.count("delivery_days").alias("timed"))


def person_facts(master: DataFrame) -> DataFrame:
    """Persons with orders per month, and of these those who ever bought twice; the row without a month counts all persons."""
    months = F.collect_set(month_text("order_purchase_timestamp"))
    per_person = (master.where(F.col("customer_unique_id").isNotNull()).groupBy("customer_unique_id")
                  .agg(F.count(F.lit(1)).alias("n"), F.array_append(months, F.lit(None)).alias("months")))
    return per_person.select("n", F.explode("months").alias("ym")).groupBy("ym").agg(
        F.count(F.lit(1)).alias("persons"), F.count_if(F.col("n") >= 2).alias("repeat_persons"))


def _late_rate() -> Column:
    return ratio(F.sum(F.when(F.col("is_late"), F.col("orders")).otherwise(0)), F.sum("orders"))


def _mean_score() -> Column:
    """Mean review score of the reviewed orders."""
    scored = F.when(F.col("review_score") > 0, F.col("orders"))
    return ratio(F.sum(scored * F.col("review_score")), F.sum(scored))


def _share_of_orders() -> Column:
    """Share of all orders of a report that has one row per state or score."""
    return ratio("orders", F.sum("orders").over(Window.partitionBy()))


def dashboard_kpis(facts: DataFrame, persons: DataFrame) -> DataFrame:
    """Dashboard KPI block: GMV, orders, persons, AOV, repeat rate, delivery, late rate, score, months."""
    totals = facts.agg(
        F.sum("gmv").cast("decimal(20,2)").alias("gmv"), F.coalesce(F.sum("orders"), F.lit(0)).alias("orders"),
        ratio(F.sum("days"), F.sum("timed")).alias("avg_delivery_days"), (100 * _late_rate()).alias("late_rate_pct"),
        _mean_score().alias("avg_score"), F.min("ym").alias("first_month"), F.max("ym").alias("last_month"))
    all_persons = persons.where(F.col("ym").isNull()).agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("persons", "repeat_persons")])
    return totals.crossJoin(all_persons).select(
        "gmv", "orders", "persons", ratio("gmv", "orders").alias("aov"),
        (100 * ratio("repeat_persons", "persons")).alias("repeat_rate_pct"),
        "avg_delivery_days", "late_rate_pct", "avg_score", "first_month", "last_month")


def raw_kpis(orders: DataFrame, customers: DataFrame, items: DataFrame, reviews: DataFrame) -> DataFrame:
    """KPIs straight from the raw tables, without cleaning, as a cross-check of the master."""
    value = items.groupBy("order_id").agg(
        (F.sum("price") + F.sum("freight_value")).alias("order_value"))
    o = orders.join(value, "order_id", "left")
    delivered = F.col("order_status") == "delivered"
    timed = delivered & F.col("order_purchase_timestamp").isNotNull() \
        & F.col("order_delivered_customer_date").isNotNull() & F.col("order_estimated_delivery_date").isNotNull()
    days = floor_days("order_delivered_customer_date", "order_purchase_timestamp")
    overdue = floor_days("order_delivered_customer_date", "order_estimated_delivery_date") > 0
    agg = o.agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("order_value").cast("decimal(20,2)").alias("gmv_all"),
        F.count(F.when(delivered, 1)).alias("delivered_orders"),
        F.sum(F.when(delivered, F.col("order_value"))).cast("decimal(20,2)").alias("gmv_delivered"),
        F.avg(F.when(timed, days)).alias("avg_delivery_days"),
        F.avg(F.when(timed, overdue.cast("double"))).alias("overdue_rate"),
        F.avg((F.col("order_status") == "canceled").cast("double")).alias("cancel_rate"))
    ids = customers.agg(F.countDistinct("customer_id").alias("customer_ids"))
    score = reviews.agg(F.avg("review_score").alias("avg_score"))
    j = agg.crossJoin(ids).crossJoin(score)
    return j.select("orders", "customer_ids", "gmv_all", "delivered_orders", "gmv_delivered",
                    ratio("gmv_all", "orders").alias("aov_all"),
                    ratio("gmv_delivered", "delivered_orders").alias("aov_delivered"),
                    "avg_delivery_days", "overdue_rate", (1 - F.col("overdue_rate")).alias("on_time_rate"),
                    "cancel_rate", "avg_score")


def order_status_distribution(orders: DataFrame) -> DataFrame:
    """Raw orders per status (null is its own row) with share of all rows."""
    g = orders.groupBy("order_status").agg(F.count(F.lit(1)).alias("orders"))
    total = orders.agg(F.count(F.lit(1)).alias("_all"))
    return g.crossJoin(total).select("order_status", "orders", ratio("orders", "_all").alias("share"))


def monthly_trend(facts: DataFrame, persons: DataFrame) -> DataFrame:
    """Per month with orders: GMV, orders, persons, late rate, mean score of reviewed orders."""
    months = facts.groupBy("ym").agg(F.sum("gmv").cast("decimal(20,2)").alias("gmv"), F.sum("orders").alias("orders"),
                                     _late_rate().alias("late_rate"), _mean_score().alias("avg_score"))
    return months.join(persons.select("ym", "persons"), "ym", "left").select(
        "ym", "gmv", "orders", F.coalesce("persons", F.lit(0)).alias("persons"), "late_rate", "avg_score")


def monthly_orders_calendar(master: DataFrame) -> DataFrame:
    """Orders and GMV for every calendar month between the first and last, empty months as zero."""
    m = master.select(F.trunc(F.to_date("order_purchase_timestamp"), "month").alias("_m"), "total_value")
    per_month = m.groupBy("_m").agg(F.count(F.lit(1)).alias("orders"),
                                    F.sum("total_value").alias("gmv"))
    # one row per calendar month; the span is bounded by the data's date range
    span = m.agg(F.min("_m").alias("_lo"), F.max("_m").alias("_hi")).select(
        F.explode(F.sequence("_lo", "_hi", F.expr("interval 1 month"))).alias("_m"))
    return (span.join(per_month, "_m", "left")
            .select(F.date_format("_m", "yyyy-MM").alias("ym"),
                    F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
                    F.coalesce("gmv", F.lit(0)).cast("decimal(20,2)").alias("gmv")))


def top_months(master: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` months with most orders, ties by month."""
    g = (master.groupBy(month_text("order_purchase_timestamp").alias("ym"))
         .agg(F.count(F.lit(1)).alias("orders"), F.sum("total_value").cast("decimal(20,2)").alias("gmv")))
    order = [F.col("orders").desc(), F.col("ym").asc()]
    top = g.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "ym", "orders", "gmv")


def _ranked_top(df: DataFrame, order, n: int, cols) -> DataFrame:
    top = df.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *cols)


def category_line_counts(items: DataFrame, products: DataFrame, category_names: DataFrame,
                         n: int = 15) -> DataFrame:
    """Top categories by order lines (all orders); lines are counted per product before the join."""
    per_product = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("_lines"))
    cats = product_categories(products, category_names)
    g = (per_product.join(cats, "product_id", "left")
         .groupBy(F.coalesce("category", F.lit("unknown")).alias("category"))
         .agg(F.sum("_lines").alias("lines")))
    return _ranked_top(g, [F.col("lines").desc(), F.col("category").asc()], n, ["category", "lines"])


def with_category(lines: DataFrame, products: DataFrame, category_names: DataFrame) -> DataFrame:
    """Add the English category of each line's product, 'unknown' where there is none."""
    return (lines.join(product_categories(products, category_names), "product_id", "left")
            .withColumn("category", F.coalesce("category", F.lit("unknown"))))


def master_lines(master: DataFrame, items: DataFrame, products: DataFrame,
                 category_names: DataFrame) -> DataFrame:
    """Per (order, product) of valid orders: lines, line value and English category.

    Lines are folded to (order, product) before the product join, which keeps
    the join input small even when one product appears in many orders.
    """
    lines = (items.join(master.select("order_id"), "order_id", "left_semi")
             .groupBy("order_id", "product_id")
             .agg(F.count(F.lit(1)).alias("lines"),
                  F.sum(F.col("price") + F.col("freight_value")).alias("line_value")))
    return with_category(lines, products, category_names)


def category_gmv(master: DataFrame, items: DataFrame, products: DataFrame, category_names: DataFrame,
                 mode: str = "line", n: int = 10) -> DataFrame:
    """GMV per category: sum of line values ('line') or the order total once per line ('order_total')."""
    if mode not in ("line", "order_total"):
        raise ValueError("mode must be 'line' or 'order_total'")
    lines = master_lines(master, items, products, category_names)
    if mode == "order_total":
        lines = (lines.join(master.select("order_id", "total_value"), "order_id", "inner")
                 .withColumn("line_value", F.col("lines") * F.col("total_value")))
    per_order = lines.groupBy("category", "order_id").agg(
        F.sum("lines").alias("lines"), F.sum("line_value").alias("gmv"))
    g = per_order.groupBy("category").agg(
        F.sum("lines").alias("lines"), F.count(F.lit(1)).alias("orders"),
        F.sum("gmv").cast("decimal(20,2)").alias("gmv"))
    return _ranked_top(g, [F.col("gmv").desc(), F.col("category").asc()], n,
                       ["category", "lines", "orders", "gmv"])


def category_price_volume(master: DataFrame, items: DataFrame, products: DataFrame,
                          category_names: DataFrame, min_lines: int = 200, n: int = 15) -> DataFrame:
    """Lines, GMV and mean line value per well-supported category, top ``n`` by GMV."""
    lines = master_lines(master, items, products, category_names)
    per_order = lines.groupBy("category", "order_id").agg(
        F.sum("lines").alias("lines"), F.sum("line_value").alias("gmv"))
    g = (per_order.groupBy("category")
         .agg(F.sum("lines").alias("lines"), F.count(F.lit(1)).alias("orders"),
              F.sum("gmv").cast("decimal(20,2)").alias("gmv"))
         .where(F.col("lines") >= min_lines)
         .withColumn("avg_value", ratio("gmv", "lines")))
    return _ranked_top(g, [F.col("gmv").desc(), F.col("category").asc()], n,
                       ["category", "lines", "orders", "gmv", "avg_value"])


def state_order_counts(facts: DataFrame) -> DataFrame:
    """Valid orders and GMV per customer state with share of orders with a known state."""
    states = facts.where(F.col("customer_state").isNotNull()).groupBy("customer_state").agg(
        F.sum("orders").alias("orders"), F.sum("gmv").cast("decimal(20,2)").alias("gmv"))
    return states.withColumn("share", _share_of_orders())


def payment_type_totals(payments: DataFrame) -> DataFrame:
    """Payment value and rows per payment type over all payment rows."""
    g = payments.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("payments"), F.countDistinct("order_id").alias("orders"),
        F.sum("payment_value").cast("decimal(20,2)").alias("total_value"))
    total = payments.agg(F.sum("payment_value").alias("_all"))
    return g.crossJoin(total).select("payment_type", "payments", "orders", "total_value",
                                     ratio("total_value", "_all").alias("share_value"))


def delivery_stats(master: DataFrame) -> DataFrame:
    """Delivered count, mean and exact median delivery days, late rate over all valid orders."""
    base = master.agg(F.count("delivery_days").alias("delivered"),
                      F.avg("delivery_days").alias("mean_days"),
                      mean_of_flag("is_late").alias("late_rate"))
    med = exact_quantiles(master, "delivery_days", {"median_days": 0.5}).select("median_days")
    return base.crossJoin(med).select("delivered", "mean_days", "median_days", "late_rate")


def histogram(df: DataFrame, value_col: str, lo: float, hi: float, bins: int,
              count_name: str = "orders") -> DataFrame:
    """Equal-width histogram of a clipped column; every bin appears, empty ones with 0."""
    width = (hi - lo) / bins
    x = F.least(F.greatest(F.col(value_col).cast("double"), F.lit(float(lo))), F.lit(float(hi)))
    b = F.least(F.floor((x - F.lit(float(lo))) / F.lit(width)), F.lit(bins - 1)).cast("int")
    counts = df.where(F.col(value_col).isNotNull()).groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("_n"))
    skeleton = df.sparkSession.range(bins).select(F.col("id").cast("int").alias("bin"))
    return (skeleton.join(counts, "bin", "left")
            .select("bin", (F.lit(float(lo)) + F.col("bin") * F.lit(width)).alias("bin_lo"),
                    (F.lit(float(lo)) + F.col("bin") * F.lit(width) + F.lit(width)).alias("bin_hi"),
                    F.coalesce("_n", F.lit(0)).cast("bigint").alias(count_name)))


def delivery_days_histogram(master: DataFrame, lo: float = 0, hi: float = 60, bins: int = 40) -> DataFrame:
    return histogram(master, "delivery_days", lo, hi, bins)


def review_score_distribution(facts: DataFrame) -> DataFrame:
    """Valid orders per review score (0 = no review) with share."""
    return facts.groupBy("review_score").agg(F.sum("orders").alias("orders")).withColumn("share", _share_of_orders())


def score_by_lateness(facts: DataFrame) -> DataFrame:
    """Reviewed valid orders: count, mean score and low-score share for on-time and late."""
    low = F.when(F.col("review_score") <= 2, F.col("orders")).otherwise(0)
    return (facts.where(F.col("review_score") > 0).groupBy("is_late")
            .agg(F.sum("orders").alias("orders"), _mean_score().alias("avg_score"), ratio(F.sum(low), F.sum("orders")).alias("low_share")))


def promo_month_comparison(master: DataFrame, promo_ym: str = PROMO_MONTH) -> DataFrame:
    """The promotion month against all other months; a row for both even if one has no orders."""
    grp = F.when(month_text("order_purchase_timestamp") == promo_ym, "promo").otherwise("normal")
    m = master.withColumn("group", grp).withColumn("_ym", month_text("order_purchase_timestamp"))
    g = m.groupBy("group").agg(
        F.countDistinct("_ym").alias("months"), F.count(F.lit(1)).alias("orders"),
        F.avg(F.col("total_value").cast("double")).alias("aov"),
        (100 * mean_of_flag("is_late")).alias("late_pct"),
        F.avg(F.when(F.col("review_score") > 0, F.col("review_score"))).alias("avg_score"),
        F.countDistinct("customer_unique_id").alias("persons"))
    first = (master.where(F.col("customer_unique_id").isNotNull())
             .groupBy("customer_unique_id").agg(F.min("order_purchase_timestamp").alias("_first"))
             .groupBy(F.when(month_text("_first") == promo_ym, "promo").otherwise("normal").alias("group"))
             .agg(F.count(F.lit(1)).alias("new_persons")))
    groups = master.sparkSession.createDataFrame([("promo",), ("normal",)], "group string")
    return (groups.join(g, "group", "left").join(first, "group", "left")
            .na.fill(0, ["months", "orders", "persons"])
            .select("group", "months", "orders", ratio("orders", "months").alias("orders_per_month"),
                    "aov", "late_pct", "avg_score", "persons",
                    F.coalesce("new_persons", F.lit(0)).cast("bigint").alias("new_persons")))


def approx_delivery_quantiles(master: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Delivery-day quantiles 0.5/0.9/0.99 per state from mergeable sketches (rank error ~1/accuracy)."""
    g = (master.where(F.col("delivery_days").isNotNull() & F.col("customer_state").isNotNull())
         .groupBy("customer_state")
         .agg(F.count(F.lit(1)).alias("orders"),
              F.percentile_approx("delivery_days", [0.5, 0.9, 0.99], accuracy).alias("_q")))
    return g.select("customer_state", "orders", *[F.col("_q")[i].cast("double").alias(n)
                                                  for i, n in enumerate(("q50", "q90", "q99"))])


def state_delivery_quantiles_exact(master: DataFrame) -> DataFrame:
    """Exact delivery-day quantiles per state next to the approximate ones, with the latter's error in ranks."""
    days = master.where(F.col("delivery_days").isNotNull() & F.col("customer_state").isNotNull()).groupBy(
        "customer_state", F.col("delivery_days").cast("bigint").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    # one row per state and number of days: small however many orders there are
    upto = Window.partitionBy("customer_state").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = days.withColumn("last", F.sum("n").over(upto)).withColumn("first", F.col("last") - F.col("n") + 1)
    wanted = approx_delivery_quantiles(master).select("customer_state", "orders", F.explode(F.array(*[
        F.struct(F.lit(p).alias("percent"), F.col(f"q{p}").alias("approx_days")) for p in (50, 90, 99)])).alias("q")).select(
        "customer_state", "orders", "q.*").withColumn("k", F.expr("(percent * orders + 99) div 100"))
    away = F.greatest(F.col("first") - F.col("k"), F.col("k") - F.col("last"), F.lit(0))
    return wanted.join(ranked, "customer_state").groupBy("customer_state", "percent", "orders", "approx_days").agg(
        F.max(F.when(F.col("k").between(F.col("first"), F.col("last")), F.col("day"))).alias("exact_days"),
        F.max(F.when(F.col("day") == F.col("approx_days"), away / F.col("orders"))).alias("rank_error")).select(
        "customer_state", "percent", "orders", "exact_days", "approx_days", "rank_error")


def approx_monthly_persons(master: DataFrame, log_entries: int = 14) -> DataFrame:
    """Distinct persons per month from a theta sketch.

    The sketch keeps up to 2**``log_entries`` hashed ids: months with fewer persons are exact, larger ones are
    estimated within about 1 percent, all in one pass.
    """
    persons = F.theta_sketch_estimate(F.theta_sketch_agg("customer_unique_id", log_entries))
    return (master.groupBy(month_text("order_purchase_timestamp").alias("ym"))
            .agg(F.count(F.lit(1)).alias("orders"), F.coalesce(persons, F.lit(0)).cast("bigint").alias("persons_approx")))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).
# ---------------------------------------------------------------------------

BUSINESS_OVERVIEW_SQL = f"""
WITH m AS ({ORDERS_MASTER_SQL}),
p AS (SELECT customer_unique_id, count(DISTINCT order_id) AS n FROM m WHERE customer_unique_id IS NOT NULL GROUP BY 1),
t AS (SELECT count(*) AS orders, CAST(sum(total_value) AS DECIMAL(20,2)) AS gmv FROM m),
q AS (SELECT count(*) AS persons, count(*) FILTER (WHERE n = 1) AS one_time_persons,
             count(*) FILTER (WHERE n >= 2) AS repeat_persons, coalesce(sum(n) FILTER (WHERE n >= 2), 0) AS repeat_orders FROM p)
SELECT orders, gmv, gmv::DOUBLE / orders AS aov, persons, one_time_persons, repeat_persons,
       repeat_persons::DOUBLE / persons AS repeat_share, repeat_orders,
       repeat_orders::DOUBLE / orders AS repeat_order_share, gmv::DOUBLE / 4.5 AS gmv_usd
FROM t, q
"""

DASHBOARD_KPIS_SQL = f"""
WITH m AS ({ORDERS_MASTER_SQL}),
f AS (SELECT customer_unique_id, count(*) AS f FROM m WHERE customer_unique_id IS NOT NULL GROUP BY 1)
SELECT CAST(sum(total_value) AS DECIMAL(20,2)) AS gmv, count(*) AS orders,
       (SELECT count(*) FROM f) AS persons, sum(total_value)::DOUBLE / count(*) AS aov,
       100.0 * (SELECT count(*) FILTER (WHERE f >= 2) FROM f) / (SELECT count(*) FROM f) AS repeat_rate_pct,
       avg(delivery_days) AS avg_delivery_days, 100.0 * avg(is_late::INT) AS late_rate_pct,
       avg(review_score) FILTER (WHERE review_score > 0) AS avg_score,
       strftime(min(order_purchase_timestamp), '%Y-%m') AS first_month,
       strftime(max(order_purchase_timestamp), '%Y-%m') AS last_month
FROM m
"""

RAW_KPIS_SQL = """
WITH v AS (SELECT order_id, sum(price) + sum(freight_value) AS order_value FROM order_items GROUP BY 1),
o AS (SELECT s.*, v.order_value,
        order_status = 'delivered' AND order_purchase_timestamp IS NOT NULL
          AND order_delivered_customer_date IS NOT NULL AND order_estimated_delivery_date IS NOT NULL AS timed,
        floor((epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp)) / 86400000000) AS days,
        floor((epoch_us(order_delivered_customer_date) - epoch_us(order_estimated_delivery_date)) / 86400000000) > 0 AS overdue
      FROM shop_orders s LEFT JOIN v USING (order_id))
SELECT count(*) AS orders, (SELECT count(DISTINCT customer_id) FROM customers) AS customer_ids,
       CAST(sum(order_value) AS DECIMAL(20,2)) AS gmv_all,
       count(*) FILTER (WHERE order_status = 'delivered') AS delivered_orders,
       CAST(sum(order_value) FILTER (WHERE order_status = 'delivered') AS DECIMAL(20,2)) AS gmv_delivered,
       sum(order_value)::DOUBLE / count(*) AS aov_all,
       (sum(order_value) FILTER (WHERE order_status = 'delivered'))::DOUBLE
         / count(*) FILTER (WHERE order_status = 'delivered') AS aov_delivered,
       avg(days) FILTER (WHERE timed) AS avg_delivery_days,
       avg(overdue::INT) FILTER (WHERE timed) AS overdue_rate,
       1 - avg(overdue::INT) FILTER (WHERE timed) AS on_time_rate,
       avg((order_status = 'canceled')::INT) AS cancel_rate,
       (SELECT avg(review_score) FROM order_reviews) AS avg_score
FROM o
"""

ORDER_STATUS_DISTRIBUTION_SQL = """
SELECT order_status, count(*) AS orders, count(*)::DOUBLE / (SELECT count(*) FROM shop_orders) AS share
FROM shop_orders GROUP BY order_status
"""

MONTHLY_TREND_SQL = f"""
SELECT strftime(order_purchase_timestamp, '%Y-%m') AS ym, CAST(sum(total_value) AS DECIMAL(20,2)) AS gmv,
       count(*) AS orders, count(DISTINCT customer_unique_id) AS persons, avg(is_late::INT) AS late_rate,
       avg(review_score) FILTER (WHERE review_score > 0) AS avg_score
FROM ({ORDERS_MASTER_SQL}) m GROUP BY 1
"""

MONTHLY_ORDERS_CALENDAR_SQL = f"""
WITH m AS (SELECT date_trunc('month', order_purchase_timestamp) AS mth, total_value FROM ({ORDERS_MASTER_SQL}) x),
s AS (SELECT unnest(generate_series(min(mth), max(mth), INTERVAL 1 MONTH)) AS mth FROM m),
g AS (SELECT mth, count(*) AS orders, sum(total_value) AS gmv FROM m GROUP BY 1)
SELECT strftime(s.mth, '%Y-%m') AS ym, coalesce(g.orders, 0) AS orders,
       CAST(coalesce(g.gmv, 0) AS DECIMAL(20,2)) AS gmv
FROM s LEFT JOIN g USING (mth)
"""

TOP_MONTHS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY orders DESC, ym) AS INTEGER) AS rank, ym, orders, gmv FROM (
  SELECT strftime(order_purchase_timestamp, '%Y-%m') AS ym, count(*) AS orders,
         CAST(sum(total_value) AS DECIMAL(20,2)) AS gmv
  FROM ({ORDERS_MASTER_SQL}) m GROUP BY 1) g
QUALIFY rank <= 5
"""

CATEGORY_LINE_COUNTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY lines DESC, category) AS INTEGER) AS rank, category, lines FROM (
  SELECT coalesce(t.product_category_name_english, 'unknown') AS category, count(*) AS lines
  FROM order_items i LEFT JOIN products p ON p.product_id = i.product_id
  LEFT JOIN category_names t ON t.product_category_name = p.product_category_name
  GROUP BY 1) g
QUALIFY rank <= 15
"""

CATEGORY_GMV_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY gmv DESC, category) AS INTEGER) AS rank, category, lines, orders, gmv FROM (
  SELECT category, count(*) AS lines, count(DISTINCT order_id) AS orders,
         CAST(sum(price + freight_value) AS DECIMAL(20,2)) AS gmv
  FROM ({MASTER_LINES_SQL}) l GROUP BY 1) g
QUALIFY rank <= 10
"""

CATEGORY_PRICE_VOLUME_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY gmv DESC, category) AS INTEGER) AS rank, category, lines, orders, gmv,
       gmv::DOUBLE / lines AS avg_value FROM (
  SELECT category, count(*) AS lines, count(DISTINCT order_id) AS orders,
         CAST(sum(price + freight_value) AS DECIMAL(20,2)) AS gmv
  FROM ({MASTER_LINES_SQL}) l GROUP BY 1 HAVING count(*) >= 200) g
QUALIFY rank <= 15
"""

STATE_ORDER_COUNTS_SQL = f"""
WITH m AS (SELECT * FROM ({ORDERS_MASTER_SQL}) x WHERE customer_state IS NOT NULL)
SELECT customer_state, count(*) AS orders, CAST(sum(total_value) AS DECIMAL(20,2)) AS gmv,
       count(*)::DOUBLE / (SELECT count(*) FROM m) AS share
FROM m GROUP BY 1
"""

PAYMENT_TYPE_TOTALS_SQL = """
SELECT payment_type, count(*) AS payments, count(DISTINCT order_id) AS orders,
       CAST(sum(payment_value) AS DECIMAL(20,2)) AS total_value,
       sum(payment_value)::DOUBLE / (SELECT sum(payment_value) FROM order_payments)::DOUBLE AS share_value
FROM order_payments GROUP BY 1
"""

DELIVERY_STATS_SQL = f"""
SELECT count(delivery_days) AS delivered, avg(delivery_days) AS mean_days,
       quantile_cont(delivery_days, 0.5) AS median_days, avg(is_late::INT) AS late_rate
FROM ({ORDERS_MASTER_SQL}) m
"""

DELIVERY_DAYS_HISTOGRAM_SQL = f"""
WITH b AS (
  SELECT CAST(least(floor((least(greatest(delivery_days, 0), 60) - 0) / 1.5), 39) AS INTEGER) AS bin, count(*) AS n
  FROM ({ORDERS_MASTER_SQL}) m WHERE delivery_days IS NOT NULL GROUP BY 1)
SELECT CAST(r.bin AS INTEGER) AS bin, r.bin * 1.5 AS bin_lo, r.bin * 1.5 + 1.5 AS bin_hi, coalesce(b.n, 0) AS orders
FROM (SELECT unnest(range(40)) AS bin) r LEFT JOIN b ON b.bin = r.bin
"""

REVIEW_SCORE_DISTRIBUTION_SQL = f"""
WITH m AS ({ORDERS_MASTER_SQL})
SELECT review_score, count(*) AS orders, count(*)::DOUBLE / (SELECT count(*) FROM m) AS share FROM m GROUP BY 1
"""

SCORE_BY_LATENESS_SQL = f"""
SELECT is_late, count(*) AS orders, avg(review_score) AS avg_score, avg((review_score <= 2)::INT) AS low_share
FROM ({ORDERS_MASTER_SQL}) m WHERE review_score > 0 GROUP BY 1
"""

PROMO_MONTH_COMPARISON_SQL = f"""
WITH m AS (SELECT *, strftime(order_purchase_timestamp, '%Y-%m') AS ym,
                  CASE WHEN strftime(order_purchase_timestamp, '%Y-%m') = '2017-11' THEN 'promo' ELSE 'normal' END AS grp
           FROM ({ORDERS_MASTER_SQL}) x),
f AS (SELECT CASE WHEN strftime(min(order_purchase_timestamp), '%Y-%m') = '2017-11' THEN 'promo' ELSE 'normal' END AS grp
      FROM m WHERE customer_unique_id IS NOT NULL GROUP BY customer_unique_id),
nf AS (SELECT grp, count(*) AS new_persons FROM f GROUP BY 1)
SELECT m.grp AS "group", count(DISTINCT ym) AS months, count(*) AS orders,
       count(*)::DOUBLE / count(DISTINCT ym) AS orders_per_month, avg(total_value::DOUBLE) AS aov,
       100.0 * avg(is_late::INT) AS late_pct, avg(review_score) FILTER (WHERE review_score > 0) AS avg_score,
       count(DISTINCT customer_unique_id) AS persons, coalesce(max(nf.new_persons), 0) AS new_persons
FROM m LEFT JOIN nf ON nf.grp = m.grp GROUP BY m.grp
"""
