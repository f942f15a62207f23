"""The monthly retention campaign: who could be scored on a day, with what was known by then, and who came back.

A person's window opens with the first purchase and closes ``days`` + 1 times 24 hours later.  On a campaign day, persons
whose window has closed are the lessons, and those whose window is open and who have not bought again are the candidates.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import floor_days, month_text, ratio
from .master import ORDERS_MASTER_SQL
from .ordered import running_totals
from .propensity import purchase_windows
from .stats import chi_square

ID = "customer_unique_id"


def first_purchases(master: DataFrame, segments: DataFrame, items: DataFrame, products: DataFrame, category_names: DataFrame,
                    reviews: DataFrame, days: int = 30) -> DataFrame:
    """Purchase windows with the first order's delivery time and its reviews per day, so that any day's view can be taken."""
    windows = purchase_windows(master, segments, items, products, category_names, days)
    delivered = master.select(F.col("order_id").alias("first_order_id"), F.col("order_delivered_customer_date").alias("delivered_ts"))
    by_day = (reviews.groupBy("order_id", F.col("review_creation_date").alias("created"))
              .agg(F.sum("review_score").alias("total"), F.count("review_score").alias("n"))
              .groupBy(F.col("order_id").alias("first_order_id")).agg(F.collect_list(F.struct("created", "total", "n")).alias("reviews")))
    return windows.drop("first_score").join(delivered, "first_order_id", "left").join(by_day, "first_order_id", "left")


def known_on(purchases: DataFrame, day: dt.date, days: int = 30) -> DataFrame:
    """Persons whose first order was delivered before ``day``, with ``first_score`` from the reviews written before it.

    ``closed`` tells lessons from candidates; persons who are neither (they already bought again) are left out.
    """
    now = F.lit(dt.datetime.combine(day, dt.time())).cast("timestamp_ntz")
    seen = F.filter("reviews", lambda r: r["created"] < now)
    total = lambda field: F.aggregate(seen, F.lit(0).cast("long"), lambda all_, r: all_ + r[field])
    score = F.coalesce(F.floor(F.try_divide(total("total"), total("n"))), F.lit(0)).cast("int")
    closed = F.col("first_ts") + F.expr(f"INTERVAL '{days + 1}' DAY") <= now
    return (purchases.where((F.col("delivered_ts") < now) & (F.col("first_ts") < now))
            .select(ID, "first_value", score.alias("first_score"), "first_late", "first_delivery_days", "first_month", "state",
                    "first_category", "promise_gap", "label_window", closed.alias("closed"), "second_ts")
            .where(F.col("closed") | F.col("second_ts").isNull() | (F.col("second_ts") >= now)).drop("second_ts"))


def campaign_days(first: dt.date, last_purchase: dt.datetime | None, days: int = 30) -> list[dt.date]:
    """Month starts from ``first`` on whose candidates' windows have all closed by the last purchase."""
    out, day = [], first
    while last_purchase and dt.datetime.combine(day, dt.time()) + dt.timedelta(days=days + 1) <= last_purchase:
        out.append(day)
        day = (day.replace(day=1) + dt.timedelta(days=32)).replace(day=1)
    return out


def audiences(scores: DataFrame, share: Column | float = 0.1) -> DataFrame:
    """Per ``round_start``, the ``share`` of candidates with the highest scores, ties by id, ranked from 1."""
    ranked = running_totals(scores.withColumn("_one", F.lit(1)), "score", ["_one"], ["round_start"], [ID], descending=True, buckets=32)
    sizes = scores.groupBy("round_start").agg(F.floor(F.count(F.lit(1)) * share).alias("_size"))
    return (ranked.join(sizes, "round_start").where(F.col("cum__one") <= F.col("_size"))
            .select("round_start", F.col("cum__one").cast("bigint").alias("rank"), ID, "score"))


def experiment_group(experiment: str) -> Column:
    """'treated' or 'control', drawn from the person's id and the experiment's name, so that reruns and other jobs agree."""
    digest = F.sha2(F.concat(F.lit(f"{experiment}:"), F.col(ID)).cast("binary"), 256)
    return F.when(F.conv(F.substring(digest, 2, 1), 16, 10).cast("int") % 2 == 0, "treated").otherwise("control")


def experiment_persons(master: DataFrame, windows: DataFrame, experiment: str, days: int = 30) -> DataFrame:
    """Per person of ``purchase_windows``: group, first purchase, whether the person came back, and the value bought within ``days``."""
    orders = master.select(ID, "order_id", "order_purchase_timestamp", "total_value")
    later = (orders.join(windows.select(ID, "first_order_id", "first_ts"), ID)
             .where((F.col("order_id") != F.col("first_order_id")) & (floor_days("order_purchase_timestamp", "first_ts") <= days))
             .groupBy(ID).agg(F.sum("total_value").alias("later_value")))
    return windows.join(later, ID, "left").select(
        ID, experiment_group(experiment).alias("group"), "first_ts", "window_ok", "label_window",
        F.coalesce("later_value", F.lit(0)).cast("decimal(20,2)").alias("later_value"))


def retention_experiment(persons: DataFrame, cost: float = 1.0, left_out: Sequence[str] = ("2017-10", "2017-11")) -> DataFrame:
    """Per month of first purchase, and for 'all': do treated persons come back more often, and does it pay?

    Only persons whose window has closed count.  First purchases in the months ``left_out`` do not, as their windows touch
    the promotion.  ``extra_gmv`` is what treated persons bought beyond what as many persons of the control group
    would have; ``roi`` sets it against ``cost`` per treated person.
    """
    ym = month_text("first_ts")
    treated, back = F.col("group") == "treated", F.col("label_window") == 1
    value = lambda who: F.coalesce(F.sum(F.when(who, F.col("later_value"))), F.lit(0)).cast("double")
    sums = (persons.where(F.col("window_ok") & ~ym.isin(*left_out)).withColumn("ym", F.explode(F.array(ym, F.lit("all"))))
            .groupBy("ym").agg(
        F.count_if(treated).alias("treated"), F.count_if(~treated).alias("control"), F.count_if(treated & back).alias("treated_back"),
        F.count_if(~treated & back).alias("control_back"), value(treated).alias("treated_value"), value(~treated).alias("control_value")))
    cells = sums.select("ym", F.inline(F.array(*[
        F.struct(F.lit(group).alias("group"), F.lit(came).alias("back"),
                 (F.col(f"{group}_back") if came else F.col(group) - F.col(f"{group}_back")).alias("n"))
        for group in ("treated", "control") for came in (True, False)])))
    test = chi_square(cells, "group", "back", "n", ["ym"]).select("ym", F.col("p").alias("_p"))
    all_back = F.col("treated_back") + F.col("control_back")
    complete = (F.col("treated") > 0) & (F.col("control") > 0) & (all_back > 0) & (all_back < F.col("treated") + F.col("control"))
    extra = F.col("treated_value") - F.try_divide(F.col("treated") * F.col("control_value"), F.col("control"))
    return (sums.join(test, "ym").withColumn("extra_gmv", extra)
            .withColumn("roi", F.try_divide("extra_gmv", F.col("treated") * F.lit(float(cost))))
            .select("ym", "treated", "control", ratio("treated_back", "treated").alias("treated_rate"), ratio("control_back", "control").alias("control_rate"),
                    F.when(complete, F.col("_p")).alias("p"), "extra_gmv", "roi", (F.col("roi") > 1).alias("keep")))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect): the counts of every round.
# ---------------------------------------------------------------------------

_CAMPAIGN_ROUNDS_TEMPLATE = """
WITH m AS ({master}),
o AS (SELECT *, row_number() OVER (PARTITION BY customer_unique_id ORDER BY order_purchase_timestamp, order_id) AS k
      FROM m WHERE customer_unique_id IS NOT NULL),
f AS (SELECT a.customer_unique_id, a.order_purchase_timestamp AS first_ts, a.order_delivered_customer_date AS delivered,
             b.order_purchase_timestamp AS second_ts FROM o a LEFT JOIN o b ON b.customer_unique_id = a.customer_unique_id AND b.k = 2 WHERE a.k = 1),
p AS (SELECT *, second_ts IS NOT NULL AND second_ts < first_ts + INTERVAL 31 DAY AS back FROM f),
d AS (SELECT CAST(unnest(generate_series(TIMESTAMP '2017-02-01', max(order_purchase_timestamp) - INTERVAL 31 DAY, INTERVAL 1 MONTH)) AS TIMESTAMP) AS d FROM m),
c AS (SELECT d, count(*) FILTER (WHERE closed) AS train_rows, count(*) FILTER (WHERE closed AND back) AS train_positives,
             count(*) FILTER (WHERE open) AS scored, count(*) FILTER (WHERE open AND back) AS returned
      FROM (SELECT d, back, delivered < d AND first_ts + INTERVAL 31 DAY <= d AS closed,
                   delivered < d AND first_ts < d AND first_ts + INTERVAL 31 DAY > d AND (second_ts IS NULL OR second_ts >= d) AS open
            FROM d LEFT JOIN p ON true) x GROUP BY d)
SELECT CAST(d AS DATE), train_rows, train_positives, scored,
       CASE WHEN train_positives > 0 AND train_positives < train_rows THEN scored // 10 ELSE 0 END AS audience, returned FROM c ORDER BY d
"""

CAMPAIGN_ROUNDS_SQL = _CAMPAIGN_ROUNDS_TEMPLATE.format(master=ORDERS_MASTER_SQL)

#: The 30-day coupon experiment at a cost of 1, without the p-value.
RETENTION_EXPERIMENT_SQL = f"""
WITH o AS (SELECT *, row_number() OVER w AS k, first_value(order_purchase_timestamp) OVER w AS first_ts FROM ({ORDERS_MASTER_SQL}) m
           WHERE customer_unique_id IS NOT NULL WINDOW w AS (PARTITION BY customer_unique_id ORDER BY order_purchase_timestamp, order_id)),
p AS (SELECT strftime(first_ts, '%Y-%m') AS ym, ('0x' || sha256('coupon_30:' || customer_unique_id)[:2])::INT % 2 = 0 AS treated,
             count(*) FILTER (k > 1 AND order_purchase_timestamp < first_ts + INTERVAL 31 DAY) > 0 AS back,
             coalesce(sum(total_value) FILTER (k > 1 AND order_purchase_timestamp < first_ts + INTERVAL 31 DAY), 0)::DOUBLE AS value
      FROM o WHERE first_ts + INTERVAL 30 DAY <= (SELECT max(order_purchase_timestamp) FROM ({ORDERS_MASTER_SQL}) e)
      GROUP BY customer_unique_id, first_ts),
s AS (SELECT coalesce(ym, 'all') AS ym, count(*) FILTER (treated) AS treated, count(*) FILTER (NOT treated) AS control,
             avg(back::INT) FILTER (treated) AS treated_rate, avg(back::INT) FILTER (NOT treated) AS control_rate,
             coalesce(sum(value) FILTER (treated), 0) - count(*) FILTER (treated) * coalesce(sum(value) FILTER (NOT treated), 0)
             / nullif(count(*) FILTER (NOT treated), 0) AS extra_gmv
      FROM p WHERE ym NOT IN ('2017-10', '2017-11') GROUP BY GROUPING SETS ((ym), ()) HAVING count(*) > 0)
SELECT *, extra_gmv / nullif(treated, 0) AS roi, extra_gmv / nullif(treated, 0) > 1 AS keep FROM s
"""
