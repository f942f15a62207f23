"""Order-dependent aggregates without single-task windows.

Running totals along a sort order are the core of rank tests, ROC-AUC,
average precision, top-k capture and stratified splits.  A plain
``Window.orderBy`` without a partition sends every row to one task, and a
window partitioned by a skewed key (a stage holding most persons) does the
same for that key.  Here the sort key is cut into range buckets from an
approximate quantile sketch; only per-bucket totals (groups x buckets rows)
go through a small window, and rows are then ranked inside their bucket.
Equal keys always land in the same bucket, so results are exact; a key that
very many rows share has a bucket of its own, cut again along the tie-breakers.

Quantiles need no full order: a sketch brackets each wanted rank, rows outside
the brackets are only counted, and just the values inside are put in order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 256
SLOTS = 4096            # ids drawn to cut rows with equal keys, one per hash slot
ACCURACY = 10_000       # a quantile sketch misses a rank by at most one row in so many
SORTED_WHOLE = 30_000   # groups up to this size are put in order as they are


def _range_buckets(df: DataFrame, key: str, group_cols: Sequence[str], buckets: int) -> DataFrame:
    """Attach ``_bucket``, which grows with the key; a key that equals a cut point has an odd bucket of its own."""
    if buckets <= 1:
        return df.withColumn("_bucket", F.lit(0))
    probs = [i / buckets for i in range(1, buckets)]
    cuts_agg = F.percentile_approx(F.col(key), probs, max(ACCURACY, 20 * buckets)).alias("_cuts")
    if group_cols:
        joined = df.join(df.groupBy(*group_cols).agg(cuts_agg), list(group_cols), "left")
    else:
        # one row holding buckets-1 numbers: a proven size bound, safe to broadcast
        joined = df.crossJoin(F.broadcast(df.agg(cuts_agg)))
    below = F.size(F.filter("_cuts", lambda c: c < F.col(key)))
    return joined.withColumn("_bucket", F.coalesce(2 * below + F.array_contains("_cuts", F.col(key)).cast("int"), F.lit(0))).drop("_cuts")


def _cut_ties(df: DataFrame, tiebreak_cols: Sequence[str], buckets: int) -> DataFrame:
    """Attach ``_part``, which grows with the tie-breakers among rows that share one key, and is 0 for all others."""
    tie, draw = F.struct(*tiebreak_cols), F.xxhash64(*tiebreak_cols)
    drawn = (df.where(F.col("_bucket") % 2 == 1).groupBy(F.pmod(draw, F.lit(SLOTS)).alias("_slot"))
             .agg(F.min_by(tie, draw).alias("_tie")))
    # one row with at most ``buckets`` of the ``SLOTS`` drawn ids: a proven size bound, safe to broadcast
    cuts = drawn.agg(F.array_sort(F.collect_list("_tie")).alias("_all")).select(
        F.filter("_all", lambda _, at: at % (SLOTS // buckets) == 0).alias("_ties"))
    part = F.size(F.filter("_ties", lambda t: t < tie))
    return df.crossJoin(F.broadcast(cuts)).withColumn("_part", F.when(F.col("_bucket") % 2 == 1, part).otherwise(0)).drop("_ties")


def running_totals(df: DataFrame, order_col: str, weight_cols: Sequence[str],
                   group_cols: Sequence[str] = (), tiebreak_cols: Sequence[str] = (),
                   descending: bool = False, buckets: int = DEFAULT_BUCKETS,
                   bucket_col: str | None = None) -> DataFrame:
    """Add ``cum_<w>``: the running sum of each weight up to and including the row.

    Rows are ordered by ``order_col`` (descending only for numbers), then by
    ``tiebreak_cols`` ascending, within each group.  The caller makes the order
    total, either by collapsing to one row per key or by giving tie-breakers.
    ``bucket_col``, when given, replaces the sketch-based range buckets; it must
    never decrease along the order (for example the day of a timestamp key).
    """
    key = "_key"
    base = df.withColumn(key, -F.col(order_col) if descending else F.col(order_col))
    if bucket_col is not None:
        bucketed = base.withColumn("_bucket", F.col(bucket_col))
    else:
        bucketed = _range_buckets(base.withColumn(key, F.col(key).cast("double")), key, group_cols, buckets)
    if tiebreak_cols and bucket_col is None and buckets > 1:
        bucketed = _cut_ties(bucketed, tiebreak_cols, buckets)
    else:
        bucketed = bucketed.withColumn("_part", F.lit(0))

    gb = list(group_cols) + ["_bucket", "_part"]
    per_bucket = bucketed.groupBy(*gb).agg(*[F.sum(w).alias(f"_bt_{w}") for w in weight_cols])
    w_buckets = (Window.partitionBy(*group_cols) if group_cols else Window.partitionBy()) \
        .orderBy("_bucket", "_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(*gb, *[
        F.coalesce(F.sum(f"_bt_{w}").over(w_buckets), F.lit(0)).alias(f"_off_{w}") for w in weight_cols])

    w_rows = (Window.partitionBy(*gb).orderBy(F.col(key), *[F.col(c) for c in tiebreak_cols])
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    out = bucketed.join(offsets, gb, "left")
    for w in weight_cols:
        out = out.withColumn(f"cum_{w}", F.col(f"_off_{w}") + F.sum(w).over(w_rows))
    return out.drop(key, "_bucket", "_part", *[f"_off_{w}" for w in weight_cols])


def exact_quantiles(df: DataFrame, value_col: str, probs: dict[str, float], group_cols: Sequence[str] = ()) -> DataFrame:
    """Exact quantiles with linear interpolation (the median averages the two middle values).

    Returns one row per group (one row with ``n`` = 0 and nulls for empty input without groups) with ``n`` (non-null
    values) and one double column per entry of ``probs``.  A first pass sketches each group; in the second, values that
    cannot be the wanted ones are folded into one count for each gap between the brackets before anything is shuffled.
    Groups are those of a report, few enough that their sketches fit into every task; each may hold any number of rows.
    """
    rows = df.select(*group_cols, F.col(value_col).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    edges = [edge for p in probs.values() for edge in (max(0.0, p - 3 / ACCURACY), min(1.0, p + 3 / ACCURACY))]
    sketch = [F.count(F.lit(1)).alias("_rows"), F.percentile_approx("_v", edges, ACCURACY).alias("_edges")]
    # broadcast, as a join by group would gather all rows of a group in one task
    marked = (rows.join(F.broadcast(rows.groupBy(*group_cols).agg(*sketch)), list(group_cols), "left") if group_cols
              else rows.crossJoin(F.broadcast(rows.agg(*sketch))))
    inside = F.coalesce(F.col("_rows"), F.lit(0)) <= SORTED_WHOLE
    for at in range(0, len(edges), 2):
        inside |= F.col("_v").between(F.col("_edges")[at], F.col("_edges")[at + 1])
    edge_below = F.coalesce(F.array_max(F.filter("_edges", lambda e: e < F.col("_v"))), F.lit(float("-inf")))
    counted = marked.groupBy(*group_cols, F.when(inside, F.col("_v")).otherwise(edge_below).alias("_at"), (~inside).alias("_gap")).agg(
        F.count(F.lit(1)).alias("_n"))

    group = Window.partitionBy(*group_cols)
    ranked = counted.select("*", F.sum("_n").over(group).alias("n"), F.sum("_n").over(
        group.orderBy("_at", "_gap").rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_upto"))
    value = lambda rank: F.max(F.when((F.col("_upto") - F.col("_n") <= rank) & (rank < F.col("_upto")), F.col("_at")))
    found = []
    for name, p in probs.items():
        rank = F.lit(p) * (F.col("n") - 1)
        found += [value(F.floor(rank)).alias(f"_lo_{name}"), value(F.ceil(rank)).alias(f"_hi_{name}"),
                  F.max(rank - F.floor(rank)).alias(f"_fr_{name}")]
    if group_cols:
        res = ranked.groupBy(*group_cols, "n").agg(*found)
    else:
        res = ranked.agg(F.coalesce(F.max("n"), F.lit(0)).alias("n"), *found)
    between = lambda name: F.col(f"_lo_{name}") + F.col(f"_fr_{name}") * (F.col(f"_hi_{name}") - F.col(f"_lo_{name}"))
    return res.select(*group_cols, "n", *[between(name).alias(name) for name in probs])


def dense_rank_limit(df: DataFrame, order: Sequence[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """Top ``n`` rows by a total order, numbered 1..n (a top-k report; the limit is the feature)."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
