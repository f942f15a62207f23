"""Mine hard negatives: for an anchor and a row like it, the rows of other labels that score almost as high.

Rows are dealt into shelves, and every shelf meets every block of anchors in one task.  A shelf keeps its vectors in
buckets of similar length, longest first, each with one sorted list of values per coordinate.  The score that a row must still reach
says how far its direction may be from the anchor's, and so which values the anchor's largest coordinates allow.  Only
rows inside all of these ranges are scored, and the search of a shelf ends at the first bucket that is too short.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .components import stored
from .texts import quoted

BUCKET = 1024  # vectors in a bucket
FOCUS = 3      # coordinates of the anchor whose ranges are used
LIMIT = 1 << 62


class LengthBuckets:
    """Whole-number vectors in buckets of similar length with sorted coordinate lists."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        lengths = np.linalg.norm(vectors.astype(float), axis=1)
        order = np.argsort(-lengths, kind="stable")
        exact = not len(order) or lengths[order[0]] < 2 ** 25  # then doubles hold every score without rounding
        self.buckets = []
        for at in range(0, len(order), BUCKET):
            rows = order[at:at + BUCKET]
            unit = vectors[rows] / np.maximum(lengths[rows], 1)[:, None]
            lists = np.argsort(unit, axis=0)
            self.buckets.append((lengths[rows[0]], ids[rows], labels[rows], vectors[rows].astype(float if exact else np.int64),
                                 unit, lists, np.take_along_axis(unit, lists, axis=0)))

    def search(self, own: int, label: int, vector: np.ndarray, same_label: bool, ranges: list[tuple[int, int]], k: int) -> list[tuple]:
        """For each range of scores the ``k`` best (scores, ids) in it, without the id ``own``; equal scores go to smaller ids."""
        length = float(np.linalg.norm(vector.astype(float)))
        direction = vector / max(length, 1)
        focus = np.argsort(-np.abs(direction))[:FOCUS]
        least = [low for low, _ in ranges]
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(ranges)
        for longest, ids, labels, vectors, unit, lists, values in self.buckets:
            wanted = min(least)
            if wanted > length * longest * (1 + 1e-9) + 0.5:
                break
            rows = slice(None)
            if wanted > 0:
                rows = self._feasible(direction, focus, wanted / (length * longest) - 1e-9, unit, lists, values)
            scores = (vectors[rows] @ vector.astype(vectors.dtype)).astype(np.int64)
            good = (scores >= wanted) & ((labels[rows] == label) == same_label) & (ids[rows] != own)
            scores, found = scores[good], ids[rows][good]
            for n, (_, high) in enumerate(ranges):
                inside = (scores >= least[n]) & (scores <= high)
                if inside.any():
                    both, names = np.concatenate([best[n][0], scores[inside]]), np.concatenate([best[n][1], found[inside]])
                    top = np.lexsort((names, -both))[:k]
                    best[n] = both[top], names[top]
                    if len(top) == k:
                        least[n] = int(both[top[-1]])
        return best

    @staticmethod
    def _feasible(direction: np.ndarray, focus: np.ndarray, cosine: float, unit: np.ndarray, lists: np.ndarray, values: np.ndarray) -> np.ndarray | slice:
        """Rows whose values at the anchor's focus coordinates allow an angle with at least this cosine."""
        at = direction[focus]
        cosine = min(cosine, 1.0)
        away = np.sqrt(np.maximum((1 - at ** 2) * (1 - cosine ** 2), 0)) + 1e-9
        low = np.where(at <= -cosine, -2, at * cosine - away)
        high = np.where(at >= cosine, 2, at * cosine + away)
        spans = [(np.searchsorted(values[:, f], a), np.searchsorted(values[:, f], b, "right")) for f, a, b in zip(focus, low, high)]
        first = min(range(len(focus)), key=lambda n: spans[n][1] - spans[n][0])
        begin, end = spans[first]
        if 2 * (end - begin) > len(unit):  # scoring the bucket as a whole costs less than picking most of it
            return slice(None)
        rows = lists[begin:end, focus[first]]
        near = unit[rows[:, None], focus]
        return rows[((near >= low) & (near <= high)).all(axis=1)]


def labelled_vectors(table: DataFrame, scale: int, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """(id, label, vector) with components floor(``scale`` * x); ids and labels are whole numbers.

    Rows with a null id, label or vector, or with a null or non-finite component, are left out.  Of rows that repeat an
    id, the one with the smallest label, then the smallest vector, counts.
    """
    values = F.col(quoted(vector))
    bad = F.exists(values, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = table.where(values.isNotNull() & ~bad & F.col(quoted(vec_id)).isNotNull() & F.col(quoted(label)).isNotNull()).select(
        F.col(quoted(vec_id)).cast("long").alias("id"), F.col(quoted(label)).cast("long").alias("label"),
        F.transform(values, lambda x: F.floor(x.cast("double") * scale)).alias("vector"))
    return rows.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("one")).select("id", "one.*")


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows; missing components count as 0."""
    out = np.zeros((len(column), width), np.int64)
    sizes = pc.list_value_length(column).to_numpy()
    out[np.arange(width) < sizes[:, None]] = pc.list_flatten(column).to_numpy()
    return out


def best_matches(vectors: DataFrame, anchors: DataFrame, same_label: bool, k: int, shelf: int = 8192, block: int = 4096) -> DataFrame:
    """(anchor_id, target, rank, vec_id, score): the ``k`` best rows of the anchor's label, or of others, for each of its score ranges.

    ``anchors`` has the columns of ``vectors`` and ``ranges``, an array of (target, low, high) with a name for each range.
    Every anchor meets every row, ``block`` anchors and ``shelf`` rows at a time, so no task grows with the tables.
    """
    shelves, blocks = max(1, math.ceil(vectors.count() / shelf)), max(1, math.ceil(anchors.count() / block))
    tasks = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    part = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    left = vectors.select(part(shelves).alias("shelf"), every(blocks).alias("block"), "id", "label", "vector")
    right = anchors.select(every(shelves).alias("shelf"), part(blocks).alias("block"),
                           F.col("id").alias("own"), F.col("label").alias("own_label"), F.col("vector").alias("direction"), "ranges")

    def search(rows: pa.Table, wanted: pa.Table) -> pa.Table:
        found = []
        if rows.num_rows and wanted.num_rows:
            width = max(1, *(pc.max(pc.list_value_length(c)).as_py() for c in (rows.column("vector"), wanted.column("direction"))))
            held = LengthBuckets(rows.column("id").to_numpy(), rows.column("label").to_numpy(), _matrix(rows.column("vector"), width))
            for own, label, vector, ranges in zip(wanted.column("own").to_pylist(), wanted.column("own_label").to_pylist(),
                                                  _matrix(wanted.column("direction"), width), wanted.column("ranges").to_pylist()):
                best = held.search(own, label, vector, same_label, [(r["low"], r["high"]) for r in ranges], k) if ranges else []
                found += [(np.full(len(ids), own), np.full(len(ids), r["target"]), ids, scores) for r, (scores, ids) in zip(ranges, best)]
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * 4
        return pa.table(dict(zip(("anchor_id", "target", "vec_id", "score"), columns)))

    cells = [t.repartition(tasks, "shelf", "block").groupBy("shelf", "block") for t in (left, right)]
    found = cells[0].cogroup(cells[1]).applyInArrow(search, "anchor_id bigint, target bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("anchor_id", "target").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("anchor_id", "target", "rank", "vec_id", "score")


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least: int = 80, most: int = 100) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for each anchor and each of its positives.

    ``vectors`` comes from ``labelled_vectors``, and ``is_anchor`` is a condition on its columns.  Scores are inner products; higher ones come first, then
    smaller ids.  An anchor's positives are its best ``positives`` other rows of the same label.  The negatives of a
    positive are the best ``negatives`` rows of other labels whose score is ``least`` to ``most`` percent of the
    positive's; a negative score therefore has none.  Anchors without positives, and positives without negatives, give no rows.
    """
    vectors = stored(vectors)
    anchors = vectors.where(is_anchor)
    whole = F.array(F.struct(F.lit(0).cast("long").alias("target"), F.lit(-LIMIT).alias("low"), F.lit(LIMIT).alias("high")))
    near = stored(best_matches(vectors, anchors.withColumn("ranges", whole), True, positives))
    low, high = F.col("score") * least, F.col("score") * most
    limits = F.struct(F.col("vec_id").alias("target"), ((low + F.pmod(-low, F.lit(100))) / 100).cast("long").alias("low"),
                      ((high - F.pmod(high, F.lit(100))) / 100).cast("long").alias("high"))
    ranges = near.select(F.col("anchor_id").alias("id"), limits.alias("limits")).where("limits.low <= limits.high").groupBy("id").agg(
        F.collect_list("limits").alias("ranges"))
    found = best_matches(vectors, anchors.join(ranges, "id"), False, negatives)
    scores = near.select("anchor_id", F.col("vec_id").alias("target"), F.col("score").alias("positive_score"))
    return found.join(scores, ["anchor_id", "target"]).select(
        "anchor_id", F.col("target").alias("positive_id"), "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
