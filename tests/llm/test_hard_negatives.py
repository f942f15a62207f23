"""Hard negatives against brute force, on vectors made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from retail_insight.llm import hard_negatives as hn

FIELDS = "vec_id long, embedding array<float>, label int, id string"


def brute_force(ids, labels, vectors, is_anchor, positives=5, negatives=5, least=80):
    out = set()
    for a in np.flatnonzero([is_anchor(i) for i in ids]):
        scores = vectors @ vectors[a]
        order = [r for r in np.lexsort((ids, -scores)) if ids[r] != ids[a]]
        for p in [r for r in order if labels[r] == labels[a]][:positives]:
            hard = [r for r in order if labels[r] != labels[a] and least * scores[p] <= 100 * scores[r] <= 100 * scores[p]][:negatives]
            out |= {(ids[a], ids[p], n + 1, ids[r], scores[p], scores[r]) for n, r in enumerate(hard)}
    return {tuple(int(x) for x in row) for row in out}


@pytest.mark.parametrize("shelf, block", [(8192, 4096), (300, 20)])
def test_negatives_match_brute_force(spark, shelf, block):
    """Lengths differ a hundredfold, some directions are shared by many rows, a third of all rows are equal."""
    rng = np.random.default_rng(3)
    centers = rng.normal(size=(12, 8))
    vectors = centers[rng.integers(0, 12, 3000)] + rng.normal(size=(3000, 8)) * 0.2
    vectors *= rng.lognormal(0, 1.5, 3000)[:, None]
    vectors[::3] = vectors[0]
    labels = rng.integers(0, 4, 3000)
    table = spark.createDataFrame([(k, v.tolist(), int(x), "clash") for k, (v, x) in enumerate(zip(vectors, labels))], FIELDS)
    whole = np.floor(vectors.astype(np.float32).astype(float) * 256).astype(np.int64)
    made = hn.labelled_vectors(table, 256)
    anchors = made.where("id % 60 = 0").withColumn("ranges", F.expr("array(struct(7L as target, -1000000000L as low, 1000000000L as high))"))
    near = hn.best_matches(made, anchors, True, 5, shelf, block).collect()
    assert len(near) == 250 and {r["target"] for r in near} == {7}
    got = [tuple(r) for r in hn.hard_negatives(made, F.col("id") % 60 == 0).collect()]
    want = brute_force(np.arange(3000), labels, whole, lambda k: k % 60 == 0)
    assert len(got) == len(set(got)) and set(got) == want and len(want) > 500


def test_short_buckets_and_far_directions_are_not_scored():
    """The ranges of the focus coordinates leave few rows of a bucket, and never lose one."""
    rng = np.random.default_rng(4)
    vectors = (rng.normal(size=(4000, 6)) * 100).astype(np.int64)
    held = hn.LengthBuckets(np.arange(4000), np.zeros(4000, int), vectors)
    _, ids, _, _, unit, lists, values = held.buckets[0]
    direction = vectors[5] / np.linalg.norm(vectors[5])
    rows = hn.LengthBuckets._feasible(direction, np.argsort(-np.abs(direction))[:3], 0.9, unit, lists, values)
    near = set(np.flatnonzero(unit @ direction >= 0.9))
    assert near <= set(rows) and len(rows) < len(unit) / 4


def test_odd_rows_take_no_part(spark):
    """Null, short, empty and zero vectors, null labels, repeated rows and ids; all made up."""
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0], 1, ""), (1, [1.0, 0.0], 1, ""), (1, [1.0, 0.0], 1, ""), (2, [0.875, 0.0], 2, ""), (2, [0.5, 0.0], 3, ""), (3, [0.85], 3, ""),
            (4, None, 1, ""), (5, [nan, 1.0], 1, ""), (6, [inf, 1.0], 2, ""), (7, [None, 1.0], 2, ""), (8, [1.0, 0.0], None, ""), (None, [1.0, 0.0], 2, ""),
            (9, [], 2, ""), (10, [0.0, 0.0], 2, ""), (11, [1.0, 0.0], 2, "")]
    made = hn.labelled_vectors(spark.createDataFrame(rows, FIELDS), 100)
    assert sorted(r["id"] for r in made.collect()) == [0, 1, 2, 3, 9, 10, 11]
    got = [tuple(r) for r in hn.hard_negatives(made, F.col("id") == 0).collect()]
    assert sorted(got) == [(0, 1, 1, 11, 10000, 10000), (0, 1, 2, 2, 10000, 8700), (0, 1, 3, 3, 10000, 8500)]
    assert hn.hard_negatives(made.limit(0), F.col("id") == 0).count() == 0
    assert hn.hard_negatives(made, F.col("id") == 77).count() == 0
