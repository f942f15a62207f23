"""Order-dependent kernels against brute force on small tables built here, with ties and nulls."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from retail_insight.functions.pvalues import chi2_upper_tail, normal_two_sided
from retail_insight.operators import eda, ordered, stats
from retail_insight.operators.ordered import exact_quantiles, running_totals


def _values(seed, n=300, distinct=40):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        g = rng.choice(["x", "y", "z"]) if i % 7 else "x"  # "x" is the large group
        v = None if rng.random() < 0.05 else float(rng.randint(0, distinct))
        rows.append((i, g, v))
    return rows


@pytest.mark.parametrize("seed", [1, 2])
def test_exact_quantiles_match_numpy(spark, seed):
    rows = _values(seed)
    df = spark.createDataFrame(rows, "id int, g string, v double")
    got = {r["g"]: r for r in exact_quantiles(df, "v", {"med": 0.5, "q9": 0.9}, ["g"]).collect()}
    for g in "xyz":
        vals = [v for _, gg, v in rows if gg == g and v is not None]
        assert got[g]["n"] == len(vals)
        assert got[g]["med"] == pytest.approx(float(np.quantile(vals, 0.5)))
        assert got[g]["q9"] == pytest.approx(float(np.quantile(vals, 0.9)))


def test_quantiles_of_large_groups_sort_only_values_near_the_ranks(spark):
    """One group is spread out, one has few values, one is constant, one is short and has a null name."""
    n = 400_000
    df = spark.range(4 * n, numPartitions=7).select(
        F.element_at(F.array(F.lit("wide"), F.lit("ties"), F.lit("same"), F.lit(None)), (F.col("id") % 4 + 1).cast("int")).alias("g"),
        F.when(F.col("id") % 4 == 0, F.pmod(F.xxhash64("id"), F.lit(1_000_003)) ** 2).when(F.col("id") % 4 == 1, F.pmod(F.hash("id"), F.lit(5)))
        .when(F.col("id") % 4 == 2, 7).when(F.col("id") < 4000, F.col("id")).cast("double").alias("v"))
    probs = {"low": 0.001, "q1": 0.25, "med": 0.5, "q9": 0.9, "top": 1.0}
    held = df.where("v is not null").toPandas()
    for groups, got in ((["g"], exact_quantiles(df, "v", probs, ["g"]).collect()), ([], exact_quantiles(df, "v", probs).collect())):
        assert len(got) == (4 if groups else 1)
        for r in got:
            values = held["v"] if not groups else held["v"][held["g"].isna() if r["g"] is None else held["g"] == r["g"]]
            assert r["n"] == len(values)
            assert [r[k] for k in probs] == pytest.approx([float(np.quantile(values, p)) for p in probs.values()])


def test_running_totals_with_ties_and_tiebreak(spark):
    rows = _values(3)
    df = spark.createDataFrame([(i, g, v if v is not None else -1.0, 1) for i, g, v in rows],
                               "id int, g string, v double, w int")
    got = {r["id"]: r["cum_w"] for r in running_totals(df, "v", ["w"], ["g"], tiebreak_cols=["id"],
                                                        descending=True, buckets=8).collect()}
    for g in "xyz":
        ordered = sorted([(-(v if v is not None else -1.0), i) for i, gg, v in rows if gg == g])
        for rank, (_, i) in enumerate(ordered, start=1):
            assert got[i] == rank


def test_mann_whitney_matches_pairwise_count(spark):
    rng = random.Random(5)
    a = [rng.randint(1, 5) for _ in range(60)]
    b = [rng.randint(1, 5) for _ in range(45)]
    df = spark.createDataFrame([(float(x), "a") for x in a] + [(float(x), "b") for x in b], "v double, s string")
    r = stats.mann_whitney(df, "v", F.col("s"), buckets=3).first()
    u = sum(1.0 if x > y else 0.5 if x == y else 0.0 for x in a for y in b)
    assert r["u"] == pytest.approx(u)
    assert r["r"] == pytest.approx(1 - 2 * u / (len(a) * len(b)))


def test_mann_whitney_worked_example(spark):
    df = spark.createDataFrame([(1.0, "a"), (2.0, "a"), (2.0, "a"), (2.0, "b"), (3.0, "b")], "v double, s string")
    r = stats.mann_whitney(df, "v", F.col("s")).first()
    assert (r["n_a"], r["n_b"], r["u"]) == (3, 2, 1.0)
    assert r["r"] == pytest.approx(0.6666667, abs=1e-6)
    assert r["p"] == pytest.approx(0.3329216, abs=1e-6)


def test_chi_square_worked_example(spark):
    cells = spark.createDataFrame([("r1", "c1", 10), ("r1", "c2", 20), ("r2", "c1", 30), ("r2", "c2", 40)],
                                  "r string, c string, n long")
    r = stats.chi_square(cells, "r", "c", "n").first()
    assert r["df"] == 1
    assert r["chi2"] == pytest.approx(0.4464286, abs=1e-6)
    assert r["v"] == pytest.approx(0.0668153, abs=1e-6)
    assert r["p"] == pytest.approx(0.5040359, abs=1e-6)


def test_chi_square_with_empty_column_is_zero(spark):
    cells = spark.createDataFrame([("r1", "c1", 10), ("r1", "c2", 0), ("r2", "c1", 30), ("r2", "c2", 0)],
                                  "r string, c string, n long")
    r = stats.chi_square(cells, "r", "c", "n").first()
    assert r["chi2"] == 0.0 and r["p"] == 1.0


def test_pvalue_closed_forms():
    assert normal_two_sided(1.959963984540054) == pytest.approx(0.05, abs=1e-12)
    assert chi2_upper_tail(3.841458820694124, 1) == pytest.approx(0.05, abs=1e-9)
    assert chi2_upper_tail(5.991464547107979, 2) == pytest.approx(0.05, abs=1e-9)
    assert chi2_upper_tail(21.02606981748307, 12) == pytest.approx(0.05, abs=1e-9)
    assert chi2_upper_tail(11.070497693516351, 5) == pytest.approx(0.05, abs=1e-9)
    assert chi2_upper_tail(0.0, 3) == 1.0


def test_histogram_clips_into_end_bins(spark):
    df = spark.createDataFrame([(-3,), (0,), (60,), (99,), (None,)], "delivery_days long")
    got = {r["bin"]: r["orders"] for r in eda.histogram(df, "delivery_days", 0, 60, 40).collect()}
    assert len(got) == 40 and got[0] == 2 and got[39] == 2 and sum(got.values()) == 4


def test_rows_of_a_group_are_not_gathered_for_its_quantiles(spark):
    df = spark.range(1000).selectExpr("id % 2 AS g", "cast(id AS double) AS v")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        plan = exact_quantiles(df, "v", {"med": 0.5}, ["g"])._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
