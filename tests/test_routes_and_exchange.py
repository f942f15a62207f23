"""Delivery routes, complaint themes, recommendations, segment moves, constrained loading and CSV exports."""

import datetime as dt

import pytest

from retail_insight.operators import constraints, delivery, profile, text
from retail_insight.plans import exchange, jobs
from retail_insight.sources.csv_export import read_csv, write_csv
from compare import assert_same, data_dir, duck


@pytest.mark.parametrize("job, sql, key", [
    (jobs.late_cause_by_lane, delivery.LATE_CAUSE_BY_LANE_SQL, ["seller_state", "customer_state"]),
    (jobs.complaint_themes, text.COMPLAINT_THEMES_SQL, ["theme"]),
    (jobs.next_category_recommendation, profile.NEXT_CATEGORY_RECOMMENDATION_SQL, ["customer_unique_id"])])
def test_same_as_sql(spark, job, sql, key):
    assert_same(job(spark, data_dir("sf0.01")), duck(data_dir("sf0.01")), sql, key=key)


def test_distance_bands(spark):
    got = jobs.distance_late_rate(spark, data_dir("sf0.01")).cache()
    assert_same(got.drop("chi2", "df", "p", "v"), duck(data_dir("sf0.01")), delivery.DISTANCE_LATE_RATE_SQL, key=["band"])
    tests = got.select("chi2", "df", "p", "v").distinct().collect()
    assert len(tests) == 1 and tests[0]["df"] == got.where("band >= 0").count() - 1


def test_rows_that_break_constraints(spark):
    rows = spark.createDataFrame([("a", "x"), ("a", "x"), ("a", "x"), ("b", "gone"), ("b", "x"), ("c", None)], "id string, parent string")
    checked = constraints.check_rows(rows, ["id"], {"parent": spark.createDataFrame([("x",)], "key string")})
    assert sorted(constraints.accepted_rows(checked).collect(), key=str) == [("a", "x"), ("b", "x"), ("c", None)]
    assert sorted(map(tuple, constraints.rejected_rows(checked).collect())) == [
        ("a", "x", "repeated_key"), ("a", "x", "repeated_key"), ("b", "gone", "missing_parent")]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_constrained_load_accounts_for_every_row(spark, tmp_path, scale):
    for r in exchange.load_with_constraints(spark, data_dir(scale), str(tmp_path)).collect():
        assert r["rows_read"] == r["accepted"] + r["missing_parent"] + r["repeated_key"], r


def test_csv_keeps_text_exactly(spark, tmp_path):
    # made-up texts with everything that CSV readers stumble over
    values = [None, "", " ", '"', 'a "b", c', "two\nlines", " both ends ", "007", "ção", "\\", "\\n"]
    df = spark.createDataFrame([(k, v, dt.datetime(2018, 1, 1, 0, 0, 0, k), 0.1 * k, k > 3) for k, v in enumerate(values)],
                               "k int, v string, t timestamp_ntz, d double, b boolean")
    write_csv(df, str(tmp_path / "out"))
    assert sorted(read_csv(spark, str(tmp_path / "out"), df.schema).collect()) == sorted(df.collect())
    for part in (tmp_path / "out").glob("*.csv"):
        assert part.read_bytes().startswith(b"\xef\xbb\xbfk,v,t,d,b\n")


def test_exports_match_their_tables(spark, tmp_path):
    for r in exchange.export_csv_tables(spark, data_dir("sf0.001"), str(tmp_path)).collect():
        assert r["rows_exported"] == r["rows_matching"] > 0, r
