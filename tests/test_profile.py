"""Column profile against a brute-force profile computed column by column in DuckDB."""

import pytest
from pyspark.sql import types as T

from compare import data_dir, duck
from retail_insight.plans import jobs
from retail_insight.sources.schemas import RAW_SCHEMAS

NUMERIC = (T.IntegerType, T.LongType, T.ShortType, T.DecimalType, T.DoubleType, T.FloatType)
TIMESTAMPS = (T.TimestampType, T.TimestampNTZType)


def _brute_force(con, table, field):
    c = f'"{field.name}"'
    if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
        c = f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"
    if isinstance(field.dataType, NUMERIC):
        sql = (f"SELECT count(*) - count({c}), min({c})::DOUBLE, median({c}::DOUBLE), max({c})::DOUBLE, "
               f"NULL, NULL FROM {table}")
    elif isinstance(field.dataType, TIMESTAMPS):
        sql = f"SELECT count(*) - count({c}), NULL, NULL, NULL, min({c}), max({c}) FROM {table}"
    else:
        sql = f"SELECT count(*) - count({c}), NULL, NULL, NULL, NULL, NULL FROM {table}"
    return con.execute(sql).fetchone()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_column_profile_matches_brute_force(spark, data_root, scale):
    base = data_dir(scale)
    con = duck(base)
    got = {(r["table_name"], r["column_name"]): r for r in jobs.column_profile(spark, base).collect()}
    expected_keys = {(t, f.name) for t, s in RAW_SCHEMAS.items() for f in s.fields}
    assert set(got) == expected_keys
    for table, schema in RAW_SCHEMAS.items():
        for field in schema.fields:
            row = got[(table, field.name)]
            assert row["data_type"] == field.dataType.simpleString()
            nulls, lo, med, hi, ts_lo, ts_hi = _brute_force(con, table, field)
            assert row["nulls"] == nulls, (table, field.name)
            for a, b in ((row["min_value"], lo), (row["median_value"], med), (row["max_value"], hi)):
                assert (a is None and b is None) or abs(a - b) <= 1e-9 * max(1.0, abs(b)), (table, field.name, a, b)
            assert row["min_ts"] == ts_lo and row["max_ts"] == ts_hi, (table, field.name)
