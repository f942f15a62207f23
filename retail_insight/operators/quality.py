"""Integrity checks and profiles of the raw tables.

Each check is one aggregate per table (or per key), unioned into a report;
nothing is collected except by callers that need a pass/fail decision.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import is_valid_order
from ..sources.schemas import FOREIGN_KEYS, KEYS_ALLOWED_TO_REPEAT, PRIMARY_KEYS, RAW_SCHEMAS, SINGLE_KEYS
from .master import LAT_RANGE, LNG_RANGE
from .ordered import exact_quantiles

NUMERIC = (T.IntegerType, T.LongType, T.ShortType, T.ByteType, T.DecimalType, T.DoubleType, T.FloatType)
TIMESTAMPS = (T.TimestampNTZType, T.TimestampType)


def _union(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def validate_raw_tables(spark: SparkSession, tables: Mapping[str, DataFrame | None],
                        min_rows: Mapping[str, int] | int = 1) -> DataFrame:
    """Per table: rows, minimum, missing expected columns, key duplicates and an ok flag.

    ``tables`` maps each expected table name to its DataFrame as found (columns
    as stored, not forced to the declared schema), or ``None`` when absent.
    """
    parts = []
    for name, schema in RAW_SCHEMAS.items():
        need = min_rows if isinstance(min_rows, int) else min_rows.get(name, 1)
        df = tables.get(name)
        expected = [f.name for f in schema.fields]
        if df is None:
            parts.append(spark.createDataFrame(
                [(name, 0, need, sorted(expected), None)],
                "table_name string, rows bigint, min_rows bigint, missing_columns array<string>, "
                "key_duplicates bigint"))
            continue
        missing = sorted(set(expected) - set(df.columns))
        key = SINGLE_KEYS.get(name)
        aggs = [F.count(F.lit(1)).alias("rows")]
        if key and key in df.columns:
            aggs.append((F.count(F.lit(1)) - F.countDistinct(key)).alias("key_duplicates"))
        else:
            aggs.append(F.lit(None).cast("bigint").alias("key_duplicates"))
        parts.append(df.agg(*aggs).select(
            F.lit(name).alias("table_name"), "rows", F.lit(need).cast("bigint").alias("min_rows"),
            F.array(*[F.lit(c) for c in missing]).cast("array<string>").alias("missing_columns"),
            "key_duplicates"))
    report = _union(parts)
    allowed = F.col("table_name").isin(*KEYS_ALLOWED_TO_REPEAT)
    ok = ((F.col("rows") >= F.col("min_rows")) & (F.size("missing_columns") == 0)
          & (F.col("key_duplicates").isNull() | (F.col("key_duplicates") == 0) | allowed))
    return report.withColumn("ok", ok)


def all_ok(report: DataFrame) -> bool:
    """True when every table of a validation report passed (one boolean reaches the driver)."""
    row = report.agg(F.min(F.col("ok").cast("int")).alias("ok"), F.count(F.lit(1)).alias("n")).first()
    return bool(row["n"]) and row["ok"] == 1


def primary_key_duplicates(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table and declared key: rows, distinct keys, surplus rows, exact repeats, repeated keys.

    Rows travel as their key and a 96-bit fingerprint of all columns, so long texts are never shuffled.
    """
    parts = []
    for name, keys in PRIMARY_KEYS.items():
        df = tables[name]
        cells = [F.col(c) for c in df.columns]
        cells += [c.isNull() for c in cells]  # hashes skip nulls, so (null, x) and (x, null) would look alike
        found = (df.select(*keys, F.struct(F.xxhash64(*cells), F.hash(*cells)).alias("_row"))
                 .groupBy(*keys, "_row").agg(F.count(F.lit(1)).alias("_n"))
                 .groupBy(*keys).agg(F.sum("_n").alias("_n"), F.count(F.lit(1)).alias("_distinct"))
                 .agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("rows"), F.count(F.lit(1)).alias("distinct_keys"),
                      F.coalesce(F.sum("_distinct"), F.lit(0)).alias("_distinct"), F.count_if(F.col("_n") > 1).alias("keys_repeated"),
                      F.max("_n").alias("max_rows_per_key")))
        parts.append(found.select(
            F.lit(name).alias("table_name"), F.array(*[F.lit(c) for c in keys]).alias("key_columns"),
            "rows", "distinct_keys", (F.col("rows") - F.col("distinct_keys")).alias("duplicates"),
            (F.col("rows") - F.col("_distinct")).alias("exact_repeats"), "keys_repeated", "max_rows_per_key"))
    return _union(parts)


def foreign_key_orphans(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per declared foreign key: distinct child values, those without a parent, and their rows."""
    parts = []
    for child, ccol, parent, pcol in FOREIGN_KEYS:
        values = (tables[child].where(F.col(ccol).isNotNull())
                  .groupBy(F.col(ccol).alias("_k")).agg(F.count(F.lit(1)).alias("_rows")))
        parents = tables[parent].select(F.col(pcol).alias("_k")).where(F.col("_k").isNotNull()).distinct() \
            .withColumn("_has_parent", F.lit(True))
        j = values.join(parents, "_k", "left")
        orphan = F.col("_has_parent").isNull()
        parts.append(j.agg(
            F.count(F.lit(1)).alias("child_keys"), F.count(F.when(orphan, 1)).alias("orphans"),
            F.coalesce(F.sum(F.when(orphan, F.col("_rows"))), F.lit(0)).cast("bigint").alias("orphan_rows")
        ).select(F.lit(child).alias("child_table"), F.lit(ccol).alias("child_column"),
                 F.lit(parent).alias("parent_table"), F.lit(pcol).alias("parent_column"),
                 "child_keys", "orphans", "orphan_rows"))
    return _union(parts)


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per (table, column): type, nulls, min/median/max for numbers, min/max for timestamps.

    Every table is turned into long (table, column, value) rows and the nine
    long forms are unioned, so the whole profile is one aggregate and one
    exact-median pass keyed by (table, column) instead of a pipeline per table.
    """
    longs = []
    for name, df in tables.items():
        cells = []
        for f in df.schema.fields:
            c = F.col(f.name)
            num = c.cast("double") if isinstance(f.dataType, NUMERIC) else F.lit(None).cast("double")
            ts = c.cast("timestamp_ntz") if isinstance(f.dataType, TIMESTAMPS) else F.lit(None).cast("timestamp_ntz")
            cells.append(F.struct(F.lit(name).alias("table_name"), F.lit(f.name).alias("column_name"),
                                  F.lit(f.dataType.simpleString()).alias("data_type"),
                                  c.isNull().alias("is_null"), num.alias("num"), ts.alias("ts")))
        longs.append(df.select(F.explode(F.array(*cells)).alias("_c")).select("_c.*"))
    long = _union(longs)
    keys = ["table_name", "column_name"]
    base = long.groupBy(*keys, "data_type").agg(
        F.count(F.when(F.col("is_null"), 1)).alias("nulls"),
        F.min("num").alias("min_value"), F.max("num").alias("max_value"),
        F.min("ts").alias("min_ts"), F.max("ts").alias("max_ts"))
    med = exact_quantiles(long.where(F.col("num").isNotNull()), "num", {"median_value": 0.5}, keys).drop("n")
    return base.join(med, keys, "left").select(
        *keys, "data_type", "nulls", "min_value", "median_value", "max_value", "min_ts", "max_ts")


def key_multiplicity(df: DataFrame, table_name: str, key: str, top: int = 5) -> DataFrame:
    """How many values of ``key`` repeat, the largest multiplicity and the ``top`` most repeated values."""
    per = df.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("key_value")).agg(
        F.count(F.lit(1)).alias("key_rows"))
    summary = per.agg(F.count(F.lit(1)).alias("distinct_keys"),
                      F.count(F.when(F.col("key_rows") > 1, 1)).alias("repeated_keys"),
                      F.max("key_rows").alias("max_rows"))
    order = [F.col("key_rows").desc(), F.col("key_value").asc()]
    head = per.orderBy(*order).limit(top).withColumn(
        "rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return head.crossJoin(summary).select(
        F.lit(table_name).alias("table_name"), F.lit(key).alias("key_column"), "rank", "distinct_keys",
        "repeated_keys", "max_rows", "key_value", "key_rows")


def identity_report(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per-order customer ids against person ids: distinct counts and multi-order persons."""
    j = orders.select("order_id", "customer_id").join(
        customers.select("customer_id", "customer_unique_id"), "customer_id", "left")
    top = j.agg(F.count(F.lit(1)).alias("orders"), F.countDistinct("customer_id").alias("distinct_customer_ids"),
                F.count(F.when(F.col("customer_unique_id").isNull(), 1)).alias("orders_without_person"))
    per = (j.where(F.col("customer_unique_id").isNotNull()).groupBy("customer_unique_id")
           .agg(F.countDistinct("order_id").alias("_n")))
    p = per.agg(F.count(F.lit(1)).alias("distinct_persons"),
                F.count(F.when(F.col("_n") >= 2, 1)).alias("persons_multi_order"),
                F.max("_n").cast("bigint").alias("max_orders_per_person"))
    return top.crossJoin(p).select("orders", "distinct_customer_ids", "distinct_persons", "orders_without_person",
                                   "persons_multi_order", "max_orders_per_person")


def cleaning_rule_impact(orders: DataFrame, items: DataFrame, reviews: DataFrame, geo: DataFrame) -> DataFrame:
    """Rows before and after each cleaning rule, in the order the rules apply."""
    o = orders.agg(
        F.count(F.lit(1)).alias("o_all"),
        F.count(F.when(F.col("order_status") == "delivered", 1)).alias("o_delivered"),
        F.count(F.when(is_valid_order(), 1)).alias("o_valid"))
    i = items.agg(F.count(F.lit(1)).alias("i_rows"), F.countDistinct("order_id").alias("i_orders"))
    r = reviews.agg(F.count(F.lit(1)).alias("r_rows"), F.countDistinct("order_id").alias("r_orders"))
    in_box = F.col("geolocation_lat").between(*LAT_RANGE) & F.col("geolocation_lng").between(*LNG_RANGE)
    g = geo.agg(F.count(F.lit(1)).alias("g_rows"), F.count(F.when(in_box, 1)).alias("g_box"))
    j = o.crossJoin(i).crossJoin(r).crossJoin(g)

    def rule(no, name, before, after):
        return F.struct(F.lit(no).alias("rule_no"), F.lit(name).alias("rule"),
                        F.col(before).cast("bigint").alias("before_rows"), F.col(after).cast("bigint").alias("after_rows"))
    rules = F.array(rule(1, "delivered_only", "o_all", "o_delivered"), rule(2, "since_2017", "o_delivered", "o_valid"),
                    rule(3, "item_totals", "i_rows", "i_orders"), rule(4, "review_rollup", "r_rows", "r_orders"),
                    rule(5, "geo_box", "g_rows", "g_box"))
    return (j.select(F.explode(rules).alias("_r")).select("_r.*")
            .withColumn("rule_no", F.col("rule_no").cast("int"))
            .withColumn("removed", F.col("before_rows") - F.col("after_rows")))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).
# ---------------------------------------------------------------------------

FOREIGN_KEY_ORPHANS_SQL = "\nUNION ALL\n".join(f"""
SELECT '{c}' AS child_table, '{cc}' AS child_column, '{p}' AS parent_table, '{pc}' AS parent_column,
       count(*) AS child_keys, count(*) FILTER (WHERE NOT has_parent) AS orphans,
       coalesce(sum(rows) FILTER (WHERE NOT has_parent), 0) AS orphan_rows
FROM (SELECT v.k, v.rows, v.k IN (SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL) AS has_parent
      FROM (SELECT {cc} AS k, count(*) AS rows FROM {c} WHERE {cc} IS NOT NULL GROUP BY 1) v) x
""" for c, cc, p, pc in FOREIGN_KEYS)

IDENTITY_REPORT_SQL = """
WITH j AS (SELECT o.order_id, o.customer_id, c.customer_unique_id FROM shop_orders o
           LEFT JOIN customers c ON c.customer_id = o.customer_id),
p AS (SELECT customer_unique_id, count(DISTINCT order_id) AS n FROM j WHERE customer_unique_id IS NOT NULL GROUP BY 1)
SELECT count(*) AS orders, count(DISTINCT customer_id) AS distinct_customer_ids,
       (SELECT count(*) FROM p) AS distinct_persons,
       count(*) FILTER (WHERE customer_unique_id IS NULL) AS orders_without_person,
       (SELECT count(*) FROM p WHERE n >= 2) AS persons_multi_order,
       (SELECT max(n) FROM p) AS max_orders_per_person
FROM j
"""

CLEANING_RULE_IMPACT_SQL = """
SELECT * , before_rows - after_rows AS removed FROM (
SELECT 1 AS rule_no, 'delivered_only' AS rule, (SELECT count(*) FROM shop_orders) AS before_rows,
       (SELECT count(*) FROM shop_orders WHERE order_status = 'delivered') AS after_rows
UNION ALL SELECT 2, 'since_2017', (SELECT count(*) FROM shop_orders WHERE order_status = 'delivered'),
       (SELECT count(*) FROM shop_orders WHERE order_status = 'delivered'
          AND order_purchase_timestamp >= TIMESTAMP '2017-01-01 00:00:00')
UNION ALL SELECT 3, 'item_totals', (SELECT count(*) FROM order_items), (SELECT count(DISTINCT order_id) FROM order_items)
UNION ALL SELECT 4, 'review_rollup', (SELECT count(*) FROM order_reviews), (SELECT count(DISTINCT order_id) FROM order_reviews)
UNION ALL SELECT 5, 'geo_box', (SELECT count(*) FROM geolocation),
       (SELECT count(*) FROM geolocation WHERE geolocation_lat BETWEEN -35 AND 6 AND geolocation_lng BETWEEN -75 AND -30)
) r
"""

KEY_MULTIPLICITY_SQL = "\nUNION ALL\n".join(f"""
SELECT * FROM (
  SELECT '{t}' AS table_name, '{k}' AS key_column,
         CAST(row_number() OVER (ORDER BY key_rows DESC, key_value) AS INTEGER) AS rank,
         count(*) OVER () AS distinct_keys, count(*) FILTER (WHERE key_rows > 1) OVER () AS repeated_keys,
         max(key_rows) OVER () AS max_rows, key_value, key_rows
  FROM (SELECT {k} AS key_value, count(*) AS key_rows FROM {t} WHERE {k} IS NOT NULL GROUP BY 1) g) x
WHERE rank <= 5
""" for t, k in (("order_reviews", "review_id"), ("order_reviews", "order_id"),
                 ("customers", "customer_unique_id"), ("shop_orders", "customer_id")))
