"""Reading the raw tables from CSV exports.

Exports quote fields with '"', double inner quotes, write null as an empty
field and may carry line breaks inside comment text.  Columns are read with
the declared names and types (zip prefixes stay text); timestamps are read as
text and parsed leniently: a field that does not parse becomes null and is
counted, instead of failing the load or being guessed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .schemas import RAW_SCHEMAS

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
# An empty field is null and a quoted empty one is empty text: the null mark is a character that no export holds.
CSV_OPTIONS = {"header": "true", "multiLine": "true", "quote": '"', "escape": '"', "encoding": "UTF-8",
               "nullValue": "\x00", "emptyValue": "", "mode": "PERMISSIVE"}


def _text_schema(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(f.name, T.StringType() if isinstance(f.dataType, T.TimestampNTZType)
                                       else f.dataType, True) for f in schema.fields])


def timestamp_columns(name: str) -> list[str]:
    return [f.name for f in RAW_SCHEMAS[name].fields if isinstance(f.dataType, T.TimestampNTZType)]


def parse_timestamp(text_col: str):
    """Lenient 'yyyy-MM-dd HH:mm:ss' parse to a zone-less timestamp; null when it does not parse."""
    return F.try_to_timestamp(F.col(text_col), F.lit(TIMESTAMP_FORMAT)).cast("timestamp_ntz")


def read_csv_text(spark: SparkSession, path: str, name: str) -> DataFrame:
    """The table as read from CSV, timestamps still as text."""
    return spark.read.options(**CSV_OPTIONS).schema(_text_schema(RAW_SCHEMAS[name])).csv(path)


def read_csv_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """The table with its declared schema; unparseable timestamps are null."""
    raw = read_csv_text(spark, path, name)
    ts = set(timestamp_columns(name))
    return raw.select(*[parse_timestamp(c).alias(c) if c in ts else F.col(c) for c in raw.columns])


def bad_timestamp_count(raw: DataFrame, name: str):
    """Column expression: timestamp fields present in the text that did not parse (per row)."""
    terms = [(F.col(c).isNotNull() & (F.trim(F.col(c)) != "") & parse_timestamp(c).isNull()).cast("int")
             for c in timestamp_columns(name)]
    total = F.lit(0)
    for t in terms:
        total = total + t
    return total


def ingest_report(spark: SparkSession, folder: str, names: list[str],
                  references: dict[str, DataFrame] | None = None) -> DataFrame:
    """Per CSV table under ``folder``: records read, fields with bad timestamps, and rows matching a reference.

    ``references`` maps a table to the rows it should read back as (junk
    timestamps already null); matching counts rows equal in every column.
    """
    parts = []
    for name in names:
        path = f"{folder.rstrip('/')}/{name}"
        raw = read_csv_text(spark, path, name)
        counts = raw.agg(F.count(F.lit(1)).alias("rows_read"),
                         F.coalesce(F.sum(bad_timestamp_count(raw, name)), F.lit(0)).cast("bigint").alias("bad_timestamps"))
        if references and name in references:
            parsed = read_csv_table(spark, path, name)
            cols = [f.name for f in RAW_SCHEMAS[name].fields]
            matching = parsed.select(*cols).intersectAll(references[name].select(*cols)).agg(
                F.count(F.lit(1)).alias("rows_matching"))
        else:
            matching = spark.range(1).select(F.lit(None).cast("bigint").alias("rows_matching"))
        parts.append(counts.crossJoin(matching).select(F.lit(name).alias("table_name"), "rows_read",
                                                       "rows_matching", "bad_timestamps"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
