"""CSV exports for spreadsheet and dashboard tools, and reading them back without loss.

Files are UTF-8 with a byte-order mark and one header line each.  Null is an empty field, empty text is ``""``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .csv_ingest import CSV_OPTIONS

BYTE_ORDER_MARK = "﻿"


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` to a new folder, one file per partition; the mark is written as part of the first header field."""
    text = df.select(*[F.col(c).cast("string") for c in df.columns]).toDF(BYTE_ORDER_MARK + df.columns[0], *df.columns[1:])
    text.write.mode("errorifexists").options(
        header="true", quote='"', escape='"', nullValue="", emptyValue='""', encoding="UTF-8",
        ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false").csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an export back with the given columns and types."""
    text = T.StructType([T.StructField(f.name, T.StringType()) for f in schema])
    return spark.read.options(**CSV_OPTIONS).schema(text).csv(path).select(*[F.col(f.name).cast(f.dataType) for f in schema])
