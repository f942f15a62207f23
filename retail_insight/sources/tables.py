"""Readers for the raw tables stored as Parquet, one file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .schemas import RAW_SCHEMAS


def with_nan_as_null(df: DataFrame) -> DataFrame:
    """Turn NaN into null in every double column (exports write missing numbers as NaN)."""
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            cols.append(F.nanvl(F.col(field.name), F.lit(None).cast(field.dataType)).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema (no inference)."""
    df = spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(base, name))
    return with_nan_as_null(df)


class RawTables:
    """Lazy access to the raw tables under one folder: ``RawTables(spark, base).shop_orders``."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in RAW_SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_raw(self.spark, self.base, name)
        return self._cache[name]

    def get(self, name: str) -> DataFrame:
        return getattr(self, name)
