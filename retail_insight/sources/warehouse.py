"""Versioned table storage with an append-only commit log.

Each write of a table goes to a fresh version folder under the table's
location; only after Spark's job commit succeeded is a row appended to the
table's commit log.  Readers take the latest committed version.  So:

* a rerun replaces the table (the new version becomes current) and never appends;
* a stopped or failed write leaves an uncommitted folder nobody reads, so no
  reader ever sees a half-written table;
* nothing is deleted: old versions stay until an operator removes them.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WAREHOUSE_CONF = "spark.retail_insight.warehouse"
COMMITS = "_commits"


def warehouse_location(spark: SparkSession) -> str:
    """Root folder for stored tables: ``spark.retail_insight.warehouse`` or the SQL warehouse."""
    root = spark.conf.get(WAREHOUSE_CONF, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/retail_insight"
    return root.rstrip("/")


def table_location(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def new_version() -> str:
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def write_version(df: DataFrame, location: str, partition_by: list[str] | None = None,
                  note: str | None = None) -> dict:
    """Write ``df`` as a new version of the table at ``location`` and commit it.

    Returns ``{"version", "path", "rows"}``; ``rows`` is counted from the
    written files, not from the input plan.
    """
    spark = df.sparkSession
    version = new_version()
    path = f"{location}/data-{version}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    rows = spark.read.parquet(path).count()
    commit_version(spark, location, version, path, rows, note)
    return {"version": version, "path": path, "rows": rows}


def commit_version(spark: SparkSession, location: str, version: str, path: str, rows: int, note: str | None = None) -> None:
    """Make the files at ``path`` the current version of the table at ``location``."""
    commit = spark.createDataFrame(
        [(version, path, rows, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), note)],
        "version string, path string, rows bigint, committed_at timestamp_ntz, note string")
    commit.coalesce(1).write.mode("append").parquet(f"{location}/{COMMITS}")


def is_missing(error: AnalysisException) -> bool:
    """Whether a read failed because there is nothing at the path; any other failure may pass and must not count as that."""
    return error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def commit_log(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.parquet(f"{location}/{COMMITS}")


def current_version(spark: SparkSession, location: str) -> dict | None:
    """The latest committed version of a table (one small row from its log), or None."""
    return _latest(spark, location, F.lit(True))


def noted_version(spark: SparkSession, location: str, note: str) -> dict | None:
    """The latest version that was committed with this note, or None."""
    return _latest(spark, location, F.col("note") == note)


def _latest(spark: SparkSession, location: str, wanted: Column) -> dict | None:
    try:
        log = commit_log(spark, location)
    except AnalysisException as error:
        if is_missing(error):  # no commit yet
            return None
        raise
    row = log.where(wanted).orderBy(F.col("committed_at").desc(), F.col("version").desc()).first()
    return row.asDict() if row else None


def read_current(spark: SparkSession, location: str) -> DataFrame:
    """Read the latest committed version of the table at ``location``."""
    cur = current_version(spark, location)
    if cur is None:
        raise FileNotFoundError(f"no committed version at {location}")
    return spark.read.parquet(cur["path"])
