"""Keeping the stored order master current by merging batches of changed orders.

A batch carries the current state of every order it touches (the order row,
its customer, lines, payments and reviews).  Merging replaces the master rows
of those orders with rows rebuilt from the batch and drops orders that no
longer qualify.

The master is stored by purchase month.  A batch rewrites only the months it
touches and then adds one file to the list of parts, which says for each of
these months where its rows are now; until that file is there, readers see the
master as it was before.  A restart skips batches already listed, and
re-applying a batch yields the same table because rows are replaced by key.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import month_text
from ..operators.master import MASTER_COLUMNS, build_orders_master
from ..sources.warehouse import is_missing, new_version
from .reuse import materialize

UPSERT_COLUMNS = ("order_id", "customer_unique_id", "order_purchase_timestamp", "delivery_days", "is_late",
                  "item_count", "total_value", "payment_type", "review_score", "has_comment")
PARTS = "_parts"
PART_FIELDS = "batch int, ym string, path string, rows bigint"


def part_log(spark: SparkSession, location: str) -> DataFrame:
    """Which months every batch rewrote, and where; a month without rows has no path.  Month null is an empty file that keeps the columns."""
    try:
        return spark.read.schema(PART_FIELDS).parquet(f"{location}/{PARTS}")
    except AnalysisException as error:
        if not is_missing(error):
            raise
        return spark.createDataFrame([], PART_FIELDS)


def month_paths(spark: SparkSession, location: str) -> dict[str, str]:
    """Folder of every month that has rows, and of the empty file (one small entry per month)."""
    latest = part_log(spark, location).groupBy("ym").agg(F.max_by("path", "batch").alias("path"))
    return {r["ym"]: r["path"] for r in latest.where(F.col("path").isNotNull()).collect()}


def _read(spark: SparkSession, paths: Iterable[str]) -> DataFrame:
    return spark.read.parquet(*paths).select(*MASTER_COLUMNS)


def read_master(spark: SparkSession, location: str) -> DataFrame:
    """The master at ``location`` after the last listed batch."""
    if part_log(spark, location).isEmpty():
        raise FileNotFoundError(f"no batch has been merged at {location}")
    return _read(spark, month_paths(spark, location).values())


def last_committed_batch(spark: SparkSession, location: str) -> int:
    """Highest batch number merged into the master at ``location`` (0 when none)."""
    return part_log(spark, location).agg(F.coalesce(F.max("batch"), F.lit(0))).first()[0]


def merge_batch(spark: SparkSession, location: str, batch: Mapping[str, DataFrame], batch_no: int) -> list[str]:
    """Merge one batch into the master at ``location``; returns the months it rewrote."""
    fresh = materialize(build_orders_master(batch["shop_orders"], batch["customers"], batch["order_items"],
                                            batch["order_payments"], batch["order_reviews"]).select(*MASTER_COLUMNS))
    touched = batch["shop_orders"].select("order_id").distinct()
    held, month = month_paths(spark, location), month_text("order_purchase_timestamp").alias("ym")
    months = fresh.select(month)
    if held:  # an order's old row goes even if its purchase time was corrected to another month
        months = months.union(_read(spark, held.values()).join(touched, "order_id", "left_semi").select(month))
    changed = sorted(r["ym"] for r in months.distinct().collect())
    kept = [held[ym] for ym in changed if ym in held]
    old = _read(spark, kept) if kept else fresh.limit(0)
    path = f"{location}/data-{new_version()}"
    old.join(touched, "order_id", "left_anti").unionByName(fresh).withColumn("_ym", month).write.partitionBy("_ym").parquet(path)
    rows = {r["_ym"]: r["count"] for r in spark.read.parquet(path).groupBy("_ym").count().collect()} if changed else {}
    listed = [(batch_no, ym, f"{path}/_ym={ym}" if ym in rows else None, rows.get(ym, 0)) for ym in changed] or [(batch_no, "", None, 0)]
    if not held:
        fresh.limit(0).write.parquet(f"{path}-columns")
        listed.append((batch_no, None, f"{path}-columns", 0))
    spark.createDataFrame(listed, PART_FIELDS).coalesce(1).write.mode("append").parquet(f"{location}/{PARTS}")
    return changed


def apply_batches(spark: SparkSession, location: str,
                  batches: Iterable[tuple[int, Mapping[str, DataFrame]]]) -> DataFrame:
    """Merge numbered batches in order, skipping those already committed; return the current master."""
    done = last_committed_batch(spark, location)
    for batch_no, batch in batches:
        if batch_no <= done:
            continue
        merge_batch(spark, location, batch, batch_no)
        done = batch_no
    return read_master(spark, location).select(*UPSERT_COLUMNS)
