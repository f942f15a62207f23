"""Jobs at the edges of the warehouse: loading under constraints, and CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import rfm as rfm_ops
from ..operators.constraints import MISSING_PARENT, REPEATED_KEY, accepted_rows, check_rows, rejected_rows
from ..sources.csv_export import read_csv, write_csv
from ..sources.schemas import FOREIGN_KEYS, LOAD_ORDER, PRIMARY_KEYS
from ..sources.tables import read_raw
from ..sources.warehouse import commit_version, new_version, read_current, table_location, warehouse_location, write_version
from . import pipeline
from .reuse import materialize


def load_with_constraints(spark: SparkSession, base: str, warehouse: str | None = None) -> DataFrame:
    """Store the raw rows that keep all keys and references, and apart from them the others with the reason.

    Parents are loaded before children, so the children of a rejected row are rejected too.
    """
    root = warehouse or warehouse_location(spark)
    report = []
    for name in LOAD_ORDER:
        rows, place = read_raw(spark, base, name), table_location(root, f"constrained/{name}")
        why = {}
        if name in PRIMARY_KEYS:
            parents = {column: read_current(spark, table_location(root, f"constrained/{parent}")).select(key)
                       for child, column, parent, key in FOREIGN_KEYS if child == name}
            checked = materialize(check_rows(rows, PRIMARY_KEYS[name], parents))
            away = table_location(root, f"rejected/{name}")
            write_version(rejected_rows(checked), away, note="rejected")
            why = {r["reason"]: r["count"] for r in read_current(spark, away).groupBy("reason").count().collect()}
            accepted = accepted_rows(checked)
        else:
            accepted = rows
        stored = write_version(accepted, place, note="accepted")["rows"]
        report.append((name, rows.count(), stored, why.get(MISSING_PARENT, 0), why.get(REPEATED_KEY, 0)))
    return spark.createDataFrame(report, "table_name string, rows_read bigint, accepted bigint, missing_parent bigint, repeated_key bigint")


def export_csv(spark: SparkSession, df: DataFrame, location: str) -> dict:
    """Write a new version of an export, read it back, and make it the current one; returns its counts."""
    version = new_version()
    path = f"{location}/data-{version}"
    write_csv(df, path)
    back = read_csv(spark, path, df.schema)
    rows = back.count()
    commit_version(spark, location, version, path, rows, "csv export")
    return {"columns": len(df.columns), "rows_exported": rows, "rows_matching": back.intersectAll(df).count()}


def export_csv_tables(spark: SparkSession, base: str, warehouse: str | None = None) -> DataFrame:
    """Export the cleaned tables and the customer segments as CSV; the latest committed version of each is current."""
    root = warehouse or warehouse_location(spark)
    master = pipeline.build_orders_master(spark, base, root)
    tables = {
        "build_orders_master": master,
        "clean_products": pipeline.clean_products(spark, base, root),
        "geolocation_in_box": pipeline.geolocation_in_box(spark, base, root),
        "rfm_segments": pipeline.store(spark, rfm_ops.rfm_segments(rfm_ops.rfm_base(master)), "customer_segments", root),
    }
    rows = [(name, *export_csv(spark, df, table_location(root, f"csv/{name}")).values()) for name, df in tables.items()]
    return spark.createDataFrame(rows, "table_name string, columns int, rows_exported bigint, rows_matching bigint")


def segment_migration(spark: SparkSession, base: str, warehouse: str | None = None) -> DataFrame:
    """Store every person's segment at each month start; report how many move from which segment to which."""
    master = materialize(pipeline.build_orders_master(spark, base, warehouse))
    monthly = rfm_ops.rfm_segments(materialize(rfm_ops.monthly_rfm_base(master)), by=("snapshot",))
    return rfm_ops.segment_migration(pipeline.store(
        spark, monthly.select("snapshot", "customer_unique_id", "segment"), "segment_snapshots", warehouse))
