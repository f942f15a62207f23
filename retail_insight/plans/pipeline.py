"""Jobs that store tables: raw load, validation gate, cleaned tables and the refresh.

Stored outputs go to versioned locations (see ``sources.warehouse``), so
reruns replace, restarts never expose half-written tables, and later steps
read the committed copy of earlier ones instead of recomputing them.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import cube as cube_ops
from ..operators import growth as growth_ops
from ..operators import master as master_ops
from ..operators import quality as quality_ops
from ..operators import rfm as rfm_ops
from ..sources.schemas import LOAD_ORDER, RAW_SCHEMAS
from ..sources.tables import read_raw, table_path
from ..sources.warehouse import is_missing, read_current, table_location, warehouse_location, write_version
from .reuse import materialize


class ValidationFailed(RuntimeError):
    """Raised when the raw tables do not pass the integrity report."""


def found_tables(spark: SparkSession, base: str) -> dict[str, DataFrame | None]:
    """Raw tables as stored (their own columns), ``None`` for a table that is missing."""
    out: dict[str, DataFrame | None] = {}
    for name in RAW_SCHEMAS:
        try:
            out[name] = spark.read.parquet(table_path(base, name))
        except AnalysisException as error:
            if not is_missing(error):
                raise
            out[name] = None
    return out


def validate(spark: SparkSession, base: str, min_rows: dict[str, int] | int = 1) -> DataFrame:
    return quality_ops.validate_raw_tables(spark, found_tables(spark, base), min_rows)


def load_raw_tables(spark: SparkSession, base: str, warehouse: str | None = None) -> DataFrame:
    """Load the nine raw tables with declared schemas, parents first; report rows read and written."""
    root = warehouse or warehouse_location(spark)
    rows = []
    for order, name in enumerate(LOAD_ORDER, start=1):
        df = read_raw(spark, base, name)
        read = df.count()
        written = write_version(df, table_location(root, f"raw/{name}"), note="load")["rows"]
        rows.append((name, order, read, written))
    return spark.createDataFrame(rows, "table_name string, load_order int, rows_read bigint, rows_written bigint")


def store(spark: SparkSession, df: DataFrame, name: str, warehouse: str | None = None) -> DataFrame:
    """Write ``df`` as the new current version of table ``name`` and read the committed copy back."""
    loc = table_location(warehouse or warehouse_location(spark), name)
    write_version(df, loc, note=name)
    return read_current(spark, loc)


def build_orders_master(spark: SparkSession, base: str, warehouse: str | None = None) -> DataFrame:
    """Store the order master and the cleaning rule impact; return the stored master."""
    t = {n: read_raw(spark, base, n) for n in RAW_SCHEMAS}
    store(spark, quality_ops.cleaning_rule_impact(t["shop_orders"], t["order_items"], t["order_reviews"],
                                                  t["geolocation"]), "cleaning_rule_impact", warehouse)
    m = master_ops.build_orders_master(t["shop_orders"], t["customers"], t["order_items"],
                                       t["order_payments"], t["order_reviews"])
    return store(spark, m, "orders_master", warehouse)


def clean_products(spark: SparkSession, base: str, warehouse: str | None = None) -> DataFrame:
    p = master_ops.clean_products(read_raw(spark, base, "products"), read_raw(spark, base, "category_names"))
    return store(spark, p, "products_clean", warehouse)


def geolocation_in_box(spark: SparkSession, base: str, warehouse: str | None = None) -> DataFrame:
    return store(spark, master_ops.geolocation_in_box(read_raw(spark, base, "geolocation")), "geolocation_in_box",
                 warehouse)


def rfm_segments(spark: SparkSession, base: str, warehouse: str | None = None) -> DataFrame:
    """Store the customer segment table built from a stored master."""
    m = build_orders_master(spark, base, warehouse)
    return store(spark, rfm_ops.rfm_segments(rfm_ops.rfm_base(m)), "customer_segments", warehouse)


def sales_cube(spark: SparkSession, base: str, warehouse: str | None = None) -> DataFrame:
    """Store the sales cube for the dashboard."""
    t = {n: read_raw(spark, base, n) for n in RAW_SCHEMAS}
    m = materialize(master_ops.build_orders_master(t["shop_orders"], t["customers"], t["order_items"],
                                                   t["order_payments"], t["order_reviews"]))
    return store(spark, cube_ops.sales_cube(m, t["order_items"], t["products"], t["category_names"]), "sales_cube", warehouse)


def analytics_refresh(spark: SparkSession, base: str, warehouse: str | None = None,
                      min_rows: dict[str, int] | int = 1) -> DataFrame:
    """Validate, then rebuild the cleaned tables, master, segments and report tables in order.

    Nothing is written when validation fails; the run raises ``ValidationFailed``.
    Every later step reads the committed copy of the steps before it.
    """
    report = validate(spark, base, min_rows)
    if not quality_ops.all_ok(report):
        bad = [r["table_name"] for r in report.where(~F.col("ok")).select("table_name").collect()]
        raise ValidationFailed(f"raw tables failed validation: {', '.join(bad)}")
    root = warehouse or warehouse_location(spark)
    t = {n: read_raw(spark, base, n) for n in RAW_SCHEMAS}
    steps = []

    def step(name: str, df: DataFrame) -> DataFrame:
        loc = table_location(root, name)
        info = write_version(df, loc, note="refresh")
        steps.append((len(steps) + 1, name, info["rows"]))
        return read_current(spark, loc)

    step("clean_products", master_ops.clean_products(t["products"], t["category_names"]))
    step("geolocation_in_box", master_ops.geolocation_in_box(t["geolocation"]))
    m = step("build_orders_master", master_ops.build_orders_master(
        t["shop_orders"], t["customers"], t["order_items"], t["order_payments"], t["order_reviews"]))
    seg = step("rfm_segments", rfm_ops.rfm_segments(rfm_ops.rfm_base(m)))
    step("segment_summary", rfm_ops.segment_summary(seg))
    ranked = growth_ops.order_rank(m)
    step("growth_decomposition", growth_ops.growth_decomposition(ranked))
    step("cohort_retention", growth_ops.cohort_retention(m))
    return spark.createDataFrame(steps, "step_no int, output string, rows_written bigint")
