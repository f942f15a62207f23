"""Runnable streaming jobs over a folder of raw tables.

Each job keeps its sink and checkpoint at a stable location per source folder
under the warehouse, so running it again resumes from the checkpoint instead
of recounting.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from ..sources.tables import read_raw
from ..sources.warehouse import table_location, warehouse_location
from ..streaming import monthly_gmv, repeat_window


def stream_path(base: str, name: str) -> str:
    """Source path of a table for the file stream source.

    The file source wants a folder or a pattern; a one-character class
    (``[s]hop_orders.parquet``) matches exactly the table whether it is stored
    as one file or as a folder of part files.
    """
    return f"{base.rstrip('/')}/[{name[0]}]{name[1:]}.parquet"


def _location(spark: SparkSession, base: str, job: str, warehouse: str | None) -> str:
    digest = hashlib.sha1(base.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return table_location(warehouse or warehouse_location(spark), f"streams/{job}-{digest}")


def stream_monthly_gmv(spark: SparkSession, base: str, warehouse: str | None = None) -> DataFrame:
    out = _location(spark, base, "monthly_gmv", warehouse)
    monthly_gmv.run(spark, stream_path(base, "shop_orders"), stream_path(base, "order_items"), out)
    return monthly_gmv.result(spark, out)


def stream_repeat_window(spark: SparkSession, base: str, warehouse: str | None = None, window_days: int = 30) -> DataFrame:
    out = _location(spark, base, "repeat_window", warehouse)
    repeat_window.run(spark, stream_path(base, "shop_orders"), read_raw(spark, base, "customers"), out)
    return repeat_window.result(spark, out, window_days)
