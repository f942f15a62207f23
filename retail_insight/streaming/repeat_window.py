"""Per new buyer: first purchase, second purchase and the 30-day repurchase window, as a stream.

Valid orders arrive in any order, however late.  Each micro-batch is folded with
ordinary aggregates to every person's two earliest purchases and the latest purchase time seen,
and written to a folder named by its batch id; a batch that is replayed after a failure replaces its
folder, so a restart from the checkpoint never counts twice.  Two earliest purchases merge
without loss, so the result is exact for any disorder and needs no watermark and no state
that grows with time.  Each run ends by merging all folders so far into one, which later results start from
once it is committed; a merge that stops half-way is never read.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import floor_days, is_valid_order
from ..sources.schemas import RAW_SCHEMAS
from ..sources.warehouse import current_version, is_missing, write_version

PURCHASES = "customer_unique_id string, order_id string, ts timestamp_ntz, latest timestamp_ntz"


def purchases(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Valid orders of known persons with their purchase time."""
    valid = orders.where(is_valid_order()).select("order_id", "customer_id", F.col("order_purchase_timestamp").alias("ts"))
    persons = customers.where(F.col("customer_unique_id").isNotNull()).select("customer_id", "customer_unique_id")
    return valid.join(persons, "customer_id").select("customer_unique_id", "order_id", "ts", F.col("ts").alias("latest"))


def two_earliest(rows: DataFrame) -> DataFrame:
    """Each person's two earliest distinct purchases, and on every row the latest time in ``rows``."""
    latest = rows.agg(F.max("latest").alias("latest"))
    place = F.row_number().over(Window.partitionBy("customer_unique_id").orderBy("ts", "order_id"))
    kept = (rows.select("customer_unique_id", "order_id", "ts").distinct()
            .withColumn("place", place).where(F.col("place") <= 2).drop("place"))
    return kept.crossJoin(F.broadcast(latest))


def merged(spark: SparkSession, out: str) -> DataFrame:
    """The last committed merge together with the batches after it, with column ``batch``."""
    schema = f"{PURCHASES}, batch bigint"
    merge = current_version(spark, f"{out}/merged")
    last = int(merge["note"]) if merge else -1
    try:
        new = spark.read.schema(schema).parquet(f"{out}/batches").where(F.col("batch") > last)
    except AnalysisException as error:
        if not is_missing(error):
            raise
        new = spark.createDataFrame([], schema)
    if merge is None:
        return new
    return new.unionByName(spark.read.schema(PURCHASES).parquet(merge["path"]).withColumn("batch", F.lit(last).cast("bigint")))


def run(spark: SparkSession, orders_path: str, customers: DataFrame, out: str,
        max_files_per_trigger: int | None = None) -> None:
    """Process all available orders into ``out`` and stop; rerunning resumes from the checkpoint."""
    opts = {"maxFilesPerTrigger": str(max_files_per_trigger)} if max_files_per_trigger else {}
    orders = spark.readStream.schema(RAW_SCHEMAS["shop_orders"]).options(**opts).parquet(orders_path)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        two_earliest(batch).write.mode("overwrite").parquet(f"{out}/batches/batch={batch_id}")

    query = (purchases(orders, customers).writeStream.foreachBatch(write_batch)
             .option("checkpointLocation", f"{out}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    rows = merged(spark, out)
    newest, folders = rows.agg(F.max("batch"), F.countDistinct("batch")).first()
    if folders > 1:
        write_version(two_earliest(rows), f"{out}/merged", note=str(newest))


def result(spark: SparkSession, out: str, window_days: int = 30) -> DataFrame:
    """Per person: first and second purchase, whether the second came within the window, and whether that is closed."""
    pairs = two_earliest(merged(spark, out)).groupBy("customer_unique_id", "latest").agg(
        F.array_sort(F.collect_list(F.struct("ts", "order_id"))).alias("p"))
    found = pairs.select("customer_unique_id", "latest", F.get("p", F.lit(0))["ts"].alias("first_ts"),
                         F.get("p", F.lit(1))["ts"].alias("second_ts"))
    again = F.col("second_ts").isNotNull() & (floor_days("second_ts", "first_ts") <= window_days)
    return found.select("customer_unique_id", "first_ts", "second_ts", again.alias("repurchased_30"),
                        (again | (floor_days("latest", "first_ts") >= window_days)).alias("closed"))
