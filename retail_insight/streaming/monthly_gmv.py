"""Running monthly orders and GMV of valid orders from two streams: orders and item lines.

Lines and their order arrive in any order.  Valid orders are joined to their
lines by a stream-stream inner join on ``order_id``: whichever side comes
first waits in the join's checkpointed state store (kept in the JVM, no Python
per order), and each line is emitted once, when both sides are known.  Lines of
orders that are not valid never find a partner.  Valid orders also count
themselves, so orders without lines add an order and no GMV.

Each micro-batch is folded to one delta row per month and written to a folder
named by its batch id, replacing that folder if the batch is replayed after a
failure; with the checkpoint, a restart resumes from the last committed batch
and nothing is counted twice.  The monthly result is the sum of the deltas.

State lies on the executors' disks (RocksDB), so memory does not grow with the number of orders and lines.
Neither table carries an event time that bounds how late a line may follow its order, so by default state is
kept for ever.  A feed that delivers both sides within some time of each other can name it (``lateness``):
what has waited longer than that, by the time its file arrived, is dropped.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.columns import is_valid_order, month_text
from ..sources.schemas import RAW_SCHEMAS
from ..sources.warehouse import is_missing

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
DELTA_SCHEMA = T.StructType([T.StructField("ym", T.StringType()), T.StructField("orders", T.LongType()),
                             T.StructField("gmv", T.DecimalType(20, 2))])


def monthly_gmv_events(orders: DataFrame, items: DataFrame, lateness: str | None = None) -> DataFrame:
    """One (ym, orders, gmv) row per valid order (1, 0) and per line of a valid order (0, value).

    With ``lateness`` (such as '3 days'), both tables need the column ``arrived``, and a line counts only if it
    arrived within that time before or after its order.
    """
    when = ["arrived"] if lateness else []
    valid = orders.where(is_valid_order()).select(
        "order_id", month_text("order_purchase_timestamp").alias("ym"), *when)
    lines = items.select(F.col("order_id").alias("_line_order"),
                         (F.col("price") + F.col("freight_value")).cast("decimal(20,2)").alias("value"),
                         *[F.col(c).alias("_line_arrived") for c in when])
    same = valid["order_id"] == lines["_line_order"]
    if lateness:
        valid, lines = valid.withWatermark("arrived", lateness), lines.withWatermark("_line_arrived", lateness)
        same = F.expr(f"order_id = _line_order and _line_arrived between arrived - interval {lateness} and arrived + interval {lateness}")
    joined = valid.join(lines, same, "inner")
    order_rows = valid.select("ym", F.lit(1).cast("bigint").alias("orders"),
                              F.lit(0).cast("decimal(20,2)").alias("gmv"))
    line_rows = joined.select("ym", F.lit(0).cast("bigint").alias("orders"), F.col("value").alias("gmv"))
    return order_rows.unionByName(line_rows)


def fold_batch(batch: DataFrame) -> DataFrame:
    """The month deltas of one micro-batch."""
    return batch.groupBy("ym").agg(F.sum("orders").cast("bigint").alias("orders"),
                                   F.sum("gmv").cast("decimal(20,2)").alias("gmv"))


def run(spark: SparkSession, orders_path: str, items_path: str, out: str,
        max_files_per_trigger: int | None = None, lateness: str | None = None) -> None:
    """Process everything available in the two sources into ``out`` and stop (restartable)."""
    opts = {"maxFilesPerTrigger": str(max_files_per_trigger)} if max_files_per_trigger else {}

    def source(name: str, path: str) -> DataFrame:
        rows = spark.readStream.schema(RAW_SCHEMAS[name]).options(**opts).parquet(path)
        return rows.select("*", F.col("_metadata.file_modification_time").alias("arrived")) if lateness else rows

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        fold_batch(batch).write.mode("overwrite").parquet(f"{out}/deltas/batch-{batch_id:012d}")

    events = monthly_gmv_events(source("shop_orders", orders_path), source("order_items", items_path), lateness)
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ON_DISK)  # a query takes its settings when it starts
    try:
        q = (events.writeStream.foreachBatch(write_batch).option("checkpointLocation", f"{out}/checkpoint")
             .outputMode("append").trigger(availableNow=True).start())
    finally:
        spark.conf.set(STATE_STORE, before)
    q.awaitTermination()


def result(spark: SparkSession, out: str) -> DataFrame:
    """Monthly orders and GMV: the sum of all committed deltas."""
    try:
        d = spark.read.schema(DELTA_SCHEMA).option("recursiveFileLookup", "true").parquet(f"{out}/deltas")
    except AnalysisException as error:
        if not is_missing(error):  # otherwise no batch has committed yet (empty sources)
            raise
        d = spark.createDataFrame([], DELTA_SCHEMA)
    return d.groupBy("ym").agg(F.sum("orders").cast("bigint").alias("orders"),
                               F.sum("gmv").cast("decimal(20,2)").alias("gmv"))
