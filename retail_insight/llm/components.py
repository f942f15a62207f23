"""Connected components of a large graph, as DataFrame joins."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ID_SLOTS = 1 << 26  # a million 64-bit words at most


def shared_folder(spark: SparkSession) -> str:
    """A new folder below ``spark.checkpoint.dir``, which every executor reaches."""
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise ValueError("spark.checkpoint.dir is not set; point it at a folder that all executors share")
    return f"{root.rstrip('/')}/{uuid.uuid4().hex}"


def stored(df: DataFrame) -> DataFrame:
    """Write once to the shared folder and go on from the files, so that a lost executor repeats nothing before."""
    path = shared_folder(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def split_by_ids(rows: DataFrame, key: str, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``rows`` whose ``key`` may be in the only column of ``ids``, and those whose key certainly is not.

    Both are whole numbers.  A bitmap of hashed ids, bounded by ``ID_SLOTS``, tells the rows apart where they lie, so that
    a join which follows need not move the long texts of the others.
    """
    slot = lambda c: F.pmod(F.xxhash64(F.col(c).cast("long")), F.lit(ID_SLOTS))
    held = ids.select(slot(ids.columns[0]).alias("_slot")).groupBy(F.shiftright("_slot", 6).alias("_word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(_slot % 64 as int))")).alias("_bits"))
    marked = rows.withColumn("_slot", slot(key)).withColumn("_word", F.shiftright("_slot", 6)).join(F.broadcast(held), "_word", "left")
    found = F.coalesce(F.getbit("_bits", (F.col("_slot") % 64).cast("int")), F.lit(0)) == 1
    return marked.where(found).select(rows.columns), marked.where(~found).select(rows.columns)


def without_ids(rows: DataFrame, key: str, ids: DataFrame) -> DataFrame:
    """``rows`` whose ``key`` is not in the only column of ``ids``."""
    maybe, others = split_by_ids(rows, key, ids)
    return others.unionByName(maybe.join(ids.toDF(key), key, "left_anti").select(rows.columns))


def connected(edges: DataFrame) -> DataFrame:
    """(node, component) for each node of ``edges`` (columns ``a`` and ``b``, long); component is its smallest node.

    Alternates two steps until nothing changes: each node hands its larger
    neighbours, then its smaller ones, to the smallest node it knows.  Only
    aggregates and equi-joins touch the edges, so a node with very many
    neighbours is folded before the shuffle and split in the join.
    """
    now = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        state = tuple(now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == before or not state[0]:
            return now.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component")).union(
                now.select("b", "b").distinct().join(now.select(F.col("a").alias("b")).distinct(), "b", "left_anti")
                .select("b", F.col("b").alias("component")) if state[0] else now)
        before = state
        both = now.union(now.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        now = stored(small.select("a", F.col("m").alias("b")).union(small.select("b", "m")).where("a <> b").distinct())
