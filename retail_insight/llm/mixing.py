"""Mix sources of text to target weights by copying documents a whole number of times.

A source's target divided by its size says how many copies each of its documents should get, usually no whole number.
Pivotal rounding makes it one without changing the sum: two documents with fractional parts are paired, and mass moves at
random from one to the other until one of them is 0 or 1; the other goes on to the next pair.  Each block of documents is
settled in one task and leaves one document over; those left over form the blocks of the next level, until a source has
none left.  Pairs are alike in size, so the words taken stay as close to the target as the copies do.

Fractions are whole numbers of 1/2**40, so nothing is lost in rounding.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .components import stored
from .texts import quoted

ONE = 1 << 40
BLOCK = 256  # documents settled together; more than there are size classes, so that each level leaves fewer over


def word_count(text: Column) -> Column:
    """Number of words parted by white space; null texts have none.  Keeps one character per word, not a list of them."""
    space = r"\x20\x09-\x0D"
    return F.length(F.regexp_replace(F.coalesce(text, F.lit("")), rf"[{space}]*+([^{space}]?+)[^{space}]*+", "$1")).cast("long")


def repeating_weights(docs: DataFrame, source: str = "source", count: int = 3) -> DataFrame:
    """(source, weight): weights 1 to ``count``, repeating, over the sources in order of their code points, null last."""
    order = F.col("source").asc_nulls_last()
    sources = docs.select(F.col(quoted(source)).alias("source")).distinct()
    placed = stored(sources.repartitionByRange(order).sortWithinPartitions(order).select(
        "source", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("at")))
    before = placed.groupBy("part").agg(F.count("*").alias("n"), F.min("at").alias("first"))  # one row per partition
    before = before.select("part", "first", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    number = F.col("before") + F.col("at") - F.col("first")
    return placed.join(before, "part").select("source", (number % count + 1).alias("weight"))


def with_targets(sources: DataFrame, most: int = 3) -> DataFrame:
    """Adds ``target`` to (size, weight): the sum of all sizes shared by weight, but at most ``most`` times each size.

    What a full source cannot take is shared by weight among the others, until none is above its limit.
    """
    limit, weight, size = F.col("size") * most, F.col("weight"), F.col("size")
    total, weights = (float(x or 0) for x in sources.agg(F.sum("size"), F.sum("weight")).first())
    level, full = total / weights if weights else 0.0, 0
    while True:
        over = weight * level > limit
        taken, free, count = sources.agg(F.sum(F.when(over, limit)), F.sum(F.when(~over, weight)), F.count_if(over)).first()
        if count == full:
            return sources.withColumn("target", F.when(over, limit.cast("double")).otherwise(weight * level))
        level, full = (total - taken) / free if free else level, count


def _settle(docs: Column, whole_source: Column, seed: int) -> Column:
    """Pair the documents of a block in turn; all end up with ``part`` 0 or ``ONE`` but one, and that one too if no others are left."""
    def pair(state: Column, new: Column) -> Column:
        old = state["left"]
        mass = old["part"] + new["part"]
        small = mass <= ONE
        span = F.when(small, mass).otherwise(2 * ONE - mass)
        odds = F.when(small, old["part"]).otherwise(ONE - new["part"])
        hit = F.pmod(F.xxhash64(old["doc"], new["doc"], F.lit(seed)), F.greatest(span, F.lit(1))) < odds
        stays = hit == small  # whether the old one goes on to the next pair
        done = F.struct(F.when(stays, new["doc"]).otherwise(old["doc"]).alias("doc"), F.when(small, 0).otherwise(ONE).alias("part"))
        left = F.struct(F.when(stays, old["doc"]).otherwise(new["doc"]).alias("doc"), F.when(small, mass).otherwise(mass - ONE).alias("part"))
        return F.struct(left.alias("left"), F.array_append(state["done"], done).alias("done"))

    def finish(state: Column) -> Column:
        left = state["left"]
        up = F.pmod(F.xxhash64(left["doc"], F.lit(seed)), F.lit(ONE)) < left["part"]
        last = F.struct(left["doc"].alias("doc"), F.when(~whole_source, left["part"]).when(up, ONE).otherwise(0).alias("part"))
        return F.array_append(state["done"], last)

    start = F.struct(F.element_at(docs, 1).alias("left"), F.slice(docs, 1, 0).alias("done"))
    return F.aggregate(F.slice(docs, F.lit(2), F.size(docs)), start, pair, finish)


def rounded(docs: DataFrame, seed: int = 0) -> DataFrame:
    """Round ``part`` of (key, doc, part) to 0 or ``ONE`` so that the sum over each key stays within 1 of what it was.

    ``doc`` is a struct that starts with the size.  A key may hold any share of the rows: a block has about ``BLOCK``
    documents of similar size, and each level is written to the shared folder before the next one reads it.
    """
    open_, done, level = docs.where(F.col("part") > 0), docs.where(F.col("part") == 0), 0
    while True:
        alike = open_.withColumn("alike", F.floor(4 * F.log2(F.col("doc.size") + 1)))
        sizes = alike.groupBy("key", "alike").agg(F.count("*").alias("n"))  # at most about 200 rows a key
        all_ = F.sum("n").over(Window.partitionBy("key"))
        sizes = sizes.select("key", "alike", (all_ <= BLOCK).alias("whole"), F.ceil(F.col("n") / BLOCK).alias("blocks"))
        dealt = alike.join(sizes, ["key", "alike"]).select(
            "key", "whole", F.when(~F.col("whole"), F.col("alike")).alias("alike"),
            F.when(~F.col("whole"), F.pmod(F.xxhash64("doc", F.lit(seed + level)), "blocks")).alias("block"), F.struct("doc", "part").alias("one"))
        blocks = dealt.groupBy("key", "whole", "alike", "block").agg(F.sort_array(F.collect_list("one"), asc=False).alias("docs"))
        settled = stored(blocks.select("key", F.inline(_settle(F.col("docs"), F.col("whole"), seed + level))))
        done = done.union(settled.where(F.col("part") % ONE == 0))
        open_, level = settled.where(F.col("part") % ONE != 0), level + 1
        if open_.isEmpty():
            return done


def document_copies(docs: DataFrame, weights: DataFrame, doc_id: str = "doc_id", source: str = "source", text: str = "text",
                    most: int = 3, seed: int = 0) -> DataFrame:
    """How often the mix takes each document: id, source, size, rows, source_size, target, copies.

    All sources together keep their number of words; ``weights`` (source, weight) says how they share it, see
    ``with_targets``.  Sources that are missing there, or have no positive weight, are left out of the mix.  No document is
    taken more than ``most`` times.  Null sources form one source; null and empty texts have size 0 and add no words.  Rows that repeat id,
    source and size are decided once and counted in ``rows``.  Equal input gives an equal mix in every run.
    """
    given = docs.select(F.col(quoted(doc_id)).alias("id"), F.col(quoted(source)).alias("source"), word_count(F.col(quoted(text))).alias("size"))
    sized = stored(given.groupBy("id", "source", "size").agg(F.count("*").alias("rows")))
    weights = weights.select(F.col("source").alias("named"), "weight")
    sources = sized.groupBy("source").agg(F.sum(F.col("size") * F.col("rows")).alias("size"))
    sources = sources.join(weights, F.col("source").eqNullSafe(F.col("named")), "left").select(
        F.monotonically_increasing_id().alias("key"), F.col("source").alias("named"), "size",
        F.greatest(F.coalesce("weight", F.lit(0)), F.lit(0)).alias("weight"))
    sources = stored(with_targets(stored(sources), most).withColumnRenamed("size", "source_size"))
    rate = F.coalesce(F.try_divide(F.col("target"), F.col("source_size")), F.lit(0.0))
    wanted = F.least(F.round(rate * ONE).cast("long"), F.lit(most * ONE))
    shares = sized.join(sources, F.col("source").eqNullSafe(F.col("named"))).select(
        "key", F.struct("size", "id", "rows", F.floor(wanted / ONE).alias("whole")).alias("doc"), (wanted % ONE).alias("part"))
    done = rounded(shares, seed).select("key", "doc.*", "part")
    return done.join(sources, "key").select("id", F.col("named").alias("source"), "size", "rows", "source_size", "target",
                                            (F.col("whole") + F.col("part") / ONE).cast("long").alias("copies"))


def mix(docs: DataFrame, weights: DataFrame, doc_id: str = "doc_id", source: str = "source", text: str = "text",
        most: int = 3, seed: int = 0) -> DataFrame:
    """The mixed corpus: the rows of ``docs``, each as often as ``document_copies`` says."""
    chosen = document_copies(docs, weights, doc_id, source, text, most, seed).where("copies > 0").select(
        F.struct("id", "source", "size").alias("mixed_key"), "copies")
    key = F.struct(F.col(quoted(doc_id)).alias("id"), F.col(quoted(source)).alias("source"), word_count(F.col(quoted(text))).alias("size"))
    rows = docs.select(F.struct(*[F.col(quoted(c)) for c in docs.columns]).alias("row"), key.alias("row_key"))
    return rows.join(chosen, F.col("row_key").eqNullSafe(F.col("mixed_key"))).select(
        "row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document go into a mix of all sources with weights 1, 2 and 3."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = document_copies(docs, repeating_weights(docs))
    return found.select(F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"),
                        F.explode(F.sequence(F.lit(1), F.col("rows")))).drop("col")
