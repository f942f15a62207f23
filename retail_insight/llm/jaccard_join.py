"""Exact n-gram Jaccard join: groups of documents connected by similar shingle sets.

Equal sets are folded into one node first.  Signatures (PartEnum, or the rarest shingles
if sets may differ more) then bring every similar pair into a common bucket.  Strangers meet there too, when they share a
passage; a small bitmap of each set proves for most of them that they differ too much, so that they are not linked.  What
is linked forms clusters, and only inside a cluster are the sets themselves compared.  Large buckets and clusters are cut into blocks, so no
task holds more than two blocks, and a task returns a spanning forest instead of all its pairs.
"""

from __future__ import annotations

import itertools
import zlib
from collections.abc import Iterator

import numpy as np

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .components import connected, split_by_ids, stored
from .texts import SPACED_WORDS, Words, map_texts, mixed, quoted, sliced, windows

COUNTER_BITS = 24
SKETCH_WORDS = 16      # 64-bit words in the bitmap of a set
BLOCK_SHINGLES = 1 << 21
SMALL = 32             # sets in a bucket that is handled together with others


class PartEnum:
    """Signatures for sets of 64-bit features: sets similar enough share at least one.

    Sizes are cut into bands in which the smallest set is ``percent`` of the
    largest, so similar sets lie in one band or in neighbours.  For a band the
    similarity bounds the features in which two sets differ, by ``k``.  The
    feature domain is split into ``k // spare + 1`` parts, one of which at least
    differs in fewer than ``spare`` features; that part is split again into ``spare + extra``
    pieces, of which some ``extra + 1`` agree.  A signature is the content of one such choice of pieces.
    """

    def __init__(self, percent: int, spare: int = 2, extra: int = 0):
        self.percent, self.spare = percent, spare
        self.pieces = spare + extra
        self.choices = np.array(list(itertools.combinations(range(self.pieces), extra + 1)))
        self.tops = [1]

    def band(self, size: int) -> int:
        while self.tops[-1] < size:
            self.tops.append((self.tops[-1] + 1) * 100 // self.percent)
        return int(np.searchsorted(self.tops, size))

    def differing(self, band: int) -> int:
        """Most features in which two similar sets differ, the larger one lying in ``band``."""
        self.band(self.tops[-1] + 1) if band >= len(self.tops) else None
        return 2 * self.tops[band] * (100 - self.percent) // (100 + self.percent)

    def signatures(self, features: np.ndarray) -> np.ndarray:
        """Signatures of one set of distinct features, for its own band and as the smaller partner of the next."""
        own = self.band(len(features))
        out = []
        for band in (own, own + 1):
            k = self.differing(band)
            if k == 0:  # only equal sets are similar
                parts, choices, pieces = 1, np.array([[0]]), 1
            else:
                parts, choices, pieces = k // self.spare + 1, self.choices, self.pieces
            spread = mixed(features + np.uint64(band))
            piece = ((spread >> np.uint64(32)) * np.uint64(parts * pieces)) >> np.uint64(32)
            value = mixed(spread)
            low = np.bincount(piece.view(np.int64), value & np.uint64(0xFFFFFFFF), parts * pieces)
            high = np.bincount(piece.view(np.int64), value >> np.uint64(32), parts * pieces)
            content = low.astype(np.uint64) + (high.astype(np.uint64) << np.uint64(32))
            content = mixed(content + np.arange(parts * pieces, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
            chosen = content.reshape(parts, pieces)[:, choices].sum(axis=2, dtype=np.uint64)
            out.append(mixed(chosen.ravel() + np.uint64(band)))
        return np.concatenate(out)


class RarestFeatures:
    """Signatures for sets of 64-bit features: the rarest of each, so many that similar sets share at least one.

    Similar sets have ``percent`` of the larger one in common, so the first common feature in any fixed order is among
    the first ``100 - percent`` percent of both, and one more.  Rare features first keeps the buckets small; ``counts``
    only has to be about right.
    """

    def __init__(self, percent: int, counts: Broadcast):
        self.percent, self.counts = percent, counts.value

    def signatures(self, features: np.ndarray) -> np.ndarray:
        order = np.lexsort((features, self.counts[_counter(features)]))
        return features[order[:len(features) + self.percent * -len(features) // 100 + 1]]


def _counter(features: np.ndarray) -> np.ndarray:
    return (features >> np.uint64(64 - COUNTER_BITS)).view(np.int64)


def feature_counts(docs: DataFrame, text: str, n: int) -> np.ndarray:
    """About how many texts hold each shingle: all shingles share 2 ** ``COUNTER_BITS`` counters, which stop at 255."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << COUNTER_BITS, np.uint8)
        for part in sliced(batches, "text", 1 << 21):
            at, more = np.unique(_counter(np.concatenate(shingle_sets(part.column("text").to_pylist(), n))), return_counts=True)
            counts[at] = np.minimum(counts[at] + more, 255)
        yield pa.RecordBatch.from_pydict({"counts": [zlib.compress(counts, 1)]})

    def merged(tables: list[bytes]) -> np.ndarray:
        total = np.zeros(1 << COUNTER_BITS, np.uint8)
        for table in tables:
            more = np.frombuffer(zlib.decompress(table), np.uint8)
            total = np.minimum(total, 255 - more) + more
        return total

    def merge(table: pa.Table) -> pa.Table:
        return pa.table({"counts": [zlib.compress(merged(table.column("counts").to_pylist()), 1)]})

    parts = docs.select(F.col(quoted(text)).cast("binary").alias("text")).mapInArrow(count, "counts binary")
    for groups in (16, 1):  # merged in two steps, so that only one table reaches the driver
        parts = parts.withColumn("part", F.spark_partition_id() % groups).groupBy("part").applyInArrow(merge, "counts binary")
    return merged([r["counts"] for r in parts.collect()])


def shingle_sets(texts: list[bytes | None], n: int) -> list[np.ndarray]:
    """Distinct ``n``-word shingles of each text as sorted hashes; fewer words make one shingle, no words none."""
    words = Words(texts, SPACED_WORDS)
    shingles = words.windows(n)
    return [np.unique(shingles[lo:hi - n + 1]) if hi - lo >= n else
            windows(words.hashes[lo:hi], hi - lo) if hi > lo else np.zeros(0, np.uint64)
            for lo, hi in zip(words.first[:-1].tolist(), words.first[1:].tolist())]


def sketch(features: np.ndarray) -> np.ndarray:
    """A bitmap in which every feature flips one bit, so two bitmaps differ in no more bits than their sets in features."""
    odd = np.bincount((mixed(features) >> np.uint64(32)).view(np.int64) % (64 * SKETCH_WORDS), minlength=64 * SKETCH_WORDS) % 2
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def likely_forest(sizes: np.ndarray, sketches: np.ndarray, percent: int) -> np.ndarray:
    """For each set the smallest index it is connected to by pairs that may be similar, judged by size and bitmap."""
    group, rest = np.arange(len(sizes)), np.arange(len(sizes))
    while len(rest):
        root, rest = rest[0], rest[1:]
        reached = [root]
        while reached and len(rest):  # a group of near copies is done after its first member
            i = reached.pop()
            differing = np.bitwise_count((sketches[rest] ^ sketches[i]).view(np.uint64)).sum(axis=1, dtype=np.int64)
            differing = np.maximum(differing, np.abs(sizes[rest] - sizes[i]))
            near = (100 + percent) * differing <= (100 - percent) * (sizes[rest] + sizes[i])
            group[rest[near]] = root
            reached += rest[near].tolist()
            rest = rest[~near]
    return group


def forest(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the smallest index it is connected to by similar pairs."""
    sizes = np.array([len(s) for s in sets])
    features, code = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(code, kind="stable")
    holders, at = owner[order], np.concatenate([[0], np.cumsum(np.bincount(code, minlength=len(features)))])
    group = np.arange(len(sets))
    begin = np.concatenate([[0], np.cumsum(sizes)])
    for i in range(len(sets)):
        own = code[begin[i]:begin[i + 1]]
        count = at[own + 1] - at[own]
        spots = np.repeat(at[own] - np.concatenate([[0], np.cumsum(count)[:-1]]), count) + np.arange(count.sum())
        common = np.bincount(holders[spots], minlength=len(sets))
        near = np.flatnonzero(100 * common >= percent * (sizes + sizes[i] - common))
        labels = np.unique(group[near])
        if len(labels) > 1:
            group[np.isin(group, labels)] = labels[0]
    return group


def similar_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", n: int = 3, percent: int = 90,
                   block: int = 1000) -> DataFrame:
    """(doc_id, n_shingles, component_id) for each row of ``docs``.

    A document's set holds its distinct runs of ``n`` words (white space parts
    words, A-Z are lower-cased); a shorter text is one shingle.  Two documents are
    linked if 100 * common >= ``percent`` * union, and ``component_id`` is the smallest id that
    links reach.  Null texts and texts without words have no shingles and stay alone.  Ids are whole
    numbers and not null; repeated rows get the same answer each.
    """
    # below 90 percent PartEnum's pieces get so small that many are empty, and empty pieces connect all sets
    counts = docs.sparkSession.sparkContext.broadcast(feature_counts(docs, text, n)) if percent < 90 else None

    def make():
        enum = PartEnum(percent) if counts is None else RarestFeatures(percent, counts)

        def work(texts):
            sets = shingle_sets(texts, n)
            keys = [int(mixed(s + np.uint64(len(s))).sum(dtype=np.uint64).view(np.int64)) for s in sets]
            return [len(s) for s in sets], keys, [sketch(s) for s in sets], [enum.signatures(s).view(np.int64) if len(s) else [] for s in sets]

        return work

    made = stored(map_texts(docs, make, "n bigint, node bigint, sketch array<bigint>, signatures array<bigint>", text, [doc_id])
                  .select(F.col("row")[doc_id].cast("long").alias("id"), "found.*"))
    held = made.where("n > 0")
    first = stored(held.groupBy("node").agg(F.min("id").alias("id"), F.first("n").alias("n")))
    nodes = held.join(first.select("node", "id"), ["node", "id"])
    clusters = stored(connected(_candidates(nodes, percent, block)))
    links = stored(_links(docs.select(F.col(quoted(doc_id)).cast("long").alias("id"), F.col(quoted(text)).alias("text")),
                          clusters, first, n, percent, block))
    groups = first.drop("n").join(connected(links), "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = groups.groupBy("component").agg(F.min("id").alias("component_id"))
    labels = stored(groups.join(smallest, "component").select("node", "component_id"))
    return made.join(labels, "node", "left").select(
        F.col("id").alias(doc_id), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))


def _candidates(nodes: DataFrame, percent: int, block: int) -> DataFrame:
    """Edges that connect all nodes which share a signature and may be similar."""
    # dealt once; both the buckets and their members are read from this exchange, which they can only share if the
    # null checks of the later joins stand before it already
    signed = nodes.where("node is not null").select("node", F.explode("signatures").alias("signature")).where(
        "signature is not null").repartition("signature")
    buckets = signed.groupBy("signature").agg(F.count("*").alias("size"), F.min("node").alias("a"), F.max("node").alias("b")).where("a <> b")
    member = nodes.select("node", F.struct("node", "n", "sketch").alias("member"))
    pairs = buckets.where("size = 2").select("a", "b").distinct()
    pairs = pairs.join(member.toDF("a", "one"), "a").join(member.toDF("b", "two"), "b").select(F.array("one", "two").alias("members"))
    held = signed.join(buckets.where("size > 2").select("signature", "size"), "signature").join(member, "node")
    small = held.where(F.col("size") <= SMALL).groupBy("signature").agg(F.collect_list("member").alias("members"))

    blocks = F.ceil(F.col("size") / block).cast("int")
    large = held.where(F.col("size") > SMALL).withColumn("blocks", blocks).withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    large = large.select("signature", "own", "member.*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")).select(
        "signature", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "node", "n", "sketch")

    def edges(members: pa.StructArray | pa.Table, ends: np.ndarray) -> dict[str, np.ndarray]:
        """Edges within each run of members."""
        column = members.field if isinstance(members, pa.StructArray) else lambda c: members.column(c).combine_chunks()
        names, sizes = (column(c).to_numpy(zero_copy_only=False) for c in ("node", "n"))
        sketches = column("sketch").flatten().to_numpy(zero_copy_only=False).reshape(-1, SKETCH_WORDS)
        to = np.zeros(len(names), np.int64)
        for lo, hi in zip(ends[:-1].tolist(), ends[1:].tolist()):
            to[lo:hi] = lo + likely_forest(sizes[lo:hi], sketches[lo:hi], percent)
        tied = np.flatnonzero(to != np.arange(len(to)))
        return {"a": names[tied], "b": names[to[tied]]}

    def many(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("members")
            yield pa.RecordBatch.from_pydict(edges(lists.flatten(), np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])))

    fields = "a bigint, b bigint"
    return pairs.union(small.select("members")).mapInArrow(many, fields).union(
        large.groupBy("signature", "i", "j").applyInArrow(lambda t: pa.table(edges(t, np.array([0, t.num_rows]))), fields))


def _links(texts: DataFrame, clusters: DataFrame, first: DataFrame, n: int, percent: int, block: int) -> DataFrame:
    """Edges that connect exactly the nodes which similar pairs within each cluster connect."""
    known = clusters.join(first, "node")
    sizes = known.groupBy("component").agg(
        F.ceil(F.greatest(F.count("*") / block, F.sum("n") / BLOCK_SHINGLES)).cast("int").alias("blocks"))
    members = stored(known.drop("n").join(sizes, "component").withColumn(
        "own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")))  # texts outside all clusters need not be moved
    held = split_by_ids(texts, "id", members.select("id"))[0].join(members, "id").dropDuplicates(["id"])

    def make():
        return lambda batch: [[s.tobytes() for s in shingle_sets(batch, n)]]

    sets = map_texts(held, make, "features binary", "text", ["node", "component", "blocks", "own"])
    tasks = sets.select("row.*", "found.features", F.explode(F.sequence(F.lit(0), F.col("row.blocks") - 1)).alias("other")).select(
        "node", "features", "component", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))

    def compare(table: pa.Table) -> pa.Table:
        nodes = table.column("node").to_numpy()
        group = forest([np.frombuffer(x, np.uint64) for x in table.column("features").to_pylist()], percent)
        tied = np.flatnonzero(group != np.arange(len(group)))
        return pa.table({"a": nodes[tied], "b": nodes[group[tied]]})

    return tasks.groupBy("component", "i", "j").applyInArrow(compare, "a bigint, b bigint")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-identical documents: three-word shingles that agree to 90 percent."""
    return similar_groups(spark.read.parquet(f"{folder}/documents.parquet"))
