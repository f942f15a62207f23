"""Remove benchmark text from a training corpus.

The benchmark's windows of ``n`` consecutive words are broadcast as a hash set,
every training text is scanned, and each hash hit is compared word by word
before it counts.  The benchmark is measured first: up to ``block_bytes`` of it
are broadcast at once, and a larger one is searched for in several such passes.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .texts import ALNUM_WORDS, Words, map_texts, quoted

HIT = "struct<from_word: bigint, to_word: bigint, from_byte: bigint, to_byte: bigint>"


class WindowSet:
    """The windows of some benchmark items: per length, sorted hashes and where each window starts."""

    def __init__(self, items: list[tuple[str | None, bytes]], n: int):
        self.names = [name for name, _ in items]
        self.words = Words([text for _, text in items], ALNUM_WORDS)
        sizes = np.minimum(self.words.counts(), n)
        self.by_length = []
        for size in np.unique(sizes[sizes > 0]).tolist():
            held = np.flatnonzero(sizes == size)
            lo, count = self.words.first[held], self.words.counts()[held] - size + 1
            at = np.repeat(lo - np.concatenate([[0], np.cumsum(count)[:-1]]), count) + np.arange(count.sum())
            keys = self.words.windows(size)[at]
            order = np.argsort(keys, kind="stable")
            seen = np.zeros(1 << 20, bool)
            seen[keys >> np.uint64(44)] = True
            self.by_length.append((size, keys[order], at[order], seen))

    def occurrences(self, words: Words):
        """(text number, first word, length, item names) of every verified occurrence in ``words``."""
        for size, keys, starts, seen in self.by_length:
            hashes = words.windows(size)
            at = np.flatnonzero(seen[hashes >> np.uint64(44)])
            lo, hi = np.searchsorted(keys, hashes[at], "left"), np.searchsorted(keys, hashes[at], "right")
            text = words.text_of(at)
            real = (hi > lo) & (at + size <= words.first[text + 1])
            for t, i, a, b in zip(*(x[real].tolist() for x in (text, at, lo, hi))):
                tokens = words.run(i, size)
                same = [k for k in starts[a:b].tolist() if self.words.run(k, size) == tokens]
                if same:
                    yield t, i, size, {self.names[k] for k in self.words.text_of(np.array(same))}


def _blocks(benchmark: DataFrame, item: str, text: str, block_bytes: int) -> list[Broadcast]:
    """The whole benchmark as broadcasts of bounded size."""
    items = benchmark.select(F.col(quoted(item)).cast("string").alias("item"), F.col(quoted(text)).cast("binary").alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = max(1, math.ceil(size / block_bytes))
    parts = (items.where(F.pmod(F.xxhash64("item", "text"), F.lit(count)) == k) for k in range(count))
    return [items.sparkSession.sparkContext.broadcast([(r["item"], bytes(r["text"] or b"")) for r in part.toLocalIterator()])
            for part in parts]


def find_contamination(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
                       item_text: str = "text", n: int = 13, carry: list[str] | None = None,
                       block_bytes: int = 8 << 20) -> DataFrame:
    """Per document: its words, the runs of words inside benchmark windows, and the items found.

    Words are runs of ASCII letters, digits and non-ASCII characters after
    lower-casing A-Z.  An item of fewer than ``n`` words is one window; an item
    or document without words, or with a null text, has none.  Returns ``row``
    (the carried columns), ``n_words``, ``n_hit`` (words inside any window),
    ``hits`` (runs by word and by byte of the original text, end exclusive) and
    ``items`` (sorted, distinct, without null names).  Repeated rows are kept
    and judged one by one.
    """
    carry = docs.columns if carry is None else carry
    at, beside = (("row", text), []) if text in carry else ("text", ["text"])
    found = docs.select(F.struct(*[F.col(quoted(c)) for c in carry]).alias("row"), *[F.col(quoted(text)).alias(c) for c in beside],
                        F.array().cast(f"array<{HIT}>").alias("hits"), F.array().cast("array<string>").alias("items"))
    blocks = _blocks(benchmark, item, item_text, block_bytes)
    for left, block in zip(range(len(blocks) - 1, -1, -1), blocks):
        def make(block=block):
            windows = WindowSet(block.value, n)
            return lambda texts: _search(texts, windows)

        here = map_texts(found, make, f"n_words bigint, hits array<{HIT}>, items array<string>", at,
                         ["row", "hits", "items"] + beside * (left > 0))
        found = here.select("row.*", F.col("found").alias("new")).select(
            "row", *beside * (left > 0), "new.n_words", F.concat("hits", "new.hits").alias("hits"),
            F.concat("items", "new.items").alias("items"))
    hits = F.array_sort("hits")
    return found.select("row", "n_words", _words_within(hits).alias("n_hit"), hits.alias("hits"),
                        F.array_sort(F.array_distinct("items")).alias("items"))


def _search(texts: list[bytes | None], windows: WindowSet):
    words = Words(texts, ALNUM_WORDS)
    change, items = np.zeros(len(words.hashes) + 1, np.int64), [set() for _ in texts]
    for t, i, size, names in windows.occurrences(words):
        change[i] += 1
        change[i + size] -= 1
        items[t] |= names - {None}
    hits = [[] for _ in texts]
    inside, border = np.cumsum(change) > 0, np.zeros(len(change), bool)
    border[words.first] = True  # a run never goes on into the next text
    before = np.concatenate([[False], inside[:-1]])
    starts, ends = np.flatnonzero(inside & (border | ~before)), np.flatnonzero(before & (border | ~inside))
    text = words.text_of(starts)
    for t, a, b, lo, hi in zip(text.tolist(), (starts - words.first[text]).tolist(), (ends - words.first[text]).tolist(),
                               (words.starts[starts] - words.text_at[text]).tolist(),
                               (words.ends[ends - 1] - words.text_at[text]).tolist()):
        hits[t].append({"from_word": a, "to_word": b, "from_byte": lo, "to_byte": hi})
    return words.counts(), hits, [list(x) for x in items]


def _words_within(hits: Column) -> Column:
    """Number of words inside sorted runs that may overlap."""
    start = F.struct(F.lit(0).cast("long").alias("upto"), F.lit(0).cast("long").alias("n"))
    return F.aggregate(hits, start, lambda a, x: F.struct(
        F.greatest(a.upto, x.to_word).alias("upto"),
        (a.n + F.greatest(F.lit(0).cast("long"), x.to_word - F.greatest(a.upto, x.from_word))).alias("n")), lambda a: a.n)


def is_contaminated(n_words: Column, n_hit: Column, percent: int = 5) -> Column:
    """Whether at least ``percent`` of a document's words, and one at least, lie inside benchmark windows."""
    return (n_hit > 0) & (n_hit * 100 >= n_words * percent)


def decontaminate(docs: DataFrame, benchmark: DataFrame, text: str = "text", remove: str = "document",
                  **options) -> DataFrame:
    """Drop contaminated documents (``remove="document"``) or cut every hit run out of the texts (``"span"``).

    Other rows and columns stay as they are.
    """
    found = find_contamination(docs, benchmark, text, carry=docs.columns, **options)
    if remove == "document":
        return found.where(~is_contaminated(F.col("n_words"), F.col("n_hit"))).select("row.*")
    if remove != "span":
        raise ValueError("remove must be 'document' or 'span'")

    @F.udf("string")
    def cut(value: str | None, hits) -> str | None:
        if not hits:
            return value
        raw, at, kept = value.encode(), 0, []
        for hit in hits:
            kept.append(raw[at:max(at, hit["from_byte"])])
            at = max(at, hit["to_byte"])
        return b"".join([*kept, raw[at:]]).decode()

    clean = cut(F.col("row")[text], F.col("hits"))
    return found.select(*[clean.alias(c) if c == text else F.col("row")[c].alias(c) for c in docs.columns])


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's overlap with the benchmark, and whether it counts as contaminated."""
    found = find_contamination(spark.read.parquet(f"{folder}/documents.parquet"),
                               spark.read.parquet(f"{folder}/benchmark.parquet"), carry=["doc_id"])
    return found.select("row.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"),
                        is_contaminated(F.col("n_words"), F.col("n_hit")).alias("contaminated"))
