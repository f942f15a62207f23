"""Language identification by cross-parsing.

A suffix automaton per language knows every substring of some labelled text.
A document is cut, from left to right, into the longest phrases that occur in
that text; the language that needs the fewest phrases, weighted by the cost of
pointing into its text, wins.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .texts import map_texts, quoted

UNKNOWN = "und"
_LETTERS = bytes(b if b >= 128 else b | 32 if chr(b).isalpha() else 32 for b in range(256))
_RESTART = 1 << 30
_CHUNK = 512


def suffix_automaton(codes: Iterable[int]) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that accepts every substring; state 0 is the start."""
    moves, link, longest, last = [{}], [-1], [0], 0
    for c in codes:
        new = len(moves)
        moves.append({})
        longest.append(longest[last] + 1)
        link.append(0)
        at, last = last, new
        while at >= 0 and c not in moves[at]:
            moves[at][c] = new
            at = link[at]
        if at < 0:
            continue
        to = moves[at][c]
        if longest[to] > longest[at] + 1:
            split = len(moves)
            moves.append(dict(moves[to]))
            longest.append(longest[at] + 1)
            link.append(link[to])
            link[to] = split
            while at >= 0 and moves[at].get(c) == to:
                moves[at][c] = split
                at = link[at]
            to = split
        link[new] = to
    return moves


class CrossParser:
    """Phrase counts of many texts against the labelled text of every language at once."""

    def __init__(self, samples: dict[str, bytes]):
        self.languages = sorted(samples)
        texts = [samples[k].translate(_LETTERS) for k in self.languages]
        known = sorted(set(b"".join(texts)))
        self.width = len(known) + 2  # 0: after the end of a text; the last: a byte that no sample has
        self.symbol = np.full(256, self.width - 1, np.uint8)
        for byte in range(256):
            if _LETTERS[byte] in known:
                self.symbol[byte] = known.index(_LETTERS[byte]) + 1
        # an automaton has at most twice as many states as its text has bytes; rows that stay unused take no memory
        tables, base, self.roots = np.zeros((2 * sum(map(len, texts)) + len(texts), self.width), np.int32), 0, []
        for text in texts:
            moves = suffix_automaton(self.symbol[np.frombuffer(text, np.uint8)].tolist())
            self.roots.append(base * self.width)
            table = tables[base:base + len(moves)]
            for state, out in enumerate(moves):
                for c, to in out.items():
                    table[state, c] = (base + to) * self.width
            start = np.where(table[0] > 0, table[0], base * self.width) | _RESTART
            start[0] = base * self.width
            np.copyto(table, start, where=table == 0)
            base += len(moves)
        self.table = tables.ravel()
        self.cost = np.log2([max(2, len(t)) for t in texts])

    def phrases(self, texts: list[bytes]) -> np.ndarray:
        """Cost of each text (rows) in each language (columns)."""
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        chunks = -(-sizes // _CHUNK)
        padded = np.zeros(int(chunks.sum()) * _CHUNK, np.uint8)
        at = np.concatenate([[0], np.cumsum(chunks)]) * _CHUNK
        for text, lo in zip(texts, at.tolist()):
            padded[lo:lo + len(text)] = self.symbol[np.frombuffer(text, np.uint8)]
        steps = np.ascontiguousarray(padded.reshape(-1, _CHUNK).T).astype(np.int32)
        state = np.repeat(np.array(self.roots, np.int32)[:, None], steps.shape[1], axis=1)
        count = np.ones(state.shape, np.int32)
        for symbols in steps:
            state += symbols
            state = self.table.take(state)
            count += state >> 30
            state &= _RESTART - 1
        total = np.concatenate([np.zeros((len(self.languages), 1), np.int64), np.cumsum(count, axis=1)], axis=1)
        ends = at // _CHUNK
        return ((total[:, ends[1:]] - total[:, ends[:-1]]) * self.cost[:, None]).T


def has_letter(text: bytes) -> bool:
    return bool(re.search(rb"[A-Za-z]", text)) or any(map(str.isalpha, text.decode("utf-8", "replace")))


def labelled_samples(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang",
                     rows: int = 64, size: int = 32_000) -> dict[str, bytes]:
    """About ``size`` bytes of text for each label, from ``rows`` documents of it at most, picked by hash.

    The sample is bounded whatever the corpus holds.  Documents longer than an eighth of ``size`` are only
    used where shorter ones do not suffice.
    """
    order = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id")
    picked = (docs.where(F.col(quoted(lang)).isNotNull() & F.col(quoted(text)).isNotNull()).select(F.col(quoted(doc_id)).alias("id"), F.col(quoted(lang)).alias("lang"))
              .withColumn("place", F.row_number().over(order)).where(F.col("place") <= rows))
    texts = docs.select(F.col(quoted(doc_id)).alias("id"), F.col(quoted(text)).cast("binary").alias("text")).join(
        F.broadcast(picked), "id").where("text is not null").withColumn("text", F.substring("text", 1, size + 1))
    samples: dict[str, bytes] = {}
    for row in sorted(texts.collect(), key=lambda r: (len(r["text"]) > size // 8, r["place"])):
        held = samples.get(row["lang"], b"")
        if len(held) < size and has_letter(bytes(row["text"])):
            samples[row["lang"]] = held + b" " + bytes(row["text"])[:size]
    return samples


def identify_language(docs: DataFrame, samples: dict[str, bytes], text: str = "text",
                      carry: list[str] | None = None) -> DataFrame:
    """Adds to ``row`` (the carried columns) ``lang_pred`` and ``score``.

    ``score`` is the runner-up's share of the two best costs: 0.5 for a tie (the
    first label in order wins), more the clearer the choice, 1 with a single
    label.  A null text, one without letters, or no labelled sample at all gives ``und`` and 0.
    """
    def make():
        parser = CrossParser(samples) if samples else None

        def work(texts):
            cost = parser.phrases([t or b"" for t in texts]) if parser else np.zeros((len(texts), 0))
            names, scores = [], []
            for text, row in zip(texts, cost):
                if parser is None or text is None or not has_letter(text):
                    names.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                best = int(row.argmin())
                second = np.delete(row, best).min(initial=np.inf)
                names.append(parser.languages[best])
                scores.append(float(second / (second + row[best])) if np.isfinite(second) else 1.0)
            return names, scores

        return work

    return map_texts(docs, make, "lang_pred string, score double", text, carry).select("row", "found.*")


def held_out(doc_id: Column, folds: int = 5) -> Column:
    """Whether a document belongs to the fold that no model learns from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds == 0


def language_report(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from four fifths of the labelled ones."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    samples = labelled_samples(docs.where(~held_out(F.col("doc_id"))))
    return identify_language(docs, samples, carry=["doc_id"]).select(
        "row.doc_id", held_out(F.col("row.doc_id")).alias("held_out"), "lang_pred", "score")
