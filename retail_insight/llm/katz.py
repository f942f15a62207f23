"""Score texts with a Katz backoff n-gram model that is trained on the corpus.

Counts of every order are tables keyed by history and word.  Seen n-grams keep their
Good-Turing discounted share; what the discount frees goes to the words not seen after a history, in proportion to
their probability after the history that is one word shorter.  The backoff weights are exactly
normalised: after every history the probabilities of all words and the unknown one sum to 1.

``KatzModel`` holds these tables for n-grams of any length.  ``log_probabilities`` trains on a corpus and scores it by the
same model of word pairs, without a row for each pair: parts of the corpus ask for the totals of what occurs in them.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from .components import shared_folder, stored
from .texts import SPACED_WORDS, Words, map_texts, mixed, quoted, sliced, windows
from .warc import open_folder

START, END = np.uint64(1), np.uint64(2)  # markers before and after the words of a text
LARGEST = 5  # counts above this are not discounted
PART = 1 << 20  # words after which a part of the corpus is full
WORDS, PAIRS, HISTORIES = range(3)  # what a part asks about


def text_grams(docs: DataFrame, order: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, row_id, w, h2 .. h<order>, n): each text's distinct n-grams by hash, with how often they occur.

    ``h<k>`` stands for the ``k`` - 1 words before ``w``.  Words are parted by white space, A-Z lower-cased; every
    text, empty and null ones too, ends with one end mark.  ``row_id`` tells rows apart that repeat an id.
    """
    names = ["w"] + [f"h{k}" for k in range(2, order + 1)]

    def make():
        def work(texts):
            words, out, sizes = Words(texts, SPACED_WORDS), [], []
            for lo, hi in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
                line = np.concatenate([np.full(order - 1, START), words.hashes[lo:hi], [END]])
                grams = [line[order - 1:]] + [windows(line, k - 1)[order - k:-1] for k in range(2, order + 1)]
                _, at, n = np.unique(mixed(grams[-1]) + grams[0], return_index=True, return_counts=True)
                out.append([g[at] for g in grams] + [n])
                sizes.append(len(at))
            columns = [pa.array(np.concatenate(c).view(np.int64)) for c in zip(*out)]
            return [pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32),
                                             pa.StructArray.from_arrays(columns, [*names, "n"]))]

        return work

    fields = ", ".join(f"{c}: bigint" for c in [*names, "n"])
    found = map_texts(docs, make, f"grams array<struct<{fields}>>", text, [doc_id])
    return found.select(F.col("row")[doc_id].alias("id"), F.monotonically_increasing_id().alias("row_id"), "found.grams").select(
        "id", "row_id", F.inline("grams"))


def discounts(counts: DataFrame) -> list[float]:
    """Good-Turing factor for each count from 1 to ``LARGEST``; 1/2 where the counts of counts give none between 0 and 1."""
    return _factors({r["n"]: r["many"] for r in counts.where(F.col("n") <= LARGEST + 1).groupBy("n").agg(F.count("*").alias("many")).collect()})


def _factors(seen: dict[int, int]) -> list[float]:
    if not seen.get(1):
        return [0.5] * LARGEST
    common = (LARGEST + 1) * seen.get(LARGEST + 1, 0) / seen[1]
    out = []
    for r in range(1, LARGEST + 1):
        factor = ((r + 1) * seen.get(r + 1, 0) / (r * seen[r]) - common) / (1 - common) if seen.get(r) and common != 1 else 0
        out.append(factor if 0 < factor < 1 else 0.5)
    return out


def _discounted(n: Column, factors: list[float]) -> Column:
    return n * F.element_at(F.array(*[F.lit(x) for x in [*factors, 1.0]]), F.least(n, F.lit(LARGEST + 1)).cast("int"))


def _kept_share(total: Column, kept: Column) -> Column:
    """1, or a little less if no count was discounted and nothing would be left for unseen words."""
    return F.when(kept < total - 1e-6, F.lit(1.0)).otherwise(total / (total + 1))


class KatzModel:
    """Tables of a trained model: ``words`` (w, n, p) and, per order from 2 on, ``seen`` (h, w, p) and ``backoff`` (h, weight)."""

    def __init__(self, grams: DataFrame, order: int):
        self.order, self.seen, self.backoff = order, {}, {}
        names = [f"h{k}" for k in range(2, order + 1)]
        longest = stored(grams.groupBy("w", *names).agg(F.sum("n").alias("n")))
        counts = stored(longest.groupBy("w").agg(F.sum("n").alias("n")))
        self.total, self.distinct = (x or 0 for x in counts.agg(F.sum("n"), F.count("*")).first())
        kept = counts.withColumn("kept", _discounted(F.col("n"), discounts(counts)))
        share = _kept_share(F.lit(self.total), F.lit(kept.agg(F.sum("kept")).first()[0] or 0.0))
        self.words = stored(kept.select("w", "n", (F.col("kept") * share / max(1, self.total)).alias("p")))
        self.unknown = 1 - (self.words.agg(F.sum("p")).first()[0] or 0)
        for k in range(2, order + 1):
            held = longest.groupBy("w", *names[:k - 1]).agg(F.sum("n").alias("n")) if k < order else longest
            factors, h = discounts(held), F.col(f"h{k}").alias("h")
            lower = self.probability(held, k - 1)  # every word of a seen n-gram is known at the orders below
            sums = lower.groupBy(h).agg(F.sum("n").alias("all"), F.sum(_discounted(F.col("n"), factors)).alias("kept"), F.sum("p").alias("below"))
            sums = stored(sums.withColumn("share", _kept_share(F.col("all"), F.col("kept"))))
            self.backoff[k] = sums.select("h", ((1 - F.col("kept") * F.col("share") / F.col("all")) / (1 - F.col("below"))).alias("weight"))
            self.seen[k] = stored(held.select(h, "w", "n").join(sums, "h").select(
                "h", "w", (_discounted(F.col("n"), factors) * F.col("share") / F.col("all")).alias("p")))

    def probability(self, grams: DataFrame, order: int) -> DataFrame:
        """Adds ``p``, the word's probability after its history of ``order`` - 1 words, and ``trained``, its count in training."""
        if order == 1:
            return grams.join(self.words.select("w", "p", F.col("n").alias("trained")), "w", "left").withColumn("p", F.coalesce("p", F.lit(self.unknown)))
        shorter = self.probability(grams, order - 1).withColumnRenamed("p", "below")
        h = f"h{order}"
        seen = self.seen[order].select(F.col("h").alias(h), "w", "p")
        weights = self.backoff[order].select(F.col("h").alias(h), "weight")
        return shorter.join(seen, [h, "w"], "left").join(weights, h, "left").withColumn(
            "p", F.coalesce("p", F.coalesce("weight", F.lit(1.0)) * F.col("below"))).drop("weight", "below")


def _planes(values: np.ndarray) -> bytes:
    """All first bytes, then all second ones and so on, which compresses well."""
    return values.view(np.uint8).reshape(len(values), -1).T.tobytes()


def _values(planes: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(planes, np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


def _write_part(folder: str, hashes: list[np.ndarray], texts: list[pa.Table]) -> dict[str, list]:
    """Store words by number, the most frequent first, next to the hash of each number and the texts they are from."""
    words, codes, counts = np.unique(np.concatenate(hashes), return_inverse=True, return_counts=True)
    order = np.argsort(-counts, kind="stable")
    rank = np.empty(len(words), np.uint32)
    rank[order] = np.arange(len(words))
    part = uuid.uuid4().int >> 65
    store, path = open_folder(folder)
    store.create_dir(path, recursive=True)
    with store.open_output_stream(f"{path}/{part}", compression=None) as out:
        for table in (pa.table({"words": [words[order].tobytes()], "codes": [_planes(rank[codes])]}), pa.concat_tables(texts)):
            with pa.ipc.new_stream(out, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
                stream.write_table(table)
    return {"part": [part], "size": [len(codes)]}


class _Part:
    """A stored part: sorted hashes of its words and word pairs, and which of them stand at each place.

    The end mark of a text is also the history of the first word of the next.
    """

    def __init__(self, folder: str, part: int):
        store, path = open_folder(folder)
        with store.open_input_stream(f"{path}/{part}", compression=None) as file:
            held, self.texts = (pa.ipc.open_stream(file).read_all() for _ in range(2))
        words = np.frombuffer(held.column("words")[0].as_py(), np.uint64)
        order = np.argsort(words)
        place = np.empty(len(words), np.int64)
        place[order] = np.arange(len(words))
        self.words, self.word = words[order], place[_values(held.column("codes")[0].as_py(), np.uint32)]
        before = np.concatenate([[np.searchsorted(self.words, END)], self.word[:-1]])
        self.pairs, first, self.pair = np.unique(mixed(mixed(self.words)[before] + self.words[self.word]), return_index=True, return_inverse=True)
        self.pair_word, self.pair_history = self.word[first], before[first]
        self.text = np.repeat(np.arange(self.texts.num_rows), self.texts.column("size").to_numpy())
        trained = self.texts.column("trained").to_numpy(zero_copy_only=False)[self.text]
        self.trained_words = np.bincount(self.word[trained], minlength=len(self.words))
        self.trained_pairs = np.bincount(self.pair[trained], minlength=len(self.pairs))
        self.held_out = np.bincount(before[~trained], minlength=len(self.words)) > 0  # histories that may need a backoff weight


def _questions(part: int, kind: int, keys: np.ndarray, buckets: int, *columns: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Rows of sorted keys and their values, one for each range of hashes."""
    cuts = np.searchsorted((keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32), np.arange(buckets + 1, dtype=np.uint64)).tolist()
    rows = [(k, a, b) for k, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
    yield pa.RecordBatch.from_pydict({
        "part": pa.array([part] * len(rows), pa.int64()), "kind": pa.array([kind] * len(rows), pa.int32()), "bucket": pa.array([k for k, _, _ in rows], pa.int32()),
        "keys": pa.array([_planes(np.diff(keys[a:b], prepend=np.uint64(0))) for _, a, b in rows], pa.binary()),
        "columns": pa.array([[_planes(c[a:b]) for c in columns] for _, a, b in rows], pa.list_(pa.binary()))})


QUESTIONS = "part bigint, kind int, bucket int, keys binary, columns array<binary>"
ANSWERS = "part bigint, kind int, bucket int, columns array<binary>, seen array<bigint>"


def _together(table: pa.Table, *kinds: type) -> tuple[np.ndarray, list[int], list[np.ndarray]]:
    """The number of each key among the distinct ones of all rows, where each row ends, and the values."""
    keys = [np.cumsum(_values(k, np.uint64), dtype=np.uint64) for k in table.column("keys").to_pylist()]
    columns = zip(*table.column("columns").to_pylist())
    return (np.unique(np.concatenate(keys), return_inverse=True)[1], np.cumsum([0, *map(len, keys)]).tolist(),
            [np.concatenate([_values(v, kind) for v in column]) for column, kind in zip(columns, kinds, strict=True)])


def _answers(table: pa.Table, ends: list[int], seen: list[int] | None, *columns: np.ndarray) -> pa.Table:
    made = [[_planes(c[a:b]) for c in columns] for a, b in zip(ends, ends[1:])]
    return pa.table({"part": table.column("part"), "kind": table.column("kind"), "bucket": table.column("bucket"), "columns": pa.array(made, pa.list_(pa.binary())),
                     "seen": pa.array([seen] + [None] * (len(made) - 1), pa.list_(pa.int64()))})


def _totals(table: pa.Table) -> pa.Table:
    """Occurrences in all training texts, doubled, plus 1 if a text held out has the key; and how many keys occur 1, 2, .. times."""
    key, ends, (n,) = _together(table, np.int64)
    total = np.zeros(key.max() + 1, np.int64)
    np.add.at(total, key, n >> 1)
    asked = np.bincount(key, n & 1) > 0
    seen = np.bincount(np.minimum(total, LARGEST + 2), minlength=LARGEST + 3)[1:LARGEST + 2].tolist()
    return _answers(table, ends, [*seen, int(total.sum()), int((total > 0).sum())], (total * 2 + asked)[key])


def _weights(table: pa.Table) -> pa.Table:
    """What each history keeps for seen words, and its backoff weight where a part needs it."""
    key, ends, (n, kept, below) = _together(table, np.int64, float, float)
    total, kept, below = (np.bincount(key, c) for c in (n >> 1, kept, below))
    share = np.where(kept < total - 1e-6, 1.0, total / (total + 1))
    weight = (1 - kept * share / total) / (1 - below)
    return _answers(table, ends, None, share[key], np.where(n & 1, weight[key], 0.0))


def log_probabilities(docs: DataFrame, trained: Column, doc_id: str = "doc_id", text: str = "text", part_words: int = PART) -> DataFrame:
    """Score every text by a Katz model of word pairs that is learned from the texts for which ``trained`` is true.

    Returns the id, n_tokens, n_known (words seen in training), train_tokens, base_score (a smoothed model of single words) and
    score, both as log10.  Words are parted as in ``text_grams``, whose ``KatzModel`` gives the same probabilities.
    Words and pairs are told apart by 64-bit hashes.  A part asks once for each of them, so none makes a task large by being frequent.
    """
    folder = shared_folder(docs.sparkSession)
    given = docs.select(F.col(quoted(doc_id)).alias("id"), F.coalesce(trained, F.lit(False)).alias("trained"), F.col(quoted(text)).cast("binary").alias("text"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, texts, size = [], [], 0
        for batch in sliced(batches, "text", 1 << 20):
            words = Words(batch.column("text").to_pylist(), SPACED_WORDS)
            hashes.append(np.insert(words.hashes, words.first[1:], END))
            texts.append(pa.table({"id": batch.column("id"), "trained": batch.column("trained"), "size": words.counts() + 1}))
            size += len(hashes[-1])
            if size >= part_words:
                yield pa.RecordBatch.from_pydict(_write_part(folder, hashes, texts))
                hashes, texts, size = [], [], 0
        if size:
            yield pa.RecordBatch.from_pydict(_write_part(folder, hashes, texts))

    parts = stored(given.mapInArrow(write, "part bigint, size bigint"))
    many, size = parts.agg(F.count("*"), F.sum("size")).first()
    many, buckets = max(1, many), (size or 0) // part_words + 1

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number in batch.column("part").to_pylist():
                part = _Part(folder, number)
                yield from _questions(number, WORDS, part.words, buckets, part.trained_words * 2 + part.held_out)
                yield from _questions(number, PAIRS, part.pairs, buckets, part.trained_pairs * 2)

    totals = stored(parts.repartition(many, "part").mapInArrow(ask, QUESTIONS).repartition(buckets, "bucket").groupBy("kind", "bucket").applyInArrow(_totals, ANSWERS))
    sums = {r["kind"]: r[1:] for r in totals.where("seen is not null").groupBy("kind").agg(*[F.sum(F.col("seen")[k]) for k in range(LARGEST + 3)]).collect()}
    seen = [sums.get(kind, (0,) * (LARGEST + 3)) for kind in (WORDS, PAIRS)]
    word_factors, pair_factors = (np.array([0.0, *_factors(dict(enumerate(s[:LARGEST + 1], 1))), 1.0]) for s in seen)
    train_tokens, distinct = seen[WORDS][-2:]
    discounted = lambda n, factors: n * factors[np.minimum(n, LARGEST + 1)]
    kept = train_tokens - sum(r * seen[WORDS][r - 1] * (1 - word_factors[r]) for r in range(1, LARGEST + 1))
    share = 1.0 if kept < train_tokens - 1e-6 else train_tokens / (train_tokens + 1)
    unknown = 1 - kept * share / max(1, train_tokens)

    def answered(table: pa.Table, kind: int, *types: type) -> list[np.ndarray]:
        rows = sorted((b, c) for k, b, c in zip(*(table.column(x).to_pylist() for x in ("kind", "bucket", "columns"))) if k == kind)
        return [np.concatenate([_values(c[k], t) for _, c in rows] or [np.zeros(0, t)]) for k, t in enumerate(types)]

    def known(table: pa.Table):
        """The part, totals of its words and pairs, each word's own probability, and the histories to ask about."""
        part = _Part(folder, table.column("part")[0].as_py())
        (words,), (pairs,) = answered(table, WORDS, np.int64), answered(table, PAIRS, np.int64)
        n = words >> 1
        alone = np.where(n > 0, discounted(n, word_factors) * share / max(1, train_tokens), unknown)
        return part, n, pairs >> 1, alone, np.flatnonzero((n > 0) & ((words & 1 > 0) | (n > LARGEST)))

    def histories(table: pa.Table) -> pa.Table:
        part, n, pairs, alone, asked = known(table)
        own = part.trained_pairs / np.maximum(pairs, 1)  # a pair that other parts have too counts once in all
        of_history = lambda values: np.bincount(part.pair_history, values, len(n))[asked]
        return pa.Table.from_batches(_questions(
            table.column("part")[0].as_py(), HISTORIES, part.words[asked], buckets, of_history(part.trained_pairs).astype(np.int64) * 2 + part.held_out[asked],
            of_history(own * discounted(pairs, pair_factors)), of_history(own * alone[part.pair_word])))

    def score(table: pa.Table) -> pa.Table:
        part, n, pairs, alone, asked = known(table)
        kept, weight = np.ones(len(n)), np.ones(len(n))
        kept[asked], weight[asked] = answered(table, HISTORIES, float, float)
        h, w = part.pair_history, part.pair_word
        p = np.where(pairs > 0, discounted(pairs, pair_factors) * kept[h] / np.maximum(n[h], 1), weight[h] * alone[w])
        base = np.log10((n + 0.1) / (train_tokens + 0.1 * (distinct + 1)))
        of_text = lambda values: np.bincount(part.text, values, part.texts.num_rows)
        return pa.table({"id": part.texts.column("id"), "n_tokens": part.texts.column("size"), "n_known": of_text(n[part.word] > 0).astype(np.int64),
                         "base_score": of_text(base[part.word]), "score": of_text(np.log10(p)[part.pair])})

    by_part = lambda answers: answers.repartition(many, "part").groupBy("part")
    weights = by_part(totals.drop("seen")).applyInArrow(histories, QUESTIONS).repartition(buckets, "bucket").groupBy("bucket").applyInArrow(_weights, ANSWERS)
    schema = StructType([StructField("id", given.schema["id"].dataType), *StructType.fromDDL("n_tokens bigint, n_known bigint, base_score double, score double")])
    return by_part(totals.union(weights).drop("seen")).applyInArrow(score, schema).select(
        F.col("id").alias(doc_id), "n_tokens", "n_known", F.lit(train_tokens).cast("long").alias("train_tokens"), "base_score", "score")


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document, learned from nine tenths of them, next to that of a smoothed unigram model."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    scored = log_probabilities(spark.read.parquet(f"{folder}/documents.parquet"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
