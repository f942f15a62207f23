"""Compressed files of token ids.

A file holds the ids of consecutive documents, cut into blocks of equal length.  Each
block starts with empty statistics and carries a checksum, so it can be read alone.
Within a block an adaptive range coder writes each id by a distribution that is mixed from three predictions: the id
last seen after the same two ids, the one last seen after the same single id, and the frequencies of all ids so far.
The coder works on all blocks of a group side by side, one id of each at a time.
"""

from __future__ import annotations

import os
import re
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .components import shared_folder, stored
from .texts import quoted, sliced
from .warc import open_folder

MAGIC = b"IDS1"
BLOCK = 1024   # ids in a block
GROUP = 4096   # blocks that are coded side by side
_ONE = 1 << 16  # the parts into which a span is split
_U16, _U32, _U48 = np.uint64(16), np.uint64(32), np.uint64(48)
_LEAST, _MASK32, _MASK48 = np.uint64(1 << 32), np.uint64((1 << 32) - 1), np.uint64((1 << 48) - 1)


class _Writer:
    """Range encoders side by side; a carry goes into the digit before."""

    def __init__(self, count: int, most: int):
        self.low, self.span = np.zeros(count, np.uint64), np.full(count, (1 << 48) - 1, np.uint64)
        self.digits, self.width = np.zeros(count * most, np.uint32), most
        self.at = np.arange(count) * most

    def put(self, start: np.ndarray, size: np.ndarray) -> None:
        """Narrow each span to ``size`` parts of 65536 from ``start`` on."""
        part = self.span >> _U16
        self.low += part * start.view(np.uint64)
        self.span = part * size.view(np.uint64)
        over = np.flatnonzero(self.low >> _U48)
        if len(over):
            self.digits[self.at[over] - 1] += 1
            self.low &= _MASK48
        short = np.flatnonzero(self.span < _LEAST)
        if len(short):
            at, low = self.at[short], self.low[short]
            self.digits[at] = low >> _U32
            self.at[short] = at + 1
            self.low[short] = (low & _MASK32) << _U16
            self.span[short] <<= _U16

    def finish(self) -> list[bytes]:
        for shift in (_U32, _U16, np.uint64(0)):
            self.digits[self.at] = (self.low >> shift) & np.uint64(0xFFFF)
            self.at += 1
        digits = self.digits.reshape(-1, self.width)
        sizes = self.at - np.arange(len(self.at)) * self.width
        carry = np.zeros(len(digits), np.uint32)
        for k in range(int(sizes.max()) - 1, -1, -1):
            column = digits[:, k] + carry
            carry = column >> 16
            digits[:, k] = column & 0xFFFF
        return [row[:n].astype(">u2").tobytes() for row, n in zip(digits, sizes)]


class _Reader:
    """Range decoders side by side."""

    def __init__(self, payloads: list[bytes]):
        width = max(len(p) for p in payloads) // 2 + 4
        digits = np.zeros((len(payloads), width), np.uint64)
        for row, p in zip(digits, payloads):
            row[:len(p) // 2] = np.frombuffer(p, ">u2")
        self.code = (digits[:, 0] << _U32) | (digits[:, 1] << _U16) | digits[:, 2]
        self.digits, self.at = digits.ravel(), np.arange(len(payloads)) * width + 3
        self.span = np.full(len(payloads), (1 << 48) - 1, np.uint64)

    def peek(self) -> np.ndarray:
        """Which of the 65536 parts each code lies in."""
        return np.minimum(self.code // (self.span >> _U16), np.uint64(_ONE - 1)).view(np.int64)

    def take(self, start: np.ndarray, size: np.ndarray) -> None:
        part = self.span >> _U16
        self.code -= part * start.view(np.uint64)
        self.span = part * size.view(np.uint64)
        short = np.flatnonzero(self.span < _LEAST)
        if len(short):
            at = self.at[short]
            self.code[short] = (self.code[short] << _U16) | self.digits[at]
            self.at[short] = at + 1
            self.span[short] <<= _U16


class _Model:
    """One distribution over ids per block, mixed from what followed the last two ids, the last id, and all ids.

    The mixing weights are the chances, learned as the block goes on, that the first two guesses are right.
    """

    SLOTS = 1 << 10

    def __init__(self, count: int):
        self.rows = np.arange(count)
        self.followers = [np.zeros(count * self.SLOTS, np.int64) for _ in range(2)]  # 8 * (id + 1) + times right in a row
        self.right = [np.full(count * 8, _ONE // 4, np.int64) for _ in range(2)]
        self.seen = np.ones(count * 256, np.int32)
        self.sums = np.zeros((count, 257), np.int64)
        self.last, self.last_two = np.zeros(count, np.int64), np.zeros(count, np.int64)
        self.slot_base, self.right_base, self.sum_base = self.rows * self.SLOTS, self.rows * 8, self.rows * 257
        self._sum_up()

    def _sum_up(self) -> None:
        total = np.cumsum(self.seen.reshape(-1, 256), axis=1, dtype=np.int64)
        self.sums[:, 1:] = total * (_ONE - 4096) // total[:, -1:] + 16 * np.arange(1, 257)
        self.flat_sums = self.sums.ravel()

    def mix(self) -> None:
        """Set the guesses and the parts of 65536 that they get: ``one`` after one id, ``two`` after two."""
        self.slots = [self.slot_base + (((context * 0x9E3779B1) >> 15) & (self.SLOTS - 1)) for context in (self.last, self.last_two)]
        held = [f.take(s) for f, s in zip(self.followers, self.slots)]
        self.trust, self.guess = [h & 7 for h in held], [(h >> 3) - 1 for h in held]
        self.places = [self.right_base + t for t in self.trust]
        self.chances = [r.take(p) for r, p in zip(self.right, self.places)]
        self.two = np.where(self.guess[1] >= 0, self.chances[1], 0)
        rest = _ONE - self.two
        self.one = np.where((self.guess[0] >= 0) & (self.guess[0] != self.guess[1]), (rest * self.chances[0]) >> 16, 0)
        self.rest = rest - self.one

    def share(self, kind: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and size of a class of ids within what the guesses leave."""
        at = self.sum_base + kind
        start = (self.flat_sums.take(at) * self.rest) >> 16
        return self.two + self.one + start, ((self.flat_sums.take(at + 1) * self.rest) >> 16) - start

    def learn(self, ids: np.ndarray, kind: np.ndarray, step: int) -> None:
        for k in range(2):
            right = self.guess[k] == ids
            self.right[k][self.places[k]] = np.clip(self.chances[k] + ((right * _ONE - self.chances[k]) >> 4), 256, 3 * _ONE // 4)
            self.followers[k][self.slots[k]] = (ids + 1) * 8 + right * np.minimum(self.trust[k] + 1, 7)
        self.seen[self.rows * 256 + kind] += 24
        self.last, self.last_two = ids, self.last * 0x2545F491 + ids
        if step & (step - 1) == 0 or step % 128 == 0:
            self._sum_up()


def _classes(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Class of each id and how many of its low bits the class leaves open: eight classes for each power of two."""
    bits = np.maximum(np.frexp(ids.astype(float))[1] - 4, 0).astype(np.int64)
    return (ids >> bits) + 8 * bits, bits


def encode_blocks(blocks: np.ndarray) -> list[bytes]:
    """Code the rows of an array of ids (below 2**32 - 1), each on its own."""
    columns = np.ascontiguousarray(blocks.T).astype(np.int64)
    writer, model = _Writer(blocks.shape[0], 3 * len(columns) + 8), _Model(blocks.shape[0])
    for step, ids in enumerate(columns, 1):
        model.mix()
        kind, bits = _classes(ids)
        start, size = model.share(kind)
        two = (model.guess[1] == ids) & (model.two > 0)
        one = (model.guess[0] == ids) & (model.one > 0)
        guessed = two | one
        writer.put(np.where(two, 0, np.where(one, model.two, start)), np.where(two, model.two, np.where(one, model.one, size)))
        bits[guessed] = 0
        rest = ids & ((1 << bits) - 1)
        if bits.max() > 16:
            high = _ONE >> np.maximum(bits - 16, 0)
            writer.put((rest >> 16) * high, high)
        low = _ONE >> np.minimum(bits, 16)
        writer.put((rest & 0xFFFF) * low, low)
        model.learn(ids, kind, step)
    return writer.finish()


def decode_blocks(payloads: list[bytes], length: int) -> np.ndarray:
    """The inverse of ``encode_blocks`` for blocks of ``length`` ids."""
    reader, model, out = _Reader(payloads), _Model(len(payloads)), np.zeros((length, len(payloads)), np.uint32)
    for step in range(1, length + 1):
        model.mix()
        place = reader.peek()
        two, one = place < model.two, place < model.two + model.one
        kind, base = np.zeros(len(payloads), np.int64), model.two + model.one
        inner = place - base
        for half in (128, 64, 32, 16, 8, 4, 2, 1):
            kind += half * ((model.flat_sums.take(model.sum_base + kind + half) * model.rest) >> 16 <= inner)
        start, size = model.share(kind)
        reader.take(np.where(two, 0, np.where(one, model.two, start)), np.where(two, model.two, np.where(one, model.one, size)))
        bits = np.where(one, 0, np.maximum(kind // 8 - 1, 0))
        ids = np.where(two, model.guess[1], np.where(one, model.guess[0], (kind - 8 * bits) << bits))
        if bits.max() > 16:
            high = _ONE >> np.maximum(bits - 16, 0)
            digit = reader.peek() // high
            reader.take(digit * high, high)
            ids |= digit << 16
        low = _ONE >> np.minimum(bits, 16)
        digit = reader.peek() // low
        reader.take(digit * low, low)
        ids |= np.where(one, 0, digit)
        out[step - 1] = ids
        model.learn(ids, _classes(ids)[0], step)
    return np.ascontiguousarray(out.T)


def packed(ids: np.ndarray) -> Iterator[bytes]:
    """Blocks of a file: number of ids, length of the payload, checksum of the ids, payload."""
    whole = len(ids) // BLOCK * BLOCK
    groups = [ids[at:min(at + BLOCK * GROUP, whole)].reshape(-1, BLOCK) for at in range(0, whole, BLOCK * GROUP)]
    for group in groups + ([ids[whole:].reshape(1, -1)] if whole < len(ids) else []):
        for row, payload in zip(group, encode_blocks(group)):
            yield struct.pack("<III", len(row), len(payload), zlib.crc32(row.astype("<u4").tobytes())) + payload


def unpacked(stream, count: int) -> Iterator[np.ndarray]:
    """The ids of a file's blocks, checked, some blocks at a time."""
    while count:
        heads, payloads = [], []
        while count and len(heads) < GROUP and (not heads or heads[-1][0] == BLOCK and count >= BLOCK):
            heads.append(struct.unpack("<III", stream.read(12)))
            payloads.append(stream.read(heads[-1][1]))
            count -= heads[-1][0]
        rows = decode_blocks(payloads, heads[0][0])
        for row, (_, _, check) in zip(rows, heads):
            if zlib.crc32(row.astype("<u4").tobytes()) != check:
                raise ValueError("a block of token ids does not match its checksum")
        yield rows.ravel()


class CachedTokenizer:
    """A byte-level BPE tokenizer that encodes every distinct word once.

    Such a tokenizer never joins what stands before a blank to the blank and the
    visible character after it, so texts may be cut there.
    """

    def __init__(self, path: str, cached_words: int = 1 << 20):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[str, bytes] = {}
        self.again: set[str] = set()
        self.cached_words = cached_words

        self.opens = np.array([self.tokenizer.id_to_token(i).startswith("\u0120") for i in range(self.tokenizer.get_vocab_size())])

    def _bytes(self, parts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch_fast(parts, add_special_tokens=False)]

    def _learn(self, words: list[str]) -> None:
        """Encode words, each after a blank, as running text; every id that begins with a blank begins a word."""
        plain = [w for w in words if " " not in w]
        for at in range(0, len(plain), 1000):
            some = plain[at:at + 1000]
            ids = np.frombuffer(self._bytes([" " + " ".join(some)])[0], "<u4")
            starts = np.append(np.flatnonzero(self.opens[ids]), len(ids)) * 4
            blob, cuts = ids.tobytes(), starts.tolist()
            self.known.update(zip(some, (blob[a:b] for a, b in zip(cuts, cuts[1:])), strict=True))
        rest = [w for w in words if " " in w]
        self.known.update(zip(rest, self._bytes([" " + w for w in rest])))

    def encode(self, texts: Iterable[str]) -> list[bytes]:
        """Ids of each text as little-endian 32-bit integers."""
        split = [re.split(r" (?=\S)", t) if re.search(r" (?!\S)", t) else t.split(" ") for t in texts]
        distinct = {w for words in split for w in words[1:]}
        self.again |= distinct & self.known.keys()
        if len(self.known) > self.cached_words:  # keep what has come up more than once
            self.known = {w: self.known[w] for w in self.again}
            self.again = set()
        self._learn(list(distinct - self.known.keys()))
        known = self.known
        return [first + b"".join([known[w] for w in words[1:]]) for first, words in zip(self._bytes([w[0] for w in split]), split)]


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, doc_id: str = "doc_id", text: str = "text",
                      end: int = 0) -> DataFrame:
    """Write the ids of all texts, in ascending order of their ids, below ``folder``; returns (path, first, n_tokens).

    ``end`` follows the ids of every document; a null or empty text has this one only.  Each task writes one file: blocks, then the documents'
    ids and lengths.  Only files of successful tasks are returned, in which no document is twice.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, held, names, sizes, total = CachedTokenizer(tokenizer), [], [], [], 0
        store, path = open_folder(folder)
        store.create_dir(path, recursive=True)
        name, out, first = f"{path}/{uuid.uuid4().hex}.ids", None, None
        tail, group = struct.pack("<I", end), 4 * BLOCK * GROUP
        for part in sliced(batches, "text", 1 << 21):
            out = out or store.open_output_stream(name, compression=None)
            coded = words.encode([(t or b"").decode("utf-8", "replace") for t in part.column("text").to_pylist()])
            names += part.column("id").to_pylist()
            sizes += [len(c) // 4 + 1 for c in coded]
            held = [b"".join([*held, *(c + tail for c in coded)])]
            while len(held[0]) >= group:
                out.write(b"".join(packed(np.frombuffer(held[0][:group], "<u4"))))
                held = [held[0][group:]]
        if out:
            for block in packed(np.frombuffer(b"".join(held), "<u4")):
                out.write(block)
            index = zlib.compress(np.array([names, sizes], "<i8").tobytes())
            total = sum(sizes)
            out.write(index + struct.pack("<IQQ", len(index), len(names), total) + MAGIC)
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [name], "first": pa.array([names[0]], pa.int64()), "n_tokens": pa.array([total], pa.int64())})

    spark = docs.sparkSession
    ordered = docs.select(F.col(quoted(doc_id)).cast("long").alias("id"), F.col(quoted(text)).cast("binary").alias("text")).repartitionByRange(
        int(spark.conf.get("spark.sql.shuffle.partitions")), "id").sortWithinPartitions("id")
    return stored(ordered.mapInArrow(write, "path string, first bigint, n_tokens bigint"))


def read_token_files(files: DataFrame) -> DataFrame:
    """(doc_id, start, ids) of every document; ``start`` counts the ids of all documents before it."""
    before = Window.orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0).cast("long")))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist()):
                yield from _documents(path, start)

    return placed.repartition(max(1, files.count()), "path").mapInArrow(read, "doc_id bigint, start bigint, ids binary")


def _documents(path: str, start: int) -> Iterator[pa.RecordBatch]:
    store, name = open_folder(path)
    size = store.get_file_info(name).size
    with store.open_input_file(name) as file:
        file.seek(size - 24)
        tail = file.read(24)
        if tail[-4:] != MAGIC:
            raise ValueError(f"{path} is no complete token file")
        length, count, total = struct.unpack("<IQQ", tail[:20])
        file.seek(size - 24 - length)
        names, sizes = np.frombuffer(zlib.decompress(file.read(length)), "<i8").reshape(2, count)
        file.seek(0)
        at, held, ends = 0, b"", np.cumsum(sizes)
        for ids in unpacked(file, total):
            held += ids.astype("<u4").tobytes()
            to = at
            done = (ends[at - 1] if at else 0)
            to = int(np.searchsorted(ends, done + len(held) // 4, "right"))
            if to > at:
                cuts = np.concatenate([[0], (ends[at:to] - done) * 4]).tolist()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names[at:to]), pa.array(start + ends[at:to] - sizes[at:to]),
                     pa.array([held[a:b] for a, b in zip(cuts, cuts[1:])], pa.binary())], ["doc_id", "start", "ids"])
                held, at = held[cuts[-1]:], to


def tokenized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ids of all documents, read the files back, and return place, number and checksum of each one's ids."""
    files = write_token_files(spark.read.parquet(f"{folder}/documents.parquet"), shared_folder(spark),
                              os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return read_token_files(files).select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                                          F.crc32("ids").alias("ids_crc32"))
