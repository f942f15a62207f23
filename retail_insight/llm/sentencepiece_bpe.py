"""SentencePiece encoding and decoding by suffix-array matching.

The distinct words of a batch of texts are joined and indexed by a suffix array.
A binary search per vocabulary piece gives the range of its occurrences; each
occurrence is an edge over the characters it covers.  The edges, sorted by position, are then relaxed from left to right.
For a byte-pair model exactly one edge into each position continues the encoding of what stands
before it, so one pass settles every word.
"""

from __future__ import annotations

import os
from collections.abc import Iterable
from itertools import chain
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .texts import map_texts

BLANK = "▁"
MARKS = ".,;:!?#$%&*\"')"
DEPTH = 16  # characters by which suffixes are sorted; no piece is longer
UNITS = 1 << 14  # strings encoded at once; their index takes about 20 MB
EDGES = 1 << 16  # edges held as Python numbers at once


class PieceModel:
    """A SentencePiece byte-pair model, encoded and decoded through an index of the text."""

    def __init__(self, path: str, cached_words: int = 1 << 18):
        import sentencepiece
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        plain = [i for i in range(len(self.pieces)) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        self.byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.bytes_of = [p.replace(BLANK, " ").encode() for p in self.pieces]
        for b, i in enumerate(self.byte_ids):
            self.bytes_of[i] = bytes([b])
        for i in range(len(self.pieces)):
            if model.is_control(i):
                self.bytes_of[i] = b""
        self.rank = {self.pieces[i]: -model.get_score(i) for i in plain}
        self.id = {self.pieces[i]: i for i in plain}
        self.blanks = [0] + [self.id.get(BLANK * k) for k in range(1, DEPTH + 1)]
        words = [p for p in self.id if len(p) == 1 or set(p) != {BLANK}]
        self.spines = {}
        for piece in words:
            if (tree := self._spines(piece)) is not None:
                self.spines[self.id[piece]] = tree
        held = sorted(self.spines)
        self.codes = {c: k + 1 for k, c in enumerate(sorted({c for i in held for c in self.pieces[i]}))}
        self.searched = np.array(held)
        self.lengths = np.array([len(self.pieces[i]) for i in held])
        codes = np.zeros((len(held), DEPTH), np.uint16)
        for row, i in zip(codes, held):
            row[:len(self.pieces[i])] = [self.codes[c] for c in self.pieces[i]]
        top = codes.copy()
        top[np.arange(DEPTH) >= self.lengths[:, None]] = 0xFFFF
        self.low, self.high = self._keys(codes), self._keys(top)
        #: Neighbours within any piece; between all other characters every encoding has a border.
        self.joined = {pair for i in held for pair in zip(self.pieces[i], self.pieces[i][1:])}
        self.fits: dict[int, bool] = {}
        self.units: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {}
        self.again: set[str] = set()
        self.cached_words = cached_words

    @staticmethod
    def _keys(codes: np.ndarray) -> list[np.ndarray]:
        """Sixteen codes as four integers that sort alike."""
        return [(codes[:, k:k + 4].astype(np.uint64) << np.array([48, 32, 16, 0], np.uint64)).sum(axis=1, dtype=np.uint64)
                for k in range(0, DEPTH, 4)]

    def _spines(self, piece: str) -> tuple[list, list] | None:
        """The pieces that stand at its left and right end while it is merged, with their ranks; None if it never forms."""
        parts = list(piece)
        left, right = [(parts[0], 0.0)], [(parts[-1], 0.0)]
        while len(parts) > 1:
            rank, at = min((self.rank.get(a + b, np.inf), k) for k, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == np.inf:
                return None
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            if at == 0:
                left.append((parts[0], rank))
            if at == len(parts) - 1:
                right.append((parts[-1], rank))
        return left, right

    def _fit(self, before: int, after: int) -> bool:
        """Whether two pieces stay apart: no pair across their border would merge before its ends have grown on."""
        right, left = self.spines[before][1], self.spines[after][0]
        for i, (a, _) in enumerate(right):
            a_until = right[i + 1][1] if i + 1 < len(right) else np.inf
            for j, (b, _) in enumerate(left):
                rank = self.rank.get(a + b)
                if rank is not None and rank < a_until and rank <= (left[j + 1][1] if j + 1 < len(left) else np.inf):
                    return False
        return True

    def _edges(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(start, end, piece) of every occurrence of every piece, sorted by start."""
        n = len(codes)
        padded = np.concatenate([codes, np.zeros(DEPTH, np.uint16)]).astype(np.uint64)
        four = (padded[:-3] << np.uint64(48)) | (padded[1:-2] << np.uint64(32)) | (padded[2:-1] << np.uint64(16)) | padded[3:]
        keys = [four[k:k + n] for k in range(0, DEPTH - 3, 4)]
        keys[3] = np.concatenate([keys[3], np.zeros(n - len(keys[3]), np.uint64)])
        suffixes = np.lexsort(keys[::-1])
        ordered = [k[suffixes] for k in keys]
        first, last = self._search(ordered, self.low, False), self._search(ordered, self.high, True)
        count = last - first
        at = np.repeat(first - np.concatenate([[0], np.cumsum(count)[:-1]]), count) + np.arange(count.sum())
        start, which = suffixes[at], np.repeat(np.arange(len(count)), count)
        order = np.argsort((start << 16) | which)
        start, which = start[order], which[order]
        return start, start + self.lengths[which], self.searched[which]

    @staticmethod
    def _search(ordered: list[np.ndarray], keys: list[np.ndarray], after: bool) -> np.ndarray:
        """Binary search of all keys at once: the first suffix not below (or, with ``after``, above) each."""
        lo, hi = np.zeros(len(keys[0]), np.int64), np.full(len(keys[0]), len(ordered[0]))
        while (open_ := lo < hi).any():
            mid = np.minimum((lo + hi) // 2, len(ordered[0]) - 1)
            below, same = np.zeros(len(lo), bool), np.ones(len(lo), bool)
            for held, key in zip(ordered, keys):
                value = held[mid]
                below |= same & (value < key)
                same &= value == key
            below |= same & after
            lo, hi = np.where(open_ & below, mid + 1, lo), np.where(open_ & ~below, mid, hi)
        return lo

    def _learn(self, words: list[str]) -> None:
        """Add new words, each with the blank before it, to the cache; most differ from others only by the marks after them."""
        parts = []
        for word in words:
            core = word.rstrip(MARKS)
            if 0 < len(core) < len(word) and (core[-1], word[len(core)]) not in self.joined:
                parts.append((BLANK + core, word[len(core):]))
            else:
                parts.append((BLANK + word,))
        new = list({p for both in parts for p in both} - self.units.keys())
        for k in range(0, len(new), UNITS):
            self._encode_units(new[k:k + UNITS])
        self.words.update((w, b"".join([self.units[p] for p in both])) for w, both in zip(words, parts))

    def _encode_units(self, units: list[str]) -> None:
        """Encode strings that share no piece with what stands around them."""
        blob = "\0".join([*units, ""])
        unknown = {c: 0 for c in set(blob) - self.codes.keys()}
        points = np.frombuffer(blob.encode("utf-32-le", "surrogatepass"), np.uint32)
        kinds, back = np.unique(points, return_inverse=True)
        codes = np.array([(self.codes | unknown)[chr(p)] if p < 0xD800 or p > 0xDFFF else 0 for p in kinds], np.uint16)[back]
        came = [-1] * (len(codes) + 1)  # the piece that ends at a position
        fits, pieces = self.fits, len(self.pieces)
        edges = self._edges(codes)
        portions = (zip(*(x[k:k + EDGES].tolist() for x in edges)) for k in range(0, len(edges[0]), EDGES))
        for start, end, piece in chain.from_iterable(portions):
            if came[end] >= 0:  # only one piece can end an encoding here
                continue
            before = came[start]
            if before >= 0:
                pair = before * pieces + piece
                fit = fits.get(pair)
                if fit is None:
                    fit = fits[pair] = self._fit(before, piece)
                if not fit:
                    continue
            came[end] = piece
        at, sizes = 0, [len(p) for p in self.pieces]
        for unit in units:
            begin, at = at, at + len(unit) + 1
            ids, end = [], at - 1
            while end > begin:
                piece = came[end]
                if piece < 0:  # no piece has this character: its bytes stand for it
                    ids += [self.byte_ids[b] for b in reversed(blob[end - 1].encode())]
                    end -= 1
                else:
                    ids.append(piece)
                    end -= sizes[piece]
            self.units[unit] = pack(f"={len(ids)}i", *ids[::-1])
        if len(fits) > 1 << 22:
            fits.clear()

    def encode(self, texts: Iterable[str]) -> list[np.ndarray]:
        """Ids of each text, as the model's own encoder gives them."""
        split = [t.replace(BLANK, " ").split(" ") if t else [] for t in texts]
        distinct = {w for words in split for w in words}
        self.again |= distinct & self.words.keys()
        if len(self.words) > self.cached_words:  # keep what has come up more than once
            self.words = {w: self.words[w] for w in self.again}
            self.again = set()
            self.units.clear()
        self._learn(list(distinct - self.words.keys()))
        known = self.words
        return [np.frombuffer(b"".join([known[w] for w in words]) if "" not in words else self._with_runs(words), np.int32)
                for words in split]

    def _with_runs(self, words: list[str]) -> bytes:
        """Runs of blanks merge last and from the left; the last blank may already belong to the word after it."""
        out, run = [], 0
        for k, word in enumerate(words):
            ids = np.frombuffer(self.words[word], np.int32)
            if word == "" and k + 1 < len(words):
                run += 1
                continue
            if run and ids[0] == self.blanks[1]:
                run, ids = run + 1, ids[1:]
            out += [np.int32(self.blanks[min(DEPTH, run - k)]).tobytes() for k in range(0, run, DEPTH)]
            out.append(ids.tobytes())
            run = 0
        return b"".join(out)

    def decode(self, ids: np.ndarray) -> str:
        """The text of some ids, without the blank that encoding puts before it."""
        text = b"".join([self.bytes_of[i] for i in ids.tolist()])
        return text[text[:1] == b" ":].decode("utf-8", "replace")


def encode_texts(docs: DataFrame, model: str, text: str = "text", carry: list[str] | None = None) -> DataFrame:
    """Adds to ``row`` (the carried columns) ``ids`` and ``exact``: whether decoding them gives the text back.

    A null or empty text has no ids and counts as exact.  Only the character U+2581, which SentencePiece itself
    uses for blanks, does not survive.  ``model`` is the path of a byte-pair model that all executors can read.
    """
    def make():
        pieces = PieceModel(model)

        def work(texts):
            values = [(t or b"").decode("utf-8", "replace") for t in texts]
            ids = pieces.encode(values)
            at = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(at), pa.array(np.concatenate(ids) if ids else [], pa.int32()))
            return lists, [pieces.decode(x) == v for x, v in zip(ids, values)]

        return work

    return map_texts(docs, make, "ids array<int>, exact boolean", text, carry).select("row", "found.*")


def decode_ids(encoded: DataFrame, model: str, ids: str = "ids", into: str = "text") -> DataFrame:
    """Adds column ``into`` with the text of each array of ids; null stays null."""
    held = []

    @F.udf("string")
    def text_of(values):
        if not held:
            held.append(PieceModel(model))
        return None if values is None else held[0].decode(np.array(values, np.int32))

    return encoded.withColumn(into, text_of(ids))


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document, checked by decoding them again."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return encode_texts(docs, default_model(), carry=["doc_id"]).select(
        "row.doc_id", F.size("ids").cast("long").alias("n_tokens"), "exact", "ids")
