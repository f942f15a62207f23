"""Helpers shared by the corpus operators: whole texts to Python and back, words, hashes.

All word rules work on UTF-8 bytes.  The tables below map bytes one to one, so
an offset in a mapped text is the same offset in the original.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
#: Lower-cases A-Z and turns everything but ASCII letters, digits and non-ASCII characters into blanks.
ALNUM_WORDS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in _LOWER)
#: Lower-cases A-Z and turns ASCII white space into blanks; words keep their punctuation.
SPACED_WORDS = bytes(32 if b == 32 or 9 <= b <= 13 else b for b in _LOWER)

_BASE = np.uint64(0x9E3779B97F4A7C15)
_powers = {}


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def map_texts(docs: DataFrame, make: Callable[[], Callable], fields: str, text: str | tuple[str, ...] | Column = "text",
              carry: list[str] | None = None, slice_bytes: int = 1 << 20) -> DataFrame:
    """Compute columns from whole texts; returns ``row`` (the carried columns) and ``found`` (``fields``).

    ``make`` runs once per task and returns a function from a list of texts
    (bytes, or None for a null text) to one list or Arrow array per field.  Texts arrive
    in slices of about ``slice_bytes``; a longer text makes a slice of its own.
    A tuple names a field within structs that are never null.  Texts that are carried anyway go to Python only once.
    Both results are structs, so no column name can clash.
    """
    carry = docs.columns if carry is None else carry
    row = F.struct(*[F.col(quoted(c)) for c in carry]).alias("row")
    path = None if isinstance(text, Column) else (text,) if isinstance(text, str) else text
    held = _positions(docs.select(row).schema["row"].dataType, path) if path and path[0] in carry else None
    if held is None:
        value = F.col(".".join(map(quoted, path))) if path else text
        given = docs.select(row, value.cast("binary").alias("text"))
    else:
        given = docs.select(row)
    found = StructType.fromDDL(fields)
    schema = StructType([StructField("row", given.schema["row"].dataType), StructField("found", found)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type
        work = make()
        types = [to_arrow_type(f.dataType) for f in found]
        for part in sliced(batches if held is None else (_with_text(b, held) for b in batches), "text", slice_bytes):
            made = [x if isinstance(x, pa.Array) else pa.array(x, t)
                    for x, t in zip(work(part.column("text").to_pylist()), types, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [part.column("row"), pa.StructArray.from_arrays(made, found.names)], ["row", "found"])

    return given.mapInArrow(run, schema)


def _positions(row: StructType, path: tuple[str, ...]) -> list[int] | None:
    """Where the string at ``path`` stands in nested structs; None if it is no string."""
    at, kind = [], row
    for name in path:
        if name not in kind.names:  # written in other letter case
            return None
        at.append(kind.names.index(name))
        kind = kind.fields[at[-1]].dataType
    return at if isinstance(kind, StringType) else None


def _with_text(batch: pa.RecordBatch, held: list[int]) -> pa.RecordBatch:
    """Add column ``text``: the bytes of a string inside column ``row``, which are not copied."""
    values = batch.column("row")
    for k in held:
        values = values.field(k)
    return pa.RecordBatch.from_arrays([batch.column("row"), values.cast(pa.binary())], ["row", "text"])


def sliced(batches: Iterator[pa.RecordBatch], column: str, size: int) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``size`` bytes of ``column``, one row at least."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + size, "right")))
            yield batch.slice(at, to - at)
            at = to


def _power_table(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    size = 1 << max(21, (n + 1).bit_length())
    if _powers.get("size", 0) < size:
        inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
        with np.errstate(over="ignore"):
            up, down = (np.concatenate([[np.uint64(1)], np.full(size - 1, x, np.uint64)]).cumprod(dtype=np.uint64)
                        for x in (_BASE, inverse))
        if size > 1 << 21:  # for one very long text only
            return up, down
        _powers.update(size=size, tables=(up, down))
    return _powers["tables"]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all bits."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


class Words:
    """The words of many texts at once: byte ranges, a 64-bit hash each, and each text's range of words."""

    def __init__(self, texts: list[bytes | None], table: bytes):
        self.blob = b" ".join([(t or b"").translate(table) for t in texts]) + b" "
        codes = np.frombuffer(self.blob, np.uint8)
        edges = np.flatnonzero(np.diff((codes != 32).view(np.int8), prepend=np.int8(0)))
        self.starts, self.ends = edges[::2], edges[1::2]
        lengths = np.fromiter((len(t or b"") + 1 for t in texts), np.int64, len(texts))
        self.text_at = np.concatenate([[0], np.cumsum(lengths)])
        self.first = np.searchsorted(self.starts, self.text_at)
        up, down = _power_table(len(codes))
        total = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum((codes + np.uint64(1)) * up[:len(codes)], out=total[1:])
        self.hashes = mixed((total[self.ends] - total[self.starts]) * down[self.starts])

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def windows(self, n: int) -> np.ndarray:
        """Hash of every run of ``n`` words, those across two texts included."""
        if len(self.hashes) < n:
            return np.zeros(0, np.uint64)
        return windows(self.hashes, n)

    def run(self, first: int, n: int) -> list[bytes]:
        """``n`` words from word ``first`` on."""
        return self.blob[self.starts[first]:self.ends[first + n - 1]].split()

    def text_of(self, word: np.ndarray) -> np.ndarray:
        """Number of the text that holds each of the given words."""
        return np.searchsorted(self.first, word, "right") - 1


def windows(hashes: np.ndarray, n: int) -> np.ndarray:
    """Order-dependent hash of every run of ``n`` word hashes."""
    out = np.full(len(hashes) - n + 1, np.uint64(n))
    for k in range(n):
        out *= _BASE
        out += hashes[k:k + len(out)]
    return mixed(out)
