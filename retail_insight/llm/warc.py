"""Write web pages as WARC archives and read archives back as a table of chunks.

Reading never holds a whole record: a payload becomes as many rows as it has
chunks, each with the record's identifier, the chunk's number, and length and digest of the
payload up to there.  The last chunk's digest is that of the payload.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .components import shared_folder, stored
from .texts import map_texts, quoted, sliced

RECORD = "urn:page:"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CHUNKS = ("record_id string, chunk int, last boolean, data binary, payload_bytes bigint, payload_digest string, "
          "record_type string, refers_to string, url string")


def base32_sha1(payload: bytes | memoryview) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a shared folder, local ones with or without a scheme."""
    if uri.startswith("file:"):
        uri = "/" + uri[5:].lstrip("/")
    return fs.FileSystem.from_uri(uri)


def record(kind: str, page: int, url: str | None, payload: bytes, digest: str, original: int | None, date: str) -> Iterator[bytes]:
    """Header, HTTP header and, for a response, payload of one record."""
    http = (b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload))
    fields = [("WARC-Type", kind), ("WARC-Record-ID", f"<{RECORD}{page}>"), ("WARC-Date", date),
              ("WARC-Target-URI", " ".join((url or f"{RECORD}{page}").split())), ("WARC-Payload-Digest", f"sha1:{digest}"),
              ("Content-Type", "application/http; msgtype=response")]
    if kind == "revisit":
        fields += [("WARC-Profile", PROFILE), ("WARC-Refers-To", f"<{RECORD}{original}>")]
        payload = b""
    fields.append(("Content-Length", str(len(http) + len(payload))))
    yield "".join(["WARC/1.1\r\n", *(f"{k}: {v}\r\n" for k, v in fields), "\r\n"]).encode() + http
    yield payload
    yield b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url", html: str = "html",
                   least_bytes: int = 0, date: str = "1970-01-01T00:00:00Z", level: int = 4) -> DataFrame:
    """Write a record per page below ``folder`` and return (path, records) of the archives.

    Payloads are the UTF-8 text, empty if null.  Of equal payloads of at least
    ``least_bytes`` the one with the smallest page id is a response and the others revisit it.  Ids are whole numbers, none twice
    and none null.  Every task writes a file of its own name, and only those of successful tasks are returned, so a task
    that runs again leaves no record twice.
    """
    def digests():
        return lambda texts: ([len(t or b"") for t in texts], [base32_sha1(t or b"") for t in texts])

    seen = stored(map_texts(pages, digests, "size bigint, digest string", html, [page_id]).select(
        F.col("row")[page_id].cast("long").alias("page"), "found.*"))
    first = seen.where(F.col("size") >= least_bytes).groupBy("digest", "size").agg(F.min("page").alias("original"), F.count("*").alias("n"))
    first = stored(first.where("n > 1").drop("n"))
    revisits = seen.join(first, ["digest", "size"]).where("page <> original").select("page", "original")
    given = pages.select(F.col(quoted(page_id)).cast("long").alias("page"), F.col(quoted(url)).cast("string").alias("url"),
                         F.col(quoted(html)).cast("binary").alias("html")).join(revisits, "page", "left")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_folder(folder)
        store.create_dir(path, recursive=True)
        out, count, name = None, 0, f"{path}/{uuid.uuid4().hex}.warc.gz"
        for batch in sliced(batches, "html", 1 << 22):
            out = out or store.open_output_stream(name, compression=None)
            for row in range(batch.num_rows):
                page, url_, value, original = (batch.column(k)[row].as_py() for k in range(4))
                value = value or b""
                kind = "response" if original is None else "revisit"
                packer = zlib.compressobj(level, wbits=31)
                for piece in record(kind, page, url_, value, base32_sha1(value), original, date):
                    for at in range(0, len(piece), 1 << 20):
                        out.write(packer.compress(piece[at:at + (1 << 20)]))
                out.write(packer.flush())
                count += 1
        if out:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [name], "records": pa.array([count], pa.int64())})

    return stored(given.select("page", "url", "html", "original").mapInArrow(write, "path string, records bigint"))


class Unpacked:
    """The bytes of a gzip archive of many members, read piece by piece."""

    def __init__(self, stream, size: int = 1 << 18):
        self.stream, self.size, self.unpack, self.packed, self.held = stream, size, zlib.decompressobj(31), b"", b""

    def more(self) -> bool:
        """Unpack the next piece; False at the end of the archive."""
        while True:
            if self.unpack.eof:
                self.packed, self.unpack = self.unpack.unused_data, zlib.decompressobj(31)
            self.packed = self.packed or self.stream.read(self.size)
            if not self.packed:
                return False
            got = self.unpack.decompress(self.packed, self.size)
            self.packed = self.unpack.unconsumed_tail
            if got:
                self.held += got
                return True

    def header(self) -> dict[str, str] | None:
        """Fields up to the next empty line; None at the end."""
        while b"\r\n\r\n" not in self.held:
            if not self.more():
                if self.held.strip():
                    raise ValueError("the archive ends within a record's header")
                return None
        head, _, self.held = self.held.partition(b"\r\n\r\n")
        lines = head.decode("utf-8", "replace").split("\r\n")
        self.read = len(head) + 4
        return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines[1:])}

    def take(self, most: int) -> bytes:
        """Between one and ``most`` bytes."""
        if not self.held and not self.more():
            raise ValueError("the archive ends within a record")
        got, self.held = self.held[:most], self.held[most:]
        return got


def chunks(stream, chunk_bytes: int) -> Iterator[tuple]:
    """Rows of ``CHUNKS`` for every record of an archive."""
    source = Unpacked(stream)
    while (fields := source.header()) is not None:
        left, http = int(fields["content-length"]), source.header()
        left -= source.read
        about = (fields["warc-type"], fields.get("warc-refers-to", "").strip("<>") or None, fields.get("warc-target-uri"))
        name, number, digest, done = fields["warc-record-id"].strip("<>"), 0, hashlib.sha1(), 0
        if fields["warc-type"] == "revisit":
            yield name, 0, True, b"", int(http["content-length"]), fields["warc-payload-digest"].removeprefix("sha1:"), *about
        else:
            while True:
                parts, size = [], 0
                while size < min(chunk_bytes, left):
                    parts.append(source.take(min(chunk_bytes, left) - size))
                    size += len(parts[-1])
                data = b"".join(parts)
                left, done = left - size, done + size
                digest.update(data)
                yield name, number, not left, data, done, base64.b32encode(digest.digest()).decode(), *about
                number += 1
                if not left:
                    break
        end = 4
        while end:
            end -= len(source.take(end))


def read_archives(archives: DataFrame, chunk_bytes: int = 1 << 20, with_data: bool = True) -> DataFrame:
    """The chunk table of the archives whose ``path`` is given; ``with_data=False`` leaves the payloads out.

    An empty payload is one empty chunk.  A revisit is one empty chunk with length and digest of the payload it stands for.
    """
    schema = archives.sparkSession.createDataFrame([], CHUNKS).schema

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema
        form = to_arrow_schema(schema)
        pack = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), form)], schema=form)
        for batch in batches:
            for path in batch.column("path").to_pylist():
                store, name = open_folder(path)
                with store.open_input_stream(name, compression=None) as stream:
                    rows, size = [], 0
                    for row in chunks(stream, chunk_bytes):
                        rows.append(row if with_data else (*row[:3], None, *row[4:]))
                        size += 200 + len(rows[-1][3] or b"")
                        if size > 1 << 22:
                            yield pack(rows)
                            rows, size = [], 0
                    if rows:
                        yield pack(rows)

    return archives.select("path").mapInArrow(read, schema)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, read the archives back, and return what each record says."""
    archives = write_archives(spark.read.parquet(f"{folder}/pages.parquet"), shared_folder(spark))
    number = lambda c: F.substring(c, len(RECORD) + 1, 20).cast("long")
    return read_archives(archives.repartition(max(1, archives.count())), with_data=False).where("last").select(
        number(F.col("record_id")).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        number(F.col("refers_to")).alias("refers_to"))
