"""Writing pages as WARC archives and reading archives as a table of record chunks.

A record's payload may be larger than a task should hold. It is therefore compressed, written, read and
digested in pieces of bounded size. Reading gives one row per piece, ``(archive, record_id, chunk_no,
...)``, with the digest and the byte count of the payload up to there; the row with ``last`` set carries
those of the whole.

Payloads that occur more than once are stored once: the record with the largest id is a ``response``,
and the others are ``revisit`` records that name it. They keep the headers of their own response, so the
length and digest of what they stand for can be read without it.

Every record is a gzip member of its own, the usual form of ``.warc.gz`` files. Archives that a lost
task left half-written are in no manifest and are never read.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.operators.sizing import broadcast_if_small
from rowsmith.session import new_work_dir, ship_library
from rowsmith.sources import ParquetTables

CHUNK_BYTES = 1 << 20
# Shorter payloads are stored again; a reference would save nothing.
MIN_REVISIT_BYTES = 1000
# The archives carry no capture time of their own, so all records have the same.
CAPTURED = "1970-01-01T00:00:00Z"

MANIFEST = "archive string, records long"
CHUNKS = """archive string, record_id string, record_type string, target_uri string, refers_to string, chunk_no int,
    last boolean, payload_bytes long, payload_digest string, declared_bytes long, declared_digest string, data binary"""


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path if "://" in path or path.startswith("file:") else f"file://{path}")


def _headers(first: str, fields: list[tuple[str, object]]) -> bytes:
    # A line end inside a value would start a new field.
    lines = [first, *(f"{name}: {' '.join(str(value).splitlines())}" for name, value in fields if value is not None)]
    return ("\r\n".join(lines) + "\r\n\r\n").encode()


def _write_record(out, record_id: str, uri: str | None, refers_to: str | None, payload: memoryview, digest: str) -> None:
    """One gzip member; the payload passes in chunks."""
    http = _headers("HTTP/1.1 200 OK", [("Content-Type", "text/html; charset=utf-8"), ("Content-Length", len(payload))])
    body = payload[:0] if refers_to else payload
    head = _headers("WARC/1.1", [
        ("WARC-Type", "revisit" if refers_to else "response"), ("WARC-Record-ID", f"<urn:page:{record_id}>"), ("WARC-Date", CAPTURED),
        ("WARC-Target-URI", uri), ("WARC-Refers-To", f"<urn:page:{refers_to}>" if refers_to else None),
        ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if refers_to else None),
        ("WARC-Payload-Digest", f"sha1:{digest}"), ("Content-Type", "application/http; msgtype=response"), ("Content-Length", len(http) + len(body)),
    ])
    packer = zlib.compressobj(1, zlib.DEFLATED, 31)
    out.write(packer.compress(head + http))
    for at in range(0, len(body), CHUNK_BYTES):
        out.write(packer.compress(body[at : at + CHUNK_BYTES]))
    out.write(packer.compress(b"\r\n\r\n") + packer.flush())


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``(record_id, uri, refers_to, digest, payload)`` rows, one archive per task, into ``folder``.
    Returns the manifest ``(archive, records)``, itself already written."""
    ship_library(pages.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _open(f"{folder}/{uuid.uuid4().hex}.warc.gz")
        out, count = None, 0
        for batch in batches:
            for record_id, uri, refers_to, digest, payload in zip(*batch.columns, strict=True):
                if out is None:
                    store.create_dir(path.rsplit("/", 1)[0], recursive=True)
                    out = store.open_output_stream(path)
                _write_record(out, record_id.as_py(), uri.as_py(), refers_to.as_py(), memoryview(payload.as_buffer()), digest.as_py())
                count += 1
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"archive": [f"{folder}/{path.rsplit('/', 1)[1]}"], "records": [count]})

    rows = pages.select("record_id", "uri", "refers_to", "digest", "payload")
    rows.mapInArrow(run, MANIFEST).write.parquet(f"{folder}/manifest")
    return pages.sparkSession.read.schema(MANIFEST).parquet(f"{folder}/manifest")


class _Members:
    """The decompressed bytes of gzip members one after the other, never more than asked for."""

    def __init__(self, source):
        self.source, self.unpacker, self.raw, self.ready = source, zlib.decompressobj(31), b"", b""

    def more(self) -> bool:
        """Add up to a chunk to ``ready``; false at the end."""
        while True:
            if self.unpacker.eof:
                self.raw, self.unpacker = self.unpacker.unused_data or self.raw, zlib.decompressobj(31)
            if not self.raw:
                self.raw = self.source.read(CHUNK_BYTES)
                if not self.raw:
                    return False
            got = self.unpacker.decompress(self.raw, CHUNK_BYTES)
            self.raw = b"" if self.unpacker.eof else self.unpacker.unconsumed_tail
            if got:
                self.ready += got
                return True

    def head(self) -> dict[str, str] | None:
        """The fields up to the next empty line; none at the end."""
        while b"\r\n\r\n" not in self.ready:
            if not self.more():
                return None
        text, self.ready = self.ready.split(b"\r\n\r\n", 1)
        lines = text.decode().split("\r\n")[1:]
        return {name.lower(): value for name, value in (line.split(": ", 1) for line in lines)} | {"": str(len(text) + 4)}

    def body(self, length: int) -> Iterator[bytes]:
        while length:
            if not self.ready and not self.more():
                raise EOFError("an archive ends inside a record")
            piece, self.ready = self.ready[: min(length, CHUNK_BYTES)], self.ready[min(length, CHUNK_BYTES) :]
            length -= len(piece)
            yield piece


def _bare(urn: str | None) -> str | None:
    return urn.removeprefix("<urn:page:").removesuffix(">") if urn else None


def read_chunks(archives: DataFrame, with_data: bool = True) -> DataFrame:
    """One row per chunk of every record in ``archives`` (column ``archive``).

    A record without payload has one empty chunk. ``declared_bytes`` and ``declared_digest`` are what the
    record's own headers say of the full payload, also for a revisit. Without ``with_data`` the bytes are
    read and digested but not returned. A payload that does not match its digest fails the job.
    """
    ship_library(archives.sparkSession)

    def records(path: str) -> Iterator[tuple]:
        store, name = _open(path)
        with store.open_input_stream(name) as source:
            members = _Members(source)
            while (warc := members.head()) is not None:
                http = members.head()
                about = (path, _bare(warc["warc-record-id"]), warc["warc-type"], warc.get("warc-target-uri"), _bare(warc.get("warc-refers-to")))
                declared = (int(http["content-length"]), warc["warc-payload-digest"].removeprefix("sha1:"))
                digest, total, number = hashlib.sha1(), 0, 0
                length = int(warc["content-length"]) - int(http[""])
                for piece in members.body(length) if length else [b""]:
                    digest.update(piece)
                    total += len(piece)
                    last = total == length
                    if last and warc["warc-type"] == "response" and (total, digest.hexdigest()) != declared:
                        raise ValueError(f"record {about[1]} does not match its digest")
                    yield (*about, number, last, total, digest.hexdigest(), *declared, piece if with_data else None)
                    number += 1
                for _ in members.body(4):
                    pass

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.split()[0] for field in CHUNKS.split(",")]
        kinds = [pa.string()] * 5 + [pa.int32(), pa.bool_(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.binary()]
        for batch in batches:
            for path in batch.column("archive").to_pylist():
                rows, held = [], 0
                for row in records(path):
                    rows.append(row)
                    held += len(row[-1] or b"") + 200
                    if held > CHUNK_BYTES:
                        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)

    n = max(archives.sparkSession.sparkContext.defaultParallelism, archives.count())
    return archives.select("archive").repartition(n).mapInArrow(run, CHUNKS)


def with_references(pages: DataFrame) -> DataFrame:
    """Rows for ``write_archives``: equal payloads refer to the page with the largest ``page_id``."""
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("uri"), payload.alias("payload")).withColumn("digest", F.sha1("payload"))
    large = rows.where(F.octet_length("payload") >= MIN_REVISIT_BYTES)
    copied = large.groupBy("digest").agg(F.max("page_id").alias("kept"), F.count(F.lit(1)).alias("n")).where("n > 1").select(F.col("digest").alias("copied"), "kept")
    same = rows.join(broadcast_if_small(copied), F.col("digest") == F.col("copied"), "left")
    refers = F.when(F.col("page_id") != F.col("kept"), F.col("kept"))
    return same.select(F.coalesce(F.col("page_id").cast("string"), F.lit("")).alias("record_id"), "uri", refers.cast("string").alias("refers_to"), "digest", "payload")


def run_archive_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page written to WARC archives and read back:
    ``(page_id, payload_bytes, payload_digest, record_type, refers_to)``.

    A null page body is an empty payload. A page without id becomes a record without one and is always a
    response; repeated rows become records of their own.
    """
    folder = new_work_dir(spark, "warc")
    archives = write_archives(with_references(ParquetTables(spark, tables_dir)("pages")), folder)
    chunks = read_chunks(archives, with_data=False).where("last")
    number = F.when(F.col("record_id") != "", F.col("record_id")).cast("long")
    return chunks.select(number.alias("page_id"), F.col("declared_bytes").alias("payload_bytes"), F.col("declared_digest").alias("payload_digest"), "record_type", F.col("refers_to").cast("long").alias("refers_to"))
