"""Write pages to WARC archives and read archives back one record at a time.

Each record is a gzip member of its own, so a reader can start at any record
and needs no more memory than one of them.  The reader inflates a stream piece
by piece, takes the block's length from its ``Content-Length`` and checks both
digests of the record.

Pages with equal contents are stored once: the one with the largest id is a
response, the others are revisits that name it.  Small pages are always
responses.

A null page is stored as an empty one and a null address as an empty one.
Repeated page ids each get a record.  An empty table gives no archives and no
rows.  Archives of failed or repeated task attempts stay in the folder but are
not listed, so they are never read.
"""

from __future__ import annotations

import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltaic.operators.materialize import stage
from voltaic.session import work_dir

#: Payloads of fewer bytes are not worth a reference.
LEAST_REVISIT_BYTES = 1000
ARCHIVE_BYTES = 256 << 20
READ_BYTES = 1 << 18
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
RECORDS = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, valid boolean"


class WarcError(ValueError):
    """An archive that does not follow the format."""


def write_record(out: BinaryIO, headers: dict[str, object], block: bytes, level: int = 6) -> None:
    """Append one record as its own gzip member."""
    head = {**headers, "WARC-Block-Digest": f"sha1:{hashlib.sha1(block).hexdigest()}", "Content-Length": len(block)}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    deflate = zlib.compressobj(level, zlib.DEFLATED, 31)
    out.write(deflate.compress(f"WARC/1.1\r\n{lines}\r\n".encode()))
    out.write(deflate.compress(block))
    out.write(deflate.compress(b"\r\n\r\n") + deflate.flush())


def read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record, from a stream of gzip members."""
    waiting = stream.read(READ_BYTES)
    while waiting:
        inflate, held = zlib.decompressobj(31), bytearray()
        headers, length, body = {}, -1, 0
        while not inflate.eof:
            if not waiting and not (waiting := stream.read(READ_BYTES)):
                raise WarcError("the archive ends within a record")
            held += inflate.decompress(waiting)
            waiting = inflate.unused_data
            if length < 0 and (end := held.find(b"\r\n\r\n")) >= 0:
                version, *lines = held[:end].decode().split("\r\n")
                if not version.startswith("WARC/"):
                    raise WarcError(f"not a record: {version[:40]!r}")
                headers = dict(line.split(": ", 1) for line in lines)
                length, body = int(headers["Content-Length"]), end + 4
        if length < 0 or held[body + length :] != b"\r\n\r\n":
            raise WarcError("a record's length differs from its Content-Length")
        yield headers, bytes(memoryview(held)[body : body + length])
        waiting = waiting or stream.read(READ_BYTES)


def with_revisits(pages: DataFrame, least_bytes: int = LEAST_REVISIT_BYTES) -> DataFrame:
    """Pages with their payload's size and digest, and for copies the page that holds the payload.

    Copies are found from digests alone, combined before the shuffle, and only
    digests that occur more than once are joined back.
    """
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.coalesce("url", F.lit("")).alias("url"),
        payload.alias("payload"),
        F.octet_length(payload).cast("long").alias("payload_bytes"),
        F.sha1(payload.cast("binary")).alias("payload_digest"),
    )
    kept = (
        rows.where(F.col("payload_bytes") >= least_bytes)
        .groupBy("payload_digest")
        .agg(F.max("page_id").alias("holder"), F.count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )
    other = F.col("holder") != F.col("page_id")
    return rows.join(kept, "payload_digest", "left").select(
        "page_id", "url", "payload_bytes", "payload_digest",
        F.when(other, F.col("holder")).alias("refers_to"),
        F.when(other, F.lit("")).otherwise(F.col("payload")).alias("payload"),
    )


def write_archives(pages: DataFrame, folder: str, *, date: str = "1970-01-01T00:00:00Z", archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write a record for each row of :func:`with_revisits` and list the archives (``path``, ``records``).

    ``folder`` is a path or URI that pyarrow can write to from every executor.
    Each task writes files of its own, so a task that runs again does no harm.
    """
    columns = ["page_id", "url", "payload_bytes", "payload_digest", "refers_to", "payload"]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        out, path, records = None, "", 0

        def close() -> pa.RecordBatch:
            out.close()
            return pa.RecordBatch.from_pydict({"path": [path], "records": [records]})

        for batch in batches:
            for row in zip(*(batch.column(c) for c in columns)):
                page_id, url, size, digest, refers_to, payload = (x.as_py() for x in row)
                if out is None:
                    name, records = f"{uuid.uuid4().hex}.warc.gz", 0
                    path, out = f"{folder}/{name}", store.open_output_stream(f"{root}/{name}")
                headers = {
                    "WARC-Type": "response" if refers_to is None else "revisit",
                    "WARC-Record-ID": f"<urn:page:{page_id}>",
                    "WARC-Date": date,
                    "WARC-Target-URI": quote(url, safe="%/:=&?~#+!$,;'@()*[]"),
                    "WARC-Payload-Digest": f"sha1:{digest}",
                    "WARC-Payload-Length": size,
                    "Content-Type": "application/http; msgtype=response",
                }
                if refers_to is not None:
                    headers["WARC-Refers-To"] = f"<urn:page:{refers_to}>"
                    headers["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
                write_record(out, headers, HTTP_HEAD + payload.encode())
                records += 1
                if out.tell() >= archive_bytes:
                    yield close()
                    out = None
        if out is not None:
            yield close()

    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    # Stored, so that no later action writes the archives again.
    return stage(pages.select(columns).mapInArrow(write, "path string, records long"), "archives")


def read_archives(archives: DataFrame) -> DataFrame:
    """A row for each record of the archives listed in ``path``.

    ``valid`` is false where a digest does not fit the stored bytes.  Payload
    size and digest of a revisit are those of the page that it stands for.
    """

    def number(headers: dict[str, str], key: str) -> int | None:
        return int(headers[key].strip("<>").rpartition(":")[2]) if key in headers else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in RECORDS.split(", ")]
        for batch in batches:
            for path in batch.column(0).to_pylist():
                store, inside = fs.FileSystem.from_uri(path)
                rows = []
                with store.open_input_stream(inside) as stream:
                    for headers, block in read_records(stream):
                        payload = block[block.index(b"\r\n\r\n") + 4 :]
                        digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
                        valid = hashlib.sha1(block).hexdigest() == headers["WARC-Block-Digest"].removeprefix("sha1:")
                        size = int(headers["WARC-Payload-Length"])
                        if headers["WARC-Type"] == "response":
                            valid &= hashlib.sha1(payload).hexdigest() == digest
                            size = len(payload)
                        rows.append((number(headers, "WARC-Record-ID"), headers["WARC-Target-URI"], size, digest, headers["WARC-Type"], number(headers, "WARC-Refers-To"), valid))
                        if len(rows) == 10_000:
                            yield _batch(rows, names)
                            rows = []
                if rows:
                    yield _batch(rows, names)

    # One archive is one task's work.
    spread = archives.select("path").repartition(max(1, archives.count()), "path")
    return spread.mapInArrow(read, RECORDS)


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.bool_()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)


def archive_folder(pages: DataFrame) -> str:
    """A new folder for archives under the session's shared work folder, as a URI."""
    root = work_dir(pages.sparkSession).rstrip("/")
    return f"{root if ':/' in root else 'file://' + root}/archives-{uuid.uuid4().hex}"


def records_of(data: bytes) -> list[tuple[dict[str, str], bytes]]:
    """All records of an archive held in memory."""
    return list(read_records(io.BytesIO(data)))
