"""Web archives: writing pages as WARC records and reading archives by byte range.

Every record is a gzip member of its own, so an archive can be read from any
place: a task looks for the two magic bytes of gzip in its range, accepts a
place if a WARC header can be decoded there, and reads the records that start
in its range to their end, wherever that is.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpulse.session import shared_work_dir

SPLIT_BYTES = 32 * 1024 * 1024
_MAGIC = b"\x1f\x8b\x08"
_READ = 32 * 1024
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_NOT_IN_URI = re.compile("[\x00-\x20\x7f]")

RECORD = (
    "page_id long, record_type string, url string, payload_bytes long, payload_digest string, "
    "refers_to long, payload binary"
)


def mark_revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Columns page_id, url, html, sha1 and ``refers_to``: the page whose response a page repeats, or null.

    Of pages with equal payloads of at least ``min_bytes`` bytes that with the
    smallest id is the response; repeated rows of that id are responses too.  A
    null html is an empty payload.
    """
    html = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", html.alias("html"), F.sha1(html.cast("binary")).alias("sha1"))
    repeated = pages.where(F.octet_length("html") >= min_bytes).groupBy("sha1").agg(
        F.min("page_id").alias("first_id"), F.count("*").alias("n")
    ).where("n > 1").select(F.col("sha1").alias("repeated_sha1"), "first_id")
    joined = pages.join(repeated, F.col("sha1") == F.col("repeated_sha1"), "left")
    return joined.select(
        "page_id", "url", "html", "sha1",
        F.when(~F.col("page_id").eqNullSafe(F.col("first_id")), F.col("first_id")).alias("refers_to"),
    )


def _digest(sha1: bytes) -> str:
    return base64.b32encode(sha1).decode()


def _record(page_id: int | None, url: str | None, html: str, sha1: str, refers_to: int | None, date: str) -> bytes:
    payload = html.encode()
    block = _HTTP.format(len(payload)).encode() + (payload if refers_to is None else b"")
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{_digest(bytes.fromhex(sha1))}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url is not None:
        head.append("WARC-Target-URI: " + _NOT_IN_URI.sub(lambda m: f"%{ord(m[0]):02X}", url))
    if refers_to is not None:
        head.append(f"WARC-Refers-To: <urn:page:{refers_to}>")
        head.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write the rows of ``mark_revisits`` to archives in ``folder``; returns their (path, bytes).

    Each task writes one archive under a new name and reports it when it is
    complete, so what a failed attempt leaves behind is never read.  The
    returned table is stored, so the archives are written once.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        path = f"{base}/pages-{uuid.uuid4().hex}.warc.gz"
        out, size = None, 0
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                if out is None:
                    store.create_dir(base)
                    out = store.open_output_stream(path, compression=None)
                zipper = zlib.compressobj(1, zlib.DEFLATED, 31)
                member = zipper.compress(_record(*row, date)) + zipper.flush()
                out.write(member)
                size += len(member)
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([size])], names=["path", "bytes"])

    columns = ["page_id", "url", "html", "sha1", "refers_to"]
    return pages.select(*columns).mapInArrow(run, "path string, bytes long").checkpoint()


def _member(source: pa.NativeFile, start: int) -> tuple[bytes, int] | None:
    """The unzipped record whose gzip member starts here, and where it ends; None if none does."""
    unzip = zlib.decompressobj(31)
    parts: list[bytes] = []
    at = start
    source.seek(start)
    while not unzip.eof:
        data = source.read(_READ)
        try:
            parts.append(unzip.decompress(data))
        except zlib.error:
            return None
        at += len(data)
        if not data or len(parts) == 1 and not parts[0].startswith(b"WARC/"):
            return None
    return b"".join(parts), at - len(unzip.unused_data)


def records_in_range(source: pa.NativeFile, start: int, end: int) -> Iterator[bytes]:
    """Unzipped records whose gzip members start in [start, end)."""
    at = start
    while at < end:
        source.seek(at)
        data = source.read(min(_READ, end - at + len(_MAGIC) - 1))
        found = data.find(_MAGIC)
        if found < 0:
            at += max(1, len(data) - len(_MAGIC) + 1)
            continue
        at += found
        member = _member(source, at) if at < end else None
        if member:
            yield member[0]
        at = member[1] if member else at + 1


def _parse(record: bytes) -> tuple:
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = block[: int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    if fields["WARC-Type"] == "response":
        length, digest = len(payload), _digest(hashlib.sha1(payload).digest())
    else:  # a revisit has no payload of its own
        length = int(re.search(rb"Content-Length: (\d+)", http)[1])
        digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")

    def page(name: str) -> int | None:
        digits = fields.get(name, "").removeprefix("<urn:page:").removesuffix(">")
        return int(digits) if digits else None

    return (
        page("WARC-Record-ID"), fields["WARC-Type"], fields.get("WARC-Target-URI"), length,
        digest, page("WARC-Refers-To"), payload,
    )


def read_archives(archives: DataFrame, split_bytes: int = SPLIT_BYTES, payloads: bool = True) -> DataFrame:
    """Read archives (path, bytes) in byte ranges of ``split_bytes``; ``payload`` is null without ``payloads``.

    Length and digest of a response are those of the payload read, and those of a revisit are the record's own.
    """
    schema = pa.schema([
        ("page_id", pa.int64()), ("record_type", pa.string()), ("url", pa.string()), ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary()),
    ])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store = None
        for batch in batches:
            for path, start, end in zip(*(column.to_pylist() for column in batch.columns)):
                store = store or fs.FileSystem.from_uri(scheme)[0]
                rows: list[tuple] = []
                size = 0
                with store.open_input_file(path) as source:
                    for record in records_in_range(source, start, end):
                        row = _parse(record)
                        rows.append(row if payloads else (*row[:-1], None))
                        size += len(record) * payloads
                        if len(rows) == 10_000 or size > _READ * 1000:
                            yield _batch(rows, schema)
                            rows, size = [], 0
                if rows:
                    yield _batch(rows, schema)

    scheme = shared_work_dir(archives.sparkSession)
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("bytes") - 1, F.lit(split_bytes).cast("long")))
    ranges = archives.where("bytes > 0").select("path", starts.alias("start"), "bytes")
    ranges = ranges.select("path", "start", F.least(F.col("start") + split_bytes, "bytes").alias("end"))
    return ranges.repartition(max(1, min(ranges.count(), 100_000))).mapInArrow(run, RECORD)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def archive_report(spark, data_dir: str) -> DataFrame:
    """Archive all ``pages``, read the archives back and return what each record says."""
    folder = f"{shared_work_dir(spark)}/archives-{uuid.uuid4().hex}"
    pages = mark_revisits(spark.read.parquet(f"{data_dir}/pages.parquet"))
    records = read_archives(write_archives(pages, folder), payloads=False)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
