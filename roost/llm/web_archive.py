"""Writing WARC archives and reading them back in parallel from any byte range."""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roost.llm.tables import ship_package, stored
from roost.sources import fresh_work_path

SPLIT_BYTES = 16 << 20
READ_BYTES = 1 << 20
ARCHIVE_DATE = "2024-01-01T00:00:00Z"
_MAGIC = b"\x1f\x8b\x08"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD_SCHEMA = pa.schema(
    [
        ("record_id", pa.string()),
        ("record_type", pa.string()),
        ("url", pa.string()),
        ("refers_to", pa.string()),
        ("payload_digest", pa.string()),
        ("payload_bytes", pa.int64()),
        ("payload", pa.binary()),
    ]
)
RECORD_FIELDS = (
    "record_id string, record_type string, url string, refers_to string, "
    "payload_digest string, payload_bytes long, payload binary"
)


def warc_record(record_id: str, url: str | None, payload: bytes, refers_to: str | None, date: str = ARCHIVE_DATE) -> bytes:
    """One gzip member with an HTTP response, or with a revisit that leaves the payload out."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    headers = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if refers_to else 'response'}",
        f"WARC-Record-ID: <{record_id}>",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url:
        # A line break would end the header; URLs encode it.
        headers.append("WARC-Target-URI: " + url.replace("\r", "%0D").replace("\n", "%0A"))
    if refers_to:
        headers += [f"WARC-Refers-To: <{refers_to}>", f"WARC-Profile: {_REVISIT_PROFILE}"]
    pack = zlib.compressobj(6, zlib.DEFLATED, 31)
    return pack.compress("\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + pack.flush()


def _headers(lines: bytes) -> dict[str, str]:
    """Header fields by lower-case name; lines without a colon are passed over."""
    fields = (line.partition(":") for line in lines.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, colon, value in fields if colon}


def _length(headers: dict[str, str], otherwise: int) -> int:
    value = headers.get("content-length", "")
    return int(value) if value.isascii() and value.isdigit() else otherwise


def parse_record(data: bytes) -> tuple:
    """The fields of a decoded record, in the order of ``RECORD_SCHEMA``.

    Only a record of type ``application/http`` has HTTP headers in front of its payload.  A
    record without a readable length reaches to its end.
    """
    head, _, rest = data.partition(b"\r\n\r\n")
    headers = _headers(head)
    payload = rest[: _length(headers, len(rest.removesuffix(b"\r\n\r\n")))]
    length = len(payload)
    if headers.get("content-type", "").lower().startswith("application/http"):
        http, _, payload = payload.partition(b"\r\n\r\n")
        length = _length(_headers(http), len(payload))
    plain = lambda name: headers[name].strip("<>") if name in headers else None
    digest = headers.get("warc-payload-digest", "").removeprefix("sha1:") or None
    return (
        plain("warc-record-id"), headers.get("warc-type"), headers.get("warc-target-uri"), plain("warc-refers-to"), digest, length, payload
    )


def _open_storage(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and the path in it; Spark and the file library name some storage differently."""
    scheme, mark, rest = path.partition("://")
    if scheme in ("wasb", "wasbs"):
        scheme, rest = scheme.replace("wasb", "abfs"), rest.replace(".blob.", ".dfs.", 1)
    return fs.FileSystem.from_uri({"s3a": "s3", "s3n": "s3"}.get(scheme, scheme) + mark + rest)


class _Window:
    """Reads a file forward, keeping only the bytes from the current record on."""

    def __init__(self, file, start: int):
        self.file, self.start, self.data = file, start, bytearray()
        file.seek(start)

    def more(self) -> bool:
        new = self.file.read(READ_BYTES)
        self.data += new
        return bool(new)

    def drop(self, count: int) -> None:
        del self.data[:count]
        self.start += count


def _decode_member(window: _Window) -> tuple[bytes, int] | None:
    """The record at the window's start and its compressed length, or None if there is none."""
    unpack, parts, fed = zlib.decompressobj(31), [], 0
    while not unpack.eof:
        if fed == len(window.data) and not window.more():
            return None
        try:
            # The first bytes decide whether this is a record at all.
            piece = unpack.decompress(window.data[fed:] if parts else window.data[fed : fed + 256])
        except zlib.error:
            return None
        fed = len(window.data) if parts else min(len(window.data), fed + 256)
        if piece:
            parts.append(piece)
            if len(parts) == 1 and not piece.startswith(b"WARC/"[: len(piece)]):
                return None
    data = b"".join(parts)
    return (data, fed - len(unpack.unused_data)) if data.startswith(b"WARC/") else None


def read_range(file, start: int, end: int) -> Iterator[bytes]:
    """The decoded records that start inside a byte range, which may begin and end anywhere.

    The range is scanned for the gzip magic; a candidate counts if its data decode to a
    WARC header.  The last record is read past the end.  Damaged records are passed over.
    """
    window = _Window(file, start)
    while window.start < end:
        at = window.data.find(_MAGIC)
        if at < 0:
            window.drop(max(0, len(window.data) - len(_MAGIC) + 1))
            if not window.more():
                return
            continue
        window.drop(at)
        if window.start >= end:
            return
        member = _decode_member(window)
        if member:
            yield member[0]
        window.drop(member[1] if member else 1)


def write_archives(pages: DataFrame, key: str, url: str, html: str, least_bytes: int = 0) -> DataFrame:
    """Write a record per page into gzipped WARC files in the shared work folder.

    Of pages whose payloads (the page in UTF-8, NULL as empty) are equal and have at least
    ``least_bytes``, the one with the smallest key is a response and the others are
    revisits of it; rows that repeat its key are responses too.  Returns ``path`` and
    ``bytes`` of the files; a task that is run again writes a new file, and only files of
    finished tasks are listed.
    """
    root = fresh_work_path(pages.sparkSession, "archives")
    payload = F.coalesce(F.col(html), F.lit(""))
    pages = pages.select(
        F.col(key).cast("string").alias("id"), F.col(key).alias("key"), F.col(url).alias("url"), payload.alias("html")
    ).withColumn("digest", F.sha1(F.col("html").cast("binary")))
    copied = pages.where(F.octet_length("html") >= least_bytes).groupBy("digest").agg(
        F.min("key").alias("first"), F.count(F.lit(1)).alias("copies")
    )
    pages = pages.join(copied.where("copies > 1").drop("copies"), "digest", "left")
    refers = F.when(F.col("first") != F.coalesce(F.col("key"), F.col("first") - 1), F.col("first").cast("string"))
    pages = pages.select("id", "url", "html", refers.alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, folder = _open_storage(root)
        path, size, out = f"{uuid.uuid4().hex}.warc.gz", 0, None
        for batch in batches:
            for page, address, text, first in zip(*(batch.column(i) for i in range(4)), strict=True):
                if out is None:
                    files.create_dir(folder, recursive=True)
                    out = files.open_output_stream(f"{folder}/{path}", compression=None)
                revisited = f"urn:page:{first}" if first.is_valid else None
                record = warc_record(f"urn:page:{page}", address.as_py(), text.as_py().encode(), revisited)
                out.write(record)
                size += len(record)
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [f"{root}/{path}"], "bytes": [size]})

    ship_package(pages.sparkSession)
    return stored(pages.mapInArrow(write, "path string, bytes long"), "archive-files")


def read_archives(files: DataFrame, split_bytes: int = SPLIT_BYTES, payloads: bool = True) -> DataFrame:
    """Read the records of gzipped WARC files (``path``, ``bytes``), however large, in ranges of ``split_bytes``.

    Without ``payloads`` that column is NULL.
    """
    starts = F.sequence(F.lit(0).cast("long"), F.greatest(F.col("bytes") - 1, F.lit(0)), F.lit(split_bytes).cast("long"))
    ranges = files.select("path", F.explode(starts).alias("start"))
    # A row is little data but much work, so the number of tasks is set, not left to the rows' size.
    most = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = ranges.repartition(min(most, max(1, ranges.count())))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), RECORD_SCHEMA, strict=True)], schema=RECORD_SCHEMA
            )

        for ranges_ in batches:
            for path, start in zip(ranges_.column(0).to_pylist(), ranges_.column(1).to_pylist(), strict=True):
                source, name = _open_storage(path)
                rows, held = [], 0
                with source.open_input_file(name) as file:
                    for data in read_range(file, start, start + split_bytes):
                        record = parse_record(data)
                        rows.append(record if payloads else (*record[:-1], None))
                        held += len(data) if payloads else 200
                        if held > READ_BYTES * 8:
                            yield batch(rows)
                            rows, held = [], 0
                if rows:
                    yield batch(rows)

    ship_package(files.sparkSession)
    return ranges.mapInArrow(read, RECORD_FIELDS)
