"""WARC archives: written from page tables and read back in splits.

Archives are gzip files with one member per record, so a reader can start
anywhere: a task takes a byte range, looks for the gzip magic number, checks
each find by decompressing a record header from it, and owns the records that
start inside its range. A payload that occurs twice is stored once; later
copies become ``revisit`` records that name the first.

Files are opened through Arrow's file systems (local paths, HDFS, S3, GCS).
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewise.sources.fs import make_folder
from scorewise.sources.store import open_store
from scorewise.sources.tables import read_table
from scorewise.workspace import new_folder

MAGIC = b"\x1f\x8b\x08"
VERSION = b"WARC/1.1\r\n"
_PIECE = 1 << 15
#: Compressed bytes that a reading task gets when archives are large.
TASK_BYTES = 128 << 20
_SCHEMA = "page_id string, url string, record_type string, refers_to string, payload binary, payload_bytes long, payload_digest string"


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _urn(page: str | None) -> str:
    return "<urn:page:" + ("" if page is None else "=" + quote(page, safe="")) + ">"


def _page(urn: str) -> str | None:
    value = urn[len("<urn:page:") : -1]
    return unquote(value[1:]) if value else None


def record(page: str | None, url: str | None, payload: bytes, first: str | None, revisit: bool, date: str) -> bytes:
    """One compressed record. A revisit keeps the HTTP header with the payload's length but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if revisit else http + payload
    head = [
        f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {_urn(page)}", f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{digest(payload)}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}",
    ]
    if url is not None:
        head.append("WARC-Target-URI: " + quote(url, safe="%/:=&?~#+!$,;'@()*[]"))
    if revisit:
        head += [f"WARC-Refers-To: {_urn(first)}", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(VERSION + "\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, folder: str, id: str = "page_id", url: str = "url", html: str = "html", revisit_bytes: int = 0) -> DataFrame:
    """Write one record per row into archives under ``folder``; returns their ``path`` and ``length``.

    Rows with a null html get an empty payload. Of equal payloads of at least
    ``revisit_bytes`` bytes, the rows with the smallest id are responses and
    the others revisit them. Each task writes files of its own, and only those
    of tasks that succeeded are in the returned table, so retries are harmless.
    """
    spark = pages.sparkSession
    make_folder(spark, folder)
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.encode(pages[html], "UTF-8"), F.lit(b""))
    rows = pages.select(pages[id].alias("id"), pages[url].cast("string").alias("url"), payload.alias("payload")).withColumn("digest", F.sha1("payload"))
    same = rows.where(F.length("payload") >= revisit_bytes).groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1")
    marked = rows.join(same.drop("n"), "digest", "left").select(F.col("id").cast("string").alias("id"), "url", "payload", F.col("first").cast("string").alias("first"), (F.col("first").isNotNull() & ~F.col("id").eqNullSafe(F.col("first"))).alias("revisit"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = open_store(folder)
        path, length = f"{root}/{uuid.uuid4().hex}.warc.gz", 0
        with files.open_output_stream(path, compression=None) as out:
            for batch in batches:
                for i in range(batch.num_rows):
                    page, address, body, first, revisit = (column[i].as_py() for column in batch.columns)
                    data = record(page, address, body, first, revisit, date)
                    out.write(data)
                    length += len(data)
        yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{path.rsplit('/', 1)[1]}"], "length": [length]})

    listing = f"{folder}/written"
    marked.mapInArrow(write, "path string, length long").write.parquet(listing)
    return spark.read.schema("path string, length long").parquet(listing)


def _member(file: pa.NativeFile, start: int, size: int) -> tuple[bytes, int] | None:
    """The record compressed at ``start`` and where it ends; None if none starts there."""
    unpacker, found, at = zlib.decompressobj(31), bytearray(), start
    while not unpacker.eof and at < size:
        piece = file.read_at(min(_PIECE, size - at), at)
        at += len(piece)
        try:
            found += unpacker.decompress(piece)
        except zlib.error:
            return None
        if found[: len(VERSION)] != VERSION[: len(found)]:
            return None
    return (bytes(found), at - len(unpacker.unused_data)) if unpacker.eof and len(found) > len(VERSION) else None


def records_of(file: pa.NativeFile, start: int, end: int, size: int) -> Iterator[bytes]:
    """Every record that starts at a byte from ``start`` up to ``end``."""
    at, aligned = start, False
    while at < min(end, size):
        if not aligned:
            near = file.read_at(min(_PIECE, size - at), at)
            found = near.find(MAGIC)
            if found < 0:
                at += max(1, len(near) - len(MAGIC) + 1)
                continue
            at += found
            if at >= end:
                return
        member = _member(file, at, size)
        if member is None:
            at, aligned = at + 1, False
        else:
            aligned = True
            yield member[0]
            at = member[1]


def parse(data: bytes) -> tuple[str | None, str | None, str, str | None, bytes | None, int, str]:
    """A record's page id, URL, type, the page it refers to, payload, and the full payload's size and digest."""
    head, _, rest = data[len(VERSION) :].partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n"))
    body = rest[: int(fields["Content-Length"])]
    http, _, payload = body.partition(b"\r\n\r\n")
    kind, url = fields["WARC-Type"], fields.get("WARC-Target-URI")
    if kind == "revisit":
        size = next(int(line.split(b":")[1]) for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:"))
        return _page(fields["WARC-Record-ID"]), url, kind, _page(fields["WARC-Refers-To"]), None, size, fields["WARC-Payload-Digest"].removeprefix("sha1:")
    return _page(fields["WARC-Record-ID"]), url, kind, None, payload, len(payload), digest(payload)


def read_archives(files: DataFrame, split_bytes: int = 16 << 20) -> DataFrame:
    """All records of the archives in ``files`` (``path``, ``length``), each read by the task that owns its first byte.

    The number of tasks follows the archives' size. Spark would size them by
    the few bytes that describe a split and read everything in one.
    """
    spark = files.sparkSession
    total = files.agg(F.sum("length")).first()[0] or 0
    tasks = total // TASK_BYTES + spark.sparkContext.defaultParallelism
    splits =files.where("length > 0").select("path", "length", F.explode(F.expr(f"sequence(0L, length - 1, {split_bytes}L)")).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["page_id", "url", "record_type", "refers_to", "payload", "payload_bytes", "payload_digest"]
        for batch in batches:
            for row in batch.to_pylist():
                system, path = open_store(row["path"])
                with system.open_input_file(path) as file:
                    held, size = [], 0
                    for data in records_of(file, row["start"], row["start"] + split_bytes, row["length"]):
                        held.append(dict(zip(names, parse(data))))
                        size += len(data)
                        if size > 8 << 20:
                            yield pa.RecordBatch.from_pylist(held, schema)
                            held, size = [], 0
                    yield pa.RecordBatch.from_pylist(held, schema)

    schema = pa.schema([("page_id", pa.string()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string()), ("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string())])
    return splits.repartition(tasks).mapInArrow(read, _SCHEMA)


def run_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Writes every page to WARC archives and lists the records read back from them."""
    pages = read_table(spark, folder, "pages")
    found = read_archives(write_archives(pages, new_folder(spark, "warc")))
    ids = pages.schema["page_id"].dataType
    return found.select(F.col("page_id").cast(ids), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast(ids), "url")
