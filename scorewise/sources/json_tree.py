"""Readers for landed JSON trees and their file listing.

Account documents land as ``<accounts root>/<export day>/<uuid>.json`` and
credit reports as ``<reports root>/<landing day>/<account key>/<n>.json``, one
JSON document per line. These readers return the same columns as the stored
tables: paths are spelled ``accounts/...`` and ``reports/...`` below their
roots and times are UTC wall clock, so every analysis runs unchanged on a
freshly landed tree or on a Parquet copy of one.

Only names ending in ``.json`` (case counts) are read, at any depth; names that
start with ``.`` or ``_`` are listed but not read. Documents may use the
library's field names or those of the systems that write them (see
``documents``). A malformed line becomes a row whose ``corrupt_record`` holds
the raw text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from urllib.parse import urlparse

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from scorewise.functions.times import utc_wall_clock
from scorewise.sources import fs
from scorewise.sources.documents import parse_accounts, parse_reports
from scorewise.sources.listing import list_tree
from scorewise.sources.store import open_store


def below_root(path: Column, root: str, tree_name: str) -> Column:
    """``<tree_name>/<path below root>``; ``path`` may be a URI in any spelling."""
    root_path = urlparse(root).path.rstrip("/") or "/"
    marker = root_path.rstrip("/") + "/"
    start = F.instr(path, marker) + F.lit(len(marker))
    return F.concat(F.lit(tree_name + "/"), F.substring(path, start, F.length(path)))


def decoded_uri(uri: Column) -> Column:
    """Undo the percent-encoding of a file URI, keeping literal plus signs."""
    return F.url_decode(F.regexp_replace(uri, r"\+", "%2B"))


def text_lines(reader: DataFrameReader | DataStreamReader, root: str, tree_name: str) -> DataFrame:
    """Lines of every ``.json`` file under ``root``: ``value``, ``source_path``, ``file_modified_at``."""
    lines = reader.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.json").text(root)
    return lines.select(
        "value",
        below_root(decoded_uri(F.col("_metadata.file_path")), root, tree_name).alias("source_path"),
        utc_wall_clock(F.col("_metadata.file_modification_time")).alias("file_modified_at"),
    )


def read_reports(spark: SparkSession, root: str) -> DataFrame:
    """Report lines under ``root`` with ``source_path`` and ``file_modified_at``."""
    return parse_reports(text_lines(spark.read, root, "reports"))


def read_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Account document lines under ``root`` with ``source_path``."""
    return parse_accounts(text_lines(spark.read, root, "accounts").drop("file_modified_at"))


def read_latest_reports(spark: SparkSession, root: str, latest: DataFrame) -> DataFrame:
    """Report lines of the files named in ``latest`` (``source_path``); no other file is opened.

    Tasks open the files themselves, each a share of the paths, so the work
    follows the number of accounts, not the length of their history.
    """
    root = fs.qualified(spark, root)
    read = latest.select("source_path").mapInArrow(_lines_of(root), "source_path string, file_modified long, value string")
    return parse_reports(read.select("value", "source_path", utc_wall_clock(F.timestamp_millis("file_modified")).alias("file_modified_at")))


def _lines_of(root: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Lines of the files below ``root`` that a column of paths names, one file at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = open_store(root)
        for path in (p for batch in batches for p in batch.column(0).to_pylist()):
            name = f"{folder.rstrip('/')}/{path.split('/', 1)[1]}"
            modified = store.get_file_info(name).mtime_ns // 1_000_000
            with store.open_input_stream(name) as file:
                lines = file.read().decode("utf-8", "replace").splitlines()
            if lines:
                yield pa.RecordBatch.from_pydict({"source_path": [path] * len(lines), "file_modified": [modified] * len(lines), "value": lines})

    return run


def list_landed_files(spark: SparkSession, accounts_root: str, reports_root: str) -> DataFrame:
    """Listing of every file of both trees, empty and hidden ones too: path, size_bytes, modified_at."""
    return list_tree(spark, accounts_root, "accounts").unionByName(list_tree(spark, reports_root, "reports"))
