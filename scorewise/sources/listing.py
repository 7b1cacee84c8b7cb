"""Lists every file of a landing tree, empty and hidden ones included.

Spark's own file index leaves out empty files and names that start with a dot
or an underscore. An empty report file still counts as its account's newest,
so the tree is listed by tasks that read its folders, one first-level folder
(a landing day) each. Nothing but the names of those folders passes through
the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewise.functions.times import utc_wall_clock
from scorewise.sources import fs
from scorewise.sources.store import open_store

_FILES_AT_A_TIME = 10_000


def _files_below(folders: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Files at any depth below each folder, or directly inside it where ``deep`` is false."""
    for batch in folders:
        for row in batch.to_pylist():
            store, root = open_store(row["folder"])
            waiting = [root]
            while waiting:
                found = store.get_file_info(pafs.FileSelector(waiting.pop()))
                if row["deep"]:
                    waiting += [f.path for f in found if f.type == pafs.FileType.Directory]
                files = [f for f in found if f.type == pafs.FileType.File]
                for start in range(0, len(files), _FILES_AT_A_TIME):
                    some = files[start : start + _FILES_AT_A_TIME]
                    columns = {
                        "path": [f.path[len(root) :].lstrip("/") for f in some],
                        "size_bytes": [f.size for f in some],
                        "modified": [f.mtime_ns // 1_000_000 for f in some],
                    }
                    prefix = [row["below"]] * len(some)
                    yield pa.RecordBatch.from_pydict({"below": prefix, **columns})


def list_tree(spark: SparkSession, root: str, tree_name: str) -> DataFrame:
    """``path`` (``<tree_name>/<path below root>``), ``size_bytes`` and ``modified_at`` of every file under ``root``."""
    root = fs.qualified(spark, root)
    folders = [(f"{root}/{name}", f"{tree_name}/{name}/", True) for name in fs.child_folders(spark, root)]
    rows = spark.createDataFrame([(root, f"{tree_name}/", False), *folders], "folder string, below string, deep boolean")
    tasks = min(len(folders) + 1, 4 * spark.sparkContext.defaultParallelism)
    found = rows.repartition(tasks).mapInArrow(_files_below, "below string, path string, size_bytes long, modified long")
    return found.select(F.concat("below", "path").alias("path"), "size_bytes", utc_wall_clock(F.timestamp_millis("modified")).alias("modified_at"))
