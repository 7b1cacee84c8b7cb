"""Durable result folders written from ``foreachBatch``.

Every micro-batch writes its own folder ``batch=<id>`` with overwrite, so a
batch that is replayed after a failure replaces its earlier, possibly
partial, output instead of adding to it; together with the query's
checkpoint this gives each result exactly-once contents.

* ``SnapshotSink`` keeps whole small results (a global average, a few status
  counts, running range counts); readers take the newest complete batch,
  and folders older than the last two this sink wrote are removed.
* ``LogSink`` keeps the rows of every batch and folds them into a base folder
  now and then, leaving out those that later rows have replaced.
* ``ChangeLogSink`` is such a log of rows keyed by some columns; readers take,
  per key, the rows of the newest batch that wrote that key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from scorewise.sources import fs


def _complete_batches(spark: SparkSession, path: str) -> list[int]:
    ids = []
    for name in fs.child_names(spark, path):
        if name.startswith("batch=") and name[6:].isdigit() and fs.exists(spark, f"{path}/{name}/_SUCCESS"):
            ids.append(int(name[6:]))
    return sorted(ids)


# Ids and paths, most of what is stored, take little more than half the room that Spark's default codec needs.
CODEC = "zstd"


class _Sink:
    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def write(self, df: DataFrame, batch_id: int) -> None:
        rows = df.select(*self.schema.fieldNames())
        rows.write.mode("overwrite").option("compression", CODEC).parquet(f"{self.path}/batch={batch_id}")


class SnapshotSink(_Sink):
    """Whole results, one folder per batch; keeps the two newest folders it wrote."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        super().__init__(spark, path, schema)
        self._written: list[int] = []

    def write(self, df: DataFrame, batch_id: int) -> None:
        super().write(df, batch_id)
        self._written.append(batch_id)
        while len(self._written) > 2:
            fs.remove_folder(self.spark, f"{self.path}/batch={self._written.pop(0)}")

    def read(self, before: int | None = None) -> DataFrame:
        """The newest complete snapshot, or the newest one older than batch ``before``."""
        done = [b for b in _complete_batches(self.spark, self.path) if before is None or b < before]
        if not done:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/batch={done[-1]}")


class LogSink(_Sink):
    """Rows of all batches; ``current`` says which of them later rows haven't replaced.

    Every ``compact_every`` batches the current rows are folded into a base
    folder ``base=<id>`` (keeping each row's batch number), and readers
    start from the newest complete base plus the batches after it. Batch and
    base folders this sink wrote and that a newer base covers are removed,
    so the number of folders a read lists stays bounded.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType, compact_every: int | None = 50):
        super().__init__(spark, path, schema)
        self.compact_every = compact_every
        self._written: list[str] = []

    def current(self, rows: DataFrame) -> DataFrame:
        return rows

    def write(self, df: DataFrame, batch_id: int) -> None:
        super().write(df, batch_id)
        self._written.append(f"batch={batch_id}")
        if self.compact_every and batch_id > 0 and batch_id % self.compact_every == 0:
            self.compact(batch_id)

    def _base(self) -> int | None:
        ids = [
            int(n[5:])
            for n in fs.child_names(self.spark, self.path)
            if n.startswith("base=") and n[5:].isdigit() and fs.exists(self.spark, f"{self.path}/{n}/_SUCCESS")
        ]
        return max(ids) if ids else None

    def rows(self) -> DataFrame:
        """Rows of the newest base and of the batches after it, with their ``batch``."""
        full = StructType([*self.schema.fields, StructField("batch", LongType())])
        base = self._base()
        later = [b for b in _complete_batches(self.spark, self.path) if base is None or b > base]
        parts = []
        if base is not None:
            parts.append(self.spark.read.schema(full).parquet(f"{self.path}/base={base}"))
        if later:
            paths = [f"{self.path}/batch={b}" for b in later]
            parts.append(self.spark.read.schema(full).option("basePath", self.path).parquet(*paths))
        if not parts:
            return self.spark.createDataFrame([], full)
        return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])

    def read(self) -> DataFrame:
        return self.current(self.rows()).drop("batch")

    def compact(self, upto: int) -> None:
        """Fold everything up to batch ``upto`` into ``base=<upto>``."""
        current = self.current(self.rows().where(F.col("batch") <= upto))
        stored = current.select(*self.schema.fieldNames(), "batch")
        stored.write.mode("overwrite").option("compression", CODEC).parquet(f"{self.path}/base={upto}")
        covered = [n for n in self._written if int(n.split("=")[1]) <= upto and n != f"base={upto}"]
        for name in covered:
            fs.remove_folder(self.spark, f"{self.path}/{name}")
        self._written = [n for n in self._written if n not in covered] + [f"base={upto}"]


class ChangeLogSink(LogSink):
    """Keyed rows; the newest batch that wrote a key holds its current rows."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, key: Sequence[str], compact_every: int | None = 50
    ):
        super().__init__(spark, path, schema, compact_every)
        self.key = list(key)

    def current(self, rows: DataFrame) -> DataFrame:
        newest = rows.groupBy(*self.key).agg(F.max("batch").alias("_newest"))
        return rows.join(newest, self.key, "inner").where(F.col("batch") == F.col("_newest")).drop("_newest")
