"""A maintained table of each account's latest report file.

New report files are merged one UTC landing day at a time. A stored file is
replaced only by one that ranks higher: a higher whole-number name, numbered
names above unnumbered ones, ties to the smallest path. Landing order plays
no part, so a file landing late never displaces a newer one.

Storage is a change log: every merge writes the account keys whose latest file
it improved, with their landing day, in a numbered folder ``merges/merge=<n>``.
The table is the best row per key over the whole log. A merge
compares with all merges before it, so merging a day again adds only files
that were missed, and a merge that dies half-way is simply run again.

* ``merge_day`` merges one day's files, as a daily job does;
* ``backfill`` replays a whole history, day by day, in one job: per (key, day)
  it takes the day's best file and compares it with the best of all earlier
  days, a window over at most one row per key and calendar day.

``compact`` folds the log into ``base-merge=<n>``, named for the last merge it
covers, with one row per key. Readers take the newest base and all later
merges, whatever days those are for. A merge compacts the log first once it has
``MERGES_KEPT`` merges beyond the base, so a merge reads as many folders after
years as after a month.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType, TimestampNTZType

from scorewise.operators.latest import latest_per_key, version_order
from scorewise.plans.reports import report_files
from scorewise.sources import fs
from scorewise.sources.tables import load_tables
from scorewise.workspace import new_folder

LATEST_FILE_SCHEMA = StructType(
    [
        StructField("account_key", StringType()),
        StructField("source_path", StringType()),
        StructField("report_number", LongType()),
        StructField("landed_at", TimestampNTZType()),
    ]
)
#: Merges since the last base after which the next one compacts the log.
MERGES_KEPT = 30
_LOG_SCHEMA = StructType([*LATEST_FILE_SCHEMA.fields, StructField("day", DateType())])


def _candidates(listed_files: DataFrame) -> DataFrame:
    return report_files(listed_files).select(
        "account_key",
        F.col("path").alias("source_path"),
        "report_number",
        F.col("modified_at").alias("landed_at"),
        F.to_date("modified_at").alias("day"),
    )


def _order() -> F.Column:
    return version_order("report_number", "source_path", carry=["landed_at"])


class LatestFileTable:
    """Latest report file per account key, kept as a change log."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _complete(self, folder: str, prefix: str, after: int = 0) -> list[int]:
        """Numbers over ``after`` of the finished folders ``<prefix><n>`` under ``folder``, in order."""
        numbers = [int(n.removeprefix(prefix)) for n in fs.child_names(self.spark, folder) if n.startswith(prefix)]
        return sorted(n for n in numbers if n > after and fs.exists(self.spark, f"{folder}/{prefix}{n}/_SUCCESS"))

    def _merges(self) -> tuple[int, list[int]]:
        """The last merge the newest base covers (0 without a base) and the finished ones after it."""
        base = max(self._complete(self.path, "base-merge="), default=0)
        return base, self._complete(f"{self.path}/merges", "merge=", after=base)

    def log(self) -> DataFrame:
        """Change rows (LATEST_FILE_SCHEMA plus ``day``): the newest base and the merges after it."""
        base, merges = self._merges()
        rows = self.spark.createDataFrame([], _LOG_SCHEMA)
        if base:
            rows = self.spark.read.schema(_LOG_SCHEMA).parquet(f"{self.path}/base-merge={base}")
        if merges:
            rows = rows.unionByName(self.spark.read.schema(_LOG_SCHEMA).parquet(*[f"{self.path}/merges/merge={n}" for n in merges]))
        return rows

    def _add(self, changes: DataFrame) -> None:
        """Write ``changes`` (rows of the log) as the next merge."""
        base, merges = self._merges()
        number = max([base, *merges]) + 1
        changes.write.mode("overwrite").parquet(f"{self.path}/merges/merge={number}")

    def compact(self) -> None:
        """Fold the log into one base folder holding each key's best row."""
        _, merges = self._merges()
        if not merges:
            return
        best = self.log().groupBy("account_key").agg(F.min(F.struct(_order().alias("o"), F.col("day"))).alias("_b"))
        rows = best.select(
            "account_key",
            F.col("_b.o.source_path").alias("source_path"),
            F.col("_b.o.report_number").alias("report_number"),
            F.col("_b.o.landed_at").alias("landed_at"),
            F.col("_b.day").alias("day"),
        )
        rows.write.mode("overwrite").parquet(f"{self.path}/base-merge={merges[-1]}")

    def read(self) -> DataFrame:
        """One row per account key: its latest file and when it landed."""
        best = latest_per_key(self.log(), "account_key", "report_number", "source_path", carry=["landed_at"])
        return best.select(*LATEST_FILE_SCHEMA.fieldNames())

    def merge_day(self, listed_files: DataFrame, day: dt.date) -> None:
        """Merge the report files listed as landing on ``day`` (UTC)."""
        if len(self._merges()[1]) >= MERGES_KEPT:
            self.compact()
        start = F.lit(day).cast("timestamp_ntz")
        landed = listed_files.where((F.col("modified_at") >= start) & (F.col("modified_at") < start + F.expr("INTERVAL 1 DAY")))
        day_best = latest_per_key(_candidates(landed), "account_key", "report_number", "source_path", carry=["landed_at"])
        prior = self.log().groupBy("account_key").agg(F.min(_order()).alias("_prior"))
        changes = (
            day_best.withColumn("_o", _order())
            .join(prior, "account_key", "left")
            .where(F.col("_prior").isNull() | (F.col("_o") < F.col("_prior")))
            .select(*LATEST_FILE_SCHEMA.fieldNames(), F.lit(day).alias("day"))
        )
        self._add(changes)

    def backfill(self, listed_files: DataFrame) -> None:
        """Fill an empty table with every listed report file, day by day in day order, in one job."""
        per_day = _candidates(listed_files).groupBy("account_key", "day").agg(F.min(_order()).alias("_o"))
        before = Window.partitionBy("account_key").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
        with_prior = per_day.withColumn("_prior", F.min("_o").over(before))
        changes = with_prior.where(F.col("_prior").isNull() | (F.col("_o") < F.col("_prior"))).select(
            "account_key",
            F.col("_o.source_path").alias("source_path"),
            F.col("_o.report_number").alias("report_number"),
            F.col("_o.landed_at").alias("landed_at"),
            "day",
        )
        self._add(changes)


def landing_days(landed_files: DataFrame) -> list[dt.date]:
    """Distinct UTC landing days of listed report files, in order (one row per calendar day)."""
    days = _candidates(landed_files).select("day").distinct().orderBy("day")
    return [r.day for r in days.collect()]


def catch_up(table: LatestFileTable, landed_files: DataFrame, daily_tail: int = 3) -> None:
    """Backfill all but the last ``daily_tail`` landing days in one job, then merge those day by day.

    This is how a table is brought up to date after an outage: history in
    bulk, recent days through the same merge the daily job runs. The last
    day is merged a second time, which must leave the table unchanged.
    """
    days = landing_days(landed_files)
    bulk, recent = days[: max(len(days) - daily_tail, 0)], days[max(len(days) - daily_tail, 0):]
    if bulk:
        table.backfill(landed_files.where(F.to_date("modified_at") <= F.lit(bulk[-1])))
    for day in recent:
        table.merge_day(landed_files, day)
    if recent:
        table.merge_day(landed_files, recent[-1])


def run_latest_reports_upsert(spark: SparkSession, root: str) -> DataFrame:
    table = LatestFileTable(spark, new_folder(spark, "latest-files"))
    catch_up(table, load_tables(spark, root).landed_files)
    return table.read()


# ------------------------------------------------------ SQL statements

LATEST_REPORTS_UPSERT_SQL = """
SELECT account_key, path AS source_path, report_number, modified_at AS landed_at
FROM (
  SELECT path, string_split(path, '/')[-2] AS account_key, modified_at,
         CASE WHEN regexp_full_match(regexp_replace(string_split(path, '/')[-1], '\\.json$', ''), '[0-9]+')
              THEN TRY_CAST(regexp_replace(string_split(path, '/')[-1], '\\.json$', '') AS BIGINT) END
           AS report_number
  FROM landed_files
  WHERE path LIKE 'reports/%' AND path LIKE '%.json'
)
QUALIFY row_number() OVER (
  PARTITION BY account_key ORDER BY report_number IS NULL, report_number DESC, path
) = 1
"""
