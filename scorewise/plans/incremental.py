"""The insights kept current as files land, run after run.

Each run takes the listed files that landed after the previous run's
watermark (landing time, then path), up to an optional cut-off, updates a
small durable state and rewrites the four result folders of the batch job
(see ``scorewise.plans.job``). After any sequence of runs that together take
every listed file, the results equal one batch run over the same files.

State, under ``<state>/``, one folder per run ``run=<r>``:

* ``taken``         the paths of the files taken in that run;
* ``accounts``      account rows of the files taken in that run;
* ``scores``        one row: sum and count of the readable scores taken;
* ``new_lines``     the typed lines of the files taken in that run, read from
  the report tree in one pass; those of outranked files keep only their scores;
* ``latest``        the latest report file per account key after that run;
* ``latest_lines``  the typed lines of those latest files;
* ``progress``      one row: the watermark and file count, written last.

A run counts once its ``progress`` folder is complete. A run that stops
half-way leaves folders that readers ignore (they read runs up to the last
committed one) and that the restarted run overwrites, so no file is lost or
counted twice. Each run costs the size of its new files plus the size of the
latest-file state, which grows with accounts rather than with history.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from scorewise.functions.paths import is_report_file, parent_folder, report_number
from scorewise.functions.times import wall_clock_literal
from scorewise.operators.histogram import dense_histogram
from scorewise.operators.latest import latest_per_key
from scorewise.plans.insights import RANGE_WIDTH, account_rows, employment_counts, enrich_rows
from scorewise.plans.job import Insights, read_insights, write_insights
from scorewise.plans.reports import report_lines
from scorewise.sources import fs
from scorewise.sources.tables import Tables, load_tables
from scorewise.workspace import new_folder

_ACCOUNTS = StructType(
    [StructField("uuid", StringType()), StructField("employment_status", StringType()),
     StructField("bank_name", StringType())]
)
_SCORES = StructType([StructField("score_sum", DoubleType()), StructField("score_count", LongType())])
_LATEST = StructType(
    [StructField("account_key", StringType()), StructField("source_path", StringType()),
     StructField("report_number", LongType())]
)
_LINES = StructType(
    [
        StructField("source_path", StringType()),
        StructField("user_uuid", StringType()),
        StructField("scores", ArrayType(DoubleType(), False)),
        StructField("number_of_active_accounts", IntegerType()),
        StructField("total_outstanding_balance", DoubleType()),
        StructField("is_malformed", BooleanType()),
    ]
)
_TAKEN = StructType([StructField("path", StringType())])


class IncrementalInsights:
    """Durable, restartable insights over files landing over time."""

    def __init__(self, spark: SparkSession, state: str, output: str, width: int = RANGE_WIDTH):
        self.spark = spark
        self.state = state.rstrip("/")
        self.output = output.rstrip("/")
        self.width = width

    # ------------------------------------------------------------ state
    def _part(self, name: str, run: int) -> str:
        return f"{self.state}/{name}/run={run}"

    def committed_run(self) -> int:
        """The last run whose progress was recorded; 0 before the first run."""
        runs = [
            int(n[4:])
            for n in fs.child_names(self.spark, f"{self.state}/progress")
            if n.startswith("run=") and n[4:].isdigit()
        ]
        done = [r for r in runs if fs.exists(self.spark, self._part("progress", r) + "/_SUCCESS")]
        return max(done, default=0)

    def _read(self, name: str, schema: StructType, run: int) -> DataFrame:
        if run == 0:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self._part(name, run))

    def _read_upto(self, name: str, schema: StructType, run: int) -> DataFrame:
        """Rows of every run folder up to ``run`` (partition pruning skips later ones)."""
        if run == 0:
            return self.spark.createDataFrame([], schema)
        full = StructType([*schema.fields, StructField("run", IntegerType())])
        rows = self.spark.read.schema(full).parquet(f"{self.state}/{name}")
        return rows.where(F.col("run") <= run).drop("run")

    # ------------------------------------------------------------- runs
    def run(self, tables: Tables, until: dt.datetime | None = None) -> int:
        """Take the listed files that no earlier run took (landed by ``until``); returns the run number."""
        last = self.committed_run()
        run = last + 1
        seen = self._read_upto("taken", _TAKEN, last)
        files = tables.landed_files.join(seen, "path", "left_anti")
        if until is not None:
            files = files.where(F.col("modified_at") <= wall_clock_literal(until))
        files.select("path").write.mode("overwrite").parquet(self._part("taken", run))
        taken = self._read("taken", _TAKEN, run)

        new_accounts = tables.accounts.join(taken, tables.accounts["source_path"] == taken["path"], "left_semi")
        account_rows(new_accounts).write.mode("overwrite").parquet(self._part("accounts", run))

        candidates = taken.where(is_report_file("path")).select(
            parent_folder("path").alias("account_key"), F.col("path").alias("source_path"), report_number("path").alias("report_number")
        )
        latest = latest_per_key(
            self._read("latest", _LATEST, last).unionByName(candidates), "account_key", "report_number", "source_path"
        )
        latest.write.mode("overwrite").parquet(self._part("latest", run))
        latest = self._read("latest", _LATEST, run).select("source_path")

        lines = report_lines(tables.reports).select(*_LINES.fieldNames())
        lines = lines.join(taken.withColumnRenamed("path", "source_path"), "source_path", "left_semi")
        lines = lines.join(latest.withColumn("is_latest", F.lit(True)), "source_path", "left")
        others = [F.when(F.col("is_latest"), F.col(c)).alias(c) for c in _LINES.fieldNames() if c != "scores"]
        lines.select("is_latest", "scores", *others).write.mode("overwrite").parquet(self._part("new_lines", run))
        lines = self._read("new_lines", StructType([*_LINES, StructField("is_latest", BooleanType())]), run)

        lines.select(F.explode("scores").alias("score")).agg(
            F.coalesce(F.sum("score"), F.lit(0.0)).alias("score_sum"), F.count("score").alias("score_count")
        ).write.mode("overwrite").parquet(self._part("scores", run))

        kept = self._read("latest_lines", _LINES, last).join(latest, "source_path", "left_semi")
        fresh = lines.where(F.col("is_latest")).drop("is_latest")
        kept.unionByName(fresh).write.mode("overwrite").parquet(self._part("latest_lines", run))

        taken.agg(F.count(F.lit(1)).alias("files")).write.mode("overwrite").parquet(self._part("progress", run))

        write_insights(self.insights(run), self.output)
        return run

    def insights(self, run: int) -> Insights:
        """The four results from the state as of ``run``."""
        accounts = self._read_upto("accounts", _ACCOUNTS, run)
        sums = self._read_upto("scores", _SCORES, run)
        lines = self._read("latest_lines", _LINES, run)
        average = sums.agg(
            F.when(F.sum("score_count") > 0, F.sum("score_sum") / F.sum("score_count")).alias("avg_score")
        )
        return Insights(
            average_score=average,
            users_by_employment=employment_counts(accounts),
            score_ranges=dense_histogram(lines.select(F.explode("scores").alias("score")), "score", self.width),
            enriched_bank_data=enrich_rows(accounts, lines).drop("scores"),
        )


def landing_cutoffs(landed_files: DataFrame, runs: int) -> list[dt.datetime]:
    """``runs - 1`` cut-offs splitting the landing span into equal time slices."""
    span = landed_files.agg(F.min("modified_at").alias("lo"), F.max("modified_at").alias("hi")).first()
    if span.lo is None:
        return []
    step = (span.hi - span.lo) / runs
    return [span.lo + step * i for i in range(1, runs)]


def run_incremental_insights_job(spark: SparkSession, root: str) -> DataFrame:
    """Replay the landed files in four runs, as a scheduled job would, and return the results."""
    tables = load_tables(spark, root)
    base = new_folder(spark, "incremental")
    output = f"{base}/output"
    fs.make_folder(spark, output)
    job = IncrementalInsights(spark, f"{base}/state", output)
    for cutoff in landing_cutoffs(tables.landed_files, 4):
        job.run(tables, until=cutoff)
    job.run(tables)
    return read_insights(spark, output)
