"""The lines of every account's latest report file, kept as files land in any order.

A listing event arrives when a report file lands (empty files included) and a
line event for each line read from it. Both go, as they come, into one log.
The latest file of an account is the least of its listed files in version
order, which Spark combines before it shuffles, and its lines are found by
file path, so even the busiest account is spread over many tasks.

A file that a newer one outranks can never become the latest again. When the
log is folded, its lines are dropped, so the log holds one file's lines per
account plus the batches since the last folding, however long the history is.
Lines read before their file is listed are kept until it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from scorewise.functions.paths import parent_folder, report_number
from scorewise.operators.latest import latest_per_key, version_order
from scorewise.plans.insights import account_rows
from scorewise.plans.reports import report_files, report_lines
from scorewise.streaming.sinks import LogSink

FILE, LINE, ACCOUNT = "file", "line", "account"

EVENTS = StructType(
    [
        StructField("event", StringType()),
        StructField("source_path", StringType()),
        StructField("user_uuid", StringType()),
        StructField("scores", ArrayType(DoubleType())),
        StructField("number_of_active_accounts", IntegerType()),
        StructField("total_outstanding_balance", DoubleType()),
        StructField("is_malformed", BooleanType()),
        StructField("uuid", StringType()),
        StructField("employment_status", StringType()),
        StructField("bank_name", StringType()),
    ]
)


def landing_events(listing: DataFrame, reports: DataFrame, accounts: DataFrame | None = None) -> DataFrame:
    """Listed report files, report lines and (if given) account rows in one streaming frame."""
    files = report_files(listing).withColumnRenamed("path", "source_path").withColumn("event", F.lit(FILE))
    parts = [files, report_lines(reports).withColumn("event", F.lit(LINE))]
    if accounts is not None:
        parts.append(account_rows(accounts).withColumn("event", F.lit(ACCOUNT)))
    shaped = [
        part.select(*[(F.col(f.name) if f.name in part.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in EVENTS])
        for part in parts
    ]
    events = shaped[0]
    for part in shaped[1:]:
        events = events.unionByName(part)
    return events


def _latest_files(rows: DataFrame) -> DataFrame:
    return latest_per_key(rows.where(F.col("event") == FILE), "account_key", "report_number", "source_path")


class LatestLinesLog(LogSink):
    """Landing events without those of report files that a newer one outranks."""

    def __init__(self, spark: SparkSession, path: str, compact_every: int | None = 50):
        super().__init__(spark, path, EVENTS, compact_every)

    def rows(self) -> DataFrame:
        """Logged events with the account key and report number, which are read from the path instead of stored beside it."""
        return super().rows().withColumns(
            {"account_key": parent_folder("source_path"), "report_number": report_number("source_path")}
        )

    def current(self, rows: DataFrame) -> DataFrame:
        order = version_order("report_number", "source_path")
        best = _latest_files(rows).select("account_key", order.alias("_best"))
        lines = (
            rows.where(F.col("event") == LINE)
            .join(best, "account_key", "left")
            .where(F.col("_best").isNull() | (order <= F.col("_best")))
            .drop("_best")
        )
        files = (
            rows.where(F.col("event") == FILE)
            .join(best.select(F.col("_best.source_path").alias("source_path")), "source_path", "left_semi")
            .dropDuplicates(["source_path"])
        )
        accounts = rows.where(F.col("event") == ACCOUNT)
        return files.unionByName(lines).unionByName(accounts)

    def latest_lines(self) -> DataFrame:
        """Lines of each account's latest listed file, malformed ones included."""
        rows = self.rows()
        return rows.where(F.col("event") == LINE).join(_latest_files(rows).select("source_path"), "source_path", "left_semi")

    def accounts(self) -> DataFrame:
        return self.rows().where(F.col("event") == ACCOUNT).select("uuid", "employment_status", "bank_name")
