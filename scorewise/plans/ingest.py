"""Ingestion: typed account and report tables, with malformed lines set aside.

``ingest_accounts`` and ``ingest_reports`` write two Parquet tables each under
an output folder: the typed table (every data line, with an ``is_malformed``
flag) and a quarantine table holding each malformed line's path and raw
text. Downstream jobs read the typed tables instead of re-parsing JSON, and
the quarantine is where someone looks when a count looks short.

The typed report table is written partitioned by landing month, so jobs
that only need recent history prune whole folders at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewise.functions.paths import is_data_file
from scorewise.functions.times import from_epoch_millis
from scorewise.plans import sql_text as sql
from scorewise.plans.quality import malformed_report_lines
from scorewise.plans.reports import report_lines
from scorewise.sources.tables import load_tables
from scorewise.workspace import new_folder

TYPED, QUARANTINE = "typed", "quarantine"


def typed_accounts(accounts: DataFrame) -> DataFrame:
    """Flat account rows from ``.json`` files, repeats kept.

    Columns: source_path, uuid, account_id, employment_status, bank_name,
    created_at, updated_at, deleted_at (UTC from epoch milliseconds),
    is_malformed.
    """
    return accounts.where(is_data_file("source_path")).select(
        "source_path",
        "uuid",
        "account_id",
        F.col("account.user.employment_status").alias("employment_status"),
        F.col("account.user.bank_name").alias("bank_name"),
        from_epoch_millis("created_timestamp").alias("created_at"),
        from_epoch_millis("updated_timestamp").alias("updated_at"),
        from_epoch_millis("deleted_timestamp").alias("deleted_at"),
        F.col("corrupt_record").isNotNull().alias("is_malformed"),
    )


def malformed_account_lines(accounts: DataFrame) -> DataFrame:
    return (
        accounts.where(is_data_file("source_path") & F.col("corrupt_record").isNotNull())
        .select("source_path", F.col("corrupt_record").alias("raw_text"))
    )


def ingest_accounts(accounts: DataFrame, output: str) -> None:
    """Write ``<output>/typed`` and ``<output>/quarantine`` for the account tree."""
    typed_accounts(accounts).write.mode("overwrite").parquet(f"{output}/{TYPED}")
    malformed_account_lines(accounts).write.mode("overwrite").parquet(f"{output}/{QUARANTINE}")


def ingest_reports(reports: DataFrame, output: str) -> None:
    """Write ``<output>/typed`` (partitioned by landing month) and ``<output>/quarantine``.

    Rows are first brought together by month, or every task would write a
    small file for each month. The hint lets Spark split large months.
    """
    typed = report_lines(reports).withColumn("landing_month", F.date_format("landed_at", "yyyy-MM"))
    typed.hint("rebalance", "landing_month").write.mode("overwrite").partitionBy("landing_month").parquet(f"{output}/{TYPED}")
    quarantine_report_lines(reports, f"{output}/{QUARANTINE}")


def quarantine_report_lines(reports: DataFrame, path: str) -> None:
    """Write the malformed report lines (source_path, account_key, raw_text) to ``path``."""
    malformed_report_lines(reports).write.mode("overwrite").parquet(path)


def read_typed_reports(spark: SparkSession, output: str) -> DataFrame:
    """The typed report table as written, without the partition column."""
    return spark.read.parquet(f"{output}/{TYPED}").drop("landing_month")


def run_accounts_ingest(spark: SparkSession, root: str) -> DataFrame:
    output = new_folder(spark, "accounts-ingest")
    ingest_accounts(load_tables(spark, root).accounts, output)
    return spark.read.parquet(f"{output}/{TYPED}")


def run_reports_ingest(spark: SparkSession, root: str) -> DataFrame:
    output = new_folder(spark, "reports-ingest")
    ingest_reports(load_tables(spark, root).reports, output)
    return read_typed_reports(spark, output).select(
        "source_path", "account_key", "report_number", "landed_at", "user_uuid", "scores",
        "number_of_active_accounts", "total_outstanding_balance", "is_malformed",
    )


def run_malformed_report_lines_quarantine(spark: SparkSession, root: str) -> DataFrame:
    path = new_folder(spark, "report-quarantine")
    quarantine_report_lines(load_tables(spark, root).reports, path)
    return spark.read.parquet(path)


# ------------------------------------------------------ SQL statements

ACCOUNTS_INGEST_SQL = f"""
SELECT source_path, uuid, account_id,
       account.user.employment_status AS employment_status, account.user.bank_name AS bank_name,
       make_timestamp(created_timestamp * 1000) AS created_at,
       make_timestamp(updated_timestamp * 1000) AS updated_at,
       make_timestamp(deleted_timestamp * 1000) AS deleted_at,
       corrupt_record IS NOT NULL AS is_malformed
FROM accounts WHERE {sql.is_json('source_path')}
"""

REPORTS_INGEST_SQL = f"""
SELECT source_path, account_key, report_number, landed_at, user_uuid,
       coalesce(list_filter(list_transform(report.score_block.delphi, lambda e: {sql.to_double('e.score')}),
                            lambda x: x IS NOT NULL), []) AS scores,
       number_of_active_accounts, total_outstanding_balance, is_malformed
FROM ({sql.REPORT_LINES})
"""
