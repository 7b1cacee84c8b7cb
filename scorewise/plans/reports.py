"""Report lines: typing, score elements and the latest file of each account.

A *data line* is a report row whose ``source_path`` ends in ``.json``. Its
account key is the parent folder of the file and its report number the
whole number in the file name. Scores are the readable texts of
``report.score_block.delphi``; every element counts, so a report with two
scores counts twice and a repeated line counts again.

The *latest file* of an account key is chosen from the file listing, not
from the lines, so an empty newest file correctly hides all older reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewise.functions.numbers import to_double, to_int_truncated
from scorewise.functions.paths import is_data_file, is_report_file, parent_folder, report_number
from scorewise.operators.latest import latest_per_key

DELPHI = "report.score_block.delphi"
BANK = "report.summary.payment_profiles.cpa.bank"
ACTIVE_TEXT = f"{BANK}.total_number_of_bank_active_accounts"
BALANCE_TEXT = f"{BANK}.total_outstanding_balance_on_bank_active_accounts"


def data_lines(reports: DataFrame) -> DataFrame:
    """Report rows read from ``.json`` files."""
    return reports.where(is_data_file("source_path"))


def readable_scores(delphi: str = DELPHI):
    """The readable scores of a delphi list, in element order; empty when none."""
    parsed = F.transform(F.col(delphi), lambda e: to_double(e["score"]))
    kept = F.filter(parsed, lambda x: x.isNotNull())
    return F.coalesce(kept, F.array().cast("array<double>"))


def report_lines(reports: DataFrame) -> DataFrame:
    """Typed data lines, repeats and malformed lines kept.

    Columns: source_path, account_key, report_number, landed_at, user_uuid,
    scores, number_of_active_accounts, total_outstanding_balance,
    is_malformed. A malformed line has empty scores and null fields.
    """
    return data_lines(reports).select(
        "source_path",
        parent_folder("source_path").alias("account_key"),
        report_number("source_path").alias("report_number"),
        F.col("file_modified_at").alias("landed_at"),
        "user_uuid",
        readable_scores().alias("scores"),
        to_int_truncated(F.col(ACTIVE_TEXT)).alias("number_of_active_accounts"),
        to_double(F.col(BALANCE_TEXT)).alias("total_outstanding_balance"),
        F.col("corrupt_record").isNotNull().alias("is_malformed"),
    )


def score_elements(reports: DataFrame) -> DataFrame:
    """One row per delphi element of each data line.

    Columns: source_path, account_key, user_uuid, position (1-based),
    score_text (as written), score (readable value or null). Null or empty
    lists and malformed lines give no rows.
    """
    lines = data_lines(reports).select(
        "source_path", "user_uuid", F.posexplode(F.col(DELPHI)).alias("pos", "element")
    )
    return lines.select(
        "source_path",
        parent_folder("source_path").alias("account_key"),
        "user_uuid",
        (F.col("pos") + 1).cast("int").alias("position"),
        F.col("element.score").alias("score_text"),
        to_double(F.col("element.score")).alias("score"),
    )


def scores_of(reports: DataFrame) -> DataFrame:
    """Readable scores of all data lines, one row per score (column ``score``)."""
    elements = data_lines(reports).select(F.explode(F.col(DELPHI)).alias("element"))
    return elements.select(to_double(F.col("element.score")).alias("score")).where(F.col("score").isNotNull())


def report_files(landed_files: DataFrame) -> DataFrame:
    """Listed report data files with account key and report number.

    Columns: path, account_key, report_number, size_bytes, modified_at.
    Empty files are kept: an empty newest file still supersedes older ones.
    """
    return landed_files.where(is_report_file("path")).select(
        "path",
        parent_folder("path").alias("account_key"),
        report_number("path").alias("report_number"),
        "size_bytes",
        "modified_at",
    )


def latest_report_files(landed_files: DataFrame) -> DataFrame:
    """Per account key the newest listed report file.

    Highest whole-number file name first, unnumbered names last, ties to
    the smallest path; landing time plays no part. Columns: account_key,
    source_path, report_number.
    """
    best = latest_per_key(report_files(landed_files), "account_key", "report_number", "path")
    return best.select("account_key", F.col("path").alias("source_path"), "report_number")


def latest_lines(reports: DataFrame, landed_files: DataFrame) -> DataFrame:
    """Typed lines of each account key's latest file, malformed lines included.

    The reports side is only filtered by a semi join on the file path, so
    Spark may broadcast the latest-file list when its measured size allows
    and otherwise shuffles both sides on the path, which spreads even the
    busiest account over many tasks.
    """
    latest = latest_report_files(landed_files).select("source_path")
    return report_lines(reports).join(latest, "source_path", "left_semi")


def well_formed(lines: DataFrame) -> DataFrame:
    return lines.where(~F.col("is_malformed"))
