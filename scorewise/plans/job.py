"""The batch insights job: read both trees, compute four insights, write CSV.

Results go to four folders under the output location:

* ``1.csv`` average credit score over every report line;
* ``2.csv`` account documents per employment status;
* ``3.csv`` latest-score histogram in 50-point ranges, in range order;
* ``4.csv`` each account's status and bank beside its latest bank totals.

Each folder holds headed CSV. A rerun overwrites only these four folders and
leaves anything else in the output location alone. The lines of each
account's latest report feed both ``3.csv`` and ``4.csv``; they are
written once as Parquet under the session's checkpoint folder, so the report
tree is joined to the file listing once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from scorewise.operators.histogram import dense_histogram
from scorewise.plans import insights as insights_sql
from scorewise.plans.insights import RANGE_WIDTH, average_score, enrich, users_by_employment
from scorewise.plans.reports import latest_report_files, report_lines
from scorewise.schemas import ENRICHED_BANK_DATA
from scorewise.sources import fs
from scorewise.sources.csv import read_csv, write_csv
from scorewise.sources.documents import parse_accounts, parse_reports
from scorewise.sources.json_tree import list_landed_files, text_lines
from scorewise.sources.tables import Tables, load_tables
from scorewise.workspace import new_folder

#: Stands in the average's file when no report has a readable score.
NO_AVERAGE = "null"
AVERAGE_FOLDER, EMPLOYMENT_FOLDER, RANGES_FOLDER, ENRICHED_FOLDER = "1.csv", "2.csv", "3.csv", "4.csv"

AVERAGE_SCHEMA = StructType([StructField("avg_score", DoubleType())])
EMPLOYMENT_SCHEMA = StructType(
    [StructField("employment_status", StringType()), StructField("number_of_users", LongType())]
)
RANGES_SCHEMA = StructType([StructField("score_range", StringType()), StructField("number_of_elements", LongType())])

LONG_SCHEMA = StructType(
    [
        StructField("result", StringType()),
        StructField("label", StringType()),
        StructField("user_uuid", StringType()),
        StructField("employment_status", StringType()),
        StructField("bank_name", StringType()),
        StructField("n", LongType()),
        StructField("value", DoubleType()),
    ]
)


@dataclass(frozen=True)
class Insights:
    average_score: DataFrame
    users_by_employment: DataFrame
    score_ranges: DataFrame
    enriched_bank_data: DataFrame


def latest_line_table(reports: DataFrame, landed_files: DataFrame) -> DataFrame:
    """Typed lines of each account's latest report file, with the lineage cut.

    The table has one entry per latest line, so it grows with accounts, not
    with report history. It is written as Parquet to a fresh folder under the
    session's checkpoint folder and read back, so both results that use it
    start from durable files instead of re-joining the report tree.
    """
    spark = reports.sparkSession
    latest = latest_report_files(landed_files).select("source_path")
    lines = report_lines(reports).join(latest, "source_path", "left_semi")
    narrow = lines.select("user_uuid", "scores", "number_of_active_accounts", "total_outstanding_balance", "is_malformed")
    path = new_folder(spark, "latest-lines")
    narrow.write.parquet(path)
    return spark.read.parquet(path)


def compute_insights(tables: Tables, width: int = RANGE_WIDTH) -> Insights:
    latest = latest_line_table(tables.reports, tables.landed_files)
    enriched = enrich(tables.accounts, latest).drop("scores")
    ranges = dense_histogram(latest.select(F.explode("scores").alias("score")), "score", width)
    return Insights(
        average_score=average_score(tables.reports),
        users_by_employment=users_by_employment(tables.accounts),
        score_ranges=ranges,
        enriched_bank_data=enriched,
    )


def write_insights(insights: Insights, output: str) -> None:
    """Overwrite the four result folders under ``output``.

    The first three results are a few rows whatever the input size and are
    written as one file each, the histogram in range order; the enriched
    rows grow with accounts and keep their partitioning.
    """
    write_csv(insights.average_score, f"{output}/{AVERAGE_FOLDER}", single_file=True, null=NO_AVERAGE)
    write_csv(insights.users_by_employment, f"{output}/{EMPLOYMENT_FOLDER}", single_file=True)
    write_csv(insights.score_ranges, f"{output}/{RANGES_FOLDER}", single_file=True)
    write_csv(insights.enriched_bank_data, f"{output}/{ENRICHED_FOLDER}")


def read_insights(spark: SparkSession, output: str) -> DataFrame:
    """The four written results as one long table (columns of ``LONG_SCHEMA``).

    result is ``average_score``, ``users_by_employment``, ``score_ranges`` or
    ``enriched_bank_data``; unused columns are null.
    """
    def read(folder: str, schema: StructType) -> DataFrame:
        return read_csv(spark, f"{output}/{folder}", schema)

    null_s, null_n, null_v = F.lit(None).cast("string"), F.lit(None).cast("bigint"), F.lit(None).cast("double")
    parts = [
        read_csv(spark, f"{output}/{AVERAGE_FOLDER}", AVERAGE_SCHEMA, null=NO_AVERAGE).select(
            F.lit("average_score"), null_s, null_s, null_s, null_s, null_n, F.col("avg_score")
        ),
        read(EMPLOYMENT_FOLDER, EMPLOYMENT_SCHEMA).select(
            F.lit("users_by_employment"), F.col("employment_status"), null_s, null_s, null_s,
            F.col("number_of_users"), null_v,
        ),
        read(RANGES_FOLDER, RANGES_SCHEMA).select(
            F.lit("score_ranges"), F.col("score_range"), null_s, null_s, null_s, F.col("number_of_elements"), null_v
        ),
        read(ENRICHED_FOLDER, ENRICHED_BANK_DATA).select(
            F.lit("enriched_bank_data"), null_s, "user_uuid", "employment_status", "bank_name",
            F.col("number_of_active_accounts").cast("bigint"), F.col("total_outstanding_balance"),
        ),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.union(p)
    return out.toDF(*LONG_SCHEMA.fieldNames())


def run_over_tables(tables: Tables, output: str) -> None:
    """Compute and write the four insights for tables already loaded."""
    fs.require_folders(tables.reports.sparkSession, output)
    write_insights(compute_insights(tables), output)


def _stored(rows: DataFrame, purpose: str) -> DataFrame:
    """Parsed documents as a Parquet table, so that no text is parsed once per result."""
    path = new_folder(rows.sparkSession, purpose)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def run_over_documents(account_lines: DataFrame, report_lines: DataFrame, landed_files: DataFrame, output: str) -> None:
    """The job over documents that arrive as lines of JSON text in tables.

    ``account_lines``: ``value``, ``source_path``; ``report_lines`` also has
    ``file_modified_at``. ``landed_files`` lists the files they came from,
    those without a line too.
    """
    fs.require_folders(landed_files.sparkSession, output)
    accounts, reports = _stored(parse_accounts(account_lines), "accounts"), _stored(parse_reports(report_lines), "reports")
    run_over_tables(Tables(accounts, reports, landed_files), output)


def insights_job(spark: SparkSession, accounts_root: str, reports_root: str, output: str) -> None:
    """The job over landed JSON trees; every location must be an existing folder.

    Checked before anything is read or written.
    """
    fs.require_folders(spark, accounts_root, reports_root, output)
    listing = _stored(list_landed_files(spark, accounts_root, reports_root), "listing")
    run_over_documents(text_lines(spark.read, accounts_root, "accounts"), text_lines(spark.read, reports_root, "reports"), listing, output)


def run_insights_job(spark: SparkSession, root: str) -> DataFrame:
    """Run the job over the tables in ``root`` into a fresh folder; return what it wrote."""
    output = new_folder(spark, "insights")
    fs.make_folder(spark, output)
    run_over_tables(load_tables(spark, root), output)
    return read_insights(spark, output)


def main(argv: list[str] | None = None) -> None:
    """``spark-submit --py-files scorewise.zip scorewise/plans/job.py ACCOUNTS REPORTS OUTPUT``."""
    import sys

    args = sys.argv[1:] if argv is None else argv
    if len(args) != 3:
        raise SystemExit("usage: job ACCOUNTS_FOLDER REPORTS_FOLDER OUTPUT_FOLDER")
    spark = SparkSession.builder.appName("scorewise-insights").getOrCreate()
    insights_job(spark, *args)



# ------------------------------------------------------ SQL statement
# The four results in the long layout (DuckDB dialect over the table views).

INSIGHTS_JOB_SQL = f"""
SELECT 'average_score' AS result, NULL::VARCHAR AS label, NULL::VARCHAR AS user_uuid,
       NULL::VARCHAR AS employment_status, NULL::VARCHAR AS bank_name, NULL::BIGINT AS n, avg_score AS value
FROM ({insights_sql.AVERAGE_SCORE_SQL})
UNION ALL
SELECT 'users_by_employment', employment_status, NULL, NULL, NULL, number_of_users, NULL
FROM ({insights_sql.USERS_BY_EMPLOYMENT_SQL})
UNION ALL
SELECT 'score_ranges', score_range, NULL, NULL, NULL, number_of_elements, NULL
FROM ({insights_sql.SCORE_RANGES_LATEST_SQL})
UNION ALL
SELECT 'enriched_bank_data', NULL, user_uuid, employment_status, bank_name,
       number_of_active_accounts, total_outstanding_balance
FROM ({insights_sql.ENRICHED_BANK_DATA_SQL})
"""


if __name__ == "__main__":
    main()
