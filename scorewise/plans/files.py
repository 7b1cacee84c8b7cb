"""The file layout: manifest, ignored files, latest files and their lines.

Everything here starts from the listing of both landed trees. Paths carry
the facts: the tree, the account key and the report number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewise.functions.paths import file_stem, is_data_file, parent_folder, report_number, tree
from scorewise.plans import sql_text as sql
from scorewise.plans.reports import latest_lines, latest_report_files, score_elements
from scorewise.sources.tables import load_tables


def file_manifest(landed_files: DataFrame) -> DataFrame:
    """Every listed ``.json`` file with tree, account key, report number, size and landing time.

    Report files take the account key from their folder and the report
    number from their name; account files are named after the account uuid.
    """
    t = tree("path")
    return landed_files.where(is_data_file("path")).select(
        "path",
        t.alias("tree"),
        F.when(t == "reports", parent_folder("path")).when(t == "accounts", file_stem("path")).alias("account_key"),
        F.when(t == "reports", report_number("path")).alias("report_number"),
        "size_bytes",
        "modified_at",
    )


def ignored_files(landed_files: DataFrame) -> DataFrame:
    """Listed files no job reads: upper-case ``.JSON``, checksums, unfinished ``.tmp`` files."""
    return landed_files.where(~is_data_file("path")).select("path", "size_bytes", "modified_at")


def landing_reconciliation(accounts: DataFrame, reports: DataFrame, landed_files: DataFrame) -> DataFrame:
    """Files listed and lines read per tree and UTC landing day, to show that no file was lost.

    ``unread_files`` are data files with a size but without a line in their
    tree's table. Lines from files that aren't listed stand under a null day.
    Lines are counted per file before they meet the listing.
    """
    lines = [
        t.where(is_data_file("source_path")).select(
            F.lit(name).alias("tree"), F.col("source_path").alias("path"), F.col("corrupt_record").isNotNull().alias("bad")
        )
        for name, t in (("accounts", accounts), ("reports", reports))
    ]
    read = lines[0].union(lines[1]).groupBy("tree", "path").agg(F.count("*").alias("_lines"), F.count_if("bad").alias("_bad"))
    listed = landed_files.where(F.col("path").startswith("accounts/") | F.col("path").startswith("reports/")).select(
        tree("path").alias("tree"), "path", "size_bytes", F.col("modified_at").cast("date").alias("landing_day")
    )
    is_listed, is_data = F.col("landing_day").isNotNull(), is_data_file("path")
    return (
        listed.join(read, ["tree", "path"], "full")
        .groupBy("tree", "landing_day")
        .agg(
            F.count_if(is_listed & is_data).alias("data_files"),
            F.count_if(is_listed & is_data & (F.col("size_bytes") == 0)).alias("empty_files"),
            F.count_if(is_listed & ~is_data).alias("ignored_files"),
            F.count_if(is_listed & is_data & (F.col("size_bytes") != 0) & F.col("_lines").isNull()).alias("unread_files"),
            F.coalesce(F.sum("_lines"), F.lit(0)).alias("lines"),
            F.coalesce(F.sum("_bad"), F.lit(0)).alias("malformed_lines"),
        )
    )


def run_landing_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return landing_reconciliation(t.accounts, t.reports, t.landed_files)


def run_file_manifest(spark: SparkSession, root: str) -> DataFrame:
    return file_manifest(load_tables(spark, root).landed_files)


def run_ignored_files(spark: SparkSession, root: str) -> DataFrame:
    return ignored_files(load_tables(spark, root).landed_files)


def run_latest_report_files(spark: SparkSession, root: str) -> DataFrame:
    return latest_report_files(load_tables(spark, root).landed_files)


def run_latest_report_rows(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return latest_lines(t.reports, t.landed_files)


def run_report_scores(spark: SparkSession, root: str) -> DataFrame:
    return score_elements(load_tables(spark, root).reports)


# ------------------------------------------------------ SQL statements

FILE_MANIFEST_SQL = f"""
SELECT path,
       string_split(path, '/')[1] AS tree,
       CASE string_split(path, '/')[1] WHEN 'reports' THEN {sql.parent('path')}
                                       WHEN 'accounts' THEN {sql.stem('path')} END AS account_key,
       CASE WHEN string_split(path, '/')[1] = 'reports' THEN {sql.number('path')} END AS report_number,
       size_bytes, modified_at
FROM landed_files WHERE {sql.is_json('path')}
"""

IGNORED_FILES_SQL = f"SELECT path, size_bytes, modified_at FROM landed_files WHERE NOT {sql.is_json('path')}"

LATEST_REPORT_FILES_SQL = sql.LATEST_FILES

LATEST_REPORT_ROWS_SQL = f"""
SELECT l.source_path, l.account_key, l.report_number, l.landed_at, l.user_uuid,
       coalesce(list_filter(list_transform(l.report.score_block.delphi, lambda e: {sql.to_double('e.score')}),
                            lambda x: x IS NOT NULL), []) AS scores,
       l.number_of_active_accounts, l.total_outstanding_balance, l.is_malformed
FROM ({sql.REPORT_LINES}) l JOIN ({sql.LATEST_FILES}) f USING (source_path)
"""

REPORT_SCORES_SQL = f"""
SELECT source_path, {sql.parent('source_path')} AS account_key, user_uuid,
       CAST(pos AS INTEGER) AS position, e.score AS score_text, {sql.to_double('e.score')} AS score
FROM (
  SELECT source_path, user_uuid,
         unnest(report.score_block.delphi) AS e,
         unnest(range(1, len(report.score_block.delphi) + 1)) AS pos
  FROM reports WHERE {sql.is_json('source_path')}
)
"""

LANDING_RECONCILIATION_SQL = f"""
WITH lines AS (
  SELECT 'accounts' AS tree, source_path, corrupt_record FROM accounts WHERE {sql.is_json('source_path')}
  UNION ALL
  SELECT 'reports', source_path, corrupt_record FROM reports WHERE {sql.is_json('source_path')}
), listed AS (
  SELECT string_split(path, '/')[1] AS tree, path, size_bytes, modified_at::DATE AS landing_day, {sql.is_json('path')} AS is_data
  FROM landed_files WHERE path LIKE 'accounts/%' OR path LIKE 'reports/%'
), per_day AS (
  SELECT tree, landing_day, count(*) FILTER (WHERE is_data) AS data_files,
         count(*) FILTER (WHERE is_data AND size_bytes = 0) AS empty_files,
         count(*) FILTER (WHERE NOT is_data) AS ignored_files,
         count(*) FILTER (WHERE is_data AND size_bytes <> 0
                          AND (tree, path) NOT IN (SELECT (tree, source_path) FROM lines)) AS unread_files
  FROM listed GROUP BY ALL
), lines_per_day AS (
  SELECT l.tree, f.landing_day, count(*) AS lines, count(l.corrupt_record) AS malformed_lines
  FROM lines l LEFT JOIN listed f ON f.tree = l.tree AND f.path = l.source_path GROUP BY ALL
)
SELECT coalesce(d.tree, l.tree) AS tree, coalesce(d.landing_day, l.landing_day) AS landing_day,
       coalesce(data_files, 0) AS data_files, coalesce(empty_files, 0) AS empty_files,
       coalesce(ignored_files, 0) AS ignored_files, coalesce(unread_files, 0) AS unread_files,
       coalesce(lines, 0) AS lines, coalesce(malformed_lines, 0) AS malformed_lines
FROM per_day d FULL JOIN lines_per_day l ON d.tree = l.tree AND d.landing_day = l.landing_day
"""
