"""Data-quality reports over the landed trees.

These find what the insights silently skip or merge: malformed lines,
unreadable numbers, reports filed under the wrong account, accounts exported
more than once, reports naming unknown accounts, accounts without reports,
files that landed out of order, and each account's file history.

Aggregations run before any join so that an account owning a large share of
the report lines is reduced to a few rows per partition before a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorewise.functions.numbers import to_double, to_int_truncated
from scorewise.functions.paths import is_data_file, parent_folder
from scorewise.functions.times import epoch_micros
from scorewise.plans import sql_text as sql
from scorewise.plans.insights import account_rows
from scorewise.plans.reports import ACTIVE_TEXT, BALANCE_TEXT, DELPHI, data_lines, report_files
from scorewise.sources.tables import load_tables


def _well_formed_lines(reports: DataFrame) -> DataFrame:
    return data_lines(reports).where(F.col("corrupt_record").isNull())


def malformed_report_lines(reports: DataFrame) -> DataFrame:
    """Data lines that failed to parse: source_path, account_key, raw_text (unchanged)."""
    return (
        data_lines(reports)
        .where(F.col("corrupt_record").isNotNull())
        .select("source_path", parent_folder("source_path").alias("account_key"), F.col("corrupt_record").alias("raw_text"))
    )


def report_field_issues(reports: DataFrame) -> DataFrame:
    """Well-formed lines holding score, active-account or balance texts that can't be read.

    Null texts are not issues. bad_scores counts unreadable score texts;
    bad_active and bad_balance flag the two bank totals.
    """
    def bad_score(e):
        return e["score"].isNotNull() & to_double(e["score"]).isNull()

    flagged = _well_formed_lines(reports).select(
        "source_path",
        "user_uuid",
        F.coalesce(F.size(F.filter(F.col(DELPHI), bad_score)), F.lit(0)).cast("int").alias("bad_scores"),
        (F.col(ACTIVE_TEXT).isNotNull() & to_int_truncated(F.col(ACTIVE_TEXT)).isNull()).alias("bad_active"),
        (F.col(BALANCE_TEXT).isNotNull() & to_double(F.col(BALANCE_TEXT)).isNull()).alias("bad_balance"),
    )
    return flagged.where((F.col("bad_scores") > 0) | F.col("bad_active") | F.col("bad_balance"))


def misfiled_reports(reports: DataFrame) -> DataFrame:
    """Well-formed lines whose user_uuid is null or differs (case counts) from their account folder."""
    lines = _well_formed_lines(reports).select(
        "source_path", parent_folder("source_path").alias("account_key"), "user_uuid"
    )
    return lines.where(F.col("user_uuid").isNull() | (F.col("user_uuid") != F.col("account_key")))


def duplicate_account_documents(accounts: DataFrame) -> DataFrame:
    """Account uuids held by more than one row: rows, distinct files, distinct statuses."""
    rows = accounts.where(F.col("source_path").endswith(".json") & F.col("uuid").isNotNull()).select(
        "uuid", "source_path", F.col("account.user.employment_status").alias("status")
    )
    per_uuid = rows.groupBy("uuid").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("source_path").alias("files"),
        F.countDistinct("status").alias("statuses"),
    )
    return per_uuid.where(F.col("rows") > 1)


def orphan_reports(reports: DataFrame, accounts: DataFrame) -> DataFrame:
    """Report uuids matching no account document: user_uuid, lines, distinct files."""
    named = (
        _well_formed_lines(reports)
        .where(F.col("user_uuid").isNotNull())
        .groupBy("user_uuid")
        .agg(F.count(F.lit(1)).alias("lines"), F.countDistinct("source_path").alias("files"))
    )
    known = account_rows(accounts).where(F.col("uuid").isNotNull()).select("uuid")
    return named.join(known, named["user_uuid"] == known["uuid"], "left_anti")


def accounts_without_reports(accounts: DataFrame, reports: DataFrame) -> DataFrame:
    """Distinct account uuids that no well-formed report line names, in any file."""
    uuids = account_rows(accounts).where(F.col("uuid").isNotNull()).select("uuid").distinct()
    named = _well_formed_lines(reports).where(F.col("user_uuid").isNotNull()).select("user_uuid").distinct()
    return uuids.join(named, uuids["uuid"] == named["user_uuid"], "left_anti")


def late_report_files(landed_files: DataFrame) -> DataFrame:
    """Numbered report files that landed after a higher-numbered file of the same key.

    newer_number is the highest number among the earlier-landed,
    higher-numbered files. The running maximum is computed in two levels so
    no window holds a whole key: per (key, landing day) a window over that
    day's files, and per key a window over its daily maxima, which has at
    most one row per calendar day.
    """
    files = (
        report_files(landed_files)
        .where(F.col("report_number").isNotNull())
        .select(
            "path",
            "account_key",
            "report_number",
            "modified_at",
            F.to_date("modified_at").alias("_day"),
            epoch_micros("modified_at").alias("_t"),
        )
    )
    same_day = Window.partitionBy("account_key", "_day").orderBy("_t").rangeBetween(Window.unboundedPreceding, -1)
    files = files.withColumn("_earlier_today", F.max("report_number").over(same_day))

    daily = files.groupBy("account_key", "_day").agg(F.max("report_number").alias("_day_max"))
    before = Window.partitionBy("account_key").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    daily = daily.select("account_key", "_day", F.max("_day_max").over(before).alias("_earlier_days"))

    merged = files.join(daily, ["account_key", "_day"], "inner")
    newer = F.greatest("_earlier_today", "_earlier_days")
    return merged.where(newer > F.col("report_number")).select(
        "path", "account_key", "report_number", "modified_at", newer.alias("newer_number")
    )


def report_history_summary(landed_files: DataFrame, reports: DataFrame) -> DataFrame:
    """Per account key: files, empty files, number range, landing span and line count.

    Lines are counted per file first, a one-row-per-file aggregate that is
    then joined to the listing by path.
    """
    files = report_files(landed_files)
    line_counts = reports.groupBy("source_path").agg(F.count(F.lit(1)).alias("_lines"))
    joined = files.join(line_counts, files["path"] == line_counts["source_path"], "left")
    return joined.groupBy("account_key").agg(
        F.count(F.lit(1)).alias("files"),
        F.count(F.when(F.col("size_bytes") == 0, F.lit(1))).alias("empty_files"),
        F.min("report_number").alias("lowest_number"),
        F.max("report_number").alias("highest_number"),
        F.min("modified_at").alias("first_landed"),
        F.max("modified_at").alias("last_landed"),
        F.coalesce(F.sum("_lines"), F.lit(0)).cast("bigint").alias("lines"),
    )


def spelling_variants(accounts: DataFrame) -> DataFrame:
    """Employment statuses and bank names written in more than one way.

    Values of account rows (from ``.json`` files) are grouped under Spark's
    case- and accent-insensitive ``UNICODE_CI_AI`` collation after trimming
    spaces, so ``NORTHMERE BANK``, ``northmere bank`` and ``NORTHMERE BANK ``
    fall together, as do a precomposed and a combining-accent spelling of
    the same name. One row per group with more than one spelling: field
    (``employment_status`` or ``bank_name``), name (the most used spelling,
    ties to the smallest), spellings, rows, and variant_rows (rows not using
    that spelling). Counting is two partial-then-final aggregates.
    """
    rows = accounts.where(is_data_file("source_path"))
    values = rows.select(
        F.explode(
            F.array(
                F.struct(F.lit("employment_status").alias("field"), F.col("account.user.employment_status").alias("value")),
                F.struct(F.lit("bank_name").alias("field"), F.col("account.user.bank_name").alias("value")),
            )
        ).alias("v")
    ).select("v.field", "v.value").where(F.col("value").isNotNull())
    keyed = values.withColumn("_key", F.collate(F.btrim("value"), "UNICODE_CI_AI"))
    per_spelling = keyed.groupBy("field", "_key", "value").agg(F.count(F.lit(1)).alias("n"))
    groups = per_spelling.groupBy("field", "_key").agg(
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("value").alias("value"))).alias("_top"),
        F.count(F.lit(1)).alias("spellings"),
        F.sum("n").alias("rows"),
    )
    return groups.where(F.col("spellings") > 1).select(
        "field",
        F.col("_top.value").alias("name"),
        "spellings",
        "rows",
        (F.col("rows") + F.col("_top.neg")).alias("variant_rows"),
    )


_MICROS_PER_HOUR = 3_600_000_000.0
_MICROS_PER_DAY = 86_400_000_000


def report_cadence_per_account(landed_files: DataFrame) -> DataFrame:
    """How regularly each account's report files land.

    Over listed report files (``.json``, empty ones included), per account
    key: files, first_landed, last_landed, mean_gap_hours (span over
    files - 1) and longest_gap_hours between consecutive landings; both gaps
    are null for a single file. The longest gap is found in two levels, so
    no window holds a whole account: gaps inside each (key, day) from a
    window over that day's files, and gaps across days from a window over
    the key's days, one row per day with its first and last landing.
    """
    files = report_files(landed_files).select(
        "account_key", epoch_micros("modified_at").alias("_t"), "modified_at"
    ).withColumn("_day", F.floor(F.col("_t") / _MICROS_PER_DAY))
    in_day = Window.partitionBy("account_key", "_day").orderBy("_t")
    files = files.withColumn("_gap", F.col("_t") - F.lag("_t").over(in_day))
    days = files.groupBy("account_key", "_day").agg(
        F.count(F.lit(1)).alias("_files"),
        F.min("_t").alias("_first"),
        F.max("_t").alias("_last"),
        F.max("_gap").alias("_day_gap"),
        F.min("modified_at").alias("_first_at"),
        F.max("modified_at").alias("_last_at"),
    )
    across = Window.partitionBy("account_key").orderBy("_day")
    days = days.withColumn("_cross_gap", F.col("_first") - F.lag("_last").over(across))
    per_key = days.groupBy("account_key").agg(
        F.sum("_files").cast("bigint").alias("files"),
        F.min("_first_at").alias("first_landed"),
        F.max("_last_at").alias("last_landed"),
        F.min("_first").alias("_t0"),
        F.max("_last").alias("_t1"),
        F.max(F.greatest("_day_gap", "_cross_gap")).alias("_longest"),
    )
    return per_key.select(
        "account_key",
        "files",
        "first_landed",
        "last_landed",
        F.when(F.col("files") > 1, (F.col("_t1") - F.col("_t0")) / _MICROS_PER_HOUR / (F.col("files") - 1)).alias(
            "mean_gap_hours"
        ),
        (F.col("_longest") / _MICROS_PER_HOUR).alias("longest_gap_hours"),
    )


# ------------------------------------------------------ bound to a folder


def run_malformed_report_lines(spark: SparkSession, root: str) -> DataFrame:
    return malformed_report_lines(load_tables(spark, root).reports)


def run_report_field_issues(spark: SparkSession, root: str) -> DataFrame:
    return report_field_issues(load_tables(spark, root).reports)


def run_misfiled_reports(spark: SparkSession, root: str) -> DataFrame:
    return misfiled_reports(load_tables(spark, root).reports)


def run_duplicate_account_documents(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_account_documents(load_tables(spark, root).accounts)


def run_orphan_reports(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return orphan_reports(t.reports, t.accounts)


def run_accounts_without_reports(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return accounts_without_reports(t.accounts, t.reports)


def run_late_report_files(spark: SparkSession, root: str) -> DataFrame:
    return late_report_files(load_tables(spark, root).landed_files)


def run_spelling_variants(spark: SparkSession, root: str) -> DataFrame:
    return spelling_variants(load_tables(spark, root).accounts)


def run_report_cadence_per_account(spark: SparkSession, root: str) -> DataFrame:
    return report_cadence_per_account(load_tables(spark, root).landed_files)


def run_report_history_summary(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return report_history_summary(t.landed_files, t.reports)


# ------------------------------------------------------ SQL statements

_WELL_FORMED = f"SELECT * FROM reports WHERE {sql.is_json('source_path')} AND corrupt_record IS NULL"
_BANK = "report.summary.payment_profiles.cpa.bank"

MALFORMED_REPORT_LINES_SQL = f"""
SELECT source_path, {sql.parent('source_path')} AS account_key, corrupt_record AS raw_text
FROM reports WHERE {sql.is_json('source_path')} AND corrupt_record IS NOT NULL
"""

REPORT_FIELD_ISSUES_SQL = f"""
SELECT * FROM (
  SELECT source_path, user_uuid,
         CAST(coalesce((SELECT count(*) FROM unnest(report.score_block.delphi) u(e)
                        WHERE e.score IS NOT NULL AND {sql.to_double('e.score')} IS NULL), 0) AS INTEGER)
             AS bad_scores,
         {_BANK}.total_number_of_bank_active_accounts IS NOT NULL
             AND {sql.to_int(_BANK + '.total_number_of_bank_active_accounts')} IS NULL AS bad_active,
         {_BANK}.total_outstanding_balance_on_bank_active_accounts IS NOT NULL
             AND {sql.to_double(_BANK + '.total_outstanding_balance_on_bank_active_accounts')} IS NULL AS bad_balance
  FROM ({_WELL_FORMED})
) WHERE bad_scores > 0 OR bad_active OR bad_balance
"""

MISFILED_REPORTS_SQL = f"""
SELECT source_path, {sql.parent('source_path')} AS account_key, user_uuid
FROM ({_WELL_FORMED})
WHERE user_uuid IS NULL OR user_uuid <> {sql.parent('source_path')}
"""

DUPLICATE_ACCOUNT_DOCUMENTS_SQL = f"""
SELECT uuid, count(*) AS rows, count(DISTINCT source_path) AS files,
       count(DISTINCT account.user.employment_status) AS statuses
FROM accounts WHERE {sql.is_json('source_path')} AND uuid IS NOT NULL
GROUP BY uuid HAVING count(*) > 1
"""

ORPHAN_REPORTS_SQL = f"""
SELECT user_uuid, count(*) AS lines, count(DISTINCT source_path) AS files
FROM ({_WELL_FORMED})
WHERE user_uuid IS NOT NULL
  AND user_uuid NOT IN (SELECT uuid FROM accounts WHERE {sql.is_json('source_path')} AND uuid IS NOT NULL)
GROUP BY user_uuid
"""

ACCOUNTS_WITHOUT_REPORTS_SQL = f"""
SELECT DISTINCT uuid FROM accounts
WHERE {sql.is_json('source_path')} AND uuid IS NOT NULL
  AND uuid NOT IN (SELECT user_uuid FROM ({_WELL_FORMED}) WHERE user_uuid IS NOT NULL)
"""

_NUMBERED_FILES = f"""
SELECT path, {sql.parent('path')} AS account_key, {sql.number('path')} AS report_number, modified_at
FROM landed_files WHERE path LIKE 'reports/%' AND {sql.is_json('path')} AND {sql.number('path')} IS NOT NULL
"""

LATE_REPORT_FILES_SQL = f"""
WITH f AS ({_NUMBERED_FILES})
SELECT * FROM (
  SELECT a.path, a.account_key, a.report_number, a.modified_at,
         (SELECT max(b.report_number) FROM f b
          WHERE b.account_key = a.account_key AND b.report_number > a.report_number
            AND b.modified_at < a.modified_at) AS newer_number
  FROM f a
) WHERE newer_number IS NOT NULL
"""

REPORT_HISTORY_SUMMARY_SQL = f"""
WITH f AS (
  SELECT path, {sql.parent('path')} AS account_key, {sql.number('path')} AS report_number, size_bytes, modified_at
  FROM landed_files WHERE path LIKE 'reports/%' AND {sql.is_json('path')}
), n AS (SELECT source_path, count(*) AS lines FROM reports GROUP BY 1)
SELECT account_key, count(*) AS files, count(*) FILTER (WHERE size_bytes = 0) AS empty_files,
       min(report_number) AS lowest_number, max(report_number) AS highest_number,
       min(modified_at) AS first_landed, max(modified_at) AS last_landed,
       CAST(coalesce(sum(n.lines), 0) AS BIGINT) AS lines
FROM f LEFT JOIN n ON f.path = n.source_path
GROUP BY account_key
"""

SPELLING_VARIANTS_SQL = f"""
WITH v AS (
  SELECT 'employment_status' AS field, account.user.employment_status AS value
  FROM accounts WHERE {sql.is_json('source_path')}
  UNION ALL
  SELECT 'bank_name', account.user.bank_name FROM accounts WHERE {sql.is_json('source_path')}
), s AS (
  SELECT field, lower(strip_accents(trim(value))) AS k, value, count(*) AS n
  FROM v WHERE value IS NOT NULL GROUP BY ALL
)
SELECT field, arg_min(value, (-n, value)) AS name, count(*) AS spellings, sum(n)::BIGINT AS rows,
       (sum(n) - max(n))::BIGINT AS variant_rows
FROM s GROUP BY field, k HAVING count(*) > 1
"""

REPORT_CADENCE_PER_ACCOUNT_SQL = f"""
WITH f AS (
  SELECT {sql.parent('path')} AS account_key, modified_at, epoch_us(modified_at) AS t
  FROM landed_files WHERE path LIKE 'reports/%' AND {sql.is_json('path')}
), g AS (
  SELECT *, t - lag(t) OVER (PARTITION BY account_key ORDER BY t) AS gap FROM f
)
SELECT account_key, count(*) AS files, min(modified_at) AS first_landed, max(modified_at) AS last_landed,
       CASE WHEN count(*) > 1 THEN (max(t) - min(t)) / 3600000000.0 / (count(*) - 1) END AS mean_gap_hours,
       max(gap) / 3600000000.0 AS longest_gap_hours
FROM g GROUP BY account_key
"""
