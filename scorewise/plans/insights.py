"""Credit insights over accounts and their report histories.

The four headline insights are the average credit score over every report,
the number of account documents per employment status, the histogram of
latest scores in 50-point ranges and each account's bank totals from its
latest report. The rest break the same facts down by bank, status or
account.

Every function takes DataFrames and returns a lazy DataFrame built from
Spark's own expressions; ``run_*`` functions bind them to the tables in a
folder (see ``scorewise.sources.tables``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorewise.functions.numbers import to_double
from scorewise.functions.paths import is_data_file, parent_folder
from scorewise.functions.ranges import range_index, range_label
from scorewise.operators.counts import count_by
from scorewise.operators.histogram import dense_from_counts, dense_histogram, range_counts
from scorewise.operators.latest import version_order
from scorewise.plans import sql_text as sql
from scorewise.plans.reports import (
    DELPHI,
    data_lines,
    latest_lines,
    latest_report_files,
    report_files,
    report_lines,
    scores_of,
    well_formed,
)
from scorewise.sources.tables import load_tables

NOT_DEFINED = "N/D"
RANGE_WIDTH = 50


def _mean(total, count):
    """``total / count`` as ``avg_score``, null when nothing was counted."""
    return F.when(count > 0, total / count).alias("avg_score")


# ---------------------------------------------------------------- accounts


def account_rows(accounts: DataFrame) -> DataFrame:
    """Account rows from ``.json`` files, repeats kept: uuid, employment_status, bank_name."""
    return accounts.where(is_data_file("source_path")).select(
        "uuid",
        F.col("account.user.employment_status").alias("employment_status"),
        F.col("account.user.bank_name").alias("bank_name"),
    )


def employment_counts(rows: DataFrame) -> DataFrame:
    """Count account rows (as from ``account_rows``) per employment status."""
    return count_by(rows, "employment_status", "employment_status", "number_of_users", NOT_DEFINED)


def users_by_employment(accounts: DataFrame) -> DataFrame:
    """Rows per employment status as written; null and ``N/D`` share ``N/D``."""
    return employment_counts(account_rows(accounts))


def users_by_bank(accounts: DataFrame) -> DataFrame:
    """Rows per bank name as written; a missing bank counts as ``N/D``."""
    return count_by(account_rows(accounts), "bank_name", "bank_name", "number_of_users", NOT_DEFINED)


# ------------------------------------------------------------------ scores


def average_score(reports: DataFrame) -> DataFrame:
    """Mean of every readable score of every data line; null without scores."""
    return scores_of(reports).agg(F.avg("score").alias("avg_score"))


def latest_scores(reports: DataFrame, landed_files: DataFrame) -> DataFrame:
    """Readable scores of the lines of each account key's latest file.

    Scores are unnested from the raw lines and read one element per row, so
    the reading stays in generated code instead of a per-row lambda.
    """
    latest = latest_report_files(landed_files).select("source_path")
    return scores_of(reports.join(latest, "source_path", "left_semi"))


def average_score_latest(reports: DataFrame, landed_files: DataFrame) -> DataFrame:
    return latest_scores(reports, landed_files).agg(F.avg("score").alias("avg_score"))


def score_ranges_all(reports: DataFrame, width: int = RANGE_WIDTH) -> DataFrame:
    """Histogram of every readable score of every file, empty ranges included."""
    return dense_histogram(scores_of(reports), "score", width)


def score_ranges_latest(reports: DataFrame, landed_files: DataFrame, width: int = RANGE_WIDTH) -> DataFrame:
    """Histogram of latest-file scores from ``[0-w]`` to the highest occupied range."""
    return dense_histogram(latest_scores(reports, landed_files), "score", width)


def average_score_per_account(reports: DataFrame) -> DataFrame:
    """Per account key: data lines, readable scores and their mean over all files."""
    lines = report_lines(reports)
    return lines.groupBy("account_key").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.size("scores")).cast("bigint").alias("scores"),
        _mean(F.sum(F.aggregate("scores", F.lit(0.0), lambda acc, x: acc + x)), F.sum(F.size("scores"))),
    )


# ------------------------------------------------------- accounts x reports


def enrich(accounts: DataFrame, lines: DataFrame) -> DataFrame:
    """Account rows beside well-formed report lines with the same uuid.

    Exact, case-sensitive match of ``uuid`` to ``user_uuid``; null keys never
    match and duplicate keys multiply. Keeps the lines' scores for callers
    that break scores down by account attributes.
    """
    return enrich_rows(account_rows(accounts), lines)


def enrich_rows(acc: DataFrame, lines: DataFrame) -> DataFrame:
    """``enrich`` for account rows already projected by ``account_rows``."""
    right = well_formed(lines).select(
        "user_uuid", "scores", "number_of_active_accounts", "total_outstanding_balance"
    )
    joined = acc.join(right, acc["uuid"] == right["user_uuid"], "inner")
    return joined.select(
        "user_uuid",
        "employment_status",
        "bank_name",
        "number_of_active_accounts",
        "total_outstanding_balance",
        "scores",
    )


def latest_pairs(accounts: DataFrame, reports: DataFrame, landed_files: DataFrame) -> DataFrame:
    return enrich(accounts, latest_lines(reports, landed_files))


def enriched_bank_data(accounts: DataFrame, reports: DataFrame, landed_files: DataFrame) -> DataFrame:
    """Employment status and bank beside the bank totals of each latest report line."""
    return latest_pairs(accounts, reports, landed_files).drop("scores")


def enriched_bank_data_all_reports(accounts: DataFrame, reports: DataFrame) -> DataFrame:
    """Status and bank beside the bank totals of every report line: full balance history.

    One account may own a large share of all lines; adaptive execution splits
    such a key over several tasks.
    """
    lines = well_formed(report_lines(reports)).select(
        "user_uuid", "number_of_active_accounts", "total_outstanding_balance"
    )
    acc = account_rows(accounts)
    joined = lines.join(acc, lines["user_uuid"] == acc["uuid"])
    return joined.select(
        "user_uuid", "employment_status", "bank_name", "number_of_active_accounts", "total_outstanding_balance"
    )


def _score_stats(pairs: DataFrame, group: str) -> DataFrame:
    n = F.size("scores")
    total = F.aggregate("scores", F.lit(0.0), lambda acc, x: acc + x)
    return pairs.groupBy(group).agg(
        F.count(F.lit(1)).alias("pairs"),
        F.sum(n).cast("bigint").alias("scores"),
        _mean(F.sum(total), F.sum(n)),
    )


def average_score_by_employment(accounts: DataFrame, reports: DataFrame, landed_files: DataFrame) -> DataFrame:
    """Pairs, scores and mean latest score per employment status (null as ``N/D``)."""
    pairs = latest_pairs(accounts, reports, landed_files).withColumn(
        "employment_status", F.coalesce("employment_status", F.lit(NOT_DEFINED))
    )
    return _score_stats(pairs, "employment_status")


def average_score_by_bank(accounts: DataFrame, reports: DataFrame, landed_files: DataFrame) -> DataFrame:
    """Pairs, scores and mean latest score per bank name as written (null is a group)."""
    return _score_stats(latest_pairs(accounts, reports, landed_files), "bank_name")


def _pair_scores(pairs: DataFrame, group: str) -> DataFrame:
    return pairs.select(group, F.explode("scores").alias("score"))


def score_ranges_by_bank(
    accounts: DataFrame, reports: DataFrame, landed_files: DataFrame, width: int = RANGE_WIDTH
) -> DataFrame:
    """The latest-score histogram computed apart for each bank."""
    scores = _pair_scores(latest_pairs(accounts, reports, landed_files), "bank_name")
    return dense_histogram(scores, "score", width, groups=["bank_name"])


def score_ranges_by_employment(
    accounts: DataFrame, reports: DataFrame, landed_files: DataFrame, width: int = RANGE_WIDTH
) -> DataFrame:
    """The latest-score histogram computed apart for each employment status."""
    pairs = latest_pairs(accounts, reports, landed_files).withColumn(
        "employment_status", F.coalesce("employment_status", F.lit(NOT_DEFINED))
    )
    return dense_histogram(_pair_scores(pairs, "employment_status"), "score", width, groups=["employment_status"])


def bank_balance_summary(accounts: DataFrame, reports: DataFrame, landed_files: DataFrame) -> DataFrame:
    """Per bank: pairs, summed active accounts and balances, and rows missing either."""
    rows = enriched_bank_data(accounts, reports, landed_files)
    missing = F.col("number_of_active_accounts").isNull() | F.col("total_outstanding_balance").isNull()
    return rows.groupBy("bank_name").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.sum("number_of_active_accounts").cast("bigint").alias("active_accounts"),
        F.sum("total_outstanding_balance").alias("total_balance"),
        F.count(F.when(missing, F.lit(1))).alias("missing_values"),
    )


# ------------------------------------------------------ bound to a folder


def run_average_score(spark: SparkSession, root: str) -> DataFrame:
    return average_score(load_tables(spark, root).reports)


def run_users_by_employment(spark: SparkSession, root: str) -> DataFrame:
    return users_by_employment(load_tables(spark, root).accounts)


def run_users_by_bank(spark: SparkSession, root: str) -> DataFrame:
    return users_by_bank(load_tables(spark, root).accounts)


def run_average_score_latest(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return average_score_latest(t.reports, t.landed_files)


def run_score_ranges_all(spark: SparkSession, root: str) -> DataFrame:
    return score_ranges_all(load_tables(spark, root).reports)


def run_score_ranges_latest(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return score_ranges_latest(t.reports, t.landed_files)


def run_score_ranges_latest_width_100(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return score_ranges_latest(t.reports, t.landed_files, width=100)


def run_average_score_per_account(spark: SparkSession, root: str) -> DataFrame:
    return average_score_per_account(load_tables(spark, root).reports)


def run_enriched_bank_data(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return enriched_bank_data(t.accounts, t.reports, t.landed_files)


def run_enriched_bank_data_all_reports(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return enriched_bank_data_all_reports(t.accounts, t.reports)


def run_average_score_by_employment(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return average_score_by_employment(t.accounts, t.reports, t.landed_files)


def run_average_score_by_bank(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return average_score_by_bank(t.accounts, t.reports, t.landed_files)


def run_score_ranges_by_bank(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return score_ranges_by_bank(t.accounts, t.reports, t.landed_files)


def run_score_ranges_by_employment(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return score_ranges_by_employment(t.accounts, t.reports, t.landed_files)


def run_bank_balance_summary(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return bank_balance_summary(t.accounts, t.reports, t.landed_files)


# ------------------------------------------------------ SQL statements
# Plain SQL (DuckDB dialect, over views accounts, reports and landed_files)
# stating what each analysis returns; the tests compare both.

_ALL_SCORES = sql.lines_scores(sql.REPORT_LINES)
_LATEST_LINES = f"SELECT l.* FROM ({sql.REPORT_LINES}) l JOIN ({sql.LATEST_FILES}) f USING (source_path)"
_LATEST_SCORES = sql.lines_scores(_LATEST_LINES)
_LATEST_PAIRS = f"""
SELECT a.uuid AS user_uuid, a.employment_status, a.bank_name,
       l.number_of_active_accounts, l.total_outstanding_balance, l.report, l.is_malformed
FROM ({sql.ACCOUNT_ROWS}) a JOIN ({_LATEST_LINES}) l ON a.uuid = l.user_uuid
WHERE NOT l.is_malformed
"""
_PAIR_SCORES = f"""
SELECT p.*, (SELECT count(*) FROM unnest(p.report.score_block.delphi) u(e)
             WHERE {sql.to_double('e.score')} IS NOT NULL) AS n,
            (SELECT sum({sql.to_double('e.score')}) FROM unnest(p.report.score_block.delphi) u(e)) AS total
FROM ({_LATEST_PAIRS}) p
"""

AVERAGE_SCORE_SQL = f"SELECT avg(score) AS avg_score FROM ({_ALL_SCORES})"

AVERAGE_SCORE_LATEST_SQL = f"SELECT avg(score) AS avg_score FROM ({_LATEST_SCORES})"

USERS_BY_EMPLOYMENT_SQL = f"""
SELECT coalesce(employment_status, 'N/D') AS employment_status, count(*) AS number_of_users
FROM ({sql.ACCOUNT_ROWS}) GROUP BY 1
"""

USERS_BY_BANK_SQL = f"""
SELECT coalesce(bank_name, 'N/D') AS bank_name, count(*) AS number_of_users
FROM ({sql.ACCOUNT_ROWS}) GROUP BY 1
"""

SCORE_RANGES_ALL_SQL = sql.dense_histogram(_ALL_SCORES, 50)
SCORE_RANGES_LATEST_SQL = sql.dense_histogram(_LATEST_SCORES, 50)
SCORE_RANGES_LATEST_WIDTH_100_SQL = sql.dense_histogram(_LATEST_SCORES, 100)

ENRICHED_BANK_DATA_SQL = f"""
SELECT user_uuid, employment_status, bank_name, number_of_active_accounts, total_outstanding_balance
FROM ({_LATEST_PAIRS})
"""

ENRICHED_BANK_DATA_ALL_REPORTS_SQL = f"""
SELECT a.uuid AS user_uuid, a.employment_status, a.bank_name,
       l.number_of_active_accounts, l.total_outstanding_balance
FROM ({sql.ACCOUNT_ROWS}) a JOIN ({sql.REPORT_LINES}) l ON a.uuid = l.user_uuid
WHERE NOT l.is_malformed
"""

AVERAGE_SCORE_BY_EMPLOYMENT_SQL = f"""
SELECT coalesce(employment_status, 'N/D') AS employment_status, count(*) AS pairs,
       CAST(sum(n) AS BIGINT) AS scores, sum(total) / nullif(sum(n), 0) AS avg_score
FROM ({_PAIR_SCORES}) GROUP BY 1
"""

AVERAGE_SCORE_BY_BANK_SQL = f"""
SELECT bank_name, count(*) AS pairs,
       CAST(sum(n) AS BIGINT) AS scores, sum(total) / nullif(sum(n), 0) AS avg_score
FROM ({_PAIR_SCORES}) GROUP BY 1
"""

SCORE_RANGES_BY_BANK_SQL = sql.dense_histogram(
    sql.lines_scores(f"SELECT bank_name, report, is_malformed FROM ({_LATEST_PAIRS})"),
    50,
    ("bank_name",),
)

SCORE_RANGES_BY_EMPLOYMENT_SQL = sql.dense_histogram(
    sql.lines_scores(
        f"SELECT coalesce(employment_status, 'N/D') AS employment_status, report, is_malformed FROM ({_LATEST_PAIRS})"
    ),
    50,
    ("employment_status",),
)

BANK_BALANCE_SUMMARY_SQL = f"""
SELECT bank_name, count(*) AS pairs,
       CAST(sum(number_of_active_accounts) AS BIGINT) AS active_accounts,
       sum(total_outstanding_balance) AS total_balance,
       count(*) FILTER (WHERE number_of_active_accounts IS NULL OR total_outstanding_balance IS NULL)
           AS missing_values
FROM ({_LATEST_PAIRS}) GROUP BY 1
"""

AVERAGE_SCORE_PER_ACCOUNT_SQL = f"""
WITH lines AS ({sql.REPORT_LINES}),
per_line AS (
  SELECT account_key,
         (SELECT count(*) FROM unnest(report.score_block.delphi) u(e)
          WHERE {sql.to_double('e.score')} IS NOT NULL) AS n,
         (SELECT sum({sql.to_double('e.score')}) FROM unnest(report.score_block.delphi) u(e)) AS total
  FROM lines
)
SELECT account_key, count(*) AS lines, CAST(sum(n) AS BIGINT) AS scores,
       sum(total) / nullif(sum(n), 0) AS avg_score
FROM per_line GROUP BY 1
"""


# ------------------------------------------------------- score movement


def score_change_per_account(reports: DataFrame, landed_files: DataFrame) -> DataFrame:
    """Per account key, the mean readable score of its latest and previous report files.

    Files rank as for the latest file (highest whole number first, unnumbered
    last, ties to the smallest path). The two best files per key come from a
    ``row_number() <= 2`` window, which Spark trims to two rows per key in
    each partition before the shuffle, so a busy account costs two rows per
    partition. Columns: account_key, latest_path, latest_score,
    previous_path, previous_score, score_change (null when either mean is).
    """
    files = report_files(landed_files)
    order = Window.partitionBy("account_key").orderBy(
        F.col("report_number").isNull(), F.col("report_number").desc(), F.col("path")
    )
    top = files.select("account_key", "path", F.row_number().over(order).alias("rank")).where(F.col("rank") <= 2)
    per_file = (
        data_lines(reports)
        .join(top.select(F.col("path").alias("source_path")), "source_path", "left_semi")
        .select("source_path", F.explode(F.col(DELPHI)).alias("element"))
        .select("source_path", to_double(F.col("element.score")).alias("score"))
        .groupBy("source_path")
        .agg(F.avg("score").alias("mean_score"))
    )
    scored = top.join(per_file, top["path"] == per_file["source_path"], "left")
    return (
        scored.groupBy("account_key")
        .agg(
            F.max(F.when(F.col("rank") == 1, F.col("path"))).alias("latest_path"),
            F.max(F.when(F.col("rank") == 1, F.col("mean_score"))).alias("latest_score"),
            F.max(F.when(F.col("rank") == 2, F.col("path"))).alias("previous_path"),
            F.max(F.when(F.col("rank") == 2, F.col("mean_score"))).alias("previous_score"),
        )
        .withColumn("score_change", F.col("latest_score") - F.col("previous_score"))
    )


def run_score_change_per_account(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return score_change_per_account(t.reports, t.landed_files)


SCORE_CHANGE_PER_ACCOUNT_SQL = f"""
WITH files AS (
  SELECT path, {sql.parent('path')} AS account_key, {sql.number('path')} AS report_number
  FROM landed_files WHERE path LIKE 'reports/%' AND {sql.is_json('path')}
), top AS (
  SELECT account_key, path,
         row_number() OVER (PARTITION BY account_key
                            ORDER BY report_number IS NULL, report_number DESC, path) AS rank
  FROM files QUALIFY rank <= 2
), per_file AS (
  SELECT source_path, avg(score) AS mean_score
  FROM ({sql.lines_scores(sql.REPORT_LINES)}) GROUP BY source_path
)
SELECT account_key,
       max(path) FILTER (WHERE rank = 1) AS latest_path,
       max(mean_score) FILTER (WHERE rank = 1) AS latest_score,
       max(path) FILTER (WHERE rank = 2) AS previous_path,
       max(mean_score) FILTER (WHERE rank = 2) AS previous_score,
       max(mean_score) FILTER (WHERE rank = 1) - max(mean_score) FILTER (WHERE rank = 2) AS score_change
FROM top LEFT JOIN per_file ON top.path = per_file.source_path
GROUP BY account_key
"""


# ------------------------------------------------------- score trend


def latest_files_by_month(landed_files: DataFrame) -> DataFrame:
    """When each report file was its account's latest: ``source_path``, ``_m``, ``_until``.

    Months are UTC landing months counted from year 0, both ends included; the
    last one is that of the last landing. For a month, only files landed by its
    end exist, ranked as for the latest file. A file that was never the latest
    at a month's end is left out.

    Per (key, month) the month's best file is compared with the best of
    earlier months, a window of at most one row per key and month.
    """
    order = version_order("report_number", "path")
    files = report_files(landed_files).withColumn(
        "_m", F.year("modified_at") * 12 + F.month("modified_at") - 1
    )
    per_month = files.groupBy("account_key", "_m").agg(F.min(order).alias("_best"))
    by_month = Window.partitionBy("account_key").orderBy("_m")
    earlier = F.min("_best").over(by_month.rowsBetween(Window.unboundedPreceding, -1))
    changes = per_month.withColumn("_prior", earlier).where(F.col("_prior").isNull() | (F.col("_best") < F.col("_prior")))
    last = files.select(F.max("_m")).scalar()
    return changes.select(
        F.col("_best.path").alias("source_path"), "_m", F.coalesce(F.lead("_m").over(by_month) - 1, last).alias("_until")
    )


def score_trend_by_month(reports: DataFrame, landed_files: DataFrame) -> DataFrame:
    """Mean latest score as known at the end of each UTC landing month.

    One row per month from the first to the last landing month: month
    (``yyyy-MM``), accounts (keys with a file by then), scores, avg_score over
    the readable scores of the files that were latest then. Every month's mean
    is made from its own scores.
    """
    current = latest_files_by_month(landed_files)
    file_scores = (
        scores_of_paths(reports, current.select("source_path"))
        .groupBy("source_path")
        .agg(F.sum("score").alias("_s"), F.count("score").alias("_n"))
    )
    monthly = (
        current.join(file_scores, "source_path", "left")
        .select(F.explode(F.sequence("_m", "_until")).alias("_m"), "_s", "_n")
        .groupBy("_m")
        .agg(F.count(F.lit(1)).alias("_a"), F.coalesce(F.sum("_n"), F.lit(0)).alias("_n"), F.sum("_s").alias("_s"))
    )
    return monthly.orderBy("_m").select(
        F.format_string("%04d-%02d", (F.col("_m") / 12).cast("int"), (F.col("_m") % 12 + 1).cast("int")).alias("month"),
        F.col("_a").cast("bigint").alias("accounts"),
        F.col("_n").cast("bigint").alias("scores"),
        F.when(F.col("_n") > 0, F.col("_s") / F.col("_n")).alias("avg_score"),
    )


def score_ranges_by_month(reports: DataFrame, landed_files: DataFrame, width: int = RANGE_WIDTH) -> DataFrame:
    """The latest-score histogram as known at the end of each UTC landing month.

    One row per month (its first day) and range from zero to the month's
    highest occupied one. A month without scores has no rows; the last month
    equals ``score_ranges_latest``.

    Scores are counted per range and span of months before the spans are
    expanded, so the expansion grows with months and ranges, not with scores.
    """
    current = latest_files_by_month(landed_files)
    scores = scores_of_paths(reports, current.select("source_path")).join(current, "source_path")
    month = F.make_date((F.col("_m") / 12).cast("int"), F.col("_m") % 12 + 1, F.lit(1))
    monthly = (
        range_counts(scores, "score", width, ["_m", "_until"])
        .select(F.explode(F.sequence("_m", "_until")).alias("_m"), "range_index", "number_of_elements")
        .groupBy(month.alias("month"), "range_index")
        .agg(F.sum("number_of_elements").alias("number_of_elements"))
    )
    return dense_from_counts(monthly, width, ["month"])


def score_range_moves(reports: DataFrame, landed_files: DataFrame, width: int = RANGE_WIDTH) -> DataFrame:
    """Account keys per month, score range at the previous month's end and range at this month's end.

    An account's score is the mean of its latest file's readable scores. Keys
    that stay are counted too; a null range means no file or no score yet.
    Moves are counted per span of months before the spans are expanded.
    """
    current = latest_files_by_month(landed_files)
    means = scores_of_paths(reports, current.select("source_path")).groupBy("source_path").agg(F.avg("score").alias("score"))
    index = range_index("score", width)
    by_month = Window.partitionBy("account_key").orderBy("_m")
    spans = (
        current.join(means, "source_path", "left")
        .select(parent_folder("source_path").alias("account_key"), "_m", "_until", index.alias("_to"))
        .withColumn("_from", F.lag("_to").over(by_month))
        .groupBy("_m", "_until", "_from", "_to")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    monthly = spans.select("*", F.explode(F.sequence("_m", "_until")).alias("_now")).select(
        F.make_date((F.col("_now") / 12).cast("int"), F.col("_now") % 12 + 1, F.lit(1)).alias("month"),
        F.when(F.col("_now") == F.col("_m"), F.col("_from")).otherwise(F.col("_to")).alias("_from"),
        "_to",
        "_n",
    )
    label = lambda b: F.when(F.col(b).isNotNull(), range_label(b, width))
    return (
        monthly.where("_from IS NOT NULL OR _to IS NOT NULL")
        .groupBy("month", label("_from").alias("from_range"), label("_to").alias("to_range"))
        .agg(F.sum("_n").alias("accounts"))
    )


def scores_of_paths(reports: DataFrame, paths: DataFrame) -> DataFrame:
    """Readable scores (``source_path``, ``score``) of the lines of the files in ``paths``."""
    lines = data_lines(reports).join(paths, "source_path", "left_semi")
    return lines.select("source_path", F.explode(F.col(DELPHI)).alias("element")).select(
        "source_path", to_double(F.col("element.score")).alias("score")
    )


def run_score_trend_by_month(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return score_trend_by_month(t.reports, t.landed_files)


def run_score_ranges_by_month(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return score_ranges_by_month(t.reports, t.landed_files)


def run_score_range_moves(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return score_range_moves(t.reports, t.landed_files)


# Each account's latest file as known at the end of each month.
_LATEST_BY_MONTH = f"""
WITH files AS (
  SELECT path, {sql.parent('path')} AS account_key, {sql.number('path')} AS report_number,
         year(modified_at) * 12 + month(modified_at) - 1 AS m
  FROM landed_files WHERE path LIKE 'reports/%' AND {sql.is_json('path')}
), months AS (
  SELECT unnest(range(min(m), max(m) + 1)) AS m FROM files
), as_of AS (
  SELECT months.m, f.account_key, f.path
  FROM months JOIN files f ON f.m <= months.m
  QUALIFY row_number() OVER (PARTITION BY months.m, f.account_key
                             ORDER BY f.report_number IS NULL, f.report_number DESC, f.path) = 1
)
SELECT * FROM as_of
"""

SCORE_TREND_BY_MONTH_SQL = f"""
WITH stats AS (
  SELECT source_path, sum(score) AS s, count(score) AS n
  FROM ({sql.lines_scores(sql.REPORT_LINES)}) GROUP BY source_path
)
SELECT printf('%04d-%02d', (a.m // 12)::INTEGER, (a.m % 12 + 1)::INTEGER) AS month,
       count(*)::BIGINT AS accounts, coalesce(sum(stats.n), 0)::BIGINT AS scores,
       sum(stats.s) / nullif(sum(stats.n), 0) AS avg_score
FROM ({_LATEST_BY_MONTH}) a LEFT JOIN stats ON a.path = stats.source_path
GROUP BY a.m
"""

SCORE_RANGES_BY_MONTH_SQL = sql.dense_histogram(
    sql.lines_scores(f"""
SELECT make_date((a.m // 12)::INTEGER, (a.m % 12 + 1)::INTEGER, 1) AS month, l.report, l.is_malformed
FROM ({_LATEST_BY_MONTH}) a JOIN ({sql.REPORT_LINES}) l ON a.path = l.source_path
"""),
    50,
    ("month",),
)

SCORE_RANGE_MOVES_SQL = f"""
WITH means AS (
  SELECT source_path, avg(score) AS score FROM ({sql.lines_scores(sql.REPORT_LINES)}) GROUP BY source_path
), ranged AS (
  SELECT a.m, a.account_key, {sql.range_index('score', 50)} AS b
  FROM ({_LATEST_BY_MONTH}) a LEFT JOIN means ON a.path = means.source_path
), moves AS (
  SELECT m, lag(b) OVER (PARTITION BY account_key ORDER BY m) AS f, b AS t FROM ranged
)
SELECT make_date((m // 12)::INTEGER, (m % 12 + 1)::INTEGER, 1) AS month,
       {sql.range_label('f', 50)} AS from_range, {sql.range_label('t', 50)} AS to_range, count(*) AS accounts
FROM moves WHERE f IS NOT NULL OR t IS NOT NULL GROUP BY ALL
"""
