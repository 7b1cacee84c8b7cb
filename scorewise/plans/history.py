"""What accounts were, and when: dated periods from repeated exports.

Every export of an account carries its state at ``updated_timestamp``. Put in
order, the exports give a history of employment status and bank, and scores
can be compared before and after a change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorewise.functions.numbers import to_double
from scorewise.functions.paths import is_data_file
from scorewise.functions.times import from_epoch_millis
from scorewise.plans import sql_text as sql
from scorewise.plans.insights import NOT_DEFINED
from scorewise.plans.reports import DELPHI, data_lines
from scorewise.sources.tables import load_tables


def _marked(rows: DataFrame, time: str, *values: str) -> DataFrame:
    """``rows`` with ``_begins``: whether ``values`` differ from the account's row before."""
    before = F.lag(F.struct(*values)).over(Window.partitionBy("uuid").orderBy(time))
    return rows.withColumn("_begins", ~F.struct(*values).eqNullSafe(before))


def account_history(accounts: DataFrame) -> DataFrame:
    """One row per account and period of unchanged employment status and bank.

    Columns: uuid, valid_from, valid_to (null for the current period),
    employment_status, bank_name, documents. Of several documents with one
    update time, that with the greatest path decides, then the greatest values.
    """
    documents = accounts.where(
        is_data_file("source_path") & F.col("corrupt_record").isNull() & F.col("uuid").isNotNull() & F.col("updated_timestamp").isNotNull()
    )
    user = F.col("account.user")
    deciding = F.max(F.struct("source_path", user["employment_status"].alias("employment_status"), user["bank_name"].alias("bank_name")))
    states = (
        documents.groupBy("uuid", "updated_timestamp")
        .agg(deciding.alias("_state"), F.count(F.lit(1)).alias("_n"))
        .select("uuid", "updated_timestamp", "_state.employment_status", "_state.bank_name", "_n")
    )
    by_time = Window.partitionBy("uuid").orderBy("updated_timestamp")
    numbered = _marked(states, "updated_timestamp", "employment_status", "bank_name").withColumn("_period", F.count_if("_begins").over(by_time))
    periods = numbered.groupBy("uuid", "_period").agg(
        F.min("updated_timestamp").alias("_from"),
        F.min("employment_status").alias("employment_status"),
        F.min("bank_name").alias("bank_name"),
        F.sum("_n").alias("documents"),
    )
    following = F.lead("_from").over(Window.partitionBy("uuid").orderBy("_from"))
    return periods.withColumn("_to", following).select(
        "uuid",
        from_epoch_millis("_from").alias("valid_from"),
        from_epoch_millis("_to").alias("valid_to"),
        "employment_status",
        "bank_name",
        "documents",
    )


def score_after_status_change(accounts: DataFrame, reports: DataFrame) -> DataFrame:
    """Mean scores before and after a change of employment status, per kind of change.

    A score belongs to the period in which its file landed. ``compared`` counts
    changes with scores on both sides; only they enter the means, each with the
    same weight. Scores are summed per account and landing time before the join.
    """
    by_time = Window.partitionBy("uuid").orderBy("valid_from")
    states = account_history(accounts).select("uuid", "valid_from", F.coalesce("employment_status", F.lit(NOT_DEFINED)).alias("status"))
    periods = _marked(states, "valid_from", "status").where("_begins").withColumn("valid_to", F.lead("valid_from").over(by_time))
    scores = (
        data_lines(reports)
        .where(F.col("user_uuid").isNotNull())
        .select("user_uuid", "file_modified_at", F.explode(F.col(DELPHI)).alias("element"))
        .select("user_uuid", "file_modified_at", to_double(F.col("element.score")).alias("score"))
        .groupBy("user_uuid", "file_modified_at")
        .agg(F.sum("score").alias("_s"), F.count("score").alias("_n"))
    )
    landed = F.col("file_modified_at")
    inside = (F.col("uuid") == F.col("user_uuid")) & (landed >= F.col("valid_from")) & (F.col("valid_to").isNull() | (landed < F.col("valid_to")))
    total = F.sum("_n")
    scored = periods.join(scores, inside, "left").groupBy("uuid", "valid_from", "status").agg(F.when(total > 0, F.sum("_s") / total).alias("mean"))
    changes = scored.select(
        F.lag("status").over(by_time).alias("from_status"), F.col("status").alias("to_status"), F.lag("mean").over(by_time).alias("before"), F.col("mean").alias("after")
    ).where(F.col("from_status").isNotNull())
    both = F.col("before").isNotNull() & F.col("after").isNotNull()
    return changes.groupBy("from_status", "to_status").agg(
        F.count(F.lit(1)).alias("changes"),
        F.count_if(both).alias("compared"),
        F.avg(F.when(both, F.col("before"))).alias("avg_before"),
        F.avg(F.when(both, F.col("after"))).alias("avg_after"),
    )


def run_account_history(spark: SparkSession, root: str) -> DataFrame:
    return account_history(load_tables(spark, root).accounts)


def run_score_after_status_change(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return score_after_status_change(t.accounts, t.reports)


# ------------------------------------------------------ SQL statements

ACCOUNT_HISTORY_SQL = f"""
WITH states AS (
  SELECT uuid, updated_timestamp AS updated, account.user.employment_status AS s, account.user.bank_name AS b,
         count(*) OVER (PARTITION BY uuid, updated_timestamp) AS n
  FROM accounts
  WHERE {sql.is_json('source_path')} AND corrupt_record IS NULL AND uuid IS NOT NULL AND updated_timestamp IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY uuid, updated ORDER BY source_path DESC, s DESC NULLS LAST, b DESC NULLS LAST) = 1
), starts AS (
  SELECT uuid, updated, s, b FROM states
  WINDOW w AS (PARTITION BY uuid ORDER BY updated)
  QUALIFY lag(updated) OVER w IS NULL OR s IS DISTINCT FROM lag(s) OVER w OR b IS DISTINCT FROM lag(b) OVER w
), periods AS (
  SELECT *, lead(updated) OVER (PARTITION BY uuid ORDER BY updated) AS until FROM starts
)
SELECT p.uuid, make_timestamp(p.updated * 1000) AS valid_from, make_timestamp(p.until * 1000) AS valid_to,
       p.s AS employment_status, p.b AS bank_name, sum(d.n)::BIGINT AS documents
FROM periods p JOIN states d ON d.uuid = p.uuid AND d.updated >= p.updated AND (p.until IS NULL OR d.updated < p.until)
GROUP BY ALL
"""

SCORE_AFTER_STATUS_CHANGE_SQL = f"""
WITH states AS (
  SELECT uuid, valid_from, coalesce(employment_status, 'N/D') AS status FROM ({ACCOUNT_HISTORY_SQL})
), starts AS (
  SELECT * FROM states QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY uuid ORDER BY valid_from)
), periods AS (
  SELECT *, lead(valid_from) OVER (PARTITION BY uuid ORDER BY valid_from) AS valid_to FROM starts
), scored AS (
  SELECT p.uuid, p.valid_from, p.status, avg(s.score) AS mean
  FROM periods p LEFT JOIN ({sql.lines_scores(sql.REPORT_LINES)}) s
    ON s.user_uuid = p.uuid AND s.landed_at >= p.valid_from AND (p.valid_to IS NULL OR s.landed_at < p.valid_to)
  GROUP BY ALL
), changes AS (
  SELECT lag(status) OVER w AS from_status, status AS to_status, lag(mean) OVER w AS before, mean AS after
  FROM scored WINDOW w AS (PARTITION BY uuid ORDER BY valid_from)
)
SELECT from_status, to_status, count(*) AS changes, count(before + after) AS compared,
       avg(before) FILTER (WHERE after IS NOT NULL) AS avg_before, avg(after) FILTER (WHERE before IS NOT NULL) AS avg_after
FROM changes WHERE from_status IS NOT NULL GROUP BY ALL
"""
