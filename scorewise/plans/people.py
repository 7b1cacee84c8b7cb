"""Questions about account holders: how their score stands, and which accounts are one person's."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewise.functions.numbers import to_double
from scorewise.functions.paths import is_data_file, parent_folder
from scorewise.operators.components import connected_components
from scorewise.operators.standing import counts_below
from scorewise.plans import sql_text as sql
from scorewise.plans.history import ACCOUNT_HISTORY_SQL, account_history
from scorewise.plans.insights import NOT_DEFINED
from scorewise.plans.reports import DELPHI, latest_report_files
from scorewise.sources.tables import load_tables


def _share(below: str, total: str) -> Column:
    """``below`` as a share of all others; 0 for a row without others."""
    return F.when(F.col(total) > 1, F.col(below) / (F.col(total) - 1)).otherwise(F.lit(0.0))


def score_standing(accounts: DataFrame, reports: DataFrame, landed_files: DataFrame) -> DataFrame:
    """Per account key with a latest score, the share of others that score lower.

    The score is the mean of the readable scores in the key's latest file.
    Others are all keys for ``share_below``, and those of the same current
    employment status for ``peer_share_below``. Equal scores get equal shares.
    """
    latest = latest_report_files(landed_files).select("source_path")
    scores = (
        reports.join(latest, "source_path", "left_semi")
        .select(parent_folder("source_path").alias("account_key"), F.explode(F.col(DELPHI)).alias("element"))
        .groupBy("account_key")
        .agg(F.avg(to_double(F.col("element.score"))).alias("score"))
        .where(F.col("score").isNotNull())
    )
    current = account_history(accounts).where(F.col("valid_to").isNull()).select(F.col("uuid").alias("account_key"), "employment_status")
    scored = scores.join(current, "account_key", "left").withColumn(
        "employment_status", F.coalesce("employment_status", F.lit(NOT_DEFINED))
    )
    everyone = counts_below(scored, "score").withColumnsRenamed({"below": "_below", "total": "_total"})
    peers = counts_below(scored, "score", ["employment_status"])
    return (
        scored.join(everyone, "score")
        .join(peers, ["employment_status", "score"])
        .select(
            "account_key", "score", "employment_status",
            _share("_below", "_total").alias("share_below"), _share("below", "total").alias("peer_share_below"),
        )
    )


def linked_accounts(accounts: DataFrame) -> DataFrame:
    """Groups of accounts that share an email address, directly or through others.

    One row per uuid: ``group_id`` (the group's smallest uuid) and
    ``group_size``. Addresses compare in lower case without spaces at their
    ends; every export of an account counts. Each address links its accounts
    to the smallest of them, so an address on many accounts costs one link each.
    """
    documents = accounts.where(is_data_file("source_path") & F.col("uuid").isNotNull())
    uuids = documents.select("uuid").distinct()
    held = (
        documents.select("uuid", F.explode("account.emails.address").alias("address"))
        .select("uuid", F.lower(F.trim("address")).alias("address"))
        .where(F.col("address") != "")
        .distinct()
    )
    first = held.groupBy("address").agg(F.min("uuid").alias("first"), F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    links = held.join(first, "address").select(F.col("uuid").alias("a"), F.col("first").alias("b"))
    roots = connected_components(links).withColumnRenamed("node", "uuid")
    grouped = uuids.join(roots, "uuid", "left").select("uuid", F.coalesce("root", "uuid").alias("group_id"))
    sizes = grouped.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return grouped.join(sizes, "group_id").select("uuid", "group_id", "group_size")


def run_score_standing(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    return score_standing(t.accounts, t.reports, t.landed_files)


def run_linked_accounts(spark: SparkSession, root: str) -> DataFrame:
    return linked_accounts(load_tables(spark, root).accounts)


# ------------------------------------------------------ SQL statements

SCORE_STANDING_SQL = f"""
WITH scores AS (
  SELECT account_key, avg(score) AS score FROM ({sql.lines_scores(sql.REPORT_LINES)})
  WHERE source_path IN (SELECT source_path FROM ({sql.LATEST_FILES}))
  GROUP BY account_key HAVING avg(score) IS NOT NULL
), scored AS (
  SELECT s.account_key, s.score, coalesce(h.employment_status, 'N/D') AS employment_status
  FROM scores s LEFT JOIN ({ACCOUNT_HISTORY_SQL}) h ON h.uuid = s.account_key AND h.valid_to IS NULL
)
SELECT *, percent_rank() OVER (ORDER BY score) AS share_below,
       percent_rank() OVER (PARTITION BY employment_status ORDER BY score) AS peer_share_below
FROM scored
"""

LINKED_ACCOUNTS_SQL = f"""
WITH RECURSIVE documents AS (
  SELECT uuid, account.emails AS emails FROM accounts WHERE {sql.is_json('source_path')} AND uuid IS NOT NULL
), held AS (
  SELECT DISTINCT uuid, lower(trim(e.address)) AS address
  FROM (SELECT uuid, unnest(emails) AS e FROM documents) WHERE trim(e.address) <> ''
), links AS (
  SELECT DISTINCT a.uuid AS a, b.uuid AS b FROM held a JOIN held b USING (address) WHERE a.uuid <> b.uuid
), reached AS (
  SELECT DISTINCT uuid, uuid AS other FROM documents
  UNION
  SELECT r.uuid, l.b FROM reached r JOIN links l ON l.a = r.other
)
SELECT uuid, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY uuid
"""
