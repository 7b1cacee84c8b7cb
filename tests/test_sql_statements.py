"""Every analysis with a SQL statement, against DuckDB on generated tables.

The statements live beside the analyses; here both run over the same Parquet
tables and their rows are compared as multisets (doubles to 1e-9 relative),
along with column names.
"""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from scorewise.plans import files, history, incremental, ingest, insights, job, people, quality, upsert

CASES = {
    "average_score": (insights.run_average_score, insights.AVERAGE_SCORE_SQL),
    "users_by_employment": (insights.run_users_by_employment, insights.USERS_BY_EMPLOYMENT_SQL),
    "users_by_bank": (insights.run_users_by_bank, insights.USERS_BY_BANK_SQL),
    "average_score_latest": (insights.run_average_score_latest, insights.AVERAGE_SCORE_LATEST_SQL),
    "score_ranges_all": (insights.run_score_ranges_all, insights.SCORE_RANGES_ALL_SQL),
    "score_ranges_latest": (insights.run_score_ranges_latest, insights.SCORE_RANGES_LATEST_SQL),
    "score_ranges_latest_width_100": (
        insights.run_score_ranges_latest_width_100, insights.SCORE_RANGES_LATEST_WIDTH_100_SQL,
    ),
    "enriched_bank_data": (insights.run_enriched_bank_data, insights.ENRICHED_BANK_DATA_SQL),
    "enriched_bank_data_all_reports": (
        insights.run_enriched_bank_data_all_reports, insights.ENRICHED_BANK_DATA_ALL_REPORTS_SQL,
    ),
    "average_score_by_employment": (insights.run_average_score_by_employment, insights.AVERAGE_SCORE_BY_EMPLOYMENT_SQL),
    "average_score_by_bank": (insights.run_average_score_by_bank, insights.AVERAGE_SCORE_BY_BANK_SQL),
    "score_ranges_by_bank": (insights.run_score_ranges_by_bank, insights.SCORE_RANGES_BY_BANK_SQL),
    "score_ranges_by_employment": (insights.run_score_ranges_by_employment, insights.SCORE_RANGES_BY_EMPLOYMENT_SQL),
    "bank_balance_summary": (insights.run_bank_balance_summary, insights.BANK_BALANCE_SUMMARY_SQL),
    "average_score_per_account": (insights.run_average_score_per_account, insights.AVERAGE_SCORE_PER_ACCOUNT_SQL),
    "score_change_per_account": (insights.run_score_change_per_account, insights.SCORE_CHANGE_PER_ACCOUNT_SQL),
    "score_trend_by_month": (insights.run_score_trend_by_month, insights.SCORE_TREND_BY_MONTH_SQL),
    "score_ranges_by_month": (insights.run_score_ranges_by_month, insights.SCORE_RANGES_BY_MONTH_SQL),
    "score_range_moves": (insights.run_score_range_moves, insights.SCORE_RANGE_MOVES_SQL),
    "account_history": (history.run_account_history, history.ACCOUNT_HISTORY_SQL),
    "score_after_status_change": (history.run_score_after_status_change, history.SCORE_AFTER_STATUS_CHANGE_SQL),
    "score_standing": (people.run_score_standing, people.SCORE_STANDING_SQL),
    "linked_accounts": (people.run_linked_accounts, people.LINKED_ACCOUNTS_SQL),
    "landing_reconciliation": (files.run_landing_reconciliation, files.LANDING_RECONCILIATION_SQL),
    "file_manifest": (files.run_file_manifest, files.FILE_MANIFEST_SQL),
    "ignored_files": (files.run_ignored_files, files.IGNORED_FILES_SQL),
    "latest_report_files": (files.run_latest_report_files, files.LATEST_REPORT_FILES_SQL),
    "latest_report_rows": (files.run_latest_report_rows, files.LATEST_REPORT_ROWS_SQL),
    "report_scores": (files.run_report_scores, files.REPORT_SCORES_SQL),
    "malformed_report_lines": (ingest.run_malformed_report_lines_quarantine, quality.MALFORMED_REPORT_LINES_SQL),
    "report_field_issues": (quality.run_report_field_issues, quality.REPORT_FIELD_ISSUES_SQL),
    "misfiled_reports": (quality.run_misfiled_reports, quality.MISFILED_REPORTS_SQL),
    "duplicate_account_documents": (quality.run_duplicate_account_documents, quality.DUPLICATE_ACCOUNT_DOCUMENTS_SQL),
    "orphan_reports": (quality.run_orphan_reports, quality.ORPHAN_REPORTS_SQL),
    "accounts_without_reports": (quality.run_accounts_without_reports, quality.ACCOUNTS_WITHOUT_REPORTS_SQL),
    "late_report_files": (quality.run_late_report_files, quality.LATE_REPORT_FILES_SQL),
    "report_history_summary": (quality.run_report_history_summary, quality.REPORT_HISTORY_SUMMARY_SQL),
    "spelling_variants": (quality.run_spelling_variants, quality.SPELLING_VARIANTS_SQL),
    "report_cadence_per_account": (quality.run_report_cadence_per_account, quality.REPORT_CADENCE_PER_ACCOUNT_SQL),
    "accounts_ingest": (ingest.run_accounts_ingest, ingest.ACCOUNTS_INGEST_SQL),
    "reports_ingest": (ingest.run_reports_ingest, ingest.REPORTS_INGEST_SQL),
    "latest_reports_upsert": (upsert.run_latest_reports_upsert, upsert.LATEST_REPORTS_UPSERT_SQL),
    "insights_job": (job.run_insights_job, job.INSIGHTS_JOB_SQL),
    "incremental_insights_job": (incremental.run_incremental_insights_job, job.INSIGHTS_JOB_SQL),
}

SLOW = {"incremental_insights_job", "latest_reports_upsert"}


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else float(f"{v:.12g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _rows(records):
    return sorted((tuple(_norm(x) for x in r) for r in records), key=repr)


def compare(spark, folder: str, name: str) -> None:
    run, statement = CASES[name]
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for table in ("accounts", "reports", "landed_files"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    expected = con.execute(statement).fetchall()
    columns = [d[0] for d in con.description]
    got = run(spark, folder)
    assert got.columns == columns
    assert _rows(got.collect()) == _rows(expected)


@pytest.mark.parametrize("name", sorted(CASES))
def test_against_duckdb_sf001(spark, data_dir, name):
    compare(spark, os.path.join(data_dir, "sf0.01"), name)


@pytest.mark.parametrize("name", sorted(set(CASES) - SLOW))
def test_against_duckdb_odd_rows(spark, data_dir, name):
    compare(spark, os.path.join(data_dir, "odd"), name)
