"""The four insights on a small invented tree with known answers, and edge cases."""

from __future__ import annotations

import os

import pytest

from builders import Tree, account_doc, small_fixture, report_doc, rows
from scorewise.plans import files, ingest, insights, quality
from scorewise.plans.reports import latest_lines, latest_report_files, score_elements


@pytest.fixture(scope="module")
def ref(spark):
    return small_fixture().tables(spark)


def test_average_over_all_reports(ref):
    assert insights.average_score(ref.reports).first().avg_score == pytest.approx(1077 / 7, abs=0)
    assert insights.average_score(ref.reports).first().avg_score == 153.85714285714286


def test_latest_files(ref):
    got = latest_report_files(ref.landed_files).collect()
    assert sorted(r.source_path.rsplit("/", 1)[1] for r in got) == ["6.json", "7.json"]


def test_users_by_employment(ref):
    got = insights.users_by_employment(ref.accounts)
    assert rows(got) == [("FT_EMPLOYED", 2), ("STUDENT", 1)]
    assert dict(got.dtypes)["number_of_users"] == "bigint"


def test_score_ranges_all_reports(ref):
    got = [(r.score_range, r.number_of_elements) for r in insights.score_ranges_all(ref.reports).collect()]
    assert [n for _, n in got] == [2, 1, 2, 1, 0, 0, 0, 0, 0, 1]
    assert got[0][0] == "[0-50]" and got[-1][0] == "[451-500]"


def test_score_ranges_latest_reports(ref):
    got = [r.number_of_elements for r in insights.score_ranges_latest(ref.reports, ref.landed_files).collect()]
    assert got == [0, 0, 0, 1, 0, 0, 0, 0, 0, 1]


def test_enriched_bank_data(ref):
    got = insights.enriched_bank_data(ref.accounts, ref.reports, ref.landed_files)
    assert rows(got) == [("a", "FT_EMPLOYED", "BANK_1", 1, 398.0), ("b", "FT_EMPLOYED", "BANK_1", 0, 0.0)]
    assert got.dtypes == [
        ("user_uuid", "string"), ("employment_status", "string"), ("bank_name", "string"),
        ("number_of_active_accounts", "int"), ("total_outstanding_balance", "double"),
    ]


# ------------------------------------------------------------- edge cases


def test_score_lists_empty_null_and_two(spark):
    t = Tree()
    t.add("reports/d/a/1.json", [report_doc("a", [])])
    t.add("reports/d/b/1.json", [report_doc("b", None)])
    t.add("reports/d/c/1.json", [report_doc("c", ["2", "3"])])
    t.add("reports/d/e/1.json", [report_doc("e", None, delphi=None)])
    got = score_elements(t.tables(spark).reports)
    assert rows(got.select("account_key", "position", "score")) == [("c", 1, 2.0), ("c", 2, 3.0)]


def test_latest_compares_numbers_and_keeps_every_line(spark):
    t = Tree()
    t.add("reports/d/a/2.json", [report_doc("a", ["1"])])
    t.add("reports/d/a/10.json", [report_doc("a", ["2"]), report_doc("a", ["3"])])
    tb = t.tables(spark)
    got = latest_lines(tb.reports, tb.landed_files)
    assert sorted(r.scores[0] for r in got.collect()) == [2.0, 3.0]


def test_same_name_in_two_day_folders_is_one_key_smallest_path_wins(spark):
    t = Tree()
    t.add("reports/y/a/1.json", [report_doc("a", ["1"])])
    t.add("reports/x/a/1.json", [report_doc("a", ["2"])])
    got = latest_report_files(t.tables(spark).landed_files).collect()
    assert [(r.account_key, r.source_path) for r in got] == [("a", "reports/x/a/1.json")]


def test_unnumbered_names_rank_below_numbered(spark):
    alone = Tree().add("reports/d/a/final.json", [report_doc("a", ["1"])])
    assert latest_report_files(alone.tables(spark).landed_files).first().source_path == "reports/d/a/final.json"
    both = Tree().add("reports/d/a/final.json", [report_doc("a", ["1"])]).add("reports/d/a/1.json", [report_doc("a", ["2"])])
    got = latest_report_files(both.tables(spark).landed_files).first()
    assert (got.source_path, got.report_number) == ("reports/d/a/1.json", 1)


def test_ignored_and_empty_files(spark):
    t = Tree()
    t.add("reports/d/a/1.json", [report_doc("a", ["100"])])
    t.add("reports/d/a/3.JSON", [report_doc("a", ["300"])])
    t.add("reports/d/a/2.json", [])  # an empty newest file hides the older report
    tb = t.tables(spark)
    assert latest_report_files(tb.landed_files).first().source_path == "reports/d/a/2.json"
    assert latest_lines(tb.reports, tb.landed_files).count() == 0
    assert [r.path for r in files.ignored_files(tb.landed_files).collect()] == ["reports/d/a/3.JSON"]
    assert insights.average_score(tb.reports).first().avg_score == 100.0


def test_malformed_latest_file_gives_no_score_and_no_enriched_row(spark):
    t = Tree()
    t.add("accounts/d/a.json", [account_doc("a", "FT_EMPLOYED", "BANK_1")])
    t.add("reports/d/a/1.json", [report_doc("a", ["100"], "1", "10")])
    t.add("reports/d/a/2.json", ['{"user_uuid": "a", "report": {"score_b'])  # deliberately cut short
    tb = t.tables(spark)
    assert insights.score_ranges_latest(tb.reports, tb.landed_files).count() == 0
    assert insights.enriched_bank_data(tb.accounts, tb.reports, tb.landed_files).count() == 0
    assert [r.raw_text for r in quality.malformed_report_lines(tb.reports).collect()] == [
        '{"user_uuid": "a", "report": {"score_b'
    ]


def test_missing_status_label(spark):
    t = Tree()
    for i, status in enumerate([None, "", "N/D", "FT_EMPLOYED", "FT_EMPLOYED "]):
        t.add(f"accounts/d/u{i}.json", [account_doc(f"u{i}", status, "B")])
    got = dict((r.employment_status, r.number_of_users) for r in insights.users_by_employment(t.tables(spark).accounts).collect())
    assert got == {"N/D": 2, "": 1, "FT_EMPLOYED": 1, "FT_EMPLOYED ": 1}


def test_join_keys_unmatched_null_and_duplicate(spark):
    t = Tree()
    t.add("accounts/d/a.json", [account_doc("a", "S1", "B1")])
    t.add("accounts/e/a.json", [account_doc("a", "S2", "B1")])  # re-exported account
    t.add("accounts/d/z.json", [account_doc(None, "S3", "B3")])
    t.add("reports/d/a/1.json", [report_doc("a", ["1"], "1", "1")])
    t.add("reports/d/q/1.json", [report_doc("q", ["1"], "1", "1")])
    t.add("reports/d/n/1.json", [report_doc(None, ["1"], "1", "1")])
    tb = t.tables(spark)
    got = insights.enriched_bank_data(tb.accounts, tb.reports, tb.landed_files)
    assert sorted(r.employment_status for r in got.collect()) == ["S1", "S2"]


def test_case_counts_in_uuid_match(spark):
    t = Tree()
    t.add("accounts/d/a.json", [account_doc("abc", "S1", "B1")])
    t.add("reports/d/abc/1.json", [report_doc("ABC", ["1"], "1", "1")])
    tb = t.tables(spark)
    assert insights.enriched_bank_data(tb.accounts, tb.reports, tb.landed_files).count() == 0
    assert [r.user_uuid for r in quality.misfiled_reports(tb.reports).collect()] == ["ABC"]
    assert [r.user_uuid for r in quality.orphan_reports(tb.reports, tb.accounts).collect()] == ["ABC"]
    assert [r.uuid for r in quality.accounts_without_reports(tb.accounts, tb.reports).collect()] == ["abc"]


def test_late_files(spark):
    t = Tree()
    t.add("reports/d1/a/5.json", [report_doc("a", ["1"])], minutes=0)
    t.add("reports/d2/a/3.json", [report_doc("a", ["1"])], minutes=60 * 24 * 3)
    t.add("reports/d2/a/4.json", [report_doc("a", ["1"])], minutes=60 * 24 * 3 + 1)
    t.add("reports/d2/a/9.json", [report_doc("a", ["1"])], minutes=60 * 24 * 3 + 2)
    t.add("reports/d2/a/8.json", [report_doc("a", ["1"])], minutes=60 * 24 * 3 + 3)
    t.add("reports/d2/a/7.json", [report_doc("a", ["1"])], minutes=60 * 24 * 3 + 3)
    got = quality.late_report_files(t.tables(spark).landed_files)
    assert rows(got.select("path", "newer_number")) == [
        ("reports/d2/a/3.json", 5), ("reports/d2/a/4.json", 5), ("reports/d2/a/7.json", 9), ("reports/d2/a/8.json", 9),
    ]


def test_repartitioning_changes_nothing(spark, ref):
    base = rows(insights.enriched_bank_data(ref.accounts, ref.reports, ref.landed_files))
    spread = rows(
        insights.enriched_bank_data(ref.accounts.repartition(5), ref.reports.repartition(7), ref.landed_files.repartition(3))
    )
    assert base == spread


def test_report_scores_keep_text_and_position(spark):
    t = Tree().add("reports/d/a/1.json", [report_doc("a", [" 577 ", "n/a", None])])
    got = score_elements(t.tables(spark).reports).select("position", "score_text", "score").collect()
    assert [tuple(r) for r in got] == [(1, " 577 ", 577.0), (2, "n/a", None), (3, None, None)]


def test_score_change_between_latest_and_previous_file(spark, ref):
    got = {r.account_key: r for r in insights.score_change_per_account(ref.reports, ref.landed_files).collect()}
    assert (got["a"].latest_score, got["a"].previous_score, got["a"].score_change) == (176.0, 150.0, 26.0)
    assert got["a"].previous_path.endswith("/a/5.json")
    assert (got["b"].previous_path, got["b"].score_change) == (None, None)


def test_spelling_variants_group_case_padding_and_accents(spark):
    t = Tree()
    composed, combining = "CR\u00c9DIT LUMENAIS", "CRE\u0301DIT LUMENAIS"
    banks = ["NORTHMERE BANK", "NORTHMERE BANK", "northmere bank", "NORTHMERE BANK ", composed, combining,
             "SOLO BANK", None, ""]
    for i, bank in enumerate(banks):
        t.add(f"accounts/d/u{i}.json", [account_doc(f"u{i}", "STUDENT" if i % 2 else "student", bank)])
    got = {(r.field, r.name): (r.spellings, r.rows, r.variant_rows) for r in quality.spelling_variants(t.tables(spark).accounts).collect()}
    assert got[("bank_name", "NORTHMERE BANK")] == (3, 4, 2)
    assert got[("bank_name", min(composed, combining))] == (2, 2, 1)
    assert got[("employment_status", "student")] == (2, 9, 4)
    assert len(got) == 3


def test_report_cadence(spark):
    t = Tree()
    t.add("reports/d1/a/1.json", [report_doc("a", ["1"])], minutes=0)
    t.add("reports/d1/a/2.json", [report_doc("a", ["1"])], minutes=60)
    t.add("reports/d3/a/3.json", [], minutes=60 * 50)
    t.add("reports/d3/a/4.json", [report_doc("a", ["1"])], minutes=60 * 52)
    t.add("reports/d1/b/1.json", [report_doc("b", ["1"])], minutes=30)
    got = {r.account_key: r for r in quality.report_cadence_per_account(t.tables(spark).landed_files).collect()}
    assert (got["a"].files, got["a"].mean_gap_hours, got["a"].longest_gap_hours) == (4, 52 / 3, 49.0)
    assert (got["b"].files, got["b"].mean_gap_hours, got["b"].longest_gap_hours) == (1, None, None)


def test_score_trend_by_month_uses_latest_known_at_month_end(spark):
    t = Tree()
    t.add("reports/d/a/1.json", [report_doc("a", ["100"])], minutes=0)
    t.add("reports/d/b/1.json", [report_doc("b", ["300", "400"])], minutes=60 * 24 * 40)
    t.add("reports/d/a/2.json", [report_doc("a", ["200"])], minutes=60 * 24 * 70)
    t.add("reports/d/a/0.json", [report_doc("a", ["900"])], minutes=60 * 24 * 75)  # late, ranks lower
    got = [tuple(r) for r in insights.score_trend_by_month(t.tables(spark).reports, t.tables(spark).landed_files).collect()]
    assert got == [
        ("2019-01", 1, 1, 100.0),
        ("2019-02", 2, 3, 800 / 3),
        ("2019-03", 2, 3, 300.0),
    ]


def test_score_ranges_by_month_fill_months_without_landings(spark):
    t = Tree()
    t.add("reports/d/a/1.json", [report_doc("a", ["20", "120"])], minutes=0)
    t.add("reports/d/a/2.json", [report_doc("a", ["60"])], minutes=60 * 24 * 70)
    tables = t.tables(spark)
    got = insights.score_ranges_by_month(tables.reports, tables.landed_files).collect()
    old = [("[0-50]", 1), ("[51-100]", 0), ("[101-150]", 1)]
    expected = [("2019-01-01", *r) for r in old] + [("2019-02-01", *r) for r in old] + [("2019-03-01", "[0-50]", 0), ("2019-03-01", "[51-100]", 1)]
    assert sorted((str(r[0]), r[1], r[2]) for r in got) == sorted(expected)


def test_typed_reports_have_one_file_for_each_small_month(spark, scratch):
    t = Tree()
    for i in range(40):
        t.add(f"reports/d/a/{i}.json", [report_doc("a", ["100"])], minutes=60 * 24 * (i % 2) * 40)
    output = os.path.join(scratch, "ingested")
    ingest.ingest_reports(t.tables(spark).reports.repartition(8), output)
    typed = ingest.read_typed_reports(spark, output)
    assert typed.count() == 40
    assert len(typed.inputFiles()) == 2
