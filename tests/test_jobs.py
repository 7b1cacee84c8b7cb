"""The batch job over JSON trees, CSV results, upserts and incremental runs."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from builders import Tree, account_doc, small_fixture, report_doc, rows
from scorewise.operators.diff import diff_counts, diff_rows
from scorewise.plans import incremental, insights, job, upsert
from scorewise.plans.reports import latest_report_files
from scorewise.sources.json_tree import list_landed_files, read_accounts, read_reports
from scorewise.sources.tables import Tables


def _tree_with_noise() -> Tree:
    t = small_fixture()
    t.add("reports/2019-01-05/a/8.JSON", [report_doc("a", ["999"])])
    t.add_other("reports/2019-01-05/a/.8.json.crc", 12)
    t.add_other("reports/2019-01-05/a/9.json.tmp", 40)
    t.add("reports/2019-01-05/c/1.json", ['{"user_uuid": "c", "rep'])  # deliberately malformed
    return t


def test_json_tree_reader_matches_stored_shape(spark, scratch):
    t = _tree_with_noise()
    t.write(scratch)
    reports = read_reports(spark, os.path.join(scratch, "reports"))
    accounts = read_accounts(spark, os.path.join(scratch, "accounts"))
    listing = list_landed_files(spark, os.path.join(scratch, "accounts"), os.path.join(scratch, "reports"))
    stored = t.tables(spark)
    assert sorted(reports.columns) == sorted(stored.reports.columns)
    assert rows(reports.select("source_path", "user_uuid", "corrupt_record")) == rows(
        stored.reports.where(F.col("source_path").endswith(".json")).select("source_path", "user_uuid", "corrupt_record")
    )
    assert rows(reports.select("source_path", "file_modified_at")) == rows(
        stored.reports.where(F.col("source_path").endswith(".json")).select("source_path", "file_modified_at")
    )
    assert rows(accounts.select("uuid", "source_path")) == rows(stored.accounts.select("uuid", "source_path"))
    paths = {r.path for r in listing.collect()}
    assert "reports/2019-01-05/a/9.json.tmp" in paths and "reports/2019-01-05/a/8.JSON" in paths
    tables = Tables(accounts=accounts, reports=reports, landed_files=listing)
    assert insights.average_score(tables.reports).first().avg_score == 153.85714285714286
    assert [r.source_path.rsplit("/", 1)[1] for r in latest_report_files(listing).orderBy("account_key").collect()] == [
        "6.json", "7.json", "1.json",
    ]


def test_job_writes_four_folders_and_reruns_in_place(spark, scratch):
    t = _tree_with_noise()
    t.write(os.path.join(scratch, "in"))
    out = os.path.join(scratch, "out")
    os.makedirs(out)
    keep = os.path.join(out, "notes.txt")
    with open(keep, "w") as fh:
        fh.write("kept")
    args = (spark, os.path.join(scratch, "in", "accounts"), os.path.join(scratch, "in", "reports"), out)
    job.insights_job(*args)
    first = rows(job.read_insights(spark, out))
    job.insights_job(*args)
    assert rows(job.read_insights(spark, out)) == first
    assert open(keep).read() == "kept"
    assert sorted(n for n in os.listdir(out) if n.endswith(".csv")) == ["1.csv", "2.csv", "3.csv", "4.csv"]
    ranges_file = [f for f in os.listdir(os.path.join(out, "3.csv")) if f.startswith("part-")]
    assert len(ranges_file) == 1
    lines = open(os.path.join(out, "3.csv", ranges_file[0])).read().splitlines()
    assert lines[0] == "score_range,number_of_elements"
    assert lines[1:] == [
        "[0-50],0", "[51-100],0", "[101-150],0", "[151-200],1", "[201-250],0", "[251-300],0", "[301-350],0",
        "[351-400],0", "[401-450],0", "[451-500],1",
    ]
    by_result = {}
    for r in first:
        by_result.setdefault(r[0], []).append(r)
    assert by_result["average_score"] == [("average_score", None, None, None, None, None, 153.85714285714286)]
    assert sorted((r[1], r[5]) for r in by_result["users_by_employment"]) == [("FT_EMPLOYED", 2), ("STUDENT", 1)]


def test_job_stops_before_writing_when_a_folder_is_missing(spark, scratch):
    small_fixture().write(os.path.join(scratch, "in"))
    with pytest.raises(FileNotFoundError):
        job.insights_job(spark, os.path.join(scratch, "in", "accounts"), os.path.join(scratch, "in", "reports"),
                         os.path.join(scratch, "missing"))
    assert not os.path.exists(os.path.join(scratch, "missing"))


def test_csv_round_trip_keeps_empty_text_padding_and_nulls(spark, scratch):
    t = Tree()
    for i, (status, bank) in enumerate([("", "BANK "), (None, None), ('A "quoted", name', "B\nC")]):
        t.add(f"accounts/d/u{i}.json", [account_doc(f"u{i}", status, bank)])
        t.add(f"reports/d/u{i}/1.json", [report_doc(f"u{i}", ["1"], "1", "1e7")])
    tb = t.tables(spark)
    out = os.path.join(scratch, "out")
    os.makedirs(out)
    job.run_over_tables(tb, out)
    back = job.read_insights(spark, out).where("result = 'enriched_bank_data'")
    expected = insights.enriched_bank_data(tb.accounts, tb.reports, tb.landed_files)
    assert rows(back.select("user_uuid", "employment_status", "bank_name", F.col("n").cast("int"), "value")) == rows(expected)


def test_table_diff_counts_repeats(spark):
    left = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (None, "c")], "x int, y string")
    right = spark.createDataFrame([(1, "a"), (3, "d"), (None, "c")], "x int, y string")
    got = diff_counts(left, right).first()
    assert (got.left_rows, got.right_rows, got.left_only, got.right_only) == (4, 3, 2, 1)
    assert rows(diff_rows(left, right)) == [("left_only", 1, "a"), ("left_only", 2, "b"), ("right_only", 3, "d")]


def test_upsert_day_by_day_equals_backfill_and_is_idempotent(spark, scratch):
    t = Tree()
    t.add("reports/d1/a/5.json", [report_doc("a", ["1"])], minutes=0)
    t.add("reports/d2/a/3.json", [report_doc("a", ["1"])], minutes=60 * 24)  # lands late, ranks lower
    t.add("reports/d3/a/6.json", [], minutes=60 * 48)
    t.add("reports/d3/b/x.json", [report_doc("b", ["1"])], minutes=60 * 48)
    t.add("reports/d4/b/2.json", [report_doc("b", ["1"])], minutes=60 * 72)
    t.add("reports/d4/c/1.json", [report_doc("c", ["1"])], minutes=60 * 72)
    t.add("reports/d5/c/1.json", [report_doc("c", ["1"])], minutes=60 * 96)
    listing = t.tables(spark).landed_files
    days = [dt.date(2019, 1, 1) + dt.timedelta(days=i) for i in range(5)]
    daily = upsert.LatestFileTable(spark, os.path.join(scratch, "daily"))
    for day in days:
        daily.merge_day(listing, day)
    before = rows(daily.read())
    daily.merge_day(listing, days[1])
    daily.merge_day(listing, days[3])
    assert rows(daily.read()) == before
    bulk = upsert.LatestFileTable(spark, os.path.join(scratch, "bulk"))
    bulk.backfill(listing)
    assert rows(bulk.log()) == rows(daily.log())
    assert rows(bulk.read().drop("landed_at")) == rows(latest_report_files(listing))
    assert [r.source_path for r in bulk.read().orderBy("account_key").collect()] == [
        "reports/d3/a/6.json", "reports/d4/b/2.json", "reports/d4/c/1.json",
    ]


def test_incremental_runs_equal_one_batch_run_and_survive_a_crash(spark, scratch):
    t = _tree_with_noise()
    t.add("reports/2019-01-01/a/9.json", [report_doc("a", ["300"], "4", "4")], minutes=-5)  # lands first, ranks top
    t.add("reports/2019-01-09/b/3.json", [report_doc("b", ["20"], "1", "1")], minutes=600)  # lands last, ranks low
    tb = t.tables(spark)
    out_batch = os.path.join(scratch, "batch")
    os.makedirs(out_batch)
    job.run_over_tables(tb, out_batch)
    expected = rows(job.read_insights(spark, out_batch))

    out = os.path.join(scratch, "inc-out")
    os.makedirs(out)
    inc = incremental.IncrementalInsights(spark, os.path.join(scratch, "state"), out)
    inc.run(tb, until=dt.datetime(2019, 1, 1, 8, 2))
    inc.run(tb, until=dt.datetime(2019, 1, 1, 8, 4))
    # A run that died after writing part of its state: its folders must be ignored and replaced.
    inc.spark.createDataFrame([("zz", "X", "Y")], "uuid string, employment_status string, bank_name string").write.parquet(
        os.path.join(scratch, "state", "accounts", "run=3")
    )
    restarted = incremental.IncrementalInsights(spark, os.path.join(scratch, "state"), out)
    assert restarted.committed_run() == 2
    restarted.run(tb)
    restarted.run(tb)
    assert rows(job.read_insights(spark, out)) == expected


def test_catch_up_mixes_backfill_and_daily_merges(spark, scratch):
    t = Tree()
    for day in range(10):
        t.add(f"reports/d{day}/a/{10 - day}.json", [report_doc("a", ["1"])], minutes=60 * 24 * day)
        t.add(f"reports/d{day}/b/{day}.json", [report_doc("b", ["1"])], minutes=60 * 24 * day)
    listing = t.tables(spark).landed_files
    mixed = upsert.LatestFileTable(spark, os.path.join(scratch, "mixed"))
    upsert.catch_up(mixed, listing, daily_tail=4)
    bulk = upsert.LatestFileTable(spark, os.path.join(scratch, "bulk"))
    bulk.backfill(listing)
    assert rows(mixed.log()) == rows(bulk.log())
    assert [r.source_path for r in mixed.read().orderBy("account_key").collect()] == [
        "reports/d0/a/10.json", "reports/d9/b/9.json",
    ]


def test_csv_reload_with_inferred_types_is_an_exact_round_trip(spark, scratch):
    from scorewise.plans.roundtrip import reload_csv

    t = Tree()
    for i, (status, bank, active, balance) in enumerate(
        [("FT_EMPLOYED", "BANK ", "3", "1e7"), ("", 'A "quoted", name', "-2", "-0.5"), ("STUDENT", "B\nC", "1.9", "12.25")]
    ):
        t.add(f"accounts/d/u{i}.json", [account_doc(f"u{i}", status, bank)])
        t.add(f"reports/d/u{i}/1.json", [report_doc(f"u{i}", ["1"], active, balance)])
    tb = t.tables(spark)
    source = insights.enriched_bank_data(tb.accounts, tb.reports, tb.landed_files)
    back = reload_csv(source, os.path.join(scratch, "reload"))
    assert back.dtypes == source.dtypes
    assert rows(back) == rows(source)


def test_compacting_the_latest_file_table_keeps_it_and_later_merges(spark, scratch):
    t = Tree()
    for day in range(6):
        t.add(f"reports/d{day}/a/{day % 3}.json", [report_doc("a", ["1"])], minutes=60 * 24 * day)
        t.add(f"reports/d{day}/b/{day}.json", [report_doc("b", ["1"])], minutes=60 * 24 * day)
    listing = t.tables(spark).landed_files
    days = [dt.date(2019, 1, 1) + dt.timedelta(days=i) for i in range(6)]
    table = upsert.LatestFileTable(spark, os.path.join(scratch, "t"))
    for day in days[:4]:
        table.merge_day(listing, day)
    before = rows(table.read())
    table.compact()
    table.compact()
    assert rows(table.read()) == before
    assert table.log().count() == 2
    for day in days[4:]:
        table.merge_day(listing, day)
    table.merge_day(listing, days[1])
    assert rows(table.read().drop("landed_at")) == rows(latest_report_files(listing))


def test_daily_merges_compact_the_log_now_and_then(spark, scratch, monkeypatch):
    monkeypatch.setattr(upsert, "MERGES_KEPT", 2)
    t = Tree()
    for day in range(5):
        t.add(f"reports/d{day}/a/{day}.json", [report_doc("a", ["1"])], minutes=60 * 24 * day)
    listing = t.tables(spark).landed_files
    table = upsert.LatestFileTable(spark, os.path.join(scratch, "t"))
    for day in range(5):
        table.merge_day(listing, dt.date(2019, 1, 1) + dt.timedelta(days=day))
    assert table._merges() == (4, [5])
    assert [r.source_path for r in table.read().collect()] == ["reports/d4/a/4.json"]


def test_diff_with_an_earlier_state(spark):
    from scorewise.plans.roundtrip import enriched_before

    t = Tree()
    for uuid in "ab":
        t.add(f"accounts/d/{uuid}.json", [account_doc(uuid, "STUDENT", "B")])
        t.add(f"reports/d0/{uuid}/1.json", [report_doc(uuid, ["1"], "1", "10")])
    t.add("reports/d9/a/2.json", [report_doc("a", ["1"], "2", "20")], minutes=60 * 24 * 9)
    tables = t.tables(spark)
    today = insights.enriched_bank_data(tables.accounts, tables.reports, tables.landed_files)
    assert tuple(diff_counts(today, enriched_before(tables, 3)).first()) == (2, 2, 1, 1)
    assert tuple(diff_counts(today, enriched_before(tables, 0)).first()) == (2, 2, 0, 0)
