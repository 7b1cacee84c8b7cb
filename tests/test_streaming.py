"""Streaming jobs fed out of order, stopped and restarted, against batch results."""

from __future__ import annotations

import os

import pytest

from builders import Tree, account_doc, report_doc, rows
from scorewise.plans import insights
from scorewise.plans.reports import latest_lines, latest_report_files
from scorewise.streaming import insights as streams
from scorewise.streaming.feeds import table_stream
from scorewise.streaming.latest import LatestLinesLog, landing_events


def _arrivals() -> list[Tree]:
    """Three landing batches; all content is made up for the test."""
    first, second, third = Tree(), Tree(), Tree()
    first.add("accounts/d1/a.json", [account_doc("a", "FT_EMPLOYED", "BANK_1")])
    first.add("reports/d1/a/2.json", [report_doc("a", ["120"], "1", "10")])
    first.add("reports/d1/a/10.json", [report_doc("a", ["640"], "2", "20"), report_doc("a", ["650", "x"], "2", "21")])
    first.add("reports/d1/b/1.json", [report_doc("b", ["300"], "1", "1")])
    second.add("reports/d2/a/3.json", [report_doc("a", ["10"], "9", "9")])  # lands late, ranks lower
    second.add("reports/d2/b/2.json", [])  # empty newest file: b's older lines leave
    second.add("reports/d2/c/1.json", [report_doc("c", ["700"], "3", "3")])
    second.add("accounts/d2/b.json", [account_doc("b", None, "BANK_2")])
    third.add("accounts/d3/c.json", [account_doc("c", "STUDENT", "BANK_2")])  # account arrives after its report
    third.add("accounts/d3/a.json", [account_doc("a", "PT_EMPLOYED", "BANK_1")])  # re-exported account
    third.add("reports/d3/c/1.json", [report_doc("c", ["800"], "4", "4")])  # same name, other folder
    third.add("reports/d3/b/5.json", [report_doc("b", ["410"], "1", "5"), '{"user_uuid": "b", "re'])
    return [first, second, third]


@pytest.fixture(scope="module")
def staged(spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("landing"))
    batches = [t.tables(spark) for t in _arrivals()]
    everything = Tree()
    for t in _arrivals():
        everything.files.update(t.files)
    return base, batches, everything.tables(spark)


def _run(spark, staged, name, build):
    """Stage batch 1-2, run to completion, stop; stage batch 3 and restart."""
    base, batches, _ = staged
    root = os.path.join(base, name)
    feeds = {"listing": "landed_files", "reports": "reports", "accounts": "accounts"}
    schemas = {k: getattr(batches[0], v).schema for k, v in feeds.items()}

    def stage(i):
        for feed, attr in feeds.items():
            getattr(batches[i], attr).coalesce(1).write.parquet(os.path.join(root, feed, f"batch-{i}"))

    def stream(feed):
        return table_stream(spark, os.path.join(root, feed, "batch-*"), schemas[feed], 1)

    for phase in ([0, 1], [2]):
        for i in phase:
            stage(i)
        query = build(stream, os.path.join(root, "out"), os.path.join(root, "checkpoint"))
        query.awaitTermination()
    return os.path.join(root, "out"), os.path.join(root, "checkpoint")


def test_average_score_stream(spark, staged):
    holder = {}

    def build(stream, out, ckpt):
        holder["job"] = streams.AverageScoreStream(spark, out, ckpt)
        return holder["job"].start(stream("reports"))

    _run(spark, staged, "avg", build)
    assert rows(holder["job"].read()) == rows(insights.average_score(staged[2].reports))


def test_employment_stream(spark, staged):
    holder = {}

    def build(stream, out, ckpt):
        holder["job"] = streams.EmploymentCountStream(spark, out, ckpt)
        return holder["job"].start(stream("accounts"))

    _run(spark, staged, "emp", build)
    assert rows(holder["job"].read()) == rows(insights.users_by_employment(staged[2].accounts))


def test_latest_file_stream(spark, staged):
    holder = {}

    def build(stream, out, ckpt):
        holder["job"] = streams.LatestFileStream(spark, out, ckpt)
        return holder["job"].start(stream("listing"))

    _run(spark, staged, "latest", build)
    got = holder["job"].read()
    assert rows(got) == rows(latest_report_files(staged[2].landed_files))
    assert dict((r.account_key, r.report_number) for r in got.collect()) == {"a": 10, "b": 5, "c": 1}


def test_score_ranges_stream(spark, staged):
    holder = {}

    def build(stream, out, ckpt):
        holder["job"] = streams.ScoreRangesStream(spark, out, ckpt)
        return holder["job"].start(stream("listing"), stream("reports"))

    _run(spark, staged, "ranges", build)
    t = staged[2]
    expected = insights.score_ranges_latest(t.reports, t.landed_files)
    assert [tuple(r) for r in holder["job"].read().collect()] == [tuple(r) for r in expected.collect()]


def test_long_file_numbers_compare_exactly(spark, tmp_path):
    tree = Tree()
    for name, score in (("20190101123456788", "120"), ("20190101123456789", "220"), ("copy", "320")):
        tree.add(f"reports/d/a/{name}.json", [report_doc("a", [score], "1", "1")])
    tables = tree.tables(spark)
    for feed in ("landed_files", "reports"):
        getattr(tables, feed).coalesce(1).write.parquet(f"{tmp_path}/{feed}/batch-0")
    job = streams.ScoreRangesStream(spark, f"{tmp_path}/out", f"{tmp_path}/checkpoint")
    listing, reports = (table_stream(spark, f"{tmp_path}/{feed}/batch-*", getattr(tables, feed).schema) for feed in ("landed_files", "reports"))
    job.start(listing, reports).awaitTermination()
    assert [r.score_range for r in job.read().where("number_of_elements > 0").collect()] == ["[201-250]"]


def test_enriched_stream(spark, staged):
    holder = {}

    def build(stream, out, ckpt):
        holder["job"] = streams.EnrichedBankDataStream(spark, out, ckpt)
        return holder["job"].start(stream("listing"), stream("reports"), stream("accounts"))

    _run(spark, staged, "enriched", build)
    t = staged[2]
    got = rows(holder["job"].read())
    assert got == rows(insights.enriched_bank_data(t.accounts, t.reports, t.landed_files))
    assert sorted(r[0] for r in got) == ["a", "a", "a", "a", "b", "c"]


def test_outranked_lines_leave_the_log(spark, staged, tmp_path):
    """Folding in every batch gives the same rows and keeps no line of an older file."""
    _, batches, everything = staged
    log = LatestLinesLog(spark, str(tmp_path / "log"), compact_every=1)
    for i, t in enumerate([*batches, batches[0]]):  # the first files are listed and read once more
        reports = t.reports if i < len(batches) else t.reports.limit(0)
        accounts = t.accounts if i < len(batches) else t.accounts.limit(0)
        log.write(landing_events(t.landed_files, reports, accounts), i)
    assert rows(log.latest_lines().select("source_path", "is_malformed")) == rows(
        latest_lines(everything.reports, everything.landed_files).select("source_path", "is_malformed")
    )
    kept = {r.source_path for r in log.rows().where("event = 'line'").collect()}
    assert kept == {"reports/d1/a/10.json", "reports/d2/c/1.json", "reports/d3/b/5.json"}


def test_log_stores_each_path_once(spark, staged, tmp_path):
    """Account key and report number are part of the path, in batches and in the folded base alike."""
    _, (first, second, _), _ = staged
    log = LatestLinesLog(spark, str(tmp_path / "log"), compact_every=1)
    log.write(landing_events(first.landed_files, first.reports, first.accounts), 0)
    stored = spark.read.parquet(str(tmp_path / "log" / "batch=0")).columns
    assert "source_path" in stored and not {"account_key", "report_number"} & set(stored)
    log.write(landing_events(second.landed_files, second.reports, second.accounts), 1)
    assert spark.read.parquet(str(tmp_path / "log" / "base=1")).columns == [*stored, "batch"]
    files = log.rows().where("event = 'file'").select("account_key", "report_number")
    assert rows(files) == [("a", 10), ("b", 2), ("c", 1)]


def test_lines_read_before_their_file_is_listed_are_kept(spark, tmp_path):
    tree = Tree()
    tree.add("reports/d/a/1.json", [report_doc("a", ["120"], "1", "1")])
    tree.add("reports/d/a/2.json", [report_doc("a", ["220"], "1", "1")])
    t = tree.tables(spark)
    older = t.landed_files.where("path like '%/1.json'")
    log = LatestLinesLog(spark, str(tmp_path / "log"), compact_every=1)
    log.write(landing_events(older, t.reports), 0)
    log.write(landing_events(older, t.reports.limit(0)), 1)
    assert [r.scores for r in log.latest_lines().collect()] == [[120.0]]
    log.write(landing_events(t.landed_files, t.reports.limit(0)), 2)
    assert [r.scores for r in log.latest_lines().collect()] == [[220.0]]


def test_change_log_compaction_keeps_the_newest_rows_per_key(spark, tmp_path):
    from scorewise.streaming.sinks import ChangeLogSink

    schema = "k string, v string"
    sink = ChangeLogSink(spark, str(tmp_path / "log"), spark.createDataFrame([], schema).schema, ["k"], compact_every=2)
    batches = [[("a", "a0"), ("b", "b0")], [("a", "a1")], [("c", "c2")], [("b", "b3"), ("b", "b3x")], [("a", "a4")]]
    for i, rows in enumerate(batches):
        sink.write(spark.createDataFrame(rows, schema), i)
    assert sorted(tuple(r) for r in sink.read().collect()) == [("a", "a4"), ("b", "b3"), ("b", "b3x"), ("c", "c2")]
    assert sorted(os.listdir(tmp_path / "log")) == ["base=4"]
    sink.write(spark.createDataFrame([("c", "c5")], schema), 5)
    assert sorted(tuple(r) for r in sink.read().collect()) == [("a", "a4"), ("b", "b3"), ("b", "b3x"), ("c", "c5")]
    assert sorted(os.listdir(tmp_path / "log")) == ["base=4", "batch=5"]


def test_streams_over_landed_json_trees(spark, tmp_path):
    from builders import small_fixture

    from scorewise.streaming.feeds import json_account_stream, json_report_stream, landing_listing_stream

    tree = small_fixture()
    first, second = Tree(), Tree()
    for i, (path, value) in enumerate(sorted(tree.files.items())):
        (first if i % 2 else second).files[path] = value
    root = tmp_path / "landing"
    accounts_root, reports_root = str(root / "accounts"), str(root / "reports")
    os.makedirs(accounts_root)
    os.makedirs(reports_root)
    average = streams.AverageScoreStream(spark, str(tmp_path / "avg"), str(tmp_path / "avg-ckpt"), state_partitions=2)
    latest = streams.LatestFileStream(spark, str(tmp_path / "lat"), str(tmp_path / "lat-ckpt"), state_partitions=2)
    employment = streams.EmploymentCountStream(
        spark, str(tmp_path / "emp"), str(tmp_path / "emp-ckpt"), state_partitions=2
    )
    for part in (first, second):
        part.write(str(root))
        for query in (
            average.start(json_report_stream(spark, reports_root)),
            latest.start(landing_listing_stream(spark, reports_root, "reports")),
            employment.start(json_account_stream(spark, accounts_root)),
        ):
            query.awaitTermination()
    assert average.read().first().avg_score == 153.85714285714286
    assert sorted(r.source_path.rsplit("/", 1)[1] for r in latest.read().collect()) == ["6.json", "7.json"]
    assert rows(employment.read()) == [("FT_EMPLOYED", 2), ("STUDENT", 1)]
