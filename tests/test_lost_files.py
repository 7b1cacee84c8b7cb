"""Files and values that must survive: late merges, equal landing times, extreme scores, missing averages."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from scorewise.functions.ranges import range_index
from scorewise.operators.histogram import dense_from_counts
from scorewise.plans import job
from scorewise.plans.incremental import IncrementalInsights
from scorewise.plans.upsert import LatestFileTable
from scorewise.sources.tables import Tables

from builders import Tree, report_doc

LISTING = "path string, size_bytes long, modified_at timestamp_ntz"


def test_a_file_merged_after_compaction_for_a_covered_day_counts(spark, scratch):
    day = dt.datetime(2019, 3, 1, 9)
    table = LatestFileTable(spark, os.path.join(scratch, "latest"))
    table.merge_day(spark.createDataFrame([("reports/d/u/1.json", 1, day)], LISTING), day.date())
    table.compact()
    table.merge_day(spark.createDataFrame([("reports/d/u/1.json", 1, day), ("reports/d/u/2.json", 1, day)], LISTING), day.date())
    assert [r.source_path for r in table.read().collect()] == ["reports/d/u/2.json"]


def test_a_file_landing_at_the_same_instant_with_a_smaller_path_is_taken(spark, scratch):
    tree = Tree()
    tree.add("reports/d/b/1.json", [report_doc("b", ["300"])])
    first = tree.tables(spark)
    os.makedirs(out := os.path.join(scratch, "out"))
    insights = IncrementalInsights(spark, os.path.join(scratch, "state"), out)
    insights.run(first)
    tree.add("reports/d/a/1.json", [report_doc("a", ["500"])])
    both = tree.tables(spark)
    at = first.landed_files.first().modified_at
    insights.run(Tables(both.accounts, both.reports, both.landed_files.withColumn("modified_at", F.lit(at))))
    average = job.read_insights(spark, out).where("result = 'average_score'").first()
    assert average.value == 400.0


def test_one_pass_over_new_lines_keeps_only_the_scores_of_outranked_files(spark, scratch):
    tree = Tree()
    tree.add("reports/d/a/1.json", [report_doc("a", ["300"])])
    tree.add("reports/d/a/2.json", [report_doc("a", ["500"])])
    os.makedirs(out := os.path.join(scratch, "out"))
    run = IncrementalInsights(spark, os.path.join(scratch, "state"), out).run(tree.tables(spark))
    lines = spark.read.parquet(os.path.join(scratch, "state", "new_lines", f"run={run}"))
    assert sorted((r.scores[0], r.source_path, r.user_uuid) for r in lines.collect()) == [(300.0, None, None), (500.0, "reports/d/a/2.json", "a")]
    assert job.read_insights(spark, out).where("result = 'average_score'").first().value == 400.0


def test_an_average_without_scores_is_a_null_row(spark, scratch):
    tree = Tree()
    tree.add("reports/d/a/1.json", [report_doc("a", ["none"])])
    os.makedirs(out := os.path.join(scratch, "out"))
    job.run_over_tables(tree.tables(spark), out)
    assert [r.value for r in job.read_insights(spark, out).where("result = 'average_score'").collect()] == [None]


def test_extreme_scores_have_a_range_or_none(spark):
    scores = spark.createDataFrame([(-1e300,), (1e300,), (1e12,), (-49.0,), (float("nan"),), (None,)], "s double")
    assert [r[0] for r in scores.select(range_index("s", 50)).collect()] == [None, None, 19999999999, 0, None, None]


def test_a_gap_longer_than_an_array_can_hold_is_generated_in_blocks(spark):
    counts = spark.createDataFrame([(0, 1), (20_000_000_000, 2)], "range_index long, number_of_elements long")
    assert len(dense_from_counts(counts, 50).limit(3).collect()) == 3
