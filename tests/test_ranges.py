"""Right-closed score ranges and dense histograms."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from scorewise.functions.ranges import range_index, range_label
from scorewise.operators.histogram import dense_histogram


def _hist(spark, scores, width=50, groups=None):
    if groups is None:
        df = spark.createDataFrame([(None if s is None else float(s),) for s in scores], "score double")
        return [(r.score_range, r.number_of_elements) for r in dense_histogram(df, "score", width).collect()]
    df = spark.createDataFrame(list(zip(groups, scores)), "g string, score double")
    return [(r.g, r.score_range, r.number_of_elements) for r in dense_histogram(df, "score", width, ["g"]).collect()]


def test_edges_are_closed_on_the_right(spark):
    scores = [0.0, 1.0, 50.0, 50.5, 51.0, 100.0, 500.0]
    df = spark.createDataFrame([(s,) for s in scores], "s double").select(range_index(F.col("s"), 50).alias("b"))
    assert [r.b for r in df.collect()] == [0, 0, 0, 1, 1, 1, 9]


def test_first_range_takes_scores_above_minus_width(spark):
    scores = [-1.0, -49.9, -50.0, -100.0]
    df = spark.createDataFrame([(s,) for s in scores], "s double").select(range_index(F.col("s"), 50).alias("b"))
    assert [r.b for r in df.collect()] == [0, 0, None, None]


def test_labels(spark):
    df = spark.createDataFrame([(0,), (1,), (9,)], "b bigint").select(range_label(F.col("b"), 50).alias("l"))
    assert [r.l for r in df.collect()] == ["[0-50]", "[51-100]", "[451-500]"]
    df = spark.createDataFrame([(0,), (3,)], "b bigint").select(range_label(F.col("b"), 100).alias("l"))
    assert [r.l for r in df.collect()] == ["[0-100]", "[301-400]"]


def test_dense_histogram_keeps_empty_ranges_in_order(spark):
    # The small fixture's seven scores, all reports: 1077 / 7 on average.
    got = _hist(spark, [0, 50, 100, 101, 150, 176, 500])
    assert got == [
        ("[0-50]", 2), ("[51-100]", 1), ("[101-150]", 2), ("[151-200]", 1), ("[201-250]", 0),
        ("[251-300]", 0), ("[301-350]", 0), ("[351-400]", 0), ("[401-450]", 0), ("[451-500]", 1),
    ]


def test_histogram_skips_null_nan_infinite_and_low_scores(spark):
    got = _hist(spark, [None, float("nan"), float("inf"), float("-inf"), -100.0, 120.0])
    assert got == [("[0-50]", 0), ("[51-100]", 0), ("[101-150]", 1)]


def test_histogram_of_nothing_is_empty(spark):
    assert _hist(spark, [-100.0]) == []
    assert _hist(spark, []) == []


def test_counts_sum_to_kept_scores(spark):
    scores = [float(x) for x in range(-60, 1700, 7)]
    got = _hist(spark, scores)
    kept = [s for s in scores if s > -50]
    assert sum(n for _, n in got) == len(kept)
    assert len(got) == max(int(-(-s // 50)) - 1 for s in kept) + 1


def test_grouped_histogram_has_own_span_and_null_group(spark):
    got = _hist(spark, [10.0, 120.0, 60.0, 400.0], groups=["a", "a", None, "b"])
    assert [g for g in got if g[0] is None] == [(None, "[0-50]", 0), (None, "[51-100]", 1)]
    assert [g for g in got if g[0] == "a"] == [("a", "[0-50]", 1), ("a", "[51-100]", 0), ("a", "[101-150]", 1)]
    assert len([g for g in got if g[0] == "b"]) == 8


@pytest.mark.parametrize("width", [0, -5, 2.5, True])
def test_width_must_be_a_positive_integer(spark, width):
    with pytest.raises(ValueError):
        range_index(F.col("x"), width)
