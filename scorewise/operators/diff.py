"""Multiset comparison of two tables with the same columns.

Rows are matched by value across all columns in order, counting repeats: a
row held twice on the left and once on the right is one extra left row.
``diff_counts`` needs one aggregation over the tagged union, so duplicate
rows collapse before the shuffle; ``diff_rows`` lists the extra rows with
``exceptAll`` in both directions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _aligned(left: DataFrame, right: DataFrame) -> DataFrame:
    if len(left.columns) != len(right.columns):
        raise ValueError(f"tables differ in width: {len(left.columns)} vs {len(right.columns)} columns")
    return right.toDF(*left.columns)


def diff_counts(left: DataFrame, right: DataFrame) -> DataFrame:
    """One row: left_rows, right_rows, left_only, right_only (all bigint)."""
    right = _aligned(left, right)
    cols = left.columns
    tagged = left.select(*cols, F.lit(1).alias("_l"), F.lit(0).alias("_r")).unionByName(
        right.select(*cols, F.lit(0).alias("_l"), F.lit(1).alias("_r"))
    )
    per_row = tagged.groupBy(*cols).agg(F.sum("_l").alias("_l"), F.sum("_r").alias("_r"))
    return per_row.agg(
        F.coalesce(F.sum("_l"), F.lit(0)).cast("bigint").alias("left_rows"),
        F.coalesce(F.sum("_r"), F.lit(0)).cast("bigint").alias("right_rows"),
        F.coalesce(F.sum(F.greatest(F.col("_l") - F.col("_r"), F.lit(0))), F.lit(0)).cast("bigint").alias("left_only"),
        F.coalesce(F.sum(F.greatest(F.col("_r") - F.col("_l"), F.lit(0))), F.lit(0)).cast("bigint").alias("right_only"),
    )


def diff_rows(left: DataFrame, right: DataFrame) -> DataFrame:
    """Every extra row, tagged ``side`` = ``left_only`` or ``right_only``."""
    right = _aligned(left, right)
    return (
        left.exceptAll(right)
        .select(F.lit("left_only").alias("side"), *left.columns)
        .unionByName(right.exceptAll(left).select(F.lit("right_only").alias("side"), *left.columns))
    )
