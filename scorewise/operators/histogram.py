"""Dense fixed-width histograms: every range from zero to the highest occupied.

Counting is a plain grouped count, combined in each partition before the
shuffle. The empty ranges are then filled in from the gaps between occupied
ranges: a window per group, ordered by range, sees each occupied range and
the one before it and emits the empty ranges in between. The window holds
one row per occupied range of one group, so its size is bounded by the
score span, never by the number of scores. A null group (for example a
missing bank name) is a group like any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorewise.functions.ranges import check_width, range_index, range_label

#: Empty ranges generated from one row at most.
GAP_BLOCK = 100_000


def range_counts(
    df: DataFrame, value: str, width: int, groups: Sequence[str] = ()
) -> DataFrame:
    """Count values per (groups, range); values without a range are left out."""
    check_width(width)
    idx = range_index(F.col(value), width)
    return (
        df.select(*[F.col(g) for g in groups], idx.alias("range_index"))
        .where(F.col("range_index").isNotNull())
        .groupBy(*groups, "range_index")
        .agg(F.count(F.lit(1)).alias("number_of_elements"))
    )


def dense_histogram(
    df: DataFrame,
    value: str,
    width: int,
    groups: Sequence[str] = (),
    label: str = "score_range",
    count: str = "number_of_elements",
) -> DataFrame:
    """Per group, one row per range from ``[0-w]`` to the highest occupied range.

    ``value`` is a double column; a row whose value has no range adds
    nothing. Empty ranges below the top get 0, a group without any ranged
    value gets no rows. Without groups the rows come out in range order in
    one partition; with groups, in range order within each group.
    """
    return dense_from_counts(range_counts(df, value, width, groups), width, groups, label, count)


def dense_from_counts(
    counts: DataFrame,
    width: int,
    groups: Sequence[str] = (),
    label: str = "score_range",
    count: str = "number_of_elements",
) -> DataFrame:
    """``dense_histogram`` from counts already made: (groups, range_index, number_of_elements).

    Ranges whose count is not positive are treated as empty.
    """
    counts = counts.where(F.col("number_of_elements") > 0)
    order = Window.partitionBy(*groups).orderBy("range_index") if groups else Window.orderBy("range_index")
    previous = F.coalesce(F.lag("range_index").over(order), F.lit(-1).cast("bigint"))
    # A gap can hold more ranges than one array, so it is cut into blocks first.
    blocks = F.explode(F.sequence(F.col("_previous") + 1, F.col("range_index"), F.lit(GAP_BLOCK).cast("bigint")))
    with_previous = counts.withColumn("_previous", previous).withColumn("_block", blocks)
    # Sorting hands the blocks on one by one; without it all ranges of a gap would be held at once.
    with_previous = with_previous.sortWithinPartitions(*groups, "_block")
    filled = with_previous.select(
        *groups,
        F.col("range_index").alias("_occupied"),
        F.col("number_of_elements").alias("_n"),
        F.explode(F.sequence("_block", F.least(F.col("_block") + GAP_BLOCK - 1, F.col("range_index")))).alias("range_index"),
    )
    n = F.when(F.col("range_index") == F.col("_occupied"), F.col("_n")).otherwise(F.lit(0)).cast("bigint")
    dense = filled.select(*groups, range_label(F.col("range_index"), width).alias(label), n.alias(count))
    # One group: a single, already ordered partition holding one row per range.
    # Several groups: rows stay ordered by range within each group.
    return dense if groups else dense.coalesce(1)
