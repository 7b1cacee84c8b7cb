"""How many rows of a group lie below each of its values, without sorting a group in one task.

Equal values are counted first. Values with the same whole part share a task,
which adds up the counts below each value; the totals of lower whole parts,
one row each, are added afterwards. For values on a bounded scale such as
credit scores these totals stay a few rows however many values there are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def counts_below(df: DataFrame, value: str, groups: Sequence[str] = ()) -> DataFrame:
    """Per group and distinct ``value``: ``below`` (rows with a lower value) and ``total`` (the group's rows).

    Rows with a null value count nowhere. Groups must not be null.
    """
    values = (
        df.where(F.col(value).isNotNull())
        .groupBy(*groups, value)
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_whole", F.floor(value))
    )
    inside = Window.partitionBy(*groups, "_whole").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    wholes = values.groupBy(*groups, "_whole").agg(F.sum("_n").alias("_m"))
    group = Window.partitionBy(*groups)
    lower = group.orderBy("_whole").rowsBetween(Window.unboundedPreceding, -1)
    wholes = wholes.select(
        *groups, "_whole", F.coalesce(F.sum("_m").over(lower), F.lit(0)).alias("_lower"), F.sum("_m").over(group).alias("total")
    )
    counted = values.withColumn("_inside", F.coalesce(F.sum("_n").over(inside), F.lit(0)))
    return counted.join(wholes, [*groups, "_whole"]).select(*groups, value, (F.col("_lower") + F.col("_inside")).alias("below"), "total")
