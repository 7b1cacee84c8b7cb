"""Keyed row counts with a label for missing keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_by(df: DataFrame, key: str, name: str, count: str, null_label: str | None = None) -> DataFrame:
    """One row per value of ``key`` (renamed ``name``) with its row count.

    With ``null_label``, a null key is counted under that label, merging with
    any row that already holds the label. Counting is partial per partition
    and then final, so a dominant key costs one row per partition in the shuffle.
    """
    k = F.col(key)
    if null_label is not None:
        k = F.coalesce(k, F.lit(null_label))
    return df.groupBy(k.alias(name)).agg(F.count(F.lit(1)).alias(count))
