"""Latest version per key.

A report history keeps one file per version; the newest version of a key is
the file with the highest whole number, files without a number rank below
all numbered ones, and ties go to the smallest path so the choice is
deterministic.

The choice is a minimum over a total order, so it is written as an
aggregate rather than a ranking window: Spark combines each partition's
candidates before the shuffle, and a key that owns a large share of all
files never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def version_order(number: str, path: str, carry: Sequence[str] = ()) -> Column:
    """Struct whose minimum is the newest version.

    Fields: unnumbered flag (numbered first), negated number (highest
    first), path (smallest first), then any carried columns.
    """
    n = F.col(number)
    return F.struct(
        F.when(n.isNull(), F.lit(1)).otherwise(F.lit(0)).alias("unnumbered"),
        F.coalesce(-n, F.lit(0)).alias("neg_number"),
        F.col(path).alias(path),
        F.col(number).alias(number),
        *[F.col(c).alias(c) for c in carry],
    )


def latest_per_key(
    df: DataFrame,
    key: str,
    number: str,
    path: str,
    carry: Sequence[str] = (),
) -> DataFrame:
    """One row per ``key``: the newest version's ``path``, ``number`` and carried columns."""
    best = df.groupBy(key).agg(F.min(version_order(number, path, carry)).alias("_best"))
    return best.select(
        F.col(key),
        F.col(f"_best.{path}").alias(path),
        F.col(f"_best.{number}").alias(number),
        *[F.col(f"_best.{c}").alias(c) for c in carry],
    )
