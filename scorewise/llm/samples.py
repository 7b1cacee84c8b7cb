"""Bounded, reproducible training samples of labelled documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(id: str, folds: int) -> Column:
    """CRC-32 of the id's text modulo ``folds``: a split that never changes."""
    return F.pmod(F.crc32(F.col(id).cast("string").cast("binary")), F.lit(folds))


def even_sample(rows: DataFrame, label: str, id: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of each label, picked by a hash of the id; all rows of rarer labels.

    Rows with a null label are left out. Labels are counted first, so no row
    is shuffled for the choice.
    """
    counts = rows.where(F.col(label).isNotNull()).groupBy(F.col(label).alias("__label")).agg(F.count("*").alias("__n"))
    chance = F.pmod(F.xxhash64(F.col(id)), F.lit(1_000_003)) / 1_000_003.0
    return rows.join(F.broadcast(counts), F.col(label) == F.col("__label")).where(chance * F.col("__n") < per_label).drop("__label", "__n")


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, per_label: int, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``text`` and ``label`` of about ``per_label`` labelled documents for each label.

    The labels are sampled before the join, so the side sent to every task is
    bounded by ``per_label`` and the documents aren't shuffled.
    """
    chosen = even_sample(labels.select(id, label), label, id, per_label)
    return docs.select(id, text).join(F.broadcast(chosen), id).select(F.col(text).alias("text"), F.col(label).alias("label")).orderBy(F.xxhash64("text"), "label")
