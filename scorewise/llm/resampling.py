"""Importance resampling: draws the documents of a corpus that look most like a target.

Texts are compared by hashed word n-grams. Each bucket's gain is the log ratio
of its share of the target to its share of the corpus; a document's weight is
the sum of gains over its n-grams. Gumbel noise added to the weight makes the
highest scores a draw without replacement in proportion to the exponentiated
weights. The noise depends on the document's id and the seed alone.

A 256-byte table lower-cases A-Z and blanks every other ASCII character that
isn't a letter or digit, so ``bytes.split`` yields the words. The checksum of
an n-gram extends that of the n-gram one word shorter.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorewise.llm.texts import parts, short_batches, text_bytes, with_columns
from scorewise.sources.tables import read_table
from scorewise.workspace import new_folder

BUCKETS = 10_000
LONGEST = 3
LETTERS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def words_of(text: bytes) -> list[bytes]:
    return text.translate(LETTERS).split()


def buckets_of(words: list[bytes]) -> np.ndarray:
    """The bucket of every run of one to three words, joined by one space; repeats count."""
    checksums = list(map(crc32, words))
    found, following = [checksums], [b" " + word for word in words]
    for n in range(1, LONGEST):
        checksums = list(map(crc32, following[n:], checksums))
        found.append(checksums)
    return np.concatenate([np.array(sums, np.int64) for sums in found]) % BUCKETS


def bucket_counts(docs: DataFrame, text: str = "text") -> np.ndarray:
    """How many n-grams of all texts fall in each bucket. Only one number per bucket reaches the driver."""
    short_batches(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[int] = Counter()
        for batch in batches:
            for part in parts([batch], "text"):
                for one in text_bytes(part.column(0)):
                    total.update(buckets_of(words_of(one)).tolist())
        yield pa.RecordBatch.from_pydict({"bucket": list(total.keys()), "n": list(total.values())}, pa.schema({"bucket": pa.int64(), "n": pa.int64()}))

    counts = np.zeros(BUCKETS, np.int64)
    for bucket, n in docs.select(docs[text].alias("text")).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log ratio of each bucket's smoothed shares, rounded down."""
    s_all, t_all = float(corpus.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((t + 1) * s_all / ((s + 1) * t_all))) for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def with_weights(docs: DataFrame, gain: np.ndarray, text: str = "text") -> DataFrame:
    """``docs`` plus ``n_words``, ``n_features`` and ``weight`` (long), all 0 for null and empty texts.

    Input columns of these names are replaced.
    """

    def weigh(texts: list[bytes]) -> list[pa.Array]:
        words = [words_of(t) for t in texts]
        found = [buckets_of(w) for w in words]
        return [pa.array([len(w) for w in words], pa.int64()), pa.array([len(b) for b in found], pa.int64()), pa.array([int(gain[b].sum()) for b in found], pa.int64())]

    return with_columns(docs, text, "n_words long, n_features long, weight long", weigh)


def with_ranks(rows: DataFrame, percent: int, eligible: str) -> DataFrame:
    """``rows`` (doc_id, score, ...) plus ``rank``: 1, 2, 3, ... over the ``percent`` % of eligible rows with the highest scores.

    Ties go to the smaller id. Rows are dealt out by score and numbered within
    each part, to which the sizes of the parts before are added. The driver
    sees one count per part.
    """
    spark = rows.sparkSession
    folder = new_folder(spark, "ranked")
    order = [F.col("__out"), F.desc("score"), F.asc_nulls_last("doc_id")]
    dealt = rows.withColumn("__out", ~F.expr(eligible)).repartitionByRange(*order)
    dealt.withColumn("__part", F.spark_partition_id()).write.parquet(folder)
    dealt = spark.read.parquet(folder)
    sizes = dealt.where("NOT __out").groupBy("__part").count().orderBy("__part").collect()
    before = np.cumsum([0, *(r["count"] for r in sizes)]).tolist()
    offsets = spark.createDataFrame([(r["__part"], n) for r, n in zip(sizes, before)], "__part int, __before long")
    place = F.col("__before") + F.row_number().over(Window.partitionBy("__part").orderBy(*order))
    numbered = dealt.join(F.broadcast(offsets), "__part", "left").withColumn("rank", place)
    drawn = ~F.col("__out") & (F.col("rank") <= before[-1] * percent // 100)
    return numbered.withColumn("rank", F.when(drawn, F.col("rank"))).drop("__part", "__out", "__before")


def draw(docs: DataFrame, target: DataFrame, id: str = "doc_id", text: str = "text", percent: int = 5, least_words: int = 20, seed: int = 42) -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, ``n_features``, ``weight``, ``score`` and ``rank``.

    ``percent`` of the documents with ``least_words`` or more are drawn and
    ranked; the others have a null rank. ``target`` needs the text column
    only. Null texts have no words. Repeated rows each take part; a null id
    draws its noise as the empty text does.
    """
    spark = docs.sparkSession
    gain = gains(bucket_counts(docs, text), bucket_counts(target, text))
    rows = docs.select(docs[id].alias("doc_id"), docs[text].alias("text"))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / 4294967296.0
    noise = F.floor(-1000 * F.log(-F.log(chance)))
    folder = new_folder(spark, "weights")
    with_weights(rows, gain).drop("text").withColumn("score", F.col("weight") + noise).write.parquet(folder)
    return with_ranks(spark.read.parquet(folder), percent, f"n_words >= {least_words}")


def run_draw(spark: SparkSession, folder: str) -> DataFrame:
    """The twentieth of all documents drawn to resemble the benchmark texts, among all documents' weights."""
    drawn = draw(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), percent=5, least_words=20, seed=42)
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
