"""From raw documents to token ids: the corpus pipeline.

Five stages, each a function of the session, the documents that the stage
before kept, and the folder of tables. All but the last return documents with
the columns they came with. ``run`` writes every stage's result to the shared
checkpoint folder and reads it back for the next one, so a lost executor never
costs more than one stage.

Documents need the columns ``doc_id`` and ``text``, and ``lang`` to learn
languages from; all others pass through unchanged, whatever their names, but
``n_chars`` follows the text. Texts and columns may be null and rows may
repeat: rows are told apart by a hash of id and text, and of rows equal in both
one stays. Without any known language, only texts without a letter are
rejected. No documents give no rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorewise.llm import bpe, language, leaks, repeats, simhash
from scorewise.sources.tables import read_table
from scorewise.workspace import new_folder

KEY = "__row"
OTHERS = "__others"


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.withColumn(KEY, F.xxhash64("doc_id", "text"))


def _apart(docs: DataFrame) -> DataFrame:
    """``docs`` with all columns but the text in one, so that none clashes with those an operator adds."""
    return docs.select(F.struct(*[docs[c] for c in docs.columns if c != "text"]).alias(OTHERS), "text")


def _together(rows: DataFrame, columns: list[str]) -> DataFrame:
    """The columns that ``_apart`` put together, in their own order."""
    return rows.select(*[c if c == "text" else F.col(OTHERS)[c].alias(c) for c in columns])


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents without letters and those in none of the learned languages."""
    model = language.train(docs)
    return _together(language.with_language(_apart(docs), model).where(~F.col("rejected")), docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near-duplicate documents the one with the smallest id stays."""
    rows = _keyed(docs)
    named = rows.select(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", KEY).alias("id"), "text")
    groups = simhash.near_duplicates(named, id="id", shingle=4, max_bits=4)
    chosen = groups.select(F.col(f"component_id.{KEY}").alias(KEY)).distinct()
    first = F.row_number().over(Window.partitionBy(KEY).orderBy("doc_id"))
    return rows.join(chosen, KEY, "left_semi").withColumn("__n", first).where("__n = 1").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cuts passages of 35 words or more that occur elsewhere; documents left without a word go."""
    found = repeats.without_repeats(_apart(docs), id=f"{OTHERS}.doc_id", respace=False).where("n_removed = 0 OR n_removed < n_words")
    cut = _together(found, docs.columns)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cut


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold part of a benchmark text."""
    rows = _keyed(docs)
    found = leaks.find_leaks(rows, read_table(spark, folder, "benchmark"), id=KEY).select(F.col("doc_id").alias(KEY)).distinct()
    return rows.join(found, KEY, "left_anti").select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``doc_id``, token ``ids``, ``n_tokens``, and whether decoding the ids gave the text back."""
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    coded = bpe.with_decoded(bpe.with_ids(docs.select("doc_id", "text"), ranks), ranks)
    same = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return coded.select("doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"), same.alias("restored"))


STAGES = [
    ("language ID", keep_known_languages),
    ("SimHash near-dedup", keep_one_of_near_duplicates),
    ("substring dedup", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        written = new_folder(spark, name.lower().replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(written)
        docs = spark.read.parquet(written)
    return docs
