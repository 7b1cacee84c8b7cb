"""Benchmark decontamination with spaced seeds.

A seed hashes six words around fixed gaps; the words in the gaps are ignored,
so a changed word there doesn't hide a match. The two masks are chosen so that
any 13 words with at most two of them replaced still share a seed. Shorter
benchmark texts have masks of their own for each length, which documents are
only searched with if the benchmark has texts that short. Seeds of all
documents are joined to those of the benchmark. Both sides carry the words
around a seed, which are then compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewise.llm.filters import build_filter, may_contain
from scorewise.llm.repeats import Spans
from scorewise.llm.texts import extended, hashes, mix, parts, release_memory, short_batches, spans_of, text_bytes
from scorewise.sources.tables import read_table

#: Word positions that each mask looks at.
MASKS = ((0, 1, 2, 4, 5, 6), (0, 1, 2, 4, 7, 8))
OVERLAP = 13
#: Texts of fewer words turn up everywhere by chance, so only a document with nothing else counts as a copy.
PHRASE = 5
SIMILARITY = 0.8
_FACTORS = mix(np.arange(1, 7, dtype=np.uint64)) | np.uint64(1)


def short_masks(length: int) -> list[tuple[int, ...]]:
    """Masks over a whole text of ``length`` words, of which one misses any fifth of the words.

    The words are cut into two groups more than may be replaced, and each mask looks at two groups.
    """
    groups = np.array_split(np.arange(length), length // 5 + 2)
    return [tuple(np.concatenate(pair).tolist()) for pair in combinations(groups, 2)]


def seeds(words: np.ndarray, starts: np.ndarray, length: int = OVERLAP) -> tuple[np.ndarray, np.ndarray]:
    """Word position and hash of every seed for benchmark texts of ``length`` words, or OVERLAP and more, that lies inside one text."""
    ends = np.repeat(starts[1:], np.diff(starts))
    positions, found = [], []
    for number, mask in enumerate(MASKS if length == OVERLAP else short_masks(length), (OVERLAP - length) * 8):
        last = mask[-1] if length == OVERLAP else length - 1
        n = max(0, len(words) - last)
        total = np.full(n, number, np.uint64)
        for offset, factor in zip(mask, _FACTORS):
            total += words[offset : offset + n] * factor
        inside = np.flatnonzero(np.arange(n) + last < ends[:n])
        positions.append(inside)
        found.append(mix(total[inside]))
    return np.concatenate(positions), np.concatenate(found)


def _words_of(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    words = [t.lower().split() for t in text_bytes(batch.column("text"))]
    return hashes([w for text in words for w in text]), spans_of(words)


def _seed_rows(rows: DataFrame, around: int, lengths: list[int], known: np.ndarray | None) -> DataFrame:
    """``id``, ``seed``, ``at`` and the word hashes ``words``, which start at word ``first``.

    ``around``: how many words on either side of a seed to carry along.
    ``lengths``: of the benchmark texts to make seeds for.
    ``known``: filter of the benchmark's seeds; without it the rows are benchmark texts, each with seeds for its own length.
    """
    filled = rows.sparkSession.sparkContext.broadcast(known) if known is not None else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches, "text"):
            words, starts = _words_of(batch)
            sizes = np.repeat(np.diff(starts), np.diff(starts))
            kept = []
            for length in lengths:
                at, found = seeds(words, starts, length)
                if filled is None:
                    near = np.minimum(sizes[at], OVERLAP) == length
                else:
                    near = may_contain(filled.value, found) & ((length >= PHRASE) | (sizes[at] == length))
                kept.append((at[near], found[near]))
            at, found = map(np.concatenate, zip(*kept))
            text = np.searchsorted(starts, at, side="right") - 1
            first, last = np.maximum(at - around, starts[text]), np.minimum(at + around, starts[text + 1])
            # the same seed amid the same words, as in a text of one repeated phrase, needs one look only
            amid = mix(found + mix(Spans(words).names(first, last) + (at - first).astype(np.uint64)) + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
            once = np.sort(np.unique(amid, return_index=True)[1])
            at, found, text, first, last = (x[once] for x in (at, found, text, first, last))
            sizes = last - first
            cuts = np.concatenate([[0], np.cumsum(sizes)])
            carried = words[np.repeat(first - cuts[:-1], sizes) + np.arange(cuts[-1])]
            lists = pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), pa.array(carried.view(np.int64)))
            local = [pa.array((x - starts[text]).astype(np.int32)) for x in (at, first)]
            yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(text)), pa.array(found.view(np.int64)), *local, lists], names=["id", "seed", "at", "first", "words"])
        release_memory()

    schema = extended(rows.select("id").schema, "seed long, at int, first int, words array<long>")
    return rows.select("id", "text").mapInArrow(run, schema)


def best_overlap(item: np.ndarray, around: np.ndarray, shift: int, overlap: int) -> tuple[int, float]:
    """Start in ``item`` and share of equal words of the best ``overlap`` words on one diagonal.

    Word i of ``item`` stands opposite word i + ``shift`` of ``around``. (-1, 0.0) if they share fewer words.
    """
    begin, end = max(0, -shift), min(len(item), len(around) - shift)
    if end - begin < overlap:
        return -1, 0.0
    equal = np.concatenate([[0], np.cumsum(item[begin:end] == around[begin + shift : end + shift])])
    sums = equal[overlap:] - equal[:-overlap]
    return begin + int(sums.argmax()), float(sums.max()) / overlap


def find_leaks(docs: DataFrame, benchmark: DataFrame, id: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text") -> DataFrame:
    """``doc_id``, ``item_id``, ``similarity``: documents that hold part of a benchmark text.

    Part means 13 words in a row, or the whole text if it has 5 to 12, of which
    at least 80 % are the same, upper or lower case. A text of 1 to 4 words only
    matches documents with just these words; null and blank texts match
    nothing. Equal benchmark texts are reported under their smallest id,
    and repeated documents once.
    """
    short_batches(docs.sparkSession)
    items = benchmark.where(F.col(item_text).isNotNull()).groupBy(F.col(item_text).alias("text")).agg(F.min(item).alias("id"))
    tests = _seed_rows(items, 2 * OVERLAP, list(range(1, OVERLAP + 1)), None)
    tests = tests.select(F.col("id").alias("item_id"), "seed", (F.col("at") - F.col("first")).alias("item_at"), F.col("words").alias("item_words"))
    lengths = [n for (n,) in tests.select(F.least(F.size("item_words"), F.lit(OVERLAP))).distinct().collect()] or [OVERLAP]
    hits = _seed_rows(docs.select(docs[id].alias("id"), docs[text].alias("text")), 2 * OVERLAP, lengths, build_filter(tests, "seed"))
    joined = hits.join(tests, "seed").select("id", "item_id", "at", "first", "words", "item_at", "item_words")

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, item_words = batch.column("words"), batch.column("item_words")
            at, first, item_at = (batch.column(c).to_numpy() for c in ("at", "first", "item_at"))
            best = []
            for i, shift in enumerate((at - first - item_at).tolist()):
                known = item_words[i].values.to_numpy()
                best.append(best_overlap(known, words[i].values.to_numpy(), shift, min(OVERLAP, len(known)))[1])
            good = pa.array(np.flatnonzero(np.array(best) >= SIMILARITY))
            yield pa.RecordBatch.from_arrays([batch.column("id").take(good), batch.column("item_id").take(good), pa.array(best, pa.float64()).take(good)], names=["doc_id", "item_id", "similarity"])

    schema = extended(joined.select(F.col("id").alias("doc_id"), "item_id").schema, "similarity double")
    return joined.mapInArrow(verify, schema).groupBy("doc_id", "item_id").agg(F.max("similarity").alias("similarity"))


def run_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds part of a benchmark text, with that text."""
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
