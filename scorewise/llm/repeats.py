"""Repeated passages: removes every word of a word run that occurs elsewhere too.

Comparing all runs of a corpus would shuffle a hash per word. Instead the
texts are *recompressed*: rounds join double words and then pairs of
neighbouring symbols into longer symbols. A symbol's name is a hash of the
words it spans, so names agree over the whole corpus without a shuffle, and a
pair is joined by what its two names say, so equal passages are cut into equal
symbols except near their ends. Every window picks one phrase of such symbols
from its interior. Two equal windows pick the same phrase, hence:

1. Count the picked phrases over all documents. Few occur twice.
2. Hash only the windows whose phrase does, and count those hashes.
3. Cover the words of windows found twice or more and rebuild the texts.

Limits that make step 1 exact: a cut at word ``x`` depends on the words within
``MARGIN`` of it, and no symbol is longer than ``LONGEST`` words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorewise.llm.filters import build_filter, may_contain
from scorewise.llm.texts import extended, hashes, mix, parts, release_memory, short_batches, spans_of, text_bytes
from scorewise.sources.tables import read_table

#: Longest symbol after each round of pairs; a round adds the length before it to the margin.
PAIR_ROUNDS = (4, 5)
MARGIN, LONGEST = 2 + 2 + 4, 5
SHORTEST_WINDOW = 2 * MARGIN + LONGEST + 8
_BASE = np.uint64(0x9E3779B97F4A7C15)
#: A word with the white space after it, and for the first word before it.
_WITH_SPACE = re.compile(rb"(?:^[ \t-\r]+)?[^ \t-\r]+[ \t-\r]*")
_NONE = np.uint64(0xFFFFFFFFFFFFFFFF)


class Spans:
    """Hashes of any span of a word sequence, from running sums modulo 2**64."""

    def __init__(self, words: np.ndarray):
        n = len(words) + 1
        self.sums = np.zeros(n, np.uint64)
        powers = np.full(n, _BASE)
        powers[0] = 1
        powers = np.cumprod(powers, dtype=np.uint64)
        np.cumsum(words * powers[:-1], out=self.sums[1:])
        inverse = np.full(n, np.uint64(pow(int(_BASE), -1, 1 << 64)))
        inverse[0] = 1
        self.inverse = np.cumprod(inverse, dtype=np.uint64)

    def names(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.inverse[start] + (end - start).astype(np.uint64))


def symbol_cuts(words: np.ndarray, spans: Spans) -> np.ndarray:
    """Where symbols start after all rounds, as word positions, the end included."""
    n = len(words)
    same = np.concatenate([[False], words[1:] == words[:-1], [False]])
    double = same.copy()
    double[1:-1] &= ~same[:-2] & ~same[2:]
    cuts = np.flatnonzero(~double[: n + 1])
    for number, longest in enumerate(PAIR_ROUNDS):
        names = spans.names(cuts[:-1], cuts[1:])
        right = (mix(names + np.uint64(number)) & np.uint64(1)).astype(bool)
        join = ~right[:-1] & right[1:] & (cuts[2:] - cuts[:-2] <= longest)
        cuts = cuts[np.concatenate([[True], ~join, [True]])]
    return cuts


def _sliding(values: np.ndarray, width: int, keep: np.ufunc) -> np.ndarray:
    """Least or greatest value of every ``width`` neighbours."""
    done, size = values, 1
    while size < width:
        step = min(size, width - size)
        done = keep(done[:-step], done[step:])
        size += step
    return done


def phrases(words: np.ndarray, starts: np.ndarray, window: int) -> tuple[Spans, np.ndarray, np.ndarray, np.ndarray]:
    """Spans; the words where a window starts inside one text; each one's phrase; all picked phrases.

    ``starts``: where each text's words begin in ``words``, and the total.
    """
    spans, n = Spans(words), len(words)
    ends = np.repeat(starts[1:], np.diff(starts))
    first = np.flatnonzero(np.arange(n) + window <= ends)
    if not len(first):
        return spans, first, np.empty(0, np.uint64), np.empty(0, np.uint64)
    choices = (window - 2 * MARGIN - LONGEST + 2) // 2
    length = window - 2 * MARGIN - LONGEST + 2 - choices
    cuts = symbol_cuts(words, spans)
    cut_after = cuts[np.minimum(np.searchsorted(cuts, cuts + length), len(cuts) - 1)]
    names = np.full(n + 1, _NONE)
    names[cuts] = np.minimum(spans.names(cuts, cut_after), _NONE - np.uint64(1))
    least = _sliding(names[MARGIN:], choices, np.minimum)
    picked = np.zeros(len(least) + 2 * (choices - 1), np.uint64)
    picked[first + choices - 1] = least[first]
    at = np.flatnonzero(_sliding(picked, choices, np.maximum) == names[MARGIN:])
    return spans, first, least[first], names[MARGIN + at]


def _words_of(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    words = [t.split() for t in text_bytes(batch.column("text"))]
    return hashes([w for text in words for w in text]), spans_of(words)


def known_here(names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names to group by, and 2 for every window already seen twice in this slice, else 1.

    Of equal windows in a slice only the first has to meet those of other
    slices. The rest are known to repeat and get names of their own, so a
    passage that many texts share spreads over all tasks.
    """
    _, first, which, n = np.unique(names, return_index=True, return_inverse=True, return_counts=True)
    at = np.arange(len(names))
    own = mix(names + at.astype(np.uint64) * _BASE + np.uint64(1))
    return np.where(first[which] == at, names, own), np.minimum(n[which], 2).astype(np.int32)


def repeated_windows(keyed: DataFrame, window: int) -> DataFrame:
    """``key`` and ``starts``: the word positions of each text's windows that also start elsewhere."""
    if window < SHORTEST_WINDOW:
        raise ValueError(f"windows need at least {SHORTEST_WINDOW} words")
    spark = keyed.sparkSession
    short_batches(spark)

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches, "text"):
            found, n = np.unique(phrases(*_words_of(batch), window)[3], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], names=["name", "n"])
        release_memory()

    def hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches, "text"):
            words, starts = _words_of(batch)
            spans, first, phrase, _ = phrases(words, starts, window)
            first = first[may_contain(shared.value, phrase)]
            names, n = known_here(spans.names(first, first + window))
            yield pa.RecordBatch.from_arrays(
                [batch.column("key").take(pa.array(text_of := np.searchsorted(starts, first, side="right") - 1)), pa.array((first - starts[text_of]).astype(np.int32)), pa.array(names.view(np.int64)), pa.array(n)],
                names=["key", "start", "hash", "n"],
            )
        release_memory()

    counted = keyed.select("text").mapInArrow(name, "name long, n long").groupBy("name").agg(F.sum("n").alias("n"))
    shared = spark.sparkContext.broadcast(build_filter(counted.where("n > 1"), "name"))
    windows = keyed.mapInArrow(hash_windows, "key long, start int, hash long, n int")
    twice = windows.withColumn("n", F.sum("n").over(Window.partitionBy("hash"))).where("n > 1")
    return twice.groupBy("key").agg(F.collect_set("start").alias("starts"))


def covered_words(n: int, starts: np.ndarray, window: int) -> np.ndarray:
    """Which of ``n`` words lie in a window that begins at one of ``starts``."""
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + window, -1)
    return np.cumsum(change[:n]) > 0


def without_repeats(docs: DataFrame, text: str = "text", id: str = "doc_id", window: int = 35, respace: bool = True) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``, plus ``n_words`` and ``n_removed`` (long).

    A word goes if it lies in a run of ``window`` words that starts anywhere
    else too, in the same text or another. The words left are joined by single
    spaces, or keep their own white space if ``respace`` is false. Null, empty
    and short texts lose nothing; null becomes empty.
    Repeated rows count as separate texts, so long ones lose all words. Input
    columns named ``n_words`` or ``n_removed`` are replaced.
    """
    kept = [c for c in docs.columns if c not in ("n_words", "n_removed", "__key", "__starts")]
    keyed = docs.select(*[docs[c] for c in kept], F.xxhash64(docs[id], docs[text]).alias("__key"))
    found = repeated_windows(keyed.select(F.col("__key").alias("key"), F.col(text).alias("text")), window)
    joined = keyed.join(found.select(F.col("key").alias("__key"), F.col("starts").alias("__starts")), "__key", "left").select(*kept, "__starts")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches, text):
            texts, totals, removed = [], [], []
            starts = batch.column("__starts")
            for i, value in enumerate(text_bytes(batch.column(text))):
                words = value.split()
                pieces, gone = words if respace else _WITH_SPACE.findall(value), 0
                if starts[i].is_valid:
                    covered = covered_words(len(words), starts[i].values.to_numpy(), window)
                    gone = int(covered.sum())
                    pieces = [p for p, c in zip(pieces, covered.tolist()) if not c]
                texts.append((b" " if respace else b"").join(pieces))
                totals.append(len(words))
                removed.append(gone)
            columns = [pa.array(texts, pa.binary()).cast(pa.string()) if c == text else batch.column(c) for c in kept]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(totals, pa.int64()), pa.array(removed, pa.int64())], names=[*kept, "n_words", "n_removed"])
        release_memory()

    schema = extended(joined.drop("__starts").schema, "n_words long, n_removed long")
    return joined.mapInArrow(cut, schema)


def run_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 35 words or more found elsewhere."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return without_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
