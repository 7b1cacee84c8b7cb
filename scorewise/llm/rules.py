"""Quality rules: document statistics judged by boosted trees.

Counts of words, symbols, repeated lines and repeated word runs are exact. Two
fixed rules fail a document outright; for the rest, gradient-boosted trees
learn from labelled documents which mixes of statistics mark bad ones. More
symbols and more repetition can only lower a document's score, never raise it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from scorewise.llm.repeats import Spans, covered_words
from scorewise.llm.samples import labelled_texts
from scorewise.llm.texts import hashes, mix, spans_of, text_bytes, with_columns
from scorewise.llm.trees import Trees, fit_trees
from scorewise.sources.tables import read_table

SYMBOLS = b"#*$%&|<>"
RUN = 5
UPPER, DIGITS = bytes(range(65, 91)), bytes(range(48, 58))
#: The trees' features, all shares of a text, and which way each may move the score.
FEATURES = {"symbols": -1, "duplicate_lines": -1, "repeated_words": -1, "capitals": 0, "digits": 0, "word_length": 0, "distinct_words": 0, "marks": 0}
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def repeated_words(words: np.ndarray, starts: np.ndarray, run: int = RUN) -> np.ndarray:
    """Per text, the words in runs of ``run`` words that the same text holds twice or more."""
    found = np.zeros(len(starts) - 1, np.int64)
    first = np.flatnonzero(np.arange(len(words)) + run <= np.repeat(starts[1:], np.diff(starts)))
    if len(first):
        text = np.searchsorted(starts, first, side="right") - 1
        names = mix(Spans(words).names(first, first + run) + mix(text.astype(np.uint64) + np.uint64(1)))
        _, which, n = np.unique(names, return_inverse=True, return_counts=True)
        covered = covered_words(len(words), first[n[which] > 1], run)
        sums = np.concatenate([[0], np.cumsum(covered)])
        found = sums[starts[1:]] - sums[starts[:-1]]
    return found


def _lines(text: bytes) -> tuple[int, int]:
    """Lines with a word, and those equal to an earlier one."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines), len(lines) - len(set(lines))


def statistics(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The exact counts and the trees' features, a row for each text."""
    words = [t.split() for t in texts]
    hashed, starts = hashes([w for text in words for w in text]), spans_of(words)
    repeated = repeated_words(hashed, starts)
    counts, features = np.zeros((len(texts), len(COUNTS)), np.int64), np.zeros((len(texts), len(FEATURES)))
    for i, (text, own) in enumerate(zip(texts, words)):
        n, size = len(own), sum(map(len, own))
        chars = size - (len(text) - len(text.decode("utf-8", "replace")))
        lines, twice = _lines(text)
        symbols = len(text) - len(text.translate(None, SYMBOLS))
        counts[i] = n, chars, symbols, twice, repeated[i]
        if n:
            capitals, digits = (len(text) - len(text.translate(None, some)) for some in (UPPER, DIGITS))
            marks = text.count(b"!") + text.count(b"?")
            features[i] = symbols / n, twice / lines, repeated[i] / n, capitals / size, digits / size, chars / n, len(set(own)) / n, marks / n
    return counts, features


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", per_label: int = 2000) -> Trees | None:
    """Fit to about ``per_label`` labelled documents of each kind; None if there aren't two kinds."""
    sample = labelled_texts(docs, labels, label, per_label).toArrow()
    known = np.array(sample.column(1).to_pylist(), float)
    if len(set(known)) < 2:
        return None
    return fit_trees(statistics(text_bytes(sample.column(0).combine_chunks()))[1], known, list(FEATURES.values()))


def with_quality(docs: DataFrame, trees: Trees | None, text: str = "text") -> DataFrame:
    """``docs`` plus the exact counts, ``base_failed``, ``quality_score`` and ``kept``.

    A document fails outright with under 10 words, or if over a fifth of its
    words repeat. Others are kept if the trees give at least 0.5; without
    trees all of them are. A null or empty text has counts of 0 and fails.
    Input columns of the new names are replaced.
    """

    def judge(texts: list[bytes]) -> list[pa.Array]:
        counts, features = statistics(texts)
        failed = (counts[:, 0] < 10) | (100 * counts[:, 4] > 20 * counts[:, 0])
        score = trees.score(features) if trees else np.ones(len(texts))
        return [*(pa.array(c) for c in counts.T), pa.array(failed), pa.array(score), pa.array(~failed & (score >= 0.5))]

    return with_columns(docs, text, ", ".join(f"{c} long" for c in COUNTS) + ", base_failed boolean, quality_score double, kept boolean", judge)


def run_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict for every document, by trees learned from the labelled ones."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return with_quality(docs, train(docs, read_table(spark, folder, "labels"))).drop("text")
