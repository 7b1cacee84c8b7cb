"""Quality classifier: a linear-chain conditional random field over a document's lines.

Every line is good or bad. Its own features and those of the lines around it
speak for each label, and a transition weight says how often neighbouring
lines agree. Forward-backward gives each line's probability of being bad.
These marginals, weighted by line length, make up the document's quality.

Only documents are labelled, so training starts with every line labelled as
its document and then lets the fitted field clear lines of bad documents that
look good. A last logistic step maps the weighted marginals to a score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from scorewise.llm.samples import fold, labelled_texts
from scorewise.llm.texts import text_bytes, with_columns
from scorewise.sources.tables import read_table

UPPER, DIGITS, MARKS, SYMBOLS = bytes(range(65, 91)), bytes(range(48, 58)), b"!?|", b"#*$%&<>=_~^@"
N_FEATURES = 10


def _line_features(line: bytes, before: set[bytes]) -> tuple[float, ...]:
    words = line.split()
    if not words:
        return (1.0,) + (0.0,) * (N_FEATURES - 1)
    n, size = len(words), len(line)
    share = lambda some: (size - len(line.translate(None, some))) / size
    again = sum(a == b for a, b in zip(words, words[1:])) / n
    return 0.0, 1.0, min(n, 50) / 50, 4 * share(UPPER), 4 * share(DIGITS), 10 * share(MARKS), 10 * share(SYMBOLS), again * 3, 1 - len(set(words)) / n, float(line in before)


def _lines(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features with both neighbours' for all lines; each line's weight; where each text's lines start."""
    rows, weights, starts = [], [], [0]
    for text in texts:
        before: set[bytes] = set()
        for line in text.split(b"\n"):
            rows.append(_line_features(line, before))
            weights.append(len(line.strip()))
            before.add(line)
        starts.append(len(rows))
    own, begins = np.array(rows), np.array(starts)
    previous, following = np.roll(own, 1, axis=0), np.roll(own, -1, axis=0)
    previous[begins[:-1]] = 0
    following[begins[1:] - 1] = 0
    return np.hstack([own, previous, following]), np.array(weights, float), begins


def _marginals(scores: np.ndarray, change: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over all texts at once, line by line.

    ``scores``: log weight of good and bad per line; ``change``: log weights of
    neighbouring labels. Returns label probabilities, and label-pair
    probabilities summed over all neighbours.
    """
    sizes = np.diff(starts)
    order = np.argsort(-sizes, kind="stable")
    begins, sizes = starts[:-1][order], sizes[order]
    emit = np.exp(scores - scores.max(axis=1, keepdims=True))
    step = np.exp(change)
    forward, backward = emit / emit.sum(axis=1, keepdims=True), np.ones_like(emit)
    active = [int(np.searchsorted(-sizes, -t, side="left")) for t in range(int(sizes.max(initial=0)))]
    for t in range(1, len(active)):
        at = begins[: active[t]] + t
        now = (forward[at - 1] @ step) * emit[at]
        forward[at] = now / now.sum(axis=1, keepdims=True)
    for t in range(len(active) - 1, 0, -1):
        at = begins[: active[t]] + t
        now = (backward[at] * emit[at]) @ step.T
        backward[at - 1] = now / now.sum(axis=1, keepdims=True)
    both = forward * backward
    inner = np.ones(len(scores), bool)
    inner[starts[:-1]] = False
    at = np.flatnonzero(inner)
    pairs = forward[at - 1][:, :, None] * step * (emit[at] * backward[at])[:, None, :]
    return both / both.sum(axis=1, keepdims=True), (pairs / pairs.sum(axis=(1, 2), keepdims=True)).sum(axis=0)


@dataclass(frozen=True)
class LineField:
    weights: np.ndarray
    change: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    def badness(self, texts: list[bytes]) -> np.ndarray:
        """Length-weighted mean probability that a line is bad; 0 without any words."""
        lines, weights, starts = _lines(texts)
        bad = _marginals(lines @ self.weights, self.change, starts)[0][:, 1]
        total = np.add.reduceat(weights, starts[:-1])
        return np.add.reduceat(bad * weights, starts[:-1]) / np.maximum(total, 1)

    def score(self, texts: list[bytes]) -> np.ndarray:
        """Quality from 0 to 1."""
        return 1 / (1 + np.exp(self.slope * self.badness(texts) - self.offset))


def _fit_field(lines: np.ndarray, labels: np.ndarray, starts: np.ndarray, steps: int) -> tuple[np.ndarray, np.ndarray]:
    """Maximise the labels' likelihood with Adam steps on the whole sample."""
    inner = np.ones(len(labels), bool)
    inner[starts[:-1]] = False
    at = np.flatnonzero(inner)
    seen_pairs = np.zeros((2, 2))
    np.add.at(seen_pairs, (labels[at - 1], labels[at]), 1)
    target = np.eye(2)[labels]
    size = lines.shape[1] * 2
    values, first, second = np.zeros(size + 4), np.zeros(size + 4), np.zeros(size + 4)
    for i in range(1, steps + 1):
        likely, pairs = _marginals(lines @ values[:size].reshape(-1, 2), values[size:].reshape(2, 2), starts)
        slope = np.concatenate([(lines.T @ (likely - target)).ravel(), (pairs - seen_pairs).ravel()]) / len(labels) + 1e-4 * values
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope * slope
        values = values - 0.2 * (first / (1 - 0.9**i)) / (np.sqrt(second / (1 - 0.99**i)) + 1e-8)
    return values[:size].reshape(-1, 2), values[size:].reshape(2, 2)


def fit(texts: list[bytes], good: np.ndarray, rounds: int = 3, steps: int = 60) -> LineField:
    """Learn from whole texts and their 0/1 quality."""
    lines, weights, starts = _lines(texts)
    text_of = np.repeat(np.arange(len(texts)), np.diff(starts))
    labels = 1 - good[text_of].astype(int)
    for _ in range(rounds):
        field = LineField(*_fit_field(lines, labels, starts, steps))
        bad = _marginals(lines @ field.weights, field.change, starts)[0][:, 1]
        worst = np.maximum.reduceat(bad, starts[:-1])[text_of]
        labels = ((good[text_of] == 0) & ((bad >= 0.5) | (bad == worst))).astype(int)
    share = field.badness(texts)
    middle = (share[good == 1].mean() + share[good == 0].mean()) / 2
    slope, offset = 10.0, 10.0 * middle
    for _ in range(2000):
        error = 1 / (1 + np.exp(slope * share - offset)) - good
        slope, offset = slope + 5 * float((error * share).mean()), offset - 5 * float(error.mean())
    return LineField(field.weights, field.change, slope, offset)


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", per_label: int = 1500) -> LineField:
    """Fit to about ``per_label`` labelled documents of each kind.

    Without documents of both kinds there is nothing to tell apart, and every
    text scores 0.5.
    """
    sample = labelled_texts(docs, labels, label, per_label).toArrow()
    known = np.array(sample.column(1).to_pylist(), float)
    if len(set(known)) < 2:
        return LineField(np.zeros((_lines([b""])[0].shape[1], 2)), np.zeros((2, 2)), slope=0.0)
    return fit(text_bytes(sample.column(0).combine_chunks()), known)


def with_quality_score(docs: DataFrame, field: LineField, text: str = "text") -> DataFrame:
    """``docs`` plus ``score`` (0 to 1, higher is better) and ``predicted`` (1 from 0.5 on).

    Null and empty texts are scored as one empty line. Input columns of these
    names are replaced.
    """

    def judge(texts: list[bytes]) -> list[pa.Array]:
        score = field.score(texts)
        return [pa.array(score), pa.array((score >= 0.5).astype(np.int32))]

    return with_columns(docs, text, "score double, predicted int", judge)


def run_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, learned from two thirds of the labelled ones."""
    docs, labels = (read_table(spark, folder, name) for name in ("documents", "labels"))
    held_out = fold("doc_id", 3) == 1
    field = train(docs, labels.where(~held_out))
    return with_quality_score(docs.select("doc_id", "text", held_out.alias("held_out")), field).drop("text")
