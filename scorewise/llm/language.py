"""Language identification with averaged subword embeddings.

A text is the mean of the embeddings of its byte n-grams, hashed into a fixed
number of buckets, followed by a linear softmax. Both layers are trained by
stochastic gradient descent on a bounded sample. As everything up to the
softmax is linear, a trained model keeps just each bucket's contribution to
each language, and scoring a text is a sum of table rows.

Confidences are calibrated on sample documents that weren't trained on: a
temperature makes them match accuracy, and a text is rejected when its
confidence is far below that of any calibration document.

A text in a language that wasn't learned can still look much more like one of
the learned languages than the others. So each bucket also keeps how common it
is in each language, and a text is rejected as well when its n-grams are far
rarer in every language than those of calibration texts about as long.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewise.llm.samples import even_sample, fold
from scorewise.llm.texts import text_bytes, with_columns
from scorewise.sources.tables import read_table

BUCKETS = 1 << 16
LENGTHS = (2, 3, 4)
DIMENSIONS = 16
UNKNOWN = "und"
_PAD = b" " * max(LENGTHS)
_FACTORS = np.array([2654435761, 2246822519, 3266489917, 668265263], np.uint32)
#: Positions looked up at a time.
_BLOCK = 1 << 18
#: Longest texts told apart by length: 2 to this power bytes.
_LONGEST = 12
#: Share of a text given to each bucket, so that n-grams never seen in training count as rare.
_UNSEEN = 1e-4


def _buckets(data: np.ndarray, length: int) -> np.ndarray:
    """Bucket of the n-gram that starts at each byte."""
    n = len(data) - length + 1
    found = np.full(n, length * 40503, np.uint32)
    for i in range(length):
        found += data[i : i + n] * _FACTORS[i]
    return ((found ^ (found >> np.uint32(15))) * np.uint32(2246822519)) >> np.uint32(16)


def has_letter(text: bytes) -> bool:
    return any(map(str.isalpha, text.decode("utf-8", "replace")))


def _bytes_of(text: bytes) -> np.ndarray:
    return np.frombuffer(b" " + text.lower() + _PAD, np.uint8).astype(np.uint32)


def _counts(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """A text's buckets and the share of its n-grams in each."""
    data = _bytes_of(text)
    found = np.concatenate([_buckets(data, n)[: len(text) + 1] for n in LENGTHS])
    buckets, n = np.unique(found, return_counts=True)
    return buckets, (n / len(found)).astype(np.float32)


@dataclass(frozen=True)
class LanguageModel:
    """``table``: what each bucket adds to each language's score, then its log frequency in each, ready for averaging.

    ``rarest``: by text length and language, the lowest mean log frequency of a text in that language.
    """

    languages: list[str]
    table: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    lowest: float = 0.0
    rarest: np.ndarray | None = None

    def averages(self, texts: list[bytes]) -> np.ndarray:
        """One row per text: the mean of the table's rows over its n-grams."""
        padded = [b" " + t.lower() + _PAD for t in texts]
        starts = np.cumsum([0, *map(len, padded)])
        data = np.frombuffer(b"".join(padded), np.uint8)
        totals = np.zeros((len(texts), self.table.shape[1]))
        bounds = np.stack([starts[:-1], starts[1:] - len(_PAD)], axis=1).ravel()
        for begin in range(0, len(data) - len(_PAD), _BLOCK):
            end = min(begin + _BLOCK, len(data) - len(_PAD))
            block = data[begin : end + len(_PAD)].astype(np.uint32)
            rows = sum(self.table[_buckets(block, n)[: end - begin]] for n in LENGTHS)
            inside = np.searchsorted(bounds, [begin, end])
            cuts = np.concatenate([[begin], bounds[inside[0] : inside[1]]])
            owner = np.concatenate([[inside[0] - 1], np.arange(*inside)])
            full = np.append(np.diff(cuts) > 0, cuts[-1] < end)
            sums = np.add.reduceat(rows, cuts[full] - begin, axis=0, dtype=np.float64)
            text = owner[full] % 2 == 0
            np.add.at(totals, owner[full][text] // 2, sums[text])
        return totals / (np.array([len(t) + 1 for t in texts])[:, None] * len(LENGTHS))

    def probabilities(self, averages: np.ndarray) -> np.ndarray:
        """One row of language probabilities per text."""
        scores = (averages[:, : len(self.languages)] + self.bias) / self.temperature
        likely = np.exp(scores - scores.max(axis=1, keepdims=True))
        return likely / likely.sum(axis=1, keepdims=True)

    def foreign(self, texts: list[bytes], averages: np.ndarray) -> np.ndarray:
        """Which texts have n-grams too rare for every language."""
        if self.rarest is None:
            return np.zeros(len(texts), bool)
        return (averages[:, len(self.languages) :] < self.rarest[_length_classes(texts)]).all(axis=1)


def _length_classes(texts: list[bytes]) -> np.ndarray:
    return np.array([min(len(t).bit_length(), _LONGEST) for t in texts], np.int64)


def fit(texts: list[bytes], languages: list[str], epochs: int = 6, rate: float = 4.0, seed: int = 7) -> LanguageModel:
    """Train on whole texts and on a short piece of each, so that short texts are judged well too."""
    rng = np.random.default_rng(seed)
    names = sorted(set(languages))
    kept = rng.random(len(texts)) < 0.85
    examples = []
    common = np.full((BUCKETS, len(names)), _UNSEEN)
    for text, language, train in zip(texts, languages, kept):
        if train and text.strip():
            start = int(rng.integers(0, max(1, len(text) - 40)))
            examples += [(*_counts(part), names.index(language)) for part in (text, text[start : start + int(rng.integers(12, 120))])]
            buckets, share, right = examples[-2]
            common[buckets, right] += share
    embedding = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    output = rng.normal(0, 0.1, (DIMENSIONS, len(names))).astype(np.float32)
    bias = np.zeros(len(names), np.float32)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in rng.permutation(len(examples)):
            buckets, share, right = examples[i]
            mean = share @ embedding[buckets]
            scores = mean @ output + bias
            error = np.exp(scores - scores.max())
            error /= error.sum()
            error[right] -= 1
            embedding[buckets] -= np.outer(share, step * 8 * (output @ error))
            output -= step * 0.1 * np.outer(mean, error)
            bias -= step * 0.01 * error
    frequency = np.log(common / common.sum(axis=0)).astype(np.float32)
    model = LanguageModel(names, np.hstack([embedding @ output, frequency]), bias)
    held = [(t, names.index(l)) for t, l, train in zip(texts, languages, kept) if not train and has_letter(t)]
    return _calibrated(model, *zip(*held)) if held else model


def _calibrated(model: LanguageModel, texts: tuple[bytes, ...], right: tuple[int, ...]) -> LanguageModel:
    """With the temperature of least log loss, half the lowest confidence seen as its limit, and the limits of rarity."""
    averages = model.averages(list(texts))

    def loss(temperature: float) -> float:
        return -np.log(replace(model, temperature=temperature).probabilities(averages)[np.arange(len(right)), list(right)] + 1e-9).mean()

    best = replace(model, temperature=min((0.25, 0.5, 1.0, 2.0, 4.0), key=loss))
    lowest = float(best.probabilities(averages).max(axis=1).min()) / 2
    return replace(best, lowest=max(lowest, 1 / len(best.languages) * 1.05), rarest=_rarest(model, texts, np.array(right)))


def _rarest(model: LanguageModel, texts: tuple[bytes, ...], right: np.ndarray) -> np.ndarray:
    """Limits of the mean log frequency, by length class and language.

    Pieces of the texts stand for shorter texts. A limit lies below the
    language's median by twice what all but 1 % of the pieces
    of that length stay within, so a few odd texts don't move it. Lengths that
    no text reaches have the limits of the longest that one does.
    """
    rng = np.random.default_rng(11)
    limits = np.full((_LONGEST + 1, len(model.languages)), -np.inf)
    for length in range(1, _LONGEST + 1):
        long = [i for i, t in enumerate(texts) if len(t).bit_length() >= length]
        if not long:
            limits[length:] = limits[length - 1]
            break
        pieces = []
        for i in long:
            size = len(texts[i]) if length == _LONGEST else int(rng.integers(1 << (length - 1), min(len(texts[i]), (1 << length) - 1) + 1))
            start = int(rng.integers(0, len(texts[i]) - size + 1))
            pieces.append(texts[i][start : start + size])
        own = model.averages(pieces)[np.arange(len(long)), len(model.languages) + right[long]]
        medians = np.array([np.median(own[right[long] == k]) if (right[long] == k).any() else np.inf for k in range(len(model.languages))])
        medians = np.where(np.isinf(medians), medians.min(), medians)
        limits[length] = medians + 2 * np.quantile(own - medians[right[long]], 0.01)
    return limits


def train(docs: DataFrame, id: str = "doc_id", text: str = "text", label: str = "lang", per_language: int = 1000) -> LanguageModel:
    """Fit on about ``per_language`` documents of each language; rows without text or language don't count.

    Without any such row, the model knows no language: it calls every text
    ``und`` with score 0 and rejects only texts without a letter.
    """
    labelled = docs.where(F.col(text).isNotNull() & F.col(label).isNotNull()).select(id, text, label)
    sample = even_sample(labelled, label, id, per_language).select(text, label).orderBy(F.xxhash64(text)).toArrow()
    if not sample.num_rows:
        return LanguageModel([UNKNOWN], np.zeros((BUCKETS, 2), np.float32), np.zeros(1, np.float32))
    return fit(text_bytes(sample.column(0).combine_chunks()), sample.column(1).to_pylist())


def with_language(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` plus ``lang_pred``, ``score`` (0 to 1) and ``rejected``.

    Null texts and texts without a letter get ``und``, score 0, rejected.
    Other texts get the likeliest language, rejected or not. Input columns of
    these names are replaced.
    """

    def predict(texts: list[bytes]) -> list[pa.Array]:
        averages = model.averages(texts)
        likely = model.probabilities(averages)
        spoken, best = np.array([has_letter(t) for t in texts]), likely.argmax(axis=1)
        names = [model.languages[b] if s else UNKNOWN for b, s in zip(best, spoken)]
        score = np.where(np.array(names) == UNKNOWN, 0.0, likely.max(axis=1))
        return [pa.array(names, pa.string()), pa.array(score), pa.array(~spoken | (score < model.lowest) | model.foreign(texts, averages))]

    return with_columns(docs, text, "lang_pred string, score double, rejected boolean", predict)


def run_language(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = fold("doc_id", 3) == 1
    return with_language(docs.select("doc_id", "text", held_out.alias("held_out")), train(docs.where(~held_out))).drop("text")
