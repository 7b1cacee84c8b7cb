"""Document fingerprints from prefix polynomial hashes.

A text's prefix array holds, for every position, a polynomial hash of the code
points before it. The hash of any span follows from two of its entries, so two
spans, of one text or of two, are compared in one step, and the longest common
extension from two places is found by binary search.

A fingerprint is a prefix array thinned out: its entries at the text's anchors,
the places after those few code points that hash lowest.
Texts that share passages share the anchors inside them, wherever the passages
stand. Their likeness is the part of the longer text that equal spans between
shared anchors cover. Fingerprints have a bounded size, and no text is needed
to compare them.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from scorewise.llm.texts import extended, parts, short_batches

#: A Mersenne prime, whose remainders need no division; products of two remainders fit in 64 bits.
PRIME = (1 << 31) - 1
BASE = 911382323
#: Code points hashed to choose an anchor.
GRAM = 8
ANCHORS = 32
#: Code points hashed at a time.
BLOCK = 1 << 16
_SHIFT, _PRIME = np.uint64(31), np.uint64(PRIME)
_ANCHOR = np.dtype([("gram", "<u4"), ("at", "<u4"), ("prefix", "<u4")])


def _folded(values: np.ndarray) -> np.ndarray:
    """Smaller values of the same remainders: under 2 ** 33 for any unsigned 64-bit value."""
    return (values & _PRIME) + (values >> _SHIFT)


def _remainders(values: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit values modulo the prime."""
    values = _folded(_folded(values))
    values[values >= _PRIME] -= _PRIME
    return values


def _powers(base: int) -> np.ndarray:
    """The powers of ``base`` from 0 up for a block, by doubling."""
    found = np.ones(1, np.uint64)
    while len(found) < BLOCK:
        found = np.concatenate([found, _remainders(found * np.uint64(pow(base, len(found), PRIME)))])
    return found


_UP, _DOWN = _powers(BASE), _powers(pow(BASE, -1, PRIME))


def _furthest(equal: Callable[[int], bool], low: int, high: int) -> int:
    """The last number from ``low`` to ``high`` up to which ``equal`` holds, by binary search."""
    while low < high:
        middle = (low + high + 1) // 2
        if equal(middle):
            low = middle
        else:
            high = middle - 1
    return low


class PrefixHashes:
    """The prefix array of a whole text."""

    def __init__(self, text: str):
        points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        self.length = len(points)
        self.sums = np.zeros(len(points) + 1, np.uint64)
        for start in range(0, len(points), BLOCK):
            block = points[start : start + BLOCK].astype(np.uint64) + np.uint64(1)
            sums = np.cumsum(_folded(block * _UP[: len(block)]))
            if start:
                sums = self.sums[start] + _folded(sums) % _PRIME * np.uint64(pow(BASE, start, PRIME))
            self.sums[start + 1 : start + 1 + len(block)] = _remainders(sums)

    def span(self, start: int, end: int) -> int:
        """Hash of the code points from ``start`` to ``end``, the same wherever they stand."""
        return (int(self.sums[end]) - int(self.sums[start])) * pow(BASE, -start, PRIME) % PRIME

    def common_extension(self, start: int, other: PrefixHashes, at: int) -> int:
        """How many code points from ``start`` on equal those of ``other`` from ``at`` on."""
        longest = min(self.length - start, other.length - at)
        return _furthest(lambda n: self.span(start, start + n) == other.span(at, at + n), 0, longest)

    def grams(self) -> np.ndarray:
        """For each position but 0, a hash of the GRAM code points before it, or of all if they are fewer.

        A gram that occurred before gets another value each time, so that
        texts of one repeated phrase have anchors all along.
        """
        found = np.empty(self.length, np.uint64)
        for start in range(0, self.length, BLOCK):
            end = min(start + BLOCK, self.length)
            spans = self.sums[start + 1 : end + 1] + _PRIME
            before = self.sums[max(start + 1 - GRAM, 0) : max(end + 1 - GRAM, 0)]
            spans[len(spans) - len(before) :] -= before
            spans = _remainders(spans) * _DOWN[: end - start]
            found[start:end] = _remainders(_remainders(spans) * np.uint64(pow(BASE, -start, PRIME)) if start else spans)
        order = np.sort((found << np.uint64(32)) | np.arange(self.length, dtype=np.uint64))
        values, places = order >> np.uint64(32), order & np.uint64(0xFFFFFFFF)
        starts = np.flatnonzero(np.diff(values, prepend=np.uint64(1 << 40)))
        occurrence = np.arange(self.length) - np.repeat(starts, np.diff(np.append(starts, self.length)))
        mixed = (values + occurrence.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)) * np.uint64(0x9E3779B97F4A7C15)
        found[places.astype(np.int64)] = mixed >> np.uint64(32)
        return found


def fingerprint(text: str, anchors: int = ANCHORS) -> str:
    """Length and hash of the whole text, then the anchors in their order, in base 64."""
    hashes = PrefixHashes(text)
    grams = hashes.grams()
    lowest = np.argpartition(grams, anchors)[:anchors] if len(grams) > anchors else np.arange(len(grams))
    at = np.sort(lowest)
    chosen = np.empty(len(at), _ANCHOR)
    chosen["gram"], chosen["at"], chosen["prefix"] = grams[at], at + 1, hashes.sums[at + 1]
    whole = xxhash.xxh3_64_intdigest(text.encode("utf-8", "surrogatepass"))
    head = np.array([len(grams), hashes.sums[-1], whole & 0xFFFFFFFF, whole >> 32], "<u4")
    return base64.b64encode(head.tobytes() + chosen.tobytes()).decode()


class Fingerprint:
    """A fingerprint read back: a prefix array known at its anchors and at both ends."""

    def __init__(self, code: str):
        self.data = base64.b64decode(code)
        self.end = tuple(np.frombuffer(self.data, "<u4", 2).tolist())

    @cached_property
    def anchors(self) -> dict[int, tuple[int, int]]:
        """Position and prefix hash of each anchor, by the hash that chose it, in the order of the text."""
        found = np.frombuffer(self.data, _ANCHOR, offset=16)
        return dict(zip(found["gram"].tolist(), zip(found["at"].tolist(), found["prefix"].tolist())))


def _equal(one: tuple, to_one: tuple, other: tuple, to_other: tuple) -> bool:
    """Whether two places of one text and two of another enclose the same code points."""
    if to_one[0] - one[0] != to_other[0] - other[0]:
        return False
    return ((to_one[1] - one[1]) * pow(BASE, other[0] - one[0], PRIME) - to_other[1] + other[1]) % PRIME == 0


def likeness(one: Fingerprint, other: Fingerprint) -> float:
    """Part of the longer text, 0 to 1, that the two texts have in common; 1 for equal texts.

    From each shared anchor, a binary search finds the furthest one up to
    which the texts are equal. What such a passage holds beyond its last
    anchor isn't counted, so the likeness is a little low by nature.
    """
    if one.data[:16] == other.data[:16]:
        return 1.0
    places = [((0, 0), (0, 0)), *((one.anchors[g], other.anchors[g]) for g in one.anchors if g in other.anchors), (one.end, other.end)]
    covered = start = 0
    while start < len(places) - 1:
        (left, right), last = places[start], len(places) - 1
        end = _furthest(lambda i: _equal(left, places[i][0], right, places[i][1]), start, last)
        covered += places[end][0][0] - left[0]
        start = max(end, start + 1)
    return covered / max(one.end[0], other.end[0])


def with_fingerprints(docs: DataFrame, texts: dict[str, str], anchors: int = ANCHORS) -> DataFrame:
    """``docs`` plus a fingerprint column for each text column: ``texts`` maps new names to text columns.

    A null text counts as an empty one. Equal texts have equal fingerprints.
    Input columns that bear a new name are replaced. Nothing is shuffled.
    """
    short_batches(docs.sparkSession)
    kept = [c for c in docs.columns if c not in texts]
    source = docs.select(*[docs[c] for c in kept], *[docs[text].alias(f"__text{i}") for i, text in enumerate(texts.values())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts([batch], "__text0"):
                columns = [part.column(len(kept) + i).to_pylist() for i in range(len(texts))]
                found = {text: fingerprint(text, anchors) for text in {t or "" for column in columns for t in column}}
                new = [pa.array([found[t or ""] for t in column], pa.string()) for column in columns]
                yield pa.RecordBatch.from_arrays([*part.columns[: len(kept)], *new], names=[*kept, *texts])

    return source.mapInArrow(run, extended(docs.select(*[docs[c] for c in kept]).schema, ", ".join(f"`{name}` string" for name in texts)))


def with_likeness(prints: DataFrame, pairs: dict[str, tuple[str, str]]) -> DataFrame:
    """``prints`` plus the likeness of two fingerprint columns under each name of ``pairs``; null if either is null."""
    kept = [c for c in prints.columns if c not in pairs]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            new = []
            for sides in pairs.values():
                one, other = ([Fingerprint(c) if c else None for c in batch.column(s).to_pylist()] for s in sides)
                new.append(pa.array([likeness(a, b) if a and b else None for a, b in zip(one, other)], pa.float64()))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *new], names=[*kept, *pairs])

    return prints.mapInArrow(run, extended(prints.select(*kept).schema, ", ".join(f"`{name}` double" for name in pairs)))
