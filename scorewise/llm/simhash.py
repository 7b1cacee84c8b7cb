"""Near-duplicate documents by SimHash, found with anchor points.

Every text gets a 64-bit fingerprint from the hashes of its word shingles.
Documents whose fingerprints differ in few bits belong together.

To find close fingerprints without comparing all pairs, the 64 bits are cut
into pieces, so many that two linked fingerprints differ in at most one bit of
some piece. The code words of the [31, 26] Hamming code are the anchors of a
piece: every piece lies within one bit of exactly one anchor (the covering
radius), so both fingerprints of a link lie within 1 + 1 = 2 bits of the first
one's anchor. Each distinct fingerprint is sent to all anchors within two bits
of each piece, and only fingerprints that meet at an anchor are compared, on
all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewise.llm.texts import with_columns
from scorewise.operators.components import connected_components
from scorewise.sources.tables import read_table
from scorewise.workspace import new_folder

CODE_LENGTH = 31
#: Runs of at most this many fingerprints are checked for links before any is followed.
LOOK_AHEAD = 16


def fingerprint(text: bytes, shingle: int) -> int:
    """Majority bit over the XXH64 hashes (seed 42) of all ``shingle``-word runs, repeats included.

    A-Z count as lower case. A text of fewer words is one shingle; one without words gives 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    first, last = [0, *ends.tolist()], (ends - 1).tolist()
    digest, k = xxhash.xxh64_intdigest, min(shingle, len(words))
    found = [digest(joined[s:e], 42) for s, e in zip(first, last[k - 1 :])]
    bits = np.unpackbits(np.array(found, np.uint64).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    majority = bits.sum(axis=0, dtype=np.uint32) * 2 > len(found)
    return int(np.packbits(majority, bitorder="little").view(np.int64)[0])


def with_fingerprints(docs: DataFrame, text: str = "text", shingle: int = 4) -> DataFrame:
    """``docs`` with a column ``fingerprint``, the 64 bits as a signed long."""
    return with_columns(docs, text, "fingerprint long", lambda texts: [pa.array([fingerprint(t, shingle) for t in texts], pa.int64())])


def _pieces(max_bits: int) -> list[tuple[int, int]]:
    """Shift and width of each piece: enough that one has at most a single differing bit."""
    n = max(3, max_bits // 2 + 1)
    cuts = [64 * i // n for i in range(n + 1)]
    return [(a, b - a) for a, b in zip(cuts, cuts[1:])]


def anchors_within_two(values: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and code words: all anchors within two bits of ``width``-bit values.

    Bit i of a value has the check value i + 1; a code word's check values XOR
    to 0. Values are padded to 31 bits with zeros; code words with two padding
    bits set are nobody's nearest anchor and are left out.
    """
    check = np.zeros(len(values), np.int64)
    for i in range(width):
        check ^= np.where((values >> i) & 1, i + 1, 0)
    rows, words = [np.arange(len(values))], [np.where(check > 0, values ^ ((1 << check) >> 1), values)]
    for i in range(1, width + 1):
        other = check ^ i
        near = np.flatnonzero((check > 0) & (other > 0) & ((other > i) | (other > width)))
        rows.append(near)
        words.append(values[near] ^ (1 << (i - 1)) ^ (1 << (other[near] - 1)))
    return np.concatenate(rows), np.concatenate(words)


def _links_of_group(prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that join the close fingerprints of one anchor: a tree per cluster, never all pairs."""
    links, left = [], prints
    while len(left):
        frontier, left = [left[0]], left[1:]
        while frontier and len(left):
            one = frontier.pop()
            near = np.bitwise_count(left ^ one) <= max_bits
            if near.any():
                frontier.extend(left[near])
                links.extend((one, x) for x in left[near])
                left = left[~near]
    return links


def _links(keys: np.ndarray, prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links within each run of equal keys. Most runs have none, which a vectorised look ahead finds out."""
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    sizes = np.diff(np.append(starts, len(keys)))
    linked = sizes > LOOK_AHEAD
    run = np.repeat(np.arange(len(starts)), sizes)
    for ahead in range(1, min(LOOK_AHEAD, int(sizes.max(initial=1)))):
        near = (keys[ahead:] == keys[:-ahead]) & (np.bitwise_count(prints[ahead:] ^ prints[:-ahead]) <= max_bits)
        linked[run[:-ahead][near]] = True
    return [x for i in np.flatnonzero(linked) for x in _links_of_group(prints[starts[i] : starts[i] + sizes[i]], max_bits)]


def _edges(prints: DataFrame, max_bits: int) -> DataFrame:
    """Edges ``a``, ``b`` that connect all distinct fingerprints within ``max_bits`` of each other."""

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False)
            for n, (shift, width) in enumerate(_pieces(max_bits)):
                rows, words = anchors_within_two((values >> shift) & ((1 << width) - 1), width)
                yield pa.RecordBatch.from_arrays([pa.array((n << CODE_LENGTH) | words), pa.array(values[rows])], names=["anchor", "print"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, prints = np.empty(0, np.int64), np.empty(0, np.uint64)
        for batch in batches:
            keys = np.concatenate([keys, batch.column(0).to_numpy()])
            prints = np.concatenate([prints, batch.column(1).to_numpy().view(np.uint64)])
            whole = np.searchsorted(keys, keys[-1]) if len(keys) else 0
            yield edges_of(keys[:whole], prints[:whole])
            keys, prints = keys[whole:], prints[whole:]
        yield edges_of(keys, prints)

    def edges_of(keys: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        links = np.array(_links(keys, prints, max_bits) if len(keys) else [], np.uint64).view(np.int64).reshape(-1, 2)
        return pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], names=["a", "b"])

    spread_out = prints.mapInArrow(spread, "anchor long, print long")
    return spread_out.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """One row per input row: ``doc_id``, ``fingerprint`` (long) and ``component_id``.

    Fingerprints at most ``max_bits`` bits apart are linked; ``component_id``
    is the smallest id reachable over links, the row's own included. Null and
    empty texts share fingerprint 0. A row with a null id gets the smallest
    id of its group, null if the whole group has none; repeated rows are kept.
    """
    spark = docs.sparkSession
    folder = new_folder(spark, "fingerprints")
    with_fingerprints(docs.select(docs[id].alias("doc_id"), docs[text].alias("text")), "text", shingle).drop("text").write.parquet(folder)
    prints = spark.read.parquet(folder)
    groups = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    roots = connected_components(_edges(groups.select("fingerprint"), max_bits))
    named = groups.join(roots, groups.fingerprint == roots.node, "left").select("fingerprint", "least", F.coalesce("root", "fingerprint").alias("root"))
    least = named.groupBy("root").agg(F.min("least").alias("component_id"))
    return prints.join(named.join(least, "root").select("fingerprint", "component_id"), "fingerprint").select("doc_id", "fingerprint", "component_id")


def run_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents: 4-word shingles, at most 4 differing bits."""
    found = near_duplicates(read_table(spark, folder, "documents"), shingle=4, max_bits=4)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
