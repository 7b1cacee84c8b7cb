"""Language-model scores from a Katz backoff model over words.

An n-gram seen in training has its count lowered by a Good-Turing discount.
What that frees is shared among the words never seen after the same history,
in proportion to the next shorter model, by a backoff weight that makes each
history's probabilities add up to 1. The recursion ends at single words, where
all unknown words together hold the freed mass.

The corpus is cut into slices of some MB of text. A slice keeps its distinct
n-grams as sorted 64-bit hashes and sends each once to the task that owns the
hash's range, whatever its frequency, so no n-gram is hot. That task adds up
all slices' counts and returns the totals in the order they came. Totals and
history sums are stored in tables partitioned by slice; evaluating a slice
reads only its own partition.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewise.llm.samples import fold
from scorewise.llm.texts import extended, gathered, hashes, mix, short_batches, spans_of, text_bytes
from scorewise.sources.store import open_store
from scorewise.sources.tables import read_table
from scorewise.workspace import new_folder

END, START = np.uint64(0xE17D), np.uint64(0x57A7)
#: Counts above this are trusted as they are.
TRUSTED = 5
#: A hash range is cut so narrow that it holds no more n-grams than about this many slices.
SLICES_A_RANGE = 2
#: Partition of the totals over all slices.
TOTALS = -1
_PACKED = "slice long, part int, bucket int, data binary"


def pack(values: np.ndarray) -> bytes:
    """Compress an array of 8-byte values byte plane by byte plane."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8).T)
    return len(values).to_bytes(8, "little") + pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def unpack(data: bytes, dtype: type = np.uint64) -> np.ndarray:
    n = int.from_bytes(data[:8], "little")
    planes = np.frombuffer(pa.decompress(data[8:], 8 * n, codec="zstd", asbytes=True), np.uint8) if n else np.empty(0, np.uint8)
    return np.ascontiguousarray(planes.reshape(8, n).T).view(dtype).ravel()


@dataclass(frozen=True)
class Grams:
    """One order's n-grams of a slice: distinct keys, and which of them each token ends."""

    keys: np.ndarray
    which: np.ndarray


def grams(words: np.ndarray, starts: np.ndarray, order: int) -> tuple[list[Grams], list[Grams]]:
    """For orders 1 to ``order``, the n-gram that ends at each token, and its history. Texts begin after START."""
    place = np.arange(len(words)) - np.repeat(starts[:-1], np.diff(starts))
    whole, before = [], []
    key, history = mix(words), np.zeros(len(words), np.uint64)
    for back in range(order):
        if back:
            earlier = np.where(place >= back, np.roll(words, back), START)
            history = mix(history * np.uint64(3) + mix(earlier + np.uint64(back)))
            key = mix(mix(words) + history)
        for found, keys in ((whole, key), (before, history)):
            found.append(Grams(*np.unique(keys, return_inverse=True)))
    return whole, before


def _spread(part: int, keys: np.ndarray, values: list[np.ndarray], buckets: int) -> Iterator[tuple[int, int, bytes, list[bytes]]]:
    """Cut sorted keys and their values into the ranges that the buckets own."""
    edges = np.array([(i << 64) // buckets for i in range(1, buckets)], np.uint64)
    cuts = [0, *np.searchsorted(keys, edges).tolist(), len(keys)]
    for bucket, (a, b) in enumerate(zip(cuts, cuts[1:])):
        if b > a:
            yield part, bucket, pack(np.diff(keys[a:b], prepend=np.uint64(0))), [pack(v[a:b]) for v in values]


def _sum_up(sent: DataFrame, folder: str) -> None:
    """Add each key's values over all slices and write every slice's totals to its partition of ``folder``.

    ``sent``: ``slice``, ``part``, ``bucket``, ``keys``, ``values``. The first
    value's totals carry the lowest bit 1 for the one slice that owns the key.
    Partition TOTALS gets, per part, how many keys have each total up to
    TRUSTED + 1, how many have any, and their sum.
    """

    def add(table: pa.Table) -> pa.Table:
        slices, part, bucket = table["slice"].to_pylist(), table["part"][0].as_py(), table["bucket"][0].as_py()
        keys = [np.cumsum(unpack(k.as_py()), dtype=np.uint64) for k in table["keys"]]
        values = [[unpack(v, np.float64) for v in row.as_py()] for row in table["values"]]
        cuts = np.cumsum([0, *map(len, keys)])
        distinct, first, which = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
        totals = [np.bincount(which, np.concatenate([v[i] for v in values]), len(distinct)) for i in range(len(values[0]))]
        owner = np.zeros(len(which))
        owner[first] = 1
        answers = []
        for a, b in zip(cuts, cuts[1:]):
            own = [t[which[a:b]] for t in totals]
            own[0] = own[0] * 2 + owner[a:b]
            answers.append(b"".join(len(p).to_bytes(8, "little") + p for p in map(pack, own)))
        counted = totals[0].astype(np.int64)
        report = np.concatenate([np.bincount(np.minimum(counted, TRUSTED + 2), minlength=TRUSTED + 3)[1 : TRUSTED + 2], [(counted > 0).sum(), counted.sum()]])
        n = len(slices) + 1
        return pa.table({"slice": pa.array([*slices, TOTALS], pa.int64()), "part": pa.array([part] * n, pa.int32()), "bucket": pa.array([bucket] * n, pa.int32()), "data": [*answers, pack(report.astype(np.uint64))]})

    sent.groupBy("part", "bucket").applyInArrow(add, _PACKED).repartition("slice").write.partitionBy("slice").parquet(folder)


def _answers(folder: str, slice_id: int, part: int) -> list[np.ndarray]:
    """The totals for a slice's keys of one part, in key order."""
    files, root = open_store(folder)
    found = files.get_file_info(pafs.FileSelector(posixpath.join(root, f"slice={slice_id}")))
    tables = [pq.read_table(f.path, filesystem=files, partitioning=None) for f in found if f.path.endswith(".parquet")]
    rows = [r for r in pa.concat_tables(tables).sort_by("bucket").to_pylist() if r["part"] == part]
    columns: list[list[np.ndarray]] = []
    for row in rows:
        at, own = 0, []
        while at < len(row["data"]):
            size = int.from_bytes(row["data"][at : at + 8], "little")
            own.append(unpack(row["data"][at + 8 : at + 8 + size], np.float64))
            at += 8 + size
        columns.append(own)
    return [np.concatenate(c) for c in zip(*columns)]


def _numbers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The numbers of packed reports, one a row, for Spark to add up."""
    for batch in batches:
        for row in batch.to_pylist():
            n = unpack(row["data"]).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array([row["part"]] * len(n), pa.int32()), pa.array(range(len(n)), pa.int32()), pa.array(n)], names=["part", "place", "n"])


def discounts(reports: np.ndarray) -> np.ndarray:
    """Factor for counts 0 to TRUSTED + 1 by Good-Turing, from how many n-grams have each count.

    Where a small corpus gives no factor between 0 and 1, half an occurrence is taken off.
    """
    n = np.concatenate([[0], reports[: TRUSTED + 1]]).astype(float)
    factors = np.ones(TRUSTED + 2)
    cut = (TRUSTED + 1) * n[TRUSTED + 1] / n[1] if n[1] else 1.0
    for r in range(1, TRUSTED + 1):
        better = ((r + 1) * n[r + 1] / (r * n[r]) - cut) / (1 - cut) if n[r] and cut != 1 else 0.0
        factors[r] = better if 0 < better < 1 else (r - 0.5) / r
    return factors


@dataclass(frozen=True)
class Model:
    """Where the counts and history sums are, and the corpus totals of each order."""

    order: int
    counts: str
    sums: list[str]
    reports: list[np.ndarray]

    def evaluate(self, slice_id: int, whole: list[Grams], before: list[Grams], order: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Per token: its probability by the model of ``order``, the n-gram's count, discount and ownership."""
        marked = _answers(self.counts, slice_id, order)[0][whole[order - 1].which].astype(np.int64)
        count, owned = marked // 2, marked % 2
        factor = discounts(self.reports[order - 1])[np.minimum(count, TRUSTED + 1)]
        if order == 1:
            report, total = self.reports[0], max(1, int(self.reports[0][-1]))
            freed = float(((1 - discounts(report)[1 : TRUSTED + 1]) * np.arange(1, TRUSTED + 1) * report[:TRUSTED]).sum()) / total
            spare = 0 if freed else 1
            return np.where(count > 0, factor * count / (total + spare), freed or 1 / (total + 1)), count, factor, owned
        shorter = self.evaluate(slice_id, whole, before, order - 1)[0]
        if len(self.sums) < order - 1:
            return shorter, count, factor, owned
        seen, freed, covered = (v[before[order - 1].which] for v in _answers(self.sums[order - 2], slice_id, order))
        seen = np.floor(seen / 2)
        spare = freed == 0  # every word after this history is frequent: one more occurrence stands for all others
        seen, freed = np.where(spare & (seen > 0), seen + 1, seen), np.where(spare, 1.0, freed)
        weight = np.where(seen > 0, freed / np.maximum(seen, 1) / np.maximum(1 - covered, 1e-12), 1.0)
        return np.where(count > 0, factor * count / np.maximum(seen, 1), weight * shorter), count, factor, owned


def _slices(docs: DataFrame, size: int) -> DataFrame:
    """One row per slice: its documents' ids, which of them train, where their tokens start, and the tokens' hashes.

    ``docs``: ``id``, ``text``, ``held_out``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in gathered(batches, "text", size):
            words = [t.lower().split() for t in text_bytes(batch.column("text"))]
            starts = spans_of(words) + np.arange(len(words) + 1)
            tokens = np.full(starts[-1], END)
            tokens[np.delete(np.arange(starts[-1]), starts[1:] - 1)] = hashes([w for text in words for w in text])
            types, which = np.unique(tokens, return_inverse=True)
            held = batch.column("held_out").fill_null(False)
            lists = [pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c) for c in (batch.column("id"), held, pa.array(starts))]
            packed = pa.compress(which.astype(np.int32).tobytes(), codec="zstd", asbytes=True)
            yield pa.RecordBatch.from_arrays([pa.array([uuid.uuid4().int >> 65]), *lists, pa.array([pack(types)], pa.binary()), pa.array([packed], pa.binary())], names=["slice", "ids", "held_out", "starts", "types", "which"])

    first = docs.select(F.lit(0).cast("long").alias("slice"), F.array("id").alias("ids")).schema
    return docs.select("id", "text", "held_out").mapInArrow(run, extended(first, "held_out array<boolean>, starts array<long>, types binary, which binary"))


def _tokens(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A slice's token hashes, where each text's start, and which tokens train."""
    starts = np.array(row["starts"], np.int64)
    which = np.frombuffer(pa.decompress(row["which"], 4 * int(starts[-1]), codec="zstd", asbytes=True), np.int32)
    return unpack(row["types"])[which], starts, np.repeat(~np.array(row["held_out"], bool), np.diff(starts))


def score_texts(docs: DataFrame, held_out: str, id: str = "doc_id", text: str = "text", order: int = 2, slice_bytes: int = 7 << 20) -> DataFrame:
    """Log10 probability of every text by a model of the texts whose ``held_out`` isn't true.

    Tokens are words with A-Z in lower case, then one end per text; null texts
    have just the end. Returns ``doc_id``, ``held_out``, ``n_tokens``,
    ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score``
    (add-one single words) and ``score``, one row per input row. With nothing
    to learn from, every token is unknown.
    """
    spark = docs.sparkSession
    short_batches(spark)
    folder = new_folder(spark, "katz")
    renamed = docs.select(docs[id].alias("id"), docs[text].alias("text"), docs[held_out].alias("held_out"))
    _slices(renamed, slice_bytes).write.option("compression", "zstd").parquet(f"{folder}/slices")
    slices = spark.read.parquet(f"{folder}/slices")
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-slices.count() // SLICES_A_RANGE))
    sent = "slice long, part int, bucket int, keys binary, values array<binary>"

    def batch_of(slice_id: int, rows: Iterator[tuple[int, int, bytes, list[bytes]]]) -> pa.RecordBatch:
        part, bucket, keys, values = zip(*rows)
        return pa.RecordBatch.from_arrays([pa.array([slice_id] * len(part), pa.int64()), pa.array(part, pa.int32()), pa.array(bucket, pa.int32()), pa.array(keys, pa.binary()), pa.array(values, pa.list_(pa.binary()))], names=["slice", "part", "bucket", "keys", "values"])

    def send_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for r in batch.to_pylist()):
            words, starts, train = _tokens(row)
            for number, found in enumerate(grams(words, starts, order)[0], 1):
                counts = np.bincount(found.which, train, len(found.keys))
                yield batch_of(row["slice"], _spread(number, found.keys, [counts], buckets))

    _sum_up(slices.mapInArrow(send_counts, sent), f"{folder}/counts")
    reports = [np.zeros(TRUSTED + 3, np.int64) for _ in range(order)]
    totals = spark.read.schema(_PACKED).parquet(f"{folder}/counts").where(F.col("slice") == TOTALS).select("part", "data")
    for part, place, n in totals.mapInArrow(_numbers, "part int, place int, n long").groupBy("part", "place").agg(F.sum("n")).collect():
        reports[part - 1][place] = n
    model = Model(order, f"{folder}/counts", [], reports)

    for longer in range(2, order + 1):

        def send_sums(batches: Iterator[pa.RecordBatch], model: Model = model, longer: int = longer) -> Iterator[pa.RecordBatch]:
            for row in (r for batch in batches for r in batch.to_pylist()):
                words, starts, _ = _tokens(row)
                whole, before = grams(words, starts, longer)
                shorter, count, factor, owned = model.evaluate(row["slice"], whole, before, longer)
                _, once = np.unique(whole[-1].which, return_index=True)
                once = once[(owned[once] > 0) & (count[once] > 0)]
                history, n = before[-1].which[once], len(before[-1].keys)
                values = [np.bincount(history, v[once], n) for v in (count, (1 - factor) * count, shorter)]
                yield batch_of(row["slice"], _spread(longer, before[-1].keys, values, buckets))

        _sum_up(slices.mapInArrow(send_sums, sent), f"{folder}/sums-{longer}")
        model = Model(order, model.counts, [*model.sums, f"{folder}/sums-{longer}"], reports)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_train, n_types = int(reports[0][-1]), int(reports[0][-2])
        for batch in batches:
            for i, row in enumerate(batch.to_pylist()):
                words, starts, _ = _tokens(row)
                whole, before = grams(words, starts, order)
                likely = np.log10(model.evaluate(row["slice"], whole, before, order)[0])
                count = model.evaluate(row["slice"], whole, before, 1)[1]
                base = np.log10((count + 1) / (n_train + n_types + 1))
                sums = [np.add.reduceat(v, starts[:-1]) for v in ((count > 0).astype(np.int64), base, likely)]
                ids = batch.column("ids")[i].values
                yield pa.RecordBatch.from_arrays([ids, pa.array(row["held_out"]), pa.array(np.diff(starts)), pa.array(sums[0]), pa.array(np.full(len(ids), n_train)), pa.array(sums[1]), pa.array(sums[2])], names=["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    schema = extended(renamed.select(F.col("id").alias("doc_id")).schema, "held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
    return slices.mapInArrow(score, schema)


def run_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents by a bigram model of six sevenths of them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return score_texts(docs.withColumn("held_out", fold("doc_id", 7) == 2), "held_out")
