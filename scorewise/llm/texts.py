"""Words of texts and Arrow batches: helpers that every text operator shares.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return; ``bytes.split()`` splits on exactly these six. A
null text counts as an empty one.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType, _parse_datatype_string

Compute = Callable[[list[bytes]], Sequence[pa.Array]]


def parts(batches: Iterator[pa.RecordBatch], text: str, size: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of about ``size`` bytes of text, or list items, which bounds a task's memory.

    A longer text is a slice of its own.
    """
    for batch in batches:
        column = batch.column(text)
        measure = pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
        lengths = pc.fill_null(measure(column), 0).to_numpy(zero_copy_only=False)
        slices = np.cumsum(lengths, dtype=np.int64) // size
        cuts = [0, *(np.flatnonzero(np.diff(slices)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                yield batch.slice(start, end - start)


def gathered(batches: Iterator[pa.RecordBatch], text: str, size: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at least ``size`` bytes of text, except the last."""
    held, total = [], 0
    for part in parts(batches, text):
        held.append(part)
        total += pc.sum(pc.binary_length(part.column(text))).as_py() or 0
        if total >= size:
            yield pa.concat_batches(held)
            held, total = [], 0
    if held:
        yield pa.concat_batches(held)


def short_batches(spark: SparkSession) -> None:
    """Send 1,500 rows at a time to Python, unless the session sets a number of its own.

    Spark counts batches in rows, and its usual 10,000 are too many for documents.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if spark.conf.get(name) == "10000":
        spark.conf.set(name, "1500")


def text_bytes(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each text; null gives empty bytes."""
    return [text or b"" for text in column.cast(pa.binary()).to_pylist()]


def hashes(words: list[bytes]) -> np.ndarray:
    """One 64-bit content hash per word, the same in every process."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def release_memory() -> None:
    """Hand back to the system what a task has freed. Spark keeps idle Python workers, and they would keep it."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def extended(schema: StructType, more: str) -> StructType:
    """``schema`` followed by the columns written in ``more``."""
    return StructType([*schema.fields, *_parse_datatype_string(more).fields])


def with_columns(docs: DataFrame, text: str, schema: str, compute: Compute, size: int = 2 << 20, done: Callable[[], None] = lambda: None) -> DataFrame:
    """``docs`` plus the columns of ``schema``, computed from column ``text``, ``size`` bytes at a time.

    Input columns that bear a new column's name are replaced. Nothing is
    shuffled. ``done`` is called when a task has no more rows.
    """
    short_batches(docs.sparkSession)
    new = _parse_datatype_string(schema)
    kept = [c for c in docs.columns if c not in new.names]
    source = docs.select(*[docs[c] for c in kept], docs[text].alias("__text"))
    result = StructType([*docs.select(*[docs[c] for c in kept]).schema.fields, *new.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches, "__text", size):
            columns = compute(text_bytes(batch.column(len(kept))))
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(kept)], *columns], names=[*kept, *new.names])
        done()
        release_memory()

    return source.mapInArrow(run, result)


def spans_of(words: list[list[bytes]]) -> np.ndarray:
    """Where each text's words start in the concatenation of all words, and their total."""
    return np.concatenate([[0], np.cumsum([len(w) for w in words], dtype=np.int64)]).astype(np.int64)
