"""Byte-level BPE encoding and decoding with recursive SQL.

Spark spreads the documents; within a task, DuckDB holds the merge table and
one row per token position of every distinct piece of text not seen before.
Each step of a recursive query joins neighbouring positions to the merge table
and contracts each piece's leftmost pair of lowest rank, until no pair of the
piece is left. Decoding joins ids to their bytes and concatenates them in
order.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewise.llm.texts import extended, parts, release_memory, spans_of, with_columns
from scorewise.sources.tables import read_table

#: Splits a text into the pieces that are encoded one by one.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pieces over this many bytes are contracted at several places in a step.
LONG = 64
#: Distinct pieces a Python worker remembers before it starts afresh.
REMEMBERED = 500_000

# Words are numbered and hold at most 256 bytes, so a position in the whole
# slice tells the word too and one plain sort puts all neighbours side by side.
CONTRACT = """
WITH RECURSIVE state(w, i, t, live) AS (
    SELECT w, (w::BIGINT << 8) + i, t, true FROM letters
    UNION ALL
    (WITH paired AS (
        SELECT w, i, t, lead(t) OVER o AS following, lead(w) OVER o AS beside, lag(i) OVER o AS previous
        FROM state WHERE live WINDOW o AS (ORDER BY i)
    ), ranked AS (
        SELECT p.w, p.i, p.t, p.previous, m.merged
        FROM paired p LEFT JOIN merges m ON m.a = p.t AND m.b = CASE WHEN p.beside = p.w THEN p.following END
    ), best AS (
        SELECT w, min((merged::BIGINT << 40) + i) & ((1::BIGINT << 40) - 1) AS at FROM ranked GROUP BY w
    )
    SELECT r.w, r.i, CASE WHEN b.at = r.i THEN r.merged ELSE r.t END, b.at IS NOT NULL
    FROM ranked r JOIN best b USING (w)
    WHERE b.at IS NULL OR r.previous IS DISTINCT FROM b.at)
)
SELECT w, t FROM state WHERE NOT live ORDER BY i
"""

# The same, but where no later merge can outrank the pair, all places that hold
# it are contracted at once, every other one where they overlap.
CONTRACT_LONG = """
WITH RECURSIVE state(w, i, t, live) AS (
    SELECT w, i, t, true FROM letters
    UNION ALL
    (WITH paired AS (
        SELECT w, i, t, lead(t) OVER o AS following, row_number() OVER o AS k
        FROM state WHERE live WINDOW o AS (PARTITION BY w ORDER BY i)
    ), ranked AS (
        SELECT p.w, p.i, p.t, p.k, m.merged, m.final FROM paired p LEFT JOIN merges m ON m.a = p.t AND m.b = p.following
    ), best AS (
        SELECT w, min(merged::BIGINT * 4294967296 + i) AS at FROM ranked GROUP BY w
    ), places AS (
        SELECT r.w, r.k, r.merged, r.k - row_number() OVER (PARTITION BY r.w ORDER BY r.k) AS run
        FROM ranked r JOIN best b USING (w)
        WHERE r.merged = b.at // 4294967296 AND (r.final OR r.i = b.at % 4294967296)
    ), taken AS (
        SELECT w, k, merged FROM places QUALIFY row_number() OVER (PARTITION BY w, run ORDER BY k) % 2 = 1
    )
    SELECT r.w, r.i, coalesce(h.merged, r.t), b.at IS NOT NULL
    FROM ranked r JOIN best b USING (w) LEFT JOIN taken h ON h.w = r.w AND h.k = r.k
    ANTI JOIN taken before ON before.w = r.w AND before.k = r.k - 1)
)
SELECT w, t FROM state WHERE NOT live ORDER BY w, i
"""

DECODE = "SELECT d, string_agg(letters, '' ORDER BY i) FROM tokens JOIN vocabulary USING (t) GROUP BY d ORDER BY d"


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and ranks of a ``.tiktoken`` file: base64 token, space, rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _connect() -> duckdb.DuckDBPyConnection:
    return duckdb.connect(config={"threads": 1, "memory_limit": "300MB"})


def merge_table(ranks: dict[bytes, int]) -> pa.Table:
    """Every pair of tokens whose bytes make up a third one.

    ``final``: no pair that holds the merged token has a lower rank than it.
    """
    pairs = np.array([(ranks[t[:k]], ranks[t[k:]], rank) for t, rank in ranks.items() for k in range(1, len(t)) if t[:k] in ranks and t[k:] in ranks], np.int32).reshape(-1, 3)
    lowest = np.full(max(ranks.values()) + 1, np.iinfo(np.int32).max, np.int32)
    for side in (0, 1):
        np.minimum.at(lowest, pairs[:, side], pairs[:, 2])
    return pa.table({"a": pairs[:, 0], "b": pairs[:, 1], "merged": pairs[:, 2], "final": lowest[pairs[:, 2]] > pairs[:, 2]})


class Encoder:
    """Encodes texts, remembering the ids of each distinct piece."""

    def __init__(self, ranks: dict[bytes, int]):
        self.split = regex.compile(PATTERN).findall
        self.ranks = ranks
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.merges = merge_table(ranks)
        self.connection: duckdb.DuckDBPyConnection | None = None
        self.forget()

    def rest(self) -> None:
        """Keep the pieces for the next task, but not the database's memory."""
        if self.connection:
            self.connection.close()
            self.connection = None

    def forget(self) -> None:
        self.numbers: dict[str, int] = {}
        self.ids, self.starts = np.empty(0, np.int32), np.zeros(1, np.int64)

    def _contract(self, pieces: list[bytes], statement: str) -> tuple[np.ndarray, np.ndarray]:
        """Piece number and id of every token, in order."""
        if not self.connection:
            self.connection = _connect()
            self.connection.register("merges_read", self.merges)
            self.connection.execute("CREATE TABLE merges AS FROM merges_read")
        sizes = np.array([len(p) for p in pieces])
        cuts = np.cumsum(sizes) - sizes
        data = np.frombuffer(b"".join(pieces), np.uint8)
        letters = {"w": np.repeat(np.arange(len(pieces)), sizes), "i": np.arange(len(data)) - np.repeat(cuts, sizes), "t": self.bytes[data]}
        self.connection.register("letters", pa.table(letters))
        found = self.connection.execute(statement).fetchnumpy()
        return np.asarray(found["w"]), np.asarray(found["t"])

    def _learn(self, pieces: list[str]) -> None:
        """Add the ids of new pieces."""
        data = [p.encode() for p in pieces]
        known = np.array([self.ranks.get(p, -1) for p in data], np.int32)
        sizes = np.array([len(p) for p in data])
        owner, ids = [np.flatnonzero(known >= 0)], [known[known >= 0]]
        for chosen, statement in (((known < 0) & (sizes <= LONG), CONTRACT), ((known < 0) & (sizes > LONG), CONTRACT_LONG)):
            if (at := np.flatnonzero(chosen)).size:
                which, found = self._contract([data[i] for i in at], statement)
                owner.append(at[which])
                ids.append(found.astype(np.int32))
        order = np.argsort(np.concatenate(owner), kind="stable")
        self.ids = np.concatenate([self.ids, np.concatenate(ids)[order]])
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(np.bincount(np.concatenate(owner), minlength=len(pieces)))])

    def encode(self, texts: list[bytes]) -> pa.Array:
        """A list of ids per text."""
        if len(self.numbers) > REMEMBERED:
            self.forget()
        seen, numbers = len(self.numbers), self.numbers
        pieces = [np.array([numbers.setdefault(p, len(numbers)) for p in self.split(t.decode())], np.int64) for t in texts]
        if len(numbers) > seen:
            self._learn(list(numbers)[seen:])
        which = np.concatenate(pieces)
        sizes = self.starts[which + 1] - self.starts[which]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.repeat(self.starts[which] - ends[:-1], sizes) + np.arange(ends[-1])]
        return pa.ListArray.from_arrays(pa.array(ends[spans_of(pieces)].astype(np.int32)), pa.array(ids))


@lru_cache(maxsize=1)
def encoder_of(vocabulary: tuple[tuple[bytes, int], ...]) -> Encoder:
    """The process's encoder. Spark reuses Python workers, so later tasks find the pieces of earlier ones."""
    return Encoder(dict(vocabulary))


def with_ids(docs: DataFrame, ranks: dict[bytes, int], text: str = "text") -> DataFrame:
    """``docs`` plus ``ids``, the text's token ids; empty for null and empty texts.

    No special tokens: their spelling in a text is ordinary text. An input
    column named ``ids`` is replaced.
    """
    vocabulary = tuple(ranks.items())

    def encode(texts: list[bytes]) -> list[pa.Array]:
        return [encoder_of(vocabulary).encode(texts)]

    return with_columns(docs, text, "ids array<int>", encode, size=2 << 20, done=lambda: encoder_of(vocabulary).rest())


def with_decoded(docs: DataFrame, ranks: dict[bytes, int], ids: str = "ids") -> DataFrame:
    """``docs`` plus ``decoded`` (binary): the bytes that a column of id lists stands for; null ids give none."""
    kept = [c for c in docs.columns if c != "decoded"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        connection = _connect()
        # bytes as the characters of the same numbers, because only texts can be aggregated
        vocabulary = pa.table({"t": pa.array(ranks.values(), pa.int32()), "letters": [t.decode("latin-1") for t in ranks]})
        connection.register("vocabulary_read", vocabulary)
        connection.execute("CREATE TABLE vocabulary AS FROM vocabulary_read")
        for batch in parts(batches, ids, 1 << 18):
            column = batch.column(ids)
            flat = column.flatten()
            connection.register("tokens", pa.table({"d": pc.list_parent_indices(column), "i": np.arange(len(flat)), "t": flat}))
            texts = [b""] * batch.num_rows
            for d, letters in connection.execute(DECODE).fetchall():
                texts[d] = letters.encode("latin-1")
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(texts, pa.binary())], names=[*kept, "decoded"])
        connection.close()
        release_memory()

    return docs.select(*kept).mapInArrow(run, extended(docs.select(*kept).schema, "decoded binary"))


def run_tokens(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes for every document."""
    ranks = read_ranks(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    coded = with_decoded(with_ids(read_table(spark, folder, "documents").select("doc_id", "text"), ranks).drop("text"), ranks)
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", ",").cast("binary"), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
