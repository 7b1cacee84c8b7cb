"""Aligns the tokens of two tokenizers over the same text.

Every token covers a range of the text's bytes. All ranges of both tokenizers
are sorted by start; a running maximum of their ends shows where a range
starts at or after everything before it has ended, and there a new group
begins. Within a group, every two tokens whose ranges overlap are linked.

Each link is then judged by the whole corpus: in how many documents are the
two token ids linked, and is that the most for the first one's id? Texts are
taken in slices, and a slice asks for each of its distinct links once. In
between, each text is a row of its own: Spark reads thousands of rows at a
time, so a row must not hold a whole slice.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType, _parse_datatype_string

from scorewise.llm.bpe import PATTERN
from scorewise.llm.texts import extended, gathered, parts, release_memory, short_batches
from scorewise.sources.tables import read_table
from scorewise.workspace import new_folder

#: Bytes of text in a slice; a longer text is one of its own.
SLICE = 4 << 20
#: Bytes of text aligned at a time.
STEP = 1 << 18
_ENDS = ("", ",", "|", ";")


def _letters() -> dict[str, int]:
    """The character that byte-level vocabularies write for each byte: printable Latin-1 as it is, the rest from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteTokens:
    """A byte-level BPE vocabulary in a tokenizer's JSON file, without its special tokens."""

    def __init__(self, data: bytes):
        read = json.loads(data)
        special = {t["content"] for t in read["added_tokens"]}
        letters = _letters()
        ranks = {bytes(letters[c] for c in token): id for token, id in read["model"]["vocab"].items() if token not in special}
        pairs = (pair.split(" ") if isinstance(pair, str) else pair for pair in read["model"]["merges"])
        if [read["model"]["vocab"]["".join(pair)] for pair in pairs] != list(range(256, len(ranks))):
            raise ValueError("the vocabulary's ids don't follow the order of its merges")
        self.encoding = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, id in ranks.items():
            self.tokens[id] = token

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self.encoding.encode_ordinary(" " + text) for text in texts]


class Pieces:
    """A sentence-piece model, which puts a space before the text itself."""

    def __init__(self, data: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=data)
        names = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.tokens = [bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(names)]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


@dataclass
class Aligned:
    """Tokens and links of some texts. ``a``, ``b``, ``text``: ids and text number of each link; the rest is per text."""

    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    a: np.ndarray
    b: np.ndarray
    text: np.ndarray
    groups: list[str]


class Aligner:
    """Aligns two tokenizers that share their texts' bytes."""

    def __init__(self, first: ByteTokens, second: Pieces):
        self.sides = (first, second)
        self.sizes = [np.array([len(t) for t in side.tokens], np.int64) for side in self.sides]
        self.names = [[f"{id}{end}" for id in range(max(map(len, self.sizes)))] for end in _ENDS]

    def _ids(self, texts: list[str | None]) -> list[list[list[int]]]:
        """Both sides' ids per text; none for empty texts and those that either side changes."""
        full = [i for i, t in enumerate(texts) if t]
        found = [[[] for _ in texts] for _ in self.sides]
        encoded = [side.encode([texts[i] for i in full]) for side in self.sides]
        for i, *ids in zip(full, *encoded):
            wanted = b" " + texts[i].encode()
            if all(b"".join(map(side.tokens.__getitem__, own)) == wanted for side, own in zip(self.sides, ids)):
                found[0][i], found[1][i] = ids
        return found

    def align(self, texts: list[str | None]) -> Aligned:
        ids = self._ids(texts)
        counts = [np.array([len(own) for own in side], np.int64) for side in ids]
        flat = [np.array([id for own in side for id in own], np.int64) for side in ids]
        ends = [np.cumsum(size[own]) for size, own in zip(self.sizes, flat)]
        starts = [end - size[own] for end, size, own in zip(ends, self.sizes, flat)]
        side = np.repeat([0, 1], [len(own) for own in flat])
        order = np.lexsort((side, np.concatenate(starts)))
        reached = np.maximum.accumulate(np.concatenate(ends)[order])
        opens = np.concatenate(starts)[order] >= np.concatenate([[0], reached[:-1]])[: len(order)]
        group = np.empty(len(order), np.int64)
        group[order] = np.cumsum(opens) - 1

        # both sides cover the same bytes, so each token overlaps a run of the other side's
        first = np.searchsorted(ends[1], starts[0], "right")
        last = np.searchsorted(starts[1], ends[0], "left")
        links = last - first
        a = np.repeat(np.arange(len(flat[0])), links)
        b = np.arange(links.sum()) - np.repeat(np.cumsum(links) - links, links) + np.repeat(first, links)
        text = [np.repeat(np.arange(len(texts)), count) for count in counts]
        n_groups = np.bincount(text[0][np.unique(group[: len(flat[0])], return_index=True)[1]], minlength=len(texts))
        return Aligned(*counts, n_groups, flat[0][a], flat[1][b], text[0][a], self._groups(np.concatenate(flat), np.concatenate(text), group, side, len(texts)))

    def _groups(self, ids: np.ndarray, text: np.ndarray, group: np.ndarray, side: np.ndarray, n: int) -> list[str]:
        """Each text's groups as ``a1,a2|b1;a3|b2,b3``."""
        order = np.lexsort((side, group))
        ids, text, group, side = ids[order], text[order], group[order], side[order]
        same = [np.append(x[1:] == x[:-1], False) for x in (text, group, side)] if len(ids) else [np.empty(0, bool)] * 3
        end = np.select([~same[0], ~same[1], ~same[2]], [0, 3, 2], 1)
        written = [self.names[e][id] for e, id in zip(end.tolist(), ids.tolist())]
        cuts = np.searchsorted(text, np.arange(n + 1)).tolist()
        return ["".join(written[s:e]) for s, e in zip(cuts, cuts[1:])]


@dataclass
class Slice:
    """Distinct links of the texts of one slice, gathered step by step."""

    texts: int = 0

    def __post_init__(self) -> None:
        self.pairs, self.text, self.at, self.times, self.counts, self.groups = [], [], [], [], [], []

    def add(self, found: Aligned) -> None:
        pairs, at = np.unique((found.a << 32) | found.b, return_inverse=True)
        held, times = np.unique(found.text * max(len(pairs), 1) + at, return_counts=True)
        text, at = np.divmod(held, max(len(pairs), 1))
        known = sum(map(len, self.pairs))
        for own, new in ((self.pairs, pairs), (self.text, text + self.texts), (self.at, at + known), (self.times, times), (self.groups, found.groups)):
            own.append(new)
        self.counts.append(np.stack([found.n_a, found.n_b, found.n_groups, np.bincount(found.text, minlength=len(found.groups))], axis=1))
        self.texts += len(found.groups)

    def rows(self, number: int, id: pa.Array) -> pa.RecordBatch:
        """One row per text. A link is a place in the slice's list of pairs; the first text that holds a pair carries it."""
        pairs, first, place = np.unique(np.concatenate(self.pairs)[np.concatenate(self.at)], return_index=True, return_inverse=True)
        text, order = np.concatenate(self.text), np.argsort(first)
        links = np.argsort(order)[place]
        held, carried = (np.searchsorted(own, np.arange(self.texts + 1)).astype(np.int32) for own in (text, text[first[order]]))
        lists = {
            "links": (held, links.astype(np.int32)),
            "times": (held, np.concatenate(self.times).astype(np.int32)),
            "pairs": (carried, pairs[order]),
            "holding": (carried, np.bincount(links, minlength=len(pairs))),
        }
        columns = {
            "slice": pa.array(np.full(self.texts, number, np.int64)),
            "doc_id": id,
            **dict(zip(_COUNTS, map(pa.array, np.concatenate(self.counts).T))),
            "groups": pa.array([g for own in self.groups for g in own], pa.string()),
            "start": pa.array(carried[:-1]),
            **{name: pa.ListArray.from_arrays(pa.array(ends), pa.array(own)) for name, (ends, own) in lists.items()},
        }
        return pa.RecordBatch.from_arrays([*columns.values()], names=[*columns])


_COUNTS = ("n_a", "n_b", "n_groups", "n_links")


def _slices(rows: DataFrame, first: bytes, second: bytes, digest: bool) -> DataFrame:
    """One row per text: its slice, its tokens' counts and groups, and the links it holds."""
    short_batches(rows.sparkSession)
    more = ", ".join(f"{c} long" for c in _COUNTS) + ", groups string, start int, links array<int>, times array<int>, pairs array<long>, holding array<long>"
    schema = StructType([StructField("slice", LongType()), rows.schema["doc_id"], *_parse_datatype_string(more)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, number = None, TaskContext.get().partitionId() << 32
        for batch in gathered(batches, "text", SLICE):
            aligner = aligner or Aligner(ByteTokens(first), Pieces(second))
            held = Slice()
            for part in parts([batch], "text", STEP):
                found = aligner.align(part.column("text").to_pylist())
                if digest:
                    found.groups = [g and hashlib.sha256(g.encode()).hexdigest() for g in found.groups]
                held.add(found)
            yield held.rows(number, batch.column("doc_id"))
            number += 1
        release_memory()

    return rows.mapInArrow(run, schema)


def align(docs: DataFrame, first: bytes, second: bytes, id: str = "doc_id", text: str = "text", digest: bool = False) -> DataFrame:
    """One row per text: how the tokens of two tokenizers lie over it, and how usual that is in the corpus.

    ``first`` is the content of a byte-level BPE vocabulary in JSON, ``second``
    that of a sentence-piece model; both encode the text with a space before it.

    Columns: ``doc_id``; ``n_a``, ``n_b``: tokens of either side; ``n_groups``
    and ``groups``: the least runs of tokens of both sides over the same bytes,
    as ids (``a1,a2|b1;a3|b2``), or with ``digest`` their SHA-256, as groups
    are longer than the texts; ``n_links``: overlapping pairs of tokens;
    ``n_best``: links that no other token of the second side beats in the
    number of texts that hold them; ``count_sum``: that number, summed over
    the links.

    Null and empty texts, and texts that a tokenizer changes, have no tokens:
    all counts are 0 and ``groups`` is empty. Repeated rows count as often as
    they occur.
    """
    spark = docs.sparkSession
    folder = new_folder(spark, "alignment")
    _slices(docs.select(docs[id].alias("doc_id"), docs[text].alias("text")), first, second, digest).write.parquet(folder)
    slices = spark.read.parquet(folder)
    asked = slices.select("slice", "start", F.posexplode(F.arrays_zip("pairs", "holding")).alias("at", "link"))
    asked = asked.select("slice", (F.col("start") + F.col("at")).alias("at"), "link.*")
    counts = asked.groupBy("pairs").agg(F.sum("holding").alias("count"))
    most = F.max("count").over(Window.partitionBy(F.shiftright("pairs", 32)))
    answers = asked.join(counts.withColumn("best", F.col("count") == most), "pairs").select("slice", "at", "count", "best")
    kept = ["doc_id", *_COUNTS, "groups"]
    result = extended(slices.select(*kept).schema, "n_best long, count_sum long")

    def judge(own: pa.Table, answers: pa.Table) -> pa.Table:
        own = own.combine_chunks()
        links, times = (own.column(c).combine_chunks().flatten().to_numpy() for c in ("links", "times"))
        ends = np.cumsum(pc.list_value_length(own.column("links")).to_numpy())
        judged = np.zeros((answers.num_rows, 2), np.int64)
        at = answers.column("at").to_numpy()
        judged[at, 0] = answers.column("best").to_numpy()
        judged[at, 1] = answers.column("count").to_numpy()
        sums = np.zeros((len(links) + 1, 2), np.int64)
        np.cumsum(judged[links] * times[:, None], axis=0, out=sums[1:])
        found = np.diff(sums[ends], axis=0, prepend=0)
        return pa.table([*own.select(kept).columns, pa.array(found[:, 0]), pa.array(found[:, 1])], names=result.names)

    own = spark.read.parquet(folder).select("slice", *kept, "links", "times")
    return own.groupBy("slice").cogroup(answers.groupBy("slice")).applyInArrow(judge, result)


def run_alignment(spark: SparkSession, folder: str, vocabularies: str | None = None) -> DataFrame:
    """How a byte-level and a sentence-piece vocabulary align over every document."""
    files = []
    for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"):
        with open(os.path.join(vocabularies or os.environ["TOKENIZER_DIR"], name), "rb") as file:
            files.append(file.read())
    found = align(read_table(spark, folder, "documents"), *files, digest=True)
    return found.select("doc_id", *_COUNTS, "n_best", "count_sum", F.col("groups").alias("groups_sha256"))
