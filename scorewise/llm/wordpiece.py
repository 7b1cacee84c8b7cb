"""Token counts: how many pieces greedy longest match cuts each text into.

The vocabulary is a byte trie with failure links (Song et al., "Fast WordPiece
Tokenization"). When no token continues with the next byte, the link leads to
the node for what remains after the longest tokens are cut off, and a number
stored with the node says how many those were. Each byte is read once and no
piece is ever built. A slice's distinct words walk the trie together.
"""

from __future__ import annotations

import os
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from scorewise.llm.bpe import read_ranks
from scorewise.llm.texts import spans_of, with_columns
from scorewise.sources.tables import read_table


@dataclass(frozen=True)
class Matcher:
    """``keys``: node * 256 + byte, sorted, of all trie edges; ``child``: where each leads."""

    keys: np.ndarray
    child: np.ndarray
    failure: np.ndarray
    popped: np.ndarray

    def step(self, nodes: np.ndarray, letters: np.ndarray) -> np.ndarray:
        """The child for each node and byte, -1 without one."""
        wanted = nodes * 256 + letters
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.child[at], -1)

    def count(self, words: list[bytes]) -> np.ndarray:
        """Pieces per word. A byte that starts no token is a piece of its own."""
        order = np.argsort([-len(w) for w in words], kind="stable")
        data = np.frombuffer(b"".join(words), np.uint8).astype(np.int64)
        sizes = np.array([len(w) for w in words], np.int64)
        starts = (np.cumsum(sizes) - sizes)[order]
        nodes, pieces = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        falling = -sizes[order]
        for t in range(int(sizes.max(initial=0))):
            waiting = np.arange(np.searchsorted(falling, -t, side="left"))
            letters = data[starts[waiting] + t]
            while len(waiting):
                found = self.step(nodes[waiting], letters)
                lost = (found < 0) & (nodes[waiting] == 0)
                pieces[waiting[lost]] += 1
                nodes[waiting[found >= 0]] = found[found >= 0]
                again = (found < 0) & ~lost
                waiting, letters = waiting[again], letters[again]
                pieces[waiting] += self.popped[nodes[waiting]]
                nodes[waiting] = self.failure[nodes[waiting]]
        while (left := np.flatnonzero(nodes)).size:
            pieces[left] += self.popped[nodes[left]]
            nodes[left] = self.failure[nodes[left]]
        result = np.empty(len(words), np.int64)
        result[order] = pieces
        return result


def build_matcher(vocabulary: Iterable[bytes]) -> Matcher:
    """The trie, its failure links and popped-token counts. Every byte used must be a token."""
    tokens = set(vocabulary) - {b""}
    tokens |= {bytes([b]) for token in tokens for b in token}
    children: list[dict[int, int]] = [{}]
    ends = [False]
    for token in tokens:
        node = 0
        for letter in token:
            if letter not in children[node]:
                children[node][letter] = len(children)
                children.append({})
                ends.append(False)
            node = children[node][letter]
        ends[node] = True
    failure, popped, queue = [0] * len(children), [0] * len(children), [0]
    for node in queue:
        for letter, child in children[node].items():
            queue.append(child)
            if ends[child]:
                popped[child] = 1
                continue
            count, back = popped[node], failure[node]
            while letter not in children[back]:
                count, back = count + popped[back], failure[back]
            popped[child], failure[child] = count, children[back][letter]
    edges = sorted((node * 256 + letter, child) for node, own in enumerate(children) for letter, child in own.items())
    return Matcher(*np.array(edges, np.int64).T.copy(), np.array(failure), np.array(popped))


def with_token_counts(docs: DataFrame, matcher: Matcher, text: str = "text") -> DataFrame:
    """``docs`` plus ``n_words`` and ``n_tokens`` (long); both are 0 for null and empty texts.

    Each word is matched with a space before it, as vocabularies of running
    text hold most word starts. Input columns of the new names are replaced.
    """

    def count(texts: list[bytes]) -> list[pa.Array]:
        words = [t.split() for t in texts]
        number: dict[bytes, int] = {}
        which = np.array([number.setdefault(w, len(number)) for own in words for w in own], np.int64)
        sums = np.concatenate([[0], np.cumsum(matcher.count([b" " + w for w in number])[which])]) if number else np.zeros(1, np.int64)
        starts = spans_of(words)
        return [pa.array(np.diff(starts)), pa.array(sums[starts[1:]] - sums[starts[:-1]])]

    return with_columns(docs, text, "n_words long, n_tokens long", count)


def run_token_counts(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Words and greedy pieces of every document."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return with_token_counts(read_table(spark, folder, "documents").select("doc_id", "text"), build_matcher(read_ranks(path))).drop("text")
