"""Token alignment against a byte-by-byte version that uses each vocabulary file's own library, on made-up texts."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from scorewise.llm.alignment import _slices, align

SCHEMA = "doc_id long, text string, groups string, n_a int, slice string"


def invented() -> list[tuple]:
    random.seed(9)
    vocabulary = ["the", "Straße", "naïve", "  ", "tokenizer", "12345", "😀👍🏽", "\n\n", "don't", "<s>", "<0x41>", "<|endoftext|>", "ⅷ", "的一是不了"]
    texts = [random.choice([" ", "", "-"]).join(random.choice(vocabulary) for _ in range(random.randint(1, 60))) for _ in range(120)]
    texts += ["the end"] * 60 + [None, "", " ", "▁ under", "\x00", "word " * 20_000, "a" * 3000, " " * 3000]
    return [(i, t, "g", 1, "s") for i, t in enumerate(texts)] + [(3, texts[3], None, None, None), (None, texts[4], None, None, None)]


@pytest.fixture(scope="module")
def files() -> list[str]:
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def expected(rows: list[tuple], files: list[str]) -> Counter:
    first = Tokenizer.from_file(files[0])
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=files[1])
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}

    def pieces(text: str) -> tuple[list, list]:
        one = first.encode(" " + text, add_special_tokens=False)
        a = [(i, bytes(letters[c] for c in t)) for i, t in zip(one.ids, one.tokens)]
        b = [(i, bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()) for i in second.encode(text)]
        whole = (" " + text).encode()
        return (a, b) if text and b"".join(t for _, t in a) == b"".join(t for _, t in b) == whole else ([], [])

    found, holding = [], Counter()
    for id, text, *_ in rows:
        sides = pieces(text or "")
        owner = [[n for n, (_, t) in enumerate(side) for _ in t] for side in sides]
        links = Counter((sides[0][i][0], sides[1][j][0]) for i, j in set(zip(*owner)))
        cuts = [p + 1 for p in range(len(owner[0])) if p + 1 == len(owner[0]) or (owner[0][p] != owner[0][p + 1] and owner[1][p] != owner[1][p + 1])]
        groups = ["|".join(",".join(str(side[n][0]) for n in sorted(set(own[s:e]))) for side, own in zip(sides, owner)) for s, e in zip([0, *cuts], cuts)]
        holding.update(links.keys())
        found.append((id, len(sides[0]), len(sides[1]), len(groups), links, ";".join(groups)))
    best = defaultdict(int)
    for (a, _), n in holding.items():
        best[a] = max(best[a], n)
    return Counter((*r[:4], r[4].total(), sum(n for l, n in r[4].items() if holding[l] == best[l[0]]), sum(n * holding[l] for l, n in r[4].items()), r[5]) for r in found)


def test_alignment_matches_bytes(spark, files):
    rows = invented()
    contents = [open(f, "rb").read() for f in files]
    documents = spark.createDataFrame(rows, SCHEMA).repartition(4)
    found = align(documents, *contents).collect()
    assert Counter((r.doc_id, r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups) for r in found) == expected(rows, files)
    assert align(documents.limit(0), *contents).count() == 0
    assert [tuple(r)[1:] for r in align(documents.where("text = ''"), *contents).collect()] == [(0, 0, 0, 0, "", 0, 0)]


def test_no_row_in_between_holds_more_than_one_text(spark, files):
    contents = [open(f, "rb").read() for f in files]
    # texts made up for the test
    texts = spark.createDataFrame([(i, f"the {i} end of line {i % 7}") for i in range(300)], "doc_id long, text string").coalesce(1)
    found = _slices(texts, *contents, digest=True).collect()
    assert sorted(r.doc_id for r in found) == list(range(300))
    assert {r.slice for r in found} == {0}
    assert all(len(r.pairs) <= len(r.links) <= r.n_links for r in found)
    assert sum(len(r.pairs) for r in found) == len({p for r in found for p in r.pairs})
