"""Prefix-hash fingerprints against direct comparisons of the texts, which are made up for the test."""

from __future__ import annotations

import os
import random

import pytest

from scorewise.llm.fingerprints import BLOCK, Fingerprint, PrefixHashes, fingerprint, likeness, with_fingerprints, with_likeness


def alike(one: str, other: str) -> float:
    return likeness(Fingerprint(fingerprint(one)), Fingerprint(fingerprint(other)))


def invented(n: int, letters: str = "abcdefgh é\n") -> str:
    return "".join(random.choice(letters) for _ in range(n))


def test_spans_and_extensions_match_the_text():
    random.seed(1)
    for one, other in [(invented(300, "ab"), invented(200, "ab")), ("ab" * 50, "ba" * 40), ("", "x"), ("x" * (BLOCK + 99), "y" + "x" * BLOCK + "z")]:
        a, b = PrefixHashes(one), PrefixHashes(other)
        for _ in range(200):
            i, j = random.randint(0, len(one)), random.randint(0, len(other))
            n = random.randint(0, min(len(one) - i, len(other) - j))
            assert (a.span(i, i + n) == b.span(j, j + n)) == (one[i : i + n] == other[j : j + n])
            assert a.common_extension(i, b, j) == len(os.path.commonprefix([one[i:], other[j:]]))


@pytest.mark.parametrize("n", [5, 40, 3000, BLOCK + 500])
def test_likeness_is_close_to_the_shared_part(n):
    random.seed(n)
    text = invented(n)
    shared = n - n // 4
    assert shared / n - 0.2 <= alike(text, text[:shared] + invented(n // 4, "uvwxyz")) <= shared / n
    assert alike(text, text) == 1
    assert alike(text, invented(n, "uvwxyz")) == 0


def test_shared_passages_count_wherever_they_stand():
    random.seed(2)
    text = invented(4000)
    assert alike("new start " + text, text) > 0.9
    assert alike(text[:2000] + "inserted" + text[2000:], text) > 0.85
    assert 0.35 < alike(text[2000:] + invented(2000, "uvwxyz"), text) <= 0.5


def test_texts_of_one_repeated_phrase_have_anchors_all_along():
    text = "over and " * 900
    assert 0.6 < alike(text, text[:6075] + invented(2025, "uvwxyz")) <= 0.75


def test_odd_rows(spark):
    schema = "id long, text string, other string, fingerprint string"
    rows = [(1, None, "", "own"), (2, "", "x", "own"), (2, "", "x", "own"), (None, "a퟿b😀", "a퟿b😀", None), (4, "long " * 60_000, None, "own")]
    docs = spark.createDataFrame(rows, schema)
    prints = with_fingerprints(docs, {"fingerprint": "text", "second": "other"})
    found = with_likeness(prints, {"near": ("fingerprint", "second")}).collect()
    assert [(r.id, r.text, r.near) for r in found] == [(1, None, 1.0), (2, "", 0.0), (2, "", 0.0), (None, rows[3][1], 1.0), (4, rows[4][1], 0.0)]
    assert with_fingerprints(docs.limit(0), {"fingerprint": "text"}).columns == ["id", "text", "other", "fingerprint"]
