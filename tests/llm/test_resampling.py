"""Importance resampling against a version that follows its formulas word by word, on made-up texts."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

from scorewise.llm.resampling import draw

SCHEMA = "doc_id long, text string, score string, rank int, n_words string"


def features(text: str | None) -> list[str]:
    lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    return [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def invented() -> tuple[list[tuple], list[str | None]]:
    random.seed(5)
    vocabulary = ["Sun", "moon-rise", "ÉTÉ", "x_1", "tea", " ", "naïve", "7"]
    text = lambda n: random.choice([" ", "\n", "\x00", "--"]).join(random.choice(vocabulary) for _ in range(n))
    texts = [text(random.randint(1, 80)) for _ in range(300)] + ["tea " * 40] * 150 + [None, "", "?!", "tea " * 30_000]
    rows = [(i, t, "s", None, "w") for i, t in enumerate(texts)]
    return rows, [text(40) for _ in range(5)] + [None, "tea tea moon"]


def expected(rows: list[tuple], target: list[str | None], percent: int) -> Counter:
    bucket = lambda feature: crc32(feature.encode()) % 10000
    corpus = Counter(bucket(f) for r in rows for f in features(r[1]))
    wanted = Counter(bucket(f) for t in target for f in features(t))
    s_all, t_all = corpus.total() + 10000, wanted.total() + 10000
    found, eligible = [], 0
    for id, text, *_ in rows:
        own = features(text)
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * s_all / ((corpus[b] + 1) * t_all))) for b in map(bucket, own))
        h = int(hashlib.sha256(f"42:{'' if id is None else id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        long = len(own) >= 20 * 3 - 3
        eligible += long
        found.append((not long, -score, id is None, id or 0, id, len(own), weight, score))
    found.sort(key=lambda r: r[:4])
    return Counter((*r[4:], n + 1 if n < eligible * percent // 100 else None) for n, r in enumerate(found))


def test_draws_match_the_formulas(spark):
    rows, target = invented()
    rows += [rows[3], (None, rows[4][1], None, None, None), (None, None, None, None, None)]
    documents = spark.createDataFrame(rows, SCHEMA).repartition(5)
    texts = spark.createDataFrame([(t,) for t in target], "text string")
    for percent in (5, 100):
        found = draw(documents, texts, percent=percent).collect()
        assert Counter((r.doc_id, r.n_features, r.weight, r.score, r.rank) for r in found) == expected(rows, target, percent)


def test_empty_tables(spark):
    rows, _ = invented()
    documents = spark.createDataFrame(rows[:30], SCHEMA)
    assert draw(documents.limit(0), documents).count() == 0
    assert draw(documents, documents.limit(0)).count() == 30
