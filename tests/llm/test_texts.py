"""The text operators against brute-force versions on small invented documents."""

from __future__ import annotations

import os
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import tiktoken

from scorewise.llm import bpe, crf, katz, language, leaks, repeats, rules, simhash, warc, wordpiece
from scorewise.llm.trees import fit_trees

SCHEMA = "doc_id long, text string, score string, fingerprint string, ids string"


def invented(n: int = 60) -> list[tuple]:
    """Made-up documents: odd rows, copies, and a shared passage."""
    random.seed(3)
    word = lambda: "".join(random.choice("abcdeé") for _ in range(random.randint(1, 6)))
    passage = " ".join(word() for _ in range(50))
    texts = [" ".join(word() for _ in range(random.randint(1, 200))) for _ in range(n)]
    texts += [texts[0], texts[0] + " x", f"start {passage}\nend", f"{passage} tail", "one " * 120, None, "", " \n\t", "word " * 5000]
    rows = [(i, t, "s", None, "x") for i, t in enumerate(texts)]
    return [*rows, rows[1], (None, texts[2], None, None, None), (None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(invented(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def test_near_duplicates_match_all_pairs(docs):
    rows = invented()
    prints = [simhash.fingerprint((r[1] or "").encode(), 4) % (1 << 64) for r in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 4 and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min((rows[i][0] for i in range(len(rows)) if group[i] == g and rows[i][0] is not None), default=None) for g in group}
    expected = Counter((r[0], least[g]) for r, g in zip(rows, group))
    assert Counter((r.doc_id, r.component_id) for r in simhash.near_duplicates(docs).collect()) == expected


def test_repeated_passages_match_all_windows(docs):
    rows = [(r[0], (r[1] or "").split()) for r in invented()]
    seen = Counter(tuple(w[i : i + 35]) for _, w in rows for i in range(len(w) - 34))
    expected = Counter()
    for i, words in rows:
        gone = {k for s in range(len(words) - 34) if seen[tuple(words[s : s + 35])] > 1 for k in range(s, s + 35)}
        expected[i, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)] += 1
    found = repeats.without_repeats(docs).collect()
    assert Counter((r.doc_id, r.n_words, r.n_removed, r.text) for r in found) == expected


def test_ids_match_the_reference_tokenizer_and_decode_to_the_text(docs, ranks):
    own = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    for row in bpe.with_decoded(bpe.with_ids(docs, ranks), ranks).collect():
        assert row.ids == own.encode_ordinary(row.text or "")
        assert bytes(row.decoded).decode() == (row.text or "")


def test_long_pieces_are_encoded_exactly(ranks):
    own = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = [" " * 5000, "a" * 3001, "=-" * 700, "的一是不了人我在" * 60, "ACGGT" * 500]
    assert bpe.Encoder(ranks).encode([t.encode() for t in texts]).to_pylist() == [own.encode_ordinary(t) for t in texts]


def test_piece_counts_match_greedy_search(docs, ranks):
    tokens = sorted(ranks)[::7] + [b" a", b" ab", b"cde"]
    known = set(tokens) | {bytes([b]) for t in tokens for b in t}

    def greedy(word: bytes) -> int:
        n = 0
        while word:
            word = word[next((k for k in range(len(word), 0, -1) if word[:k] in known), 1) :]
            n += 1
        return n

    for row in wordpiece.with_token_counts(docs, wordpiece.build_matcher(tokens)).collect():
        assert row.n_tokens == sum(greedy(b" " + w) for w in (row.text or "").encode().split())


def test_discounts_lower_small_counts_only():
    factors = katz.discounts(np.array([50, 20, 10, 6, 4, 3, 100, 900]))
    assert all(0 < f <= 1 for f in factors[1:]) and factors[-1] == 1


def test_language_model_scores_every_row(docs):
    from pyspark.sql import functions as F

    found = katz.score_texts(docs.withColumn("held", F.col("doc_id") % 5 == 0), "held", order=3).collect()
    rows = invented()
    assert Counter(r.doc_id for r in found) == Counter(r[0] for r in rows)
    assert all(r.score < 0 and r.base_score < 0 and r.n_known <= r.n_tokens for r in found)
    assert {r.n_tokens for r in found if r.doc_id is None} == {1, len(rows[2][1].split()) + 1}


def test_hash_ranges_grow_in_number_with_the_slices(spark, docs, scratch, monkeypatch):
    from pyspark.sql import functions as F

    monkeypatch.setattr(katz, "new_folder", lambda spark, name: os.path.join(scratch, name))
    found = katz.score_texts(docs.repartition(40).withColumn("held", F.lit(False)), "held").count()
    slices = spark.read.parquet(os.path.join(scratch, "katz", "slices")).count()
    ranges = spark.read.parquet(os.path.join(scratch, "katz", "counts")).where("part = 1").select("bucket").distinct().count()
    assert found == docs.count() and slices > 30
    assert ranges * katz.SLICES_A_RANGE >= slices


def test_any_two_changes_in_thirteen_words_leave_a_seed():
    words = np.arange(13, dtype=np.uint64) + np.uint64(1)
    own = set(zip(*(x.tolist() for x in leaks.seeds(words, np.array([0, 13])))))
    for i in range(13):
        for j in range(i):
            changed = words.copy()
            changed[[i, j]] = 99
            assert own & set(zip(*(x.tolist() for x in leaks.seeds(changed, np.array([0, 13])))))


def test_any_allowed_change_in_a_shorter_text_leaves_a_seed():
    for length in range(1, 13):
        words, starts = np.arange(length, dtype=np.uint64) + np.uint64(1), np.array([0, length])
        own = set(zip(*(x.tolist() for x in leaks.seeds(words, starts, length))))
        for places in combinations(range(length), length // 5):
            changed = words.copy()
            changed[list(places)] = 99
            assert own & set(zip(*(x.tolist() for x in leaks.seeds(changed, starts, length))))


def test_short_benchmark_texts_are_found(spark):
    item = lambda n: [f"n{n}w{i}" for i in range(n)]
    texts, expected = [], set()
    for n in range(1, 13):
        for places in combinations(range(n), n // 5):
            around = ["before"] * 3 if n >= 5 else []
            changed = ["other" if i in places else w for i, w in enumerate(item(n))]
            expected.add((len(texts), n))
            texts.append((len(texts), " ".join([*around, *changed, *around])))
        texts.append((len(texts), " ".join(["more", *item(n)[n // 5 + 1 :], "words"])))
    tests = spark.createDataFrame([(n, " ".join(item(n))) for n in range(1, 13)], "item_id long, text string")
    found = leaks.find_leaks(spark.createDataFrame(texts, "doc_id long, text string"), tests).collect()
    assert {(r.doc_id, r.item_id) for r in found} == expected


def test_leaks_are_found_despite_changed_words(spark, docs):
    item = " ".join(f"w{i}" for i in range(20))
    changed = item.replace("w4 ", "zz ").replace("w12 ", "yy ").upper()
    texts = spark.createDataFrame([(1, f"before {changed} after"), (2, "nothing here"), (3, None), (None, item)], "doc_id long, text string")
    tests = spark.createDataFrame([(7, item), (8, item), (9, None), (10, "short")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in leaks.find_leaks(texts, tests).collect()} == {(1, 7), (None, 7)}
    assert leaks.find_leaks(docs, tests.limit(0)).count() == 0


def test_archives_round_trip_over_many_splits(spark, scratch):
    """Payloads are made up; one holds a gzip magic number."""
    pages = [(i, f"http://x/{i}", random.Random(i).choice(["same", "", None, "\x1f\x8b\x08" + "p" * i * 50])) for i in range(80)]
    files = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), os.path.join(scratch, "warc"))
    found = {int(r.page_id): r for r in warc.read_archives(files, split_bytes=97).collect()}
    first: dict[str, int] = {}
    assert len(found) == len(pages)
    for i, url, html in pages:
        original = first.setdefault(html or "", i)
        row = found[i]
        assert (row.url, row.payload_bytes, row.payload_digest) == (url, len((html or "").encode()), warc.digest((html or "").encode()))
        assert (row.record_type, row.refers_to) == (("response", None) if original == i else ("revisit", str(original)))


def test_trees_learn_and_keep_their_direction():
    rng = np.random.default_rng(1)
    rows = rng.random((600, 2))
    trees = fit_trees(rows, ((rows[:, 0] < 0.5) ^ (rng.random(600) < 0.05)).astype(float), [-1, 0])
    assert ((trees.score(rows) >= 0.5) == (rows[:, 0] < 0.5)).mean() > 0.9
    line = np.column_stack([np.linspace(0, 1, 50), np.full(50, 0.3)])
    assert (np.diff(trees.score(line)) <= 1e-12).all()


def test_statistics_count_repeated_runs():
    counts, _ = rules.statistics([b"a b c d e x a b c d e", "é # é\né # é\n\n".encode(), b""])
    assert counts.tolist() == [[11, 11, 0, 0, 10], [6, 6, 2, 1, 0], [0, 0, 0, 0, 0]]


def test_line_field_tells_good_from_bad_and_handles_any_text():
    """Invented texts: plain lines are good, lines of symbols bad."""
    good, bad = [b"plain words in a line\nand some more"] * 20, [b"plain words in a line\n## $$ %% && ## $$"] * 20
    field = crf.fit(good + bad, np.array([1.0] * 20 + [0.0] * 20))
    scores = field.score([good[0], bad[0], b"", b"\n" * 3000])
    assert scores[0] > 0.5 > scores[1] and np.isfinite(scores).all()


def test_language_model_of_two_invented_languages(spark):
    random.seed(5)
    say = lambda letters: " ".join("".join(random.choice(letters) for _ in range(4)) for _ in range(30))
    rows = [(i, say("abcd") if i % 2 else say("wxyz"), "one" if i % 2 else "two") for i in range(200)]
    docs = spark.createDataFrame([*rows, (900, None, "one"), (901, "12 34", None), (None, say("abcd"), None)], "doc_id long, text string, lang string")
    found = language.with_language(docs, language.train(docs)).collect()
    assert all(r.lang_pred == (r.lang or "one") for r in found if r.text and r.doc_id != 901)
    assert {(r.lang_pred, r.score, r.rejected) for r in found if r.doc_id in (900, 901)} == {("und", 0.0, True)}


def test_unlearned_language_is_rejected_and_short_texts_stay(spark):
    """The third invented language shares half its letters with the first."""
    random.seed(6)
    say = lambda letters, words: " ".join("".join(random.choice(letters) for _ in range(4)) for _ in range(words))
    learned = [(i, say("abcd" if i % 2 else "wxyz", 30), "one" if i % 2 else "two") for i in range(400)]
    model = language.train(spark.createDataFrame(learned, "doc_id long, text string, lang string"))
    texts = [(i, say(("abcd", "wxyz", "abmn")[i % 3], 30 if i % 2 else 3)) for i in range(60)]
    found = language.with_language(spark.createDataFrame(texts, "doc_id long, text string"), model).collect()
    assert not any(r.rejected for r in found if r.doc_id % 3 < 2)
    assert all(r.rejected for r in found if r.doc_id % 3 == 2 and r.doc_id % 2)
