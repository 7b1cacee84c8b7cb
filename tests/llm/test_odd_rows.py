"""Empty tables, missing labels, clashing columns and hard benchmark texts; all texts are made up for the test."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from scorewise.llm import crf, katz, language, leaks, texts

LANGUAGES = {"en": "the and with house river walking green", "de": "der und mit haus fluss gehen grün", "fr": "le et avec maison rivière marcher vert"}
SCHEMA = "score string, doc_id long, text string, lang string, rejected int, n_words string, lang_pred string, n_removed int, n_chars int, ids string"


def passage_of() -> str:
    chosen = random.Random(6)
    return " ".join(chosen.choice(LANGUAGES["en"].split()) for _ in range(50))


def invented(n: int = 90) -> list[tuple]:
    random.seed(4)
    rows = []
    for i in range(n):
        lang, words = random.choice(list(LANGUAGES.items()))
        rows.append((i, " ".join(random.choice(words.split()) + random.choice(["", "s", "en", "er"]) for _ in range(random.randint(30, 120))), lang))
    passage = passage_of()
    rows += [(n, f"walking walking house {passage} the end", "en"), (n + 1, f"{passage} and the green house with the river and the river", "en"), (n + 2, rows[2][1], rows[2][2])]
    rows += [(n + 3, None, "en"), (n + 4, "", None), (n + 5, "½ ² 123", "fr"), (n + 3, None, "en"), (None, rows[5][1] + " the house", None)]
    return [("own", id, text, lang, 7, "own", "own", None, len(text or ""), None) for id, text, lang in rows]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("tables"))
    rows = invented()
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, " ".join(rows[7][2].split()[4:30])), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_every_stage_works_on_what_the_one_before_kept(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    own = {(r.doc_id, r.text): r for r in docs.collect()}
    kept = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, folder).collect(), docs.schema)
        kept.append({r.doc_id: r for r in docs.collect()})
        for r in docs.collect():
            assert r.n_chars == len(r.text) and (r.score, r.rejected, r.n_words, r.lang_pred, r.n_removed) == ("own", 7, "own", "own", None), name
    spoken, single, cut, clean = kept
    assert {93, 94, 95}.isdisjoint(spoken) and len(spoken) > 80  # so few texts teach little
    assert 2 in single and 92 not in single
    assert passage_of() not in cut[90].text + cut[91].text and cut[90].text.endswith("the end")
    assert set(cut) - set(clean) == {7}
    found = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in found} == set(clean) and all(r.restored and r.n_tokens == len(r.ids) > 0 for r in found)
    assert len(own) > len(found)


def test_empty_tables(spark, folder, tmp_path):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    docs.limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{folder}/benchmark.parquet").limit(0).write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
    assert katz.score_texts(docs.limit(0).withColumn("held", docs.doc_id > 1), "held").count() == 0


def test_nothing_to_learn_from(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = language.with_language(docs, language.train(docs.where("lang IS NULL AND text = ''"))).collect()
    assert {(r.lang_pred, r.score) for r in found} == {("und", 0.0)}
    assert {r.rejected for r in found if r.text and "the" in r.text} == {False}
    labels = spark.createDataFrame([(1, 1), (2, 1)], "doc_id long, quality int")
    assert {r.score for r in crf.with_quality_score(docs, crf.train(docs, labels)).collect()} == {0.5}
    scores = katz.score_texts(docs.selectExpr("doc_id", "text", "true AS held"), "held").collect()
    assert all(r.n_known == r.train_tokens == 0 and r.score < 0 for r in scores)


def test_a_digit_is_no_letter():
    assert [language.has_letter(t.encode()) for t in ("½ ²", "Ⅷ", "7 b", "é", "")] == [False, False, True, True, False]


def test_long_and_repetitive_benchmark_texts(spark):
    random.seed(8)
    long = [f"w{random.randint(0, 3000)}" for _ in range(20_000)]
    items = spark.createDataFrame([(1, " ".join(long)), (2, "again " * 3000)], "item_id long, text string")
    changed = long[9000:9013]
    changed[3] = changed[9] = "other"
    docs = [(1, "start " + " ".join(changed) + " end"), (2, "again " * 4000), (3, " ".join(random.sample(long, 50))), (4, "once again " * 20)]
    found = leaks.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), items).collect()
    assert {(r.doc_id, r.item_id, round(r.similarity, 3)) for r in found} == {(1, 1, round(11 / 13, 3)), (2, 2, 1.0)}


def test_released_memory_leaves_results_alone():
    held = [bytes(1000) for _ in range(1000)]
    texts.release_memory()
    assert sum(map(len, held)) == 1_000_000
