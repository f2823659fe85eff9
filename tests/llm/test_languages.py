"""Languages of whole and mixed texts, on held-out documents and invented ones."""

from __future__ import annotations

import itertools

import numpy as np

from flowguard.llm import languages

DOCUMENTS = "doc_id long, text string, lang string, source string, score double"


def test_held_out_documents(spark, odd):
    truth = {r["doc_id"]: r["lang"] for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    rows = languages.language_report(spark, odd).collect()
    assert {r["doc_id"] for r in rows} == set(truth) and all(0 <= r["score"] <= 1 for r in rows)
    held_out = [r for r in rows if r["held_out"] and truth[r["doc_id"]] and r["lang_pred"] != "und"]
    right = [r["lang_pred"] == truth[r["doc_id"]] for r in held_out]
    assert len(right) > 100 and sum(right) / len(right) > 0.97


def test_mixed_and_odd_texts(spark):
    english, greek = "the weather is nice and the people are friendly", "ο καιρός είναι καλός και οι άνθρωποι"
    german = "das Wetter ist schön und die Leute sind freundlich"
    # Invented examples of three languages.
    known = [(i, t, lang, None, None) for i, (lang, t) in enumerate(
        [("en", english), ("el", greek), ("de", german)] * 3)]
    model = languages.learn(spark.createDataFrame(known, DOCUMENTS))
    texts = [f"{english}. {german}! {german}?", greek + " " + english, greek, None, "", "12 -- ²", "…„“", "天气很好", "the"]
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(texts)] * 2, DOCUMENTS)
    rows = languages.identify(docs, model).collect()
    assert len(rows) == 2 * len(texts)
    got = {r["doc_id"]: r for r in rows}
    assert [tuple(s) for s in got[0]["spans"]] == [("en", 9), ("de", 18)]
    assert got[0]["lang_pred"] == "de" and got[0]["score"] == 18 / 27
    assert [s["lang"] for s in got[1]["spans"]] == ["el", "en"]
    assert [got[i]["lang_pred"] for i in range(2, 7)] == ["el", "und", "und", "und", "und"]
    assert got[7]["lang_pred"] in ("en", "el", "de") and got[8]["lang_pred"] == "en"


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some text", None, None, None)], DOCUMENTS)
    model = languages.learn(docs)
    assert [tuple(r) for r in languages.identify(docs, model).collect()] == [(1, "und", 0.0, [])]
    assert languages.identify(docs.where("false"), model).collect() == []


def test_best_labels():
    """Against all possible labels."""
    rng = np.random.default_rng(7)
    sizes = np.array([3, 0, 6, 1, 5])
    scores = rng.normal(size=(sizes.sum(), 3)) * 3
    got = languages.best_labels(scores, sizes, 2.0)

    def value(part, labels):
        return sum(part[i, x] for i, x in enumerate(labels)) - 2.0 * sum(a != b for a, b in itertools.pairwise(labels))

    at = 0
    for n in sizes:
        part = scores[at:at + n]
        best = max(value(part, c) for c in itertools.product(range(3), repeat=int(n)))
        assert np.isclose(value(part, got[at:at + n]), best)
        at += n


def test_words_that_agree_are_labelled_together():
    rng = np.random.default_rng(8)
    words = ["".join(w) for w in itertools.product("abcde", repeat=3)]
    weights = rng.normal(size=(languages.BUCKETS, 3)).astype(np.float32)
    model = languages.Model(("x", "y", "z"), weights, np.ones((languages.OTHER + 1, 3), bool))
    texts = [" ".join(rng.choice(words, n)) for n in (50, 1, 200)]
    for text, spans in zip(texts, languages.label_texts(texts, model, 3.0)):
        scores = languages.word_scores(languages.split_words(text), model).astype(float)
        single = languages.best_labels(scores, np.array([len(scores)]), 3.0)
        assert [label for label, n in spans for _ in range(n)] == single.tolist()
