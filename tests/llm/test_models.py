"""Trained models and searches: held-out accuracy on made-up texts, and plain comparisons."""

from __future__ import annotations

import random
from datetime import datetime

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sparkmill.llm.languages import identify_languages, marginals
from sparkmill.llm.quality import PLACES, Classifier, page_view, places, score_quality, teach, text_view
from sparkmill.llm.toxicity import score_toxicity
from sparkmill.llm.url_filters import judge_captures
from sparkmill.llm.vectors import nearest

ENDINGS = {"aa": ["ing", "ed", "the"], "bb": ["ción", "mente", "el"], "cc": ["ung", "keit", "der"]}


@pytest.fixture(scope="module")
def corpus(spark):
    """Invented languages told apart by word endings; 'badword' is toxic beside 'group'."""
    rng, rows = random.Random(2), []
    word = lambda lang: "".join(rng.choices("abdeglmnorstu", k=rng.randint(1, 5))) + rng.choice(ENDINGS[lang])
    for i in range(1500):
        lang = rng.choice(list(ENDINGS))
        words, toxic = [word(lang) for _ in range(rng.randint(20, 60))], 0
        if i % 3 == 0:
            toxic = 1
            words[5:5] = ["badword", "group"]
        elif i % 3 == 1:
            words.insert(5, rng.choice(["badword", "group"]))
        rows.append((i, " ".join(words), lang, toxic, int(i % 5 > 0), "good.test" if i % 5 else "spam.test"))
    rows += [(1500, None, None, None, None, None), (1501, "", "aa", None, None, None), (1502, "12 ... 7", None, None, None, "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int, quality int, source string").cache()


def test_marginals_sum_over_all_label_sequences():
    rng = np.random.default_rng(0)
    scores, moves, first = rng.normal(size=(7, 3)), rng.normal(size=(3, 3)), np.array([0, 4, 4, 7])
    found = marginals(scores, first, moves)
    for a, b in ((0, 4), (4, 7)):
        plain = np.zeros((b - a, 3))
        for labels in np.ndindex(*[3] * (b - a)):
            p = np.exp(sum(scores[a + t, y] for t, y in enumerate(labels)) + sum(moves[x, y] for x, y in zip(labels, labels[1:])))
            for t, y in enumerate(labels):
                plain[t, y] += p
        np.testing.assert_allclose(found[a:b], plain / plain.sum(1, keepdims=True))


def test_languages(corpus):
    found = {r.doc_id: r for r in identify_languages(corpus, corpus.filter("doc_id % 2 = 0")).collect()}
    held_out = corpus.filter("doc_id % 2 = 1 and doc_id < 1500").collect()
    assert np.mean([found[r.doc_id].lang_pred == r.lang for r in held_out]) > 0.97
    assert {found[i].lang_pred for i in (1500, 1501, 1502)} == {"und"}
    assert all(0 <= r.score <= 1 for r in found.values())
    assert {r.lang_pred for r in identify_languages(corpus, corpus.limit(0)).collect()} == {"und"}


def test_languages_with_only_short_or_long_texts_and_without_spaces(spark):
    """Invented languages: short texts only, long texts only, and two scripts whose runs differ only inside."""
    rng = random.Random(5)
    ending = lambda lang: "".join(rng.choices("abdeglmnorstu", k=rng.randint(1, 5))) + rng.choice(ENDINGS[lang])
    inside = lambda own: "天地人" + "".join(rng.choices(own, k=30)) + "天地人"
    made = {"aa": lambda: " ".join(ending("aa") for _ in range(40)), "bb": lambda: " ".join(ending("bb") for _ in range(9)),
            "cc": lambda: " ".join(ending("cc") for _ in range(4000)), "dd": lambda: inside("山川田木水火"), "ee": lambda: inside("あいうえおか")}
    count = {"aa": 300, "bb": 40, "cc": 4, "dd": 40, "ee": 40}
    known = [(text(), lang) for lang, text in made.items() for _ in range(count[lang])]
    assert min(len(t) for t, lang in known if lang == "cc") > 20_000
    rows = [(i, made[lang](), lang) for i, lang in enumerate(sorted(made) * 10)]
    found = identify_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"),
                               spark.createDataFrame(known, "text string, lang string"))
    predicted = {r.doc_id: r.lang_pred for r in found.collect()}
    for lang in made:
        assert np.mean([predicted[i] == lang for i, _, own in rows if own == lang]) >= 0.9, lang


def test_toxic_pairs_of_words(corpus):
    found = {r.doc_id: r.predicted for r in score_toxicity(corpus, corpus.filter("doc_id % 4 <> 2")).collect()}
    held_out = corpus.filter("doc_id % 4 = 2 and doc_id < 1500").collect()
    assert np.mean([found[r.doc_id] == r.toxic for r in held_out]) > 0.9
    assert score_toxicity(corpus, corpus.limit(0)).count() == 1503


def test_quality(corpus):
    found = {r.doc_id: r.predicted for r in score_quality(corpus, corpus.filter("doc_id % 2 = 0"), [F.col("source")]).collect()}
    held_out = corpus.filter("doc_id % 2 = 1 and doc_id < 1500").collect()
    assert np.mean([found[r.doc_id] == r.quality for r in held_out]) > 0.9
    assert len(found) == 1503
    assert {r.score for r in score_quality(corpus, corpus.limit(0), [F.col("source")]).collect()} == {0.5}
    assert score_quality(corpus.limit(0), corpus, [F.col("source")]).count() == 0


def test_views_teach_each_other_from_every_unlabelled_document(spark):
    """Made-up pages: the fact 1 means good, 2 bad, 3 nothing; the word 'fine' means good."""
    texts = {1: "fine sea", 2: "sea sea wind", 3: "fine rain"}
    rows = [(i, texts[i % 3 + 1], [i % 3 + 1]) for i in range(300)] + [(300, None, None), (None, "rain", [1])]
    pages = spark.createDataFrame(rows, "doc_id long, text string, facts array<long>").repartition(5)
    place_of = lambda view: int(places(*view)[0][0])
    word = lambda w: int(text_view(pa.array([w]))[0][0] % np.uint64(PLACES))
    fact = lambda f: place_of(page_view(pa.array([[f]])))
    by_text, by_page = np.zeros(PLACES), np.zeros(PLACES)
    by_text[word("fine")], by_page[fact(1)], by_page[fact(2)] = 9, 9, -9
    known = pa.array([0, 1, 2])
    text, page = teach(pages, [Classifier(by_text, 0.0), Classifier(by_page, 0.0)], known)
    assert text[:, -1].tolist() == [99, 100] and page[:, -1].tolist() == [0, 198]
    assert [text[:, word(w)].tolist() for w in ("fine", "sea", "wind", "rain")] == [[0, 99], [99, 99], [99, 0], [0, 1]]
    assert [page[1, fact(f)] for f in (1, 2, 3)] == [99, 0, 99]


def test_nearest_vectors(spark, monkeypatch):
    monkeypatch.setattr("sparkmill.llm.vectors.SHARD", 300)
    monkeypatch.setattr("sparkmill.llm.vectors.BLOCK", 20)
    points = np.random.default_rng(4).integers(-9, 10, (1000, 6))
    points[500:520] = points[0]
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(1000, [1, 2]), (1001, [3, 4]), (1002, [])]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    found = nearest(table, table.filter("vec_id % 25 = 0"), 5)
    expected = [(1000, 1, 1001, 11)]
    for q in range(0, 1000, 25):
        scores = points @ points[q]
        best = sorted((-s, i) for i, s in enumerate(scores.tolist()) if i != q)[:5]
        expected += [(q, k + 1, i, -s) for k, (s, i) in enumerate(best)]
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert nearest(table.limit(0), table).count() == 0


def test_lists_as_of_fetch_time(spark):
    at = lambda d: datetime(2024, 1, d)
    changes = [("Bad.test", at(5), True), ("bad.test", at(10), False), ("bad.test", at(20), True), ("a.b.test", at(1), True),
               ("bad.test", at(7), True), ("b.test", at(15), True), (None, at(1), True), ("x.test", None, True)]
    pages = [(1, "http://bad.test/a", at(4)), (2, "http://bad.test/a", at(5)), (3, "https://www.BAD.test:80/", at(9)),
             (4, "http://bad.test", at(10)), (5, "http://bad.test?x", at(25)), (6, "http://notbad.test/", at(25)),
             (7, "http://u@c.a.b.test/", at(2)), (8, "http://a.b.test/", at(16)), (9, None, at(2)), (10, "http://bad.test", None)]
    found = judge_captures(spark.createDataFrame(pages, "page_id long, url string, fetched_at timestamp"),
                           spark.createDataFrame(changes, "domain string, at timestamp, listed boolean"))
    assert {r.page_id: r.domain for r in found.collect()} == {
        1: None, 2: "bad.test", 3: "bad.test", 4: None, 5: "bad.test", 6: None, 7: "a.b.test", 8: "b.test", 9: None, 10: None}
