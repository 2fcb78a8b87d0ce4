"""Quality of documents by co-training on two views.

One classifier reads the text, the other only what is known about the page.
In each round, every document that one view is sure of teaches the other view
with that label (Blum and Mitchell, COLT 1998).  Both are calibrated on
labelled documents kept apart, and their evidence is added.

A view's score adds a weight for each term.  The weights join two sources: a
linear model of the labelled sample, and how much more often a term occurs in
good than in bad documents of the whole corpus.  Spark counts the latter.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmill.llm.factorization import fit, terms
from sparkmill.llm.toxicity import sample_by_label, sample_terms
from sparkmill.llm.words import ALPHANUMERIC, SPACED, find_words, mix, slices

#: Labelled documents of each class that training reads.
LABELLED = 2000

#: Probability from which a view's label is passed to the other one, and how often that is done.
SURE, ROUNDS = 0.97, 2

#: Hashed terms share this many places, so that a model has the same size for any corpus.
PLACES = 1 << 18

#: A term is evidence if its shares in good and bad documents differ by this factor and by this many standard errors.
FACTOR, ERRORS = 2.0, 5.0


def text_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Terms and runs of punctuation marks of each text, and how many of its words repeat the one before, in tenths."""
    marks, words = find_words(texts, SPACED & ~ALPHANUMERIC), find_words(texts, SPACED, lower=True)
    own = np.repeat(np.arange(len(texts)), words.counts())
    repeats = own[1:][(words.hashes[1:] == words.hashes[:-1]) & (own[1:] == own[:-1])]
    filled = np.flatnonzero(words.counts())
    tenths = 10 * np.bincount(repeats, minlength=len(texts))[filled] // words.counts()[filled]
    key, text = terms(texts)
    return (np.concatenate([key, marks.hashes ^ np.uint64(2), mix(tenths.astype(np.uint64) + np.uint64(3))]),
            np.concatenate([text, np.repeat(np.arange(len(texts)), marks.counts()), filled]))


def page_view(facts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed facts of each page."""
    return (facts.flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64),
            np.repeat(np.arange(len(facts)), facts.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)))


def places(key: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct places of each text's terms, with the text's number."""
    both = np.unique(text * PLACES + (key % np.uint64(PLACES)).astype(np.int64))
    return both % PLACES, both // PLACES


def count_terms(place: np.ndarray, text: np.ndarray, label: np.ndarray) -> np.ndarray:
    """Bad and good documents with each term, and all of them in the last column; those labelled NaN don't count."""
    return np.stack([np.append(np.bincount(place[label[text] == c], minlength=PLACES), (label == c).sum()) for c in (0, 1)])


def evidence(counts: np.ndarray) -> np.ndarray:
    """Weight of each term: the logarithm of its share in good documents over that in bad ones, where these clearly differ."""
    documents = counts[:, -1:]
    share = (counts + 0.5) / (documents + 1)
    mean = (counts.sum(0) + 1) / (documents.sum() + 2)
    error = np.sqrt(mean * (1 - mean) * (1 / (documents + 1)).sum())
    weight = np.log(share[1] / share[0])
    return np.where((np.abs(weight) >= np.log(FACTOR)) & (np.abs(share[1] - share[0]) >= ERRORS * error), weight, 0)[:-1]


def calibration(scores: np.ndarray, label: np.ndarray) -> np.ndarray:
    """Slopes and an offset that turn columns of scores into log-odds (Platt's method, by Newton steps)."""
    x = np.column_stack([scores, np.ones(len(scores))])
    w = np.zeros(x.shape[1])
    for _ in range(25 if len(x) else 0):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w = w + np.linalg.solve((x.T * (p * (1 - p))) @ x + 0.1 * np.eye(len(w)), x.T @ (label - p) - 0.1 * w)
    return w


class Classifier(NamedTuple):
    """Weights of a view's terms; with the offset, their sum is the log-odds of a good document."""

    weights: np.ndarray
    offset: float

    def log_odds(self, place: np.ndarray, text: np.ndarray, n: int) -> np.ndarray:
        return self.offset + np.bincount(text, self.weights[place], n)


class Sample:
    """Labelled documents as both views see them; every fourth one is kept apart for calibration.

    ``shift`` is added to log-odds, since the sample holds more bad documents than the corpus.
    """

    def __init__(self, views: list[tuple[np.ndarray, np.ndarray]], label: np.ndarray, shift: float):
        self.label, self.shift, self.apart = label, shift, np.arange(len(label)) % 4 == 0
        self.views = [places(*view) for view in views]
        self.linear = [self._linear(*view) for view in self.views]

    def _linear(self, place: np.ndarray, text: np.ndarray) -> np.ndarray:
        number, used = np.cumsum(~self.apart) - 1, ~self.apart[text]
        machine = fit(place[used].astype(np.uint64), number[text[used]], self.label[~self.apart], factors=0, rounds=12)
        weights = np.zeros(PLACES)
        weights[machine.keys.astype(np.int64)] = machine.weights
        return weights

    def train(self, taught: np.ndarray) -> list[Classifier]:
        """A classifier for each view; ``taught`` counts terms of the documents that the other view is sure of."""
        found, own = [], np.where(self.apart, np.nan, self.label)
        for (place, text), linear, counts in zip(self.views, self.linear, taught):
            both = np.stack([linear, evidence(counts + count_terms(place, text, own))])
            scores = np.stack([np.bincount(text, w[place], len(own)) for w in both], 1)
            *slopes, offset = calibration(scores[self.apart], self.label[self.apart])
            found.append(Classifier(slopes @ both, offset + self.shift))
        return found


def seen(batch: pa.RecordBatch) -> list[tuple[np.ndarray, np.ndarray]]:
    """Both views of a batch of pages."""
    return [places(*text_view(batch.column("text"))), places(*page_view(batch.column("facts")))]


def teach(pages: DataFrame, classifiers: list[Classifier], known: pa.Array) -> np.ndarray:
    """For each view, the terms of all documents that the other view is sure of, counted by label.

    Documents whose ids are ``known`` have a label of their own and are left out.
    A task sends one row for each place at most, and as many come back.
    """
    model = pages.sparkSession.sparkContext.broadcast((classifiers, known))
    certain = np.log(SURE / (1 - SURE))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        judges, ids = model.value
        counts = np.zeros((2, 2, PLACES + 1), np.int64)
        for batch in slices(batches, limit=1 << 20):
            doc_id = batch.column("doc_id")
            batch = batch.filter(pc.invert(pc.is_in(doc_id, value_set=ids.cast(doc_id.type))))
            views = seen(batch)
            for i, view in enumerate(views):
                odds = judges[1 - i].log_odds(*views[1 - i], batch.num_rows)
                counts[i] += count_terms(*view, np.where(np.abs(odds) > certain, odds > 0, np.nan))
        view, place = np.nonzero(counts.sum(1))
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (view, place, counts[view, 0, place], counts[view, 1, place])],
                                         ["view", "place", "bad", "good"])

    found = pages.mapInArrow(run, "view long, place long, bad long, good long").groupBy("view", "place").agg(
        F.sum("bad").alias("bad"), F.sum("good").alias("good")).toArrow()
    view, place, bad, good = (found.column(c).to_numpy() for c in ("view", "place", "bad", "good"))
    counts = np.zeros((2, 2, PLACES + 1), np.int64)
    counts[view, 0, place], counts[view, 1, place] = bad, good
    return counts


def score_quality(documents: DataFrame, labels: DataFrame, facts: list[Column]) -> DataFrame:
    """``doc_id, score, predicted`` for every document.

    ``labels`` has ``doc_id`` and ``quality`` (1 or 0).
    ``facts`` are text expressions about the page, such as its source; null
    ones are left out.  Training reads at most 2,000 labelled documents of each
    class, of texts over 20 kB the first 5,000 characters, and then learns from
    all other documents, whole, by the labels that the views give each other.
    ``score`` is the probability of label 1; texts without words are judged by
    their facts.  Repeated rows are scored each.  Without labels every score is 0.5.
    """
    hashed = F.filter(F.array(*(F.when(f.isNotNull(), F.xxhash64(F.lit(i), f)) for i, f in enumerate(facts))),
                      lambda x: x.isNotNull()).alias("facts")
    pages = documents.select("doc_id", "text", hashed)
    usable = labels.select("doc_id", F.col("quality").cast("int").alias("quality")).filter("quality in (0, 1)")
    totals = {r["quality"]: r["count"] for r in usable.groupBy("quality").count().collect()}
    known = sample_by_label(pages, usable, "quality", LABELLED).toArrow()
    label = known.column("quality").to_numpy().astype(np.float64)
    odds = lambda good, bad: np.log((good + 1) / (bad + 1))
    shift = odds(totals.get(1, 0), totals.get(0, 0)) - odds(label.sum(), (1 - label).sum()) if len(label) else 0.0
    sample = Sample([sample_terms(known, text_view), page_view(known.column("facts").combine_chunks())], label, shift)
    classifiers = sample.train(np.zeros((2, 2, PLACES + 1), np.int64))
    for _ in range(ROUNDS if len(label) else 0):
        classifiers = sample.train(teach(pages, classifiers, known.column("doc_id").combine_chunks()))
    # Both views contain the odds of any document, which count once.
    prior = odds(totals.get(1, 0), totals.get(0, 0)) if len(label) else 0.0
    model = documents.sparkSession.sparkContext.broadcast(classifiers)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=1 << 20):
            total = sum(c.log_odds(*view, batch.num_rows) for c, view in zip(model.value, seen(batch))) - prior
            score = 1 / (1 + np.exp(-np.clip(total, -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(score)], ["doc_id", "score"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    scored = pages.mapInArrow(run, f"doc_id {kind}, score double")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
