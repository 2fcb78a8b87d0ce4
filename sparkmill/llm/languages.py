"""Language of documents by a linear-chain conditional random field over words.

Each word is scored by its identity, its first and last letters and the
n-grams of its characters; learned
transitions make neighbours agree unless the words say otherwise.  The
forward-backward pass gives every word's probabilities, so text that switches
between languages is labelled word by word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from sparkmill.llm.words import ALPHANUMERIC, find_words, slices, span_hasher

UNKNOWN = "und"

#: Labelled documents per language that training reads, and the bytes it reads of each at most.
DOCUMENTS, BYTES = 300, 20_000

#: Bytes of text whose words are labelled at a time.
SLICE = 1 << 20

#: Slots for hashed features.
SLOTS = 1 << 17

#: Words in a training sequence, and in a stretch of one language within it.
LENGTH, STRETCH = 48, 16

#: Longer runs of letters, as in scripts without spaces, are cut into words of so many bytes.
#: These share a few bytes with the next one, so that no n-gram is lost.
CUT, SHARED = 24, 8

#: Characters in the n-grams from inside a word.
GRAMS = (1, 2, 3)


class Features(NamedTuple):
    """Slots of the distinct words' features with the word's number, each word's number, and each text's first word."""

    slots: np.ndarray
    owner: np.ndarray
    which: np.ndarray
    first: np.ndarray

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Each word's score for each language."""
        n = int(self.which.max(initial=-1)) + 1
        return np.stack([np.bincount(self.owner, w[self.slots], n) for w in weights.T], 1)[self.which]


def _ranges(begin: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The numbers from each ``begin`` on, ``size`` of them, one range after the other."""
    return np.repeat(begin - np.cumsum(size) + size, size) + np.arange(size.sum())


def word_features(texts: pa.Array) -> Features:
    """Features of each word: itself, its affixes of two to four bytes, and the n-grams of its characters."""
    words = find_words(texts, ALPHANUMERIC, lower=True)
    if not len(words.starts):
        none = np.zeros(0, np.int64)
        return Features(none, none, none, words.first)
    data = words.data
    data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
    inner = (data & 0xC0) == 0x80  # bytes after a character's first
    parts = 1 + np.maximum(words.ends - words.starts - SHARED - 1, 0) // CUT
    run, nth = np.repeat(np.arange(len(parts)), parts), _ranges(np.zeros(len(parts), np.int64), parts)
    starts = words.starts[run] + CUT * nth
    ends = np.minimum(starts + CUT + SHARED, words.ends[run])
    for _ in range(3):
        starts -= inner[starts]
        ends -= (ends < words.ends[run]) & inner[np.minimum(ends, len(data) - 1)]
    spans = span_hasher(data)
    whole, one, which = np.unique(spans(starts, ends), return_index=True, return_inverse=True)
    starts, ends = starts[one], ends[one]
    found = [whole]
    found += [spans(starts, np.minimum(starts + k, ends)) + np.uint64(k) for k in (2, 3, 4)]
    found += [spans(np.maximum(ends - k, starts), ends) + np.uint64(16 + k) for k in (2, 3, 4)]
    owners = [np.arange(len(one))] * len(found)
    at, owner = _ranges(starts, ends - starts), np.repeat(np.arange(len(one)), ends - starts)
    at, owner = at[~inner[at]], owner[~inner[at]]
    after = ends[owner]
    after[:-1] = np.where(owner[1:] == owner[:-1], at[1:], after[:-1])
    for n in GRAMS:
        begin = np.flatnonzero(owner[n - 1:] == owner[:len(owner) - n + 1])
        found.append(spans(at[begin], after[begin + n - 1]) + np.uint64(32 + n))
        owners.append(owner[begin])
    slots = (np.concatenate(found) >> np.uint64(20)).astype(np.int64) % SLOTS
    return Features(slots, np.concatenate(owners), which, np.append(0, np.cumsum(parts))[words.first])


def marginals(scores: np.ndarray, first: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Probabilities of each word's labels by the forward-backward algorithm.

    Texts advance side by side, longest first, so that each step works on all
    texts that are long enough.
    """
    length = np.diff(first)
    order = np.argsort(-length, kind="stable")
    begin, length = first[:-1][order], length[order]
    steps = int(length[0]) if len(length) else 0
    active = np.searchsorted(-length, -np.arange(steps), "left")
    local = np.exp(scores - scores.max(1, keepdims=True))
    move = np.exp(transitions - transitions.max())
    forward, backward = np.empty_like(local), np.ones_like(local)
    now = np.ones((len(begin), local.shape[1]))
    for t in range(steps):
        at = begin[:active[t]] + t
        now = local[at] * (now[:active[t]] @ move if t else 1)
        now /= now.sum(1, keepdims=True)
        forward[at] = now
    for t in range(steps - 1, 0, -1):
        at = begin[:active[t]] + t
        now = (local[at] * backward[at]) @ move.T
        backward[at - 1] = now / now.sum(1, keepdims=True)
    both = forward * backward
    return both / both.sum(1, keepdims=True)


def train(features: Features, labels: np.ndarray, n: int, rounds: int = 4) -> tuple[np.ndarray, np.ndarray]:
    """Feature weights and transitions from documents of one known language each.

    Sequences mix stretches of different documents, so that switches occur.
    """
    rng = np.random.default_rng(7)
    weights, moves = np.zeros((SLOTS, n)), np.zeros((n, n))
    speed, speed_moves = np.full((SLOTS, n), 1e-3), np.full((n, n), 1e-3)
    counts = np.diff(features.first)
    parts = -(-counts // STRETCH)  # the last stretch of a text may be shorter
    text = np.repeat(np.arange(len(counts)), parts)
    begin = features.first[text] + STRETCH * _ranges(np.zeros(len(parts), np.int64), parts)
    size = np.minimum(STRETCH, features.first[text + 1] - begin)
    by_label = labels[text]
    order = np.argsort(features.owner, kind="stable")
    slots, own_size = features.slots[order], np.bincount(features.owner)
    own = np.cumsum(own_size) - own_size
    per, batch = LENGTH // STRETCH, 128
    for _ in range(rounds):
        order = rng.permutation(len(text))
        same = np.sort(order[: len(order) // 2])  # half of the stretches stay beside others of their language
        order[: len(same)] = same[np.argsort(by_label[same], kind="stable")]
        rows = [order[i:i + per] for i in range(0, len(order), per)]
        rng.shuffle(rows)
        for i in range(0, len(rows), batch):
            chosen = np.concatenate(rows[i:i + batch])
            at, y = features.which[_ranges(begin[chosen], size[chosen])], np.repeat(by_label[chosen], size[chosen])
            x, word = slots[_ranges(own[at], own_size[at])], np.repeat(np.arange(len(at)), own_size[at])
            first = np.cumsum([0, *(size[r].sum() for r in rows[i:i + batch])])
            used, x = np.unique(x, return_inverse=True)
            p = marginals(np.stack([np.bincount(word, w[x], len(at)) for w in weights[used].T], 1), first, moves)
            wrong = -p
            wrong[np.arange(len(y)), y] += 1
            inner = np.ones(len(y), bool)
            inner[first[:-1]] = False
            to = np.flatnonzero(inner)
            seen = np.zeros((n, n))
            np.add.at(seen, (y[to - 1], y[to]), 1)
            # A pair's probability is taken as the product of its words' own; near certain labels this is exact.
            step = seen - p[to - 1].T @ p[to] - 0.01 * moves
            speed_moves += step ** 2
            moves += 0.2 * step / np.sqrt(speed_moves)
            grad = np.stack([np.bincount(x, k[word], len(used)) for k in wrong.T], 1) - 0.01 * weights[used]
            speed[used] += grad ** 2
            weights[used] += 0.2 * grad / np.sqrt(speed[used])
    return weights, moves


def identify_languages(documents: DataFrame, labelled: DataFrame, whole: bool = False) -> DataFrame:
    """``doc_id, lang_pred, score`` for every document; if ``whole``, all columns of ``documents`` stay beside.

    ``labelled`` (``doc_id, text, lang``) teaches the languages; at most 300
    documents of each are read for that, and of texts over 20 kB the first 5,000
    characters.  ``lang_pred`` is
    the language with most of the text's words, ``score`` its share.  Texts
    that are null or without letters, and all texts if nothing is labelled, get ``und``
    and 0.  Repeated rows are judged each.
    """
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("text"), "text"))
    part = F.when(F.octet_length("text") > BYTES, F.substring("text", 1, BYTES // 4)).otherwise(F.col("text"))
    sample = (labelled.filter(F.col("lang").isNotNull() & (F.octet_length("text") > 0)).select("lang", part.alias("text"))
              .select("lang", "text", rank.alias("rank")).filter(F.col("rank") <= DOCUMENTS).select("lang", "text").toPandas())
    names = sorted(sample["lang"].unique())
    weights, moves = train(word_features(pa.array(sample["text"], pa.string())),
                           pd.Categorical(sample["lang"], names).codes, len(names))
    model = documents.sparkSession.sparkContext.broadcast((weights.astype(np.float32), moves))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, moves = model.value
        for batch in slices(batches, limit=SLICE):
            words = word_features(batch.column("text"))
            first = words.first
            best, score = np.full(batch.num_rows, -1), np.zeros(batch.num_rows)
            if len(words.which) and len(names):
                total = np.concatenate([np.zeros((1, len(names))),
                                        np.cumsum(marginals(words.scores(weights), first, moves), 0)])
                share = np.diff(total[first], axis=0) / np.maximum(np.diff(first), 1)[:, None]
                known = batch.column("letters").to_numpy(zero_copy_only=False)
                best = np.where(known, share.argmax(1), -1)
                score = np.where(known, np.clip(share.max(1), 0, 1), 0)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array([names[k] if k >= 0 else UNKNOWN for k in best], pa.string()),
                 pa.array(score)], [*kept, "lang_pred", "score"])

    others = [c for c in documents.columns if c != "text"] if whole else ["doc_id"]
    kept = ["others", "text"] if whole else ["others"]
    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters")
    given = documents.select(F.struct(*others).alias("others"), "text", letters)
    kind = StructType([*given.select(*kept).schema.fields, StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    return given.mapInArrow(run, kind).select(*(F.col("others").getField(c).alias(c) for c in others), *kept[1:], "lang_pred", "score")
