"""Spelling variants against plain comparisons of words."""

from __future__ import annotations

import random
import re
from collections import Counter

from sparkmill.llm import spelling
from sparkmill.llm.spelling import near_words, one_letter_apart, spelling_variants


def apart_by_one(a: str, b: str) -> bool:
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return any(a[at + i:] == b[at + j:] for i, j in ((1, 1), (1, 0), (0, 1)))


def made_words(n: int, seed: int = 2) -> list[str]:
    rng = random.Random(seed)
    words = {"".join(rng.choice("abcé") for _ in range(rng.randrange(5, 9))) for _ in range(n)}
    return sorted(words | {"a", "ab", "é", "x" * 300, "x" * 301, "x" * 299 + "y"})


def test_position_index():
    words = made_words(400)
    found = [(words[i], words[j]) for a, b in one_letter_apart(words) for i, j in zip(a.tolist(), b.tolist())]
    assert len(found) == len(set(found))
    assert set(found) == {(a, b) for a in words for b in words if apart_by_one(a, b)}


def test_halves_that_many_words_share(spark, monkeypatch):
    monkeypatch.setattr(spelling, "BLOCK", 8)
    words = made_words(300)
    table = spark.createDataFrame([(w, i) for i, w in enumerate(words)], "word string, n long")
    expected = {(a, b, j) for a in words for j, b in enumerate(words) if apart_by_one(a, b)}
    assert {tuple(r) for r in near_words(table).collect()} == expected


def test_forms_and_roots(spark):
    counts = {"received": 700, "recieved": 3, "receved": 30, "recevd": 6, "reeceved": 5, "Été": 9, "étéchaud": 60,
              "ÉtÉchaud": 1, "etéchaud": 12, "short": 50, "shorts": 5, "ababab": 25, "abababa": 5, "bababa": 25}
    texts = [" ".join(w.upper() if i % 5 == 0 and w.isascii() else w for w in [w]) for w, n in counts.items() for i in range(n)]
    texts += [None, "", "...", "漢字received漢字"]
    table = spark.createDataFrame([(t,) for t in texts], "text string")
    counted = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    words = {w: n for w, n in counted.items() if len(w) >= 6 and n >= 5}
    near = {w: sorted((-m, o) for o, m in words.items() if apart_by_one(w, o)) for w in words}
    form = {w: o[0][1] if o and -o[0][0] >= 5 * words[w] else None for w, o in near.items()}

    def root(word: str) -> str:
        return root(form[word]) if form[word] else word

    expected = {(w, form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items()}
    assert {tuple(r) for r in spelling_variants(table).collect()} == expected
    assert root("recevd") == "received" and form["recevd"] == "receved"
    assert spelling_variants(table.limit(0)).count() == 0
