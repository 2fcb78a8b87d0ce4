"""MinHash classes against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from sparkmill.llm import minhash
from sparkmill.llm.minhash import _across, _differing, _parities, _signature, minima, near_duplicate_classes
from sparkmill.llm.words import mix


def shingles(text: str | None, k: int) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + k]) for i in range(max(1, len(words) - k + 1))} if words else set()


def classes(rows: list[tuple], k: int) -> list[tuple]:
    """Every pair of rows is compared until no class changes."""
    sets, least = [shingles(t, k) for _, t in rows], [i for i, _ in rows]
    alike = [(i, j) for i, x in enumerate(sets) for j, y in enumerate(sets[:i]) if x and 100 * len(x & y) >= 80 * len(x | y)]
    changed = True
    while changed:
        changed = False
        for i, j in alike:
            if least[i] != least[j]:
                least[i] = least[j] = min(x for x in (least[i], least[j]) if x is not None)
                changed = True
    return sorted(((i, len(s), c, i == c) for (i, _), s, c in zip(rows, sets, least)), key=str)


@pytest.mark.parametrize("k", [2, 4])
def test_classes(spark, documents, k):
    rng = random.Random(1)
    chain = [f"w{i}" for i in range(40)]  # made up: each text differs a little from the one before
    rows = [(r.doc_id, r.text) for r in documents.collect()]
    for i in range(25):
        rows.append((1000 - i, " ".join(chain)))
        chain[rng.randrange(40)] = f"x{i}"
    rows += [(rows[20][0], rows[20][1]), (5000, "ONE"), (None, "one")]
    table = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as node", "'x' as n", "2 as component_id")
    assert sorted(map(tuple, near_duplicate_classes(table, k).collect()), key=str) == classes(rows, k)


def test_a_crowd_of_copies(spark):
    """Most rows are copies of one text or nearly so; they form one class all the same."""
    base = [f"word{i}" for i in range(60)]
    rows = [(i, " ".join(base if i % 3 else [*base[:i % 50], f"new{i}", *base[i % 50 + 1:]])) for i in range(900)]
    rows += [(900 + i, f"another text number {i} with words of its own") for i in range(50)]
    found = {r.doc_id: r.component_id for r in near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {i: 0 if i < 900 else i for i in range(950)}


def test_pairs_across_classes(spark, monkeypatch):
    """A band of many sets is compared in blocks, and every close pair of different classes is found."""
    monkeypatch.setattr(minhash, "BLOCK", 16)
    rng = np.random.default_rng(3)
    common = mix(rng.integers(0, 1 << 62, 300, np.uint64))
    sets = [np.concatenate([common, mix(rng.integers(0, 1 << 62, 20, np.uint64))]) for _ in range(100)]
    rows = [(7, i, 320, i // 2, bytearray(_signature(minima(s))), bytearray(_parities(s))) for i, s in enumerate(sets)]
    members = spark.createDataFrame(rows, "key long, node long, n long, component long, signature binary, parities binary")
    signatures, members = members.select("node", "n", "signature", "parities"), members.select("key", "node", "component")
    every = {(i, j) for j in range(100) for i in range(j) if i // 2 != j // 2}
    assert {tuple(r) for r in _across(members, signatures, 80, closest=False).collect()} == every
    closest = {tuple(r) for r in _across(members, signatures, 80, closest=True).collect()}
    assert closest <= every and {i for pair in closest for i in pair} == set(range(100)) and len(closest) <= 100


def test_parities_never_overstate_a_difference():
    rng = np.random.default_rng(5)
    for size in [*range(1, 20), 100, 1000]:
        for _ in range(20):
            pool = np.unique(mix(rng.integers(0, 1 << 62, 2 * size, np.uint64)))
            cut = int(rng.integers(0, size // 3 + 1))
            x, y = pool[:size], pool[cut:size + int(rng.integers(0, size // 2 + 1))]
            if len(y):
                apart = len(np.setxor1d(x, y))
                assert (0.7 * apart if size >= 100 else 0) <= _differing(_parities(x), _parities(y)) <= apart


def test_no_documents(spark, documents):
    assert near_duplicate_classes(documents.limit(0)).count() == 0
