"""Benchmark overlap and repeated passages against plain loops."""

from __future__ import annotations

import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa

from sparkmill.llm.decontamination import find_benchmark_text
from sparkmill.llm.exchange import Entries, places_of, shared_keys
from sparkmill.llm.repeats import remove_repeats
from sparkmill.llm.words import find_words, mix


def peak_bytes(work):
    """Result of a function and the most memory that it took."""
    tracemalloc.start()
    try:
        return work(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_benchmark_overlap(spark, documents):
    texts = {r.doc_id: r.text for r in documents.collect()}
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    long = [t for t in texts.values() if t and len(t.split()) > 40]
    items = [(i, " ".join(t.split()[i % 7:i % 7 + 6 + 5 * i])) for i, t in enumerate(long[:12])]
    items += [(20, "ONE"), (21, None), (22, "?"), (None, "one"), (20, "ONE"), (23, "c, D!")]
    span, windows = 10, {}
    for i, t in items:
        words = split(t) if i is not None else []
        for k in range(max(1, len(words) - span + 1) if words else 0):
            windows.setdefault(tuple(words[k:k + span]), set()).add(str(i))
    expected = {}
    for i, t in texts.items():
        words, hit, ids = split(t), set(), set()
        for n in {len(w) for w in windows}:
            for k in range(len(words) - n + 1):
                if own := windows.get(tuple(words[k:k + n])):
                    hit.update(range(k, k + n))
                    ids |= own
        expected[i] = (len(words), len(hit), sorted(ids))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {r.doc_id: tuple(r)[1:] for r in find_benchmark_text(documents, benchmark, span).collect()}
    assert found == expected
    assert sum(n > 0 for _, n, _ in expected.values()) > 10
    assert {r.n_hit for r in find_benchmark_text(documents, benchmark.limit(0)).collect()} == {0}
    assert find_benchmark_text(documents.limit(0), benchmark).count() == 0


def test_repeated_passages(spark, documents):
    span = 12
    twice = documents.union(documents.filter("doc_id = 30"))  # a repeated row
    rows = twice.collect()
    split = lambda t: re.findall(r"[^\x20\x09-\x0D]+", t or "")
    seen = Counter(tuple(w[k:k + span]) for w in (split(r.text) for r in rows) for k in range(len(w) - span + 1))
    expected = []
    for r in rows:
        words = split(r.text)
        gone = {k + j for k in range(len(words) - span + 1) if seen[tuple(words[k:k + span])] > 1 for j in range(span)}
        expected.append((r.doc_id, r.row, r.bucket, r.text, len(words), len(gone),
                         " ".join(w for k, w in enumerate(words) if k not in gone)))
    found = remove_repeats(twice, span).select("doc_id", "row", "bucket", "text", "n_words", "n_removed", "kept_text")
    assert sorted(map(tuple, found.collect()), key=lambda r: r[0]) == sorted(expected, key=lambda r: r[0])
    assert sum(r[5] > 0 for r in expected) > 10
    assert remove_repeats(documents.limit(0)).count() == 0


def test_words_of_much_text_take_little_memory():
    texts = pa.array([f"w{i} common words " * 2000 for i in range(100)] + ["x" * 600_000, None, "common"])
    words, peak = peak_bytes(lambda: find_words(texts))
    assert peak < 15 * texts.nbytes
    alone = [find_words(texts.slice(i, 1)).hashes.tolist() for i in range(len(texts))]
    assert words.hashes.tolist() == sum(alone, [])


def test_shared_keys_of_a_bucket_take_little_memory():
    n, slices = 100_000, 8
    keys = mix(np.arange(n * slices, dtype=np.uint64) % np.uint64(n * slices - 1000))  # the last 1000 repeat the first
    first = np.arange(0, n + 1, 100)
    sent = [Entries(keys[i * n:(i + 1) * n], np.arange(n), np.arange(n // 100) + 1000 * i, first[:-1]).rows(1) for i in range(slices)]
    bucket = pa.Table.from_batches(sent)
    (owners, places), peak = peak_bytes(lambda: places_of(bucket, shared_keys(bucket)))
    last = 1000 * (slices - 1) + n // 100
    assert list(zip(owners.tolist(), places.tolist())) == [(o, p) for o in [*range(10), *range(last - 10, last)] for p in range(100)]
    assert peak < 3 * keys.nbytes
    assert len(places_of(bucket)[0]) == n * slices
