"""Property checks against brute-force versions written in the tests."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from conftest import line_table, rows_of
from sparkmill.functions.crypto import decrypt_text, encrypt_text, secret
from sparkmill.operators import calls as C
from sparkmill.operators import graph as G
from sparkmill.operators import listens as L
from sparkmill.operators import text as T
from sparkmill.operators.positions import running_before
from sparkmill.operators.ranking import top_k_per_group
from sparkmill.sources import records as REC

SLOW = settings(max_examples=4, deadline=None,
                suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])


def _union_find(ids, edges):
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {i: find(i) for i in ids}


@SLOW
@given(st.lists(st.tuples(st.integers(0, 60), st.integers(0, 60)), max_size=60),
       st.integers(0, 80))
def test_components_equal_union_find(spark, edges, chain):
    # A shuffled long chain plus random edges and isolated ids.
    order = list(range(1000, 1000 + chain))
    random.Random(chain).shuffle(order)
    all_edges = edges + list(zip(order, order[1:]))
    ids = sorted({v for e in all_edges for v in e} | {5000, 5001})
    v = spark.createDataFrame([(i,) for i in ids], "id bigint")
    e = spark.createDataFrame(all_edges or [(5000, 5000)], "src bigint, dst bigint")
    got = dict(rows_of(G.connected_components(v, e)))
    want = _union_find(ids, all_edges)
    assert got == {i: want[i] for i in ids}


@SLOW
@given(st.lists(st.tuples(st.integers(1, 6), st.integers(1, 12)), min_size=1, max_size=80))
def test_co_listening_equals_brute_force(spark, plays):
    # One user listens to everything, so blocks of two tracks split that user's pairs.
    plays = plays + [(99, t) for t in range(1, 13)]
    df = spark.createDataFrame(plays, "user_id bigint, track_id bigint")
    got = rows_of(L.track_co_listening(df, min_shared=2, block=2))
    users = defaultdict(set)
    for u, t in plays:
        users[u].add(t)
    shared = defaultdict(int)
    for tracks in users.values():
        for a in tracks:
            for b in tracks:
                if a < b:
                    shared[(a, b)] += 1
    assert got == sorted((a, b, n) for (a, b), n in shared.items() if n >= 2)


@SLOW
@given(st.lists(st.tuples(st.sampled_from("abc"), st.integers(0, 30)), min_size=1, max_size=60))
def test_top_k_per_group_equals_sorting(spark, rows):
    df = spark.createDataFrame([(g, f"w{v}", v) for g, v in rows], "g string, word string, n bigint").distinct()
    got = rows_of(top_k_per_group(df, ["g"], [F.col("n").desc(), F.col("word")], 3, "word", buckets=4),
                  "g", "rank", "word")
    want = []
    for g in sorted({g for g, _ in rows}):
        items = sorted({(-v, f"w{v}") for gg, v in rows if gg == g})[:3]
        want += [(g, r + 1, w) for r, (_, w) in enumerate(items)]
    assert got == sorted(want)


@SLOW
@given(st.lists(st.integers(0, 500), min_size=1, max_size=40, unique=True))
def test_running_positions_across_blocks(spark, positions):
    df = spark.createDataFrame([("f", p) for p in positions], "src_file string, byte_pos bigint")
    got = rows_of(running_before(df, ["src_file"], F.floor(F.col("byte_pos") / 37), ["byte_pos"],
                                 F.lit(1), "before"), "byte_pos", "before")
    assert got == [(p, i) for i, p in enumerate(sorted(positions))]


@SLOW
@given(st.lists(st.tuples(st.integers(0, 3 * 86400), st.integers(-100, 40000)), max_size=25))
def test_concurrent_peak_equals_sweep(spark, spans):
    base = datetime(2024, 1, 1)
    calls = [(base + timedelta(seconds=s), base + timedelta(seconds=s + d)) for s, d in spans]
    df = spark.createDataFrame(calls or [(base, base)], "start_ts timestamp_ntz, end_ts timestamp_ntz")
    got = rows_of(C.concurrent_calls_peak(df))
    good = [(s, e) for s, e in calls if e > s]
    if not good:
        assert got == []
        return
    first, last = min(s for s, _ in good).date(), max(s for s, _ in good).date()
    want = []
    day = first
    while day <= last:
        midnight = datetime(day.year, day.month, day.day)
        instants = sorted({midnight} | {t for s, e in good for t in (s, e) if t.date() == day})
        levels = [(sum(1 for s, e in good if s <= t < e), t) for t in instants]
        peak = max(lv for lv, _ in levels)
        want.append((day, peak, min(t for lv, t in levels if lv == peak)))
        day += timedelta(days=1)
    assert got == want


@SLOW
@given(st.lists(st.text(max_size=12), min_size=1, max_size=20))
def test_word_count_does_not_depend_on_layout(spark, lines):
    one = rows_of(T.word_count(line_table(spark, lines)))
    many = rows_of(T.word_count(line_table(spark, lines, files=3).repartition(5)))
    assert one == many
    assert sum(n for _, n in one) == sum(len(T_split(x)) for x in lines)


def T_split(text):
    out, cur = [], ""
    for ch in text:
        if ch in " \t\n\r\f":
            if cur:
                out.append(cur)
            cur = ""
        else:
            cur += ch
    return out + ([cur] if cur else [])


@SLOW
@given(st.lists(st.text(max_size=30), min_size=1, max_size=20))
def test_listen_parser_partitions_every_line(spark, lines):
    df = line_table(spark, lines)
    parsed = REC.parse_listen_log(df)
    assert parsed.accepted.count() + parsed.rejected.count() == len(lines)


@SLOW
@given(st.lists(st.text(max_size=70), min_size=1, max_size=10), st.sampled_from(["ECB", "GCM"]))
def test_encryption_round_trip(spark, values, mode):
    key = secret(spark, b"0123456789abcdef0123456789abcdef")
    df = spark.createDataFrame([(v,) for v in values], "v string")
    enc = df.select("v", encrypt_text(F.col("v"), key, mode).alias("c"))
    back = enc.select("v", "c", decrypt_text(F.col("c"), key, mode).alias("d")).collect()
    assert all(r["d"] == r["v"] and "\n" not in r["c"] for r in back)
