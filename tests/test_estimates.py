"""Approximate and ranked reports checked against exact brute-force answers."""

from __future__ import annotations

import glob
import math
import os
import unicodedata
from collections import Counter, defaultdict

import duckdb
import pytest

from conftest import data_dir
from sparkmill.functions.text import _normalize_one
from sparkmill.operators.text import tfidf_top_terms
from sparkmill.plans import expected_sql as X
from sparkmill.plans import queries

SCALE = "sf0.01"


@pytest.fixture(scope="module")
def duck():
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(data_dir(SCALE), "*.parquet")):
        con.execute(f"CREATE VIEW {os.path.basename(path)[:-8]} AS SELECT * FROM read_parquet('{path}')")
    return con


def _groups(duck, sql, key_cols, value_col):
    rel = duck.sql(sql)
    cols = rel.columns
    out = defaultdict(list)
    for row in rel.fetchall():
        rec = dict(zip(cols, row))
        if rec[value_col] is not None:
            out[tuple(rec[c] for c in key_cols)].append(rec[value_col])
    return {k: sorted(v) for k, v in out.items()}


def _rank_ok(values, got, q):
    n = len(values)
    target = max(1, math.ceil(q * n))
    slack = max(1, 0.01 * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return any(abs(r - target) <= slack for r in ranks)


def test_distinct_word_estimate_within_five_percent(spark, duck):
    exact = duck.sql(f"SELECT count(*) FROM ({X.WORD_COUNT})").fetchall()[0][0]
    est = queries.distinct_word_estimate(spark, data_dir(SCALE)).first()["estimate"]
    assert abs(est - exact) <= 0.05 * exact


def test_frequent_words_bounds(spark, duck):
    counts = dict(duck.sql(X.WORD_COUNT).fetchall())
    total = sum(counts.values())
    got = dict(map(tuple, queries.frequent_words_approx(spark, data_dir(SCALE)).collect()))
    assert {w for w, n in counts.items() if n > 0.001 * total} <= set(got)
    assert all(counts[w] >= 0.0005 * total and abs(n - counts[w]) <= 0.0001 * total for w, n in got.items())


def test_listener_estimates_within_bound(spark, duck):
    exact = dict(duck.sql(X.UNIQUE_LISTENERS).fetchall())
    got = dict(map(tuple, queries.unique_listeners_approx(spark, data_dir(SCALE)).collect()))
    assert set(got) == set(exact)
    assert all(abs(got[t] - n) <= math.ceil(0.05 * n) for t, n in exact.items())


def test_median_salary_rank(spark, duck):
    groups = _groups(duck, X.SALARY_PAIRS, ["dept"], "salary")
    got = {r["dept"]: r["median_est"] for r in queries.median_salary_approx(spark, data_dir(SCALE)).collect()}
    assert set(got) == {k[0] for k in groups}
    assert all(_rank_ok(groups[(d,)], v, 0.5) for d, v in got.items())


def test_median_tmax_rank(spark, duck):
    sql = f"SELECT station, CAST(year(obs_date) AS INTEGER) AS year, tmax FROM ({X.MERGE_STATION_REVISIONS})"
    groups = _groups(duck, sql, ["station", "year"], "tmax")
    got = {(r["station"], r["year"]): r["median_est"]
           for r in queries.median_tmax_approx(spark, data_dir(SCALE)).collect()}
    assert set(got) == set(groups)
    assert all(_rank_ok(groups[k], v, 0.5) for k, v in got.items())


def test_call_duration_quantile_ranks(spark, duck):
    sql = f"SELECT coalesce(std_flag = '1', false) AS is_std, duration_s FROM ({X.CALL_MINUTES})"
    groups = _groups(duck, sql, ["is_std"], "duration_s")
    rows = queries.call_duration_quantiles_approx(spark, data_dir(SCALE)).collect()
    assert len(rows) == 3 * len(groups)
    assert all(_rank_ok(groups[(r["is_std"],)], r["seconds"], r["q"]) for r in rows)


def _normal(word):
    w = unicodedata.normalize("NFC", word).lower()
    cat = unicodedata.category
    while w and cat(w[0]).startswith("P"):
        w = w[1:]
    while w and cat(w[-1]).startswith("P"):
        w = w[:-1]
    return w


def _tokens(duck):
    rows = duck.sql("SELECT src_file, value FROM doc_lines").fetchall()
    for src, value in rows:
        for tok in value.replace("\t", " ").replace("\n", " ").replace("\r", " ").replace("\f", " ").split(" "):
            if tok:
                yield src, tok


def test_top_words_per_language_brute_force(spark, duck):
    per_lang = defaultdict(Counter)
    for src, tok in _tokens(duck):
        w = _normal(tok)
        if w:
            per_lang[src.rsplit("/", 2)[-2]][w] += 1
    want = sorted((lang, r + 1, w, n) for lang, c in per_lang.items()
                  for r, (w, n) in enumerate(sorted(c.items(), key=lambda x: (-x[1], x[0].encode()))[:10]))
    got = sorted(map(tuple, queries.top_words_per_language(spark, data_dir(SCALE)).collect()))
    assert got == want


def test_tfidf_brute_force(spark, duck):
    per_file = defaultdict(Counter)
    for src, tok in _tokens(duck):
        w = _normal(tok)
        if w:
            per_file[src][w] += 1
    n_files = len(per_file)
    df = Counter(w for c in per_file.values() for w in c)
    want = {}
    for f, c in per_file.items():
        total = sum(c.values())
        scored = sorted(((n / total) * math.log(n_files / df[w]), w) for w, n in c.items())
        best = sorted(scored, key=lambda x: (-x[0], x[1].encode()))[:5]
        for r, (s, w) in enumerate(best):
            want[(f, r + 1)] = (w, s)
    got = {(r["src_file"], r["rank"]): (r["word"], r["score"])
           for r in queries.tfidf_top_terms(spark, data_dir(SCALE)).collect()}
    assert set(got) == set(want)
    for k, (w, s) in want.items():
        assert math.isclose(got[k][1], s, rel_tol=1e-9, abs_tol=1e-12)
        assert got[k][0] == w


def test_tfidf_reads_the_lines_once(spark):
    """The ranking itself starts from stored counts; files without a name and repeated lines count as they stand."""
    lines = spark.createDataFrame([("a", 0, "Sun sun, moon"), ("a", 0, "Sun sun, moon"), ("b", 0, "moon -- (star)"), ("b", 9, None),
                                   (None, 0, "star"), ("c", 0, " ... ")], "src_file string, byte_pos long, value string")
    found = tfidf_top_terms(lines)
    plan = found._jdf.queryExecution().toString()
    assert "EvalPython" not in plan and "regexp_extract_all" not in plan
    want = {("a", 1, "sun"): 4 / 6 * math.log(3), ("a", 2, "moon"): 2 / 6 * math.log(1.5),
            ("b", 1, "moon"): 0.5 * math.log(1.5), ("b", 2, "star"): 0.5 * math.log(1.5)}
    got = {(r["src_file"], r["rank"], r["word"]): r["score"] for r in found.collect()}
    assert got.keys() == want.keys() and all(math.isclose(got[k], want[k]) for k in want)


def test_plain_words_are_normalised_like_others():
    """A letter outside ASCII takes the general path, so both must agree on what stands around it."""
    for c in map(chr, range(128)):
        assert _normalize_one(f"{c}{c}Aa{c}B{c}") == _normalize_one(f"{c}{c}Aä{c}B{c}").replace("ä", "a")
