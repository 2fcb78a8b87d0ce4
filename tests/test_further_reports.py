"""Reports that learn from networks, series and groups, against plain loops."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest

from sparkmill.functions.crypto import decrypt_text, secret
from sparkmill.operators.graph import NotConverged
from sparkmill.operators.influence import influence
from sparkmill.operators import influence as module
from sparkmill.operators import listens
from sparkmill.operators.listens import track_recommendations
from sparkmill.operators.weather import complete_station_series
from sparkmill.plans import queries
from tests.conftest import data_dir, rows_of


def solved(pairs: list[tuple[str, str]]) -> dict[str, float]:
    ids = sorted({v for p in pairs for v in p})
    at = {v: i for i, v in enumerate(ids)}
    w = np.zeros((len(ids), len(ids)))
    for a, b in pairs:
        w[at[b], at[a]] += a != b
    sent = w.sum(0)
    move = np.where(sent > 0, w / np.maximum(sent, 1), 1 / len(ids))
    score = np.linalg.solve(np.eye(len(ids)) - 0.85 * move, np.full(len(ids), 0.15 / len(ids)))
    return dict(zip(ids, score))


def test_influence_of_phone_numbers(spark, monkeypatch):
    monkeypatch.setattr(module, "SENDER_BLOCK", 3)
    root = data_dir("sf0.001")
    fields = [r.value.split("|") for r in spark.read.parquet(f"{root}/call_log.parquet").collect()]
    expected = solved([(f[0], f[1]) for f in fields if len(f) >= 5 and f[0] and f[1]])
    found = {r.number: r.score for r in queries.influential_numbers(spark, root).collect()}
    assert found == pytest.approx(expected, rel=1e-4) and sum(found.values()) == pytest.approx(1)


def test_influence_in_small_networks(spark):
    pairs = [("a", "b"), ("b", "a"), ("c", "c"), ("d", "a"), ("d", "a"), ("d", "b"), ("e", "f")]
    table = spark.createDataFrame(pairs, "src string, dst string")
    assert dict(map(tuple, influence(table).collect())) == pytest.approx(solved(pairs), rel=1e-4)
    with pytest.raises(NotConverged):
        influence(table, max_rounds=3)
    assert influence(table.limit(0)).count() == 0


def filled(days: dict, values: dict) -> dict:
    known, out = sorted(d for d in values if values[d] is not None), {}
    for day in days:
        before, after = [d for d in known if d < day][-1:], [d for d in known if d > day][:1]
        out[day] = (values.get(day), False)
        if values.get(day) is None and before and after:
            (a,), (b,) = before, after
            out[day] = (values[a] + (values[b] - values[a]) * (day - a).days / (b - a).days, True)
    return out


def test_station_series_without_gaps(spark):
    merged = queries.merge_station_revisions(spark, data_dir("sf0.001")).filter("hash(obs_date) % 10 > 4 or month(obs_date) < 3")
    stations = defaultdict(dict)
    for r in merged.collect():
        stations[r.station][r.obs_date] = r.tmax, r.tmin
    found = {(r.station, r.obs_date): tuple(r)[2:] for r in complete_station_series(merged).collect()}
    count = 0
    for station, rows in stations.items():
        days = [min(rows) + timedelta(i) for i in range((max(rows) - min(rows)).days + 1)]
        high, low = (filled(days, {d: v[k] for d, v in rows.items()}) for k in (0, 1))
        for day in days:
            tmax, tmin, *flags = found[station, day]
            assert flags == [high[day][1], low[day][1]]
            assert (tmax, tmin) == pytest.approx((high[day][0], low[day][0]))
        count += len(days)
    assert count == len(found) and any(f[2] for f in found.values())


def test_station_series_passes_once_over_long_records(spark, capsys):
    days = [date(1900, 1, 1) + timedelta(i) for i in range(0, 40_000, 2)]
    merged = spark.createDataFrame([("10000", d, float(i), None) for i, d in enumerate(days)],
                                   "station string, obs_date date, tmax double, tmin double")
    series = complete_station_series(merged)
    series.explain()
    assert "unboundedfollowing" not in capsys.readouterr().out.lower()
    found = series.agg({"*": "count", "tmax": "sum", "tmin": "count"}).first().asDict()
    assert found == {"count(1)": 39_999, "sum(tmax)": sum(i / 2 for i in range(39_999)), "count(tmin)": 0}


def test_recommended_tracks(spark):
    rng = np.random.default_rng(2)
    plays = [(int(u), int(t)) for u in range(120) for t in set(rng.zipf(1.4, 14) % 40)] * 2
    users, fans = defaultdict(set), defaultdict(set)
    for u, t in plays:
        users[u].add(t)
        fans[t].add(u)
    near = {(a, b): len(fans[a] & fans[b]) / len(fans[a] | fans[b]) for a in fans for b in fans
            if a != b and len(fans[a] & fans[b]) >= 6}
    expected = []
    for u, own in users.items():
        best = {b: max(near.get((a, b), 0) for a in own) for b in fans if b not in own}
        top = sorted((-s, b) for b, s in best.items() if s)[:3]
        expected += [(u, rank, b, -s) for rank, (s, b) in enumerate(top, 1)]
    found = rows_of(track_recommendations(spark.createDataFrame(plays, "user_id long, track_id long"), 3, 6))
    assert len(expected) > 100 and found == sorted(expected)


def test_recommendations_with_replays_and_unknown_tracks(spark):
    plays = [(u, t) for u in range(6) for t in (1, 2)] * 2 + [(6, 1), (7, 2), (7, 2), (6, None), (8, None)]
    found = rows_of(track_recommendations(spark.createDataFrame(plays, "user_id long, track_id long"), 3, 6))
    assert found == [(6, 1, 2, 0.75), (7, 1, 1, 0.75)]


def test_related_tracks_come_with_their_listeners(spark):
    """Users' lists are shuffled once to meet each other, and pairs need no further join for the listeners of their tracks."""
    plays = [(u, t) for u in range(6) for t in (1, 2)] + [(6, 1), (7, 1)]
    listened = spark.createDataFrame(plays, "user_id long, track_id long").checkpoint()
    pairs = listens._co_listening(listened, listens._listeners(listened), 6)
    row = pairs.first()
    assert (row["track_a"], row["track_b"], row["shared"], {row["n"], row["m"]}) == (1, 2, 6, {8, 6})
    pairs.collect()
    plan = pairs._jdf.queryExecution().executedPlan().toString().partition("Initial Plan")[0]
    assert "ReusedExchange" in plan


def test_recommendations_where_tasks_share_the_work(spark, monkeypatch):
    """Users and related tracks are dealt over several tasks; heavy listeners' long lists count like short ones."""
    rng = np.random.default_rng(4)
    plays = [(u, t) for u in range(60) for t in range(90) if rng.random() < (0.8 if u < 10 else 0.1)]
    table = spark.createDataFrame(plays, "user_id long, track_id long")
    whole = rows_of(track_recommendations(table, 3, 6))
    monkeypatch.setattr(listens, "RECOMMEND_PLAYED", 400)
    monkeypatch.setattr(listens, "RECOMMEND_RELATED", 1000)
    monkeypatch.setattr(listens, "CO_LISTENING_CHUNK", 50)
    assert len(whole) == 180 and rows_of(track_recommendations(table, 3, 6)) == whole
    fans = {t: {u for u, other in plays if other == t} for t in range(90)}
    assert rows_of(listens.track_co_listening(table, 6)) == [
        (a, b, len(fans[a] & fans[b])) for a in range(90) for b in range(a + 1, 90) if len(fans[a] & fans[b]) >= 6]


def test_release_of_patient_records(spark):
    root, key = data_dir("sf0.01"), b"0123456789abcdef"
    expected, groups = {}, Counter()
    for r in queries.merge_patient_exports(spark, root).collect():
        year = r.dob.strip(" \t\r\n\f")[-4:]
        group = r.gender, year[:3] + "0" if re.fullmatch("[0-9]{4}", year) else "", r.disease.strip(" \t\r\n\f").lower()
        groups[group] += 1
        expected[r.patient_id] = group
    released = queries.patient_research_release(spark, root, key)
    found = released.select(decrypt_text(released.patient_token, secret(spark, key)).cast("long"), "gender", "birth_decade", "disease")
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == {i: g for i, g in expected.items() if groups[g] >= 5}
    assert released.columns == ["patient_token", "gender", "birth_decade", "disease", "weight"]
    with pytest.raises(ValueError):
        queries.patient_research_release(spark, "/missing", b"short")


def test_rounds_of_influence_broadcast_nothing(spark, capsys):
    scores = spark.createDataFrame([("a", False, 1, 0.5), ("b", True, 1, 0.5)], "id string, idle boolean, parts long, score double")
    shares = spark.createDataFrame([("a", "b", 0, 1.0)], "src string, dst string, part long, share double")
    after = module._next_scores(scores, shares, 0.25, 0.5)
    assert rows_of(after, "id", "score") == [("a", 0.25), ("b", 0.5)]
    after.explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_pairs_of_heavy_listeners_are_dealt_over_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(listens, "CO_LISTENING_TASK_PAIRS", 100)
    monkeypatch.setattr(listens, "CO_LISTENING_CHUNK", 30)
    plays = [(u, t) for u in range(6) for t in range(40) if (u + t) % 5]
    found = listens.track_co_listening(spark.createDataFrame(plays, "user_id long, track_id long"), 3, 8)
    assert found.rdd.getNumPartitions() == 31
    fans = {t: {u for u, other in plays if other == t} for t in range(40)}
    assert rows_of(found) == [(a, b, len(fans[a] & fans[b])) for a in range(40) for b in range(a + 1, 40) if len(fans[a] & fans[b]) >= 3]
