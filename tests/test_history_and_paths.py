"""Histories, shortest paths and delivery reports, against plain loops."""

from __future__ import annotations

from collections import Counter, defaultdict, deque
from datetime import datetime

import numpy as np
import pytest

from sparkmill.operators.calls import late_files
from sparkmill.operators.graph import NotConverged
from sparkmill.operators.history import history
from sparkmill.operators.paths import shortest_paths
from sparkmill.plans import jobs, queries
from sparkmill.sources.records import PATIENT_FIELDS, parse_adjacency
from tests.conftest import data_dir, line_table, rows_of


def plain_history(records: list[tuple]) -> list[tuple]:
    """``records`` are ``key, state, src_file, byte_pos``."""
    own = defaultdict(list)
    for key, state, *place in sorted(records, key=lambda r: (r[0], r[2].encode(), r[3])):
        if not own[key] or own[key][-1][0] != state:
            own[key].append((state, *place))
    return sorted((key, i, *state, *place, *(starts[i][1:] if i < len(starts) else (None, None)))
                  for key, starts in own.items() for i, (state, *place) in enumerate(starts, 1))


def in_order(rows: list[tuple]) -> list[tuple]:
    return sorted(map(tuple, rows), key=lambda r: r[:2])


def test_history_across_blocks_and_files(spark):
    rng = np.random.default_rng(3)
    rows = [(int(rng.integers(1, 6)) if i % 3 else 1, [None, "a", "b"][rng.integers(3)], "x" if i % 50 else None, f"f{i % 4}", i * 10)
            for i in range(600)]
    table = spark.createDataFrame(rows, "id long, name string, town string, src_file string, byte_pos long").repartition(4)
    expected = plain_history([(i, (name, town), f, p) for i, name, town, f, p in rows])
    for block in (100, 1 << 20):
        assert in_order(history(table, "id", ["name", "town"], block).collect()) == in_order(expected)
    assert history(table.limit(0), "id", ["name"]).count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_history_of_patients(spark, scale):
    root, fields = data_dir(scale), PATIENT_FIELDS[1:]
    records = [(r.patient_id, tuple(r[f] for f in fields), r.src_file, r.byte_pos) for r in queries.ingest_patient_csv(spark, root).collect()]
    found = queries.patient_history(spark, root)
    assert in_order(found.collect()) == in_order(plain_history(records))
    current = queries.merge_patient_exports(spark, root)
    assert rows_of(found.filter("to_file is null"), "patient_id", "phone") == rows_of(current, "patient_id", "phone")


def test_history_is_the_same_in_any_batches(spark, scratch):
    lines = spark.read.parquet(f"{data_dir('sf0.001')}/patient_csv.parquet")
    batches = ["hash(byte_pos) % 2 = 0", "hash(byte_pos) % 3 <> 0", "true", "true"]
    for i, batch in enumerate(batches):
        lines.filter(batch).write.parquet(f"{scratch}/in{i}")
        summary = jobs.run_merge_patient_history(spark, f"{scratch}/in{i}", f"{scratch}/history")
    found = jobs.read_current(spark, f"{scratch}/history")
    expected = queries.patient_history(spark, data_dir("sf0.001"))
    assert in_order(found.collect()) == in_order(expected.collect())
    assert summary["version"] == 4 and summary["rejected"] == queries.patient_record_rejects(spark, data_dir("sf0.001")).count()


def walked(edges: list[tuple[int, int]], start: int) -> dict[int, tuple]:
    near, found, waiting = defaultdict(set), {start: 0}, deque([start])
    for a, b in edges:
        near[a].add(b)
    while waiting:
        a = waiting.popleft()
        for b in near[a] - found.keys():
            found[b] = found[a] + 1
            waiting.append(b)
    return {v: (h, min((u for u in near[v] if found[u] == h - 1), default=None)) for v, h in found.items()}


def test_shortest_paths(spark):
    root = data_dir("sf0.001")
    edges = [tuple(r) for r in queries.adjacency_edges(spark, root).collect()]
    assert {r.id: (r.hops, r.via) for r in queries.shortest_paths(spark, root).collect()} == walked(edges, 1)


def test_shortest_paths_in_small_graphs(spark):
    pairs = [(i, i + 1) for i in range(6)] + [(0, 9), (9, 3), (20, 21)]
    edges = spark.createDataFrame(pairs + [(b, a) for a, b in pairs], "src long, dst long")
    vertices = spark.createDataFrame([(i,) for i in [*range(10), 20, 21, 30]], "id long")
    both = pairs + [(b, a) for a, b in pairs]
    assert {r.id: (r.hops, r.via) for r in shortest_paths(vertices, edges, 0).collect()} == walked(both, 0)
    assert shortest_paths(vertices, edges, 30).collect() == [(30, 0, None)]
    assert shortest_paths(vertices, edges, 99).count() == 0
    with pytest.raises(NotConverged):
        shortest_paths(vertices, edges, 0, max_steps=2)


def test_quality_of_all_feeds(spark):
    root = data_dir("sf0.001")
    found = {(r.feed, r.src_file): (r.lines, r.rejected, r.reject_share) for r in queries.feed_quality_report(spark, root).collect()}
    rejects = {"year_readings": queries.year_reading_rejects, "inventor_lines": queries.inventor_line_rejects, "call_log": queries.call_log_rejects,
               "salary_lines": queries.salary_rejects, "patient_csv": queries.patient_record_rejects, "listen_log": queries.listen_log_rejects,
               "adjacency_lines": queries.adjacency_line_rejects, "station_days": queries.station_day_rejects, "doc_lines": None}
    expected = {}
    for feed, rejected in rejects.items():
        bad = Counter(r.src_file for r in rejected(spark, root).collect()) if rejected else {}
        files = Counter(r.src_file for r in spark.read.parquet(f"{root}/{feed}.parquet").select("src_file").collect())
        expected |= {(feed, f): (n, bad.get(f, 0), bad.get(f, 0) / n) for f, n in files.items()}
    assert found == expected
    assert queries.salary_rejects_count(spark, root).collect() == [(queries.salary_rejects(spark, root).count(),)]


def test_rejected_adjacency_lines(spark):
    lines = line_table(spark, ["1 2", "x 2", "1 n/a", " ", "y z", "9223372036854775808 1"])
    assert [(r.value, r.reason) for r in parse_adjacency(lines).rejected.orderBy("byte_pos").collect()] == [
        ("x 2", "vertex"), ("1 n/a", "neighbour"), ("y z", "vertex"), ("9223372036854775808 1", "vertex")]


def test_late_calls_of_each_file(spark):
    at = lambda day: datetime(2024, 1, day, 23)
    rows = [("cdr/a/20240105.cdr", at(5)), ("cdr/a/20240105.cdr", at(3)), ("cdr/a/20240105.cdr", at(6)), ("cdr/a/20240105.cdr", at(4)),
            ("cdr/b/20240105.cdr", at(7)), ("cdr/a/undated.cdr", at(1))]
    found = late_files(spark.createDataFrame(rows, "src_file string, start_ts timestamp_ntz"))
    assert rows_of(found, "src_file", "calls", "late_calls", "late_share", "max_delay_days") == [
        ("cdr/a/20240105.cdr", 4, 2, 0.5, 2), ("cdr/b/20240105.cdr", 1, 0, 0.0, 0)]
