"""File-to-file jobs: output format and order, reruns, path guards, resumable rounds."""

from __future__ import annotations

import glob
import os

import pytest

from conftest import line_table
from sparkmill.operators.graph import NotConverged
from sparkmill.plans import jobs
from sparkmill.sources.sinks import OutputPathError


def _table(spark, folder, lines, files=1):
    path = os.path.join(folder, "input")
    line_table(spark, lines, files=files).write.parquet(path)
    return path


def _text(folder):
    out = []
    for part in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(part, encoding="utf-8") as fh:
            out.extend(fh.read().splitlines())
    return out


def test_word_count_writes_sorted_key_tab_lines(spark, scratch):
    src = _table(spark, scratch, ["b a", "é B", "10 2 a"], files=2)
    out = os.path.join(scratch, "words")
    jobs.run_word_count(spark, src, out)
    assert _text(out) == ["10\t1", "2\t1", "B\t1", "a\t2", "b\t1", "é\t1"]


def test_rerun_replaces_and_missing_input_keeps_old_output(spark, scratch):
    src = _table(spark, scratch, ["x y"])
    out = os.path.join(scratch, "words")
    jobs.run_word_count(spark, src, out)
    jobs.run_word_count(spark, src, out)
    assert _text(out) == ["x\t1", "y\t1"]
    with pytest.raises(Exception):
        jobs.run_word_count(spark, os.path.join(scratch, "missing"), out)
    assert _text(out) == ["x\t1", "y\t1"]


def test_output_overlapping_input_is_refused(spark, scratch):
    src = _table(spark, scratch, ["x"])
    with pytest.raises(OutputPathError):
        jobs.run_word_count(spark, src, os.path.join(src, "out"))
    with pytest.raises(OutputPathError):
        jobs.run_word_count(spark, src, scratch)


def test_hot_cold_days_format_and_quarantine(spark, scratch):
    # Fixed-width weather lines made up for the test.
    def line(date, tmax, tmin):
        return f"10001 {date}" + " " * 23 + f"{tmax:>8}{tmin:>8}"
    src = _table(spark, scratch, [line("20200102", "41", "9.5"), "short line"])
    out = os.path.join(scratch, "days")
    summary = jobs.run_hot_cold_days(spark, src, out)
    assert sorted(_text(out)) == ["Cold Day 20200102\t9.5", "Hot Day 20200102\t41.0"]
    assert summary["rejected"] == 1
    assert spark.read.parquet(out + ".quarantine").first()["reason"] == "short"


def test_unique_listeners_reports_invalid_count(spark, scratch):
    src = _table(spark, scratch, ["1|7|0|0|0", "2|7|0|0|1", "bad", "", "3|10|1|1|1|"])
    out = os.path.join(scratch, "listeners")
    summary = jobs.run_unique_listeners(spark, src, out)
    assert _text(out) == ["7\t2", "10\t1"]
    assert summary["invalid"] == 2


def test_heavy_callers_one_caller_per_line(spark, scratch):
    src = _table(spark, scratch, ["b|x|2020-01-01 10:00:00|2020-01-01 11:01:00|1",
                                  "a|x|2020-01-01 10:00:00|2020-01-01 11:01:00|1",
                                  "c|x|2020-01-01 10:00:00|2020-13-01 11:01:00|1"])
    out = os.path.join(scratch, "callers")
    summary = jobs.run_heavy_callers(spark, src, out)
    assert _text(out) == ["a", "b"]
    assert summary["rejected"] == 1


def test_components_fail_at_round_limit_then_resume(spark, scratch):
    chain = [f"{i} {i + 1}" for i in range(40)]
    src = _table(spark, scratch, chain + ["100 101"])
    out = os.path.join(scratch, "count")
    state = os.path.join(scratch, "state")
    with pytest.raises(NotConverged):
        jobs.run_component_count(spark, src, out, state_path=state, max_rounds=1)
    assert glob.glob(os.path.join(state, "*", "rounds", "round=1"))
    jobs.run_component_count(spark, src, out, state_path=state)
    assert _text(out) == ["2"]


def test_component_labels_set_malformed_lines_aside(spark, scratch):
    src = _table(spark, scratch, ["1 2", "3 x", "3 4"])
    out = os.path.join(scratch, "labels")
    assert jobs.run_component_labels(spark, src, out) == {"rows": 4, "rejected": 1}
    assert [r.value for r in spark.read.parquet(f"{out}.quarantine").collect()] == ["3 x"]


def test_merge_patient_exports_is_idempotent(spark, scratch):
    # Patient rows made up for the test.
    src = _table(spark, scratch, ["header", "1,A,01/01/1990,5,e,9,F,flu,60", "1,A,01/01/1990,6,e,9,F,flu,61",
                                  "2,B,01/01/1980,7,e,9,M,cold,70"])
    table = os.path.join(scratch, "patients")
    first = jobs.run_merge_patient_exports(spark, src, table)
    rows1 = sorted(map(tuple, jobs.read_current(spark, table).collect()))
    second = jobs.run_merge_patient_exports(spark, src, table)
    rows2 = sorted(map(tuple, jobs.read_current(spark, table).collect()))
    assert (first["version"], second["version"]) == (1, 2)
    assert rows1 == rows2
    by_id = {r[0]: r for r in rows1}
    assert by_id[1][3] == "6" and by_id[1][-1] == 2


def test_merge_station_revisions_prefers_revision_files(spark, scratch):
    def line(tmax):
        return "10001 20200102" + " " * 23 + f"{tmax:>8}{'1.0':>8}"
    rows = [("daily/2020/station-10001-2020.txt", 0, line("30.0")),
            ("daily/2020/station-10001-2020-rev1.txt", 0, line("31.5"))]
    src = os.path.join(scratch, "input")
    spark.createDataFrame(rows, "src_file string, byte_pos bigint, value string").write.parquet(src)
    table = os.path.join(scratch, "days")
    jobs.run_merge_station_revisions(spark, src, table)
    jobs.run_merge_station_revisions(spark, src, table)
    current = jobs.read_current(spark, table).collect()
    assert [(r["tmax"], r["revision"]) for r in current] == [(31.5, 1)]


def test_deidentify_checks_key_before_reading(spark, scratch):
    with pytest.raises(ValueError):
        jobs.run_deidentify(spark, os.path.join(scratch, "missing"), os.path.join(scratch, "out"), b"bad")


def test_components_of_a_changed_graph_start_anew(spark, scratch):
    from sparkmill.operators.graph import connected_components

    ids = spark.range(1, 7)
    labels = lambda rows: sorted(r.component for r in connected_components(
        ids, spark.createDataFrame(rows, "src long, dst long"), state_dir=f"{scratch}/state").collect())
    assert labels([(1, 2), (3, 4)]) == [1, 1, 3, 3, 5, 6]
    assert labels([(1, 2), (3, 4), (2, 3), (5, 6)]) == [1, 1, 1, 1, 5, 5]


def test_strict_seconds_and_exact_small_means(spark):
    from pyspark.sql import functions as F

    from sparkmill.functions.parse import TIMESTAMP
    from sparkmill.operators.pairs import exact_mean

    row = spark.range(1).select(F.lit("2024-01-01 10:00:60").rlike(TIMESTAMP), F.lit("2024-01-01 10:00:59").rlike(TIMESTAMP))
    assert tuple(row.first()) == (False, True)
    small = spark.createDataFrame([("1e-12",), ("3e-12",)], "t string")
    assert small.select(exact_mean(F.col("t"), F.col("t").cast("double"))).first()[0] == 2e-12


def _patients(spark, path, rows):
    spark.createDataFrame(rows, "src_file string, byte_pos long, value string").write.parquet(path)
    return path


def test_patient_file_may_arrive_in_parts_and_a_stopped_merge_is_repeated(spark, scratch, monkeypatch):
    # Patient rows made up for the test.
    row = lambda i, at: ("a.csv", at, f"{i},A,01/01/1990,5,e,9,F,flu,60")
    one = _patients(spark, f"{scratch}/one", [("a.csv", 0, "header"), row(1, 7), row(2, 50)])
    two = _patients(spark, f"{scratch}/two", [row(2, 50), row(3, 90), row(1, 130)])
    table = f"{scratch}/patients"
    jobs.run_merge_patient_exports(spark, one, table)

    write, stopped = jobs.write_table, []
    def stop(df, path):
        if path == f"{table}/version=2" and not stopped:
            stopped.append(path)
            raise RuntimeError("stopped")
        write(df, path)
    monkeypatch.setattr(jobs, "write_table", stop)
    with pytest.raises(RuntimeError):
        jobs.run_merge_patient_exports(spark, two, table)
    jobs.run_merge_patient_exports(spark, two, table)
    got = jobs.read_current(spark, table).select("patient_id", "n_versions").collect()
    assert sorted(map(tuple, got)) == [(1, 2), (2, 1), (3, 1)]


def test_unreadable_table_stops_a_merge(spark, scratch):
    source = _patients(spark, f"{scratch}/one", [("a.csv", 7, "1,A,01/01/1990,5,e,9,F,flu,60")])
    table = f"{scratch}/patients"
    jobs.run_merge_patient_exports(spark, source, table)
    for part in glob.glob(f"{table}/version=1/*.parquet"):
        with open(part, "wb") as fh:
            fh.write(b"not a table")
    with pytest.raises(Exception):
        jobs.run_merge_patient_exports(spark, source, table)
    assert spark.read.parquet(f"{table}.versions").count() == 1
