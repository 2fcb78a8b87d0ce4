"""Raw text files: lines, loads into a store, and reports straight from them."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from sparkmill.plans import jobs, queries
from sparkmill.sources import records
from sparkmill.sources.deliveries import FEEDS, current_lines, feed_of, lines_of_both_states, load_files
from sparkmill.sources.lines import LINE_SCHEMA, lines_of_files, read_text_files
from tests.conftest import data_dir, line_table, rows_of

FILES = {
    "corpus/a b+c%20.txt": "one\r\n\n two\x0b\x0cé😀\nlast", "corpus/sub/empty.txt": "", "corpus/feed.txt": "\n",
    "payroll/x.csv": "101,5.5\n\n7,1e3,007,4\n", "cdr/s/20240101.cdr": "a|b| c\x85\n|\n\n",
}


def plain_lines(files: dict[str, str]) -> list[tuple[str, int, str]]:
    found = []
    for name, text in files.items():
        at = 0
        for line in text.split("\n")[:None if text and text[-1] != "\n" else -1]:
            found.append((name, at, line))
            at += len(line.encode()) + 1
    return sorted(found)


def file_table(spark, files: dict[str, str]):
    return spark.createDataFrame(list(files.items()), "src_file string, content string")


def test_both_readers_give_the_same_lines(spark, scratch):
    folder = Path(scratch) / "landing zone"
    for name, text in FILES.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(text.encode())
    expected = plain_lines(FILES)
    assert rows_of(lines_of_files(file_table(spark, FILES))) == expected
    assert rows_of(read_text_files(spark, str(folder), str(folder))) == expected
    assert rows_of(read_text_files(spark, f"file://{folder}", f"file://{folder}/")) == expected


def test_loads_replace_whole_files_and_can_be_repeated(spark, scratch):
    old = {"corpus/kept.txt": "a\nb\n", "corpus/same.txt": "x\ny", "corpus/changed.txt": "1\n2\n3\n", "corpus/emptied.txt": "gone\n"}
    new = {"corpus/same.txt": "x\ny", "corpus/changed.txt": "1\ntwo\n3\n4", "corpus/emptied.txt": "", "corpus/new.txt": "n",
           "corpus/none.txt": "", "elsewhere/z.txt": "zzz", "corpus": "no folder"}
    empty = spark.createDataFrame([], LINE_SCHEMA)
    originals = {t: lines_of_files(file_table(spark, old)) if t == "doc_lines" else empty for t in ("doc_lines", "call_log")}
    report = load_files(file_table(spark, new), originals, scratch)
    assert rows_of(report) == [
        ("corpus/changed.txt", "doc_lines", 3, 4, 1, "changed"), ("corpus/emptied.txt", "doc_lines", 1, 0, 0, "changed"),
        ("corpus/new.txt", "doc_lines", 0, 1, 0, "new"), ("corpus/none.txt", "doc_lines", 0, 0, 0, "same"),
        ("corpus/same.txt", "doc_lines", 2, 2, 2, "same")]
    after = plain_lines(old | {k: v for k, v in new.items() if k.startswith("corpus/")})
    assert rows_of(current_lines(spark, originals["doc_lines"], "doc_lines", scratch)) == after
    assert rows_of(spark.read.parquet(f"{scratch}/unknown/load=1"), "src_file") == [("corpus",), ("elsewhere/z.txt",)]
    # A load that stopped after its lines were written, but before its files were listed, doesn't count.
    (lines_of_files(file_table(spark, {"corpus/new.txt": "half"})).selectExpr("*", "'doc_lines' as feed")
     .write.partitionBy("feed").parquet(f"{scratch}/lines/load=2"))
    assert rows_of(current_lines(spark, originals["doc_lines"], "doc_lines", scratch)) == after
    again = load_files(file_table(spark, new), originals, scratch)
    assert {r.state for r in again.collect()} == {"same"}
    load_files(file_table(spark, {"corpus/new.txt": "m\nn"}), originals, scratch)
    later = plain_lines(old | {k: v for k, v in new.items() if k.startswith("corpus/")} | {"corpus/new.txt": "m\nn"})
    assert rows_of(current_lines(spark, originals["doc_lines"], "doc_lines", scratch)) == later


READERS = {
    "station_days": (records.parse_station_days, "short"), "year_readings": (records.parse_year_readings, "1999 N/A"),
    "inventor_lines": (records.parse_key_value_pairs, "1 2 3"), "salary_lines": (records.parse_salary_pairs, "101,n/a"),
    "patient_csv": (records.parse_patient_csv, "1,2"), "listen_log": (records.parse_listen_log, "1|2"),
    "call_log": (records.parse_call_log, "a|b|bad|bad|1"), "adjacency_lines": (records.parse_adjacency, "1 n/a"),
    "delimited": (lambda lines, **k: records.parse_delimited(lines, [("a", "int")], ",", arity=1, **k), "x"),
    "fixed_width": (lambda lines, **k: records.parse_fixed_width(lines, [("a", 0, 3, "int")], **k), "x"),
}


@pytest.mark.parametrize("feed", READERS)
def test_readers_set_lines_aside_or_fail(spark, feed):
    parse, bad = READERS[feed]
    lines = line_table(spark, ["padding for a header", bad])
    assert (bad,) in rows_of(parse(lines).rejected, "value")
    with pytest.raises(PySparkException, match="rejected line .* in in/file-0.txt at byte"):
        parse(lines, on_error="fail").accepted.collect()
    if feed in FEEDS.values():
        table = spark.read.parquet(f"{data_dir('sf0.001')}/{feed}.parquet")
        good = table.join(parse(table).rejected.select("src_file", "byte_pos"), ["src_file", "byte_pos"], "left_anti")
        assert parse(good, on_error="fail").accepted.count() == parse(table).accepted.count() > 0


def test_reports_straight_from_a_landing_folder(spark, scratch):
    """Files written from the tables give the same figures as the reports over whole files."""
    root, landing, out = data_dir("sf0.001"), Path(scratch) / "in", Path(scratch) / "out"
    for r in spark.read.parquet(f"{root}/text_files.parquet").collect():
        (landing / r.src_file).parent.mkdir(parents=True, exist_ok=True)
        (landing / r.src_file).write_bytes(r.content.encode())
    done = jobs.run_raw_text_reports(spark, str(landing), str(out), b"0123456789abcdef")
    assert set(done) >= {"word_count", "component_count", "deidentify_patients"}
    expected = {}
    for r in queries.raw_text_reports(spark, root).collect():
        expected.setdefault(r.report, {})[r.key] = r.value
    for name, rows in expected.items():
        written = [line for part in sorted((out / name).glob("part-*")) for line in part.read_text().split("\n")[:-1]]
        if name == "component_count":
            assert [float(x) for x in written] == list(rows.values())
        elif name == "heavy_callers":
            assert written == sorted(rows)
        else:
            assert {k: float(v) for k, v in (line.split("\t") for line in written)} == pytest.approx(rows)
    before = sorted((out / "average_salary").iterdir())
    with pytest.raises(jobs.RejectedLine):
        jobs.run_average_salary(spark, str(landing / "payroll"), str(out / "average_salary"), input_format="text", on_error="fail")
    assert sorted((out / "average_salary").iterdir()) == before


def test_changes_that_a_load_would_bring(spark):
    root = data_dir("sf0.001")
    tables = {feed: spark.read.parquet(f"{root}/{feed}.parquet") for feed in FEEDS.values()}
    files = lines_of_files(spark.read.parquet(f"{root}/text_files.parquet"))
    after = {feed: lines.join(files.select("src_file").distinct(), "src_file", "left_anti").unionByName(
        files.filter(feed_of(F.col("src_file")) == feed).select(*lines.columns)) for feed, lines in tables.items()}
    old, new = ({(r.report, r.key): r.value for r in queries.report_rows(side).collect()} for side in (tables, after))
    expected = {k: (old.get(k), new.get(k)) for k in old.keys() | new.keys()
                if k not in old or k not in new or abs(old[k] - new[k]) > 1e-9 * abs(old[k])}
    found = queries.report_changes(spark, root).collect()
    assert {(r.report, r.key): (r.value_before, r.value_after) for r in found} == expected and len(found) == len(expected) > 0


def test_small_changes_of_means_do_not_count(spark):
    table = lambda rows: spark.createDataFrame(rows, "report string, key string, value double")
    before = table([("average_salary", "1", 1e6), ("average_salary", "2", 1e6), ("word_count", "a", 1.0), ("word_count", "b", 2.0)])
    after = table([("average_salary", "1", 1e6 + 1e-4), ("average_salary", "2", 1e6 + 1e-2), ("word_count", "a", 1.0), ("word_count", "c", 2.0)])
    found = {tuple(r) for r in queries.changed_rows(before, after).collect()}
    assert found == {("average_salary", "2", 1e6, 1e6 + 1e-2), ("word_count", "b", 2.0, None), ("word_count", "c", None, 2.0)}


def test_two_states_are_read_and_reported_in_one_pass(spark, scratch):
    """Figures of both states equal those of each state alone, and lines that a load leaves alone are held once."""
    old = {"corpus/kept.txt": "a b\nb é\n", "corpus/changed.txt": "a\nc\n", "payroll/kept.csv": "1,2.5,2,4\n", "payroll/gone.csv": "3,1\n",
           "cdr/kept.cdr": "x|y|2024-01-01 00:00:00|2024-01-01 01:00:00|1\nz|y|2024-01-01 00:00:00|2024-01-01 02:00:00|1\n",
           "listens/kept.log": "1|7|0|0|0\n2|7|0|0|0\n", "annual/kept.txt": "1999 -3\n", "patents/kept.txt": "k 1 k 2\n",
           "graph/kept.txt": "1 2\n3 4\n5\n", "graph/changed.txt": "2 3\n8 9\n"}
    new = {"corpus/changed.txt": "a\nd", "payroll/gone.csv": "", "listens/new.log": "2|7|0|0|0\n3|7|0|0|0\n3|8|0|0|0\n",
           "cdr/new.cdr": "x|y|2024-01-02 00:00:00|2024-01-02 00:01:00|1\n", "annual/new.txt": "1999 -1\n2000 5\n",
           "patents/new.txt": "k 3\n", "graph/changed.txt": "8 9\n9 5\n2 1\n"}
    table = lambda files, feed: lines_of_files(file_table(spark, files)).filter(feed_of(F.col("src_file")) == feed)
    before = {feed: table(old, feed) for feed in FEEDS.values()}
    load_files(file_table(spark, new), before, scratch)
    both = {feed: lines_of_both_states(spark, lines, feed, scratch) for feed, lines in before.items()}
    assert rows_of(both["doc_lines"].filter("src_file = 'corpus/kept.txt'").select("byte_pos", "states.*")) == [(0, True, True), (4, True, True)]
    after = {feed: table(old | new, feed) for feed in FEEDS.values()}
    alone = [{(r.report, r.key): r.value for r in queries.report_rows(side).collect()} for side in (before, after)]
    found = {(r.report, r.key): tuple(r.value) for r in queries.report_rows(both).collect()}
    assert found == {k: (alone[0].get(k), alone[1].get(k)) for k in alone[0].keys() | alone[1].keys()}
    assert found["component_count", ""] == (3.0, 3.0) and found["heavy_callers", "x"] == (None, 61.0)
