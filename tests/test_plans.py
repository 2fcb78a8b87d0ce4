"""Plan shape: no Python in hot paths, pruned scans, no needless shuffles, hidden keys."""

from __future__ import annotations

import contextlib
import io
import subprocess
import sys
from pathlib import Path

from conftest import data_dir
from sparkmill.plans import queries


def _explain(df, mode: str) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode=mode)
    return out.getvalue()


def _plan(df) -> str:
    return _explain(df, "simple")


def _formatted(df) -> str:
    return _explain(df, "formatted")


def test_word_count_stays_in_the_jvm_and_aggregates_partially(spark):
    plan = _plan(queries.word_count(spark, data_dir("sf0.01")))
    assert "EvalPython" not in plan
    assert "partial_count" in plan


def test_words_are_normalised_after_they_are_counted(spark):
    plan = _plan(queries.normalized_word_count(spark, data_dir("sf0.01")))
    assert plan.count("ArrowEvalPython") == 1
    assert "partial_count" in plan.partition("ArrowEvalPython")[2]


def test_parsers_read_only_the_columns_they_need(spark):
    text = _formatted(queries.patent_count(spark, data_dir("sf0.01")))
    assert "ReadSchema: struct<value:string>" in text


def test_deidentify_is_a_projection_and_hides_the_key(spark):
    key = b"0123456789abcdef"
    df = queries.deidentify_patients(spark, data_dir("sf0.01"), key)
    plan = _plan(df)
    assert "Exchange" not in plan
    text = _formatted(df)
    assert key.hex() not in text.lower() and "0123456789abcdef" not in text


def test_threshold_tags_scan_once(spark):
    plan = _plan(queries.threshold_tags(spark, data_dir("sf0.01")))
    assert plan.count("FileScan") == 1
    assert "Union" not in plan


def test_distinct_listeners_shuffle_on_track_and_user_first(spark):
    plan = _plan(queries.unique_listeners(spark, data_dir("sf0.01")))
    assert "hashpartitioning(track_id" in plan and "user_id" in plan
    assert "EvalPython" not in plan


def test_patient_headers_are_filtered_at_the_scan(spark):
    text = _formatted(queries.ingest_patient_csv(spark, data_dir("sf0.01")))
    assert "PushedFilters: [IsNotNull(byte_pos), Not(EqualTo(byte_pos,0))]" in text


def test_event_log_never_holds_the_key(scratch):
    # Runs in a session of its own, since the event log is set when Spark starts.
    code = """
import sys
from pyspark.sql import SparkSession
from sparkmill.operators.privacy import deidentify
spark = (SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false")
         .config("spark.eventLog.enabled", "true").config("spark.eventLog.compress", "false")
         .config("spark.eventLog.dir", "file://" + sys.argv[1]).getOrCreate())
lines = spark.createDataFrame([("f", 9, "1,a,b,c,d,e,F,f,7")], "src_file string, byte_pos long, value string")
assert deidentify(lines, b"0123456789abcdef").count() == 1
deidentify(lines, b"0123456789abcdef").write.parquet(sys.argv[1] + "/out")
spark.stop()
"""
    subprocess.run([sys.executable, "-c", code, scratch], check=True, timeout=300, cwd=Path(__file__).parents[1])
    logs = [f.read_text(errors="replace") for f in Path(scratch).rglob("*") if f.is_file() and "/out/" not in str(f)]
    log = "".join(logs)
    assert "aes_encrypt" in log.lower() or "aesencrypt" in log.lower()
    for shown in ("0123456789abcdef", b"0123456789abcdef".hex(), "MDEyMzQ1Njc4OWFiY2RlZg"):
        assert shown not in log.replace(" ", "").replace("\n", "")
