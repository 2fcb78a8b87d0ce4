"""File-to-file jobs: read a delivered feed, write the report and its quarantine.

Every job checks that its input exists and that the output does not overlap
it before anything is written, writes rejected lines to a quarantine folder
(``<output>.quarantine`` unless given), and returns a small summary of row
counts read back from what was written (Parquet counts come from file
metadata).
Inputs are Parquet line tables (``src_file, byte_pos, value``) or, with
``input_format="text"``, folders of raw text files.  With ``on_error="fail"`` a
rejected line stops the job before anything is written.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmill.operators import calls as C
from sparkmill.operators import graph as G
from sparkmill.operators import listens as L
from sparkmill.operators import pairs as PR
from sparkmill.operators import privacy as PV
from sparkmill.operators import readings as R
from sparkmill.operators import text as T
from sparkmill.operators import weather as W
from sparkmill.functions.crypto import check_key
from sparkmill.sources import records as REC
from sparkmill.sources.deliveries import FEEDS
from sparkmill.sources.lines import read_line_table, read_text_files
from sparkmill.sources.sinks import check_paths, write_key_value, write_lines, write_table


class RejectedLine(ValueError):
    """Raised for a line that a reader rejects, where a job was told to fail."""


def _open(spark: SparkSession, input_path: str, output_path: str, input_format: str = "parquet") -> DataFrame:
    check_paths(spark, input_path, output_path, input_format)
    if input_format == "text":
        return read_text_files(spark, input_path, input_path)
    return read_line_table(spark, input_path)


def _check(rejected: DataFrame, on_error: str) -> None:
    """Stop at a rejected line when told to; its text stays out of the message."""
    if on_error not in ("quarantine", "fail"):
        raise ValueError(f"on_error must be 'quarantine' or 'fail', not {on_error!r}")
    if on_error == "fail" and (found := rejected.select("src_file", "byte_pos").head(1)):
        raise RejectedLine(f"rejected line in {found[0].src_file} at byte {found[0].byte_pos}")


def _quarantine(rejected: DataFrame, output_path: str, quarantine_path: str | None) -> int:
    """Write rejected lines and return their number (read from Parquet metadata)."""
    path = quarantine_path or f"{output_path}.quarantine"
    write_table(rejected, path)
    return rejected.sparkSession.read.parquet(path).count()


def _rows(spark: SparkSession, path: str, fmt: str = "parquet") -> int:
    return spark.read.format(fmt).load(path).count()


def run_word_count(spark: SparkSession, input_path: str, output_path: str,
                   input_format: str = "parquet") -> dict:
    """Sorted ``word<TAB>n`` lines."""
    lines = _open(spark, input_path, output_path, input_format)
    out = T.word_count(lines)
    write_key_value(out, output_path, "word", "n")
    return {"rows": _rows(spark, output_path, "text")}


def run_word_length_histogram(spark: SparkSession, input_path: str, output_path: str,
                              input_format: str = "parquet") -> dict:
    """``word_length<TAB>n`` lines ascending by length."""
    lines = _open(spark, input_path, output_path, input_format)
    out = T.word_length_histogram(lines)
    write_key_value(out, output_path, "word_length", "n")
    return {"rows": _rows(spark, output_path, "text")}


def run_hot_cold_days(spark: SparkSession, input_path: str, output_path: str,
                      quarantine_path: str | None = None,
                      input_format: str = "parquet", on_error: str = "quarantine") -> dict:
    """``<label> <date><TAB><temp>`` lines; unreadable lines are quarantined."""
    lines = _open(spark, input_path, output_path, input_format)
    parsed = REC.parse_station_days(lines, strict=False)
    _check(parsed.rejected, on_error)
    days = W.hot_cold_from_readings(parsed.accepted)
    out = days.withColumn("k", F.concat_ws(" ", "label", "date"))
    write_key_value(out, output_path, "k", "temp")
    return {"rows": _rows(spark, output_path, "text"),
            "rejected": _quarantine(parsed.rejected, output_path, quarantine_path)}


def run_patent_count(spark: SparkSession, input_path: str, output_path: str,
                     quarantine_path: str | None = None,
                     input_format: str = "parquet", on_error: str = "quarantine") -> dict:
    """``key<TAB>n`` lines; odd lines are quarantined."""
    lines = _open(spark, input_path, output_path, input_format)
    parsed = REC.parse_key_value_pairs(lines, " ")
    _check(parsed.rejected, on_error)
    out = PR.entries_per_key(parsed.accepted, "key")
    write_key_value(out, output_path, "key", "n")
    return {"rows": _rows(spark, output_path, "text"),
            "rejected": _quarantine(parsed.rejected, output_path, quarantine_path)}


def run_max_temperature(spark: SparkSession, input_path: str, output_path: str,
                        quarantine_path: str | None = None,
                        input_format: str = "parquet", on_error: str = "quarantine") -> dict:
    """``year<TAB>max_temp`` lines; invalid lines are quarantined and counted."""
    lines = _open(spark, input_path, output_path, input_format)
    parsed = REC.parse_year_readings(lines)
    _check(parsed.rejected, on_error)
    out = R.max_per_year(parsed.accepted, "year", "temp")
    write_key_value(out, output_path, "year", "max_temp")
    return {"rows": _rows(spark, output_path, "text"),
            "rejected": _quarantine(parsed.rejected, output_path, quarantine_path)}


def run_average_salary(spark: SparkSession, input_path: str, output_path: str,
                       quarantine_path: str | None = None,
                       input_format: str = "parquet", on_error: str = "quarantine") -> dict:
    """``key<TAB>avg_salary`` lines; rejected lines are quarantined."""
    lines = _open(spark, input_path, output_path, input_format)
    rejected = REC.parse_salary_pairs(lines).rejected
    _check(rejected, on_error)
    write_key_value(PR.average_salary(lines), output_path, "key", "avg_salary")
    return {"rows": _rows(spark, output_path, "text"),
            "rejected": _quarantine(rejected, output_path, quarantine_path)}


def run_deidentify(spark: SparkSession, input_path: str, output_path: str, key: bytes | str,
                   mode: str = "ECB", quarantine_path: str | None = None,
                   input_format: str = "parquet", on_error: str = "quarantine") -> dict:
    """Comma-joined records with identifying fields encrypted.

    The key is checked before the input is touched.  Quarantined lines keep
    their text, so the quarantine folder is as sensitive as the input.
    """
    raw = check_key(key)
    lines = _open(spark, input_path, output_path, input_format)
    _check(PV.rejected_arity(lines), on_error)
    out = PV.deidentify(lines, raw, mode=mode)
    write_lines(out, output_path, ["value"])
    return {"rows": _rows(spark, output_path, "text"),
            "rejected": _quarantine(PV.rejected_arity(lines), output_path, quarantine_path)}


def run_unique_listeners(spark: SparkSession, input_path: str, output_path: str,
                         quarantine_path: str | None = None,
                         input_format: str = "parquet", on_error: str = "quarantine") -> dict:
    """``track_id<TAB>listeners`` lines; returns the invalid record count."""
    lines = _open(spark, input_path, output_path, input_format)
    parsed = REC.parse_listen_log(lines)
    _check(parsed.rejected, on_error)
    out = L.unique_listeners(parsed.accepted)
    write_key_value(out, output_path, "track_id", "listeners")
    return {"rows": _rows(spark, output_path, "text"),
            "invalid": _quarantine(parsed.rejected, output_path, quarantine_path)}


def run_heavy_callers(spark: SparkSession, input_path: str, output_path: str,
                      quarantine_path: str | None = None,
                      input_format: str = "parquet", on_error: str = "quarantine") -> dict:
    """One caller per line, ascending; flagged lines with bad times are quarantined."""
    lines = _open(spark, input_path, output_path, input_format)
    parsed = REC.parse_call_log(lines)
    flagged = parsed.rejected.filter(F.col("is_std") & (F.col("reason") != "field_count"))
    _check(flagged, on_error)
    out = C.heavy_callers(C.call_minutes(parsed.accepted))
    write_lines(out, output_path, ["caller"], sort_by=["caller"])
    return {"rows": _rows(spark, output_path, "text"),
            "rejected": _quarantine(flagged, output_path, quarantine_path)}


def run_component_count(spark: SparkSession, input_path: str, output_path: str,
                        state_path: str | None = None, max_rounds: int = G.DEFAULT_MAX_ROUNDS,
                        quarantine_path: str | None = None,
                        input_format: str = "parquet", on_error: str = "quarantine") -> dict:
    """The number of components as one line; ``state_path`` keeps each round
    so that a rerun resumes from the last completed round."""
    lines = _open(spark, input_path, output_path, input_format)
    parsed = REC.parse_adjacency(lines)
    _check(parsed.rejected, on_error)
    labels = G.connected_components(G.vertex_ids(parsed.accepted), G.adjacency_edges(parsed.accepted),
                                    state_dir=state_path or f"{output_path}.state", max_rounds=max_rounds)
    count = G.component_count(labels)
    write_lines(count, output_path, ["n_components"])
    return {"rejected": _quarantine(parsed.rejected, output_path, quarantine_path)}


def run_component_labels(spark: SparkSession, input_path: str, output_path: str,
                         state_path: str | None = None, max_rounds: int = G.DEFAULT_MAX_ROUNDS,
                         quarantine_path: str | None = None,
                         input_format: str = "parquet", on_error: str = "quarantine") -> dict:
    """The ``id, component`` table as Parquet, resumable like :func:`run_component_count`;
    malformed lines are quarantined."""
    lines = _open(spark, input_path, output_path, input_format)
    parsed = REC.parse_adjacency(lines)
    _check(parsed.rejected, on_error)
    labels = G.connected_components(G.vertex_ids(parsed.accepted), G.adjacency_edges(parsed.accepted),
                                    state_dir=state_path or f"{output_path}.state", max_rounds=max_rounds)
    write_table(labels, output_path)
    return {"rows": _rows(spark, output_path),
            "rejected": _quarantine(parsed.rejected, output_path, quarantine_path)}


def _ingest(parsed: REC.Parsed, output_path: str, quarantine_path: str | None, cols: list[str]) -> dict:
    out = parsed.accepted.select(*cols)
    write_table(out, output_path)
    return {"rows": _rows(out.sparkSession, output_path),
            "rejected": _quarantine(parsed.rejected, output_path, quarantine_path)}


def run_ingest_station_days(spark: SparkSession, input_path: str, output_path: str,
                            quarantine_path: str | None = None) -> dict:
    """Typed station-day table; rejected lines with reasons in quarantine."""
    parsed = REC.parse_station_days(_open(spark, input_path, output_path))
    return _ingest(parsed, output_path, quarantine_path,
                   ["src_file", "byte_pos", "station", "obs_date", "tmax", "tmin"])


def run_ingest_listen_log(spark: SparkSession, input_path: str, output_path: str,
                          quarantine_path: str | None = None) -> dict:
    """Typed listening records; rejects in quarantine."""
    parsed = REC.parse_listen_log(_open(spark, input_path, output_path))
    return _ingest(parsed, output_path, quarantine_path, parsed.accepted.columns)


def run_ingest_call_log(spark: SparkSession, input_path: str, output_path: str,
                        quarantine_path: str | None = None) -> dict:
    """Typed calls; rejects in quarantine."""
    parsed = REC.parse_call_log(_open(spark, input_path, output_path))
    return _ingest(parsed, output_path, quarantine_path, parsed.accepted.columns)


def run_ingest_patient_csv(spark: SparkSession, input_path: str, output_path: str,
                           quarantine_path: str | None = None) -> dict:
    """Typed patient table; treat the output and quarantine as sensitive."""
    parsed = REC.parse_patient_csv(_open(spark, input_path, output_path))
    return _ingest(parsed, output_path, quarantine_path, parsed.accepted.columns)


def _latest_version(spark: SparkSession, table_path: str) -> tuple[DataFrame | None, int]:
    """The newest finished version and its number, as listed in ``<table>.versions``."""
    try:
        last = spark.read.schema("version int").parquet(f"{table_path}.versions").agg(F.max("version")).first()[0]
    except AnalysisException as error:  # only a missing table is an empty one
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        last = None
    return (spark.read.parquet(f"{table_path}/version={last}"), last) if last else (None, 0)


def _write_version(table: DataFrame, table_path: str, version: int) -> None:
    """Write a version and only then list it, so a stopped write is never read."""
    write_table(table, f"{table_path}/version={version}")
    spark = table.sparkSession
    spark.createDataFrame([(version,)], "version int").write.mode("append").parquet(f"{table_path}.versions")


def read_current(spark: SparkSession, table_path: str) -> DataFrame:
    """The newest version of a merged table written by the merge jobs."""
    table, _ = _latest_version(spark, table_path)
    if table is None:
        raise FileNotFoundError(table_path)
    return table


def run_merge_station_revisions(spark: SparkSession, input_path: str, table_path: str,
                                quarantine_path: str | None = None) -> dict:
    """Merge weather deliveries into the station-day table at ``table_path``.

    The table keeps versions (``version=<n>``); each run reads the newest,
    merges the deliveries by station and day, and writes the next, so a
    rerun with the same files gives the same rows.
    """
    lines = _open(spark, input_path, table_path)
    parsed = REC.parse_station_days(lines)
    current, version = _latest_version(spark, table_path)
    candidates = parsed.accepted.withColumn("revision", W.revision_of(F.col("src_file")))
    merged = W.merge_station_days(candidates, current)
    _write_version(merged, table_path, version + 1)
    return {"rows": _rows(spark, f"{table_path}/version={version + 1}"), "version": version + 1,
            "rejected": _quarantine(parsed.rejected, table_path, quarantine_path)}


def run_merge_patient_exports(spark: SparkSession, input_path: str, table_path: str,
                              quarantine_path: str | None = None) -> dict:
    """Upsert patient exports into the versioned patient table at ``table_path``.

    ``<table>.applied/version=<n>`` lists the lines that each version added.
    Lines listed for the current version or an earlier one are skipped, so any
    batching of the exports gives the same table and a line delivered twice
    counts once.  The list is written before
    the version it belongs to; after a stop in between, it is written again.
    """
    lines = _open(spark, input_path, table_path)
    parsed = REC.parse_patient_csv(lines)
    current, version = _latest_version(spark, table_path)
    records, place = parsed.accepted.dropDuplicates(["src_file", "byte_pos"]), ["src_file", "byte_pos"]
    if current is not None:
        applied = spark.read.parquet(*[f"{table_path}.applied/version={v}" for v in range(1, version + 1)])
        records = records.join(applied, place, "left_anti")
    write_table(records.select(place), f"{table_path}.applied/version={version + 1}")
    _write_version(PV.merge_patient_exports(records, current), table_path, version + 1)
    return {"rows": _rows(spark, f"{table_path}/version={version + 1}"), "version": version + 1,
            "rejected": _quarantine(parsed.rejected, table_path, quarantine_path)}


def run_merge_patient_history(spark: SparkSession, input_path: str, table_path: str,
                              quarantine_path: str | None = None) -> dict:
    """Merge patient exports into the versioned history table at ``table_path``.

    ``<table>.records/version=<n>`` holds the records that each version added.  The history is made from all
    of them, since an export may belong between two earlier ones, so exports may come in any order and
    batches, or again.  All of these folders are as sensitive as the exports.
    """
    parsed, place = REC.parse_patient_csv(_open(spark, input_path, table_path)), ["src_file", "byte_pos"]
    version = _latest_version(spark, table_path)[1]
    paths = [f"{table_path}.records/version={v}" for v in range(1, version + 2)]
    records = parsed.accepted.dropDuplicates(place)
    if version:
        records = records.join(spark.read.parquet(*paths[:-1]).select(place), place, "left_anti")
    write_table(records, paths[-1])
    _write_version(PV.patient_history(spark.read.parquet(*paths)), table_path, version + 1)
    return {"rows": _rows(spark, f"{table_path}/version={version + 1}"), "version": version + 1,
            "rejected": _quarantine(parsed.rejected, table_path, quarantine_path)}


def run_dedup_call_records(spark: SparkSession, input_path: str, output_path: str) -> dict:
    """Write one row per distinct call from its earliest delivery."""
    lines = _open(spark, input_path, output_path)
    out = C.dedup_call_records(REC.parse_call_log(lines).accepted)
    write_table(out, output_path)
    return {"rows": _rows(spark, output_path)}


def run_listen_log_dedup(spark: SparkSession, input_path: str, output_path: str) -> dict:
    """Write the first delivery of each exact listening-log line."""
    lines = _open(spark, input_path, output_path)
    out = L.listen_log_dedup(lines)
    write_table(out, output_path)
    return {"rows": _rows(spark, output_path)}


def run_raw_text_reports(spark: SparkSession, landing_path: str, output_path: str, key: bytes | str,
                         on_error: str = "quarantine") -> dict:
    """Run every report job straight from a landing folder of raw text files.

    Each feed is read from its own folder (``corpus``, ``daily``, ``exports`` and so on); feeds without a folder and
    folders of no feed are left out.  Reports go to ``<output>/<job>``.  Returns the summary of each job.
    """
    raw, folders = check_key(key), {table: folder for folder, table in FEEDS.items()}
    done = {}
    for name, table, job in (
            ("word_count", "doc_lines", run_word_count), ("word_length_histogram", "doc_lines", run_word_length_histogram),
            ("hot_cold_days", "station_days", run_hot_cold_days), ("patent_count", "inventor_lines", run_patent_count),
            ("max_temperature", "year_readings", run_max_temperature), ("average_salary", "salary_lines", run_average_salary),
            ("unique_listeners", "listen_log", run_unique_listeners), ("heavy_callers", "call_log", run_heavy_callers),
            ("component_count", "adjacency_lines", run_component_count), ("deidentify_patients", "patient_csv", run_deidentify)):
        feed = f"{landing_path.rstrip('/')}/{folders[table]}"
        try:
            spark.read.text(feed)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            continue
        options = {} if table == "doc_lines" else {"on_error": on_error}
        options |= {"key": raw} if job is run_deidentify else {}
        done[name] = job(spark, feed, f"{output_path}/{name}", input_format="text", **options)
    return done
