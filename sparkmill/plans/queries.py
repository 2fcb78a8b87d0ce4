"""Report queries over a data folder.

Every function takes ``(spark, root)``: ``root`` is the folder holding the
input tables as ``<name>.parquet``.  The functions only build DataFrames;
nothing runs until the caller writes or collects the result.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmill.functions.crypto import check_key
from sparkmill.operators import calls as C
from sparkmill.operators import graph as G
from sparkmill.operators import listens as L
from sparkmill.operators import pairs as PR
from sparkmill.operators import privacy as PV
from sparkmill.operators import readings as R
from sparkmill.operators import text as T
from sparkmill.operators import weather as W
from sparkmill.operators.influence import influence
from sparkmill.operators.paths import shortest_paths as _shortest_paths
from sparkmill.operators.states import marks
from sparkmill.plans.tables import load, load_lines
from sparkmill.sources import deliveries as D
from sparkmill.sources import records as REC
from sparkmill.sources.lines import lines_of_files
from sparkmill.sources.lines import numbered_lines as _numbered


# ------------------------------------------------------------------ free text
def word_count(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of every whitespace-separated token of the text lines."""
    return T.word_count(load_lines(spark, root, "doc_lines"))


def word_length_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Token occurrences per token length in code points."""
    return T.word_length_histogram(load_lines(spark, root, "doc_lines"))


def token_occurrences(spark: SparkSession, root: str) -> DataFrame:
    """One row per token occurrence with its file, line offset and position."""
    return T.token_occurrences(load_lines(spark, root, "doc_lines"))


def numbered_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines numbered within their file, with UTF-8 sizes."""
    return _numbered(load_lines(spark, root, "doc_lines"))


def normalized_word_count(spark: SparkSession, root: str) -> DataFrame:
    """Word counts after NFC, lower-casing and trimming edge punctuation."""
    return T.normalized_word_count(load_lines(spark, root, "doc_lines"))


def top_words_per_language(spark: SparkSession, root: str) -> DataFrame:
    """The ten most frequent normalised words of each language folder."""
    return T.top_words_per_language(load_lines(spark, root, "doc_lines"))


def word_document_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Files holding each raw token, and its occurrences."""
    return T.word_document_frequency(load_lines(spark, root, "doc_lines"))


def word_bigram_count(spark: SparkSession, root: str) -> DataFrame:
    """Adjacent token pairs within lines."""
    return T.word_bigram_count(load_lines(spark, root, "doc_lines"))


def duplicate_lines(spark: SparkSession, root: str) -> DataFrame:
    """Non-blank line texts occurring more than once, with their spread."""
    return T.duplicate_lines(load_lines(spark, root, "doc_lines"))


def distinct_word_estimate(spark: SparkSession, root: str) -> DataFrame:
    """One-pass estimate of the number of distinct raw tokens."""
    return T.distinct_word_estimate(load_lines(spark, root, "doc_lines"))


def frequent_words_approx(spark: SparkSession, root: str) -> DataFrame:
    """Tokens above 0.1% of all token occurrences."""
    return T.frequent_words(load_lines(spark, root, "doc_lines"))


def tfidf_top_terms(spark: SparkSession, root: str) -> DataFrame:
    """Five most characteristic normalised words of each file."""
    return T.tfidf_top_terms(load_lines(spark, root, "doc_lines"))


def language_token_stats(spark: SparkSession, root: str) -> DataFrame:
    """Lines, blank lines, tokens, distinct tokens and mean length per language."""
    return T.language_token_stats(load_lines(spark, root, "doc_lines"))


def document_word_count(spark: SparkSession, root: str) -> DataFrame:
    """Token counts over the text of every document."""
    return T.word_count(load(spark, root, "documents"), "text")


def document_word_length_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Token lengths over the text of every document."""
    return T.word_length_histogram(load(spark, root, "documents"), "text")


def conversation_word_count(spark: SparkSession, root: str) -> DataFrame:
    """Token counts per speaker role over all conversation turns."""
    return T.grouped_word_count(load(spark, root, "conversations"), "role", "text")


# ------------------------------------------------------------------ weather
def _station_lines(spark: SparkSession, root: str) -> DataFrame:
    return load_lines(spark, root, "station_days")


def hot_cold_days(spark: SparkSession, root: str) -> DataFrame:
    """Dates above 40 degrees (Hot Day) or below 10 degrees (Cold Day)."""
    return W.hot_cold_days(_station_lines(spark, root))


def threshold_tags(spark: SparkSession, root: str) -> DataFrame:
    """Each weather line tagged once per threshold rule it meets."""
    return W.threshold_tags(_station_lines(spark, root))


def ingest_station_days(spark: SparkSession, root: str) -> DataFrame:
    """Typed station-day table from fixed-width lines."""
    return REC.parse_station_days(_station_lines(spark, root)).accepted.select(
        "src_file", "byte_pos", "station", "obs_date", "tmax", "tmin")


def station_day_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Fixed-width weather lines that cannot be read, with the reason."""
    return REC.parse_station_days(_station_lines(spark, root)).rejected


def merge_station_revisions(spark: SparkSession, root: str) -> DataFrame:
    """One row per station and day, revisions replacing originals."""
    return W.merged_station_days(_station_lines(spark, root))


def hot_cold_days_by_station(spark: SparkSession, root: str) -> DataFrame:
    """Hot and cold days per station from the merged daily table."""
    return W.hot_cold_days_by_station(merge_station_revisions(spark, root))


def station_yearly_extremes(spark: SparkSession, root: str) -> DataFrame:
    """Per station and year: extremes and missing-reading counts."""
    return W.station_yearly_extremes(merge_station_revisions(spark, root))


def monthly_mean_temperature(spark: SparkSession, root: str) -> DataFrame:
    """Per station and month: mean maximum and minimum temperatures."""
    return W.monthly_mean_temperature(merge_station_revisions(spark, root))


def heat_wave_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Runs of at least three consecutive hot days per station."""
    return W.heat_wave_streaks(merge_station_revisions(spark, root))


def rolling_7day_tmax(spark: SparkSession, root: str) -> DataFrame:
    """Trailing seven-day mean of daily maximum temperature."""
    return W.rolling_7day_tmax(merge_station_revisions(spark, root))


def temperature_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Station days far from the station's calendar-month normal."""
    return W.temperature_anomalies(merge_station_revisions(spark, root))


def median_tmax_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median daily maximum per station and year."""
    return W.median_tmax_approx(merge_station_revisions(spark, root))


# ------------------------------------------------------------------ year readings
def _year_lines(spark: SparkSession, root: str) -> DataFrame:
    return load_lines(spark, root, "year_readings")


def max_temperature(spark: SparkSession, root: str) -> DataFrame:
    """Highest reading of each year."""
    return R.max_temperature(_year_lines(spark, root))


def yearly_temperature_summary(spark: SparkSession, root: str) -> DataFrame:
    """Minimum, maximum, mean and count of valid readings per year."""
    return R.yearly_temperature_summary(_year_lines(spark, root))


def record_high_years(spark: SparkSession, root: str) -> DataFrame:
    """Years whose maximum beat every earlier year's maximum."""
    return R.record_high_years(R.max_temperature(_year_lines(spark, root)))


def year_reading_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Year-reading lines that cannot be parsed, with the reason."""
    return REC.parse_year_readings(_year_lines(spark, root)).rejected


# ------------------------------------------------------------------ pairs
def _inventor_lines(spark: SparkSession, root: str) -> DataFrame:
    return load_lines(spark, root, "inventor_lines")


def _salary_lines(spark: SparkSession, root: str) -> DataFrame:
    return load_lines(spark, root, "salary_lines")


def patent_count(spark: SparkSession, root: str) -> DataFrame:
    """Patent entries per inventor, duplicates included."""
    return PR.patent_count(_inventor_lines(spark, root))


def inventor_pairs(spark: SparkSession, root: str) -> DataFrame:
    """One row per inventor/patent pair."""
    return PR.inventor_pairs(_inventor_lines(spark, root))


def inventor_line_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Inventor lines with an odd token count."""
    return REC.parse_key_value_pairs(_inventor_lines(spark, root), " ").rejected


def distinct_patents_per_inventor(spark: SparkSession, root: str) -> DataFrame:
    """Pairs and distinct patents per inventor."""
    return PR.distinct_patents_per_inventor(PR.inventor_pairs(_inventor_lines(spark, root)))


def top_inventors(spark: SparkSession, root: str) -> DataFrame:
    """The ten inventors with the most distinct patents."""
    return PR.top_inventors(distinct_patents_per_inventor(spark, root))


def average_salary(spark: SparkSession, root: str) -> DataFrame:
    """Mean salary per department."""
    return PR.average_salary(_salary_lines(spark, root))


def salary_pairs(spark: SparkSession, root: str) -> DataFrame:
    """One typed row per department/salary pair."""
    return PR.salary_pairs(_salary_lines(spark, root))


def salary_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Payroll lines rejected by the salary reader, with the reason."""
    return REC.parse_salary_pairs(_salary_lines(spark, root)).rejected


def salary_rejects_count(spark: SparkSession, root: str) -> DataFrame:
    """One row with the number of rejected payroll lines."""
    return salary_rejects(spark, root).agg(F.count(F.lit(1)).alias("rejected"))


def salary_stats_by_department(spark: SparkSession, root: str) -> DataFrame:
    """Count, extremes, mean and sample deviation of salaries per department."""
    return PR.salary_stats_by_department(_salary_lines(spark, root))


def median_salary_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median salary per department."""
    return PR.median_salary_approx(PR.salary_pairs(_salary_lines(spark, root)))


# ------------------------------------------------------------------ listening log
def _plays(spark: SparkSession, root: str) -> DataFrame:
    return L.valid_plays(load_lines(spark, root, "listen_log"))


def unique_listeners(spark: SparkSession, root: str) -> DataFrame:
    """Distinct listeners per track over valid records."""
    return L.unique_listeners(_plays(spark, root))


def invalid_listen_records(spark: SparkSession, root: str) -> DataFrame:
    """Number of invalid listening-log lines."""
    return L.invalid_record_count(load_lines(spark, root, "listen_log"))


def ingest_listen_log(spark: SparkSession, root: str) -> DataFrame:
    """Typed listening records."""
    return _plays(spark, root)


def listen_log_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Invalid listening-log lines with the first rule broken."""
    return REC.parse_listen_log(load_lines(spark, root, "listen_log")).rejected


def unique_listeners_approx(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct listeners per track."""
    return L.unique_listeners_approx(_plays(spark, root))


def top_tracks_by_listeners(spark: SparkSession, root: str) -> DataFrame:
    """The twenty tracks with the most distinct listeners."""
    return L.top_tracks_by_listeners(unique_listeners(spark, root))


def track_play_stats(spark: SparkSession, root: str) -> DataFrame:
    """Plays, listeners, skips, radio and shared plays per track."""
    return L.track_play_stats(_plays(spark, root))


def user_track_plays(spark: SparkSession, root: str) -> DataFrame:
    """Plays and skips per user and track."""
    return L.user_track_plays(_plays(spark, root))


def repeat_listeners(spark: SparkSession, root: str) -> DataFrame:
    """Listeners per track with two or more unskipped plays."""
    return L.repeat_listeners(_plays(spark, root))


def track_co_listening(spark: SparkSession, root: str) -> DataFrame:
    """Track pairs sharing at least 25 listeners."""
    return L.track_co_listening(_plays(spark, root))


def listen_log_dedup(spark: SparkSession, root: str) -> DataFrame:
    """First delivery of each exact listening-log line."""
    return L.listen_log_dedup(load_lines(spark, root, "listen_log"))


def skip_likelihood_model(spark: SparkSession, root: str) -> DataFrame:
    """Held-out plays scored with a learned skip probability."""
    return L.skip_likelihood_model(_plays(spark, root))


# ------------------------------------------------------------------ calls
def _call_lines(spark: SparkSession, root: str) -> DataFrame:
    return load_lines(spark, root, "call_log")


def _calls(spark: SparkSession, root: str) -> DataFrame:
    return REC.parse_call_log(_call_lines(spark, root)).accepted


def ingest_call_log(spark: SparkSession, root: str) -> DataFrame:
    """Typed calls with strict wall-clock times."""
    return _calls(spark, root)


def call_log_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Call lines that cannot be read, with the reason."""
    return REC.parse_call_log(_call_lines(spark, root)).rejected


def std_calls(spark: SparkSession, root: str) -> DataFrame:
    """Call lines whose long-distance flag is exactly 1."""
    return C.std_calls(_call_lines(spark, root))


def call_minutes(spark: SparkSession, root: str) -> DataFrame:
    """Each call's duration in seconds and whole minutes."""
    return C.call_minutes(_calls(spark, root))


def heavy_callers(spark: SparkSession, root: str) -> DataFrame:
    """Callers with more than 60 long-distance minutes."""
    return C.heavy_callers(C.call_minutes(_calls(spark, root)))


def caller_minutes_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per caller: long-distance and other calls and minutes."""
    return C.caller_minutes_summary(C.call_minutes(_calls(spark, root)))


def daily_call_volume(spark: SparkSession, root: str) -> DataFrame:
    """Calls, seconds and callers per start date and flag."""
    return C.daily_call_volume(_calls(spark, root))


def concurrent_calls_peak(spark: SparkSession, root: str) -> DataFrame:
    """Peak simultaneous calls per day."""
    return C.concurrent_calls_peak(_calls(spark, root))


def reciprocal_call_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Number pairs that called each other both ways."""
    return C.reciprocal_call_pairs(_call_lines(spark, root))


def dedup_call_records(spark: SparkSession, root: str) -> DataFrame:
    """One row per distinct call from its earliest delivery."""
    return C.dedup_call_records(_calls(spark, root))


def late_call_report(spark: SparkSession, root: str) -> DataFrame:
    """Calls per file date and delivery delay."""
    return C.late_call_report(_calls(spark, root))


def call_log_late_files(spark: SparkSession, root: str) -> DataFrame:
    """Share of late calls in every delivered call file."""
    return C.late_files(_calls(spark, root))


def call_duration_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile durations per flag."""
    return C.duration_quantiles(_calls(spark, root))


def call_graph_components(spark: SparkSession, root: str) -> DataFrame:
    """Phone numbers grouped into communities connected by calls."""
    numbers, edges = C.call_graph_edges(_call_lines(spark, root))
    labels = G.connected_components(numbers, edges)
    return labels.select(F.col("id").alias("number"), F.col("component").alias("community"))


# ------------------------------------------------------------------ patients
def _patient_lines(spark: SparkSession, root: str) -> DataFrame:
    return load_lines(spark, root, "patient_csv")


def ingest_patient_csv(spark: SparkSession, root: str) -> DataFrame:
    """Typed patient records."""
    return REC.parse_patient_csv(_patient_lines(spark, root)).accepted


def patient_record_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Patient lines that cannot be read positionally (text withheld)."""
    return REC.parse_patient_csv(_patient_lines(spark, root)).rejected.select(
        "src_file", "byte_pos", "reason")


def redact_patients(spark: SparkSession, root: str) -> DataFrame:
    """Patient records with identifying fields overwritten."""
    return PV.redact(_patient_lines(spark, root))


def deidentify_patients(spark: SparkSession, root: str, key: bytes | str) -> DataFrame:
    """Patient records with identifying fields AES-ECB encrypted."""
    return PV.deidentify(_patient_lines(spark, root), key)


def deidentify_patients_gcm(spark: SparkSession, root: str, key: bytes | str) -> DataFrame:
    """Patient records with identifying fields AES-GCM encrypted."""
    return PV.deidentify(_patient_lines(spark, root), key, mode="GCM")


def customer_segment_encryption(spark: SparkSession, root: str, key: bytes | str) -> DataFrame:
    """Customers with name and market segment AES-ECB encrypted."""
    return PV.encrypt_customer_columns(load(spark, root, "customer"), key)


def merge_patient_exports(spark: SparkSession, root: str) -> DataFrame:
    """Latest record of each patient."""
    return PV.current_patients(_patient_lines(spark, root))


def patient_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each patient's record."""
    return PV.patient_history(ingest_patient_csv(spark, root))


def patients_per_disease(spark: SparkSession, root: str) -> DataFrame:
    """Current patients and mean weight per disease."""
    return PV.patients_per_disease(merge_patient_exports(spark, root))


def k_anonymity_report(spark: SparkSession, root: str) -> DataFrame:
    """Quasi-identifier groups of fewer than five patients."""
    return PV.k_anonymity_report(merge_patient_exports(spark, root))


# ------------------------------------------------------------------ graph
def _adjacency(spark: SparkSession, root: str) -> DataFrame:
    return REC.parse_adjacency(load_lines(spark, root, "adjacency_lines")).accepted


def adjacency_line_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Adjacency lines with a field that is no vertex id, with the reason."""
    return REC.parse_adjacency(load_lines(spark, root, "adjacency_lines")).rejected


def shortest_paths(spark: SparkSession, root: str, start: int = 1) -> DataFrame:
    """Fewest steps from one vertex to all that it can reach, with the way back."""
    accepted = _adjacency(spark, root)
    return _shortest_paths(G.vertex_ids(accepted), G.adjacency_edges(accepted), start)


def adjacency_edges(spark: SparkSession, root: str) -> DataFrame:
    """Clean symmetric edge table."""
    return G.adjacency_edges(_adjacency(spark, root))


def graph_vertices(spark: SparkSession, root: str) -> DataFrame:
    """Every vertex with its degree."""
    return G.graph_vertices(_adjacency(spark, root))


def degree_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Vertices per degree."""
    return G.degree_distribution(graph_vertices(spark, root))


def graph_input_report(spark: SparkSession, root: str) -> DataFrame:
    """How far the adjacency input departs from a clean graph."""
    return G.graph_input_report(load_lines(spark, root, "adjacency_lines"))


def seed_labels(spark: SparkSession, root: str) -> DataFrame:
    """First component label of every vertex."""
    acc = _adjacency(spark, root)
    return G.seed_labels(G.vertex_ids(acc), G.adjacency_edges(acc))


def propagate_labels_round(spark: SparkSession, root: str) -> DataFrame:
    """Labels after one propagation round from the seeded labels."""
    acc = _adjacency(spark, root)
    edges = G.adjacency_edges(acc)
    return G.propagate_labels(G.seed_labels(G.vertex_ids(acc), edges), edges)


def component_labels(spark: SparkSession, root: str) -> DataFrame:
    """Every vertex labelled with its component's smallest id."""
    acc = _adjacency(spark, root)
    return G.connected_components(G.vertex_ids(acc), G.adjacency_edges(acc))


def component_count(spark: SparkSession, root: str) -> DataFrame:
    """Number of connected components."""
    return G.component_count(component_labels(spark, root))


def component_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Every component with its vertex and edge counts."""
    acc = _adjacency(spark, root)
    edges = G.adjacency_edges(acc)
    return G.component_sizes(G.connected_components(G.vertex_ids(acc), edges), edges)


def component_size_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Components per size."""
    return G.component_size_histogram(component_sizes(spark, root))


def largest_components(spark: SparkSession, root: str) -> DataFrame:
    """The ten largest components."""
    from sparkmill.operators.ranking import top_k
    ranked = top_k(component_sizes(spark, root),
                   [F.col("n_vertices").desc(), F.col("component")], 10)
    return ranked.select(F.col("rank").cast("int"), "component", "n_vertices")


# ------------------------------------------------------------------ further reports
def complete_station_series(spark: SparkSession, root: str) -> DataFrame:
    """Every station's daily temperatures without gaps."""
    return W.complete_station_series(merge_station_revisions(spark, root))


def track_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Up to ten tracks for each listener that they have not played."""
    return L.track_recommendations(_plays(spark, root))


def influential_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Standing of every phone number in the call network."""
    return influence(C.contacts(load_lines(spark, root, "call_log"))).withColumnRenamed("id", "number")


def patient_research_release(spark: SparkSession, root: str, key: bytes | str) -> DataFrame:
    """Pseudonymous patient records in groups of five alike or more."""
    check_key(key)
    return PV.research_release(merge_patient_exports(spark, root), key)


# ------------------------------------------------------------------ delivered files
def _line_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {table: load_lines(spark, root, table) for table in D.FEEDS.values()}


def feed_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Lines and rejected lines of every file of all feeds."""
    return reduce(DataFrame.unionByName, (REC.feed_quality(lines, feed) for feed, lines in _line_tables(spark, root).items()))


def text_file_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines of the delivered files with their offsets, and whether a line table already holds them."""
    lines = lines_of_files(load(spark, root, "text_files"))
    held = None
    for table in _line_tables(spark, root).values():
        held = table if held is None else held.unionByName(table)
    files = load(spark, root, "text_files").select("src_file").distinct()
    held = held.join(files, "src_file", "left_semi").distinct().withColumn("loaded", F.lit(True))
    return lines.join(held, ["src_file", "byte_pos", "value"], "left").select(
        "src_file", "byte_pos", "value", F.coalesce("loaded", F.lit(False)).alias("loaded"))


def load_delivered_files(spark: SparkSession, root: str) -> DataFrame:
    """Load the delivered files into a fresh store, and report what each one changed."""
    store = f"{G.checkpoint_root(spark)}/deliveries-{uuid.uuid4().hex}"
    return D.load_files(load(spark, root, "text_files"), _line_tables(spark, root), store)


def raw_text_reports(spark: SparkSession, root: str) -> DataFrame:
    """``report, key, value``: every row of the nine reports over the delivered files alone."""
    lines = lines_of_files(load(spark, root, "text_files")).withColumn("feed", D.feed_of(F.col("src_file")))
    path = f"{G.checkpoint_root(spark)}/delivered-lines-{uuid.uuid4().hex}"
    lines.filter("feed is not null").write.partitionBy("feed").parquet(path)
    stored = spark.read.schema("src_file string, byte_pos long, value string, feed string").parquet(path)
    return report_rows({table: stored.filter(F.col("feed") == table).drop("feed") for table in D.FEEDS.values()})


def report_changes(spark: SparkSession, root: str) -> DataFrame:
    """``report, key, value_before, value_after``: what loading the delivered files would change in the nine reports.

    The files are loaded into a store of their own, so the line tables stay as they are.  The reports then run
    over both states at once, so lines of files that the load leaves alone are read and grouped once.
    """
    tables, store = _line_tables(spark, root), f"{G.checkpoint_root(spark)}/trial-load-{uuid.uuid4().hex}"
    D.load_files(load(spark, root, "text_files"), tables, store)
    both = {feed: D.lines_of_both_states(spark, lines, feed, store) for feed, lines in tables.items()}
    return differing(report_rows(both).select(
        "report", "key", F.col("value.before").alias("value_before"), F.col("value.after").alias("value_after")))


def changed_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows of ``report, key, value`` that one side lacks or that differ; means may differ by a part in a billion."""
    return differing(before.withColumnRenamed("value", "value_before").join(
        after.withColumnRenamed("value", "value_after"), ["report", "key"], "full"))


def differing(both: DataFrame) -> DataFrame:
    """Rows of ``report, key, value_before, value_after`` whose values differ, as in :func:`changed_rows`."""
    old, new = F.col("value_before"), F.col("value_after")
    slack = F.when(F.col("report") == "average_salary", 1e-9 * F.greatest(F.abs(old), F.abs(new))).otherwise(0.0)
    return both.filter(old.isNull() | new.isNull() | (F.abs(old - new) > slack))


def report_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """``report, key, value`` of the nine reports over the given line tables.

    If the tables have the column ``states``, each value is a struct ``before, after``.
    """
    graph, both = REC.parse_adjacency(tables["adjacency_lines"]).accepted, bool(marks(tables["adjacency_lines"]))
    labels = (G.components_by_state if both else G.connected_components)(G.vertex_ids(graph), G.adjacency_edges(graph))
    kind = "struct<before: double, after: double>" if both else "double"
    days = W.hot_cold_days(tables["station_days"])
    reports = [
        ("word_count", T.word_count(tables["doc_lines"]), "word", "n"),
        ("word_length_histogram", T.word_length_histogram(tables["doc_lines"]), "word_length", "n"),
        ("hot_cold_days", days.withColumn("day", F.concat_ws(" ", "label", "date")), "day", "temp"),
        ("patent_count", PR.patent_count(tables["inventor_lines"]), "key", "n"),
        ("max_temperature", R.max_per_year(REC.parse_year_readings(tables["year_readings"]).accepted, "year", "temp"), "year", "max_temp"),
        ("average_salary", PR.average_salary(tables["salary_lines"]), "key", "avg_salary"),
        ("unique_listeners", L.unique_listeners(L.valid_plays(tables["listen_log"])), "track_id", "listeners"),
        ("heavy_callers", C.heavy_callers(C.call_minutes(REC.parse_call_log(tables["call_log"]).accepted)), "caller", "total_minutes"),
        ("component_count", G.component_count(labels).withColumn("all", F.lit("")), "all", "n_components"),
    ]
    rows = [table.select(F.lit(name).alias("report"), F.col(key).cast("string").alias("key"), F.col(value).cast(kind).alias("value"))
            for name, table, key, value in reports]
    return reduce(DataFrame.unionByName, rows)
