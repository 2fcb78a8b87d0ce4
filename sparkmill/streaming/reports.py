"""Continuously maintained word counts, listeners, caller totals and weather tags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sparkmill.operators.calls import call_minutes
from sparkmill.operators.text import explode_tokens
from sparkmill.operators.weather import threshold_rules, tag_thresholds
from sparkmill.sources.records import is_long_distance, parse_call_log, parse_listen_log, parse_station_days
from sparkmill.streaming.common import batch_writer, latest_by_key, start


# ----------------------------------------------------------------- word counts
def start_word_count(lines: DataFrame, result_dir: str, checkpoint: str,
                     available_now: bool = True) -> StreamingQuery:
    """Keep ``word, n`` current; counts live in the state store of the checkpoint."""
    counts = explode_tokens(lines).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return start(counts, batch_writer(result_dir), checkpoint, available_now=available_now)


def read_word_count(spark: SparkSession, result_dir: str) -> DataFrame:
    """Current ``word, n``."""
    return latest_by_key(spark, result_dir, ["word"], "word string, n bigint")


# ----------------------------------------------------------------- listeners
def start_unique_listeners(lines: DataFrame, result_dir: str, checkpoint: str,
                           available_now: bool = True) -> StreamingQuery:
    """Keep ``track_id, listeners`` current.

    Each valid (track, user) pair is kept once in the deduplication state,
    so replays and re-sent lines never add a listener; the per-track count
    is an update-mode aggregation over the first sightings.
    """
    plays = parse_listen_log(lines).accepted.select("track_id", "user_id")
    firsts = plays.dropDuplicates(["track_id", "user_id"])
    listeners = firsts.groupBy("track_id").agg(F.count(F.lit(1)).alias("listeners"))
    return start(listeners, batch_writer(result_dir), checkpoint, available_now=available_now)


def start_invalid_listen_count(lines: DataFrame, result_dir: str, checkpoint: str,
                               available_now: bool = True) -> StreamingQuery:
    """Keep the cumulative number of invalid listening-log lines (``invalid``)."""
    bad = parse_listen_log(lines).rejected.agg(F.count(F.lit(1)).alias("invalid"))
    return start(bad.withColumn("scope", F.lit("all")), batch_writer(result_dir), checkpoint,
                 output_mode="update", available_now=available_now)


def read_unique_listeners(spark: SparkSession, result_dir: str) -> DataFrame:
    """Current ``track_id, listeners``."""
    return latest_by_key(spark, result_dir, ["track_id"], "track_id bigint, listeners bigint")


def read_invalid_listen_count(spark: SparkSession, result_dir: str) -> DataFrame:
    """Current ``invalid`` count (one row)."""
    return latest_by_key(spark, result_dir, ["scope"], "scope string, invalid bigint").select("invalid")


# ----------------------------------------------------------------- callers
def start_heavy_callers(lines: DataFrame, result_dir: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Keep long-distance minute totals per caller current, late files included.

    Totals are sums in the state store, so the arrival order of files does
    not matter.  Flagged lines with unreadable times are left to
    :func:`start_call_quarantine`.
    """
    calls = parse_call_log(lines).accepted
    minutes = call_minutes(calls).filter(is_long_distance(F.col("std_flag")))
    totals = minutes.groupBy("caller").agg(F.sum("minutes").cast("bigint").alias("total_minutes"))
    return start(totals, batch_writer(result_dir), checkpoint, available_now=available_now)


def read_heavy_callers(spark: SparkSession, result_dir: str, threshold: int = 60) -> DataFrame:
    """Callers whose current long-distance total exceeds ``threshold`` minutes."""
    totals = latest_by_key(spark, result_dir, ["caller"], "caller string, total_minutes bigint")
    return totals.filter(F.col("total_minutes") > threshold)


def start_call_quarantine(lines: DataFrame, quarantine_dir: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Append long-distance lines with unreadable times to a Parquet quarantine."""
    bad = parse_call_log(lines).rejected.filter(F.col("is_std") & (F.col("reason") != "field_count"))
    return start(bad, batch_writer(quarantine_dir), checkpoint, output_mode="append",
                 available_now=available_now)


# ----------------------------------------------------------------- weather alerts
def start_hot_day_alerts(lines: DataFrame, alerts_dir: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Append hot and cold day tags of every accepted line as files arrive.

    The Parquet file sink commits each batch in its metadata log with the
    checkpoint, so a restart neither drops nor repeats a line's tags.
    """
    parsed = parse_station_days(lines, strict=False).accepted
    tags = tag_thresholds(parsed, threshold_rules(), ["src_file", "byte_pos", "station", "date"])
    w = (tags.writeStream.format("parquet").outputMode("append")
         .option("path", alerts_dir).option("checkpointLocation", checkpoint))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


def start_station_quarantine(lines: DataFrame, quarantine_dir: str, checkpoint: str,
                             available_now: bool = True) -> StreamingQuery:
    """Append unreadable weather lines, with the reason, to a Parquet quarantine."""
    bad = parse_station_days(lines, strict=False).rejected
    w = (bad.writeStream.format("parquet").outputMode("append")
         .option("path", quarantine_dir).option("checkpointLocation", checkpoint))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


def read_hot_day_alerts(spark: SparkSession, alerts_dir: str) -> DataFrame:
    """All tags appended so far."""
    return spark.read.parquet(alerts_dir)

