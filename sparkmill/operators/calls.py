"""Call detail records: durations, long-distance totals, volumes and peaks.

All per-caller and per-day reports are aggregations with map-side partial
aggregates, so the call centre that places a large share of calls never
reaches one reducer as raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmill.functions.parse import to_compact_date
from sparkmill.operators.positions import running_before
from sparkmill.operators.states import figures_where, marks, summarize
from sparkmill.sources.records import call_fields, is_long_distance, parse_call_log

# Long-distance minutes a caller must exceed to be a heavy caller.
HEAVY_MINUTES = 60
QUANTILE_ACCURACY = 10000
DURATION_QUANTILES = [0.5, 0.9, 0.99]


def std_calls(lines: DataFrame) -> DataFrame:
    """``src_file, byte_pos, value`` of lines with at least five fields whose
    fifth field is exactly ``1``; times are not checked."""
    f = call_fields(lines)
    return (f.filter((F.size("_f") >= 5) & is_long_distance(F.get(F.col("_f"), 4)))
            .select("src_file", "byte_pos", "value"))


def with_durations(calls: DataFrame) -> DataFrame:
    """Add ``duration_s`` (end minus start, seconds) and ``minutes`` (seconds
    divided by 60, truncated toward zero: -90 s gives -1) to typed calls."""
    seconds = F.timestamp_diff("SECOND", F.col("start_ts"), F.col("end_ts")).cast("bigint")
    return (calls.withColumn("duration_s", seconds)
            .withColumn("minutes", F.expr("duration_s div 60").cast("bigint")))


def call_minutes(calls: DataFrame) -> DataFrame:
    """``src_file, byte_pos, caller, std_flag, duration_s, minutes`` per call."""
    return with_durations(calls).select("src_file", "byte_pos", "caller", "std_flag",
                                        "duration_s", "minutes", *marks(calls))


def heavy_callers(minutes: DataFrame, threshold: int = HEAVY_MINUTES) -> DataFrame:
    """``caller, total_minutes``: long-distance minutes strictly above ``threshold``."""
    totals = summarize(minutes.filter(is_long_distance(F.col("std_flag"))), ["caller"],
                       lambda own: F.sum(own(F.col("minutes"))).cast("bigint"), "total_minutes")
    return figures_where(totals, "total_minutes", lambda total: total > threshold)


def caller_minutes_summary(minutes: DataFrame) -> DataFrame:
    """Per caller: long-distance and other call counts and minutes."""
    std = is_long_distance(F.col("std_flag"))
    return minutes.groupBy("caller").agg(
        F.count_if(std).alias("std_calls"),
        F.coalesce(F.sum(F.when(std, F.col("minutes"))), F.lit(0)).cast("bigint").alias("std_minutes"),
        F.count_if(~std).alias("other_calls"),
        F.coalesce(F.sum(F.when(~std, F.col("minutes"))), F.lit(0)).cast("bigint").alias("other_minutes"))


def daily_call_volume(calls: DataFrame) -> DataFrame:
    """Per start date and long-distance flag: calls, seconds and distinct callers."""
    return (with_durations(calls)
            .groupBy(F.to_date("start_ts").alias("call_date"),
                     is_long_distance(F.col("std_flag")).alias("is_std"))
            .agg(F.count(F.lit(1)).alias("calls"),
                 F.sum("duration_s").cast("bigint").alias("total_seconds"),
                 F.count_distinct("caller").alias("callers")))


def duration_quantiles(calls: DataFrame, quantiles: list[float] = DURATION_QUANTILES,
                       accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """``is_std, q, seconds``: approximate duration quantiles per flag.

    ``percentile_approx`` merges fixed-size sketches, so each group's rank
    error is at most ``n / accuracy`` and the value returned is a present one.
    """
    qs = F.array(*[F.lit(q) for q in quantiles])
    per_flag = (with_durations(calls)
                .groupBy(is_long_distance(F.col("std_flag")).alias("is_std"))
                .agg(F.percentile_approx("duration_s", qs, accuracy).alias("v")))
    return per_flag.select("is_std", F.inline(F.arrays_zip(qs.alias("q"), F.col("v").alias("seconds"))))


def concurrent_calls_peak(calls: DataFrame) -> DataFrame:
    """``call_date, peak, peak_at``: most calls in progress at once per day.

    A call is in progress on ``[start, end)``.  Each call adds +1 at its start
    and -1 at its end; the level after an instant is the running sum of all
    changes up to it.  The running sum is computed over range-partitioned
    instants cut into day blocks (partial sums per day plus offsets from the
    small table of day totals), never in one task.  Each day from the first to the last start date gets a
    zero-change instant at midnight so that calls carried over from earlier
    days are counted and a quiet day reports its midnight.
    """
    positive = calls.filter(F.col("end_ts") > F.col("start_ts"))
    changes = positive.select(F.explode(F.array(
        F.struct(F.col("start_ts").alias("t"), F.lit(1).alias("d")),
        F.struct(F.col("end_ts").alias("t"), F.lit(-1).alias("d")))).alias("c")).select("c.*")
    bounds = positive.agg(F.min(F.to_date("start_ts")).alias("lo"), F.max(F.to_date("start_ts")).alias("hi"))
    midnights = bounds.filter(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi")).alias("day")).select(
        F.col("day").cast("timestamp_ntz").alias("t"), F.lit(0).alias("d"))
    per_instant = (changes.unionByName(midnights)
                   .groupBy("t").agg(F.sum("d").cast("bigint").alias("d")))
    # Blocks are calendar days: at most 86,400 distinct instants each.
    levels = running_before(per_instant, [], F.to_date("t"), ["t"], F.col("d"), "before")
    levels = levels.withColumn("level", F.col("before") + F.col("d"))
    days = midnights.select(F.to_date("t").alias("call_date"))
    per_day = (levels.withColumn("call_date", F.to_date("t"))
               .join(days, "call_date", "left_semi")
               .groupBy("call_date").agg(
                   F.max("level").alias("peak"),
                   F.min_by("t", F.struct(-F.col("level"), F.col("t"))).alias("peak_at")))
    return per_day.select("call_date", F.col("peak").cast("bigint"), "peak_at")


def reciprocal_call_pairs(lines: DataFrame) -> DataFrame:
    """``number_a, number_b, calls_ab, calls_ba`` for numbers that called each
    other both ways (``number_a < number_b``).

    Directed counts are aggregated once and folded onto the unordered pair;
    no self-join of calls is needed.
    """
    f = call_fields(lines).filter(F.size("_f") >= 5).select(
        F.get(F.col("_f"), 0).alias("caller"), F.get(F.col("_f"), 1).alias("callee"))
    directed = (f.filter(F.col("caller") != F.col("callee"))
                .groupBy("caller", "callee").agg(F.count(F.lit(1)).alias("c")))
    a = F.least("caller", "callee")
    folded = directed.groupBy(a.alias("number_a"), F.greatest("caller", "callee").alias("number_b")).agg(
        F.sum(F.when(F.col("caller") == a, F.col("c"))).cast("bigint").alias("calls_ab"),
        F.sum(F.when(F.col("caller") != a, F.col("c"))).cast("bigint").alias("calls_ba"))
    return folded.filter(F.col("calls_ab").isNotNull() & F.col("calls_ba").isNotNull())


CALL_IDENTITY = ["caller", "callee", "start_ts", "end_ts", "std_flag"]


def dedup_call_records(calls: DataFrame) -> DataFrame:
    """One row per distinct call, from its earliest delivery, with ``copies``."""
    firsts = calls.groupBy(*CALL_IDENTITY).agg(
        F.min(F.struct("src_file", "byte_pos")).alias("first"), F.count(F.lit(1)).alias("copies"))
    return firsts.select(*CALL_IDENTITY, "first.src_file", "first.byte_pos", "copies")


def file_date(src_file: Column) -> Column:
    """Date written ``yyyyMMdd`` as a file's name without extension, or NULL."""
    stem = F.regexp_extract(src_file, r"([^/]+?)(\.[^./]*)?$", 1)
    return to_compact_date(stem)


def late_call_report(calls: DataFrame) -> DataFrame:
    """``file_date, delay_days, calls``: delivery delay of calls by file date."""
    dated = calls.withColumn("file_date", file_date(F.col("src_file"))).filter(F.col("file_date").isNotNull())
    return (dated.groupBy("file_date",
                          F.datediff("file_date", F.to_date("start_ts")).cast("int").alias("delay_days"))
            .agg(F.count(F.lit(1)).alias("calls")))


def late_files(calls: DataFrame) -> DataFrame:
    """``src_file, file_date, calls, late_calls, late_share, max_delay_days`` of every call file with a date in its name.

    Calls are late if they started on a day before that date.
    """
    dated = calls.withColumn("file_date", file_date(F.col("src_file"))).filter(F.col("file_date").isNotNull())
    delay = F.datediff("file_date", F.to_date("start_ts"))
    files = dated.groupBy("src_file", "file_date").agg(
        F.count(F.lit(1)).alias("calls"), F.count_if(delay > 0).alias("late_calls"),
        F.greatest(F.max(delay), F.lit(0)).alias("max_delay_days"))
    return files.select("src_file", "file_date", "calls", "late_calls",
                        (F.col("late_calls") / F.col("calls")).alias("late_share"), "max_delay_days")


def call_graph_edges(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(numbers(id), edges(src, dst))`` of the undirected call graph.

    Lines need at least five fields and non-empty caller and callee; a
    number calling itself is a vertex without an edge.
    """
    f = call_fields(lines).filter(F.size("_f") >= 5).select(
        F.get(F.col("_f"), 0).alias("src"), F.get(F.col("_f"), 1).alias("dst"))
    f = f.filter((F.col("src") != "") & (F.col("dst") != ""))
    numbers = f.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    edges = (f.filter(F.col("src") != F.col("dst"))
             .select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")).distinct())
    return numbers, edges


def typed_calls(lines: DataFrame) -> DataFrame:
    """Accepted calls of :func:`sparkmill.sources.records.parse_call_log`."""
    return parse_call_log(lines).accepted


def contacts(lines: DataFrame) -> DataFrame:
    """``src, dst``: caller and callee of every line with five fields that names both; times are not checked."""
    f = call_fields(lines).filter(F.size("_f") >= 5)
    return f.select(F.get(F.col("_f"), 0).alias("src"), F.get(F.col("_f"), 1).alias("dst")).filter("src <> '' and dst <> ''")
