"""Daily weather records: threshold tags, revision merges and station reports.

Per-station windows (streaks, rolling means) are bounded by the calendar:
the merged table holds at most one row per station and day, so a station's
partition never grows with the number of stations or deliveries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkmill.operators.states import marks, summarize
from sparkmill.sources.records import parse_station_days

# Strict thresholds, in degrees Celsius, of the hot and cold day rules.
HOT_ABOVE = 40.0
COLD_BELOW = 10.0
HOT_LABEL = "Hot Day"
COLD_LABEL = "Cold Day"
# Rank accuracy of approximate medians: error at most n / MEDIAN_ACCURACY ranks.
MEDIAN_ACCURACY = 10000


def threshold_rules(tmax: str = "tmax", tmin: str = "tmin",
                    hot: float = HOT_ABOVE, cold: float = COLD_BELOW) -> list[tuple[str, Column, Column]]:
    """The two weather rules as (label, condition, value)."""
    return [(HOT_LABEL, F.col(tmax) > F.lit(hot), F.col(tmax)),
            (COLD_LABEL, F.col(tmin) < F.lit(cold), F.col(tmin))]


def tag_thresholds(df: DataFrame, rules: list[tuple[str, Column, Column]],
                   keep: list[str], value_name: str = "value") -> DataFrame:
    """One row per rule a row meets: ``keep..., label, value``.

    Rules are tested independently, so a row gives 0, 1 or more rows.  All
    rules are evaluated in one pass: an array of conditional structs is
    built per row and inlined, with no union and no second scan.
    """
    tagged = F.array(*[F.when(cond, F.struct(F.lit(label).alias("label"),
                                             value.cast("double").alias(value_name)))
                       for label, cond, value in rules])
    return df.select(*keep, F.inline(F.filter(tagged, lambda x: x.isNotNull())))


def threshold_tags(lines: DataFrame) -> DataFrame:
    """``src_file, byte_pos, station, date, label, value`` per line and rule met."""
    parsed = parse_station_days(lines, strict=False).accepted
    return tag_thresholds(parsed, threshold_rules(), ["src_file", "byte_pos", "station", "date"])


def hot_cold_days(lines: DataFrame) -> DataFrame:
    """``label, date, temp``: per date, the hottest qualifying maximum and the
    coldest qualifying minimum over all stations and deliveries."""
    return hot_cold_from_readings(parse_station_days(lines, strict=False).accepted)


def hot_cold_from_readings(readings: DataFrame) -> DataFrame:
    """``label, date, temp`` from daily readings (``date, tmax, tmin``).

    Tags are reduced per (label, date) with partial max/min aggregates, so a
    date shared by many stations is combined map-side.
    """
    tags = tag_thresholds(readings, threshold_rules(), ["date", *marks(readings)])
    return summarize(tags, ["label", "date"], lambda own: F.when(
        F.col("label") == HOT_LABEL, F.max(own(F.col("value")))).otherwise(F.min(own(F.col("value")))), "temp")


def revision_of(src_file: Column) -> Column:
    """Revision number of a delivery: ``k`` for ``...-rev<k>.txt``, else 0."""
    found = F.regexp_extract(src_file, r"-rev([0-9]+)\.txt$", 1)
    return F.when(found != "", found.try_cast("int")).otherwise(F.lit(0))


def station_day_candidates(lines: DataFrame) -> DataFrame:
    """Accepted station-day lines with their ``revision``."""
    return (parse_station_days(lines).accepted
            .withColumn("revision", revision_of(F.col("src_file"))))


def merge_station_days(candidates: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """``station, obs_date, tmax, tmin, revision``: one row per station and day.

    The winner is the highest revision, then the greatest ``src_file``, then
    the greatest ``byte_pos``; ``current`` (a previous result carrying those
    three columns) takes part like any delivery, so merging is idempotent and
    order-free.  The choice is a ``max_by`` aggregation, reduced map-side.
    """
    rows = candidates.select("station", "obs_date", "tmax", "tmin", "revision", "src_file", "byte_pos")
    if current is not None:
        rows = rows.unionByName(current.select(*rows.columns))
    order = F.struct("revision", "src_file", "byte_pos")
    best = rows.groupBy("station", "obs_date").agg(
        F.max_by(F.struct("tmax", "tmin", "revision", "src_file", "byte_pos"), order).alias("w"))
    return best.select("station", "obs_date", "w.tmax", "w.tmin", "w.revision", "w.src_file", "w.byte_pos")


def merged_station_days(lines: DataFrame) -> DataFrame:
    """The merged daily table without lineage columns."""
    return merge_station_days(station_day_candidates(lines)).select(
        "station", "obs_date", "tmax", "tmin", "revision")


def hot_cold_days_by_station(merged: DataFrame) -> DataFrame:
    """``station, obs_date, label, temp`` from the merged table."""
    return tag_thresholds(merged, threshold_rules(), ["station", "obs_date"], value_name="temp")


def station_yearly_extremes(merged: DataFrame) -> DataFrame:
    """Per station and year: extremes, days observed and days missing readings."""
    return merged.groupBy("station", F.year("obs_date").alias("year")).agg(
        F.max("tmax").alias("max_tmax"), F.min("tmin").alias("min_tmin"),
        F.count(F.lit(1)).alias("n_days"),
        F.count_if(F.col("tmax").isNull()).alias("n_missing_tmax"),
        F.count_if(F.col("tmin").isNull()).alias("n_missing_tmin"))


def monthly_mean_temperature(merged: DataFrame) -> DataFrame:
    """Per station and month: means and counts of non-missing readings."""
    return merged.groupBy("station", F.trunc("obs_date", "month").alias("month")).agg(
        F.avg("tmax").alias("mean_tmax"), F.avg("tmin").alias("mean_tmin"),
        F.count("tmax").alias("n_tmax"), F.count("tmin").alias("n_tmin"))


def heat_wave_streaks(merged: DataFrame, min_days: int = 3, hot: float = HOT_ABOVE) -> DataFrame:
    """Maximal runs of consecutive hot days per station, ``min_days`` or longer.

    Consecutive dates minus their row number within the station's hot days
    are constant along a run (gaps and islands), so a run is one group.
    """
    hot_days = merged.filter(F.col("tmax") > F.lit(hot)).select("station", "obs_date", "tmax")
    w = Window.partitionBy("station").orderBy("obs_date")
    runs = hot_days.withColumn("_run", F.date_sub("obs_date", F.row_number().over(w).cast("int")))
    return (runs.groupBy("station", "_run").agg(
        F.min("obs_date").alias("start_date"), F.max("obs_date").alias("end_date"),
        F.count(F.lit(1)).cast("int").alias("n_days"), F.max("tmax").alias("peak_tmax"))
        .filter(F.col("n_days") >= min_days).drop("_run"))


def rolling_7day_tmax(merged: DataFrame, days: int = 7) -> DataFrame:
    """Trailing calendar-window mean of ``tmax`` for every station day."""
    day_no = F.datediff("obs_date", F.lit("1970-01-01").cast("date"))
    w = Window.partitionBy("station").orderBy(day_no).rangeBetween(-(days - 1), 0)
    n = F.count("tmax").over(w)
    return merged.select("station", "obs_date",
                         F.avg("tmax").over(w).alias("mean7"), n.cast("int").alias("n7"))


def temperature_anomalies(merged: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Station days more than ``sigmas`` sample deviations from the station's
    calendar-month mean of ``tmax`` (all years together)."""
    with_month = merged.filter(F.col("tmax").isNotNull()).withColumn("_m", F.month("obs_date"))
    normals = with_month.groupBy("station", "_m").agg(
        F.avg("tmax").alias("mu"), F.stddev_samp("tmax").alias("sd"))
    z = (F.col("tmax") - F.col("mu")) / F.col("sd")
    return (with_month.join(normals, ["station", "_m"])
            .filter((F.col("sd") > 0) & (F.abs(F.col("tmax") - F.col("mu")) > F.lit(sigmas) * F.col("sd")))
            .select("station", "obs_date", "tmax", z.alias("z")))


def median_tmax_approx(merged: DataFrame, accuracy: int = MEDIAN_ACCURACY) -> DataFrame:
    """Approximate median ``tmax`` per station and year (a present value whose
    rank is within ``n / accuracy`` of the middle)."""
    return (merged.filter(F.col("tmax").isNotNull())
            .groupBy("station", F.year("obs_date").alias("year"))
            .agg(F.percentile_approx("tmax", 0.5, accuracy).alias("median_est")))


def _around(reading: str) -> tuple[Column, Column]:
    """The nearest observed readings, with their dates, up to a row of a station and after it.

    The later one is the last seen on the way back through time: frames that grow from their start
    take one pass over a station, those that shrink towards its end would scan the rest at every row.
    """
    known = F.when(F.col(reading).isNotNull(), F.struct("obs_date", F.col(reading).alias("t")))
    forth = Window.partitionBy("station").orderBy("obs_date").rowsBetween(Window.unboundedPreceding, 0)
    back = Window.partitionBy("station").orderBy(F.desc("obs_date")).rowsBetween(Window.unboundedPreceding, -1)
    return F.last(known, ignorenulls=True).over(forth), F.last(known, ignorenulls=True).over(back)


def _interpolated(day: Column, before: Column, after: Column) -> tuple[Column, Column]:
    """The reading observed on a day, or else the value on the line between its neighbours in time, and whether it is the latter."""
    share = F.datediff(day, before["obs_date"]) / F.datediff(after["obs_date"], before["obs_date"])
    line = before["t"] + (after["t"] - before["t"]) * share
    # Rounding must not carry a value past its neighbours.
    inside = F.greatest(F.least(line, F.greatest(before["t"], after["t"])), F.least(before["t"], after["t"]))
    observed = F.coalesce(before["obs_date"] == day, F.lit(False))
    found = before.isNotNull() & after.isNotNull() & ~observed
    return F.when(observed, before["t"]).when(found, inside), found


def complete_station_series(merged: DataFrame) -> DataFrame:
    """``station, obs_date, tmax, tmin, tmax_filled, tmin_filled`` for every date of a station's span.

    Missing dates and readings are interpolated by days between the nearest observed ones on either side,
    each reading for itself; those without one on both sides stay null.  Neighbours are looked up among
    the rows of ``merged``; each row then gives its own date and the missing ones up to the next row.
    """
    (high, higher), (low, lower) = _around("tmax"), _around("tmin")
    following = F.lead("obs_date").over(Window.partitionBy("station").orderBy("obs_date"))
    until = F.coalesce(F.date_sub(following, 1), "obs_date")
    observed = merged.select("station", "obs_date", until.alias("until"), high.alias("high"), higher.alias("higher"),
                             low.alias("low"), lower.alias("lower"))
    days = observed.withColumn("day", F.explode(F.sequence("obs_date", "until")))
    (tmax, tmax_filled), (tmin, tmin_filled) = (_interpolated(F.col("day"), F.col(a), F.col(b))
                                                for a, b in (("high", "higher"), ("low", "lower")))
    return days.select("station", F.col("day").alias("obs_date"), tmax.alias("tmax"), tmin.alias("tmin"),
                       tmax_filled.alias("tmax_filled"), tmin_filled.alias("tmin_filled"))
