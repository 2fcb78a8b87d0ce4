"""Year and temperature readings: maxima, yearly summaries and records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkmill.operators.states import marks, summarize
from sparkmill.sources.records import parse_year_readings


def max_temperature(lines: DataFrame) -> DataFrame:
    """``year, max_temp``: the true maximum reading of each year."""
    return max_per_year(parse_year_readings(lines).accepted, "year", "temp")


def max_per_year(df: DataFrame, year: str, value: str) -> DataFrame:
    """``year, max_temp``: largest ``value`` per ``year`` (negative maxima kept)."""
    readings = df.select(F.col(year).alias("year"), F.col(value).alias("value"), *marks(df))
    return summarize(readings, ["year"], lambda own: F.max(own(F.col("value"))), "max_temp")


def yearly_temperature_summary(lines: DataFrame) -> DataFrame:
    """``year, min_temp, max_temp, mean_temp, n`` over valid readings."""
    valid = parse_year_readings(lines).accepted
    return valid.groupBy("year").agg(
        F.min("temp").alias("min_temp"), F.max("temp").alias("max_temp"),
        F.avg("temp").alias("mean_temp"), F.count(F.lit(1)).alias("n"))


def record_high_years(maxima: DataFrame) -> DataFrame:
    """``year, max_temp, previous_record`` for years beating every earlier maximum.

    Takes one row per year (``year, max_temp``); the running maximum is a
    window over years, which are bounded by the calendar.
    """
    earlier = Window.orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    prev = maxima.withColumn("previous_record", F.max("max_temp").over(earlier))
    return (prev.filter(F.col("previous_record").isNull()
                        | (F.col("max_temp") > F.col("previous_record")))
            .select("year", "max_temp", "previous_record"))
