"""Parsers from line tables to typed records, with quarantine.

Each ``parse_*`` function takes a line table (``src_file``, ``byte_pos``,
``value``) and returns :class:`Parsed`: the accepted typed rows and the
rejected lines with the first rule they break.  Parsing is a projection and a
filter over column expressions, so it runs inside whole-stage code generation
with no shuffle, and both outputs come from one scan plan.

With ``on_error="fail"`` reading the accepted rows stops with an error at the
first rejected line, which names its file, offset and reason.

Accepted rows keep the column ``states`` of a line table that has it (see
:mod:`sparkmill.operators.states`).
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmill.functions import parse as P
from sparkmill.functions.text import strip_blanks, tokens
from sparkmill.operators.states import marks

KEYS = ["src_file", "byte_pos"]


class Parsed(NamedTuple):
    """Accepted typed rows and rejected lines (``src_file, byte_pos, value, reason``)."""

    accepted: DataFrame
    rejected: DataFrame


def _split(df: DataFrame, reason: Column, accepted_cols: list[Column],
           rejected_extra: list[Column] | None = None, on_error: str = "quarantine") -> Parsed:
    if on_error not in ("quarantine", "fail"):
        raise ValueError(f"on_error must be 'quarantine' or 'fail', not {on_error!r}")
    tagged = _evaluate_once(df.withColumn("reason", reason))
    good = F.col("reason").isNull()
    if on_error == "fail":
        # The line's text stays out of the message, since it may be sensitive.
        place = F.format_string("rejected line (%s) in %s at byte %d", "reason", "src_file", "byte_pos")
        good = F.when(good, True).otherwise(F.raise_error(place).cast("boolean"))
    accepted = tagged.filter(good).select(*accepted_cols, *marks(df))
    rejected = tagged.filter(F.col("reason").isNotNull()).select(
        "src_file", "byte_pos", "value", "reason", *(rejected_extra or []))
    return Parsed(accepted, rejected)


def _evaluate_once(df: DataFrame) -> DataFrame:
    """Compute every column of ``df`` once per row before it is filtered.

    Catalyst pushes a filter below the projection that defines its columns by
    substituting their expressions, so a split or regular expression used by
    several rules would run once per use.  Passing the row through a
    one-element generator keeps the filter above it, and each parsed field
    is computed exactly once (about three times less CPU per line here).
    The line's own columns pass beside the generator, so unused ones are
    still pruned from the scan.
    """
    passed = [c for c in df.columns if c in ("src_file", "byte_pos", "value", "states")]
    computed = [c for c in df.columns if c not in passed]
    return df.select(*passed, F.inline(F.array(F.struct(*computed))))


# ---------------------------------------------------------------- fixed width
# Character ranges (zero-based, end-exclusive) of the daily weather layout.
STATION_RANGE = (0, 5)
DATE_RANGE = (6, 14)
TMAX_RANGE = (37, 45)
TMIN_RANGE = (45, 53)
MIN_STATION_LINE = 53
# Marker written for a missing temperature.
MISSING_TEMPERATURE = -9999.0


def parse_station_days(lines: DataFrame, strict: bool = True, on_error: str = "quarantine") -> Parsed:
    """Fixed-width daily weather lines to ``station, date, obs_date, tmax, tmin``.

    A line needs at least 53 characters and decimal tmax and tmin;
    ``-9999.0`` becomes NULL.  ``strict`` (the typed station-day table) also
    requires a 5-digit station and a real calendar date; otherwise the date
    only has to be eight digits, as the hot and cold day report reads it.
    """
    v = F.col("value")
    station = P.slice_chars(v, *STATION_RANGE)
    date_text = P.slice_chars(v, *DATE_RANGE)
    tmax_raw = P.to_decimal_double(strip_blanks(P.slice_chars(v, *TMAX_RANGE)))
    tmin_raw = P.to_decimal_double(strip_blanks(P.slice_chars(v, *TMIN_RANGE)))
    df = lines.select(*KEYS, "value", *marks(lines),
                      station.alias("station"), date_text.alias("date"),
                      P.to_compact_date(date_text).alias("obs_date"),
                      tmax_raw.alias("_tmax"), tmin_raw.alias("_tmin"))
    bad_station = ~F.col("station").rlike(r"\A[0-9]{5}\z") if strict else F.lit(False)
    bad_date = (F.col("obs_date").isNull() if strict
                else ~F.col("date").rlike(P.COMPACT_DATE))
    reason = P.first_reason(
        (F.length(v) < MIN_STATION_LINE, "short"),
        (bad_station, "station"),
        (bad_date, "date"),
        (F.col("_tmax").isNull(), "tmax"),
        (F.col("_tmin").isNull(), "tmin"),
    )
    missing = lambda c: F.when(F.col(c) != F.lit(MISSING_TEMPERATURE), F.col(c))
    return _split(df, reason, [*KEYS, "station", "date", "obs_date",
                               missing("_tmax").alias("tmax"), missing("_tmin").alias("tmin")], on_error=on_error)


# ---------------------------------------------------------------- whitespace
def parse_year_readings(lines: DataFrame, on_error: str = "quarantine") -> Parsed:
    """``<year> <temperature>`` lines; fields are runs of non-blank characters.

    Extra fields are ignored.  Reasons: blank, field_count, year, temperature.
    """
    df = lines.withColumn("_t", tokens("value"))
    year = P.to_int(F.get(F.col("_t"), 0))
    temp = P.to_decimal_double(F.get(F.col("_t"), 1))
    df = df.withColumn("year", year).withColumn("temp", temp)
    reason = P.first_reason(
        (F.size("_t") == 0, "blank"),
        (F.size("_t") == 1, "field_count"),
        (F.col("year").isNull(), "year"),
        (F.col("temp").isNull(), "temperature"),
    )
    return _split(df, reason, [*KEYS, "year", "temp"], on_error=on_error)


# ---------------------------------------------------------------- pairs
def _pairs(token_array: Column) -> Column:
    """Array of ``(pair_no, key, value)`` structs from alternating tokens."""
    return F.transform(
        F.filter(token_array, lambda x, i: i % 2 == 0),
        lambda k, i: F.struct((i + 1).alias("pair_no"), k.alias("key"),
                              F.get(token_array, i * 2 + 1).alias("value")))


def parse_key_value_pairs(lines: DataFrame, sep: str = " ", on_error: str = "quarantine") -> Parsed:
    """Alternating key and value tokens split on one separator character.

    Empty tokens are dropped; a line with an odd token count is rejected
    whole (``odd_tokens``).  Accepted rows: one per pair with ``pair_no``.
    """
    t = F.filter(F.split(F.col("value"), re.escape(sep), -1), lambda x: x != "")
    df = lines.withColumn("_t", t)
    reason = P.first_reason((F.size("_t") % 2 == 1, "odd_tokens"))
    parsed = _split(df, reason, [*KEYS, F.inline(_pairs(F.col("_t")))], on_error=on_error)
    return parsed


def parse_salary_pairs(lines: DataFrame, on_error: str = "quarantine") -> Parsed:
    """Comma-separated ``department,salary`` pairs, several per line.

    Empty tokens are dropped.  Reasons: ``odd_tokens``, then ``salary`` when
    a salary token (trimmed of blanks) is not a decimal number (sign and
    exponent allowed).  Accepted rows: ``pair_no, dept, salary_text, salary``
    where ``salary_text`` is the trimmed token, kept for exact decimal sums.
    """
    t = F.filter(F.split(F.col("value"), ",", -1), lambda x: x != "")
    df = lines.withColumn("_t", t)
    salaries = F.filter(F.col("_t"), lambda x, i: i % 2 == 1)
    bad_salary = F.exists(salaries, lambda x: P.to_number_double(strip_blanks(x)).isNull())
    reason = P.first_reason((F.size("_t") % 2 == 1, "odd_tokens"), (bad_salary, "salary"))
    parsed = _split(df, reason, [*KEYS, F.inline(_pairs(F.col("_t")))], on_error=on_error)
    accepted = (parsed.accepted
                .select(*KEYS, *marks(lines), "pair_no", F.col("key").alias("dept"),
                        strip_blanks(F.col("value")).alias("salary_text"))
                .withColumn("salary", P.to_number_double(F.col("salary_text"))))
    return Parsed(accepted, parsed.rejected)


# ---------------------------------------------------------------- delimited
LISTEN_FIELDS = ["user_id", "track_id", "is_shared", "radio", "is_skipped"]


def parse_listen_log(lines: DataFrame, on_error: str = "quarantine") -> Parsed:
    """``user_id|track_id|is_shared|radio|is_skipped`` records.

    Trailing ``|`` characters are removed before splitting; a valid record
    has exactly five fields and 64-bit integer ids.  Flags stay text.
    Reasons: field_count, user_id, track_id.
    """
    v = F.col("value")
    f = F.split(F.when(v.endswith("|"), F.regexp_replace(v, r"\|+\z", "")).otherwise(v), r"\|", -1)
    df = lines.withColumn("_f", f).select(
        *KEYS, "value", *marks(lines), "_f",
        P.to_long(F.get(F.col("_f"), 0)).alias("user_id"),
        P.to_long(F.get(F.col("_f"), 1)).alias("track_id"),
        F.get(F.col("_f"), 2).alias("is_shared"),
        F.get(F.col("_f"), 3).alias("radio"),
        F.get(F.col("_f"), 4).alias("is_skipped"))
    reason = P.first_reason(
        (F.size("_f") != 5, "field_count"),
        (F.col("user_id").isNull(), "user_id"),
        (F.col("track_id").isNull(), "track_id"),
    )
    return _split(df, reason, [*KEYS, *LISTEN_FIELDS], on_error=on_error)


def call_fields(lines: DataFrame) -> DataFrame:
    """Split call records on ``|`` keeping empty fields (column ``_f``)."""
    return lines.withColumn("_f", F.split(F.col("value"), r"\|", -1))


def is_long_distance(flag: Column) -> Column:
    """The long-distance flag is exactly the text ``1``."""
    return F.coalesce(flag == F.lit("1"), F.lit(False))


def parse_call_log(lines: DataFrame, on_error: str = "quarantine") -> Parsed:
    """``caller|callee|start|end|std_flag`` records with strict wall-clock times.

    At least five fields; extra fields are ignored.  Reasons: field_count,
    start, end.  Rejected rows also carry ``is_std``.
    """
    df = call_fields(lines).select(
        *KEYS, "value", *marks(lines), F.size("_f").alias("_n"),
        F.get(F.col("_f"), 0).alias("caller"),
        F.get(F.col("_f"), 1).alias("callee"),
        P.to_wall_clock(F.get(F.col("_f"), 2)).alias("start_ts"),
        P.to_wall_clock(F.get(F.col("_f"), 3)).alias("end_ts"),
        F.get(F.col("_f"), 4).alias("std_flag"))
    reason = P.first_reason(
        (F.col("_n") < 5, "field_count"),
        (F.col("start_ts").isNull(), "start"),
        (F.col("end_ts").isNull(), "end"),
    )
    is_std = F.when(F.col("_n") >= 5, is_long_distance(F.col("std_flag"))).otherwise(False)
    return _split(df, reason,
                  [*KEYS, "caller", "callee", "start_ts", "end_ts", "std_flag"],
                  [is_std.alias("is_std")], on_error=on_error)


PATIENT_FIELDS = ["patient_id", "name", "dob", "phone", "email", "ssn", "gender",
                  "disease", "weight"]


def patient_lines(lines: DataFrame) -> DataFrame:
    """Patient export lines without each file's header (the line at offset 0)."""
    return lines.filter(F.col("byte_pos") != 0)


def parse_patient_csv(lines: DataFrame, on_error: str = "quarantine") -> Parsed:
    """Positional patient CSV: nine comma-separated fields, no quoting.

    Headers are skipped.  Reasons: field_count, patient_id.  Accepted rows
    hold the nine fields as text (empty stays empty) with a typed id.
    """
    f = F.split(F.col("value"), ",", -1)
    df = patient_lines(lines).withColumn("_f", f).withColumn(
        "_id", P.to_long(F.get(F.col("_f"), 0)))
    reason = P.first_reason((F.size("_f") != 9, "field_count"),
                            (F.col("_id").isNull(), "patient_id"))
    cols = [F.col("_id").alias("patient_id")] + [
        F.get(F.col("_f"), i).alias(name) for i, name in enumerate(PATIENT_FIELDS) if i > 0]
    return _split(df, reason, [*KEYS, *cols], on_error=on_error)


# ---------------------------------------------------------------- adjacency
def parse_adjacency(lines: DataFrame, on_error: str = "quarantine") -> Parsed:
    """Adjacency-list lines ``<vertex> <neighbour> ...`` with 64-bit ids.

    Blank lines give nothing and are not rejected; a line with any field that
    is not a signed 64-bit integer is rejected whole (``vertex`` if it is the
    first one, else ``neighbour``).
    Accepted rows: ``vertex`` and ``neighbours`` (array, as listed).
    """
    df = lines.withColumn("_t", tokens("value")).withColumn(
        "_ids", F.transform("_t", lambda x: P.to_long(x)))
    df = df.filter(F.size("_t") > 0)
    reason = P.first_reason((F.get(F.col("_ids"), 0).isNull(), "vertex"),
                            (F.exists("_ids", lambda x: x.isNull()), "neighbour"))
    return _split(df, reason, [*KEYS, F.get(F.col("_ids"), 0).alias("vertex"),
                               F.slice(F.col("_ids"), 2, F.size("_ids")).alias("neighbours")], on_error=on_error)


#: The reader of each line table whose lines can be rejected.
READERS = {
    "station_days": parse_station_days, "year_readings": parse_year_readings, "inventor_lines": parse_key_value_pairs,
    "salary_lines": parse_salary_pairs, "patient_csv": parse_patient_csv, "listen_log": parse_listen_log,
    "call_log": parse_call_log, "adjacency_lines": parse_adjacency,
}


def feed_quality(lines: DataFrame, feed: str) -> DataFrame:
    """``feed, src_file, lines, rejected, reject_share``: how many lines of every delivered file its reader rejects.

    Lines are counted without reading their text; feeds of free text reject nothing.
    """
    counted = lines.select("src_file", F.lit(0).alias("rejected"))
    if feed in READERS:
        counted = counted.unionByName(READERS[feed](lines).rejected.select("src_file", F.lit(1).alias("rejected")))
    files = counted.groupBy("src_file").agg(F.count_if(F.col("rejected") == 0).alias("lines"), F.sum("rejected").alias("rejected"))
    return files.select(F.lit(feed).alias("feed"), "src_file", "lines", "rejected",
                        (F.col("rejected") / F.col("lines")).alias("reject_share"))


# ---------------------------------------------------------------- generic readers
# Field types a generic reader can produce, with the strict parser for each.
_PARSERS = {
    "string": lambda c: c,
    "bigint": P.to_long,
    "int": P.to_int,
    "double": P.to_number_double,
    "timestamp_ntz": P.to_wall_clock,
    "date": P.to_compact_date,
}


def parse_delimited(lines: DataFrame, fields: list[tuple[str, str]], sep: str,
                    arity: int | None = None, min_fields: int | None = None,
                    header: bool = False, trim: bool = False, on_error: str = "quarantine") -> Parsed:
    """Delimited lines to typed columns by position; no quoting.

    ``fields`` lists ``(name, type)`` for the leading positions (types:
    string, bigint, int, double, timestamp_ntz, date).  A line is rejected
    with ``field_count`` unless it has exactly ``arity`` fields (or at least
    ``min_fields``), and with the field's name when a value does not parse.
    ``header`` skips each file's first line; ``trim`` strips blanks first.
    """
    source = lines.filter(F.col("byte_pos") != 0) if header else lines
    df = source.withColumn("_f", F.split(F.col("value"), re.escape(sep), -1))
    typed = []
    for i, (name, kind) in enumerate(fields):
        raw = F.get(F.col("_f"), i)
        typed.append(_PARSERS[kind](strip_blanks(raw) if trim else raw).alias(name))
    df = df.select(*KEYS, "value", F.size("_f").alias("_n"), *typed)
    if arity is not None:
        bad_count = F.col("_n") != arity
    else:
        bad_count = F.col("_n") < (min_fields if min_fields is not None else len(fields))
    rules = [(bad_count, "field_count")] + [(F.col(name).isNull(), name) for name, _ in fields]
    return _split(df, P.first_reason(*rules), [*KEYS, *[name for name, _ in fields]], on_error=on_error)


def parse_fixed_width(lines: DataFrame, layout: list[tuple[str, int, int, str]],
                      min_length: int | None = None, on_error: str = "quarantine") -> Parsed:
    """Fixed-width lines to typed columns.

    ``layout`` lists ``(name, start, end, type)`` with zero-based,
    end-exclusive character ranges; values are trimmed of blanks before
    parsing.  Lines shorter than ``min_length`` (default: the largest end)
    are rejected as ``short``; a value that does not parse rejects the line
    with the field's name.
    """
    need = min_length if min_length is not None else max(end for _, _, end, _ in layout)
    typed = [_PARSERS[kind](strip_blanks(P.slice_chars(F.col("value"), start, end))).alias(name)
             for name, start, end, kind in layout]
    df = lines.select(*KEYS, "value", *typed)
    rules = [(F.length("value") < need, "short")] + [(F.col(n).isNull(), n) for n, _, _, _ in layout]
    return _split(df, P.first_reason(*rules), [*KEYS, *[n for n, _, _, _ in layout]], on_error=on_error)
