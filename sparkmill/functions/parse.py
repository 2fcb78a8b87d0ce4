"""Strict parsing of text fields into typed values.

Every parser returns NULL for text it does not accept instead of raising,
so that readers can route bad lines to quarantine.  Patterns are anchored
with ``\\A`` and ``\\z`` because Java's ``$`` also matches before a final
line terminator.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Base-10 integer with an optional sign; no blanks, no fraction.
INTEGER = r"\A[+-]?[0-9]+\z"
# Decimal with an optional sign and an optional fraction; no exponent.
DECIMAL = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"
# Decimal number that may also carry an exponent, such as 3.865e3.
NUMBER = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Zero-padded wall-clock time yyyy-MM-dd HH:mm:ss.
TIMESTAMP = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]\z"
# Calendar date written yyyyMMdd.
COMPACT_DATE = r"\A[0-9]{8}\z"


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def to_long(text: Column | str) -> Column:
    """Signed 64-bit integer, or NULL when not a base-10 integer in range."""
    c = _c(text)
    return F.when(c.rlike(INTEGER), c.try_cast("bigint"))


def to_int(text: Column | str) -> Column:
    """Signed 32-bit integer, or NULL."""
    c = _c(text)
    return F.when(c.rlike(INTEGER), c.try_cast("int"))


def to_decimal_double(text: Column | str) -> Column:
    """Double from a plain decimal (sign, optional fraction), or NULL."""
    c = _c(text)
    return F.when(c.rlike(DECIMAL), c.try_cast("double"))


def to_number_double(text: Column | str) -> Column:
    """Double from a decimal that may carry an exponent, or NULL."""
    c = _c(text)
    return F.when(c.rlike(NUMBER), c.try_cast("double"))


def to_wall_clock(text: Column | str) -> Column:
    """TIMESTAMP_NTZ from a zero-padded ``yyyy-MM-dd HH:mm:ss`` on a real date.

    Built from its parts so that the session time zone and daylight-saving
    gaps play no role.
    """
    c = _c(text)
    part = lambda start, length: F.substring(c, start, length).cast("int")
    ts = F.try_make_timestamp_ntz(part(1, 4), part(6, 2), part(9, 2),
                                  part(12, 2), part(15, 2), part(18, 2))
    return F.when(c.rlike(TIMESTAMP), ts)


def to_compact_date(text: Column | str) -> Column:
    """DATE from eight digits ``yyyyMMdd`` on a real calendar date, or NULL."""
    c = _c(text)
    return F.when(c.rlike(COMPACT_DATE),
                  F.try_to_date(c, "yyyyMMdd"))


def slice_chars(text: Column | str, start: int, end: int) -> Column:
    """Zero-based, end-exclusive character range."""
    return F.substring(_c(text), start + 1, end - start)


def first_reason(*rules: tuple[Column, str]) -> Column:
    """Name of the first rule whose condition holds, else NULL."""
    out = None
    for cond, name in rules:
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return out
