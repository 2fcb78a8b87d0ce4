"""Generic delimited and fixed-width readers."""

from __future__ import annotations

from conftest import line_table, rows_of
from sparkmill.sources.records import parse_delimited, parse_fixed_width


def test_delimited_by_position_with_types_and_rejects(spark):
    lines = line_table(spark, ["id|name|n", "1|a|2.5", "2||x", "3|c", "4|d|1e2|extra", " 5|e|1"])
    parsed = parse_delimited(lines, [("id", "bigint"), ("name", "string"), ("n", "double")], "|",
                             arity=3, header=True)
    assert rows_of(parsed.accepted, "id", "name", "n") == [(1, "a", 2.5)]
    assert rows_of(parsed.rejected, "value", "reason") == sorted(
        [("2||x", "n"), ("3|c", "field_count"), ("4|d|1e2|extra", "field_count"), (" 5|e|1", "id")])
    loose = parse_delimited(lines, [("id", "bigint"), ("name", "string")], "|", min_fields=2,
                            header=True, trim=True)
    assert rows_of(loose.accepted, "id") == [(1,), (2,), (3,), (4,), (5,)]


def test_fixed_width_layout(spark):
    lines = line_table(spark, ["AB 20200101  1.5", "CD 20200230  2.0", "EF 2020", "GH 20200102  x.5"])
    parsed = parse_fixed_width(lines, [("code", 0, 2, "string"), ("day", 3, 11, "date"),
                                       ("v", 11, 16, "double")])
    assert [(r["code"], str(r["day"]), r["v"]) for r in parsed.accepted.collect()] == [("AB", "2020-01-01", 1.5)]
    assert rows_of(parsed.rejected, "reason") == [("day",), ("short",), ("v",)]
