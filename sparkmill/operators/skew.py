"""Joins in which a few keys hold a large share of the rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A key is heavy when it holds more than this share of all rows, so there are fewer than ``1 / HEAVY`` such keys.
HEAVY = 1 / 256


def heavier_than_share(per_key: DataFrame, n: str = "n", share: float = HEAVY) -> Column:
    """Whether a key of ``per_key`` holds more than ``share`` of the rows that column ``n`` counts."""
    return F.col(n) > per_key.agg(F.coalesce(F.sum(n), F.lit(0)) * share).scalar()


def by_shuffle(table: DataFrame) -> DataFrame:
    """``table``, to be joined by shuffling it.

    Spark would gather a table of some megabytes on the driver and broadcast it.  Jobs of many rounds
    join such a table in every round, which adds up there.
    """
    return table.hint("merge")


def join_spread(rows: DataFrame, per_key: DataFrame, key: str, n: str = "n", share: float = HEAVY) -> DataFrame:
    """Inner join of ``rows`` with one row per key, whatever the share of a key.

    ``per_key`` has unique keys and, in column ``n``, how many of ``rows`` each one holds; ``n`` is dropped.
    Rows of heavy keys stay where they are and meet a broadcast table, which has fewer than ``1 / share``
    rows; only the others are shuffled by key.  Both tables are read more than once, so they should be stored.
    """
    heavy = per_key.filter(heavier_than_share(per_key, n, share)).drop(n)
    light = per_key.filter(~heavier_than_share(per_key, n, share)).drop(n)
    spread = rows.join(F.broadcast(heavy), key)
    rest = rows.join(F.broadcast(heavy.select(key)), key, "left_anti").join(by_shuffle(light), key)
    return spread.unionByName(rest)
