"""Figures of a table before and after a change, found in one pass.

A table may have a column ``states`` with two booleans, ``before`` and ``after``: whether a row belongs to the
table as it was, and as it is now.  Most rows belong to both, and are then read, parsed and grouped only once.
Readers of lines pass the column on.  A report over such a table has a struct ``before, after`` in place of each
figure, null where that state lacks the row.  Tables without the column give plain figures.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

STATES = ("before", "after")


def marks(table: DataFrame) -> list[str]:
    """The column ``states``, if the table has it."""
    return [name for name in table.columns if name == "states"]


def in_states(before: Column, after: Column) -> Column:
    """The column ``states``."""
    return F.struct(before.alias("before"), after.alias("after")).alias("states")


def summarize(rows: DataFrame, keys: list[str], measure: Callable[[Callable[[Column], Column]], Column], name: str) -> DataFrame:
    """``keys..., name``: a figure of every group.

    ``measure`` builds the aggregate.  It gets a function that it has to apply to each column it reads, which
    hides the rows of other states as nulls.
    """
    if not marks(rows):
        return rows.groupBy(*keys).agg(measure(lambda c: c).alias(name))
    figures = []
    for state in STATES:
        own = lambda c, state=state: F.when(F.col(f"states.{state}"), c)
        figures.append(F.when(F.count(own(F.lit(1))) > 0, measure(own)).alias(state))
    return rows.groupBy(*keys).agg(F.struct(*figures).alias(name))


def distinct_rows(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Every combination of ``columns`` once, in all states in which it occurs."""
    if not marks(rows):
        return rows.select(*columns).distinct()
    return rows.groupBy(*columns).agg(in_states(*(F.max(f"states.{state}") for state in STATES)))


def figures_where(table: DataFrame, name: str, condition: Callable[[Column], Column]) -> DataFrame:
    """Rows whose figure ``name`` meets a condition; in tables of two states, figures that don't are null."""
    if not isinstance(table.schema[name].dataType, T.StructType):
        return table.filter(condition(F.col(name)))
    figures = [F.when(condition(F.col(f"{name}.{state}")), F.col(f"{name}.{state}")).alias(state) for state in STATES]
    return table.withColumn(name, F.struct(*figures)).filter(" or ".join(f"{name}.{state} is not null" for state in STATES))
