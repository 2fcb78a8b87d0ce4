"""Writers for report files and guards around output folders.

Reports are written as headerless text lines, sorted by key when asked:
``orderBy`` range-partitions the rows, so part files read in name order are
globally sorted and no single task sorts everything.
"""

from __future__ import annotations

import os
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


class OutputPathError(ValueError):
    """Raised when an output folder would overlap its input."""


def _normal(path: str) -> str:
    parsed = urlparse(path)
    if parsed.scheme in ("", "file"):
        return os.path.abspath(parsed.path if parsed.scheme else path).rstrip("/")
    return path.rstrip("/")


def check_paths(spark: SparkSession, input_path: str, output_path: str, fmt: str = "parquet") -> None:
    """Fail unless the input exists and the output neither lies in it nor holds it.

    Runs before anything is written, so a rerun with a missing input never
    replaces the previous output.
    """
    inp, out = _normal(input_path), _normal(output_path)
    if out == inp or out.startswith(inp + "/") or inp.startswith(out + "/"):
        raise OutputPathError(f"output {output_path!r} overlaps input {input_path!r}")
    reader = spark.read.format(fmt)
    reader.load(input_path).schema  # raises when the input does not exist


def _text(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit(""))


def write_key_value(df: DataFrame, path: str, key: str, value: str | Column, sort: bool = True) -> None:
    """Headerless ``key<TAB>value`` lines, ascending by ``key`` when ``sort``."""
    v = F.col(value) if isinstance(value, str) else value
    rows = df.orderBy(key) if sort else df
    rows.select(F.concat_ws("\t", _text(F.col(key)), _text(v)).alias("value")).write.mode(
        "overwrite").text(path)


def write_lines(df: DataFrame, path: str, columns: list[str | Column], sep: str = ",",
                sort_by: list[str] | None = None) -> None:
    """Headerless lines of the given columns joined by ``sep`` (NULL as empty)."""
    rows = df.orderBy(*sort_by) if sort_by else df
    cols = [_text(F.col(c) if isinstance(c, str) else c) for c in columns]
    rows.select(F.concat_ws(sep, *cols).alias("value")).write.mode("overwrite").text(path)


def write_table(df: DataFrame, path: str) -> None:
    """Replace the Parquet table at ``path``."""
    df.write.mode("overwrite").parquet(path)
