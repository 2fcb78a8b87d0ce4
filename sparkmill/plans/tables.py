"""Locating input tables under a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkmill.sources.lines import read_line_table


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` stored as ``<root>/<name>.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from ``root``."""
    return spark.read.parquet(table_path(root, name))


def load_lines(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the line table ``name`` (``src_file, byte_pos, value``) from ``root``."""
    return read_line_table(spark, table_path(root, name))
