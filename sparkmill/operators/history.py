"""Versions of records that are delivered again and again."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkmill.operators.positions import BLOCK_BYTES


def history(records: DataFrame, key: str, fields: list[str], block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``key, version, *fields, from_file, from_pos, to_file, to_pos``: every state that a record went through.

    Records of a key follow each other by ``src_file`` and ``byte_pos``, whatever order they arrive in.  One that
    differs from the record before it starts a version, which lasts until the next one starts; ``to_file`` and
    ``to_pos`` are null for the current version.  A state that returns is a new version.

    A key may hold any share of the records: they are compared within blocks of a file, and only one row for
    each block meets in the key's own window.
    """
    block = [key, "src_file", "block"]
    inside = Window.partitionBy(*block).orderBy("byte_pos")
    across = Window.partitionBy(key).orderBy("src_file", "block")

    rows = records.select(key, F.struct(*fields).alias("state"), "src_file", "byte_pos",
                          F.floor(F.col("byte_pos") / block_bytes).alias("block"))
    last = rows.groupBy(*block).agg(F.max_by("state", "byte_pos").alias("last"))
    earlier = last.select(*block, F.lag("last").over(across).alias("earlier"))
    before = F.coalesce(F.lag("state").over(inside), F.col("earlier"))
    starts = (rows.join(earlier, block).withColumn("before", before)
              .filter(~F.col("before").eqNullSafe(F.col("state"))).drop("before", "earlier"))

    totals = starts.groupBy(*block).agg(F.count(F.lit(1)).alias("n"), F.min("byte_pos").alias("first"))
    offsets = totals.select(
        *block, F.coalesce(F.sum("n").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("offset"),
        F.lead(F.struct("src_file", F.col("first").alias("byte_pos"))).over(across).alias("later"))
    numbered = starts.join(offsets, block).select(
        key, (F.col("offset") + F.row_number().over(inside)).cast("int").alias("version"), "state", "src_file", "byte_pos",
        F.coalesce(F.lead(F.struct("src_file", "byte_pos")).over(inside), F.col("later")).alias("to"))
    return numbered.select(key, "version", "state.*", F.col("src_file").alias("from_file"), F.col("byte_pos").alias("from_pos"),
                           F.col("to.src_file").alias("to_file"), F.col("to.byte_pos").alias("to_pos"))
