"""Running positions within groups that may be arbitrarily large.

A window ``partitionBy(file).orderBy(pos)`` sends a whole group to one task,
which stalls when one file holds a large share of the data.  Instead each
group is cut into blocks by a deterministic block key that is ordered the
same way as the rows (for example the byte offset divided by a block size).
Running values are computed inside ``(group, block)``, a small table of
per-block totals gives every block its starting offset, and one join adds it
back.  Only the block totals meet per group, and they are few.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows of one group whose byte offsets fall in the same 64 MiB span form a block.
BLOCK_BYTES = 64 * 1024 * 1024


def running_before(df: DataFrame, group: list[str], block: Column, order: list[str],
                   measure: Column, out: str) -> DataFrame:
    """Add ``out``: the sum of ``measure`` over rows of the same ``group`` that
    come strictly before this row in ``order``.

    ``block`` must be non-decreasing along ``order`` within a group.  A
    ``measure`` of ``F.lit(1)`` gives a zero-based row number.
    """
    blocked = df.withColumn("_m", measure.cast("bigint")).withColumn("_blk", block)
    local = Window.partitionBy(*group, "_blk").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, -1)
    blocked = blocked.withColumn("_local", F.coalesce(F.sum("_m").over(local), F.lit(0)))
    totals = blocked.groupBy(*group, "_blk").agg(F.sum("_m").alias("_total"))
    prior = Window.partitionBy(*group).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*group, "_blk",
                            F.coalesce(F.sum("_total").over(prior), F.lit(0)).alias("_offset"))
    return (blocked.join(offsets, [*group, "_blk"])
            .withColumn(out, (F.col("_offset") + F.col("_local")).cast("bigint"))
            .drop("_m", "_blk", "_local", "_offset"))
