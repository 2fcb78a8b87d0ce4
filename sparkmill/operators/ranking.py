"""Top-k per group without sending a whole group to one task.

A plain ``row_number() over (partition by g order by ...)`` puts every row
of a group in one task.  Here rows are first ranked inside
``(group, bucket)`` slices, where the bucket is a hash of a column that
spreads the group; only each slice's best ``k`` rows survive, and the final
ranking runs over at most ``k * buckets`` rows per group.  The result equals
the plain ranking because every row of the true top ``k`` is in the top
``k`` of its slice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int,
                    spread: str, buckets: int = 64, rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..k per ``group`` by ``order`` (which must be a total order).

    ``spread`` names a column that varies within a group (for example the
    ranked item); it decides the slice a row is ranked in first.
    """
    bucket = F.pmod(F.xxhash64(F.col(spread)), F.lit(buckets))
    sliced = df.withColumn("_bucket", bucket)
    first = Window.partitionBy(*group, "_bucket").orderBy(*order)
    pruned = (sliced.withColumn("_r", F.row_number().over(first))
              .filter(F.col("_r") <= k).drop("_r", "_bucket"))
    final = Window.partitionBy(*group).orderBy(*order)
    return (pruned.withColumn(rank_col, F.row_number().over(final))
            .filter(F.col(rank_col) <= k))


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """Global top ``k`` with a 1-based rank.

    ``orderBy(...).limit(k)`` plans as a per-partition partial top-k followed
    by a merge of ``k`` rows per partition, so nothing large meets in one task.
    """
    best = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return best.withColumn(rank_col, F.row_number().over(w))
