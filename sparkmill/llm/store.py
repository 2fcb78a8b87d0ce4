"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from sparkmill.operators.graph import checkpoint_root


def saved(table: DataFrame, name: str) -> DataFrame:
    """Write ``table`` to a fresh folder under ``spark.checkpoint.dir`` and read it back.

    This ends the lineage: a lost executor costs no recomputation of earlier
    steps, and a table that is read several times is computed once.
    """
    spark = table.sparkSession
    path = f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)
