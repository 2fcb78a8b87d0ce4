"""Shortest paths in undirected graphs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmill.operators.graph import NotConverged, checkpoint_root

MAX_STEPS = 10_000


def shortest_paths(vertices: DataFrame, edges: DataFrame, start: int, max_steps: int = MAX_STEPS) -> DataFrame:
    """``id, hops, via``: the fewest steps from ``start`` to every vertex it can reach, and the vertex before it.

    ``edges`` (``src, dst``) lists every edge both ways.  ``via`` is the smallest neighbour that is one step
    nearer, null for the start.  A start that is no vertex reaches nothing.

    Each round steps from the vertices found last.  Their neighbours lie at most one step nearer or farther, so new
    ones are told apart by the last two rounds alone.  Spark broadcasts the vertices of a round while they are few
    and otherwise splits the edges of hubs (adaptive skew joins).  Every round is stored, so a lost executor repeats
    one round at most.  Raises :class:`NotConverged` if vertices are left after ``max_steps``.
    """
    spark = vertices.sparkSession
    folder = f"{checkpoint_root(spark)}/paths-{uuid.uuid4().hex}"

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.schema(table.schema).parquet(f"{folder}/{name}")

    edges = stored(edges.select("src", "dst"), "edges")
    before = last = stored(vertices.filter(F.col("id") == start).select("id", F.col("id").alias("via")), "found/hops=0")
    hops = 0
    while not last.isEmpty():
        if hops == max_steps:
            raise NotConverged(f"vertices left after {max_steps} steps")
        hops += 1
        near = edges.join(last.select(F.col("id").alias("src")), "src").groupBy(F.col("dst").alias("id")).agg(F.min("src").alias("via"))
        new = near.join(last.unionByName(before).select("id"), "id", "left_anti")
        before, last = last, stored(new, f"found/hops={hops}")
    kind = vertices.schema["id"].dataType.simpleString()
    found = spark.read.schema(f"id {kind}, via {kind}, hops int").parquet(f"{folder}/found")
    return found.select("id", "hops", F.when(F.col("hops") > 0, F.col("via")).alias("via"))
