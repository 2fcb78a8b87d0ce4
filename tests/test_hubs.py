"""Keys and vertices that hold a large share of the rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from sparkmill.operators import graph
from sparkmill.operators.skew import join_spread
from tests.conftest import rows_of


def components(edges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Union-find over all edges."""
    parent = {v: v for pair in edges for v in pair}

    def root(v: int) -> int:
        while parent[v] != v:
            parent[v] = v = parent[parent[v]]
        return v

    for a, b in edges:
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    return sorted((v, root(v)) for v in parent)


@pytest.mark.parametrize("hub", [0, 500, 10_000])
def test_components_with_a_hub(spark, monkeypatch, hub):
    monkeypatch.setattr(graph, "SPLIT_EDGES", 0)
    rng = random.Random(hub)
    pairs = [(hub, v) for v in range(1, 2000, 3)] + [(v, v + 1) for v in range(3000, 3060)]
    pairs += [tuple(rng.sample(range(2000, 3000), 2)) for _ in range(400)]
    edges = spark.createDataFrame(pairs, "src long, dst long")
    ids = edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    assert rows_of(graph.connected_components(ids, edges)) == components(pairs)


def test_rows_of_a_heavy_key_stay_spread(spark):
    """Half of the rows share a key; after the join they still lie in as many partitions as before."""
    rows = spark.range(20_000, numPartitions=8).select(F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id")).alias("k"), "id")
    per_key = rows.groupBy("k").agg(F.count("*").alias("n")).withColumn("name", F.concat(F.lit("k"), "k"))
    joined = join_spread(rows, per_key, "k")
    assert joined.count() == 20_000 and joined.filter("name <> concat('k', k)").count() == 0
    hot = joined.filter("k = 0").groupBy(F.spark_partition_id()).count().collect()
    assert len(hot) >= 8 and max(r["count"] for r in hot) <= 1250


def test_labels_spread_from_a_hub(spark):
    pairs = [(1, v) for v in range(2, 1500)]
    edges = spark.createDataFrame(pairs + [(b, a) for a, b in pairs], "src long, dst long")
    state = edges.select(F.col("src").alias("id")).distinct().select("id", F.col("id").alias("component"), F.lit(True).alias("active"))
    found = rows_of(graph.propagate_labels(state, edges))
    assert found == [(1, 1, False)] + [(v, 1, True) for v in range(2, 1500)]


def test_a_half_written_round_is_not_resumed(spark, scratch):
    pairs = [(v, v + 1) for v in range(60)]
    edges = spark.createDataFrame(pairs, "src long, dst long")
    ids = edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    with pytest.raises(graph.NotConverged):
        graph.connected_components(ids, edges, scratch, max_rounds=1)
    # As if the second round had stopped while its files were moved into place.
    spark.createDataFrame([(5, 4)], "hi long, lo long").write.parquet(f"{scratch}/{graph._fingerprint(edges)}/rounds/round=2")
    assert rows_of(graph.connected_components(ids, edges, scratch)) == [(v, 0) for v in range(61)]


def test_rounds_of_components_broadcast_nothing(spark, capsys):
    edges = spark.createDataFrame([(3, 1), (3, 2), (4, 3)], "hi long, lo long")
    for step in (graph._large_star, graph._small_star):
        step(edges, None).explain()
        assert "Broadcast" not in capsys.readouterr().out


@pytest.mark.parametrize("step, scans", [(graph._large_star, 2), (graph._small_star, 1)])
def test_a_round_of_components_reads_the_edges_seldom(spark, scratch, step, scans):
    spark.createDataFrame([(3, 1), (3, 2), (4, 3)], "hi long, lo long").write.parquet(f"{scratch}/edges")
    found = step(spark.read.parquet(f"{scratch}/edges"), None)
    found.collect()
    plan = found._jdf.queryExecution().executedPlan().toString().partition("Initial Plan")[0]
    assert plan.count("FileScan parquet") == scans


def test_small_star_links_to_the_least_neighbour(spark):
    edges = spark.createDataFrame([(5, 1), (5, 2), (5, 4), (4, 2), (9, 8), (9, 8)], "hi long, lo long")
    for store in (None, f"{graph.checkpoint_root(spark)}/small-star-test"):
        assert rows_of(graph._small_star(edges, store), "hi", "lo") == [(2, 1), (4, 1), (4, 2), (5, 1), (9, 8)]


def test_components_keep_lone_vertices_and_repeated_or_missing_ends(spark):
    edges = spark.createDataFrame([(1, 2), (2, 1), (1, 2), (3, 3), (None, 4), (5, None)], "src long, dst long")
    ids = spark.createDataFrame([(v,) for v in range(1, 6)], "id long")
    assert rows_of(graph.connected_components(ids, edges)) == [(1, 1), (2, 1), (3, 3), (4, 4), (5, 5)]
    assert graph._unsettled(spark.createDataFrame([], "hi long, lo long")) == (0, 0)
