"""Connected components kept current as adjacency files arrive.

Every micro-batch merges its new edges into the label table of the previous
batch.  Only components touched by the batch take part in the merge: each
new edge is mapped to the components of its endpoints, components are
joined by running :func:`sparkmill.operators.graph.connected_components` on
that small component graph, and the old labels are relabelled through the
resulting map.  Label tables are versioned by batch id, so a replayed batch
rebuilds the same version from the same predecessor.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sparkmill.operators.graph import adjacency_edges, connected_components, vertex_ids
from sparkmill.operators.skew import by_shuffle
from sparkmill.sources.records import parse_adjacency
from sparkmill.sources.stored import read_stored
from sparkmill.streaming.common import start


def _version_before(spark: SparkSession, labels_dir: str, batch_id: int) -> DataFrame | None:
    versions = read_stored(spark, labels_dir, "id bigint, component bigint, batch_id bigint")
    if versions is None:
        return None
    last = versions.filter(F.col("batch_id") < batch_id).agg(F.max("batch_id")).first()[0]
    if last is None:
        return None
    return versions.filter(F.col("batch_id") == last).select("id", "component")


def merge_components(labels: DataFrame | None, accepted: DataFrame) -> DataFrame:
    """``id, component`` after adding parsed adjacency lines to ``labels``."""
    edges = adjacency_edges(accepted)
    ids = vertex_ids(accepted)
    if labels is None:
        return connected_components(ids, edges)
    mapped = (ids.join(by_shuffle(labels), "id", "left")
              .select("id", F.coalesce("component", "id").alias("c")))
    src = mapped.select(F.col("id").alias("src"), F.col("c").alias("cs"))
    dst = mapped.select(F.col("id").alias("dst"), F.col("c").alias("cd"))
    component_edges = (edges.join(by_shuffle(src), "src").join(by_shuffle(dst), "dst")
                       .select(F.col("cs").alias("src"), F.col("cd").alias("dst"))
                       .filter(F.col("src") != F.col("dst")).distinct())
    component_ids = mapped.select(F.col("c").alias("id")).distinct()
    roots = connected_components(component_ids, component_edges).select(
        F.col("id").alias("component"), F.col("component").alias("root"))
    fresh = mapped.join(by_shuffle(labels), "id", "left_anti").select("id", F.col("c").alias("component"))
    everyone = labels.unionByName(fresh)
    return (everyone.join(by_shuffle(roots), "component", "left")
            .select("id", F.coalesce("root", "component").alias("component")))


def components_writer(labels_dir: str, quarantine_dir: str | None = None) -> Callable[[DataFrame, int], None]:
    """foreachBatch function merging a batch of lines into the next label version."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        parsed = parse_adjacency(batch)
        if quarantine_dir:
            parsed.rejected.write.mode("overwrite").parquet(f"{quarantine_dir}/batch_id={batch_id}")
        previous = _version_before(spark, labels_dir, batch_id)
        merged = merge_components(previous, parsed.accepted)
        merged.write.mode("overwrite").parquet(f"{labels_dir}/batch_id={batch_id}")
    return merge


def start_incremental_components(lines: DataFrame, labels_dir: str, checkpoint: str,
                                 quarantine_dir: str | None = None,
                                 available_now: bool = True) -> StreamingQuery:
    """Keep ``id, component`` current as adjacency-list files arrive."""
    return start(lines, components_writer(labels_dir, quarantine_dir), checkpoint,
                 output_mode="append", available_now=available_now)


def read_components(spark: SparkSession, labels_dir: str) -> DataFrame:
    """The newest label table."""
    versions = spark.read.parquet(labels_dir)
    last = versions.agg(F.max("batch_id")).first()[0]
    return versions.filter(F.col("batch_id") == last).select("id", "component")
