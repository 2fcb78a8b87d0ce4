"""Stream sources, idempotent batch sinks and keyed result assembly."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sparkmill.sources.lines import LINE_SCHEMA
from sparkmill.sources.stored import read_stored


def read_line_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of Parquet line-table files (``src_file, byte_pos, value``) arriving in ``path``."""
    reader = spark.readStream.schema(LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def batch_writer(result_dir: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch function writing each micro-batch to ``result_dir/batch_id=<n>``.

    Overwriting the batch's own folder makes a replay after a failure
    idempotent.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{result_dir}/batch_id={batch_id}")
    return write


def start(stream: DataFrame, writer: Callable[[DataFrame, int], None], checkpoint: str,
          output_mode: str = "update", available_now: bool = True) -> StreamingQuery:
    """Start a foreachBatch query; ``available_now`` drains what has arrived and stops."""
    w = (stream.writeStream.outputMode(output_mode).foreachBatch(writer)
         .option("checkpointLocation", checkpoint))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


def _newest_compaction(spark: SparkSession, result_dir: str) -> int | None:
    snapshots = read_stored(spark, f"{result_dir}.compacted", "upto bigint")
    return None if snapshots is None else snapshots.agg(F.max("upto")).first()[0]


def latest_by_key(spark: SparkSession, result_dir: str, keys: list[str], schema: str) -> DataFrame:
    """Current value of every key: the row from the highest ``batch_id``.

    Update-mode aggregations emit a key's full new value whenever it
    changes, so the latest row per key is the result.  When a compacted
    snapshot exists (see :func:`compact`), only it and the batches after it
    are read.  The choice is a ``max_by`` aggregation with map-side reduction.
    """
    rows = read_stored(spark, result_dir, f"{schema}, batch_id bigint")
    if rows is None:
        return spark.createDataFrame([], schema)
    upto = _newest_compaction(spark, result_dir)
    if upto is not None:
        snapshot = (spark.read.schema(schema).parquet(f"{result_dir}.compacted/upto={upto}")
                    .withColumn("batch_id", F.lit(upto).cast("bigint")))
        rows = snapshot.unionByName(rows.filter(F.col("batch_id") > upto))
    values = [c for c in rows.columns if c not in keys and c != "batch_id"]
    best = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("v"))
    return best.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


def compact(spark: SparkSession, result_dir: str, keys: list[str], schema: str) -> int | None:
    """Write the current result as ``<result_dir>.compacted/upto=<n>``.

    ``n`` is the newest batch folded in; later reads start from this
    snapshot and skip the batch folders up to it, so reads stay cheap as a
    stream runs for long.  Nothing is deleted.  Returns ``n`` (None when no
    batch has been written yet).
    """
    rows = read_stored(spark, result_dir, f"{schema}, batch_id bigint")
    upto = None if rows is None else rows.agg(F.max("batch_id")).first()[0]
    if upto is None:
        return None
    current = latest_by_key(spark, result_dir, keys, schema)
    current.write.mode("overwrite").parquet(f"{result_dir}.compacted/upto={int(upto)}")
    return int(upto)
