"""Delivered files: which feed each belongs to, and a store that keeps their lines up to date.

The store adds to line tables that stay as they are.  Each load writes the
lines of new and changed files only, and then lists these files.  A file's
lines are those of the last load that lists it, or else those of the original
table, so a load that was stopped leaves no trace and a file is never half
replaced.

Layout of a store: ``lines/load=<n>/feed=<table>`` (``src_file, byte_pos,
value``), ``files/load=<n>`` (``src_file, feed``), ``delivered/load=<n>`` (the same
for all files delivered) and ``unknown/load=<n>`` (files of no known feed).  Loads into one store must not run at the same time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmill.operators.states import in_states
from sparkmill.sources.lines import LINE_SCHEMA, lines_of_files
from sparkmill.sources.stored import read_stored

#: Line table of each landing folder.
FEEDS = {
    "corpus": "doc_lines", "daily": "station_days", "annual": "year_readings", "patents": "inventor_lines",
    "payroll": "salary_lines", "exports": "patient_csv", "listens": "listen_log", "cdr": "call_log",
    "graph": "adjacency_lines",
}


def feed_of(src_file: Column) -> Column:
    """Line table of a delivered file by the first folder of its path; null for other folders."""
    folder = F.substring_index(src_file, "/", 1)
    return F.create_map(*(F.lit(x) for pair in FEEDS.items() for x in pair))[F.when(src_file.contains("/"), folder)]


def _listed(spark: SparkSession, store: str) -> DataFrame | None:
    """``src_file, feed, load``: the last load of every file; None before the first load."""
    files = read_stored(spark, f"{store}/files", "src_file string, feed string, load int")
    if files is None:
        return None
    return files.groupBy("src_file", "feed").agg(F.max("load").alias("load"))


def current_lines(spark: SparkSession, original: DataFrame, feed: str, store: str) -> DataFrame:
    """The lines of a feed after all finished loads; ``original`` is its table before the first one."""
    listed, names = _listed(spark, store), LINE_SCHEMA.fieldNames()
    if listed is None:
        return original.select(names)
    own = listed.filter(F.col("feed") == feed).drop("feed")
    return (original.select(names).join(own, "src_file", "left_anti")
            .unionByName(_loaded_lines(spark, own, feed, store).select(names)))


def lines_of_both_states(spark: SparkSession, original: DataFrame, feed: str, store: str) -> DataFrame:
    """The lines of a feed before and after all finished loads, in one table with the column ``states``.

    Lines of files that no load replaced are in it once, for both states.
    """
    listed, names, always, never = _listed(spark, store), LINE_SCHEMA.fieldNames(), F.lit(True), F.lit(False)
    if listed is None:
        return original.select(*names, in_states(always, always))
    own = listed.filter(F.col("feed") == feed).drop("feed")
    before = original.select(names).join(own.select("src_file", F.lit(True).alias("_replaced")), "src_file", "left")
    return (before.select(*names, in_states(always, F.col("_replaced").isNull()))
            .unionByName(_loaded_lines(spark, own, feed, store).select(*names, in_states(never, always))))


def _loaded_lines(spark: SparkSession, own: DataFrame, feed: str, store: str) -> DataFrame:
    """The lines of the files in ``own``, each file's from the load named there."""
    loaded = spark.read.schema("src_file string, byte_pos long, value string, load int, feed string").parquet(f"{store}/lines")
    return loaded.filter(F.col("feed") == feed).join(own, ["src_file", "load"], "left_semi")


def compare_deliveries(files: DataFrame, delivered: DataFrame, current: DataFrame) -> DataFrame:
    """``src_file, feed, lines_before, lines_after, lines_kept, state`` of every file.

    ``files`` has ``src_file, feed``; ``delivered`` and ``current`` are line tables with ``feed``.  Kept
    lines are equal in place and text.  Lines are counted by place first, so a huge file is spread over tasks.
    """
    known = current.join(files, ["src_file", "feed"], "left_semi")
    both = (known.select("src_file", "feed", "byte_pos", "value", F.lit(1).alias("before"), F.lit(0).alias("after"))
            .unionByName(delivered.select("src_file", "feed", "byte_pos", "value", F.lit(0).alias("before"), F.lit(1).alias("after"))))
    per_line = both.groupBy("src_file", "feed", "byte_pos", "value").agg(F.sum("before").alias("before"), F.sum("after").alias("after"))
    per_file = per_line.groupBy("src_file", "feed").agg(
        F.sum("before").alias("lines_before"), F.sum("after").alias("lines_after"),
        F.sum(F.least("before", "after")).alias("lines_kept"))
    counts = ["lines_before", "lines_after", "lines_kept"]
    same = (F.col("lines_before") == F.col("lines_after")) & (F.col("lines_after") == F.col("lines_kept"))
    state = F.when(same, "same").when(F.col("lines_before") == 0, "new").otherwise("changed")
    return (files.select("src_file", "feed").join(per_file, ["src_file", "feed"], "left")
            .select("src_file", "feed", *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts))
            .withColumn("state", state))


def load_files(files: DataFrame, originals: dict[str, DataFrame], store: str) -> DataFrame:
    """Bring a store up to date with delivered files, and report what each one changed.

    ``files`` has ``src_file, content``, one row per file; ``originals`` holds the line table of every feed.
    Files of unknown folders are set aside in the store and give no row.  Loading the same files again
    changes nothing and reports all of them as ``same``.
    """
    spark = files.sparkSession
    listed = _listed(spark, store)
    load = 1 + ((listed.agg(F.max("load")).first()[0] or 0) if listed is not None else 0)
    tagged = files.withColumn("feed", feed_of(F.col("src_file")))
    # The names alone are a small table, so that Spark need not shuffle the lines of all feeds to pick those of these files.
    tagged.filter("feed is not null").select("src_file", "feed").write.mode("overwrite").parquet(f"{store}/delivered/load={load}")
    known = spark.read.parquet(f"{store}/delivered/load={load}")
    delivered = lines_of_files(tagged.filter("feed is not null")).withColumn("feed", feed_of(F.col("src_file")))
    current = None
    for feed, table in originals.items():
        own = current_lines(spark, table, feed, store).withColumn("feed", F.lit(feed))
        current = own if current is None else current.unionByName(own)
    # The report is written first: it compares with the state that the load is about to replace.
    compare_deliveries(known, delivered, current).write.mode("overwrite").parquet(f"{store}/reports/load={load}")
    report = spark.read.parquet(f"{store}/reports/load={load}")
    tagged.filter("feed is null").drop("feed").write.mode("overwrite").parquet(f"{store}/unknown/load={load}")
    fresh = report.filter("state <> 'same'").select("src_file", "feed")
    if not fresh.isEmpty():
        (delivered.join(fresh, ["src_file", "feed"], "left_semi").write.mode("overwrite").partitionBy("feed")
         .parquet(f"{store}/lines/load={load}"))
        # One small file, moved into place at once, makes the load count.
        fresh.coalesce(1).write.mode("overwrite").parquet(f"{store}/files/load={load}")
    return report
