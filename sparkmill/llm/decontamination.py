"""Search for benchmark passages in documents by winnowed fingerprints.

Of each window of words, the least hash of its five-word grams is kept
(Schleimer, Wilkerson and Aiken, "Winnowing", SIGMOD 2003).  Equal windows
have equal fingerprints, so every shared window is found; windows whose
fingerprints meet are compared as a whole, and matches that overlap join into
one hit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkmill.llm.membership import key_filter, may_hold
from sparkmill.llm.store import saved
from sparkmill.llm.words import ALPHANUMERIC, Words, find_words, slices, windows

GRAM = 5


def _fingerprints(words: Words, span: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, fingerprint and full hash of each window of ``span`` words."""
    start, full = windows(words, span)
    if span <= GRAM:
        return start, full, full
    at, gram = windows(words, GRAM)
    place = np.searchsorted(at, start)
    least = gram[place]
    for i in range(1, span - GRAM + 1):
        np.minimum(least, gram[place + i], out=least)
    return start, least, full


def benchmark_windows(benchmark: DataFrame, span: int) -> DataFrame:
    """``item_id, n, fingerprint, full`` for each window of the items.

    Items shorter than ``span`` are one window of ``n`` words; items without
    id or words have none.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = find_words(batch.column("text"), ALPHANUMERIC, lower=True)
            counts = words.counts()
            for n in np.unique(np.minimum(counts[counts > 0], span)).tolist():
                start, least, full = _fingerprints(words, n)
                item = np.searchsorted(words.first, start, "right") - 1
                own = np.minimum(counts[item], span) == n
                yield pa.RecordBatch.from_arrays(
                    [batch.column("item_id").take(pa.array(item[own])), pa.array(np.full(own.sum(), n, np.int32)),
                     pa.array(least[own].view(np.int64)), pa.array(full[own].view(np.int64))],
                    ["item_id", "n", "fingerprint", "full"])

    items = benchmark.select(F.col("item_id").cast("string"), "text").filter("item_id is not null")
    return items.mapInArrow(run, "item_id string, n int, fingerprint long, full long").distinct()


def find_benchmark_text(documents: DataFrame, benchmark: DataFrame, span: int = 10) -> DataFrame:
    """How far each document holds passages of benchmark items.

    Words are runs of ASCII letters, digits and characters beyond ASCII, with
    A-Z in lower case.  Returns ``doc_id, n_words, n_hit`` (words inside any
    occurrence of an item's window of ``span`` words) and ``items`` (sorted
    ids, as text, of items with occurring windows), one row per document.
    Null and empty texts have no words; repeated rows are judged each; without
    benchmark items nothing is hit.
    """
    known = saved(benchmark_windows(benchmark, span), "benchmark-windows")
    lengths = sorted(r["n"] for r in known.select("n").distinct().collect())  # at most `span` values
    spark = documents.sparkSession
    bits = spark.sparkContext.broadcast(key_filter(known.select("fingerprint")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = find_words(batch.column("text"), ALPHANUMERIC, lower=True)
            found = []
            for n in lengths:
                start, least, full = _fingerprints(words, n)
                hit = may_hold(bits.value, least)
                found.append((start[hit], np.full(hit.sum(), n), least[hit].view(np.int64), full[hit].view(np.int64)))
            start, n, least, full = (np.concatenate(x) for x in zip(*found)) if found else [np.zeros(0, np.int64)] * 4
            order = np.argsort(start, kind="stable")
            start, n, least, full = start[order], n[order], least[order], full[order]
            hits = pa.StructArray.from_arrays(
                [pa.array(start, pa.int64()), pa.array(n, pa.int32()), pa.array(least), pa.array(full)],
                ["start", "n", "fingerprint", "full"])
            offsets = pa.array(np.searchsorted(start, words.first), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(words.counts()), pa.ListArray.from_arrays(offsets, hits)],
                ["doc_id", "n_words", "hits"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    scanned = saved(documents.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n_words long, hits array<struct<start: long, n: int, fingerprint: long, full: long>>")
        .withColumn("row", F.monotonically_increasing_id()), "document-hits")

    window = ["n", "fingerprint", "full"]
    hits = scanned.select("row", F.inline("hits")).join(known.select(*window).distinct(), window, "left_semi")
    before = F.max(F.col("start") + F.col("n")).over(
        Window.partitionBy("row").orderBy("start", "n").rowsBetween(Window.unboundedPreceding, -1))
    end = F.col("start") + F.col("n")
    covered = (hits.withColumn("new", F.greatest(F.lit(0), end - F.greatest("start", F.coalesce(before, F.lit(0)))))
               .groupBy("row").agg(F.sum("new").alias("n_hit")))
    items = (hits.select("row", *window).distinct().join(known, window).select("row", "item_id").distinct()
             .groupBy("row").agg(F.sort_array(F.collect_list("item_id")).alias("items")))
    none = F.array().cast("array<string>")
    return (scanned.select("row", "doc_id", "n_words").join(covered, "row", "left").join(items, "row", "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce("items", none).alias("items")))
