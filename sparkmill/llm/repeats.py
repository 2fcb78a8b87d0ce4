"""Removal of long passages that occur more than once in a corpus.

Every window of ``span`` words gets a Rabin-Karp hash.  Spark brings equal
hashes together, windows that occur twice or more go back to their documents,
and overlapping ones join into maximal intervals, which are cut out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from sparkmill.llm.exchange import SCHEMA, Entries, bucket_count, places_of, shared_keys
from sparkmill.llm.words import SPACED, Words, find_words, slices, windows

#: Bytes of text that are cut at a time; this takes about 40 times as much memory.
CUT_BYTES = 1 << 20


def _repeated_windows(rows: DataFrame, span: int) -> DataFrame:
    """``row, starts``: first words (packed 32-bit) of each row's windows that occur elsewhere.

    ``rows`` has ``row`` (a hash of the row) and ``text``.  Verdicts travel in
    packed parts, so the number of rows moved doesn't grow with the windows.
    """
    buckets = bucket_count(rows)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = find_words(batch.column("text"))
            start, key = windows(words, span)
            if not len(start):
                continue
            order = np.argsort(key, kind="stable")
            new = np.append(True, key[order][1:] != key[order][:-1])
            group = np.cumsum(new) - 1
            here = np.sort(order[np.bincount(group)[group] > 1])  # repeated in this slice: no need to ask
            asked = np.sort(order[new])
            owners = batch.column("row").to_numpy()
            yield Entries(key[asked], start[asked], owners, words.first[:-1]).rows(buckets)
            if len(here):
                # Their places travel under random keys, so that no bucket gets a hot window's every place.
                yield from _known(start[here], owners, words.first[:-1], buckets)

    def judge(bucket: pa.Table) -> pa.Table:
        known = bucket.column("bucket")[0].as_py() < 0
        row, place = places_of(bucket, None if known else shared_keys(bucket))
        order = np.lexsort((place, row.view(np.uint64)))
        row, place = row[order], place[order]
        part = ((row.view(np.uint64) >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
        ids, begin = np.unique(part, return_index=True)
        ends = [*begin[1:].tolist(), len(row)]
        return pa.table({"part": pa.array(ids, pa.int64()), **{
            name: pa.array([x[a:b].tobytes() for a, b in zip(begin.tolist(), ends)], pa.binary())
            for name, x in (("rows", row), ("starts", place))}})

    def collect(part: pa.Table) -> pa.Table:
        row, place = (np.concatenate([np.frombuffer(x.as_buffer(), kind) for x in part.column(c)])
                      for c, kind in (("rows", np.int64), ("starts", "<i4")))
        order = np.argsort(row, kind="stable")
        row, place = row[order], place[order]
        ids, begin = np.unique(row, return_index=True)
        return pa.table({"row": pa.array(ids), "starts": pa.array(
            [place[a:b].tobytes() for a, b in zip(begin.tolist(), [*begin[1:].tolist(), len(place)])], pa.binary())})

    sent = rows.mapInArrow(send, SCHEMA)
    judged = sent.groupBy("bucket").applyInArrow(judge, "part long, rows binary, starts binary")
    return judged.groupBy("part").applyInArrow(collect, "row long, starts binary")


def _known(start: np.ndarray, owners: np.ndarray, first: np.ndarray, buckets: int) -> Iterator[pa.RecordBatch]:
    batch = Entries(np.zeros(len(start), np.uint64), start, owners, first).rows(1)
    bucket = -1 - int(start.sum()) % buckets
    yield batch.set_column(0, "bucket", pa.array([bucket], pa.int64()))


def _kept(words: Words, starts: np.ndarray, span: int) -> tuple[np.ndarray, list[bytes]]:
    """Removed words per text, and what is left of each text with single blanks."""
    n = len(words.starts)
    step = np.bincount(starts, minlength=n + 1)[:n + 1] - np.bincount(starts + span, minlength=n + 1)[:n + 1]
    removed = np.cumsum(step)[:n] > 0
    total = np.concatenate([[0], np.cumsum(removed)])
    begin, end = words.starts[~removed], words.ends[~removed]
    size = end - begin + 1
    ends = np.cumsum(size)
    source = np.repeat(begin - (ends - size), size) + np.arange(ends[-1] if len(ends) else 0)
    text = words.data[np.minimum(source, max(len(words.data) - 1, 0))]
    text[ends - 1] = 0x20
    at = np.concatenate([[0], ends])[words.first - total[words.first]]
    flat = text.tobytes()
    return np.diff(total[words.first]), [flat[a:max(a, b - 1)] for a, b in zip(at[:-1].tolist(), at[1:].tolist())]


def remove_repeats(documents: DataFrame, span: int = 35) -> DataFrame:
    """Cut every passage of ``span`` or more words that also starts anywhere else.

    Adds ``n_words, n_removed, kept_text`` (the words left, joined by one
    blank) to the columns ``doc_id`` and ``text`` and any others.  Words are
    separated by ASCII white space; windows are judged on the whole input, so
    every occurrence goes, the first included, and repeated rows lose all text
    of ``span`` words or more.  Null and empty texts have no words.
    """
    others = [c for c in documents.columns if c != "text"]
    rows = documents.select(F.struct(*others).alias("others"), "text", F.xxhash64("doc_id", "text").alias("row"))
    found = _repeated_windows(rows.select("row", "text"), span)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=CUT_BYTES):
            words = find_words(batch.column("text"))
            starts = [np.frombuffer(x or b"", "<i4") + a
                      for x, a in zip(batch.column("starts").to_pylist(), words.first[:-1].tolist())]
            removed, kept = _kept(words, np.unique(np.concatenate(starts)).astype(np.int64), span)
            yield pa.RecordBatch.from_arrays(
                [batch.column("others"), batch.column("text"), pa.array(words.counts()), pa.array(removed),
                 pa.array(kept, pa.binary()).cast(pa.string())],
                ["others", "text", "n_words", "n_removed", "kept_text"])

    joined = rows.join(found, "row", "left").select("others", "text", "starts")
    kind = StructType([*joined.schema.fields[:2], StructField("n_words", LongType()),
                       StructField("n_removed", LongType()), StructField("kept_text", StringType())])
    done = joined.mapInArrow(cut, kind)
    return done.select(*(F.col("others").getField(c).alias(c) for c in others), "text", "n_words", "n_removed", "kept_text")
