"""Toxicity of documents by a factorization machine over their terms."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmill.llm.factorization import fit, terms
from sparkmill.llm.words import slices

#: Labelled documents of each class that training reads, and the size in bytes from which only a part of a text is read.
DOCUMENTS, BYTES = 3000, 20_000


def chosen(ids: DataFrame, limit: int) -> DataFrame:
    """At most ``limit`` different rows of a table of ids, chosen by a hash of the id."""
    return ids.distinct().orderBy(F.xxhash64("doc_id", F.lit(3)), "doc_id").limit(limit)


def texts_of(documents: DataFrame, ids: DataFrame, limit: int) -> DataFrame:
    """Documents with the given ids, of which there are at most ``limit``; of long texts the first ``BYTES / 4`` characters.

    The ids go to the texts, so that only the chosen texts are moved.
    """
    part = F.when(F.octet_length("text") > BYTES, F.substring("text", 1, BYTES // 4)).otherwise(F.col("text"))
    return documents.join(F.broadcast(ids), "doc_id").withColumn("text", part).limit(limit)


def with_text(documents: DataFrame) -> DataFrame:
    """Ids of the documents that have a text."""
    return documents.filter(F.octet_length("text") > 0).select("doc_id")


def sample_by_label(documents: DataFrame, labels: DataFrame, label: str, limit: int = DOCUMENTS) -> DataFrame:
    """At most ``limit`` documents with a text of each class 0 and 1, with their label."""
    usable = labels.select("doc_id", label).join(with_text(documents), "doc_id")
    ids = chosen(usable.filter(F.col(label) == 0), limit).unionByName(chosen(usable.filter(F.col(label) == 1), limit))
    return texts_of(documents, ids, 2 * limit)


def sample_terms(sample: pa.Table, view: Callable = terms) -> tuple[np.ndarray, np.ndarray]:
    """Terms of a whole sample, a slice at a time to keep memory small."""
    keys, texts, before = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], 0
    for batch in slices(iter(sample.to_batches()), limit=1 << 20):
        key, text = view(batch.column("text"))
        keys.append(key)
        texts.append(text + before)
        before += batch.num_rows
    return np.concatenate(keys), np.concatenate(texts)


def score_toxicity(documents: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """``doc_id, score, predicted`` for every document.

    ``labels`` has ``doc_id`` and ``toxic`` (1 or 0); at most 3,000 documents of
    each class are read for training, and of texts over 20 kB the first 5,000 characters.
    ``score`` is the probability of label 1; null and empty texts get that of a text without
    known terms.  Repeated rows are scored each.
    """
    usable = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).filter("toxic in (0, 1)")
    counts = {r["toxic"]: r["count"] for r in usable.groupBy("toxic").count().collect()}
    sample = sample_by_label(documents.select("doc_id", "text"), usable, "toxic").toArrow()
    y = sample.column("toxic").to_numpy().astype(np.float64)
    machine = fit(*sample_terms(sample), y, support=4, sparsity=0.25)
    # The sample holds more toxic texts than the corpus; the bias makes up for that.
    odds = lambda toxic, other: np.log((toxic + 1) / (other + 1))
    shift = odds(counts.get(1, 0), counts.get(0, 0)) - odds(y.sum(), (1 - y).sum())
    model = documents.sparkSession.sparkContext.broadcast(machine._replace(bias=machine.bias + shift))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            row, text = model.value.select(*terms(batch.column("text")))
            score = 1 / (1 + np.exp(-np.clip(model.value.scores(row, text, batch.num_rows), -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(score)], ["doc_id", "score"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    scored = documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
