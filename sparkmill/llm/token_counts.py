"""Token counts of documents under a byte-level tokenizer."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmill.llm.vocabulary import spaced_letters, vocabulary
from sparkmill.llm.words import slices, text_bytes


def count_tokens(texts: pa.Array, tokenizer: str) -> np.ndarray:
    """Number of tokens of each text; null and empty texts have none."""
    known = vocabulary(tokenizer, spaced_letters)
    rows, first = known.encode(texts)
    total = np.concatenate([[0], np.cumsum(known.length[rows])])
    return np.diff(total[first])


def token_counts(documents: DataFrame, tokenizer: str, limit: int = 1024) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every document.

    ``tokenizer`` is the path of a byte-level tokenizer file that executors can
    read.  Whole texts are counted, without added special tokens.  Texts are
    taken in batches of equal bytes and cut at safe borders; only lengths
    return.  Null texts count as empty, repeated rows are counted each, and an
    empty table gives an empty result.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = batch.column("text")
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(text_bytes(texts)[1])), pa.array(count_tokens(texts, tokenizer))],
                ["doc_id", "n_bytes", "n_tokens"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    counted = documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
