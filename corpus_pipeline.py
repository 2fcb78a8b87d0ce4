"""Preparation of a training corpus, from raw documents to packed sequences.

Each stage takes the documents that the one before it left, and its result is
written before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmill.llm.decontamination import find_benchmark_text
from sparkmill.llm.languages import UNKNOWN, identify_languages
from sparkmill.llm.packing import pack_documents
from sparkmill.llm.repeats import remove_repeats
from sparkmill.llm.similar import similar_documents
from sparkmill.llm.store import saved
from sparkmill.llm.vocabulary import tokenizer_file


#: Key of each row.  Ids may be missing or repeated, so stages tell documents apart by this column.
ROW = "corpus_row"


def keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with a key of each row, written down so that every read finds the same one."""
    if ROW in docs.columns:
        return docs
    return saved(docs.withColumn(ROW, F.monotonically_increasing_id()), "keyed-documents")


def beside(docs: DataFrame) -> DataFrame:
    """``document, doc_id, text``: other columns move into one, so that no name can clash with an operator's."""
    return docs.select(F.struct(*(c for c in docs.columns if c != "text")).alias("document"), "doc_id", "text")


def restored(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The columns that :func:`beside` put away, and the text."""
    return docs.select(*(F.col("text") if c == "text" else F.col("document").getField(c).alias(c) for c in columns))


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without any language, and give each other row its key.

    Where the labels teach no language, every text gets ``und``; texts with letters stay even then.
    """
    found = identify_languages(beside(docs).drop("doc_id"), docs, whole=True)
    found = found.filter((F.col("lang_pred") != UNKNOWN) | F.col("text").rlike(r"\p{L}"))
    return restored(found, [c for c in docs.columns if c != ROW]).withColumn(ROW, F.monotonically_increasing_id())


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each class of near-duplicates; missing ids come last."""
    docs = keyed(docs)
    key = F.struct(F.when(F.col("doc_id").isNull(), 1).alias("missing"), "doc_id", ROW)
    copies = similar_documents(docs.select(key.alias("doc_id"), "text")).filter("component_id <> doc_id")
    return docs.join(copies.select(f"doc_id.{ROW}"), ROW, "left_anti").select(docs.columns)


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 35 words or more that several places share; other texts, null and empty ones too, stay as they are."""
    cut, shorter = remove_repeats(beside(docs)), F.col("n_removed") > 0
    columns = {c: F.col("document").getField(c) for c in docs.columns if c != "text"}
    columns["text"] = F.when(shorter, F.col("kept_text")).otherwise(F.col("text"))
    if "n_chars" in columns:
        columns["n_chars"] = F.when(shorter, F.length("kept_text")).otherwise(columns["n_chars"])
    return cut.select(*(columns[c].alias(c) for c in docs.columns))


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold ten words or more of a benchmark item; null and empty texts stay."""
    docs = keyed(docs)
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    hit = find_benchmark_text(docs.select(F.col(ROW).alias("doc_id"), "text"), benchmark).filter("n_hit > 0")
    return docs.join(hit.select(F.col("doc_id").alias(ROW)), ROW, "left_anti").select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places of the remaining documents in sequences of 4096 tokens; null and empty texts take one token."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each),
    ("repeated passages", without_repeats),
    ("benchmarks", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
