"""The corpus operators applied to the tables of a data folder.

Each report is a function of ``(spark, root)`` over ``<root>/<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmill.llm.decontamination import find_benchmark_text
from sparkmill.llm.languages import identify_languages
from sparkmill.llm.minhash import near_duplicate_classes
from sparkmill.llm.negatives import mine_negatives
from sparkmill.llm.packing import pack_documents
from sparkmill.llm.quality import score_quality
from sparkmill.llm.repeats import remove_repeats
from sparkmill.llm.similar import similar_documents
from sparkmill.llm.token_counts import token_counts
from sparkmill.llm.toxicity import score_toxicity
from sparkmill.llm.vocabulary import tokenizer_file
from sparkmill.llm.vectors import nearest


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every document, and whether it exceeds a context of 1024."""
    return token_counts(_table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in training sequences of 4096 tokens."""
    return pack_documents(_table(spark, root, "documents"), tokenizer_file("word_bpe_49k.json"))


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document that repeat ten words or more of a benchmark item."""
    found = find_benchmark_text(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the passages of 35 words or more that repeat in the corpus."""
    cut = remove_repeats(_table(spark, root, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document's class of near-duplicates, named by its smallest id."""
    return similar_documents(_table(spark, root, "documents").select("doc_id", "text"))


def near_duplicates_by_minhash(spark: SparkSession, root: str) -> DataFrame:
    """Every document's class of near-duplicates in runs of two words, and the document to keep of each."""
    return near_duplicate_classes(_table(spark, root, "documents"))


def _remainder(divisor: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from four fifths of the labelled ones."""
    documents = _table(spark, root, "documents")
    found = identify_languages(documents, documents.filter(_remainder(5) != 0))
    return found.select("doc_id", (_remainder(5) == 0).alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labelled ones."""
    documents = _table(spark, root, "documents").select("doc_id", "text")
    labels = _table(spark, root, "labels").select("doc_id", "toxic").filter(_remainder(4) != 2)
    found = score_toxicity(documents, labels)
    return found.select("doc_id", (_remainder(4) == 2).alias("held_out"), "score", "predicted")


def in_steps(embeddings: DataFrame) -> DataFrame:
    """Complete and finite embeddings as integer ``vector``, in steps of 1/256."""
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return embeddings.filter(F.col("vec_id").isNotNull() & finite).withColumn("vector", scaled)


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five best inner products of every fiftieth vector."""
    vectors = in_steps(_table(spark, root, "embeddings")).select("vec_id", "vector")
    return nearest(vectors, vectors.filter("vec_id % 50 = 0"))


def hard_negatives(embeddings: DataFrame) -> DataFrame:
    """Negatives close to the positives of every hundredth vector."""
    vectors = in_steps(embeddings).filter("label is not null").select("vec_id", "label", "vector")
    return mine_negatives(vectors, vectors.filter("vec_id % 100 = 0"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document from its text, and its source, language and length."""
    documents = _table(spark, root, "documents")
    labels = _table(spark, root, "labels").select("doc_id", "quality")
    facts = [F.col("source"), F.col("lang"), F.floor(2 * F.log2(F.col("n_chars") + 1)).cast("string")]
    return score_quality(documents, labels, facts)
