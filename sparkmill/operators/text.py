"""Word statistics over lines of free text.

Tokens are maximal runs of characters other than space, tab, line feed,
carriage return and form feed, taken exactly as written.  Counting jobs
aggregate with Spark's partial (map-side) aggregation, so a hot word is
combined inside each task before the shuffle and no group reaches a reducer
as raw occurrences.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmill.functions.text import code_points, has_token, normalize_word, parent_folder, tokens
from sparkmill.operators.graph import checkpoint_root
from sparkmill.operators.ranking import top_k_per_group
from sparkmill.operators.states import marks, summarize

# Share of all token occurrences above which a word is a heavy hitter.
HEAVY_HITTER_SHARE = 0.001


def explode_tokens(df: DataFrame, text: str = "value", keep: list[str] | None = None) -> DataFrame:
    """One row per token occurrence (column ``word``); blank text gives none."""
    return df.select(*(keep or []), F.explode(tokens(text)).alias("word"))


def token_occurrences(lines: DataFrame) -> DataFrame:
    """``src_file, byte_pos, token_no, word`` for every token of every line."""
    return lines.select("src_file", "byte_pos",
                        F.posexplode(tokens("value")).alias("_pos", "word")).select(
        "src_file", "byte_pos", (F.col("_pos") + 1).cast("int").alias("token_no"), "word")


def word_count(df: DataFrame, text: str = "value") -> DataFrame:
    """``word, n``: occurrences of every distinct token."""
    return summarize(explode_tokens(df, text, marks(df)), ["word"], lambda own: F.count(own(F.lit(1))), "n")


def word_length_histogram(df: DataFrame, text: str = "value") -> DataFrame:
    """``word_length, n``: token occurrences per length in code points."""
    lengths = explode_tokens(df, text, marks(df)).select(code_points("word").cast("int").alias("word_length"), *marks(df))
    return summarize(lengths, ["word_length"], lambda own: F.count(own(F.lit(1))), "n")


def grouped_word_count(df: DataFrame, group: str, text: str) -> DataFrame:
    """``group, word, n``: occurrences per group value (a NULL group is its own)."""
    return (explode_tokens(df, text, keep=[group])
            .groupBy(group, "word").agg(F.count(F.lit(1)).alias("n")))


def normalize_counts(counts: DataFrame, keys: list[str]) -> DataFrame:
    """Re-key raw-token counts (``keys..., word, n``) by the normalised word.

    Normalisation runs once per distinct raw token of each key, not once per
    occurrence; tokens that normalise to nothing are dropped.
    """
    return (counts.withColumn("word", normalize_word(F.col("word")))
            .filter(F.col("word") != "")
            .groupBy(*keys, "word").agg(F.sum("n").cast("bigint").alias("n")))


def normalized_word_count(lines: DataFrame) -> DataFrame:
    """``word, n`` after NFC, lower-casing and trimming edge punctuation."""
    return normalize_counts(word_count(lines), [])


def with_language(lines: DataFrame) -> DataFrame:
    """Add ``language``: the folder directly holding the line's file."""
    return lines.withColumn("language", parent_folder("src_file"))


def top_words_per_language(lines: DataFrame, k: int = 10) -> DataFrame:
    """``language, rank, word, n``: the ``k`` most frequent normalised words."""
    raw = grouped_word_count(with_language(lines), "language", "value")
    counts = normalize_counts(raw, ["language"])
    ranked = top_k_per_group(counts, ["language"], [F.col("n").desc(), F.col("word")], k,
                             spread="word")
    return ranked.select("language", F.col("rank").cast("int"), "word", "n")


def word_document_frequency(lines: DataFrame) -> DataFrame:
    """``word, n_files, n``: files holding each raw token and its occurrences."""
    per_file = grouped_word_count(lines, "src_file", "value")
    return per_file.groupBy("word").agg(F.count(F.lit(1)).alias("n_files"),
                                        F.sum("n").cast("bigint").alias("n"))


def word_bigram_count(lines: DataFrame) -> DataFrame:
    """``first, second, n``: adjacent token pairs within a line."""
    t = tokens("value")
    pairs = F.arrays_zip(F.slice(t, 1, F.greatest(F.size(t) - 1, F.lit(0))),
                         F.slice(t, 2, F.greatest(F.size(t) - 1, F.lit(0))))
    return (lines.select(F.inline(pairs).alias("first", "second"))
            .groupBy("first", "second").agg(F.count(F.lit(1)).alias("n")))


def duplicate_lines(lines: DataFrame) -> DataFrame:
    """``value, n, n_files``: non-blank line texts occurring at least twice."""
    per_file = (lines.filter(has_token("value"))
                .groupBy("value", "src_file").agg(F.count(F.lit(1)).alias("c")))
    return (per_file.groupBy("value")
            .agg(F.sum("c").cast("bigint").alias("n"), F.count(F.lit(1)).alias("n_files"))
            .filter(F.col("n") >= 2))


def distinct_word_estimate(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """``estimate``: HyperLogLog++ count of distinct raw tokens in one pass.

    With a relative standard deviation of 1% the 5% bound holds at five
    standard deviations.  Only sketches are shuffled, never the words.
    """
    return explode_tokens(lines).agg(
        F.approx_count_distinct("word", rsd).cast("double").alias("estimate"))


def frequent_words(lines: DataFrame, share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """``word, n_est``: tokens above ``share`` of all occurrences.

    Counts are exact (a partial-aggregated word count); the total is a scalar
    subquery over the same counts, so the threshold never leaves the cluster.
    """
    counts = word_count(lines)
    total = counts.agg(F.sum("n")).scalar()
    return (counts.filter(F.col("n") > total * F.lit(share))
            .select("word", F.col("n").alias("n_est")))


def tfidf_top_terms(lines: DataFrame, k: int = 5) -> DataFrame:
    """``src_file, rank, word, score``: each file's top words by tf-idf.

    tf is the word's share of the file's normalised tokens, idf is
    ``ln(N / df)`` with ``N`` the number of files holding a token.  The words
    of each file are counted once and stored under ``spark.checkpoint.dir``,
    since four steps read them.
    """
    spark = lines.sparkSession
    path = f"{checkpoint_root(spark)}/words-per-file-{uuid.uuid4().hex}"
    normalize_counts(grouped_word_count(lines, "src_file", "value"), ["src_file"]).write.parquet(path)
    per_file = spark.read.schema("src_file string, word string, n long").parquet(path)
    file_tokens = per_file.groupBy("src_file").agg(F.sum("n").alias("file_n"))
    doc_freq = per_file.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    n_files = file_tokens.agg(F.count(F.lit(1))).scalar()
    scored = (per_file.join(file_tokens, "src_file").join(doc_freq, "word")
              .withColumn("score", (F.col("n") / F.col("file_n"))
                          * F.ln(n_files.cast("double") / F.col("df"))))
    ranked = top_k_per_group(scored, ["src_file"], [F.col("score").desc(), F.col("word")], k,
                             spread="word")
    return ranked.select("src_file", F.col("rank").cast("int"), "word", "score")


def language_token_stats(lines: DataFrame) -> DataFrame:
    """``language, n_lines, n_blank, n_tokens, n_distinct, mean_length``."""
    with_lang = with_language(lines).withColumn("_t", tokens("value"))
    per_line = with_lang.groupBy("language").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.size("_t") == 0).alias("n_blank"),
        F.sum(F.size("_t")).cast("bigint").alias("n_tokens"),
        F.sum(F.aggregate(F.transform("_t", lambda w: F.length(w).cast("bigint")),
                          F.lit(0).cast("bigint"), lambda acc, x: acc + x)).alias("_chars"))
    distinct = (with_lang.select("language", F.explode("_t").alias("word"))
                .groupBy("language", "word").agg(F.lit(1).alias("_one"))
                .groupBy("language").agg(F.count(F.lit(1)).alias("n_distinct")))
    return (per_line.join(distinct, "language", "left")
            .select("language", "n_lines", "n_blank", "n_tokens",
                    F.coalesce("n_distinct", F.lit(0)).cast("bigint").alias("n_distinct"),
                    F.when(F.col("n_tokens") > 0,
                           F.col("_chars") / F.col("n_tokens")).alias("mean_length")))
