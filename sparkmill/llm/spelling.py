"""Spelling variants: frequent words grouped with the rarer ones that differ by one letter.

A bit-sliced position index holds, for each position and letter, the set of
words with that letter there, as one bit per word.  Reading a word letter by
letter, a few operations on whole bit sets keep track of the words that agree
so far and of those that differ in one letter (replaced, extra or missing),
the latter by looking one position ahead or behind.

Words that differ by one letter agree in their first or in their last half, so
Spark only brings words together that share one of these.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmill.llm.store import saved

#: Letters of words, from the Latin-1 range.
LETTERS = "A-Za-zÀ-ÿ"

#: Words that an index holds, about; a half that more words share is split into such blocks.
BLOCK = 2048

#: Words read through an index at once.
_ASKED = 512


def one_letter_apart(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of all pairs of distinct words that differ by one replaced, extra or missing letter.

    Each pair comes in both orders.  Words should have similar lengths.
    """
    size = np.fromiter(map(len, words), np.int64, len(words))
    width, lanes = int(size.max()), -(-len(words) // 64)
    letters, codes = np.unique(np.array(words, f"<U{width}").view(np.uint32), return_inverse=True)
    codes = codes.reshape(len(words), width)

    def packed(flags: np.ndarray) -> np.ndarray:
        room = np.zeros((len(flags), lanes * 64), bool)
        room[:, :len(words)] = flags
        return np.packbits(room, axis=1, bitorder="little").view(np.uint64)

    def having(position: int) -> np.ndarray:
        """For every letter, the words that have it at this position."""
        if not 0 <= position < width:
            return np.zeros((len(letters), lanes), np.uint64)
        return packed(codes[:, position] == np.arange(len(letters))[:, None])

    of_size = {s: packed((size == s)[None])[0] for s in range(int(size.min()) - 1, width + 2)}
    for own in np.unique(size).tolist():
        for asked in np.array_split(np.flatnonzero(size == own), -(-int((size == own).sum()) // _ASKED)):
            same = np.broadcast_to(~np.uint64(0), (len(asked), lanes))
            other, extra, missing = (np.zeros((len(asked), lanes), np.uint64) for _ in range(3))
            behind, here = having(-1), having(0)
            for position in range(own):
                ahead, letter = having(position + 1), codes[asked, position]
                at = here[letter]
                extra = (extra | same) & ahead[letter]
                missing = (missing & behind[letter]) | same
                other = (other & at) | (same & ~at)
                same = same & at
                behind, here = here, ahead
            near = (other & of_size[own]) | ((extra | same) & of_size[own + 1]) | (missing & of_size[own - 1])
            a, b = np.nonzero(np.unpackbits(near.view(np.uint8), axis=1, bitorder="little")[:, :len(words)])
            yield asked[a], b


def count_words(documents: DataFrame, letters: str = LETTERS) -> DataFrame:
    """``word, n``: occurrences of every maximal run of ``letters``, with A-Z in lower case."""
    runs = documents.select(F.explode(F.regexp_extract_all("text", F.lit(f"([{letters}]+)"), 1)).alias("run"))
    lower = F.translate("run", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    # Exact spellings are counted first, so that only distinct ones are put in lower case.
    return runs.groupBy("run").count().groupBy(lower.alias("word")).agg(F.sum("count").alias("n"))


def near_words(words: DataFrame) -> DataFrame:
    """``word, near, near_n``: all words of ``word, n`` that differ from each word by one letter."""
    size = F.length("word")
    halves = F.array(*(F.struct(s.alias("least"), F.lit(side).alias("side"), half(F.col("word"), F.floor(s / 2).cast("int")).alias("part"))
                       for s in (size, size - 1) for side, half in (("first", F.left), ("last", F.right))))
    keyed = words.select("word", "n", F.inline(halves))
    key = ["least", "side", "part"]
    crowded = keyed.groupBy(key).count().filter(F.col("count") > BLOCK)
    keyed = keyed.join(crowded, key, "left").withColumn("blocks", F.ceil(F.coalesce("count", F.lit(1)) / BLOCK))
    own = F.pmod(F.xxhash64("word"), "blocks")
    others = F.filter(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda x: (x != own) | (F.col("blocks") == 1))
    meeting = F.transform(others, lambda x: F.struct(F.least(x, own).alias("low"), F.greatest(x, own).alias("high")))
    buckets = max(1, 4 * words.count() // BLOCK)
    bucket = F.pmod(F.xxhash64(*key, "low", "high"), F.lit(buckets))

    def compare(rows: pa.Table) -> pa.Table:
        found = []
        least = rows.column("least").to_numpy()
        for shorter in np.unique(least):
            own = rows.filter(pa.array(least == shorter)).select(["word", "n"]).group_by("word").aggregate([("n", "max")])
            for a, b in one_letter_apart(own.column("word").to_pylist()):
                found.append(pa.table({"word": own.column("word").take(a), "near": own.column("word").take(b),
                                       "near_n": own.column("n_max").take(b)}))
        return pa.concat_tables(found)

    placed = keyed.select("word", "n", *key, F.inline(meeting)).select("word", "n", "least", bucket.alias("bucket"))
    return placed.groupBy("bucket").applyInArrow(compare, "word string, near string, near_n long").distinct()


def spelling_variants(documents: DataFrame, letters: str = LETTERS, min_length: int = 6, min_count: int = 5,
                      ratio: int = 5) -> DataFrame:
    """Words of a corpus and the more frequent spellings that they stand for.

    ``documents`` has ``text``.  Returns every word of at least ``min_length`` letters that occurs
    ``min_count`` times or more: ``word, form, root, n, n_near, form_n``.  Near words differ by exactly one
    inserted, deleted or replaced letter, and ``n_near`` is their number.  ``form`` is the most frequent near word
    (ties: the first in code-point order) if it occurs at least ``ratio`` times as often as the word, else null.
    ``root`` is the last word that forms lead to, the word itself if it has none.

    Null and empty texts have no words; repeated rows count each time; an empty table gives no words.
    """
    counted = count_words(documents, letters).filter((F.length("word") >= min_length) & (F.col("n") >= min_count))
    words = saved(counted, "frequent-words")
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    often = -F.col("best.less") >= ratio * F.col("n")
    formed = saved(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(often, F.col("best.near")).alias("form"), F.when(often, -F.col("best.less")).alias("form_n")), "word-forms")
    roots = _last_forms(formed.filter("form is not null").select("word", F.col("form").alias("root")))
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _last_forms(steps: DataFrame) -> DataFrame:
    """Follow ``word, root`` to the end.  Each pass doubles the steps taken, and forms grow in
    frequency with every step, so there are few passes and no circles."""
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("further"))
        steps = saved(steps.join(onward, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "word-roots")
        if steps.filter("moved").isEmpty():
            return steps.select("word", "root")
        steps = steps.select("word", "root")
