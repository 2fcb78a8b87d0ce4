"""Tokenising and text measures as built-in column expressions."""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's Python helpers to executors by value, so that Python
# workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Token separators: space, tab, line feed, carriage return and form feed.
# Vertical tab, no-break space and every other character belong to tokens.
BLANK_CHARS = " \t\n\r\f"
TOKEN_PATTERN = r"[^ \t\n\r\f]+"
BLANK_RUN = r"[ \t\n\r\f]+"


def tokens(text: Column | str) -> Column:
    """Array of maximal runs of non-blank characters; NULL text gives NULL."""
    return F.regexp_extract_all(F.col(text) if isinstance(text, str) else text,
                                F.lit(TOKEN_PATTERN), 0)


def strip_blanks(text: Column | str) -> Column:
    """Remove leading and trailing blanks (space, tab, CR, LF, form feed)."""
    c = F.col(text) if isinstance(text, str) else text
    return F.regexp_replace(c, r"^[ \t\n\r\f]+|[ \t\n\r\f]+$", "")


def code_points(text: Column | str) -> Column:
    """Length in Unicode code points (an emoji or a combining mark counts 1)."""
    return F.length(F.col(text) if isinstance(text, str) else text)


def has_token(text: Column | str) -> Column:
    """True when the text holds at least one non-blank character."""
    c = F.col(text) if isinstance(text, str) else text
    return F.coalesce(c.rlike(r"[^ \t\n\r\f]"), F.lit(False))


def parent_folder(path: Column | str) -> Column:
    """Name of the folder directly holding a file path."""
    c = F.col(path) if isinstance(path, str) else path
    return F.regexp_extract(c, r"([^/]+)/[^/]*$", 1)


_ASCII_PUNCTUATION = "".join(c for c in map(chr, range(128)) if unicodedata.category(c).startswith("P"))


def _normalize_one(word: str) -> str:
    if word.isascii():
        return word.lower().strip(_ASCII_PUNCTUATION)
    composed = unicodedata.normalize("NFC", word).lower()
    start, end = 0, len(composed)
    while start < end and unicodedata.category(composed[start]).startswith("P"):
        start += 1
    while end > start and unicodedata.category(composed[end - 1]).startswith("P"):
        end -= 1
    return composed[start:end]


@F.pandas_udf(T.StringType())
def normalize_word(words: pd.Series) -> pd.Series:
    """NFC composition, full lower-case mapping, then leading and trailing
    punctuation (Unicode category P) removed.

    Spark has no Unicode normalisation built in, so this is an Arrow-batched
    helper.  Callers apply it to distinct tokens, never to every occurrence.
    """
    return words.map(lambda w: None if w is None else _normalize_one(w))


# Spark moves a filter on the result of a deterministic function below the counting of tokens, to every occurrence.
normalize_word = normalize_word.asNondeterministic()
