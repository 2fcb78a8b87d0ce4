"""Token ids of words, each distinct word encoded once per Python worker.

A tokenizer splits text before it merges, and never merges across certain
borders.  Cut there, a text's tokens are its pieces' tokens one after another,
so repeated words need no second encoding.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa

from sparkmill.llm.words import SPACED, span_hashes, text_bytes

#: Distinct words that a worker remembers; beyond that it starts anew.
MEMORY = 2_000_000

_MARKS = np.zeros(256, bool)
_MARKS[[ord(c) for c in "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{}~"]] = True


def tokenizer_file(name: str) -> str:
    """Path of a vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


#: Byte-level vocabularies write each byte as a printable character: bytes that
#: are printable in Latin-1 stand for themselves, the others count up from U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_OTHERS = [b for b in range(256) if b not in _PRINTABLE]
_BYTE_TEXT = {b: chr(b) for b in _PRINTABLE} | {b: chr(0x100 + i) for i, b in enumerate(_OTHERS)}
_LETTERS = {c: "".join(_BYTE_TEXT[b] for b in chr(c).encode()) for c in range(0x80, 0x100)}


def _latin(word: str) -> str | None:
    """A word of letters below U+0100 in byte-level text, else None."""
    if not word.isalpha():
        return None
    return word if word.isascii() else word.translate(_LETTERS) if max(word) < "\u0100" else None


def spaced_letters(piece: str) -> str | None:
    """Model input of a byte-level piece of letters after at most one blank."""
    if piece[:1] == " ":
        return (form := _latin(piece[1:])) and "\u0120" + form
    return _latin(piece)


def lower_letters(piece: str) -> str | None:
    """Model input of a word, for vocabularies in lower case that drop blanks."""
    return _latin(piece.removeprefix(" ").lower())


def _is_letter(last: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Whether a character that ends in these two bytes is an ASCII or Latin-1 letter."""
    low = last | 0x20
    return ((low >= 0x61) & (low <= 0x7A)) | ((second == 0xC3) & (last >= 0x80) & (last != 0x97) & (last != 0xB7))


def _maybe_space(last: np.ndarray, second: np.ndarray, third: np.ndarray) -> np.ndarray:
    """Whether a character that ends in these bytes may be white space beyond ASCII.

    Such characters end in the UTF-8 bytes C2 85, C2 A0, E1 9A 80, E2 80 xx,
    E2 81 9F or E3 80 80; a few other characters are reported as well, which
    only makes pieces longer.
    """
    return (((second == 0xC2) & ((last == 0x85) | (last == 0xA0))) | ((last >= 0x1C) & (last <= 0x1F))
            | ((third >= 0xE1) & (third <= 0xE3) & np.isin(second, [0x80, 0x81, 0x9A])))


def safe_pieces(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Cut texts where no token crosses.

    That is before white space that follows other text, and between a letter
    and a punctuation mark (other than ``|``, which special tokens hold after
    letters).  Returns the buffer, piece starts and ends, and each text's
    first piece; the pieces cover the buffer.
    """
    data, at = text_bytes(texts)
    word, mark = SPACED[data], _MARKS[data]
    ends = np.flatnonzero((word[:-1] & ~word[1:]) | mark[1:]) + 1
    last, second, third = (data[np.maximum(ends - k, 0)] for k in (1, 2, 3))
    cuts = ends[np.where(mark[ends], _is_letter(last, second), ~_maybe_space(last, second, third))]
    first = np.zeros(len(data) + 1, bool)
    first[cuts] = first[at[:-1]] = True
    starts = np.flatnonzero(first[:-1])
    return data, starts, np.append(starts[1:], len(data)), np.searchsorted(starts, at)


class Vocabulary:
    """Token ids of text pieces, looked up by the pieces' hashes.

    ``plain`` gives the form in which the tokenizer's model sees a simple
    piece, or None; all other pieces take the tokenizer's full path.
    """

    def __init__(self, path: str, plain: Callable[[str], str | None]):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer, self.plain = Tokenizer.from_file(path), plain
        self._clear()

    def _clear(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.begin = self.length = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def rows(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Row of each piece ``data[start:end]`` in ``begin`` and ``length``."""
        codes, distinct = pd.factorize(hashes)
        order = np.argsort(distinct)
        ordered = distinct[order]
        at = np.searchsorted(self.keys, ordered)
        new = np.ones(len(ordered), bool)
        inner = at < len(self.keys)
        new[inner] = self.keys[at[inner]] != ordered[inner]
        if new.any():
            if len(self.keys) + len(distinct) > MEMORY and len(self.keys):
                self._clear()
                return self.rows(data, starts, ends, hashes)
            first = np.empty(len(distinct), np.int64)
            first[codes[::-1]] = np.arange(len(codes))[::-1]
            first, buffer = first[order[new]], data.tobytes()
            self._add(ordered[new], [buffer[a:b].decode("utf-8", "replace")
                                     for a, b in zip(starts[first].tolist(), ends[first].tolist())])
            at = np.searchsorted(self.keys, ordered)
        rows = np.empty(len(distinct), np.int64)
        rows[order] = at
        return rows[codes]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Rows of the texts' pieces in reading order, and each text's first piece."""
        data, starts, ends, first = safe_pieces(texts)
        return self.rows(data, starts, ends, span_hashes(data, starts, ends)), first

    def _add(self, keys: np.ndarray, pieces: list[str]) -> None:
        model, found, other = self.tokenizer.model, [], []
        for i, piece in enumerate(pieces):
            form = self.plain(piece)
            found.append([] if form is None else [t.id for t in model.tokenize(form)])
            if form is None:
                other.append(i)
        texts = [pieces[i] for i in other]
        for i, encoded in zip(other, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)):
            found[i] = encoded.ids
        length = np.fromiter(map(len, found), np.int64, len(found))
        begin = len(self.ids) + np.cumsum(length) - length
        self.ids = np.concatenate([self.ids, np.array([t for ids in found for t in ids], np.uint32)])
        keys = np.concatenate([self.keys, keys])
        order = np.argsort(keys, kind="stable")
        self.keys = keys[order]
        self.begin = np.concatenate([self.begin, begin])[order]
        self.length = np.concatenate([self.length, length])[order]


@lru_cache(maxsize=2)
def vocabulary(path: str, plain: Callable[[str], str | None]) -> Vocabulary:
    """The worker's vocabulary of this file, kept between tasks."""
    return Vocabulary(path, plain)
