"""Words and word windows of many texts at once, as NumPy arrays.

A batch of texts is treated as one UTF-8 buffer.  Word borders, word hashes
and the hashes of every run of ``k`` words come from a few passes over that
buffer, so tasks spend nanoseconds per byte instead of microseconds per word.

Hashes are polynomials modulo 2**64 with odd bases: a prefix sum over the
buffer and one multiplication by an inverse power give the hash of any span
(Karp and Rabin's rolling fingerprint), and a final mix spreads the bits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at a time.
SLICE_BYTES = 4 << 20

#: Bytes of text whose spans are hashed at a time; hashing takes about 40 times as much memory.
HASH_BYTES = 1 << 18

_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD1342543DE82EF95
_BLANK = np.zeros(256, bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True

#: Bytes of words that are separated by ASCII white space.
SPACED = ~_BLANK
#: Bytes of words made of digits, ASCII letters and all characters beyond ASCII.
ALPHANUMERIC = np.array([c >= 0x80 or chr(c).isalnum() for c in range(256)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of splitmix64)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BYTE_BASE))
_LOWER = np.arange(256)
_LOWER[ord("A"):ord("Z") + 1] += 32


class _Powers:
    """Powers of an odd base modulo 2**64 and of its inverse, grown on demand."""

    def __init__(self, base: int):
        self.base, self.inverse = base, pow(base, -1, 1 << 64)
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 1 << 16)
            self.up, self.down = (self._series(b, size) for b in (self.base, self.inverse))
        return self.up[:n], self.down

    @staticmethod
    def _series(base: int, n: int) -> np.ndarray:
        steps = np.full(n, base, np.uint64)
        steps[0] = 1
        return np.multiply.accumulate(steps)


_byte_powers, _word_powers = _Powers(_BYTE_BASE), _Powers(_WORD_BASE)


class Words(NamedTuple):
    """Words of a batch: byte spans, 64-bit hashes, and each text's first word.

    Words ``first[i]:first[i + 1]`` belong to text ``i``.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 buffer and offsets of a string column; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[at[0]:at[-1]], at - at[0]


def find_words(texts: pa.Array, inside: np.ndarray = SPACED, lower: bool = False) -> Words:
    """Maximal runs of ``inside`` bytes in every text, optionally with A-Z lower-cased."""
    data, at = text_bytes(texts)
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(data, none, none, np.zeros(0, np.uint64), np.zeros(len(at), np.int64))
    filled = at[:-1][at[:-1] < at[1:]]
    word = inside[data]
    before = np.empty_like(word)
    before[1:] = word[:-1]
    before[filled] = False
    starts = np.flatnonzero(word & ~before)
    after = np.empty_like(word)
    after[:-1] = word[1:]
    after[np.append(filled[1:], len(data)) - 1] = False
    ends = np.flatnonzero(word & ~after) + 1
    values = _BYTE_VALUES[_LOWER] if lower else _BYTE_VALUES
    return Words(data, starts, ends, span_hashes(data, starts, ends, values), np.searchsorted(starts, at))


def span_hasher(data: np.ndarray, values: np.ndarray = _BYTE_VALUES) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function from byte spans of the buffer to hashes; equal spans get equal hashes."""
    up, down = _byte_powers.upto(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * up[:-1], out=total[1:])
    return lambda starts, ends: mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                values: np.ndarray = _BYTE_VALUES) -> np.ndarray:
    """Hash of each byte span of the buffer.  Spans come in ascending order.

    A hash doesn't depend on what stands around its span, so a portion of the buffer is enough at a time.
    """
    hashes, a = np.empty(len(starts), np.uint64), 0
    while a < len(starts):
        at = starts[a]
        b = max(a + 1, int(np.searchsorted(ends, at + HASH_BYTES, "right")))
        hashes[a:b] = span_hasher(data[at:ends[b - 1]], values)(starts[a:b] - at, ends[a:b] - at)
        a = b
    return hashes


def windows(words: Words, k: int) -> tuple[np.ndarray, np.ndarray]:
    """First words and hashes of every run of ``k`` words within one text."""
    n = len(words.hashes)
    room = np.repeat(words.first[1:], words.counts()) - np.arange(n)
    begin = np.flatnonzero(room >= k)
    up, down = _word_powers.upto(n + 1)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(words.hashes * up[:-1], out=total[1:])
    return begin, mix((total[begin + k] - total[begin]) * down[begin])


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds one row or at most ``limit`` bytes of ``column``."""
    for batch in batches:
        if not batch.num_rows:
            continue
        size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends, start = np.cumsum(size, dtype=np.int64), 0
        while start < batch.num_rows:
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + limit, "right")))
            yield batch.slice(start, stop - start)
            start = stop
