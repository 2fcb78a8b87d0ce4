"""Factorization machines over the terms of a text.

A score adds a weight for each term and an interaction for each pair of terms
(Rendle, "Factorization Machines", ICDM 2010), so that a harmless word may
count once it stands beside another.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from sparkmill.llm.words import ALPHANUMERIC, find_words, span_hasher


def terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's words and of their first five bytes, with the text's number."""
    words = find_words(texts, ALPHANUMERIC, lower=True)
    text = np.repeat(np.arange(len(texts)), words.counts())
    if not len(text):
        return np.zeros(0, np.uint64), text
    long = words.ends - words.starts > 5
    stems = span_hasher(words.data)(words.starts[long], words.starts[long] + 5)
    return np.concatenate([words.hashes, stems ^ np.uint64(1)]), np.concatenate([text, text[long]])


#: Spread of the factors at the start, and their pull to zero as a multiple of that of weights.
SPREAD, SHRINK = 0.02, 1.0


class Machine(NamedTuple):
    """A trained machine: sorted term hashes, their weights and factors, and the bias."""

    keys: np.ndarray
    weights: np.ndarray
    factors: np.ndarray
    bias: float

    def select(self, hashes: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Distinct known terms of each text, as rows of ``weights``."""
        at = np.searchsorted(self.keys, hashes)
        known = at < len(self.keys)
        known[known] = self.keys[at[known]] == hashes[known]
        both = np.unique(text[known] * max(len(self.keys), 1) + at[known])
        return both % max(len(self.keys), 1), both // max(len(self.keys), 1)

    def scores(self, row: np.ndarray, text: np.ndarray, n: int) -> np.ndarray:
        """Log-odds of ``n`` texts from their selected terms."""
        out = self.bias + np.bincount(text, self.weights[row], n)
        for f in self.factors.T:
            out += 0.5 * (np.bincount(text, f[row], n) ** 2 - np.bincount(text, f[row] ** 2, n))
        return out


def fit(hashes: np.ndarray, text: np.ndarray, labels: np.ndarray, factors: int = 4, support: int = 8,
        rounds: int = 20, sparsity: float = 0.5) -> Machine:
    """Train on texts ``0..len(labels) - 1`` by AdaGrad; terms in fewer than ``support`` texts are ignored.

    The first half of the rounds only learns weights, so that interactions explain what these leave open.

    ``sparsity`` pulls weights to zero, so that the many terms that say nothing stay silent.
    """
    rng, n = np.random.default_rng(11), len(labels)
    keys, code = np.unique(hashes, return_inverse=True)
    pair = np.unique(text * max(len(keys), 1) + code)
    count = np.bincount(pair % max(len(keys), 1), minlength=len(keys))
    keys = keys[count >= support]
    rate = np.clip(labels.mean() if n else 0.5, 0.01, 0.99)
    machine = Machine(keys, np.zeros(len(keys)), rng.normal(0, SPREAD, (len(keys), factors)), float(np.log(rate / (1 - rate))))
    row, text = machine.select(hashes, text)
    begin = np.searchsorted(text, np.arange(n + 1))
    bias, weights, inner = machine.bias, machine.weights, machine.factors
    speed, speed_inner, speed_bias = np.full(len(keys), 1e-2), np.full(inner.shape, 1e-1), 1e-2
    for turn in range(rounds):
        order, paired = rng.permutation(n), factors if 2 * turn >= rounds else 0
        for i in range(0, n, 256):
            own = order[i:i + 256]
            size = begin[own + 1] - begin[own]
            own_text = np.repeat(np.arange(len(own)), size)
            r = row[np.repeat(begin[own] - np.cumsum(size) + size, size) + np.arange(size.sum())]
            m = Machine(keys, weights, inner[:, :paired], bias)
            wrong = labels[own] - 1 / (1 + np.exp(-np.clip(m.scores(r, own_text, len(own)), -30, 30)))
            step = np.bincount(r, wrong[own_text], len(keys))
            speed += step ** 2
            rate = 0.2 / np.sqrt(speed)
            weights += rate * step
            weights = np.sign(weights) * np.maximum(np.abs(weights) - rate * sparsity, 0)
            for k in range(paired):
                f = inner[:, k]
                total = np.bincount(own_text, f[r], len(own))
                step = np.bincount(r, wrong[own_text] * (total[own_text] - f[r]), len(keys))
                speed_inner[:, k] += step ** 2
                rate = 0.05 / np.sqrt(speed_inner[:, k])
                f += rate * step
                inner[:, k] = np.sign(f) * np.maximum(np.abs(f) - rate * sparsity * SHRINK, 0)
            speed_bias += wrong.sum() ** 2
            bias += 0.1 * wrong.sum() / np.sqrt(speed_bias)
    return Machine(keys, weights, inner, bias)
