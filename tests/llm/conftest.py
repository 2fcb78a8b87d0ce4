"""Small made-up corpora with odd rows, for comparison with plain versions of each operator."""

from __future__ import annotations

import os
import random

import pytest

WORDS = "la mer et le vent Vent sur été wind of the sea x1 no. naïve 漢字 rain".split()


def made_texts(seed: int = 0, n: int = 60) -> list[str | None]:
    """Invented texts: random ones, copies, near copies, shared passages, and odd ones."""
    rng = random.Random(seed)
    draw = lambda k: [rng.choice(WORDS) + rng.choice(["", "", str(rng.randrange(40))]) for _ in range(k)]
    passage, texts = draw(45), [None, "", " \n\t ", "one", "one", "a b c d", "a b c d e", "... !!", " "]
    for _ in range(n):
        words = draw(rng.choice([3, 9, 30, 60, 150]))
        if rng.random() < 0.4:
            at = rng.randrange(len(words))
            words[at:at] = passage[rng.randrange(8):rng.randrange(30, 46)]
        texts.append(rng.choice([" ", "  ", "\n"]).join(words))
        if rng.random() < 0.4:
            for _ in range(rng.randrange(1, 4)):
                near = list(words)
                for _ in range(rng.randrange(0, 4)):
                    near[rng.randrange(len(near))] = rng.choice(WORDS)
                texts.append(" ".join(near))
    return texts


@pytest.fixture()
def documents(spark):
    """Made-up documents whose extra columns have the names that operators use inside."""
    rows = [(i, t, "en", i % 3, None) for i, t in enumerate(made_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, row string, bucket long, starts string").repartition(3)


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
