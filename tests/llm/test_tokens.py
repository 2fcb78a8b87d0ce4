"""Token counts and packing against the tokenizer itself."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from sparkmill.llm.packing import best_fit, fill_sequences, pack_documents
from sparkmill.llm.token_counts import count_tokens, token_counts
from sparkmill.llm.vocabulary import lower_letters, vocabulary

from .conftest import tokenizer_path

BYTES, WORDS = tokenizer_path("byte_bpe_50k.json"), tokenizer_path("word_bpe_49k.json")
PARTS = [*" \n\t\r　  \x85\x1caBéÉ1.,#'—漢😀ß×µªİ=|<½", "'s", "́", "̸", "<|endoftext|>", "  "]


@pytest.fixture(scope="module")
def mixtures() -> list[str]:
    """Random strings that put unlike characters side by side."""
    rng = random.Random(3)
    return ["".join(rng.choices(PARTS, k=rng.randint(1, 14))) for _ in range(5000)]


def test_pieces_give_the_tokenizers_counts(mixtures):
    plain = [len(e) for e in Tokenizer.from_file(BYTES).encode_batch(mixtures, add_special_tokens=False)]
    assert count_tokens(pa.array(mixtures), BYTES).tolist() == plain


def test_pieces_give_the_tokenizers_ids(mixtures):
    known = vocabulary(WORDS, lower_letters)
    rows, first = known.encode(pa.array(mixtures))
    for i, plain in enumerate(Tokenizer.from_file(WORDS).encode_batch(mixtures, add_special_tokens=False)):
        own = [t for r in rows[first[i]:first[i + 1]] for t in known.ids[known.begin[r]:known.begin[r] + known.length[r]]]
        assert own == plain.ids


def test_counts_of_documents(documents):
    plain = Tokenizer.from_file(BYTES)
    texts = {r.doc_id: r.text or "" for r in documents.collect()}
    found = {r.doc_id: tuple(r)[1:] for r in token_counts(documents, BYTES, limit=50).collect()}
    assert found == {i: (len(t.encode()), n := len(plain.encode(t).ids), n > 50) for i, t in texts.items()}
    assert token_counts(documents.limit(0), BYTES).count() == 0


def test_packing_restores_every_document(documents):
    plain, capacity = Tokenizer.from_file(WORDS), 64
    rows = pack_documents(documents, WORDS, capacity=capacity).collect()
    pieces, places = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        places[r.sequence_id].append((r.offset, r.length))
    for r in documents.collect():
        ids = np.array([*plain.encode(r.text or "", add_special_tokens=False).ids, 1], "<u4")
        own = sorted(pieces.pop(r.doc_id), key=lambda p: p.piece)
        assert [p.piece for p in own] == list(range(-(-len(ids) // capacity)))
        for p in own:
            assert p.start == p.piece * capacity
            assert p.ids_crc32 == zlib.crc32(ids[p.start:p.start + p.length].tobytes())
        assert sum(p.length for p in own) == len(ids)
    assert not pieces
    for own in places.values():
        end = 0
        for offset, length in sorted(own):
            assert offset == end
            end += length
        assert end <= capacity
    assert pack_documents(documents.limit(0), WORDS).count() == 0


@pytest.mark.parametrize("low, high, n", [(1, 100, 500), (30, 60, 400), (34, 36, 50), (51, 100, 30), (1, 4, 7)])
def test_fillings_use_every_piece_once(low, high, n):
    counts = dict(Counter(np.random.default_rng(n).integers(low, high, n).tolist()))
    plan, used = fill_sequences(counts, 100), Counter()
    for filling, times in plan:
        assert sum(k * c for k, c in filling.items()) <= 100
        used.update({k: c * times for k, c in filling.items()})
    assert used == counts
    assert sum(t for _, t in plan) <= sum(t for _, t in best_fit(counts, 100))


def test_completion_beats_best_fit():
    """Best fit needs four sequences here; three hold all pieces."""
    counts = {6: 1, 5: 2, 4: 2, 3: 2}
    assert sum(t for _, t in fill_sequences(counts, 10)) == 3


def test_search_takes_choices_back():
    """The least waste around the largest piece leads to four sequences here; three suffice."""
    counts = dict.fromkeys([400, 371, 359, 347, 330, 323, 310, 290, 270], 1)
    assert sum(t for _, t in fill_sequences(counts, 1000)) == 3
