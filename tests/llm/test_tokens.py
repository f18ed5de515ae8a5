"""The table of known chunks: small, and exact whatever the hashes are."""

from __future__ import annotations

import os
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from souk.llm.corpus import TOKENIZER
from souk.llm.ragged import SpanHasher, slice_by_slice, text_bytes
from souk.llm.tokens import ChunkNumbers, TokenIds, read_tokenizer


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no folder of tokenizer files")
def test_known_chunks_take_little_memory():
    table = TokenIds(read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)))
    table.encode(*text_bytes(pa.array(["a first text"])))
    letters = np.random.default_rng(1).integers(97, 123, (200_000, 8)).astype(np.uint8)  # made-up words
    letters[:, 7] = 32
    data, offsets = letters.reshape(-1), np.arange(0, 1_600_001, 80_000)
    tracemalloc.start()
    try:
        slice_by_slice(lambda *texts: len(table.encode(*texts)[0]), data, offsets)
        used, _ = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert used < 100 * 200_000


def test_chunks_with_equal_hashes_are_told_apart(monkeypatch):
    monkeypatch.setattr(SpanHasher, "spans", lambda self, start, stop: (stop - start).astype(np.uint64) % np.uint64(2))
    numbers, known = ChunkNumbers(), {}
    for words in (["one", "three", "to"], ["two", "one", "four", "to"], ["to", "two", "one", "three"]):
        rows, new = numbers.find_or_add(*text_bytes(pa.array(words)))
        known |= {int(rows[i]): words[i] for i in new}
        assert [known[row] for row in rows.tolist()] == words
        assert len(set(rows.tolist())) == len(words)
    assert len(known) == len(numbers)
