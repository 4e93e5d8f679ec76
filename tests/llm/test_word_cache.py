"""Test that the word cache returns correct values at a cost independent of cache size."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from ridelake.llm.tokenization import TextEncoder, get_tokenizer_path
from ridelake.llm.word_cache import WordCache
from tests.llm.corpora import generate_text


@pytest.mark.parametrize("colliding", [False, True])
@pytest.mark.parametrize("max_bytes", [900, 10**6])
def test_returns_correct_value_for_each_word(monkeypatch, max_bytes, colliding):
    if colliding:
        monkeypatch.setattr(
            "ridelake.llm.word_cache._hashes", lambda words: np.full(len(words), -3)
        )
    cache_misses = []

    def double_words(words):
        cache_misses.extend(words.to_pylist())
        return pa.array([2 * word for word in words.to_pylist()], pa.binary())

    cache = WordCache(double_words, max_bytes)
    for seed in range(30):
        words = sorted(set(generate_text(seed, 3 * seed, 200).encode().split()))
        assert cache.values_of(pa.array(words, pa.binary())).to_pylist() == [
            2 * word for word in words
        ]
    assert (len(cache_misses) > len(set(cache_misses))) == (max_bytes == 900)


def test_short_text_allocations_do_not_scale_with_cache_size():
    encoder = TextEncoder(Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json")))
    pool = pa.default_memory_pool()

    def measure_allocated_bytes(text: str) -> int:
        bytes_before = pool.total_bytes_allocated()
        encoder.encode(pa.array([text.encode()]), 0)
        return pool.total_bytes_allocated() - bytes_before

    baseline_bytes = measure_allocated_bytes(generate_text(1, 200, 10**6))
    measure_allocated_bytes(generate_text(2, 100_000, 10**6))
    assert measure_allocated_bytes(generate_text(3, 200, 10**6)) < 3 * baseline_bytes
