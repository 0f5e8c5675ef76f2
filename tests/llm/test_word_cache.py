"""Tests that the word cache never returns another word's token IDs. The words and IDs are synthetic."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from pricestrata.llm.word_cache import MAX_WORD_BYTES, WordCache


def make_word_hash_arrays(
    word_hashes: dict[str, int],
) -> tuple[pa.BinaryArray, np.ndarray]:
    return pa.array(list(word_hashes), pa.binary()), np.array(
        list(word_hashes.values()), np.uint32
    )


@pytest.mark.parametrize(
    ("max_words", "max_bytes", "kept"),
    [(4, 14, 4), (3, 99, 3), (9, 13, 3), (9, 5, 1), (0, 99, 0), (9, 0, 0)],
)
def test_caches_earliest_words_within_word_and_byte_limits(max_words, max_bytes, kept):
    cache = WordCache(max_words, max_bytes)
    ids = [b"111", b"", b"33", b"4444"]
    cache.add(*make_word_hash_arrays({"a": 7, "bb": 3}), pa.array(ids[:2]))
    cache.add(*make_word_hash_arrays({"c": 5, "d": 1}), pa.array(ids[2:]))
    cached_ids = cache.get(
        *make_word_hash_arrays({"a": 7, "bb": 3, "c": 5, "d": 1, "other": 9})
    )
    assert cached_ids.to_pylist() == ids[:kept] + [None] * (5 - kept)


def test_hash_collision_does_not_cause_false_hit():
    cache = WordCache(9, 99)
    cache.add(*make_word_hash_arrays({"a": 1}), pa.array([b"1"]))
    assert cache.get(*make_word_hash_arrays({"b": 1, "a": 1, "": 1})).to_pylist() == [
        None,
        b"1",
        None,
    ]


def test_oversized_word_does_not_consume_capacity():
    cache = WordCache(1, 999)
    words = make_word_hash_arrays({"x" * (MAX_WORD_BYTES + 1): 1, "y": 2})
    cache.add(*words, pa.array([b"1", b"2"]))
    assert cache.get(*words).to_pylist() == [None, b"2"]
