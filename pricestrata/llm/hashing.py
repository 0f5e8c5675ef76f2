"""Vectorised text tokenization and hashing. Hashes are deterministic across processes and machines."""

from __future__ import annotations

from collections.abc import Collection
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_64 = 0x9E3779B97F4A7C15
SCRAMBLE_FIRST = 0xBF58476D1CE4E5B9
SCRAMBLE_SECOND = 0x94D049BB133111EB
# A prime near 2**32 divided by the golden ratio, for multiplicative hashing.
GOLDEN_RATIO_32 = 0x9E3779B1


def hash_int64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Hash 64-bit integers. The hash is collision-free for a given seed."""
    mixed = values.astype(np.uint64) + np.uint64((seed + 1) * GOLDEN_64 % 2**64)
    mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(SCRAMBLE_FIRST)
    mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(SCRAMBLE_SECOND)
    return mixed ^ (mixed >> np.uint64(31))


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def hash_ngrams(
    code_points: np.ndarray, lengths: Collection[int], bits: int, in_words: bool = False
) -> np.ndarray:
    """Hash every character n-gram of the given lengths into one of ``2**bits`` buckets.

    If ``in_words`` is set, skip n-grams with an interior space. Leading and trailing spaces are allowed.
    """
    buckets = []
    is_non_space = code_points != ord(" ")
    state = np.ones(len(code_points) + 1, np.uint32)
    mask = np.ones(len(code_points) + 1, bool)
    for length in range(1, max(lengths) + 1):
        state, mask = state[:-1], mask[:-1]
        state = (
            (state ^ (state >> np.uint32(15))) + code_points[length - 1 :]
        ) * np.uint32(GOLDEN_RATIO_32)
        if in_words and length > 2:
            mask &= is_non_space[length - 2 : -1]
        if length in lengths:
            buckets.append(state[mask] if in_words else state)
    return np.concatenate(buckets) >> np.uint32(32 - bits)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the unique values in ascending order, avoiding the overhead of ``np.unique`` on short arrays."""
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return sorted_values[is_first]


class TokenizedTexts(NamedTuple):
    """A batch of dictionary-encoded texts. The words of text ``i`` are ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``."""

    vocabulary: list[str]
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize on ASCII whitespace. Null text yields no tokens."""
        tokens = pc.ascii_split_whitespace(texts.fill_null(""))
        encoded = pc.dictionary_encode(tokens.values)
        empty_indices = np.flatnonzero(pc.binary_length(tokens.values).to_numpy() == 0)
        offsets = tokens.offsets.to_numpy()
        return cls(
            encoded.dictionary.to_numpy(zero_copy_only=False).tolist(),
            np.delete(encoded.indices.to_numpy(), empty_indices),
            offsets - np.searchsorted(empty_indices, offsets),
        )
