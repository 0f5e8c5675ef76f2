"""Word shingles of a document, represented as an exact set, as hashes, or as a count vector."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from pricestrata.llm.hashing import GOLDEN_64, TokenizedTexts, distinct, hash_int64

TOKENS_PER_GROUP = 2
MIN_GROUPS = 16


def shingle_set(text: bytes, length: int) -> set[tuple[bytes, ...]]:
    """Return the set of ``length``-word shingles in a UTF-8 text, with ASCII letters lowercased.

    A text with fewer than ``length`` words produces a single shingle, or none if it has no words.
    """
    words = text.lower().split()
    return set(zip(*(words[offset:] for offset in range(min(length, len(words))))))


def shingle_hashes(texts: pa.Array, length: int) -> Iterator[np.ndarray]:
    """Yield the sorted 64-bit hashes of each text's :func:`shingle_set`."""
    tokenized = TokenizedTexts.of(pc.ascii_lower(texts))
    vocab_hashes = np.array(
        [xxhash.xxh3_64_intdigest(word.encode()) for word in tokenized.vocabulary],
        np.uint64,
    )
    word_hashes = vocab_hashes[tokenized.codes]
    for start, end in pairwise(tokenized.bounds.tolist()):
        max_offset = max(0, min(length, end - start) - 1)
        shingles = word_hashes[start : end - max_offset]
        for offset in range(1, max_offset + 1):
            shingles = (
                shingles * np.uint64(GOLDEN_64)
                + word_hashes[start + offset : end - max_offset + offset]
            )
        yield distinct(hash_int64(shingles))


def count_vector(hashes: np.ndarray) -> np.ndarray:
    """Count the hashes in each group.

    The number of groups is a power of two that grows with the set size to keep the similarity bound tight.
    """
    n_groups = max(
        MIN_GROUPS, 1 << ((len(hashes) - 1) // TOKENS_PER_GROUP).bit_length()
    )
    return _clip_to_uint8(
        np.bincount(
            (hashes & np.uint64(n_groups - 1)).astype(np.int64), minlength=n_groups
        )
    )


def fold_count_vector(counts: np.ndarray, n_groups: int) -> np.ndarray:
    """Reduce a count vector to the equivalent vector with ``n_groups`` groups."""
    return (
        counts
        if len(counts) == n_groups
        else _clip_to_uint8(counts.reshape(-1, n_groups).sum(axis=0))
    )


def _clip_to_uint8(counts: np.ndarray) -> np.ndarray:
    return np.minimum(counts, 255).astype(np.uint8)
