"""A fixed-size, per-worker cache that maps words to their token ids."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Longer words, such as URLs or sentences in scripts without spaces, rarely repeat and would waste cache capacity.
MAX_WORD_BYTES = 128


class WordCache:
    """Append-only cache bounded by word count and byte size. Nothing is evicted, since frequent words appear early.

    Words and their token ids are stored contiguously in one buffer to avoid Python object overhead. Hashes only locate
    candidates and the words themselves are compared, so a hash collision can cause a cache miss but never wrong ids.
    """

    def __init__(self, max_words: int, max_bytes: int):
        self._max_words = max_words
        self._content = np.empty(max_bytes, np.uint8)
        self._bounds = np.zeros(2 * max_words + 1, np.int32)
        self._hashes = np.empty(0, np.uint32)
        self._places = np.empty(0, np.int32)

    def get(self, words: pa.BinaryArray, hashes: np.ndarray) -> pa.BinaryArray:
        """Return the token ids of each word, or null on a cache miss."""
        n_cached = len(self._hashes)
        if not n_cached:
            return pa.nulls(len(words), pa.binary())
        # Binary search is several times faster when the lookup keys are sorted.
        sort_order = np.argsort(hashes)
        indices = np.empty(len(words), np.int32)
        indices[sort_order] = self._places.take(
            np.searchsorted(self._hashes, hashes[sort_order]), mode="clip"
        )
        buffers = [None, pa.py_buffer(self._bounds), pa.py_buffer(self._content)]
        entries = pa.Array.from_buffers(pa.binary(), 2 * n_cached, buffers)
        return entries.take(
            pc.if_else(pc.equal(entries.take(indices), words), indices + 1, None)
        )

    def add(
        self, words: pa.BinaryArray, hashes: np.ndarray, ids: pa.BinaryArray
    ) -> None:
        """Insert new words until the cache is full, skipping any longer than ``MAX_WORD_BYTES``."""
        n_cached = len(self._hashes)
        used_bytes = self._bounds[2 * n_cached]
        sizes = np.column_stack(
            [pc.binary_length(values).to_numpy() for values in (words, ids)]
        )
        indices = np.flatnonzero(sizes[:, 0] <= MAX_WORD_BYTES)[
            : self._max_words - n_cached
        ]
        indices = indices[
            used_bytes + np.cumsum(sizes[indices].sum(axis=1)) <= len(self._content)
        ]
        if not len(indices):
            return
        end_offsets = used_bytes + np.cumsum(sizes[indices])
        entries = pc.binary_join_element_wise(
            words.take(indices), ids.take(indices), b""
        )
        self._content[used_bytes : end_offsets[-1]] = np.frombuffer(
            entries.buffers()[2], np.uint8, end_offsets[-1] - used_bytes
        )
        self._bounds[2 * n_cached + 1 : 2 * (n_cached + len(indices)) + 1] = end_offsets
        sort_order = np.argsort(hashes[indices])
        sorted_hashes = hashes[indices[sort_order]]
        insert_positions = np.searchsorted(self._hashes, sorted_hashes)
        self._places = np.insert(
            self._places, insert_positions, 2 * (n_cached + sort_order)
        )
        self._hashes = np.insert(self._hashes, insert_positions, sorted_hashes)
