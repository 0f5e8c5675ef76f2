"""Minimal perfect hashing of 64-bit keys by hash and displace (Belazzougui, Botelho and Dietzfelbinger, 2009).

Keys are hashed into small buckets, and each bucket stores one *pilot*: a seed that maps its keys to slots without
collisions. A bucket with a single key stores a free slot directly, encoded as a negative number. As a result, ``n``
keys fill exactly ``n`` slots, and a lookup takes one pilot and two hashes.
"""

from __future__ import annotations

from itertools import count

import numpy as np

from pricestrata.llm.hashing import hash_int64

PILOT_TYPE = np.dtype("<i4")
KEYS_PER_BUCKET = 2


def compute_fingerprints(keys: np.ndarray) -> np.ndarray:
    """Return the fingerprint stored in each key's slot. Fingerprints are unique, so missing keys are always detected."""
    return hash_int64(keys)


def bucket_count(n_slots: int) -> int:
    return n_slots // KEYS_PER_BUCKET + 1


def assign_buckets(fingerprints: np.ndarray, n_slots: int) -> np.ndarray:
    return (fingerprints % np.uint64(bucket_count(n_slots))).astype(np.int64)


def assign_slots(
    fingerprints: np.ndarray, pilots: np.ndarray, n_slots: int
) -> np.ndarray:
    """Return the slot of each fingerprint, given the pilot of its bucket."""
    hashed_slots = (
        hash_int64(fingerprints ^ hash_int64(pilots, 1)) % np.uint64(n_slots)
    ).astype(np.int64)
    return np.where(pilots < 0, ~pilots, hashed_slots)


def find_pilots(fingerprints: np.ndarray) -> np.ndarray:
    """Find a pilot per bucket for distinct fingerprints. Buckets are processed in batches by size, largest first."""
    n_slots = len(fingerprints)
    if len(np.unique(fingerprints)) < n_slots:
        raise ValueError("A perfect hash needs distinct keys.")
    buckets = assign_buckets(fingerprints, n_slots)
    order = np.argsort(buckets, kind="stable")
    bucket_sizes = np.bincount(buckets)[buckets[order]]
    pilots = np.zeros(bucket_count(n_slots), PILOT_TYPE)
    occupied = np.zeros(n_slots, bool)
    for size in range(bucket_sizes.max(initial=0), 1, -1):
        pending = order[bucket_sizes == size].reshape(-1, size)
        for pilot in count():
            if not len(pending):
                break
            candidate_slots = assign_slots(
                fingerprints[pending], np.array([pilot]), n_slots
            )
            _, inverse, slot_counts = np.unique(
                candidate_slots, return_inverse=True, return_counts=True
            )
            collision_free = (
                (slot_counts[inverse].reshape(candidate_slots.shape) == 1)
                & ~occupied[candidate_slots]
            ).all(axis=1)
            occupied[candidate_slots[collision_free]] = True
            pilots[buckets[pending[collision_free, 0]]] = pilot
            pending = pending[~collision_free]
    pilots[buckets[order[bucket_sizes == 1]]] = ~np.flatnonzero(~occupied)
    return pilots
