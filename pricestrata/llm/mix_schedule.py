"""Assignment of source blocks to the slots of a mix. Any task can compute any shard independently from the seed."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from pricestrata.llm.hashing import hash_int64

FEISTEL_ROUNDS = 6
SLOT_SCHEMA = "shard bigint, slot bigint, source_no bigint, epoch bigint, block bigint, block_words bigint"


def compute_capped_targets(
    sizes: Sequence[int], weights: Sequence[float], total: float, max_epochs: int
) -> list[Fraction]:
    """Allocate ``total`` by weight, capping sources at ``max_epochs`` times their size and redistributing the excess."""
    targets = [Fraction(0)] * len(sizes)
    positive_weights = {
        source: Fraction(weight) for source, weight in enumerate(weights) if weight > 0
    }
    remaining_words = Fraction(total)
    remaining_weight = sum(positive_weights.values())
    for source in sorted(
        positive_weights, key=lambda source: sizes[source] / positive_weights[source]
    ):
        targets[source] = min(
            remaining_words * positive_weights[source] / remaining_weight,
            Fraction(max_epochs * sizes[source]),
        )
        remaining_words -= targets[source]
        remaining_weight -= positive_weights[source]
    return targets


def permute(indexes: np.ndarray, size: int, key: int) -> np.ndarray:
    """Map indexes through a pseudorandom permutation of ``range(size)`` without materializing the permutation.

    Uses a Feistel network over the next power of four with cycle walking: out-of-range values are permuted again.
    """
    half_bits = np.uint64(((size - 1).bit_length() + 1) // 2)
    mask = (np.uint64(1) << half_bits) - np.uint64(1)
    values = indexes.astype(np.uint64)
    pending = np.ones(len(values), bool)
    while pending.any():
        left = values[pending] >> half_bits
        right = values[pending] & mask
        for round_no in range(FEISTEL_ROUNDS):
            left, right = right, left ^ (
                hash_int64(right, key * FEISTEL_ROUNDS + round_no) & mask
            )
        values[pending] = left << half_bits | right
        pending = values >= size
    return values.astype(np.int64)


@dataclass(frozen=True)
class Schedule:
    """A deterministic schedule for sampling ``quotas`` words from sources of ``sizes`` words.

    An *epoch* of a source consists of all its full blocks, reshuffled each epoch, followed by its final partial block.
    A source is read epoch by epoch, and the last block is truncated to meet its quota.
    """

    sizes: np.ndarray
    quotas: np.ndarray
    block_words: int
    shard_blocks: int
    seed: int

    @property
    def draws(self) -> np.ndarray:
        """The number of blocks sampled from each source."""
        epochs, remainder = np.divmod(self.quotas, np.maximum(self.sizes, 1))
        return epochs * -(-self.sizes // self.block_words) + -(
            -remainder // self.block_words
        )

    @property
    def n_shards(self) -> int:
        return -(-int(self.draws.sum()) // self.shard_blocks)

    def shard_counts(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the per-source block counts for all preceding shards combined and for this shard.

        Bisects the shard range: counts for the first half are drawn from a multinomial over the available blocks, and
        the second half gets the remainder. Per-shard counts are therefore random, while the totals stay exact.
        """
        low, high = 0, self.n_shards
        counts = self.draws
        offsets = np.zeros(len(self.sizes), np.int64)
        while high - low > 1:
            middle = (low + high) // 2
            left_counts = _sample_slot_counts(
                counts,
                (middle - low) * self.shard_blocks,
                np.random.default_rng([self.seed, low, high]),
            )
            if shard < middle:
                high, counts = middle, left_counts
            else:
                low = middle
                counts = counts - left_counts
                offsets = offsets + left_counts
        return offsets, counts

    def slots(self, shard: int) -> pa.RecordBatch:
        """Return the ``SLOT_SCHEMA`` rows for one shard, with its sources randomly interleaved."""
        offsets, counts = self.shard_counts(shard)
        sources = np.flatnonzero(counts).tolist()
        blocks = np.hstack(
            [
                self._blocks(source, offsets[source] + np.arange(counts[source]))
                for source in sources
            ]
        )
        slots = np.random.default_rng([self.seed, shard, shard + 1]).permutation(
            counts.sum()
        )
        columns = [
            np.full(len(slots), shard),
            slots,
            np.repeat(sources, counts[sources]),
            *blocks,
        ]
        return pa.record_batch(
            columns, names=[column.split()[0] for column in SLOT_SCHEMA.split(",")]
        )

    def _blocks(self, source: int, draw_indexes: np.ndarray) -> np.ndarray:
        """Return the epoch, block index and length for each of the given draws from a source."""
        size = int(self.sizes[source])
        n_full_blocks = size // self.block_words
        epochs, positions = np.divmod(draw_indexes, -(-size // self.block_words))
        blocks = positions.copy()
        for epoch in np.unique(epochs).tolist():
            shuffle_mask = (epochs == epoch) & (positions < n_full_blocks)
            key = int(
                np.random.SeedSequence([self.seed, source, epoch]).generate_state(1)[0]
            )
            blocks[shuffle_mask] = permute(positions[shuffle_mask], n_full_blocks, key)
        remaining_words = (
            np.minimum(size, self.quotas[source] - epochs * size)
            - positions * self.block_words
        )
        return np.stack([epochs, blocks, np.minimum(self.block_words, remaining_words)])


def _sample_slot_counts(
    available: np.ndarray, n_slots: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample per-source slot counts from a multinomial, resampling slots assigned to an exhausted source."""
    counts = np.zeros_like(available)
    while n_unassigned := n_slots - counts.sum():
        remaining = available - counts
        counts += np.minimum(
            remaining, rng.multinomial(n_unassigned, remaining / remaining.sum())
        )
    return counts
