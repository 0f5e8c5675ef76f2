"""Helpers for running NumPy and Arrow code inside Spark tasks with bounded memory."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from pricestrata.workers import Batches, map_batches

SLICE_BYTES = 2 * 1024 * 1024
COUNTERS_PER_ROW = 2048
COUNTER_ROWS_PER_BATCH = 64


def runs(*keys: np.ndarray) -> Iterator[tuple[int, int]]:
    """Return ``(start, end)`` for each run of consecutive equal keys. All key arrays must have the same length."""
    if not len(keys[0]):
        return iter(())
    key_changed = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return pairwise([0, *(np.flatnonzero(key_changed) + 1).tolist(), len(keys[0])])


def split_batches_by_size(
    batches: Batches, column: str = "text", growth: int = 1
) -> Batches:
    """Split batches into slices holding about ``SLICE_BYTES`` of ``column``. Individual values are never split.

    ``growth`` is the memory expansion factor of downstream processing. The target slice size is divided by it.
    """
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for start, end in runs(
            np.cumsum(sizes, dtype=np.int64) * growth // SLICE_BYTES
        ):
            yield batch.slice(start, end - start)
        pa.default_memory_pool().release_unused()


def count_buckets(
    rows: DataFrame,
    bucket_fn: Callable[[pa.RecordBatch], Iterable[np.ndarray]],
    size: int,
    growth: int = 1,
) -> np.ndarray:
    """Count the occurrences of each bucket id in ``[0, size)`` that ``bucket_fn`` produces across all texts.

    Each task pre-aggregates its rows and emits one set of partial counts, which are shuffled by bucket range and
    summed. Only the ``size`` totals are collected to the driver. ``growth`` is the memory expansion factor of
    ``bucket_fn``; see :func:`split_batches_by_size`.
    """
    schema = "start int, counts binary"

    def to_batches(range_counts: dict[int, np.ndarray]) -> Batches:
        starts = list(range_counts)
        for offset in range(0, len(starts), COUNTER_ROWS_PER_BATCH):
            batch_starts = starts[offset : offset + COUNTER_ROWS_PER_BATCH]
            counts = pa.array(
                [range_counts[start].tobytes() for start in batch_starts], pa.binary()
            )
            yield pa.record_batch(
                {"start": pa.array(batch_starts, pa.int32()), "counts": counts}
            )

    def count_partition(batches: Batches) -> Batches:
        totals = np.zeros(size, np.uint32)
        for batch in split_batches_by_size(batches, growth=growth):
            for buckets in bucket_fn(batch):
                np.add.at(totals, buckets, np.uint32(1))
        range_counts = {
            start: totals[start : start + COUNTERS_PER_ROW]
            for start in range(0, size, COUNTERS_PER_ROW)
        }
        yield from to_batches(
            {start: counts for start, counts in range_counts.items() if counts.any()}
        )

    def merge_counts(batches: Batches) -> Batches:
        merged: dict[int, np.ndarray] = {}
        for batch in batches:
            for start, counts in zip(batch["start"].to_pylist(), batch["counts"]):
                merged[start] = merged.get(start, 0) + np.frombuffer(
                    counts.as_buffer(), np.uint32
                ).astype(np.int64)
        yield from to_batches(merged)

    totals = np.zeros(size, np.int64)
    for start, counts in map_batches(
        map_batches(rows, count_partition, schema).repartition("start"),
        merge_counts,
        schema,
    ).collect():
        totals[start : start + COUNTERS_PER_ROW] = np.frombuffer(counts, np.int64)
    return totals
