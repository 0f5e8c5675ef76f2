"""Tests that task input and output are split into size-limited batches without data loss."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from pricestrata.llm import tasks
from pricestrata.workers import map_batches
from tests.llm.support import corpus


def test_growth_factor_reduces_slice_size():
    batch = pa.record_batch({"text": [f"{i:01000}" for i in range(3000)]})
    slices = list(tasks.split_batches_by_size(iter([batch]), growth=4))
    assert pa.Table.from_batches(slices) == pa.table(batch)
    assert (
        max(len(batch_slice) - 1 for batch_slice in slices) * 1000
        <= tasks.SLICE_BYTES / 4
    )


def test_count_buckets_emits_batches_within_size_limit(spark, monkeypatch):
    n_buckets, max_bytes = 1 << 20, tasks.SLICE_BYTES

    def map_batches_with_size_check(df, func, schema):
        def check_output_sizes(batches):
            for batch in func(batches):
                if batch.nbytes > max_bytes:
                    raise ValueError(f"A batch of {batch.nbytes} bytes.")
                yield batch

        return map_batches(df, check_output_sizes, schema)

    monkeypatch.setattr(tasks, "map_batches", map_batches_with_size_check)
    totals = tasks.count_buckets(
        corpus(spark, enumerate("abc")),
        lambda batch: [np.arange(n_buckets)] * len(batch),
        n_buckets,
    )
    assert np.array_equal(totals, np.full(n_buckets, 3))
