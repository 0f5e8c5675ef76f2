"""Tests for upserting date-partitioned incremental batches that are too large for a single task."""

from __future__ import annotations

from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from pricestrata.operators.dedup import curate
from pricestrata.operators.skew import HOT_KEY_ROWS, ROWS_PER_TASK
from pricestrata.plans.incremental import upsert
from pricestrata.store.layout import period_layout
from pricestrata.store.snapshots import SnapshotTable
from tests.support import (
    counted_jobs,
    with_read_counter,
    get_physical_plan,
    collect_sorted_rows,
)

KEY = ["series_id", "date"]
BY_YEAR = period_layout("date", 12)


@pytest.fixture
def table(spark, tmp_path, configure) -> SnapshotTable:
    configure({ROWS_PER_TASK.setting: 200})
    return SnapshotTable(spark, str(tmp_path))


def fetch(spark, batch_id: int, years: int = 2) -> DataFrame:
    """Build a batch of 600 rows, one per series and year."""
    return spark.range(600, numPartitions=2).selectExpr(
        f"id div {years} AS series_id",
        f"make_date(2026 - id % {years}, 1, 1) AS date",
        f"{batch_id} AS value",
        f"timestamp({batch_id}) AS fetched_at",
        f"id + 1000 * {batch_id} AS row_id",
    )


def test_upsert_collects_batch_statistics_in_one_scan(spark, table):
    scan_counts = []
    for batch_id in range(3):
        batch_df, read_counter = with_read_counter(fetch(spark, batch_id))
        upsert(table, batch_df, KEY, BY_YEAR)
        scan_counts.append(read_counter.value / 600)
    assert scan_counts == [3, 2, 2]
    plan = get_physical_plan(table.read().filter("series_id = 7"))
    assert (
        plan.count("Exchange ") == 1
        and "rangepartitioning" not in plan
        and "EqualTo(series_id,7)" in plan
    )


def test_existing_patches_do_not_increase_upsert_job_count(spark, table):
    upsert(table, fetch(spark, 0), KEY, BY_YEAR)
    with counted_jobs(spark) as jobs_without_patches:
        upsert(table, fetch(spark, 1), KEY, BY_YEAR)
    with counted_jobs(spark) as jobs_with_patches:
        upsert(table, fetch(spark, 2), KEY, BY_YEAR)
    assert len(jobs_with_patches) == len(jobs_without_patches)


@pytest.mark.parametrize("hot_key_rows", [100, 10_000])
def test_upsert_matches_compaction_for_nulls_duplicates_and_late_or_empty_batches(
    spark, table, configure, hot_key_rows
):
    configure({HOT_KEY_ROWS.setting: hot_key_rows})
    null_intervals = {"series_id": 2, "date": 3, "fetched_at": 7}
    columns_with_nulls = {
        name: when(col("row_id") % interval != 0, col(name))
        for name, interval in null_intervals.items()
    }
    initial_df, newest_df, late_df = (
        fetch(spark, batch_id).withColumns(columns_with_nulls) for batch_id in (1, 3, 2)
    )
    batches = [
        initial_df,
        newest_df.union(newest_df),
        late_df.limit(0),
        late_df,
        newest_df,
    ]
    for batch_df in batches:
        upsert(table, batch_df, KEY, BY_YEAR)
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(
        curate(reduce(DataFrame.union, batches), KEY)
    )
    assert len(table.current().layers) == 3


def test_deleted_row_does_not_block_upsert_of_older_version(spark, table):
    upsert(table, fetch(spark, 5), KEY, BY_YEAR)
    table.amend(
        fetch(spark, 5).limit(0),
        KEY,
        BY_YEAR,
        lambda snapshot: snapshot.read().filter("series_id = 0"),
    )
    upsert(table, fetch(spark, 6).filter("series_id = 1"), KEY, BY_YEAR)
    upsert(table, fetch(spark, 1), KEY, BY_YEAR)
    result_df = table.read().filter("series_id < 3 AND year(date) = 2026")
    assert collect_sorted_rows(result_df, "series_id", "value") == [
        (0, 1),
        (1, 6),
        (2, 5),
    ]


def test_multi_year_upsert_does_not_write_a_file_per_task_and_year(
    spark, table, tmp_path
):
    for batch_id in range(2):
        upsert(table, fetch(spark, batch_id, years=12), KEY, BY_YEAR)
    num_tasks = max(6, spark.sparkContext.defaultParallelism)
    assert (
        len(list((tmp_path / table.current().layers[1].path).rglob("*.parquet")))
        < 12 + num_tasks
    )
