"""Incremental compaction: merge new raw batches into snapshots instead of rebuilding them."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit, when

from pricestrata.datasets import LABOR_CPI, SERIES_KEY
from pricestrata.functions import quoted
from pricestrata.operators.dedup import (
    curate,
    get_ordering_columns,
    identity_columns,
    keep_first,
    latest_first_order,
)
from pricestrata.operators.joins import join_group_aggregates, estimate_row_bytes
from pricestrata.operators.skew import (
    BROADCAST_BYTES,
    KeyDistribution,
    KeyRangePartitioner,
    get_partitionable_columns,
    get_series_key_columns,
)
from pricestrata.plans.compaction import CompactionStats, rebuild
from pricestrata.registry import DatasetSpec
from pricestrata.session import new_work_folder
from pricestrata.sources.tables import read_table
from pricestrata.store.lake import Lake, JobOutcome
from pricestrata.store.layout import (
    PARTITION_COLUMN,
    curate_by_partition,
    apply_in_storage_order,
    choose_layout,
    partition_id_column,
)
from pricestrata.store.raw import RawFolders
from pricestrata.store.snapshots import Snapshot, SnapshotTable

NEW_KEY_RATIO_THRESHOLD = 0.25
# When partitioning by series, each task writes a file to every table partition. Above this count, files get too small.
PARTITION_COUNT_THRESHOLD = 10


def upsert(
    table: SnapshotTable,
    raw_df: DataFrame,
    key: Sequence[str],
    layout: str,
    built_from: Mapping[str, Any] | None = None,
) -> None:
    """Upsert raw batches into a curated table, writing only inserts and updates. A new table uses ``layout``.

    The result matches a full compaction, even if batches arrive out of order or more than once.
    """
    curated_df = curate(raw_df, key)
    key_cols = identity_columns(curated_df.columns, key)
    if snapshot := table.current():
        new_df = raw_df.select(*map(quoted, curated_df.columns))
        _upsert_latest_rows(snapshot, new_df, key_cols, built_from)
    else:
        key_stats = KeyDistribution.measure(
            raw_df, get_partitionable_columns(raw_df, key_cols)
        )
        ranges = KeyRangePartitioner.plan(
            raw_df, key_cols, key_stats.size, load=key_stats
        )
        table.replace(
            curate_by_partition(raw_df, key, layout, ranges, keep_part=True),
            layout,
            key_cols,
            built_from,
        )


def _upsert_latest_rows(
    snapshot: Snapshot,
    new_df: DataFrame,
    key_cols: Sequence[str],
    built_from: Mapping[str, Any] | None,
) -> None:
    """Upsert the new rows that are the latest for their key across both new and stored rows.

    Only the key and ordering columns of the affected partitions are read from the snapshot. If the new keys are few
    relative to the stored rows and small enough to broadcast, only stored rows with matching keys are shuffled.
    """
    keys_df = new_df.select(*map(quoted, key_cols))
    key_sizes_df = keys_df.withColumns(
        {
            PARTITION_COLUMN: partition_id_column(snapshot.layout),
            "_bytes": estimate_row_bytes(),
        }
    )
    key_stats = KeyDistribution.measure(
        key_sizes_df,
        get_series_key_columns(keys_df, key_cols)
        or get_partitionable_columns(keys_df, key_cols),
        PARTITION_COLUMN,
        ["_bytes"],
    )
    affected_partitions = set(key_stats.groups)
    new_count = key_stats.size
    dedup_cols = (*key_cols, *get_ordering_columns(new_df.columns, key_cols))
    stored_df = snapshot.read_rivals(affected_partitions, dedup_cols)
    available_cols = [quoted(name) for name in dedup_cols if name in stored_df.columns]
    existing_df = stored_df.select(*available_cols, lit(False).alias("_is_new"))
    existing_count = sum(
        layer.rows_in(affected_partitions) for layer in snapshot.layers
    )
    is_small_update = new_count < NEW_KEY_RATIO_THRESHOLD * snapshot.layers[0].rows
    if is_small_update and sum(
        group["_bytes"] for group in key_stats.groups.values()
    ) <= BROADCAST_BYTES.of(new_df.sparkSession):
        existing_df = join_group_aggregates(
            existing_df, broadcast(keys_df), key_cols, "semi"
        )
        existing_count = min(existing_count, new_count * len(snapshot.layers))
    candidates_df = new_df.withColumn("_is_new", lit(True)).unionByName(
        existing_df, allowMissingColumns=True
    )
    order = [*latest_first_order(new_df.columns, key_cols), "_is_new"]
    by_series = (
        key_stats.is_fine and len(affected_partitions) <= PARTITION_COUNT_THRESHOLD
    )
    if ranges := KeyRangePartitioner.plan(
        keys_df,
        key_cols,
        new_count + existing_count,
        bool(key_stats.hot),
        key_stats,
        by_series,
    ):
        latest_df = apply_in_storage_order(
            candidates_df,
            snapshot.layout,
            ranges,
            lambda df: keep_first(df, [PARTITION_COLUMN, *key_cols], order),
        )
    else:
        latest_df = keep_first(candidates_df, key_cols, order)
    snapshot.patch(
        latest_df.filter("_is_new").drop("_is_new"),
        key_cols,
        built_from,
        gather=not ranges,
        won_by=dedup_cols,
    )


def compact_incrementally(
    lake: Lake, names: Iterable[str] | None = None
) -> JobOutcome[CompactionStats]:
    """Produce the same snapshots as a full compaction, reading only the batches added since the last compaction."""
    raw_store = lake.batch_folders

    def merge_or_rebuild(specs: Sequence[DatasetSpec]) -> dict[str, CompactionStats]:
        (spec,) = specs
        table = lake.curated.table(spec.name)
        if not _merge_new_batches(table, raw_store, spec):
            return rebuild(lake, specs)
        raw_count = raw_store.count_rows(specs).by_dataset[spec.name]
        return {
            spec.name: CompactionStats(
                spec.name, raw_count, table.current().count(), spec.keyed
            )
        }

    return lake.run_per_scan(lake.registry.pick(names), merge_or_rebuild)


def _merge_new_batches(
    table: SnapshotTable, raw_store: RawFolders, spec: DatasetSpec
) -> bool:
    """Merge new batches. Return False if a rebuild is needed, e.g. a merged batch, the key or the schema changed."""
    snapshot = table.current()
    state = raw_store.state([spec])
    previous_state = snapshot and snapshot.built_from
    if previous_state == state:
        return True
    if (
        not previous_state
        or previous_state["rules"] != state["rules"]
        or not previous_state["batches"].items() < state["batches"].items()
    ):
        return False
    new_df = raw_store.read_batches(
        spec, state["batches"].keys() - previous_state["batches"].keys()
    ).drop("dataset")
    if set(curate(new_df, spec.natural_key).dtypes) != set(snapshot.read([]).dtypes):
        return False
    upsert(table, new_df, spec.natural_key, snapshot.layout, state)
    return True


def label_changes(
    before_df: DataFrame, after_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Add an ``action`` column to ``after_df``: inserted, updated (the key's ``row_id`` changed) or kept."""
    previous_id = col("_earlier_row_id")
    action = (
        when(previous_id.isNull(), "inserted")
        .when(previous_id == col("row_id"), "kept")
        .otherwise("updated")
    )
    df = join_group_aggregates(
        after_df,
        before_df.select(*key, col("row_id").alias("_earlier_row_id")),
        key,
        "left",
    )
    return df.select(*after_df.columns, action.alias("action"))


def upsert_curated_series(
    spark: SparkSession, data_dir: str, last_compacted_batch: int = 3
) -> DataFrame:
    """Compact the series history up to a given batch, upsert the later batches, and report the action for each key."""
    key = ("dataset", *SERIES_KEY)
    history_df = read_table(spark, data_dir, "series_history").select(
        *key, "value", "fetched_at", "row_id", "batch_no"
    )
    is_new = col("batch_no") > last_compacted_batch
    table = SnapshotTable(spark, new_work_folder(spark, "series"))
    layout = choose_layout(LABOR_CPI, history_df)
    before_df = table.replace(curate(history_df.filter(~is_new), key), layout, key)
    upsert(table, history_df.filter(is_new), key, layout)
    return label_changes(before_df, table.read(), key)
