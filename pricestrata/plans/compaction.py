"""Compaction: deduplicate overlapping raw fetches into curated snapshots with one row per natural key."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from pricestrata.concurrency import run_concurrently
from pricestrata.datasets import DATASETS, MARKET_FOOD, PRODUCE_RETAIL
from pricestrata.errors import raise_on_failures
from pricestrata.functions import quoted
from pricestrata.ingest import crowd
from pricestrata.operators.dedup import curate, identity_columns
from pricestrata.operators.joins import join_group_aggregates
from pricestrata.operators.skew import KeyRangePartitioner, coalesce_if_small
from pricestrata.registry import DatasetSpec
from pricestrata.reporting import create_empty_df, create_report_df
from pricestrata.session import new_work_folder
from pricestrata.sources.tables import read_table
from pricestrata.store.lake import Lake, JobOutcome
from pricestrata.store.layout import curate_by_partition, choose_layout
from pricestrata.store.snapshots import CuratedLayer

DUPLICATION_THRESHOLD_PCT = 5.0

_COMPACTION_STATS_SCHEMA = "dataset string, raw_rows bigint, curated_rows bigint, removed bigint, pct_removed double"
_CROWD_REPORT_SCHEMA = """id bigint, product_code string, barcode string, product_name string, retailer string, price double,
    currency string, date date, location_country_code string, fetched_at timestamp, raw_rows bigint"""


@dataclass(frozen=True)
class CompactionStats:
    """A dataset's row counts before and after compaction."""

    dataset: str
    raw_rows: int
    curated_rows: int
    keyed: bool

    @property
    def removed(self) -> int:
        return self.raw_rows - self.curated_rows

    @property
    def pct_removed(self) -> float:
        """Percentage of rows removed, rounded half to even to one decimal. ``Fraction`` avoids float error on ties."""
        return float(round(Fraction(100 * self.removed, self.raw_rows), 1))

    @property
    def flagged(self) -> bool:
        return self.pct_removed >= DUPLICATION_THRESHOLD_PCT

    @property
    def over_limit(self) -> bool:
        return self.pct_removed > DUPLICATION_THRESHOLD_PCT

    @property
    def figures(self) -> tuple[str, int, int, int, float]:
        return (
            self.dataset,
            self.raw_rows,
            self.curated_rows,
            self.removed,
            self.pct_removed,
        )


def compact(
    lake: Lake, names: Iterable[str] | None = None
) -> JobOutcome[CompactionStats]:
    """Rebuild the snapshots of the named datasets (all by default), skipping datasets with no raw rows.

    Only raw rows are read, never a previous snapshot, so a rerun recovers from a wrong key or an interrupted run. Row
    counts come from the files, because job counters overcount when tasks are retried after an executor is lost.
    """
    return lake.run_per_scan(lake.registry.pick(names), partial(rebuild, lake))


def rebuild(lake: Lake, specs: Sequence[DatasetSpec]) -> dict[str, CompactionStats]:
    """Compact datasets that are stored together and share a natural key in a single job."""
    spec, raw_state = specs[0], lake.raw.state(specs)
    counts = lake.raw.count_rows(specs)
    if not (before := counts.by_dataset):
        return {}
    raw_df = coalesce_if_small(lake.raw.read(specs))
    layout = choose_layout(spec, raw_df)
    key_cols = identity_columns(raw_df.columns, spec.natural_key)
    ranges = KeyRangePartitioner.plan(
        raw_df, key_cols, sum(before.values()), load=counts.load
    )
    # "dataset" is never null, but the schema must mark it non-nullable to avoid an extra sort on write.
    non_null_df = raw_df.withColumn("dataset", coalesce("dataset", lit("")))
    curated_df = curate_by_partition(
        non_null_df, spec.natural_key, layout, ranges, keep_part=True
    )
    after = lake.curated.replace(
        curated_df,
        layout,
        spec.sort_order,
        raw_state,
        gather=len(before) > 2 and not ranges,
    )
    return {
        name: CompactionStats(name, raw_count, after[name], spec.keyed)
        for name, raw_count in before.items()
    }


def compact_rows(
    raw_df: DataFrame, spec: DatasetSpec, curated_layer: CuratedLayer
) -> DataFrame:
    """Rebuild one dataset's snapshot from the given raw rows and return the written snapshot."""
    raw_df = raw_df.drop("dataset")
    layout = choose_layout(spec, raw_df)
    ranges = KeyRangePartitioner.plan(
        raw_df, identity_columns(raw_df.columns, spec.natural_key), raw_df.count()
    )
    curated_df = curate_by_partition(
        raw_df, spec.natural_key, layout, ranges, keep_part=True
    )
    return curated_layer.table(spec.name).replace(curated_df, layout, spec.sort_order)


def measure_duplication(
    lake: Lake, names: Iterable[str] | None = None
) -> JobOutcome[CompactionStats]:
    """Count the duplicate rows that :func:`compact` would remove. Reads only the key columns and writes nothing."""

    def count_keys(specs: Sequence[DatasetSpec]) -> dict[str, CompactionStats]:
        raw_df = lake.raw.read(specs)
        key = specs[0].natural_key
        if raw_df is None:
            return {}
        keys_df = raw_df.groupBy(
            *map(quoted, identity_columns(raw_df.columns, key))
        ).agg(count("*").alias("_copies"))
        counts = keys_df.groupBy("dataset").agg(F.sum("_copies"), count("*")).collect()
        return {
            name: CompactionStats(name, raw_count, key_count, bool(key))
            for name, raw_count, key_count in counts
        }

    return lake.run_per_scan(lake.registry.pick(names), count_keys)


def compaction_report(
    spark: SparkSession, dataset_stats: Iterable[CompactionStats]
) -> DataFrame:
    rows = sorted((*stats.figures, stats.flagged) for stats in dataset_stats)
    return create_report_df(spark, rows, f"{_COMPACTION_STATS_SCHEMA}, flagged boolean")


def duplication_report(
    spark: SparkSession, dataset_stats: Iterable[CompactionStats]
) -> DataFrame:
    """Return one row per dataset, sorted by duplicate percentage in descending order."""
    sorted_stats = sorted(
        dataset_stats, key=lambda stats: (-stats.pct_removed, stats.dataset)
    )
    rows = [(*stats.figures, stats.keyed, stats.over_limit) for stats in sorted_stats]
    return create_report_df(
        spark, rows, f"{_COMPACTION_STATS_SCHEMA}, keyed boolean, over_limit boolean"
    )


def select_market_snapshot_columns(raw_df: DataFrame) -> DataFrame:
    """Select the market price snapshot columns in order: natural key, remaining data columns, lineage columns."""
    key = MARKET_FOOD.natural_key
    lineage_cols = ("fetched_at", "row_id")
    return raw_df.select(
        *key,
        *raw_df.drop(*key, *lineage_cols, "dataset", "batch_no").columns,
        *lineage_cols,
    )


def compact_market_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and return the curated market prices, keeping the latest fetch of each price."""
    raw_df = select_market_snapshot_columns(
        read_table(spark, data_dir, "market_prices")
    )
    return compact_rows(
        raw_df, MARKET_FOOD, CuratedLayer(spark, new_work_folder(spark, "curated"))
    )


def compact_produce_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the curated produce quotes. They have no natural key, so only identical re-fetches are deduplicated."""
    df = curate(
        read_table(spark, data_dir, "produce_quotes"), PRODUCE_RETAIL.natural_key
    )
    curated_layer = CuratedLayer(spark, new_work_folder(spark, "curated"))
    datasets = list(
        curated_layer.replace(
            df, choose_layout(PRODUCE_RETAIL, df), PRODUCE_RETAIL.sort_order
        )
    )
    return (
        curated_layer.read_together(datasets)
        if datasets
        else df.select("dataset", *df.drop("dataset").columns)
    )


def compact_crowd_mixed_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact crowd reports stored in the current and legacy schemas, adding the raw row count for each key.

    Legacy rows have a null id, so they deduplicate to a single row whose ``raw_rows`` shows how many were merged.
    """
    spec = DATASETS[crowd.DATASET]
    lake = Lake.at(spark, new_work_folder(spark, "lake"))
    reader = partial(read_table, spark, data_dir)
    run_concurrently(
        spark,
        lambda feed: feed.ingest(reader, lake),
        [crowd.CROWD_DUMPS, crowd.PRODUCT_SEARCH],
    )

    report_df = create_empty_df(spark, _CROWD_REPORT_SCHEMA)
    raw_df = lake.raw.read([spec])
    if raw_df is None:
        return report_df
    raw_df = raw_df.unionByName(report_df.drop("raw_rows"), allowMissingColumns=True)
    snapshot_df = compact_rows(raw_df, spec, lake.curated)
    raw_counts_df = raw_df.groupBy(*spec.natural_key).agg(count("*").alias("raw_rows"))
    return join_group_aggregates(snapshot_df, raw_counts_df, spec.natural_key).select(
        *report_df.columns
    )


def compact_store_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact every registered dataset by its natural key and report the number of rows removed from each.

    If a dataset cannot be read, ``DatasetsFailed`` is raised after the other datasets finish.
    """
    outcome = compact(Lake.over_tables(spark, data_dir))
    return raise_on_failures(
        compaction_report(spark, outcome.results.values()), outcome.failures
    )


def duplication_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which datasets have too many duplicates to query uncompacted. Raises ``DatasetsFailed`` on errors."""
    outcome = measure_duplication(Lake.over_tables(spark, data_dir))
    return raise_on_failures(
        duplication_report(spark, outcome.results.values()), outcome.failures
    )
