"""Tests for writing and compacting datasets that are too large to sort in a single task."""

from __future__ import annotations

from dataclasses import replace
from itertools import pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, expr, lit, when

from pricestrata import DATASETS, Lake, Registry
from pricestrata.operators.dedup import curate, identity_columns
from pricestrata.operators.skew import (
    HOT_KEY_ROWS,
    MAX_OPEN_FILES,
    ROWS_PER_TASK,
    KeyRangePartitioner,
)
from pricestrata.plans.compaction import compact, compact_rows
from pricestrata.store.layout import (
    SINGLE_PARTITION_LAYOUT,
    PARTITION_COLUMN,
    period_layout,
    curate_by_partition,
)
from pricestrata.store.raw import RawFolders, RawTables
from tests.support import with_read_counter, day, get_physical_plan, collect_sorted_rows

SERIES_SPEC = DATASETS["macro_cpi"]


@pytest.fixture(autouse=True)
def small_tasks(configure):
    configure({ROWS_PER_TASK.setting: 200})


def fetches(spark):
    """Build two fetches of 600 series, each with one value per year for two years."""
    return spark.range(2400, numPartitions=4).selectExpr(
        f"'{SERIES_SPEC.name}' AS dataset",
        "timestamp(id div 1200) AS fetched_at",
        "format_string('s%03d', id % 600) AS series_id",
        "make_date(2025 + (id div 600) % 2, 1, 1) AS date",
        "double(id % 1200) AS value",
    )


def get_write_plan(spark, output_dir) -> str:
    """Return the physical plan of the latest write to a directory, including any sort added by the writer."""
    spark._jsc.sc().listenerBus().waitUntilEmpty()
    executions = spark._jsparkSession.sharedState().statusStore().executionsList()
    plans = (
        executions.apply(i).physicalPlanDescription()
        for i in reversed(range(executions.size()))
    )
    return next(
        plan for plan in plans if "WriteFiles" in plan and str(output_dir) in plan
    ).partition("== Initial Plan")[0]


def test_compaction_writes_bounded_files_with_disjoint_key_ranges(spark, tmp_path):
    lake = Lake.at(spark, str(tmp_path))
    lake.raw.write_runs(fetches(spark), "feed")
    assert (
        compact(lake, [SERIES_SPEC.name]).results[SERIES_SPEC.name].curated_rows == 1200
    )
    tables = [
        pq.ParquetFile(file).read()
        for file in tmp_path.glob("curated/*/*/part=2025/*.parquet")
    ]
    keys_per_file = sorted(table["series_id"].to_pylist() for table in tables)
    assert sum(map(len, keys_per_file)) == 600 and max(map(len, keys_per_file)) <= 200
    assert all(
        max(prev_keys) < min(next_keys)
        for prev_keys, next_keys in pairwise(keys_per_file)
    )


@pytest.mark.parametrize("whole_lake", [True, False])
def test_deduplication_and_write_share_a_sort(spark, tmp_path, configure, whole_lake):
    configure({"spark.sql.ui.explainMode": "simple"})
    lake = Lake.at(spark, str(tmp_path))
    lake.raw.write_runs(fetches(spark), "feed")
    if whole_lake:
        compact(lake, [SERIES_SPEC.name])
    else:
        compact_rows(fetches(spark), SERIES_SPEC, lake.curated)
    assert get_write_plan(spark, tmp_path / "curated").count("Sort [") == 1
    curated_df = lake.curated.read(SERIES_SPEC.name)
    assert curated_df.count() == 1200 and PARTITION_COLUMN not in curated_df.columns
    for file in (tmp_path / "curated").rglob("*.parquet"):
        keys = pq.ParquetFile(file).read()["series_id"].to_pylist()
        assert keys == sorted(keys)


@pytest.mark.parametrize("key", [SERIES_SPEC.natural_key, ()])
@pytest.mark.parametrize("layout", [period_layout("date", 12), SINGLE_PARTITION_LAYOUT])
def test_deduplication_and_repartitioning_share_a_shuffle(spark, key, layout):
    df = fetches(spark)
    partitioner = KeyRangePartitioner.plan(df, identity_columns(df.columns, key), 2400)
    assert (
        get_physical_plan(curate_by_partition(df, key, layout, partitioner)).count(
            "Exchange "
        )
        == 1
    )


@pytest.mark.parametrize("key", [SERIES_SPEC.natural_key, (), ("series_id", "absent")])
def test_curate_by_partition_matches_curate_for_hot_and_null_keys(
    spark, configure, key
):
    configure({HOT_KEY_ROWS.setting: 100})
    null_date_df = fetches(spark).withColumn("date", lit(None).cast("date"))
    df = (
        fetches(spark)
        .union(null_date_df)
        .union(null_date_df.withColumn("series_id", lit(None).cast("string")))
    )
    partitioner = KeyRangePartitioner.plan(df, identity_columns(df.columns, key), 7200)
    assert len(partitioner.hot) == 1
    assert collect_sorted_rows(
        curate_by_partition(df, key, period_layout("date", 12), partitioner)
    ) == collect_sorted_rows(curate(df, key))


def make_consolidated_lake(df, lake_dir, key=SERIES_SPEC.natural_key) -> Lake:
    """Build a lake with three datasets sharing one consolidated raw table."""
    specs = [
        replace(SERIES_SPEC, name=name, natural_key=key, raw_table="all")
        for name in (SERIES_SPEC.name, "other", "empty")
    ]
    return replace(
        Lake.at(df.sparkSession, str(lake_dir), Registry(specs)),
        raw=RawTables(lambda _: df),
    )


def test_consolidated_table_row_count_and_hot_key_detection_share_a_scan(
    spark, tmp_path
):
    df, read_counter = with_read_counter(fetches(spark))
    assert (
        compact(make_consolidated_lake(df, tmp_path)).results[SERIES_SPEC.name].raw_rows
        == 2400
    )
    assert read_counter.value == 3 * 2400


@pytest.mark.parametrize(
    ("key", "distinct"),
    [(SERIES_SPEC.natural_key, 1), ((), 1200), (("series_id", "absent"), 1200)],
)
def test_consolidated_table_counts_are_exact_with_nulls_and_duplicates(
    spark, tmp_path, configure, key, distinct
):
    configure({HOT_KEY_ROWS.setting: 100})
    null_key_columns = {
        "dataset": lit("other"),
        "series_id": lit(None),
        "date": lit(None),
    }
    unregistered_df = fetches(spark).withColumn(
        "dataset", when(col("value") < 600, "unregistered")
    )
    df = (
        fetches(spark)
        .union(fetches(spark))
        .union(fetches(spark).withColumns(null_key_columns))
        .union(unregistered_df)
    )
    outcome = compact(make_consolidated_lake(df, tmp_path, key))
    counts = {
        name: (stats.raw_rows, stats.curated_rows)
        for name, stats in outcome.results.items()
    }
    assert (
        counts == {SERIES_SPEC.name: (4800, 1200), "other": (2400, distinct)}
        and not outcome.failures
    )


@pytest.mark.parametrize(("batch", "files"), [("id div 200", 4), ("id % 10", 10)])
def test_batches_are_shuffled_only_when_scattered_across_partitions(
    spark, tmp_path, batch, files
):
    df = spark.range(400, numPartitions=4).withColumn("dataset", lit("d"))
    RawFolders(spark, str(tmp_path)).write(
        df, lit(day("2026-01-01")), expr(f"concat('20260101_', {batch})")
    )
    assert [
        pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet")
    ] == [400 // files] * files


@pytest.mark.parametrize("batch", ["id div 200", "id % 10"])
def test_unordered_batches_are_written_without_a_sort(
    spark, tmp_path, configure, batch
):
    configure({"spark.sql.ui.explainMode": "simple"})
    original_conf = spark.conf.getAll
    df = spark.range(400, numPartitions=4).withColumn("dataset", lit("d"))
    RawFolders(spark, str(tmp_path)).write(
        df, lit(day("2026-01-01")), expr(f"concat('20260101_', {batch})")
    )
    assert "Sort [" not in get_write_plan(spark, tmp_path)
    assert spark.conf.getAll == original_conf
    assert (
        spark.sql("SHOW VIEWS IN global_temp")
        .filter("namespace = 'global_temp'")
        .isEmpty()
    )


@pytest.mark.parametrize("open_files", [2, 16])
def test_interleaved_batches_preserve_nulls_and_duplicates(
    spark, tmp_path, configure, open_files
):
    configure({MAX_OPEN_FILES.setting: open_files})
    df = spark.range(100, numPartitions=1).selectExpr(
        "'d' AS dataset", "id % 5 AS batch", "nullif(id % 3, 0) AS key"
    )
    raw_layer = RawFolders(spark, str(tmp_path))
    run_id = expr("concat('20260101_', batch)")
    for input_df in (df, df.filter("batch = 1"), df.limit(0)):
        raw_layer.write(input_df, lit(day("2026-01-01")), run_id)
    assert collect_sorted_rows(
        raw_layer.read_as(df.schema), "run", "batch", "key"
    ) == collect_sorted_rows(df.select(run_id, "batch", "key"))
    assert len(list(tmp_path.rglob("*.parquet"))) == 5
