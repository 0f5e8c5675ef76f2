from __future__ import annotations

import random
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, raise_error

from pricestrata import DATASETS
from pricestrata.operators.skew import ROWS_PER_TASK
from pricestrata.plans.incremental import upsert
from pricestrata.session import get_shared_folder
from pricestrata.store.raw import RawFolders
from pricestrata.store.snapshots import MAX_PATCHES, SnapshotTable
from tests.support import (
    day,
    make_dataframe,
    utc_timestamp,
    get_physical_plan,
    collect_sorted_rows,
)

TODAY = day("2026-09-01")
BATCH_SCHEMA = "dataset string, batch_no int, fetched_at timestamp, value double"
VERSIONS_SCHEMA = "id int, value string, fetched_at timestamp, row_id bigint"
OLD = utc_timestamp("2026-01-31 23:00")
NEW = utc_timestamp("2026-02-01 01:00")


@pytest.fixture
def table(spark, tmp_path) -> SnapshotTable:
    return SnapshotTable(spark, str(tmp_path / "a table"))


def test_write_daily_partitions_batch_by_latest_fetch_and_overwrites_partition(
    spark, tmp_path
):
    raw_store = RawFolders(spark, str(tmp_path))
    spec = DATASETS["macro_cpi"]
    rows = [
        (spec.name, 1, OLD, 1),
        (spec.name, 1, NEW, 2),
        (spec.name, 1, None, 3),
        (spec.name, 2, None, 4),
    ]
    raw_store.write_daily(make_dataframe(spark, BATCH_SCHEMA, rows), TODAY)
    partition_paths = [
        batch.path.partition("macro_cpi/")[2] for batch in raw_store.batches(spec)
    ]
    assert partition_paths == [
        "year=2026/month=02/run=20260201",
        "year=2026/month=09/run=20260901",
    ]

    raw_store.write_daily(
        make_dataframe(spark, BATCH_SCHEMA, [(spec.name, 3, NEW, 5)]), TODAY
    )
    assert collect_sorted_rows(raw_store.read([spec]), "value") == [(4,), (5,)]


def test_rejects_columns_that_collide_with_partition_columns(spark, tmp_path):
    with pytest.raises(ValueError, match="Rename Year"):
        RawFolders(spark, str(tmp_path)).write_daily(
            make_dataframe(spark, f"{BATCH_SCHEMA}, Year int", []), TODAY
        )


def test_replace_preserves_snapshot_isolation(spark, table):
    assert table.read() is None
    previous_df = table.replace(spark.range(2))
    table.replace(previous_df.selectExpr("id + 10 AS id"))
    assert (collect_sorted_rows(previous_df), collect_sorted_rows(table.read())) == (
        [(0,), (1,)],
        [(10,), (11,)],
    )
    assert len(table.superseded()) == 1


def test_upsert_does_not_rewrite_existing_files(spark, table):
    upsert(
        table,
        make_dataframe(
            spark,
            VERSIONS_SCHEMA,
            [(1, "a", NEW, 1), (2, "b", NEW, 2), (None, "c", OLD, 3)],
        ),
        ["id"],
        "id % 2",
    )
    original_files = set(table.read().inputFiles())
    late_df = make_dataframe(
        spark,
        f"{VERSIONS_SCHEMA}, note string",
        [(2, "outdated", OLD, 4, "x"), (None, "d", NEW, 5, "y")],
    )
    for _ in range(2):
        upsert(table, late_df, ["id"], "id % 2")
        assert collect_sorted_rows(table.read(), "id", "value", "note") == [
            (None, "d", "y"),
            (1, "a", None),
            (2, "b", None),
        ]
    assert original_files and original_files < set(table.read().inputFiles())


def test_upsert_writes_only_inserted_and_updated_rows(spark, table):
    upsert(
        table,
        make_dataframe(
            spark, VERSIONS_SCHEMA, [(key, "a", OLD, key) for key in range(100)]
        ),
        ["id"],
        "id % 2",
    )
    updates_df = make_dataframe(
        spark,
        VERSIONS_SCHEMA,
        [
            (1, "a", OLD, 1),
            (2, "lost", OLD, 0),
            (3, "won", NEW, 200),
            (100, "new", OLD, 201),
        ],
    )
    upsert(table, updates_df, ["id"], "id % 2")
    snapshot = table.current()
    assert [layer.rows for layer in snapshot.layers] == [
        100,
        2,
    ] and snapshot.count() == 101
    upsert(table, updates_df, ["id"], "id % 2")
    assert table.current() == snapshot


def test_patch_compaction_does_not_restore_deleted_rows(spark, table):
    rng, expected = random.Random(1), dict.fromkeys(range(40), 0)
    table.replace(
        make_dataframe(spark, "id int, value int", expected.items()), "id % 2"
    )
    for step in range(1, MAX_PATCHES + 4):
        keys = rng.sample(range(50), 4)
        expected = {
            key: value for key, value in expected.items() if key not in keys
        } | dict.fromkeys(keys[:2], step)
        updates_df = make_dataframe(
            spark, "id int, value int", [(key, step) for key in keys[:2]]
        )
        table.amend(
            updates_df,
            ["id"],
            "id % 2",
            lambda snapshot: snapshot.read().filter(col("id").isin(keys)),
        )
    assert collect_sorted_rows(table.read()) == sorted(expected.items())
    assert (
        len(table.current().layers) <= MAX_PATCHES
        and table.current().layers[0].rows == 40
    )


def test_large_upserts_write_only_changed_rows_and_limit_rows_per_file(
    spark, table, configure, either_size
):
    configure({ROWS_PER_TASK.setting: 100})
    batches = [
        ("a", OLD, range(400)),
        ("b", NEW, range(200, 600)),
        ("c", OLD, range(500, 800)),
    ]
    for i, (value, fetched_at, keys) in enumerate(batches):
        rows = [
            (key, value, fetched_at, row_id)
            for row_id, key in enumerate([*keys, *[None] * 20], i * 1000)
        ]
        upsert(table, make_dataframe(spark, VERSIONS_SCHEMA, rows), ["id"], "id % 2")
    assert collect_sorted_rows(table.read(), "id", "value") == [
        (None, "b"),
        *enumerate("a" * 200 + "b" * 400 + "c" * 200),
    ]
    assert [layer.rows for layer in table.current().layers] == [401, 401, 200]
    assert (
        max(pq.read_metadata(file).num_rows for file in table.read().inputFiles())
        <= 100
    )


@pytest.mark.parametrize(("size", "shuffles"), [(400, 1), (2000, 2)])
def test_patches_over_task_row_limit_are_read_with_range_partitioning(
    spark, table, configure, size, shuffles
):
    configure({ROWS_PER_TASK.setting: 100})
    table.replace(
        make_dataframe(
            spark, "id int, value int", [(key, 0) for key in [*range(size), 399]]
        ),
        "id % 2",
    )
    table.current().patch(
        make_dataframe(spark, "id int, value int", [(key, 1) for key in range(200)]),
        ["id"],
    )
    table.amend(
        make_dataframe(spark, "id int, value int", [(9, 2)]),
        ["id"],
        "id % 2",
        lambda snapshot: snapshot.read().filter("id < 10"),
    )
    assert collect_sorted_rows(table.read()) == sorted(
        [(9, 2), (399, 0), *((key, int(key < 200)) for key in range(10, size))]
    )
    plan = get_physical_plan(table.read())
    assert (
        "Exchange hashpartitioning" not in plan
        and plan.count("Exchange rangepartitioning") == shuffles
    )


def test_write_runs_sorts_rows_and_sets_file_count_by_batch_size(spark, tmp_path):
    raw_store = RawFolders(spark, str(tmp_path))
    runs_df = spark.range(4000, numPartitions=20).selectExpr(
        "'d' AS dataset", "timestamp(id % 10) AS fetched_at", "-id AS key"
    )
    raw_store.write_runs(runs_df, "feed", ["key"])
    files = list(tmp_path.rglob("*.parquet"))
    keys = pq.ParquetFile(files[0]).read()["key"].to_pylist()
    assert len(files) == 10 and keys == sorted(keys)


def test_upsert_after_full_compaction(spark, table):
    table.replace(
        make_dataframe(spark, VERSIONS_SCHEMA, [(1, "a", OLD, 1), (2, "b", OLD, 2)])
    )
    upsert(
        table,
        make_dataframe(spark, VERSIONS_SCHEMA, [(2, "c", NEW, 3)]),
        ["id"],
        "id % 2",
    )
    assert collect_sorted_rows(table.read(), "id", "value") == [(1, "a"), (2, "c")]


def test_failed_upsert_leaves_table_unchanged(spark, table):
    upsert(
        table, make_dataframe(spark, VERSIONS_SCHEMA, [(1, "a", OLD, 1)]), ["id"], "id"
    )
    failing_df = table.read().withColumn("value", raise_error("stopped").cast("string"))
    with pytest.raises(Exception, match="stopped"):
        upsert(table, failing_df, ["id"], "id")
    assert collect_sorted_rows(table.read(), "value") == [("a",)]


def test_rejects_commit_from_stale_snapshot(spark, table):
    table.replace(spark.range(1))
    stale_snapshot = table.current()
    table.replace(spark.range(5))
    with pytest.raises(FileExistsError):
        stale_snapshot.patch(spark.range(2), ["id"])
    assert table.read().count() == 5


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"}, sparkContext=context
    )
    assert get_shared_folder(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
