from __future__ import annotations

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from pricestrata.definitions import read_definition
from pricestrata.plans.publishing import (
    PublishRefusedError,
    RowCountRegression,
    publish,
    publish_snapshot,
)
from pricestrata.store.snapshots import CuratedLayer
from tests.support import assert_same_table, make_dataframe, run_sql


def make_curated_snapshot(spark, curated_dir: Path, **row_counts: int) -> CuratedLayer:
    curated = CuratedLayer(spark, str(curated_dir))
    rows = [
        (name, i) for name, row_count in row_counts.items() for i in range(row_count)
    ]
    curated.replace(make_dataframe(spark, "dataset string, id int", rows))
    return curated


def count_published_rows(spark, target_dir: Path) -> dict[str, int]:
    manifest = json.loads(max(target_dir.glob("manifests/*.json")).read_text())
    return {
        entry["dataset"]: spark.read.parquet(str(target_dir / entry["path"])).count()
        for entry in manifest["datasets"]
    }


def test_manifest_matches_exported_files(spark, data_dir, tmp_path):
    manifest_df = publish_snapshot(spark, data_dir, str(tmp_path))
    expected = run_sql(
        data_dir, read_definition("pricestrata.plans", "manifest_figures")
    )
    assert_same_table(manifest_df.drop("size_bytes").toArrow(), expected)
    assert count_published_rows(spark, tmp_path) == dict(
        manifest_df.select("dataset", "row_count").collect()
    )
    for entry in manifest_df.collect():
        assert entry.size_bytes == sum(
            file.stat().st_size
            for file in tmp_path.glob(f"*/{entry.dataset}/*.parquet")
        )


def test_row_count_regression_blocks_publish_unless_forced(spark, tmp_path):
    target_dir = tmp_path / "published"
    publish(
        make_curated_snapshot(spark, tmp_path / "full", same=1, shrunk=4, lost=2),
        str(target_dir),
    )
    stale_snapshot = make_curated_snapshot(
        spark, tmp_path / "stale", same=1, shrunk=3, new=9
    )
    files_before = set(target_dir.rglob("*"))

    with pytest.raises(PublishRefusedError) as exc_info:
        publish(stale_snapshot, str(target_dir))
    assert exc_info.value.shrinkages == [
        RowCountRegression("lost", 2, 0),
        RowCountRegression("shrunk", 4, 3),
    ]
    assert [regression.pct_change for regression in exc_info.value.shrinkages] == [
        -100,
        -25,
    ]
    assert set(target_dir.rglob("*")) == files_before

    publish(stale_snapshot, str(target_dir), force=True)
    assert count_published_rows(spark, target_dir) == {"same": 1, "shrunk": 3, "new": 9}


def test_published_files_use_snapshot_compression_codec(spark, tmp_path):
    publish(
        make_curated_snapshot(spark, tmp_path / "full", prices=4),
        str(tmp_path / "published"),
    )
    footers = map(pq.read_metadata, (tmp_path / "published").rglob("*.parquet"))
    assert {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    } == {"ZSTD"}


def test_empty_snapshot_is_never_published(spark, tmp_path):
    with pytest.raises(PublishRefusedError, match="empty"):
        publish(
            make_curated_snapshot(spark, tmp_path / "empty"),
            str(tmp_path / "published"),
            force=True,
        )
    assert not (tmp_path / "published").exists()
