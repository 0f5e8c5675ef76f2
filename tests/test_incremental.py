from __future__ import annotations

from dataclasses import replace
from functools import partial

import pytest

from pricestrata import DATASETS, Lake, Registry
from pricestrata.plans.compaction import compact
from pricestrata.plans.incremental import compact_incrementally
from pricestrata.plans.refresh import RefreshOptions, refresh
from pricestrata.sources.tables import read_table
from pricestrata.store.snapshots import CuratedLayer
from tests.support import day, make_dataframe, utc_timestamp, collect_sorted_rows

SERIES_DATASET = "macro_cpi"


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake.at(spark, str(tmp_path / "lake"))


def write_raw_run(
    lake: Lake,
    fetched_at: str,
    values_by_date: dict[str, float],
    extra_columns: str = "",
) -> None:
    base_row = {
        "dataset": SERIES_DATASET,
        "fetched_at": utc_timestamp(fetched_at),
        "series_id": "A",
    }
    rows = [
        base_row | {"date": day(date), "value": value}
        for date, value in values_by_date.items()
    ]
    lake.raw.write_runs(
        make_dataframe(
            lake.spark,
            f"{extra_columns} dataset string, {DATASETS[SERIES_DATASET].schema}",
            rows,
        ),
        "feed",
    )


def read_compacted_values(lake: Lake) -> list[float]:
    assert not compact_incrementally(lake, [SERIES_DATASET]).failures
    return [
        value
        for (value,) in collect_sorted_rows(lake.curated.read(SERIES_DATASET), "value")
    ]


def test_new_batches_are_merged_without_rewriting_stored_files(lake):
    def get_snapshot_files() -> set[str]:
        return set(lake.curated.read(SERIES_DATASET).inputFiles())

    write_raw_run(lake, "2026-03-01", {"2020-01-01": 1, "2026-01-01": 2})
    assert read_compacted_values(lake) == [1, 2]
    initial_files = get_snapshot_files()
    assert (
        read_compacted_values(lake) == [1, 2] and get_snapshot_files() == initial_files
    )

    write_raw_run(lake, "2026-02-01", {"2026-01-01": 9, "2026-02-01": 9})
    write_raw_run(lake, "2026-04-01", {"2026-02-01": 3})
    assert read_compacted_values(lake) == [1, 2, 3]
    assert initial_files < get_snapshot_files() and {
        file.split("/")[-2] for file in get_snapshot_files() - initial_files
    } == {"part=2026"}


def test_snapshot_is_rebuilt_on_batch_overwrite_schema_change_or_key_change(lake):
    write_raw_run(lake, "2026-03-01", {"2020-01-01": 1, "2026-01-01": 2})
    assert read_compacted_values(lake) == [1, 2]

    write_raw_run(lake, "2026-03-01", {"2020-01-01": 3})
    assert read_compacted_values(lake) == [3]

    write_raw_run(lake, "2026-04-01", {"2026-01-01": 4}, extra_columns="note string,")
    assert (
        read_compacted_values(lake) == [3, 4]
        and "note" in lake.curated.read(SERIES_DATASET).columns
    )

    rekeyed_lake = replace(
        lake,
        registry=Registry(
            [replace(DATASETS[SERIES_DATASET], natural_key=("series_id",))]
        ),
    )
    assert read_compacted_values(rekeyed_lake) == [4]


def test_incremental_refreshes_match_full_compaction(spark, lake, small_dir, tmp_path):
    def read_before_august(name: str):
        return read_table(spark, small_dir, name).filter("fetched_at < '2026-08-01'")

    # These sources cover datasets keyed by date, by fetch time, by other columns, and with no natural key.
    options = RefreshOptions(
        only=("farm", "grocery", "crowd", "seafood"), validate=False, incremental=True
    )
    refresh(lake, read_before_august, options)
    runs = refresh(
        lake,
        partial(read_table, spark, small_dir),
        replace(options, since=utc_timestamp("2026-08-01")),
    )

    rebuilt_lake = replace(lake, curated=CuratedLayer(spark, str(tmp_path / "rebuilt")))
    assert compact(rebuilt_lake).results == {
        run.spec.name: run.reduction for run in runs
    }
    for run in runs:
        assert run.batches == 3
        assert collect_sorted_rows(
            lake.curated.read(run.spec.name)
        ) == collect_sorted_rows(rebuilt_lake.curated.read(run.spec.name))
