from __future__ import annotations

import pytest

from pricestrata import DATASETS, Lake
from pricestrata.plans.deliveries import IncomingBatch, append_batch, ingest_batches
from tests.support import day, make_dataframe, utc_timestamp, collect_sorted_rows

SPEC = DATASETS["macro_cpi"]
NOW = utc_timestamp("2026-09-01")
BATCH_SCHEMA = "dataset string, row_id int, fetched_at timestamp, series_id string, date date, value double"


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake.at(spark, str(tmp_path))


def batch(
    spark,
    fetched_at: str | None,
    row_id: int,
    value: float | None = 1.0,
    series_id: str = "A",
):
    row = (
        SPEC.name,
        row_id,
        fetched_at and utc_timestamp(fetched_at),
        series_id,
        day("2024-01-01"),
        value,
    )
    return make_dataframe(spark, BATCH_SCHEMA, [row])


def test_retains_same_day_backfill_and_incremental_batches(spark, lake):
    for row_id, mode in enumerate(["backfill", "incremental", "incremental"]):
        append_batch(lake, SPEC, batch(spark, "2026-08-01 10:00", row_id), mode, NOW)
    assert collect_sorted_rows(lake.raw.read([SPEC]), "run", "row_id") == [
        ("20260801_backfill", 0),
        ("20260801_incremental", 2),
    ]


def test_selects_latest_batch_by_fetch_time(spark, lake):
    def get_latest_row_ids() -> list[tuple]:
        return collect_sorted_rows(lake.raw.newest_batches([SPEC]).rows, "row_id")

    lake.raw.write_runs(batch(spark, "2026-08-01 01:00", 1), "feed")
    append_batch(lake, SPEC, batch(spark, "2026-08-01 11:00", 2), "backfill", NOW)
    append_batch(lake, SPEC, batch(spark, "2026-08-01 05:00", 3), "incremental", NOW)
    assert get_latest_row_ids() == [(2,)]
    lake.raw.write_runs(batch(spark, "2026-08-01 12:00", 4), "feed")
    assert get_latest_row_ids() == [(4,)]


def test_ingest_stores_batches_regardless_of_validation_and_reports_snapshot_lineage(
    spark, lake
):
    incoming_batches = [
        IncomingBatch(SPEC.name, 1, "backfill", batch(spark, "2026-08-01 23:59", 1)),
        IncomingBatch(SPEC.name, 1, "incremental", batch(spark, "2026-08-01 02:00", 2)),
        IncomingBatch(SPEC.name, 2, "backfill", batch(spark, "2026-08-01 01:00", 3)),
        IncomingBatch(SPEC.name, 3, "backfill", batch(spark, None, 4, None, "B")),
        IncomingBatch("unregistered", 1, "backfill", batch(spark, None, 5, None)),
    ]
    assert collect_sorted_rows(
        ingest_batches(lake, incoming_batches, SPEC, NOW).drop("dataset", "row_count")
    ) == [
        (1, "backfill", day("2026-08-01"), True, True, 0),
        (1, "backfill", day("2026-09-01"), True, False, 1),
        (1, "incremental", day("2026-08-01"), True, False, 1),
        (2, "backfill", day("2026-08-01"), True, False, 0),
        (3, "backfill", day("2026-09-01"), False, False, 1),
    ]
