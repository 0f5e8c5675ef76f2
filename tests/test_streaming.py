"""Tests that streaming jobs match their batch equivalents despite out-of-order data and restarts."""

from __future__ import annotations

import random
from functools import partial
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from pricestrata import Lake
from pricestrata.analytics import current
from pricestrata.analytics.produce import weekly_summaries
from pricestrata.analytics.shelves import find_price_changes
from pricestrata.ingest.shops import normalise_grocery_catalog
from pricestrata.operators.dedup import keep_latest
from pricestrata.plans.compaction import compact, compact_market_prices
from pricestrata.sources.tables import SCHEMAS, read_table
from pricestrata.store.folders import ManifestLog
from pricestrata.streaming import jobs
from pricestrata.streaming.increments import FileStream
from tests.support import (
    NAN,
    make_arrow_table,
    assert_same_table,
    day,
    make_grocery_page,
    utc_timestamp,
    collect_sorted_rows,
)


@pytest.fixture
def stream(spark, tmp_path) -> FileStream:
    (tmp_path / "inbox").mkdir()
    return FileStream(
        spark,
        str(tmp_path / "inbox"),
        str(tmp_path / "home"),
        files_per_increment=1,
        buckets=3,
    )


def write_stream_input(stream: FileStream, rows: pa.Table) -> None:
    input_dir = Path(stream.inbox)
    pq.write_table(rows, input_dir / f"{len(list(input_dir.iterdir()))}.parquet")


def weekly_summary(spark, folder):
    return weekly_summaries(current.produce_quotes(spark, folder))


def all_price_changes(spark, folder):
    return find_price_changes(read_table(spark, folder, "shelf_prices"))


def whole_catalog(spark, folder):
    catalog_df = keep_latest(
        normalise_grocery_catalog(read_table(spark, folder, "grocery_pages")),
        current.PRODUCT_KEY,
    )
    return catalog_df.select(
        *current.PRODUCT_KEY, "product_name", "price", "match_term", "fetched_at"
    )


def batch_quality(spark, folder):
    query = """
        SELECT *, CASE
            WHEN 2 * greatest(null_series, null_dates, null_values) > row_count THEN 'ERROR'
            WHEN 20 * greatest(null_series, null_dates, null_values) > row_count OR future_dates > 0 THEN 'WARN'
            ELSE 'OK' END AS severity
        FROM (
            SELECT dataset, batch_no, count(*) AS row_count, count_if(series_id IS NULL) AS null_series,
                count_if(date IS NULL) AS null_dates, count_if(value IS NULL OR isnan(value)) AS null_values,
                count_if(date > '2026-09-01') AS future_dates
            FROM {history} GROUP BY ALL
        )"""
    return spark.sql(query, history=read_table(spark, folder, "series_history"))


STREAM_CASES = [
    ("market_prices", jobs.curate_market_prices, compact_market_prices),
    ("produce_quotes", jobs.summarise_weekly_quotes, weekly_summary),
    ("shelf_prices", jobs.log_shelf_price_changes, all_price_changes),
    ("grocery_pages", jobs.maintain_grocery_catalog, whole_catalog),
    (
        "series_history",
        partial(jobs.watch_batch_quality, today=day("2026-09-01")),
        batch_quality,
    ),
]


@pytest.mark.parametrize(("table", "job"), [case[:2] for case in STREAM_CASES[:4]])
def test_replayed_rows_write_no_new_files(odd_dir, stream, table, job):
    rows = pq.read_table(f"{odd_dir}/{table}.parquet")
    write_stream_input(stream, rows)
    job(stream)
    original_files = set(Path(stream.home).glob("**/version=*/**/*.parquet"))
    write_stream_input(stream, rows[::2])
    job(stream)
    assert (
        original_files
        and set(Path(stream.home).glob("**/version=*/**/*.parquet")) == original_files
    )


def test_compaction_preserves_streamed_rows(spark, odd_dir, stream, tmp_path):
    rows = pq.read_table(f"{odd_dir}/market_prices.parquet")
    lake = Lake.at(spark, str(tmp_path / "lake"))
    write_stream_input(stream, rows[0::2])
    write_stream_input(stream, rows[1::2])
    jobs.stream_market_prices_into(lake, stream)
    expected = collect_sorted_rows(compact_market_prices(spark, odd_dir), "row_id")
    assert collect_sorted_rows(lake.curated.read("market_food"), "row_id") == expected
    compact(lake)
    assert collect_sorted_rows(lake.curated.read("market_food"), "row_id") == expected


@pytest.mark.parametrize(("table", "job", "in_one_go"), STREAM_CASES)
def test_stream_recovers_from_failures_before_and_after_commit(
    spark, odd_dir, stream, monkeypatch, table, job, in_one_go
):
    rows = pq.read_table(f"{odd_dir}/{table}.parquet")
    shuffled_indices = random.Random(8).sample(range(rows.num_rows), rows.num_rows)
    commit = ManifestLog.add

    def fail_before_commit(*_):
        raise RuntimeError("stopped")

    def fail_after_commit(*args):
        commit(*args)
        raise RuntimeError("stopped")

    write_stream_input(stream, rows.take(shuffled_indices[0::3]))
    job(stream)
    write_stream_input(stream, rows.take(shuffled_indices[1::3]))
    write_stream_input(stream, rows.take(shuffled_indices[2::3]))
    for failing_commit in (fail_before_commit, fail_after_commit):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped"
        ):
            patch.setattr(ManifestLog, "add", failing_commit)
            job(stream)
        assert stream.table.read().count() > 0
    job(stream)
    assert_same_table(
        stream.table.read().toArrow(), in_one_go(spark, odd_dir).toArrow()
    )


def test_late_rows_update_and_retract_logged_changes(stream):
    def process_batch(*observations: tuple) -> list[tuple]:
        rows = [
            {
                "store_id": "s",
                "upc": "1",
                "row_id": row_id,
                "fetched_at": utc_timestamp(date),
                "price": price,
            }
            for row_id, date, price in observations
        ]
        write_stream_input(stream, make_arrow_table(SCHEMAS["shelf_prices"], rows))
        jobs.log_shelf_price_changes(stream)
        return collect_sorted_rows(stream.table.read(), "old_price", "new_price")

    assert process_batch() == []
    assert process_batch((1, "2026-01-01", 2.0), (2, "2026-03-01", 4.0)) == [(2, 4)]
    assert process_batch((3, "2026-02-01", 3.0)) == [(2, 3), (3, 4)]
    assert process_batch((4, "2026-02-01", 2.0), (5, "2026-03-01", None)) == []
    assert process_batch((6, "2026-04-01", 5.0)) == [(2, 5)]


def test_in_order_rows_do_not_read_archive_or_rewrite_change_log(stream):
    def process_row_and_corrupt_archive(
        row_id: int, date: str, price: float | None
    ) -> None:
        row = {
            "store_id": "s",
            "upc": "1",
            "row_id": row_id,
            "fetched_at": utc_timestamp(date),
            "price": price,
        }
        write_stream_input(stream, make_arrow_table(SCHEMAS["shelf_prices"], [row]))
        jobs.log_shelf_price_changes(stream)
        for file in Path(stream.home).glob("history/archive/*/*/*.parquet"):
            file.write_text("spoiled on purpose: reading this file fails")

    process_row_and_corrupt_archive(1, "2026-01-01", 1.0)
    process_row_and_corrupt_archive(2, "2026-02-01", 2.0)
    original_log_files = set(stream.table.read().inputFiles())
    process_row_and_corrupt_archive(3, "2026-04-01", 9.0)
    process_row_and_corrupt_archive(4, "2026-04-01", None)
    process_row_and_corrupt_archive(5, "2026-06-01", 3.0)
    assert collect_sorted_rows(stream.table.read(), "old_price", "new_price") == [
        (1, 2),
        (2, 3),
    ]
    assert original_log_files < set(stream.table.read().inputFiles())


def test_late_incomplete_listing_reverts_product_to_previous_fetch(stream):
    def process_batch(*pages: dict) -> list[tuple]:
        write_stream_input(stream, make_arrow_table(SCHEMAS["grocery_pages"], pages))
        jobs.maintain_grocery_catalog(stream)
        return collect_sorted_rows(stream.table.read(), "upc", "price")

    older_page = make_grocery_page(
        1,
        "grocery_catalog",
        "milk",
        ("a", 1, 0),
        ("b", 5, 4),
        fetched_at=utc_timestamp("2026-01-01"),
    )
    assert process_batch(
        make_grocery_page(3, "grocery_catalog", "milk", ("a", 2, 0))
    ) == [("a", 2)]
    assert process_batch(older_page) == [("a", 2), ("b", 4)]
    assert process_batch(
        make_grocery_page(2, "grocery_catalog", "milk", ("a", None, None))
    ) == [("a", 1), ("b", 4)]


def test_batch_quality_is_updated_after_each_micro_batch(stream):
    def process_batch(*rows: dict) -> list[tuple]:
        write_stream_input(stream, make_arrow_table(SCHEMAS["series_history"], rows))
        jobs.watch_batch_quality(stream, day("2026-09-01"))
        return collect_sorted_rows(
            stream.table.read(),
            "batch_no",
            "row_count",
            "null_values",
            "future_dates",
            "severity",
        )

    valid_row = {
        "dataset": "d",
        "batch_no": 1,
        "series_id": "A",
        "date": day("2026-09-01"),
        "value": 1.0,
    }
    future_row = valid_row | {"batch_no": 2, "date": day("2026-09-02")}
    assert process_batch(valid_row | {"value": NAN}, future_row) == [
        (1, 1, 1, 0, "ERROR"),
        (2, 1, 0, 1, "WARN"),
    ]
    assert process_batch(valid_row) == [(1, 2, 1, 0, "WARN"), (2, 1, 0, 1, "WARN")]
    assert process_batch(*[valid_row] * 18) == [
        (1, 20, 1, 0, "OK"),
        (2, 1, 0, 1, "WARN"),
    ]
