"""Tests that notices and run summaries are persisted without truncation, regardless of count."""

from __future__ import annotations

import datetime as dt
from functools import partial

import pytest

from pricestrata import Lake
from pricestrata.ingest import crops, food_markets, produce
from pricestrata.sources.tables import read_table
from tests.support import (
    FETCHED_AT,
    make_line_rows,
    make_page_rows,
    collect_sorted_rows,
    write_tables,
)

MANY = range(1, 151)


@pytest.fixture
def ingested(spark, tmp_path):
    def ingest(feed, since=None, **tables):
        lake = Lake.at(spark, str(tmp_path / "lake"))
        feed.ingest(
            partial(read_table, spark, write_tables(tmp_path / "data", **tables)),
            lake,
            since=since,
        )
        return lake.run_log

    return ingest


def test_every_run_is_summarised_and_rerun_overwrites_only_its_summary(ingested):
    def make_run_lines(run_id: int, row_count: int) -> list[dict]:
        content = [
            "countryiso3,commodity,market,date,price",
            *(f"AAA,Rice,{i % 2},2024-01-15,1" for i in range(row_count)),
        ]
        fetched_at = FETCHED_AT + dt.timedelta(seconds=run_id)
        return make_line_rows(
            "market_food",
            *content,
            file_id=run_id,
            file_name="prices_2024.csv",
            fetched_at=fetched_at,
        )

    ingested(
        food_markets.MARKET_FOOD_PRICES,
        csv_lines=[line for run_id in MANY for line in make_run_lines(run_id, 3)],
    )
    rerun_lines = make_run_lines(150, 1)
    summaries_df = ingested(
        food_markets.MARKET_FOOD_PRICES,
        rerun_lines[0]["fetched_at"],
        csv_lines=rerun_lines,
    ).summaries()
    assert collect_sorted_rows(summaries_df.groupBy("measure", "value").count()) == [
        ("distinct:commodity", 1, 150),
        ("distinct:countryiso3", 1, 150),
        ("distinct:market", 1, 1),
        ("distinct:market", 2, 149),
        ("rows", 1, 1),
        ("rows", 3, 149),
    ]


def test_logs_notice_for_every_file_with_unknown_layout(ingested, caplog):
    lines = [
        line
        for file_id in MANY
        for line in make_line_rows("crop_veg_prices", "Topic", file_id=file_id)
    ]
    assert collect_sorted_rows(
        ingested(crops.CROP_PRICE_INDEXES, csv_lines=lines).notices(), "file_id"
    ) == list(zip(MANY))
    assert "150 new notices" in caplog.text


def test_logs_one_notice_per_truncated_report_across_reruns(ingested):
    pages = make_page_rows(
        "produce_retail",
        *[{"stats": {"totalRows": 9, "returnedRows": 5, "userAllowedRows": 5}}] * 150,
    )
    for _ in range(2):
        assert collect_sorted_rows(
            ingested(produce.PRODUCE_REPORTS, api_pages=pages).notices(), "file_id"
        ) == list(zip(MANY))
