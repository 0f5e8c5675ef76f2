"""Tests for the physical plan properties that job performance depends on at scale."""

from __future__ import annotations

import re
from functools import partial

import pytest
from pyspark.sql.functions import spark_partition_id

from pricestrata.analytics import current, markets, series, shelves
from pricestrata.ingest import energy, farms, food_markets, wide_tables
from pricestrata.operators.skew import HOT_KEY_ROWS, ROWS_PER_TASK
from pricestrata.sources.tables import read_table
from tests.support import day, get_physical_plan, collect_sorted_rows, write_tables


@pytest.fixture(autouse=True)
def whole_scan_descriptions(configure):
    configure({"spark.sql.maxMetadataStringLength": 2000})


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        (markets.rolling_price_statistics, 1),
        (markets.price_pass_through, 2),
        (series.index_rebase_and_change, 1),
        (series.series_revision_history, 1),
        (shelves.promotion_spells, 1),
    ],
)
def test_deduplication_and_windows_share_a_shuffle(spark, data_dir, job, shuffles):
    assert (
        get_physical_plan(job(spark, data_dir)).count("Exchange hashpartitioning")
        == shuffles
    )


@pytest.mark.parametrize("copies", [0, 1000])
def test_shared_shuffle_bounds_rows_per_task(spark, tmp_path, configure, copies):
    configure({ROWS_PER_TASK.setting: 200, HOT_KEY_ROWS.setting: 100})
    base_row = {
        "countryiso3": "XAA",
        "commodity_id": 1,
        "pricetype": "Retail",
        "unit": "KG",
        "currency": "USD",
    }
    rows = [
        base_row | {"market_id": market_id, "date": day(date), "price": price}
        for market_id in range(2000)
        for date, price in (("2025-01-15", 1), ("2026-01-15", market_id))
    ]
    input_dir = write_tables(tmp_path, market_prices=rows + rows[-1:] * copies)
    partition_counts_df = (
        current.market_prices(spark, input_dir, markets.MARKET_COMMODITY_KEY)
        .groupBy(spark_partition_id())
        .count()
    )
    assert max(collect_sorted_rows(partition_counts_df, "count")) < (300,)
    top_risers = collect_sorted_rows(
        markets.top_price_risers(spark, input_dir), "place", "market_id"
    )
    assert top_risers == [(rank, 2000 - rank) for rank in range(1, 6)]


def test_hot_key_duplicates_are_dropped_before_first_shuffle(spark, odd_dir):
    first_stage = get_physical_plan(
        markets.rolling_price_statistics(spark, odd_dir)
    ).rpartition("Exchange")[2]
    assert re.search("WindowGroupLimit .* Partial", first_stage)


def test_analytics_use_predicate_pushdown_and_column_pruning(spark, data_dir):
    scan = get_physical_plan(markets.monthly_price_pivot(spark, data_dir)).partition(
        "PushedFilters"
    )[2]
    assert "EqualTo(pricetype,Retail)" in scan and "latitude" not in scan


@pytest.mark.parametrize(
    "feed",
    [
        energy.FUEL_RETAIL,
        farms.FARM_PRICES,
        food_markets.MARKET_FOOD_PRICES,
        wide_tables.FOOD_INDEXES,
    ],
    ids=lambda feed: feed.name,
)
def test_pages_and_lines_are_parsed_once_and_not_shuffled(spark, small_dir, feed):
    plan = get_physical_plan(
        feed.normalise(*map(partial(read_table, spark, small_dir), feed.tables))
    )
    main_branch = plan.partition("BroadcastQueryStage")[0]
    assert (
        main_branch.count("from_json(") + main_branch.count("regexp_extract_all(") == 1
    )
    assert "Exchange hashpartitioning" not in plan
    assert re.search(r"PushedFilters: [^\n]*(EqualTo|In)\(feed", main_branch)
