"""Tests for analytics jobs using small synthetic inputs and hand-computed expected results."""

from __future__ import annotations

import math

import pytest

from pricestrata.analytics import crowd, market_comparisons, markets, series, shelves
from pricestrata.plans.batches import catalog_coverage
from pricestrata.plans.compaction import compact_crowd_mixed_shapes
from pricestrata.plans.key_audit import find_key_conflicts
from tests.support import (
    FETCHED_AT,
    NAN,
    assert_same_rows,
    day,
    make_dataframe,
    utc_timestamp,
    make_page_rows,
    collect_sorted_rows,
    write_tables,
)

EARLIER = utc_timestamp("2026-01-01")


@pytest.fixture
def check(spark, tmp_path):
    def assert_job_output(
        job, columns: str, expected: list[tuple], **tables: list[dict]
    ) -> None:
        tables_with_ids = {
            name: [{"row_id": i} | row for i, row in enumerate(rows)]
            for name, rows in tables.items()
        }
        assert_same_rows(
            collect_sorted_rows(
                job(spark, write_tables(tmp_path, **tables_with_ids)), *columns.split()
            ),
            expected,
        )

    return assert_job_output


def observed(date: str, value: float | None, **overrides) -> dict:
    row = {"dataset": "d", "batch_no": 1, "series_id": "A", "fetched_at": FETCHED_AT}
    return row | {"date": day(date), "value": value} | overrides


def make_market_price_row(market_id: int, date: str, price: float, **overrides) -> dict:
    row = {
        "dataset": "market_food",
        "batch_no": 1,
        "fetched_at": FETCHED_AT,
        "countryiso3": "AAA",
        "commodity_id": 1,
    }
    row |= {"unit": "KG", "currency": "X", "pricetype": "Retail"}
    return (
        row
        | {"market_id": market_id, "date": day(date), "price": price, "usdprice": price}
        | overrides
    )


def test_as_of_query_includes_cutoff_timestamp(check):
    history = [
        observed("2025-01-01", 1, fetched_at=EARLIER),
        observed("2025-01-01", 2, fetched_at=utc_timestamp("2026-02-01")),
        observed("2025-01-01", None, fetched_at=utc_timestamp("2026-02-01")),
        observed("2025-01-01", 4, fetched_at=None),
        observed(
            "2025-02-01", 5, fetched_at=utc_timestamp("2026-02-01 00:00:00.000001")
        ),
    ]
    check(
        series.series_as_known_at,
        "date value",
        [(day("2025-01-01"), None)],
        series_history=history,
    )


def test_forward_fills_gaps_only_between_valid_months(check):
    values = {
        "2024-11-01": 0,
        "2024-12-01": 5,
        "2025-01-01": NAN,
        "2025-02-15": 6,
        "2025-03-01": 7,
        "2025-04-01": None,
    }
    history = [observed(date, value) for date, value in values.items()]
    check(
        series.series_gap_fill,
        "value months_stale",
        [(5, 0), (5, 1), (5, 2), (7, 0)],
        series_history=history,
    )


def test_pct_change_is_null_when_comparison_month_is_missing(check):
    values = {
        "2024-01-01": 50,
        "2024-02-01": 55,
        "2024-04-01": 60,
        "2025-02-01": 66,
        "2025-03-01": 33,
    }
    expected = [
        (100.0, None, None),
        (110.0, 10.0, None),
        (120.0, None, None),
        (132.0, None, 20.0),
        (66.0, -50.0, None),
    ]
    history = [observed(date, value) for date, value in values.items()]
    check(
        series.index_rebase_and_change,
        "rebased mom_pct yoy_pct",
        expected,
        series_history=history,
    )


def test_series_is_stalled_only_when_lag_exceeds_its_longest_gap(check):
    months = {
        "front": [7, 8, 12],
        "on the limit": [4, 5],
        "late": [3, 4],
        "patchy": [1, 4],
    }
    history = [
        observed(f"2026-{month:02d}-01", 1, series_id=name)
        for name in months
        for month in months[name]
    ]
    check(
        series.stalled_series,
        "series_id longest_gap months_behind",
        [("late", 1, 4)],
        series_history=history,
    )


def test_top_price_risers_require_same_date_in_prior_year(check):
    prices = [make_market_price_row(market, "2023-01-15", 10) for market in range(1, 9)]
    prices += [
        make_market_price_row(market, "2024-01-15", price)
        for market, price in enumerate([10, 20, 20, 30, 12, 11, 11], 1)
    ]
    prices += [
        make_market_price_row(8, "2024-01-15", 99, unit="L"),
        make_market_price_row(1, "2023-02-28", 1),
        make_market_price_row(1, "2024-02-29", 9),
    ]
    prices += [
        make_market_price_row(1, "2023-03-15", 4),
        make_market_price_row(1, "2024-03-15", 4),
    ]
    expected = [(1, 4, 3.0), (2, 2, 2.0), (3, 3, 2.0), (4, 5, 1.2), (5, 6, 1.1)]
    check(
        markets.top_price_risers,
        "place market_id ratio",
        expected,
        market_prices=prices,
    )


def test_retail_wholesale_margin_requires_matching_units(check):
    retail = [
        (1, "2024-01-15", 5),
        (1, "2024-02-15", 10),
        (2, "2024-01-15", 20),
        (2, "2024-02-15", 45),
    ]
    prices = [make_market_price_row(*row) for row in retail] + [
        make_market_price_row(*row[:2], 10, pricetype="Wholesale") for row in retail
    ]
    prices += [
        make_market_price_row(3, "2024-01-15", 7),
        make_market_price_row(
            3, "2024-01-15", 600, pricetype="Wholesale", unit="100 KG"
        ),
    ]
    columns = "pairs markets mean_ratio median_ratio"
    check(
        markets.retail_wholesale_margin,
        columns,
        [(4, 2, 2.0, 1.5)],
        market_prices=prices,
    )


def test_pass_through_requires_twelve_monthly_changes(check):
    prices = []
    for commodity_id, months in [(1, range(13)), (2, [*range(6), *range(7, 14)])]:
        for month in months:
            date = f"{2024 + month // 12}-{month % 12 + 1:02d}-15"
            log_price = 0.2 * (month % 2)
            prices.append(
                make_market_price_row(
                    1,
                    date,
                    math.exp(log_price),
                    commodity_id=commodity_id,
                    pricetype="Wholesale",
                )
            )
            prices.append(
                make_market_price_row(
                    1,
                    date,
                    math.exp(log_price / 2 + month / 100),
                    commodity_id=commodity_id,
                )
            )
    columns = "commodity_id points slope intercept r_squared"
    check(
        markets.price_pass_through,
        columns,
        [(1, 12, 0.5, 0.01, 1.0)],
        market_prices=prices,
    )


def test_flags_markets_over_25_pct_above_mean_of_at_least_two_peers(check):
    prices_by_date = {
        "2024-01-15": [3, 5, 5.1],
        "2024-02-15": [4, 4, 5],
        "2024-03-15": [1, 9],
    }
    prices = [
        make_market_price_row(market, date, price)
        for date in prices_by_date
        for market, price in enumerate(prices_by_date[date])
    ]
    columns = "market_id date other_markets others_mean ratio"
    expected = [(2, day("2024-01-15"), 2, 4.0, 1.275)]
    check(
        market_comparisons.markets_above_country_average,
        columns,
        expected,
        market_prices=prices,
    )


def test_computes_unit_prices_from_pack_sizes(check):
    sizes = {
        "1/2 GAL": ("fl oz", 64.0),
        "6 pk / 1/2 lb": ("oz", 48.0),
        "2.5qt": ("fl oz", 80.0),
        "12pk/12 fl oz": ("fl oz", 144.0),
        "18 ct": ("ct", 18.0),
        **dict.fromkeys(["1/0 lb", "0 oz", "about 1 lb", "1 kg", None], (None, None)),
    }
    prices = [
        {
            "store_id": "s",
            "upc": str(size),
            "fetched_at": FETCHED_AT,
            "size": size,
            "price": 9.0,
        }
        for size in sizes
    ]
    prices.append(prices[0] | {"fetched_at": EARLIER, "size": "1 gal"})
    expected = [
        (size, unit, quantity, quantity and 9 / quantity)
        for size, (unit, quantity) in sizes.items()
    ]
    check(
        shelves.shelf_unit_prices,
        "size base_unit quantity unit_price",
        expected,
        shelf_prices=prices,
    )


def test_coverage_includes_only_datasets_in_both_catalog_and_history(check):
    history = [
        observed("2024-01-01", 1),
        observed("2024-02-01", None),
        observed("2024-03-01", 1, series_id="a"),
    ]
    history += [
        observed("2024-01-01", 1, series_id=None),
        observed("2024-01-01", 1, dataset="history only"),
    ]
    catalog_keys = [("d", "A"), ("d", "B"), ("catalog only", "a")]
    catalog = [
        {"dataset": dataset, "series_id": series_id, "name": "n"}
        for dataset, series_id in catalog_keys
    ]
    expected = [
        ("A", "covered", 2, day("2024-02-01")),
        ("B", "no_data", 0, None),
        ("a", "uncatalogued", 1, day("2024-03-01")),
    ]
    tables = {"series_history": history, "series_catalog": catalog}
    check(catalog_coverage, "series_id status raw_rows last_date", expected, **tables)


def test_legacy_crowd_rows_are_deduplicated_to_last_row(check):
    report = {"id": 1, "currency": "EUR", "date": day("2025-01-01")}
    dump_rows = [report | {"fetched_at": EARLIER, "price": 2.0}] * 2 + [
        report | {"fetched_at": FETCHED_AT}
    ]
    pages = make_page_rows(
        "product_search",
        {"products": [{"price": 7}]},
        {"products": [{"price": 9}, {"price": 8}]},
    )
    expected = [(None, 8.0, 3), (1, 2.0, 2)]
    check(
        compact_crowd_mixed_shapes,
        "id price raw_rows",
        expected,
        crowd_prices=dump_rows,
        api_pages=pages,
    )


def test_report_reappearing_after_deletion_counts_as_added(check):
    prices_by_dump = [{1: 1, 2: 1, 3: 1}, {1: 1, 2: None, 4: 1}, {3: 1}]
    dump_rows = [
        {
            "fetched_at": utc_timestamp(f"2026-0{month}-01"),
            "id": report_id,
            "price": price,
        }
        for month, dump in enumerate(prices_by_dump, 1)
        for report_id, price in [*dump.items()] * 2
    ]
    expected = [(3, 0, 0, 0), (1, 1, 2, 1), (1, 3, 0, 0)]
    check(
        crowd.crowd_dump_changes,
        "added deleted kept corrected",
        expected,
        crowd_prices=dump_rows,
    )


def test_key_conflicts_require_distinct_rows_in_same_fetch(spark):
    history = [observed("2024-01-01", value) for value in (1, 1, 2, None)]
    history += [
        observed("2024-01-01", 9, fetched_at=EARLIER),
        *[observed("2024-01-01", 1, series_id=None)] * 2,
    ]
    conflicts_df = find_key_conflicts(
        make_dataframe(spark, "series_history", history), ["series_id", "date"]
    )
    assert collect_sorted_rows(conflicts_df) == [("d", 3, 1, 2, 3, 2)]
