"""Tests for each feed's normalisation rules, using synthetic API pages and files."""

from __future__ import annotations

from functools import partial

import pytest
from pyspark.sql.functions import month
from pyspark.sql.types import StructType

from pricestrata import DATASETS
from pricestrata.ingest import (
    audit,
    crops,
    crowd,
    cubes,
    energy,
    farms,
    food_markets,
    labor,
    macro,
    produce,
    shops,
    wide_tables,
)
from pricestrata.ingest.feeds import FEEDS
from pricestrata.sources.tables import read_table
from tests.support import (
    FETCHED_AT,
    INF,
    NAN,
    day,
    make_dataframe,
    make_grocery_page,
    make_line_rows,
    utc_timestamp,
    make_page_rows,
    collect_sorted_rows,
    write_tables,
)

EARLIER = utc_timestamp("2026-07-01")


@pytest.fixture
def pages(spark):
    return lambda *args, **columns: make_dataframe(
        spark, "api_pages", make_page_rows(*args, **columns)
    )


@pytest.fixture
def lines(spark):
    return lambda *args, **columns: make_dataframe(
        spark, "csv_lines", make_line_rows(*args, **columns)
    )


@pytest.fixture
def catalog(spark):
    return lambda dataset: make_dataframe(
        spark, "series_catalog", [("A", dataset, "Apples", "lb", None)]
    )


def make_labor_page(
    *observations: tuple, series: str = "A", status: str = "REQUEST_SUCCEEDED"
) -> dict:
    data = [
        dict(zip(("year", "period", "value"), observation))
        for observation in observations
    ]
    return {
        "status": status,
        "Results": {"series": [{"seriesID": series, "data": data}]},
    }


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)
def test_feed_output_matches_declared_dataset_schema(spark, small_dir, feed):
    df = feed.normalise(*map(partial(read_table, spark, small_dir), feed.tables)).drop(
        "dataset", "arrival"
    )
    for dataset in feed.datasets:
        assert (
            df.schema.simpleString()
            == StructType.fromDDL(DATASETS[dataset].schema).simpleString()
        )


def test_run_overwrites_only_its_own_partition(spark, tmp_path):
    def ingest(folder: str, *runs: tuple) -> list[tuple]:
        page_rows = [
            page
            for fetched_at, body in runs
            for page in make_page_rows("inflation_rates", body, fetched_at=fetched_at)
        ]
        input_dir = write_tables(tmp_path / folder, api_pages=page_rows)
        return collect_sorted_rows(
            macro.INFLATION_RATES.run(spark, input_dir, str(tmp_path / "lake")),
            "fetched_at",
            "inflation",
        )

    assert ingest("nothing", (FETCHED_AT, "<html>")) == []
    ingest(
        "first",
        (EARLIER, [{"year": 2020, "inflation": 1}]),
        (FETCHED_AT, [{"year": 2020, "inflation": 2}]),
    )
    assert ingest(
        "again", (FETCHED_AT, [{"year": 2020, "inflation": 3}]), (EARLIER, [])
    ) == [(EARLIER, 1), (FETCHED_AT, 3)]
    dataset_dir = tmp_path / "lake/raw/dataset=inflation_rates"
    assert sorted(
        str(batch_dir.relative_to(dataset_dir))
        for batch_dir in dataset_dir.glob("*/*/*")
    ) == [
        "year=2026/month=07/run=20260701T000000.000000_inflation_rates",
        "year=2026/month=08/run=20260831T050000.000000_inflation_rates",
    ]


def test_price_indexes_keep_first_valid_observation_per_date(pages, catalog):
    pages_df = pages(
        "labor_cpi",
        make_labor_page(("2024", "M01", "9"), status="REQUEST_NOT_PROCESSED"),
        make_labor_page(
            ("2024", "M01", "-"),
            ("2024", "Q01", 1),
            ("2024", "A01", "2"),
            ("2024", "M13", 3),
        ),
        make_labor_page(("24", "M02", 4), (2024, "M01", "5"), (2024, "Q02", "6")),
        make_labor_page(("2024", "M05", "7"), series="untracked"),
    )
    df = labor.normalise_price_indexes(pages_df, catalog("labor_cpi"))
    assert collect_sorted_rows(df, "date", "period", "value") == [
        (day("2024-01-01"), "Q01", 1),
        (day("2024-04-01"), "Q02", 6),
    ]


def test_average_prices_fall_back_to_api_pages_per_run(spark, catalog):
    feed = "labor_avg_prices"
    page = make_labor_page(("2024", "M02", "2"), ("2024", "Q02", "3"))
    line_rows = [
        *make_line_rows(
            feed, "A\t2023\tM01\t9", "A   \t2024\tM01\t   1.5\t", "A\t2024\tM03"
        ),
        *make_line_rows(
            feed, "header", "untracked\t2024\tM01\t9", file_id=2, fetched_at=EARLIER
        ),
    ]
    page_rows = make_page_rows(feed, page) + make_page_rows(
        feed, page, first_id=2, fetched_at=EARLIER
    )
    df = labor.normalise_average_prices(
        make_dataframe(spark, "csv_lines", line_rows),
        make_dataframe(spark, "api_pages", page_rows),
        catalog(feed),
    )
    assert collect_sorted_rows(df, "fetched_at", "item", "price") == [
        (EARLIER, "Apples", 2),
        (FETCHED_AT, "Apples", 1.5),
    ]


def test_wholesale_price_is_midpoint_of_quoted_range(pages):
    def make_quote(low, high, **fields) -> dict:
        return {
            "commodity": "Figs",
            "report_date": "01/02/2026",
            "low_price": low,
            "high_price": high,
            **fields,
        }

    pages_df = pages(
        "produce_wholesale",
        {
            "results": [
                make_quote("10", 20),
                make_quote(10, "20"),
                make_quote("NaN", "7"),
                make_quote("", None),
            ],
            "data": [make_quote(1, 1)],
        },
        {
            "data": [
                make_quote(3, None, report_begin_date=""),
                make_quote(4, 4, report_begin_date="2026-01-02"),
            ]
        },
        {"results": None, "data": [make_quote(2, 2)]},
    )
    assert collect_sorted_rows(
        produce.normalise_produce_reports(pages_df), "price"
    ) == [(3,), (7,), (15,)]


def test_truncated_reports_produce_warnings(pages):
    def make_report(total, returned, limit) -> dict:
        return {
            "stats": {
                "totalRows": total,
                "returnedRows": returned,
                "userAllowedRows": limit,
            }
        }

    pages_df = pages(
        "produce_retail",
        make_report("12", 5, 5),
        make_report(5, 5, 5),
        make_report(12, 4, 5),
        make_report(12, 5, None),
    )
    assert collect_sorted_rows(
        produce.find_truncated_reports(pages_df), "page_id", "missing_rows"
    ) == [(1, 7)]
    assert collect_sorted_rows(produce.PRODUCE_REPORTS.inspect(pages_df)) == [
        ("cut-off report", "produce_retail", FETCHED_AT, 1, None, "all", "5 of 12 rows")
    ]


def test_farm_period_codes_are_clamped_to_valid_months(pages):
    values_by_code = {"00": 1, "07": 2, "13": 3, "x": 4, None: " 1,000 ", "01": "(D)"}
    records = [
        {"year": 2024, "begin_code": code, "Value": value}
        for code, value in values_by_code.items()
    ]
    bodies = [
        {"data": [*records, {"Value": 5, "unit_desc": "error"}]},
        {"data": records, "error": None},
    ]
    df = farms.normalise_farm_prices(pages("farm_paid", *bodies)).select(
        "value", month("date")
    )
    assert collect_sorted_rows(df) == [
        (1, 1),
        (2, 7),
        (3, 12),
        (4, 1),
        (5, None),
        (1000, 1),
    ]


def test_incremental_seafood_landings_keep_five_years_and_avoid_division_by_zero(pages):
    items = [
        {"ts_afs_name": "Cod", "year": year, "pounds": pounds, "dollars": 10}
        for year, pounds in [(2020, 1), (2021, "4"), (2022, 0), (None, 1)]
    ]
    df = farms.normalise_seafood_landings(
        pages("seafood_landings", {"items": items}, mode="incremental")
    )
    assert collect_sorted_rows(df, "landing_year", "price_per_lb") == [
        (2021, 2.5),
        (2022, None),
    ]


def test_rows_with_unknown_fuels_or_invalid_dates_are_kept(pages, catalog):
    data = [
        {"product": "A", "value": "3.5", "period": "2026-02-30"},
        {"product": "Z", "value": 999},
        {"value": "W"},
    ]
    pages_df = pages("energy_fuel_retail", {"response": {"data": data}})
    df = energy.normalise_fuel_retail(pages_df, catalog("energy_fuel_retail"))
    assert collect_sorted_rows(df, "price_usd_gallon", "product_name", "date") == [
        (3.5, "Apples", None),
        (999, None, None),
    ]


def test_headline_index_drops_missing_values_before_deduplication(pages):
    bodies = [
        {"observations": [{"date": "2024-01-01", "value": value}]}
        for value in (".", "2", "3")
    ]
    assert collect_sorted_rows(
        macro.normalise_headline_index(pages("macro_cpi", *bodies)),
        "series_id",
        "value",
    ) == [("all", 2)]


def test_cube_cells_are_decoded_by_position(pages):
    def make_cube(value, **category_indexes) -> dict:
        dimensions = {
            name: {"category": {"index": index}}
            for name, index in category_indexes.items()
        }
        sizes = [max(index.values()) + 1 for index in category_indexes.values()]
        return {
            "value": value,
            "dimension": dimensions,
            "size": sizes,
            "id": list(category_indexes),
        }

    shared_dims = {"time": {"2024-M02": 1, "2024M01": 0}, "coicop": {"C": 0}}
    pages_df = pages(
        "union_hicp",
        make_cube(
            [1, None, "3", 4, 5], **shared_dims, unit={"U": 0}, geo={"FR": 1, "DE": 0}
        ),
        make_cube(
            {"5": 6, "2": 7, "6": 8, "-1": 9, "x": 10},
            geo={"IT": 2, "ES": 0},
            **shared_dims,
        ),
        make_cube(None, geo={"IT": 0}, **shared_dims),
        {"value": [1], "id": ["geo"], "size": [0]},
    )
    assert collect_sorted_rows(
        cubes.normalise_harmonised_indexes(pages_df),
        "value",
        "series_id",
        "geo",
        "date",
    ) == [
        (1, "DE.C.U", "DE", day("2024-01-01")),
        (3, "DE.C.U", "DE", day("2024-02-01")),
        (4, "FR.C.U", "FR", day("2024-02-01")),
        (6, None, "IT", day("2024-02-01")),
    ]


def test_series_keys_are_decoded_by_position(pages):
    dimensions = {
        "series": [
            {"id": "INDICATOR", "values": [{"id": "OIL"}, {"value": "TIN"}]},
            {"id": "DATA_TRANSFORMATION", "values": [{"id": "USD"}]},
        ],
        "observation": [
            {
                "values": [
                    {"value": "2024-M09"},
                    {"value": "2024-10"},
                    {"value": "2025-Q1"},
                ]
            }
        ],
    }
    series = {
        "0:0": {"observations": {"0": 1, "1": ["2", None, 0], "2": 3, "7": 4}},
        "1:4": {"observations": {"1": 5}},
        "1:0": {"observations": {"1": [None]}},
        "2:0": {"observations": {"1": 6}},
    }
    message = {
        "data": {
            "dataSets": [{"series": series}],
            "structures": [{"dimensions": dimensions}],
        }
    }
    df = cubes.normalise_commodity_benchmarks(
        pages("commodity_benchmarks", message, mode="incremental")
    )
    assert collect_sorted_rows(df, "series_id", "value") == [
        ("OIL.USD", 2),
        ("TIN.None", 5),
    ]


def test_market_files_are_filtered_by_year_in_file_name(spark):
    files = [
        ("prices_1989.csv", "backfill"),
        ("prices_1990.csv", "backfill"),
        ("prices_2027.csv", "backfill"),
    ]
    files += [
        ("prices_2024.csv", "incremental"),
        ("prices_2025.csv", "incremental"),
        ("prices_2025.csv~", "backfill"),
    ]
    line_rows = []
    for file_id, (name, mode) in enumerate(files):
        content = [
            "countryiso3,commodity,date,price",
            "#country,#item,#date,#value",
            f"AAA,Rice,2024-01-15,{file_id}",
        ]
        line_rows += make_line_rows(
            "market_food", *content, file_id=file_id, file_name=name, mode=mode
        )
    df = food_markets.normalise_market_food_prices(
        make_dataframe(spark, "csv_lines", line_rows)
    )
    assert collect_sorted_rows(df, "price") == [(1,), (4,)]


def test_integer_parsing_accepts_scientific_notation_and_padded_years(pages):
    landing = {
        "ts_afs_name": "Cod",
        "year": " 2024 ",
        "tot_count": "1e3",
        "tsn": "1.5e0",
    }
    landings_df = farms.normalise_seafood_landings(
        pages("seafood_landings", {"items": [landing]})
    )
    assert collect_sorted_rows(
        landings_df, "landing_year", "tot_count", "species_tsn"
    ) == [(2024, 1000, None)]
    rates = [
        {"year": year, "inflation": 1}
        for year in (" 2.02e3 ", "1e-30", "1e30", "1e-999999999")
    ]
    assert collect_sorted_rows(
        macro.normalise_inflation_rates(pages("inflation_rates", rates)),
        "inflation_year",
    ) == [(2020,)]
    product_pages_df = pages(
        "electronics_products",
        '{"products":[{"sku":12345678.0,"name":"TV","regularPrice":1}]}',
    )
    assert collect_sorted_rows(
        shops.normalise_electronics_prices(product_pages_df), "sku"
    ) == [(12345678,)]
    prices_df = farms.normalise_farm_prices(
        pages("farm_paid", {"data": [{"year": " 2024 ", "Value": 1}]})
    )
    assert collect_sorted_rows(prices_df, "date") == [(day("2024-01-01"),)]


def test_staple_and_trade_files_preserve_extra_columns(lines):
    header = "country,market,cpcv2,price_type,period_date,Admin Area,Year,Source"
    staples_df = food_markets.normalise_staple_prices(
        lines("staple_food", header, "K,M,c,R,2024-01-31,North,2024,agency")
    )
    assert collect_sorted_rows(
        staples_df, "admin_area", "source_year", "source_source"
    ) == [("North", "2024", "agency")]
    content = ["Month,Amount,Port No.", "Jan 2025,1,first", "Jan 2025,1,second"]
    assert collect_sorted_rows(
        crops.normalise_crop_trade(lines("crop_veg_trade", *content)), "`port_no.`"
    ) == [("first",)]


def test_staple_deduplication_keeps_first_row_even_with_null_value(lines):
    header = "Country, Market ,CPCV2,Price-Type,Period  Date,(Value)"
    lines_df = lines(
        "staple_food",
        header,
        "K,M,c,R,2024-01-31,",
        "K,M,c,R,2024-01-31,5",
        'K,m,c,R,2024-01-31,"1,200"',
    )
    assert collect_sorted_rows(
        food_markets.normalise_staple_prices(lines_df), "market", "value"
    ) == [("M", None), ("m", 1200)]


def test_year_columns_are_detected_from_header(lines):
    content = [
        "Area,Item,Months,Y2022,Y2023,Y2023F,Y2024",
        "Peru,Food,March,1,2,3,n/a",
        "Peru,Food,Annual,4,5,6,7",
    ]
    df = wide_tables.normalise_food_indexes(
        lines("agri_food_index", *content, mode="incremental")
    )
    assert collect_sorted_rows(df, "date", "value") == [(day("2023-03-01"), 2)]


def test_sheet_cells_without_column_header_are_dropped(lines):
    leading_lines = ["2020M01,9", "", "", "", 'Month,"Oil, crude **",,Tin', ",($/bbl)"]
    lines_df = lines(
        "commodity_sheet", *leading_lines, "2024M01,1,2,3,4", "2024M02,..", "Note,5"
    )
    df = wide_tables.normalise_commodity_sheets(lines_df)
    assert collect_sorted_rows(df, "series_id", "value") == [
        ("Oil, crude **.($/bbl)", 1),
        ("Tin.None", 3),
    ]


def test_drug_spending_years_are_parsed_from_column_names(spark):
    schema = """row_id bigint, fetched_at timestamp, brnd_name string, gnrc_name string, mftr_name string,
        Tot_Spndng_2030 string, tot_spndng_2031 double, tot_clms_2031 string"""
    release_rows = [
        (1, FETCHED_AT, "", "aspirin", "Overall", "*", 2.5, "7"),
        (2, FETCHED_AT, None, None, "x", "1", 1.0, "1"),
    ]
    df = wide_tables.normalise_drug_spending(
        make_dataframe(spark, schema, release_rows)
    )
    assert collect_sorted_rows(
        df, "drug_name", "spending_year", "total_spending", "total_claims"
    ) == [("aspirin", 2031, 2.5, 7)]


def test_crop_prices_support_wide_and_long_formats(spark):
    feed = "crop_veg_prices"
    wide_csv = [
        "Price CATEGORY,Jan 2025,Jan 2025,Annual 2025",
        "Fresh leeks!,-,1,9",
        "fresh leeks,2,3,9",
    ]
    long_csv = [
        "Value, SeriesID,seriesName,Year,MonthNumber ",
        "4,,Figs,2025,2",
        "5,X,Figs,2025,13",
    ]
    unrecognised_rows = make_line_rows(
        feed, "Topic,Jan 2025", "Weather,6", file_id=3, file_name="notes.csv"
    )
    lines_df = make_dataframe(
        spark,
        "csv_lines",
        make_line_rows(feed, *wide_csv)
        + make_line_rows(feed, *long_csv, file_id=2)
        + unrecognised_rows,
    )
    rows = collect_sorted_rows(
        crops.normalise_crop_price_indexes(lines_df),
        "value",
        "series_id",
        "series_name",
        "commodity",
    )
    assert rows == [(2, "fresh_leeks", "fresh leeks", None), (4, None, None, "Figs")]
    assert collect_sorted_rows(
        crops.CROP_PRICE_INDEXES.inspect(lines_df), "feed", "file_id", "name"
    ) == [(feed, 3, "notes.csv")]


def test_trade_month_column_is_detected_by_name(lines):
    content = [
        "Time Period, Value/Unit,Report Month",
        *["Jan 2020,2,Feb 2025"] * 2,
        "Jan 2020,,Mar 2025",
        ",3,Total",
    ]
    df = crops.normalise_crop_trade(lines("crop_veg_trade", *content))
    assert collect_sorted_rows(df, "date", "value_per_unit") == [
        (day("2025-02-01"), 2),
        (day("2025-03-01"), None),
    ]


def test_grocery_prices_keep_first_priced_listing(spark):
    products = [("1", None, 0), ("1", 3, 0), ("1", 9, 8), ("", 3, 2), (None, 1, 1)]
    page = make_grocery_page(1, "grocery_products", "milk", *products)
    df = shops.normalise_grocery_prices(
        make_dataframe(spark, "grocery_pages", [page, {**page, "products": [None]}])
    )
    assert collect_sorted_rows(df, "upc", "price", "category") == [
        ("", 2, ""),
        ("1", 3, ""),
    ]


def test_incomplete_first_listing_excludes_product_only_for_that_search_term(spark):
    search_pages = [
        make_grocery_page(
            1, "grocery_catalog", "eggs", ("1", 1, 0), store_name="Demand FORECAST"
        ),
        make_grocery_page(
            2, "grocery_catalog", "milk", ("1", None, None), ("1", 2, 0), ("", 2, 0)
        ),
        make_grocery_page(3, "grocery_catalog", "dairy", ("1", 3, 0)),
    ]
    df = shops.normalise_grocery_catalog(
        make_dataframe(spark, "grocery_pages", search_pages)
    )
    assert collect_sorted_rows(df, "price", "match_term", "in_store") == [
        (3, "dairy", False)
    ]


def test_on_sale_listing_without_sale_price_is_dropped(pages):
    listing = {"name": "Radio", "regularPrice": 10, "currency": ""}
    products = [
        {**listing, "sku": 1, "onSale": True},
        {**listing, "sku": 1, "onSale": True, "salePrice": 8},
        {**listing, "sku": 2, "salePrice": 8},
    ]
    df = shops.normalise_electronics_prices(
        pages("electronics_products", {"products": products})
    )
    assert collect_sorted_rows(df, "sku", "price", "on_sale", "currency") == [
        (1, 8, True, "USD"),
        (2, 10, None, "USD"),
    ]


def test_crowd_reports_are_dropped_only_for_missing_prices(spark):
    report = {"currency": "EUR", "date": day("2036-01-01"), "location_osm_lat": NAN}
    reports_df = make_dataframe(
        spark,
        "crowd_prices",
        [{**report, "price": price} for price in (NAN, None, -1, INF)],
    )
    assert collect_sorted_rows(
        crowd.normalise_crowd_prices(reports_df), "price", "location_lat"
    ) == [(-1, None), (INF, None)]


def test_audit_distinguishes_unparseable_from_duplicate_pages(pages):
    valid_bodies = ["{}", "{}", "{ }", " [1] ", '{"a":1,"a":2}']
    pages_df = pages(
        "any", *valid_bodies, "7", '"{}"', "null", "{}x", "{", "{", "", None
    )
    assert collect_sorted_rows(audit.audit_pages(pages_df)) == [
        ("any", FETCHED_AT, 13, 8, 6, 1)
    ]
