"""Ingest global market and retail food prices from long-format CSV files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_except, array_size, lit, regexp_extract, when

from pricestrata.functions.dates import parse_iso_date, parse_month
from pricestrata.functions.numbers import (
    parse_grouped_number,
    parse_integer,
    parse_number,
)
from pricestrata.functions.text import slug
from pricestrata.ingest.feed import (
    PROVENANCE_COLUMNS,
    Feed,
    distinct,
    fetch_year,
    is_incremental,
    keep_recent_days,
    filter_by_feeds,
)
from pricestrata.operators.dedup import keep_first
from pricestrata.sources.csv_lines import (
    positions_by_name,
    extra_column_positions,
    read_cells,
    read_columns,
    read_csv_headers,
)
from pricestrata.sources.records import project_valid_rows, passthrough_columns

FIRST_MARKET_YEAR = 1990
RECENT_REGIONAL_DAYS = 390
STAPLE_KEY = ("country", "market", "cpcv2", "price_type", "period_date")
STAPLE_DETAILS = ("country_code", "product", "value", "unit", "currency", "note")


def _should_ingest_yearly_file() -> Column:
    """Check that the year in the file name is in range. Incremental runs cover the fetch year and the year before."""
    year = regexp_extract("file_name", r"\Aprices_(\d{4})\.csv\z", 1).try_cast("int")
    return year.between(
        when(is_incremental(), fetch_year() - 1).otherwise(FIRST_MARKET_YEAR),
        fetch_year(),
    )


def normalise_market_food_prices(lines: DataFrame) -> DataFrame:
    """Parse monthly prices per market and commodity. The tag row below each header has no price and is dropped."""
    columns = {
        **passthrough_columns("countryiso3", "admin1", "admin2", "market"),
        "market_id": parse_integer("market_id"),
        "latitude": parse_number("latitude"),
        "longitude": parse_number("longitude"),
        **passthrough_columns("category", "commodity"),
        "commodity_id": parse_integer("commodity_id"),
        **passthrough_columns("unit", "priceflag", "pricetype", "currency"),
        "date": parse_iso_date("date"),
        "price": parse_number("price"),
        "usdprice": parse_number("usdprice"),
    }
    lines = filter_by_feeds(lines, "market_food")
    records = read_cells(
        lines,
        read_csv_headers(lines).filter(_should_ingest_yearly_file()),
        positions_by_name(*columns),
    )
    return project_valid_rows(
        records,
        {**PROVENANCE_COLUMNS, **columns},
        required=["countryiso3", "commodity", "date", "price"],
    )


def normalise_staple_prices(lines: DataFrame) -> DataFrame:
    """Parse staple prices and deduplicate by run and natural key, keeping the first row.

    Rows with a null value are kept because they record a market visit. Extra source columns are preserved as strings.
    """
    lines = filter_by_feeds(lines, "staple_food")
    headers = read_csv_headers(lines, tidy=slug).filter(
        array_size(array_except(lit(list(STAPLE_KEY)), "header")) == 0
    )
    positions = positions_by_name(*STAPLE_KEY, *STAPLE_DETAILS)
    positions |= extra_column_positions(headers, lit(list(positions)))
    typed_columns = {
        "period_date": parse_iso_date("period_date"),
        "value": parse_grouped_number("value"),
        "source": "feed",
    }
    columns = {**PROVENANCE_COLUMNS, **passthrough_columns(*positions), **typed_columns}
    valid_rows = project_valid_rows(
        read_cells(lines, headers, positions), columns, required=STAPLE_KEY
    )
    return keep_first(valid_rows, ["fetched_at", *STAPLE_KEY])


def normalise_regional_retail_prices(lines: DataFrame) -> DataFrame:
    """Parse monthly prices per region and item. Coordinates such as 1.10 identify table cells, so they remain strings."""
    source_columns = [
        "REF_DATE",
        "GEO",
        "Products",
        "UOM",
        "VECTOR",
        "COORDINATE",
        "VALUE",
        "STATUS",
        "SYMBOL",
        "DECIMALS",
    ]
    columns = {
        **PROVENANCE_COLUMNS,
        **passthrough_columns("mode"),
        "geo": "GEO",
        "item": "Products",
        "uom": "UOM",
        "date": parse_month("REF_DATE"),
        "price": parse_number("VALUE"),
        "vector": "VECTOR",
        "coordinate": "COORDINATE",
        "status": "STATUS",
        "symbol": "SYMBOL",
        "decimals": parse_integer("DECIMALS", "int"),
    }
    records = read_columns(filter_by_feeds(lines, "regional_retail"), source_columns)
    valid_rows = project_valid_rows(
        records, columns, required=["geo", "item", "date", "price"]
    )
    return keep_recent_days(valid_rows, RECENT_REGIONAL_DAYS)


MARKET_FOOD_PRICES = Feed(
    "market_food",
    ("market_food",),
    ("csv_lines",),
    normalise_market_food_prices,
    measures=distinct("countryiso3", "commodity", "market"),
)
STAPLE_PRICES = Feed(
    "staples", ("staple_food",), ("csv_lines",), normalise_staple_prices
)
REGIONAL_PRICES = Feed(
    "regional_retail",
    ("regional_retail",),
    ("csv_lines",),
    normalise_regional_retail_prices,
    measures=distinct("item", "geo"),
)


def ingest_market_food_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load market food prices from yearly files and record coverage metrics for each run."""
    return MARKET_FOOD_PRICES.run(spark, data_dir)


def ingest_staple_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load staple food prices from per-country files, normalising their header names."""
    return STAPLE_PRICES.run(spark, data_dir).select(
        "fetched_at", *STAPLE_KEY, *STAPLE_DETAILS, "source"
    )


def ingest_regional_retail_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load monthly retail prices per region; incremental runs keep the last thirteen months."""
    return REGIONAL_PRICES.run(spark, data_dir)
