"""Ingest prices received and paid by farmers, and dockside seafood prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, least, lit, trim, when

from pricestrata.functions.dates import month_start, parse_year, year_start
from pricestrata.functions.numbers import (
    parse_grouped_number,
    parse_integer,
    parse_number,
)
from pricestrata.ingest.feed import (
    PROVENANCE_COLUMNS,
    Feed,
    distinct,
    is_recent_year,
    filter_by_feeds,
)
from pricestrata.sources.json_pages import (
    explode_records,
    has_member,
    read_records,
    string_struct_type,
    with_document,
)
from pricestrata.sources.records import project_valid_rows, passthrough_columns

RECEIVED, PAID = "farm_received", "farm_paid"
LANDINGS = "seafood_landings"
RECENT_LANDING_YEARS = 5

# Map output column names to source JSON fields.
FARM_LABELS = {
    "commodity": "commodity_desc",
    "stat_category": "statisticcat_desc",
    "description": "short_desc",
    "unit": "unit_desc",
    "agg_level": "agg_level_desc",
}
LANDING_LABELS = {
    "species": "ts_afs_name",
    "scientific_name": "ts_scientific_name",
    "region": "region_name",
    "state": "state_name",
}


def normalise_farm_prices(pages: DataFrame) -> DataFrame:
    """Parse farm price records that have a published value. Annual records (period code 00) are dated in January."""
    record_schema = string_struct_type(
        [*FARM_LABELS.values(), "year", "begin_code", "Value"]
    )
    successful_pages = filter_by_feeds(pages, RECEIVED, PAID).filter(
        ~has_member("error")
    )
    documents = with_document(successful_pages, f"struct<data array<{record_schema}>>")
    month = least(greatest(parse_number("begin_code"), lit(1)), lit(12)).cast("int")
    columns = {
        "dataset": "feed",
        **PROVENANCE_COLUMNS,
        **FARM_LABELS,
        "date": month_start(parse_year(trim("year")), month),
        "value": parse_grouped_number("Value"),
        "price_type": when(col("feed") == RECEIVED, "prices_received").otherwise(
            "prices_paid"
        ),
    }
    return project_valid_rows(
        explode_records(documents, col("document.data")), columns, required=["value"]
    )


def normalise_seafood_landings(pages: DataFrame) -> DataFrame:
    """Parse yearly landings per species and state, deriving the price per pound from value and weight."""
    fields = [
        "tsn",
        *LANDING_LABELS.values(),
        "year",
        "pounds",
        "dollars",
        "tot_count",
        "source",
        "collection",
    ]
    records = read_records(
        filter_by_feeds(pages, LANDINGS), ["items"], fields
    ).withColumns(
        {
            "year": parse_year(trim("year")),
            "pounds": parse_number("pounds"),
            "dollars": parse_number("dollars"),
        }
    )
    columns = {
        **PROVENANCE_COLUMNS,
        "species_tsn": parse_integer("tsn"),
        **LANDING_LABELS,
        "landing_year": when(is_recent_year("year", RECENT_LANDING_YEARS), col("year")),
        "date": year_start("year"),
        **passthrough_columns("pounds", "dollars"),
        "price_per_lb": when(col("pounds") > 0, col("dollars") / col("pounds")),
        "tot_count": parse_integer("tot_count"),
        **passthrough_columns("source", "collection"),
    }
    return project_valid_rows(records, columns, required=["species", "landing_year"])


FARM_PRICES = Feed(
    "farm_prices", (RECEIVED, PAID), ("api_pages",), normalise_farm_prices
)
SEAFOOD_LANDINGS = Feed(
    "seafood_landings",
    (LANDINGS,),
    ("api_pages",),
    normalise_seafood_landings,
    measures=(*distinct("species"), "min:landing_year", "max:landing_year"),
)


def ingest_farm_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load prices received and paid by farmers, excluding withheld values."""
    return FARM_PRICES.run(spark, data_dir)


def ingest_seafood_landings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load yearly seafood landings with their dockside price per pound."""
    return SEAFOOD_LANDINGS.run(spark, data_dir)
