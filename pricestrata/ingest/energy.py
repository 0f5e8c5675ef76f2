"""Ingest fuel, electricity and natural gas prices. Implausible prices are kept here and flagged by validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit

from pricestrata.functions.dates import parse_iso_date, parse_month
from pricestrata.functions.numbers import parse_number
from pricestrata.ingest.feed import (
    PROVENANCE_COLUMNS,
    Feed,
    filter_catalog,
    filter_by_feeds,
)
from pricestrata.operators.joins import lookup_join
from pricestrata.sources.json_pages import read_records
from pricestrata.sources.records import project_valid_rows, passthrough_columns


def _read_feed_records(pages: DataFrame, feed: str, *fields: str) -> DataFrame:
    return read_records(
        filter_by_feeds(pages, feed), ["response", "data"], ["period", *fields]
    )


def _with_label(
    records: DataFrame, catalog: DataFrame, dataset: str, join_key: str
) -> DataFrame:
    """Left join the catalog on ``join_key`` to add ``name``, which is null for unmatched codes."""
    labels = filter_catalog(catalog, dataset).select(
        col("series_id").alias(join_key), "name"
    )
    return lookup_join(records, labels, [join_key], "left")


def normalise_fuel_retail(pages: DataFrame, catalog: DataFrame) -> DataFrame:
    """Parse weekly retail fuel prices per area and grade."""
    records = _read_feed_records(
        pages, "energy_fuel_retail", "duoarea", "product", "value", "units"
    )
    columns = {
        **PROVENANCE_COLUMNS,
        "date": parse_iso_date("period"),
        **passthrough_columns("duoarea", "product"),
        "product_name": "name",
        "price_usd_gallon": parse_number("value"),
        "price_type": lit("retail"),
        "frequency": lit("weekly"),
        **passthrough_columns("units"),
    }
    return project_valid_rows(
        _with_label(records, catalog, "energy_fuel_retail", "product"),
        columns,
        ["price_usd_gallon"],
    )


def normalise_fuel_spot(pages: DataFrame, catalog: DataFrame) -> DataFrame:
    """Parse daily wholesale spot prices per hub and fuel."""
    records = _read_feed_records(pages, "energy_fuel_spot", "series", "value", "units")
    columns = {
        **PROVENANCE_COLUMNS,
        "date": parse_iso_date("period"),
        **passthrough_columns("series"),
        "series_name": "name",
        "price_usd_gallon": parse_number("value"),
        "price_type": lit("spot"),
        "frequency": lit("daily"),
        **passthrough_columns("units"),
    }
    return project_valid_rows(
        _with_label(records, catalog, "energy_fuel_spot", "series"),
        columns,
        ["price_usd_gallon"],
    )


def normalise_electricity_prices(pages: DataFrame) -> DataFrame:
    """Parse monthly electricity prices, building the series id from state and sector."""
    records = _read_feed_records(
        pages, "energy_electricity", "stateid", "sectorid", "price", "price-units"
    )
    columns = {
        **PROVENANCE_COLUMNS,
        "date": parse_month("period"),
        **passthrough_columns("stateid", "sectorid"),
        "series_id": concat("stateid", lit("-"), "sectorid"),
        "cents_per_kwh": parse_number("price"),
        "units": "price-units",
    }
    return project_valid_rows(records, columns, required=["cents_per_kwh"])


def normalise_natural_gas_prices(pages: DataFrame) -> DataFrame:
    """Parse monthly natural gas prices per area and tariff."""
    records = _read_feed_records(
        pages,
        "energy_natgas",
        "duoarea",
        "process",
        "series",
        "series-description",
        "value",
        "units",
    )
    columns = {
        **PROVENANCE_COLUMNS,
        "date": parse_month("period"),
        **passthrough_columns("duoarea", "process"),
        "series_id": "series",
        "series_description": "series-description",
        "price": parse_number("value"),
        **passthrough_columns("units"),
    }
    return project_valid_rows(records, columns, required=["price"])


FUEL_RETAIL = Feed(
    "fuel_retail",
    ("energy_fuel_retail",),
    ("api_pages", "series_catalog"),
    normalise_fuel_retail,
)
FUEL_SPOT = Feed(
    "fuel_spot",
    ("energy_fuel_spot",),
    ("api_pages", "series_catalog"),
    normalise_fuel_spot,
)
ELECTRICITY = Feed(
    "electricity", ("energy_electricity",), ("api_pages",), normalise_electricity_prices
)
NATURAL_GAS = Feed(
    "natural_gas", ("energy_natgas",), ("api_pages",), normalise_natural_gas_prices
)


def ingest_fuel_retail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load weekly retail fuel prices, enriched with grade names from the catalog."""
    return FUEL_RETAIL.run(spark, data_dir)


def ingest_fuel_spot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load daily fuel spot prices at trading hubs, enriched with series names from the catalog."""
    return FUEL_SPOT.run(spark, data_dir)


def ingest_electricity_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load monthly electricity prices per state and sector."""
    return ELECTRICITY.run(spark, data_dir)


def ingest_natural_gas_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load monthly natural gas prices per area and tariff."""
    return NATURAL_GAS.run(spark, data_dir)
