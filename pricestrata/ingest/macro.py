"""Ingest macroeconomic indicators: consumer price series, country indexes and annual inflation rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from pricestrata.functions.dates import parse_iso_date, parse_month
from pricestrata.functions.numbers import parse_integer, parse_number
from pricestrata.functions.text import qualified_id
from pricestrata.ingest.feed import (
    PROVENANCE_COLUMNS,
    Feed,
    filter_catalog,
    distinct,
    filter_by_feeds,
)
from pricestrata.operators.dedup import keep_first
from pricestrata.operators.joins import lookup_join
from pricestrata.sources.csv_lines import read_columns
from pricestrata.sources.json_pages import read_records
from pricestrata.sources.records import project_valid_rows

CONSUMER_DATASETS = ("macro_consumer", "macro_used_cars")


def _parse_observations(pages: DataFrame) -> DataFrame:
    """Return the first valid observation per feed, run, series and date. Each page contains one requested series."""
    columns = {
        "dataset": "feed",
        **PROVENANCE_COLUMNS,
        "series_id": "request",
        "date": parse_iso_date("date"),
        "value": parse_number("value"),
    }
    observations = project_valid_rows(
        read_records(pages, ["observations"], ["date", "value"]),
        columns,
        required=["date", "value"],
    )
    return keep_first(observations, ["dataset", "fetched_at", "series_id", "date"])


def normalise_consumer_series(pages: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return observations for each dataset's tracked series, enriched with the series name from the catalog."""
    tracked_series = filter_catalog(catalog, *CONSUMER_DATASETS).select(
        "dataset", "series_id", "name"
    )
    enriched = lookup_join(
        _parse_observations(filter_by_feeds(pages, *CONSUMER_DATASETS)),
        tracked_series,
        ["dataset", "series_id"],
    )
    return enriched.select(
        "dataset", "fetched_at", "series_id", "date", "name", "value", "arrival"
    )


def normalise_headline_index(pages: DataFrame) -> DataFrame:
    """Return observations for every requested headline series, whether or not the catalog tracks it."""
    return _parse_observations(filter_by_feeds(pages, "macro_cpi")).drop("dataset")


def normalise_country_indexes(lines: DataFrame) -> DataFrame:
    """Parse monthly indexes per country and expenditure category from SDMX-CSV files."""
    source_columns = [
        "REF_AREA",
        "EXPENDITURE",
        "TIME_PERIOD",
        "OBS_VALUE",
        "OBS_STATUS",
    ]
    columns = {
        **PROVENANCE_COLUMNS,
        "series_id": qualified_id("REF_AREA", ".CPI.IX.", "EXPENDITURE"),
        "geo": "REF_AREA",
        "expenditure": "EXPENDITURE",
        "date": parse_month("TIME_PERIOD"),
        "value": parse_number("OBS_VALUE"),
        "obs_status": "OBS_STATUS",
    }
    return project_valid_rows(
        read_columns(filter_by_feeds(lines, "country_cpi"), source_columns),
        columns,
        required=["geo", "date", "value"],
    )


def normalise_inflation_rates(pages: DataFrame) -> DataFrame:
    """Parse annual rates in percent. ``year`` is renamed to avoid a clash with the raw layer's partition column."""
    records = read_records(
        filter_by_feeds(pages, "inflation_rates"), [], ["country", "year", "inflation"]
    )
    columns = {
        **PROVENANCE_COLUMNS,
        "country": coalesce("country", lit("")),
        "inflation_year": parse_integer("year", "int"),
        "inflation": parse_number("inflation"),
    }
    return project_valid_rows(
        records, columns, required=["inflation_year", "inflation"]
    )


CONSUMER_SERIES = Feed(
    "consumer_series",
    CONSUMER_DATASETS,
    ("api_pages", "series_catalog"),
    normalise_consumer_series,
    measures=distinct("series_id"),
)
HEADLINE_INDEX = Feed(
    "headline_index",
    ("macro_cpi",),
    ("api_pages",),
    normalise_headline_index,
    measures=distinct("series_id"),
)
COUNTRY_INDEXES = Feed(
    "country_indexes",
    ("country_cpi",),
    ("csv_lines",),
    normalise_country_indexes,
    measures=distinct("geo", "expenditure"),
)
INFLATION_RATES = Feed(
    "inflation_rates", ("inflation_rates",), ("api_pages",), normalise_inflation_rates
)


def ingest_consumer_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the tracked consumer and used-car price series."""
    return CONSUMER_SERIES.run(spark, data_dir)


def ingest_headline_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the headline consumer price indexes."""
    return HEADLINE_INDEX.run(spark, data_dir)


def ingest_country_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load national consumer price indexes from CSV files, resolving columns from each file's header."""
    return COUNTRY_INDEXES.run(spark, data_dir)


def ingest_inflation_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each country's annual inflation rates."""
    return INFLATION_RATES.run(spark, data_dir)
