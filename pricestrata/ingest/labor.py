"""Ingest consumer and producer price indexes and average retail prices from the labour statistics office."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, posexplode_outer, split, trim, when

from pricestrata.functions.dates import month_of_period, month_start, parse_year
from pricestrata.functions.numbers import parse_number
from pricestrata.ingest.feed import (
    PROVENANCE_COLUMNS,
    Feed,
    filter_catalog,
    distinct,
    filter_by_feeds,
)
from pricestrata.operators.dedup import keep_first
from pricestrata.operators.joins import lookup_join
from pricestrata.operators.skew import repartition_if_needed
from pricestrata.session import materialize
from pricestrata.sources.json_pages import explode_records, with_document
from pricestrata.sources.records import (
    arrival,
    nested_arrival_order,
    project_valid_rows,
    passthrough_columns,
)

INDEX_DATASETS = ("labor_cpi", "labor_ppi")
AVERAGES_DATASET = "labor_avg_prices"

RESPONSE_SCHEMA = """struct<
    status string,
    Results struct<series array<struct<
        seriesID string, data array<struct<year string, period string, value string>>
    >>>
>"""
FLAT_FILE_COLUMNS = ("series_id", "year", "period", "value")


def _parse_page_observations(pages: DataFrame) -> DataFrame:
    """Extract observations from successful API responses."""
    series = when(
        col("document.status") == "REQUEST_SUCCEEDED", col("document.Results.series")
    )
    return (
        explode_records(with_document(pages, RESPONSE_SCHEMA), series)
        .select(
            "feed",
            "fetched_at",
            "arrival",
            "seriesID",
            posexplode_outer("data").alias("entry", "observation"),
        )
        .select(
            "feed",
            "fetched_at",
            nested_arrival_order("entry").alias("arrival"),
            col("seriesID").alias("series_id"),
            "observation.*",
        )
    )


def _parse_file_observations(lines: DataFrame) -> DataFrame:
    """Parse observations from TSV files with padded fields. Incomplete rows have no value and are dropped downstream."""
    split_lines = repartition_if_needed(
        lines.filter(col("line_no") > 1), "file_id", "line_no"
    ).withColumn("cells", split("line", "\t"))
    return split_lines.select(
        "fetched_at",
        arrival("file_id", "line_no").alias("arrival"),
        *(
            trim(get("cells", position)).alias(name)
            for position, name in enumerate(FLAT_FILE_COLUMNS)
        ),
    )


def normalise_price_indexes(pages: DataFrame, catalog: DataFrame) -> DataFrame:
    """Parse tracked series observations, keeping the first per run and series when periods map to the same date."""
    columns = {
        "dataset": "feed",
        **PROVENANCE_COLUMNS,
        **passthrough_columns("series_id", "period"),
        "date": month_start(parse_year("year"), month_of_period("period")),
        "value": parse_number("value"),
    }
    valid_rows = project_valid_rows(
        _parse_page_observations(filter_by_feeds(pages, *INDEX_DATASETS)),
        columns,
        required=["date", "value"],
    )
    tracked_series = filter_catalog(catalog, *INDEX_DATASETS).select(
        "dataset", "series_id", "name", "unit"
    )
    deduplicated_rows = keep_first(
        valid_rows, ["dataset", "fetched_at", "series_id", "date"]
    )
    return lookup_join(
        deduplicated_rows, tracked_series, ["dataset", "series_id"]
    ).select(
        "dataset",
        "fetched_at",
        "series_id",
        "date",
        "name",
        "unit",
        "period",
        "value",
        "arrival",
    )


def _parse_monthly_prices(observations: DataFrame) -> DataFrame:
    month = when(col("period").startswith("M"), month_of_period("period"))
    columns = {
        **PROVENANCE_COLUMNS,
        **passthrough_columns("series_id"),
        "date": month_start(parse_year("year"), month),
        "price": parse_number("value"),
    }
    return project_valid_rows(observations, columns, required=["date", "price"])


def normalise_average_prices(
    lines: DataFrame, pages: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Parse monthly prices of tracked items from flat files, falling back to API responses if a run's files yield none."""
    tracked_series = filter_catalog(catalog, AVERAGES_DATASET).select(
        "series_id", col("name").alias("item"), "unit"
    )
    file_prices = lookup_join(
        _parse_monthly_prices(
            _parse_file_observations(filter_by_feeds(lines, AVERAGES_DATASET))
        ),
        tracked_series,
        ["series_id"],
    )
    file_prices = materialize(file_prices, "flat-files")
    covered_runs = materialize(file_prices.select("fetched_at").distinct(), "runs")
    fallback_pages = lookup_join(
        filter_by_feeds(pages, AVERAGES_DATASET), covered_runs, ["fetched_at"], "anti"
    )
    api_prices = lookup_join(
        _parse_monthly_prices(_parse_page_observations(fallback_pages)),
        tracked_series,
        ["series_id"],
    )
    return keep_first(
        file_prices.unionByName(api_prices), ["fetched_at", "series_id", "date"]
    ).select("fetched_at", "series_id", "date", "item", "unit", "price", "arrival")


PRICE_INDEXES = Feed(
    "price_indexes",
    INDEX_DATASETS,
    ("api_pages", "series_catalog"),
    normalise_price_indexes,
    measures=distinct("series_id"),
)
AVERAGE_PRICES = Feed(
    "average_prices",
    (AVERAGES_DATASET,),
    ("csv_lines", "api_pages", "series_catalog"),
    normalise_average_prices,
    measures=distinct("item"),
)


def ingest_price_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load consumer and producer price indexes from nested series responses."""
    return PRICE_INDEXES.run(spark, data_dir)


def ingest_average_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load average retail prices from flat files, with JSON responses as the fallback."""
    return AVERAGE_PRICES.run(spark, data_dir)
