"""Ingest crowdsourced prices from full database dumps and the legacy product search API."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from pricestrata.functions.dates import utc_day
from pricestrata.functions.numbers import nan_to_null, parse_number
from pricestrata.ingest.feed import PROVENANCE_COLUMNS, Feed, distinct, filter_by_feeds
from pricestrata.sources.json_pages import read_records
from pricestrata.sources.records import project_valid_rows, passthrough_columns

DATASET = "crowd_reports"


def normalise_crowd_prices(dumps: DataFrame) -> DataFrame:
    """Drop reports missing a price, currency or date, and map the columns to the lake schema."""
    return dumps.dropna(subset=["price", "currency", "date"]).select(
        "fetched_at",
        "id",
        "type",
        "product_code",
        "product_name",
        col("category_tag").alias("category"),
        "price",
        "price_is_discounted",
        "currency",
        "price_per",
        "date",
        "proof_type",
        col("location_osm_address_country").alias("location_country"),
        col("location_osm_address_country_code").alias("location_country_code"),
        col("location_osm_address_city").alias("location_city"),
        col("location_osm_tag_value").alias("location_shop_type"),
        nan_to_null("location_osm_lat").alias("location_lat"),
        nan_to_null("location_osm_lon").alias("location_lon"),
        "owner",
        "source",
    )


def normalise_product_search(pages: DataFrame) -> DataFrame:
    """Parse priced search results into the legacy schema, which has no report id and uses the fetch date."""
    fields = ["code", "product_name", "stores", "price", "currency"]
    columns = {
        **PROVENANCE_COLUMNS,
        "barcode": "code",
        **passthrough_columns("product_name"),
        "retailer": "stores",
        "price": parse_number("price"),
        "currency": coalesce("currency", lit("USD")),
        "date": utc_day("fetched_at"),
    }
    return project_valid_rows(
        read_records(filter_by_feeds(pages, "product_search"), ["products"], fields),
        columns,
        ["price"],
    )


CROWD_DUMPS = Feed(
    "crowd_dumps",
    (DATASET,),
    ("crowd_prices",),
    normalise_crowd_prices,
    measures=distinct("currency", "location_country"),
)
PRODUCT_SEARCH = Feed(
    "product_search", (DATASET,), ("api_pages",), normalise_product_search
)


def ingest_crowd_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load full dumps of crowdsourced price reports."""
    return CROWD_DUMPS.run(spark, data_dir)


def ingest_legacy_product_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load priced products from legacy search responses as separate batches in the same dataset as the dumps."""
    return PRODUCT_SEARCH.run(spark, data_dir)
