"""Schemas and readers for a data folder's input tables, each stored as ``NAME.parquet`` (a file or a folder)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Loads a table by name, for example ``functools.partial(read_table, spark, data_dir)``.
TableReader = Callable[[str], DataFrame]

GROCERY_PAGES_SCHEMA = """
    page_id bigint, feed string, fetched_at timestamp, zip_code string, store_id string, store_name string,
    term string,
    products array<struct<
        upc string, productId string, description string, brand string, categories array<string>,
        items array<struct<
            size string,
            price struct<regular double, promo double>,
            fulfillment struct<inStore boolean, curbside boolean, delivery boolean, shipToHome boolean>
        >>
    >>"""

SCHEMAS = {
    # Downloaded files: one row per file, with its raw bytes.
    "fetched_files": """
        file_id bigint, feed string, mode string, fetched_at timestamp, file_name string, request string,
        store struct<store_id string, store_name string, zip_code string>, content binary""",
    # Landed tables: unmodified feed data.
    "api_pages": "page_id bigint, feed string, mode string, fetched_at timestamp, request string, body string",
    "csv_lines": """
        file_id bigint, line_no bigint, feed string, mode string, fetched_at timestamp, file_name string,
        line string""",
    "grocery_pages": GROCERY_PAGES_SCHEMA,
    "crowd_prices": """
        id bigint, type string, product_code string, product_name string, category_tag string, price double,
        price_is_discounted boolean, currency string, price_per string, date date, proof_type string,
        location_osm_address_country string, location_osm_address_country_code string,
        location_osm_address_city string, location_osm_tag_value string, location_osm_lat double,
        location_osm_lon double, owner string, source string, fetched_at timestamp""",
    # Raw tables: uncompacted batches from one or more datasets.
    "market_prices": """
        row_id bigint, dataset string, batch_no int, fetched_at timestamp, countryiso3 string, admin1 string,
        admin2 string, market string, market_id bigint, latitude double, longitude double, category string,
        commodity string, commodity_id bigint, unit string, priceflag string, pricetype string, currency string,
        date date, price double, usdprice double""",
    "series_history": """
        row_id bigint, dataset string, batch_no int, fetched_at timestamp, series_id string, date date,
        value double""",
    "produce_quotes": """
        report string, dataset string, batch_no int, fetched_at timestamp, commodity string, variety string,
        grade string, size string, unit string, organic string, origin string, location string, date date,
        price double""",
    "shelf_prices": """
        row_id bigint, dataset string, batch_no int, fetched_at timestamp, upc string, product_id string,
        product_name string, brand string, category string, size string, price double, regular_price double,
        promo_price double, store_id string, zip_code string""",
    # Lookup tables.
    "series_catalog": "series_id string, dataset string, name string, unit string, commodity string",
    "dataset_registry": """
        dataset string, source string, stage int, raw_table string, natural_key array<string>,
        required array<string>, critical array<string>, date_col string, range_col string, range_min double,
        range_max double, range_is_error boolean""",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_stored_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with the schema inferred from its files, for jobs that must detect missing or new columns."""
    return spark.read.parquet(table_path(data_dir, name))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, or merge schemas if its columns vary (e.g. yearly releases)."""
    if name not in SCHEMAS:
        return spark.read.parquet(table_path(data_dir, name), mergeSchema=True)
    schema = StructType.fromDDL(SCHEMAS[name])
    return (
        spark.read.schema(schema)
        .parquet(table_path(data_dir, name))
        .select(*schema.names)
    )
