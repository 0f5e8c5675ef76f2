"""Ingest retailer product listings: grocery searches, grocery catalog crawls and electronics."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat_ws,
    get,
    lit,
    lower,
    posexplode,
    posexplode_outer,
    when,
)

from pricestrata.functions import all_not_null
from pricestrata.functions.numbers import parse_integer, parse_number
from pricestrata.functions.text import empty_to_null
from pricestrata.ingest.feed import PROVENANCE_COLUMNS, Feed, distinct, filter_by_feeds
from pricestrata.operators.dedup import keep_first
from pricestrata.reporting import log
from pricestrata.sources.files import read_json_folder
from pricestrata.sources.json_pages import read_records
from pricestrata.sources.records import arrival, project_valid_rows, passthrough_columns
from pricestrata.sources.tables import GROCERY_PAGES_SCHEMA

# Store name keywords that identify test stores, which exist only in the retailer's systems.
TEST_STORE_KEYWORDS = ("test", "forecast", "spoke")
# Maps each sales channel column to its source field in an item's fulfillment struct.
CHANNELS = {
    "in_store": "inStore",
    "curbside": "curbside",
    "delivery": "delivery",
    "ship_to_home": "shipToHome",
}

LISTING_KEY = ("fetched_at", "store_id", "upc")


def _parse_listings(pages: DataFrame) -> DataFrame:
    """Explode grocery pages to one row per product, priced by its first item. A promo price of 0 means no promotion."""
    item = get("product.items", 0)
    regular_price = item["price"]["regular"]
    promo_price = item["price"]["promo"]
    return pages.select(
        "*", posexplode_outer("products").alias("position", "product")
    ).select(
        "fetched_at",
        "store_id",
        "product.upc",
        col("product.productId").alias("product_id"),
        col("product.description").alias("product_name"),
        "product.brand",
        concat_ws(",", "product.categories").alias("category"),
        item["size"].alias("size"),
        when(promo_price != 0, promo_price).otherwise(regular_price).alias("price"),
        regular_price.alias("regular_price"),
        promo_price.alias("promo_price"),
        *(
            coalesce(item["fulfillment"][field], lit(False)).alias(name)
            for name, field in CHANNELS.items()
        ),
        "store_name",
        "zip_code",
        col("term").alias("match_term"),
        arrival("page_id", "position").alias("arrival"),
    )


def is_complete_listing() -> Column:
    return all_not_null("upc", "product_name", "price")


def normalise_grocery_prices(pages: DataFrame) -> DataFrame:
    """Return the first complete listing per run, store and UPC."""
    listings = _parse_listings(filter_by_feeds(pages, "grocery_products")).drop(
        *CHANNELS, "store_name", "match_term"
    )
    return keep_first(listings.filter(is_complete_listing()), LISTING_KEY)


def extract_catalog_listings(pages: DataFrame) -> DataFrame:
    """Return all catalog listings that have a UPC, excluding test stores. Supports streaming DataFrames."""
    is_test_store = coalesce(
        lower("store_name").rlike("|".join(TEST_STORE_KEYWORDS)), lit(False)
    )
    return _parse_listings(
        filter_by_feeds(pages, "grocery_catalog").filter(~is_test_store)
    ).filter(col("upc") != "")


def first_per_search(listings: DataFrame) -> DataFrame:
    """Deduplicate products within each search, keeping the first listing even if it is incomplete."""
    return keep_first(listings, [*LISTING_KEY, "match_term"])


def select_catalog_candidates(listings: DataFrame) -> DataFrame:
    """Keep each product's first listing per search, then drop incomplete listings."""
    return first_per_search(listings).filter(is_complete_listing())


def normalise_grocery_catalog(pages: DataFrame) -> DataFrame:
    """Return one row per run, store and UPC, from the earliest search with a complete listing for the product."""
    return keep_first(
        select_catalog_candidates(extract_catalog_listings(pages)), LISTING_KEY
    )


def list_products_in_files(
    spark: SparkSession, folder: str, whole_files: bool = False
) -> DataFrame:
    """Read grocery pages from JSON files as one row per product, and log the number of unreadable documents."""
    read_result = read_json_folder(
        spark, folder, GROCERY_PAGES_SCHEMA, whole_files=whole_files
    )
    unreadable_count = read_result.unreadable.count()
    log.log(
        logging.WARNING if unreadable_count else logging.INFO,
        "%d unreadable documents in %s",
        unreadable_count,
        folder,
    )
    return read_result.documents.select(
        "page_id", posexplode("products").alias("index", "product")
    ).select(
        "page_id",
        (col("index") + 1).alias("position"),
        "product.upc",
        "product.description",
        coalesce(array_size("product.items"), lit(0)).alias("item_count"),
        get("product.items", 0)["price"]["regular"].alias("regular_price"),
    )


def normalise_electronics_prices(pages: DataFrame) -> DataFrame:
    """Return the first complete listing per run and SKU, using the sale price for products on sale."""
    fields = [
        "sku",
        "name",
        "manufacturer",
        "class",
        "department",
        "regularPrice",
        "salePrice",
        "onSale",
        "currency",
    ]
    on_sale = when(col("onSale").isin("true", "false"), col("onSale") == "true")
    columns = {
        **PROVENANCE_COLUMNS,
        "sku": parse_integer("sku"),
        "product_name": "name",
        **passthrough_columns("manufacturer"),
        "category": "class",
        **passthrough_columns("department"),
        "regular_price": parse_number("regularPrice"),
        "price": parse_number(
            when(on_sale, col("salePrice")).otherwise(col("regularPrice"))
        ),
        "on_sale": on_sale,
        "currency": coalesce(empty_to_null("currency"), lit("USD")),
    }
    records = read_records(
        filter_by_feeds(pages, "electronics_products"), ["products"], fields
    )
    return keep_first(
        project_valid_rows(records, columns, required=["sku", "product_name", "price"]),
        ["fetched_at", "sku"],
    )


GROCERY_PRICES = Feed(
    "grocery_prices",
    ("grocery_products",),
    ("grocery_pages",),
    normalise_grocery_prices,
    measures=distinct("product_name", "store_id"),
)
GROCERY_CATALOG = Feed(
    "grocery_catalog",
    ("grocery_catalog",),
    ("grocery_pages",),
    normalise_grocery_catalog,
    measures=distinct("upc", "store_id"),
)
ELECTRONICS = Feed(
    "electronics",
    ("electronics_products",),
    ("api_pages",),
    normalise_electronics_prices,
    measures=distinct("category"),
)


def ingest_grocery_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one shelf price per product, store and run from nested search pages."""
    return GROCERY_PRICES.run(spark, data_dir)


def ingest_grocery_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each non-test store's catalog, with sales channels, from overlapping search results."""
    return GROCERY_CATALOG.run(spark, data_dir)


def ingest_electronics_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load current selling prices for electronics."""
    return ELECTRONICS.run(spark, data_dir)
