"""Shelf price analytics across snapshots. Each analysis accepts either raw or curated rows."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    exp,
    isnotnull,
    isnull,
    lit,
    log,
    lower,
    regexp_extract,
    replace,
    struct,
    try_divide,
    try_element_at,
    when,
)

from pricestrata.analytics.current import PRODUCT_KEY, PRODUCT_SNAPSHOT_KEY, sightings
from pricestrata.functions import all_not_null
from pricestrata.functions.numbers import is_finite, is_positive
from pricestrata.operators.components import find_component_roots
from pricestrata.operators.dedup import keep_latest
from pricestrata.operators.joins import join_group_aggregates
from pricestrata.operators.sequences import SkewAwareWindow, previous
from pricestrata.operators.turnover import compare_snapshots
from pricestrata.sources.tables import read_table

# Maps each pack unit to its base unit and conversion factor.
PACK_UNITS = {
    "oz": ("oz", 1),
    "lb": ("oz", 16),
    "floz": ("fl oz", 1),
    "qt": ("fl oz", 32),
    "gal": ("fl oz", 128),
    "ct": ("ct", 1),
}
# Capture groups: pack count, numerator, denominator, decimal amount, unit.
_PACK_SIZE = (
    rf"\A(?:(\d++)pk/)?(?:(\d++)/(\d++)|(\d++(?:\.\d++)?))({'|'.join(PACK_UNITS)})\z"
)


def _product_histories(shelf_df: DataFrame) -> tuple[DataFrame, SkewAwareWindow]:
    """Return the product observations and a skew-aware window partitioned by product and ordered by fetch time."""
    window = SkewAwareWindow.plan(
        shelf_df.filter(all_not_null(*PRODUCT_KEY)), PRODUCT_KEY, "fetched_at"
    )
    return sightings(window.load.colocate(shelf_df)), window


def _with_previous_observation(shelf_df: DataFrame, priced_only: bool) -> DataFrame:
    """Return each product observation with the previous one's fetch time and price in a ``before`` struct."""
    df, window = _product_histories(shelf_df)
    df = df.filter(is_positive("price")) if priced_only else df
    return window.add(
        df.select(*PRODUCT_SNAPSHOT_KEY, "price"),
        before=previous(struct("fetched_at", "price")),
    )


def compare_assortments(shelf_df: DataFrame) -> DataFrame:
    """Count the products added, dropped, kept and repriced in each snapshot after a store's first."""
    is_repriced = (
        is_finite("price")
        & is_finite("before.price")
        & (col("price") != col("before.price"))
    )
    df = _with_previous_observation(shelf_df, priced_only=False)
    return (
        compare_snapshots(
            df, ["store_id"], col("before.fetched_at"), count_if(is_repriced)
        )
        .filter(isnotnull("previous_fetched_at"))
        .withColumnRenamed("measure", "repriced")
        .drop("measure_so_far")
    )


def compute_chained_index(shelf_df: DataFrame) -> DataFrame:
    """Compute a chained Jevons index per store. Each link is the geometric mean price ratio of matched products."""
    mean_log_change = avg(log("price") - log("before.price"))
    df = _with_previous_observation(shelf_df, priced_only=True)
    return compare_snapshots(
        df, ["store_id"], col("before.fetched_at"), mean_log_change
    ).select(
        "store_id",
        "fetched_at",
        col("kept").alias("matched"),
        exp("measure").alias("link"),
        (100 * exp("measure_so_far")).alias("price_index"),
    )


def find_price_changes(shelf_df: DataFrame) -> DataFrame:
    """Return the observations whose price differs from the product's previous valid price in the same store."""
    old_price = col("before.price")
    new_price = col("price")
    return (
        _with_previous_observation(shelf_df, priced_only=True)
        .filter(new_price != old_price)
        .select(
            *PRODUCT_SNAPSHOT_KEY,
            col("before.fetched_at").alias("previous_fetched_at"),
            old_price.alias("old_price"),
            new_price.alias("new_price"),
            (100 * (new_price / old_price - 1)).alias("change_pct"),
        )
    )


def find_promotion_periods(shelf_df: DataFrame) -> DataFrame:
    """Group consecutive discounted observations into periods. A snapshot missing the product does not end a period."""
    promo = col("promo_price")
    regular = col("regular_price")
    on_offer = coalesce(
        (promo > 0) & (promo < regular) & is_finite(regular), lit(False)
    )
    df, window = _product_histories(shelf_df)
    return (
        window.with_runs(
            df.select(
                *PRODUCT_SNAPSHOT_KEY, promo, regular, on_offer.alias("on_offer")
            ),
            "on_offer",
        )
        .filter("on_offer")
        .groupBy(*PRODUCT_KEY, "run")
        .agg(
            F.min("fetched_at").alias("started_at"),
            F.max("fetched_at").alias("last_seen_at"),
            count("*").alias("snapshots"),
            F.min(promo).alias("lowest_price"),
            avg(100 * (1 - promo / regular)).alias("mean_discount_pct"),
            bool_or(isnull("next_at")).alias("still_running"),
        )
        .drop("run")
    )


def compute_unit_prices(shelf_df: DataFrame) -> DataFrame:
    """Compute each product's latest price per ounce, fluid ounce or piece, parsing sizes like '12 pk / 12 fl oz'."""
    size = replace(lower("size"), lit(" "))
    packs, numerator, denominator, amount = (
        regexp_extract(size, _PACK_SIZE, group).try_cast("double")
        for group in range(1, 5)
    )
    unit_entries = (
        (lit(name), struct(lit(base).alias("base"), lit(factor).alias("factor")))
        for name, (base, factor) in PACK_UNITS.items()
    )
    unit = try_element_at(
        create_map(*chain.from_iterable(unit_entries)),
        regexp_extract(size, _PACK_SIZE, 5),
    )
    content = (
        coalesce(packs, lit(1))
        * coalesce(amount, try_divide(numerator, denominator))
        * unit["factor"]
    )
    quantity = when(is_positive("content"), col("content"))
    return (
        keep_latest(shelf_df.filter(all_not_null(*PRODUCT_SNAPSHOT_KEY)), PRODUCT_KEY)
        .withColumn("content", content)
        .select(
            *PRODUCT_KEY,
            "size",
            "price",
            when(quantity.isNotNull(), unit["base"]).alias("base_unit"),
            quantity.alias("quantity"),
            (col("price") / quantity).alias("unit_price"),
        )
    )


def group_connected_barcodes(shelf_df: DataFrame) -> DataFrame:
    """Label each barcode with the minimum barcode and size of its connected component, linked by shared product ids."""
    with_upc_df = shelf_df.filter(col("upc") != "")
    upc_product_df = (
        with_upc_df.filter(col("product_id") != "")
        .select("upc", "product_id")
        .distinct()
    )
    # Link each barcode to the minimum barcode for its product id to avoid generating all pairwise edges.
    anchors_df = upc_product_df.groupBy("product_id").agg(F.min("upc").alias("anchor"))
    roots_df = find_component_roots(
        join_group_aggregates(upc_product_df, anchors_df, ["product_id"]),
        "upc",
        "anchor",
    )

    group_sizes_df = roots_df.groupBy(col("root").alias("group_upc")).agg(
        (count("*") + 1).alias("members")
    )
    upc_groups_df = (
        with_upc_df.select("upc")
        .distinct()
        .join(roots_df, col("upc") == col("node"), "left")
        .select("upc", coalesce("root", "upc").alias("group_upc"))
    )
    joined_df = join_group_aggregates(
        upc_groups_df, group_sizes_df, ["group_upc"], "left"
    )
    return joined_df.select(
        "upc", "group_upc", coalesce("members", lit(1)).alias("group_size")
    )


def assortment_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each store's assortment and price changes between consecutive snapshots."""
    return compare_assortments(read_table(spark, data_dir, "shelf_prices"))


def chained_shelf_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a price index per store that is not distorted by added or dropped products."""
    return compute_chained_index(read_table(spark, data_dir, "shelf_prices"))


def promotion_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the promotion periods per product and store, with their duration and discount."""
    return find_promotion_periods(read_table(spark, data_dir, "shelf_prices"))


def shelf_unit_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the latest shelf prices to unit prices for comparison across pack sizes."""
    return compute_unit_prices(read_table(spark, data_dir, "shelf_prices"))


def product_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve product identity across relaunches, so that a new barcode does not start a new price history."""
    return group_connected_barcodes(read_table(spark, data_dir, "shelf_prices"))
