"""Cross-market comparisons: outliers, expensive markets, cheaper nearby markets and overall price levels."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, exp, isnotnull, lit, log, year

from pricestrata.analytics import current
from pricestrata.analytics.markets import MARKET_COMMODITY_KEY, filter_valid_usd_prices
from pricestrata.datasets import MARKET_FOOD
from pricestrata.operators.dedup import keep_first
from pricestrata.operators.effects import fit_effects
from pricestrata.operators.joins import join_group_aggregates
from pricestrata.operators.medians import exact_medians
from pricestrata.operators.proximity import find_cheaper_neighbours
from pricestrata.registry import Registry
from pricestrata.session import materialize, new_work_folder
from pricestrata.sources.tables import read_table
from pricestrata.store.lake import Lake
from pricestrata.store.raw import RawTables
from pricestrata.store.views import Layer, Views

COMPARISON_KEY = ("commodity_id", "unit", "date")
MIN_PEERS = 5
OUTLIER_FACTOR = 10

# The leave-one-out mean subtracts a market's own price from its group total. Totals are split by order of
# magnitude to avoid catastrophic cancellation when subtracting an extremely large price.
EXPENSIVE_MARKETS_SQL = """
    WITH retail AS (
        SELECT market_id, commodity_id, date, countryiso3, unit, usdprice, rint(log10(usdprice) / 6) AS magnitude
        FROM market_food
        WHERE pricetype = 'Retail' AND usdprice > 0 AND usdprice < double('inf')
            AND market_id IS NOT NULL AND commodity_id IS NOT NULL AND date IS NOT NULL
            AND countryiso3 IS NOT NULL AND unit IS NOT NULL
    ),
    totals AS (
        SELECT countryiso3, commodity_id, unit, date, magnitude, count(*) AS markets, sum(usdprice) AS total
        FROM retail
        GROUP BY ALL
    ),
    country AS (
        SELECT countryiso3, commodity_id, unit, date, magnitude, total,
            sum(markets) OVER same_item - 1 AS other_markets,
            aggregate(
                collect_list(struct(magnitude, total)) OVER same_item,
                0D,
                (so_far, other) -> so_far + if(other.magnitude = magnitude, 0D, other.total)
            ) AS other_magnitudes
        FROM totals
        WINDOW same_item AS (PARTITION BY countryiso3, commodity_id, unit, date)
    ),
    compared AS (
        SELECT market_id, commodity_id, date, countryiso3, unit, usdprice, other_markets,
            try_divide(total - usdprice + other_magnitudes, other_markets) AS others_mean
        FROM retail JOIN country USING (countryiso3, commodity_id, unit, date, magnitude)
        WHERE other_markets >= :min_others
    )
    SELECT *, try_divide(usdprice, others_mean) AS ratio
    FROM compared
    WHERE try_divide(usdprice, others_mean) > :min_ratio
"""


def find_price_outliers(prices: DataFrame) -> DataFrame:
    """Return prices above 10x or below 0.1x the median for their commodity, unit, price type and year."""
    group_cols = ["commodity_id", "unit", "pricetype", "price_year"]
    output_cols = [
        name
        for name in (
            *MARKET_COMMODITY_KEY,
            "pricetype",
            "date",
            "row_id",
            "unit",
            "usdprice",
        )
        if name in prices.columns
    ]
    valid_df = materialize(
        filter_valid_usd_prices(prices).select(*output_cols), "prices"
    ).withColumn("price_year", year("date"))
    # Materialize the medians so their size is known; if small, they can be joined without shuffling the prices.
    medians_df = materialize(
        exact_medians(valid_df, group_cols, "usdprice").filter(
            col("count") >= MIN_PEERS
        ),
        "medians",
    )
    ratio = col("usdprice") / col("median")
    return (
        join_group_aggregates(valid_df, medians_df, group_cols)
        .filter((ratio > OUTLIER_FACTOR) | (ratio < 1 / OUTLIER_FACTOR))
        .select(
            *output_cols,
            col("count").alias("peers"),
            col("median").alias("median_usd"),
            ratio.alias("ratio"),
        )
    )


def find_expensive_markets(
    views: Views, min_ratio: float = 1.25, min_other_markets: int = 2
) -> DataFrame:
    """Query the ``market_food`` view for retail prices well above the mean of the country's other markets."""
    return views.sql(
        EXPENSIVE_MARKETS_SQL, {"min_ratio": min_ratio, "min_others": min_other_markets}
    )


def find_cheaper_markets_nearby(
    prices: DataFrame, radius_km: float = 25.0
) -> DataFrame:
    """For each market's latest retail price per commodity, find cheaper markets within ``radius_km`` on that date."""
    has_unit_and_coords = (
        isnotnull("unit")
        & col("latitude").between(-90, 90)
        & col("longitude").between(-180, 180)
    )
    retail_df = (
        filter_valid_usd_prices(prices, "Retail")
        .filter(has_unit_and_coords)
        .select(
            *COMPARISON_KEY,
            col("market_id").alias("place_id"),
            col("usdprice").alias("price"),
            "latitude",
            "longitude",
        )
    )
    retail_df = materialize(retail_df, "offers")
    latest_df = keep_first(retail_df, ["place_id", "commodity_id"], [desc("date")])
    return find_cheaper_neighbours(
        latest_df, retail_df, COMPARISON_KEY, radius_km
    ).select(
        col("place_id").alias("market_id"),
        "commodity_id",
        "date",
        col("price").alias("usdprice"),
        col("cheaper").alias("cheaper_markets"),
        col("nearest_id").alias("nearest_market_id"),
        col("nearest_price").alias("nearest_usdprice"),
        "distance_km",
    )


def estimate_price_levels(prices: DataFrame, num_iterations: int = 10) -> DataFrame:
    """Estimate each market's retail price level (100 = typical), controlling for the foods and months it reports."""
    log_prices_df = (
        filter_valid_usd_prices(prices, "Retail")
        .filter(isnotnull("unit"))
        .withColumn("log_price", log("usdprice"))
    )
    effects_df = fit_effects(
        log_prices_df, ["market_id"], COMPARISON_KEY, "log_price", num_iterations
    )
    return effects_df.select(
        "market_id", "observations", (100 * exp("effect")).alias("price_level")
    )


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely unit and decimal errors that are too small for the fixed range rules to catch."""
    return find_price_outliers(current.market_prices(spark, data_dir))


def markets_above_country_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use Spark SQL to find markets priced more than 25% above the mean of their country's other markets."""
    raw_tables = RawTables(
        lambda table: read_table(spark, data_dir, table).withColumn(
            "dataset", lit(MARKET_FOOD.name)
        )
    )
    lake = replace(
        Lake.at(spark, new_work_folder(spark, "lake"), Registry([MARKET_FOOD])),
        raw=raw_tables,
    )
    return find_expensive_markets(Views(lake, Layer.LIVE))


def nearest_cheaper_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each market and commodity, find the nearest cheaper market within 25 km."""
    return find_cheaper_markets_nearby(current.market_prices(spark, data_dir))


def market_price_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the overall price level of each market."""
    return estimate_price_levels(current.market_prices(spark, data_dir))
