"""Compare produce quotes with the consumer price indexes for the same commodities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, isnotnull, trunc

from pricestrata.analytics import current
from pricestrata.datasets import LABOR_CPI, PRODUCE_RETAIL
from pricestrata.functions import all_not_null
from pricestrata.functions.numbers import is_positive
from pricestrata.operators.joins import join_as_of, lookup_join
from pricestrata.registry import Registry
from pricestrata.sources.tables import read_table
from pricestrata.store.lake import Lake
from pricestrata.store.views import AnalyticsView, Layer, Views


def filter_valid_quotes(quotes: DataFrame) -> DataFrame:
    """Return quotes with a commodity, a date and a valid price, adding ``week_start`` (Monday)."""
    valid_df = quotes.filter(all_not_null("commodity", "date") & is_positive("price"))
    return valid_df.withColumn("week_start", trunc("date", "week"))


def weekly_summaries(quotes: DataFrame) -> DataFrame:
    """Compute the count, mean and range of already deduplicated quotes per dataset, commodity, unit and week."""
    return (
        filter_valid_quotes(quotes)
        .groupBy("dataset", "commodity", "unit", "week_start")
        .agg(
            count("*").alias("quotes"),
            avg("price").alias("mean_price"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
        )
    )


def compute_commodity_indexes(
    consumer_indexes: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Compute an index per commodity and date by averaging the CPI series mapped to it in the catalog."""
    mapping_df = catalog.filter(
        (col("dataset") == LABOR_CPI.name) & isnotnull("commodity")
    )
    cpi_df = consumer_indexes.filter(isnotnull("date") & is_positive("value")).select(
        "series_id", "date", "value"
    )
    return (
        lookup_join(cpi_df, mapping_df.select("series_id", "commodity"), ["series_id"])
        .groupBy("commodity", col("date").alias("index_date"))
        .agg(avg("value").alias("index_value"))
    )


def weekly_basket(
    retail_quotes: DataFrame, consumer_indexes: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Compute the weekly basket cost: one pound of each commodity with a price that week and an index that month."""
    weekly_df = (
        filter_valid_quotes(retail_quotes.filter(col("unit") == "per lb"))
        .groupBy("commodity", "week_start")
        .agg(avg("price").alias("price"))
        .withColumn("index_date", trunc("week_start", "month"))
    )
    return (
        weekly_df.join(
            compute_commodity_indexes(consumer_indexes, catalog),
            ["commodity", "index_date"],
        )
        .groupBy("week_start")
        .agg(
            count("*").alias("commodities"),
            F.sum("price").alias("basket_cost"),
            avg("index_value").alias("basket_index"),
            F.sum(100 * col("price") / col("index_value")).alias("real_cost"),
        )
    )


def compute_real_prices(
    quotes: DataFrame, consumer_indexes: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Deflate daily mean prices by the latest index on or before their date. ``real_price`` is null if none exists."""
    daily_df = (
        filter_valid_quotes(quotes)
        .groupBy("dataset", "location", "commodity", "unit", "date")
        .agg(avg("price").alias("mean_price"))
    )
    joined_df = join_as_of(
        daily_df,
        compute_commodity_indexes(consumer_indexes, catalog),
        ["commodity"],
        "date",
        "index_date",
    )
    return joined_df.withColumn(
        "real_price", 100 * col("mean_price") / col("index_value")
    )


WEEKLY_BASKET = AnalyticsView(
    name="weekly_basket_vs_index",
    needs=(PRODUCE_RETAIL.name, LABOR_CPI.name, "series_catalog"),
    build=weekly_basket,
    date_col="week_start",
    columns="week_start date, commodities bigint, basket_cost double, basket_index double, real_cost double",
)


def weekly_basket_vs_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price a weekly produce basket in nominal and real dollars using its analytics view."""
    lake = Lake.over_tables(
        spark, data_dir, registry=Registry([PRODUCE_RETAIL, LABOR_CPI])
    )
    views = Views(
        lake,
        Layer.LIVE,
        [WEEKLY_BASKET],
        {"series_catalog": read_table(spark, data_dir, "series_catalog")},
    )
    views.register()
    return views.load(WEEKLY_BASKET.name)


def real_prices_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust produce prices for inflation using the index in effect on each date."""
    return compute_real_prices(
        current.produce_quotes(spark, data_dir),
        current.series_values(spark, data_dir).filter(col("dataset") == LABOR_CPI.name),
        read_table(spark, data_dir, "series_catalog"),
    )
