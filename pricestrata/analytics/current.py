"""Readers that deduplicate a data directory's raw tables on read and return the current records.

Filters are applied only after selecting the latest version, so a withdrawn price does not reappear.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pricestrata.datasets import MARKET_FOOD, SERIES_KEY
from pricestrata.functions import all_not_null
from pricestrata.operators.dedup import keep_latest, deduplicate_by_content
from pricestrata.operators.skew import KeyDistribution, KeyRangePartitioner
from pricestrata.sources.tables import read_table

SERIES_ID_COLUMNS = ("dataset", "series_id")
OBSERVATION_KEY = ("dataset", *SERIES_KEY)
PRODUCT_KEY = ("store_id", "upc")
PRODUCT_SNAPSHOT_KEY = (*PRODUCT_KEY, "fetched_at")


def market_prices(
    spark: SparkSession, data_dir: str, partition_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the latest version of each market price.

    Pass the key columns used for downstream grouping as ``partition_cols`` to avoid an extra shuffle.
    """
    return _get_latest_records(
        read_table(spark, data_dir, "market_prices"),
        MARKET_FOOD.natural_key,
        partition_cols,
    )


def series_values(
    spark: SparkSession, data_dir: str, partition_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the latest version of each series observation. See :func:`market_prices` for ``partition_cols``."""
    return _get_latest_records(
        read_table(spark, data_dir, "series_history"), OBSERVATION_KEY, partition_cols
    )


def _get_latest_records(
    df: DataFrame, key: Sequence[str], partition_cols: Sequence[str]
) -> DataFrame:
    """Return the latest record for each key.

    Large, skewed inputs use two shuffles with bounded task sizes; the first removes duplicates.
    """
    if not partition_cols:
        return keep_latest(df, key)
    distribution = KeyDistribution.measure(df, partition_cols)
    if not distribution.is_even and (
        partitioner := KeyRangePartitioner.plan(df, key, distribution.size)
    ):
        return partitioner.apply(
            df, lambda range_df: keep_latest(range_df, key)
        ).repartition(partitioner.tasks, *partition_cols)
    return keep_latest(distribution.colocate(df), key)


def produce_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return deduplicate_by_content(read_table(spark, data_dir, "produce_quotes"))


def crowd_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    dumps_df = read_table(spark, data_dir, "crowd_prices").withColumnRenamed(
        "category_tag", "category"
    )
    return keep_latest(dumps_df, ["id"], ties_are_copies=True)


def sightings(shelf_prices: DataFrame) -> DataFrame:
    """Deduplicate raw shelf prices to one row per store, barcode and snapshot."""
    return keep_latest(
        shelf_prices.filter(all_not_null(*PRODUCT_SNAPSHOT_KEY)), PRODUCT_SNAPSHOT_KEY
    )
