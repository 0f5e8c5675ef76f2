"""Jobs that write numbered batches and report on their size and coverage."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    format_string,
    isnotnull,
    isnull,
    lag,
    lit,
    to_date,
    when,
)

from pricestrata.clock import DEFAULT_NOW
from pricestrata.datasets import SERIES_KEY
from pricestrata.operators.joins import lookup_join
from pricestrata.operators.quality import MIN_BATCH_SIZE_RATIO
from pricestrata.session import materialize, new_work_folder
from pricestrata.sources.tables import read_stored_table, read_table
from pricestrata.store.raw import RawFolders


def list_daily_batches(raw_df: DataFrame) -> DataFrame:
    """List each batch's run day, folder, row count and date range, for a raw layer with one batch per dataset and day."""
    return (
        raw_df.groupBy("dataset", "run", "batch_no", "year", "month")
        .agg(
            count("*").alias("row_count"),
            F.min("date").alias("min_date"),
            F.max("date").alias("max_date"),
        )
        .select(
            "dataset",
            to_date("run", "yyyyMMdd").alias("run_day"),
            "batch_no",
            format_string("year=%s/month=%s", "year", "month").alias("folder"),
            "row_count",
            "min_date",
            "max_date",
        )
    )


def profile_batches(df: DataFrame, batch_col: str = "batch_no") -> DataFrame:
    """Compute the size and coverage of each batch, flagging those under half the size of the dataset's previous batch."""
    profiles = df.groupBy("dataset", batch_col).agg(
        count("*").alias("row_count"),
        count_distinct("series_id").alias("series_count"),
        F.min("date").alias("min_date"),
        F.max("date").alias("max_date"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
    return (
        profiles.withColumn(
            "previous_rows",
            lag("row_count").over(Window.partitionBy("dataset").orderBy(batch_col)),
        )
        .withColumn("size_ratio", col("row_count") / col("previous_rows"))
        .withColumn(
            "possible_loss",
            coalesce(col("size_ratio") < MIN_BATCH_SIZE_RATIO, lit(False)),
        )
    )


def compare_with_catalog(history: DataFrame, catalog: DataFrame) -> DataFrame:
    """Classify each series as 'covered', 'no_data' or 'uncatalogued', for the datasets present in both tables."""
    stored_df = history.select(
        "dataset", "series_id", "date", lit(True).alias("stored")
    )
    combined_df = stored_df.unionByName(
        catalog.select("dataset", "series_id", "name"), allowMissingColumns=True
    )
    series_stats = (
        combined_df.filter(isnotnull("series_id"))
        .groupBy("dataset", "series_id", "name")
        .agg(count("stored").alias("raw_rows"), F.max("date").alias("last_date"))
        .groupBy("dataset", "series_id")
        .agg(
            F.max("name").alias("name"),
            F.sum("raw_rows").alias("raw_rows"),
            F.max("last_date").alias("last_date"),
        )
    )
    common_datasets = (
        history.select("dataset")
        .distinct()
        .join(catalog.select("dataset").distinct(), "dataset")
    )
    status = (
        when(col("raw_rows") == 0, "no_data")
        .when(isnull("name"), "uncatalogued")
        .otherwise("covered")
    )
    return lookup_join(
        series_stats, materialize(common_datasets, "datasets"), ["dataset"]
    ).select(
        "dataset", "series_id", status.alias("status"), "name", "raw_rows", "last_date"
    )


def write_raw_batches(
    spark: SparkSession, data_dir: str, now: dt.datetime = DEFAULT_NOW
) -> DataFrame:
    """Write the series history to a raw layer, one batch per dataset and day, and list the batches written."""
    history = read_stored_table(spark, data_dir, "series_history")
    raw_layer = RawFolders(spark, new_work_folder(spark, "raw"))
    raw_layer.write_daily(history, now.date(), SERIES_KEY)
    return list_daily_batches(raw_layer.read_as(history.schema))


def batch_profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every batch of the series history to detect incomplete fetches."""
    return profile_batches(read_table(spark, data_dir, "series_history"))


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find catalog series that have no data, and stored series that are missing from the catalog."""
    return compare_with_catalog(
        read_table(spark, data_dir, "series_history"),
        read_table(spark, data_dir, "series_catalog"),
    )
