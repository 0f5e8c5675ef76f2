"""End-to-end pipeline from fetched files to curated snapshots, with no manual table or catalog setup."""

from __future__ import annotations

import datetime as dt
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from pricestrata.clock import DEFAULT_NOW
from pricestrata.landing.area import LandingArea
from pricestrata.landing.jobs import land_files
from pricestrata.plans.refresh import (
    DatasetRun,
    RefreshOptions,
    refresh,
    refresh_report,
)
from pricestrata.session import new_work_folder
from pricestrata.sources.tables import read_table
from pricestrata.store.lake import Lake, read_registry


def land_and_refresh(
    lake: Lake,
    landing_area: LandingArea,
    files_df: DataFrame,
    options: RefreshOptions = RefreshOptions(),
) -> list[DatasetRun]:
    """Load ``fetched_files`` rows into the landing area, then refresh the lake. Both steps are idempotent.

    If a file type cannot be landed, only the datasets that depend on its tables fail.
    """
    failures = {} if options.dry_run else land_files(landing_area, files_df)

    @cache
    def read_landed_table(name: str) -> DataFrame:
        if name in failures:
            raise RuntimeError(f"{name} could not be landed. {failures[name]}")
        return landing_area.table(name)

    return refresh(lake, read_landed_table, options)


def refresh_from_fetched_files(
    spark: SparkSession, data_dir: str, now: dt.datetime = DEFAULT_NOW
) -> DataFrame:
    """Build a new lake from the fetched files in ``data_dir`` and report each dataset's status and metrics."""
    root = new_work_folder(spark, "lake")
    registry = read_registry(spark, data_dir)
    files_df = read_table(spark, data_dir, "fetched_files")
    lake = Lake.at(spark, root, registry)
    landing_area = LandingArea(spark, root, registry)
    report_df = refresh_report(
        spark,
        land_and_refresh(
            lake, landing_area, files_df, RefreshOptions(today=now.date())
        ),
    )
    counts_df = files_df.groupBy(col("feed").alias("dataset")).agg(
        count("*").alias("files")
    )
    metric_cols = ["files", "batches", "raw_rows", "curated_rows", "errors", "warnings"]
    return (
        report_df.join(counts_df, "dataset", "left")
        .fillna(0, "files")
        .select("dataset", "status", *metric_cols)
    )
