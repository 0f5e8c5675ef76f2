"""Index series analytics: point-in-time queries, revision history and rates of change."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    dayofmonth,
    explode,
    first,
    isnotnull,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    sequence,
)

from pricestrata.analytics import current
from pricestrata.analytics.current import OBSERVATION_KEY, SERIES_ID_COLUMNS
from pricestrata.clock import DEFAULT_NOW
from pricestrata.functions import all_not_null
from pricestrata.functions.dates import month_ordinal
from pricestrata.functions.numbers import is_finite, is_positive
from pricestrata.operators.dedup import keep_latest
from pricestrata.operators.joins import lookup_join
from pricestrata.operators.sequences import SkewAwareWindow
from pricestrata.session import materialize
from pricestrata.sources.tables import read_table


def monthly_values(values: DataFrame) -> DataFrame:
    """Return valid values dated the first of a month, which bounds per-series windows to one row per month."""
    is_valid = isnotnull("series_id") & (dayofmonth("date") == 1) & is_positive("value")
    return values.filter(is_valid).select(*OBSERVATION_KEY, "value")


def get_series_as_of(history: DataFrame, moment: dt.datetime) -> DataFrame:
    """Return the latest version of each observation as of ``moment``, excluding rows with a null ``fetched_at``."""
    snapshot_df = keep_latest(
        history.filter(col("fetched_at") <= moment), OBSERVATION_KEY
    )
    return snapshot_df.select(*OBSERVATION_KEY, "value", "fetched_at")


def build_revision_history(history: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history per observation, collapsing consecutive fetches of the same value into a version."""
    valid_df = history.filter(all_not_null(*OBSERVATION_KEY, "fetched_at"))
    fetch_window = SkewAwareWindow.plan(valid_df, OBSERVATION_KEY, "fetched_at")
    fetches_df = keep_latest(
        fetch_window.load.colocate(valid_df.filter(is_finite("value"))),
        [*OBSERVATION_KEY, "fetched_at"],
    )
    runs_df = fetch_window.with_runs(
        fetches_df.select(*OBSERVATION_KEY, "fetched_at", "value"), "value"
    )
    return runs_df.groupBy(
        *OBSERVATION_KEY, col("run").cast("int").alias("version")
    ).agg(
        F.min("value").alias("value"),
        min_by("state_before", "fetched_at").alias("previous_value"),
        F.min("fetched_at").alias("valid_from"),
        max_by("next_at", "fetched_at").alias("valid_to"),
        count("*").alias("fetches"),
    )


def rebase(values: DataFrame) -> DataFrame:
    """Rebase each series to 100 at its first month and add percentage changes over exactly 1 and 12 months."""
    series_window = Window.partitionBy(*SERIES_ID_COLUMNS).orderBy("month")

    def pct_change(months: int) -> Column:
        return 100 * (
            col("value")
            / first("value").over(series_window.rangeBetween(-months, -months))
            - 1
        )

    return (
        monthly_values(values)
        .withColumn("month", month_ordinal("date"))
        .select(
            *OBSERVATION_KEY,
            "value",
            (100 * (col("value") / first("value").over(series_window))).alias(
                "rebased"
            ),
            pct_change(1).alias("mom_pct"),
            pct_change(12).alias("yoy_pct"),
        )
    )


def forward_fill_months(values: DataFrame) -> DataFrame:
    """Forward-fill the missing months between consecutive observations of each series."""
    next_date = lead("date").over(
        Window.partitionBy(*SERIES_ID_COLUMNS).orderBy("date")
    )
    return (
        monthly_values(values)
        .withColumn(
            "gap",
            coalesce(month_ordinal(next_date) - month_ordinal("date") - 1, lit(0)),
        )
        .withColumn("months_stale", explode(sequence(lit(0), "gap")))
        .select(
            *SERIES_ID_COLUMNS,
            add_months("date", "months_stale").alias("date"),
            "value",
            "months_stale",
        )
    )


def find_stale_series(
    values: DataFrame, today: dt.date, grace_months: int = 2
) -> DataFrame:
    """Return series that have stopped updating while others in the same dataset continue.

    A series is stale once it lags its dataset's latest month by more than its longest historical gap plus
    ``grace_months``, so the threshold adapts to quarterly and irregular series. Future dates are ignored.
    """
    month = month_ordinal("date")
    gap = month - lag(month).over(
        Window.partitionBy(*SERIES_ID_COLUMNS).orderBy("date")
    )
    series_stats_df = (
        monthly_values(values)
        .filter(col("date") <= today)
        .withColumn("gap", coalesce(gap, lit(1)))
        .groupBy(*SERIES_ID_COLUMNS)
        .agg(
            count("*").alias("months"),
            F.max("date").alias("last_date"),
            F.max("gap").alias("longest_gap"),
        )
    )
    series_stats_df = materialize(series_stats_df, "series")
    latest_dates_df = series_stats_df.groupBy("dataset").agg(
        F.max("last_date").alias("dataset_last_date")
    )
    return (
        lookup_join(series_stats_df, latest_dates_df, ["dataset"])
        .withColumn(
            "months_behind",
            month_ordinal("dataset_last_date") - month_ordinal("last_date"),
        )
        .filter(col("months_behind") > col("longest_gap") + grace_months)
    )


def series_as_known_at(
    spark: SparkSession,
    data_dir: str,
    moment: dt.datetime = dt.datetime(2026, 2, 1, tzinfo=dt.UTC),
) -> DataFrame:
    """Return a point-in-time snapshot of every series, so that later revisions do not leak into backtests."""
    return get_series_as_of(read_table(spark, data_dir, "series_history"), moment)


def series_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every published value with its validity interval."""
    return build_revision_history(read_table(spark, data_dir, "series_history"))


def index_rebase_and_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebase all series to 100 and compute their month-on-month and year-on-year changes."""
    return rebase(current.series_values(spark, data_dir, SERIES_ID_COLUMNS))


def series_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill every series to monthly frequency and report the age of each filled value in months."""
    return forward_fill_months(
        current.series_values(spark, data_dir, SERIES_ID_COLUMNS)
    )


def stalled_series(
    spark: SparkSession, data_dir: str, now: dt.datetime = DEFAULT_NOW
) -> DataFrame:
    """Find series that their source has stopped updating, which batch-level checks would miss."""
    return find_stale_series(
        current.series_values(spark, data_dir, SERIES_ID_COLUMNS), now.date()
    )
