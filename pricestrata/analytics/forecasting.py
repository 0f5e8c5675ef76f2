"""Short-term forecasts of index series."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    exp,
    explode,
    floor,
    isnotnull,
    lit,
    map_from_entries,
    median,
    percentile_approx,
    pmod,
    sequence,
    struct,
    try_divide,
    try_element_at,
    when,
)

from pricestrata.analytics import current
from pricestrata.analytics.current import SERIES_ID_COLUMNS
from pricestrata.analytics.series import monthly_values
from pricestrata.functions.dates import month_ordinal
from pricestrata.functions.numbers import is_positive
from pricestrata.reporting import log
from pricestrata.session import materialize

MIN_HISTORY_MONTHS = 36


def forecast(values: DataFrame, origin: dt.date, horizon: int = 6) -> DataFrame:
    """Forecast ``horizon`` months past ``origin`` for every series with a value at the origin and enough history.

    Each forecast applies the median change over the same months of previous years: from a December origin, the
    March forecast uses the median December-to-March change. This captures both trend and seasonality and is
    robust to a single outlier. Intervals with no history fall back to the average monthly drift.
    Values after ``origin`` are used only to populate ``actual``.
    """
    if not 1 <= horizon <= 11:
        raise ValueError("The horizon must be 1 to 11 months.")
    month_offset = col("months_since_origin")
    log_value = F.log("value")
    is_training = month_offset <= 0
    base_log_value = F.max(when(col("ahead") == 0, log_value)).over(
        Window.partitionBy(*SERIES_ID_COLUMNS, floor(month_offset / 12))
    )
    history_df = (
        monthly_values(values)
        .repartition(*SERIES_ID_COLUMNS)
        .withColumn(
            "months_since_origin", month_ordinal("date") - month_ordinal(lit(origin))
        )
        .withColumn("ahead", pmod(month_offset, lit(12)))
        .withColumn("change", log_value - base_log_value)
    )
    horizon_stats_df = history_df.groupBy(*SERIES_ID_COLUMNS, "ahead").agg(
        median(when(is_training, col("change"))).alias("typical_change"),
        F.max(when(month_offset == col("ahead"), col("value"))).alias("actual"),
        count_if(is_training).alias("months"),
        F.min(struct(month_offset.alias("since"), log_value.alias("level"))).alias(
            "first"
        ),
    )
    models_df = (
        horizon_stats_df.groupBy(*SERIES_ID_COLUMNS)
        .agg(
            map_from_entries(
                collect_list(struct("ahead", struct("typical_change", "actual")))
            ).alias("year"),
            F.max(when(col("ahead") == 0, col("actual"))).alias("last_value"),
            F.sum("months").alias("months"),
            F.min("first").alias("first"),
        )
        .filter((col("months") >= MIN_HISTORY_MONTHS) & isnotnull("last_value"))
    )
    horizon_stats = try_element_at("year", "ahead")
    drift = try_divide(col("first.level") - F.log("last_value"), col("first.since"))
    prediction = col("last_value") * exp(
        coalesce(horizon_stats["typical_change"], drift * col("ahead"))
    )
    return models_df.withColumn(
        "ahead", explode(sequence(lit(1), lit(horizon)))
    ).select(
        *SERIES_ID_COLUMNS,
        add_months(lit(origin.replace(day=1)), "ahead").alias("date"),
        when(is_positive(prediction), prediction)
        .otherwise(col("last_value"))
        .alias("forecast"),
        horizon_stats["actual"].alias("actual"),
        "last_value",
    )


def forecast_and_evaluate(values: DataFrame, origin: dt.date) -> DataFrame:
    """Run :func:`forecast` and log its error on held-out months alongside that of a naive last-value baseline."""
    forecasts_df = materialize(forecast(values, origin), "forecasts")
    actual = col("actual")
    errors = (
        percentile_approx(F.abs(col(prediction_col) - actual) / actual, 0.5)
        for prediction_col in ("forecast", "last_value")
    )
    log.info(
        "Median relative error on %d held-out months: %s for the model, %s for the last value",
        *forecasts_df.agg(count(actual), *errors).first(),
    )
    return forecasts_df


def forecast_index_series(
    spark: SparkSession, data_dir: str, origin: dt.date = dt.date(2025, 12, 1)
) -> DataFrame:
    """Forecast every index series six months ahead from its own history, and log the held-out error."""
    return forecast_and_evaluate(
        current.series_values(spark, data_dir, SERIES_ID_COLUMNS), origin
    )
