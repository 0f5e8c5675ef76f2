"""Crowdsourced price analytics: coverage, blending with shelf prices and discount prediction."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    lower,
    median,
    rint,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    trim,
    trunc,
    when,
    xxhash64,
    year,
)

from pricestrata.analytics import current
from pricestrata.functions import all_not_null
from pricestrata.functions.dates import utc_day
from pricestrata.functions.numbers import is_positive, midpoint
from pricestrata.functions.text import canonical_barcode, fingerprint
from pricestrata.ingest.crowd import DATASET
from pricestrata.operators.joins import join_group_aggregates
from pricestrata.operators.medians import exact_medians
from pricestrata.operators.sequences import SkewAwareWindow, previous
from pricestrata.operators.turnover import compare_snapshots
from pricestrata.reporting import log
from pricestrata.session import materialize
from pricestrata.sources.tables import read_table

# Sketches keep 2**14 hashes: counts up to that are exact, larger ones have a standard error under 1%.
SKETCH_LG_NOM_ENTRIES = 14

# The discount model quantizes prices into 1% steps and learns one discount rate per five-step band.
STEPS_PER_LOG_UNIT = 100
STEPS_PER_BAND = 5
LOWEST_BAND, HIGHEST_BAND = -20, 4
NO_COMPARISON_BAND = HIGHEST_BAND + 1
PRIOR_WEIGHT = 2


def _estimate_distinct(col_name: str) -> Column:
    """Estimate the distinct count with a theta sketch, whose result depends only on the set of values.

    Values are hashed first because the sketch would otherwise skip empty strings.
    """
    return theta_sketch_estimate(
        theta_sketch_agg(
            when(isnotnull(col_name), xxhash64(col_name)), SKETCH_LG_NOM_ENTRIES
        )
    )


def compute_coverage(dumps: DataFrame) -> DataFrame:
    """Count raw rows and estimate distinct reports, products and contributors per country and year."""
    return (
        dumps.filter(isnotnull("date"))
        .groupBy(
            col("location_osm_address_country_code").alias("country_code"),
            year("date").alias("report_year"),
        )
        .agg(
            count("*").alias("raw_rows"),
            _estimate_distinct("id").alias("reports"),
            _estimate_distinct("product_code").alias("products"),
            _estimate_distinct("owner").alias("contributors"),
        )
    )


def compare_dumps(dumps: DataFrame) -> DataFrame:
    """Count added, deleted and retained reports per full dump, and retained reports with a change in any column."""
    content_hash = fingerprint(dumps.drop("fetched_at").columns)
    versions_df = dumps.select(
        lit(DATASET).alias("dataset"), "id", "fetched_at", content_hash.alias("content")
    )
    fetch_window = SkewAwareWindow.plan(dumps, ["id"], "fetched_at")
    lagged_df = fetch_window.add(
        fetch_window.load.colocate(versions_df).distinct(),
        before=previous(struct("fetched_at", "content")),
    )
    corrected_count = count_if(col("content") != col("before.content"))
    return (
        compare_snapshots(
            lagged_df, ["dataset"], col("before.fetched_at"), corrected_count
        )
        .withColumnsRenamed({"dropped": "deleted", "measure": "corrected"})
        .drop("dataset", "measure_so_far")
    )


def blend_prices(shelf_prices: DataFrame, reports: DataFrame) -> DataFrame:
    """Average the shelf and crowd median USD prices per barcode and month. If only one median exists, use it."""

    def normalize_prices(
        df: DataFrame, source: str, barcode_col: str, date: Column
    ) -> DataFrame:
        return df.filter(is_positive("price")).select(
            canonical_barcode(barcode_col).alias("barcode"),
            trunc(date, "month").alias("month_start"),
            lit(source).alias("source"),
            "price",
        )

    def get_source_metric(source: str, metric_col: str) -> Column:
        return F.max(when(col("source") == source, col(metric_col)))

    prices_df = normalize_prices(
        shelf_prices, "shelf", "upc", utc_day("fetched_at")
    ).union(
        normalize_prices(
            reports.filter(col("currency") == "USD"),
            "crowd",
            "product_code",
            col("date"),
        )
    )
    group_cols = ["barcode", "month_start"]
    prices_df = materialize(prices_df.filter(all_not_null(*group_cols)), "prices")
    return (
        exact_medians(prices_df, [*group_cols, "source"], "price")
        .groupBy(*group_cols)
        .agg(
            coalesce(get_source_metric("shelf", "count"), lit(0)).alias("shelf_count"),
            coalesce(get_source_metric("crowd", "count"), lit(0)).alias("crowd_count"),
            get_source_metric("shelf", "median").alias("shelf_median"),
            get_source_metric("crowd", "median").alias("crowd_median"),
        )
        .withColumn("blended_price", midpoint("shelf_median", "crowd_median"))
    )


def _with_price_band(reports: DataFrame) -> DataFrame:
    """Bucket each price by its offset from the median for its product and currency, without using labels."""
    product_key = coalesce(
        canonical_barcode("product_code"),
        when(isnotnull("category"), concat_ws("/", "category", "price_per")),
        lower(trim("product_name")),
    )
    quantized_df = reports.withColumns(
        {"product": product_key, "step": rint(F.log("price") * STEPS_PER_LOG_UNIT)}
    )
    # The median keeps one counter per distinct step, so its aggregation buffer stays small even for hot products.
    medians_df = (
        quantized_df.filter(isnotnull("product"))
        .groupBy("product", "currency")
        .agg(median("step").alias("usual_step"), count("*").alias("reports"))
        .filter(col("reports") > 1)
    )
    raw_band = rint((col("step") - col("usual_step")) / STEPS_PER_BAND).cast("int")
    clamped_band = least(greatest(raw_band, lit(LOWEST_BAND)), lit(HIGHEST_BAND))
    joined_df = join_group_aggregates(
        quantized_df, medians_df, ["product", "currency"], "left"
    )
    return joined_df.withColumn(
        "band", when(raw_band.isNull(), NO_COMPARISON_BAND).otherwise(clamped_band)
    )


def score_discounts(reports: DataFrame, train_before: dt.date) -> DataFrame:
    """Predict the discount probability of every valid report outside the training set.

    The model is the discount rate per price band among labelled reports before ``train_before``, smoothed
    towards the overall rate for sparse bands. The ROC AUC on the held-out labelled reports is logged.
    """
    label = col("price_is_discounted")
    valid_df = reports.filter(all_not_null("currency", "date") & is_positive("price"))
    is_training = (col("date") < train_before) & label.isNotNull()
    examples_df = _with_price_band(valid_df).select(
        "id", label.alias("label"), "band", is_training.alias("is_training")
    )
    examples_df = materialize(examples_df, "examples")

    band_counts = (
        examples_df.filter("is_training")
        .groupBy("band")
        .agg(count_if("label"), count("*"))
        .collect()
    )
    prior_rate = (sum(discounts for _, discounts, _ in band_counts) + 1) / (
        sum(total for _, _, total in band_counts) + 2
    )
    rates = {
        band: (discounts + PRIOR_WEIGHT * prior_rate) / (total + PRIOR_WEIGHT)
        for band, discounts, total in band_counts
    }
    rate_lookup = lit(
        [
            rates.get(band, prior_rate)
            for band in range(LOWEST_BAND, NO_COMPARISON_BAND + 1)
        ]
    )
    score = get(rate_lookup, col("band") - LOWEST_BAND)
    scored_df = examples_df.filter(~col("is_training")).select(
        "id", "label", score.alias("score")
    )
    log.info(
        "Area under the ROC curve on the held-out labelled reports: %s",
        area_under_roc(scored_df),
    )
    return scored_df


def area_under_roc(predictions: DataFrame) -> float | None:
    """Compute the ROC AUC, counting ties as half. Return None unless both classes are present.

    There is one distinct score per price band, so only a few dozen rows are collected to the driver.
    """
    score_counts = (
        predictions.groupBy("score")
        .agg(count_if("label"), count_if(~col("label")))
        .collect()
    )
    concordant_pairs = cum_positives = cum_negatives = 0
    for _, positives, negatives in sorted(score_counts):
        concordant_pairs += positives * (cum_negatives + negatives / 2)
        cum_positives += positives
        cum_negatives += negatives
    return (
        concordant_pairs / (cum_positives * cum_negatives)
        if cum_positives and cum_negatives
        else None
    )


def approx_crowd_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how well the crowd data covers each country and year."""
    return compute_coverage(read_table(spark, data_dir, "crowd_prices"))


def crowd_dump_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise changes between crowd dumps. Deletions matter because compaction retains deleted reports."""
    return compare_dumps(read_table(spark, data_dir, "crowd_prices"))


def cross_source_price_blend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blend shelf prices and crowd reports into one monthly price per barcode."""
    shelf_df = current.sightings(read_table(spark, data_dir, "shelf_prices"))
    return blend_prices(shelf_df, current.crowd_reports(spark, data_dir))


def predict_crowd_discounts(
    spark: SparkSession, data_dir: str, train_before: dt.date = dt.date(2026, 5, 1)
) -> DataFrame:
    """Predict which recent or unlabelled reports are discounts, so they can be excluded from price indexes."""
    return score_discounts(current.crowd_reports(spark, data_dir), train_before)
