"""Validation: apply data quality rules to a batch before it is written, or to each dataset's latest batch."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from pricestrata.clock import DEFAULT_NOW, utc_today
from pricestrata.datasets import DATASETS, MARKET_FOOD
from pricestrata.operators.quality import (
    MAX_AGE_HOURS,
    CheckResult,
    Profile,
    Severity,
    ValidationResult,
    check_content,
    check_freshness,
    check_size,
    measure,
)
from pricestrata.operators.skew import coalesce_if_small
from pricestrata.registry import DatasetSpec, Registry
from pricestrata.reporting import log, create_report_df
from pricestrata.sources.tables import read_stored_table
from pricestrata.store.lake import Lake
from pricestrata.store.raw import LatestBatches, find_latest_batches


def validate_batch(
    df: DataFrame,
    dataset: str,
    *,
    registry: Registry = DATASETS,
    previous_rows: int | None = None,
    now: dt.datetime | None = None,
    max_age_hours: float | None = MAX_AGE_HOURS,
) -> ValidationResult:
    """Validate newly fetched rows before they are stored.

    ``previous_rows`` is the row count of the dataset's last batch. ``max_age_hours=None`` skips the freshness check.
    A dataset without rules passes with a warning.
    """
    now = (now or dt.datetime.now(dt.UTC)).astimezone(dt.UTC)
    spec = registry[dataset] if dataset in registry else DatasetSpec(dataset)
    return evaluate_batch_profile(
        spec, profile_batch(df, spec, now.date()), previous_rows, now, max_age_hours
    )


def profile_batch(df: DataFrame, spec: DatasetSpec, today: dt.date) -> Profile:
    profiles = measure(
        coalesce_if_small(df).withColumn("dataset", lit(spec.name)), [spec], today
    )
    return profiles.get(spec.name, Profile(df.columns))


def evaluate_batch_profile(
    spec: DatasetSpec,
    profile: Profile,
    previous_rows: int | None,
    now: dt.datetime,
    max_age_hours: float | None,
) -> ValidationResult:
    if not spec.has_rules:
        return ValidationResult(
            spec.name,
            (
                CheckResult(
                    "rules",
                    Severity.WARN,
                    None,
                    "no rules are registered, so none were run",
                ),
            ),
        )
    freshness = (
        [] if max_age_hours is None else [check_freshness(profile, now, max_age_hours)]
    )
    return ValidationResult(
        spec.name,
        (*check_content(spec, profile), check_size(profile, previous_rows), *freshness),
    )


def validate_store(
    lake: Lake, names: Sequence[str] | None = None, today: dt.date | None = None
) -> list[ValidationResult]:
    """Validate the latest raw batch of the named datasets (all by default), skipping the freshness check."""
    today = today or utc_today()
    names = lake.registry.names if names is None else names

    def validate_latest(specs: Sequence[DatasetSpec]) -> dict[str, ValidationResult]:
        batches = lake.raw.newest_batches(specs)
        if batches is None:
            return {}
        profiles = measure(coalesce_if_small(batches.rows), specs, today)
        empty_profile = Profile(batches.rows.columns)
        stored_specs = (spec for spec in specs if spec.name in batches.previous_rows)
        return {
            spec.name: _evaluate_stored_profile(
                spec, profiles.get(spec.name, empty_profile), batches
            )
            for spec in stored_specs
        }

    outcome = lake.run_per_scan(
        [lake.registry[name] for name in names if name in lake.registry],
        validate_latest,
    )

    def get_validation_result(name: str) -> ValidationResult:
        if name not in lake.registry:
            return ValidationResult(
                name,
                (
                    CheckResult(
                        "registry", Severity.ERROR, None, "is not a registered dataset"
                    ),
                ),
            )
        if name in outcome.failures:
            return ValidationResult(
                name,
                (CheckResult("read", Severity.ERROR, None, outcome.failures[name]),),
            )
        if name not in outcome.results:
            return ValidationResult(
                name,
                (CheckResult("files", Severity.WARN, 0, "has no raw batches yet"),),
                has_data=False,
            )
        return outcome.results[name]

    return [get_validation_result(name) for name in names]


def _evaluate_stored_profile(
    spec: DatasetSpec, profile: Profile, batches: LatestBatches
) -> ValidationResult:
    size_check = check_size(profile, batches.previous_rows[spec.name])
    if batches.previous_error:
        size_check = CheckResult(
            size_check.name,
            Severity.WARN,
            None,
            f"the previous batch is unreadable: {batches.previous_error}",
        )
    return ValidationResult(spec.name, (*check_content(spec, profile), size_check))


def check_results_report(
    spark: SparkSession, results: Iterable[ValidationResult]
) -> DataFrame:
    """Return one row per dataset and check."""
    rows = [
        (
            result.dataset,
            check.name,
            check.severity.value,
            check.observed,
            check.message,
        )
        for result in results
        for check in result.checks
    ]
    return create_report_df(
        spark,
        rows,
        "dataset string, check_name string, severity string, observed double, message string",
    )


def health_summary(
    spark: SparkSession, results: Iterable[ValidationResult]
) -> DataFrame:
    """Return one row per dataset with its validation status and error and warning counts."""
    rows = [
        (
            result.dataset,
            result.status,
            len(result.errors),
            len(result.warnings),
            result.has_data,
        )
        for result in results
    ]
    return create_report_df(
        spark,
        rows,
        "dataset string, status string, errors bigint, warnings bigint, has_data boolean",
    )


def validate_incoming_batch(
    spark: SparkSession, data_dir: str, now: dt.datetime = DEFAULT_NOW
) -> DataFrame:
    """Run pre-write validation, including the freshness check, on the latest batch of market prices."""
    prices_df = read_stored_table(spark, data_dir, "market_prices").withColumn(
        "dataset", lit(MARKET_FOOD.name)
    )
    batch = find_latest_batches(prices_df) or LatestBatches(
        prices_df, {MARKET_FOOD.name: None}
    )
    result = validate_batch(
        batch.rows,
        MARKET_FOOD.name,
        previous_rows=batch.previous_rows[MARKET_FOOD.name],
        now=now,
    )
    log.info("Incoming batch of %s: %s", result.dataset, result.status)
    return check_results_report(spark, [result]).drop("dataset")


def validate_store_checks(
    spark: SparkSession, data_dir: str, now: dt.datetime = DEFAULT_NOW
) -> DataFrame:
    """Report all check results for each registered dataset's latest batch."""
    return check_results_report(
        spark, validate_store(Lake.over_tables(spark, data_dir), today=now.date())
    )


def validate_store_summary(
    spark: SparkSession, data_dir: str, now: dt.datetime = DEFAULT_NOW
) -> DataFrame:
    """Report whether each registered dataset's latest batch passes validation."""
    return health_summary(
        spark, validate_store(Lake.over_tables(spark, data_dir), today=now.date())
    )
