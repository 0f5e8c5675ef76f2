"""Data quality checks. A single aggregation computes all metrics, and the rules are evaluated against them."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, isnan, lit, unix_micros
from pyspark.sql.types import (
    DataType,
    FractionalType,
    NumericType,
    StructType,
    TimestampType,
)

from pricestrata.functions import quoted
from pricestrata.functions.dates import as_date, as_utc_timestamp
from pricestrata.functions.numbers import nan_to_null, parse_number
from pricestrata.registry import DatasetSpec, ValueRange

NULL_SHARE_ERROR = 0.5
NULL_SHARE_WARN = 0.05
MIN_BATCH_SIZE_RATIO = 0.5
MAX_AGE_HOURS = 2.0

_EPOCH = dt.datetime.fromtimestamp(0, dt.UTC)


class Severity(StrEnum):
    OK = "OK"
    WARN = "WARN"
    ERROR = "ERROR"


@dataclass(frozen=True)
class CheckResult:
    """The result of one check, including the observed metric."""

    name: str
    severity: Severity
    observed: float | None
    message: str

    def __str__(self) -> str:
        return f"{self.severity:5} {self.name}: {self.message}"


@dataclass(frozen=True)
class ValidationResult:
    """All check results for one batch. Warnings do not fail validation."""

    dataset: str
    checks: tuple[CheckResult, ...]
    has_data: bool = True

    @property
    def errors(self) -> list[CheckResult]:
        return [check for check in self.checks if check.severity is Severity.ERROR]

    @property
    def warnings(self) -> list[CheckResult]:
        return [check for check in self.checks if check.severity is Severity.WARN]

    @property
    def passed(self) -> bool:
        return not self.errors

    @property
    def status(self) -> str:
        return "PASS" if self.passed else "FAIL"

    def __str__(self) -> str:
        return "\n  ".join([f"{self.dataset}: {self.status}", *map(str, self.checks)])


@dataclass(frozen=True)
class Profile:
    """Data quality metrics for one dataset, with violation counts keyed by check name."""

    columns: Sequence[str]
    rows: int = 0
    counts: Mapping[str, int] | None = None
    newest_fetch: dt.datetime | None = None

    def count(self, check_name: str) -> int:
        return self.counts[check_name] if self.counts else 0


def is_missing(name: str, stored_type: DataType) -> Column:
    """Return a predicate that is true for null values, and for NaN in fractional columns."""
    value = col(quoted(name))
    return (
        value.isNull() | isnan(value)
        if isinstance(stored_type, FractionalType)
        else value.isNull()
    )


def measure(
    df: DataFrame, specs: Sequence[DatasetSpec], today: dt.date
) -> dict[str, Profile]:
    """Profile each ``dataset`` in a single pass that reads only the columns referenced by the rules."""
    schema = df.schema
    rule_sets = {_get_rules(spec): spec for spec in specs}
    aggregates_by_rules = {
        rules: dict(_build_check_aggregates(spec, schema, today))
        for rules, spec in rule_sets.items()
    }
    metrics = df.groupBy("dataset").agg(
        F.count("*"),
        _latest_fetch_micros(schema),
        *(array(*counts.values()) for counts in aggregates_by_rules.values()),
    )
    rules_by_dataset = {spec.name: _get_rules(spec) for spec in specs}
    profiles = {}
    for dataset, row_count, micros, *counts in metrics.collect():
        rules = rules_by_dataset[dataset]
        dataset_counts = dict(
            zip(
                aggregates_by_rules[rules],
                dict(zip(aggregates_by_rules, counts))[rules],
            )
        )
        newest_fetch = (
            None if micros is None else _EPOCH + dt.timedelta(microseconds=micros)
        )
        profiles[dataset] = Profile(
            schema.names, row_count, dataset_counts, newest_fetch
        )
    return profiles


def _get_rules(spec: DatasetSpec) -> tuple:
    return spec.critical, spec.date_col, spec.ranges


def _build_check_aggregates(
    spec: DatasetSpec, schema: StructType, today: dt.date
) -> Iterator[tuple[str, Column]]:
    types = {column.name: column.dataType for column in schema}
    for name in spec.critical:
        if name in types:
            yield f"nulls:{name}", count_if(is_missing(name, types[name]))
    if spec.date_col in types:
        yield "future_dates", count_if(
            as_date(quoted(spec.date_col), types[spec.date_col]) > today
        )
    for bounds in spec.ranges:
        if bounds.column in types:
            yield f"range:{bounds.column}", count_if(
                _is_out_of_range(bounds, types[bounds.column])
            )


def _is_out_of_range(bounds: ValueRange, stored_type: DataType) -> Column:
    value = col(quoted(bounds.column))
    number = (
        nan_to_null(value)
        if isinstance(stored_type, NumericType)
        else parse_number(value.cast("string"))
    )
    return (number < lit(bounds.low)) | (number > lit(bounds.high))


def _latest_fetch_micros(schema: StructType) -> Column:
    if "fetched_at" not in schema.names:
        return lit(None)
    fetched_at = col("fetched_at")
    if not isinstance(schema["fetched_at"].dataType, TimestampType):
        fetched_at = as_utc_timestamp(fetched_at.cast("string"))
    return unix_micros(F.max(fetched_at))


def check_content(spec: DatasetSpec, profile: Profile) -> Iterator[CheckResult]:
    """Check emptiness, required columns, nulls, future dates and ranges. Rules on missing columns are skipped."""
    yield CheckResult(
        "not_empty",
        _severity_if_breached(not profile.rows, Severity.ERROR),
        profile.rows,
        f"{profile.rows:,} rows",
    )

    missing_cols = [name for name in spec.required if name not in profile.columns]
    message = (
        f"lacks {', '.join(missing_cols)}"
        if missing_cols
        else "has every required column"
    )
    yield CheckResult(
        "required_cols",
        _severity_if_breached(bool(missing_cols), Severity.ERROR),
        len(missing_cols),
        message,
    )

    for name in spec.critical:
        if name in profile.columns:
            yield _check_nulls(f"nulls:{name}", profile)

    future_count = (
        profile.count("future_dates") if spec.date_col in profile.columns else 0
    )
    yield CheckResult(
        "future_dates",
        _severity_if_breached(future_count > 0),
        future_count,
        f"{future_count:,} of {profile.rows:,} rows lie in the future",
    )

    for bounds in spec.ranges:
        if bounds.column in profile.columns:
            name = f"range:{bounds.column}"
            violation_count = profile.count(name)
            severity = _severity_if_breached(
                violation_count > 0,
                Severity.ERROR if bounds.is_error else Severity.WARN,
            )
            yield CheckResult(
                name,
                severity,
                violation_count,
                f"{violation_count:,} numbers are not between {bounds.low} and {bounds.high}",
            )


def _check_nulls(name: str, profile: Profile) -> CheckResult:
    if not profile.rows:
        return CheckResult(name, Severity.OK, None, "no rows to judge")
    null_ratio = profile.count(name) / profile.rows
    severity = (
        Severity.ERROR
        if null_ratio > NULL_SHARE_ERROR
        else _severity_if_breached(null_ratio > NULL_SHARE_WARN)
    )
    return CheckResult(
        name, severity, null_ratio, f"missing in {null_ratio:.1%} of the rows"
    )


def check_size(profile: Profile, previous_row_count: int | None) -> CheckResult:
    """Warn if a batch has fewer than half the rows of the previous batch, which suggests an incomplete fetch."""
    if not previous_row_count:
        return CheckResult(
            "row_count", Severity.OK, None, "no earlier batch to compare with"
        )
    ratio = profile.rows / previous_row_count
    return CheckResult(
        "row_count",
        _severity_if_breached(ratio < MIN_BATCH_SIZE_RATIO),
        ratio,
        f"{profile.rows:,} rows after {previous_row_count:,}",
    )


def check_freshness(
    profile: Profile, now: dt.datetime, max_age_hours: float = MAX_AGE_HOURS
) -> CheckResult:
    """Warn if the latest ``fetched_at`` of a batch that should be fresh is null or older than ``max_age_hours``."""
    if "fetched_at" not in profile.columns:
        return CheckResult(
            "fetched_at", Severity.OK, None, "fetch times are not recorded"
        )
    if profile.newest_fetch is None:
        return CheckResult("fetched_at", Severity.WARN, None, "no row has a fetch time")
    age_hours = (now - profile.newest_fetch) / dt.timedelta(hours=1)
    return CheckResult(
        "fetched_at",
        _severity_if_breached(age_hours > max_age_hours),
        age_hours,
        f"last fetched {age_hours:.1f} hours ago",
    )


def _severity_if_breached(
    breached: bool, severity: Severity = Severity.WARN
) -> Severity:
    return severity if breached else Severity.OK
