"""Exceptions for usage errors and dataset failures. Invalid rows do not raise: jobs skip them."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame


class UsageError(ValueError):
    """Raised when a job receives an invalid or unsupported request."""


class UnknownDataset(UsageError):
    """Raised when a dataset name is not registered."""

    def __init__(self, name: str, known_names: Iterable[str]):
        super().__init__(
            f"Unknown dataset {name!r}. Known datasets: {', '.join(sorted(known_names))}"
        )


class NoSourcesSelectedError(UsageError):
    """Raised when the options filter out every source."""


class DatasetsFailed(RuntimeError):
    """Raised after a job completes all datasets except those in ``failures``. ``report`` holds the partial results."""

    def __init__(self, failures: Mapping[str, str], report: DataFrame):
        super().__init__(
            "\n".join(
                f"{name} failed: {reason}" for name, reason in sorted(failures.items())
            )
        )
        self.failures = dict(failures)
        self.report = report


def raise_on_failures(report: DataFrame, failures: Mapping[str, str]) -> DataFrame:
    """Raise ``DatasetsFailed`` if any dataset failed; otherwise return the report."""
    if failures:
        raise DatasetsFailed(failures, report)
    return report
