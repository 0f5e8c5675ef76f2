"""Recovery from corrupt files: rebuild snapshots from raw data and report the datasets that cannot be rebuilt."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Row

from pricestrata.plans.compaction import compact
from pricestrata.reporting import create_report_df
from pricestrata.store.lake import Lake
from pricestrata.store.views import NO_DATA, UNREADABLE, Views

RECOVERY_REPORT_SCHEMA = """dataset string, status_before string, compaction string, status_after string, row_count bigint,
    min_date date, max_date date"""


@dataclass(frozen=True)
class RecoveryResult:
    """A report with one row per registered dataset, and the error for each dataset that could not be rebuilt."""

    report: DataFrame
    failures: dict[str, str]


def recover(lake: Lake) -> RecoveryResult:
    """Rebuild every dataset from its raw rows and report its status before and after. Raw files are never modified.

    Corrupt snapshots are replaced. A dataset with a corrupt raw file fails and keeps its existing snapshot, so that
    partial data is not mistaken for the complete dataset.
    """
    before = _collect_inventory(lake)
    outcome = compact(lake)
    actions = dict.fromkeys(outcome.results, "rebuilt") | dict.fromkeys(
        outcome.failures, "failed"
    )
    rows = []
    for name, after in sorted(_collect_inventory(lake).items()):
        metrics = after.row_count, after.min_date, after.max_date
        rows.append(
            (
                name,
                _get_status(before[name]),
                actions.get(name, "skipped"),
                _get_status(after),
                *metrics,
            )
        )
    return RecoveryResult(
        create_report_df(lake.spark, rows, RECOVERY_REPORT_SCHEMA), outcome.failures
    )


def _collect_inventory(lake: Lake) -> dict[str, Row]:
    return {entry.dataset: entry for entry in Views(lake).inventory().collect()}


def _get_status(entry: Row) -> str:
    return entry.layer if entry.layer in (NO_DATA, UNREADABLE) else "ok"
