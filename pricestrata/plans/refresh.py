"""Routine refresh: ingest, validate and compact landed data."""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from pricestrata.clock import DEFAULT_NOW
from pricestrata.concurrency import run_concurrently
from pricestrata.errors import NoSourcesSelectedError, raise_on_failures
from pricestrata.ingest.feed import Feed
from pricestrata.ingest.feeds import FEEDS
from pricestrata.operators.quality import ValidationResult
from pricestrata.plans.compaction import CompactionStats, compact
from pricestrata.plans.incremental import compact_incrementally
from pricestrata.plans.validation import validate_store
from pricestrata.registry import DatasetSpec
from pricestrata.reporting import describe_error, log, create_report_df
from pricestrata.session import new_work_folder
from pricestrata.sources.tables import TableReader, read_table
from pricestrata.store.lake import Lake, JobOutcome, read_registry

REFRESH_REPORT_SCHEMA = """dataset string, source string, stage int, status string, batches bigint, raw_rows bigint,
    curated_rows bigint, errors bigint, warnings bigint, failure string"""


@dataclass(frozen=True)
class RefreshOptions:
    """Options controlling which sources and steps a refresh runs.

    Attributes:
        stage, only, skip: source filters; all sources run by default.
        since: ingest only the runs fetched at or after this timestamp.
        dry_run: report what would run without running it.
        incremental: merge new batches into the snapshots instead of rebuilding them.
        strict: skip compaction for a dataset that fails validation and mark it as failed.
        today: reference date for the future-date check; defaults to the current date.
    """

    stage: int | None = None
    only: tuple[str, ...] = ()
    skip: tuple[str, ...] = ()
    since: dt.datetime | None = None
    dry_run: bool = False
    validate: bool = True
    compact: bool = True
    incremental: bool = False
    strict: bool = False
    today: dt.date | None = None


@dataclass(frozen=True)
class DatasetRun:
    """The refresh result for one dataset. Results are None for steps that did not run."""

    spec: DatasetSpec
    status: str
    batches: int = 0
    verdict: ValidationResult | None = None
    reduction: CompactionStats | None = None
    failure: str | None = None


def refresh(
    lake: Lake,
    reader: TableReader | None,
    options: RefreshOptions = RefreshOptions(),
    feeds: Sequence[Feed] = FEEDS,
) -> list[DatasetRun]:
    """Refresh the selected sources' datasets. Without a ``reader`` for landed tables, only validate and compact.

    Sources are independent, so they run concurrently and a failure in one does not stop the others. Every step
    overwrites exactly its own previous output, so an interrupted run can safely be restarted.
    """
    specs = lake.registry.select_sources(options.stage, options.only, options.skip)
    if not specs:
        raise NoSourcesSelectedError(
            "No source matches the given stage, only and skip options."
        )
    if names_without_rules := [spec.name for spec in specs if not spec.has_rules]:
        log.warning(
            "Datasets without quality rules: %s", ", ".join(names_without_rules)
        )
    if options.dry_run:
        return [DatasetRun(spec, "DRY RUN") for spec in specs]

    selected_names = {spec.name for spec in specs}
    feed_groups: dict[frozenset[str], list[Feed]] = {}
    for feed in feeds if reader else ():
        if target_names := frozenset(selected_names.intersection(feed.datasets)):
            feed_groups.setdefault(target_names, []).append(feed)
    feed_groups[frozenset(selected_names.difference(*feed_groups))] = []

    def run_group(datasets: frozenset[str]) -> list[DatasetRun]:
        failures = _ingest(lake, reader, feed_groups[datasets], datasets, options.since)
        return _check_and_compact(
            lake, [spec for spec in specs if spec.name in datasets], failures, options
        )

    runs = {
        run.spec.name: run
        for group in run_concurrently(lake.spark, run_group, list(feed_groups))
        for run in group
    }
    return [runs[spec.name] for spec in specs]


def _ingest(
    lake: Lake,
    reader: TableReader,
    feeds: Sequence[Feed],
    datasets: Collection[str],
    since: dt.datetime | None,
) -> dict[str, str]:
    """Ingest the feeds for ``datasets``. Stop at the first failure and return its error for every dataset."""
    for feed in feeds:
        try:
            feed.ingest(reader, lake, datasets, since)
        except Exception as error:
            log.exception("Feed %s failed", feed.name)
            return dict.fromkeys(datasets, describe_error(error))
    return {}


def _check_and_compact(
    lake: Lake,
    specs: Sequence[DatasetSpec],
    failures: dict[str, str],
    options: RefreshOptions,
) -> list[DatasetRun]:
    ingested_specs = [spec for spec in specs if spec.name not in failures]
    batch_counts = lake.run_per_scan(ingested_specs, lake.raw.count_batches)

    results = (
        validate_store(lake, [spec.name for spec in ingested_specs], options.today)
        if options.validate
        else []
    )
    validation_by_dataset = {result.dataset: result for result in results}
    for result in results:
        if not result.passed:
            log.warning("%s", result)
            if options.strict:
                failures[result.dataset] = "its newest batch failed validation"

    names_to_compact = [
        spec.name for spec in ingested_specs if spec.name not in failures
    ]
    compact_fn = compact_incrementally if options.incremental else compact
    compaction_outcome = (
        compact_fn(lake, names_to_compact) if options.compact else JobOutcome()
    )
    failures |= batch_counts.failures | compaction_outcome.failures
    return [
        DatasetRun(
            spec,
            "FAIL" if spec.name in failures else "PASS",
            batch_counts.results.get(spec.name, 0),
            validation_by_dataset.get(spec.name),
            compaction_outcome.results.get(spec.name),
            failures.get(spec.name),
        )
        for spec in specs
    ]


def collect_failures(runs: Sequence[DatasetRun]) -> dict[str, str]:
    return {run.spec.name: run.failure for run in runs if run.failure}


def refresh_report(spark: SparkSession, runs: Sequence[DatasetRun]) -> DataFrame:
    """Return one row per dataset. Row counts come from compaction and are 0 if it did not run."""
    rows = [
        (
            run.spec.name,
            run.spec.source,
            run.spec.stage,
            run.status,
            run.batches,
            run.reduction.raw_rows if run.reduction else 0,
            run.reduction.curated_rows if run.reduction else 0,
            len(run.verdict.errors) if run.verdict else 0,
            len(run.verdict.warnings) if run.verdict else 0,
            run.failure,
        )
        for run in runs
    ]
    return create_report_df(spark, rows, REFRESH_REPORT_SCHEMA)


def refresh_all_sources(
    spark: SparkSession, data_dir: str, now: dt.datetime = DEFAULT_NOW
) -> DataFrame:
    """Build a new lake from all landed data in ``data_dir`` and report on each dataset.

    If a source fails, ``DatasetsFailed`` is raised after the other sources finish.
    """
    lake = Lake.at(
        spark, new_work_folder(spark, "lake"), read_registry(spark, data_dir)
    )
    runs = refresh(
        lake,
        cache(partial(read_table, spark, data_dir)),
        RefreshOptions(today=now.date()),
    )
    return raise_on_failures(
        refresh_report(spark, runs).drop("status", "failure"), collect_failures(runs)
    )


def refresh_selected_datasets(
    spark: SparkSession,
    data_dir: str,
    stage: int | None = 1,
    only: tuple[str, ...] = (
        "labor_index",
        "macro_consumer",
        "market",
        "produce",
        "farm",
        "grocery",
        "nosuch",
    ),
    skip: tuple[str, ...] = ("produce",),
    now: dt.datetime = DEFAULT_NOW,
) -> DataFrame:
    """Validate and compact the stored raw rows of the selected sources, leaving all other datasets untouched.

    The defaults demonstrate each selection rule: ``stage`` excludes grocery, ``skip`` overrides ``only``, and an
    unknown source name only logs a warning.
    """
    runs = refresh(
        Lake.over_tables(spark, data_dir),
        None,
        RefreshOptions(stage, only, skip, today=now.date()),
    )
    return raise_on_failures(
        refresh_report(spark, runs).drop("stage", "status", "batches", "failure"),
        collect_failures(runs),
    )


def feed_run_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest every feed and return each run's row count and number of series, locations or products."""
    lake = Lake.at(spark, new_work_folder(spark, "lake"))
    runs = refresh(
        lake,
        cache(partial(read_table, spark, data_dir)),
        RefreshOptions(validate=False, compact=False),
    )
    return raise_on_failures(lake.run_log.summaries(), collect_failures(runs))
