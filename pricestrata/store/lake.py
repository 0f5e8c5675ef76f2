"""The data lake: a dataset registry with its raw and curated layers."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial
from typing import Generic, TypeVar

from pyspark.sql import SparkSession

from pricestrata.concurrency import run_concurrently
from pricestrata.datasets import DATASETS
from pricestrata.errors import UsageError
from pricestrata.registry import DatasetSpec, Registry
from pricestrata.reporting import describe_error, log
from pricestrata.session import new_work_folder
from pricestrata.sources.tables import read_stored_table, read_table
from pricestrata.store.raw import RawFolders, RawLayer, RawTables
from pricestrata.store.run_log import RunLog
from pricestrata.store.snapshots import CuratedLayer

Result = TypeVar("Result")


@dataclass
class JobOutcome(Generic[Result]):
    """A job's results and error messages, keyed by dataset name."""

    results: dict[str, Result] = field(default_factory=dict)
    failures: dict[str, str] = field(default_factory=dict)

    @classmethod
    def combined(cls, outcomes: Sequence[JobOutcome[Result]]) -> JobOutcome[Result]:
        merged = cls()
        for outcome in outcomes:
            merged.results |= outcome.results
            merged.failures |= outcome.failures
        return merged


def read_registry(spark: SparkSession, data_dir: str) -> Registry:
    """Load the registry from the ``dataset_registry`` table in ``data_dir``."""
    return Registry.from_table(
        read_table(spark, data_dir, "dataset_registry"), defaults=DATASETS
    )


@dataclass(frozen=True)
class Lake:
    """The session, registry, storage layers and run log used by maintenance jobs and views."""

    spark: SparkSession
    registry: Registry
    raw: RawLayer
    curated: CuratedLayer
    run_log: RunLog

    @classmethod
    def at(cls, spark: SparkSession, root: str, registry: Registry = DATASETS) -> Lake:
        """Open the lake with batches in ``<root>/raw`` and snapshots in ``<root>/curated``."""
        raw = RawFolders(spark, f"{root}/raw")
        curated = CuratedLayer(spark, f"{root}/curated")
        return cls(spark, registry, raw, curated, RunLog(spark, root))

    @classmethod
    def over_tables(
        cls,
        spark: SparkSession,
        data_dir: str,
        root: str | None = None,
        registry: Registry | None = None,
    ) -> Lake:
        """Open a lake backed by the consolidated raw tables in ``data_dir``, defaulting to the registry stored there.

        Snapshots are written to ``<root>/curated``, or to a new work directory if ``root`` is omitted.
        """
        registry = read_registry(spark, data_dir) if registry is None else registry
        lake = cls.at(spark, root or new_work_folder(spark, "lake"), registry)
        return replace(lake, raw=RawTables(partial(read_stored_table, spark, data_dir)))

    @property
    def batch_folders(self) -> RawFolders:
        """The directory-based raw layer, for jobs that write or track individual batches."""
        if not isinstance(self.raw, RawFolders):
            raise UsageError(
                "This job needs a lake with batch folders, not one over consolidated raw tables."
            )
        return self.raw

    def run_per_scan(
        self,
        specs: Sequence[DatasetSpec],
        job: Callable[[Sequence[DatasetSpec]], Mapping[str, Result]],
    ) -> JobOutcome[Result]:
        """Run ``job`` concurrently on each group of datasets that share a location, natural key and date column.

        A shared table is scanned once per group rather than once per dataset. If a group fails, its datasets are
        retried individually, so a failing dataset is reported without blocking the others.
        """

        def run_group(group: Sequence[DatasetSpec]) -> JobOutcome[Result]:
            try:
                return JobOutcome(dict(job(group)))
            except Exception as error:
                if len(group) > 1:
                    return JobOutcome.combined([run_group([spec]) for spec in group])
                log.exception("Dataset %s failed", group[0].name)
                return JobOutcome(failures={group[0].name: describe_error(error)})

        groups = defaultdict(list)
        for spec in specs:
            if location := self.raw.location(spec):
                groups[location, spec.natural_key, spec.date_col].append(spec)
        return JobOutcome.combined(
            run_concurrently(self.spark, run_group, list(groups.values()))
        )
