"""Publishing: export curated snapshots for downstream consumers, guarding against row count regressions.

Layout of a publish folder::

    release=<id>/<dataset>/*.parquet
    manifests/0000000003.json       the latest manifest identifies the current release and lists its datasets
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from pricestrata.concurrency import run_concurrently
from pricestrata.plans.compaction import compact
from pricestrata.reporting import log, create_report_df
from pricestrata.session import new_work_folder
from pricestrata.store.folders import Folder, ManifestLog
from pricestrata.store.lake import Lake
from pricestrata.store.layout import COMPRESSION
from pricestrata.store.snapshots import CuratedLayer, Snapshot

# Dataset name prefixes by category. Unmatched datasets default to "commodity".
CATEGORY_PREFIXES = {
    "retail": ("grocery_", "crowd_", "produce_", "regional_", "drug_"),
    "index": (
        "labor_",
        "macro_cpi",
        "macro_consumer",
        "union_",
        "country_",
        "inflation_",
    ),
    "energy": ("energy_",),
}


@dataclass(frozen=True)
class PublishedDataset:
    """A manifest entry. ``path`` is relative to the publish folder."""

    dataset: str
    category: str
    row_count: int
    size_bytes: int
    path: str


@dataclass(frozen=True)
class RowCountRegression:
    """A published dataset whose local snapshot has fewer rows or is missing."""

    dataset: str
    published_rows: int
    local_rows: int

    @property
    def pct_change(self) -> float:
        return 100 * (self.local_rows / self.published_rows - 1)


class PublishRefusedError(RuntimeError):
    """Publishing was refused before any write, e.g. for an empty snapshot or row count regressions (``shrinkages``)."""

    def __init__(self, reason: str, regressions: Sequence[RowCountRegression] = ()):
        super().__init__(reason)
        self.shrinkages = list(regressions)


def get_dataset_category(dataset: str) -> str:
    return next(
        (
            name
            for name, prefixes in CATEGORY_PREFIXES.items()
            if dataset.startswith(prefixes)
        ),
        "commodity",
    )


def find_row_count_regressions(
    published: Mapping[str, int], local: Mapping[str, int]
) -> list[RowCountRegression]:
    """Return the datasets whose local row count is lower than their published row count."""
    candidates = (
        RowCountRegression(name, count, local.get(name, 0))
        for name, count in sorted(published.items())
    )
    return [
        candidate
        for candidate in candidates
        if candidate.local_rows < candidate.published_rows
    ]


def publish(
    curated_layer: CuratedLayer, target: str, force: bool = False
) -> list[PublishedDataset]:
    """Export all snapshots as a new release in the ``target`` folder and return its manifest entries.

    A stale or incomplete lake must not replace a more complete release, so publishing is refused if any dataset would
    lose rows, unless ``force`` is set. An empty snapshot is always refused. Readers see the release only once it is
    fully written. Snapshots are pinned, so the export matches the row counts even if a compaction runs concurrently.
    """
    spark = curated_layer.spark
    folder = Folder(curated_layer.spark, target)
    manifest_log = ManifestLog(folder / "manifests")
    manifest = manifest_log.latest()

    snapshots = {
        name: curated_layer.table(name).current() for name in curated_layer.datasets()
    }
    local_counts = dict(
        zip(
            snapshots, run_concurrently(spark, Snapshot.count, list(snapshots.values()))
        )
    )
    published_counts = (
        {entry["dataset"]: entry["row_count"] for entry in manifest["datasets"]}
        if manifest
        else {}
    )
    regressions = find_row_count_regressions(published_counts, local_counts)
    if not any(local_counts.values()):
        raise PublishRefusedError("The snapshot is empty.", regressions)
    if regressions:
        regressed_names = ", ".join(regression.dataset for regression in regressions)
        if not force:
            raise PublishRefusedError(
                f"These datasets would lose rows: {regressed_names}.", regressions
            )
        log.warning(
            "Publishing by force, although these datasets lose rows: %s",
            regressed_names,
        )

    published_at = dt.datetime.now(dt.UTC)
    release = f"release={published_at:%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"

    def export_dataset(name: str) -> PublishedDataset:
        path = f"{release}/{name}"
        snapshots[name].read().drop("arrival").write.parquet(
            (folder / path).path, compression=COMPRESSION
        )
        return PublishedDataset(
            name,
            get_dataset_category(name),
            local_counts[name],
            (folder / path).parquet_bytes(),
            path,
        )

    datasets = run_concurrently(spark, export_dataset, list(local_counts))
    manifest_log.add(
        {
            "published_at": published_at.isoformat(),
            "datasets": list(map(asdict, datasets)),
        },
        manifest,
    )
    return datasets


def manifest_report(
    spark: SparkSession, datasets: Sequence[PublishedDataset]
) -> DataFrame:
    """Return the manifest entries with the dataset count per category and the total row count."""
    category_counts = Counter(entry.category for entry in datasets)
    total_rows = sum(entry.row_count for entry in datasets)
    rows = [
        (
            entry.dataset,
            entry.category,
            entry.row_count,
            category_counts[entry.category],
            total_rows,
            entry.size_bytes,
        )
        for entry in datasets
    ]
    return create_report_df(
        spark,
        rows,
        """dataset string, category string, row_count bigint, category_datasets bigint, total_rows bigint,
            size_bytes bigint""",
    )


def row_count_regression_report(
    spark: SparkSession, regressions: Sequence[RowCountRegression]
) -> DataFrame:
    rows = [
        (entry.dataset, entry.published_rows, entry.local_rows, entry.pct_change)
        for entry in regressions
    ]
    return create_report_df(
        spark,
        rows,
        "dataset string, published_rows bigint, local_rows bigint, pct_change double",
    )


def publish_snapshot(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Compact and publish all registered datasets and return the manifest. ``target`` defaults to a new folder."""
    lake = Lake.over_tables(spark, data_dir)
    if failures := compact(lake).failures:
        raise PublishRefusedError(
            f"These datasets could not be compacted: {', '.join(failures)}."
        )
    return manifest_report(
        spark, publish(lake.curated, target or new_work_folder(spark, "published"))
    )
