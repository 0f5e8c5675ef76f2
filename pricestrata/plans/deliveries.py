"""Ingestion of externally normalised batches: backfills and incremental fetches."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, count, isnull, lit, substring_index

from pricestrata.concurrency import run_concurrently
from pricestrata.errors import UsageError
from pricestrata.operators.dedup import curate
from pricestrata.operators.quality import MAX_AGE_HOURS, ValidationResult
from pricestrata.plans.validation import evaluate_batch_profile, profile_batch
from pricestrata.registry import DatasetSpec
from pricestrata.reporting import log, create_report_df
from pricestrata.store.footers import count_parquet_rows
from pricestrata.store.lake import Lake
from pricestrata.store.layout import choose_layout

MODES = ("backfill", "incremental")
RECEIPT_SCHEMA = "dataset string, batch_no int, mode string, run_day date, row_count bigint, passed boolean"


class IncomingBatch(NamedTuple):
    """A numbered batch of a dataset. Each row has a unique ``row_id``."""

    dataset: str
    batch_no: int
    mode: str
    rows: DataFrame


@dataclass(frozen=True)
class BatchReceipt:
    """A batch's validation result, partition date and row count."""

    verdict: ValidationResult
    run_day: dt.date
    row_count: int


def append_batch(
    lake: Lake,
    spec: DatasetSpec,
    df: DataFrame,
    mode: str = "incremental",
    now: dt.datetime | None = None,
    keep_failed: bool = False,
) -> BatchReceipt:
    """Validate a batch and write it if it passes or ``keep_failed`` is set.

    The partition date is the UTC date of its latest fetch, or today if it has none. Only a batch with the same dataset,
    date and mode is overwritten, so an incremental fetch never replaces a backfill from the same day.
    """
    if mode not in MODES:
        raise UsageError(f"The mode must be one of {', '.join(MODES)}.")
    raw_store = lake.batch_folders
    now = (now or dt.datetime.now(dt.UTC)).astimezone(dt.UTC)
    previous_batches = [
        batch for batch in raw_store.batches(spec) if batch.name.endswith(f"_{mode}")
    ]
    previous_rows = (
        count_parquet_rows(lake.spark, previous_batches[-1].path)
        if previous_batches
        else None
    )
    profile = profile_batch(df, spec, now.date())
    result = evaluate_batch_profile(spec, profile, previous_rows, now, MAX_AGE_HOURS)
    run_day = (profile.newest_fetch or now).date()
    if result.passed or keep_failed:
        run_id = lit(f"{run_day:%Y%m%d}_{mode}")
        raw_store.write(
            df.withColumn("dataset", lit(spec.name)),
            lit(run_day),
            run_id,
            spec.sort_order,
        )
    return BatchReceipt(result, run_day, profile.rows)


def ingest_batches(
    lake: Lake, batches: Sequence[IncomingBatch], spec: DatasetSpec, now: dt.datetime
) -> DataFrame:
    """Validate and write batches in order, including any that fail, then compact them and report on each batch.

    All batches share a schema and are compacted by the natural key of ``spec``. The report shows whether a later batch
    ``replaced`` each one and how many ``curated_rows`` it contributed; both are derived from the stored data.
    """

    def ingest_dataset(dataset: str) -> list[tuple]:
        dataset_spec = (
            lake.registry[dataset] if dataset in lake.registry else DatasetSpec(dataset)
        )
        receipts = []
        for batch in (batch for batch in batches if batch.dataset == dataset):
            receipt = append_batch(
                lake,
                dataset_spec,
                _with_batch_columns(batch),
                batch.mode,
                now,
                keep_failed=True,
            )
            if not receipt.verdict.passed:
                log.warning(
                    "Batch %d (%s) of %s", batch.batch_no, batch.mode, receipt.verdict
                )
            receipts.append(
                (*batch[:3], receipt.run_day, receipt.row_count, receipt.verdict.passed)
            )
        return receipts

    datasets = sorted({batch.dataset for batch in batches})
    rows = [
        receipt
        for receipts in run_concurrently(lake.spark, ingest_dataset, datasets)
        for receipt in receipts
    ]
    report_df = create_report_df(lake.spark, rows, RECEIPT_SCHEMA)
    if not batches:
        return report_df.withColumns(
            {"replaced": lit(False), "curated_rows": lit(0).cast("bigint")}
        )

    raw_df = lake.batch_folders.read_as(_with_batch_columns(batches[0]).schema)
    compacted = lake.curated.replace(
        curate(raw_df, spec.natural_key), choose_layout(spec, raw_df), spec.sort_order
    )
    curated_ids_df = lake.curated.read_together(list(compacted)).select(
        "row_id", lit(True).alias("won")
    )
    batch_key = ["dataset", "batch_no", substring_index("run", "_", -1).alias("mode")]
    counts_df = (
        raw_df.join(curated_ids_df, "row_id", "left")
        .groupBy(*batch_key)
        .agg(count("won").alias("won"))
    )
    status_cols = {"replaced": isnull("won"), "curated_rows": coalesce("won", lit(0))}
    return (
        report_df.join(counts_df, ["dataset", "batch_no", "mode"], "left")
        .withColumns(status_cols)
        .drop("won")
    )


def _with_batch_columns(batch: IncomingBatch) -> DataFrame:
    return batch.rows.withColumns(
        {"dataset": lit(batch.dataset), "batch_no": lit(batch.batch_no)}
    )
