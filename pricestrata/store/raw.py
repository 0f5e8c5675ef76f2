"""The raw layer: every fetch of every dataset, including duplicates.

It is stored either as one directory per batch (:class:`RawFolders`, written by ingestion) or as a few consolidated
tables that each hold several datasets (:class:`RawTables`). Jobs support both.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import cache, reduce
from operator import or_
from typing import Any, Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_distinct,
    desc,
    lit,
    lpad,
    month,
    regexp_extract,
    spark_partition_id,
    unix_micros,
    year,
)
from pyspark.sql.types import StringType, StructField, StructType

from pricestrata.errors import UsageError
from pricestrata.functions.dates import format_date_key, utc_day, utc_stamp
from pricestrata.operators.dedup import identity_columns, top_n_per_key
from pricestrata.operators.joins import lookup_join
from pricestrata.operators.skew import (
    MAX_OPEN_FILES,
    ROWS_PER_TASK,
    KeyDistribution,
    get_partitionable_columns,
)
from pricestrata.registry import DatasetSpec
from pricestrata.reporting import describe_error, create_empty_df
from pricestrata.session import materialize, under_settings
from pricestrata.sources.drift import read_drifted_folder
from pricestrata.sources.tables import TableReader
from pricestrata.store.folders import Folder
from pricestrata.store.footers import count_parquet_rows
from pricestrata.store.layout import COMPRESSION, sort_for_partitioned_write

RAW_PARTITION_COLUMNS = ("year", "month", "run")
CONCURRENT_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"


@dataclass(frozen=True)
class LatestBatches:
    """The rows of each dataset's latest batch.

    ``previous_rows`` maps every dataset with a batch to the row count of its previous batch, or to None if there is
    no previous batch or reading it failed with ``previous_error``.
    """

    rows: DataFrame
    previous_rows: dict[str, int | None]
    previous_error: str | None = None


@dataclass(frozen=True)
class RowCounts:
    """The row count of each non-empty dataset.

    Layers that need a scan to count rows also record the deduplication key distribution in ``load`` in the same pass.
    """

    by_dataset: dict[str, int]
    load: KeyDistribution | None = None


class RawLayer(Protocol):
    """Read interface for raw data. Rows include a ``dataset`` column so that one job can process several datasets."""

    batch_column: str
    """The column that identifies a dataset's batches and orders them from oldest to newest."""

    def location(self, spec: DatasetSpec) -> str | None:
        """Return a dataset's storage location. Datasets that share one may be passed together to the other methods."""

    def read(self, specs: Sequence[DatasetSpec]) -> DataFrame | None:
        """Read all raw rows of the datasets. Return None or an empty DataFrame if there are none."""

    def newest_batches(self, specs: Sequence[DatasetSpec]) -> LatestBatches | None:
        """Return the latest batch of each dataset, or None if no dataset has a batch."""

    def count_batches(self, specs: Sequence[DatasetSpec]) -> dict[str, int]:
        """Count the batches per dataset, omitting datasets that have none."""

    def count_rows(self, specs: Sequence[DatasetSpec]) -> RowCounts:
        """Count the rows per dataset. The datasets must share a natural key."""

    def state(self, specs: Sequence[DatasetSpec]) -> dict[str, Any] | None:
        """Return the source state that a snapshot records to distinguish new batches from processed ones."""


def find_latest_batches(df: DataFrame) -> LatestBatches | None:
    """Select each dataset's highest ``batch_no`` using predicate pushdown. Assumes a small number of datasets."""
    batch_sizes_df = df.groupBy("dataset", "batch_no").agg(F.count("*").alias("size"))
    recent_batches = top_n_per_key(
        batch_sizes_df, ["dataset"], [desc("batch_no")], 2, "age"
    ).collect()
    if not recent_batches:
        return None
    latest_batch_nos = {
        batch.dataset: batch.batch_no for batch in recent_batches if batch.age == 1
    }
    previous_counts = {
        batch.dataset: batch.size for batch in recent_batches if batch.age == 2
    }
    predicates = (
        (col("dataset") == name) & (col("batch_no") == batch_no)
        for name, batch_no in latest_batch_nos.items()
    )
    return LatestBatches(
        df.filter(reduce(or_, predicates)),
        {name: previous_counts.get(name) for name in latest_batch_nos},
    )


class RawTables:
    """Consolidated raw tables with ``dataset`` and ``batch_no`` columns, looked up by each spec's ``raw_table``."""

    batch_column = "batch_no"

    def __init__(self, table_reader: TableReader):
        self._table = cache(table_reader)

    def location(self, spec: DatasetSpec) -> str | None:
        return spec.raw_table

    def read(self, specs: Sequence[DatasetSpec]) -> DataFrame | None:
        (table,) = {spec.raw_table for spec in specs}
        if table is None:
            return None
        return self._table(table).filter(
            col("dataset").isin([spec.name for spec in specs])
        )

    def newest_batches(self, specs: Sequence[DatasetSpec]) -> LatestBatches | None:
        df = self.read(specs)
        return None if df is None else find_latest_batches(df)

    def count_batches(self, specs: Sequence[DatasetSpec]) -> dict[str, int]:
        df = self.read(specs)
        return (
            {}
            if df is None
            else dict(df.groupBy("dataset").agg(count_distinct("batch_no")).collect())
        )

    def count_rows(self, specs: Sequence[DatasetSpec]) -> RowCounts:
        df = self.read(specs)
        if df is None:
            return RowCounts({})
        key_cols = identity_columns(df.columns, specs[0].natural_key)
        distribution = KeyDistribution.measure(
            df, get_partitionable_columns(df, key_cols), by="dataset"
        )
        return RowCounts(
            {name: group.rows for name, group in distribution.groups.items()},
            distribution,
        )

    def state(self, specs: Sequence[DatasetSpec]) -> None:
        return None


class RawFolders:
    """Batches in ``<root>/dataset=<name>/year=YYYY/month=MM/run=<run>/``, partitioned by fetch time.

    Run names start with the fetch date. Rewriting a run overwrites only that run's partition. Older batches may have
    different columns and types; schema drift is reconciled on read.
    """

    batch_column = "run"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Folder(spark, root)

    def location(self, spec: DatasetSpec) -> str:
        return self._folder(spec).path

    def batches(self, spec: DatasetSpec) -> list[Folder]:
        """List a dataset's batch directories, sorted by date and then by name."""
        return self._folder(spec).glob("year=*/month=*/run=*")

    def read(self, specs: Sequence[DatasetSpec]) -> DataFrame | None:
        (spec,) = specs
        folder = self._folder(spec)
        return self._read_folder(spec, folder) if folder.exists() else None

    def state(self, specs: Sequence[DatasetSpec]) -> dict[str, Any]:
        """Return the natural key, the schema and one file name per batch, which changes if the batch is rewritten."""
        (spec,) = specs
        batch_files = {
            batch.name: file.name
            for batch in self.batches(spec)
            if (file := batch.last_match("*.parquet"))
        }
        return {"rules": [*spec.natural_key, spec.schema], "batches": batch_files}

    def read_batches(
        self, spec: DatasetSpec, batch_names: Collection[str]
    ) -> DataFrame:
        """Read the given batches, named as in :meth:`state`."""
        return self._read_folder(
            spec,
            self._folder(spec) / f"year=*/month=*/{{{','.join(sorted(batch_names))}}}",
        )

    def count_rows(self, specs: Sequence[DatasetSpec]) -> RowCounts:
        paths = {
            spec.name: folder.path
            for spec in specs
            if (folder := self._folder(spec)).exists()
        }
        return RowCounts(
            {
                name: count
                for name, path in paths.items()
                if (count := count_parquet_rows(self.spark, path))
            }
        )

    def last_batches(self, spec: DatasetSpec, count: int) -> list[Folder]:
        """Return the ``count`` most recently fetched batches, oldest first.

        Feed runs are named by timestamp. If a batch named only by date shares that date with another batch, the tie
        is broken by each batch's latest ``fetched_at``, with unknown fetch times treated as most recent.
        """
        batches = self.batches(spec)
        days = {_get_batch_day(batch) for batch in batches[-count:]}
        candidates = [batch for batch in batches if _get_batch_day(batch) in days]
        if len(candidates) == len(days) or all(
            batch.partition_value[8:9] == "T" for batch in candidates
        ):
            return candidates[-count:]
        df = self.read_batches(spec, [batch.name for batch in candidates])
        max_fetch_micros = (
            unix_micros(F.max("fetched_at"))
            if "fetched_at" in df.columns
            else F.max(lit(None))
        )
        fetch_times = {
            run: micros
            for run, micros in df.groupBy("run").agg(max_fetch_micros).collect()
            if micros is not None
        }
        return sorted(
            candidates,
            key=lambda batch: (
                _get_batch_day(batch),
                fetch_times.get(batch.partition_value, math.inf),
            ),
        )[-count:]

    def newest_batches(self, specs: Sequence[DatasetSpec]) -> LatestBatches | None:
        (spec,) = specs
        batches = self.last_batches(spec, 2)
        latest_df = self._read_folder(spec, batches.pop()) if batches else None
        if latest_df is None:
            return None
        try:
            previous_count = (
                count_parquet_rows(self.spark, batches[0].path) if batches else None
            )
        except Exception as error:
            return LatestBatches(latest_df, {spec.name: None}, describe_error(error))
        return LatestBatches(latest_df, {spec.name: previous_count})

    def count_batches(self, specs: Sequence[DatasetSpec]) -> dict[str, int]:
        return {
            spec.name: len(batches) for spec in specs if (batches := self.batches(spec))
        }

    def write_runs(self, df: DataFrame, feed: str, order: Sequence[str] = ()) -> None:
        """Write one batch per ``dataset`` and ``fetched_at``. Runs from different feeds never overwrite each other."""
        _reject_reserved_columns(df)
        run = concat(utc_stamp("fetched_at"), lit(f"_{feed}"))
        self._write(_with_partition_columns(df, utc_day("fetched_at"), run), order)

    def write_daily(
        self, df: DataFrame, today: dt.date, order: Sequence[str] = ()
    ) -> None:
        """Write numbered batches, keeping only the highest ``batch_no`` per dataset and day.

        A batch is identified by ``dataset`` and ``batch_no``. All its rows go to the partition for the UTC date of its
        latest fetch, or for ``today`` if no fetch time is known, overwriting any earlier batch for that date.
        """
        _reject_reserved_columns(df)
        latest_fetch_date = (
            utc_day(F.max("fetched_at")) if "fetched_at" in df.columns else lit(None)
        )
        daily_batches_df = (
            df.groupBy("dataset", "batch_no")
            .agg(coalesce(latest_fetch_date, lit(today)).alias("_day"))
            .groupBy("dataset", "_day")
            .agg(F.max("batch_no").alias("batch_no"))
        )
        output_df = lookup_join(
            df, materialize(daily_batches_df, "batches"), ["dataset", "batch_no"]
        )
        self._write(
            _with_partition_columns(
                output_df, col("_day"), format_date_key("_day")
            ).drop("_day"),
            order,
        )

    def write(
        self, df: DataFrame, day: Column, run: Column, order: Sequence[str] = ()
    ) -> None:
        """Write one batch per ``dataset`` and ``run``, sorting files by ``order``. Run names must start with ``day``.

        ``df`` should be cheap to recompute: it is counted first, and shuffled only if its batches span too many tasks.
        """
        _reject_reserved_columns(df)
        output_df = _with_partition_columns(df, day, run)
        rebalance = _needs_repartition(output_df)
        if order:
            self._write(output_df, order, rebalance)
        else:
            self._write_unsorted(output_df, rebalance)

    def read_as(self, schema: StructType, pattern: str = "dataset=*") -> DataFrame:
        """Read the directories matching ``pattern`` with ``schema``, appending the partition columns as strings."""
        schema = StructType(
            [
                *schema,
                *(StructField(name, StringType()) for name in RAW_PARTITION_COLUMNS),
            ]
        )
        paths = [folder.path for folder in self.root.glob(pattern)]
        if not paths:
            return create_empty_df(self.spark, schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.root.path)
            .parquet(*paths)
            .select(*schema.names)
        )

    def read_runs(
        self, schema: StructType, datasets: Sequence[str], feed: str
    ) -> DataFrame:
        """Read the batches that :meth:`write_runs` wrote for ``feed``."""
        return self.read_as(
            schema, f"dataset={{{','.join(datasets)}}}/year=*/month=*/run=*_{feed}"
        )

    def _folder(self, spec: DatasetSpec) -> Folder:
        return self.root.partition("dataset", spec.name)

    def _read_folder(self, spec: DatasetSpec, folder: Folder) -> DataFrame | None:
        """Read ``folder`` with the dataset's declared types, adding the ``dataset`` and ``run`` columns."""
        df = read_drifted_folder(
            self.spark, folder.path, spec.schema, file_column="_file"
        )
        if df is None:
            return None
        run = regexp_extract("_file", "/run=([^/]+)/[^/]+$", 1)
        return df.withColumns({"dataset": lit(spec.name), "run": run}).drop("_file")

    def _write(
        self, df: DataFrame, order: Sequence[str], rebalance: bool = True
    ) -> None:
        """Write sorted batches. Rebalancing makes file counts depend on batch size rather than input partitioning."""
        partition_cols = ["dataset", *RAW_PARTITION_COLUMNS]
        sorted_df = sort_for_partitioned_write(
            df.hint("rebalance", "dataset", "run") if rebalance else df,
            partition_cols,
            order,
        )
        writer = sorted_df.write.option("partitionOverwriteMode", "dynamic")
        writer.parquet(
            self.root.path,
            mode="overwrite",
            partitionBy=partition_cols,
            compression=COMPRESSION,
        )

    def _write_unsorted(self, df: DataFrame, rebalance: bool) -> None:
        """Write with one concurrent file writer per batch, since sorting by partition would buffer a task's input.

        Spark falls back to sorting the remaining rows once a task reaches ``MAX_OPEN_FILES``, keeping buffers bounded.
        """
        partition_cols = ["dataset", *RAW_PARTITION_COLUMNS]
        output_df = df.hint("rebalance", "dataset", "run") if rebalance else df
        with under_settings(
            output_df, {CONCURRENT_WRITERS_CONF: str(MAX_OPEN_FILES.of(self.spark))}
        ) as unsorted_df:
            writer = unsorted_df.write.option("partitionOverwriteMode", "dynamic")
            writer.parquet(
                self.root.path,
                mode="overwrite",
                partitionBy=partition_cols,
                compression=COMPRESSION,
            )


def _with_partition_columns(df: DataFrame, day: Column, run: Column) -> DataFrame:
    return df.withColumns(
        {
            "year": year(day),
            "month": lpad(month(day).cast("string"), 2, "0"),
            "run": run,
        }
    )


def _needs_repartition(df: DataFrame) -> bool:
    """Check whether writing without a shuffle would create over twice the files the batch and row counts require."""
    task_counts_df = (
        df.withColumn("_task", spark_partition_id())
        .groupBy("dataset", "run", "_task")
        .count()
    )
    file_count, batch_count, row_count = task_counts_df.agg(
        F.count("*"), count_distinct("dataset", "run"), F.sum("count")
    ).first()
    return file_count > 2 * (
        batch_count + (row_count or 0) // ROWS_PER_TASK.of(df.sparkSession)
    )


def _get_batch_day(batch: Folder) -> str:
    return batch.partition_value[:8]


def _reject_reserved_columns(df: DataFrame) -> None:
    if reserved_cols := [
        name for name in df.columns if name.lower() in RAW_PARTITION_COLUMNS
    ]:
        raise UsageError(
            f"Rename {', '.join(reserved_cols)}: the raw layer's folder names would replace these columns."
        )
