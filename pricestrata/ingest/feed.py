"""Shared logic for running feeds, storing their output and filtering incremental runs."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Collection
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, lit

from pricestrata.functions import ColumnOrName, as_column
from pricestrata.functions.dates import utc_day
from pricestrata.reporting import log
from pricestrata.session import new_work_folder
from pricestrata.sources.tables import TableReader, read_table
from pricestrata.store.lake import Lake
from pricestrata.store.raw import RAW_PARTITION_COLUMNS

# Identify each normalised row's run and its arrival order within that run.
PROVENANCE_COLUMNS = {"fetched_at": "fetched_at", "arrival": "arrival"}


@dataclass(frozen=True)
class Feed:
    """A normalisation function with its input tables and output datasets.

    Attributes:
        name: feed identifier, used in batch names.
        datasets: output datasets. If there are several, normalised rows must include a ``dataset`` column.
        tables: input tables, in the order of the ``normalise`` arguments.
        inspect: optional check on the first input table that returns notices for the operator.
        measures: run summary metrics to record alongside the row count, such as 'distinct:series_id'.
    """

    name: str
    datasets: tuple[str, ...]
    tables: tuple[str, ...]
    normalise: Callable[..., DataFrame]
    inspect: Callable[[DataFrame], DataFrame] | None = None
    measures: tuple[str, ...] = ()

    def ingest(
        self,
        table_reader: TableReader,
        lake: Lake,
        only: Collection[str] | None = None,
        since: dt.datetime | None = None,
    ) -> DataFrame:
        """Store each landed run as one raw batch, with its summary and notices, and return the stored rows.

        Re-ingesting a run overwrites its batch and summary. A run with no valid rows writes nothing.
        ``only`` selects a subset of the feed's datasets, and ``since`` selects runs fetched at or after that time.
        """
        raw_store = lake.batch_folders
        datasets = [name for name in self.datasets if only is None or name in only]
        inputs = [
            _filter_fetched_since(table_reader(name), since) for name in self.tables
        ]
        if self.inspect:
            lake.run_log.add_notices(self.name, self.inspect(inputs[0]))
        rows = self.normalise(*inputs)
        if len(self.datasets) == 1:
            rows = rows.withColumn("dataset", lit(self.datasets[0]))
        raw_store.write_runs(
            rows.filter(col("dataset").isin(datasets)),
            self.name,
            lake.registry[datasets[0]].sort_order,
        )
        stored_rows = _filter_fetched_since(
            raw_store.read_runs(rows.schema, datasets, self.name), since
        )
        lake.run_log.summarise(stored_rows, self.measures)
        return stored_rows

    def run(
        self, spark: SparkSession, data_dir: str, lake_root: str | None = None
    ) -> DataFrame:
        """Ingest tables from ``data_dir`` into a lake (a new one by default) and return the stored rows."""
        lake = Lake.at(spark, lake_root or new_work_folder(spark, "lake"))
        stored_rows = self.ingest(partial(read_table, spark, data_dir), lake).drop(
            "arrival", *RAW_PARTITION_COLUMNS
        )
        log.info(
            "%s: the summaries of its runs are in %s/summaries",
            self.name,
            lake.run_log.root.path,
        )
        return stored_rows if len(self.datasets) > 1 else stored_rows.drop("dataset")


def distinct(*columns: str) -> tuple[str, ...]:
    """Build a distinct-count measure for each column."""
    return tuple(f"distinct:{column}" for column in columns)


def _filter_fetched_since(df: DataFrame, since: dt.datetime | None) -> DataFrame:
    return (
        df.filter(col("fetched_at") >= since)
        if since and "fetched_at" in df.columns
        else df
    )


def filter_by_feeds(df: DataFrame, *feeds: str) -> DataFrame:
    """Filter landed pages or lines to the given feeds."""
    return df.filter(col("feed").isin(*feeds))


def is_incremental() -> Column:
    """Check for incremental mode, which keeps only recent periods even though many sources send full history."""
    return col("mode") == "incremental"


def fetch_year() -> Column:
    return F.year(utc_day("fetched_at"))


def keep_recent_days(df: DataFrame, lookback_days: int) -> DataFrame:
    """Filter incremental runs to dates at most ``lookback_days`` before the fetch date, and drop ``mode``."""
    return df.filter(
        ~is_incremental()
        | (col("date") >= date_sub(utc_day("fetched_at"), lookback_days))
    ).drop("mode")


def is_recent_year(year: ColumnOrName, lookback_years: int) -> Column:
    """Check that ``year`` is at most ``lookback_years`` before the fetch year. Always true for backfills."""
    return ~is_incremental() | (as_column(year) >= fetch_year() - lookback_years)


def filter_catalog(catalog: DataFrame, *datasets: str) -> DataFrame:
    """Return the tracked series for ``datasets``. The catalog grows with the lake, so join it with ``lookup_join``."""
    return catalog.filter(col("dataset").isin(*datasets))
