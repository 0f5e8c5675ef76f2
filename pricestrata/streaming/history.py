"""Per-key history for streams in which late-arriving rows can invalidate earlier results."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dense_rank, desc, lit

from pricestrata.errors import UsageError
from pricestrata.functions import all_not_null
from pricestrata.session import ScratchTables
from pricestrata.store.folders import Folder
from pricestrata.store.layout import partition_id_column, collect_partition_ids
from pricestrata.store.snapshots import SnapshotTable


@dataclass(frozen=True)
class RecordedIncrement:
    """A micro-batch that has been written to the history.

    Attributes:
        parts: the IDs of the partitions that contain its keys.
        keys: its keys, with the earliest fetch time of each key's new rows in ``since``.
        context: for each key, at least all rows from ``since`` onward and the last valid rows before that.
    """

    parts: list[int]
    keys: DataFrame
    context: DataFrame


@dataclass(frozen=True)
class KeyHistory:
    """The full history of a stream by key, stored so that a typical micro-batch does not have to scan it.

    Every micro-batch is appended to an *archive*. A small *latest* table holds each key's most recent fetch and
    the last valid one before it, which is enough to process in-order rows. The archive is read only for keys
    that receive a row older than their latest, only in those keys' partitions, and once per micro-batch.

    Attributes:
        layout: a SQL expression that maps the key to an integer partition ID.
        row_key: the columns that uniquely identify a row after ``condense``.
        condense: deduplicates rows, dropping those outranked by another row with the same key and fetch time.
        usable: a predicate that selects the valid rows from which results are computed.
    """

    folder: Folder
    key: Sequence[str]
    layout: str
    row_key: Sequence[str]
    condense: Callable[[DataFrame], DataFrame]
    usable: Column

    @contextmanager
    def record(self, batch_df: DataFrame, batch_id: int) -> Iterator[RecordedIncrement]:
        """Add a micro-batch to the history. This is idempotent, so a batch can be replayed after a restart."""
        spark = batch_df.sparkSession
        latest_table = SnapshotTable(spark, (self.folder / "latest").path)
        if (snapshot := latest_table.current()) and snapshot.layout != self.layout:
            raise UsageError(
                f"{self.folder.path} is partitioned by {snapshot.layout}, not {self.layout}."
            )
        new_df, partition_ids = self._archive(
            batch_df.filter(all_not_null(*self.key, "fetched_at")), batch_id
        )
        existing_df = (
            snapshot.read(partition_ids).join(new_df, list(self.key), "semi")
            if snapshot
            else new_df.limit(0)
        )

        with ScratchTables(spark) as scratch:
            existing_df = scratch.table(existing_df) if snapshot else existing_df
            keys_df = scratch.table(self._mentioned_keys(new_df, existing_df))
            late_keys_df = keys_df.filter(col("newest_known") > col("since"))
            context_df = new_df.unionByName(existing_df)
            if snapshot and (
                late_partition_ids := collect_partition_ids(late_keys_df, self.layout)
            ):
                archived_df = self._read_archive(new_df, "*", late_partition_ids)
                context_df = context_df.unionByName(
                    archived_df.join(late_keys_df, list(self.key), "semi")
                )
            context_df = scratch.table(self.condense(context_df))
            latest_table.amend(
                self._latest_rows(context_df),
                self.row_key,
                self.layout,
                lambda _: existing_df,
            )
            yield RecordedIncrement(
                partition_ids, keys_df.drop("newest_known"), context_df
            )

    def _mentioned_keys(self, new_df: DataFrame, existing_df: DataFrame) -> DataFrame:
        fetch_times_df = new_df.withColumnRenamed("fetched_at", "since").unionByName(
            existing_df, allowMissingColumns=True
        )
        return fetch_times_df.groupBy(*self.key).agg(
            F.min("since").alias("since"), F.max("fetched_at").alias("newest_known")
        )

    def _archive(self, df: DataFrame, batch_id: int) -> tuple[DataFrame, list[int]]:
        archive = self.folder / "archive"
        entries_df = df.select(
            "*", lit(batch_id).alias("increment"), partition_id_column(self.layout)
        )
        writer = entries_df.hint("rebalance", "part").write.option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(
            archive.path, mode="overwrite", partitionBy=["increment", "part"]
        )
        partition_ids = [
            int(partition.partition_value)
            for partition in archive.glob(f"increment={batch_id}/part=*")
        ]
        return self._read_archive(df, str(batch_id), partition_ids), partition_ids

    def _read_archive(
        self, template_df: DataFrame, batch_glob: str, partition_ids: Sequence[int]
    ) -> DataFrame:
        if not partition_ids:
            return template_df.limit(0)
        archive = self.folder / "archive"
        reader = template_df.sparkSession.read.schema(template_df.schema).option(
            "basePath", archive.path
        )
        archived_df = reader.parquet((archive / f"increment={batch_glob}").path)
        return archived_df.filter(col("part").isin(partition_ids)).select(
            *template_df.columns
        )

    def _latest_rows(self, df: DataFrame) -> DataFrame:
        recency_window = Window.partitionBy(*self.key, self.usable).orderBy(
            desc("fetched_at")
        )
        return (
            df.withColumn("_age", dense_rank().over(recency_window))
            .filter(col("_age") <= 2)
            .drop("_age")
        )
