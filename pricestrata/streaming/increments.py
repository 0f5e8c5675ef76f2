"""Stream incoming files into a snapshot table in micro-batches."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession

from pricestrata.store.folders import Folder
from pricestrata.store.snapshots import SnapshotTable
from pricestrata.streaming.history import KeyHistory

SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"


@dataclass(frozen=True)
class FileStream:
    """The source, sink and trigger settings of a file stream.

    Attributes:
        inbox: the source folder in which Parquet files arrive.
        home: holds the output ``table``, Spark's ``checkpoint`` and, for some streams, a ``history``. Restarting
            with the same home resumes from the checkpoint.
        files_per_increment: the maximum number of files per micro-batch; defaults to all available files.
        interval: the trigger interval, such as "5 minutes". If unset, the stream processes the available
            files and stops.
        buckets: the number of hash partitions for tables and state. Raise it to keep each at a few gigabytes;
            it must not change once the stream has run.
    """

    spark: SparkSession
    inbox: str
    home: str
    files_per_increment: int | None = None
    interval: str | None = None
    buckets: int = 8

    @property
    def table(self) -> SnapshotTable:
        return SnapshotTable(self.spark, f"{self.home}/table")

    def helper_table(self, name: str) -> SnapshotTable:
        """Return a table for the stream's internal state."""
        return SnapshotTable(self.spark, f"{self.home}/history/{name}")

    def read(self, schema: str) -> DataFrame:
        reader = self.spark.readStream.schema(schema).option(
            "recursiveFileLookup", True
        )
        if self.files_per_increment:
            reader = reader.option("maxFilesPerTrigger", self.files_per_increment)
        return reader.parquet(self.inbox)

    def history(
        self,
        key: Sequence[str],
        row_key: Sequence[str],
        deduplicate: Callable[[DataFrame], DataFrame],
        is_valid: Column,
    ) -> KeyHistory:
        """Return the stream's history, hash-partitioned by the first key column."""
        layout = f"pmod(xxhash64({key[0]}), {self.buckets})"
        return KeyHistory(
            Folder(self.spark, f"{self.home}/history"),
            key,
            layout,
            row_key,
            deduplicate,
            is_valid,
        )

    def run(
        self, stream_df: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> None:
        """Call ``process_batch`` with each micro-batch and its ID. The last batch may be replayed after a restart."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode("update")
            .foreachBatch(process_batch)
            .trigger(**trigger)
        )
        writer.start(checkpointLocation=f"{self.home}/checkpoint").awaitTermination()

    def keep_aggregates(
        self,
        schema: str,
        aggregate: Callable[[DataFrame], DataFrame],
        key: Sequence[str],
        layout: str,
    ) -> None:
        """Run a streaming aggregation and upsert the updated groups after each micro-batch."""

        def upsert_batch(batch_df: DataFrame, _: int) -> None:
            if snapshot := self.table.current():
                snapshot.patch(batch_df, key)
            else:
                self.table.replace(batch_df, layout, key)

        # Spark keeps one state store per shuffle partition configured at stream start, and commits each after
        # every micro-batch. The caller's partition count is sized for full tables and is far too high for aggregates.
        session = self.spark.newSession()
        for name, value in self.spark.conf.getAll.items() - session.conf.getAll.items():
            session.conf.set(name, value)
        session.conf.set(SHUFFLE_PARTITIONS_CONF, self.buckets)
        self.run(aggregate(replace(self, spark=session).read(schema)), upsert_batch)
