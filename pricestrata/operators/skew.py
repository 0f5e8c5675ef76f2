"""Skew detection, repartitioning and the configurable size thresholds that control them."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, pmod, xxhash64
from pyspark.sql.types import AtomicType, DateType, DoubleType, FloatType

from pricestrata.functions import quoted


@dataclass(frozen=True)
class ConfigThreshold:
    """A threshold, set through Spark config, that selects between two execution strategies with the same result."""

    setting: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.setting, str(self.default)))


BROADCAST_BYTES = ConfigThreshold("spark.pricestrata.broadcastBytes", 64 * 1024 * 1024)
HOT_KEY_ROWS = ConfigThreshold("spark.pricestrata.hotKeyRows", 200_000)
DENSE_CELL_ROWS = ConfigThreshold("spark.pricestrata.crowdedCellRows", 256)
REPARTITION_MIN_BYTES = ConfigThreshold(
    "spark.pricestrata.spreadAboveBytes", 2 * 1024 * 1024
)
FILE_COUNT_THRESHOLD = ConfigThreshold("spark.pricestrata.fewFiles", 64)
ROWS_PER_TASK = ConfigThreshold("spark.pricestrata.taskRows", 500_000)
MAX_OPEN_FILES = ConfigThreshold("spark.pricestrata.openFiles", 16)

SINGLE_PARTITION_MAX_BYTES = 512 * 1024
REPARTITION_MAX_BYTES_PER_CORE = 512 * 1024 * 1024
KEY_BUCKETS = 4096
SKEW_FACTOR = 4
EVEN_SHARE = 0.02
# The fraction of a task's rows that one key may add before hash partitioning is less balanced than range partitioning.
FINE_SHARE = 0.1

_FLOAT_TYPES = (FloatType(), DoubleType())


def key_bucket(key: Sequence[str]) -> Column:
    """Return the hash bucket of a key."""
    return pmod(xxhash64(*key), lit(KEY_BUCKETS))


def get_partitionable_columns(df: DataFrame, key: Sequence[str]) -> tuple[str, ...]:
    """Return the quoted names of the key columns that are suitable for partitioning.

    Floating-point and nested columns are excluded: Spark normalises them before grouping, causing an extra shuffle.
    """
    types = {quoted(name): df.schema[name].dataType for name in key}
    return tuple(
        name
        for name, dtype in types.items()
        if isinstance(dtype, AtomicType) and dtype not in _FLOAT_TYPES
    )


def get_series_key_columns(df: DataFrame, key: Sequence[str]) -> tuple[str, ...]:
    """Return the quoted non-date key columns, which identify a series with at most one key per day.

    The result is empty unless the key has exactly one date column and all its other columns are partitionable.
    """
    non_date_cols = [name for name in key if df.schema[name].dataType != DateType()]
    series_cols = get_partitionable_columns(df, non_date_cols)
    return series_cols if len(series_cols) == len(non_date_cols) == len(key) - 1 else ()


def task_count(spark: SparkSession, row_count: int) -> int | None:
    """Return the number of tasks to use so that each sorts its partition in memory, or None if one task is enough.

    Adaptive query execution sizes partitions by compressed bytes, a small fraction of the memory a sort needs, and
    never creates more tasks than the session has shuffle partitions.
    """
    required_tasks = math.ceil(row_count / ROWS_PER_TASK.of(spark))
    return (
        max(required_tasks, spark.sparkContext.defaultParallelism)
        if required_tasks > 1
        else None
    )


@dataclass(frozen=True)
class KeyDistribution:
    """Statistics on the distribution of rows across a key's hash buckets.

    Attributes:
        hot: the buckets that are both large and far above the average size, as a bucket containing a hot key is.
        large: the buckets with more than ``HOT_KEY_ROWS`` rows. No key outside them exceeds that threshold.
        is_even: whether no bucket is hot or holds a significant fraction of the rows.
        size: the total row count.
        is_fine: whether every key outside the hot buckets is small relative to the rows per task.
        groups: the row count (``rows``) and column sums for each requested group.
    """

    key: tuple[str, ...]
    hot: list[int]
    large: list[int]
    is_even: bool
    size: int
    is_fine: bool
    groups: dict[Any, Row]

    @classmethod
    def measure(
        cls,
        df: DataFrame,
        key: Sequence[str],
        by: str | None = None,
        sum_cols: Sequence[str] = (),
    ) -> KeyDistribution:
        """Measure the key distribution by counting rows per hash bucket.

        Counting buckets instead of keys reads only the key columns and shuffles a few thousand rows per task. The
        same scan counts the rows and sums ``sum_cols`` for each value of the low-cardinality column ``by``.
        """
        bucketed = df.withColumn("_bucket", key_bucket(key) if key else lit(0))
        grouped = (
            bucketed.groupingSets([["_bucket"], [by]], "_bucket", by)
            if by
            else bucketed.groupBy("_bucket")
        )
        counts = grouped.agg(
            count("*").alias("rows"), *(F.sum(name).alias(name) for name in sum_cols)
        ).collect()
        bucket_sizes = {
            row["_bucket"]: row.rows for row in counts if row["_bucket"] is not None
        }
        groups = {row[by]: row for row in counts if row["_bucket"] is None}
        total = sum(bucket_sizes.values())
        threshold = HOT_KEY_ROWS.of(df.sparkSession)
        large_buckets = sorted(
            bucket for bucket, size in bucket_sizes.items() if size > threshold
        )
        hot_buckets = [
            bucket
            for bucket in large_buckets
            if bucket_sizes[bucket] > SKEW_FACTOR * total / KEY_BUCKETS
        ]
        max_regular_size = max(
            (bucket_sizes[bucket] for bucket in bucket_sizes.keys() - hot_buckets),
            default=0,
        )
        is_fine = (
            max_regular_size - total / KEY_BUCKETS
            <= FINE_SHARE * ROWS_PER_TASK.of(df.sparkSession)
        )
        return cls(
            tuple(key),
            hot_buckets,
            large_buckets,
            not hot_buckets and max_regular_size <= EVEN_SHARE * total,
            total,
            is_fine,
            groups,
        )

    def colocate(self, df: DataFrame) -> DataFrame:
        """Repartition by the key so that deduplication and all later per-key steps share a single shuffle.

        A task holds the sort buffers of all those steps at once, so partitions scale in number rather than in size.
        Skewed data is returned unchanged. Each step then runs its own shuffle after map-side deduplication.
        """
        if not self.is_even:
            return df
        num_partitions = task_count(df.sparkSession, self.size)
        return (
            df.repartition(num_partitions, *self.key)
            if num_partitions
            else df.repartition(*self.key)
        )


@dataclass(frozen=True)
class KeyRangePartitioner:
    """A partitioner that assigns each task a contiguous range of keys.

    Rows with adjacent keys, such as the prices of one market, share most of their string values. They compress well
    when colocated, both in the shuffle and in the output files; hashing the full key would scatter them.

    Attributes:
        hot: the key buckets excluded from range partitioning, so that they are deduplicated map-side.
        series: if not empty, rows are hash partitioned by these columns, keeping each series together. Otherwise
            Spark evaluates the input one extra time to sample the range bounds.
    """

    key: tuple[str, ...]
    tasks: int
    hot: list[int]
    series: tuple[str, ...] = ()

    @classmethod
    def plan(
        cls,
        df: DataFrame,
        key: Sequence[str],
        row_count: int,
        repeats: bool = True,
        load: KeyDistribution | None = None,
        by_series: bool = False,
    ) -> KeyRangePartitioner | None:
        """Return a partitioner for ``row_count`` rows, or None if they fit one task or no key column is partitionable.

        Partition columns come from :func:`get_partitionable_columns`, or with ``by_series`` from
        :func:`get_series_key_columns` if it returns any. ``repeats`` indicates that ``df`` may contain hot keys.
        Passing a ``load`` already measured on the partition columns avoids a scan.
        """
        partition_cols = get_partitionable_columns(df, key)
        series_cols = get_series_key_columns(df, key) if by_series else ()
        num_partitions = task_count(df.sparkSession, row_count)
        if not num_partitions or not partition_cols:
            return None
        if repeats and not (load and load.key == (series_cols or partition_cols)):
            load = KeyDistribution.measure(df, series_cols or partition_cols)
        return cls(
            partition_cols, num_partitions, load.hot if repeats else [], series_cols
        )

    def apply(
        self,
        df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        prefix_cols: Sequence[str] = (),
    ) -> DataFrame:
        """Repartition ``df`` and apply a ``transform`` that groups by the key and ``prefix_cols``.

        ``prefix_cols`` must be functionally dependent on the key, and they precede it in the sort order.
        """
        key = self.series or self.key
        is_hot = key_bucket(key).isin(self.hot)
        regular_df = df.filter(~is_hot) if self.hot else df
        repartition = (
            regular_df.repartition if self.series else regular_df.repartitionByRange
        )
        result = transform(
            repartition(self.tasks, *dict.fromkeys([*map(quoted, prefix_cols), *key]))
        )
        return result.union(transform(df.filter(is_hot))) if self.hot else result


def repartition_if_needed(df: DataFrame, *by: str) -> DataFrame:
    """Repartition before expensive per-row work if the scan has too few input splits to use all cores.

    A feed is a subset of a landed table and compresses very well, so below a few splits per core it would be parsed
    by one or two tasks. Larger tables keep their input partitioning, and tiny ones are not worth a shuffle.
    """
    spark = df.sparkSession
    scanned_bytes = _estimated_bytes(df)
    too_few_splits = (
        scanned_bytes
        < spark.sparkContext.defaultParallelism * REPARTITION_MAX_BYTES_PER_CORE
    )
    return (
        df.repartition(*by)
        if too_few_splits and scanned_bytes > REPARTITION_MIN_BYTES.of(spark)
        else df
    )


def coalesce_if_small(df: DataFrame) -> DataFrame:
    """Coalesce a small input to a single partition so that grouping it needs no shuffle."""
    return df.coalesce(1) if _estimated_bytes(df) <= SINGLE_PARTITION_MAX_BYTES else df


def _estimated_bytes(df: DataFrame) -> int:
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
