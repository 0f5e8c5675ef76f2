"""Storage partitioning and sort order. A layout is a SQL expression mapping a row's key to an integer partition ID."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, lit
from pyspark.sql.types import StringType

from pricestrata.functions import quoted
from pricestrata.functions.dates import SECONDS_PER_DAY
from pricestrata.operators.dedup import curate, identity_columns
from pricestrata.operators.skew import KeyRangePartitioner, ConfigThreshold
from pricestrata.registry import DatasetSpec

MONTHS_PER_PARTITION = ConfigThreshold("spark.pricestrata.monthsPerPart", 12)
FOUR_WEEK_FETCH_LAYOUT = f"unix_seconds(fetched_at) div {28 * SECONDS_PER_DAY}"
SINGLE_PARTITION_LAYOUT = "0"
PARTITION_COLUMN = "_part"
COMPRESSION = "zstd"


def period_layout(date_col: str, months: int) -> str:
    """Return a layout with ``months`` calendar months per partition. With 12, the partition ID is the year."""
    return (
        f"(year({quoted(date_col)}) * 12 + month({quoted(date_col)}) - 1) div {months}"
    )


def get_period_id(day: dt.date, months: int) -> int:
    return (day.year * 12 + day.month - 1) // months


def choose_layout(spec: DatasetSpec, df: DataFrame) -> str:
    """Partition by time if the deduplication key has a time column, since reads and new fetches touch few periods."""
    key_cols = identity_columns(df.columns, spec.natural_key)
    if spec.date_col in key_cols and dict(df.dtypes)[spec.date_col] == "date":
        return period_layout(spec.date_col, MONTHS_PER_PARTITION.of(df.sparkSession))
    return (
        FOUR_WEEK_FETCH_LAYOUT if "fetched_at" in key_cols else SINGLE_PARTITION_LAYOUT
    )


def partition_id_column(layout: str) -> Column:
    return coalesce(expr(layout), lit(0)).cast("bigint").alias("part")


def collect_partition_ids(df: DataFrame, layout: str) -> list[int]:
    """Collect the distinct partition IDs. The result size is bounded by the number of calendar periods or buckets."""
    return [
        row.part for row in df.select(partition_id_column(layout)).distinct().collect()
    ]


def apply_in_storage_order(
    df: DataFrame,
    layout: str,
    partitioner: KeyRangePartitioner,
    transform: Callable[[DataFrame], DataFrame],
    keep_part: bool = False,
) -> DataFrame:
    """Apply a ``transform`` that groups by key and ``PARTITION_COLUMN``, colocating partitions in the same shuffle."""
    partition_cols = _get_partition_columns(partitioner)
    result = partitioner.apply(
        _prevent_constant_folding(
            df.withColumn(PARTITION_COLUMN, partition_id_column(layout)), partition_cols
        ),
        transform,
        partition_cols,
    )
    return result if keep_part else result.drop(PARTITION_COLUMN)


def curate_by_partition(
    df: DataFrame,
    natural_key: Sequence[str],
    layout: str,
    partitioner: KeyRangePartitioner | None,
    keep_part: bool = False,
) -> DataFrame:
    """Curate rows for storage. With a ``partitioner``, the result needs no further shuffle before writing.

    In that case, ``keep_part`` retains ``PARTITION_COLUMN``, which tells the snapshot writer that deduplication has
    already sorted the rows. A second sort would buffer or spill all of a task's rows again.
    """
    if not partitioner:
        return curate(df, natural_key)
    key_cols = (
        [*_get_partition_columns(partitioner), *natural_key] if natural_key else []
    )
    return apply_in_storage_order(
        df,
        layout,
        partitioner,
        lambda partitioned_df: curate(partitioned_df, key_cols),
        keep_part,
    )


def sort_for_partitioned_write(
    df: DataFrame, partition_cols: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Sort each task's rows for a partitioned write: by ``partition_cols``, then by the ``order`` columns present.

    Constant folding is prevented for the partition columns. Otherwise the optimiser would drop a constant column
    from the sort, and the writer would add its own sort on the partition columns alone.
    """
    return _sort_within_partitions(
        _prevent_constant_folding(df, partition_cols), partition_cols, order
    )


def assign_partitions_and_sort(
    df: DataFrame,
    parent_partition_cols: Sequence[str],
    layout: str,
    order: Sequence[str],
    rebalance: bool,
) -> DataFrame:
    """Add the ``part`` column and sort for a write partitioned by ``parent_partition_cols`` and ``part``.

    Unless rebalancing, an existing ``PARTITION_COLUMN`` is reused, so Spark skips the sort if the input is sorted.
    """
    partition_cols = [*parent_partition_cols, "part"]
    rebalance = rebalance or MONTHS_PER_PARTITION.of(df.sparkSession) < 12
    if PARTITION_COLUMN in df.columns and not rebalance:
        return _sort_within_partitions(
            df.withColumnRenamed(PARTITION_COLUMN, "part"), partition_cols, order
        )
    partitioned_df = df.drop(PARTITION_COLUMN).select("*", partition_id_column(layout))
    return sort_for_partitioned_write(
        (
            partitioned_df.hint("rebalance", *partition_cols)
            if rebalance
            else partitioned_df
        ),
        partition_cols,
        order,
    )


def _get_partition_columns(partitioner: KeyRangePartitioner) -> list[str]:
    return (
        ["dataset", PARTITION_COLUMN]
        if quoted("dataset") in partitioner.key
        else [PARTITION_COLUMN]
    )


def _sort_within_partitions(
    df: DataFrame, partition_cols: Sequence[str], order: Sequence[str]
) -> DataFrame:
    return df.sortWithinPartitions(
        *partition_cols, *(quoted(name) for name in order if name in df.columns)
    )


def _prevent_constant_folding(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Prevent the optimiser from dropping constant columns from a sort or grouping that must match another.

    Non-nullable string columns stay non-nullable, since the writer adds its own sort for nullable partition strings.
    """
    non_nullable_string_cols = {
        field.name
        for field in df.schema
        if field.dataType == StringType() and not field.nullable
    }
    placeholders = {
        name: "''" if name in non_nullable_string_cols else "NULL" for name in columns
    }
    return df.withColumns(
        {
            name: expr(f"if(spark_partition_id() < 0, {placeholders[name]}, {name})")
            for name in columns
        }
    )
