"""Joins that broadcast a table only after measuring its size and otherwise mitigate key skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    isnull,
    last,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    when,
)

from pricestrata.functions import quoted
from pricestrata.operators.skew import BROADCAST_BYTES, KeyDistribution, key_bucket

NUM_SALTS = 256
ROW_OVERHEAD_BYTES = 32


def estimate_row_bytes() -> Column:
    """Return a conservative estimate of a row's in-memory size when broadcast."""
    return octet_length(to_json(struct("*"))) + ROW_OVERHEAD_BYTES


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated uncompressed size of ``df`` is within the broadcast threshold."""
    return (df.agg(F.sum(estimate_row_bytes())).first()[0] or 0) <= BROADCAST_BYTES.of(
        df.sparkSession
    )


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a lookup table that is cheap to compute. ``how`` is inner, left, semi or anti.

    Broadcast the lookup table if it is small enough, to avoid shuffling ``df``. Otherwise, fall back to a salted join.
    """
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), list(on), how)
    return salted_join(df, lookup_df, on, how, KeyDistribution.measure(df, on).hot)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str,
    hot_buckets: Sequence[int],
) -> DataFrame:
    """Run a shuffle join that spreads rows in ``hot_buckets`` across tasks and replicates their matching lookup rows.

    The salt is a hash of the row, so partitioning is deterministic across task retries.
    """
    if not hot_buckets:
        return df.join(lookup_df, list(on), how)
    return join_presalted(
        with_salt(df, on, hot_buckets), lookup_df, on, how, hot_buckets
    )


def with_salt(
    df: DataFrame, on: Sequence[str], hot_buckets: Sequence[int]
) -> DataFrame:
    return df.withColumn(
        "_salt", pmod(F.hash(*map(quoted, df.columns)), _salt_count(on, hot_buckets))
    )


def join_presalted(
    salted_df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str,
    hot_buckets: Sequence[int],
) -> DataFrame:
    """Run the join step of :func:`salted_join`, so a DataFrame can be salted once and reused across joins."""
    cast_df = lookup_df.withColumns(
        {name: col(name).cast(salted_df.schema[name].dataType) for name in on}
    )
    replicated_df = cast_df.withColumn(
        "_salt", explode(sequence(lit(0), _salt_count(on, hot_buckets) - 1))
    )
    return salted_df.join(replicated_df, [*on, "_salt"], how).drop("_salt")


def _salt_count(on: Sequence[str], hot_buckets: Sequence[int]) -> Column:
    return when(key_bucket(on).isin(hot_buckets), NUM_SALTS).otherwise(1)


def join_group_aggregates(
    df: DataFrame, agg_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to their group aggregates on null-safe keys. See :func:`lookup_join` for the values of ``how``.

    Aggregates are too expensive to size up front, so this relies on adaptive query execution (AQE) to broadcast
    a small aggregate or otherwise split skewed partitions. AQE can only split a join when both sides come
    directly from shuffles, which the null-safe keys ensure. A plain equi-join would reuse the aggregate's
    partitioning and leave a skewed group in a single task.
    """
    aliases = {name: f"_group_{position}" for position, name in enumerate(on)}
    join_conditions = [
        col(quoted(name)).eqNullSafe(col(alias)) for name, alias in aliases.items()
    ]
    return df.join(agg_df.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def join_as_of(
    df: DataFrame,
    history_df: DataFrame,
    by: Sequence[str],
    date_col: str,
    valid_from_col: str,
) -> DataFrame:
    """Join each row to the ``history_df`` row for its key with the latest ``valid_from_col`` on or before ``date_col``.

    Unmatched rows get nulls. ``history_df`` must have one row per key and date. The window runs over a timeline of
    distinct keys and dates, so its partitions are bounded by the number of dates regardless of key skew.
    """
    value_cols = [name for name in history_df.columns if name not in by]
    changes_df = history_df.select(
        *by, col(valid_from_col).alias(date_col), struct(*value_cols).alias("_change")
    )
    timeline_df = (
        df.select(*by, date_col)
        .distinct()
        .unionByName(changes_df, allowMissingColumns=True)
    )
    window = (
        Window.partitionBy(*by)
        .orderBy(date_col, isnull("_change"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    as_of_df = (
        timeline_df.withColumn(
            "_in_effect", last("_change", ignorenulls=True).over(window)
        )
        .filter(isnull("_change"))
        .select(*by, date_col, "_in_effect.*")
    )
    return join_group_aggregates(df, as_of_df, [*by, date_col], "left")
