"""Window functions over ordered groups that may be too large for one task."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    count,
    get,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    percentile_approx,
    when,
    xxhash64,
)

from pricestrata.functions import ColumnOrName
from pricestrata.operators.joins import fits_broadcast, join_group_aggregates
from pricestrata.operators.skew import HOT_KEY_ROWS, KeyDistribution, key_bucket
from pricestrata.session import materialize

SLICE_BITS = 8


@dataclass(frozen=True)
class SliceableWindowFunction:
    """A window function that can be computed on consecutive slices of a group and then merged.

    Attributes:
        along: applies the function to a value over a window.
        summarise: aggregates a slice into one summary, given the value and the order column.
        combine: merges a row's result within its slice with the result over the other slices' summaries.
    """

    value: ColumnOrName
    along: Callable[[ColumnOrName, WindowSpec], Column]
    summarise: Callable[[ColumnOrName, str], Column]
    combine: Callable[[Column, Column], Column]


def previous(value: ColumnOrName) -> SliceableWindowFunction:
    """Build a ``lag`` of ``value``, which must not be null; wrap nullable columns in a struct."""
    return SliceableWindowFunction(
        value, lambda col, window: lag(col).over(window), max_by, coalesce
    )


def following(value: ColumnOrName) -> SliceableWindowFunction:
    """Build a ``lead`` of ``value``, which must not be null; wrap nullable columns in a struct."""
    return SliceableWindowFunction(
        value, lambda col, window: lead(col).over(window), min_by, coalesce
    )


def earlier_sum(value: ColumnOrName) -> SliceableWindowFunction:
    """Build a running sum of ``value`` that excludes the current row and is 0 for the first row."""
    return SliceableWindowFunction(
        value,
        lambda col, window: coalesce(F.sum(col).over(_preceding_rows(window)), lit(0)),
        lambda col, _: F.sum(col),
        lambda slice_sum, offset: slice_sum + offset,
    )


def earlier_min(value: ColumnOrName) -> SliceableWindowFunction:
    """Build a running minimum of ``value`` that excludes the current row and is null for the first row."""
    return SliceableWindowFunction(
        value,
        lambda col, window: F.min(col).over(_preceding_rows(window)),
        lambda col, _: F.min(col),
        least,
    )


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


@dataclass(frozen=True)
class SkewAwareWindow:
    """A window partitioned by a key and ordered by a column that must be non-null and unique within each key.

    Regular keys use standard windows. A hot key is split into 256 consecutive slices of roughly equal size. Windows
    run within each slice, and values that cross slice boundaries come from a summary with one row per slice.
    """

    load: KeyDistribution
    order: str
    cuts: DataFrame | None = None

    @classmethod
    def plan(cls, rows: DataFrame, key: Sequence[str], order: str) -> SkewAwareWindow:
        """Detect the hot keys in ``rows`` and compute their slice boundaries.

        The boundaries affect only load balancing, so ``rows`` may be a cheaper upstream version of the data that
        is processed later, such as the raw table before deduplication.
        """
        distribution = KeyDistribution.measure(rows, key)
        if not distribution.large:
            return cls(distribution, order)
        num_slices = 2**SLICE_BITS
        quantiles = percentile_approx(
            order, [i / num_slices for i in range(1, num_slices)]
        )
        # Duplicates and bucket collisions do not make a key hot, so count distinct order values per key.
        threshold = HOT_KEY_ROWS.of(rows.sparkSession)
        candidates = rows.filter(key_bucket(key).isin(distribution.large)).select(
            xxhash64(*key).alias("_key_hash"), order
        )
        frequent_keys = (
            candidates.groupBy("_key_hash").count().filter(F.col("count") > threshold)
        )
        key_stats = (
            join_group_aggregates(candidates, frequent_keys, ["_key_hash"], "semi")
            .distinct()
            .groupBy("_key_hash")
            .agg(count("*").alias("length"), quantiles.alias("_cuts"))
        )
        boundaries = materialize(
            key_stats.filter(F.col("length") > threshold).drop("length"), "cuts"
        )
        if boundaries.isEmpty():
            return cls(distribution, order)
        return cls(
            replace(distribution, is_even=False),
            order,
            broadcast(boundaries) if fits_broadcast(boundaries) else boundaries,
        )

    @property
    def key(self) -> tuple[str, ...]:
        return self.load.key

    def add(
        self, rows: DataFrame, **window_funcs: SliceableWindowFunction
    ) -> DataFrame:
        """Add one column per window function. Each function may reference the columns added before it."""
        if self.cuts is None:
            return self._add_to_whole_groups(rows, window_funcs)
        hashed_df = rows.withColumn("_key_hash", xxhash64(*self.key))
        regular_df, hot_df = (
            hashed_df.join(self.cuts, "_key_hash", how).drop("_key_hash")
            for how in ("anti", "inner")
        )
        return self._add_to_whole_groups(regular_df, window_funcs).unionByName(
            self._add_by_slices(hot_df, window_funcs)
        )

    def with_runs(self, rows: DataFrame, state_col: str) -> DataFrame:
        """Number the runs of consecutive rows with the same ``state_col`` (gaps and islands), which must not be null.

        Adds ``run`` (starting at 1), ``state_before`` (the previous row's state) and ``next_at`` (the next row's
        order value). Group by the key and ``run`` to aggregate each run.
        """
        starts_run = (~F.col(state_col).eqNullSafe(F.col("state_before"))).cast("int")
        rows = self.add(
            rows,
            state_before=previous(state_col),
            next_at=following(self.order),
            run=earlier_sum(starts_run),
        )
        return rows.withColumn("run", F.col("run") + starts_run)

    def _add_to_whole_groups(
        self, rows: DataFrame, window_funcs: dict[str, SliceableWindowFunction]
    ) -> DataFrame:
        window = Window.partitionBy(*self.key).orderBy(self.order)
        for name, func in window_funcs.items():
            rows = rows.withColumn(name, func.along(func.value, window))
        return rows

    def _add_by_slices(
        self, rows: DataFrame, window_funcs: dict[str, SliceableWindowFunction]
    ) -> DataFrame:
        rows = materialize(self._with_slice(rows), "slices")
        slice_key = [*self.key, "_slice"]
        slice_window = Window.partitionBy(*slice_key).orderBy(self.order)
        summary_window = Window.partitionBy(*self.key).orderBy("_slice")
        for name, func in window_funcs.items():
            summaries = rows.groupBy(*slice_key).agg(
                func.summarise(func.value, self.order).alias("_summary")
            )
            cross_slice_values = summaries.select(
                *slice_key, func.along("_summary", summary_window).alias("_carried")
            )
            rows = join_group_aggregates(
                rows, materialize(cross_slice_values, "carried"), slice_key
            )
            rows = rows.withColumn(
                name,
                func.combine(func.along(func.value, slice_window), F.col("_carried")),
            )
            rows = rows.drop("_carried")
        return rows.drop("_slice")

    def _with_slice(self, rows: DataFrame) -> DataFrame:
        """Assign each row a ``_slice`` by binary search over its key's slice boundaries (``_cuts``)."""
        sliced_df = rows.withColumn("_slice", lit(0))
        for bit in reversed(range(SLICE_BITS)):
            in_upper_half = get("_cuts", F.col("_slice") + 2**bit - 1) <= F.col(
                self.order
            )
            sliced_df = sliced_df.withColumn(
                "_slice", F.col("_slice") + when(in_upper_half, 2**bit).otherwise(0)
            )
        return sliced_df.drop("_cuts")
