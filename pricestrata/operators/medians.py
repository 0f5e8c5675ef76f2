"""Exact medians of groups of any size."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, lit, log2, median

from pricestrata.functions.numbers import midpoint
from pricestrata.operators.joins import join_group_aggregates
from pricestrata.operators.skew import HOT_KEY_ROWS
from pricestrata.session import materialize

# Histogram bins per doubling of the value, coarse to fine. All doubles fall into about 2**19 coarse bins, a coarse
# bin holds 2**22 fine bins and a fine bin about 2**22 doubles, which bounds the size of every window partition.
BANDS_PER_OCTAVE = (2.0**8, 2.0**30)


def exact_medians(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return the ``count`` and exact ``median`` of ``value_col`` for each group.

    Values must be finite and positive. For an even count, the median is the mean of the two middle values.

    Spark's built-in median buffers a group's values in the memory of one task, so it is used only for groups with
    at most ``HOT_KEY_ROWS`` rows. ``df`` is evaluated several times and should be cheap to compute.
    """
    large_groups = (
        df.groupBy(*group_cols)
        .count()
        .filter(col("count") > HOT_KEY_ROWS.of(df.sparkSession))
    )
    if large_groups.isEmpty():
        return _medians_in_memory(df, group_cols, value_col)
    large_groups = materialize(large_groups, "groups")
    small_medians = _medians_in_memory(
        join_group_aggregates(df, large_groups, group_cols, "anti"),
        group_cols,
        value_col,
    )
    return small_medians.unionByName(
        _medians_by_histogram(df, large_groups, group_cols, value_col)
    )


def _medians_in_memory(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    return df.groupBy(*group_cols).agg(
        count("*").alias("count"), median(value_col).alias("median")
    )


def _medians_by_histogram(
    df: DataFrame, group_counts: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Compute each group's median by iterative histogram refinement, shuffling only bin counts.

    A coarse histogram locates the bin containing the median, a finer histogram of that bin narrows the range, and
    the final pass uses one bin per distinct value.
    """
    df = df.select(*group_cols, value_col)
    bin_exprs = [
        lit(0),
        *(floor(log2(value_col) * per_octave) for per_octave in BANDS_PER_OCTAVE),
        col(value_col),
    ]
    median_bins = group_counts.withColumns({"_band": bin_exprs[0], "_below": lit(0)})
    for coarse, fine in pairwise(bin_exprs):
        candidates = join_group_aggregates(
            df.withColumn("_band", coarse), median_bins, [*group_cols, "_band"]
        )
        histogram = candidates.groupBy(
            *group_cols, "count", "_below", fine.alias("_band")
        ).agg(count("*").alias("_rows"))
        median_bins = materialize(_find_median_bins(histogram, group_cols), "bands")
    return median_bins.groupBy(*group_cols, "count").agg(
        midpoint(F.min("_band"), F.max("_band")).alias("median")
    )


def _find_median_bins(histogram: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the one or two adjacent bins containing the middle ranks, with the number of rows below each."""
    cumulative_window = (
        Window.partitionBy(*group_cols)
        .orderBy("_band")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    rows_below = (
        F.min("_below").over(cumulative_window)
        + F.sum("_rows").over(cumulative_window)
        - col("_rows")
    )
    contains_median = col("count").between(
        col("_below") * 2, (col("_below") + col("_rows")) * 2
    )
    return (
        histogram.withColumn("_below", rows_below).filter(contains_median).drop("_rows")
    )
