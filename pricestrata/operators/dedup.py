"""Deduplication of overlapping fetches to one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, desc, desc_nulls_first, isnull, when

from pricestrata.functions import ColumnOrName, quoted

# Metadata about where and when a row was stored. These columns are ignored when identifying duplicates.
STORAGE_COLUMNS = ("batch_no", "year", "month", "run")
POSITION_COLUMNS = ("row_id", "arrival")
METADATA_COLUMNS = ("fetched_at", *STORAGE_COLUMNS, *POSITION_COLUMNS)

# Columns that determine the latest version of a row, in order of precedence.
RECENCY_COLUMNS = ("fetched_at", "filed", "filing_date", "filed_date", "last_refreshed")


def top_n_per_key(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[ColumnOrName],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per key in the given order, numbered in ``rank_col``. Null keys compare equal.

    Spark applies the limit in each map task before the shuffle (a partial ``WindowGroupLimit``), so each task
    shuffles at most ``n`` rows per key regardless of skew.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*map(quoted, key)).orderBy(*order)
    )
    return rows.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def keep_first(
    rows: DataFrame, key: Sequence[str], order: Sequence[ColumnOrName] = ("arrival",)
) -> DataFrame:
    """Return the first row for each key, using fetch order by default."""
    return top_n_per_key(rows, key, order, 1, "_place").drop("_place")


def keep_latest(
    rows: DataFrame, key: Sequence[str], ties_are_copies: bool = False
) -> DataFrame:
    """Return the most recently fetched row for each key, treating a null timestamp as the latest.

    Ties go to the row stored last. Without position columns, ties are broken on all remaining columns, so the result
    does not depend on input order. Set ``ties_are_copies`` to skip that fallback when tied rows are exact duplicates.
    """
    return keep_first(
        rows,
        key,
        latest_first_order(rows.columns, key, ties_are_copies) or [quoted(key[0])],
    )


def get_ordering_columns(
    columns: Sequence[str], key: Sequence[str], ties_are_copies: bool = False
) -> list[str]:
    """Return the columns that :func:`keep_latest` sorts by, in order of precedence."""
    non_key_cols = [name for name in columns if name not in key]
    recency_cols = [name for name in RECENCY_COLUMNS if name in non_key_cols]
    position_cols = [name for name in POSITION_COLUMNS if name in non_key_cols]
    tiebreak_cols = (
        [] if ties_are_copies else sorted(set(non_key_cols) - set(recency_cols))
    )
    return [*recency_cols, *(position_cols or tiebreak_cols)]


def latest_first_order(
    columns: Sequence[str], key: Sequence[str], ties_are_copies: bool = False
) -> list[Column]:
    """Return the sort expressions used by :func:`keep_latest`."""
    order_cols = get_ordering_columns(columns, key, ties_are_copies)
    return [
        desc_nulls_first(name) if name in RECENCY_COLUMNS else desc(quoted(name))
        for name in order_cols
    ]


def content_columns(columns: Sequence[str]) -> list[str]:
    """Return all non-metadata columns."""
    return [name for name in columns if name not in METADATA_COLUMNS]


def deduplicate_by_content(rows: DataFrame) -> DataFrame:
    """Deduplicate on the content columns, keeping the latest ``fetched_at``, or null if it is null in any duplicate."""
    content_cols = [quoted(name) for name in content_columns(rows.columns)]
    if "fetched_at" not in rows.columns:
        return rows.select(*content_cols).distinct()
    latest_fetched_at = when(~bool_or(isnull("fetched_at")), F.max("fetched_at"))
    return rows.groupBy(*content_cols).agg(latest_fetched_at.alias("fetched_at"))


def has_complete_key(columns: Sequence[str], natural_key: Sequence[str]) -> bool:
    """Return whether the natural key is non-empty and fully present. A partial key would merge distinct rows."""
    return bool(natural_key) and set(natural_key) <= set(columns)


def identity_columns(columns: Sequence[str], natural_key: Sequence[str]) -> list[str]:
    """Return the deduplication key: the natural key plus ``dataset`` if it is complete, else the content columns."""
    if not has_complete_key(columns, natural_key):
        return content_columns(columns)
    return [
        name for name in dict.fromkeys([*natural_key, "dataset"]) if name in columns
    ]


def curate(rows: DataFrame, natural_key: Sequence[str]) -> DataFrame:
    """Curate raw rows by keeping the latest version of each natural key.

    Without a complete key, only rows with identical content are deduplicated, so no distinct row is lost.
    """
    if not has_complete_key(rows.columns, natural_key):
        return deduplicate_by_content(rows)
    rows = rows.drop(*(name for name in STORAGE_COLUMNS if name not in natural_key))
    return keep_latest(rows, identity_columns(rows.columns, natural_key))
