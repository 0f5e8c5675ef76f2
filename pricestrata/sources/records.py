"""Shared helpers for reading landed data: arrival ordering and projecting text into typed rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, lit, struct

from pricestrata.functions import ColumnOrName, as_column, quoted


def arrival(
    document: ColumnOrName, record: ColumnOrName, entry: ColumnOrName | None = None
) -> Column:
    """Build a sort key for a row's position in its run: page or file, record within it, and entry within the record.

    Spark does not preserve row order, so this key determines which row came first. It is stored with the raw rows.
    """
    fields = {
        "document": document,
        "record": record,
        "entry": lit(0) if entry is None else entry,
    }
    return struct(
        *(as_column(value).cast("bigint").alias(name) for name, value in fields.items())
    )


def nested_arrival_order(entry: ColumnOrName) -> Column:
    """Build the arrival key for a nested entry from its parent record's ``arrival``."""
    return arrival("arrival.document", "arrival.record", entry)


def project_valid_rows(
    df: DataFrame, columns: Mapping[str, ColumnOrName], required: Sequence[str] = ()
) -> DataFrame:
    """Project ``columns`` and drop rows with a null in any ``required`` column.

    The projection uses a single-row generator to block predicate pushdown. Otherwise the optimiser would inline
    the parsing expressions into every downstream filter, parsing each line or page once per predicate.
    """
    row_struct = struct(
        *(as_column(value).alias(name) for name, value in columns.items())
    )
    projected_df = df.select(inline(array(row_struct)))
    return projected_df.dropna(subset=list(required)) if required else projected_df


def passthrough_columns(*names: str) -> dict[str, str]:
    """Build a mapping of columns for :func:`project_valid_rows` to pass through unchanged."""
    return {name: quoted(name) for name in names}
