"""Parse records from landed CSV lines, where each file has its own header.

Each header is reduced to a *layout* (the positions of the requested columns), which is joined to the file's lines.
Lines are never grouped by file, so a large file is parsed in parallel across all the partitions it spans.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    arrays_zip,
    col,
    concat,
    explode_outer,
    get,
    isnotnull,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring,
    transform,
    when,
)

from pricestrata.functions import ColumnOrName, as_column, quoted
from pricestrata.functions.text import empty_to_null
from pricestrata.operators.dedup import METADATA_COLUMNS, RECENCY_COLUMNS
from pricestrata.operators.joins import lookup_join
from pricestrata.operators.skew import repartition_if_needed
from pricestrata.sources.records import arrival

LINE_COLUMNS = ("feed", "mode", "fetched_at")
RESERVED_NAMES = {
    "dataset",
    "date",
    "part",
    "source",
    *LINE_COLUMNS,
    *METADATA_COLUMNS,
    *RECENCY_COLUMNS,
}

_QUOTED_CELL = r'"(?:[^"]++|"")*+"'
_LEADING_BYTE_ORDER_MARK = "\\A\ufeff"


def split_cells(line: ColumnOrName) -> Column:
    """Split a CSV line into cells. Quoted cells may contain commas and escaped (doubled) quotes."""
    line = as_column(line)
    cells = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_QUOTED_CELL}|[^,]*+),"), 1
    )
    return when(line.contains('"'), transform(cells, _unquote)).otherwise(
        split(line, ",")
    )


def _unquote(cell: Column) -> Column:
    unquoted = replace(substring(cell, 2, length(cell) - 2), lit('""'), lit('"'))
    return when(cell.like('"%"'), unquoted).otherwise(cell)


def read_csv_headers(
    lines_df: DataFrame, tidy: Callable[[Column], Column] | None = None
) -> DataFrame:
    """Parse each file's first line into a ``header`` array, optionally normalising each name with ``tidy``."""
    header = split_cells(regexp_replace("line", _LEADING_BYTE_ORDER_MARK, ""))
    if tidy:
        header = transform(header, lambda name: tidy(name))
    return lines_df.filter(col("line_no") == 1).withColumn("header", header)


def header_index(name: ColumnOrName) -> Column:
    """Return the zero-based index of the first occurrence of ``name`` in ``header``, or -1 if absent."""
    return (array_position("header", name) - 1).cast("int")


def positions_by_name(*names: str) -> dict[str, Column]:
    """Map each column name to its header index, for columns that need no renaming."""
    return {name: header_index(name) for name in names}


def extra_column_positions(
    headers_df: DataFrame, known_columns: Column
) -> dict[str, Column]:
    """Return the positions of columns, from any file, that are not in ``known_columns``, so they can be stored too.

    Names reserved by the lake are prefixed with 'source_'.
    """
    extra_name_rows = (
        headers_df.select(explode_outer(array_except("header", known_columns)))
        .distinct()
        .collect()
    )
    names = sorted(name for (name,) in extra_name_rows if name)
    return {
        f"source_{name}" if name in RESERVED_NAMES else name: header_index(name)
        for name in names
    }


def read_cells(
    lines_df: DataFrame,
    headers_df: DataFrame,
    positions: Mapping[str, Column],
    labels: Column | None = None,
    header_lines: int = 1,
) -> DataFrame:
    """Parse each data line into a row with one string column per entry in ``positions``. Empty cells become null.

    Only files in ``headers_df`` are read, and ``positions`` and ``labels`` are evaluated against it once per file.
    To unpivot wide files, pass ``labels`` as an array with one label per column, or null for columns to skip. Each
    line then produces one row per labelled column, with ``label`` and ``cell`` columns.
    """
    layout = [
        array(*positions.values()).alias("_positions"),
        *([] if labels is None else [labels.alias("_labels")]),
    ]
    data_lines_df = repartition_if_needed(
        lines_df.filter(col("line_no") > header_lines), "file_id", "line_no"
    )
    data_lines_df = lookup_join(
        data_lines_df, headers_df.select("file_id", *layout), ["file_id"]
    )
    selected_columns = (
        empty_to_null(get("_cells", get("_positions", index))).alias(name)
        for index, name in enumerate(positions)
    )
    records_df = data_lines_df.withColumn("_cells", split_cells("line")).select(
        *LINE_COLUMNS,
        arrival("file_id", "line_no").alias("arrival"),
        *selected_columns,
        *([] if labels is None else ["_labels", "_cells"]),
    )
    return records_df if labels is None else _unpivot(records_df)


def _unpivot(records_df: DataFrame) -> DataFrame:
    """Unpivot labelled cells into rows, assigning ``arrival`` in column-major order."""
    id_columns = [
        quoted(name) for name in records_df.columns if name not in ("_labels", "_cells")
    ]
    return (
        records_df.select(
            *id_columns,
            posexplode(arrays_zip("_labels", "_cells")).alias("_column", "_pair"),
        )
        .withColumn("arrival", arrival("arrival.document", "_column", "arrival.record"))
        .select(
            *id_columns,
            col("_pair._labels").alias("label"),
            col("_pair._cells").alias("cell"),
        )
        .filter(isnotnull("label"))
    )


def read_columns(
    lines_df: DataFrame,
    names: Sequence[str],
    tidy: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Read columns by header name, regardless of their position in each file. Missing columns are null."""
    return read_cells(
        lines_df, read_csv_headers(lines_df, tidy=tidy), positions_by_name(*names)
    )
