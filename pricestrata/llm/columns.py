"""Column expressions and DataFrame transformations shared by the corpus operators. None runs Python on executors."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    inline,
    lit,
    monotonically_increasing_id,
    nvl2,
    regexp_extract_all,
    replace,
    split,
    struct,
    transform,
)

from pricestrata.functions import quoted
from pricestrata.operators.joins import fits_broadcast, join_group_aggregates
from pricestrata.session import ScratchTables

# Only ASCII whitespace is treated as a word delimiter.
WHITESPACE = " \t\n\v\f\r"
SPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def or_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def words(text: Column | str) -> Column:
    """Split text into an array of words, preserving order. Null yields an empty array."""
    return regexp_extract_all(or_empty(text), lit(WORD_PATTERN), 0)


def without_whitespace(text: Column | str) -> Column:
    return reduce(lambda acc, char: replace(acc, lit(char)), WHITESPACE, or_empty(text))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it for every element of an array."""
    return transform(array(value), lambda bound: body(bound))[0]


def constant_array(values: Iterable[int], element_type: str) -> Column:
    """Build an inline lookup table from a single string literal, which the optimiser constant-folds into an array."""
    return split(lit(",".join(map(str, values))), ",").cast(f"array<{element_type}>")


def to_exact_fraction(threshold: float) -> Fraction:
    """Convert a decimal similarity threshold to a fraction, so boundary cases use exact integer arithmetic."""
    if not 0 < threshold <= 1:
        raise ValueError("A similarity threshold must be above 0 and at most 1.")
    return Fraction(threshold).limit_denominator(1_000_000)


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Append the fields of a struct as columns, replacing existing columns with the same names.

    The struct is evaluated once per row: predicate pushdown on one of its fields cannot duplicate the expression.
    """
    fields = df.select(struct_col.alias("result")).schema[0].dataType.names
    return df.select(
        *(quoted(name) for name in df.columns if name.lower() not in fields),
        inline(array(struct_col)),
    )


def pack_input_columns(df: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in an ``input`` struct to avoid name collisions with intermediate columns."""
    return df.select(
        struct("*").alias("input"),
        *(value.alias(name) for name, value in columns.items()),
    )


def unpack_input_columns(df: DataFrame, **results: Column) -> DataFrame:
    """Undo :func:`pack_input_columns`. Each result replaces the input column of the same name or is appended."""
    input_cols = {
        name.lower(): col("input")[name].alias(name)
        for name in df.schema["input"].dataType.names
    }
    return df.select(
        *(
            input_cols | {name: value.alias(name) for name, value in results.items()}
        ).values()
    )


def join_stored_table(
    df: DataFrame, table: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a materialized table using null-safe key equality.

    Broadcast the table if its measured size allows, which avoids shuffling ``df``. Otherwise both sides are shuffled,
    and adaptive query execution splits skewed partitions.
    """
    return join_group_aggregates(
        df, broadcast(table) if fits_broadcast(table) else table, on, how
    )


def with_row_id(df: DataFrame) -> DataFrame:
    """Add a ``row`` id that is unique even for duplicate rows. It is stable only after materialization."""
    return df.withColumn("row", monotonically_increasing_id())


def with_canonical_row(df: DataFrame, order: str, scratch: ScratchTables) -> DataFrame:
    """Add an ``original`` struct identifying the canonical row per ``digest``: the minimum by ``order``, then ``row``.

    The input must be materialized and have row ids. Only those three columns are aggregated, with map-side combining
    before the shuffle. If the duplicate groups are too large to broadcast, the result is materialized to avoid
    repeating the join on every use.
    """
    sort_key = struct(order, "row")
    groups = df.groupBy("digest").agg(
        F.min(sort_key).alias("original"), count("*").alias("copies")
    )
    duplicates = scratch.table(groups.filter(col("copies") > 1).drop("copies"))
    can_broadcast = fits_broadcast(duplicates)
    joined = join_group_aggregates(
        df, broadcast(duplicates) if can_broadcast else duplicates, ["digest"], "left"
    )
    # Build the struct field by field so that column pruning can skip an unused field.
    fields = {
        name: nvl2("original.row", col("original")[name], name)
        for name in (order, "row")
    }
    joined = joined.withColumn(
        "original", struct(*(value.alias(name) for name, value in fields.items()))
    )
    return joined if can_broadcast else scratch.table(joined)
