"""Numeric parsing and validation for feeds that contain placeholders such as '.', '(D)' and 'NaN'."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    isnan,
    lit,
    replace,
    rint,
    substring_index,
    when,
)

from pricestrata.functions import ColumnOrName, as_column

# Spark's cast alone would also accept '1d', '0x1p3' and 'inf'.
_DECIMAL_LITERAL = r"\A\s*[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*\z"
_INTEGER_LITERAL = r"\A\s*[+-]?\d++(?:\.0*+)?\s*\z"
_SCIENTIFIC_LITERAL = r"\A\s*[+-]?(?:\d++\.?\d*+|\.\d++)[eE][+-]?\d{1,3}\s*\z"


def is_finite(number: ColumnOrName) -> Column:
    """Return false for positive or negative infinity and for NaN, which Spark sorts above infinity."""
    return F.abs(number) < math.inf


def is_positive(number: ColumnOrName) -> Column:
    """Check that a number is finite and greater than zero, as required for a valid price."""
    number = as_column(number)
    return (number > 0) & (number < math.inf)


def nan_to_null(number: ColumnOrName) -> Column:
    """Replace NaN with null so that missing values have a single representation."""
    return when(~isnan(number), as_column(number))


def parse_number(text: ColumnOrName) -> Column:
    """Parse a decimal literal as a double, returning null if it is invalid or not finite."""
    text = as_column(text)
    number = text.try_cast("double")
    return when(text.rlike(_DECIMAL_LITERAL) & is_finite(number), number)


def parse_grouped_number(text: ColumnOrName) -> Column:
    """Remove comma thousands separators, then parse with :func:`parse_number`."""
    return parse_number(replace(text, lit(",")))


def parse_integer(text: ColumnOrName, sql_type: str = "bigint") -> Column:
    """Parse an integer such as '12', '12.0' or '1.2e1', returning null if it is invalid or overflows ``sql_type``."""
    text = as_column(text)
    as_decimal = text.try_cast("decimal(38, 18)")
    as_double = text.try_cast("double")
    scientific_value = when(
        (as_decimal % 1 == 0) & (as_double == rint(as_double)),
        as_decimal.try_cast(sql_type),
    )
    integer_part = substring_index(text, ".", 1).try_cast(sql_type)
    return when(text.rlike(_INTEGER_LITERAL), integer_part).when(
        text.rlike(_SCIENTIFIC_LITERAL), scientific_value
    )


def midpoint(low: ColumnOrName, high: ColumnOrName) -> Column:
    """Return the midpoint of a range, or the non-null bound if the other is missing."""
    low, high = as_column(low), as_column(high)
    return coalesce(low / 2 + high / 2, low, high)
