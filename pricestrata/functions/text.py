"""Helpers for normalising strings and building identifiers."""

from __future__ import annotations

import codecs
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    concat,
    decode,
    isnull,
    lit,
    lower,
    ltrim,
    make_valid_utf8,
    nullif,
    regexp_replace,
    struct,
    substr,
    substring,
    when,
    xxhash64,
)

from pricestrata.functions import ColumnOrName, as_column, quoted

REPLACEMENT_CHARACTER = "\N{REPLACEMENT CHARACTER}"


def decode_text(
    content: ColumnOrName, encoding: str, drop_byte_order_mark: bool = False
) -> Column:
    """Decode bytes as UTF-8 or a single-byte encoding, replacing each invalid or truncated UTF-8 sequence."""
    content = as_column(content).cast("binary")
    if encoding != "UTF-8":
        return decode(content, encoding)
    if drop_byte_order_mark:
        has_bom = substring(content, 1, 3) == lit(codecs.BOM_UTF8)
        content = when(has_bom, substr(content, lit(4))).otherwise(content)
    return make_valid_utf8(content.cast("string"))


def empty_to_null(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def slug(text: ColumnOrName) -> Column:
    """Lowercase text and join its words with single underscores: ' Period  Date' becomes 'period_date'."""
    return btrim(regexp_replace(lower(text), "[^a-z0-9]+", "_"), lit("_"))


def qualified_id(name: ColumnOrName, separator: str, qualifier: ColumnOrName) -> Column:
    """Build a series id from a name and qualifier. A null qualifier becomes 'None' to match stored ids."""
    return concat(name, lit(separator), coalesce(qualifier, lit("None")))


def canonical_barcode(code: ColumnOrName) -> Column:
    """Strip a barcode's leading zeros, since some sources drop them. Return null if the result is empty."""
    return empty_to_null(ltrim(code, lit("0")))


def fingerprint(columns: Sequence[str]) -> Column:
    """Compute a 128-bit hash of the column values so that wide rows can be compared without shuffling them."""
    values = [col(quoted(name)) for name in columns]
    # Spark's hash skips nulls, so include a null indicator for each column.
    first_half = xxhash64(*values, *map(isnull, values))
    return struct(
        first_half.alias("first_half"), xxhash64(lit(1), *values).alias("second_half")
    )
