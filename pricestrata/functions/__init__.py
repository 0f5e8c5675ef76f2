"""Column expressions. None of them raises on bad input or depends on the session's time zone."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import col, isnotnull

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column or column name to a ``Column``, as Spark's built-in functions do."""
    return col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Backtick-quote a column name that comes from data or config and may contain dots or spaces."""
    return "`" + name.replace("`", "``") + "`"


def all_not_null(*names: str) -> Column:
    """Check that all the columns are non-null. Unlike ``dropna``, this predicate is pushed down to Parquet."""
    return reduce(and_, map(isnotnull, names))
