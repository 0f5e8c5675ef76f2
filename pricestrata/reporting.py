"""Helpers for building small report DataFrames and formatting single-line error messages."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

log = logging.getLogger("pricestrata")


def create_report_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small report DataFrame. Rows are passed via Arrow, so reading it starts no Python workers."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def create_empty_df(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return create_report_df(spark, [], schema)


def describe_error(error: Exception) -> str:
    """Format an exception as a single line, omitting the JVM stack trace."""
    lines = [
        line.strip(": ")
        for line in str(error).strip().splitlines()[:2]
        if not line.startswith("\tat ")
    ]
    return f"{type(error).__name__}: {' '.join(lines)}"
