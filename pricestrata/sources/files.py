"""Read folders of landed CSV and JSON files with a declared schema."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, replace
from pyspark.sql.types import (
    DateType,
    FractionalType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from pricestrata.functions import quoted
from pricestrata.functions.dates import parse_iso_date
from pricestrata.functions.numbers import parse_grouped_number, parse_integer
from pricestrata.functions.text import empty_to_null
from pricestrata.sources.json_pages import parse_bodies
from pricestrata.sources.records import project_valid_rows, passthrough_columns


def read_csv_folder(
    spark: SparkSession,
    folder: str,
    schema: str,
    *,
    encoding: str = "UTF-8",
    separator: str = ",",
    multiline: bool = False,
) -> DataFrame:
    """Read CSV files that each have a header line and the columns of ``schema`` in the same order.

    Numbers may use commas as thousands separators. Empty or unparseable cells become null, and a byte-order mark
    is skipped. Large files are split across tasks, unless ``multiline`` is set to allow line breaks inside cells.
    """
    declared_schema = StructType.fromDDL(schema)
    raw_df = spark.read.csv(
        folder,
        schema=StructType(
            [StructField(field.name, StringType()) for field in declared_schema]
        ),
        header=True,
        enforceSchema=False,
        encoding=encoding,
        sep=separator,
        escape='"',
        multiLine=multiline,
    )
    return raw_df.select(
        *(_cast_cell(field).alias(field.name) for field in declared_schema)
    )


def _cast_cell(field: StructField) -> Column:
    cell = col(quoted(field.name))
    if isinstance(field.dataType, FractionalType):
        return parse_grouped_number(cell).try_cast(field.dataType)
    if isinstance(field.dataType, IntegralType):
        return parse_integer(replace(cell, lit(",")), field.dataType.simpleString())
    if isinstance(field.dataType, DateType):
        return parse_iso_date(cell)
    return empty_to_null(cell).try_cast(field.dataType)


@dataclass(frozen=True)
class JsonFolder:
    """The successfully parsed ``documents``, and the ``file`` and ``body`` of each ``unreadable`` document."""

    documents: DataFrame
    unreadable: DataFrame


def read_json_folder(
    spark: SparkSession, folder: str, schema: str, *, whole_files: bool = False
) -> JsonFolder:
    """Read one JSON object per line, or per file if ``whole_files`` is set. Malformed JSON yields no partial rows."""
    text_df = spark.read.text(folder, wholetext=whole_files)
    bodies_df = text_df.select(
        col("_metadata.file_path").alias("file"), col("value").alias("body")
    )
    parsed_df = parse_bodies(
        bodies_df.filter(col("body").rlike(r"\S")), f"struct<{schema}>"
    )
    valid_df = project_valid_rows(
        parsed_df, passthrough_columns("document"), required=["document"]
    )
    flagged_df = project_valid_rows(
        parsed_df, {**passthrough_columns("file", "body"), "broken": isnull("document")}
    )
    return JsonFolder(
        valid_df.select("document.*"), flagged_df.filter("broken").drop("broken")
    )
