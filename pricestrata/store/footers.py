"""Read Parquet footer metadata on the driver, which is much faster than a Spark job for a few files."""

from __future__ import annotations

import json
from collections.abc import Callable
from contextlib import closing
from functools import lru_cache
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pricestrata.operators.skew import FILE_COUNT_THRESHOLD

SPARK_SCHEMA_KEY = "org.apache.spark.sql.parquet.row.metadata"


def few_files(df: DataFrame) -> list[str] | None:
    """Return the input file paths. Above the file count threshold, return None without fetching them from the JVM."""
    files = df._jdf.inputFiles()
    return (
        sorted(map(unquote, files))
        if len(files) <= FILE_COUNT_THRESHOLD.of(df.sparkSession)
        else None
    )


def read_footer_schema(spark: SparkSession, path: str) -> StructType | None:
    """Return the Spark schema stored in a file's footer, or None if Spark did not write the file."""
    with closing(_parquet_reader_factory(spark)(path)) as reader:
        schema_json = (
            reader.getFileMetaData().getKeyValueMetaData().get(SPARK_SCHEMA_KEY)
        )
    return schema_json and StructType.fromJson(json.loads(schema_json)).toNullable()


def count_parquet_rows(spark: SparkSession, *folders: str) -> int:
    """Count the rows under the given directories from Parquet footers, regardless of schema."""
    if not folders:
        return 0
    df = spark.read.schema("unread int").parquet(*folders, recursiveFileLookup=True)
    paths = few_files(df)
    return (
        df.count()
        if paths is None
        else sum(_read_footer_row_count(spark, path) for path in paths)
    )


def _read_footer_row_count(spark: SparkSession, path: str) -> int:
    with closing(_parquet_reader_factory(spark)(path)) as reader:
        return reader.getRecordCount()


@lru_cache(maxsize=8)
def _parquet_reader_factory(spark: SparkSession) -> Callable[[str], Any]:
    """Return a reader factory, cached because JVM class lookups and option setup cost more than reading a footer."""
    hadoop_conf = spark._jsc.hadoopConfiguration()
    to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
    to_input_file = getattr(
        spark._jvm, "org.apache.parquet.hadoop.util.HadoopInputFile"
    ).fromPath
    options = (
        getattr(spark._jvm, "org.apache.parquet.HadoopReadOptions")
        .builder(hadoop_conf)
        .build()
    )
    open_reader = getattr(
        spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader"
    ).open
    return lambda path: open_reader(to_input_file(to_path(path), hadoop_conf), options)
