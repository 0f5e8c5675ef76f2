"""Read Parquet files with schema drift as a single table.

Spark's schema merging fails when a column is a string in one file and a timestamp in another, or 32-bit in one
and 64-bit in another. This module groups files by schema and casts each group to common types.
"""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from collections.abc import Iterable
from functools import partial, reduce
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, regexp_replace, when
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegralType,
    LongType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from pricestrata.concurrency import run_concurrently
from pricestrata.functions import quoted
from pricestrata.functions.dates import as_date, as_utc_timestamp
from pricestrata.operators.joins import join_group_aggregates
from pricestrata.operators.skew import FILE_COUNT_THRESHOLD
from pricestrata.session import ScratchTables
from pricestrata.store.footers import few_files, read_footer_schema
from pricestrata.workers import Batches, map_batches

# Files from the same Spark write have the same write ID in their names and share a schema.
_WRITE_ID = r"^.*/part-\d+-([0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})[^/]*$"
_GLOB_CHARACTERS = re.compile(r"([\\*?\[\]{}])")
_TEMPORAL_TYPES = (DateType, TimestampType, TimestampNTZType)


def read_drifted_folder(
    spark: SparkSession,
    folder: str,
    declared_ddl: str = "",
    file_column: str | None = None,
) -> DataFrame | None:
    """Recursively read the Parquet files in an existing folder as one table. Return None if there are none.

    Columns are matched by name and are null for files that lack them. Columns in ``declared_ddl`` are cast to their
    declared types, the rest to the narrowest common type. A declared column that is missing from every file is
    omitted so that validation can detect it. If set, ``file_column`` holds each row's source file path.
    """
    listing_df = spark.read.schema("unread int").parquet(
        folder, recursiveFileLookup=True, pathGlobFilter="*.parquet"
    )
    files = few_files(listing_df)
    paths_by_sample = (
        _sample_files_by_schema(spark, folder)
        if files is None
        else _sample_files_by_write(files)
    )
    paths_by_schema = defaultdict(list)
    for schema, paths in zip(
        run_concurrently(
            spark, partial(_read_file_schema, spark), list(paths_by_sample)
        ),
        paths_by_sample.values(),
    ):
        paths_by_schema[schema] += paths
    if not paths_by_schema:
        return None
    stored_types = defaultdict(set)
    for schema in paths_by_schema:
        for field in schema:
            stored_types[field.name].add(field.dataType)
    declared_types = (
        {field.name: field.dataType for field in StructType.fromDDL(declared_ddl)}
        if declared_ddl
        else {}
    )
    target_types = {
        name: declared_types.get(name) or common_type(types)
        for name, types in stored_types.items()
    }

    def read_schema_group(schema: StructType) -> DataFrame:
        df = spark.read.schema(schema).parquet(
            *paths_by_schema[schema], pathGlobFilter="*.parquet"
        )
        return _conform_to_schema(
            (
                df.withColumn(file_column, col("_metadata.file_path"))
                if file_column
                else df
            ),
            target_types,
        )

    return reduce(DataFrame.unionByName, map(read_schema_group, paths_by_schema))


def common_type(types: Iterable[DataType]) -> DataType:
    """Return the narrowest common type for ``types``, falling back to string."""
    first_type, *other_types = distinct_types = set(types)
    if not other_types:
        return first_type
    for type_family, widest_type in (
        (IntegralType, LongType()),
        (NumericType, DoubleType()),
        (_TEMPORAL_TYPES, TimestampType()),
    ):
        if all(isinstance(data_type, type_family) for data_type in distinct_types):
            return widest_type
    return StringType()


def _escape_glob(path: str) -> str:
    return _GLOB_CHARACTERS.sub(r"\\\1", path)


def _read_file_schema(spark: SparkSession, file: str) -> StructType:
    return (
        read_footer_schema(spark, file) or spark.read.parquet(_escape_glob(file)).schema
    )


def _sample_files_by_write(files: Iterable[str]) -> dict[str, list[str]]:
    """Map one sample file per write to glob patterns for all files from that write."""
    sample_by_write = {}
    paths_by_sample = defaultdict(list)
    for file in files:
        paths_by_sample[
            sample_by_write.setdefault(re.sub(_WRITE_ID, r"\1", file), file)
        ].append(_escape_glob(file))
    return paths_by_sample


def _sample_files_by_schema(spark: SparkSession, folder: str) -> dict[str, list[str]]:
    """Map one sample file per schema to glob patterns for all files with that schema, in a fixed number of jobs.

    Executors read one footer per write, or per file if the name has no Spark write ID. A folder whose files share a
    schema is covered by a single glob, so the collected result grows with the number of batches, not their size.
    """
    listing_df = spark.read.load(
        folder,
        format="binaryFile",
        recursiveFileLookup=True,
        pathGlobFilter="*.parquet",
    )
    files_df = listing_df.select(col("_metadata.file_path").alias("path"))
    files_df = files_df.withColumn("write", regexp_replace("path", _WRITE_ID, "$1"))
    files_df = files_df.withColumn("folder", regexp_replace("path", "/[^/]*$", ""))
    writes_df = files_df.groupBy("write").agg(F.min("path").alias("sample"))
    threshold = FILE_COUNT_THRESHOLD.of(spark)
    if len(writes_df.take(threshold + 1)) <= threshold:
        writes_df = writes_df.withColumn("shape", col("write"))
    else:
        writes_df = map_batches(
            writes_df, _with_schema_digest, "write string, sample string, shape string"
        )

    with ScratchTables(spark) as scratch:
        files_df = scratch.table(join_group_aggregates(files_df, writes_df, ["write"]))
        sample_by_schema = dict(
            files_df.groupBy("shape").agg(F.min("sample")).collect()
        )
        folders_df = files_df.groupBy("folder").agg(
            when(F.min("shape") == F.max("shape"), F.min("shape")).alias("only")
        )
        mixed_schema_df = join_group_aggregates(
            files_df, folders_df.filter(isnull("only")), ["folder"], "semi"
        )
        mixed_schema_df = mixed_schema_df.select("shape", "path", lit(""))
        single_schema_df = folders_df.dropna().select(
            "only", "folder", lit("/*.parquet")
        )
        paths_by_sample = defaultdict(list)
        for schema_id, path, glob_suffix in sorted(
            single_schema_df.union(mixed_schema_df).collect(), key=lambda row: row[1]
        ):
            paths_by_sample[unquote(sample_by_schema[schema_id])].append(
                _escape_glob(unquote(path)) + glob_suffix
            )
        return paths_by_sample


def _with_schema_digest(batches: Batches) -> Batches:
    """Append a ``shape`` column with a digest of each ``sample`` file's Parquet schema."""

    def hash_schema(uri: str) -> str:
        filesystem, path = FileSystem.from_uri(uri)
        schema = pq.read_metadata(path, filesystem=filesystem).schema
        columns = [
            (column.path, column.physical_type, column.logical_type.to_json())
            for column in schema
        ]
        return hashlib.sha256(repr(columns).encode()).hexdigest()

    for batch in batches:
        yield batch.append_column(
            "shape",
            pa.array(map(hash_schema, batch["sample"].to_pylist()), pa.string()),
        )


def _conform_to_schema(df: DataFrame, target_types: dict[str, DataType]) -> DataFrame:
    stored_types = {field.name: field.dataType for field in df.schema}
    casts = {
        name: target_type
        for name, target_type in target_types.items()
        if stored_types.get(name) != target_type
    }
    if not casts:
        return df
    return df.withColumns(
        {
            name: _cast_column(name, stored_types.get(name), target_type)
            for name, target_type in casts.items()
        }
    )


def _cast_column(
    name: str, stored_type: DataType | None, target_type: DataType
) -> Column:
    if stored_type is None:
        return lit(None).cast(target_type)
    column = col(quoted(name))
    if isinstance(target_type, DateType):
        return as_date(column, stored_type)
    if isinstance(target_type, TimestampType):
        return as_utc_timestamp(column.cast("string"))
    return column.try_cast(target_type)
