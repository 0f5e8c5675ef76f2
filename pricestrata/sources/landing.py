"""Read a fetcher's landing folder, either as ``fetched_files`` rows or line by line."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    spark_partition_id,
    struct,
    substring_index,
    url_decode,
)

from pricestrata.functions.text import decode_text
from pricestrata.operators.joins import lookup_join
from pricestrata.session import materialize

STORE_FIELDS = ("store_id", "store_name", "zip_code")


@dataclass(frozen=True)
class Run:
    """Metadata for a single fetch of a feed. File IDs are assigned in path order, starting at ``first_id``."""

    feed: str
    fetched_at: dt.datetime
    mode: str = "incremental"
    first_id: int = 1

    def columns(self) -> list[Column]:
        return [
            lit(getattr(self, name)).alias(name)
            for name in ("feed", "mode", "fetched_at")
        ]


def list_files(
    spark: SparkSession,
    folder: str,
    run: Run,
    store: Sequence[str | None] | None = None,
) -> DataFrame:
    """Return one ``fetched_files`` row per file. ``request`` is the file name without its '.json' suffix."""
    files_df = spark.read.load(folder, format="binaryFile", recursiveFileLookup=True)
    files_df = files_df.select(col("_metadata.file_path").alias("path"), "content")
    store_fields = (
        lit(value).cast("string").alias(name)
        for name, value in zip(STORE_FIELDS, store or [None] * 3)
    )
    return lookup_join(files_df, _numbered_files(spark, folder, run), ["path"]).select(
        col("number").alias("file_id"),
        *run.columns(),
        _file_name().alias("file_name"),
        regexp_replace(_file_name(), r"\.json\z", "").alias("request"),
        struct(*store_fields).alias("store"),
        "content",
    )


def land_lines(
    spark: SparkSession, folder: str, run: Run, encoding: str = "UTF-8"
) -> DataFrame:
    """Return one row per line of each '.csv' and '.txt' file.

    ``encoding`` must be UTF-8 or a single-byte encoding; invalid bytes are replaced. Large files are read in
    parallel blocks. Lines are numbered within each block and then offset by the line count of the preceding
    blocks, so no file has to be processed by a single task.
    """
    lines_df = spark.read.text(
        folder, recursiveFileLookup=True, pathGlobFilter="*.{csv,txt}"
    ).select(
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("counter"),
        decode_text("value", encoding).alias("line"),
    )
    # Materialize so that the nondeterministic counter values are the same in both passes.
    lines_df = materialize(lines_df, "lines")
    blocks_df = lines_df.groupBy("path", "block").agg(
        F.min("counter").alias("first_counter"), count("*").alias("lines")
    )
    cumulative_lines = F.sum("lines").over(Window.partitionBy("path").orderBy("block"))
    offsets_df = blocks_df.withColumn("lines_before", cumulative_lines - col("lines"))
    offsets_df = materialize(
        offsets_df.join(_numbered_files(spark, folder, run), "path"), "blocks"
    )
    return lookup_join(lines_df, offsets_df, ["path", "block"]).select(
        col("number").alias("file_id"),
        (col("lines_before") + col("counter") - col("first_counter") + 1).alias(
            "line_no"
        ),
        *run.columns(),
        _file_name().alias("file_name"),
        "line",
    )


def _numbered_files(spark: SparkSession, folder: str, run: Run) -> DataFrame:
    """Assign sequential file IDs in path order, without opening the files. Range partitions are numbered in parallel."""
    listing_df = spark.read.load(folder, format="binaryFile", recursiveFileLookup=True)
    files_df = listing_df.select(
        col("_metadata.file_path").alias("path")
    ).repartitionByRange("path")
    files_df = materialize(files_df.withColumn("range", spark_partition_id()), "paths")
    partition_sizes = dict(files_df.groupBy("range").count().collect())
    offsets = list(
        accumulate(
            (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
            initial=run.first_id - 1,
        )
    )
    row_number = F.row_number().over(Window.partitionBy("range").orderBy("path"))
    return files_df.select(
        "path", (get(lit(offsets), "range").cast("bigint") + row_number).alias("number")
    )


def _file_name() -> Column:
    return url_decode(replace(substring_index("path", "/", -1), lit("+"), lit("%2B")))
