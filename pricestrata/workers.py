"""Helpers for running this library's Python functions inside Spark tasks."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator
from functools import cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pricestrata.session import new_work_folder
from pricestrata.store.folders import Folder

Batches = Iterator[pa.RecordBatch]


@cache
def ship_library(spark: SparkSession) -> None:
    """Ship this library to the Python workers once per session, so that executors do not need it installed."""
    package_dir = Path(__file__).parent
    if not package_dir.is_dir():
        return  # Imported from an archive that was already submitted with the job.
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.writestr(
                module_path.relative_to(package_dir.parent).as_posix(),
                module_path.read_bytes(),
            )
    zip_path = Folder(spark, f"{new_work_folder(spark, 'library')}.zip")
    zip_path.create(zip_buffer.getvalue())
    spark.sparkContext.addPyFile(zip_path.uri)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str | StructType
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow`` after making this library available on the workers."""
    ship_library(df.sparkSession)
    return df.mapInArrow(func, schema)
