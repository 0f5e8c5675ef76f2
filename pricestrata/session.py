"""Spark session settings and the shared folder that jobs use for intermediate tables."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import cache

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default encoding, this one has statistics, so filters on fetch time skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Iterative and incremental jobs repeat query plans whose generated code would overflow the default cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression takes several calls into the JVM.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, which affect performance but not results."""
    builder = SparkSession.builder.appName("pricestrata").config(
        map={**SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


@contextmanager
def under_settings(rows: DataFrame, settings: Mapping[str, str]) -> Iterator[DataFrame]:
    """Yield ``rows`` in a cloned session with ``settings`` applied, leaving the caller's other jobs unaffected."""
    spark = rows.sparkSession
    view_name = f"rows_{uuid.uuid4().hex}"
    isolated_session = spark.newSession()
    for key, value in {
        **spark.conf.getAll,
        **settings,
    }.items() - isolated_session.conf.getAll.items():
        isolated_session.conf.set(key, value)
    rows.createGlobalTempView(view_name)
    try:
        yield isolated_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, named by ``spark.checkpoint.dir``.

    Only a session that runs in one process may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    return _local_temp_folder()


@cache
def _local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="pricestrata-")


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/pricestrata/{spark.sparkContext.applicationId}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Write ``rows`` to the shared folder and read them back, so they are computed only once.

    This truncates the lineage, survives executor loss and gives the optimiser accurate size statistics.
    """
    return _write_and_read(rows, new_work_folder(rows.sparkSession, prefix))


@contextmanager
def kept_on_disk(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` to executor disks for the duration of a ``with`` block.

    This uses far less CPU than writing a table, but partitions on a lost executor must be recomputed.
    """
    try:
        yield rows.persist(StorageLevel.DISK_ONLY)
    finally:
        rows.unpersist(blocking=True)


class ScratchTables:
    """Context manager for intermediate tables that are deleted on exit."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = new_work_folder(spark, "scratch")

    def __enter__(self) -> ScratchTables:
        return self

    def __exit__(self, *error: object) -> None:
        path = getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")(self._folder)
        path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)

    def table(self, rows: DataFrame) -> DataFrame:
        """Like :func:`materialize`, but the result is only readable inside the ``with`` block."""
        return _write_and_read(rows, f"{self._folder}/{uuid.uuid4().hex}")


def _write_and_read(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
