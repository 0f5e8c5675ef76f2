"""Operational notices and run summaries for landing and ingestion, stored as tables since their size is unbounded."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, count_distinct, inline, lit, struct
from pyspark.sql.types import StructType

from pricestrata.functions import ColumnOrName, as_column
from pricestrata.operators.joins import join_group_aggregates
from pricestrata.operators.skew import coalesce_if_small
from pricestrata.reporting import create_empty_df, log
from pricestrata.store.folders import Folder
from pricestrata.store.footers import count_parquet_rows

NOTICES_SCHEMA = "kind string, feed string, fetched_at timestamp, file_id bigint, line_no bigint, name string, detail string"
SUMMARIES_SCHEMA = "dataset string, fetched_at timestamp, measure string, value bigint"

MEASURES = {"distinct": count_distinct, "min": F.min, "max": F.max}


def notices(df: DataFrame, kind: str | Column, **overrides: ColumnOrName) -> DataFrame:
    """Build one notice per row, filling each ``NOTICES_SCHEMA`` column from ``overrides``, then ``df``, then null."""
    columns: Mapping[str, ColumnOrName] = (
        {name: name for name in df.columns} | overrides | {"kind": lit(kind)}
    )
    schema = StructType.fromDDL(NOTICES_SCHEMA)
    return df.select(
        *(
            as_column(columns.get(field.name, lit(None)))
            .cast(field.dataType)
            .alias(field.name)
            for field in schema
        )
    )


class RunLog:
    """Read and write the ``<root>/notices`` and ``<root>/summaries`` tables."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Folder(spark, root)

    def add_notices(self, origin: str, notices_df: DataFrame) -> None:
        """Append the notices not already stored for the pipeline step ``origin``, and log their count and path."""
        folder = (self.root / "notices").partition("origin", origin)
        existing_count = (
            count_parquet_rows(self.spark, folder.path) if folder.exists() else 0
        )
        if existing_count:
            notices_df = join_group_aggregates(
                notices_df,
                self._read(folder, NOTICES_SCHEMA),
                notices_df.columns,
                "anti",
            )
        notices_df.write.parquet(folder.path, mode="append")
        if added_count := count_parquet_rows(self.spark, folder.path) - existing_count:
            log.warning("%s: %d new notices in %s", origin, added_count, folder.path)

    def notices(self) -> DataFrame:
        return self._read(self.root / "notices", NOTICES_SCHEMA)

    def summarise(self, df: DataFrame, measures: Sequence[str]) -> None:
        """Replace the summary of each ``dataset`` and ``run``: its rows, and measures such as 'distinct:market'."""
        aggregates = {"rows": count("*")}
        for measure in measures:
            agg_name, _, column = measure.partition(":")
            aggregates[measure] = MEASURES[agg_name](column).cast("bigint")
        measure_structs = array(
            *(
                struct(lit(name).alias("measure"), expr.alias("value"))
                for name, expr in aggregates.items()
            )
        )
        summary_df = (
            coalesce_if_small(df)
            .groupBy("dataset", "run", "fetched_at")
            .agg(inline(measure_structs))
        )
        writer = summary_df.write.option("partitionOverwriteMode", "dynamic")
        writer.parquet(
            (self.root / "summaries").path,
            mode="overwrite",
            partitionBy=["dataset", "run"],
        )

    def summaries(self) -> DataFrame:
        return self._read(self.root / "summaries", SUMMARIES_SCHEMA)

    def _read(self, folder: Folder, schema: str) -> DataFrame:
        if not folder.exists():
            return create_empty_df(self.spark, schema)
        return (
            self.spark.read.schema(schema)
            .parquet(folder.path)
            .select(*StructType.fromDDL(schema).names)
        )
