"""Parquet tables that support overwrites and upserts with snapshot isolation for readers.

Directory layout of a table::

    version=<id>/part=<n>/*.parquet       immutable data files
    _manifests/0000000007.json            lists the version folders that make up a snapshot

A table consists of a base layer and a few *patches*, each holding the rows inserted, updated or deleted by one change,
so write cost is proportional to the change. Patches are merged on read until a full compaction writes a new base.
"""

from __future__ import annotations

import datetime as dt
import math
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, desc, isnull, lit, struct, when
from pyspark.sql.types import BooleanType, StructField, StructType

from pricestrata.functions import quoted
from pricestrata.operators.dedup import keep_first
from pricestrata.operators.joins import join_group_aggregates
from pricestrata.operators.skew import KeyRangePartitioner
from pricestrata.reporting import create_empty_df
from pricestrata.store.folders import Folder, ManifestLog
from pricestrata.store.footers import count_parquet_rows
from pricestrata.store.layout import (
    COMPRESSION,
    SINGLE_PARTITION_LAYOUT,
    PARTITION_COLUMN,
    period_layout,
    partition_id_column,
    get_period_id,
    assign_partitions_and_sort,
)

TOMBSTONE_COLUMN = "_withdrawn"
# The most recent patches are compacted once the patch count exceeds this limit.
MAX_PATCHES = 8
# Above this ratio of patch rows to base rows, merge the layers by sorting them together instead of joining.
MAX_PATCH_RATIO = 0.25


class Layer(NamedTuple):
    """A base or patch layer: its path relative to the table folder, its partition IDs and its row count."""

    path: str
    parts: list[int]
    rows: int

    def rows_in(self, partition_ids: Collection[int] | None) -> int:
        """Estimate the row count of the given partitions, assuming all partitions are the same size."""
        return (
            self.rows
            if partition_ids is None
            else self.rows
            * len({*self.parts} & {*partition_ids})
            // max(1, len(self.parts))
        )


@dataclass(frozen=True)
class Snapshot:
    """An immutable view of a table as of one manifest. Commits based on a stale snapshot are rejected.

    Attributes:
        won_by: the precedence columns, if any, by which the rows of every patch outrank the rows they replace.
    """

    table: SnapshotTable
    number: int
    schema: StructType
    layout: str
    layers: tuple[Layer, ...]
    key: tuple[str, ...] = ()
    built_from: Mapping[str, Any] | None = None
    won_by: tuple[str, ...] = ()

    def read(self, partition_ids: Collection[int] | None = None) -> DataFrame:
        """Read the given partitions (all by default) with patches applied."""
        base, *patches = self.layers
        base_df = self._scan(base, partition_ids).drop(TOMBSTONE_COLUMN)
        if not patches:
            return base_df
        patch_row_count = sum(patch.rows for patch in patches)
        estimated_rows = sum(layer.rows_in(partition_ids) for layer in self.layers)
        has_large_patches = patch_row_count > MAX_PATCH_RATIO * base.rows
        if has_large_patches and (
            partitioner := KeyRangePartitioner.plan(
                base_df, self.key, estimated_rows, repeats=False, by_series=True
            )
        ):
            latest_patch = F.max("_patch").over(
                Window.partitionBy(*map(quoted, self.key), PARTITION_COLUMN)
            )
            layers_df = self._stacked(self.layers, partition_ids).withColumn(
                PARTITION_COLUMN, partition_id_column(self.layout)
            )
            versions_df = partitioner.apply(
                layers_df,
                lambda df: df.withColumn("_newest", latest_patch),
                [PARTITION_COLUMN],
            ).drop(PARTITION_COLUMN)
            return versions_df.filter(
                f"_patch = _newest AND {TOMBSTONE_COLUMN} IS NULL"
            ).drop("_patch", "_newest", TOMBSTONE_COLUMN)
        changes_df = self._newest(patches, partition_ids)
        unchanged_df = join_group_aggregates(
            base_df, changes_df.select(*map(quoted, self.key)), self.key, "anti"
        )
        return unchanged_df.union(
            changes_df.filter(isnull(TOMBSTONE_COLUMN)).drop(TOMBSTONE_COLUMN)
        )

    def read_rivals(
        self, partition_ids: Collection[int], precedence_cols: Sequence[str]
    ) -> DataFrame:
        """Read the rows in the given partitions that incoming rows must outrank by ``precedence_cols``.

        Rows superseded under the same precedence columns can never rank first, so they are left in to avoid a shuffle.
        """
        if self.won_by and self.won_by == tuple(precedence_cols):
            return self._stacked(self.layers, partition_ids).drop(
                "_patch", TOMBSTONE_COLUMN
            )
        return self.read(partition_ids)

    def read_dates(
        self, date_col: str, start: dt.date | None, end: dt.date | None
    ) -> DataFrame:
        """Read a date range, pruning partitions if the layout allows it. May include rows outside the range."""
        months = next(
            (
                months
                for months in range(1, 13)
                if period_layout(date_col, months) == self.layout
            ),
            None,
        )
        if months is None:
            return self.read()
        first_period = get_period_id(start, months) if start else -math.inf
        last_period = get_period_id(end, months) if end else math.inf
        return self.read(
            {
                partition_id
                for layer in self.layers
                for partition_id in layer.parts
                if first_period <= partition_id <= last_period
            }
        )

    def count(self) -> int:
        return self.read().count() if self.layers[1:] else self.layers[0].rows

    def patch(
        self,
        df: DataFrame,
        key: Sequence[str],
        built_from: Mapping[str, Any] | None = None,
        gather: bool = True,
        won_by: tuple[str, ...] = (),
    ) -> None:
        """Upsert ``df``, which must have one row per key. Empty input leaves the table's layers unchanged."""
        new_fields = (
            field
            for field in df.schema
            if field.name not in (*self.schema.names, TOMBSTONE_COLUMN)
        )
        layer = self.table.write_layer(df, self.layout, key, gather)
        updated = replace(self, built_from=built_from)
        if layer.rows:
            schema = StructType([*self.schema, *new_fields])
            updated = replace(
                updated,
                won_by=won_by if won_by == self.won_by or len(self.layers) == 1 else (),
            )
            updated = replace(
                updated, schema=schema, key=tuple(key), layers=(*self.layers, layer)
            )._merged()
        if updated != self:
            updated.commit()

    def commit(self) -> None:
        """Commit this snapshot as the table's next manifest."""
        fields = {
            name: getattr(self, name)
            for name in ("layout", "layers", "key", "built_from", "won_by")
        }
        self.table.manifests.add(
            {"schema": self.schema.jsonValue(), **fields}, {"number": self.number}
        )

    def _merged(self) -> Snapshot:
        """Compact excess layers, stopping at one larger than all newer ones combined to limit write amplification."""
        if len(self.layers) <= 1 + MAX_PATCHES:
            return self
        start = len(self.layers) - 2
        while (
            start
            and sum(layer.rows for layer in self.layers[start:])
            >= self.layers[start - 1].rows
        ):
            start -= 1
        merged_df = self._newest(self.layers[start:], None) if start else self.read()
        merged_layer = self.table.write_layer(
            merged_df, self.layout, self.key, gather=True
        )
        return replace(self, layers=(*self.layers[:start], merged_layer))

    def _newest(
        self, patches: Sequence[Layer], partition_ids: Collection[int] | None
    ) -> DataFrame:
        if len(patches) == 1:
            return self._scan(patches[0], partition_ids)
        patches_df = self._stacked(patches, partition_ids)
        deduplicate = partial(keep_first, key=self.key, order=[desc("_patch")])
        partitioner = KeyRangePartitioner.plan(
            patches_df,
            self.key,
            sum(patch.rows_in(partition_ids) for patch in patches),
            repeats=False,
        )
        return (
            partitioner.apply(patches_df, deduplicate)
            if partitioner
            else deduplicate(patches_df)
        ).drop("_patch")

    def _stacked(
        self, layers: Sequence[Layer], partition_ids: Collection[int] | None
    ) -> DataFrame:
        layer_dfs = (
            self._scan(layer, partition_ids).withColumn("_patch", lit(index))
            for index, layer in enumerate(layers)
        )
        return reduce(DataFrame.union, layer_dfs)

    def _scan(self, layer: Layer, partition_ids: Collection[int] | None) -> DataFrame:
        spark = self.table.spark
        schema = StructType(
            [*self.schema, StructField(TOMBSTONE_COLUMN, BooleanType())]
        )
        selected_ids = [
            partition_id
            for partition_id in layer.parts
            if partition_ids is None or partition_id in partition_ids
        ]
        paths = [
            (self.table.locate(layer.path) / f"part={partition_id}").path
            for partition_id in selected_ids
        ]
        return (
            spark.read.schema(schema).parquet(*paths)
            if paths
            else create_empty_df(spark, schema.toNullable())
        )


class SnapshotTable:
    """A Parquet table with atomic commits, so readers never see a partial write."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.manifests = ManifestLog(self.folder / "_manifests")

    def current(self) -> Snapshot | None:
        """Return the latest snapshot, or None if the table has never been written."""
        if not (manifest := self.manifests.latest()):
            return None
        schema = StructType.fromJson(manifest["schema"])
        layers = tuple(map(Layer._make, manifest["layers"]))
        key = tuple(manifest["key"])
        won_by = tuple(manifest.get("won_by", ()))
        return Snapshot(
            self,
            manifest["number"],
            schema,
            manifest["layout"],
            layers,
            key,
            manifest["built_from"],
            won_by,
        )

    def read(self, partition_ids: Collection[int] | None = None) -> DataFrame | None:
        """Read the given partitions (all by default) of the latest snapshot, or return None if there is none."""
        snapshot = self.current()
        return snapshot and snapshot.read(partition_ids)

    def replace(
        self,
        df: DataFrame,
        layout: str = SINGLE_PARTITION_LAYOUT,
        order: Sequence[str] = (),
        built_from: Mapping[str, Any] | None = None,
    ) -> DataFrame:
        """Overwrite the table with ``df``, sorted by ``order`` within each file, and return the written rows.

        ``layout`` must depend only on key columns, so that all versions of a row land in the same partition.
        """
        self.adopt(self.write_layer(df, layout, order), df.schema, layout, built_from)
        return self.read()

    def amend(
        self,
        df: DataFrame,
        key: Sequence[str],
        layout: str,
        select_outdated: Callable[[Snapshot], DataFrame],
    ) -> None:
        """Replace the rows returned by ``select_outdated`` with ``df``, which must have one row per key.

        Only inserts, updates and tombstones are written. ``layout`` applies only when the table is created.
        """
        if snapshot := self.current():
            snapshot.patch(_compute_changes(select_outdated(snapshot), df, key), key)
        else:
            self.replace(df, layout, key)

    def adopt(
        self,
        base: Layer,
        schema: StructType,
        layout: str,
        built_from: Mapping[str, Any] | None,
    ) -> None:
        """Commit a fully written layer as the table's entire contents."""
        manifest, schema = self.manifests.latest(), StructType(
            [field for field in schema if field.name != PARTITION_COLUMN]
        )
        Snapshot(
            self,
            manifest["number"] if manifest else 0,
            schema,
            layout,
            (base,),
            built_from=built_from,
        ).commit()

    def write_layer(
        self, df: DataFrame, layout: str, order: Sequence[str], gather: bool = False
    ) -> Layer:
        """Write a new version folder, which stays invisible to readers until committed.

        Every task writes one file per partition. Set ``gather`` to shuffle by partition first and avoid small files.
        """
        version = _new_version()
        _write_partitions(df, self.folder / version, [], layout, order, gather)
        return self.measure_layer(version)

    def measure_layer(self, path: str) -> Layer:
        folder = self.locate(path)
        partition_ids = [
            int(partition.partition_value) for partition in folder.glob("part=*")
        ]
        return Layer(
            path,
            partition_ids,
            count_parquet_rows(self.spark, folder.path) if partition_ids else 0,
        )

    def locate(self, path: str) -> Folder:
        """Resolve a layer's folder. Tables written in the same job share a version folder in their parent folder."""
        return (
            self.folder.parent / path.removeprefix("../")
            if path.startswith("../")
            else self.folder / path
        )

    def superseded(self) -> list[str]:
        """List the version folders that the current snapshot does not reference, for a retention job to expire.

        They may still have active readers or writers, so only delete folders older than every running job.
        """
        snapshot = self.current()
        referenced_paths = (
            {layer.path for layer in snapshot.layers} if snapshot else set()
        )
        table_versions = {
            version.name: version for version in self.folder.glob("version=*")
        }
        shared_folders = self.folder.parent.glob(f"version=*/{self.folder.name}")
        shared_versions = {
            f"../{version.parent.name}/{version.name}": version
            for version in shared_folders
        }
        return [
            version.path
            for path, version in (table_versions | shared_versions).items()
            if path not in referenced_paths
        ]


class CuratedLayer:
    """One snapshot table per dataset, stored under ``<root>/dataset=<name>``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Folder(spark, root)

    def table(self, dataset: str) -> SnapshotTable:
        return SnapshotTable(self.spark, self.root.partition("dataset", dataset).path)

    def datasets(self) -> list[str]:
        """List the datasets that have a snapshot."""
        return sorted(
            {
                manifest.parent.parent.partition_value
                for manifest in self.root.glob("dataset=*/_manifests/*.json")
            }
        )

    def read(self, dataset: str) -> DataFrame | None:
        """Read a dataset's snapshot without the internal ``arrival`` column, or return None if it has none."""
        df = self.table(dataset).read()
        return None if df is None else df.drop("arrival")

    def read_together(self, datasets: Sequence[str]) -> DataFrame:
        """Union the snapshots of one or more datasets with the same schema, adding a ``dataset`` column."""
        return reduce(
            DataFrame.union,
            (
                self.read(name).select(lit(name).alias("dataset"), "*")
                for name in datasets
            ),
        )

    def replace(
        self,
        df: DataFrame,
        layout: str = SINGLE_PARTITION_LAYOUT,
        order: Sequence[str] = (),
        built_from: Mapping[str, Any] | None = None,
        gather: bool = True,
    ) -> dict[str, int]:
        """Overwrite every dataset named in the ``dataset`` column in a single job and return their row counts."""
        version = self.root / _new_version()
        _write_partitions(df, version, ["dataset"], layout, order, gather)
        schema = StructType([field for field in df.schema if field.name != "dataset"])
        row_counts = {}
        for folder in version.glob("dataset=*"):
            table = self.table(folder.partition_value)
            base = table.measure_layer(f"../{version.name}/{folder.name}")
            table.adopt(base, schema, layout, built_from)
            row_counts[folder.partition_value] = base.rows
        return row_counts


def _new_version() -> str:
    return f"version=v{uuid.uuid4().hex}"


def _compute_changes(
    old_df: DataFrame, new_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    key = list(map(quoted, key))
    row_struct = struct(*map(quoted, new_df.columns))
    combined_df = old_df.select(*key, row_struct.alias("_old")).unionByName(
        new_df.select(*key, row_struct.alias("_new")), True
    )
    diff_df = (
        combined_df.groupBy(*key)
        .agg(F.max("_old").alias("_old"), F.max("_new").alias("_new"))
        .filter("NOT _old <=> _new")
    )
    changes_df = diff_df.select(
        coalesce("_new", "_old").alias("row"),
        when(isnull("_new"), True).alias(TOMBSTONE_COLUMN),
    )
    return changes_df.select("row.*", TOMBSTONE_COLUMN)


def _write_partitions(
    df: DataFrame,
    folder: Folder,
    outer_partition_cols: list[str],
    layout: str,
    order: Sequence[str],
    gather: bool,
) -> None:
    partitioned_df = assign_partitions_and_sort(
        df, outer_partition_cols, layout, order, gather
    )
    partitioned_df.write.parquet(
        folder.path,
        partitionBy=[*outer_partition_cols, "part"],
        compression=COMPRESSION,
    )
