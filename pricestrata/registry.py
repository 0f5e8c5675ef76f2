"""Dataset metadata for the lake: source, natural key, schema and data quality rules."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row

from pricestrata.errors import UnknownDataset
from pricestrata.reporting import log

MAX_DATASETS = 10_000
_IDENTIFIER_PATTERN = re.compile(r"[A-Za-z][A-Za-z0-9_]*")


@dataclass(frozen=True)
class ValueRange:
    """Inclusive range of valid values for a column. A violation is a warning unless ``is_error`` is set."""

    column: str
    low: float | None
    high: float | None
    is_error: bool = False


@dataclass(frozen=True)
class DatasetSpec:
    """Specification of one logical table in the lake.

    Attributes:
        source: the job that populates the dataset; None if the name is only reserved.
        stage: 1 for public statistics, 2 for retailer and crowdsourced data, 3 for derived data.
        columns: the declared columns as DDL, excluding metadata columns.
        natural_key: columns that identify an observation; empty if only the full row does.
        required: columns that every batch must have.
        critical: columns that should rarely be null.
        date_col: the observation date column.
        raw_table: the consolidated table containing the dataset's raw rows, in lakes that use such tables.
    """

    name: str
    source: str | None = None
    stage: int | None = None
    columns: str = ""
    natural_key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    critical: tuple[str, ...] = ()
    date_col: str | None = "date"
    ranges: tuple[ValueRange, ...] = ()
    raw_table: str | None = None

    @property
    def schema(self) -> str:
        """DDL schema consisting of ``fetched_at`` and the declared columns."""
        return ", ".join(filter(None, ["fetched_at timestamp", self.columns]))

    @property
    def keyed(self) -> bool:
        return bool(self.natural_key)

    @property
    def sort_order(self) -> tuple[str, ...]:
        """Sort columns for stored files, so that filters on these columns can skip row groups."""
        return tuple(filter(None, dict.fromkeys([*self.natural_key, self.date_col])))

    @property
    def has_rules(self) -> bool:
        return bool(self.required or self.critical or self.ranges)


class Registry:
    """Registry of a lake's datasets. Names are used for folders and views, so they must be unique identifiers."""

    def __init__(self, specs: Iterable[DatasetSpec]):
        specs = list(specs)
        name_counts = Counter(spec.name.lower() for spec in specs)
        invalid_names = [
            spec.name
            for spec in specs
            if name_counts[spec.name.lower()] > 1
            or not _IDENTIFIER_PATTERN.fullmatch(spec.name)
        ]
        if invalid_names:
            raise ValueError(
                f"These datasets cannot have a folder of their own: {', '.join(invalid_names)}"
            )
        self._specs = {spec.name: spec for spec in specs}

    @classmethod
    def from_table(
        cls, registry_df: DataFrame, defaults: Iterable[DatasetSpec] = ()
    ) -> Registry:
        """Load a registry from a table. Declared columns come from the spec of the same name in ``defaults``."""
        rows = registry_df.take(MAX_DATASETS + 1)
        if len(rows) > MAX_DATASETS:
            raise ValueError(f"A registry holds at most {MAX_DATASETS:,} datasets.")
        default_columns = {spec.name: spec.columns for spec in defaults}
        return cls(
            _parse_dataset_spec(row, default_columns.get(row.dataset, ""))
            for row in rows
        )

    def __iter__(self) -> Iterator[DatasetSpec]:
        return iter(self._specs.values())

    def __len__(self) -> int:
        return len(self._specs)

    def __contains__(self, name: str) -> bool:
        return name in self._specs

    def __getitem__(self, name: str) -> DatasetSpec:
        if name not in self._specs:
            raise UnknownDataset(name, self._specs)
        return self._specs[name]

    @property
    def names(self) -> list[str]:
        return list(self._specs)

    def pick(self, names: Iterable[str] | None = None) -> list[DatasetSpec]:
        """Return the specs for ``names``, or all specs if None. Raise ``UnknownDataset`` for an unknown name."""
        return (
            list(self)
            if names is None
            else [self[name] for name in dict.fromkeys(names)]
        )

    def select_sources(
        self,
        stage: int | None = None,
        only: Collection[str] = (),
        skip: Collection[str] = (),
    ) -> list[DatasetSpec]:
        """Return the specs for the selected sources, ordered by stage. Log a warning for unknown sources."""
        specs_with_source = [spec for spec in self if spec.source is not None]
        if unknown_sources := {*only, *skip} - {
            spec.source for spec in specs_with_source
        }:
            log.warning("Unknown sources: %s", ", ".join(sorted(unknown_sources)))
        selected_specs = (
            spec
            for spec in specs_with_source
            if stage in (None, spec.stage)
            and (not only or spec.source in only)
            and spec.source not in skip
        )
        return sorted(selected_specs, key=lambda spec: spec.stage or 0)


def _parse_dataset_spec(row: Row, columns: str) -> DatasetSpec:
    def distinct_non_null(names: list[str | None]) -> tuple[str, ...]:
        return tuple(name for name in dict.fromkeys(names) if name is not None)

    ranges = (
        (ValueRange(row.range_col, row.range_min, row.range_max, row.range_is_error),)
        if row.range_col
        else ()
    )
    return DatasetSpec(
        name=row.dataset,
        source=row.source,
        stage=row.stage,
        columns=columns,
        natural_key=distinct_non_null(row.natural_key),
        required=distinct_non_null(row.required),
        critical=distinct_non_null(row.critical),
        date_col=row.date_col,
        ranges=ranges,
        raw_table=row.raw_table,
    )
