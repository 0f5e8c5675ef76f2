"""Test helpers for building small inputs, running the SQL definitions, and comparing results."""

from __future__ import annotations

import datetime as dt
import json
import math
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pricestrata.sources.tables import SCHEMAS

NAN, INF = math.nan, math.inf


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def utc_timestamp(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.UTC)


FETCHED_AT = utc_timestamp("2026-08-31 05:00")


def make_arrow_table(schema: str, rows: Iterable[Mapping | Sequence]) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        (
            row
            if isinstance(row, Mapping)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_dataframe(
    spark: SparkSession, schema: str, rows: Iterable[Mapping | Sequence]
) -> DataFrame:
    """Build a DataFrame. The schema is either a DDL string or the name of an input table."""
    schema = SCHEMAS.get(schema, schema)
    return spark.createDataFrame(
        make_arrow_table(schema, rows), StructType.fromDDL(schema)
    )


def write_tables(output_dir: Path, **tables: Iterable[Mapping | Sequence]) -> str:
    """Write the given rows to a data directory as Parquet. All other declared tables are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def make_page_rows(
    feed: str, *bodies: Any, first_id: int = 1, **columns: Any
) -> list[dict]:
    """Build the landed page rows for one run. Bodies other than strings and None are serialized as JSON."""
    metadata = {
        "feed": feed,
        "mode": "backfill",
        "fetched_at": FETCHED_AT,
        "request": "all",
        **columns,
    }
    serialized_bodies = [
        body if body is None or isinstance(body, str) else json.dumps(body)
        for body in bodies
    ]
    return [
        {"page_id": page_id, "body": body, **metadata}
        for page_id, body in enumerate(serialized_bodies, first_id)
    ]


def make_line_rows(feed: str, *lines: str, **columns: Any) -> list[dict]:
    """Build the landed line rows for one file."""
    metadata = {
        "file_id": 1,
        "feed": feed,
        "mode": "backfill",
        "fetched_at": FETCHED_AT,
        "file_name": "a.csv",
        **columns,
    }
    return [
        {"line_no": line_no, "line": line, **metadata}
        for line_no, line in enumerate(lines, 1)
    ]


def make_grocery_page(
    page_id: int, feed: str, term: str, *products: tuple, **columns: Any
) -> dict:
    """Build a landed search page from (barcode, regular price, promotion price) tuples."""
    listings = [
        {
            "upc": upc,
            "description": "Milk",
            "items": [{"price": {"regular": regular, "promo": promo}}],
        }
        for upc, regular, promo in products
    ]
    page = {
        "page_id": page_id,
        "feed": feed,
        "fetched_at": FETCHED_AT,
        "store_id": "s",
        "term": term,
    }
    return page | {"products": listings} | columns


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the rows as a sorted list of tuples, with nulls first."""
    if isinstance(result, DataFrame):
        result = (result.select(*columns) if columns else result).toArrow()
    return sorted(
        zip(*(column.to_pylist() for column in result.columns)), key=_sort_key
    )


def run_sql(data_dir: str | Path, statement: str) -> pa.Table:
    """Run DuckDB SQL against the Parquet tables in a data directory."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        return connection.sql(statement).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point error."""
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema.types} != {expected.schema.types}"
    assert_same_rows(collect_sorted_rows(actual), collect_sorted_rows(expected))


def assert_same_rows(actual: Sequence[tuple], expected: Sequence[tuple]) -> None:
    for found, wanted in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        rows_match = len(found) == len(wanted) and all(
            map(_values_equal, found, wanted)
        )
        assert (
            rows_match
        ), f"{found} != {wanted} ({len(actual)} rows found, {len(expected)} expected)"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows found, {len(expected)} expected"


def get_physical_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


@contextmanager
def counted_jobs(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the IDs of the Spark jobs run inside the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    job_ids = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids += sc.statusTracker().getJobIdsForGroup(job_group)


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return an equivalent DataFrame and an accumulator incremented each time one of its rows is computed."""
    read_counter = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            read_counter.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), read_counter


def _sort_key(row: tuple) -> list[tuple]:
    def value_sort_key(value: Any) -> tuple:
        if isinstance(value, float):
            return (2, 0) if math.isnan(value) else (1, float(f"{value:.7g}"))
        return (0, 0) if value is None else (1, value)

    return [value_sort_key(value) for value in row]


def _values_equal(found: Any, wanted: Any) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(found) and math.isnan(wanted)
        )
    return found == wanted
