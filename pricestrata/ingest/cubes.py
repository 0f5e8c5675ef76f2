"""Ingest statistical cubes, whose values are identified by their index in each dimension rather than by labels.

Code lists are built once per page. Each value's codes are then looked up by index, avoiding a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    array_size,
    arrays_zip,
    coalesce,
    col,
    concat,
    explode_outer,
    floor,
    from_json,
    get,
    get_json_object,
    isnull,
    lit,
    map_entries,
    posexplode_outer,
    sort_array,
    split,
    struct,
    transform,
    transform_values,
    try_divide,
    try_element_at,
    try_mod,
    try_multiply,
    when,
)

from pricestrata.functions.dates import parse_month
from pricestrata.functions.numbers import parse_number
from pricestrata.functions.text import qualified_id
from pricestrata.ingest.feed import Feed, distinct, keep_recent_days, filter_by_feeds
from pricestrata.sources.json_pages import with_document
from pricestrata.sources.records import arrival, project_valid_rows, passthrough_columns

RECENT_DAYS = 720
PAGE_COLUMNS = ("page_id", "mode", "fetched_at")

JSON_STAT_SCHEMA = """struct<
    id array<string>,
    size array<bigint>,
    dimension map<string, struct<category struct<index map<string, bigint>>>>,
    value string
>"""
JSON_STAT_DIMENSIONS = ("geo", "coicop", "unit", "time")

SDMX_JSON_SCHEMA = """struct<data struct<
    dataSets array<struct<series map<string, struct<observations map<string, string>>>>>,
    structures array<struct<dimensions struct<
        series array<struct<id string, values array<struct<id string, value string>>>>,
        observation array<struct<values array<struct<value string>>>>
    >>>
>>"""
SDMX_DIMENSIONS = ("country", "indicator", "data_transformation", "frequency")


def _array_product(sizes: Column) -> Column:
    return aggregate(
        sizes, lit(1).cast("bigint"), lambda acc, size: try_multiply(acc, size)
    )


def _cube_axis(name: str) -> Column:
    """Return a JSON-stat dimension's stride, length, positions and codes, ordered by position."""
    sizes = col("document.size")
    dimension_position = array_position("document.id", name).cast("int")
    entries = map_entries(
        try_element_at("document.dimension", lit(name))["category"]["index"]
    )
    sorted_entries = sort_array(
        arrays_zip(entries["value"].alias("position"), entries["key"].alias("code"))
    )
    return struct(
        _array_product(F.slice(sizes, dimension_position + 1, array_size(sizes))).alias(
            "stride"
        ),
        get(sizes, dimension_position - 1).alias("length"),
        sorted_entries["position"].alias("positions"),
        sorted_entries["code"].alias("codes"),
    )


def _cube_cells() -> Column:
    """Parse ``value`` into (key, value) entries. Dense cubes use an array, so keys are null and implied by position."""
    value = col("document.value")
    empty_keys = array().cast("array<string>")
    dense_entries = arrays_zip(
        empty_keys.alias("key"), from_json(value, "array<string>").alias("value")
    )
    return when(value.startswith("["), dense_entries).otherwise(
        map_entries(from_json(value, "map<string, string>"))
    )


def _cube_code(axis: Column, cell_index: Column) -> Column:
    """Look up a cell's code on one axis, falling back to a linear search only if the positions have gaps."""
    position = try_mod(floor(try_divide(cell_index, axis["stride"])), axis["length"])
    is_contiguous = get(axis["positions"], position.try_cast("int")) == position
    code_index = when(is_contiguous, position).otherwise(
        array_position(axis["positions"], position) - 1
    )
    return get(axis["codes"], code_index.cast("int"))


def normalise_harmonised_indexes(pages: DataFrame) -> DataFrame:
    """Flatten JSON-stat cubes into one row per populated cell. Cells are indexed in row-major order."""
    cubes = project_valid_rows(
        with_document(filter_by_feeds(pages, "union_hicp"), JSON_STAT_SCHEMA),
        {
            **passthrough_columns(*PAGE_COLUMNS),
            **{name: _cube_axis(name) for name in JSON_STAT_DIMENSIONS},
            "volume": _array_product(col("document.size")),
            "cells": _cube_cells(),
        },
    )
    cell_index = when(isnull("cell.key"), col("position")).otherwise(
        col("cell.key").try_cast("bigint")
    )
    cells = (
        cubes.select(
            *PAGE_COLUMNS,
            *JSON_STAT_DIMENSIONS,
            "volume",
            posexplode_outer("cells").alias("position", "cell"),
        )
        .withColumn(
            "number", when(cell_index.between(0, col("volume") - 1), cell_index)
        )
        .withColumns(
            {
                name: _cube_code(col(name), col("number"))
                for name in JSON_STAT_DIMENSIONS
            }
        )
    )
    columns = {
        **passthrough_columns("fetched_at", "mode"),
        "arrival": arrival("page_id", "number"),
        "series_id": concat("geo", lit("."), "coicop", lit("."), "unit"),
        **passthrough_columns("geo", "coicop", "unit"),
        "date": parse_month("time", separators=("-", "M", "-M")),
        "value": parse_number("cell.value"),
    }
    return keep_recent_days(
        project_valid_rows(cells, columns, required=["geo", "coicop", "date", "value"]),
        RECENT_DAYS,
    )


def _series_axis(dimensions: Column, name: str) -> Column:
    """Return an SDMX dimension's index within the series key and its code list."""
    # Using dimensions["id"] here breaks nested column pruning in Spark 4.1.
    dimension_ids = transform(dimensions, lambda dimension: dimension["id"])
    dimension_index = array_position(dimension_ids, name.upper()).cast("int") - 1
    codes = transform(
        get(dimensions, dimension_index)["values"],
        lambda code: coalesce(code["id"], code["value"]),
    )
    return struct(dimension_index.alias("place"), codes.alias("codes"))


def _series_code(axis: Column, key: Column) -> Column:
    return get(axis["codes"], get(split(key, ":"), axis["place"]).try_cast("int"))


def normalise_commodity_benchmarks(pages: DataFrame) -> DataFrame:
    """Flatten SDMX-JSON series into one row per observation. Keys such as 0:3:1:0 hold one index per dimension."""
    dimensions = get("document.data.structures", 0)["dimensions"]
    series = get("document.data.dataSets", 0)["series"]
    messages = project_valid_rows(
        with_document(filter_by_feeds(pages, "commodity_benchmarks"), SDMX_JSON_SCHEMA),
        {
            **passthrough_columns(*PAGE_COLUMNS),
            **{
                name: _series_axis(dimensions["series"], name)
                for name in SDMX_DIMENSIONS
            },
            "periods": get(dimensions["observation"], 0)["values"]["value"],
            "series": transform_values(
                series, lambda _, series_data: series_data["observations"]
            ),
        },
    )
    parent_columns = [*PAGE_COLUMNS, *SDMX_DIMENSIONS, "periods"]
    observations = (
        messages.select(
            *parent_columns,
            posexplode_outer("series").alias("nth", "key", "observations"),
        )
        .withColumns(
            {name: _series_code(col(name), col("key")) for name in SDMX_DIMENSIONS}
        )
        .select(
            *parent_columns, "nth", explode_outer("observations").alias("step", "sent")
        )
    )
    period_index = col("step").try_cast("int")
    raw_value = col("sent")
    observations = observations.withColumns(
        {
            "period": get("periods", period_index),
            "figure": when(
                raw_value.startswith("["), get_json_object(raw_value, "$[0]")
            ).otherwise(raw_value),
        }
    )
    columns = {
        **passthrough_columns("fetched_at", "mode"),
        "arrival": arrival("page_id", "nth", period_index),
        "series_id": qualified_id("indicator", ".", "data_transformation"),
        **passthrough_columns(*SDMX_DIMENSIONS),
        "date": parse_month("period", separators=("-", "-M")),
        "value": parse_number("figure"),
    }
    return keep_recent_days(
        project_valid_rows(
            observations, columns, required=["indicator", "date", "value"]
        ),
        RECENT_DAYS,
    )


HARMONISED_INDEXES = Feed(
    "harmonised_indexes",
    ("union_hicp",),
    ("api_pages",),
    normalise_harmonised_indexes,
    measures=distinct("geo", "coicop"),
)
BENCHMARKS = Feed(
    "benchmarks",
    ("commodity_benchmarks",),
    ("api_pages",),
    normalise_commodity_benchmarks,
    measures=distinct("indicator"),
)


def ingest_harmonised_index_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load harmonised consumer price indexes from JSON-stat cubes."""
    return HARMONISED_INDEXES.run(spark, data_dir)


def ingest_commodity_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load world commodity benchmarks from SDMX-JSON messages."""
    return BENCHMARKS.run(spark, data_dir)
