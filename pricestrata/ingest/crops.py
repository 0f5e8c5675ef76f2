"""Ingest fruit and vegetable price indexes (tidy or wide layout) and monthly imports and exports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_except,
    array_size,
    coalesce,
    col,
    get,
    isnull,
    lit,
    lower,
    replace,
    struct,
    transform,
    translate,
    trim,
    when,
)

from pricestrata.functions.dates import month_start, parse_month_label
from pricestrata.functions.numbers import parse_integer, parse_number
from pricestrata.functions.text import slug
from pricestrata.ingest.feed import PROVENANCE_COLUMNS, Feed, filter_by_feeds
from pricestrata.operators.dedup import keep_first
from pricestrata.sources.csv_lines import (
    positions_by_name,
    extra_column_positions,
    header_index,
    read_cells,
    read_csv_headers,
)
from pricestrata.sources.records import project_valid_rows, passthrough_columns
from pricestrata.store.run_log import notices

PRICE_DATASETS = ("crop_fruit_prices", "crop_veg_prices")
TRADE_DATASETS = ("crop_fruit_trade", "crop_veg_trade")

# A price file uses the tidy (long) layout if it has all of these columns.
TIDY_COLUMNS = ("seriesid", "seriesname", "year", "monthnumber", "value")
# Keywords used to detect a trade file's month column, in priority order.
MONTH_COLUMN_KEYWORDS = ("date", "month", "period", "time")
TRADE_LABELS = (
    "trade_flow",
    "partner_country",
    "commodity",
    "commodity_detail",
    "unit_type",
)
TRADE_MEASURES = ("amount", "value_per_unit")
TRADE_FLOW_COLUMNS = ("dataset", "fetched_at", *TRADE_LABELS, "date", *TRADE_MEASURES)


def _classify_price_headers(lines: DataFrame) -> DataFrame:
    """Return each price file's header and detected ``layout``: tidy, wide, or null if unrecognised."""
    is_tidy = array_size(array_except(lit(list(TIDY_COLUMNS)), "header")) == 0
    layout = when(is_tidy, "tidy").when(get("header", 0).contains("category"), "wide")
    headers = read_csv_headers(
        filter_by_feeds(lines, *PRICE_DATASETS), tidy=lambda name: lower(trim(name))
    )
    return project_valid_rows(
        headers,
        {
            **passthrough_columns(
                "file_id", "feed", "fetched_at", "file_name", "header"
            ),
            "layout": layout,
        },
    )


def normalise_crop_price_indexes(lines: DataFrame) -> DataFrame:
    """Parse crop price indexes, keeping the first value per run, series and month.

    Both layouts are unpivoted in one pass: a wide file has one value column per month, while a tidy file has a
    single value column and takes the month from each row.
    """
    is_tidy = col("layout") == "tidy"
    is_wide = col("layout") == "wide"

    def label_value_column(name: Column) -> Column:
        month = when(is_wide, parse_month_label(name))
        return when(
            (is_tidy & (name == "value")) | month.isNotNull(),
            struct(month.alias("month")),
        )

    tidy_columns = ("seriesid", "seriesname", "seriestype", "year", "monthnumber")
    positions = {
        **{name: when(is_tidy, header_index(name)) for name in tidy_columns},
        "category": when(is_wide, 0),
    }
    cells = read_cells(
        filter_by_feeds(lines, *PRICE_DATASETS),
        _classify_price_headers(lines),
        positions,
        transform("header", label_value_column),
    )
    row_month = month_start(
        parse_integer("year", "int"), parse_integer("monthnumber", "int")
    )
    columns = {
        "dataset": "feed",
        **PROVENANCE_COLUMNS,
        "series_id": coalesce("seriesid", slug("category")),
        "date": coalesce("label.month", row_month),
        "commodity": "seriesname",
        "series_type": "seriestype",
        "series_name": "category",
        "value": parse_number("cell"),
    }
    valid_rows = project_valid_rows(cells, columns, required=["date", "value"])
    return keep_first(valid_rows, ["dataset", "fetched_at", "series_id", "date"])


def _report_unknown_layouts(lines: DataFrame) -> DataFrame:
    return notices(
        _classify_price_headers(lines).filter(isnull("layout")),
        "unknown layout",
        name="file_name",
    )


def _normalise_trade_column_name(name: Column) -> Column:
    return replace(translate(lower(trim(name)), " ", "_"), lit("/"), lit("_per_"))


def _find_header_containing(word: str) -> Column:
    return get(F.filter("header", lambda name: name.contains(word)), 0)


def normalise_crop_trade(lines: DataFrame) -> DataFrame:
    """Parse monthly trade flows and deduplicate them per run. Total rows have no month and are dropped.

    Extra source columns are preserved as strings, using the first row of each flow.
    """
    lines = filter_by_feeds(lines, *TRADE_DATASETS)
    month_column = coalesce(*map(_find_header_containing, MONTH_COLUMN_KEYWORDS))
    headers = read_csv_headers(lines, tidy=_normalise_trade_column_name).filter(
        month_column.isNotNull()
    )
    extra_positions = extra_column_positions(
        headers, array_append(lit([*TRADE_LABELS, *TRADE_MEASURES]), month_column)
    )
    positions = {
        **positions_by_name(*TRADE_LABELS, *TRADE_MEASURES),
        "date": header_index(month_column),
        **extra_positions,
    }
    columns = {
        "dataset": "feed",
        **PROVENANCE_COLUMNS,
        **passthrough_columns(*TRADE_LABELS),
        "date": parse_month_label("date"),
        **{name: parse_number(name) for name in TRADE_MEASURES},
        **passthrough_columns(*extra_positions),
    }
    return keep_first(
        project_valid_rows(
            read_cells(lines, headers, positions), columns, required=["date"]
        ),
        TRADE_FLOW_COLUMNS,
    )


CROP_PRICE_INDEXES = Feed(
    "crop_prices",
    PRICE_DATASETS,
    ("csv_lines",),
    normalise_crop_price_indexes,
    _report_unknown_layouts,
)
CROP_TRADE = Feed("crop_trade", TRADE_DATASETS, ("csv_lines",), normalise_crop_trade)


def ingest_crop_price_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load fruit and vegetable price indexes from tidy or wide files, warning about unrecognised layouts."""
    return CROP_PRICE_INDEXES.run(spark, data_dir)


def ingest_crop_trade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load monthly fruit and vegetable imports and exports."""
    return CROP_TRADE.run(spark, data_dir).select(*TRADE_FLOW_COLUMNS)
