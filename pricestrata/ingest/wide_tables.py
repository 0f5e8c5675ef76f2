"""Unpivot wide-format feeds (one column per year or commodity) into one row per observation."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    get,
    inline,
    lit,
    regexp_extract,
    struct,
    transform,
    when,
)

from pricestrata.datasets import DATASETS
from pricestrata.functions import quoted
from pricestrata.functions.dates import (
    month_of_name,
    month_start,
    parse_month,
    year_start,
)
from pricestrata.functions.numbers import parse_number
from pricestrata.functions.text import empty_to_null, qualified_id
from pricestrata.ingest.feed import (
    PROVENANCE_COLUMNS,
    Feed,
    distinct,
    is_recent_year,
    keep_recent_days,
    filter_by_feeds,
)
from pricestrata.operators.skew import repartition_if_needed
from pricestrata.reporting import create_empty_df
from pricestrata.sources.csv_lines import (
    positions_by_name,
    read_cells,
    read_csv_headers,
    split_cells,
)
from pricestrata.sources.records import arrival, project_valid_rows, passthrough_columns

FIRST_YEAR = 1900
RECENT_YEARS = 3
MEAT_PRICE_ELEMENT = "Producer Price (USD/tonne)"

SHEET_NAME_LINE, SHEET_UNIT_LINE = 5, 6
RECENT_SHEET_DAYS = 720

# Maps each output measure to the prefix of its per-year columns in a drug spending release.
DRUG_MEASURES = {
    "total_spending": "tot_spndng",
    "avg_spend_per_dosage_unit": "avg_spnd_per_dsg_unt_wghtd",
    "avg_spend_per_claim": "avg_spnd_per_clm",
    "total_claims": "tot_clms",
    "total_beneficiaries": "tot_benes",
}
DRUG_NAMES = ("brnd_name", "gnrc_name", "mftr_name")


def _unpivot_year_columns(lines: DataFrame, id_columns: Sequence[str]) -> DataFrame:
    """Unpivot the in-range year columns (Y2024, but not its flag column Y2024F), storing the year in ``label``."""
    years = transform(
        "header", lambda name: regexp_extract(name, r"\AY(\d{4})\z", 1).try_cast("int")
    )
    cells = read_cells(
        lines, read_csv_headers(lines), positions_by_name(*id_columns), labels=years
    )
    return cells.filter(
        (col("label") >= FIRST_YEAR) & is_recent_year("label", RECENT_YEARS)
    )


def normalise_food_indexes(lines: DataFrame) -> DataFrame:
    """Unpivot monthly food price indexes. Each input line holds one calendar month across all years."""
    cells = _unpivot_year_columns(
        filter_by_feeds(lines, "agri_food_index"),
        ["Area", "Item", "Element", "Months", "Unit"],
    )
    columns = {
        **PROVENANCE_COLUMNS,
        "area": "Area",
        "item": "Item",
        "element": "Element",
        "unit": "Unit",
        "date": month_start("label", month_of_name("Months")),
        "value": parse_number("cell"),
    }
    return project_valid_rows(
        cells, columns, required=["area", "item", "date", "value"]
    )


def normalise_meat_prices(lines: DataFrame) -> DataFrame:
    """Extract annual meat prices in USD from a file of producer prices for all agricultural products."""
    cells = _unpivot_year_columns(
        filter_by_feeds(lines, "agri_meat_prices"), ["Area", "Item", "Element", "Unit"]
    )
    is_meat_price = col("Item").contains("Meat") & (
        col("Element") == MEAT_PRICE_ELEMENT
    )
    columns = {
        **PROVENANCE_COLUMNS,
        "area": "Area",
        "item": "Item",
        "unit": "Unit",
        "date": year_start("label"),
        "value": when(is_meat_price, parse_number("cell")),
    }
    return project_valid_rows(cells, columns, required=["area", "value"])


def normalise_commodity_sheets(lines: DataFrame) -> DataFrame:
    """Unpivot monthly prices from sheets with two header lines (commodity names, units) and one line per month."""

    def parse_header_line(line_no: int) -> Column:
        return split_cells(
            coalesce(F.max(when(col("line_no") == line_no, col("line"))), lit(""))
        )

    def build_label(name: Column, position: Column) -> Column:
        unit = empty_to_null(get("units", position))
        return when(
            (position > 0) & (name != ""),
            struct(name.alias("commodity"), unit.alias("unit")),
        )

    lines = filter_by_feeds(lines, "commodity_sheet")
    headers = (
        lines.filter(col("line_no").isin(SHEET_NAME_LINE, SHEET_UNIT_LINE))
        .groupBy("file_id")
        .agg(
            parse_header_line(SHEET_NAME_LINE).alias("names"),
            parse_header_line(SHEET_UNIT_LINE).alias("units"),
        )
    )
    cells = read_cells(
        lines,
        headers,
        {"period": lit(0)},
        transform("names", build_label),
        SHEET_UNIT_LINE,
    )
    columns = {
        **PROVENANCE_COLUMNS,
        **passthrough_columns("mode"),
        "series_id": qualified_id("label.commodity", ".", "label.unit"),
        "commodity": "label.commodity",
        "unit": "label.unit",
        "date": parse_month("period", separators=("M",)),
        "value": parse_number("cell"),
    }
    return keep_recent_days(
        project_valid_rows(cells, columns, required=["date", "value"]),
        RECENT_SHEET_DAYS,
    )


def normalise_drug_spending(releases: DataFrame) -> DataFrame:
    """Unpivot to one row per drug, manufacturer and year with spending data. Years are inferred from column names."""
    source_columns = {name.lower(): col(quoted(name)) for name in releases.columns}
    years = sorted(
        int(year_match[1])
        for name in source_columns
        if (year_match := re.fullmatch(r"tot_spndng_(\d{4})", name))
    )
    if not years:
        return create_empty_df(releases.sparkSession, DATASETS["drug_pricing"].schema)
    name_columns = (
        source_columns.get(name, lit(None)).cast("string").alias(name)
        for name in DRUG_NAMES
    )

    def build_year_struct(year: int) -> Column:
        measures = {
            name: source_columns.get(f"{prefix}_{year}", lit(None))
            for name, prefix in DRUG_MEASURES.items()
        }
        string_measures = (
            column.cast("string").alias(name) for name, column in measures.items()
        )
        return struct(lit(year).alias("spending_year"), *string_measures)

    unpivoted = repartition_if_needed(releases, "row_id").select(
        "row_id",
        "fetched_at",
        *name_columns,
        inline(array(*map(build_year_struct, years))),
    )
    columns = {
        **passthrough_columns("fetched_at"),
        "arrival": arrival("row_id", "spending_year"),
        "brand_name": "brnd_name",
        "generic_name": "gnrc_name",
        "manufacturer": "mftr_name",
        "drug_name": coalesce(empty_to_null("brnd_name"), "gnrc_name"),
        **passthrough_columns("spending_year"),
        **{name: parse_number(name) for name in DRUG_MEASURES},
    }
    valid_rows = project_valid_rows(unpivoted, columns, required=["drug_name"])
    return valid_rows.dropna(
        how="all", subset=["total_spending", "avg_spend_per_dosage_unit"]
    )


FOOD_INDEXES = Feed(
    "food_indexes",
    ("agri_food_index",),
    ("csv_lines",),
    normalise_food_indexes,
    measures=distinct("area"),
)
MEAT_PRICES = Feed(
    "meat_prices",
    ("agri_meat_prices",),
    ("csv_lines",),
    normalise_meat_prices,
    measures=distinct("area", "item"),
)
COMMODITY_SHEETS = Feed(
    "commodity_sheets",
    ("commodity_sheet",),
    ("csv_lines",),
    normalise_commodity_sheets,
    measures=distinct("commodity"),
)
DRUG_SPENDING = Feed(
    "drug_spending",
    ("drug_pricing",),
    ("drug_spending",),
    normalise_drug_spending,
    measures=distinct("drug_name", "spending_year"),
)


def ingest_food_index_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load national food price indexes from files with one column per year."""
    return FOOD_INDEXES.run(spark, data_dir)


def ingest_meat_producer_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load annual meat producer prices in USD per tonne."""
    return MEAT_PRICES.run(spark, data_dir)


def ingest_commodity_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load monthly world commodity prices from sheets with one column per commodity."""
    return COMMODITY_SHEETS.run(spark, data_dir)


def ingest_drug_spending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load drug spending releases as one row per drug, manufacturer and year."""
    return DRUG_SPENDING.run(spark, data_dir)
