"""Ingest produce market reports: advertised retail prices and terminal market quotes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, format_string, lit, try_subtract, when

from pricestrata.functions import ColumnOrName, as_column
from pricestrata.functions.dates import parse_us_date
from pricestrata.functions.numbers import midpoint, parse_integer, parse_number
from pricestrata.functions.text import empty_to_null
from pricestrata.ingest.feed import Feed, filter_by_feeds
from pricestrata.operators.quality import Severity
from pricestrata.sources.json_pages import (
    explode_records,
    has_member,
    string_struct_type,
    with_document,
)
from pricestrata.sources.records import project_valid_rows, passthrough_columns
from pricestrata.sources.tables import read_table
from pricestrata.store.run_log import notices

RETAIL = "produce_retail"
WHOLESALE = "produce_wholesale"

COMMON_FIELDS = (
    "slug_name",
    "commodity",
    "variety",
    "grade",
    "package",
    "organic",
    "origin",
    "report_date",
)
RETAIL_FIELDS = ("size", "region", "wtd_avg_price", "report_begin_date")
WHOLESALE_FIELDS = ("item_size", "market_location_name", "low_price", "high_price")
STATS_SCHEMA = f"struct<stats {string_struct_type(['totalRows', 'returnedRows', 'userAllowedRows'])}>"


def _select_by_feed(retail: ColumnOrName, wholesale: ColumnOrName) -> Column:
    return when(col("feed") == RETAIL, as_column(retail)).otherwise(
        as_column(wholesale)
    )


def normalise_produce_reports(pages: DataFrame) -> DataFrame:
    """Map retail and wholesale quotes to one schema and deduplicate. Wholesale prices use the range midpoint."""
    records_type = f"array<{string_struct_type([*COMMON_FIELDS, *RETAIL_FIELDS, *WHOLESALE_FIELDS])}>"
    documents = with_document(
        filter_by_feeds(pages, RETAIL, WHOLESALE),
        f"struct<results {records_type}, data {records_type}>",
    )
    records = coalesce(
        "document.results", when(~has_member("results"), col("document.data"))
    )
    price_columns = {
        name: parse_number(name)
        for name in ("wtd_avg_price", "low_price", "high_price")
    }
    columns = {
        "dataset": "feed",
        "fetched_at": "fetched_at",
        "report": "slug_name",
        **passthrough_columns("commodity", "variety", "grade"),
        "size": _select_by_feed("size", "item_size"),
        "unit": "package",
        **passthrough_columns("organic", "origin"),
        "location": _select_by_feed("region", "market_location_name"),
        "date": parse_us_date(
            coalesce(empty_to_null("report_begin_date"), "report_date")
        ),
        "price": _select_by_feed("wtd_avg_price", midpoint("low_price", "high_price")),
    }
    quotes = explode_records(documents, records).withColumns(price_columns)
    return project_valid_rows(
        quotes, columns, required=["commodity", "date", "price"]
    ).distinct()


def find_truncated_reports(pages: DataFrame) -> DataFrame:
    """Return the pages that hit the source's row limit while more rows were available."""
    columns = {
        **passthrough_columns("page_id", "feed", "fetched_at"),
        "report": "request",
        "returned_rows": parse_integer("document.stats.returnedRows"),
        "total_rows": parse_integer("document.stats.totalRows"),
        "row_cap": parse_integer("document.stats.userAllowedRows"),
    }
    missing_rows = try_subtract("total_rows", "returned_rows")
    return (
        project_valid_rows(
            with_document(filter_by_feeds(pages, RETAIL, WHOLESALE), STATS_SCHEMA),
            columns,
        )
        .filter((col("returned_rows") == col("row_cap")) & (missing_rows > 0))
        .withColumns(
            {"missing_rows": missing_rows, "severity": lit(Severity.WARN.value)}
        )
        .drop("row_cap")
    )


def _build_truncation_notices(pages: DataFrame) -> DataFrame:
    detail = format_string("%d of %d rows", "returned_rows", "total_rows")
    return notices(
        find_truncated_reports(pages),
        "cut-off report",
        file_id="page_id",
        name="report",
        detail=detail,
    )


PRODUCE_REPORTS = Feed(
    "produce_reports",
    (RETAIL, WHOLESALE),
    ("api_pages",),
    normalise_produce_reports,
    _build_truncation_notices,
)


def ingest_produce_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load retail and wholesale produce quotes and warn about truncated reports."""
    return PRODUCE_REPORTS.run(spark, data_dir)


def truncated_report_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the produce reports that hit the source's row limit and should be refetched in smaller batches."""
    return find_truncated_reports(read_table(spark, data_dir, "api_pages"))
