"""Named analytics and audit reports, and the lake inputs they read."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from pricestrata.analytics import (
    crowd,
    forecasting,
    market_comparisons,
    markets,
    produce,
    series,
    shelves,
)
from pricestrata.ingest.audit import audit_pages
from pricestrata.ingest.produce import RETAIL, WHOLESALE, find_truncated_reports
from pricestrata.plans import batches, key_audit
from pricestrata.sources.tables import TableReader
from pricestrata.store.views import Layer, Views

HELD_OUT_DAYS = 120


@dataclass(frozen=True)
class ReportInputs:
    """Input data for reports: datasets come from ``views``, landed data and the catalog from ``tables``."""

    views: Views
    tables: TableReader
    today: dt.date

    @property
    def markets(self) -> DataFrame:
        return self.views.load("market_food")

    @property
    def shelves(self) -> DataFrame:
        return self.views.load("grocery_products")

    @property
    def crowd(self) -> DataFrame:
        return self.views.load("crowd_reports")

    @property
    def quotes(self) -> DataFrame:
        return self.views.load_together([RETAIL, WHOLESALE])

    @property
    def consumer_indexes(self) -> tuple[DataFrame, DataFrame]:
        """Consumer price indexes and the catalog that maps them to commodities."""
        return self.views.load("labor_cpi"), self.tables("series_catalog")

    @property
    def series(self) -> DataFrame:
        return self.views.load_together(self._series_datasets)

    @property
    def series_history(self) -> DataFrame:
        return Views(self.views.lake, Layer.RAW).load_together(self._series_datasets)

    @property
    def last_published_month(self) -> dt.date:
        """Start of the latest fully published month: two months ago, as indexes are released the following month."""
        return (self.today.replace(day=1) - dt.timedelta(days=45)).replace(day=1)

    @property
    def _series_datasets(self) -> list[str]:
        return [
            spec.name
            for spec in self.views.lake.registry
            if spec.raw_table == "series_history"
        ]


REPORTS: dict[str, Callable[[ReportInputs], DataFrame]] = {
    # Fetcher and lake health checks.
    "audit_landed_pages": lambda inputs: audit_pages(inputs.tables("api_pages")),
    "truncated_report_notices": lambda inputs: find_truncated_reports(
        inputs.tables("api_pages")
    ),
    "batch_profile_history": lambda inputs: batches.profile_batches(
        inputs.series_history, inputs.views.lake.raw.batch_column
    ),
    "catalog_coverage": lambda inputs: batches.compare_with_catalog(
        inputs.series_history, inputs.tables("series_catalog")
    ),
    "natural_key_conflicts": lambda inputs: key_audit.audit_keys(inputs.views.lake),
    "feed_run_summaries": lambda inputs: inputs.views.lake.run_log.summaries(),
    # Index series.
    "series_revision_history": lambda inputs: series.build_revision_history(
        inputs.series_history
    ),
    "series_as_known_at": lambda inputs: series.get_series_as_of(
        inputs.series_history, dt.datetime.combine(inputs.today, dt.time(), dt.UTC)
    ),
    "index_rebase_and_change": lambda inputs: series.rebase(inputs.series),
    "series_gap_fill": lambda inputs: series.forward_fill_months(inputs.series),
    "stalled_series": lambda inputs: series.find_stale_series(
        inputs.series, inputs.today
    ),
    "forecast_index_series": lambda inputs: forecasting.forecast_and_evaluate(
        inputs.series, inputs.last_published_month
    ),
    # Food markets.
    "market_price_rollup": lambda inputs: markets.roll_up_prices(inputs.markets),
    "monthly_price_pivot": lambda inputs: markets.pivot_prices_by_month(inputs.markets),
    "approx_price_quantiles": lambda inputs: markets.estimate_price_quantiles(
        inputs.markets
    ),
    "rolling_price_statistics": lambda inputs: markets.add_trailing_year_stats(
        inputs.markets
    ),
    "top_price_risers": lambda inputs: markets.rank_yoy_price_increases(inputs.markets),
    "retail_wholesale_margin": lambda inputs: markets.margins(inputs.markets),
    "price_pass_through": lambda inputs: markets.estimate_pass_through(inputs.markets),
    "price_outliers": lambda inputs: market_comparisons.find_price_outliers(
        inputs.markets
    ),
    "markets_above_country_average": lambda inputs: market_comparisons.find_expensive_markets(
        inputs.views
    ),
    "nearest_cheaper_market": lambda inputs: market_comparisons.find_cheaper_markets_nearby(
        inputs.markets
    ),
    "market_price_levels": lambda inputs: market_comparisons.estimate_price_levels(
        inputs.markets
    ),
    # Produce.
    "weekly_basket_vs_index": lambda inputs: produce.weekly_basket(
        inputs.views.load(RETAIL), *inputs.consumer_indexes
    ),
    "real_prices_as_of": lambda inputs: produce.compute_real_prices(
        inputs.quotes, *inputs.consumer_indexes
    ),
    # Store shelf prices.
    "assortment_changes": lambda inputs: shelves.compare_assortments(inputs.shelves),
    "chained_shelf_price_index": lambda inputs: shelves.compute_chained_index(
        inputs.shelves
    ),
    "promotion_spells": lambda inputs: shelves.find_promotion_periods(inputs.shelves),
    "shelf_unit_prices": lambda inputs: shelves.compute_unit_prices(inputs.shelves),
    "product_identity_groups": lambda inputs: shelves.group_connected_barcodes(
        inputs.shelves
    ),
    # Crowdsourced prices.
    "approx_crowd_coverage": lambda inputs: crowd.compute_coverage(
        inputs.tables("crowd_prices")
    ),
    "crowd_dump_changes": lambda inputs: crowd.compare_dumps(
        inputs.tables("crowd_prices")
    ),
    "cross_source_price_blend": lambda inputs: crowd.blend_prices(
        inputs.shelves, inputs.crowd
    ),
    "predict_crowd_discounts": lambda inputs: crowd.score_discounts(
        inputs.crowd, inputs.today - dt.timedelta(HELD_OUT_DAYS)
    ),
}
