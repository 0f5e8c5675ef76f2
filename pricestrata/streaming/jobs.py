"""Streaming jobs. Each maintains ``stream.table`` regardless of file arrival order and batch boundaries."""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    current_timestamp,
    desc,
    greatest,
    lit,
    when,
)

from pricestrata.analytics.current import PRODUCT_KEY, PRODUCT_SNAPSHOT_KEY, sightings
from pricestrata.analytics.produce import filter_valid_quotes, weekly_summaries
from pricestrata.analytics.shelves import find_price_changes
from pricestrata.datasets import MARKET_FOOD, PRODUCE_RETAIL
from pricestrata.errors import DatasetsFailed
from pricestrata.functions.dates import format_date_key, utc_day
from pricestrata.functions.numbers import is_positive
from pricestrata.ingest.shops import (
    select_catalog_candidates,
    first_per_search,
    is_complete_listing,
    extract_catalog_listings,
)
from pricestrata.operators.dedup import keep_first
from pricestrata.operators.joins import join_group_aggregates
from pricestrata.operators.quality import (
    NULL_SHARE_ERROR,
    NULL_SHARE_WARN,
    Severity,
    is_missing,
)
from pricestrata.plans.compaction import select_market_snapshot_columns
from pricestrata.plans.incremental import compact_incrementally, upsert
from pricestrata.session import ScratchTables
from pricestrata.sources.tables import SCHEMAS
from pricestrata.store.lake import Lake
from pricestrata.store.layout import (
    FOUR_WEEK_FETCH_LAYOUT,
    choose_layout,
    collect_partition_ids,
)
from pricestrata.store.snapshots import Snapshot
from pricestrata.streaming.increments import FileStream

# Partition quotes by the quarter in which their week starts, so that a week never spans two partitions.
QUOTE_QUARTER_LAYOUT = "year(week_start) * 4 + quarter(week_start)"
QUOTE_WEEK_KEY = ("dataset", "commodity", "unit", "week_start")


def curate_market_prices(stream: FileStream) -> None:
    """Upsert market prices into the curated table. Each micro-batch writes only prices newer than those stored."""
    prices_df = select_market_snapshot_columns(stream.read(SCHEMAS["market_prices"]))
    layout = choose_layout(MARKET_FOOD, prices_df)
    stream.run(
        prices_df,
        lambda batch_df, _: upsert(
            stream.table, batch_df, MARKET_FOOD.natural_key, layout
        ),
    )


def stream_market_prices_into(lake: Lake, stream: FileStream) -> None:
    """Write each micro-batch to the lake as a raw batch and merge it, so that its rows survive a full compaction."""
    stream_id = hashlib.sha256(stream.home.encode()).hexdigest()[:8]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The run ID is deterministic, so a micro-batch replayed after a restart overwrites its own output.
        batch_date = lit(
            batch_df.agg(utc_day(F.max("fetched_at"))).first()[0] or dt.date(1970, 1, 1)
        )
        run_id = concat(
            format_date_key(batch_date), lit(f"_stream_{stream_id}_{batch_id}")
        )
        raw_df = batch_df.withColumn("dataset", lit(MARKET_FOOD.name))
        lake.batch_folders.write(raw_df, batch_date, run_id, MARKET_FOOD.sort_order)
        if failures := compact_incrementally(lake, [MARKET_FOOD.name]).failures:
            raise DatasetsFailed(failures, batch_df.limit(0))

    stream.run(stream.read(SCHEMAS["market_prices"]), process_batch)


def maintain_grocery_catalog(stream: FileStream) -> None:
    """Maintain each store's catalog: per barcode, the first complete listing from the latest scrape that has one.

    A late page can rank an incomplete listing ahead of the current catalog entry, forcing a fallback to
    another search or an older scrape. The history therefore retains the first listing of every search.
    """
    columns = [*PRODUCT_KEY, "product_name", "price", "match_term", "fetched_at"]
    history = stream.history(
        PRODUCT_KEY,
        [*PRODUCT_SNAPSHOT_KEY, "match_term"],
        first_per_search,
        is_complete_listing(),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with history.record(batch_df, batch_id) as recorded:

            def select_outdated(catalog: Snapshot) -> DataFrame:
                return catalog.read(recorded.parts).join(
                    recorded.keys, list(PRODUCT_KEY), "semi"
                )

            entries_df = keep_first(
                select_catalog_candidates(recorded.context),
                PRODUCT_KEY,
                [desc("fetched_at"), "arrival"],
            )
            stream.table.amend(
                entries_df.select(*columns),
                PRODUCT_KEY,
                history.layout,
                select_outdated,
            )

    stream.run(
        extract_catalog_listings(stream.read(SCHEMAS["grocery_pages"])).select(
            *columns, "arrival"
        ),
        process_batch,
    )


def log_shelf_price_changes(stream: FileStream) -> None:
    """Maintain a log of price changes per store and product, correcting entries invalidated by late snapshots.

    New rows only affect a product's entries from their fetch time onward, so older partitions are left untouched.
    """
    history = stream.history(
        PRODUCT_KEY, PRODUCT_SNAPSHOT_KEY, sightings, is_positive("price")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with history.record(batch_df, batch_id) as recorded:

            def filter_affected(df: DataFrame) -> DataFrame:
                return (
                    df.join(recorded.keys, list(PRODUCT_KEY))
                    .filter("fetched_at >= since")
                    .drop("since")
                )

            def select_outdated(change_log: Snapshot) -> DataFrame:
                return filter_affected(
                    change_log.read(
                        collect_partition_ids(
                            filter_affected(recorded.context), change_log.layout
                        )
                    )
                )

            stream.table.amend(
                filter_affected(find_price_changes(recorded.context)),
                PRODUCT_SNAPSHOT_KEY,
                FOUR_WEEK_FETCH_LAYOUT,
                select_outdated,
            )

    stream.run(
        stream.read(SCHEMAS["shelf_prices"]).select(
            *PRODUCT_SNAPSHOT_KEY, "price", "row_id"
        ),
        process_batch,
    )


def watch_batch_quality(stream: FileStream, today: dt.date | None = None) -> None:
    """Maintain null counts, future-date counts and the resulting severity for each series batch.

    If ``today`` is not given, a date counts as future when it is after the UTC date on which its row is processed.
    """
    max_valid_date = lit(today) if today else utc_day(current_timestamp())
    key = ["dataset", "batch_no"]
    null_checks = {
        "null_series": "series_id",
        "null_dates": "date",
        "null_values": "value",
    }
    max_null_rate = greatest(*null_checks) / col("row_count")
    severity = (
        when(max_null_rate > NULL_SHARE_ERROR, Severity.ERROR.value)
        .when(
            (max_null_rate > NULL_SHARE_WARN) | (col("future_dates") > 0),
            Severity.WARN.value,
        )
        .otherwise(Severity.OK.value)
    )

    def compute_quality_metrics(df: DataFrame) -> DataFrame:
        null_counts = (
            count_if(is_missing(column, df.schema[column].dataType)).alias(metric)
            for metric, column in null_checks.items()
        )
        grouped = df.withColumn("is_future", col("date") > max_valid_date).groupBy(*key)
        counts_df = grouped.agg(
            count("*").alias("row_count"),
            *null_counts,
            count_if("is_future").alias("future_dates"),
        )
        return counts_df.withColumn("severity", severity)

    stream.keep_aggregates(
        SCHEMAS["series_history"], compute_quality_metrics, key, "batch_no div 1000"
    )


def summarise_weekly_quotes(stream: FileStream) -> None:
    """Maintain weekly price summaries per commodity and unit, deduplicating quotes across fetches.

    Duplicates can arrive arbitrarily late, so all distinct quotes are retained. They are stored in a date-partitioned
    table rather than in streaming state, which would grow without bound. Each micro-batch adds its new quotes
    and recomputes only the affected summaries.
    """
    quotes_table = stream.helper_table("quotes")

    def process_batch(batch_df: DataFrame, _: int) -> None:
        upsert(quotes_table, batch_df, PRODUCE_RETAIL.natural_key, QUOTE_QUARTER_LAYOUT)
        with ScratchTables(stream.spark) as scratch:
            affected_weeks_df = scratch.table(
                batch_df.select(*QUOTE_WEEK_KEY).distinct()
            )
            partition_ids = collect_partition_ids(
                affected_weeks_df, QUOTE_QUARTER_LAYOUT
            )
            summaries_df = weekly_summaries(
                join_group_aggregates(
                    quotes_table.read(partition_ids),
                    affected_weeks_df,
                    QUOTE_WEEK_KEY,
                    "semi",
                )
            )
            if snapshot := stream.table.current():
                snapshot.patch(
                    join_group_aggregates(
                        summaries_df,
                        snapshot.read(partition_ids),
                        [*QUOTE_WEEK_KEY, "quotes"],
                        "anti",
                    ),
                    QUOTE_WEEK_KEY,
                )
            else:
                stream.table.replace(summaries_df, QUOTE_QUARTER_LAYOUT, QUOTE_WEEK_KEY)

    stream.run(
        filter_valid_quotes(stream.read(SCHEMAS["produce_quotes"])).drop(
            "batch_no", "fetched_at"
        ),
        process_batch,
    )


STREAMS = {
    "market-prices": curate_market_prices,
    "grocery-catalog": maintain_grocery_catalog,
    "shelf-price-changes": log_shelf_price_changes,
    "batch-quality": watch_batch_quality,
    "weekly-quotes": summarise_weekly_quotes,
}
