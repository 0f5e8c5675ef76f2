from __future__ import annotations

from dataclasses import replace
from functools import partial

import pandas as pd
import pytest

from pricestrata import DATASETS, DatasetSpec, Lake, UnknownDataset
from pricestrata.definitions import read_definition
from pricestrata.errors import NoSourcesSelectedError
from pricestrata.plans.compaction import CompactionStats, compact
from pricestrata.plans.refresh import (
    RefreshOptions,
    feed_run_summaries,
    refresh,
    refresh_all_sources,
)
from pricestrata.sources.tables import read_table
from pricestrata.store.lake import read_registry
from tests.support import (
    counted_jobs,
    day,
    make_page_rows,
    collect_sorted_rows,
    run_sql,
    write_tables,
)

TODAY = day("2026-09-01")
OPTIONS = RefreshOptions(only=("inflation", "macro_headline"), today=TODAY)

# Ingest definition -> target dataset, or None if the rows have their own dataset column.
INGEST_DEFINITIONS = {
    "average_prices": "labor_avg_prices",
    "commodity_benchmarks": "commodity_benchmarks",
    "commodity_sheet": "commodity_sheet",
    "consumer_series": None,
    "country_indexes": "country_cpi",
    "crop_price_indexes": None,
    "crop_trade": None,
    "crowd_prices": "crowd_reports",
    "drug_spending": "drug_pricing",
    "electricity_prices": "energy_electricity",
    "electronics_prices": "electronics_products",
    "farm_prices": None,
    "food_index_wide": "agri_food_index",
    "fuel_retail": "energy_fuel_retail",
    "fuel_spot": "energy_fuel_spot",
    "grocery_catalog": "grocery_catalog",
    "grocery_prices": "grocery_products",
    "harmonised_index_cube": "union_hicp",
    "headline_index": "macro_cpi",
    "inflation_rates": "inflation_rates",
    "market_food_prices": "market_food",
    "meat_producer_prices": "agri_meat_prices",
    "natural_gas_prices": "energy_natgas",
    "price_indexes": None,
    "produce_reports": None,
    "regional_retail_prices": "regional_retail",
    "seafood_landings": "seafood_landings",
    "staple_prices": "staple_food",
}
RUN_KEY = ["dataset", "fetched_at"]
# Columns that get a distinct count in each dataset's run summary.
COUNTED_COLUMNS = {
    **dict.fromkeys(
        ["labor_cpi", "labor_ppi", "macro_consumer", "macro_used_cars", "macro_cpi"],
        "series_id",
    ),
    "agri_food_index": "area",
    "agri_meat_prices": "area item",
    "commodity_benchmarks": "indicator",
    "commodity_sheet": "commodity",
    "country_cpi": "geo expenditure",
    "crowd_reports": "currency location_country",
    "drug_pricing": "drug_name spending_year",
    "electronics_products": "category",
    "grocery_catalog": "upc store_id",
    "grocery_products": "product_name store_id",
    "labor_avg_prices": "item",
    "market_food": "countryiso3 commodity market",
    "regional_retail": "item geo",
    "seafood_landings": "species",
    "union_hicp": "geo coicop",
}


def compute_expected_counts(
    spec: DatasetSpec, raw_pdf: pd.DataFrame
) -> tuple[int, ...]:
    """Compute the expected batch, raw row, curated row, error and warning counts in pandas."""
    *previous_batches, latest_batch = [
        batch for _, batch in raw_pdf.groupby("fetched_at")
    ]
    has_key = spec.natural_key and set(spec.natural_key) <= set(raw_pdf)
    curated_pdf = raw_pdf.drop_duplicates(
        list(spec.natural_key) if has_key else raw_pdf.columns.drop("fetched_at")
    )
    null_rates = [latest_batch[column].isna().mean() for column in spec.critical]
    errors = [
        not set(spec.required) <= set(raw_pdf),
        *(rate > 0.5 for rate in null_rates),
    ]
    warnings = [
        len(latest_batch) * 2 < len(previous_batches[-1]),
        *(0.05 < rate <= 0.5 for rate in null_rates),
    ]
    if spec.date_col:
        dates = latest_batch[spec.date_col].dropna()
        warnings.append(
            (dates > (TODAY.year if dates.dtype.kind == "i" else TODAY)).any()
        )
    for bounds in spec.ranges:
        out_of_range = (
            not latest_batch[bounds.column]
            .dropna()
            .between(bounds.low, bounds.high)
            .all()
        )
        (errors if bounds.is_error else warnings).append(out_of_range)
    return (
        len(previous_batches) + 1,
        len(raw_pdf),
        len(curated_pdf),
        sum(errors),
        sum(warnings),
    )


def test_full_refresh_matches_sql_definitions(spark, data_dir):
    registry = read_registry(spark, data_dir)
    expected = []
    for name, dataset in INGEST_DEFINITIONS.items():
        pdf = run_sql(
            data_dir, read_definition("pricestrata.ingest", f"ingest_{name}")
        ).to_pandas()
        for target, raw_pdf in [(dataset, pdf)] if dataset else pdf.groupby("dataset"):
            spec = registry[target]
            expected.append(
                (
                    target,
                    spec.source,
                    spec.stage,
                    *compute_expected_counts(spec, raw_pdf),
                )
            )
    with counted_jobs(spark) as jobs:
        report_df = refresh_all_sources(spark, data_dir)
    assert collect_sorted_rows(report_df) == sorted(expected)
    assert len(jobs) < 255


def test_run_summaries_match_sql_definitions(spark, small_dir):
    summaries = collect_sorted_rows(feed_run_summaries(spark, small_dir))
    expected = []
    for name, dataset in INGEST_DEFINITIONS.items():
        pdf = run_sql(
            small_dir, read_definition("pricestrata.ingest", f"ingest_{name}")
        ).to_pandas()
        for (target, fetched_at), run in (
            pdf.assign(dataset=dataset) if dataset else pdf
        ).groupby(RUN_KEY):
            metrics = {
                f"distinct:{column}": run[column].nunique()
                for column in COUNTED_COLUMNS.get(target, "").split()
            }
            if target == "seafood_landings":
                metrics |= {
                    "min:landing_year": run.landing_year.min(),
                    "max:landing_year": run.landing_year.max(),
                }
            expected += [
                (target, fetched_at, *metric)
                for metric in (metrics | {"rows": len(run)}).items()
            ]
    assert summaries == sorted(expected)


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake.at(spark, str(tmp_path / "lake"))


@pytest.fixture
def landed(spark, tmp_path):
    rates = [{"country": "Peru", "year": 2020, "inflation": rate} for rate in (3, 1, 2)]
    undated_payload = {"response": {"data": [{"series": "G", "value": 1}]}}
    pages = make_page_rows("inflation_rates", rates) + make_page_rows(
        "energy_natgas", undated_payload, first_id=2
    )
    return partial(read_table, spark, write_tables(tmp_path / "data", api_pages=pages))


def test_refresh_is_resumable_and_idempotent(lake, landed):
    refresh(lake, landed, replace(OPTIONS, validate=False, compact=False))
    assert lake.curated.datasets() == []
    assert refresh(lake, landed, OPTIONS) == refresh(lake, landed, OPTIONS)
    assert lake.curated.datasets() == ["inflation_rates"]
    assert collect_sorted_rows(lake.curated.read("inflation_rates"), "inflation") == [
        (2,)
    ]
    assert lake.raw.read([DATASETS["inflation_rates"]]).count() == 3


def test_dry_run_writes_nothing(lake, landed, tmp_path):
    assert {
        run.status for run in refresh(lake, landed, replace(OPTIONS, dry_run=True))
    } == {"DRY RUN"}
    assert not (tmp_path / "lake").exists()


def test_refresh_continues_after_source_failure(lake, landed):
    runs = refresh(lake, landed, replace(OPTIONS, only=("drugs", "inflation")))
    assert {run.spec.name: run.status for run in runs} == {
        "drug_pricing": "FAIL",
        "inflation_rates": "PASS",
    }
    assert lake.curated.datasets() == ["inflation_rates"]


def test_failed_checks_block_compaction_only_when_strict(lake, landed):
    options = replace(OPTIONS, only=("energy",))
    failed_datasets = [
        run.spec.name
        for run in refresh(lake, landed, replace(options, strict=True))
        if run.failure
    ]
    assert (failed_datasets, lake.curated.datasets()) == (["energy_natgas"], [])
    assert not any(run.failure for run in refresh(lake, None, options))
    assert lake.curated.datasets() == ["energy_natgas"]


def test_refresh_raises_when_no_sources_selected(lake, landed):
    with pytest.raises(NoSourcesSelectedError):
        refresh(lake, landed, replace(OPTIONS, stage=2))


def test_compaction_reports_unreadable_datasets_and_continues(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        shelf_prices=[{"dataset": "grocery_products", "row_id": 1, "batch_no": 1}],
    )
    # Simulate a corrupt Parquet file.
    (tmp_path / "produce_quotes.parquet").write_text("not a Parquet file")
    lake = Lake.over_tables(spark, input_dir, registry=DATASETS)
    report = compact(lake)
    assert sorted(report.failures) == ["produce_retail", "produce_wholesale"]
    assert list(report.results) == lake.curated.datasets() == ["grocery_products"]
    with pytest.raises(UnknownDataset):
        compact(lake, ["nosuch"])


@pytest.mark.parametrize(
    ("raw_rows", "removed", "expected"),
    [
        (400, 1, (0.2, False, False)),
        (2000, 7, (0.4, False, False)),
        (2000, 101, (5.0, True, False)),
        (1000, 51, (5.1, True, True)),
    ],
)
def test_pct_removed_rounds_half_even_before_threshold_checks(
    raw_rows, removed, expected
):
    stats = CompactionStats("any", raw_rows, raw_rows - removed, keyed=True)
    assert (stats.pct_removed, stats.flagged, stats.over_limit) == expected
