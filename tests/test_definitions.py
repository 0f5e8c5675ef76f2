"""Check that every job with a SQL definition returns the same rows as that definition."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest

from pricestrata import analytics, ingest, landing, plans
from pricestrata.definitions import sql_definition
from tests.mangled_feeds import write_corrupted_tables
from tests.support import assert_same_table, run_sql


def _get_jobs_with_sql_definition() -> dict[str, Callable]:
    packages = (analytics, ingest, landing, plans)
    module_infos = (
        module
        for package in packages
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
    )
    modules = [importlib.import_module(module.name) for module in module_infos]
    functions = {
        name: job
        for module in modules
        for name, job in inspect.getmembers(module, inspect.isfunction)
    }
    jobs = {
        name: job
        for name, job in functions.items()
        if "data_dir" in inspect.signature(job).parameters
    }
    return {name: job for name, job in sorted(jobs.items()) if sql_definition(job)}


JOBS = _get_jobs_with_sql_definition()
EDGE_CASE_JOBS = [
    *(
        name
        for name, job in JOBS.items()
        if not re.search("ingest|landing", job.__module__)
    ),
    "ingest_crowd_prices",
    "ingest_grocery_catalog",
    "ingest_grocery_prices",
]
LANDED_TEXT_JOBS = [
    name
    for name, job in JOBS.items()
    if re.search("api_pages|csv_lines", sql_definition(job))
]
JOBS_WITH_LARGE_INPUT_PATH = [
    "assortment_changes",
    "chained_shelf_price_index",
    "cross_source_price_blend",
    "nearest_cheaper_market",
    "price_outliers",
    "promotion_spells",
    "real_prices_as_of",
    "series_revision_history",
    "write_raw_batches",
]


def assert_matches_sql_definition(
    result: pa.Table, input_dir: str, job_name: str
) -> None:
    assert_same_table(result, run_sql(input_dir, sql_definition(JOBS[job_name])))


@pytest.fixture(scope="module")
def mangled_dir(data_dir, tmp_path_factory) -> str:
    return write_corrupted_tables(data_dir, tmp_path_factory.mktemp("mangled"))


@pytest.fixture(scope="module")
def results(
    spark, data_dir, odd_dir, mangled_dir, request
) -> dict[tuple[str, str], Future]:
    """Run the selected tests' jobs concurrently in separate sessions, since query planning dominates their runtime."""
    input_dirs = {
        "test_on_the_sample_tables": data_dir,
        "test_on_odd_rows": odd_dir,
        "test_on_mangled_feeds": mangled_dir,
    }
    selected_tests = [
        item for item in request.session.items if item.originalname in input_dirs
    ]
    cases = [
        (input_dirs[item.originalname], item.callspec.params["name"])
        for item in selected_tests
    ]

    def run_job(input_dir: str, job_name: str) -> pa.Table:
        return JOBS[job_name](spark.newSession(), input_dir).toArrow()

    with ThreadPoolExecutor(6) as pool:
        return {case: pool.submit(run_job, *case) for case in cases}


@pytest.mark.parametrize("name", JOBS)
def test_on_the_sample_tables(results, data_dir, name):
    assert_matches_sql_definition(results[data_dir, name].result(), data_dir, name)


@pytest.mark.parametrize("name", EDGE_CASE_JOBS)
def test_on_odd_rows(results, odd_dir, name):
    assert_matches_sql_definition(results[odd_dir, name].result(), odd_dir, name)


@pytest.mark.parametrize("name", LANDED_TEXT_JOBS)
def test_on_mangled_feeds(results, mangled_dir, name):
    assert_matches_sql_definition(
        results[mangled_dir, name].result(), mangled_dir, name
    )


@pytest.mark.parametrize("name", JOBS_WITH_LARGE_INPUT_PATH)
def test_large_input_path_on_edge_cases(spark, odd_dir, as_if_huge, name):
    assert_matches_sql_definition(JOBS[name](spark, odd_dir).toArrow(), odd_dir, name)


@pytest.mark.parametrize(
    "name", ["ingest_average_prices", "ingest_commodity_sheet", "ingest_fuel_retail"]
)
def test_ingest_without_broadcasts(spark, small_dir, as_if_huge, name):
    assert_matches_sql_definition(
        JOBS[name](spark, small_dir).toArrow(), small_dir, name
    )
