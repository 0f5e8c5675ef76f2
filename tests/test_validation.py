from __future__ import annotations

import pytest

from pricestrata import DATASETS, Lake
from pricestrata.definitions import read_definition
from pricestrata.plans import validation
from tests.support import (
    NAN,
    assert_same_table,
    day,
    make_dataframe,
    utc_timestamp,
    run_sql,
)

NOW = utc_timestamp("2026-09-01")
SERIES_SCHEMA = "series_id string, date date, value double, fetched_at timestamp"
VALID_ROW = {
    "series_id": "A",
    "date": day("2026-09-01"),
    "value": 1.0,
    "fetched_at": utc_timestamp("2026-08-31 22:00"),
}


def get_failed_check_severities(result) -> dict[str, str]:
    return {check.name: check.severity for check in result.errors + result.warnings}


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
@pytest.mark.parametrize(
    ("job", "figures"),
    [
        (validation.validate_incoming_batch, "incoming_batch_figures"),
        (validation.validate_store_checks, "store_check_figures"),
    ],
)
def test_checks_match_sql_definitions(spark, request, folder, job, figures):
    folder = request.getfixturevalue(folder)
    expected = run_sql(folder, read_definition("pricestrata.plans", figures))
    assert_same_table(job(spark, folder).drop("message").toArrow(), expected)


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([VALID_ROW] * 19 + [VALID_ROW | {"value": None}], {}),
        ([VALID_ROW] * 10 + [VALID_ROW | {"value": NAN}] * 10, {"nulls:value": "WARN"}),
        ([VALID_ROW] * 9 + [VALID_ROW | {"date": None}] * 11, {"nulls:date": "ERROR"}),
        (
            [VALID_ROW] * 19 + [VALID_ROW | {"date": day("2026-09-02")}],
            {"future_dates": "WARN"},
        ),
        ([VALID_ROW] * 19, {"row_count": "WARN"}),
        (
            [VALID_ROW | {"fetched_at": utc_timestamp("2026-08-31 21:59")}] * 20,
            {"fetched_at": "WARN"},
        ),
        ([VALID_ROW | {"fetched_at": None}] * 20, {"fetched_at": "WARN"}),
        ([], {"not_empty": "ERROR", "row_count": "WARN", "fetched_at": "WARN"}),
    ],
    ids=[
        "at every limit",
        "half null",
        "mostly null",
        "future",
        "shrunk",
        "stale",
        "undated",
        "empty",
    ],
)
def test_validate_batch_reports_expected_severities(spark, rows, expected):
    result = validation.validate_batch(
        make_dataframe(spark, SERIES_SCHEMA, rows),
        "macro_cpi",
        previous_rows=40,
        now=NOW,
    )
    assert get_failed_check_severities(result) == expected
    assert result.passed == ("ERROR" not in expected.values())


def test_rules_cast_string_columns_and_skip_missing_columns(spark):
    rows = [("2027-01-31", "999999999", "2026-08-31T23:00:00"), ("soon", "n/a", "")]
    batch_df = make_dataframe(
        spark, "period_date string, value string, fetched_at string", rows
    )
    result = validation.validate_batch(batch_df, "staple_food", now=NOW)
    assert get_failed_check_severities(result) == {
        "required_cols": "ERROR",
        "range:value": "ERROR",
        "future_dates": "WARN",
    }


def test_dataset_without_rules_passes_with_warning(spark):
    result = validation.validate_batch(spark.range(0), "nosuch")
    assert result.passed and get_failed_check_severities(result) == {"rules": "WARN"}


def test_stored_datasets_are_validated_independently(spark, tmp_path):
    lake = Lake.at(spark, str(tmp_path))
    datasets = ["labor_cpi", "labor_ppi", "macro_cpi", "union_hicp"]
    df = make_dataframe(
        spark,
        f"dataset string, {SERIES_SCHEMA}",
        [VALID_ROW | {"dataset": name} for name in datasets],
    )
    lake.raw.write_runs(df, "a")
    lake.raw.write_runs(df.filter("dataset <> 'union_hicp'"), "b")
    lake.raw.write_runs(df.filter("dataset = 'union_hicp'").drop("value"), "b")
    for name, run in {"labor_cpi": "b", "labor_ppi": "a"}.items():
        (batch_dir,) = tmp_path.glob(f"raw/dataset={name}/*/*/*_{run}")
        # Simulate a corrupt Parquet file.
        (batch_dir / "torn.parquet").write_text("not a Parquet file")

    results = validation.validate_store(
        lake, [*datasets, "country_cpi", "nosuch"], NOW.date()
    )
    assert {
        result.dataset: get_failed_check_severities(result) for result in results
    } == {
        "labor_cpi": {"read": "ERROR"},
        "labor_ppi": {"row_count": "WARN"},
        "macro_cpi": {},
        "union_hicp": {"required_cols": "ERROR"},
        "country_cpi": {"files": "WARN"},
        "nosuch": {"registry": "ERROR"},
    }
    assert len(validation.validate_store(lake)) == len(DATASETS)
