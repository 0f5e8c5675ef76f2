from __future__ import annotations

from functools import partial

import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import IntegerType

from pricestrata.functions import dates, numbers, text
from tests.support import day, make_dataframe, utc_timestamp

# Maps each text format to (parser, expected values by valid input, invalid inputs that parse to null).
TEXT_CASES = {
    "number": (
        numbers.parse_number,
        {"1": 1.0, " -2.50 ": -2.5, "+.5": 0.5, "5.": 5.0, "1E3": 1000.0},
        [
            "",
            ".",
            "-",
            "(D)",
            "NaN",
            "inf",
            "1e999",
            "1,99",
            "2.5%",
            "1d",
            "0x1p3",
            "1 2",
        ],
    ),
    "grouped number": (
        numbers.parse_grouped_number,
        {"  1,234,567.5 ": 1234567.5},
        [",", "(NA)"],
    ),
    "integer": (
        numbers.parse_integer,
        {" 12 ": 12, "-3.0": -3, str(2**62 + 1): 2**62 + 1},
        ["1.5", "x", "9" * 30],
    ),
    "iso date": (
        dates.parse_iso_date,
        {"2024-02-29": day("2024-02-29")},
        [
            "2023-02-29",
            "2024-2-9",
            "2024-02",
            "2024-02-09 10:00",
            "2024-02-09\n",
            "0000-01-01",
        ],
    ),
    "us date": (
        dates.parse_us_date,
        {"02/03/2024": day("2024-02-03")},
        ["2/3/2024", "13/01/2024", "2024-02-03"],
    ),
    "month": (
        partial(dates.parse_month, separators=("-", "M", "-M")),
        dict.fromkeys(["2024-03", "2024M03", "2024-M03"], day("2024-03-01")),
        ["2024-13", "2024-Q1", "2024", "2024-03-01"],
    ),
    "month label": (
        dates.parse_month_label,
        {"Sep 2025": day("2025-09-01")},
        ["September 2025", "Sum 2025", "Total"],
    ),
    "period": (
        dates.month_of_period,
        {"M12": 12, "Q04": 10, "A01": 1},
        ["M13", "M00", "M1", "Q05", "S01", "m01"],
    ),
    "month name": (
        dates.month_of_name,
        {"January": 1, "December": 12},
        ["january", "Jan", "Annual value"],
    ),
    "year": (dates.parse_year, {"1999": 1999}, ["99", "20245", "2024.0"]),
    "timestamp": (
        dates.as_utc_timestamp,
        dict.fromkeys(
            ["2026-01-02", "2026-01-02T00:00:00", "2026-01-02T01:00:00.0+01:00"],
            utc_timestamp("2026-01-02"),
        ),
        ["soon"],
    ),
    "slug": (
        text.slug,
        {" Period  Date": "period_date", "(Currency)": "currency", "***": ""},
        [],
    ),
    "barcode": (text.canonical_barcode, {"00120": "120", " 01": " 01"}, ["000", ""]),
}


def evaluate(spark, column_fn, sql_type: str, values: list) -> list:
    input_df = make_dataframe(
        spark, f"value {sql_type}", [(value,) for value in values]
    )
    return input_df.select(column_fn(col("value"))).toArrow().column(0).to_pylist()


@pytest.mark.parametrize("kind", TEXT_CASES)
def test_parses_valid_text_and_returns_null_otherwise(spark, kind):
    parser, valid_cases, invalid_inputs = TEXT_CASES[kind]
    expected = valid_cases | dict.fromkeys([*invalid_inputs, None])
    assert (
        dict(zip(expected, evaluate(spark, parser, "string", list(expected))))
        == expected
    )


def test_dates_and_formatted_timestamps_use_utc(spark):
    timestamps = [
        utc_timestamp("2026-03-08 02:30:00.000001"),
        utc_timestamp("1969-12-31 23:59:59.5"),
    ]
    assert evaluate(spark, dates.utc_day, "timestamp", timestamps) == [
        day("2026-03-08"),
        day("1969-12-31"),
    ]
    expected_strings = ["20260308T023000.000001", "19691231T235959.500000"]
    assert evaluate(spark, dates.utc_stamp, "timestamp", timestamps) == expected_strings


def test_integer_year_converts_to_january_first(spark):
    as_date = partial(dates.as_date, stored_type=IntegerType())
    assert evaluate(spark, as_date, "int", [2027, 20270, None]) == [
        day("2027-01-01"),
        day("9999-01-01"),
        None,
    ]


def test_midpoint_falls_back_to_non_null_bound(spark):
    ranges_df = make_dataframe(
        spark,
        "low double, high double",
        [(1, 2), (None, 2), (1, None), (None, None), (1e308, 1e308)],
    )
    assert [
        row[0] for row in ranges_df.select(numbers.midpoint("low", "high")).collect()
    ] == [1.5, 2, 1, None, 1e308]
