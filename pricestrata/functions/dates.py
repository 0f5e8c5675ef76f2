"""Parse the date and period formats used by feeds. A period is represented by its first day."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    concat,
    date_from_unix_date,
    dayofmonth,
    floor,
    lit,
    lpad,
    make_date,
    nullif,
    pmod,
    substring,
    trim,
    try_to_date,
    unix_micros,
    unix_seconds,
    when,
)
from pyspark.sql.types import DataType, DateType, IntegralType, TimestampType

from pricestrata.functions import ColumnOrName, as_column

MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)

SECONDS_PER_DAY = 86_400
_YEAR = r"(?!0000)\d{4}"


def _parse_date_strict(text: ColumnOrName, regex: str, date_format: str) -> Column:
    """Parse a date only if the text fully matches ``regex``, regardless of the session's time parser policy."""
    text = as_column(text)
    return when(text.rlike(rf"\A{regex}\z"), try_to_date(text, date_format))


def parse_iso_date(text: ColumnOrName) -> Column:
    """Parse a date like 2024-01-31, returning null if invalid."""
    text = as_column(text)
    return when(text.rlike(rf"\A{_YEAR}-\d\d-\d\d\z"), text.try_cast("date"))


def parse_us_date(text: ColumnOrName) -> Column:
    """Parse a date like 01/31/2024, returning null if invalid."""
    return _parse_date_strict(text, rf"\d\d/\d\d/{_YEAR}", "MM/dd/yyyy")


def parse_month_label(text: ColumnOrName) -> Column:
    """Parse a month like 'Jan 2024', returning null if invalid."""
    return _parse_date_strict(text, rf"[A-Za-z]{{3}} {_YEAR}", "MMM yyyy")


def parse_month(text: ColumnOrName, separators: tuple[str, ...] = ("-",)) -> Column:
    """Parse a year and two-digit month joined by one of ``separators`` (2024-01, 2024M01), returning null if invalid."""
    text = as_column(text)
    is_valid = text.rlike(rf"\A{_YEAR}(?:{'|'.join(separators)})(?:0[1-9]|1[0-2])\z")
    return when(
        is_valid,
        concat(substring(text, 1, 4), lit("-"), substring(text, -2, 2)).try_cast(
            "date"
        ),
    )


def parse_year(text: ColumnOrName) -> Column:
    """Parse a four-digit year as an integer, returning null if invalid."""
    text = as_column(text)
    return when(text.rlike(rf"\A{_YEAR}\z"), text.try_cast("int"))


def month_of_name(name: ColumnOrName) -> Column:
    """Return the month number (1 to 12) for an exact English month name, otherwise null."""
    return nullif(
        array_position(lit(list(MONTH_NAMES)), as_column(name)).cast("int"), lit(0)
    )


def month_of_period(code: ColumnOrName) -> Column:
    """Return the first month of period M01 to M12, Q01 to Q04 or A01. Codes for averages, such as M13, return null."""
    code = as_column(code)
    period_number = substring(code, 2, 2).try_cast("int")
    return (
        when(code.rlike(r"\AM(?:0[1-9]|1[0-2])\z"), period_number)
        .when(code.rlike(r"\AQ0[1-4]\z"), period_number * 3 - 2)
        .when(code == "A01", 1)
    )


def month_start(year: ColumnOrName, month: ColumnOrName) -> Column:
    """Return the first day of the month for an integer year and month, or null if either is out of range."""
    year, month = as_column(year), as_column(month)
    return make_date(
        when(year.between(1, 9999), year), when(month.between(1, 12), month), lit(1)
    )


def year_start(year: ColumnOrName) -> Column:
    """Return 1 January of the given year."""
    return month_start(year, lit(1))


def month_ordinal(date: ColumnOrName) -> Column:
    """Return the number of months since year 0. Subtracting two ordinals gives their difference in calendar months."""
    return F.year(date) * 12 + F.month(date) - 1


def utc_day(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def format_date_key(date: ColumnOrName) -> Column:
    """Format a date as a sortable string like 20260831. Arithmetic is several times faster than a date formatter."""
    return (F.year(date) * 10_000 + F.month(date) * 100 + dayofmonth(date)).cast(
        "string"
    )


def utc_stamp(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as a sortable, path-safe UTC string like 20260831T031202.125000."""
    second_of_day = pmod(unix_seconds(timestamp), lit(SECONDS_PER_DAY))
    hhmmss = (
        floor(second_of_day / 3600) * 10_000
        + floor(second_of_day % 3600 / 60) * 100
        + second_of_day % 60
    )
    micros = pmod(unix_micros(timestamp), lit(1_000_000))
    hhmmss, micros = (lpad(part.cast("string"), 6, "0") for part in (hhmmss, micros))
    return concat(
        format_date_key(utc_day(timestamp)), lit("T"), hhmmss, lit("."), micros
    )


def as_date(value: ColumnOrName, stored_type: DataType) -> Column:
    """Convert a date, timestamp, string or integer year column to a date."""
    value = as_column(value)
    if isinstance(stored_type, DateType):
        return value
    if isinstance(stored_type, TimestampType):
        return utc_day(value)
    if isinstance(stored_type, IntegralType):
        return year_start(when(value > 9999, 9999).otherwise(value))
    return value.cast("string").try_cast("date")


def as_utc_timestamp(text: ColumnOrName) -> Column:
    """Parse an ISO timestamp, defaulting to UTC if it has no offset and to midnight if it has no time."""
    text = trim(text)
    text_with_zone = (
        when(text.rlike(r":\d\d(?:\.\d+)?\s*(?:Z|UTC|[+-][\d:]+)\z"), text)
        .when(text.contains(":"), concat(text, lit("Z")))
        .otherwise(concat(text, lit(" 00:00:00Z")))
    )
    return text_with_zone.try_cast("timestamp")
