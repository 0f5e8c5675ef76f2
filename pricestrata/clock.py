"""The current date and the default reference time for jobs."""

import datetime as dt

# Default as-of time for date and freshness checks in the predefined jobs on a data directory, fixed so that runs
# are reproducible. Lake jobs and the CLI use the system clock.
DEFAULT_NOW = dt.datetime(2026, 9, 1, tzinfo=dt.UTC)


def utc_today() -> dt.date:
    return dt.datetime.now(dt.UTC).date()
