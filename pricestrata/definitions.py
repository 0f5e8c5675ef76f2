"""Reference SQL definitions of job results.

``sql/<job name>.sql``, next to a job's module, defines the job's expected output in DuckDB SQL and is not tuned for
scale. The definitions are independent of the Spark code, and the tests compare the two. A definition can include
another as a subquery with a placeholder such as ``{{analytics.current_market_prices}}``.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from importlib import resources

_SUBQUERY = re.compile(r"\{\{(\w+)\.(\w+)\}\}")


def sql_definition(job: Callable) -> str | None:
    """Return a job's reference SQL, or None if it has none because its result is approximate or not fully specified."""
    package = job.__module__.rpartition(".")[0]
    try:
        return read_definition(package, job.__name__) if package else None
    except FileNotFoundError:
        return None


def read_definition(package: str, name: str) -> str:
    """Read a package's SQL file as a single statement, recursively expanding subquery placeholders."""
    sql = (resources.files(package) / "sql" / f"{name}.sql").read_text(encoding="utf-8")
    return _SUBQUERY.sub(
        lambda match: read_definition(f"pricestrata.{match[1]}", match[2]), sql
    )
