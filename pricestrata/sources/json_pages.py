"""Parse records from landed JSON responses.

Fields are read as strings because feeds send both quoted and unquoted numbers; the ingest jobs cast them.
"""

from __future__ import annotations

import secrets
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    concat,
    from_json,
    get,
    json_object_keys,
    lit,
    posexplode_outer,
    size,
    try_parse_json,
    try_variant_get,
    when,
)

from pricestrata.functions import quoted
from pricestrata.operators.skew import repartition_if_needed
from pricestrata.sources.records import arrival

PAGE_COLUMNS = ("feed", "mode", "fetched_at", "request")

# The envelope keys are random so that a response body cannot spoof them.
_CONTENT = secrets.token_hex(8)
_SEAL = secrets.token_hex(8)
_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}


def string_struct_type(field_names: Sequence[str]) -> str:
    """Return the DDL for a struct whose fields are all strings."""
    return "struct<" + ", ".join(f"{quoted(name)} string" for name in field_names) + ">"


def with_document(pages_df: DataFrame, document_type: str) -> DataFrame:
    """Parse landed pages with :func:`parse_bodies`, repartitioning if needed to use all cores."""
    return parse_bodies(repartition_if_needed(pages_df, "page_id"), document_type)


def parse_bodies(pages_df: DataFrame, document_type: str) -> DataFrame:
    """Parse ``body`` as ``document_type`` into a ``document`` column, null unless the entire body is valid JSON.

    Spark's parser stops after the first value and returns partial results for truncated input. To detect this, the
    body is wrapped in an envelope, which parses to exactly its own two keys only if the body is one complete value.
    A body with a type mismatch, such as a number in an array of records, is reparsed as a variant. This is slower,
    but loses only the mismatched value and preserves its siblings.
    """
    envelope = concat(
        lit(f'{{"envelope":{{"{_CONTENT}":['), col("body"), lit(f'],"{_SEAL}":[]}}}}')
    )
    envelope_schema = f"envelope map<string, array<{document_type}>>"
    variant_fallback = try_variant_get(
        try_parse_json(envelope), "$", f"struct<{envelope_schema}>"
    )
    parsed = col("_parsed")
    is_complete = (
        (size(parsed) == 2) & parsed[_SEAL].isNotNull() & (size(parsed[_CONTENT]) == 1)
    )
    return (
        pages_df.withColumn(
            "_parsed",
            from_json(envelope, f"{envelope_schema}, misfit string", _STRICT_JSON),
        )
        .withColumn(
            "_parsed",
            when(parsed["misfit"].isNull(), parsed["envelope"]).otherwise(
                variant_fallback["envelope"]
            ),
        )
        .withColumn("document", when(is_complete, get(parsed[_CONTENT], 0)))
        .drop("_parsed")
    )


def has_member(key: str) -> Column:
    """Check whether ``body`` has a top-level key, even with a null value. A substring check avoids most parsing."""
    has_key = coalesce(array_contains(json_object_keys("body"), key), lit(False))
    return col("body").contains(f'"{key}"') & has_key


def explode_records(documents_df: DataFrame, records: Column) -> DataFrame:
    """Explode ``records`` into one row per element, with its fields, the page columns and ``arrival``.

    A page without records produces one row of null fields, which the ingest jobs drop. Filtering out such pages
    first would parse every body twice.
    """
    exploded_df = documents_df.select(
        "page_id", *PAGE_COLUMNS, posexplode_outer(records).alias("position", "record")
    )
    return exploded_df.select(
        *PAGE_COLUMNS, arrival("page_id", "position").alias("arrival"), "record.*"
    )


def read_records(
    pages_df: DataFrame, path: Sequence[str], field_names: Sequence[str]
) -> DataFrame:
    """Read flat records from the JSON array at ``path``. An empty path means the body itself is the array."""
    document_type = f"array<{string_struct_type(field_names)}>"
    for key in reversed(path):
        document_type = f"struct<{quoted(key)} {document_type}>"
    records = col(".".join(["document", *map(quoted, path)]))
    return explode_records(with_document(pages_df, document_type), records)
