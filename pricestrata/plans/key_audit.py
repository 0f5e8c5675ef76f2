"""Key audit: check that natural keys are granular enough, since compaction silently keeps only one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, when

from pricestrata.errors import raise_on_failures
from pricestrata.functions import all_not_null, quoted
from pricestrata.functions.text import fingerprint
from pricestrata.operators.dedup import content_columns, has_complete_key
from pricestrata.registry import DatasetSpec
from pricestrata.reporting import create_report_df
from pricestrata.store.lake import Lake

KEY_CONFLICTS_SCHEMA = """dataset string, fetched_keys bigint, conflicting_keys bigint, hidden_rows bigint,
    most_variants bigint, null_key_rows bigint"""


def find_key_conflicts(raw_df: DataFrame, natural_key: Sequence[str]) -> DataFrame:
    """Count, per dataset, the keys with conflicting rows within one fetch and the rows with a null key column.

    Rows from different fetches are revisions, so keeping the latest is correct. Distinct rows with the same key in
    one fetch mean that the key is too coarse or the source data is inconsistent.
    """
    key = [
        quoted(name)
        for name in dict.fromkeys([*natural_key, "dataset", "fetched_at"])
        if name in raw_df.columns
    ]
    key_counts_df = raw_df.groupBy(*key).agg(
        count_distinct(fingerprint(content_columns(raw_df.columns))).alias("_variants"),
        count("*").alias("_rows"),
    )
    variant_count = col("_variants")
    is_key_complete = all_not_null(*map(quoted, natural_key))
    return key_counts_df.groupBy("dataset").agg(
        count("*").alias("fetched_keys"),
        count_if(variant_count > 1).alias("conflicting_keys"),
        F.sum(variant_count - 1).alias("hidden_rows"),
        F.max(variant_count).alias("most_variants"),
        F.sum(when(is_key_complete, 0).otherwise(col("_rows"))).alias("null_key_rows"),
    )


def audit_keys(lake: Lake) -> DataFrame:
    """Run :func:`find_key_conflicts` on every dataset that has raw rows and a usable key.

    Raises ``DatasetsFailed`` if any dataset cannot be audited.
    """

    def audit_datasets(specs: Sequence[DatasetSpec]) -> dict[str, Row]:
        raw_df = lake.raw.read(specs)
        key = specs[0].natural_key
        if raw_df is None or not has_complete_key(raw_df.columns, key):
            return {}
        return {row.dataset: row for row in find_key_conflicts(raw_df, key).collect()}

    outcome = lake.run_per_scan(list(lake.registry), audit_datasets)
    return raise_on_failures(
        create_report_df(
            lake.spark, sorted(outcome.results.values()), KEY_CONFLICTS_SCHEMA
        ),
        outcome.failures,
    )


def natural_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per dataset, the distinct rows within a single fetch that deduplicating by natural key would drop."""
    return audit_keys(Lake.over_tables(spark, data_dir))
