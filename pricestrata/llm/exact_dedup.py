"""Exact deduplication using three-stage salted aggregation, so no task receives a large group of duplicates.

1. Each task pre-aggregates the duplicates in its own partition.
2. The partial results are shuffled by digest and a per-task salt, which spreads hot keys across partitions.
3. The best row of each salted group is shuffled by digest alone, giving at most one row per text and salt.

The digest is only used for partitioning. Every stage compares the full content.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    first,
    isnotnull,
    isnull,
    length,
    lit,
    row_number,
    sha2,
    size,
    spark_partition_id,
    struct,
    unhex,
    when,
    xxhash64,
)

from pricestrata.llm.columns import or_empty
from pricestrata.operators.joins import join_group_aggregates
from pricestrata.session import materialize
from pricestrata.workers import Batches, map_batches

LOCAL_GROUPS_SCHEMA = "content string, chars int, doc_id bigint, members array<bigint>"


def sha256(content: Column) -> Column:
    return unhex(sha2(content, 256))


def find_exact_duplicates(
    docs: DataFrame,
    normalise: Callable[[Column], Column] = or_empty,
    digest: Callable[[Column], Column] = sha256,
    salts: int = 256,
) -> DataFrame:
    """Group documents by normalised text and return ``doc_id, keep_id, group_size, kept, digest`` per input row.

    Each group keeps the row with the longest original text, breaking ties by lowest id (nulls last).

    Null text is treated as empty, and texts are compared in full regardless of length. Duplicate rows are all counted
    and returned; ``kept`` is true for every row with the retained id. Other columns are dropped. Empty input yields
    an empty result.
    """
    texts = docs.select(
        or_empty(normalise(or_empty("text"))).alias("content"),
        length(or_empty("text")).alias("chars"),
        col("doc_id").cast("bigint").alias("doc_id"),
    )
    local_groups = map_batches(texts, _merge_locally, LOCAL_GROUPS_SCHEMA).select(
        digest(col("content")).alias("digest"),
        (spark_partition_id() % salts).alias("salt"),
        # The last field distinguishes two texts that share an id if their digests collide.
        struct(-col("chars"), isnull("doc_id"), "doc_id", xxhash64("content")).alias(
            "best"
        ),
        size("members").cast("bigint").alias("group_size"),
        "content",
        "members",
    )
    salted = _merge_groups(local_groups, col("salt")).withColumn(
        "salt_best", col("best")
    )
    # The best row per salt enters the final merge without its member ids. The ids go through the same shuffle, still
    # salted, so the texts are scanned once and the ids reach the same partition however a retried task batches them.
    is_best = col("won_salt")
    split = salted.withColumn(
        "won_salt", explode(array_distinct(array(lit(False), isnotnull("content"))))
    )
    split = split.withColumns(
        {
            "content": when(is_best, col("content")),
            "members": when(~is_best, col("members")),
        }
    )
    merged = _merge_groups(split, when(~is_best, col("salt")))
    merged = materialize(merged.drop("content"), "copies")

    join_keys = ["digest", "salt", "salt_best"]
    group_results = merged.filter("won_salt").select(
        *join_keys, col("best.doc_id").alias("keep_id"), "group_size"
    )
    members = join_group_aggregates(
        merged.select(*join_keys, "members"), group_results, join_keys
    )
    members = members.withColumn("doc_id", explode("members"))
    is_kept = col("doc_id").eqNullSafe(col("keep_id"))
    return members.select(
        "doc_id", "keep_id", "group_size", is_kept.alias("kept"), "digest"
    )


def _merge_locally(batches: Batches) -> Batches:
    """Aggregate by content within each Arrow batch, which bounds both memory usage and member list size."""
    include_nulls = pc.ScalarAggregateOptions(skip_nulls=False)
    for batch in batches:
        ranked = pa.table(batch).sort_by(
            [("chars", "descending"), ("doc_id", "ascending")]
        )
        groups = ranked.group_by("content", use_threads=False).aggregate(
            [
                ("chars", "first", include_nulls),
                ("doc_id", "first", include_nulls),
                ("doc_id", "list"),
            ]
        )
        groups = groups.select(
            ["content", "chars_first", "doc_id_first", "doc_id_list"]
        )
        yield from groups.rename_columns(
            ["content", "chars", "doc_id", "members"]
        ).to_batches()


def _merge_groups(groups: DataFrame, salt: Column) -> DataFrame:
    """Compute ``best`` and ``group_size`` per digest, salt and content. Only the first row retains its content."""
    window = Window.partitionBy("digest", "meeting", "content").orderBy("best")
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    merged_cols = {
        "content": when(row_number().over(window) == 1, col("content")),
        "best": first("best").over(unbounded_window),
        "group_size": F.sum("group_size").over(unbounded_window),
    }
    return (
        groups.withColumn("meeting", salt)
        .repartition("digest", "meeting")
        .withColumns(merged_cols)
        .drop("meeting")
    )
