"""Change detection between consecutive full snapshots of a collection, without a self-join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from pricestrata.operators.sequences import SkewAwareWindow, earlier_sum, previous
from pricestrata.session import materialize


def compare_snapshots(
    df: DataFrame, group_cols: Sequence[str], last_seen: Column, measure: Column
) -> DataFrame:
    """Count the members ``added``, ``dropped`` and ``kept`` for each group and snapshot (``fetched_at``).

    ``df`` has one row per snapshot and member, and ``last_seen`` is the time of that member's previous appearance.
    ``measure`` is aggregated over the retained members (0 if there are none); ``measure_so_far`` is its running total.

    A member is retained if it was last seen at ``previous_fetched_at``. No ``last_seen`` can be later than that, so
    each snapshot only needs the aggregates for its latest ``last_seen``.
    """
    snapshots = (
        df.groupBy(*group_cols, "fetched_at", last_seen.alias("seen_at"))
        .agg(count("*").alias("members"), measure.alias("measure"))
        .groupBy(*group_cols, "fetched_at")
        .agg(
            F.sum("members").alias("members"),
            F.max(struct("seen_at", "members", "measure")).alias("latest"),
        )
    )
    snapshots = materialize(snapshots, "snapshots")
    retained_stats = when(
        col("latest.seen_at") == col("previous.fetched_at"), col("latest")
    )
    compared = (
        SkewAwareWindow.plan(snapshots, group_cols, "fetched_at")
        .add(
            snapshots,
            previous=previous(struct("fetched_at", "members")),
            earlier=earlier_sum(retained_stats["measure"]),
        )
        .withColumns(
            {
                "kept": coalesce(retained_stats["members"], lit(0)),
                "measure": coalesce(retained_stats["measure"], lit(0)),
            }
        )
    )
    return compared.select(
        *group_cols,
        "fetched_at",
        col("previous.fetched_at").alias("previous_fetched_at"),
        (col("members") - col("kept")).alias("added"),
        (coalesce("previous.members", lit(0)) - col("kept")).alias("dropped"),
        "kept",
        "measure",
        (col("earlier") + col("measure")).alias("measure_so_far"),
    )
