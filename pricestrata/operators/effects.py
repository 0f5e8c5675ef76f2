"""Two-way fixed effects estimation by alternating projections."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, col, count, lit

from pricestrata.operators.joins import fits_broadcast, join_presalted, with_salt
from pricestrata.operators.skew import KeyDistribution
from pricestrata.session import ScratchTables, materialize

SWEEPS_PER_PLAN = 2


def fit_effects(
    df: DataFrame,
    subject_key: Sequence[str],
    control_key: Sequence[str],
    value_col: str,
    sweeps: int,
) -> DataFrame:
    """Model ``value_col`` as a subject effect plus a control effect, and return the subject effects.

    Subject effects are initialized to 0. Each sweep updates the control effects and then the subject effects to the
    mean residual after subtracting the other. The result has the ``subject_key`` columns, ``observations`` and
    ``effect``. Keys must not be null. If the effects are small enough to broadcast, the input is scanned but never
    shuffled. Otherwise, it is shuffled once per join key, and each sweep shuffles only the effects.
    """
    if sweeps < 1:
        raise ValueError("At least one sweep is needed.")
    with ScratchTables(df.sparkSession) as scratch, ExitStack() as stack:
        df = scratch.table(df.select(*subject_key, *control_key, value_col))
        join_subjects = _choose_join_strategy(df, subject_key, stack)
        join_controls = _choose_join_strategy(df, control_key, stack)
        mean_residual = avg(col(value_col) - col("effect")).alias("effect")

        fitted_df = df.withColumn("effect", lit(0.0))
        for sweep in range(1, sweeps + 1):
            control_effects = fitted_df.groupBy(*control_key).agg(mean_residual)
            subject_effects = (
                join_controls(control_effects)
                .groupBy(*subject_key)
                .agg(count("*").alias("observations"), mean_residual)
            )
            if sweep % SWEEPS_PER_PLAN == 0 and sweep < sweeps:
                subject_effects = scratch.table(subject_effects)
            fitted_df = join_subjects(subject_effects.drop("observations"))
        return materialize(subject_effects, "effects")


def _choose_join_strategy(
    df: DataFrame, key: Sequence[str], stack: ExitStack
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that joins per-key effects to ``df`` with either a broadcast join or a salted join.

    The strategy is chosen once because the effects table is the same size in every sweep.
    """
    if fits_broadcast(df.select(*key).distinct()):
        return lambda effects: df.join(broadcast(effects), list(key))
    hot_buckets = KeyDistribution.measure(df, key).hot
    salted_df = (
        with_salt(df, key, hot_buckets)
        .repartition(*key, "_salt")
        .sortWithinPartitions(*key, "_salt")
        .persist()
    )
    stack.callback(salted_df.unpersist)
    return lambda effects: join_presalted(salted_df, effects, key, "inner", hot_buckets)
