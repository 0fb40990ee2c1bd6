"""Iterative outlier removal."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.operators.fences import is_out_of_bounds, with_fences
from wardlake.operators.joins import join_lookup
from wardlake.operators.quantiles import QUARTILES, count_values, weighted_quantiles
from wardlake.operators.schema import union_by_name
from wardlake.storage.scratch import materialize, release_materialized


def trim_outliers(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """Repeatedly drop each group's outliers and recompute its IQR fences until no outliers remain.

    Returns `rounds` (the number of iterations that removed values), `kept_count`,
    `removed_count` and the final `fence_low` and `fence_high`.

    The input is scanned once to count its distinct values. A group's remaining values always form
    an interval, so each iteration stores only its bounds and skips groups that have converged.
    """
    counts = materialize(count_values(df, value, by))
    initial_state = {
        "rounds": F.lit(0),
        "total": F.col("kept_count"),
        "keep_low": F.col("fence_low"),
        "keep_high": F.col("fence_high"),
    }
    state_updates = {
        "rounds": F.expr("rounds + 1"),
        "keep_low": F.greatest("keep_low", "fence_low"),
        "keep_high": F.least("keep_high", "fence_high"),
    }
    state_columns = [*by, *initial_state]
    state = materialize(_compute_fences(counts, by).withColumns(initial_state))
    while not (
        unconverged := state.filter("NOT settled").select(*state_columns)
    ).isEmpty():
        remaining = join_lookup(counts, unconverged, by).filter(
            F.isnotnull("rounds") & ~is_out_of_bounds("value", "keep_low", "keep_high")
        )
        updated = _compute_fences(remaining, state_columns).withColumns(state_updates)
        previous_state = state
        state = materialize(union_by_name([state.filter("settled"), updated]))
        release_materialized(previous_state)
    removed_expr = "total - kept_count AS removed_count"
    return state.selectExpr(
        *by, "rounds", "kept_count", removed_expr, "fence_low", "fence_high"
    )


def _compute_fences(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each group's fences and flag it as `settled` if its min and max are within them."""
    fences = with_fences(
        weighted_quantiles(counts, keys, {**QUARTILES, "min": 0.0, "max": 1.0})
    )
    min_is_outlier, max_is_outlier = (
        is_out_of_bounds(stat, "fence_low", "fence_high") for stat in ("min", "max")
    )
    return fences.withColumn("settled", ~(min_is_outlier | max_is_outlier)).selectExpr(
        *keys, "value_count AS kept_count", "fence_low", "fence_high", "settled"
    )
