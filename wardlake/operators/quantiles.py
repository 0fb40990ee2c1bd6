"""Exact quantiles for groups of any size.

Spark's `percentile` keeps every distinct value of a group in one task's memory, so it is used only
when the input is known to be small. Otherwise the values go through a distributed sort and the
target ranks are looked up. Groups known to fit in one task are each sorted within that task, which
avoids materializing intermediate results.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlake.operators.joins import join_null_safe
from wardlake.storage.scratch import is_broadcastable, materialize, with_known_size

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def count_values(frame: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """Return each group's distinct non-null values (`value`) and their frequencies (`weight`)."""
    values = frame.select(*by, F.expr(f"DOUBLE(`{value}`) AS value")).filter(
        "value IS NOT NULL"
    )
    return values.groupBy(*by, "value").agg(F.expr("count(*) AS weight"))


def exact_quantiles(
    frame: DataFrame,
    value: str,
    by: Sequence[str],
    quantiles: Mapping[str, float],
    small_groups: bool = False,
) -> DataFrame:
    """Return `value_count` and one column per quantile for each group with non-null values.

    Quantile p is linearly interpolated at position p * (n - 1) of the n sorted values.
    Set `small_groups` if every group fits in one task. It affects performance only.
    """
    counts = count_values(frame, value, by)
    counts = counts if small_groups else with_known_size(counts)
    return weighted_quantiles(counts, by, quantiles, small_groups)


def weighted_quantiles(
    counts: DataFrame,
    by: Sequence[str],
    quantiles: Mapping[str, float],
    small_groups: bool = False,
) -> DataFrame:
    """Compute `exact_quantiles` from the pre-aggregated output of `count_values`."""
    if not is_broadcastable(counts):
        return _quantiles_by_rank(counts, by, quantiles, small_groups)
    percentiles = F.percentile("value", list(quantiles.values()), counts["weight"])
    # Partial aggregates of `percentile` are slow to serialise, so shuffle the counts instead.
    parallelism = counts.sparkSession.sparkContext.defaultParallelism
    repartitioned = counts.repartition(parallelism, *by) if by else counts
    return repartitioned.groupBy(*by).agg(
        F.expr("sum(weight) AS value_count"),
        *(
            F.get(percentiles, index).alias(name)
            for index, name in enumerate(quantiles)
        ),
    )


def _quantiles_by_rank(
    counts: DataFrame,
    by: Sequence[str],
    quantiles: Mapping[str, float],
    small_groups: bool,
) -> DataFrame:
    """Rank each group's values and interpolate at the quantile positions."""
    positions = {name: p * (F.col("value_count") - 1) for name, p in quantiles.items()}

    def value_at(rank: Column) -> Column:
        value = F.max(
            F.when(_contains_rank(rank, "value_end", "weight"), F.col("value"))
        )
        return value.over(Window.partitionBy(*by)) if small_groups else value

    def interpolate(position: Column) -> Column:
        low_rank = F.floor(position)
        high_rank = F.ceil(position)
        low = value_at(low_rank)
        high = value_at(high_rank)
        interpolated = (high_rank - position) * low + (position - low_rank) * high
        return F.when(low == high, low).otherwise(interpolated)

    exprs = [interpolate(position).alias(name) for name, position in positions.items()]
    if small_groups:
        # The groups are already sorted, so a window avoids the hash tables an aggregate would need.
        last_rows = (
            _rank_groups(counts, by)
            .select("*", *exprs)
            .filter("value_end = value_count")
        )
        return last_rows.select(*by, "value_count", *quantiles)
    target_ranks = [
        fn(position) for position in positions.values() for fn in (F.floor, F.ceil)
    ]
    return (
        _rank_slices(counts, by, target_ranks).groupBy(*by, "value_count").agg(*exprs)
    )


def _contains_rank(rank: Column, end: str, size: str) -> Column:
    return rank.between(F.col(end) - F.col(size), F.col(end) - 1)


def _rank_groups(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add each value's cumulative weight (`value_end`) and its group's total (`value_count`)."""
    window = Window.partitionBy(*by).orderBy("value")
    weight = F.sum("weight")
    unbounded = window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return counts.withColumns(
        {"value_end": weight.over(window), "value_count": weight.over(unbounded)}
    )


def _rank_slices(
    counts: DataFrame, by: Sequence[str], target_ranks: Sequence[Column]
) -> DataFrame:
    """Range-partition the values into slices and rank only the slices containing a target rank."""
    # Range boundaries are sampled, so materialize the slices to keep both reads consistent.
    partitioned = materialize(
        counts.repartitionByRange(*by, "value").withColumn(
            "slice", F.spark_partition_id()
        )
    )
    window = Window.partitionBy(*by)
    # Once its size is known, this can be broadcast to select slices without shuffling the rest.
    target_slices = materialize(
        partitioned.groupBy(*by, "slice")
        .agg(F.sum("weight").alias("slice_size"))
        .withColumn("slice_end", F.sum("slice_size").over(window.orderBy("slice")))
        .withColumn("value_count", F.sum("slice_size").over(window))
        .filter(
            F.greatest(
                *(
                    _contains_rank(rank, "slice_end", "slice_size")
                    for rank in target_ranks
                )
            )
        )
    )
    cumulative_weight = F.sum("weight").over(
        Window.partitionBy(*by, "slice").orderBy("value")
    )
    return join_null_safe(
        partitioned, target_slices, [*by, "slice"], "inner"
    ).withColumn(
        "value_end", F.col("slice_end") - F.col("slice_size") + cumulative_weight
    )
