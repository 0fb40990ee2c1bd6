"""Category frequencies: distributions, top-N lists and the mode of each group."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlake.operators.schema import union_by_name
from wardlake.storage.scratch import materialize

ALL = "all"


@dataclass(frozen=True)
class FrequencyMetric:
    """A metric that counts rows by category.

    Attributes:
        category: Column or expression to group by. Rows where it is null are not counted.
        top: Keep only the N most frequent categories, breaking ties by ascending category.
        always: Categories to include even when their count is zero.
    """

    category: Column | str
    top: int | None = None
    always: Sequence[str] = ()


def count_where(condition: Column) -> FrequencyMetric:
    """Build a metric that counts rows matching `condition` under the single category `all`."""
    return FrequencyMetric(F.when(condition, ALL), always=(ALL,))


def compute_frequencies(
    df: DataFrame, metrics: Mapping[str, FrequencyMetric], by: Sequence[str] = ()
) -> DataFrame:
    """Compute all `metrics` in one pass, returning `metric`, `category` and `value` per group."""
    keys = [*by, "metric", "category"]
    counts = (
        df.select(*by, *(metric.category for metric in metrics.values()))
        .toDF(*by, *metrics)
        .unpivot(list(by), None, "metric", "category")
        .withColumn("value", F.expr("1L"))
    )

    def sum_counts(partial_counts: DataFrame) -> DataFrame:
        return partial_counts.groupBy(*keys).agg(F.expr("sum(value) AS value"))

    if required := [
        (name, label) for name, metric in metrics.items() for label in metric.always
    ]:
        counts = materialize(sum_counts(counts)) if by else counts
        groups = (
            counts.select(*by).distinct() if by else df.sparkSession.range(0, 1, 1, 1)
        )
        labels = F.stack(
            F.lit(len(required)), *(F.lit(text) for pair in required for text in pair)
        )
        zeros = groups.select(
            *by, labels.alias("metric", "category"), F.expr("0L AS value")
        )
        counts = union_by_name([counts, zeros])
    limits = {name: metric.top for name, metric in metrics.items() if metric.top}
    return _keep_top_categories(
        sum_counts(counts).filter("category IS NOT NULL"), limits, by
    )


def _keep_top_categories(
    counts: DataFrame, limits: Mapping[str, int], by: Sequence[str]
) -> DataFrame:
    """Keep the top N categories of each metric that has a limit.

    A constant bound on the rank lets Spark also apply the limit within each task before the
    shuffle. For metrics without a limit, each category is its own window partition and ranks first.
    """
    if not limits:
        return counts
    limit = F.coalesce(
        *(F.when(F.col("metric") == name, top_n) for name, top_n in limits.items())
    )
    window = Window.partitionBy(
        *by, "metric", F.when(limit.isNull(), F.col("category"))
    )
    rank = F.row_number().over(window.orderBy(F.desc("value"), "category"))
    ranked = counts.withColumn("place", rank).filter(f"place <= {max(limits.values())}")
    return ranked.filter(F.col("place") <= F.coalesce(limit, F.lit(1))).drop("place")


def most_frequent(
    df: DataFrame, value: str, by: Sequence[str], conditions: Mapping[str, Column]
) -> DataFrame:
    """Return each group's `top_value`, `top_count` and a row count for each of `conditions`.

    `top_value` is the most frequent non-null value, with ties broken by ascending value.
    Pre-aggregating by group and value avoids collecting all of a group's values in one task.
    """
    per_value = df.groupBy(*by, value).agg(
        F.expr(f"count(`{value}`) AS occurrences"),
        *(F.count_if(condition).alias(name) for name, condition in conditions.items()),
    )
    per_group = per_value.groupBy(*by).agg(
        F.expr(f"min(STRUCT(-occurrences AS rank, `{value}` AS value)) AS top"),
        *(F.expr(f"sum(`{name}`) AS `{name}`") for name in conditions),
    )
    return per_group.selectExpr(
        *by, *conditions, "top.value AS top_value", "-top.rank AS top_count"
    )
