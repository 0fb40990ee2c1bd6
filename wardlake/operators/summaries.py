"""Summary statistics and histograms for numeric columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.operators.fences import TOLERANCE
from wardlake.operators.joins import join_lookup
from wardlake.operators.quantiles import count_values, weighted_quantiles
from wardlake.storage.scratch import materialize

HISTOGRAM_BINS = 20


def describe(
    df: DataFrame, value: str, by: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute `count`, `mean`, `min`, `max` and exact `quantiles` of each group's non-null values.

    A group with no non-null values has a count of 0 and null for the other statistics.
    """
    values = df.select(*by, F.expr(f"DOUBLE(`{value}`) AS value"))
    counts = materialize(
        values.groupBy(*by, "value").agg(F.expr("count(value) AS weight"))
    )
    stats_df = counts.groupBy(*by).agg(
        F.expr("coalesce(sum(weight), 0) AS count"),
        F.expr("try_divide(sum(value * weight), sum(weight)) AS mean"),
        F.expr("min(value) AS min"),
        F.expr("max(value) AS max"),
    )
    quantiles_df = weighted_quantiles(counts.filter("weight > 0"), by, quantiles)
    return join_lookup(stats_df, quantiles_df.drop("value_count"), by)


def histogram(
    df: DataFrame, value: str, by: Sequence[str] = (), bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Compute an equal-width histogram between each group's minimum and maximum.

    Returns `bin` (1-based), `bin_low`, `bin_high` and `count`, including empty bins. Each bin
    includes its lower edge, and the last also includes its upper edge. If all values are equal, the
    range is widened by 0.5 on each side. Groups with no non-null values are omitted.
    """
    counts = materialize(count_values(df, value, by))
    ranges = (
        counts.groupBy(*by)
        .agg(F.expr("min(value) AS smallest"), F.expr("max(value) AS largest"))
        .withColumn("margin", F.expr("IF(smallest = largest, 0.5D, 0D)"))
        .selectExpr(*by, "smallest - margin AS low", "largest + margin AS high")
    )
    width = f"((high - low) / {bins})"
    bin_index = F.expr(
        f"INT(least(floor(try_divide(value - low + {TOLERANCE}, {width})), {bins - 1}))"
    )
    bin_counts = (
        join_lookup(counts, ranges, by)
        .withColumn("place", bin_index)
        .groupBy(*by, "low", "high")
        .agg(
            F.array(
                *(
                    F.expr(f"sum(IF(place = {index}, weight, 0))")
                    for index in range(bins)
                )
            ).alias("counts")
        )
    )
    return bin_counts.selectExpr(
        "*", "posexplode(counts) AS (place, count)"
    ).selectExpr(
        *by,
        "place + 1 AS bin",
        f"low + place * {width} AS bin_low",
        f"IF(place + 1 = {bins}, high, low + (place + 1) * {width}) AS bin_high",
        "count",
    )
