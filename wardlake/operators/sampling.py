"""Deterministic fixed-size sampling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlake.operators.joins import join_lookup
from wardlake.storage.scratch import materialize


def sample_per_group(
    df: DataFrame,
    by: Sequence[str],
    columns: Sequence[str],
    sample_size: int,
    seed: int = 0,
) -> DataFrame:
    """Sample up to `sample_size` rows from each group of distinct rows and add `group_size`.

    The rows with the lowest hash of all columns are selected, so the sample does not depend on row
    order or partitioning. Only about 2 * sample_size + 200 of each group's lowest hashes are
    sorted. The probability that this leaves fewer than `sample_size` rows is below exp(-100).
    """
    sort_key = F.xxhash64(F.lit(seed), *df.columns) / 2.0**64 + 0.5
    hashed_df = materialize(df.select(*by, *columns, sort_key.alias("ticket")))
    group_sizes = hashed_df.groupBy(*by).agg(F.expr("count(*) AS group_size"))
    window = Window.partitionBy(*by).orderBy("ticket", *columns)
    return (
        join_lookup(hashed_df, group_sizes, by)
        .filter(f"ticket * group_size <= {2 * sample_size + 200}")
        .withColumn("place", F.row_number().over(window))
        .filter(f"place <= {sample_size}")
        .select(*by, "group_size", *columns)
    )
