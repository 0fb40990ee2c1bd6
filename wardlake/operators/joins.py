"""Skew-aware lookup joins.

A lookup table is broadcast if its measured size allows. Otherwise both sides are shuffled, and hot
keys detected by sampling are salted across multiple tasks. Sampling affects only the partitioning,
never the join result. It needs an extra scan of the keys, so the input should be cheap to read.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.storage.scratch import is_broadcastable, materialize, with_known_size

# Target maximum number of rows per join task for a single key.
ROWS_PER_TASK_SETTING = "spark.wardlake.join.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 250_000

# Caps the broadcast list of hot keys. Any key left out accounts for under 1/10,000 of the rows.
MAX_HOT_KEYS = 10_000

_SAMPLED_PER_TASK = 100


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the session's target maximum number of rows per task for a single key."""
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK)))


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on `keys` using null-safe equality, keeping the left side's key columns."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = [F.equal_null(key, right_key) for key, right_key in right_keys.items()]
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def join_lookup(df: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left-join `df` to `lookup`, which must be unique on `keys`.

    The join is null-safe, and unmatched rows get nulls. If `keys` is empty, the lookup's single
    row is added as literal columns.
    """
    if keys:
        return _skew_aware_join(df, with_known_size(lookup), keys, "left")
    row = lookup.first() or dict.fromkeys(lookup.columns)
    return df.withColumns(
        {name: F.lit(row[name]).cast(dtype) for name, dtype in lookup.dtypes}
    )


def flag_members(
    df: DataFrame,
    keys_df: DataFrame,
    flag_column: str,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Add a boolean `flag_column` marking rows whose key is in `keys_df`, which must be distinct.

    If `df` is expensive to read, pass a cheaper DataFrame with the same keys as `sample_from`.
    """
    flags = with_known_size(keys_df).withColumn(flag_column, F.lit(True))
    joined = _skew_aware_join(df, flags, keys_df.columns, "left", sample_from)
    return joined.withColumn(flag_column, F.isnotnull(flag_column))


def semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows whose key is in `keys_df`, a DataFrame of distinct keys."""
    return _skew_aware_join(df, with_known_size(keys_df), keys_df.columns, "left_semi")


def anti_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows whose key is not in `keys_df`, a DataFrame of distinct keys."""
    return _skew_aware_join(df, with_known_size(keys_df), keys_df.columns, "left_anti")


def join_aggregates(
    df: DataFrame, aggregates: Sequence[DataFrame], keys: Sequence[str]
) -> DataFrame:
    """Left-join DataFrames that were just aggregated by `keys`. Null keys never match.

    The aggregates are already partitioned by key, so without hot keys only `df` is shuffled, once.
    """
    df, aggregates, keys = _salt(df, aggregates, keys, _find_hot_keys(df, keys))
    for aggregate in aggregates:
        df = df.join(aggregate.hint("merge"), keys, "left")
    return df.drop("_salt")


def _skew_aware_join(
    df: DataFrame,
    sized_lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    if is_broadcastable(sized_lookup):
        return join_null_safe(df, F.broadcast(sized_lookup), keys, how)
    hot_keys = _find_hot_keys(df if sample_from is None else sample_from, keys)
    df, (lookup,), keys = _salt(df, [sized_lookup], keys, hot_keys)
    return join_null_safe(df, lookup, keys, how).drop("_salt")


def _salt(
    df: DataFrame,
    lookups: Sequence[DataFrame],
    keys: Sequence[str],
    hot_keys: DataFrame | None,
) -> tuple[DataFrame, Sequence[DataFrame], list[str]]:
    """Return the join inputs and join keys, adding a `_salt` key if there are hot keys."""
    if hot_keys is None:
        return df, lookups, list(keys)

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        joined = join_null_safe(side, F.broadcast(hot_keys), keys, "left")
        return joined.withColumn("_salt", salt).drop("_tasks")

    # Use a row hash rather than a random salt so that retried tasks route rows the same way.
    # Include the partition id because narrow rows are often identical.
    n_tasks = F.coalesce("_tasks", F.lit(1))
    hash_columns = [name for name, dtype in df.dtypes if "map<" not in dtype]
    salted_df = add_salt(
        df, F.pmod(F.xxhash64(F.spark_partition_id(), *hash_columns), n_tasks)
    )
    replicated = [
        add_salt(lookup, F.explode(F.sequence(F.lit(0), n_tasks - 1)))
        for lookup in lookups
    ]
    return salted_df, replicated, [*keys, "_salt"]


def _find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Detect hot keys by sampling. Return each with the number of `_tasks` it needs, or None."""
    if is_broadcastable(df):
        return None
    limit = get_rows_per_task(df.sparkSession)
    fraction = min(1.0, _SAMPLED_PER_TASK / limit)
    sample = df.select(*keys).sample(fraction=fraction, seed=0)
    task_counts = sample.groupBy(*keys).agg(
        F.ceil(F.count("*") / (fraction * limit)).alias("_tasks")
    )
    hot_keys = materialize(
        task_counts.filter("_tasks > 1").orderBy(F.desc("_tasks")).limit(MAX_HOT_KEYS)
    )
    return None if hot_keys.isEmpty() else hot_keys
