"""Deduplicate rows and count duplicates without shuffling unused columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlake.operators.schema import quote_identifier

FINGERPRINT_COLUMNS = ("fingerprint_a", "fingerprint_b")


def select_with_fingerprint(
    df: DataFrame, columns: Sequence[Column | str]
) -> DataFrame:
    """Select `columns`, followed by a 128-bit hash of the other columns in `FINGERPRINT_COLUMNS`.

    The result has the same duplicates as the full rows. Across a trillion rows, the probability of
    any hash collision is below 1e-12.
    """
    remaining = df.drop(
        *(column for column in columns if isinstance(column, str))
    ).dtypes
    # xxhash64 skips nulls, so add null flags to distinguish which columns are null.
    null_flags = ", ".join(f"isnull({quote_identifier(name)})" for name, _ in remaining)
    # An array is hashed in a loop, which keeps the generated code small.
    strings = ", ".join(
        quote_identifier(name) for name, dtype in remaining if dtype == "string"
    )
    non_strings = (
        quote_identifier(name) for name, dtype in remaining if dtype != "string"
    )
    hash_args = ", ".join([f"array({null_flags})", f"array({strings})", *non_strings])
    hashes = (
        f"xxhash64({seed}, {hash_args}) AS {name}"
        for seed, name in enumerate(FINGERPRINT_COLUMNS)
    )
    return df.select(*columns, *map(F.expr, hashes))


def deduplicate(df: DataFrame) -> DataFrame:
    """Remove duplicate rows, then drop any fingerprint columns."""
    return df.distinct().drop(*FINGERPRINT_COLUMNS)


def deduplicate_with_counts(
    df: DataFrame, clustered_by: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate full or fingerprinted rows, adding each row's occurrence count as `copies`.

    Rows already clustered by their partition columns (`clustered_by`) are counted without a
    shuffle, reusing the sort that the write requires. An aggregate would also need hash tables.
    """
    if not clustered_by:
        return (
            df.groupBy(*df.columns)
            .agg(F.expr("count(*) AS copies"))
            .drop(*FINGERPRINT_COLUMNS)
        )
    window = Window.partitionBy(*clustered_by, *df.drop(*clustered_by).columns).orderBy(
        *clustered_by
    )
    counts = {"copies": F.count("*").over(window), "_copy": F.row_number().over(window)}
    # Adding zero normalizes -0.0 to 0.0, matching groupBy.
    normalized = {
        name: df[name] + 0 for name, dtype in df.dtypes if dtype in ("double", "float")
    }
    deduplicated_df = df.withColumns(counts).filter("_copy = 1")
    return deduplicated_df.withColumns(normalized).drop("_copy", *FINGERPRINT_COLUMNS)
