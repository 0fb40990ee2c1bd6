"""Fuzzy matching of strings at edit distance 1 without an all-pairs comparison."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.operators.joins import semi_join
from wardlake.storage.scratch import materialize


def find_one_edit_pairs(
    df: DataFrame, blocking_keys: Sequence[str], text_column: str
) -> DataFrame:
    """Find all pairs of strings at Levenshtein distance 1 (in code points) within each block.

    Returns the blocking keys plus `one` and `other`, where `one` is the smaller string.

    Two strings are one edit apart when they share the prefix and suffix around a gap of at most one
    code point. Each string gets a join key for every such gap, followed by a self-join, so the cost
    scales with the amount of text and the number of true matches rather than with block size.
    """
    strings = df.select(*blocking_keys, F.col(text_column).alias("spelling"))
    multi_value_blocks = (
        strings.groupBy(*blocking_keys)
        .agg(F.expr("min(spelling) != max(spelling) AS varied"))
        .filter("varied")
        .select(*blocking_keys)
    )
    candidates = materialize(
        semi_join(strings, multi_value_blocks)
        .distinct()
        .withColumn("id", F.monotonically_increasing_id())
    )
    pairs = _find_candidates(candidates, blocking_keys)
    for side in ("one", "other"):
        lookup = candidates.select("id", F.struct(*blocking_keys, "spelling")).toDF(
            f"{side}_id", side
        )
        pairs = pairs.join(lookup, f"{side}_id")
    # The join keys are hashes and may collide, so verify each pair against the actual values.
    same_block = " AND ".join(
        f"one.`{name}` <=> other.`{name}`" for name in blocking_keys
    )
    return pairs.filter(
        f"{same_block} AND levenshtein(one.spelling, other.spelling, 1) = 1"
    ).select(
        *(f"one.{name}" for name in blocking_keys),
        F.least("one.spelling", "other.spelling").alias("one"),
        F.greatest("one.spelling", "other.spelling").alias("other"),
    )


def _find_candidates(strings: DataFrame, blocking_keys: Sequence[str]) -> DataFrame:
    """Return id pairs that share a join key. Only ids and keys are shuffled, not the strings."""
    gaps = strings.selectExpr(
        "*", "explode(sequence(0, length(spelling))) AS start"
    ).selectExpr(
        "*", "explode(sequence(start, least(start + 1, length(spelling)))) AS stop"
    )
    join_key = F.xxhash64(
        *blocking_keys,
        F.expr("left(spelling, start)"),
        F.expr("substr(spelling, stop + 1)"),
    )
    keyed = gaps.select(join_key, "id")
    # Force a sort-merge join: Spark's size estimate ignores explode and could trigger a broadcast.
    return (
        keyed.toDF("gap", "one_id")
        .join(keyed.toDF("gap", "other_id").hint("merge"), "gap")
        .filter("one_id < other_id")
        .select("one_id", "other_id")
        .distinct()
    )
