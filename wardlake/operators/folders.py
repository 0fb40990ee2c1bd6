"""Distribute a table's partitions across write tasks, colocating duplicate rows.

Partitions are ordered and split into equal row ranges, as in range partitioning. Spark's built-in
range partitioning would compute every column twice to sample its boundaries, whereas counting
rows reads only a few columns.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlake.operators.joins import join_lookup, get_rows_per_task
from wardlake.storage.scratch import TASK_COLUMN, is_broadcastable, with_known_size

_SAMPLE_FRACTION = 0.001

# Minimum task size as a fraction of the row limit. Each task writes its own file, so this
# avoids small files.
_MIN_FILL_RATIO = 0.1

# All duplicates of a row go to the same task and may add at most this fraction to its size.
_MAX_OVERFILL_RATIO = 0.1


def count_rows(
    df: DataFrame, group_by: Sequence[str], identity: Sequence[str]
) -> DataFrame:
    """Return partial row counts for each group in the `count` column.

    A sample of rows is also grouped by the `identity` columns to estimate the number of
    duplicates per key, returned as `alike`.
    """
    sample_hash = F.when(F.rand(seed=0) < _SAMPLE_FRACTION, F.xxhash64(*identity))
    counts_df = (
        df.select(*group_by, sample_hash.alias("drawn"))
        .groupBy(*group_by, "drawn")
        .count()
    )
    estimated_duplicates = F.expr("nvl2(drawn, count - 1, 0)") / _SAMPLE_FRACTION
    return counts_df.select(*group_by, "count", estimated_duplicates.alias("alike"))


def compute_partition_sizes(
    counts_df: DataFrame, partition_by: Sequence[str]
) -> DataFrame:
    """Aggregate the output of `count_rows` into per-partition statistics.

    Returns each partition's row count (`folder_rows`), largest duplicate estimate (`most_alike`)
    and starting row offset (`earlier_rows`), along with the table's row count (`total_rows`).
    """
    sizes_df = counts_df.groupBy(*partition_by).agg(
        F.expr("sum(count) AS folder_rows"), F.expr("max(alike) AS most_alike")
    )
    offset = F.sum("folder_rows").over(Window.orderBy(*partition_by)) - F.col(
        "folder_rows"
    )
    total_rows = F.sum("folder_rows").over(Window.partitionBy())
    return with_known_size(
        sizes_df.withColumns({"earlier_rows": offset, "total_rows": total_rows})
    )


def estimate_task_count(sizes_df: DataFrame) -> int | None:
    """Estimate the number of write tasks from the output of `compute_partition_sizes`.

    Returns None if repartitioning is not worthwhile: there are too many partitions to broadcast
    their sizes, there are no rows, or a row may have so many duplicates that they should be
    combined before any shuffle.
    """
    if not is_broadcastable(sizes_df):
        return None
    total_rows, max_duplicates = sizes_df.agg(
        F.sum("folder_rows"), F.max("most_alike")
    ).first()
    if not total_rows:
        return None
    conf = sizes_df.sparkSession.conf
    row_limit = get_rows_per_task(sizes_df.sparkSession)
    min_tasks = math.ceil(total_rows / row_limit)
    max_tasks = math.ceil(total_rows / (row_limit * _MIN_FILL_RATIO))
    num_tasks = max(
        min_tasks, min(int(conf.get("spark.sql.shuffle.partitions")), max_tasks)
    )
    return (
        num_tasks
        if max_duplicates <= _MAX_OVERFILL_RATIO * total_rows / num_tasks
        else None
    )


def with_task_id(
    df: DataFrame, partition_by: Sequence[str], sizes_df: DataFrame, num_tasks: int
) -> DataFrame:
    """Add `TASK_COLUMN`, positioning each row within its partition by a hash of all columns."""
    position = F.col("earlier_rows") + F.pmod(F.xxhash64(*df.columns), "folder_rows")
    task_id = (position * num_tasks / F.col("total_rows")).cast("int")
    return join_lookup(df, sizes_df, partition_by).select(
        *df.columns, task_id.alias(TASK_COLUMN)
    )
