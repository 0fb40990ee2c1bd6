"""Intermediate results materialized on shared storage so that they survive executor loss."""

import contextlib
import functools
import re
import tempfile
from collections.abc import Iterator, Sequence
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from wardlake.storage import filesystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"
TASK_COLUMN = "_task"

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


@functools.cache
def _get_local_scratch_folder() -> str:
    return tempfile.mkdtemp(prefix="wardlake-")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that the cluster names in `spark.checkpoint.dir`.

    Only a local session, whose tasks all share one disk, can do without the setting.
    """
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    return _get_local_scratch_folder()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a folder on shared storage, deleted when its `scratch_scope` or application exits."""
    parent = _scope_folder.get() or f"{get_shared_folder(spark)}/scratch"
    return filesystem.create_temporary_folder(spark, parent)


@contextlib.contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the context's intermediate results on exit. Only published tables persist."""
    with filesystem.temporary_folder(
        spark, f"{get_shared_folder(spark)}/scratch"
    ) as folder:
        token = _scope_folder.set(folder)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def estimate_input_bytes(frame: DataFrame) -> int:
    """Estimate the total stored size of a DataFrame's inputs. Unknown sizes count as very large."""
    sources = frame._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(sources.apply(index).stats().sizeInBytes())
        for index in range(sources.size())
    )


def is_broadcastable(frame: DataFrame) -> bool:
    """Whether all that a frame reads fits within `spark.sql.autoBroadcastJoinThreshold`.

    For a frame that filters or aggregates its input, this bounds the frame itself.
    """
    threshold = frame.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    size, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", threshold.strip().lower()
    ).groups()
    return estimate_input_bytes(frame) <= int(size) * 1024 ** "bkmgtp".index(
        unit or "b"
    )


def repartition_for_write(
    frame: DataFrame, partition_by: Sequence[str], num_tasks: int | None = None
) -> DataFrame:
    """Repartition by the output partition columns so that each partition gets few, large files.

    Rebalancing splits a skewed partition across tasks. For small inputs, file creation dominates,
    so the work is spread across the cores instead. Large inputs already assigned to `num_tasks`
    tasks are repartitioned by `TASK_COLUMN`.
    """
    if not partition_by:
        return frame
    if is_broadcastable(frame):
        return frame.repartition(
            frame.sparkSession.sparkContext.defaultParallelism, *partition_by
        )
    if num_tasks:
        return frame.repartitionById(num_tasks, TASK_COLUMN)
    return frame.hint("rebalance", *partition_by)


def materialize(
    frame: DataFrame,
    partition_by: Sequence[str] = (),
    rows_per_group: int | None = None,
) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, so that it is computed only once.

    Like `checkpoint()`, this truncates the lineage. The Parquet copy also has a known size and
    supports column and partition pruning.

    Spark decodes thousands of rows per batch regardless of their size, but never more than one row
    group. For very large rows, `rows_per_group` therefore bounds both writer and reader memory.
    """
    spark = frame.sparkSession
    folder = create_scratch_folder(spark)
    options = (
        {"parquet.block.row.count.limit": rows_per_group} if rows_per_group else {}
    )
    frame.write.options(**options).parquet(folder, "append", list(partition_by))
    materialized_df = (
        spark.read.schema(frame.schema).parquet(folder).select(*frame.columns)
    )
    _materialized_paths[materialized_df] = folder
    return materialized_df


def release_materialized(df: DataFrame) -> None:
    """Delete the files backing a `materialize` result. It must not be read afterwards."""
    filesystem.remove_temporary_folder(df.sparkSession, _materialized_paths.pop(df))


def with_known_size(frame: DataFrame) -> DataFrame:
    """Materialize if needed, so `is_broadcastable` measures the output instead of a large input."""
    return (
        frame
        if frame in _materialized_paths or is_broadcastable(frame)
        else materialize(frame)
    )
