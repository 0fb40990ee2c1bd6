"""Streaming sinks that write to the lake with exactly-once semantics.

On restart, Spark replays the in-flight micro-batch. Sinks key their writes by batch ID, so a replay
replaces the first attempt instead of duplicating it.
"""

import contextlib
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.operators.joins import join_null_safe, semi_join
from wardlake.storage import filesystem
from wardlake.storage.lake import Lake
from wardlake.storage.scratch import materialize, scratch_scope
from wardlake.storage.table import Table

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def run_available_now(
    lake: Lake,
    checkpoint_name: str,
    stream_df: DataFrame,
    sink: Callable[[DataFrame, str], object],
    output_mode: str = "append",
) -> None:
    """Pass all available new data to `sink(rows, batch)` in micro-batches, then return.

    The query is checkpointed in the lake under `checkpoint_name`. If a new stream has no input, the
    sink receives one empty batch so that its tables are created.
    """
    spark = lake.spark
    checkpoint_path = f"{lake.root}/checkpoints/{checkpoint_name}"

    def write_batch(rows: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            sink(rows, f"{batch_id:08d}")

    writer = stream_df.writeStream.foreachBatch(write_batch)
    with _use_rocksdb_state_store(spark):
        query = writer.trigger(availableNow=True).start(
            outputMode=output_mode, checkpointLocation=checkpoint_path
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not filesystem.get_last_glob_match(spark, f"{checkpoint_path}/commits/[0-9]*"):
        sink(spark.createDataFrame([], stream_df.schema).limit(0), "empty")


@contextlib.contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB to keep streaming state off the heap, unless a provider is already configured."""
    if spark.conf.get(_STATE_STORE_SETTING, None):
        yield
        return
    spark.conf.set(_STATE_STORE_SETTING, _ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        spark.conf.unset(_STATE_STORE_SETTING)


def append_unseen(
    table: Table,
    rows: DataFrame,
    batch: str,
    day: str,
    keys: Sequence[str] | None = None,
) -> DataFrame:
    """Append one row per key not already in the table, and return the appended rows.

    Duplicates can arrive arbitrarily late, so no watermark could safely evict deduplication state.
    Rows are deduplicated against the table instead. `day` is a date partition column that must be
    equal for rows with the same key; only partitions present in the batch are read. A small batch
    is broadcast to avoid shuffling the existing keys. Without `keys`, all columns are compared.
    """
    keys, commit = list(keys or rows.columns), table.commit()
    if batch in commit.batches:
        return table.read_batch(batch)
    value_columns = [name for name in rows.columns if name not in keys]
    agg_exprs = [
        F.max(F.struct(*value_columns))[name].alias(name) for name in value_columns
    ]
    deduped_df = (
        rows.groupBy(*keys).agg(*agg_exprs) if value_columns else rows.distinct()
    )
    if commit.version:
        deduped_df = materialize(deduped_df)
        batch_dates = [row[day] for row in deduped_df.select(day).distinct().collect()]
        existing_keys_df = semi_join(
            table.read_dates(batch_dates, day).select(*keys), deduped_df.select(*keys)
        )
        deduped_df = join_null_safe(deduped_df, existing_keys_df, keys, "left_anti")
    return table.put(deduped_df.select(*rows.columns), batch)
