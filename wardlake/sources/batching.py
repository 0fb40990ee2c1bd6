"""Memory-bounded Arrow batching for tasks that compute file-sized values.

Spark sends Python up to 10,000 rows per batch, and a UDF must return all their results at once.
These helpers keep input batches small and yield each output batch as soon as it is full.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructField, StructType

from wardlake.storage.scratch import materialize

_BATCH_BYTES = 1024 * 1024
_INCOMING_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

# Each buffered value carries a few kilobytes of overhead, regardless of its size.
_BATCH_ROWS = 256


def with_large_column(
    df: DataFrame,
    field: pa.Field,
    compute: Callable[[pa.RecordBatch], Iterable[pa.Array]],
    drop_columns: Sequence[str] = (),
) -> DataFrame:
    """Append `field` as a computed column and drop `drop_columns`.

    `compute` must yield a single-element array for each row of a batch, in order.
    """
    retained_fields = [
        column for column in df.schema if column.name not in drop_columns
    ]
    names = [column.name for column in retained_fields]

    def append_column(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            remaining = batch.select(names)
            for values in _coalesce_arrays(compute(batch)):
                columns = [*remaining.slice(0, len(values)).columns, values]
                yield pa.record_batch(columns, [*names, field.name])
                remaining = remaining.slice(len(values))

    new_field = StructField(field.name, from_arrow_type(field.type))
    return df.mapInArrow(append_column, StructType([*retained_fields, new_field]))


def materialize_in_small_batches(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame that passes whole files to Python, using small Arrow batches.

    A batch includes the row that reaches the size limit, so files of any size are never split. The
    limit is a thread-local property and does not affect other jobs in the session. A session-level
    limit takes precedence.
    """
    sc = df.sparkSession.sparkContext
    previous_limit = sc.getLocalProperty(_INCOMING_BYTES_SETTING)
    sc.setLocalProperty(_INCOMING_BYTES_SETTING, str(_BATCH_BYTES))
    try:
        return materialize(df)
    finally:
        sc.setLocalProperty(_INCOMING_BYTES_SETTING, previous_limit)


def _coalesce_arrays(arrays: Iterable[pa.Array]) -> Iterator[pa.Array]:
    buffer, buffered_bytes = [], 0
    for array in arrays:
        buffer.append(array)
        buffered_bytes += array.get_total_buffer_size()
        if buffered_bytes >= _BATCH_BYTES or len(buffer) == _BATCH_ROWS:
            yield pa.concat_arrays(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_arrays(buffer)
