"""Streaming readers for source tables."""

import math

from pyspark.sql import DataFrame

from wardlake.sources.records import SOURCE_SCHEMAS, read_table, table_path
from wardlake.storage import filesystem
from wardlake.storage.lake import Lake
from wardlake.storage.scratch import estimate_input_bytes

# Micro-batch size limits: a fraction of the table size and an absolute cap in bytes.
MAX_BATCH_FRACTION = 0.4
MAX_BATCH_BYTES = 256 * 1024**3

# Minimum input size that justifies the overhead of a separate task.
_BYTES_PER_TASK = 2 * 1024**2


def stream_table(lake: Lake, data_dir: str, table: str) -> DataFrame:
    """Read a source table as a streaming DataFrame with an explicit schema.

    A directory is streamed in place. A single-file table would produce only one micro-batch, so it
    is first split into smaller files in the lake's inbox directory, once per version of the file.
    """
    spark = lake.spark
    source_path = table_path(data_dir, table)
    if filesystem.is_file(spark, source_path):
        inbox_dir = f"{lake.root}/inbox/{table}"
        _split_file(read_table(spark, data_dir, table), source_path, inbox_dir)
        source_path = inbox_dir
    schema = SOURCE_SCHEMAS[table]
    input_bytes = estimate_input_bytes(
        spark.read.load(source_path, "parquet", schema, recursiveFileLookup=True)
    )
    max_bytes_per_trigger = min(
        int(input_bytes * MAX_BATCH_FRACTION) + 1, MAX_BATCH_BYTES
    )
    return spark.readStream.load(
        source_path,
        "parquet",
        schema,
        recursiveFileLookup=True,
        maxBytesPerTrigger=max_bytes_per_trigger,
    )


def _split_file(df: DataFrame, source_path: str, inbox_dir: str) -> None:
    """Copy a file into enough part files for each micro-batch to use all cores.

    An interrupted write is retried by appending a full copy alongside the partial output. The sinks
    deduplicate the repeated rows.
    """
    spark = df.sparkSession
    input_bytes = estimate_input_bytes(df)
    output_dir = f"{inbox_dir}/{filesystem.get_modification_time_ms(spark, source_path)}-{input_bytes}"
    if not filesystem.exists(spark, f"{output_dir}/_SUCCESS"):
        tasks_per_batch = min(
            spark.sparkContext.defaultParallelism, input_bytes // _BYTES_PER_TASK + 1
        )
        num_files = tasks_per_batch * math.ceil(1 / MAX_BATCH_FRACTION)
        df.write.save(
            output_dir,
            "parquet",
            "append",
            maxRecordsPerFile=df.count() // num_files + 1,
        )
