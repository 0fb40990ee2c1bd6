"""Inspect listed files of any size on executors: compute checksums and read Parquet footers."""

import hashlib
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from wardlake.sources.batching import with_large_column
from wardlake.sources.listing import resolve_filesystem, repartition_listing

_CHUNK_BYTES = 8 * 1024 * 1024
_DETAILS_TYPE = pa.struct(
    {
        "sha256": pa.string(),
        "row_count": pa.int64(),
        "schema": pa.list_(pa.struct({"name": pa.string(), "type": pa.string()})),
    }
)


def open_files(root: str, rows: Iterable[dict]) -> Iterator[tuple[pa.NativeFile, dict]]:
    """Yield `(file, row)` for a listing of `root` within a task, closing each file before the next."""
    arrow_fs, base_path = resolve_filesystem(root)
    for row in rows:
        with arrow_fs.open_input_file(
            base_path + row["path"].removeprefix(root)
        ) as file:
            yield file, row


def map_files(
    root: str, read_fn: Callable, result_type: pa.DataType, *arg_columns: str
) -> Column:
    """Apply `read_fn` to each file in a listing of `root`, passing the values of `arg_columns`."""

    def read_batch(rows: pa.Array) -> pa.Array:
        files = open_files(root, rows.to_pylist())
        return pa.array(
            [read_fn(file, *map(row.get, arg_columns)) for file, row in files],
            result_type,
        )

    # Mark as nondeterministic so Spark does not inline the UDF into a filter and read files twice.
    read_udf = F.arrow_udf(
        read_batch, from_arrow_type(result_type)
    ).asNondeterministic()
    return read_udf(F.struct("path", *arg_columns))


def with_contents(files: DataFrame, root: str) -> DataFrame:
    """Add each file's full `content` to a listing of `root`."""

    def read_batch(batch: pa.RecordBatch) -> Iterator[pa.Array]:
        for file, _ in open_files(root, batch.select(["path"]).to_pylist()):
            yield pa.array([file.read()], pa.binary())

    return with_large_column(files, pa.field("content", pa.binary()), read_batch)


def describe_files(files: DataFrame, root: str, verify: bool) -> DataFrame:
    """Add `sha256`, `row_count` and `schema` to a listing of `root`.

    Files are read in chunks, so any size is supported. The row count and schema come from the
    Parquet footer and are null for other formats. With `verify`, the data pages must also decode.
    """

    def describe_file(stream: pa.NativeFile, file_name: str) -> dict:
        digest = hashlib.sha256()
        for chunk in chunks(stream):
            digest.update(chunk)
        footer = (
            parquet_details(stream, verify)
            if file_name.lower().endswith(".parquet")
            else {}
        )
        return {"sha256": digest.hexdigest(), **footer}

    return (
        repartition_listing(files)
        .withColumn(
            "details", map_files(root, describe_file, _DETAILS_TYPE, "file_name")
        )
        .select(*files.columns, "details.*")
    )


def chunks(stream: pa.NativeFile) -> Iterator[bytes]:
    """Yield the remaining bytes of a stream in chunks of at most `_CHUNK_BYTES`."""
    while chunk := stream.read(min(_CHUNK_BYTES, stream.size())):
        yield chunk


def parquet_details(stream: pa.NativeFile, verify: bool) -> dict:
    """Return the `row_count` and `schema` of a Parquet file, or an empty dict if it is corrupt."""
    try:
        parquet_file = pq.ParquetFile(stream)
        row_count = (
            parquet_file.scan_contents() if verify else parquet_file.metadata.num_rows
        )
        schema = [
            {"name": field.name, "type": str(field.type)}
            for field in parquet_file.schema_arrow
        ]
    except (OSError, ValueError, pa.ArrowException):
        return {}
    return {"row_count": row_count, "schema": schema}
