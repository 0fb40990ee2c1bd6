"""Executor-side parsing of raw file bytes into column names and string records.

Spark's built-in readers need one schema for all files and validate line by line. Each delivery has
its own schema and is accepted or rejected as a whole, so this step runs in Python. Each format has
one reader, which receives either a whole file or a chunk of its records from `pieces`.
"""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from wardlake.sources.batching import with_large_column
from wardlake.sources.contents import (
    BLOCK_TYPE,
    PARSE_ERRORS,
    RecordBlock,
    empty_block,
    format_parse_error,
)
from wardlake.sources.csv_records import read_csv
from wardlake.sources.json_records import read_json
from wardlake.sources.parquet_records import read_parquet
from wardlake.sources.sheet_records import read_sheet


def decode_records(files: DataFrame) -> DataFrame:
    """Replace each file's `content` with `split`, a `BLOCK_TYPE` of its records or parse error.

    Text formats must already be UTF-8. A file with no `file_format` or no content produces an empty
    block with no error.
    """
    return with_large_column(
        files, pa.field("split", BLOCK_TYPE), _decode_files, ["content"]
    )


def _decode_files(files: pa.RecordBatch) -> Iterator[pa.Array]:
    for file_format, content in zip(files["file_format"], files["content"]):
        yield _decode_file(file_format.as_py(), content.as_py())


def _decode_file(file_format: str | None, payload: bytes | None) -> pa.Array:
    if not (file_format and payload):
        return empty_block()
    try:
        return _read_payload(file_format, payload).to_arrow()
    except PARSE_ERRORS as error:
        return empty_block(format_parse_error(file_format, error))


def _read_payload(file_format: str, payload: bytes) -> RecordBlock:
    match file_format:
        case "csv":
            return read_csv(payload.decode())
        case "json":
            return read_json(payload.decode())
        case "parquet":
            return read_parquet(
                pq.ParquetFile(pa.BufferReader(payload)).read(use_threads=False)
            )
    return read_sheet(pa.BufferReader(payload))
