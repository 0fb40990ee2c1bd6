"""The common output of all format readers: blocks of records stored as string columns."""

import csv
import json
import zipfile
import zlib
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import islice
from xml.etree.ElementTree import ParseError

import numpy as np
import pyarrow as pa

# Exceptions the readers raise on malformed input.
PARSE_ERRORS = (
    ValueError,
    LookupError,
    OverflowError,
    RecursionError,
    EOFError,
    OSError,
    NotImplementedError,
    csv.Error,
    zlib.error,
    zipfile.BadZipFile,
    ParseError,
    pa.ArrowTypeError,
)

_RECORDS_PER_CHUNK = 4096

_COLUMN = {
    "key": pa.string(),
    "original_name": pa.string(),
    "non_null_count": pa.int64(),
}
BLOCK_TYPE = pa.struct(
    {
        "headers": pa.list_(pa.struct(_COLUMN)),
        "records": pa.list_(pa.list_(pa.string())),
        "numbers": pa.list_(pa.list_(pa.int32())),
        "error": pa.string(),
    }
)


@dataclass(frozen=True)
class RecordBlock:
    """A block of consecutive records from one file.

    Attributes:
        headers: Source column names, with nested names joined by dots.
        paths: Identifier of each column across the whole file. Defaults to the column's position.
        numbers: For each spreadsheet record, the positions of its numeric cells.
    """

    size: int
    headers: Sequence[str]
    columns: Sequence[pa.Array]
    paths: Sequence[tuple[str, ...]] | None = None
    numbers: Sequence[Sequence[int]] | None = None

    def to_arrow(self) -> pa.Array:
        """Convert to one `BLOCK_TYPE` value. Column keys are prefixed with their parent's key."""
        paths = self.paths or [(position,) for position in range(len(self.headers))]
        headers = [
            (json.dumps(path)[:-1] + ",", header, self.size - column.null_count)
            for path, header, column in zip(
                paths, self.headers, self.columns, strict=True
            )
        ]
        cells = pa.concat_arrays([pa.array([], pa.string()), *self.columns])
        row_major_indices = (
            np.arange(len(cells)).reshape(len(headers), self.size).T.ravel()
        )
        offsets = np.arange(self.size + 1, dtype=np.int32) * len(headers)
        records = pa.ListArray.from_arrays(offsets, cells.take(row_major_indices))
        fields = [
            pa.array([headers], BLOCK_TYPE["headers"].type),
            pa.ListArray.from_arrays([0, self.size], records),
            pa.array([self.numbers], BLOCK_TYPE["numbers"].type),
            pa.nulls(1, pa.string()),
        ]
        return pa.StructArray.from_arrays(fields, fields=list(BLOCK_TYPE))


def chunk_records(records: Iterable) -> Iterator[list]:
    """Yield records in chunks, since Python objects use far more memory than Arrow columns."""
    records = iter(records)
    while chunk := list(islice(records, _RECORDS_PER_CHUNK)):
        yield chunk


def empty_block(error: str | None = None) -> pa.Array:
    """Return the `BLOCK_TYPE` value for an empty file, or for an unreadable one with `error`."""
    return pa.array([([], [], None, error)], BLOCK_TYPE)


def format_parse_error(file_format: str, error: Exception) -> str:
    """Format a parse error as an ASCII-only message."""
    return f"invalid {file_format}: {str(error)!a}"
