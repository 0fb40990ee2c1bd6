"""Executor-side helpers for processing UTF-8 text as size-limited chunks and ragged arrays."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from wardlake.llm.columns import text_bytes

CHUNK_BYTES = 2 << 20


@dataclass(frozen=True)
class Texts:
    """Byte strings in a contiguous buffer: string i is `data[bounds[i]:bounds[i + 1]]`."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, array: pa.Array) -> "Texts":
        """Create a view of an Arrow string or binary array, which must not contain nulls."""
        array = array.cast(pa.large_binary())
        _, offsets, data = array.buffers()
        bounds = np.frombuffer(offsets, np.int64)[
            array.offset : array.offset + len(array) + 1
        ]
        return cls(
            np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __iter__(self) -> Iterator[bytes]:
        return (
            self.data[start:end].tobytes()
            for start, end in pairwise(self.bounds.tolist())
        )

    def to_arrow(self) -> pa.Array:
        """Return the strings as a zero-copy Arrow array."""
        buffers = [None, pa.py_buffer(self.bounds), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def chunks(self, max_bytes: int = CHUNK_BYTES) -> Iterator[tuple[slice, "Texts"]]:
        """Yield (row slice, chunk) pairs. A string over `max_bytes` gets its own chunk, unsplit."""
        for rows in row_slices(self.bounds, max_bytes):
            bounds = self.bounds[rows.start : rows.stop + 1]
            yield rows, Texts(self.data[bounds[0] : bounds[-1]], bounds - bounds[0])


def row_slices(offsets: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield row slices of a ragged array, each with at most `limit` values or a single row."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def map_texts(
    init_fn: Callable[[], Callable[[Texts], pa.Array]],
    return_type: str,
    max_bytes: int = CHUNK_BYTES,
) -> Column:
    """Map a function over chunks of `text`. Each task calls `init_fn` once to build it."""

    @F.arrow_udf(return_type)
    def map_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        process_chunk = init_fn()
        for batch in batches:
            for _, chunk in Texts.of(batch).chunks(max_bytes):
                yield process_chunk(chunk)

    return map_chunks(text_bytes())


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert row sizes to ragged array offsets."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + size)` for each (start, size) pair."""
    offsets = sizes_to_bounds(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and rows that differ from the previous one in any column."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from offsets and flattened values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into an Arrow struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
