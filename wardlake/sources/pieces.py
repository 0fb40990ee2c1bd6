"""Split a large file on record boundaries so that tasks can read it in parallel.

Whether a byte is inside quotes depends on all preceding bytes. Each byte range is therefore first
scanned in parallel for both initial states, quoted and unquoted. A sequential pass over the small
scan summaries then resolves the actual state of each range, and from that the record boundaries.
"""

import codecs
import hashlib
import io
from collections import deque
from collections.abc import Iterator
from itertools import chain, pairwise
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq

from wardlake.sources import csv_records, json_records
from wardlake.sources.contents import (
    PARSE_ERRORS,
    RecordBlock,
    empty_block,
    format_parse_error,
)
from wardlake.sources.inspection import chunks
from wardlake.sources.parquet_records import read_parquet
from wardlake.sources.sheet_records import read_sheet

_STEP_BYTES = 64 * 1024
_PARQUET_BLOCK_ROWS = 16 * 1024


class FileMetadata(NamedTuple):
    """File-level metadata. `shape` is the file format, or for JSON the `detect_json_layout` result.

    `text_start` is the offset after any byte order mark, and `header_end` is the end of the CSV header.
    """

    sha256: str
    shape: str
    encoding_fixed: int = 0
    text_start: int = 0
    header_end: int = 0

    @property
    def encoding(self) -> str:
        return "latin-1" if self.encoding_fixed else "utf-8"


class RangeScan(NamedTuple):
    """The parser state change across a byte range, and a candidate record boundary within it."""

    ends_quoted: bool = False
    depth_change: int = 0
    cut: int | None = None
    cut_depth: int = 0


def survey_file(file: pa.NativeFile, file_format: str) -> FileMetadata:
    """Collect file metadata, detecting the encoding during the inherently sequential checksum pass."""
    is_text = is_utf8 = file_format in ("csv", "json")
    digest = hashlib.sha256()
    decoder = codecs.getincrementaldecoder("utf-8")()
    for chunk in chain(chunks(file), [b""]):
        digest.update(chunk)
        try:
            if is_utf8:
                decoder.decode(chunk, final=not chunk)
        except UnicodeDecodeError:
            is_utf8 = False
    if not is_text:
        return FileMetadata(digest.hexdigest(), file_format)
    has_bom = is_utf8 and file.read_at(len(codecs.BOM_UTF8), 0) == codecs.BOM_UTF8
    text_start = len(codecs.BOM_UTF8) if has_bom else 0
    metadata = FileMetadata(
        digest.hexdigest(), file_format, int(not is_utf8), text_start
    )
    if file_format == "csv":
        return metadata._replace(header_end=_find_header_end(file, text_start))
    return metadata._replace(
        shape=json_records.detect_json_layout(_iter_leading_lines(file, metadata))
    )


def scan_range(
    file: pa.NativeFile, metadata: FileMetadata, start: int, end: int
) -> list[RangeScan]:
    """Scan a byte range for both initial states and return the results as `[unquoted, quoted]`."""
    match metadata.shape:
        case "csv":
            start, end = (
                max(_find_line_start(file, offset), metadata.text_start)
                for offset in (start, end)
            )
            lines = _read_range(file, start, end)
            record_end = csv_records.first_record_end(lines, in_quotes=True)
            return [
                RangeScan(csv_records.ends_in_quotes(lines, False), cut=start),
                RangeScan(
                    csv_records.ends_in_quotes(lines, True),
                    cut=record_end and start + record_end,
                ),
            ]
        case "array" | "object":
            start, end = _skip_escape(file, start), _skip_escape(file, end)
            data = _read_range(file, start, end)
            scans = (
                RangeScan(*json_records.scan_nesting(data, in_quotes))
                for in_quotes in (False, True)
            )
            return [
                scan if scan.cut is None else scan._replace(cut=start + scan.cut)
                for scan in scans
            ]
        case "lines":
            return 2 * [RangeScan(cut=_find_line_start(file, start))]
        case "parquet":
            return 2 * [RangeScan(cut=start)]
    return 2 * [RangeScan()]


def resolve_split_ranges(
    metadata: FileMetadata, file_size: int, scans: list[list[RangeScan]]
) -> list[tuple[int, int]]:
    """Return the byte range of each split, or an empty list if quotes or brackets are unbalanced."""
    in_quotes, depth, boundaries = False, 0, set()
    record_depth = {"array": 1, "object": None}.get(metadata.shape, 0)
    for scan_pair in scans:
        scan = scan_pair[in_quotes]
        if scan.cut is not None and depth + scan.cut_depth == record_depth:
            boundaries.add(scan.cut)
        in_quotes = scan.ends_quoted
        depth = depth + scan.depth_change
    data_start = max(metadata.text_start, metadata.header_end)
    split_offsets = sorted(
        offset for offset in boundaries if data_start < offset < file_size
    )
    return (
        []
        if in_quotes or depth
        else list(pairwise([data_start, *split_offsets, file_size]))
    )


def read_split(
    file: pa.NativeFile, file_format: str, metadata: FileMetadata, start: int, end: int
) -> Iterator[pa.Array]:
    """Yield a split's records as `BLOCK_TYPE` arrays, ending with an error block if parsing fails."""
    try:
        yield from (block.to_arrow() for block in _blocks(file, metadata, start, end))
    except PARSE_ERRORS as error:
        # Arrow raises OSError for both corrupt pages and storage failures. Parse errors are permanent,
        # so report one only if the whole file can be read and the split fails again on retry.
        if isinstance(error, OSError) and _is_intact(file, metadata, start, end):
            raise
        yield empty_block(format_parse_error(file_format, error))


def _is_intact(
    file: pa.NativeFile, metadata: FileMetadata, start: int, end: int
) -> bool:
    file.seek(0)
    deque(chunks(file), maxlen=0)
    try:
        deque(_blocks(file, metadata, start, end), maxlen=0)
    except PARSE_ERRORS:
        return False
    return True


def _blocks(
    file: pa.NativeFile, metadata: FileMetadata, start: int, end: int
) -> Iterator[RecordBlock]:
    def read_text(range_start: int, range_end: int) -> str:
        return _read_range(file, range_start, range_end).decode(metadata.encoding)

    match metadata.shape:
        case "csv":
            header = read_text(metadata.text_start, metadata.header_end)
            yield csv_records.read_csv(header + read_text(start, end))
        case "lines" | "object":
            yield json_records.read_json(read_text(start, end), metadata.shape)
        case "array":
            # Every split except the first starts with the comma separating it from the previous one.
            is_first = start == metadata.text_start
            is_last = end == file.size()
            array_text = (
                read_text(start, end) if is_first else "[" + read_text(start + 1, end)
            )
            block = json_records.read_json(
                array_text if is_last else array_text + "]", "array"
            )
            if not block.size and not (is_first and is_last):
                raise ValueError("a comma lacks its element")
            yield block
        case "parquet":
            parquet_file = pq.ParquetFile(file)
            row_groups = range(
                *(
                    offset * parquet_file.num_row_groups // file.size()
                    for offset in (start, end)
                )
            )
            yield read_parquet(parquet_file.schema_arrow.empty_table())
            for row_group in row_groups:
                for batch in parquet_file.iter_batches(
                    _PARQUET_BLOCK_ROWS, [row_group], use_threads=False
                ):
                    yield read_parquet(pa.Table.from_batches([batch]))
        case _:
            yield read_sheet(file)


def _read_range(file: pa.NativeFile, start: int, end: int) -> bytes:
    size = min(end, file.size()) - start
    return file.read_at(size, start) if size > 0 else b""


def _find_line_start(file: pa.NativeFile, offset: int) -> int:
    """Return the first line start at or after `offset`, or the file size if there is none."""
    while 0 < offset < file.size():
        if (
            newline_index := _read_range(
                file, offset - 1, offset - 1 + _STEP_BYTES
            ).find(b"\n")
        ) >= 0:
            return offset + newline_index
        offset += _STEP_BYTES
    return min(offset, file.size())


def _skip_escape(file: pa.NativeFile, offset: int) -> int:
    while offset and _read_range(file, offset - 1, offset) == b"\\":
        offset += 1
    return offset


def _find_header_end(file: pa.NativeFile, start: int) -> int:
    read_size = _STEP_BYTES
    while not (
        end := csv_records.first_record_end(_read_range(file, start, start + read_size))
    ):
        if start + read_size >= file.size():
            return file.size()
        read_size *= 2
    return start + end


def _iter_leading_lines(file: pa.NativeFile, metadata: FileMetadata) -> Iterator[str]:
    """Yield decoded lines, truncating any that open a JSON array since they may span the whole file."""
    start = metadata.text_start
    while start < file.size():
        line = io.BytesIO(_read_range(file, start, start + _STEP_BYTES)).readline()
        if line.lstrip(json_records.WHITE_SPACE.encode())[:1] not in (b"[", b""):
            line = _read_range(file, start, _find_line_start(file, start + 1))
        yield line.decode(metadata.encoding, errors="ignore")
        start += len(line)
