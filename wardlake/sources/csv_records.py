"""CSV parsing and record boundary detection.

The first record is the header, LF or CRLF ends a record, and empty lines are skipped. A quote opens
a quoted field only at the start of a field; elsewhere it is literal. Empty fields and missing
trailing fields are null. Text after a closing quote, an unclosed quote or an extra field makes the
whole file invalid.
"""

import csv
import io
import re
import sys
from itertools import zip_longest

import pyarrow as pa
import pyarrow.compute as pc

from wardlake.sources.contents import RecordBlock, chunk_records

# A bare carriage return is data, but `csv` treats it as a record terminator. This surrogate is a
# safe placeholder because it never occurs in decoded text.
_CARRIAGE_RETURN_PLACEHOLDER = chr(0xD800)

_REST_OF_QUOTED = rb'(?:[^"]++|"")*+"'
_QUOTE = rb'(?<![^,\n])"' + _REST_OF_QUOTED + rb'|(?<=[^,\n])"'
_CLOSED_TEXT = re.compile(rb'(?:[^"]++|' + _QUOTE + rb")*+")
_RECORD = re.compile(rb'(?:\r?\n)*+(?:[^"\n]++|' + _QUOTE + rb")*+\n")


def read_csv(text: str) -> RecordBlock:
    """Parse CSV text that starts with a header row into a `RecordBlock`."""
    csv.field_size_limit(sys.maxsize)
    text, bare_cr_count = re.subn("\r(?!\n)", _CARRIAGE_RETURN_PLACEHOLDER, text)
    rows = filter(None, csv.reader(io.StringIO(text, newline="\n"), strict=True))
    if bare_cr_count:
        rows = (
            [field.replace(_CARRIAGE_RETURN_PLACEHOLDER, "\r") for field in row]
            for row in rows
        )
    headers = next(rows, [])
    row_count = 0
    max_fields = 0
    column_chunks = [[pa.nulls(0, pa.string())] for _ in headers]
    for records in chunk_records(rows):
        row_count = row_count + len(records)
        max_fields = max(max_fields, *map(len, records))
        for chunks, column in zip(column_chunks, zip_longest(headers, *records)):
            chunks.append(pa.array(column[1:], pa.string()))
    if max_fields > len(headers):
        raise ValueError("a record has more fields than the header")
    columns = map(pa.concat_arrays, column_chunks)
    return RecordBlock(
        row_count, headers, [pc.if_else(pc.equal(c, ""), None, c) for c in columns]
    )


def first_record_end(lines: bytes, in_quotes: bool = False) -> int | None:
    """Return the end offset of the first record, or None if there is no complete record.

    `lines` must contain whole lines. Set `in_quotes` if they start inside a quoted field.
    """
    match = _RECORD.match(b'"' * in_quotes + lines)
    return match and match.end() - in_quotes


def ends_in_quotes(lines: bytes, in_quotes: bool) -> bool:
    """Return whether the given whole lines end inside a quoted field."""
    return not _CLOSED_TEXT.fullmatch(b'"' * in_quotes + lines)
