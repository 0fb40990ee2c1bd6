"""Parse JSON files into records.

Supports JSON Lines, an array of objects, or a single object. Each record is flattened independently.
Strings are unchanged, other values are serialized as JSON, and numbers keep their source formatting.
"""

import json
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from wardlake.sources.contents import RecordBlock, chunk_records

WHITE_SPACE = " \t\r\n"


class _RawNumber(str):
    """A numeric literal, preserved exactly as written in the source."""


def detect_json_layout(lines: Iterable[str]) -> str:
    """Infer the layout ("lines", "array" or "object") from the first non-blank line."""
    first_line = next(filter(str.strip, lines), "{}")
    if first_line.lstrip(WHITE_SPACE).startswith("["):
        return "array"
    try:
        _build_decoder().decode(first_line)
    except (ValueError, RecursionError):
        return "object"
    return "lines"


def read_json(text: str, shape: str | None = None) -> RecordBlock:
    """Parse a whole JSON file, or one split of a file whose layout is given by `shape`."""
    lines = text.split("\n")
    decode = _build_decoder().decode
    match shape or detect_json_layout(lines):
        case "lines":
            objects = (decode(line) for line in lines if line.strip())
        case "array":
            objects = decode(text)
        case _:
            objects = [decode(text)]
    batches = [(len(batch), _to_columns(batch)) for batch in chunk_records(objects)]
    paths = list(dict.fromkeys(path for _, arrays in batches for path in arrays))
    columns = [
        pa.concat_arrays(
            [
                arrays.get(path) or pa.nulls(size, pa.string())
                for size, arrays in batches
            ]
        )
        for path in paths
    ]
    return RecordBlock(
        sum(size for size, _ in batches),
        [".".join(path) for path in paths],
        columns,
        paths,
    )


def scan_nesting(data: bytes, in_string: bool) -> tuple[bool, int, int | None, int]:
    """Track the nesting depth across `data`, which must not start inside an escape sequence.

    Returns whether the data ends inside a string, the net change in depth, and the offset and
    relative depth of the shallowest comma (the first one if tied).
    """
    byte_values = np.frombuffer(
        data.replace(b"\\\\", b"  ").replace(b'\\"', b"  "), np.uint8
    )
    offsets = np.flatnonzero(np.isin(byte_values, list(b'"[]{},')))
    tokens = byte_values[offsets]
    is_unquoted = np.cumsum(tokens == ord('"')) % 2 == in_string
    deltas = (
        np.isin(tokens, list(b"[{")).astype(int) - np.isin(tokens, list(b"]}"))
    ) * is_unquoted
    ends_in_string = not is_unquoted[-1] if len(tokens) else in_string
    commas = np.flatnonzero(is_unquoted & (tokens == ord(",")))
    if not len(commas):
        return ends_in_string, int(deltas.sum()), None, 0
    depths = np.cumsum(deltas)[commas]
    return (
        ends_in_string,
        int(deltas.sum()),
        int(offsets[commas[depths.argmin()]]),
        int(depths.min()),
    )


def _build_decoder() -> json.JSONDecoder:
    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    return json.JSONDecoder(
        parse_float=_RawNumber, parse_int=_RawNumber, parse_constant=reject_constant
    )


def _to_columns(objects: list) -> dict[tuple, pa.Array]:
    if not all(isinstance(obj, dict) for obj in objects):
        raise ValueError("a record is not an object")
    records = [dict(_flatten_object(obj)) for obj in objects]
    paths = dict.fromkeys(path for record in records for path in record)
    return {
        path: pa.array([record.get(path) for record in records], pa.string())
        for path in paths
    }


def _flatten_object(
    obj: dict, parent_path: tuple = ()
) -> Iterator[tuple[tuple, str | None]]:
    for key, value in obj.items():
        if isinstance(value, dict):
            yield from _flatten_object(value, (*parent_path, key))
        else:
            is_null_or_string = value is None or isinstance(value, str)
            yield (*parent_path, key), (
                value if is_null_or_string else _to_json_text(value)
            )


def _to_json_text(value: object) -> str:
    if isinstance(value, list):
        return f"[{','.join(map(_to_json_text, value))}]"
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(
                f"{_to_json_text(key)}:{_to_json_text(item)}"
                for key, item in value.items()
            )
            + "}"
        )
    return (
        value
        if isinstance(value, _RawNumber)
        else json.dumps(value, ensure_ascii=False)
    )
