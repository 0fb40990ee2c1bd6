"""Parse Parquet records: flatten structs, convert NaN to null and cast to strings for cleaning."""

import json

import pyarrow as pa
import pyarrow.compute as pc

from wardlake.sources.contents import RecordBlock


def read_parquet(table: pa.Table) -> RecordBlock:
    """Convert an Arrow table holding all or part of a Parquet file to a `RecordBlock`."""
    while any(pa.types.is_struct(field.type) for field in table.schema):
        table = table.flatten()
    columns = [_cast_to_string(column.combine_chunks()) for column in table.columns]
    for column in columns:
        column.validate(full=True)
    return RecordBlock(len(table), table.column_names, columns)


def _cast_to_string(values: pa.Array) -> pa.Array:
    data_type = values.type
    if pa.types.is_dictionary(data_type):
        return _cast_to_string(values.dictionary_decode())
    if pa.types.is_floating(data_type):
        values = values.cast(pa.float64())
        return pc.if_else(pc.is_nan(values), None, values).cast(pa.string())
    if pa.types.is_timestamp(data_type):
        utc_timestamps = pc.floor_temporal(
            values.cast(pa.timestamp(data_type.unit)), unit="second"
        )
        timestamp_strings = utc_timestamps.cast(pa.timestamp("s")).cast(pa.string())
        return pc.binary_join_element_wise(
            pc.replace_substring(timestamp_strings, " ", "T"), "Z", ""
        )
    is_string = pa.types.is_string(data_type) or pa.types.is_large_string(data_type)
    if is_string or pa.types.is_primitive(data_type) or pa.types.is_decimal(data_type):
        return values.cast(pa.string())
    return pa.array(map(_stringify_unsupported, values.to_pylist()), pa.string())


def _stringify_unsupported(value: object) -> str | None:
    """Serialize values that Arrow cannot cast to string, such as lists, maps and raw bytes."""
    if isinstance(value, bytes):
        return value.decode(errors="backslashreplace")
    if isinstance(value, list):
        return json.dumps(value, ensure_ascii=False, separators=(",", ":"), default=str)
    return None if value is None else str(value)
