"""Column expressions and DataFrame helpers shared by the corpus operators."""

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"
SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def text_bytes() -> Column:
    """Return the `text` column as UTF-8 bytes."""
    return text_or_empty().cast("binary")


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a top-level column, evaluating the struct once."""
    name = temp_column_name()
    struct_df = docs.withColumn(name, struct_col)
    fields = struct_df.schema[name].dataType.names
    return struct_df.withColumns({field: F.col(name)[field] for field in fields}).drop(
        name
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if a lambda in `body` references it."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def total(values: Column, data_type: str = "bigint") -> Column:
    """Sum the elements of an array."""
    return F.aggregate(values, F.lit(0).cast(data_type), lambda acc, x: acc + x)


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent [start, end) spans and return them in sorted order.

    Starts and ends are sorted independently. A new span begins wherever a start is greater than
    the previous end.
    """

    def merge_sorted(starts: Column, ends: Column) -> Column:
        def is_span_start(index: Column) -> Column:
            return F.coalesce(
                F.get(starts, index) > F.get(ends, index - 1), F.lit(True)
            )

        return F.zip_with(
            F.filter(starts, lambda _, index: is_span_start(index)),
            F.filter(ends, lambda _, index: is_span_start(index + 1)),
            lambda start, end: F.struct(start.alias("start"), end.alias("end")),
        )

    sorted_endpoints = F.array(F.sort_array(spans["start"]), F.sort_array(spans["end"]))
    return let(
        sorted_endpoints, lambda endpoints: merge_sorted(endpoints[0], endpoints[1])
    )


def total_span_length(spans: Column) -> Column:
    """Return the total length of already merged spans."""
    return total(F.transform(spans, lambda span: span["end"] - span["start"]))


def remove_spans(content: Column, spans: Column) -> Column:
    """Remove byte spans from `content`. The spans must already be merged."""

    def slices_outside_spans(data: Column) -> Column:
        return F.zip_with(
            F.array_prepend(spans["end"], F.lit(0).cast("bigint")),
            F.array_append(spans["start"], F.length(data).cast("bigint")),
            lambda start, end: F.substring(data, start + 1, end - start).cast("string"),
        )

    # `array_join` only accepts strings; casting to string and back preserves every byte.
    return F.array_join(let(content, slices_outside_spans), "").cast("binary")


def bounded_sample(df: DataFrame, key: str, population: int, size: int) -> DataFrame:
    """Deterministically sample up to `size` of roughly `population` rows by hashing `key`.

    Rows with a hash well above the expected cutoff are filtered out first to minimize task output.
    """
    scaled_hash = F.pmod(F.xxhash64(key), F.lit(1 << 52)) / (1 << 52)
    return (
        df.filter(scaled_hash * population < 2 * size + 20)
        .orderBy(scaled_hash, key)
        .limit(size)
    )
