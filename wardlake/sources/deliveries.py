"""Parse delivered files into file-level metadata and records."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlake.functions.naming import file_format, infer_dataset, standard_header
from wardlake.functions.text import decode_text, is_utf8
from wardlake.sources.batching import materialize_in_small_batches
from wardlake.sources.decoding import decode_records
from wardlake.storage.scratch import repartition_for_write

TEXT_FORMATS = ("csv", "json")

# Source file metadata propagated to every record.
FILE_LINEAGE_COLUMNS = (
    "dataset",
    "file_id",
    "file_name",
    "modified_at",
    "ingest_date",
    "sha256",
)

# Serialize to JSON first: Spark deduplicates strings by hash but compares arrays pairwise.
_DISTINCT_RECORD_COUNT_EXPR = (
    "size(array_distinct(transform(split.records, record -> to_json(record))))"
)


@dataclass(frozen=True)
class ParsedFiles:
    """The result of parsing delivered files.

    Attributes:
        files: One row per file with the metadata from `route` and `parse_deliveries`, but no content.
        records: One row per record of each valid file: `FILE_LINEAGE_COLUMNS`, `record_number` and
            `fields`, a map of column names to non-null values, so files need not share a schema.
            For spreadsheets, `number_fields` lists the fields read from numeric cells.
    """

    files: DataFrame
    records: DataFrame


def route(deliveries: DataFrame) -> DataFrame:
    """Derive `file_format`, `dataset` and `ingest_date` from the file name and modification time."""
    return deliveries.withColumns(
        {
            "file_format": file_format("file_name"),
            "dataset": infer_dataset("file_name"),
            "ingest_date": F.to_date("modified_at"),
        }
    )


def parse_deliveries(routed_df: DataFrame) -> DataFrame:
    """Parse routed deliveries into one row per file, replacing `content` with:

    * `size_bytes`, `sha256` and `encoding_fixed` (1 if decoding fell back to Latin-1);
    * `error`: the reason parsing failed, in which case the file has no columns or records;
    * `split`: the parsed content, used by `explode_records`;
    * `columns`: `column_name`, `original_name` and `non_null_count` for each non-empty column;
    * `record_count` and `duplicate_rows` (the number of exact duplicates of earlier records).
    """
    content = routed_df["content"]
    is_text = routed_df["file_format"].isin(*TEXT_FORMATS)
    payload = F.when(is_text, decode_text(content).cast("binary")).when(
        ~is_text, content
    )
    prepared_df = routed_df.withColumns(
        {
            "size_bytes": F.length(content).cast("bigint"),
            "sha256": F.sha2(content, 256),
            "encoding_fixed": F.when(is_text & ~is_utf8(content), 1).otherwise(0),
            "content": payload,
        }
    )
    decoded_df = decode_records(prepared_df)
    record_count_expr = "BIGINT(size(split.records))"
    return validate_columns(
        decoded_df, decoded_df["split.headers"], decoded_df["split.error"]
    ).selectExpr(
        "*",
        f"IF(error IS NULL, {record_count_expr}, 0) AS record_count",
        f"IF(error IS NULL, {record_count_expr} - {_DISTINCT_RECORD_COUNT_EXPR}, 0) AS duplicate_rows",
    )


def validate_columns(
    files: DataFrame, headers: Column, parse_error: Column
) -> DataFrame:
    """Add each file's non-empty `columns`, and an `error` for parse failures or name collisions."""

    def is_column(header: Column) -> Column:
        # An all-null parent of nested fields is a null object, not a separate column.
        other_keys = F.array_remove(headers["key"], header["key"])
        is_object = F.exists(other_keys, lambda key: key.startswith(header["key"]))
        return (header["non_null_count"] > 0) | ~is_object

    def to_column_metadata(header: Column) -> Column:
        name = header["original_name"]
        count = header["non_null_count"]
        return F.struct(
            standard_header(name).alias("column_name"),
            name.alias("original_name"),
            count.alias("non_null_count"),
        )

    columns_df = files.withColumn(
        "columns", F.transform(F.filter(headers, is_column), to_column_metadata)
    )
    has_name_collision = F.expr(
        "size(array_distinct(columns.column_name)) < size(columns)"
    )
    validated_df = columns_df.withColumn(
        "error",
        F.coalesce(parse_error, F.when(has_name_collision, "two columns get one name")),
    )
    valid_columns_expr = (
        "filter(columns, kept -> kept.non_null_count > 0 AND error IS NULL)"
    )
    return validated_df.withColumn(
        "columns", F.expr(f"coalesce({valid_columns_expr}, array())")
    )


def explode_records(blocks: DataFrame, passthrough_columns: Sequence[str]) -> DataFrame:
    """Explode `split` into one row per record, offsetting `record_number` by `earlier`."""
    names = F.transform("split.headers.original_name", standard_header).alias("names")
    explode_expr = F.expr("posexplode(arrays_zip(records, numbers)) AS (place, record)")
    array_columns = F.col("split.records"), F.expr(
        "coalesce(split.numbers, array()) AS numbers"
    )
    exploded_df = blocks.select(
        *passthrough_columns, "earlier", names, *array_columns
    ).select(*passthrough_columns, "earlier", "names", explode_expr)
    non_null_cells_expr = (
        "filter(arrays_zip(names, record.records), cell -> cell.records IS NOT NULL)"
    )
    return exploded_df.selectExpr(
        *passthrough_columns,
        "earlier + place + 1L AS record_number",
        f"map_from_entries({non_null_cells_expr}) AS fields",
        "transform(record.numbers, position -> names[position]) AS number_fields",
    )


def read_deliveries(
    routed_df: DataFrame, partition_columns: Sequence[str] = ()
) -> ParsedFiles:
    """Parse routed deliveries once and return both file metadata and records.

    Pass `partition_columns` to repartition the records for a partitioned write. The shuffle runs
    before the explode, while each file is still a single compact row.
    """
    parsed_df = materialize_in_small_batches(parse_deliveries(routed_df))
    valid_df = repartition_for_write(
        parsed_df.filter("record_count > 0"), partition_columns
    )
    records = explode_records(
        valid_df.withColumn("earlier", F.lit(0)), FILE_LINEAGE_COLUMNS
    )
    return ParsedFiles(parsed_df.drop("split"), records)
