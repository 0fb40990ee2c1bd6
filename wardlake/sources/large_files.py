"""Deliveries that are too large for one task, read piece by piece across the cluster.

Files, byte ranges and pieces are all rows of tables, so the number of jobs is the same for one file
as for millions. The pieces go through the same readers as small files do, and nothing is shared
between files: size decides only how the work is divided.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from wardlake.operators.joins import join_lookup
from wardlake.operators.repeats import select_with_fingerprint, deduplicate_with_counts
from wardlake.sources.contents import BLOCK_TYPE
from wardlake.sources.deliveries import (
    FILE_LINEAGE_COLUMNS,
    ParsedFiles,
    explode_records,
    validate_columns,
)
from wardlake.sources.inspection import map_files, open_files
from wardlake.sources.listing import repartition_listing
from wardlake.sources.pieces import (
    RangeScan,
    FileMetadata,
    resolve_split_ranges,
    read_split,
    scan_range,
    survey_file,
)
from wardlake.storage.scratch import materialize

_SURVEY_TYPE = pa.struct(
    zip(FileMetadata._fields, ["string", "string", "int32", "int64", "int64"])
)
_SCANS_TYPE = pa.list_(
    pa.struct(zip(RangeScan._fields, ["bool", "int64", "int64", "int64"]))
)
_PIECES_TYPE = pa.list_(pa.struct({"start": "int64", "end": "int64"}))
_BLOCK_SCHEMA = pa.schema(
    {"file_id": "int64", "start": "int64", "block": "int64", "split": BLOCK_TYPE}
)
_BLOCK_KEY = ["file_id", "start", "block"]

# A block is one row with megabytes of records, so a task may hold only a few at a time.
_BLOCKS_PER_BATCH = 4


def read_large_files(routed: DataFrame, root: str, piece_bytes: int) -> ParsedFiles:
    """Read the routed rows of a listing of `root`, in pieces of about `piece_bytes`."""
    survey = map_files(root, survey_file, _SURVEY_TYPE, "file_format")
    files = materialize(repartition_listing(routed).withColumn("survey", survey))
    files = files.select("*", "survey.sha256", "survey.encoding_fixed")
    pieces = _split_into_pieces(
        files.where("file_format IS NOT NULL"), root, piece_bytes
    )
    blocks = materialize(
        _parse_pieces(repartition_listing(pieces), root),
        rows_per_group=_BLOCKS_PER_BATCH,
    )

    so_far = F.sum("record_count").over(
        Window.partitionBy("file_id").orderBy("start", "block")
    )
    places = blocks.select(
        *_BLOCK_KEY, (so_far - F.col("record_count")).alias("earlier")
    )
    judged = materialize(_summarize_blocks(files, blocks))
    readable = judged.where("error IS NULL").select(*FILE_LINEAGE_COLUMNS)
    placed = join_lookup(blocks, places.join(readable, "file_id"), _BLOCK_KEY)
    return ParsedFiles(
        judged,
        explode_records(placed.where("earlier IS NOT NULL"), FILE_LINEAGE_COLUMNS),
    )


def _split_into_pieces(files: DataFrame, root: str, piece_bytes: int) -> DataFrame:
    """One row for each piece of each file, with its `start` and its own `size_bytes`."""

    def scan(file: pa.NativeFile, survey: dict, start: int) -> list[RangeScan]:
        return scan_range(file, FileMetadata(**survey), start, start + piece_bytes)

    @F.arrow_udf(from_arrow_type(_PIECES_TYPE))
    def chained(scanned: pa.Array) -> pa.Array:
        def pieces(
            survey: dict, size: int, ranges: list[dict]
        ) -> list[tuple[int, int]]:
            scans = [[RangeScan(**scan) for scan in one["scans"]] for one in ranges]
            return resolve_split_ranges(FileMetadata(**survey), size, scans)

        return pa.array([pieces(**file) for file in scanned.to_pylist()], _PIECES_TYPE)

    file = ["file_id", "path", "file_format", "survey"]
    ranges = files.selectExpr(
        *file,
        "size_bytes AS size",
        f"explode(sequence(0L, size_bytes - 1, {piece_bytes})) AS start",
        f"{piece_bytes} AS size_bytes",
    )
    return materialize(
        repartition_listing(ranges)
        .withColumn("scans", map_files(root, scan, _SCANS_TYPE, "survey", "start"))
        .groupBy(*file, "size")
        .agg(F.expr("sort_array(collect_list(STRUCT(start, scans))) AS ranges"))
        .select(*file, F.inline(chained(F.struct("survey", "size", "ranges"))))
        .withColumn("size_bytes", F.expr("end - start"))
    )


def _parse_pieces(pieces: DataFrame, root: str) -> DataFrame:
    def read_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file, piece in open_files(
            root, (row for batch in batches for row in batch.to_pylist())
        ):
            survey = FileMetadata(**piece["survey"])
            start = piece["start"]
            blocks = read_split(file, piece["file_format"], survey, start, piece["end"])
            for number, block in enumerate(blocks):
                yield pa.record_batch(
                    [[piece["file_id"]], [start], [number], block], _BLOCK_SCHEMA
                )

    blocks = pieces.mapInArrow(read_all, from_arrow_schema(_BLOCK_SCHEMA))
    return blocks.withColumn("record_count", F.size("split.records").cast("bigint"))


def _summarize_blocks(files: DataFrame, blocks: DataFrame) -> DataFrame:
    """What `parse` says about a small file, gathered from the blocks of each large one."""
    totals = blocks.groupBy("file_id").agg(
        F.expr("sum(record_count) AS records"),
        F.expr("min_by(split.error, IF(split.error IS NULL, NULL, start)) AS error"),
    )
    headers = (
        blocks.selectExpr(
            "file_id", "start", "posexplode(split.headers) AS (place, header)"
        )
        .groupBy("file_id", "header.key", "header.original_name")
        .agg(
            F.expr("sum(header.non_null_count) AS non_null_count"),
            F.expr("min(STRUCT(start, place)) AS seen"),
        )
        .groupBy("file_id")
        .agg(
            F.expr(
                "collect_list(STRUCT(seen, key, original_name, non_null_count)) AS headers"
            )
        )
    )
    values = "sort_array(filter(arrays_zip(key, text), cell -> cell.text IS NOT NULL)) AS cells"
    records = blocks.selectExpr(
        "file_id", "split.headers.key", "explode(split.records) AS text"
    )
    records = records.selectExpr("file_id", values)
    repeats = deduplicate_with_counts(
        select_with_fingerprint(records, ["file_id"])
    ).groupBy("file_id")
    gathered = files
    for part in (totals, headers, repeats.agg(F.expr("sum(copies - 1) AS repeats"))):
        gathered = gathered.join(part, "file_id", "left")

    unclosed = "concat('invalid ', file_format, ': a quote or bracket is never closed')"
    error = F.expr(f"IF(records IS NULL, {unclosed}, error)")
    return validate_columns(gathered, F.sort_array("headers"), error).selectExpr(
        *FILE_LINEAGE_COLUMNS,
        *("file_format", "size_bytes", "encoding_fixed", "error", "columns"),
        "IF(error IS NULL, zeroifnull(records), 0) AS record_count",
        "IF(error IS NULL, zeroifnull(repeats), 0) AS duplicate_rows",
    )
