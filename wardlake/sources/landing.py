"""Ingest files from the landing folder used by small data providers.

A *delivery* is a landed file represented as a row: `file_id`, `file_name`, `modified_at` and
`content`. The `landing_files` table archives deliveries with this schema, and `unpack_deliveries`
replays an archive into a folder. Archived names are not unique and object stores cannot set
modification times, so replayed files are stored as `<id>@<microseconds>@<URL-encoded name>`. All
other files use their own name and modification time.
"""

import textwrap
from collections.abc import Callable, Iterator, Sequence
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.functions.dates import utc_from_micros, utc_to_micros
from wardlake.operators.schema import union_by_name
from wardlake.sources.deliveries import ParsedFiles, read_deliveries, route
from wardlake.sources.inspection import with_contents
from wardlake.sources.large_files import read_large_files
from wardlake.sources.listing import (
    list_files,
    uri_to_listing_path,
    resolve_filesystem,
    repartition_listing,
)
from wardlake.sources.records import read_table
from wardlake.storage import filesystem
from wardlake.storage.scratch import materialize, create_scratch_folder

# Target split size for large files. Files up to this size are parsed whole, many per task.
PIECE_BYTES = 4 * 1024 * 1024

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

# Encoded names that are too long for the file system continue in a subfolder.
_MAX_NAME_LENGTH = 200
_CONTINUATION = "/+"
_REPLAYED_PATH_PATTERN = r"/(-?[0-9]+)@(-?[0-9]+)@((?:[^/]++|/\+)*)\z"


def read_landing_folder(
    spark: SparkSession,
    folder: str,
    file_filter: Callable[[DataFrame], DataFrame] = lambda files: files,
    piece_bytes: int = PIECE_BYTES,
    partition_columns: Sequence[str] = (),
) -> ParsedFiles:
    """Read a folder recursively, including empty files and files too large for a single task.

    `file_filter` is applied to the routed listing, so excluded files are never opened.
    `partition_columns` applies only to small files (see `read_deliveries`), since a large file
    already fills whole tasks.
    """
    folder = filesystem.qualify_path(spark, folder)
    if not filesystem.exists(spark, folder):
        raise FileNotFoundError(f"There is no landing folder at {folder}")
    listing = materialize(
        file_filter(route(identify_files(list_files(spark, [folder]))))
    )
    is_small = listing["size_bytes"] <= piece_bytes
    deliveries = with_contents(repartition_listing(listing.filter(is_small)), folder)
    parsed_small = read_deliveries(
        deliveries.drop("path", "size_bytes", "modified_micros"), partition_columns
    )
    if listing.filter(~is_small).isEmpty():
        return parsed_small
    parsed_large = read_large_files(listing.filter(~is_small), folder, piece_bytes)
    return ParsedFiles(
        union_by_name([parsed_small.files, parsed_large.files]),
        union_by_name([parsed_small.records, parsed_large.records]),
    )


def read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and route the archived deliveries in `data_dir`."""
    return route(read_table(spark, data_dir, "landing_files"))


def stream_landing_folder(
    spark: SparkSession, folder: str, files_per_batch: int
) -> DataFrame:
    """Read a folder of small files as a stream of deliveries.

    Spark's file stream source skips empty files and names starting with a dot or an underscore. A
    batch run against the same folder and lake ingests any files the stream skipped.
    """
    files = spark.readStream.load(
        folder,
        "binaryFile",
        _BINARY_FILE_SCHEMA,
        recursiveFileLookup=True,
        maxFilesPerTrigger=files_per_batch,
    )
    listing = files.select(
        uri_to_listing_path("_metadata.file_path").alias("path"),
        F.expr("length AS size_bytes"),
        F.expr("unix_micros(modificationTime) AS modified_micros"),
        "content",
    )
    return identify_files(listing).select(
        "file_id", "file_name", "modified_at", "content"
    )


def identify_files(files: DataFrame) -> DataFrame:
    """Add `file_id`, `file_name` and `modified_at` to the rows of a `list_files` listing."""
    replayed_id, replayed_micros, encoded_name = (
        F.regexp_extract("path", _REPLAYED_PATH_PATTERN, n) for n in (1, 2, 3)
    )
    replayed_name = F.try_url_decode(
        F.replace(encoded_name, F.lit(_CONTINUATION), F.lit(""))
    )
    generated_id = F.xxhash64("path", "size_bytes", F.expr("modified_micros DIV 1000"))
    modified_micros = F.coalesce(replayed_micros.try_cast("bigint"), "modified_micros")
    return files.withColumns(
        {
            "file_id": F.coalesce(replayed_id.try_cast("bigint"), generated_id),
            "file_name": F.coalesce(
                F.when(replayed_id != "", replayed_name),
                F.substring_index("path", "/", -1),
            ),
            "modified_at": utc_from_micros(modified_micros),
        }
    )


def unpack_deliveries(deliveries: DataFrame, folder: str) -> None:
    """Write archived deliveries to a landing folder. This operation is idempotent."""
    folder = filesystem.qualify_path(deliveries.sparkSession, folder)
    files = deliveries.select(
        "file_id",
        "file_name",
        "content",
        F.expr("STRING(DATE(modified_at)) AS day"),
        utc_to_micros("modified_at").alias("micros"),
    )
    written_df = files.mapInArrow(
        lambda batches: _write_files(batches, folder), "file_id bigint"
    )
    written_df.write.save(format="noop", mode="append")


def replay_archive(
    spark: SparkSession, data_dir: str, archive_table: str = "landing_files"
) -> str:
    """Unpack an archive table from `data_dir` into a new landing folder and return its path."""
    folder = filesystem.qualify_path(spark, create_scratch_folder(spark))
    unpack_deliveries(read_table(spark, data_dir, archive_table), folder)
    return folder


def _write_files(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    arrow_fs, base_path = resolve_filesystem(folder)
    for batch in batches:
        for row in batch.to_struct_array():
            delivery = row.as_py()
            encoded_name = _CONTINUATION.join(
                textwrap.wrap(quote(delivery["file_name"], ""), _MAX_NAME_LENGTH)
            )
            path = f"{base_path}/{delivery['day']}/{delivery['file_id']}@{delivery['micros']}@{encoded_name}"
            # Compare sizes so that partial files from a failed attempt are rewritten.
            if arrow_fs.get_file_info(path).size != len(delivery["content"]):
                arrow_fs.create_dir(path.rpartition("/")[0])
                with arrow_fs.open_output_stream(path, compression=None) as stream:
                    stream.write(delivery["content"])
        yield batch.select(["file_id"])
