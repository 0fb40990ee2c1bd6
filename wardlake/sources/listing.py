"""Distributed file listing and file access on executors.

Spark's file sources skip empty files and names starting with a dot or an underscore, hold the
listing on the driver, and read files before a join can filter them out. Ingestion and audits must
list millions of files without omissions and open only a subset, so the listing is a DataFrame.
"""

import re
from collections.abc import Iterator, Sequence
from itertools import chain, islice
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wardlake.operators.schema import union_by_name
from wardlake.storage.scratch import materialize

_ENTRY_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "is_folder": pa.bool_(),
        "size_bytes": pa.int64(),
        "modified_micros": pa.int64(),
    }
)
_LOCATION_PATTERN = re.compile(
    r"(?P<scheme>\w+):(?://(?P<authority>[^/]*))?(?P<path>.*)", re.DOTALL
)
_ENTRIES_PER_BATCH = 10_000

# Target input size per task. Each file also adds a fixed open cost, expressed in bytes.
_BYTES_PER_TASK = 32 * 1024 * 1024
_FILE_OPEN_COST_BYTES = 8 * 1024

# Hadoop URI schemes mapped to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop location to an Arrow file system and path."""
    scheme, authority, path = _LOCATION_PATTERN.fullmatch(location).groups(default="")
    if scheme == "file":
        return fs.LocalFileSystem(), path
    scheme = _ARROW_SCHEMES.get(scheme, scheme)
    return fs.FileSystem.from_uri(f"{scheme}://{authority}{quote(path)}")


def list_files(
    spark: SparkSession, folders: Sequence[str], usual_depth: int = 2
) -> DataFrame:
    """List `path`, `size_bytes` and `modified_micros` for all files under fully qualified folders.

    Traversal is breadth-first, with each level's folders distributed across the cluster. The check
    for remaining folders runs once every `usual_depth` levels.
    """
    num_partitions = spark.sparkContext.defaultParallelism
    schema = from_arrow_schema(_ENTRY_SCHEMA)
    roots = F.explode(F.lit(list(folders)).cast("array<string>")).alias("path")
    entries = spark.range(0, 1, 1, 1).select(roots, F.expr("true AS is_folder"))
    listings = []
    while True:
        for level in range(usual_depth):
            if listings or level or len(folders) > 1:
                entries = entries.repartition(num_partitions, "path")
            entries = entries.mapInArrow(_expand_directories, schema)
        entries = materialize(entries)
        listings.append(entries.where("NOT is_folder").drop("is_folder"))
        entries = entries.where("is_folder")
        if entries.isEmpty():
            return union_by_name(listings)


def repartition_listing(listing: DataFrame) -> DataFrame:
    """Repartition a materialized listing based on the number and total size of its files.

    Spark would otherwise size partitions by the listing itself, which does not reflect file sizes.
    """
    file_count, total_bytes = listing.selectExpr(
        "count(*)", "coalesce(sum(size_bytes), 0)"
    ).first()
    required_partitions = (
        total_bytes + file_count * _FILE_OPEN_COST_BYTES
    ) // _BYTES_PER_TASK
    num_partitions = max(
        listing.sparkSession.sparkContext.defaultParallelism, required_partitions
    )
    return listing.repartition(min(num_partitions, file_count) or 1)


def uri_to_listing_path(uri: Column | str) -> Column:
    """Convert a file URI from a Spark reader to the path format used by `list_files`."""
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))


def _expand_directories(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each folder entry with its children and pass file entries through unchanged."""
    entries = (entry for batch in batches for entry in batch.to_pylist())
    expanded_entries = chain.from_iterable(
        _list_directory(e["path"]) if e["is_folder"] else [e] for e in entries
    )
    while batch_entries := list(islice(expanded_entries, _ENTRIES_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(batch_entries, _ENTRY_SCHEMA)


def _list_directory(folder: str) -> Iterator[dict]:
    arrow_fs, base_path = resolve_filesystem(folder)
    for file_info in arrow_fs.get_file_info(fs.FileSelector(base_path)):
        if file_info.type in (fs.FileType.File, fs.FileType.Directory):
            yield {
                "path": folder + file_info.path.removeprefix(base_path),
                "is_folder": not file_info.is_file,
                "size_bytes": file_info.size,
                "modified_micros": (
                    file_info.mtime_ns // 1000 if file_info.is_file else None
                ),
            }
