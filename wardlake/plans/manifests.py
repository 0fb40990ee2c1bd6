"""Audit manifests: file checksums, sizes and timestamps, plus row counts and schemas for Parquet."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.functions.dates import format_seconds, utc_from_micros
from wardlake.operators.schema import union_by_name
from wardlake.sources.inspection import describe_files
from wardlake.sources.landing import identify_files, replay_archive
from wardlake.sources.listing import list_files
from wardlake.storage import filesystem
from wardlake.storage.lake import Lake
from wardlake.storage.scratch import materialize

MANIFEST_NAME = "manifest.json"


def write_zone_manifest(lake: Lake, zone: str) -> DataFrame:
    """Write and return the manifest of data files for all tables currently published in a zone.

    Published files must be immutable, so existing entries are reused without rereading the files.
    This lets `audit_zone` detect later corruption.
    """
    root = f"{lake.root}/{zone}"
    manifest = lake.manifest(zone)
    files, entries = _published_files(lake, zone), []
    if manifest.exists():
        existing_entries = manifest.read().withColumn(
            "path", F.concat(F.lit(f"{root}/"), "path")
        )
        entries.append(
            existing_entries.join(files, "path", "left_semi").drop("zone", "table")
        )
        files = materialize(files.join(existing_entries, "path", "left_anti"))
    entries.append(describe_files(files, root, verify=False).drop("file_name"))
    return manifest.replace(
        _with_relative_paths(root, union_by_name(entries)).selectExpr(
            f"'{zone}' AS zone",
            "regexp_extract(path, '^(.*?)/[^/]+/write=') AS table",
            "*",
        )
    )


def audit_zone(lake: Lake, zone: str) -> DataFrame:
    """Recompute all checksums in a zone, and return each `path` that does not match the manifest.

    The `finding` is `changed`, `missing`, or `unlisted` for a file that is not in the manifest.
    """
    root = f"{lake.root}/{zone}"
    actual = _with_relative_paths(
        root, describe_files(_published_files(lake, zone), root, verify=False)
    )
    expected = lake.manifest(zone).read().selectExpr("path", "sha256 AS listed")
    finding_expr = """
        CASE
            WHEN sha256 IS NULL THEN 'missing'
            WHEN listed IS NULL THEN 'unlisted'
            WHEN sha256 != listed THEN 'changed'
        END AS finding"""
    comparison = actual.join(expected, "path", "full")
    return comparison.selectExpr(f"'{zone}' AS zone", "path", finding_expr).dropna()


def write_folder_manifest(lake: Lake, folder: str, name: str) -> DataFrame:
    """Write and return the manifest of a delivery folder, regardless of file format or validity."""
    root = filesystem.qualify_path(lake.spark, folder)
    files = identify_files(list_files(lake.spark, [root]))
    files = files.filter(files["file_name"] != MANIFEST_NAME).select(
        "path",
        "file_id",
        "file_name",
        "size_bytes",
        format_seconds(files["modified_at"]).alias("modified"),
    )
    return lake.manifest(name).replace(
        _with_relative_paths(root, describe_files(files, root, verify=True))
    )


def _published_files(lake: Lake, zone: str) -> DataFrame:
    folders = [folder for table in lake.tables_in(zone) for folder in table.folders()]
    files = list_files(lake.spark, folders, usual_depth=3).select(
        "path",
        F.substring_index("path", "/", -1).alias("file_name"),
        "size_bytes",
        format_seconds(utc_from_micros(F.col("modified_micros"))).alias("modified"),
    )
    # Exclude Spark's success markers and checksum files, which contain no data.
    return files.filter("NOT file_name RLIKE '^[._]'")


def _with_relative_paths(root: str, files: DataFrame) -> DataFrame:
    return files.withColumn("path", F.substr("path", F.lit(len(root) + 2)))


def file_manifest(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write the landing folder's manifest, and return it with comma-separated column names."""
    lake = Lake.at(spark, lake_dir)
    manifest = write_folder_manifest(lake, replay_archive(spark, data_dir), "landing")
    return manifest.withColumn("column_names", F.array_join("schema.name", ",")).select(
        "file_id",
        "file_name",
        "size_bytes",
        "sha256",
        "modified",
        "row_count",
        "column_names",
    )


JOBS = (file_manifest,)
