"""Validate delivered files and ingest the accepted ones into the write-once raw zone."""

import functools
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.functions.dates import utc_now
from wardlake.functions.naming import (
    PATIENT_KEY_ALIASES,
    SPREADSHEET_FORMATS,
    file_format,
    normalize_header,
)
from wardlake.operators.joins import join_lookup, anti_join
from wardlake.operators.schema import columns_to_map
from wardlake.session import run_concurrently
from wardlake.sources.batching import materialize_in_small_batches
from wardlake.sources.deliveries import ParsedFiles, parse_deliveries, read_deliveries
from wardlake.sources.landing import (
    PIECE_BYTES,
    read_archive,
    read_landing_folder,
    replay_archive,
)
from wardlake.storage.lake import Lake
from wardlake.storage.scratch import materialize
from wardlake.storage.table import Table

INGESTED_CONDITION = "status = 'ingested'"

_REJECTION_EXPR = """
    CASE
        WHEN file_format IS NULL THEN STRUCT('ignored' AS status, 'unsupported format' AS reason)
        WHEN size_bytes = 0 THEN STRUCT('empty' AS status, 'no bytes' AS reason)
        WHEN error IS NOT NULL THEN STRUCT('unreadable' AS status, error AS reason)
        WHEN record_count = 0 THEN STRUCT('empty' AS status, 'no records' AS reason)
        WHEN dataset IS NULL THEN STRUCT('unrouted' AS status, 'the name fits no dataset' AS reason)
    END"""


def assign_file_status(files: DataFrame, ledger: DataFrame | None = None) -> DataFrame:
    """Assign a `status` and `reason` to each parsed file.

    The first matching status is used: ignored, empty, unreadable, unrouted, skipped, ingested.
    A file is skipped as a duplicate if an earlier file in `files` or `ledger` has the same name and
    checksum.
    """
    files = files.withColumn("defect", F.expr(_REJECTION_EXPR))
    dedup_keys = ["file_name", "sha256"]
    originals = (
        files.filter("defect IS NULL")
        .groupBy(*dedup_keys)
        .agg(F.expr("min_by(file_id, STRUCT(modified_at, file_id)) AS file_id"))
    )
    if ledger is not None:
        originals = originals.join(
            ledger.filter(INGESTED_CONDITION), dedup_keys, "left_anti"
        )
    flagged = files.join(
        originals.selectExpr("file_id", "true AS original"), "file_id", "left"
    )
    return materialize(
        flagged.selectExpr(
            "* EXCEPT (defect, error, original)",
            "coalesce(defect.status, IF(original, 'ingested', 'skipped')) AS status",
            "coalesce(defect.reason, IF(original, NULL, 'delivered before')) AS reason",
        )
    )


def accepted_records(records: DataFrame, file_statuses: DataFrame) -> DataFrame:
    """Return the records of ingested files by anti-joining against the few rejected files."""
    rejected_ids = file_statuses.filter(
        f"record_count > 0 AND NOT {INGESTED_CONDITION}"
    ).select("file_id")
    return anti_join(records, rejected_ids)


def ingest_folder(lake: Lake, landing_dir: str, piece_bytes: int = PIECE_BYTES) -> None:
    """Ingest the landing folder's files that are not yet in the ledger, as one batch."""
    new_file_filter = functools.partial(_filter_new_files, lake)
    partition_by = lake.raw_records.partition_by
    _ingest(
        lake,
        read_landing_folder(
            lake.spark, landing_dir, new_file_filter, piece_bytes, partition_by
        ),
    )


def ingest_deliveries(lake: Lake, routed_files: DataFrame) -> None:
    """Ingest the routed deliveries that are not yet in the ledger, as one batch."""
    _ingest(
        lake,
        read_deliveries(
            _filter_new_files(lake, routed_files), lake.raw_records.partition_by
        ),
    )


def _filter_new_files(lake: Lake, files: DataFrame) -> DataFrame:
    if not lake.ledger.exists():
        return files
    return files.join(lake.ledger.read(), ["file_id", "file_name"], "left_anti")


def _ingest(lake: Lake, parsed: ParsedFiles) -> None:
    """Write the records to the raw zone, along with the `rejected_files` and `ingestion` logs.

    The ledger is written last and its version determines the batch id, so retries are idempotent:
    an interrupted run is repeated under the same batch id and overwrites its partial output.
    """
    ledger_version = lake.ledger.commit().version
    if ledger_version and parsed.files.isEmpty():
        return
    batch = batch_id(ledger_version + 1)
    file_statuses = assign_file_status(
        parsed.files, lake.ledger.read() if ledger_version else None
    )
    records = (
        accepted_records(parsed.records, file_statuses)
        .withColumnsRenamed({"file_name": "source_file", "modified_at": "received_at"})
        .withColumn("ingested_at", utc_now())
    )
    rejected = file_statuses.filter(f"NOT {INGESTED_CONDITION}").select(
        "file_id", "file_name", "modified_at", "status", "reason"
    )

    def write_batch(table: Table, df: DataFrame) -> None:
        table.put(df.withColumn("batch_id", F.lit(batch)), batch)

    run_concurrently(
        lake.spark,
        [
            lambda: write_batch(lake.raw_records, records),
            lambda: write_batch(lake.log("rejected_files"), rejected),
            lambda: write_batch(
                lake.log("ingestion"), summarize_ingestion(file_statuses)
            ),
        ],
    )
    write_batch(lake.ledger, file_statuses)


def batch_id(number: int) -> str:
    """Format an ingestion batch number as an id, zero-padded so that ids sort in numeric order."""
    return f"{number:08d}"


def summarize_ingestion(files: DataFrame) -> DataFrame:
    """Count ingested files, rows, duplicates, files with renamed columns, and nulls per dataset."""

    def any_header_matches(predicate: Callable[[Column], Column]) -> Column:
        return F.exists("columns.original_name", predicate).cast("bigint")

    metrics = {
        "files": F.expr("1L"),
        "rows": "record_count",
        "duplicate_rows": "duplicate_rows",
        "normalized_columns": any_header_matches(
            lambda name: normalize_header(name) != name
        ),
        "standardized_patient_id": any_header_matches(
            lambda name: normalize_header(name).isin(*PATIENT_KEY_ALIASES)
        ),
    }
    ingested = files.filter(INGESTED_CONDITION)
    file_metrics = ingested.select(
        "dataset",
        F.explode(columns_to_map(metrics)).alias("metric", "value"),
        F.expr("'' AS column_name"),
    )
    null_counts = (
        ingested.selectExpr("dataset", "record_count", "inline(columns)")
        .withColumn("value", F.expr("record_count - non_null_count"))
        .filter("value > 0")
        .selectExpr("dataset", "'null_cells' AS metric", "column_name", "value")
    )
    group_keys = ("dataset", "metric", "column_name")
    return (
        file_metrics.unionByName(null_counts)
        .groupBy(*group_keys)
        .agg(F.expr("sum(value) AS value"))
    )


def find_schema_drift(files: DataFrame) -> DataFrame:
    """Find ingested files whose columns differ from those of their dataset's earliest file."""
    ingested = files.filter(INGESTED_CONDITION).selectExpr(
        "file_id", "dataset", "modified_at", "sort_array(columns.column_name) AS kept"
    )
    baseline_schemas = (
        ingested.groupBy("dataset")
        .agg(F.expr("min(STRUCT(modified_at, file_id, kept)) AS base"))
        .selectExpr("dataset", "base.file_id AS base_file_id", "base.kept AS base_kept")
    )
    return (
        join_lookup(ingested, baseline_schemas, ["dataset"])
        .filter("kept != base_kept")
        .selectExpr(
            "file_id",
            "dataset",
            "base_file_id",
            "array_join(array_except(base_kept, kept), ',') AS only_in_base",
            "array_join(array_except(kept, base_kept), ',') AS only_in_other",
        )
    )


def ingest_bulk_folder(
    lake: Lake, landing_dir: str, piece_bytes: int = PIECE_BYTES
) -> DataFrame:
    """Ingest a folder of bulk feeds, and return the raw zone's control totals per dataset.

    Senders reconcile against these totals: rows, rows with a patient id, and distinct patient ids.
    """
    ingest_folder(lake, landing_dir, piece_bytes)
    patient_ids = lake.raw_records.read().selectExpr(
        "dataset", "fields['patient_id'] AS patient_id"
    )
    return patient_ids.groupBy("dataset").agg(
        F.expr("count(*) AS row_count"),
        F.expr("count(patient_id) AS identified_rows"),
        F.expr("count(DISTINCT patient_id) AS patient_ids"),
    )


def ingest_landing_files(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Ingest all deliveries from a landing folder, and return each file's status and row count."""
    lake = Lake.at(spark, lake_dir)
    ingest_folder(lake, replay_archive(spark, data_dir))
    return _read_file_statuses(lake)


def ingest_bulk_files(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Ingest the full exports of large senders, and return each file's status and row count."""
    lake = Lake.at(spark, lake_dir)
    ingest_folder(lake, replay_archive(spark, data_dir, "bulk_files"))
    return _read_file_statuses(lake)


def ingest_spreadsheets(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Ingest the delivered workbooks, and return every stored cell as a text or numeric value."""
    lake = Lake.at(spark, lake_dir)
    ingest_folder(lake, replay_archive(spark, data_dir, "spreadsheet_files"))
    records = lake.raw_records.read().filter(
        file_format("source_file").isin(*SPREADSHEET_FORMATS)
    )
    is_number = "array_contains(number_fields, column_name)"
    return records.selectExpr("*", "explode(fields) AS (column_name, cell)").selectExpr(
        "file_id",
        "dataset",
        "record_number + 1 AS sheet_row",
        "column_name",
        f"IF({is_number}, NULL, cell) AS text_value",
        f"IF({is_number}, DOUBLE(cell), NULL) AS number_value",
    )


def _read_file_statuses(lake: Lake) -> DataFrame:
    file_statuses = lake.ledger.read().select(
        "file_id", "dataset", "ingest_date", "status"
    )
    row_counts = (
        lake.raw_records.read().groupBy("file_id").agg(F.expr("count(*) AS row_count"))
    )
    return file_statuses.join(row_counts, "file_id", "left").fillna(0, ["row_count"])


def ingestion_log(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Ingest the archived deliveries, and return the log of the latest batch."""
    lake = Lake.at(spark, lake_dir)
    ingest_deliveries(lake, read_archive(spark, data_dir))
    return lake.log("ingestion").read_batch().drop("batch_id")


def schema_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift in the archived deliveries as missing and added columns per file."""
    files = parse_deliveries(read_archive(spark, data_dir)).drop(
        "split", "duplicate_rows"
    )
    return find_schema_drift(assign_file_status(materialize_in_small_batches(files)))


JOBS = (
    ingest_landing_files,
    ingest_bulk_files,
    ingest_spreadsheets,
    ingestion_log,
    schema_mismatches,
)
