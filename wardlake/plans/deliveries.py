"""Jobs that inspect the routing, encodings, columns and records of landing files."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.datasets import DIAGNOSES, LABS, PATIENTS, Dataset
from wardlake.functions.naming import safe_name
from wardlake.functions.text import decode_text, is_utf8
from wardlake.functions.values import parse_number
from wardlake.sources.batching import materialize_in_small_batches
from wardlake.sources.deliveries import TEXT_FORMATS, parse_deliveries
from wardlake.sources.landing import read_archive, read_landing_folder, replay_archive
from wardlake.storage.lake import Lake

# The flattened columns of a nested patient document.
PATIENT_DOCUMENT_COLUMNS = (
    "patient_id",
    "birthdate",
    "gender",
    "bloodtype",
    "name_given",
    "name_family",
    "encounter_admissiondate",
    "encounter_dischargedate",
    "encounter_facility",
    "contact_phone",
    "contact_email",
)


def read_dataset_files(
    lake: Lake,
    landing_dir: str,
    dataset: Dataset,
    formats: Sequence[str],
    columns: Iterable[str],
) -> DataFrame:
    """Read one dataset's records from `landing_dir` as `file_id` and raw string columns.

    Columns are selected by name, and missing columns are null. Unreadable files produce no records
    and are logged to `unreadable_<dataset>`.
    """
    file_filter = (F.col("dataset") == dataset.name) & F.col("file_format").isin(
        *formats
    )
    parsed = read_landing_folder(
        lake.spark, landing_dir, lambda files: files.filter(file_filter)
    )
    unreadable_files = parsed.files.filter("error IS NOT NULL").select(
        "file_id", "file_name", "error"
    )
    lake.log(f"unreadable_{dataset.name}").replace(unreadable_files)
    return parsed.records.selectExpr(
        "file_id", *(f"fields['{c}'] AS {c}" for c in columns)
    )


def route_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each archived file's format, dataset, storage name and ingest date. Reads no content."""
    return (
        read_archive(spark, data_dir)
        .withColumn("safe_name", safe_name("file_name"))
        .select("file_id", "file_format", "dataset", "safe_name", "ingest_date")
    )


def repair_file_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report Latin-1 fallback, character counts and a checksum for each decoded text file."""
    files = read_archive(spark, data_dir)
    decoded_files = files.filter(files["file_format"].isin(*TEXT_FORMATS)).withColumns(
        {"valid": is_utf8(files["content"]), "text": decode_text(files["content"])}
    )
    non_ascii = F.regexp_replace("text", r"\p{ASCII}+", "")
    return decoded_files.select(
        "file_id",
        F.expr("INT(NOT valid) AS encoding_fixed"),
        F.length("text").cast("bigint").alias("char_count"),
        F.length(non_ascii).cast("bigint").alias("non_ascii_count"),
        F.sha2("text", 256).alias("text_sha256"),
    )


def normalize_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source and normalized names of the columns retained from each readable file."""
    files = parse_deliveries(read_archive(spark, data_dir))
    return materialize_in_small_batches(files.selectExpr("file_id", "inline(columns)"))


def read_csv_diagnoses(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Read all CSV diagnosis files, handling differences in headers, encoding and line endings."""
    lake = Lake.at(spark, lake_dir)
    landing_dir = replay_archive(spark, data_dir)
    return read_dataset_files(lake, landing_dir, DIAGNOSES, ["csv"], DIAGNOSES.columns)


def read_json_patients(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Read and flatten all JSON patient files, whether line-delimited or single documents."""
    lake = Lake.at(spark, lake_dir)
    landing_dir = replay_archive(spark, data_dir)
    return read_dataset_files(
        lake, landing_dir, PATIENTS, ["json"], PATIENT_DOCUMENT_COLUMNS
    )


def read_mixed_labs(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Read Parquet, CSV and JSON lab files, parsing `test_value` as a number."""
    lake = Lake.at(spark, lake_dir)
    landing_dir = replay_archive(spark, data_dir)
    labs = read_dataset_files(
        lake, landing_dir, LABS, ["parquet", *TEXT_FORMATS], LABS.columns
    )
    return labs.withColumn("test_value", F.expr(parse_number("test_value")))


JOBS = (
    route_landing_files,
    repair_file_encoding,
    normalize_column_names,
    read_csv_diagnoses,
    read_json_patients,
    read_mixed_labs,
)
