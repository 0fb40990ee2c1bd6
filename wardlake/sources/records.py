"""Read the source tables in a data folder, each stored as `<name>.parquet`."""

import datetime
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.datasets import (
    DIAGNOSES,
    LABS,
    MEDICATIONS,
    NOTES,
    PATIENTS,
    VARIANTS,
    Dataset,
)
from wardlake.operators.cleaning import clean_values, conform_to_schema
from wardlake.operators.repeats import (
    select_with_fingerprint,
    deduplicate_with_counts,
    deduplicate,
)
from wardlake.operators.schema import empty_dataframe, union_by_name
from wardlake.storage import filesystem

Records = Mapping[Dataset, DataFrame]
Columns = Sequence[Column | str]

_LINEAGE_SCHEMA = "source_file string, received_at timestamp_ntz"
_ARCHIVE_SCHEMA = (
    "file_id bigint, file_name string, modified_at timestamp_ntz, content binary"
)

SOURCE_SCHEMAS = {
    "patients_flat": f"""
        patient_id string, first_name string, last_name string, date_of_birth string, sex string,
        blood_group string, admission_dt string, discharge_dt string, contact_phone string,
        contact_email string, site string, {_LINEAGE_SCHEMA}""",
    "patients_nested": f"""
        patientid string, birthdate string, gender string, bloodtype string,
        name struct<given: string, family: string>,
        encounter struct<admissiondate: string, dischargedate: string, facility: string>,
        contact struct<phone: string, email: string>, {_LINEAGE_SCHEMA}""",
    "lab_results": f"""
        lab_result_id string, patient_ref string, test_name string, test_value double,
        test_unit string, collection_date string, ordering_physician string, site_name string,
        {_LINEAGE_SCHEMA}""",
    "diagnoses": f"""
        diagnosis_id string, patient_id string, icd10_code string, description string,
        diagnosis_date string, diagnosing_physician string, is_primary string, severity string,
        status string, {_LINEAGE_SCHEMA}""",
    "medications": f"""
        medication_id string, patient_id string, medication_name string, dosage string,
        route string, frequency string, start_date string, end_date string,
        prescribing_physician string, status string, {_LINEAGE_SCHEMA}""",
    "genomic_variants": f"""
        variant_id string, patient_ref string, gene string, chromosome string, position bigint,
        ref_allele string, alt_allele string, variant_type string, allele_frequency double,
        read_depth bigint, clinical_significance string, sample_date string,
        sequencing_platform string, {_LINEAGE_SCHEMA}""",
    "clinical_notes": f"""
        note_id string, patient_id string, note_category string, expected_category string,
        note_date string, author string, word_count bigint, is_addendum string, {_LINEAGE_SCHEMA}""",
    "landing_files": _ARCHIVE_SCHEMA,
    "bulk_files": _ARCHIVE_SCHEMA,
    "spreadsheet_files": _ARCHIVE_SCHEMA,
    "lab_reference_ranges": """
        test_name string, test_unit string, range_low double, range_high double""",
    "category_overrides": "phrase string, category string, updated_at timestamp_ntz",
    "model_replies": "title string, model string, reply string, asked_at timestamp_ntz",
}

SOURCE_TABLES = {
    PATIENTS: ("patients_flat", "patients_nested"),
    LABS: ("lab_results",),
    DIAGNOSES: ("diagnoses",),
    MEDICATIONS: ("medications",),
    VARIANTS: ("genomic_variants",),
    NOTES: ("clinical_notes",),
}


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a source table, which may be a single file or a folder."""
    return f"{data_dir}/{table}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, table: str, optional: bool = False
) -> DataFrame:
    """Read a raw source table. Return an empty DataFrame if it is `optional` and missing."""
    path = table_path(data_dir, table)
    schema = SOURCE_SCHEMAS[table]
    if optional and not filesystem.exists(spark, path):
        return empty_dataframe(spark, schema)
    return spark.read.schema(schema).parquet(path)


def read_standardized(
    spark: SparkSession,
    data_dir: str,
    dataset: Dataset,
    columns: Columns = (),
    optional: bool = False,
) -> DataFrame:
    """Read and clean a dataset and conform it to the standard schema, keeping duplicates.

    If `columns` is given, select only those and a row fingerprint, making deduplication much cheaper.
    """
    df = union_by_name(
        conform_to_schema(
            clean_values(read_table(spark, data_dir, table, optional)), dataset
        )
        for table in SOURCE_TABLES[dataset]
    )
    return select_with_fingerprint(df, columns) if columns else df


def read_deduplicated(
    spark: SparkSession,
    data_dir: str,
    dataset: Dataset,
    columns: Columns = (),
    optional: bool = False,
) -> DataFrame:
    """Read a dataset's cleaned, deduplicated rows, optionally selecting only `columns`.

    Only full-row duplicates are removed, so a record resent in another file is kept.
    """
    return deduplicate(read_standardized(spark, data_dir, dataset, columns, optional))


def read_with_duplicate_counts(
    spark: SparkSession, data_dir: str, dataset: Dataset, columns: Columns = ()
) -> DataFrame:
    """Return the same rows as `read_deduplicated`, with each row's occurrence count in `copies`."""
    return deduplicate_with_counts(read_standardized(spark, data_dir, dataset, columns))


def read_lineage(
    spark: SparkSession, data_dir: str, datasets: Iterable[Dataset]
) -> DataFrame:
    """Read only the lineage columns for all source rows of the given datasets."""
    tables = [table for dataset in datasets for table in SOURCE_TABLES[dataset]]
    df = spark.read.schema(_LINEAGE_SCHEMA).parquet(
        *(table_path(data_dir, table) for table in tables)
    )
    return df.selectExpr("*", "DATE(received_at) AS ingest_date")


def union_datasets(records: Records, *columns: str) -> DataFrame:
    """Union the given columns across datasets, prepending a `dataset` name column."""
    return union_by_name(
        df.select(F.lit(dataset.name).alias("dataset"), *columns)
        for dataset, df in records.items()
    )


def get_latest_ingest_date(df: DataFrame) -> datetime.date | None:
    """Return the latest ingest date, or None if `df` is empty."""
    return df.agg(F.max("ingest_date")).first()[0]


def get_ingest_dates(df: DataFrame) -> list[datetime.date]:
    """Return the sorted distinct ingest dates. Safe to collect, as there is at most one row per day."""
    return sorted(
        row.ingest_date for row in df.select("ingest_date").distinct().collect()
    )
