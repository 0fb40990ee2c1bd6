"""Match and deduplicate patient registrations across sites."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.datasets import PATIENTS
from wardlake.functions.ranking import completeness_rank
from wardlake.sources.records import read_deduplicated
from wardlake.storage.lake import Lake

_PERSON_KEY = """
    CASE
        WHEN first_name IS NOT NULL AND last_name IS NOT NULL AND date_of_birth IS NOT NULL
            THEN to_json(array(
                lower(first_name),
                lower(last_name),
                STRING(date_of_birth),
                CASE lower(sex) WHEN 'female' THEN 'f' WHEN 'male' THEN 'm' ELSE lower(sex) END
            ))
        WHEN patient_id IS NOT NULL THEN to_json(array(patient_id))
        ELSE to_json(STRUCT(*), map('timestampNTZFormat', 'yyyy-MM-dd HH:mm:ss.SSSSSS'))
    END"""


def with_person_key(registrations: DataFrame) -> DataFrame:
    """Add the match key `person_key` to cleaned, deduplicated registrations.

    Registrations match on name, birth date and sex. If the name or birth date is incomplete, the
    key falls back to the patient id. If that is also null, the whole row is the key, so that
    unidentifiable patients are never merged with each other.
    """
    return registrations.selectExpr("*", f"{_PERSON_KEY} AS person_key")


def select_most_complete_registrations(
    registrations: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return the most complete registration (struct `best`) and `merged_rows` per `person_key`."""
    return (
        with_person_key(registrations)
        .groupBy(*by, "person_key")
        .agg(
            F.min(completeness_rank(PATIENTS.columns)).alias("best"),
            F.expr("count(*) AS merged_rows"),
        )
    )


def merge_registrations(registrations: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each person's most complete registration, unchanged, with a `merged_rows` count."""
    return select_most_complete_registrations(registrations, by).select(
        *by, *(f"best.{name}" for name in PATIENTS.columns), "merged_rows"
    )


def read_merged_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read both patient feeds from `data_dir` and apply `merge_registrations`."""
    return merge_registrations(read_deduplicated(spark, data_dir, PATIENTS))


def patient_ids(df: DataFrame) -> DataFrame:
    """Return the distinct non-null patient ids."""
    return df.select("patient_id").filter("patient_id IS NOT NULL").distinct()


def count_merged(merged_patients: DataFrame) -> DataFrame:
    """Return one row with the input, output and duplicate counts of the patient merge."""
    return merged_patients.selectExpr(
        "'patients_unified' AS dataset",
        "coalesce(sum(merged_rows), 0) AS rows_in",
        "count(*) AS rows_out",
        "coalesce(sum(merged_rows - 1), 0) AS duplicates_removed",
    )


def align_patient_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned registrations from the flat and nested patient feeds in a common schema."""
    return read_deduplicated(spark, data_dir, PATIENTS).drop("received_at")


def unify_patients(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Merge registrations to one row per person, publish them, and log the merge counts."""
    lake = Lake.at(spark, lake_dir)
    merged_patients = lake.merged_patients.replace(
        read_merged_patients(spark, data_dir)
    )
    lake.log("patient_merge").replace(count_merged(merged_patients))
    return merged_patients


JOBS = (align_patient_sources, unify_patients)
