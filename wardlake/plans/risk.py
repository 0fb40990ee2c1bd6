"""The high-risk cohort: patients with both a high HbA1c and a pathogenic variant.

This differs from the unified table's `high_risk_patient` flag, which considers any lab outlier.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.datasets import DIAGNOSES, LABS, MEDICATIONS, VARIANTS, Dataset
from wardlake.functions.clinical import is_high_hba1c
from wardlake.functions.text import fill_unknown
from wardlake.operators.joins import flag_members, semi_join
from wardlake.operators.repeats import deduplicate
from wardlake.operators.schema import union_by_name
from wardlake.plans.consumption import cast_flags_to_boolean
from wardlake.plans.labs import mark_outliers
from wardlake.plans.patients import patient_ids
from wardlake.plans.rollups import (
    ROLLUP_COLUMNS,
    ROLLUPS,
    high_risk_variants,
    roll_up_marked_labs,
)
from wardlake.plans.unified import (
    build_unified,
    enrich_patients,
    read_patients_and_records,
)
from wardlake.sources.records import read_standardized
from wardlake.storage.scratch import materialize


def find_cohort(labs: DataFrame, variants: DataFrame) -> DataFrame:
    """Return the cohort's distinct `patient_id` values, including unregistered patients."""
    high_hba1c_ids = patient_ids(
        labs.filter(is_high_hba1c("test_name", labs["test_value"]))
    )
    return materialize(
        high_hba1c_ids.join(patient_ids(high_risk_variants(variants)), "patient_id")
    )


def cohort_rows(
    patients: DataFrame, cohort: DataFrame, rollups: Sequence[DataFrame] = ()
) -> DataFrame:
    """Filter `patients` to the cohort and enrich the rows with any `rollups`.

    Cohort ids missing from `patients` are included with all other columns null.
    """
    members = materialize(semi_join(patients, cohort))
    unregistered = cohort.join(patient_ids(members), "patient_id", "left_anti")
    return union_by_name(
        [enrich_patients(members, rollups) if rollups else members, unregistered]
    )


def read_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cohort for `data_dir`. Deduplication is skipped as it cannot affect membership."""
    return find_cohort(
        read_standardized(spark, data_dir, LABS),
        read_standardized(spark, data_dir, VARIANTS),
    )


def read_cohort_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cohort's rows of the unified table without building the full table."""
    patients, records = read_patients_and_records(spark, data_dir, [LABS, VARIANTS])
    cohort = find_cohort(records[LABS], records[VARIANTS])

    def roll_up(dataset: Dataset) -> DataFrame:
        standardized = read_standardized(
            spark, data_dir, dataset, ROLLUP_COLUMNS[dataset]
        )
        return ROLLUPS[dataset](
            cast_flags_to_boolean(deduplicate(semi_join(standardized, cohort)))
        )

    rollups = [
        # Outlier bounds depend on all patients' results, so flag before filtering to the cohort.
        roll_up_marked_labs(semi_join(mark_outliers(records[LABS]), cohort)),
        ROLLUPS[VARIANTS](semi_join(records[VARIANTS], cohort)),
        roll_up(DIAGNOSES),
        roll_up(MEDICATIONS),
    ]
    return cohort_rows(patients, cohort, rollups)


def compare_risk_definitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count patients per site who are high-risk by the flag, the cohort, both or neither."""
    patients, records = read_patients_and_records(spark, data_dir, [LABS, VARIANTS])
    flagged = build_unified(patients, records).select(
        "patient_id", "site", "high_risk_patient"
    )
    cohort = find_cohort(records[LABS], records[VARIANTS])
    risk_flags = flag_members(materialize(flagged), cohort, "in_cohort")
    return risk_flags.groupBy(fill_unknown("site").alias("site")).agg(
        F.expr("count(*) AS patient_count"),
        F.expr("count_if(high_risk_patient AND in_cohort) AS both_count"),
        F.expr("count_if(high_risk_patient AND NOT in_cohort) AS flag_only_count"),
        F.expr("count_if(NOT high_risk_patient AND in_cohort) AS cohort_only_count"),
        F.expr("count_if(NOT high_risk_patient AND NOT in_cohort) AS neither_count"),
    )


JOBS = (compare_risk_definitions,)
