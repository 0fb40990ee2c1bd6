"""Per-patient metrics for each record dataset in the consumption zone.

Rows with a null patient id form one group. Every metric supports partial aggregation, so a skewed
key, such as a control specimen's id, is reduced before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.datasets import DIAGNOSES, LABS, MEDICATIONS, VARIANTS, Dataset
from wardlake.functions.clinical import is_high_risk_variant
from wardlake.operators.frequencies import most_frequent
from wardlake.plans.consumption import read_for_consumption
from wardlake.plans.labs import mark_outliers
from wardlake.storage.scratch import materialize

# Sort keys for picking the latest lab result, in priority order. Nulls sort lowest.
RECENCY_COLUMNS = (
    "collection_date",
    "received_at",
    "lab_result_id",
    "test_name",
    "test_value",
)

# Input columns required by each rollup.
ROLLUP_COLUMNS = {
    LABS: ("patient_id", *RECENCY_COLUMNS),
    DIAGNOSES: ("patient_id", "icd10_code", "is_primary"),
    MEDICATIONS: ("patient_id", "medication_name", "status"),
    VARIANTS: ("patient_id", "gene", "clinical_significance"),
}


def roll_up_labs(labs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each patient's result count, outlier count and latest result. Scans `labs` twice."""
    return roll_up_marked_labs(mark_outliers(labs, by), by)


def roll_up_marked_labs(flagged_labs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the `roll_up_labs` metrics for results already flagged by `mark_outliers`."""
    per_patient = flagged_labs.groupBy(*by, "patient_id").agg(
        F.expr("count(*) AS labs_count"),
        F.max(F.struct(*RECENCY_COLUMNS)).alias("latest"),
        F.expr("count_if(is_outlier) AS abnormal_lab_count"),
    )
    return per_patient.selectExpr(
        *by,
        "patient_id",
        "labs_count",
        "latest.collection_date AS latest_lab_date",
        "latest.test_value AS latest_lab_value",
        "latest.test_name AS latest_lab_test",
        "abnormal_lab_count",
    )


def roll_up_diagnoses(diagnoses: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each patient's total and primary diagnosis counts and most frequent code."""
    counters = {
        "diagnoses_count": F.lit(True),
        "primary_diagnoses_count": diagnoses["is_primary"],
    }
    metrics = most_frequent(diagnoses, "icd10_code", [*by, "patient_id"], counters)
    return metrics.withColumnRenamed("top_value", "top_diagnosis_code").drop(
        "top_count"
    )


def roll_up_medications(medications: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each patient's total and active medication counts and most frequent medication."""
    counters = {
        "medications_count": F.lit(True),
        "active_medications_count": medications["status"] == "active",
    }
    metrics = most_frequent(
        medications, "medication_name", [*by, "patient_id"], counters
    )
    return metrics.withColumnRenamed("top_value", "top_medication").drop("top_count")


def roll_up_variants(variants: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the high-risk variant count and most frequent gene for patients with such variants."""
    counters = {"high_risk_variants_count": F.lit(True)}
    metrics = most_frequent(
        high_risk_variants(variants), "gene", [*by, "patient_id"], counters
    )
    return metrics.withColumnRenamed("top_value", "top_gene").drop("top_count")


ROLLUPS = {
    LABS: roll_up_labs,
    DIAGNOSES: roll_up_diagnoses,
    MEDICATIONS: roll_up_medications,
    VARIANTS: roll_up_variants,
}


def high_risk_variants(variants: DataFrame) -> DataFrame:
    """The pathogenic and likely pathogenic variants, which alone count towards any figure."""
    return variants.filter(is_high_risk_variant("clinical_significance"))


def _read_rollup_input(
    spark: SparkSession, data_dir: str, dataset: Dataset
) -> DataFrame:
    return read_for_consumption(spark, data_dir, dataset, ROLLUP_COLUMNS[dataset])


def patient_lab_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's total and abnormal lab result counts and latest result."""
    return roll_up_labs(materialize(_read_rollup_input(spark, data_dir, LABS)))


def patient_diagnosis_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's total and primary diagnosis counts and most frequent code."""
    return roll_up_diagnoses(_read_rollup_input(spark, data_dir, DIAGNOSES))


def patient_medication_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's total and active medication counts and most frequent medication."""
    return roll_up_medications(_read_rollup_input(spark, data_dir, MEDICATIONS))


def patient_variant_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's high-risk variant count and most frequently affected gene."""
    return roll_up_variants(_read_rollup_input(spark, data_dir, VARIANTS))


JOBS = (
    patient_lab_rollup,
    patient_diagnosis_rollup,
    patient_medication_rollup,
    patient_variant_rollup,
)
