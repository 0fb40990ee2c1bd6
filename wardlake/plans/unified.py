"""The unified patient table: one wide row per patient, with metrics from all their records."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.datasets import LABS, LINKED_DATASETS, PATIENTS, VARIANTS, Dataset
from wardlake.operators.joins import join_aggregates
from wardlake.operators.schema import union_by_name
from wardlake.plans.consumption import read_for_consumption
from wardlake.plans.patients import merge_registrations, read_merged_patients
from wardlake.plans.rollups import ROLLUP_COLUMNS, ROLLUPS, high_risk_variants
from wardlake.session import run_concurrently, map_concurrently
from wardlake.sources.records import Records, read_deduplicated, read_standardized
from wardlake.storage.lake import Lake
from wardlake.storage.scratch import materialize

METRIC_TYPES = {
    "labs_count": "bigint",
    "latest_lab_date": "date",
    "latest_lab_value": "double",
    "latest_lab_test": "string",
    "abnormal_lab_count": "bigint",
    "diagnoses_count": "bigint",
    "primary_diagnoses_count": "bigint",
    "top_diagnosis_code": "string",
    "medications_count": "bigint",
    "active_medications_count": "bigint",
    "top_medication": "string",
    "high_risk_variants_count": "bigint",
    "top_gene": "string",
}
RISK_COUNT_COLUMNS = ("abnormal_lab_count", "high_risk_variants_count")


def enrich_patients(
    patients: DataFrame, rollups: Sequence[DataFrame], by: Sequence[str] = ()
) -> DataFrame:
    """Join the rollup metrics to the merged patients and add the `high_risk_patient` flag.

    The flag requires both an outlier lab result and a high-risk variant. Patients with a null id
    match no records. Metrics absent from `rollups` are null, except risk counts, which default to 0.
    """
    columns = [*by, *PATIENTS.columns]
    joined = join_aggregates(patients.select(*columns), rollups, [*by, "patient_id"])
    metric_exprs = (
        name if name in joined.columns else f"CAST(NULL AS {data_type}) AS {name}"
        for name, data_type in METRIC_TYPES.items()
    )
    return (
        joined.selectExpr(*columns, *metric_exprs)
        .fillna(0, list(RISK_COUNT_COLUMNS))
        .withColumn("high_risk_patient", F.least(*RISK_COUNT_COLUMNS) > 0)
    )


def build_unified(
    patients: DataFrame, records: Records, by: Sequence[str] = ()
) -> DataFrame:
    """Build the unified table from merged patients and records. Scans patients and labs twice."""
    return enrich_patients(
        patients, [ROLLUPS[dataset](df, by) for dataset, df in records.items()], by
    )


def publish_unified(lake: Lake, patients: DataFrame, records: Records) -> DataFrame:
    """Publish the unified patient table, log its risk counts, and return the published table."""
    unified = lake.unified.replace(build_unified(patients, records))
    variants = high_risk_variants(records[VARIANTS]).select("clinical_significance")
    lake.log("unified").replace(
        union_by_name([variants, unified.select("high_risk_patient")]).selectExpr(
            "count(high_risk_patient) AS patients",
            "count_if(high_risk_patient) AS high_risk_patients",
            "count(clinical_significance) AS variants_kept",
        )
    )
    return unified


def read_linked_records(
    spark: SparkSession,
    data_dir: str,
    datasets: Iterable[Dataset] = LINKED_DATASETS,
    by: Sequence[str] = (),
) -> Records:
    """Read the rollup input columns of each dataset. A missing dataset is treated as empty.

    Labs and high-risk variants are materialized because they are scanned more than once.
    """

    def read_dataset(dataset: Dataset) -> DataFrame:
        columns = [*by, *ROLLUP_COLUMNS[dataset]]
        df = read_for_consumption(spark, data_dir, dataset, columns, optional=True)
        if dataset is VARIANTS:
            return materialize(high_risk_variants(df))
        return materialize(df) if dataset is LABS else df

    return map_concurrently(spark, datasets, read_dataset)


def read_patients_and_records(
    spark: SparkSession, data_dir: str, datasets: Iterable[Dataset] = LINKED_DATASETS
) -> tuple[DataFrame, Records]:
    """Load both inputs of `build_unified` concurrently from a data directory."""
    merged = read_merged_patients(spark, data_dir).select(*PATIENTS.columns)
    jobs = [
        lambda: materialize(merged),
        lambda: read_linked_records(spark, data_dir, datasets),
    ]
    return tuple(run_concurrently(spark, jobs))


def patient_360(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build and publish the unified patient table from all deliveries."""
    return publish_unified(
        Lake.at(spark, lake_dir), *read_patients_and_records(spark, data_dir)
    )


def patient_360_per_ingest_date(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Merge and enrich each ingest date independently, so that any batch can be reproduced.

    All dates are processed in one pass, with the date as part of every key. Dates with records but
    no patients produce no rows and are written to the `dates_without_patients` log.
    """
    lake = Lake.at(spark, lake_dir)
    by = ["ingest_date"]
    merged = merge_registrations(read_deduplicated(spark, data_dir, PATIENTS), by)
    patients, records = run_concurrently(
        spark,
        [
            lambda: lake.table("refined/patients_unified_by_date", by).replace(merged),
            lambda: read_linked_records(spark, data_dir, by=by),
        ],
    )
    record_dates = union_by_name(
        read_standardized(spark, data_dir, d, optional=True).select(*by)
        for d in records
    )
    skipped_dates = record_dates.distinct().join(
        patients.select(*by).distinct(), by, "left_anti"
    )
    lake.log("dates_without_patients").replace(skipped_dates)
    unified = build_unified(patients, records, by)
    return lake.table("consumption/unified_by_date", by).replace(unified)


JOBS = (patient_360, patient_360_per_ingest_date)
