"""Sketch-based estimates that avoid the shuffle cost of exact aggregations."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlake.datasets import DIAGNOSES, LABS, RECORD_DATASETS, Dataset
from wardlake.functions.dates import received_on
from wardlake.functions.text import fill_unknown
from wardlake.operators.fences import is_out_of_bounds, with_fences
from wardlake.operators.joins import join_lookup
from wardlake.operators.quantiles import QUARTILES
from wardlake.plans.analytics import with_chapter
from wardlake.plans.labs import MEASUREMENT_COLUMNS
from wardlake.sources.records import (
    Records,
    get_ingest_dates,
    read_deduplicated,
    read_standardized,
    union_datasets,
)
from wardlake.storage.keyed import KeyedTable
from wardlake.storage.lake import Lake
from wardlake.storage.scratch import materialize

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

# Distinct-count sketches have 2 ** SKETCH_BITS entries, for a standard error of about 0.8%.
SKETCH_BITS = 14


def patient_sketches(lake: Lake) -> KeyedTable:
    """Return the patient id sketch table: one sketch of up to 128 KiB per dataset and ingest date."""
    return KeyedTable(lake.table("logs/patient_sketches"), ("dataset", "ingest_date"))


def store_patient_sketches(lake: Lake, records: Records) -> None:
    """Upsert patient id sketches for the batches in `records` that have no sketch yet.

    Each dataset's latest sketch is recomputed, as its batch may have been incomplete. A theta
    sketch keeps the smallest hashes, so it is unaffected by row order and duplicates.
    """
    sketches = patient_sketches(lake)

    def get_pending_records(dataset: Dataset) -> DataFrame:
        df = records[dataset]
        if not sketches.table.exists():
            return df
        processed_dates = get_ingest_dates(
            sketches.read().filter(F.col("dataset") == dataset.name)
        )
        return df.filter(~received_on(processed_dates[:-1]))

    sketches.upsert(
        union_datasets(
            {d: get_pending_records(d) for d in records}, "ingest_date", "patient_id"
        )
        .filter("patient_id IS NOT NULL")
        .groupBy("dataset", "ingest_date")
        .agg(F.theta_sketch_agg("patient_id", SKETCH_BITS).alias("sketch"))
    )


def estimate_patient_growth(sketches: DataFrame) -> DataFrame:
    """Estimate per-batch and cumulative distinct patients. A window holds one sketch per day."""
    cumulative_window = Window.partitionBy("dataset").orderBy("ingest_date")
    estimates = {
        "batch_patients": F.theta_sketch_estimate("sketch"),
        "total_patients": F.theta_sketch_estimate(
            F.theta_union_agg("sketch", SKETCH_BITS).over(cumulative_window)
        ),
    }
    return sketches.withColumns(estimates).drop("sketch")


def approx_lab_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quartiles per lab test and the exact count outside their IQR fences."""
    measurements = materialize(
        read_deduplicated(spark, data_dir, LABS, MEASUREMENT_COLUMNS).dropna()
    )
    percentiles = F.percentile_approx(
        "test_value", list(QUARTILES.values()), QUANTILE_ACCURACY
    )
    quartiles = measurements.groupBy("test_name").agg(
        F.expr("count(*) AS value_count"),
        *(
            F.get(percentiles, index).alias(name)
            for index, name in enumerate(QUARTILES)
        ),
    )
    outlier_count = F.count_if(
        is_out_of_bounds("test_value", "fence_low", "fence_high")
    )
    return (
        join_lookup(measurements, with_fences(quartiles, rounded=False), ["test_name"])
        .groupBy(*quartiles.columns)
        .agg(outlier_count.alias("outlier_count"))
    )


def approx_chapter_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up diagnosis counts and approximate distinct patient counts by chapter and severity.

    Subtotals and the grand total merge the per-group sketches, so the input is scanned only once.
    """
    sketch = F.hll_sketch_agg("patient_id", SKETCH_BITS).alias("sketch")
    diagnoses = read_deduplicated(
        spark, data_dir, DIAGNOSES, ["icd10_code", "severity", "patient_id"]
    )
    group_aggregates = (
        with_chapter(diagnoses)
        .groupBy("chapter", fill_unknown("severity").alias("severity"))
        .agg(F.expr("count(*) AS diagnoses"), sketch)
    )
    return group_aggregates.rollup("chapter", "severity").agg(
        F.expr("sum(diagnoses) AS diagnosis_count"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("patient_estimate"),
    )


def approx_patient_growth(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Update the stored sketches and estimate per-batch and cumulative distinct patients.

    Totals are computed from the stored sketches alone, so `data_dir` only needs to contain the
    new ingest dates.
    """
    lake = Lake.at(spark, lake_dir)
    store_patient_sketches(
        lake, {d: read_standardized(spark, data_dir, d) for d in RECORD_DATASETS}
    )
    return estimate_patient_growth(patient_sketches(lake).read())


JOBS = (approx_lab_quartiles, approx_chapter_patients, approx_patient_growth)
