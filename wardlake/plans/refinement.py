"""Clean the record tables, write them to the refined zone, and log cleaning metrics."""

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.datasets import (
    ALL_DATASETS,
    DIAGNOSES,
    LABS,
    MEDICATIONS,
    NOTES,
    PATIENTS,
    VARIANTS,
    Dataset,
)
from wardlake.functions.dates import format_seconds, utc_now
from wardlake.functions.naming import partition_dir_name, partition_value
from wardlake.operators.imputation import impute, imputed_cells
from wardlake.operators.schema import union_by_name
from wardlake.plans.patients import count_merged, read_merged_patients
from wardlake.plans.profiles import read_profile
from wardlake.session import run_concurrently
from wardlake.sources.records import (
    Records,
    read_deduplicated,
    read_with_duplicate_counts,
)
from wardlake.storage.lake import Lake
from wardlake.storage.scratch import materialize

COUNTERS = ("rows_in", "rows_out", "duplicates_removed", "nulls_handled")

# These counters apply only to records ingested from files.
FILE_COUNTERS = ("added_cells_filled", "encoding_fixed", "schema_mismatches_fixed")


def get_counter_columns(df: DataFrame) -> list[str]:
    """Return `COUNTERS` plus any `FILE_COUNTERS` present in `df`."""
    return [*COUNTERS, *(name for name in FILE_COUNTERS if name in df.columns)]


def with_partition_column(df: DataFrame, dataset: Dataset) -> DataFrame:
    """Add the labs partition column. `test_name` is kept because tests can share a partition."""
    if "test_partition" not in dataset.layout:
        return df
    partition_col = partition_dir_name("test_partition", partition_value("test_name"))
    return df.withColumn("test_partition", partition_col)


def with_full_partition(labs: DataFrame) -> DataFrame:
    """Restore the full `test_partition` value, even if it is too long for a directory name."""
    return labs.withColumn("test_partition", partition_value("test_name"))


def write_refined(
    lake: Lake,
    dataset: Dataset,
    cleaned: DataFrame,
    file_key: str = "source_file",
    ingest_dates: Sequence[datetime.date] | None = None,
    small_files: bool = False,
) -> DataFrame:
    """Impute nulls in a dataset's cleaned rows, publish them, and return the refined table.

    If `ingest_dates` is given, only those dates are overwritten. For `small_files`, see `impute`.
    """
    imputed = impute(cleaned, dataset, file_key, small_files)
    df = imputed.withColumn("dataset", F.lit(dataset.name))
    return lake.refined(dataset).replace_dates(
        with_partition_column(df, dataset), ingest_dates
    )


def count_refined(refined: DataFrame, file_key: str, *extra_aggs: Column) -> DataFrame:
    """Compute the `COUNTERS` and any `extra_aggs` per file from refined rows."""
    return refined.groupBy("dataset", file_key).agg(
        F.expr("sum(copies) AS rows_in"),
        F.expr("count(*) AS rows_out"),
        F.expr("sum(copies - 1) AS duplicates_removed"),
        F.sum(imputed_cells()).alias("nulls_handled"),
        *extra_aggs,
    )


def count_cleaning(profile: DataFrame) -> DataFrame:
    """Derive each file's `COUNTERS` from its profile, without running refinement."""
    return profile.groupBy("dataset", "source_file").agg(
        F.expr("max(row_count) AS rows_in"),
        F.expr("max(row_count - duplicate_rows) AS rows_out"),
        F.expr("max(duplicate_rows) AS duplicates_removed"),
        F.expr("sum(fillable_cells) AS nulls_handled"),
    )


def summarize_cleaning(
    file_counters: DataFrame, merged_patients: DataFrame | None = None
) -> DataFrame:
    """Sum the counters for every dataset (zero if empty), and for the patient merge if given."""
    dataset_col = F.explode(F.lit([dataset.name for dataset in ALL_DATASETS])).alias(
        "dataset"
    )
    dfs = [
        file_counters,
        file_counters.sparkSession.range(0, 1, 1, 1).select(dataset_col),
    ]
    if merged_patients is not None:
        dfs.append(count_merged(merged_patients))
    sums = (
        F.expr(f"coalesce(sum({name}), 0) AS {name}")
        for name in get_counter_columns(file_counters)
    )
    return union_by_name(dfs).groupBy("dataset").agg(*sums)


def store_cleaning_metrics(
    lake: Lake, file_counters: DataFrame, merged_patients: DataFrame | None = None
) -> None:
    """Write per-file counters to the `cleaning_files` log and dataset totals to `cleaning`."""
    store_cleaning_totals(
        lake, lake.log("cleaning_files").replace(file_counters), merged_patients
    )


def store_cleaning_totals(
    lake: Lake, file_counters: DataFrame, merged_patients: DataFrame | None
) -> None:
    """Write the `cleaning` log from previously stored per-file counters."""
    totals = summarize_cleaning(file_counters, merged_patients)
    lake.log("cleaning").replace(
        totals.withColumn("processed_at", format_seconds(utc_now()))
    )


def read_input_row_counts(lake: Lake, datasets: Sequence[Dataset]) -> Records:
    """Read each non-empty dataset's input row count from the `cleaning` log, as `copies`."""
    cleaning_log = lake.log("cleaning").read().filter("rows_in > 0")
    totals = cleaning_log.selectExpr("dataset", "rows_in AS copies")
    return {
        dataset: totals.filter(totals["dataset"] == dataset.name)
        for dataset in datasets
    }


def refine(
    spark: SparkSession, data_dir: str, dataset: Dataset, lake_dir: str | None
) -> DataFrame:
    """Clean, impute and publish one dataset, log its counters, and return the published rows."""
    lake = Lake.at(spark, lake_dir)
    refined = write_refined(
        lake, dataset, materialize(read_with_duplicate_counts(spark, data_dir, dataset))
    )
    lake.log(f"refine_{dataset.name}").replace(count_refined(refined, "source_file"))
    return refined.select(*dataset.columns, "source_file", "ingest_date", "imputed")


def clean_records(
    spark: SparkSession, data_dir: str, dataset: Dataset = DIAGNOSES
) -> DataFrame:
    """Return a dataset after standard cleaning, without imputation."""
    return read_deduplicated(spark, data_dir, dataset).drop("received_at")


def refine_patients(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Refine registrations from both patient feeds. Ids and birth dates are never imputed."""
    return refine(spark, data_dir, PATIENTS, lake_dir)


def refine_labs(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Refine lab results, imputing nulls with the per-test median to avoid mixing units."""
    return with_full_partition(refine(spark, data_dir, LABS, lake_dir))


def refine_diagnoses(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Refine diagnoses."""
    return refine(spark, data_dir, DIAGNOSES, lake_dir)


def refine_medications(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Refine medication orders, keeping every received version of each order."""
    return refine(spark, data_dir, MEDICATIONS, lake_dir)


def refine_variants(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Refine variant calls, regardless of clinical significance."""
    return refine(spark, data_dir, VARIANTS, lake_dir)


def refine_notes(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Refine clinical note metadata."""
    return refine(spark, data_dir, NOTES, lake_dir)


def cleaning_metrics(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Log and return row, duplicate and imputation counts per dataset and for the patient merge."""
    lake = Lake.at(spark, lake_dir)
    file_counters = count_cleaning(read_profile(spark, data_dir, ALL_DATASETS))
    merged_patients = read_merged_patients(spark, data_dir).select("merged_rows")
    jobs = [lambda: materialize(file_counters), lambda: materialize(merged_patients)]
    store_cleaning_metrics(lake, *run_concurrently(spark, jobs))
    return lake.log("cleaning").read().drop("processed_at")


JOBS = (
    clean_records,
    refine_patients,
    refine_labs,
    refine_diagnoses,
    refine_medications,
    refine_variants,
    refine_notes,
    cleaning_metrics,
)
