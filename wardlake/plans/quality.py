"""Referential integrity checks on patient ids, and the data quality report."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.datasets import ALL_DATASETS, LINKED_DATASETS
from wardlake.operators.joins import anti_join
from wardlake.operators.repeats import FINGERPRINT_COLUMNS, deduplicate
from wardlake.operators.schema import union_by_name
from wardlake.plans.analytics import publish_all_analytics
from wardlake.plans.anomalies import mark_orphans
from wardlake.plans.consumption import (
    read_records_with_outlier_flags,
    publish_delivered_records,
    publish_lab_quartiles,
)
from wardlake.plans.ingestion import find_schema_drift, schema_mismatches
from wardlake.plans.patients import patient_ids, read_merged_patients
from wardlake.plans.profiles import NULL_PROFILE, read_profile
from wardlake.plans.refinement import (
    count_cleaning,
    get_counter_columns,
    store_cleaning_metrics,
    summarize_cleaning,
)
from wardlake.plans.reports import report_header
from wardlake.plans.unified import publish_unified
from wardlake.plans.zone_profile import profile_zone, published_tables
from wardlake.session import run_concurrently
from wardlake.sources.records import (
    Records,
    get_latest_ingest_date,
    read_lineage,
    read_standardized,
    union_datasets,
)
from wardlake.storage.lake import Lake
from wardlake.storage.scratch import materialize

_DELIVERY_COUNTERS = (
    "nulls_handled",
    "added_cells_filled",
    "duplicates_removed",
    "encoding_fixed",
    "schema_mismatches_fixed",
)


def find_orphan_ids(
    records: Records,
    patients: DataFrame,
    file_columns: Sequence[str] = ("source_file",),
) -> DataFrame:
    """Return the distinct `patient_id` values missing from `patients`, per dataset and file."""
    referenced_ids = union_datasets(records, *file_columns, "patient_id").filter(
        "patient_id IS NOT NULL"
    )
    return anti_join(referenced_ids, patient_ids(patients)).distinct()


def publish_orphan_ids(lake: Lake, records: Records, patients: DataFrame) -> None:
    """Publish the orphan ids of ingested records, for reuse by validation and anomaly detection."""
    linked_records = {dataset: records[dataset] for dataset in LINKED_DATASETS}
    lake.orphan_ids.replace(
        find_orphan_ids(linked_records, patients, ("source_file", "file_id"))
    )


def count_orphan_ids(orphans: DataFrame) -> DataFrame:
    """Count distinct orphan ids per dataset across all files. Datasets with none are omitted."""
    return orphans.groupBy("dataset").agg(
        F.expr("count(DISTINCT patient_id) AS orphan_ids")
    )


def publish_quality_report(
    lake: Lake, profile: DataFrame, orphans: DataFrame, arrivals: DataFrame
) -> DataFrame:
    """Write the quality report from `profile_files`, `find_orphan_ids` and the lake's stored logs.

    The report is a single JSON Lines table because most sections grow with the number of files.
    Each row has `generated` (the latest timestamp in `arrivals`), a `section`, and a struct named
    after that section. Sections whose log or tables are missing are omitted.
    """
    sections = {
        "null_profile": profile.select(*NULL_PROFILE),
        "orphan_records": count_orphan_ids(orphans),
    }
    if lake.ledger.exists():
        sections["ingestion"] = lake.log("ingestion").read_batch()
        sections["schema_mismatches"] = find_schema_drift(lake.ledger.read())
    if lake.log("cleaning").exists():
        sections["cleaning"] = lake.log("cleaning").read().drop("processed_at")
        sections["source_files"] = _file_quality_metrics(
            lake.log("cleaning_files").read(), orphans
        )
    if lake.log("cleaning").exists() and "file_id" in orphans.columns:
        reportable_orphans = (
            orphans.limit(0) if lake.merged_patients.read().isEmpty() else orphans
        )
        sections["deliveries"] = _delivery_quality_metrics(
            lake.log("cleaning_files").read(), reportable_orphans
        )
    if all(table.exists() for table in published_tables(lake).values()):
        sections["table_profiles"] = profile_zone(lake)
    generated_at = report_header(arrivals).first()["generated"]
    return lake.report("data_quality").replace(_to_report_rows(sections, generated_at))


def report_section(report: DataFrame, section: str) -> DataFrame:
    """Return one section of the quality report as a flat table."""
    return report.filter(report["section"] == section).select(f"{section}.*")


def _file_quality_metrics(file_counters: DataFrame, orphans: DataFrame) -> DataFrame:
    return (
        union_by_name([file_counters, orphans])
        .groupBy("dataset", "source_file")
        .agg(
            *(
                F.expr(f"sum({name}) AS {name}")
                for name in get_counter_columns(file_counters)
            ),
            F.expr("count(patient_id) AS orphan_records_found"),
        )
    )


def _delivery_quality_metrics(
    file_counters: DataFrame, orphans: DataFrame
) -> DataFrame:
    """Sum the counters and count distinct orphan ids, per ingested file and per dataset."""
    return (
        union_by_name([file_counters, orphans])
        .groupingSets([["dataset", "file_id"], ["dataset"]], "dataset", "file_id")
        .agg(
            *(F.sum(name).alias(name) for name in _DELIVERY_COUNTERS),
            F.expr("count(DISTINCT patient_id) AS orphan_records_found"),
        )
        .selectExpr("nvl2(file_id, 'file', 'dataset') AS level", "*")
    )


def _to_report_rows(
    sections: Mapping[str, DataFrame], generated_at: str | None
) -> DataFrame:
    generated_col = F.lit(generated_at).cast("string").alias("generated")
    return union_by_name(
        df.selectExpr(f"'{name}' AS section", f"STRUCT(*) AS {name}")
        for name, df in sections.items()
    ).select(generated_col, "*")


def summarize_quality(
    cleaning_totals: DataFrame, orphan_counts: DataFrame, drift: DataFrame
) -> DataFrame:
    """Compute the four overview totals from cleaning counters, orphan counts and schema drift."""
    drifted_datasets = (
        drift.select("dataset").distinct().selectExpr("1L AS schema_mismatches")
    )
    counts = union_by_name(
        [
            cleaning_totals,
            orphan_counts.selectExpr("orphan_ids AS orphan_records"),
            drifted_datasets,
        ]
    )
    metrics = (
        "nulls_handled",
        "duplicates_removed",
        "orphan_records",
        "schema_mismatches",
    )
    totals = counts.selectExpr(
        *(f"coalesce(sum({name}), 0) AS {name}" for name in metrics)
    )
    return totals.unpivot([], None, "metric", "value")


def _read_quality_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the file profile, per-patient merge counts and orphan ids for `data_dir`."""

    def read_patients_and_orphans() -> tuple[DataFrame, DataFrame]:
        merged_patients = read_merged_patients(spark, data_dir).select(
            "patient_id", "merged_rows"
        )
        merged_patients = materialize(merged_patients)
        records = {
            dataset: read_standardized(spark, data_dir, dataset)
            for dataset in LINKED_DATASETS
        }
        return merged_patients, materialize(find_orphan_ids(records, merged_patients))

    profile = read_profile(spark, data_dir, ALL_DATASETS)
    (merged_patients, orphans), profile = run_concurrently(
        spark, [read_patients_and_orphans, lambda: materialize(profile)]
    )
    return profile, merged_patients, orphans


def orphan_ids_by_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute orphan row and id counts and the patient match rate per dataset and ingest date."""
    known_ids = patient_ids(read_merged_patients(spark, data_dir))
    columns = ("ingest_date", "patient_id")
    records = {
        d: read_standardized(spark, data_dir, d, columns) for d in LINKED_DATASETS
    }
    flagged = mark_orphans(
        union_datasets(records, *columns, *FINGERPRINT_COLUMNS), known_ids
    )
    counts_by_id = (
        deduplicate(flagged)
        .withColumn("patient_id", F.expr("IF(is_orphan, patient_id, NULL)"))
        .groupBy("dataset", *columns, "is_orphan")
        .count()
    )
    return (
        counts_by_id.groupBy("dataset", "ingest_date")
        .agg(
            F.expr("sum(count) AS row_count"),
            F.expr("sum(IF(is_orphan, count, 0)) AS orphan_rows"),
            F.expr("count(patient_id) AS orphan_ids"),
        )
        .withColumn("hit_rate", F.expr("(row_count - orphan_rows) / row_count"))
    )


def data_quality_report(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Store the cleaning metrics, write the quality report, and return its rows per source file."""
    lake = Lake.at(spark, lake_dir)
    profile, merged_patients, orphans = _read_quality_inputs(spark, data_dir)
    store_cleaning_metrics(lake, count_cleaning(profile), merged_patients)
    report = publish_quality_report(lake, profile, orphans, arrivals=profile)
    return report_section(report, "source_files")


def quality_overview(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Publish chart totals: imputed nulls, duplicates, orphan ids, datasets with schema drift."""
    jobs = [
        lambda: _read_quality_inputs(spark, data_dir),
        lambda: schema_mismatches(spark, data_dir),
    ]
    (profile, merged_patients, orphans), drift = run_concurrently(spark, jobs)
    cleaning_totals = summarize_cleaning(count_cleaning(profile), merged_patients)
    totals = summarize_quality(cleaning_totals, count_orphan_ids(orphans), drift)
    return Lake.at(spark, lake_dir).chart("quality_overview").replace(totals)


def profile_consumption_zone(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Publish the records, the unified table and the analytics, then profile the stored tables.

    The profile replaces the `table_profiles` section of the quality report.
    """
    lake = Lake.at(spark, lake_dir)
    arrivals = read_lineage(spark, data_dir, ALL_DATASETS)
    patients = lake.merged_patients.replace(read_merged_patients(spark, data_dir))
    publish_delivered_records(lake, data_dir)
    publish_lab_quartiles(lake)
    records = read_records_with_outlier_flags(lake, LINKED_DATASETS)
    unified = publish_unified(lake, patients, records)
    publish_all_analytics(lake, unified, records, get_latest_ingest_date(arrivals))

    report = lake.report("data_quality")
    generated_at = report_header(arrivals).first()["generated"]
    section_dfs = [
        _to_report_rows({"table_profiles": profile_zone(lake)}, generated_at)
    ]
    if report.exists():
        section_dfs.append(report.read().filter("section != 'table_profiles'"))
    return report_section(report.replace(union_by_name(section_dfs)), "table_profiles")


JOBS = (
    orphan_ids_by_dataset,
    data_quality_report,
    quality_overview,
    profile_consumption_zone,
)
