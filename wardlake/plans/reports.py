"""Publish reports as JSON documents, per dataset and per source file."""

import datetime
from collections.abc import Sequence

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
from wardlake.functions.dates import DEFAULT_AS_OF, format_seconds
from wardlake.functions.naming import safe_name
from wardlake.operators.frequencies import most_frequent
from wardlake.operators.schema import union_by_name
from wardlake.plans.consumption import read_for_consumption
from wardlake.plans.report_metrics import REPORTS, registration_metrics, unified_metrics
from wardlake.plans.unified import (
    RISK_COUNT_COLUMNS,
    build_unified,
    read_patients_and_records,
)
from wardlake.session import map_concurrently
from wardlake.sources.records import read_lineage
from wardlake.storage.lake import Lake
from wardlake.storage.scratch import materialize


def _generated_at() -> Column:
    """Return the latest `received_at` as the report time. Wall-clock time would vary on reruns."""
    return format_seconds(F.max("received_at")).alias("generated")


def report_header(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute a report's `row_count` and `generated` timestamp."""
    return rows.groupBy(*by).agg(F.expr("count(*) AS row_count"), _generated_at())


def published_header(lake: Lake, dataset: Dataset) -> DataFrame | None:
    """Return a published dataset's `report_header` from stored totals, or None if unavailable."""
    if not lake.record_totals.exists():
        return None
    totals = (
        lake.record_totals.read().filter(F.col("dataset") == dataset.name).coalesce(1)
    )
    return totals.agg(
        F.expr("coalesce(sum(row_count), 0) AS row_count"), _generated_at()
    )


def to_report_documents(
    name: str,
    header: DataFrame,
    entries: DataFrame,
    by: Sequence[str] = (),
    decimals: int = 0,
) -> DataFrame:
    """Nest a report's entries as `analytics[metric][category]`, with its header as `_metadata`."""
    sections = (
        entries.withColumn("value", F.round("value", decimals))
        .groupBy(*by, "metric")
        .agg(F.expr("sort_array(collect_list(STRUCT(category, value))) AS entries"))
        .selectExpr(*by, "STRUCT(metric, entries) AS section")
    )
    header_aggs = (
        F.max(column).alias(column) for column in header.columns if column not in by
    )
    analytics_expr = "transform_values(map_from_entries(metrics), (_, pairs) -> map_from_entries(pairs))"
    # Union in the header row so that a report with no entries still produces a document.
    return (
        union_by_name([header, sections])
        .groupBy(*by)
        .agg(*header_aggs, F.expr("sort_array(collect_list(section)) AS metrics"))
        .select(
            F.struct(F.lit(name).alias("dataset"), *header.columns).alias("_metadata"),
            F.expr(f"{analytics_expr} AS analytics"),
        )
    )


def publish_report(
    lake: Lake, name: str, header: DataFrame, entries: DataFrame, decimals: int = 0
) -> DataFrame:
    """Write a report as a JSON document and return its unrounded entries."""
    lake.report(name).replace(
        to_report_documents(name, header, entries, decimals=decimals)
    )
    return entries.select("metric", "category", "value")


def publish_dataset_report(
    lake: Lake,
    dataset: Dataset,
    rows: DataFrame,
    entries: DataFrame | None = None,
    header: DataFrame | None = None,
) -> DataFrame:
    """Publish a dataset-level report, reusing precomputed `entries` and `header` if given."""
    spec = REPORTS[dataset]
    entries = spec.metrics(rows, ()) if entries is None else entries
    header = report_header(rows) if header is None else header
    return publish_report(lake, dataset.name, header, entries, spec.decimals)


def publish_patient_report(
    lake: Lake, registrations: DataFrame, as_of: datetime.date = DEFAULT_AS_OF
) -> DataFrame:
    """Publish the report on registrations before merging."""
    entries = materialize(registration_metrics(registrations, as_of))
    return publish_report(lake, PATIENTS.name, report_header(registrations), entries)


def publish_unified_report(
    lake: Lake,
    unified: DataFrame,
    arrivals: DataFrame,
    as_of: datetime.date = DEFAULT_AS_OF,
) -> DataFrame:
    """Publish the unified patient report, dated by the latest `received_at` in `arrivals`."""
    header_input = union_by_name(
        [unified.select("high_risk_patient"), arrivals.select("received_at")]
    )
    header = header_input.agg(
        F.expr("count(high_risk_patient) AS row_count"), _generated_at()
    )
    return publish_report(
        lake, "unified", header, materialize(unified_metrics(unified, as_of))
    )


def publish_file_reports(lake: Lake, dataset: Dataset, rows: DataFrame) -> DataFrame:
    """Write one report document per source file of a dataset and return an index of the reports.

    `source_file` is a grouping key, so the number of passes does not depend on the file count.
    """
    spec, by = REPORTS[dataset], ["source_file"]
    report_name = F.concat(
        F.lit(f"{dataset.name}_"), safe_name("source_file"), F.lit("_analytics.json")
    )
    header = report_header(rows, by).withColumn("report_name", report_name)
    entries = materialize(spec.metrics(rows, by))
    documents = to_report_documents(dataset.name, header, entries, by, spec.decimals)
    lake.report(f"{dataset.name}_by_file").replace(documents)
    index = header.join(most_frequent(rows, spec.columns[0], by, {}), by)
    columns = (
        "source_file",
        "report_name",
        "row_count",
        "generated",
        "top_value",
        "top_count",
    )
    return index.select(F.lit(dataset.name).alias("dataset"), *columns)


def _read_report_input(
    spark: SparkSession, data_dir: str, dataset: Dataset, *by: str
) -> DataFrame:
    columns = (*by, *REPORTS[dataset].columns, "received_at")
    return materialize(read_for_consumption(spark, data_dir, dataset, columns))


def _run_dataset_report(lake: Lake, data_dir: str, dataset: Dataset) -> DataFrame:
    rows = _read_report_input(lake.spark, data_dir, dataset)
    entries = materialize(REPORTS[dataset].metrics(rows, ()))
    return publish_dataset_report(lake, dataset, rows, entries)


def report_labs(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Publish the report on lab results."""
    return _run_dataset_report(Lake.at(spark, lake_dir), data_dir, LABS)


def report_diagnoses(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Publish the report on diagnoses."""
    return _run_dataset_report(Lake.at(spark, lake_dir), data_dir, DIAGNOSES)


def report_medications(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Publish the report on medications."""
    return _run_dataset_report(Lake.at(spark, lake_dir), data_dir, MEDICATIONS)


def report_variants(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Publish the report on variants."""
    return _run_dataset_report(Lake.at(spark, lake_dir), data_dir, VARIANTS)


def report_notes(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Publish the report on notes."""
    return _run_dataset_report(Lake.at(spark, lake_dir), data_dir, NOTES)


def report_patients(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    as_of: datetime.date = DEFAULT_AS_OF,
) -> DataFrame:
    """Publish the report on registrations before merging."""
    columns = ("sex", "blood_group", "site", "date_of_birth", "received_at")
    registrations = materialize(
        read_for_consumption(spark, data_dir, PATIENTS, columns)
    )
    return publish_patient_report(Lake.at(spark, lake_dir), registrations, as_of)


def report_unified(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    as_of: datetime.date = DEFAULT_AS_OF,
) -> DataFrame:
    """Publish the report on the unified patient table."""
    unified = build_unified(
        *read_patients_and_records(spark, data_dir, [LABS, VARIANTS])
    )
    columns = ("site", "date_of_birth", *RISK_COUNT_COLUMNS, "high_risk_patient")
    unified = materialize(unified.select(*columns))
    arrivals = read_lineage(spark, data_dir, [PATIENTS, LABS, VARIANTS])
    return publish_unified_report(Lake.at(spark, lake_dir), unified, arrivals, as_of)


def reports_per_source_file(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Publish a report per source file for the five record datasets and return the report index."""
    lake = Lake.at(spark, lake_dir)

    def publish(dataset: Dataset) -> DataFrame:
        rows = _read_report_input(spark, data_dir, dataset, "source_file")
        return publish_file_reports(lake, dataset, rows)

    return union_by_name(map_concurrently(spark, REPORTS, publish).values())


JOBS = (
    report_labs,
    report_diagnoses,
    report_medications,
    report_variants,
    report_notes,
    report_patients,
    report_unified,
    reports_per_source_file,
)
