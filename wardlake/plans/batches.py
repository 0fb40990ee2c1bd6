"""Batch operations by ingest date: reading the latest partition, reprocessing, logging metrics."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.datasets import LABS, RECORD_DATASETS, VARIANTS
from wardlake.plans.refinement import with_full_partition, with_partition_column
from wardlake.sources.partitions import read_latest_partition
from wardlake.sources.records import (
    Records,
    read_deduplicated,
    read_with_duplicate_counts,
    union_datasets,
)
from wardlake.storage.keyed import KeyedTable
from wardlake.storage.lake import Lake


def batch_history(lake: Lake) -> KeyedTable:
    """Return the table of batch deduplication metrics, keyed by dataset and ingest date."""
    return KeyedTable(lake.table("logs/batches"), ("dataset", "ingest_date"))


def log_batches(lake: Lake, deduplicated: Records) -> None:
    """Upsert per-batch metrics for the deduplicated records into the batch history."""
    file_metrics = (
        union_datasets(deduplicated, "ingest_date", "source_file", "copies")
        .groupBy("dataset", "ingest_date", "source_file")
        .agg(F.expr("sum(copies) AS rows_in"), F.expr("count(*) AS rows_out"))
    )
    batch_metrics = file_metrics.groupBy("dataset", "ingest_date").agg(
        F.expr("count(*) AS files"),
        F.expr("sum(rows_in) AS rows_in"),
        F.expr("sum(rows_out) AS rows_out"),
        F.expr("sum(rows_in - rows_out) AS duplicates_removed"),
    )
    batch_history(lake).upsert(batch_metrics)


def latest_batch_metrics(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Log metrics for every batch, and return each dataset's latest metrics and overall totals."""
    lake = Lake.at(spark, lake_dir)
    columns = ("ingest_date", "source_file")
    log_batches(
        lake,
        {
            d: read_with_duplicate_counts(spark, data_dir, d, columns)
            for d in RECORD_DATASETS
        },
    )
    history = batch_history(lake).read()
    metrics_struct = F.struct(*history.drop("dataset").columns)
    return (
        history.groupBy("dataset")
        .agg(
            F.max_by(metrics_struct, "ingest_date").alias("latest"),
            F.expr("count(*) AS batches"),
            F.expr("sum(rows_out) AS total_rows_out"),
        )
        .select("dataset", "latest.*", "batches", "total_rows_out")
    )


def latest_partition_scan(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    hint: str | None = None,
) -> DataFrame:
    """Write the cleaned variants partitioned by ingest date, and read only the latest partition."""
    table = Lake.at(spark, lake_dir).table("refined/variants_cleaned", VARIANTS.layout)
    table.replace(read_deduplicated(spark, data_dir, VARIANTS))
    output_columns = (
        "variant_id",
        "patient_id",
        "gene",
        "clinical_significance",
        "sample_date",
    )
    return read_latest_partition(table, hint).select(
        *output_columns, "source_file", "ingest_date"
    )


def rerun_ingest_date(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    day: datetime.date | None = None,
) -> DataFrame:
    """Reprocess one ingest date of the stored lab results, by default the earliest.

    Runs a full load first if the table does not exist. Every row is tagged with the `run` that
    wrote it. Returns row and patient counts per partition.
    """
    table = Lake.at(spark, lake_dir).table("refined/labs_cleaned", LABS.layout)
    labs = with_partition_column(read_deduplicated(spark, data_dir, LABS), LABS)
    if not table.exists():
        table.replace(labs.withColumn("run", F.lit(1)))
    ingest_dates = [day] if day else table.dates()[:1]
    table.replace_dates(
        labs.withColumn("run", F.lit(table.commit().version + 1)), ingest_dates
    )
    return (
        with_full_partition(table.read())
        .groupBy(*LABS.layout, "run")
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("count(DISTINCT patient_id) AS patient_count"),
        )
    )


JOBS = (latest_batch_metrics, latest_partition_scan, rerun_ingest_date)
