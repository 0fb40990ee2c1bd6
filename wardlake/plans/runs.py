"""End-to-end pipeline runs over the archived deliveries in a data directory."""

import contextlib
import dataclasses

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.datasets import ALL_DATASETS
from wardlake.operators.schema import union_by_name
from wardlake.plans import analytics
from wardlake.plans.quality import report_section
from wardlake.plans.stages import PipelineRun
from wardlake.sources.landing import replay_archive
from wardlake.storage.lake import ZONES, Lake, RunStopped

ANALYTICS_TABLES = (*analytics.ANALYTICS_TABLES, "anomaly_detection")


def count_stored_rows(lake: Lake) -> DataFrame:
    """Return the `table_name` and `row_count` of each main table of a completed run."""
    tables = {
        "raw": lake.raw_records.read(),
        "refined": union_by_name(
            lake.refined(d).read().select("dataset") for d in ALL_DATASETS
        ),
        "unify_patients": lake.merged_patients.read(),
        "patient_360": lake.unified.read(),
        **{name: lake.analytics(name).read_batch() for name in ANALYTICS_TABLES},
    }
    return union_by_name(
        df.selectExpr(f"'{name}' AS table_name", "count(*) AS row_count")
        for name, df in tables.items()
    )


def summarize_manifests(lake: Lake) -> DataFrame:
    """Aggregate the stored manifests into row, file and byte totals per zone and dataset."""
    files = union_by_name(lake.manifest(zone).read() for zone in ZONES)
    dataset = F.expr(
        "IF(zone = 'raw', regexp_extract(path, '/dataset=([^/]+)/'), `table`)"
    )
    return (
        files.withColumn("dataset", dataset)
        .filter(dataset.isin("unified", *(d.name for d in ALL_DATASETS)))
        .groupBy("zone", "dataset")
        .agg(
            F.expr("sum(row_count) AS row_count"),
            F.expr("count(*) AS file_count"),
            F.expr("sum(size_bytes) AS size_bytes"),
        )
        .filter("row_count > 0")
    )


def end_to_end_run(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Run all eight stages and return the unified patient table."""
    run = PipelineRun(Lake.at(spark, lake_dir), replay_archive(spark, data_dir))
    run.execute()
    return run.lake.unified.read()


def resume_stopped_run(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Simulate failure recovery and return row counts, which must match an uninterrupted run.

    The run pauses after cleaning. It then resumes and is interrupted during analytics, after the
    lab statistics are written but before they are published. A third call reruns from analytics.
    """
    lake = Lake.at(spark, lake_dir)
    PipelineRun(lake, replay_archive(spark, data_dir)).execute(last="cleaning")
    failing_lake = dataclasses.replace(
        lake, should_stop=lambda table: table.endswith("lab_statistics")
    )
    with contextlib.suppress(RunStopped):
        PipelineRun(failing_lake).execute(first="transformation")
    PipelineRun(lake).execute(first="analytics")
    return count_stored_rows(lake)


def zone_manifests(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build the three zones and their manifests, and return the reconciliation totals."""
    run = PipelineRun(Lake.at(spark, lake_dir), replay_archive(spark, data_dir))
    run.execute(last="transformation")
    run.manifest()
    return summarize_manifests(run.lake)


def landing_quality_report(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Run through validation and return the fixes applied and issues found per file and dataset."""
    run = PipelineRun(Lake.at(spark, lake_dir), replay_archive(spark, data_dir))
    run.execute(last="validation")
    return report_section(run.lake.report("data_quality").read(), "deliveries")


JOBS = (end_to_end_run, resume_stopped_run, zone_manifests, landing_quality_report)
