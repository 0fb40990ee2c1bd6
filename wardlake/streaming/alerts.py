"""Streaming alerts on incoming results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.datasets import LABS
from wardlake.functions.clinical import is_high_hba1c, is_high_risk_variant
from wardlake.functions.dates import date_literal
from wardlake.operators.cleaning import clean_values
from wardlake.operators.schema import union_by_name
from wardlake.plans.labs import RESULT_COLUMNS, extreme_thresholds, mark_extremes
from wardlake.sources.records import read_lineage, read_deduplicated
from wardlake.storage.keyed import KeyedTable
from wardlake.storage.lake import Lake
from wardlake.streaming.labs import stream_labs
from wardlake.streaming.sinks import append_unseen, run_available_now
from wardlake.streaming.sources import stream_table


def get_baseline_thresholds(lake: Lake, data_dir: str) -> DataFrame:
    """Return extreme-value thresholds from the earliest ingest date, fixed once persisted."""
    baseline_table = lake.table("consumption/lab_baseline")
    if baseline_table.commit().notes.get("ingest_date"):
        return baseline_table.read()
    first_date = (
        read_lineage(lake.spark, data_dir, [LABS]).agg(F.min("ingest_date")).first()[0]
    )
    labs_df = read_deduplicated(lake.spark, data_dir, LABS)
    thresholds_df = extreme_thresholds(
        labs_df.filter(labs_df["ingest_date"] == date_literal(first_date))
    )
    return baseline_table.replace(
        thresholds_df, ingest_date=first_date and str(first_date)
    )


def stream_extreme_lab_alerts(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Emit one alert for each incoming lab result outside the baseline thresholds."""
    lake = Lake.at(spark, lake_dir)
    thresholds_df = get_baseline_thresholds(lake, data_dir)
    alerts_table = lake.table("consumption/extreme_lab_alerts", ["ingest_date"])

    def write_alerts(batch_df: DataFrame, batch: str) -> None:
        extreme_df = (
            mark_extremes(batch_df, thresholds_df)
            .filter("is_extreme")
            .drop("is_extreme")
        )
        append_unseen(alerts_table, extreme_df, batch, "ingest_date")

    run_available_now(
        lake, "extreme_lab_alerts", stream_labs(lake, data_dir), write_alerts
    )
    return alerts_table.read().select(
        *RESULT_COLUMNS, "ingest_date", "threshold_low", "threshold_high"
    )


def match_risk_factors(labs_df: DataFrame, variants_df: DataFrame) -> DataFrame:
    """Return patients with both a high HbA1c and a high-risk variant, with first-seen dates.

    The inputs are unioned and aggregated, so a streaming query keeps one small state row per
    patient. A stream-stream join would have to retain every qualifying row indefinitely.
    """
    high_hba1c_df = labs_df.filter(
        is_high_hba1c("test_name", labs_df["test_value"])
    ).selectExpr("patient_id", "ingest_date AS lab_date", "test_value")
    pathogenic_df = variants_df.filter(
        is_high_risk_variant("clinical_significance")
    ).selectExpr("patient_id", "ingest_date AS variant_date")
    return (
        union_by_name([high_hba1c_df, pathogenic_df])
        .filter("patient_id IS NOT NULL")
        .groupBy("patient_id")
        .agg(
            F.expr("min(lab_date) AS lab_seen"),
            F.expr("min(variant_date) AS variant_seen"),
            F.expr("greatest(min(lab_date), min(variant_date)) AS alert_date"),
            F.expr("max(test_value) AS max_hba1c"),
        )
        .dropna(subset=["lab_seen", "variant_seen"])
    )


def stream_high_risk_alerts(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Upsert one alert per high-risk patient as soon as both risk factors have arrived."""
    lake = Lake.at(spark, lake_dir)
    alerts_table = KeyedTable(
        lake.table("consumption/high_risk_alerts"), ("patient_id",)
    )
    variants_df = clean_values(stream_table(lake, data_dir, "genomic_variants"))
    high_risk_df = match_risk_factors(stream_labs(lake, data_dir), variants_df)
    run_available_now(
        lake, "high_risk_alerts", high_risk_df, alerts_table.upsert, "update"
    )
    return alerts_table.read()


JOBS = (stream_extreme_lab_alerts, stream_high_risk_alerts)
