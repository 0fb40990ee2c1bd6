"""The five analytics tables, each published under the latest ingest date that it covers."""

import datetime
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.datasets import (
    DIAGNOSES,
    LABS,
    LINKED_DATASETS,
    PATIENTS,
    VARIANTS,
    Dataset,
)
from wardlake.functions.clinical import icd10_block, icd10_chapter, match_tracked_tests
from wardlake.functions.dates import (
    AGE_BUCKETS,
    DEFAULT_AS_OF,
    age_bucket,
    age_in_years,
    date_literal,
)
from wardlake.functions.text import fill_unknown
from wardlake.operators.frequencies import FrequencyMetric, compute_frequencies
from wardlake.operators.schema import union_by_name
from wardlake.operators.summaries import describe
from wardlake.plans.consumption import read_tracked_labs
from wardlake.plans.labs import MEASUREMENT_COLUMNS, mark_outliers
from wardlake.plans.patients import read_merged_patients
from wardlake.plans.risk import cohort_rows, find_cohort, read_cohort_rows
from wardlake.plans.rollups import high_risk_variants
from wardlake.session import map_concurrently
from wardlake.sources.records import (
    Records,
    get_latest_ingest_date,
    read_lineage,
    read_deduplicated,
    read_standardized,
)
from wardlake.storage.lake import Lake
from wardlake.storage.scratch import materialize

ANALYTICS_TABLES = (
    "patient_summary",
    "lab_statistics",
    "diagnosis_frequency",
    "variant_hotspots",
    "high_risk_patients",
)

TOP_CHAPTERS = 15
TOP_GENES = 5


def age_bucket_metric(as_of: datetime.date) -> FrequencyMetric:
    """Build the frequency metric for age buckets. Null and implausible ages count as unknown."""
    bucket = age_bucket(age_in_years("date_of_birth", as_of))
    return FrequencyMetric(fill_unknown(bucket), always=tuple(AGE_BUCKETS))


def sex_metric() -> FrequencyMetric:
    """Build the frequency metric for sex. Values such as `f` and `female` are not merged."""
    return FrequencyMetric(fill_unknown(F.lower("sex")))


def with_chapter(diagnoses: DataFrame) -> DataFrame:
    """Add the ICD-10 `chapter` of each row's code."""
    blocks = diagnoses.withColumn("chapter", icd10_block("icd10_code"))
    return blocks.withColumn("chapter", icd10_chapter(blocks["chapter"]))


def summarize_patients(
    patients: DataFrame, as_of: datetime.date = DEFAULT_AS_OF
) -> DataFrame:
    """Count patients by age, sex and site, as rows of `metric`, `category` and `count`."""
    metrics = {
        "age_distribution": age_bucket_metric(as_of),
        "gender_distribution": sex_metric(),
        "site_distribution": FrequencyMetric(fill_unknown("site")),
    }
    return compute_frequencies(patients, metrics).withColumnRenamed("value", "count")


def summarize_labs(labs: DataFrame, tracked_labs: DataFrame | None = None) -> DataFrame:
    """Return one `stat` row per test and one `trend` row per tracked test and month.

    Scans `labs` three times, or twice if given `tracked_labs`, a subset with all tracked tests.
    """
    tracked_labs = labs if tracked_labs is None else tracked_labs
    has_measurement = "test_name IS NOT NULL AND test_value IS NOT NULL"
    statistics = (
        mark_outliers(labs.filter(has_measurement))
        .groupBy("test_name")
        .agg(
            F.expr("avg(test_value) AS mean"),
            F.expr("max(median) AS median"),
            F.expr("stddev_samp(test_value) AS std"),
            F.expr("count(*) AS count"),
            F.expr("count_if(is_outlier) AS out_of_range_count"),
        )
    )
    trends = (
        tracked_labs.filter(f"{has_measurement} AND collection_date IS NOT NULL")
        .withColumn("test_name", F.explode(match_tracked_tests("test_name")))
        .groupBy("test_name", F.trunc("collection_date", "month").alias("period"))
        .agg(F.expr("avg(test_value) AS mean"))
        .withColumn("period", F.expr("left(STRING(period), 7)"))
    )
    return union_by_name(
        [
            statistics.selectExpr("'stat' AS record_type", "*"),
            trends.selectExpr("'trend' AS record_type", "*"),
        ]
    )


def rank_chapters(diagnoses: DataFrame) -> DataFrame:
    """Return the top ICD-10 chapters by distinct patient count."""
    by_chapter = with_chapter(diagnoses).groupBy("chapter")
    patient_counts = by_chapter.agg(
        F.expr("count(DISTINCT patient_id) AS patient_count")
    )
    return patient_counts.orderBy(F.desc("patient_count"), "chapter").limit(
        TOP_CHAPTERS
    )


def find_hotspots(variants: DataFrame) -> DataFrame:
    """Summarize allele frequency for the genes with the most measured high-risk variants."""
    high_risk = high_risk_variants(variants).filter("gene IS NOT NULL")
    quantiles = {"median": 0.5, "p25": 0.25, "p75": 0.75}
    return (
        describe(high_risk, "allele_frequency", ["gene"], quantiles)
        .select("gene", "count", "mean", *quantiles, "min", "max")
        .orderBy(F.desc("count"), "gene")
        .limit(TOP_GENES)
    )


def publish_analytics(
    lake: Lake, table_name: str, df: DataFrame, day: datetime.date | None
) -> DataFrame:
    """Write an analytics table's snapshot for one ingest date, preserving other snapshots."""
    snapshot = df.withColumn("ingest_date", date_literal(day))
    return lake.analytics(table_name).put(snapshot, str(day)).drop("ingest_date")


def publish_all_analytics(
    lake: Lake,
    unified: DataFrame,
    records: Records,
    day: datetime.date | None,
    as_of: datetime.date = DEFAULT_AS_OF,
) -> None:
    """Publish the `ANALYTICS_TABLES` concurrently from the lake's unified table and records."""
    tracked_labs = read_tracked_labs(lake)
    builders = {
        "patient_summary": lambda: summarize_patients(unified, as_of),
        "lab_statistics": lambda: summarize_labs(records[LABS], tracked_labs),
        "diagnosis_frequency": lambda: rank_chapters(records[DIAGNOSES]),
        "variant_hotspots": lambda: find_hotspots(records[VARIANTS]),
        "high_risk_patients": lambda: cohort_rows(
            unified, find_cohort(tracked_labs, records[VARIANTS])
        ),
    }
    map_concurrently(
        lake.spark,
        ANALYTICS_TABLES,
        lambda name: publish_analytics(lake, name, builders[name](), day),
    )


def get_latest_delivery_date(
    spark: SparkSession, data_dir: str, datasets: Iterable[Dataset]
) -> datetime.date | None:
    """Return the latest ingest date across `datasets`."""
    return get_latest_ingest_date(read_lineage(spark, data_dir, datasets))


def icd10_chapters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct diagnosis code with its ICD-10 chapter and diagnosis count."""
    code_counts = (
        read_deduplicated(spark, data_dir, DIAGNOSES, ["icd10_code"])
        .groupBy("icd10_code")
        .count()
    )
    return with_chapter(code_counts).selectExpr(
        "icd10_code", "chapter", "count AS diagnosis_count"
    )


def patient_summary(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    as_of: datetime.date = DEFAULT_AS_OF,
) -> DataFrame:
    """Publish the demographics of the merged patients."""
    summary = summarize_patients(read_merged_patients(spark, data_dir), as_of)
    day = get_latest_delivery_date(spark, data_dir, [PATIENTS])
    return publish_analytics(Lake.at(spark, lake_dir), "patient_summary", summary, day)


def lab_statistics(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Publish statistics and outlier counts per lab test, with monthly trends."""
    labs = read_deduplicated(
        spark, data_dir, LABS, [*MEASUREMENT_COLUMNS, "collection_date"]
    )
    summary = summarize_labs(materialize(labs))
    day = get_latest_delivery_date(spark, data_dir, [LABS])
    return publish_analytics(Lake.at(spark, lake_dir), "lab_statistics", summary, day)


def diagnosis_frequency(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Publish the top 15 ICD-10 chapters by patient count. Duplicates do not affect the result."""
    top_chapters = rank_chapters(read_standardized(spark, data_dir, DIAGNOSES))
    day = get_latest_delivery_date(spark, data_dir, [DIAGNOSES])
    return publish_analytics(
        Lake.at(spark, lake_dir), "diagnosis_frequency", top_chapters, day
    )


def variant_hotspots(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Publish the five genes with the most pathogenic variants."""
    columns = ("gene", "clinical_significance", "allele_frequency")
    hotspots = find_hotspots(read_deduplicated(spark, data_dir, VARIANTS, columns))
    day = get_latest_delivery_date(spark, data_dir, [VARIANTS])
    return publish_analytics(
        Lake.at(spark, lake_dir), "variant_hotspots", hotspots, day
    )


def high_risk_patients(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Publish the high-risk cohort with all columns of the unified table."""
    cohort = read_cohort_rows(spark, data_dir)
    day = get_latest_delivery_date(spark, data_dir, [PATIENTS, *LINKED_DATASETS])
    return publish_analytics(
        Lake.at(spark, lake_dir), "high_risk_patients", cohort, day
    )


JOBS = (
    icd10_chapters,
    patient_summary,
    lab_statistics,
    diagnosis_frequency,
    variant_hotspots,
    high_risk_patients,
)
