"""Chart data tables, which can be rendered with any plotting tool."""

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlake.datasets import DIAGNOSES, LABS, VARIANTS
from wardlake.functions.clinical import (
    TRACKED_TESTS,
    is_tracked_test,
    significance_class,
    match_tracked_tests,
)
from wardlake.functions.dates import DEFAULT_AS_OF, MAX_AGE, age_in_years
from wardlake.operators.frequencies import compute_frequencies
from wardlake.operators.sampling import sample_per_group
from wardlake.operators.schema import columns_to_map, union_by_name
from wardlake.operators.summaries import histogram
from wardlake.plans.analytics import sex_metric, rank_chapters
from wardlake.plans.labs import MEASUREMENT_COLUMNS
from wardlake.plans.patients import read_merged_patients
from wardlake.plans.risk import cohort_rows, read_cohort
from wardlake.session import run_concurrently
from wardlake.sources.records import read_deduplicated, read_standardized
from wardlake.storage.lake import Lake
from wardlake.storage.scratch import materialize

POINTS_PER_CLASS = 1000

_POINT_COLUMNS = ("variant_id", "allele_frequency", "read_depth")
_PLOT_COLUMNS = (*_POINT_COLUMNS, "clinical_significance")


def age_histogram(
    patients: DataFrame, as_of: datetime.date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute a histogram of patient ages between 0 and `MAX_AGE`."""
    ages = patients.withColumn("age", age_in_years("date_of_birth", as_of))
    return histogram(ages.filter(f"age BETWEEN 0 AND {MAX_AGE}"), "age")


def lab_histograms(labs: DataFrame) -> DataFrame:
    """Compute a histogram for each tracked test, with its reference range."""
    tracked_labs = labs.filter(is_tracked_test("test_name"))
    measurements = tracked_labs.select(
        F.explode(match_tracked_tests("test_name")).alias("test"), "test_value"
    )
    ranges = columns_to_map(
        {test: F.lit(list(bounds)) for test, bounds in TRACKED_TESTS.items()}
    )
    bounds = F.try_element_at(ranges, "test")
    return histogram(measurements, "test_value", ["test"]).withColumns(
        {"range_low": F.get(bounds, 0), "range_high": F.get(bounds, 1)}
    )


def _plottable_variants(variants: DataFrame) -> DataFrame:
    non_null_df = variants.filter(
        "allele_frequency IS NOT NULL AND read_depth IS NOT NULL"
    )
    return non_null_df.withColumn(
        "significance_class", significance_class("clinical_significance")
    )


def variant_points(variants: DataFrame) -> DataFrame:
    """Return non-null (allele frequency, read depth) points with their significance class."""
    return _plottable_variants(variants).select(*_POINT_COLUMNS, "significance_class")


def bar_series(
    patients: DataFrame, chapters: DataFrame, cohort: DataFrame
) -> DataFrame:
    """Build the `gender`, `chapters` and `high_risk` bar series, with each bar's position."""
    gender_bars = compute_frequencies(patients, {"gender": sex_metric()}).selectExpr(
        "metric AS chart", "category AS label", "value AS count", "-value AS rank"
    )
    chapter_bars = chapters.selectExpr(
        "'chapters' AS chart",
        "chapter AS label",
        "patient_count AS count",
        "patient_count AS rank",
    )
    risk_bars = (
        union_by_name(
            [patients.selectExpr("1 AS patient"), cohort.selectExpr("1 AS member")]
        )
        .selectExpr(
            "count(member) AS high",
            "greatest(count(patient) - count(member), 0) AS rest",
        )
        .selectExpr(
            "'high_risk' AS chart",
            "stack(2, 'High-risk', high, 1L, 'Other', rest, 2L) AS (label, count, rank)",
        )
    )
    position = F.row_number().over(Window.partitionBy("chart").orderBy("rank", "label"))
    bars = union_by_name([gender_bars, chapter_bars, risk_bars])
    return bars.select("chart", "label", position.alias("position"), "count")


def chart_age_histogram(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    as_of: datetime.date = DEFAULT_AS_OF,
) -> DataFrame:
    """Publish the histogram of patient ages."""
    bins = age_histogram(read_merged_patients(spark, data_dir), as_of)
    return Lake.at(spark, lake_dir).chart("age_histogram").replace(bins)


def chart_lab_histograms(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Publish the histograms of HbA1c and creatinine."""
    bins = lab_histograms(read_deduplicated(spark, data_dir, LABS, MEASUREMENT_COLUMNS))
    return Lake.at(spark, lake_dir).chart("lab_histograms").replace(bins)


def chart_variant_scatter(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Publish all points of the variant scatter plot."""
    points = variant_points(read_deduplicated(spark, data_dir, VARIANTS, _PLOT_COLUMNS))
    return Lake.at(spark, lake_dir).chart("variant_scatter").replace(points)


def sample_variant_scatter(
    spark: SparkSession, data_dir: str, size: int = POINTS_PER_CLASS, seed: int = 0
) -> DataFrame:
    """Downsample the variant scatter plot deterministically, stratified by significance class."""
    # Keep the fingerprints so distinct variant calls at the same point are sampled independently.
    variants = _plottable_variants(
        read_standardized(spark, data_dir, VARIANTS, _PLOT_COLUMNS).distinct()
    )
    sample = sample_per_group(
        variants, ["significance_class"], _POINT_COLUMNS, size, seed
    )
    return sample.withColumnRenamed("group_size", "class_size")


def chart_bar_series(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Publish the bar series for sex, diagnosis chapters, and high-risk versus other patients."""
    merged_patients = read_merged_patients(spark, data_dir).select("patient_id", "sex")
    patients, cohort = run_concurrently(
        spark,
        [lambda: materialize(merged_patients), lambda: read_cohort(spark, data_dir)],
    )
    chapters = rank_chapters(read_standardized(spark, data_dir, DIAGNOSES))
    bars = bar_series(patients, chapters, cohort_rows(patients, cohort))
    return Lake.at(spark, lake_dir).chart("bar_series").replace(bars)


JOBS = (
    chart_age_histogram,
    chart_lab_histograms,
    chart_variant_scatter,
    sample_variant_scatter,
    chart_bar_series,
)
