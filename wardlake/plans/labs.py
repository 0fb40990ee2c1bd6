"""Lab result checks: outlier detection, reference range flags and late-arrival auditing."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.datasets import LABS
from wardlake.functions.text import fill_unknown
from wardlake.operators.fences import is_out_of_bounds, with_fences, with_thresholds
from wardlake.operators.joins import join_lookup
from wardlake.operators.quantiles import QUARTILES, exact_quantiles
from wardlake.operators.trimming import trim_outliers
from wardlake.sources.records import read_deduplicated, read_table
from wardlake.storage.scratch import materialize

MEASUREMENT_COLUMNS = ("test_name", "test_value")
RESULT_COLUMNS = ("lab_result_id", "patient_id", *MEASUREMENT_COLUMNS)

DELAY_QUANTILES = {"median_days": 0.5, "p95_days": 0.95, "p99_days": 0.99}


def quartiles_by_test(labs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute exact quartiles for every named test that has values."""
    named_results = labs.filter("test_name IS NOT NULL")
    return exact_quantiles(named_results, "test_value", [*by, "test_name"], QUARTILES)


def mark_outliers(
    labs: DataFrame, by: Sequence[str] = (), quartiles: DataFrame | None = None
) -> DataFrame:
    """Add the `median`, `fence_low` and `fence_high` of each result's test, and `is_outlier`.

    This scans `labs` twice unless `quartiles` is precomputed with `quartiles_by_test`. A window
    partitioned by test would need only one scan, but would shuffle all results of a test to one
    task. If `by` is empty, input that already has `is_outlier` is returned unchanged, so several
    jobs can share one set of quartiles.
    """
    if "is_outlier" in labs.columns and not by:
        return labs
    join_keys = [*by, "test_name"]
    fences = with_fences(
        quartiles_by_test(labs, by) if quartiles is None else quartiles
    )
    labs_with_fences = join_lookup(
        labs, fences.select(*join_keys, "median", "fence_low", "fence_high"), join_keys
    )
    return labs_with_fences.withColumn(
        "is_outlier", is_out_of_bounds("test_value", "fence_low", "fence_high")
    )


def extreme_thresholds(
    labs: DataFrame, quartiles: DataFrame | None = None
) -> DataFrame:
    """Compute each test's `threshold_low` and `threshold_high`, beyond which a value is extreme."""
    thresholds = with_thresholds(
        quartiles_by_test(labs) if quartiles is None else quartiles
    )
    return thresholds.select("test_name", "threshold_low", "threshold_high")


def mark_extremes(labs: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Add each result's `extreme_thresholds` and `is_extreme`."""
    is_extreme = is_out_of_bounds("test_value", "threshold_low", "threshold_high")
    return join_lookup(labs, thresholds, ["test_name"]).withColumn(
        "is_extreme", is_extreme
    )


def with_range_flag(labs: DataFrame, reference_ranges: DataFrame) -> DataFrame:
    """Add each result's reference range and `range_flag`. A null bound is treated as unbounded."""
    bounds = reference_ranges.selectExpr(
        "test_name AS range_name", "range_low", "range_high"
    )
    labs_with_ranges = join_lookup(
        labs.withColumn("range_name", F.lower("test_name")), bounds, ["range_name"]
    )
    return labs_with_ranges.selectExpr(
        "* EXCEPT (range_name)",
        """CASE
            WHEN test_value IS NULL THEN 'no_value'
            WHEN range_low IS NULL AND range_high IS NULL THEN 'no_range'
            WHEN test_value < range_low THEN 'low'
            WHEN test_value > range_high THEN 'high'
            ELSE 'normal'
        END AS range_flag""",
    )


def mark_lab_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every lab result with its test's IQR fences and an outlier flag."""
    labs = materialize(read_deduplicated(spark, data_dir, LABS, RESULT_COLUMNS))
    return mark_outliers(labs).drop("median")


def lab_reference_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag every lab result as low, normal or high against its test's reference range."""
    labs = read_deduplicated(spark, data_dir, LABS, RESULT_COLUMNS)
    return with_range_flag(labs, read_table(spark, data_dir, "lab_reference_ranges"))


def iterated_lab_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute normal limits per test that are robust to error codes and typos. See `trim_outliers`."""
    labs = read_deduplicated(spark, data_dir, LABS, MEASUREMENT_COLUMNS).dropna()
    return trim_outliers(labs, "test_value", ["test_name"])


def late_arrival_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the delay in days from collection to delivery for each laboratory.

    This shows how long incremental jobs must wait for late-arriving data.
    """
    site = fill_unknown("site_name")
    delay_days = F.datediff("ingest_date", "collection_date")
    delays = read_deduplicated(
        spark, data_dir, LABS, [site.alias("site_name"), delay_days.alias("days")]
    )
    delay_stats = exact_quantiles(
        delays, "days", ["site_name"], {**DELAY_QUANTILES, "longest": 1.0}
    )
    return delay_stats.selectExpr(
        "site_name",
        "value_count AS result_count",
        *DELAY_QUANTILES,
        "INT(longest) AS max_days"
    )


JOBS = (mark_lab_outliers, lab_reference_flags, iterated_lab_fences, late_arrival_audit)
