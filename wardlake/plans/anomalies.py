"""Rule-based anomaly detection. Records are flagged for audit, never modified or dropped."""

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.datasets import LABS, LINKED_DATASETS, PATIENTS
from wardlake.functions.dates import DEFAULT_AS_OF, MAX_AGE, age_in_years
from wardlake.operators.joins import flag_members, anti_join
from wardlake.operators.repeats import deduplicate
from wardlake.operators.schema import union_by_name
from wardlake.plans.analytics import get_latest_delivery_date, publish_analytics
from wardlake.plans.labs import extreme_thresholds, mark_extremes
from wardlake.plans.patients import patient_ids, read_merged_patients
from wardlake.session import run_concurrently
from wardlake.sources.records import (
    read_deduplicated,
    read_standardized,
    union_datasets,
)
from wardlake.storage.lake import Lake
from wardlake.storage.scratch import materialize, with_known_size

# Lab results that share this composite key belong to the same visit.
VISIT_KEY = ("patient_id", "test_name", "collection_date")
FLAGGED_COLUMNS = ("lab_result_id", *VISIT_KEY, "test_value")

ORPHAN_CHECK_ONLY_DATASETS = tuple(
    dataset for dataset in LINKED_DATASETS if dataset is not LABS
)

# Fields required to identify a patient.
CRITICAL_FIELDS = ("patient_id", "date_of_birth")

_ANOMALY_CONDITION = "is_extreme OR is_duplicate_visit OR is_orphan"


def mark_orphans(
    df: DataFrame, known_ids: DataFrame, sample_from: DataFrame | None = None
) -> DataFrame:
    """Add `is_orphan`, which is true if the patient id is null or not in `known_ids`."""
    flagged_df = flag_members(df, known_ids, "is_known", sample_from)
    return flagged_df.selectExpr("* EXCEPT (is_known)", "NOT is_known AS is_orphan")


def mark_listed_orphans(
    df: DataFrame, orphan_ids: DataFrame, sample_from: DataFrame | None = None
) -> DataFrame:
    """Add `is_orphan` like `mark_orphans`, using the much smaller set of distinct orphan ids."""
    flagged_df = flag_members(df, orphan_ids, "is_orphan", sample_from)
    return flagged_df.withColumn("is_orphan", F.expr("is_orphan OR patient_id IS NULL"))


def flag_labs(labs: DataFrame, quartiles: DataFrame | None = None) -> DataFrame:
    """Return every lab result with `is_extreme`, its thresholds, and `is_duplicate_visit`.

    Scans `labs` three times, or twice if given the precomputed output of `quartiles_by_test`.
    """
    duplicate_keys = (
        labs.groupBy(*VISIT_KEY).count().filter("count > 1").select(*VISIT_KEY)
    )
    jobs = [
        lambda: extreme_thresholds(labs, quartiles),
        lambda: with_known_size(duplicate_keys),
    ]
    thresholds, duplicate_keys = run_concurrently(labs.sparkSession, jobs)
    flagged_labs = mark_extremes(labs.select(*FLAGGED_COLUMNS), thresholds)
    return flag_members(
        flagged_labs, duplicate_keys, "is_duplicate_visit", sample_from=labs
    )


def _rule_violation(
    is_violation: Column,
    field: str,
    reason: Column | str,
    value: Column | None = None,
    limits: tuple[Column | float | None, Column | float | None] = (None, None),
) -> Column:
    """Build a struct column describing a rule violation. It is null for rows that pass."""
    low, high = (F.lit(limit).cast("double") for limit in limits)
    details = {
        "field": F.lit(field),
        "value": F.lit(value).cast("string"),
        "reason": F.lit(reason),
        "threshold_low": low,
        "threshold_high": high,
    }
    return F.when(
        is_violation,
        F.struct(*(column.alias(name) for name, column in details.items())),
    )


def _find_violations(df: DataFrame, *rules: Column) -> DataFrame:
    """Evaluate all rules in a single pass and return one row per record and violated rule."""
    rule_results = df.select("dataset", "patient_id", F.inline(F.array(*rules)))
    return rule_results.filter("field IS NOT NULL").withColumn(
        "is_anomaly", F.lit(True)
    )


def find_anomalies(
    patients: DataFrame,
    flagged_labs: DataFrame,
    non_lab_orphans: DataFrame,
    as_of: datetime.date = DEFAULT_AS_OF,
) -> DataFrame:
    """Build the anomaly table, with one row per record and violated rule.

    Args:
        patients: The merged patients.
        flagged_labs: The result of `flag_labs`, with `is_orphan` added.
        non_lab_orphans: `dataset` and `patient_id` of each orphan in `ORPHAN_CHECK_ONLY_DATASETS`.
    """
    impossible_age = _rule_violation(
        ~age_in_years("date_of_birth", as_of).between(0, MAX_AGE),
        field="date_of_birth",
        reason="impossible_age",
        value=F.col("date_of_birth"),
        limits=(0, MAX_AGE),
    )
    missing_critical_fields = _rule_violation(
        F.greatest(*map(F.isnull, CRITICAL_FIELDS)),
        field="|".join(CRITICAL_FIELDS),
        reason="missing_critical_fields",
    )
    extreme_lab_value = _rule_violation(
        F.col("is_extreme"),
        field="test_value",
        reason=F.concat(F.lit("extreme_lab_value:"), "test_name"),
        value=F.format_string("%.4f", "test_value"),
        limits=(F.col("threshold_low"), F.col("threshold_high")),
    )
    duplicate_visit = _rule_violation(
        F.col("is_duplicate_visit"), "|".join(VISIT_KEY), "duplicate_visit"
    )
    orphan = _rule_violation(
        F.col("is_orphan"), "patient_id", "orphan_record", F.col("patient_id")
    )

    patient_records = patients.withColumn("dataset", F.lit("unified"))
    anomalous_labs = flagged_labs.filter(_ANOMALY_CONDITION).withColumn(
        "dataset", F.lit(LABS.name)
    )
    return union_by_name(
        [
            _find_violations(patient_records, impossible_age, missing_critical_fields),
            _find_violations(
                anomalous_labs, extreme_lab_value, duplicate_visit, orphan
            ),
            _find_violations(
                non_lab_orphans.withColumn("is_orphan", F.lit(True)), orphan
            ),
        ]
    )


def _read_anomaly_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the merged patients, their ids, and the flagged lab results from `data_dir`."""

    def read_patients() -> tuple[DataFrame, DataFrame]:
        patients = materialize(
            read_merged_patients(spark, data_dir).select(*CRITICAL_FIELDS)
        )
        return patients, with_known_size(patient_ids(patients))

    labs = read_deduplicated(spark, data_dir, LABS, FLAGGED_COLUMNS)
    (patients, known_ids), labs = run_concurrently(
        spark, [read_patients, lambda: materialize(labs)]
    )
    return (
        patients,
        known_ids,
        mark_orphans(flag_labs(labs), known_ids, sample_from=labs),
    )


def flag_lab_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every lab result with flags for extreme values, duplicate visits and orphans."""
    *_, flagged_labs = _read_anomaly_inputs(spark, data_dir)
    return flagged_labs.withColumn("is_anomaly", F.expr(_ANOMALY_CONDITION))


def anomaly_detection(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    as_of: datetime.date = DEFAULT_AS_OF,
) -> DataFrame:
    """Publish the anomaly table, with one row per record and violated rule."""
    patients, known_ids, flagged_labs = _read_anomaly_inputs(spark, data_dir)
    non_lab_records = {
        d: read_standardized(spark, data_dir, d, ["patient_id"])
        for d in ORPHAN_CHECK_ONLY_DATASETS
    }
    orphans = deduplicate(anti_join(union_datasets(non_lab_records, "*"), known_ids))
    anomalies = find_anomalies(patients, flagged_labs, orphans, as_of)
    day = get_latest_delivery_date(spark, data_dir, [PATIENTS, *LINKED_DATASETS])
    return publish_analytics(
        Lake.at(spark, lake_dir), "anomaly_detection", anomalies, day
    )


JOBS = (flag_lab_anomalies, anomaly_detection)
