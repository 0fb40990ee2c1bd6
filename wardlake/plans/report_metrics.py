"""Report metrics for each dataset, in long format: `metric`, `category` and `value`.

Functions that accept `by` compute the metrics separately for each group of those keys.
"""

import datetime
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.datasets import DIAGNOSES, LABS, MEDICATIONS, NOTES, VARIANTS
from wardlake.functions.clinical import is_high_risk_variant
from wardlake.functions.text import fill_unknown
from wardlake.operators.frequencies import (
    ALL,
    FrequencyMetric,
    count_where,
    compute_frequencies,
)
from wardlake.operators.schema import union_by_name
from wardlake.operators.summaries import describe
from wardlake.plans.analytics import age_bucket_metric, sex_metric, with_chapter
from wardlake.plans.labs import mark_outliers

TOP_VALUES = 10


def lab_metrics(labs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count results and outliers per test, and missing values. Outlier bounds are per group."""
    metrics = {
        "test_distribution": FrequencyMetric("test_name"),
        "missing_test_values": count_where(F.isnull("test_value")),
        "out_of_range_by_test": FrequencyMetric(
            F.expr("IF(is_outlier, test_name, NULL)")
        ),
    }
    return compute_frequencies(mark_outliers(labs, by), metrics, by)


def diagnosis_metrics(diagnoses: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute top ICD-10 codes and counts by chapter, severity, status and primary flag."""
    metrics = {
        "top_10_diagnoses": FrequencyMetric("icd10_code", top=TOP_VALUES),
        "icd10_chapter_distribution": FrequencyMetric("chapter"),
        "severity_distribution": FrequencyMetric(fill_unknown("severity")),
        "status_distribution": FrequencyMetric(fill_unknown("status")),
        "primary_vs_secondary": FrequencyMetric(F.expr("STRING(is_primary)")),
    }
    return compute_frequencies(with_chapter(diagnoses), metrics, by)


def medication_metrics(medications: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute top medications and the order status distribution."""
    metrics = {
        "top_10_medications": FrequencyMetric("medication_name", top=TOP_VALUES),
        "status_distribution": FrequencyMetric(fill_unknown("status")),
    }
    return compute_frequencies(medications, metrics, by)


def variant_metrics(variants: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute counts by significance and type, top genes and allele frequency statistics."""
    metrics = {
        "clinical_significance_distribution": FrequencyMetric(
            fill_unknown(F.lower("clinical_significance"))
        ),
        "high_risk_variant_count": count_where(
            is_high_risk_variant("clinical_significance")
        ),
        "top_10_mutated_genes": FrequencyMetric("gene", top=TOP_VALUES),
        "variant_type_distribution": FrequencyMetric(
            fill_unknown(F.lower("variant_type"))
        ),
    }
    return union_by_name(
        [
            compute_frequencies(variants, metrics, by),
            _summary_statistics(variants, "allele_frequency", by),
        ]
    )


def note_metrics(notes: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute top titles and authors, word count statistics, and the addendum count and rate."""
    metrics = {
        "top_note_categories": FrequencyMetric(
            fill_unknown("note_category"), top=TOP_VALUES
        ),
        "notes_per_author": FrequencyMetric("author", top=TOP_VALUES),
    }
    addendum_metrics = (
        notes.groupBy(*by)
        .agg(
            F.expr("DOUBLE(count_if(is_addendum)) AS addendum_count"),
            F.expr(
                "100D * count_if(is_addendum) / greatest(count(*), 1) AS addendum_rate_pct"
            ),
        )
        .unpivot(list(by), None, "metric", "value")
        .withColumn("category", F.lit(ALL))
    )
    return union_by_name(
        [
            compute_frequencies(notes, metrics, by),
            _summary_statistics(notes, "word_count", by),
            addendum_metrics,
        ]
    )


def registration_metrics(registrations: DataFrame, as_of: datetime.date) -> DataFrame:
    """Count registrations (not distinct patients) by sex, blood group, site and age."""
    metrics = {
        "gender_distribution": sex_metric(),
        "blood_group_distribution": FrequencyMetric(fill_unknown("blood_group")),
        "patients_per_site": FrequencyMetric("site"),
        "age_distribution": age_bucket_metric(as_of),
    }
    return compute_frequencies(registrations, metrics)


def unified_metrics(unified: DataFrame, as_of: datetime.date) -> DataFrame:
    """Compute site and age distributions and at-risk patient counts."""
    metrics = {
        "site_distribution": FrequencyMetric(fill_unknown("site")),
        "age_distribution": age_bucket_metric(as_of),
        "patients_with_high_risk_variants": count_where(
            unified["high_risk_variants_count"] > 0
        ),
        "patients_with_abnormal_labs": count_where(unified["abnormal_lab_count"] > 0),
        "high_risk_patient_count": count_where(unified["high_risk_patient"]),
    }
    return compute_frequencies(unified, metrics)


def _summary_statistics(df: DataFrame, column: str, by: Sequence[str]) -> DataFrame:
    stats = describe(df, column, by, {"median": 0.5})
    entries = stats.unpivot(list(by), None, "category", "value")
    return entries.withColumn("metric", F.lit(f"{column}_stats"))


@dataclass(frozen=True)
class ReportSpec:
    """Report definition for one dataset.

    Attributes:
        metrics: Function that computes the report entries.
        columns: Input columns for `metrics`. The first is the record's subject, e.g. `test_name`.
        decimals: Number of decimal places in the stored document.
    """

    metrics: Callable[[DataFrame, Sequence[str]], DataFrame]
    columns: Sequence[str]
    decimals: int = 0


REPORTS = {
    LABS: ReportSpec(lab_metrics, ("test_name", "test_value")),
    DIAGNOSES: ReportSpec(
        diagnosis_metrics, ("icd10_code", "severity", "status", "is_primary")
    ),
    MEDICATIONS: ReportSpec(medication_metrics, ("medication_name", "status")),
    VARIANTS: ReportSpec(
        variant_metrics,
        ("gene", "clinical_significance", "variant_type", "allele_frequency"),
        4,
    ),
    NOTES: ReportSpec(
        note_metrics, ("note_category", "author", "word_count", "is_addendum"), 1
    ),
}
