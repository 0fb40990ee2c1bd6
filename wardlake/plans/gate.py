"""Validate deliveries against data quality expectations before publishing them."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.datasets import RECORD_DATASETS, Dataset
from wardlake.operators.joins import flag_members
from wardlake.operators.schema import union_by_name
from wardlake.session import map_concurrently
from wardlake.sources.records import read_deduplicated
from wardlake.storage.lake import Lake
from wardlake.storage.scratch import materialize

# If a file's fraction of invalid rows exceeds this threshold, the entire file is quarantined.
MAX_INVALID_FRACTION = Fraction(2, 100)

# SQL constraints by column name. Each applies only to datasets that have the column.
DOMAIN_CONSTRAINTS = {
    "severity": "severity IN ('mild', 'moderate', 'severe')",
    "allele_frequency": "allele_frequency BETWEEN 0 AND 1",
}

FILE_HELD_BACK = "file_held_back"


def expectation_violations(dataset: Dataset) -> dict[str, Column]:
    """Map each expectation of a dataset to a boolean column that is true for violating rows."""
    domain_condition = " AND ".join(
        rule for name, rule in DOMAIN_CONSTRAINTS.items() if name in dataset.columns
    )
    return {
        "missing_patient": F.isnull("patient_id"),
        "missing_date": F.isnull(dataset.event_date),
        "out_of_domain": F.expr(f"({domain_condition or 'true'}) IS FALSE"),
    }


def apply_quality_gate(
    lake: Lake,
    dataset: Dataset,
    cleaned: DataFrame,
    allowed: Fraction = MAX_INVALID_FRACTION,
) -> DataFrame:
    """Publish a dataset's accepted rows, quarantine the rest, and return per-file results.

    Quarantined rows keep all their columns, plus the `reasons` for their rejection.
    """
    violations = expectation_violations(dataset)
    reasons = F.array_compact(
        F.array(
            *(F.when(is_violated, name) for name, is_violated in violations.items())
        )
    )
    validated = materialize(cleaned.withColumn("reasons", reasons))
    file_results = materialize(
        validated.groupBy("source_file")
        .agg(
            F.expr("count(*) AS row_count"),
            *(
                F.count_if(F.array_contains("reasons", name)).alias(name)
                for name in violations
            ),
            F.expr("count_if(size(reasons) > 0) AS bad_rows"),
        )
        .withColumn(
            "passed",
            F.expr(
                f"bad_rows * {allowed.denominator} <= row_count * {allowed.numerator}"
            ),
        )
    )
    flagged = flag_members(
        validated, file_results.filter("NOT passed").select("source_file"), "held"
    )
    reasons = F.when(flagged["held"], F.array_append("reasons", FILE_HELD_BACK))
    flagged = flagged.withColumn("reasons", F.coalesce(reasons, "reasons")).drop("held")

    quarantine_table = lake.table(f"quarantine/{dataset.name}")
    quarantined = quarantine_table.replace(flagged.filter("size(reasons) > 0"))
    accepted_table = lake.table(f"consumption/{dataset.name}_checked", ["ingest_date"])
    published = accepted_table.replace(
        flagged.filter("size(reasons) = 0").drop("reasons")
    )
    written_counts = (
        union_by_name(
            [
                published.select("source_file"),
                quarantined.select("source_file", "reasons"),
            ]
        )
        .groupBy("source_file")
        .agg(
            F.expr("count_if(reasons IS NULL) AS published_rows"),
            F.expr("count(reasons) AS quarantined_rows"),
        )
    )
    return file_results.join(written_counts, "source_file").select(
        F.lit(dataset.name).alias("dataset"), "*"
    )


def delivery_quality_gate(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    allowed: Fraction = MAX_INVALID_FRACTION,
) -> DataFrame:
    """Run `apply_quality_gate` on each record dataset, then log and return the per-file results."""
    lake = Lake.at(spark, lake_dir)
    results = map_concurrently(
        spark,
        RECORD_DATASETS,
        lambda d: apply_quality_gate(
            lake, d, read_deduplicated(spark, data_dir, d), allowed
        ),
    )
    return lake.log("quality_gate").replace(union_by_name(results.values()))


JOBS = (delivery_quality_gate,)
