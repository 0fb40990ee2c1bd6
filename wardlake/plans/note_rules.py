"""Map free-text note titles to standard categories using keyword rules and manual overrides."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlake.datasets import NOTES
from wardlake.functions.clinical import (
    NOTE_CATEGORIES,
    normalize_note_category,
    categorize_note_title,
)
from wardlake.functions.values import clean_text
from wardlake.operators.joins import join_lookup
from wardlake.sources.records import read_deduplicated, read_table


def current_overrides(overrides: DataFrame) -> DataFrame:
    """Return the latest `label` for each `note_category`, breaking ties by the smallest label."""
    normalized = overrides.selectExpr(
        f"lower({clean_text('phrase')}) AS note_category",
        f"lower({clean_text('category')}) AS label",
        "updated_at",
    ).dropna()
    return (
        normalized.groupBy("note_category", "updated_at")
        .agg(F.expr("min(label) AS label"))
        .groupBy("note_category")
        .agg(F.expr("max_by(label, updated_at) AS label"))
    )


def apply_labels(notes: DataFrame, labels: DataFrame, label_source: str) -> DataFrame:
    """Add `standard_category` from each title's `label`, falling back to the keyword rules.

    Non-standard labels map to `other`. `decided_by` is set to `label_source` or `rules`.
    """
    labelled = join_lookup(notes, labels, ["note_category"])
    category = F.coalesce(
        normalize_note_category(labelled["label"]),
        categorize_note_title("note_category"),
    )
    decided_by = F.nvl2("label", F.lit(label_source), F.lit("rules"))
    categorized = labelled.withColumns(
        {"standard_category": category, "decided_by": decided_by}
    )
    return categorized.drop("label")


def read_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `note_id` and title (`note_category`) of every cleaned note."""
    return read_deduplicated(spark, data_dir, NOTES, ["note_id", "note_category"])


def note_category_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every note a standard category by applying the keyword rules to its title."""
    notes = read_titles(spark, data_dir)
    return notes.withColumn("standard_category", categorize_note_title("note_category"))


def note_category_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categorize every note using `category_overrides`, falling back to the keyword rules."""
    overrides = current_overrides(read_table(spark, data_dir, "category_overrides"))
    return apply_labels(read_titles(spark, data_dir), overrides, "lookup")


def note_rule_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a confusion matrix of the keyword rules against the manually assigned categories.

    On its diagonal, `share_of_expected` is the recall and `share_of_predicted` the precision.
    """
    notes = read_deduplicated(
        spark, data_dir, NOTES, ["note_category", "expected_category"]
    )
    confusion_matrix = (
        notes.filter(notes["expected_category"].isin(*NOTE_CATEGORIES))
        .groupBy(
            "expected_category",
            categorize_note_title("note_category").alias("standard_category"),
        )
        .agg(F.expr("count(*) AS note_count"))
    )
    partition_keys = {
        "share_of_expected": "expected_category",
        "share_of_predicted": "standard_category",
    }
    return confusion_matrix.withColumns(
        {
            metric: confusion_matrix["note_count"]
            / F.sum("note_count").over(Window.partitionBy(key))
            for metric, key in partition_keys.items()
        }
    )


JOBS = (note_category_rules, note_category_lookup, note_rule_evaluation)
