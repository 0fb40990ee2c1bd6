"""Cross-row and cross-column consistency checks for resent records and out-of-order dates."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardlake.datasets import (
    ALL_DATASETS,
    LINEAGE_COLUMNS,
    MEDICATIONS,
    PATIENTS,
    RECORD_DATASETS,
    Dataset,
)
from wardlake.operators.joins import join_lookup
from wardlake.operators.repeats import (
    FINGERPRINT_COLUMNS,
    select_with_fingerprint,
    deduplicate,
)
from wardlake.plans.patients import read_merged_patients
from wardlake.sources.records import Records, read_standardized, union_datasets

# The end date column of each dataset whose rows span a date range.
PERIOD_END_COLUMNS = {PATIENTS: "discharge_dt", MEDICATIONS: "end_date"}

# Maps each rule to two date columns. The rule is violated if the first precedes the second.
DATE_RULES = {
    "ends_before_start": ("end_date", "event_date"),
    "delivered_before_event": ("ingest_date", "event_date"),
    "event_before_birth": ("event_date", "date_of_birth"),
}


def count_resends(records: Records) -> DataFrame:
    """Count new, corrected and resent record versions per dataset and ingest date.

    A version is a record id with one set of values, and is counted once per ingest date. It counts
    toward `new_records` on the id's first ingest date, toward `corrections` if only its values are
    new, and otherwise toward `unchanged_resends`. Rows with a null record id are excluded.
    """

    def fingerprint_versions(dataset: Dataset) -> DataFrame:
        df = records[dataset].select(*dataset.columns, "ingest_date")
        df = df.withColumnRenamed(dataset.record_id, "id").filter("id IS NOT NULL")
        return select_with_fingerprint(df, ["id", "ingest_date"])

    def was_previously_ingested(*keys: str) -> Column:
        """Check for an earlier ingest date. Each window partition has at most one row per day."""
        return F.col("ingest_date") > F.min("ingest_date").over(
            Window.partitionBy(*keys)
        )

    return (
        union_datasets(
            {dataset: fingerprint_versions(dataset) for dataset in records}, "*"
        )
        .distinct()
        .withColumn(
            "is_resent", was_previously_ingested("dataset", "id", *FINGERPRINT_COLUMNS)
        )
        .groupBy("dataset", "id", "ingest_date")
        .agg(
            F.expr("count_if(NOT is_resent) AS unseen"),
            F.expr("count_if(is_resent) AS seen"),
        )
        .withColumn("is_known", was_previously_ingested("dataset", "id"))
        .groupBy("dataset", "ingest_date")
        .agg(
            F.expr("sum(IF(is_known, 0, unseen)) AS new_records"),
            F.expr("sum(IF(is_known, unseen, 0)) AS corrections"),
            F.expr("sum(seen) AS unchanged_resends"),
        )
    )


def find_date_conflicts(events: DataFrame, patients: DataFrame) -> DataFrame:
    """Return one row per event and violated rule in `DATE_RULES`, with `rule` and `days_apart`.

    `events` must have `patient_id`, `event_date`, `end_date` and `ingest_date`. If several patients
    share an id, the earliest birth date is used. Null dates never violate a rule.
    """
    birth_dates = (
        patients.filter("patient_id IS NOT NULL")
        .groupBy("patient_id")
        .agg(F.expr("min(date_of_birth) AS date_of_birth"))
    )
    date_diffs = {
        rule: F.datediff(second, first) for rule, (first, second) in DATE_RULES.items()
    }
    return (
        join_lookup(events, birth_dates, ["patient_id"])
        .withColumns(date_diffs)
        .unpivot(events.columns, list(date_diffs), "rule", "days_apart")
        .filter("days_apart > 0")
    )


def resent_record_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each batch for resent or corrected records, which cause double counting."""
    return count_resends(
        {d: read_standardized(spark, data_dir, d) for d in RECORD_DATASETS}
    )


def date_order_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records that end before they start, predate patient birth, or postdate ingestion."""

    def read_events(dataset: Dataset) -> DataFrame:
        alias_exprs = (
            f"{dataset.record_id} AS record_id",
            f"{dataset.event_date} AS event_date",
            f"DATE({PERIOD_END_COLUMNS.get(dataset, 'NULL')}) AS end_date",
        )
        columns = ["patient_id", *map(F.expr, alias_exprs), *LINEAGE_COLUMNS]
        return read_standardized(spark, data_dir, dataset, columns)

    events = union_datasets(
        {dataset: read_events(dataset) for dataset in ALL_DATASETS}, "*"
    )
    conflicts = deduplicate(
        find_date_conflicts(events, read_merged_patients(spark, data_dir))
    )
    return conflicts.select(
        "dataset",
        "record_id",
        "patient_id",
        "source_file",
        "event_date",
        "rule",
        "days_apart",
    )


JOBS = (resent_record_audit, date_order_anomalies)
