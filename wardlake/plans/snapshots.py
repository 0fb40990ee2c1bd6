"""Incremental refresh of the unified patient table, and change detection between snapshots.

Each delivery is cleaned once, and the columns needed for the metrics are added to history tables.
The metrics are then recomputed from that history. Recomputation cannot be limited to patients with
new records, because every delivery shifts the outlier thresholds for all patients.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.datasets import LABS, LINKED_DATASETS, PATIENTS, Dataset
from wardlake.functions.dates import on_dates, received_on
from wardlake.operators.schema import union_by_name
from wardlake.plans.consumption import read_for_consumption
from wardlake.plans.labs import mark_outliers, quartiles_by_test
from wardlake.plans.patients import merge_registrations
from wardlake.plans.rollups import ROLLUP_COLUMNS
from wardlake.plans.unified import build_unified
from wardlake.session import map_concurrently
from wardlake.sources.records import Records, read_lineage
from wardlake.storage.lake import Lake
from wardlake.storage.scratch import materialize
from wardlake.storage.table import Table

SNAPSHOT_DATASETS = (PATIENTS, *LINKED_DATASETS)

# A patient is reported as changed if any of these metrics differs between snapshots.
TRACKED_METRICS = (
    "labs_count",
    "abnormal_lab_count",
    "diagnoses_count",
    "medications_count",
    "high_risk_variants_count",
    "high_risk_patient",
)


def snapshot_table(lake: Lake) -> Table:
    """Return the snapshot table. Each commit's metadata records the `deliveries` it covers."""
    return lake.table("consumption/unified_snapshots")


def delivery_checksums(lineage: DataFrame) -> dict[str, str]:
    """Return a checksum per ingest date, in date order. A new delivery changes its date's value."""
    checksum = "sum(CAST(xxhash64(source_file, received_at) AS DECIMAL(38, 0)))"
    per_date = lineage.groupBy("ingest_date").agg(F.expr(f"{checksum} AS checksum"))
    return dict(
        sorted(per_date.selectExpr("STRING(ingest_date)", "STRING(checksum)").collect())
    )


def update_history(lake: Lake, sources: Records, checksums: dict[str, str]) -> Records:
    """Update the history tables and return their rows for the ingest dates in `checksums`.

    Only dates whose `delivery_checksums` entry is new or has changed are read from `sources`.
    """
    progress = lake.progress("snapshot_history")
    processed = progress.commit().notes
    changed_dates = [
        date for date, checksum in checksums.items() if processed.get(date) != checksum
    ]

    def update_dataset(dataset: Dataset) -> DataFrame:
        history = lake.table(f"refined/{dataset.name}_history")
        df = history.replace_dates(
            sources[dataset].filter(received_on(changed_dates)), changed_dates
        )
        return df.filter(on_dates(checksums))

    records = map_concurrently(lake.spark, SNAPSHOT_DATASETS, update_dataset)
    if changed_dates:
        progress.annotate(**processed | checksums)
    return records


def refresh_snapshot(
    lake: Lake,
    sources: Records,
    checksums: dict[str, str],
    quartiles: DataFrame | None = None,
) -> int:
    """Return the snapshot version for the given `delivery_checksums`, publishing it if missing.

    If `quartiles` is omitted, it is computed from those deliveries with `quartiles_by_test`.
    """
    table = snapshot_table(lake)
    if version := _find_snapshot_version(table, checksums):
        return version
    records = dict(update_history(lake, sources, checksums))
    records[LABS] = mark_outliers(records[LABS], quartiles=quartiles)
    patients = materialize(
        merge_registrations(records.pop(PATIENTS)).select(*PATIENTS.columns)
    )
    table.replace(build_unified(patients, records), deliveries=checksums)
    return table.commit().version


def refresh_last_two_snapshots(
    lake: Lake, sources: Records, checksums: dict[str, str]
) -> list[int]:
    """Run `refresh_snapshot` without and with the latest ingest date, and return both versions.

    If both snapshots are missing, they share one pass over the deliveries and one pass to compute
    the lab quartiles.
    """
    targets, quartiles = [dict(list(checksums.items())[:-1]), checksums], [None, None]
    if not any(
        _find_snapshot_version(snapshot_table(lake), target) for target in targets
    ):
        quartiles = _quartiles_by_snapshot(
            update_history(lake, sources, checksums)[LABS], targets
        )
    return [refresh_snapshot(lake, sources, *args) for args in zip(targets, quartiles)]


def _quartiles_by_snapshot(
    labs: DataFrame, targets: Sequence[dict[str, str]]
) -> list[DataFrame]:
    """Compute `quartiles_by_test` over the ingest dates of each target snapshot."""
    snapshot_ids = [F.when(on_dates(dates), i) for i, dates in enumerate(targets)]
    exploded = labs.withColumn("snapshot", F.explode(F.array(*snapshot_ids))).dropna(
        subset="snapshot"
    )
    quartiles = materialize(quartiles_by_test(exploded, ["snapshot"]))
    return [
        quartiles.filter(f"snapshot = {i}").drop("snapshot")
        for i in range(len(targets))
    ]


def _find_snapshot_version(table: Table, checksums: dict[str, str]) -> int | None:
    for version in range(table.commit().version, 0, -1):
        committed_checksums = table.commit(version).notes["deliveries"]
        if committed_checksums == checksums:
            return version
        if len(committed_checksums) < len(checksums):
            break
    return None


def compare_snapshots(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the patient ids added, removed or changed between two unified table snapshots.

    Rows with the same id have identical metrics, so any one of them can represent that id.
    """

    def select_tracked_metrics(unified: DataFrame, side: str) -> DataFrame:
        with_id = unified.filter("patient_id IS NOT NULL")
        return with_id.select("patient_id", F.struct(*TRACKED_METRICS).alias(side))

    change = "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END"
    return (
        union_by_name(
            [
                select_tracked_metrics(before, "old"),
                select_tracked_metrics(after, "new"),
            ]
        )
        .groupBy("patient_id")
        .agg(F.expr("max(old) AS old"), F.expr("max(new) AS new"))
        .filter("old IS DISTINCT FROM new")
        .selectExpr(
            "patient_id",
            f"{change} AS change",
            "old.labs_count AS labs_before",
            "new.labs_count AS labs_after",
            "old.abnormal_lab_count AS abnormal_before",
            "new.abnormal_lab_count AS abnormal_after",
            "old.high_risk_patient AS high_risk_before",
            "new.high_risk_patient AS high_risk_after",
        )
    )


def incremental_patient_360(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Refresh the unified table with the latest delivery and return the patients that changed."""
    lake = Lake.at(spark, lake_dir)
    sources = {PATIENTS: read_for_consumption(spark, data_dir, PATIENTS)}
    for dataset, columns in ROLLUP_COLUMNS.items():
        required_columns = list(dict.fromkeys([*columns, "received_at", "ingest_date"]))
        sources[dataset] = read_for_consumption(
            spark, data_dir, dataset, required_columns
        )
    checksums = delivery_checksums(read_lineage(spark, data_dir, SNAPSHOT_DATASETS))
    before, after = refresh_last_two_snapshots(lake, sources, checksums)
    return compare_snapshots(
        snapshot_table(lake).read(before), snapshot_table(lake).read(after)
    )


JOBS = (incremental_patient_360,)
