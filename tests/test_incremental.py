"""Tables kept by date end up the same whatever the order, repetition or interruption of dates."""

import datetime
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest

from tests.support import (
    add_file,
    assert_same_rows,
    get_expected_rows,
    add_delivery,
    get_file_mtimes,
    collect_rows,
    with_injected_failure,
    collect_sorted_tuples,
)
from wardlake.datasets import MEDICATIONS, PATIENTS
from wardlake.plans import batches, incremental, labs, snapshots
from wardlake.sources.records import read_deduplicated
from wardlake.storage.lake import RunStopped


def make_medication_order(medication_id, status, **more):
    return {"medication_id": medication_id, "status": status, **more}


def test_orders_after_a_stop_a_late_date_and_a_repetition(spark, lake, tmp_path):
    add_delivery(
        tmp_path,
        "medications",
        "2025-03-02",
        [make_medication_order("M1", "active", route="IV")],
    )
    add_delivery(
        tmp_path,
        "medications",
        "2025-04-02",
        [make_medication_order("M1", "completed"), make_medication_order("NA", "lost")],
    )
    with pytest.raises(RunStopped):
        stopping = with_injected_failure(lake, "refined/medication_orders", after=2)
        incremental.upsert_medications(
            stopping, read_deduplicated(spark, tmp_path, MEDICATIONS)
        )
    assert incremental.current_orders(lake).applied_batches() == {"2025-03-02/1"}
    incremental.upsert_medication_orders(spark, tmp_path, lake.root)

    add_delivery(
        tmp_path,
        "medications",
        "2025-02-02",
        [make_medication_order("M1", "on-hold"), make_medication_order("M2", "active")],
    )
    incremental.upsert_medication_orders(spark, tmp_path, lake.root)
    before = get_file_mtimes(lake.root)
    orders = incremental.upsert_medication_orders(spark, tmp_path, lake.root)

    assert get_file_mtimes(lake.root) == before
    assert collect_sorted_tuples(
        orders.select("medication_id", "status", "route", "versions")
    ) == [
        ("M1", "completed", None, 3),
        ("M2", "active", None, 1),
    ]
    set_aside = lake.table("refined/medications_without_id").read()
    assert collect_sorted_tuples(set_aside.select("status")) == [("lost",)]


def test_the_register_equals_a_full_merge_after_a_stop(spark, lake, awkward_dir):
    registrations = read_deduplicated(spark, awkward_dir, PATIENTS)
    with pytest.raises(RunStopped):
        stopping = with_injected_failure(lake, "refined/patient_register", after=4)
        incremental.upsert_registrations(stopping, registrations)
    incremental.upsert_registrations(lake, registrations)
    before = get_file_mtimes(lake.root)
    changes = incremental.incremental_patient_merge(spark, awkward_dir, lake.root)

    assert get_file_mtimes(lake.root) == before
    assert_same_rows(
        changes, get_expected_rows(awkward_dir, "incremental_patient_merge")
    )
    people = incremental.patient_register(lake).read().select("best.*", "merged_rows")
    expected = get_expected_rows(awkward_dir, "unify_patients")
    assert_same_rows(people.select(*PATIENTS.columns, "merged_rows"), expected)


def test_a_refreshed_snapshot_equals_a_rebuild(spark, lake, awkward_dir):
    changes = collect_rows(
        snapshots.incremental_patient_360(spark, awkward_dir, lake.root)
    )
    table = snapshots.snapshot_table(lake)
    assert_same_rows(table.read(), get_expected_rows(awkward_dir, "patient_360"))
    covered = [max(table.commit(version).notes["deliveries"]) for version in (1, 2)]
    assert covered == ["2025-12-02", "2026-01-02"]

    before = get_file_mtimes(lake.root)
    assert_same_rows(
        snapshots.incremental_patient_360(spark, awkward_dir, lake.root), changes
    )
    assert get_file_mtimes(lake.root) == before


def test_two_new_snapshots_share_their_passes(
    spark, lake, awkward_dir, any_size, monkeypatch
):
    monkeypatch.setattr(labs, "exact_quantiles", Mock(wraps=labs.exact_quantiles))
    changes = snapshots.incremental_patient_360(spark, awkward_dir, lake.root)
    assert_same_rows(changes, get_expected_rows(awkward_dir, "incremental_patient_360"))
    assert labs.exact_quantiles.call_count == 1
    for dataset in snapshots.SNAPSHOT_DATASETS:
        assert len(lake.table(f"refined/{dataset.name}_history").folders()) == 1


def test_no_deliveries_give_one_empty_snapshot(spark, lake, empty_dir):
    assert snapshots.incremental_patient_360(spark, empty_dir, lake.root).isEmpty()
    assert snapshots.snapshot_table(lake).commit().version == 1


def test_snapshots_are_compared_by_id_despite_nulls_and_repeats(spark):
    def unified(*rows):
        others = (f"BIGINT(NULL) AS {name}" for name in snapshots.TRACKED_METRICS[1:])
        counts = spark.createDataFrame(rows, "patient_id string, labs_count bigint")
        return counts.selectExpr("*", *others)

    before = unified(
        (None, 1), ("same", None), ("gone", None), ("twice", 1), ("twice", 1)
    )
    after = unified(
        (None, 2), ("same", None), ("same", None), ("new", None), ("twice", 2)
    )
    changes = snapshots.compare_snapshots(before, after)
    assert collect_sorted_tuples(
        changes.select("patient_id", "change", "labs_before", "labs_after")
    ) == [
        ("gone", "removed", None, None),
        ("new", "added", None, None),
        ("twice", "changed", 1, 2),
    ]
    assert snapshots.compare_snapshots(before.limit(0), after.limit(0)).isEmpty()


@pytest.mark.parametrize(
    "job",
    [
        incremental.upsert_medication_orders,
        incremental.incremental_patient_merge,
        snapshots.incremental_patient_360,
    ],
)
def test_a_second_delivery_on_one_day_counts_like_the_first(
    spark, lake, empty_dir, tmp_path, job
):
    for table in Path(empty_dir).iterdir():
        add_file(tmp_path, table.stem, pq.read_table(table))

    def deliver_all(day, hour, patients, status, **details):
        registrations = [{"patient_id": patient} | details for patient in patients]
        add_delivery(tmp_path, "patients_flat", day, registrations, hour)
        add_delivery(
            tmp_path, "lab_results", day, [{"patient_ref": p} for p in patients], hour
        )
        add_delivery(
            tmp_path,
            "medications",
            day,
            [make_medication_order(p, status) for p in [*patients, None]],
            hour,
        )

    deliver_all("2025-02-02", 12, ["P1"], "on-hold")
    deliver_all("2025-03-02", 12, ["P1", "P2"], "active", sex="F")
    job(spark, tmp_path, lake.root)
    deliver_all(
        "2025-03-02", 20, ["P1", "P2", "P3"], "discontinued", sex="F", site="North"
    )
    rebuilt = get_expected_rows(str(tmp_path), job.__name__)
    assert_same_rows(job(spark, tmp_path, lake.root), rebuilt)

    before = get_file_mtimes(lake.root)
    assert_same_rows(job(spark, tmp_path, lake.root), rebuilt)
    assert get_file_mtimes(lake.root) == before


def test_a_chosen_date_is_redone_from_corrected_input(spark, lake, tmp_path):
    add_delivery(
        tmp_path / "first", "lab_results", "2025-02-02", [{"test_name": "crp"}]
    )
    add_delivery(
        tmp_path / "first", "lab_results", "2025-03-02", [{"test_name": "cpr"}]
    )
    batches.rerun_ingest_date(spark, tmp_path / "first", lake.root)
    add_delivery(
        tmp_path / "fixed", "lab_results", "2025-03-02", [{"test_name": "crp"}]
    )
    march = datetime.date(2025, 3, 2)
    folders = batches.rerun_ingest_date(spark, tmp_path / "fixed", lake.root, march)
    assert collect_sorted_tuples(
        folders.select("test_partition", "run", "row_count")
    ) == [
        ("crp", 2, 1),
        ("crp", 3, 1),
    ]


def test_logging_batches_twice_changes_nothing(spark, lake, awkward_dir):
    batches.latest_batch_metrics(spark, awkward_dir, lake.root)
    again = batches.latest_batch_metrics(spark, awkward_dir, lake.root)
    assert_same_rows(again, get_expected_rows(awkward_dir, "latest_batch_metrics"))
