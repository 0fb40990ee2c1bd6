"""Test audits of source deliveries and published tables against hand-computed results."""

import datetime
from collections import Counter

from tests.awkward_tables import write_empty_tables
from tests.support import (
    assert_same_rows,
    get_expected_rows,
    add_delivery,
    collect_rows,
    collect_sorted_tuples,
)
from wardlake.datasets import LABS, RECORD_DATASETS
from wardlake.plans import consistency, gate, quality
from wardlake.plans.analytics import ANALYTICS_TABLES
from wardlake.plans.consumption import FLAG_COLUMNS
from wardlake.sources.records import read_deduplicated

FEBRUARY = datetime.date(2025, 2, 2)
MARCH = datetime.date(2025, 3, 2)


def make_data_dir(tmp_path, *deliveries):
    """Create a data directory from (table, day, rows) deliveries, leaving other tables empty."""
    for table, day, rows in deliveries:
        add_delivery(tmp_path / "data", table, str(day), rows)
    write_empty_tables(tmp_path)
    for empty_table_path in tmp_path.glob("*.parquet"):
        if not (tmp_path / "data" / empty_table_path.name).exists():
            (tmp_path / "data" / empty_table_path.name).symlink_to(empty_table_path)
    return str(tmp_path / "data")


def test_distinguishes_resent_records_from_corrections(spark, tmp_path):
    def make_lab_rows(*pairs):
        return [
            {"lab_result_id": record_id, "test_value": value}
            for record_id, value in pairs
        ]

    data_dir = make_data_dir(
        tmp_path,
        (
            "lab_results",
            FEBRUARY,
            make_lab_rows(("A", 1), ("A", 1), ("B", 2), (None, 3)),
        ),
        (
            "lab_results",
            MARCH,
            make_lab_rows((" A ", 1), ("B", 5), ("C", 1), (None, 3)),
        ),
    )
    assert collect_sorted_tuples(consistency.resent_record_audit(spark, data_dir)) == [
        ("labs", FEBRUARY, 2, 0, 0),
        ("labs", MARCH, 1, 1, 1),
    ]


def test_detects_date_order_anomalies(spark, tmp_path):
    periods = {
        "fine": ("2025-02-02", "2025-02-02"),
        "reversed": ("2025-01-10", "2025-01-07"),
        "future": ("2025-02-04", None),
        "unborn": ("1999-12-31", None),
    }
    medications = [
        {
            "medication_id": name,
            "patient_id": "P1",
            "start_date": start,
            "end_date": end,
        }
        for name, (start, end) in periods.items()
    ]
    patient = {"patient_id": "P1", "date_of_birth": "2000-01-01"}
    data_dir = make_data_dir(
        tmp_path,
        ("medications", FEBRUARY, medications),
        ("patients_flat", MARCH, [patient]),
    )
    anomalies_df = consistency.date_order_anomalies(spark, data_dir)
    assert collect_sorted_tuples(
        anomalies_df.select("record_id", "rule", "days_apart")
    ) == [
        ("future", "delivered_before_event", 2),
        ("reversed", "ends_before_start", 3),
        ("unborn", "event_before_birth", 1),
    ]


def test_file_passes_quality_gate_at_exact_threshold(spark, lake, tmp_path):
    for day, row_count in [(FEBRUARY, 50), (MARCH, 49)]:
        rows = [
            {"patient_ref": n * "P", "collection_date": "2025-01-01"}
            for n in range(row_count)
        ]
        add_delivery(tmp_path, "lab_results", str(day), rows)
    for _ in range(2):
        gate_results_df = gate.apply_quality_gate(
            lake, LABS, read_deduplicated(spark, tmp_path, LABS)
        )
    summary_df = gate_results_df.select("passed", "published_rows", "quarantined_rows")
    assert collect_sorted_tuples(summary_df) == [(False, 0, 49), (True, 49, 1)]
    quarantined = collect_rows(lake.table("quarantine/labs").read())
    assert Counter(tuple(row["reasons"]) for row in quarantined) == {
        ("missing_patient",): 1,
        ("missing_patient", "file_held_back"): 1,
        ("file_held_back",): 48,
    }


def test_zone_profile_flags_all_null_column_from_unmatched_join(spark, tmp_path):
    data_dir = make_data_dir(
        tmp_path,
        ("lab_results", FEBRUARY, [{"patient_ref": "p-1"}]),
        ("patients_flat", FEBRUARY, [{"patient_id": "P1"}]),
    )
    rows = collect_sorted_tuples(quality.profile_consumption_zone(spark, data_dir))
    profile = {row[:2]: row[2:] for row in rows}
    assert profile["patient_360", "labs_count"] == (1, 1, 0, True)
    assert profile["patient_360", "patient_id"] == (1, 0, 0, False)
    assert profile["notes", "standard_category"] == (0, 0, 0, False)


def test_zone_profile_matches_counts_from_sql_definitions(spark, awkward_dir):
    definitions = {
        dataset.name: f"cleaned_{dataset.name}" for dataset in RECORD_DATASETS
    }
    definitions |= {name: name for name in ("patient_360", *ANALYTICS_TABLES)}
    expected = []
    for table, definition in (definitions | {"notes": "categorized_notes"}).items():
        rows = get_expected_rows(awkward_dir, definition)
        for row in rows:
            for name in row.keys() & FLAG_COLUMNS:
                row[name] = {"Y": True, "N": False}.get((row[name] or "").upper())
        for column in rows[0]:
            null_count = sum(row[column] is None for row in rows)
            expected.append(
                {
                    "table_name": table,
                    "column_name": column,
                    "row_count": len(rows),
                    "null_count": null_count,
                    "duplicate_rows": len(rows)
                    - len({tuple(row.values()) for row in rows}),
                    "all_null": null_count == len(rows),
                }
            )
    assert_same_rows(quality.profile_consumption_zone(spark, awkward_dir), expected)
