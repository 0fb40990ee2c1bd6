"""Tests for the tables, logs and reports that jobs write to the lake."""

from tests.support import (
    get_expected_rows,
    add_delivery,
    read_json_documents,
    collect_rows,
    collect_sorted_tuples,
)
from wardlake.datasets import LABS, NOTES, RECORD_DATASETS
from wardlake.plans import (
    analytics,
    consumption,
    patients,
    refinement,
    reports,
    unified,
)
from wardlake.plans.note_service import ChatLabeller
from wardlake.sources.records import read_with_duplicate_counts


def lab(test_name, test_value, **extra_fields):
    return {
        "patient_ref": "P1",
        "test_name": test_name,
        "test_value": test_value,
        **extra_fields,
    }


def test_rerun_overwrites_refined_table_and_counters(spark, lake, tmp_path):
    results = [lab("Vitamin D", 1.0), lab("Vitamin D", 1.0), lab("Vitamin D", 2.0)]
    add_delivery(
        tmp_path, "lab_results", "2025-02-02", [*results, lab("Vitamin D", None)]
    )
    for _ in range(2):
        refinement.refine_labs(spark, tmp_path, lake.root)
    refined = lake.refined(LABS).read()
    assert collect_sorted_tuples(refined.select("test_value")) == [
        (1.0,),
        (1.5,),
        (2.0,),
    ]
    assert (
        "/test_partition=vitamin_d/ingest_date=2025-02-02/" in refined.inputFiles()[0]
    )
    (counters,) = read_json_documents(lake.log("refine_labs"))
    assert [counters[name] for name in refinement.COUNTERS] == [4, 3, 1, 10]


def test_published_row_counts_match_cleaning_metrics(spark, lake, awkward_dir):
    consumption.publish_consumption_zone(spark, awkward_dir, lake.root)
    expected = sorted(
        (row["dataset"], row["rows_in"], row["duplicates_removed"], row["rows_out"])
        for row in get_expected_rows(awkward_dir, "cleaning_metrics")
        if row["dataset"] in [dataset.name for dataset in RECORD_DATASETS]
    )
    assert collect_sorted_tuples(lake.log("transformation").read()) == expected
    assert dict(lake.consumption(NOTES).read().dtypes)["is_addendum"] == "boolean"


def test_published_notes_use_category_from_configured_model(
    spark, lake, tmp_path, monkeypatch
):
    # Fake model that returns no response for the second title.
    def fake_labeller(title):
        return {"daily": "Procedure"}.get(title)

    fake_labeller.model = "small"
    monkeypatch.setattr(ChatLabeller, "from_settings", lambda _: fake_labeller)
    notes = [{"note_category": "Daily"}, {"note_category": "Intake"}]
    add_delivery(tmp_path, "clinical_notes", "2025-02-02", notes)
    published = consumption.publish_records(
        lake, {NOTES: read_with_duplicate_counts(spark, tmp_path, NOTES)}
    )
    categories = collect_sorted_tuples(
        published[NOTES].select("note_category", "standard_category")
    )
    assert categories == [("daily", "procedure"), ("intake", "admission")]


def test_analytics_keep_one_snapshot_per_ingest_date(spark, lake, tmp_path):
    for ingest_date, patient_id in [
        ("2025-02-02", "P1"),
        ("2025-03-02", "P2"),
        ("2025-03-02", "P3"),
    ]:
        add_delivery(
            tmp_path,
            "diagnoses",
            ingest_date,
            [{"patient_id": patient_id, "icd10_code": "L20"}],
        )
        analytics.diagnosis_frequency(spark, tmp_path, lake.root)
    snapshots = collect_sorted_tuples(lake.analytics("diagnosis_frequency").read())
    assert {str(ingest_date): count for _, count, ingest_date in snapshots} == {
        "2025-02-02": 1,
        "2025-03-02": 3,
    }


def test_missing_datasets_produce_default_metrics(spark, lake, tmp_path):
    add_delivery(tmp_path, "patients_flat", "2025-02-02", [{"patient_id": "P1"}])
    add_delivery(tmp_path, "patients_nested", "2025-02-02", [{"patientid": "P1"}])
    variant = {"patient_ref": "P2", "clinical_significance": "pathogenic"}
    add_delivery(tmp_path, "genomic_variants", "2025-03-02", [variant])

    (patient,) = collect_rows(unified.patient_360(spark, tmp_path, lake.root))
    assert {name: value for name, value in patient.items() if value is not None} == {
        "patient_id": "P1",
        "abnormal_lab_count": 0,
        "high_risk_variants_count": 0,
        "high_risk_patient": False,
    }
    log_entries = read_json_documents(lake.log("unified"))
    assert log_entries == [{"patients": 1, "high_risk_patients": 0, "variants_kept": 1}]

    unified.patient_360_per_ingest_date(spark, tmp_path, lake.root)
    assert read_json_documents(lake.log("dates_without_patients")) == [
        {"ingest_date": "2025-03-02"}
    ]

    patients.unify_patients(spark, tmp_path, lake.root)
    assert read_json_documents(lake.log("patient_merge"))[0]["duplicates_removed"] == 1


def test_only_the_stored_report_is_rounded(spark, lake, tmp_path):
    notes = [
        {"word_count": 1, "is_addendum": "y"},
        {"word_count": 2},
        {"word_count": 4},
    ]
    add_delivery(tmp_path, "clinical_notes", "2025-02-02", notes)
    returned_rows = collect_sorted_tuples(
        reports.report_notes(spark, tmp_path, lake.root)
    )
    assert ("word_count_stats", "mean", 7 / 3) in returned_rows
    (document,) = read_json_documents(lake.report("notes"))
    expected_metadata = {
        "dataset": "notes",
        "row_count": 3,
        "generated": "2025-02-02 12:00:00",
    }
    assert expected_metadata.items() <= document["_metadata"].items()
    assert document["analytics"]["word_count_stats"]["mean"] == 2.3
    assert document["analytics"]["addendum_rate_pct"] == {"all": 33.3}


def test_writes_report_for_empty_input(spark, lake, empty_dir):
    reports.report_medications(spark, empty_dir, lake.root)
    (document,) = read_json_documents(lake.report("medications"))
    assert (document["_metadata"]["row_count"], document["analytics"]) == (0, {})


def test_writes_one_report_per_source_file(spark, lake, tmp_path):
    add_delivery(
        tmp_path, "lab_results", "2025-02-02", [lab("crp", v) for v in (1, 2, 3, 4, 50)]
    )
    add_delivery(
        tmp_path,
        "lab_results",
        "2025-03-02",
        [lab("crp", v) for v in (48, 49, 50, None)],
    )
    reports.publish_file_reports(
        lake, LABS, consumption.read_for_consumption(spark, tmp_path, LABS)
    )
    documents = read_json_documents(lake.report("labs_by_file"))
    assert {
        entry["_metadata"]["report_name"]: entry["analytics"] for entry in documents
    } == {
        "labs_lab_results-2025-02-02_analytics.json": {
            "test_distribution": {"crp": 5},
            "missing_test_values": {"all": 0},
            "out_of_range_by_test": {"crp": 1},
        },
        "labs_lab_results-2025-03-02_analytics.json": {
            "test_distribution": {"crp": 4},
            "missing_test_values": {"all": 1},
        },
    }


def test_high_cardinality_report_is_written_as_one_document(spark, lake, tmp_path):
    add_delivery(
        tmp_path,
        "medications",
        "2025-02-02",
        [{"status": str(n)} for n in range(12_000)],
    )
    reports.report_medications(spark, tmp_path, lake.root)
    (document,) = read_json_documents(lake.report("medications"))
    assert sorted(map(int, document["analytics"]["status_distribution"])) == list(
        range(12_000)
    )


def test_partition_value_is_lab_test_name_when_within_length_limit(
    spark, lake, tmp_path
):
    valid_names = ["x" * 60, "é" * 120, "%" * 80]
    add_delivery(
        tmp_path,
        "lab_results",
        "2025-02-02",
        [lab(n, 1.0) for n in [*valid_names, "%" * 81]],
    )
    refinement.refine_labs(spark, tmp_path, lake.root)
    refined = (
        lake.refined(LABS)
        .read()
        .filter("test_partition = test_name")
        .select("test_name")
    )
    assert [name for (name,) in collect_sorted_tuples(refined)] == sorted(valid_names)
