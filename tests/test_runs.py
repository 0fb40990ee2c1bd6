"""End-to-end pipeline tests covering output tables, manifests, restarts and incremental runs."""

import hashlib
import shutil
from collections import Counter, defaultdict

import pytest

from tests import brute_force
from tests.support import (
    assert_same_rows,
    get_expected_rows,
    read_json_documents,
    get_file_mtimes,
    local_path,
    collect_rows,
    with_injected_failure,
    collect_sorted_tuples,
)
from wardlake.__main__ import main
from wardlake.datasets import LABS, RECORD_DATASETS
from wardlake.plans import runs
from wardlake.plans.manifests import audit_zone, write_zone_manifest
from wardlake.plans.quality import report_section
from wardlake.plans.reports import report_header
from wardlake.plans.stages import STAGES, PipelineRun, stages_between
from wardlake.session import run_concurrently
from wardlake.storage.lake import ZONES, Lake, RunStopped


@pytest.fixture(scope="module")
def ingested(awkward_dir):
    return [
        file
        for file in brute_force.read_files(awkward_dir)
        if file.status == "ingested"
    ]


@pytest.fixture(scope="module")
def expected(ingested, tmp_path_factory):
    """Return a function that evaluates a named SQL definition over the ingested records."""
    records_dir = brute_force.write_record_tables(
        ingested, tmp_path_factory.mktemp("records")
    )
    return lambda name: get_expected_rows(records_dir, name)


@pytest.fixture(scope="module")
def finished(spark, awkward_dir, empty_dir, tmp_path_factory):
    """Return the lake and result of an uninterrupted run, a resumed run and an empty-input run."""
    jobs = {
        "unbroken": (runs.end_to_end_run, awkward_dir),
        "resumed": (runs.resume_stopped_run, awkward_dir),
        "no files": (runs.end_to_end_run, empty_dir),
    }
    lakes = {
        name: Lake.at(spark, str(tmp_path_factory.mktemp("lake"))) for name in jobs
    }
    results = run_concurrently(
        spark, [lambda n=n: jobs[n][0](spark, jobs[n][1], lakes[n].root) for n in jobs]
    )
    return {name: (lakes[name], result) for name, result in zip(jobs, results)}


@pytest.fixture
def unbroken(finished):
    return finished["unbroken"][0]


def test_unified_table(finished, expected):
    assert_same_rows(finished["unbroken"][1], expected("patient_360"))
    assert finished["no files"][1].isEmpty()


@pytest.mark.parametrize("run", ["unbroken", "resumed"])
@pytest.mark.parametrize("name", runs.ANALYTICS_TABLES)
def test_analytics_tables(finished, expected, run, name):
    assert_same_rows(
        finished[run][0].analytics(name).read().drop("ingest_date"), expected(name)
    )


@pytest.mark.parametrize("name", ["age_histogram", "lab_histograms", "bar_series"])
def test_chart_tables(unbroken, expected, name):
    assert_same_rows(unbroken.chart(name).read(), expected(f"chart_{name}"))


@pytest.mark.parametrize(
    "name", ["labs", "diagnoses", "medications", "patients", "unified"]
)
def test_reports(unbroken, expected, name):
    (document,) = read_json_documents(unbroken.report(name))
    entries = [
        {"metric": metric, "category": category, "value": value}
        for metric, values in document["analytics"].items()
        for category, value in values.items()
    ]
    assert_same_rows(entries, expected(f"report_{name}"))


@pytest.mark.parametrize("run", ["unbroken", "resumed", "no files"])
def test_report_and_log_totals_match_stored_rows(finished, run):
    lake = finished[run][0]
    logged_counts = {
        name: counts
        for name, *counts in collect_sorted_tuples(lake.log("transformation").read())
    }
    for dataset in RECORD_DATASETS:
        (header,) = collect_rows(report_header(lake.consumption(dataset).read()))
        (document,) = read_json_documents(lake.report(dataset.name))
        assert document["_metadata"] == {"dataset": dataset.name, **header}
        copies = [
            count
            for (count,) in collect_sorted_tuples(
                lake.refined(dataset).read().select("copies")
            )
        ]
        counts = [sum(copies), sum(copies) - len(copies), len(copies)]
        assert logged_counts.get(dataset.name) == (counts if copies else None)


def test_resumed_run_does_not_lose_or_duplicate_rows(finished, expected, ingested):
    tables = ("unify_patients", "patient_360", *runs.ANALYTICS_TABLES)
    assert dict(collect_sorted_tuples(finished["resumed"][1])) == {
        "raw": sum(len(file.records) for file in ingested),
        "refined": sum(len(file.cleaned) for file in ingested),
        **{name: len(expected(name)) for name in tables},
    }


def test_quality_report_deliveries_section(finished, expected, ingested):
    known_ids = {row["patient_id"] for row in expected("patient_360")} | {None}
    counters = defaultdict(Counter)
    orphan_ids = defaultdict(set)
    for file in ingested:
        dataset_columns = {
            name for f in ingested if f.dataset == file.dataset for name in f.columns
        }
        added_columns = dataset_columns - file.columns.keys()
        for key in [
            ("file", file.dataset, file.file_id),
            ("dataset", file.dataset, None),
        ]:
            counters[key].update(
                nulls_handled=sum(
                    brute_force.count_imputed_cells(file, name) for name in file.columns
                ),
                added_cells_filled=sum(
                    brute_force.count_imputed_cells(file, name)
                    for name in added_columns
                ),
                duplicates_removed=len(file.records) - len(file.cleaned),
                encoding_fixed=file.encoding_fixed,
                schema_mismatches_fixed=len(added_columns),
            )
            if file.dataset not in ("patients", "notes"):
                orphan_ids[key] |= {
                    row.get("patient_id") for row in file.cleaned
                } - known_ids
    expected_rows = [
        dict(zip(("level", "dataset", "file_id"), key), **totals)
        | {"orphan_records_found": len(orphan_ids[key])}
        for key, totals in counters.items()
    ]
    reports = {
        name: lake.report("data_quality").read() for name, (lake, _) in finished.items()
    }
    assert_same_rows(report_section(reports["unbroken"], "deliveries"), expected_rows)
    assert report_section(reports["no files"], "deliveries").isEmpty()


def test_orphan_ids_are_stored_once_per_file(unbroken, expected, ingested):
    known_ids = {row["patient_id"] for row in expected("patient_360")} | {None}
    expected_orphans = [
        (file.file_id, patient_id)
        for file in ingested
        if file.dataset not in ("patients", "notes")
        for patient_id in {row.get("patient_id") for row in file.cleaned} - known_ids
    ]
    stored_df = unbroken.orphan_ids.read().select("file_id", "patient_id")
    assert expected_orphans and collect_sorted_tuples(stored_df) == sorted(
        expected_orphans
    )


def test_quality_report_has_all_sections(unbroken, ingested):
    entries = read_json_documents(unbroken.report("data_quality"))
    latest_mtime = max(file.modified_at for file in ingested)
    assert {entry["generated"] for entry in entries} == {
        f"{latest_mtime:%Y-%m-%d %H:%M:%S}"
    }
    assert {entry["section"] for entry in entries} == {
        *("ingestion", "cleaning", "source_files", "deliveries"),
        *("null_profile", "orphan_records", "schema_mismatches", "table_profiles"),
    }


@pytest.mark.parametrize("zone", ZONES)
def test_manifest_lists_each_data_file_once(unbroken, zone):
    root = local_path(f"{unbroken.root}/{zone}")
    files_on_disk = [
        (str(path.relative_to(root)), hashlib.sha256(path.read_bytes()).hexdigest())
        for path in root.rglob("*.parquet")
    ]
    assert collect_sorted_tuples(
        unbroken.manifest(zone).read().select("path", "sha256")
    ) == sorted(files_on_disk)


@pytest.mark.parametrize("run", ["unbroken", "resumed"])
def test_manifest_row_counts_reconcile_across_zones(finished, expected, ingested, run):
    totals = Counter({("consumption", "unified"): len(expected("patient_360"))})
    for file in ingested:
        totals["raw", file.dataset] += len(file.records)
        totals["refined", file.dataset] += len(file.cleaned)
        totals["consumption", file.dataset] += len(file.cleaned)
    del totals["consumption", "patients"]
    summary_rows = collect_rows(runs.summarize_manifests(finished[run][0]))
    assert {
        (row["zone"], row["dataset"]): row["row_count"] for row in summary_rows
    } == totals


def test_incremental_run_reprocesses_only_dates_with_new_files(
    spark, awkward_dir, tmp_path
):
    lake = Lake.at(spark, str(tmp_path / "lake"))
    runs.zone_manifests(spark, awkward_dir, lake.root)
    lab_count_before = lake.consumption(LABS).read().count()
    mtimes_before = get_file_mtimes(lake.root)
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "labs.csv").write_text(
        "patient,test_name\nL3,crp\nL3,crp\nL3,alt\n"
    )

    with pytest.raises(RunStopped):
        PipelineRun(
            with_injected_failure(lake, "consumption/unified"),
            str(tmp_path / "landing"),
        ).execute()
    assert not lake.analytics("patient_summary").exists()
    PipelineRun(lake).execute("transformation", "transformation")

    assert mtimes_before.items() <= get_file_mtimes(lake.root).items()
    for table in (lake.refined(LABS), lake.consumption(LABS)):
        assert (table.read_batch().count(), table.read().count()) == (
            2,
            lab_count_before + 2,
        )
    assert collect_sorted_tuples(
        lake.unified.read().filter("patient_id = 'L3'").select("labs_count")
    ) == [(2,)]


def test_manifest_update_reads_only_new_files_and_audit_reads_all(spark, lake):
    def refresh_checksums():
        return dict(
            collect_sorted_tuples(
                write_zone_manifest(lake, "refined").select("table", "sha256")
            )
        )

    for name in ("damaged", "lost", "replaced"):
        lake.table(f"refined/{name}").replace(spark.range(0, 1, 1, 1))
    before = refresh_checksums()
    damaged_path, lost_path, _ = sorted(
        local_path(lake.root).glob("refined/*/*/*/*.parquet")
    )
    # Simulate file corruption.
    damaged_path.write_bytes(bytes(damaged_path.stat().st_size))
    lake.table("refined/replaced").replace(spark.range(5, 6, 1, 1))

    after = refresh_checksums()
    assert {table for table in after if after[table] != before[table]} == {"replaced"}
    assert lake.manifest("refined").read().count() == 3

    lost_path.unlink()
    lake.table("refined/new").replace(spark.range(0, 1, 1, 1))
    findings_df = audit_zone(lake, "refined").selectExpr(
        "substring_index(path, '/', 1)", "finding"
    )
    assert collect_sorted_tuples(findings_df) == [
        ("damaged", "changed"),
        ("lost", "missing"),
        ("new", "unlisted"),
    ]


def test_completed_run_passes_audit(unbroken):
    main(["audit", unbroken.root])
    assert read_json_documents(unbroken.report("audit")) == []


def test_analytics_writes_per_file_reports(unbroken, ingested, tmp_path):
    lake = Lake.at(
        unbroken.spark, shutil.copytree(local_path(unbroken.root), tmp_path / "copy")
    )
    PipelineRun(lake, file_reports=True).execute("analytics", "analytics")
    documents = read_json_documents(lake.report("labs_by_file"))
    file_names = {file.file_name for file in ingested if file.dataset == "labs"}
    assert sorted(
        document["_metadata"]["source_file"] for document in documents
    ) == sorted(file_names)


def test_stage_ranges():
    assert stages_between() == STAGES
    assert stages_between("cleaning", "analytics") == (
        "cleaning",
        "transformation",
        "analytics",
    )
    with pytest.raises(ValueError, match="Unknown"):
        stages_between("washing")
    with pytest.raises(ValueError, match="comes after"):
        stages_between("analytics", "transformation")


def test_stage_fails_without_upstream_output(lake):
    with pytest.raises(FileNotFoundError):
        PipelineRun(lake).execute(first="analytics")


def test_cli_lists_stages(capsys):
    main(["stages"])
    assert (
        tuple(line.split()[0] for line in capsys.readouterr().out.splitlines())
        == STAGES
    )


def test_cli_runs_single_job(spark, awkward_dir, lake, tmp_path, capsys):
    main(["jobs"])
    assert "diagnosis_frequency" in capsys.readouterr().out
    output_path = str(tmp_path / "result")
    main(
        [
            "job",
            "diagnosis_frequency",
            awkward_dir,
            "--lake",
            lake.root,
            "--output",
            output_path,
        ]
    )
    assert_same_rows(
        spark.read.parquet(output_path),
        get_expected_rows(awkward_dir, "diagnosis_frequency"),
    )
    assert lake.analytics("diagnosis_frequency").exists()
    with pytest.raises(SystemExit):
        main(["job", "diagnosis_frequency", awkward_dir])


@pytest.mark.parametrize("options", [[], ["--first", "washing"]])
def test_cli_rejects_invalid_run_arguments(options, tmp_path):
    with pytest.raises(SystemExit):
        main(["run", str(tmp_path), *options])
