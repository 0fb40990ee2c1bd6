"""Ingestion tests using an on-disk landing folder. All files, valid or corrupt, are synthetic."""

import codecs
import datetime
import os
from pathlib import Path

import pytest

from tests import brute_force
from tests.awkward_tables import FILES
from tests.support import (
    assert_same_rows,
    read_json_documents,
    get_file_mtimes,
    collect_rows,
    with_injected_failure,
    get_fixture_dir,
    collect_sorted_tuples,
)
from wardlake.plans.ingestion import (
    ingest_bulk_files,
    ingest_bulk_folder,
    ingest_folder,
)
from wardlake.plans.manifests import write_folder_manifest
from wardlake.sources.landing import (
    read_landing_folder,
    replay_archive,
    stream_landing_folder,
)
from wardlake.storage.lake import Lake, RunStopped
from wardlake.storage.scratch import materialize
from wardlake.streaming.ingestion import ingest_stream

LABS_CSV = b"Patient,Test Name,spare\nP1,hba1c,\nP1,hba1c,\n"
RECEIVED_AT = datetime.datetime(2025, 5, 2, 23, 30)


def drop(folder: Path, name: str, content: bytes) -> None:
    path = folder / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content)
    mtime = RECEIVED_AT.replace(tzinfo=datetime.UTC).timestamp()
    os.utime(path, (mtime, mtime))


@pytest.fixture
def landing(tmp_path):
    folder = tmp_path / "landing"
    drop(folder, "north/labs 1+1.csv", LABS_CSV)
    drop(folder, "notes.csv", b"")
    drop(folder, "patients.json", b"{")
    return folder


def test_adds_lineage_and_logs_rejection_reasons(lake, landing):
    ingest_folder(lake, str(landing))
    first, second = collect_rows(lake.raw_records.read().orderBy("record_number"))
    assert (
        first["fields"]
        == second["fields"]
        == {"patient_id": "P1", "test_name": "hba1c"}
    )
    assert (first["source_file"], first["received_at"]) == ("labs 1+1.csv", RECEIVED_AT)
    assert first["batch_id"] and first["ingested_at"]
    assert (
        "/dataset=labs/ingest_date=2025-05-02/"
        in lake.raw_records.read().inputFiles()[0]
    )
    rejected = {
        entry["file_name"]: entry
        for entry in read_json_documents(lake.log("rejected_files"))
    }
    assert rejected.keys() == {"notes.csv", "patients.json"}
    assert rejected["patients.json"]["reason"].startswith("invalid json")


def test_skips_already_ingested_files(lake, landing):
    ingest_folder(lake, str(landing))
    mtimes_before = get_file_mtimes(lake.root)
    ingest_folder(lake, str(landing))
    assert get_file_mtimes(lake.root) == mtimes_before

    drop(landing, "again/labs 1+1.csv", LABS_CSV)
    drop(landing, "renamed labs.csv", LABS_CSV)
    ingest_folder(lake, str(landing))
    statuses = collect_sorted_tuples(
        lake.ledger.read_batch().select("file_name", "status")
    )
    assert statuses == [("labs 1+1.csv", "skipped"), ("renamed labs.csv", "ingested")]
    assert lake.raw_records.read().count() == 4
    assert (
        len({entry["batch_id"] for entry in read_json_documents(lake.log("ingestion"))})
        == 2
    )


def test_failure_before_ledger_write_creates_no_duplicates(lake, landing):
    with pytest.raises(RunStopped):
        ingest_folder(with_injected_failure(lake, "raw/ledger"), str(landing))
    drop(landing, "more labs.csv", LABS_CSV)
    ingest_folder(lake, str(landing))
    assert lake.raw_records.read().count() == 4


def test_streaming_and_batch_ingestion_share_ledger(spark, lake, landing):
    ingest_folder(lake, str(landing))
    drop(landing, "more labs.csv", LABS_CSV)
    ingest_stream(lake, stream_landing_folder(spark, str(landing), files_per_batch=2))
    assert lake.raw_records.read().count() == 4
    assert lake.ledger.read().count() == 4


def test_filtered_out_files_are_never_opened(spark, landing):
    def filter_lab_files(files):
        listing = materialize(files)
        # Delete the file after listing so that any attempt to open it fails.
        (landing / "patients.json").unlink()
        return listing.join(listing.filter("dataset != 'labs'"), "file_id", "left_anti")

    parsed = read_landing_folder(spark, str(landing), filter_lab_files)
    assert collect_sorted_tuples(parsed.files.select("file_name", "record_count")) == [
        ("labs 1+1.csv", 2)
    ]


def test_split_reads_match_whole_file_reads(spark, tmp_path):
    for name, content in FILES:
        if name.isascii() and name[:1].isalpha():
            drop(tmp_path / "landing", name, content)
    drop(
        tmp_path / "landing",
        "labs [a]*.csv",
        "patient,site\nP1,Süd\nP2\n".encode("latin-1"),
    )
    drop(tmp_path / "landing", "south wing/labs #1 100%?.csv", LABS_CSV)
    drop(
        tmp_path / "landing",
        "labs latin.json",
        '{"site": "Süd"}\n'.encode("latin-1") * 2,
    )
    unsplit_lake, split_lake = (
        Lake.at(spark, str(tmp_path / name)) for name in ("small", "large")
    )
    ingest_folder(unsplit_lake, str(tmp_path / "landing"))
    ingest_folder(split_lake, str(tmp_path / "landing"), piece_bytes=24)

    def collect_ledger(lake):
        files = lake.ledger.read()
        columns_expr = "sort_array(columns) AS kept"
        return collect_rows(
            files.selectExpr("* EXCEPT (reason, columns)", columns_expr)
        )

    def collect_records(lake):
        fields_expr = "sort_array(map_entries(fields)) AS fields"
        return collect_rows(
            lake.raw_records.read().selectExpr("sha256", "record_number", fields_expr)
        )

    assert_same_rows(collect_ledger(split_lake), collect_ledger(unsplit_lake))
    assert_same_rows(collect_records(split_lake), collect_records(unsplit_lake))


def test_large_files_in_one_batch_are_validated_independently(spark, tmp_path):
    for i in range(30):
        drop(tmp_path, f"labs {i}.csv", b"patient,test_name\n" + b"P1,crp\n" * (i + 1))
    drop(tmp_path, "labs long.csv", b"patient,test_name\nP1,crp\nP2,crp,surplus\n")
    parsed = read_landing_folder(spark, str(tmp_path), piece_bytes=20)

    counts = dict(collect_sorted_tuples(parsed.records.groupBy("file_name").count()))
    assert counts == {f"labs {i}.csv": i + 1 for i in range(30)}
    rejected = parsed.files.filter("error IS NOT NULL").select(
        "file_name", "record_count"
    )
    assert collect_sorted_tuples(rejected) == [("labs long.csv", 0)]


def test_column_names_do_not_collide_across_large_files(spark, tmp_path):
    common_prefix = b'{"patient": "P1", "remark": "%s"}\n' % (b"x" * 1000) * 1100
    drop(tmp_path, "labs north.json", common_prefix + b'{"Site Name": "North"}')
    drop(tmp_path, "labs south.json", common_prefix + b'{"site-name": "South"}')
    records = read_landing_folder(spark, str(tmp_path), piece_bytes=100_000).records
    assert collect_sorted_tuples(
        records.selectExpr("fields['site_name']").dropna()
    ) == [("North",), ("South",)]


def test_multiline_csv_is_split_across_tasks_and_preserves_order(spark, tmp_path):
    lines = (b'%d,"a line\n0,that looks like a record"\n' % n for n in range(1, 20_000))
    drop(tmp_path, "labs.csv", b"patient,remark\n" + b"".join(lines))
    records = read_landing_folder(spark, str(tmp_path), piece_bytes=20_000).records
    assert len(records.inputFiles()) > 5
    ordered_rows = collect_sorted_tuples(
        records.selectExpr("record_number", "INT(fields['patient_id'])")
    )
    assert ordered_rows == [(n, n) for n in range(1, 20_000)]


def test_discovers_hidden_and_nested_files(lake, tmp_path):
    names = ["_labs.csv", ".labs.csv", "_batch/a/b/c/d/deep labs.csv", "_SUCCESS"]
    for name in names:
        drop(tmp_path / "landing", name, LABS_CSV)
    totals = ingest_bulk_folder(lake, str(tmp_path / "landing"))
    assert collect_sorted_tuples(totals) == [("labs", 6, 6, 1)]
    assert collect_sorted_tuples(lake.ledger.read().select("status")) == [
        ("ignored",),
        *[("ingested",)] * 3,
    ]
    manifest = write_folder_manifest(lake, str(tmp_path / "landing"), "landing")
    assert [
        path for (path,) in collect_sorted_tuples(manifest.select("path"))
    ] == sorted(names)


def test_bulk_file_statuses_match_whole_file_reference(spark, tmp_path):
    (tmp_path / "tables").mkdir()
    for table in Path(get_fixture_dir("sf0.001")).iterdir():
        source = (
            table.with_name("bulk_files.parquet")
            if table.stem == "landing_files"
            else table
        )
        (tmp_path / "tables" / table.name).symlink_to(source)
    expected_files = brute_force.read_files(str(tmp_path / "tables"))
    lake = Lake.at(spark, str(tmp_path / "lake"))
    ingest_folder(
        lake, replay_archive(spark, str(tmp_path / "tables")), piece_bytes=30_000
    )
    result = ingest_bulk_files(spark, get_fixture_dir("sf0.001"), lake.root)
    assert collect_sorted_tuples(
        result.select("file_id", "status", "row_count")
    ) == sorted(
        (file.file_id, file.status, len(file.records) * (file.status == "ingested"))
        for file in expected_files
    )


def test_batch_of_only_corrupt_large_files_writes_no_records(lake, tmp_path):
    drop(tmp_path / "landing", "labs.parquet", b"PAR1")
    drop(tmp_path / "landing", "labs.json", codecs.BOM_UTF8 + b'[{"a": 1}]\n[{"a": 2}]')
    ingest_folder(lake, str(tmp_path / "landing"), piece_bytes=3)
    assert (
        collect_sorted_tuples(lake.ledger.read().select("status"))
        == [("unreadable",)] * 2
    )
    assert lake.raw_records.read().isEmpty()


def test_reads_large_files_with_oversized_records_or_unnamed_columns(spark, tmp_path):
    drop(tmp_path, "notes.json", b'{"patient": "%s"}\n' % (b"x" * 2_000_000) * 2)
    drop(tmp_path, "notes.csv", b",Patient,a.b`c\n0,P1," + b"\n" * 200_000)
    records = read_landing_folder(spark, str(tmp_path), piece_bytes=100_000).records
    lengths = collect_sorted_tuples(records.selectExpr("length(fields['patient_id'])"))
    assert lengths == [(2,), (2_000_000,), (2_000_000,)]


def test_missing_landing_folder_raises(lake, tmp_path):
    with pytest.raises(FileNotFoundError, match="no landing folder"):
        ingest_folder(lake, str(tmp_path / "nowhere"))
