"""Tests that streaming results match batch results regardless of row order, crashes or restarts."""

import random

import pyarrow.parquet as pq
import pytest

from tests.support import (
    add_file,
    assert_same_rows,
    get_expected_rows,
    get_file_mtimes,
    local_path,
    collect_rows,
)
from wardlake.catalog import all_jobs
from wardlake.plans.anomalies import VISIT_KEY
from wardlake.session import map_concurrently
from wardlake.storage.lake import Lake
from wardlake.streaming import alerts

SQL_DEFINED_JOBS = [
    "stream_lab_ingest",
    "stream_daily_lab_stats",
    "stream_latest_lab_upsert",
    "stream_extreme_lab_alerts",
    "stream_high_risk_alerts",
]


def drop_last_batch_commit(lake: Lake) -> None:
    """Delete the last checkpoint commit to simulate a crash after the sink has written a batch."""
    last_commit = max(local_path(lake.root).glob("checkpoints/*/commits/[0-9]*"))
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink()


@pytest.fixture(scope="module")
def restarted(spark, awkward_dir, tmp_path_factory):
    """Return each job's final rows and whether an extra restart left the lake unchanged."""
    root = tmp_path_factory.mktemp("streams")
    tables = {}
    for table in ("lab_results", "genomic_variants"):
        rows = pq.read_table(f"{awkward_dir}/{table}.parquet")
        tables[table] = rows.take(random.Random(3).sample(range(len(rows)), len(rows)))

    def run_with_restarts(name: str) -> tuple[list[dict], bool]:
        job = all_jobs()[name]
        data_dir = root / name
        lake = Lake.at(spark, root / f"{name}-lake")
        alerts.get_baseline_thresholds(lake, awkward_dir)
        for table, rows in tables.items():
            add_file(data_dir, table, rows[: len(rows) // 4])
            add_file(data_dir, table, rows[len(rows) // 4 : len(rows) // 2])
        job(spark, data_dir, lake.root)
        drop_last_batch_commit(lake)
        for table, rows in tables.items():
            add_file(data_dir, table, rows[len(rows) // 3 :])
        job(spark, data_dir, lake.root)
        mtimes_before = get_file_mtimes(lake.root)
        return (
            collect_rows(job(spark, data_dir, lake.root)),
            get_file_mtimes(lake.root) == mtimes_before,
        )

    return map_concurrently(
        spark, [*SQL_DEFINED_JOBS, "stream_visit_dedup"], run_with_restarts
    )


@pytest.mark.parametrize("name", SQL_DEFINED_JOBS)
def test_matches_sql_after_crash_and_redelivery(name, restarted, awkward_dir):
    assert_same_rows(restarted[name][0], get_expected_rows(awkward_dir, name))


def test_each_visit_is_emitted_exactly_once(restarted, awkward_dir):
    def project(rows, *columns):
        return [tuple(row[column] for column in columns) for row in rows]

    emitted = restarted["stream_visit_dedup"][0]
    labs = get_expected_rows(awkward_dir, "cleaned_labs")
    assert (
        len(emitted)
        == len(set(project(emitted, *VISIT_KEY)))
        == len(set(project(labs, *VISIT_KEY)))
    )
    assert set(project(emitted, *emitted[0])) <= set(project(labs, *emitted[0]))


def test_restart_without_new_files_writes_nothing(restarted):
    assert all(unchanged for _, unchanged in restarted.values())


def test_stream_without_input_files_returns_empty_table(spark, tmp_path):
    (tmp_path / "lab_results.parquet").mkdir()
    assert all_jobs()["stream_visit_dedup"](spark, tmp_path).isEmpty()
