"""Tests that Spark retries of partially completed tasks do not lose or duplicate data."""

from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tests import brute_force
from tests.support import (
    assert_same_rows,
    get_expected_rows,
    settings,
    collect_sorted_tuples,
)
from wardlake.datasets import LABS
from wardlake.plans.ingestion import ingest_folder
from wardlake.plans.labs import RESULT_COLUMNS, mark_outliers
from wardlake.sources.landing import unpack_deliveries
from wardlake.sources.records import read_deduplicated, read_table
from wardlake.storage.scratch import materialize


@pytest.fixture(autouse=True)
def small_batches(spark):
    """Use small Arrow batches so that a task emits some of its rows before failing."""
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}):
        yield


def fail_first_task_attempt(df: DataFrame, marker_dir: Path) -> DataFrame:
    """Return the same rows, but fail each task's first attempt and leave a file in `marker_dir`."""
    marker_dir.mkdir()

    def inject_failure(batches):
        task_context = TaskContext.get()
        for batch in batches:
            yield batch
            if task_context.attemptNumber() == 0:
                (marker_dir / str(task_context.taskAttemptId())).touch()
                raise OSError("This failure is made up for the test")

    return df.mapInArrow(inject_failure, df.schema)


def test_outlier_marking_and_publishing_tolerate_task_retries(
    spark, lake, awkward_dir, tmp_path, any_size
):
    labs_df = materialize(read_deduplicated(spark, awkward_dir, LABS, RESULT_COLUMNS))
    marked_df = lake.table("marked").replace(
        mark_outliers(fail_first_task_attempt(labs_df, tmp_path / "died"))
    )
    assert any((tmp_path / "died").iterdir())
    assert_same_rows(
        marked_df.drop("median"), get_expected_rows(awkward_dir, "mark_lab_outliers")
    )


def test_archive_unpacking_tolerates_task_retries(spark, lake, awkward_dir, tmp_path):
    archive_df = fail_first_task_attempt(
        read_table(spark, awkward_dir, "landing_files"), tmp_path / "died"
    )
    unpack_deliveries(archive_df, str(tmp_path / "landing"))
    ingest_folder(lake, str(tmp_path / "landing"))
    assert any((tmp_path / "died").iterdir())
    expected = sorted(
        (file.file_id, file.sha256) for file in brute_force.read_files(awkward_dir)
    )
    assert (
        collect_sorted_tuples(lake.ledger.read().select("file_id", "sha256"))
        == expected
    )
