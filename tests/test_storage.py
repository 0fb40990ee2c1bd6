import datetime
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException

from tests.support import (
    force_large_input_paths,
    get_file_mtimes,
    settings,
    with_injected_failure,
    collect_sorted_tuples,
)
from wardlake.session import run_concurrently
from wardlake.sources.partitions import read_latest_partition
from wardlake.storage import filesystem
from wardlake.storage.keyed import KeyedTable
from wardlake.storage.lake import RunStopped
from wardlake.storage.scratch import (
    is_broadcastable,
    materialize,
    scratch_scope,
    get_shared_folder,
    with_known_size,
)

MAY = datetime.date(2025, 5, 2)
JUNE = datetime.date(2025, 6, 2)


@pytest.fixture
def dated(spark):
    return lambda *rows: spark.createDataFrame(
        list(rows), "source_file string, ingest_date date"
    )


def test_replace_keeps_previous_version(spark, lake):
    table = lake.table("t")
    table.replace(spark.range(2))
    table.replace(spark.range(5, 6))
    assert collect_sorted_tuples(table.read()) == [(5,)]
    assert collect_sorted_tuples(table.read(version=1)) == [(0,), (1,)]


def test_failed_or_interrupted_write_is_not_visible(spark, lake):
    lake.table("t").replace(spark.range(1))
    failing_df = spark.range(99).selectExpr("IF(id < 98, id, raise_error('x')) AS id")
    with pytest.raises(SparkRuntimeException):
        lake.table("t").replace(failing_df)
    with pytest.raises(RunStopped):
        with_injected_failure(lake, "t").table("t").replace(spark.range(9))
    assert collect_sorted_tuples(lake.table("t").read()) == [(0,)]


def test_reading_unpublished_table_fails(lake):
    with pytest.raises(FileNotFoundError):
        lake.table("t").read()


def test_put_overwrites_batch_with_same_id(spark, lake):
    table = lake.table("t")
    for batch_id, start in [("a", 0), ("b", 1), ("a", 2)]:
        table.put(spark.range(start, start + 1), batch_id)
    assert collect_sorted_tuples(table.read()) == [(1,), (2,)]
    assert collect_sorted_tuples(table.read_batch("b")) == [(1,)]


def test_replace_dates_spans_partitions_without_modifying_existing_files(lake, dated):
    def make_partitioned_df(*rows):
        return dated(*rows).selectExpr("*", "source_file AS folder")

    table = lake.table("t", ["folder", "ingest_date"])
    table.replace(make_partitioned_df(("a", MAY), ("b", MAY), ("b", JUNE)))
    mtimes_before = get_file_mtimes(table.path)
    table.replace_dates(make_partitioned_df(("c", MAY)), [MAY])
    stored_df = table.replace_dates(
        make_partitioned_df(("a", MAY), ("ignored", JUNE)), [MAY]
    )
    assert collect_sorted_tuples(stored_df.drop("folder")) == [("a", MAY), ("b", JUNE)]
    assert mtimes_before.items() <= get_file_mtimes(table.path).items()

    table.replace_dates(make_partitioned_df(), [JUNE])
    assert table.dates() == [MAY]
    assert collect_sorted_tuples(table.read_dates([MAY, JUNE]).drop("folder")) == [
        ("a", MAY)
    ]
    assert table.read_dates([JUNE]).isEmpty()


def test_latest_partition_is_read_without_opening_older_files(lake, dated):
    table = lake.table("t", ["ingest_date"])
    table.replace(dated(("old", MAY), ("North.csv", JUNE), ("south.csv", JUNE)))
    for path in get_file_mtimes(table.path):
        if f"={MAY}" in str(path):
            # Corrupt the file so that any attempt to read it fails.
            path.write_bytes(b"damaged")
    latest_rows = [("North.csv", JUNE), ("south.csv", JUNE)]
    assert collect_sorted_tuples(read_latest_partition(table)) == latest_rows
    assert (
        collect_sorted_tuples(read_latest_partition(table, hint="north"))
        == latest_rows[:1]
    )
    assert (
        collect_sorted_tuples(read_latest_partition(table, hint="west")) == latest_rows
    )


def test_unpartitioned_table_is_read_in_full(lake, dated):
    lake.table("t").replace(dated(("a", MAY), ("b", JUNE)))
    assert read_latest_partition(lake.table("t")).count() == 2


def test_upserts_store_only_changes_until_compaction(spark, lake):
    keyed_table = KeyedTable(lake.table("t"), ["id"], max_writes=2)
    keyed_table.upsert(spark.range(3).selectExpr("id", "'first' AS state"), "1")
    keyed_table.upsert(spark.range(1, 2).selectExpr("id", "STRING(NULL) AS state"), "2")
    assert keyed_table.table.read_batch("2").count() == 1
    assert collect_sorted_tuples(keyed_table.read(matching=spark.range(2))) == [
        (0, "first"),
        (1, None),
    ]

    keyed_table.upsert(spark.range(2, 4).selectExpr("id", "'third' AS state"), "3")
    assert len(keyed_table.table.folders()) == 1
    assert keyed_table.applied_batches() == {"1", "2", "3"}
    assert collect_sorted_tuples(keyed_table.read()) == [
        (0, "first"),
        (1, None),
        (2, "third"),
        (3, "third"),
    ]


def test_commit_file_cannot_be_overwritten(spark, tmp_path):
    filesystem.create_text_file_atomically(spark, f"{tmp_path}/commit", "één")
    with pytest.raises(FileExistsError):
        filesystem.create_text_file_atomically(spark, f"{tmp_path}/commit", "twee")
    assert filesystem.read_text(spark, f"{tmp_path}/commit") == "één"


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_scratch_scope_deletes_only_its_own_files(spark):
    earlier_df = materialize(spark.range(3))
    with scratch_scope(spark):
        (scoped_df,) = run_concurrently(spark, [lambda: materialize(earlier_df)])
    later_df = materialize(earlier_df)
    assert scoped_df.inputFiles() and not any(
        filesystem.exists(spark, f) for f in scoped_df.inputFiles()
    )
    assert earlier_df.count() == later_df.count() == 3


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_input_of_unknown_size_is_not_broadcastable(dated):
    assert not is_broadcastable(dated(("a", MAY)))
    assert is_broadcastable(materialize(dated(("a", MAY))))


@pytest.mark.parametrize(
    ("limit", "fits"), [("1k", False), ("1MB", True), ("-1", False)]
)
def test_is_broadcastable_respects_broadcast_threshold(spark, limit, fits):
    materialized_df = materialize(spark.range(1000))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        assert is_broadcastable(materialized_df) == fits


def test_with_known_size_materializes_only_large_inputs(spark):
    df = materialize(spark.range(9)).filter("id > 1")
    assert with_known_size(df) is df
    with force_large_input_paths(spark):
        assert not set(with_known_size(df).inputFiles()) & set(df.inputFiles())


def test_direct_read_of_multi_version_table_fails_instead_of_duplicating_rows(
    spark, lake
):
    table = lake.table("t")
    for _ in range(2):
        table.replace(spark.range(3))
    assert table.read().count() == spark.read.parquet(*table.folders()).count() == 3
    with pytest.raises(Exception, match="CONFLICTING_DIRECTORY_STRUCTURES"):
        spark.read.parquet(table.path).count()
