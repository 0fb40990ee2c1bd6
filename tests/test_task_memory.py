"""Tests that Python worker memory stays bounded regardless of the number of files per task.

All input files are synthetic.
"""

import datetime
import functools
import tracemalloc

import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tests.support import add_file, collect_sorted_tuples
from wardlake.plans.deliveries import normalize_column_names
from wardlake.plans.ingestion import (
    ingest_landing_files,
    ingestion_log,
    schema_mismatches,
)
from wardlake.sources.batching import materialize_in_small_batches, with_large_column
from wardlake.sources.csv_records import read_csv
from wardlake.sources.json_records import read_json

MEGABYTE = 1024 * 1024
FILE_IDS = range(240)


@pytest.fixture(scope="module")
def archive_dir(tmp_path_factory):
    """Create a 24 MB archive of two-record files. Only the last file has a `site` column."""

    def make_file(file_id: int) -> dict:
        site = (",site", ",north") if file_id == FILE_IDS[-1] else ("", "")
        text = f"patient,remark{site[0]}\nP{file_id},{'x' * 100_000}{site[1]}\nQ{file_id},\n"
        return {
            "file_id": file_id,
            "file_name": f"notes {file_id}.csv",
            "modified_at": datetime.datetime(2025, 5, 2),
            "content": text.encode(),
        }

    data_dir = tmp_path_factory.mktemp("archive")
    add_file(
        data_dir,
        "landing_files",
        pa.Table.from_pylist([make_file(file_id) for file_id in FILE_IDS]),
    )
    return str(data_dir)


@pytest.fixture
def largest_answer(spark, tmp_path, monkeypatch):
    """Return a function that reports the largest batch sent from Python to Spark, in bytes."""
    df_class = type(spark.range(0))
    map_in_arrow = df_class.mapInArrow
    arrow_udf = F.arrow_udf

    def record_size(batch):
        (tmp_path / str(batch.nbytes)).touch()
        return batch

    def spy_map_in_arrow(df, func, schema):
        return map_in_arrow(df, lambda batches: map(record_size, func(batches)), schema)

    def spy_arrow_udf(func, return_type):
        return arrow_udf(
            functools.wraps(func)(lambda *args: record_size(func(*args))), return_type
        )

    monkeypatch.setattr(df_class, "mapInArrow", spy_map_in_arrow)
    monkeypatch.setattr(F, "arrow_udf", spy_arrow_udf)
    return lambda: max(int(marker.name) for marker in tmp_path.iterdir())


@pytest.fixture
def largest_request(spark, tmp_path_factory, monkeypatch):
    """Return a function that reports the largest batch sent from Spark to Python, in bytes."""
    df_class = type(spark.range(0))
    marker_dir = tmp_path_factory.mktemp("requests")
    map_in_arrow = df_class.mapInArrow

    def record_size(batch):
        (marker_dir / str(batch.nbytes)).touch()
        return batch

    def spy_map_in_arrow(df, func, schema):
        return map_in_arrow(df, lambda batches: func(map(record_size, batches)), schema)

    monkeypatch.setattr(df_class, "mapInArrow", spy_map_in_arrow)
    return lambda: max(int(marker.name) for marker in marker_dir.iterdir())


def test_with_large_column_preserves_row_alignment(spark):
    def generate_texts(batch):
        return (pa.array(["x" * size]) for size in batch["size"].to_pylist())

    input_df = spark.range(0, 11_000, 1, 1).selectExpr(
        "id", "IF(id % 3000 = 7, 2000000, id) AS size"
    )
    result_df = with_large_column(
        input_df, pa.field("text", pa.string()), generate_texts, ["size"]
    )
    assert result_df.columns == ["id", "text"]
    assert collect_sorted_tuples(
        result_df.selectExpr("id", "length(text)")
    ) == collect_sorted_tuples(input_df)


def test_ingestion_limits_output_batch_size(spark, archive_dir, largest_answer):
    status_df = ingest_landing_files(spark, archive_dir).select(
        "file_id", "status", "row_count"
    )
    assert collect_sorted_tuples(status_df) == [
        (file_id, "ingested", 2) for file_id in FILE_IDS
    ]
    assert largest_answer() < 2 * MEGABYTE


def test_ingestion_log_limits_output_batch_size(spark, archive_dir, largest_answer):
    log_df = ingestion_log(spark, archive_dir).filter("value > 0")
    assert collect_sorted_tuples(log_df.select("metric", "column_name", "value")) == [
        ("files", "", 240),
        ("null_cells", "remark", 240),
        ("null_cells", "site", 1),
        ("rows", "", 480),
        ("standardized_patient_id", "", 240),
    ]
    assert largest_answer() < 2 * MEGABYTE


@pytest.mark.parametrize(
    "read, first, line, last",
    [
        (read_csv, "id,test,unit,late\n", "%d,crp,mg/L\n", ",,,yes"),
        (read_json, "", '{"id":%d,"test":"crp","unit":"mg/L"}\n', '{"late":"yes"}'),
    ],
    ids=["csv", "json"],
)
def test_parsing_large_file_limits_peak_python_memory(read, first, line, last):
    count = 100_000
    text = first + "".join(line % row_id for row_id in range(count)) + last
    read(first + last)
    tracemalloc.start()
    try:
        block, (_, peak_bytes) = read(text), tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert (block.size, block.headers) == (count + 1, ["id", "test", "unit", "late"])
    assert block.columns[0].to_pylist() == [*map(str, range(count)), None]
    assert block.columns[3].to_pylist() == [*[None] * count, "yes"]
    assert peak_bytes < 8 * len(text)


def test_schema_drift_detection_limits_output_batch_size(
    spark, archive_dir, largest_answer
):
    drift_df = schema_mismatches(spark, archive_dir)
    assert collect_sorted_tuples(drift_df) == [(FILE_IDS[-1], "notes", 0, "", "site")]
    assert largest_answer() < 2 * MEGABYTE


def test_schema_drift_detection_limits_input_batch_size(
    spark, archive_dir, largest_request
):
    drift_df = schema_mismatches(spark, archive_dir)
    assert collect_sorted_tuples(drift_df) == [(FILE_IDS[-1], "notes", 0, "", "site")]
    assert largest_request() < 2 * MEGABYTE


def test_column_name_normalization_limits_input_batch_size(
    spark, archive_dir, largest_request
):
    key_columns_df = normalize_column_names(spark, archive_dir).filter(
        "column_name = 'patient_id'"
    )
    assert collect_sorted_tuples(key_columns_df) == [
        (file_id, "patient_id", "patient", 2) for file_id in FILE_IDS
    ]
    assert largest_request() < 2 * MEGABYTE


def test_small_batches_keep_rows_intact_and_restore_batch_size(spark):
    def count_batch_rows(batch):
        return len(batch) * [pa.array([len(batch)])]

    def raise_error(batch):
        raise ValueError("This failure is made up for the test")

    field = pa.field("batch_rows", pa.int64())
    texts_df = spark.range(0, 3, 1, 1).selectExpr(
        f"repeat(STRING(id), {2 * MEGABYTE}) AS text"
    )
    counted_df = with_large_column(texts_df, field, count_batch_rows)
    size_exprs = ("length(text)", "batch_rows")
    materialized_df = materialize_in_small_batches(counted_df)
    assert collect_sorted_tuples(materialized_df.selectExpr(*size_exprs)) == 3 * [
        (2 * MEGABYTE, 1)
    ]
    with pytest.raises(PythonException, match="made up"):
        materialize_in_small_batches(with_large_column(texts_df, field, raise_error))
    assert collect_sorted_tuples(counted_df.selectExpr(*size_exprs)) == 3 * [
        (2 * MEGABYTE, 3)
    ]
