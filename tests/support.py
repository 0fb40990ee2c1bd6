"""Helpers for comparing results and building small test inputs."""

import contextlib
import datetime
import itertools
import json
import math
import os
import uuid
from collections.abc import Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import replace
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from wardlake.catalog import all_jobs
from wardlake.operators.joins import ROWS_PER_TASK_SETTING
from wardlake.sources.records import SOURCE_SCHEMAS
from wardlake.sql_definitions import build_sql_statement
from wardlake.storage.lake import Lake
from wardlake.storage.table import Table


def get_fixture_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 4
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def run_jobs(
    spark: SparkSession, data_dir: str, names: Iterable[str], jobs: dict | None = None
) -> dict[str, Future]:
    """Run jobs concurrently to save time. Each future returns a job's rows or raises its error."""
    jobs = jobs or all_jobs()
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(
                lambda job: collect_rows(job(spark, data_dir)), jobs[name]
            )
            for name in names
        }


def run_sql(data_dir: str, statement: str) -> list[dict]:
    """Run a DuckDB statement against the source tables in `data_dir` and return its rows."""
    with duckdb.connect() as connection:
        for table in SOURCE_SCHEMAS:
            path = Path(data_dir) / f"{table}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{files}')"
            )
        result = connection.sql(statement)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def get_expected_rows(data_dir: str, job_name: str) -> list[dict]:
    """Compute a job's expected rows from its SQL definition."""
    return run_sql(data_dir, build_sql_statement(job_name))


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist(maps_as_pydicts="strict")


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame's rows as sorted tuples, nulls first."""
    rows = (tuple(row.values()) for row in collect_rows(df))
    return sorted(rows, key=lambda row: [(v is not None, v) for v in row])


def _sort_rows(rows: Iterable[dict]) -> list[dict]:
    def sort_key(row: dict) -> tuple:
        values = [row[name] for name in sorted(row)]
        exact_key = [
            repr(None if isinstance(value, float) else value) for value in values
        ]
        return exact_key, [
            f"{value:z.6g}" if isinstance(value, float) else "" for value in values
        ]

    return sorted(rows, key=sort_key)


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected and type(actual) is type(expected)


def assert_same_rows(actual: DataFrame | list[dict], expected: list[dict]) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""
    actual = collect_rows(actual) if isinstance(actual, DataFrame) else actual
    for actual_row, expected_row in zip(_sort_rows(actual), _sort_rows(expected)):
        assert (
            actual_row.keys() == expected_row.keys()
        ), f"{list(actual_row)} != {list(expected_row)}"
        assert all(
            _values_match(actual_row[name], expected_row[name]) for name in actual_row
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


@contextlib.contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def force_large_input_paths(spark: SparkSession) -> contextlib.AbstractContextManager:
    """Force large-input code paths: disable auto-broadcast and set a 10-row hot-key threshold."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        ROWS_PER_TASK_SETTING: "10",
    }
    return settings(spark, overrides)


def add_delivery(
    data_dir: Path, table: str, day: str, rows: list[dict], hour: int = 12
) -> None:
    """Append rows to a source table as one file, defaulting `received_at` to `hour` on `day`."""
    schema = pq.read_schema(f"{get_fixture_dir('sf0.001')}/{table}.parquet")
    received_at = datetime.datetime.fromisoformat(day).replace(hour=hour)
    rows_with_metadata = [
        {"source_file": f"{table}-{day}", "received_at": received_at} | row
        for row in rows
    ]
    add_file(data_dir, table, pa.Table.from_pylist(rows_with_metadata, schema))


def add_file(data_dir: Path, table: str, rows: pa.Table) -> None:
    table_dir = data_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(rows, table_dir / f"{uuid.uuid4().hex}.parquet")


def local_path(location: str) -> Path:
    return Path(location.removeprefix("file:"))


def get_file_mtimes(location: str) -> dict[Path, int]:
    """Return the modification time of every file under `location`, in nanoseconds."""
    return {
        p: p.stat().st_mtime_ns for p in local_path(location).rglob("*") if p.is_file()
    }


def read_json_documents(table: Table) -> list[dict]:
    """Read a table's JSON documents without Spark."""
    files = [
        file
        for directory in table.folders()
        for file in local_path(directory).glob("*.json")
    ]
    return [
        json.loads(line) for file in files for line in file.read_bytes().splitlines()
    ]


def with_injected_failure(lake: Lake, table: str, after: int = 0) -> Lake:
    """Return a copy of `lake` that aborts a run once `table` has been published `after` times."""
    attempts = itertools.count()
    return replace(
        lake, should_stop=lambda name: name == table and next(attempts) >= after
    )
