"""Tests that every job with a SQL definition returns the same rows as that definition."""

import pytest

from tests.support import (
    force_large_input_paths,
    assert_same_rows,
    get_expected_rows,
    run_jobs,
)
from wardlake.catalog import all_jobs
from wardlake.sql_definitions import list_sql_definitions

SQL_DEFINED_JOBS = sorted(set(list_sql_definitions()) & set(all_jobs()))

# Together, these jobs cover every operator that has a separate code path for large inputs.
SIZE_DEPENDENT_JOBS = [
    "anomaly_detection",
    "chart_lab_histograms",
    "data_quality_report",
    "fuzzy_patient_matches",
    "high_risk_patients",
    "late_arrival_audit",
    "note_category_lookup",
    "orphan_ids_by_dataset",
    "patient_360_per_ingest_date",
    "recover_merged_orphans",
    "refine_labs",
    "stream_extreme_lab_alerts",
    "variant_hotspots",
]


@pytest.fixture(scope="module")
def on_awkward_tables(spark, awkward_dir):
    return run_jobs(spark, awkward_dir, SQL_DEFINED_JOBS)


@pytest.fixture(scope="module")
def on_empty_tables(spark, empty_dir):
    return run_jobs(spark, empty_dir, SQL_DEFINED_JOBS)


@pytest.fixture(scope="module")
def on_large_paths(spark, awkward_dir):
    with force_large_input_paths(spark):
        return run_jobs(spark, awkward_dir, SIZE_DEPENDENT_JOBS)


@pytest.mark.parametrize("name", SQL_DEFINED_JOBS)
def test_matches_sql_on_edge_case_tables(name, on_awkward_tables, awkward_dir):
    expected = get_expected_rows(awkward_dir, name)
    assert expected
    assert_same_rows(on_awkward_tables[name].result(), expected)


@pytest.mark.parametrize("name", SQL_DEFINED_JOBS)
def test_matches_sql_on_empty_tables(name, on_empty_tables, empty_dir):
    assert_same_rows(on_empty_tables[name].result(), get_expected_rows(empty_dir, name))


@pytest.mark.parametrize("name", SIZE_DEPENDENT_JOBS)
def test_matches_sql_on_large_input_paths(name, on_large_paths, awkward_dir):
    assert_same_rows(
        on_large_paths[name].result(), get_expected_rows(awkward_dir, name)
    )
