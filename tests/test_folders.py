"""Test that source rows are deduplicated and grouped by output partition in a single shuffle."""

import math
from collections import Counter

import pytest

from tests.support import (
    assert_same_rows,
    add_delivery,
    collect_rows,
    settings,
    collect_sorted_tuples,
)
from tests.test_query_plans import plan_of
from wardlake.datasets import LABS, RECORD_DATASETS
from wardlake.operators.folders import estimate_task_count
from wardlake.operators.joins import ROWS_PER_TASK_SETTING
from wardlake.operators.repeats import deduplicate_with_counts
from wardlake.plans import consumption
from wardlake.plans.refinement import with_partition_column
from wardlake.sources.records import SOURCE_TABLES, read_standardized


@pytest.fixture
def only_counts_are_small(spark):
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "10k",
        ROWS_PER_TASK_SETTING: "1000",
    }
    with settings(spark, overrides):
        yield


@pytest.fixture
def labs(spark, tmp_path):
    """Return lab results skewed to one patient and test, with duplicates, nulls and a reused ID."""
    skewed_rows = [
        {
            "lab_result_id": f"L{n}",
            "patient_ref": "P1",
            "test_name": "crp" if n % 10 else "alt",
        }
        for n in range(11_000)
    ]
    edge_case_rows = [
        {},
        {"received_at": None, "source_file": None},
        {"lab_result_id": "L1", "patient_ref": "P1", "test_name": "CRP"},
        {"lab_result_id": " L1", "patient_ref": "P1", "test_name": "crp "},
        *(
            {"lab_result_id": "Z", "test_value": value}
            for value in (-0.0, 0.0, math.nan, None)
        ),
    ]
    add_delivery(tmp_path, "lab_results", "2025-02-02", skewed_rows + edge_case_rows)
    add_delivery(
        tmp_path, "lab_results", "2025-02-02", skewed_rows[:500] + edge_case_rows
    )
    add_delivery(tmp_path, "lab_results", "2025-03-02", edge_case_rows)
    return read_standardized(spark, tmp_path, LABS)


def count_labs_by_partition(labs):
    return consumption.deduplicate_by_partition(
        labs, LABS, consumption.measure_partitions(labs, LABS)
    )


def test_published_rows_are_shuffled_once(
    lake, labs, tmp_path, only_counts_are_small, monkeypatch
):
    for dataset in RECORD_DATASETS:
        add_delivery(tmp_path, SOURCE_TABLES[dataset][0], "2025-02-02", [])
    plans = []
    original_publish = consumption.publish_records

    def capture_plans_and_publish(lake, records):
        plans.extend(map(plan_of, records.values()))
        return original_publish(lake, records)

    monkeypatch.setattr(consumption, "publish_records", capture_plans_and_publish)
    consumption.publish_delivered_records(lake, tmp_path)
    assert [plan.count("- Exchange ") for plan in plans] == [1] * len(RECORD_DATASETS)
    input_count = labs.count()
    distinct_count = labs.distinct().count()
    log_rows = collect_sorted_tuples(lake.log("transformation").read())
    assert log_rows == [
        ("labs", input_count, input_count - distinct_count, distinct_count)
    ]


@pytest.mark.parametrize("small_up_to", ["10m", "10k", "-1"])
def test_duplicate_counts_match_group_by(
    spark, labs, only_counts_are_small, small_up_to
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": small_up_to}):
        rows = collect_rows(count_labs_by_partition(labs))
        assert count_labs_by_partition(labs.filter("test_name = 'absent'")).isEmpty()
    assert_same_rows(
        rows, collect_rows(with_partition_column(deduplicate_with_counts(labs), LABS))
    )
    assert {str(row["test_value"]) for row in rows} == {"0.0", "None"}


def test_splits_large_partitions_evenly_and_keeps_small_ones_intact(
    labs, only_counts_are_small
):
    assignments = collect_sorted_tuples(
        count_labs_by_partition(labs).selectExpr("spark_partition_id()", *LABS.layout)
    )
    rows_per_task = Counter(task for task, *_ in assignments)
    output_partitions = {
        tuple(partition_values) for _, *partition_values in assignments
    }
    assert len(rows_per_task) == 12 and max(rows_per_task.values()) < 1100
    assert len(set(assignments)) < len(output_partitions) + len(rows_per_task)


def test_heavily_duplicated_rows_are_pre_aggregated(
    spark, labs, tmp_path, only_counts_are_small
):
    add_delivery(tmp_path, "lab_results", "2025-04-02", [{}] * 20_000)
    skewed_df = read_standardized(spark, tmp_path, LABS)
    assert estimate_task_count(consumption.measure_partitions(skewed_df, LABS)) is None
    assert (
        max(row["copies"] for row in collect_rows(count_labs_by_partition(skewed_df)))
        == 20_000
    )
