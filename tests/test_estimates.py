"""Test that approximate aggregates and samples stay within their documented error bounds."""

import bisect
import statistics
from collections import Counter, defaultdict

import pytest

from tests.support import (
    get_expected_rows,
    add_delivery,
    collect_rows,
    get_fixture_dir,
    collect_sorted_tuples,
)
from wardlake.datasets import LABS
from wardlake.operators.quantiles import QUARTILES
from wardlake.plans import charts, estimates
from wardlake.sources.records import read_standardized


@pytest.fixture(params=["awkward", "supplied", "empty"])
def data_dir(request, awkward_dir, empty_dir):
    data_dirs = {
        "awkward": awkward_dir,
        "supplied": get_fixture_dir("sf0.1"),
        "empty": empty_dir,
    }
    return data_dirs[request.param]


def approx_count(ids):
    distinct_count = len(set(ids) - {None})
    return pytest.approx(distinct_count, rel=0.05, abs=2 if distinct_count else 0)


def test_approx_quartiles_are_within_rank_error_bounds(spark, data_dir):
    values_by_test = defaultdict(list)
    for row in get_expected_rows(data_dir, "cleaned_labs"):
        if None not in (row["test_name"], row["test_value"]):
            values_by_test[row["test_name"]].append(row["test_value"])
    actual = collect_rows(estimates.approx_lab_quartiles(spark, data_dir))
    assert sorted(row["test_name"] for row in actual) == sorted(values_by_test)
    for row in actual:
        values = sorted(values_by_test[row["test_name"]])
        assert row["value_count"] == len(values)
        for name, p in QUARTILES.items():
            assert (
                bisect.bisect_left(values, row[name]) <= (p + 0.005) * len(values) + 1
            )
            assert (
                bisect.bisect_right(values, row[name]) >= (p - 0.005) * len(values) - 1
            )
        iqr_margin = 1.5 * (row["q3"] - row["q1"]) + 1e-9
        assert row["outlier_count"] == sum(
            not row["q1"] - iqr_margin <= value <= row["q3"] + iqr_margin
            for value in values
        )


def test_approx_patient_counts_by_chapter_include_subtotals(spark, data_dir):
    patients_by_group = defaultdict(list)
    for row in get_expected_rows(data_dir, "chaptered_diagnoses"):
        chapter = row["chapter"]
        for group_key in [
            (chapter, row["severity"] or "unknown"),
            (chapter, None),
            (None, None),
        ]:
            patients_by_group[group_key].append(row["patient_id"])
    actual = collect_sorted_tuples(estimates.approx_chapter_patients(spark, data_dir))
    assert len(actual) == len(patients_by_group)
    assert {row[:2]: row[2:] for row in actual} == {
        group_key: (len(ids), approx_count(ids))
        for group_key, ids in patients_by_group.items()
    }


def test_approx_patient_growth_is_within_error_bounds(spark, data_dir):
    ids_by_batch = defaultdict(set)
    cumulative_ids = defaultdict(set)
    expected = []
    for row in get_expected_rows(data_dir, "cleaned_records"):
        if row["patient_id"]:
            ids_by_batch[row["dataset"], row["ingest_date"]].add(row["patient_id"])
    for (dataset, day), ids in sorted(ids_by_batch.items()):
        cumulative_ids[dataset] |= ids
        expected.append(
            (dataset, day, approx_count(ids), approx_count(cumulative_ids[dataset]))
        )
    assert (
        collect_sorted_tuples(estimates.approx_patient_growth(spark, data_dir))
        == expected
    )


def test_patient_growth_requires_only_stored_sketches(spark, lake, tmp_path):
    for day, ids in [("2025-02-02", "aab"), ("2025-03-02", "bc"), ("2025-03-02", "bc")]:
        add_delivery(
            tmp_path / day,
            "lab_results",
            day,
            [{"patient_ref": patient_id} for patient_id in ids],
        )
        estimates.store_patient_sketches(
            lake, {LABS: read_standardized(spark, tmp_path / day, LABS)}
        )
    growth_df = estimates.estimate_patient_growth(
        estimates.patient_sketches(lake).read()
    )
    assert [row[2:] for row in collect_sorted_tuples(growth_df)] == [(2, 2), (2, 3)]


def test_scatter_sample_is_representative_of_each_class(spark, data_dir):
    population = get_expected_rows(data_dir, "chart_variant_scatter")
    sample = collect_rows(charts.sample_variant_scatter(spark, data_dir))
    columns = ("significance_class", "variant_id", "allele_frequency", "read_depth")
    sample_counts, population_counts = (
        Counter(tuple(map(r.get, columns)) for r in rows)
        for rows in (sample, population)
    )
    assert sample_counts <= population_counts
    for class_name in {row["significance_class"] for row in population}:
        class_sample = [
            row for row in sample if row["significance_class"] == class_name
        ]
        class_rows = [
            row for row in population if row["significance_class"] == class_name
        ]
        assert [row["class_size"] for row in class_sample] == [len(class_rows)] * min(
            len(class_rows), 1000
        )
        for measure in ("allele_frequency", "read_depth"):
            median = statistics.median(row[measure] for row in class_rows)
            cdf_at_median = [
                statistics.mean(r[measure] <= median for r in rows)
                for rows in (class_sample, class_rows)
            ]
            assert cdf_at_median[0] == pytest.approx(cdf_at_median[1], abs=0.08)
