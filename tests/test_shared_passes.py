"""Tests that a run reuses computed counts instead of rescanning, and prunes unneeded partitions."""

from unittest.mock import Mock

import pytest

from tests.support import add_delivery, settings, collect_sorted_tuples
from tests.test_query_plans import plan_of
from wardlake.datasets import LABS
from wardlake.operators import quantiles
from wardlake.plans import analytics, charts, consumption
from wardlake.plans.refinement import with_partition_column
from wardlake.plans.stages import PipelineRun
from wardlake.sources.records import read_with_duplicate_counts
from wardlake.storage.lake import Lake
from wardlake.storage.table import Table

NO_AUTO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture(scope="module")
def watched(spark, tmp_path_factory):
    """Run an instrumented pipeline.

    Return the lake, the number of quantile materializations during cleaning, and the DataFrames
    written by later stages, keyed by table path.
    """
    landing_dir = tmp_path_factory.mktemp("landing")
    written_dfs = {}
    original_replace = Table.replace
    csv_rows = "".join(f"P{n},crp,{n or ''}\n" for n in range(13))
    (landing_dir / "labs.csv").write_text(f"patient,test_name,test_value\n{csv_rows}")
    (landing_dir / "medications.csv").write_text(
        "patient,status\nP1,active\nP1,active\n,stopped\n"
    )
    run = PipelineRun(
        Lake.at(spark, str(tmp_path_factory.mktemp("lake"))), str(landing_dir)
    )

    def spy_replace(table, frame, **kwargs):
        written_dfs[table.path.removeprefix(f"{run.lake.root}/")] = frame
        return original_replace(table, frame, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(quantiles, "materialize", Mock(wraps=quantiles.materialize))
        run.execute(last="ingestion")
        with settings(spark, NO_AUTO_BROADCAST):
            run.execute("cleaning", "cleaning")
        materialize_count = quantiles.materialize.call_count
        patch.setattr(Table, "replace", spy_replace)
        run.execute("transformation", "analytics")
    return run.lake, materialize_count, written_dfs


def test_totals_require_no_extra_scans(spark, watched):
    *_, written_dfs = watched
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        log_plan = plan_of(written_dfs["logs/transformation"])
        report_plan = plan_of(written_dfs["reports/medications"])
    assert "/logs/cleaning/" in log_plan and "/refined/" not in log_plan
    assert report_plan.count("/consumption/medications/") == 1


@pytest.mark.parametrize("kept", ["true", "false"])
def test_small_group_quantiles_match_default_path(spark, kept):
    rows = [("a", n * 37 % 11 / 3) for n in range(20)]
    rows += [(None, 1.0), (None, 2.0), (None, None), ("no value", None), ("one", -0.0)]
    df = spark.createDataFrame(rows, "g string, v double").filter(kept)
    probabilities = {**quantiles.QUARTILES, "min": 0.0, "max": 1.0}
    with settings(spark, NO_AUTO_BROADCAST):
        small_groups_df = quantiles.exact_quantiles(
            df, "v", ["g"], probabilities, small_groups=True
        )
        assert collect_sorted_tuples(small_groups_df) == collect_sorted_tuples(
            quantiles.exact_quantiles(df, "v", ["g"], probabilities)
        )


def test_tracked_labs_are_read_with_partition_pruning(spark, lake, tmp_path):
    tracked_tests = ["HbA1c", "Serum Creatinine/24h", "hba1c " + "x" * 300]
    lab_results = [
        {"test_name": name, "test_value": 8.0, "collection_date": "2025-01-05"}
        for name in [*tracked_tests, "crp", None]
    ]
    add_delivery(tmp_path, "lab_results", "2025-02-02", lab_results)
    counted_df = with_partition_column(
        read_with_duplicate_counts(spark, tmp_path, LABS), LABS
    )
    all_labs_df = consumption.publish_records(lake, {LABS: counted_df})[LABS]
    tracked_df = consumption.read_tracked_labs(lake)
    assert "PartitionFilters: [isnotnull(test_partition" in plan_of(
        tracked_df, "formatted"
    )
    assert [
        name for (name,) in collect_sorted_tuples(tracked_df.select("test_name"))
    ] == sorted(tracked_tests)
    assert collect_sorted_tuples(
        charts.lab_histograms(tracked_df)
    ) == collect_sorted_tuples(charts.lab_histograms(all_labs_df))
    summary = collect_sorted_tuples(analytics.summarize_labs(all_labs_df))
    assert (
        collect_sorted_tuples(analytics.summarize_labs(all_labs_df, tracked_df))
        == summary
    )
