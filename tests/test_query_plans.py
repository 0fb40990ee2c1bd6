"""Tests for the query plan properties that determine performance on large inputs."""

import contextlib
import io
import re

import pytest
from pyspark.sql import DataFrame

from tests.support import force_large_input_paths, settings, get_fixture_dir
from wardlake.datasets import ALL_DATASETS, DIAGNOSES, LABS, MEDICATIONS, PATIENTS
from wardlake.functions.dates import received_on
from wardlake.operators.joins import join_lookup
from wardlake.plans.deliveries import route_landing_files
from wardlake.plans.incremental import current_orders, find_new_deliveries
from wardlake.plans.labs import quartiles_by_test
from wardlake.plans.unified import build_unified, read_patients_and_records
from wardlake.sources.records import get_ingest_dates, read_deduplicated
from wardlake.storage.scratch import materialize
from wardlake.storage.table import Table
from wardlake.streaming.sinks import append_unseen

# The JVM does not JIT-compile methods whose bytecode exceeds this size.
MAX_JIT_METHOD_BYTES = 8000


@pytest.fixture
def data_dir():
    return get_fixture_dir("sf0.001")


def plan_of(frame: DataFrame, mode: str = "simple") -> str:
    with contextlib.redirect_stdout(io.StringIO()) as output:
        frame.explain(mode)
    return output.getvalue()


def get_shuffle_keys(frame: DataFrame) -> list[set[str]]:
    shuffles = re.findall(r"Exchange hashpartitioning\((.*)", plan_of(frame))
    return [set(re.findall(r"(\w+)#\d+", keys)) for keys in shuffles]


def test_deduplication_does_not_shuffle_unused_columns(spark, data_dir):
    codes_df = read_deduplicated(spark, data_dir, DIAGNOSES, ["icd10_code"])
    assert get_shuffle_keys(codes_df) == [
        {"icd10_code", "fingerprint_a", "fingerprint_b"}
    ]


def test_rollup_joins_add_no_extra_shuffle(spark, data_dir):
    patients_df, records = read_patients_and_records(spark, data_dir)
    unified_df = build_unified(patients_df, records)
    assert get_shuffle_keys(unified_df).count({"patient_id"}) == len(records) + 1
    assert not re.search("Window|Cartesian|NestedLoop|Python", plan_of(unified_df))


def test_large_lookup_is_not_broadcast(spark):
    df = materialize(spark.range(100))
    assert "Broadcast" in plan_of(
        join_lookup(df, df.selectExpr("id", "1 AS one"), ["id"])
    )
    with force_large_input_paths(spark):
        assert "Broadcast" not in plan_of(
            join_lookup(df, df.selectExpr("id", "1 AS one"), ["id"])
        )


def test_large_group_quantiles_avoid_percentile_and_single_partition(spark, data_dir):
    with force_large_input_paths(spark):
        plan = plan_of(quartiles_by_test(read_deduplicated(spark, data_dir, LABS)))
    assert "percentile" not in plan and "SinglePartition" not in plan


def test_routing_prunes_content_column(spark, data_dir):
    assert "content" not in plan_of(route_landing_files(spark, data_dir), "formatted")


@pytest.mark.parametrize("dataset", ALL_DATASETS, ids=lambda dataset: dataset.name)
@pytest.mark.parametrize("columns", [[], ["patient_id"]])
def test_cleaning_codegen_stays_under_jit_limit(spark, data_dir, dataset, columns):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        code = plan_of(read_deduplicated(spark, data_dir, dataset, columns), "codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code)))
        < MAX_JIT_METHOD_BYTES
    )


@pytest.mark.parametrize(
    "dataset", [PATIENTS, MEDICATIONS], ids=lambda dataset: dataset.name
)
def test_upserts_push_down_delivery_date_filter(spark, lake, data_dir, dataset):
    df = read_deduplicated(spark, data_dir, dataset)
    pending_df, _ = find_new_deliveries(df, lake.table("log"), current_orders(lake))
    assert re.search(
        r"PushedFilters: .*LessThan\(received_at", plan_of(pending_df, "formatted")
    )


def test_date_filter_and_its_negation_are_pushed_down(spark, data_dir):
    date_filter = received_on(["2025-02-02", "2025-02-03", "2025-04-02"])
    df = read_deduplicated(
        spark, data_dir, LABS, ["patient_id", "received_at", "ingest_date"]
    )
    for predicate in (date_filter, ~date_filter):
        assert re.search(
            r"PushedFilters: .*2025-02-04", plan_of(df.filter(predicate), "formatted")
        )
    assert [str(day) for day in get_ingest_dates(df.filter(date_filter))] == [
        "2025-02-02",
        "2025-04-02",
    ]


def test_small_batch_does_not_shuffle_stored_keys(spark, lake, monkeypatch):
    def make_visits(count):
        return spark.range(count).selectExpr("id", "DATE '2025-01-01' AS month")

    table = lake.table("visits", ["month"])
    append_unseen(table, make_visits(100_000), "first", "month")
    monkeypatch.setattr(Table, "put", lambda _, df, batch: df)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        plan = plan_of(append_unseen(table, make_visits(5), "second", "month"))
    assert re.search("BroadcastHashJoin .* LeftSemi, BuildRight", plan)
