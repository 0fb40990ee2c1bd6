"""Streaming jobs that maintain lab result tables, handling late and duplicate records."""

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.datasets import LABS
from wardlake.operators.cleaning import clean_values
from wardlake.operators.repeats import select_with_fingerprint
from wardlake.operators.schema import union_by_name
from wardlake.plans.anomalies import VISIT_KEY
from wardlake.plans.refinement import with_full_partition, with_partition_column
from wardlake.storage.keyed import KeyedTable
from wardlake.storage.lake import Lake
from wardlake.streaming.sinks import append_unseen, run_available_now
from wardlake.streaming.sources import stream_table

_DAILY_TOTAL_KEYS = ("test_name", "collection_date")


def stream_labs(lake: Lake, data_dir: str) -> DataFrame:
    """Return a stream of cleaned lab results, without deduplication."""
    return clean_values(stream_table(lake, data_dir, "lab_results"))


def update_daily_totals(totals: KeyedTable, labs_df: DataFrame, batch: str) -> None:
    """Merge new results into the count, sum, mean, min and max per test and collection date."""
    if batch in totals.applied_batches():
        return
    partials_df = labs_df.selectExpr(
        *_DAILY_TOTAL_KEYS,
        "1L AS value_count",
        "test_value AS value_sum",
        "test_value AS min_value",
        "test_value AS max_value",
    )
    if totals.table.exists():
        partials_df = union_by_name(
            [
                partials_df,
                totals.read(matching=labs_df.select(*_DAILY_TOTAL_KEYS).distinct()),
            ]
        )
    updated_df = partials_df.groupBy(*_DAILY_TOTAL_KEYS).agg(
        F.expr("sum(value_count) AS value_count"),
        F.expr("sum(value_sum) AS value_sum"),
        F.expr("sum(value_sum) / sum(value_count) AS mean_value"),
        F.expr("min(min_value) AS min_value"),
        F.expr("max(max_value) AS max_value"),
    )
    totals.upsert(updated_df, batch)


def stream_lab_ingest(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Append cleaned, deduplicated lab results; return counts per test/ingest date partition."""
    lake = Lake.at(spark, lake_dir)
    table = lake.table("refined/labs_streamed", LABS.layout)
    labs_df = with_partition_column(stream_labs(lake, data_dir), LABS).withColumn(
        "dataset", F.lit(LABS.name)
    )
    run_available_now(
        lake,
        "lab_ingest",
        labs_df,
        functools.partial(append_unseen, table, day="ingest_date"),
    )
    return (
        with_full_partition(table.read())
        .groupBy(*LABS.layout)
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("count(test_value) AS value_count"),
            F.expr("count(collection_date) AS dated_count"),
        )
    )


def stream_visit_dedup(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Deduplicate results by patient, test and date, even if a duplicate arrives months later."""
    lake = Lake.at(spark, lake_dir)
    table = lake.table("refined/lab_visits", ["collection_month"])
    labs_df = (
        stream_labs(lake, data_dir)
        .select(*VISIT_KEY, "lab_result_id", "test_value")
        .withColumn("collection_month", F.trunc("collection_date", "month"))
    )
    sink = functools.partial(
        append_unseen, table, day="collection_month", keys=VISIT_KEY
    )
    run_available_now(lake, "lab_visits", labs_df, sink)
    return table.read().drop("collection_month")


def stream_daily_lab_stats(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Maintain statistics per test and collection date, including late-arriving results."""
    lake = Lake.at(spark, lake_dir)
    processed_table = lake.table("refined/labs_in_daily_statistics", ["ingest_date"])
    totals = KeyedTable(
        lake.table("consumption/daily_lab_statistics"), _DAILY_TOTAL_KEYS
    )

    def process_batch(batch_df: DataFrame, batch: str) -> None:
        new_labs_df = append_unseen(
            processed_table, batch_df.dropna(), batch, "ingest_date"
        )
        update_daily_totals(totals, new_labs_df, batch)

    labs_df = select_with_fingerprint(
        stream_labs(lake, data_dir), [*_DAILY_TOTAL_KEYS, "test_value", "ingest_date"]
    )
    run_available_now(lake, "daily_lab_statistics", labs_df, process_batch)
    return totals.read().drop("value_sum")


def stream_latest_lab_upsert(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Upsert the latest value per patient and test. Corrections replace it; older results don't."""
    lake = Lake.at(spark, lake_dir)
    keys = ("patient_id", "test_name")
    latest_table = KeyedTable(lake.table("consumption/latest_lab_values"), keys)
    sort_key = F.struct("collection_date", "received_at", "lab_result_id", "test_value")
    updates_df = (
        stream_labs(lake, data_dir)
        .dropna(subset=[*keys, "test_value", "collection_date"])
        .groupBy(*keys)
        .agg(F.max(sort_key).alias("latest"))
        .select(
            *keys, "latest.collection_date", "latest.lab_result_id", "latest.test_value"
        )
    )
    run_available_now(
        lake, "latest_lab_values", updates_df, latest_table.upsert, "update"
    )
    return latest_table.read()


JOBS = (
    stream_lab_ingest,
    stream_visit_dedup,
    stream_daily_lab_stats,
    stream_latest_lab_upsert,
)
