"""Incremental upserts that keep tables current without a full rebuild.

A delivery is identified by `source_file` and `received_at`. Each run first logs the new deliveries
under one batch name per ingest date, then commits each batch name together with its changes. The
next run therefore applies only what is missing, whether after an interruption, for a late-arriving
date, or for a second file on the same day.
"""

import datetime

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from wardlake.datasets import MEDICATIONS, PATIENTS
from wardlake.functions.dates import on_dates, received_on, utc_to_micros
from wardlake.functions.ranking import completeness_rank
from wardlake.operators.joins import semi_join, anti_join
from wardlake.operators.schema import union_by_name
from wardlake.plans.patients import select_most_complete_registrations
from wardlake.sources.records import get_ingest_dates, read_deduplicated
from wardlake.storage.keyed import KeyedTable
from wardlake.storage.lake import Lake
from wardlake.storage.scratch import repartition_for_write, materialize
from wardlake.storage.table import Table

DELIVERY_KEY = ["source_file", "received_at"]

Batches = dict[datetime.date, str]


def current_orders(lake: Lake) -> KeyedTable:
    """Return the table holding the latest state of every medication order."""
    return KeyedTable(lake.table("refined/medication_orders"), ("medication_id",))


def patient_register(lake: Lake) -> KeyedTable:
    """Return the table of each person's `best` registration, with the best per batch in `history`."""
    return KeyedTable(lake.table("refined/patient_register"), ("person_key",))


def find_new_deliveries(
    df: DataFrame, progress_log: Table, target: KeyedTable
) -> tuple[DataFrame, Batches]:
    """Log deliveries not yet applied to `target`, and return their rows and a batch name per date.

    Only the two lineage columns are read for previously applied rows.
    """
    new_deliveries = df.select(*DELIVERY_KEY, "ingest_date").distinct()
    if log_version := progress_log.commit().version:
        applied = progress_log.read().filter(
            F.col("batch").isin(target.applied_batches())
        )
        new_deliveries = new_deliveries.join(applied, DELIVERY_KEY, "left_anti")
    new_deliveries = materialize(
        new_deliveries.withColumn(
            "batch", F.expr(f"concat(ingest_date, '/{log_version + 1}')")
        )
    )
    if ingest_dates := get_ingest_dates(new_deliveries):
        progress_log.put(new_deliveries)
    pending = semi_join(
        df.filter(received_on(ingest_dates)), new_deliveries.select(*DELIVERY_KEY)
    )
    return pending, {day: f"{day}/{log_version + 1}" for day in ingest_dates}


def upsert_medications(lake: Lake, medications: DataFrame) -> None:
    """Upsert cleaned medication rows into `current_orders`, one ingest date at a time.

    Rows without an order id cannot be merged and go to the table `medications_without_id`.
    """
    orders = current_orders(lake)
    missing_id_table = lake.table("refined/medications_without_id")
    pending, batches = find_new_deliveries(
        medications, lake.table("progress/medications"), orders
    )
    if not orders.table.exists():
        missing_id_table.replace(pending.limit(0))
        orders.table.replace(
            _order_states(pending.limit(0), pending.limit(0)).drop("step")
        )
    if not batches:
        return
    pending = materialize(pending)
    stored_deliveries = missing_id_table.read().select(*DELIVERY_KEY).distinct()
    missing_id_table.put(
        anti_join(pending.filter("medication_id IS NULL"), stored_deliveries)
    )
    incoming = pending.filter("medication_id IS NOT NULL")
    existing = orders.read(matching=incoming.select("medication_id").distinct())
    _upsert_in_steps(orders, _order_states(incoming, existing), batches)


def upsert_registrations(lake: Lake, registrations: DataFrame) -> None:
    """Upsert cleaned registrations into `patient_register`, one ingest date at a time."""
    register = patient_register(lake)
    pending, batches = find_new_deliveries(
        registrations, lake.table("progress/registrations"), register
    )
    incoming = select_most_complete_registrations(pending, ["ingest_date"]).selectExpr(
        "person_key",
        "best",
        "merged_rows",
        "array(STRUCT(ingest_date, merged_rows AS rows_in, best)) AS history",
        "ingest_date AS step",
    )
    if not register.table.exists():
        register.table.replace(incoming.limit(0).drop("step"))
    if not batches:
        return
    incoming = materialize(incoming)
    cumulative_window = _cumulative_step_window("person_key")
    cumulative_columns = {
        "best": F.min("best").over(cumulative_window),
        "merged_rows": F.sum("merged_rows").over(cumulative_window),
        "history": F.flatten(F.collect_list("history").over(cumulative_window)),
    }
    states = union_by_name([incoming, register.read(matching=incoming)]).withColumns(
        cumulative_columns
    )
    _upsert_in_steps(register, states, batches)


def _cumulative_step_window(key: str) -> WindowSpec:
    """Return a window over a key's existing row (null `step`), then at most one per ingest date."""
    return Window.partitionBy(key).orderBy(F.asc_nulls_first("step"))


def _order_states(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Compute each order's latest state and cumulative `versions` count as of each `step`."""
    columns = [name for name in MEDICATIONS.columns if name != "medication_id"]
    newest_first = -utc_to_micros("received_at")
    cumulative_window = _cumulative_step_window("medication_id")
    rank = F.struct(
        newest_first, completeness_rank(columns).alias("state"), "received_at"
    )
    return (
        union_by_name(
            [
                incoming.selectExpr("*", "1L AS versions", "ingest_date AS step"),
                existing,
            ]
        )
        .groupBy("medication_id", "step")
        .agg(F.min(rank).alias("best"), F.expr("sum(versions) AS versions"))
        .withColumn("best", F.min("best").over(cumulative_window))
        .withColumn("versions", F.sum("versions").over(cumulative_window))
        .selectExpr(
            "medication_id",
            *(f"best.state.{name}" for name in columns),
            "best.received_at",
            "DATE(best.received_at) AS ingest_date",
            "versions",
            "step",
        )
    )


def _upsert_in_steps(target: KeyedTable, states: DataFrame, batches: Batches) -> None:
    """Materialize the changed rows for all dates at once, then upsert one batch per date."""
    states = materialize(
        repartition_for_write(states.filter("step IS NOT NULL"), ["step"]), ["step"]
    )
    for day, batch in batches.items():
        target.upsert(states.filter(on_dates([day], "step")).drop("step"), batch)


def upsert_medication_orders(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Upsert new medication deliveries, and return the current state of each order."""
    lake = Lake.at(spark, lake_dir)
    upsert_medications(lake, read_deduplicated(spark, data_dir, MEDICATIONS))
    return current_orders(lake).read().drop("received_at")


def incremental_patient_merge(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Upsert new registrations into the patient register, and return change counts per ingest date."""
    lake = Lake.at(spark, lake_dir)
    upsert_registrations(lake, read_deduplicated(spark, data_dir, PATIENTS))
    person_window = Window.partitionBy("person_key").orderBy("ingest_date")
    preceding_window = person_window.rowsBetween(Window.unboundedPreceding, -1)
    daily_counts = (
        patient_register(lake)
        .read()
        .selectExpr("person_key", "inline(history)")
        .groupBy("person_key", "ingest_date")
        .agg(F.expr("sum(rows_in) AS rows_in"), F.expr("min(best) AS best"))
        .withColumn("before", F.min("best").over(preceding_window))
        .groupBy("ingest_date")
        .agg(
            F.expr("sum(rows_in) AS rows_in"),
            F.expr("count_if(before IS NULL) AS inserted"),
            F.expr("count_if(best < before) AS replaced"),
        )
    )
    # An unpartitioned window is safe here because there is only one row per ingest date.
    cumulative_window = Window.orderBy("ingest_date")
    return daily_counts.withColumn(
        "total_patients", F.sum("inserted").over(cumulative_window)
    )


JOBS = (upsert_medication_orders, incremental_patient_merge)
