"""The consumption zone: cleaned records in the form that analysts query."""

import datetime
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.datasets import LABS, LINEAGE_COLUMNS, NOTES, RECORD_DATASETS, Dataset
from wardlake.functions.clinical import TRACKED_TESTS
from wardlake.functions.naming import partition_may_contain
from wardlake.functions.text import fill_unknown, parse_flag
from wardlake.operators.folders import (
    count_rows,
    estimate_task_count,
    compute_partition_sizes,
    with_task_id,
)
from wardlake.operators.frequencies import ALL
from wardlake.operators.repeats import deduplicate_with_counts
from wardlake.operators.schema import union_by_name
from wardlake.plans.labs import mark_outliers, quartiles_by_test
from wardlake.plans.note_service import with_standard_category
from wardlake.plans.refinement import with_partition_column
from wardlake.session import map_concurrently
from wardlake.sources.records import (
    Columns,
    Records,
    read_deduplicated,
    read_standardized,
    union_datasets,
)
from wardlake.storage.lake import Lake
from wardlake.storage.scratch import (
    TASK_COLUMN,
    repartition_for_write,
    is_broadcastable,
)

# The Y/N columns that are cast to boolean.
FLAG_COLUMNS = ("is_primary", "is_addendum")


def cast_flags_to_boolean(df: DataFrame) -> DataFrame:
    """Cast any Y/N flag columns present in `df` to boolean."""
    flags = {name: parse_flag(name) for name in FLAG_COLUMNS if name in df.columns}
    return df.withColumns(flags) if flags else df


def read_for_consumption(
    spark: SparkSession,
    data_dir: str,
    dataset: Dataset,
    columns: Columns = (),
    optional: bool = False,
) -> DataFrame:
    """Return `read_deduplicated` output with consumption zone types, without publishing it."""
    return cast_flags_to_boolean(
        read_deduplicated(spark, data_dir, dataset, columns, optional)
    )


def publish_records(
    lake: Lake, counted: Records, days: Sequence[datetime.date] | None = None
) -> Records:
    """Publish cleaned datasets with booleans and standard note categories; return them as stored.

    The write does not shuffle, so the input should already be clustered by each dataset's partition
    columns, as in the refined zone. If `days` is given, only those ingest dates are overwritten.
    """

    def publish_dataset(dataset: Dataset) -> DataFrame:
        df = cast_flags_to_boolean(counted[dataset])
        if dataset is NOTES:
            df = with_standard_category(lake, df)
        return lake.consumption(dataset).replace_dates(df, days)

    return map_concurrently(lake.spark, counted, publish_dataset)


def published_records(lake: Lake, dataset: Dataset) -> DataFrame:
    """Read a dataset's standard and lineage columns from the consumption zone."""
    derived_columns = ["standard_category"] if dataset is NOTES else []
    return (
        lake.consumption(dataset)
        .read()
        .select(*dataset.columns, *derived_columns, *LINEAGE_COLUMNS)
    )


def read_tracked_labs(lake: Lake) -> DataFrame:
    """Read published lab results, pruning partitions that cannot contain tracked tests."""
    labs = lake.consumption(LABS).read()
    return labs.filter(partition_may_contain("test_partition", TRACKED_TESTS)).select(
        *LABS.columns
    )


def publish_lab_quartiles(lake: Lake) -> None:
    """Precompute quartiles of the published lab values so downstream jobs can skip the sort."""
    lake.lab_quartiles.replace(quartiles_by_test(published_records(lake, LABS)))


def read_records_with_outlier_flags(lake: Lake, datasets: Iterable[Dataset]) -> Records:
    """Read the published records, flagging lab outliers using the stored quartiles."""
    records = map_concurrently(
        lake.spark, datasets, lambda dataset: published_records(lake, dataset)
    )
    return records | {
        LABS: mark_outliers(records[LABS], quartiles=lake.lab_quartiles.read())
    }


def publish_delivered_records(lake: Lake, data_dir: str) -> Records:
    """Clean and publish the record tables in `data_dir`, and return them as stored."""
    records = {
        dataset: read_standardized(lake.spark, data_dir, dataset)
        for dataset in RECORD_DATASETS
    }
    sizes = map_concurrently(
        lake.spark, records, lambda d: measure_partitions(records[d], d)
    )
    deduplicated = map_concurrently(
        lake.spark, records, lambda d: deduplicate_by_partition(records[d], d, sizes[d])
    )
    stored = publish_records(lake, deduplicated)
    log_publication(
        lake, {d: sizes[d].selectExpr("folder_rows AS copies") for d in sizes}, stored
    )
    return stored


def measure_partitions(df: DataFrame, dataset: Dataset) -> DataFrame:
    """Compute a dataset's partition sizes. Partition values are derived only after aggregation."""
    group_columns = [
        "test_name" if name == "test_partition" else name for name in dataset.layout
    ]
    counts = count_rows(df, group_columns, identity=[dataset.record_id, "patient_id"])
    return compute_partition_sizes(
        with_partition_column(counts, dataset), dataset.layout
    )


def deduplicate_by_partition(
    standardized_df: DataFrame, dataset: Dataset, sizes: DataFrame
) -> DataFrame:
    """Deduplicate rows, count their `copies`, and repartition for writing using partition `sizes`.

    Duplicates share a partition, so one shuffle usually covers both deduplication and the write.
    """
    df = with_partition_column(standardized_df, dataset)
    partition_columns = dataset.layout
    if is_broadcastable(df):
        return deduplicate_with_counts(
            repartition_for_write(df, partition_columns), partition_columns
        )
    if num_tasks := estimate_task_count(sizes):
        repartitioned_df = repartition_for_write(
            with_task_id(df, partition_columns, sizes, num_tasks),
            partition_columns,
            num_tasks,
        )
        return deduplicate_with_counts(repartitioned_df, partition_columns).drop(
            TASK_COLUMN
        )
    return repartition_for_write(deduplicate_with_counts(df), partition_columns)


def log_publication(lake: Lake, sources: Records, stored: Records) -> None:
    """Log each dataset's source and published row counts for reconciliation.

    In both inputs, `copies` is the number of source rows that a row represents. No rows were lost
    if `repeats` and `rows_after`, both computed from the stored data, sum to `rows_before`. The
    same pass refreshes the lake's `record_totals`.
    """
    source_counts = union_datasets(sources, "copies").withColumnRenamed(
        "copies", "rows_before"
    )
    published_df = union_datasets(stored, "copies", "received_at")
    record_totals = published_df.groupBy("dataset").agg(
        F.expr("count(*) AS row_count"),
        F.expr("sum(copies - 1) AS repeats"),
        F.expr("max(received_at) AS received_at"),
    )
    target_counts = lake.record_totals.replace(record_totals).withColumnRenamed(
        "row_count", "rows_after"
    )
    metric_columns = ("rows_before", "repeats", "rows_after")
    sum_exprs = (
        F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in metric_columns
    )
    lake.log("transformation").replace(
        union_by_name([source_counts, target_counts]).groupBy("dataset").agg(*sum_exprs)
    )


def publish_consumption_zone(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Publish the five record datasets, and count the published rows by ingest date and segment.

    The segment is the test name for labs and the standard category for notes.
    """
    published_df = union_datasets(
        publish_delivered_records(Lake.at(spark, lake_dir), data_dir), "*"
    )
    lab_segment = F.when(
        published_df["dataset"] == LABS.name, fill_unknown("test_name")
    )
    segmented_df = published_df.withColumns(
        {
            "segment": F.coalesce(lab_segment, "standard_category", F.lit(ALL)),
            "flag": F.coalesce(*FLAG_COLUMNS),
        }
    )
    return segmented_df.groupBy("dataset", "ingest_date", "segment").agg(
        F.expr("count(*) AS row_count"),
        F.expr("count_if(flag) AS true_count"),
        F.expr("count_if(NOT flag) AS false_count"),
    )


JOBS = (publish_consumption_zone,)
