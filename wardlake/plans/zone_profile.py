"""Data quality profile of the consumption zone tables: row, null and duplicate counts."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.datasets import RECORD_DATASETS
from wardlake.operators.repeats import select_with_fingerprint, deduplicate_with_counts
from wardlake.operators.schema import null_pattern, columns_to_map, union_by_name
from wardlake.plans.analytics import ANALYTICS_TABLES
from wardlake.plans.consumption import published_records
from wardlake.session import map_concurrently
from wardlake.storage.lake import Lake
from wardlake.storage.table import Table


def published_tables(lake: Lake) -> dict[str, Table]:
    """Return the record, unified and analytics tables, keyed by name."""
    return {
        **{dataset.name: lake.consumption(dataset) for dataset in RECORD_DATASETS},
        "patient_360": lake.unified,
        **{name: lake.analytics(name) for name in ANALYTICS_TABLES},
    }


def profile_zone(lake: Lake) -> DataFrame:
    """Profile the standard columns of the latest version of each table in `published_tables`."""
    tables = published_tables(lake)
    datasets = {d.name: d for d in RECORD_DATASETS}

    def read_table(name: str) -> DataFrame:
        if name in datasets:
            return published_records(lake, datasets[name])
        return tables[name].read_batch().drop("ingest_date")

    return profile_tables(map_concurrently(lake.spark, tables, read_table))


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile all tables in one pass, returning a row per table and column, even for empty tables.

    Only each row's null mask and fingerprint are shuffled. `all_null` flags a column that is
    entirely null in a non-empty table, e.g. when no record joins to a patient.
    """
    spark = next(iter(tables.values())).sparkSession

    def select_null_mask(name: str, df: DataFrame) -> DataFrame:
        null_mask = null_pattern(df.columns).alias("gaps")
        return select_with_fingerprint(df, [F.lit(name).alias("table_name"), null_mask])

    mask_counts = (
        deduplicate_with_counts(
            union_by_name(select_null_mask(name, df) for name, df in tables.items())
        )
        .groupBy("table_name", "gaps")
        .agg(F.expr("sum(copies) AS n_rows"), F.expr("sum(copies - 1) AS repeats"))
    )
    columns_by_table = columns_to_map(
        {name: F.lit(df.columns) for name, df in tables.items()}
    )
    columns_df = (
        spark.range(0, 1, 1, 1)
        .select(F.explode(columns_by_table).alias("table_name", "names"))
        .selectExpr("table_name", "posexplode(names) AS (place, column_name)")
    )
    return (
        columns_df.join(mask_counts, "table_name", "left")
        .groupBy("table_name", "column_name")
        .agg(
            F.expr("zeroifnull(sum(n_rows)) AS row_count"),
            F.expr(
                "sum(IF(substr(gaps, place + 1, 1) = '1', n_rows, 0)) AS null_count"
            ),
            F.expr("zeroifnull(sum(repeats)) AS duplicate_rows"),
        )
        .withColumn("all_null", F.expr("row_count > 0 AND null_count = row_count"))
    )
