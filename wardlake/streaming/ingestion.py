"""Streaming ingestion of landing files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.plans.ingestion import ingest_deliveries
from wardlake.sources.deliveries import route
from wardlake.storage.lake import Lake
from wardlake.streaming.sinks import run_available_now
from wardlake.streaming.sources import stream_table


def ingest_stream(lake: Lake, deliveries_df: DataFrame) -> None:
    """Ingest a stream of deliveries. The ledger detects duplicate files and replayed batches."""
    run_available_now(
        lake,
        "ingestion",
        route(deliveries_df),
        lambda df, _: ingest_deliveries(lake, df),
    )


def stream_incremental_ingest(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Ingest the archived deliveries as a stream and return raw zone row counts per file."""
    lake = Lake.at(spark, lake_dir)
    ingest_stream(lake, stream_table(lake, data_dir, "landing_files"))
    raw_df = lake.raw_records.read().withColumnRenamed("source_file", "file_name")
    return raw_df.groupBy("file_name", "sha256", "dataset").agg(
        F.expr("count(*) AS row_count")
    )


JOBS = (stream_incremental_ingest,)
