"""Read the latest ingest date partition of a table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.storage.table import Table


def read_latest_partition(table: Table, hint: str | None = None) -> DataFrame:
    """Read the latest ingest date partition, or the whole table if it has no date partitions.

    If `hint` is given, keep only rows whose `source_file` contains it (case-insensitive). The hint
    is ignored if no rows match.
    """
    partition_dates = table.dates()
    df = table.read_dates(partition_dates[-1:]) if partition_dates else table.read()
    if hint:
        matched_df = df.filter(F.lower("source_file").contains(hint.lower()))
        if not matched_df.isEmpty():
            return matched_df
    return df
