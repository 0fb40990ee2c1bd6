"""Merge-on-read tables that expose the latest row per key."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.storage.table import WRITE_COLUMN, Table


@dataclass(frozen=True)
class KeyedTable:
    """A table maintained by upserts on non-null keys.

    An upsert writes only the changed rows, and reads select the latest row per key. To keep reads
    cheap, the table is compacted once it has more than `max_writes` active writes.
    """

    table: Table
    keys: Sequence[str]
    max_writes: int = 16

    def applied_batches(self) -> set[str]:
        return set(self.table.commit().batches)

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Return the latest row per key, optionally restricted to the keys in `matching`."""
        df = self.table.read_with_writes()
        columns = [name for name in df.columns if name != WRITE_COLUMN]
        if matching is not None:
            df = df.join(matching.select(*self.keys), list(self.keys), "left_semi")
        if len(self.table.folders()) == 1:
            return df.select(*columns)
        value_columns = [name for name in columns if name not in self.keys]
        latest_row = F.max_by(F.struct(*value_columns), WRITE_COLUMN).alias("newest")
        return (
            df.groupBy(*self.keys)
            .agg(latest_row)
            .select(*self.keys, "newest.*")
            .select(*columns)
        )

    def upsert(self, df: DataFrame, batch: str | None = None) -> None:
        """Upsert `df`, which must have unique keys, and record `batch` as applied."""
        self.table.put(df, batch)
        if len(self.table.folders()) > self.max_writes:
            self.table.replace(self.read())
