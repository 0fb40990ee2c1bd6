"""Versioned tables with atomic commits, so that readers never see partial output.

Every write goes to a new ``write=...`` folder and becomes visible through a small commit file that
lists the active folders. Nothing is overwritten or deleted: a failed job leaves the table
unchanged, and earlier versions stay readable. Concurrent writers are not supported. Each write is
nested in its own non-partition folder, so reading the table root directly fails in Spark instead
of mixing versions.
"""

import datetime
import json
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardlake.functions.dates import on_dates
from wardlake.operators.schema import columns_to_map
from wardlake.storage import filesystem
from wardlake.storage.scratch import repartition_for_write

COMMITS_FOLDER = "_commits"
WRITE_COLUMN = "write"

# Spark's folder name for a null partition value.
_NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class TableWrite:
    """A single write to a table, stored in its own folder. IDs sort in write order.

    It supersedes the rows of all earlier writes for its `replaced_dates`.
    """

    id: str
    batch: str | None = None
    replaced_dates: Sequence[str] = ()


@dataclass(frozen=True)
class Commit:
    """A table version: its active writes, all applied batches, and custom metadata in `notes`."""

    version: int = 0
    schema: dict | None = None
    partition_by: Sequence[str] = ()
    writes: Sequence[TableWrite] = ()
    batches: Sequence[str] = ()
    notes: dict = field(default_factory=dict)


@dataclass(frozen=True)
class Table:
    """A versioned Parquet or JSON table stored under one path.

    Attributes:
        partition_by: The partition columns within each write.
        regroup: Whether to repartition before writing. Unnecessary for pre-partitioned input.
        before_commit: Hook called between the write and the commit; raising aborts the commit.
    """

    spark: SparkSession
    path: str
    partition_by: Sequence[str] = ()
    format: str = "parquet"
    regroup: bool = True
    before_commit: Callable[[], None] | None = None

    def commit(self, version: int | None = None) -> Commit:
        """Load the commit for `version` (default: latest). An unwritten table has version 0."""
        stem = "*" if version is None else f"{version:08d}"
        commit_path = filesystem.get_last_glob_match(
            self.spark, f"{self.path}/{COMMITS_FOLDER}/{stem}.json"
        )
        if not commit_path:
            return Commit()
        payload = json.loads(filesystem.read_text(self.spark, commit_path))
        return Commit(
            **{
                **payload,
                "writes": [TableWrite(**write) for write in payload["writes"]],
            }
        )

    def exists(self) -> bool:
        return self.commit().version > 0

    def folders(self) -> list[str]:
        """List the active folders. Other ``write=...`` folders are obsolete and can be archived."""
        return [self.folder(write) for write in self.commit().writes]

    def read(self, version: int | None = None) -> DataFrame:
        return self.read_with_writes(version).drop(WRITE_COLUMN)

    def read_with_writes(self, version: int | None = None) -> DataFrame:
        """Read all rows, including each row's write ID."""
        commit = self.commit(version)
        return self._scan(commit, commit.writes)

    def read_batch(self, batch: str | None = None) -> DataFrame:
        """Read the rows of the given batch, defaulting to the most recent write."""
        commit = self.commit()
        writes = [write for write in commit.writes if batch in (None, write.batch)]
        return self._scan(commit, writes[-1:]).drop(WRITE_COLUMN)

    def dates(self) -> list[datetime.date]:
        """Return the sorted ingest dates from the partition paths, without reading any data."""
        return sorted(day for day in self._date_folders("ingest_date") if day)

    def read_dates(
        self, days: Iterable[datetime.date | None], column: str = "ingest_date"
    ) -> DataFrame:
        """Read the given date partitions without listing the files of any others."""
        folders_by_date = self._date_folders(column)
        folders = [
            folder for day in set(days) for folder in folders_by_date.get(day, ())
        ]
        return self._load(self.commit(), folders).drop(WRITE_COLUMN)

    def replace(self, df: DataFrame, **notes) -> DataFrame:
        """Overwrite the table with `df` and return the written rows."""
        return self._publish(df, replace(self.commit(), writes=(), notes=notes))

    def put(self, df: DataFrame, batch: str | None = None) -> DataFrame:
        """Append `df` to the table and return the written rows.

        A named batch replaces any earlier batch with the same name, which makes retries
        idempotent.
        """
        base = self.commit()
        if batch is None:
            return self._publish(df, base)
        other_writes = [write for write in base.writes if write.batch != batch]
        batches = sorted({*base.batches, batch})
        return self._publish(
            df, replace(base, writes=other_writes, batches=batches), batch=batch
        )

    def replace_dates(
        self, df: DataFrame, days: Sequence[datetime.date] | None
    ) -> DataFrame:
        """Overwrite the given ingest dates, or all if `days` is None, and return the full table.

        Files for other dates are untouched. Unlike a dynamic partition overwrite, this also clears
        a date from partitions that receive no new rows, and is atomic across partitions.
        """
        if days is None:
            return self.replace(df)
        dates = [str(day) for day in days]
        base = self.commit()
        if dates or not base.version:
            self._publish(df.filter(on_dates(dates)), base, replaced_dates=dates)
        return self.read()

    def annotate(self, **notes) -> None:
        """Commit a metadata-only version that replaces the notes."""
        base = self.commit()
        self._commit(replace(base, version=base.version + 1, notes=notes))

    def folder(self, write: TableWrite) -> str:
        return f"{self.path}/v{write.id}/{WRITE_COLUMN}={write.id}"

    def _publish(self, df: DataFrame, base: Commit, **write_metadata) -> DataFrame:
        version = base.version + 1
        write = TableWrite(f"{version:08d}-{uuid.uuid4().hex[:8]}", **write_metadata)
        output_df = repartition_for_write(df, self.partition_by) if self.regroup else df
        output_df.write.option("ignoreNullFields", False).save(
            self.folder(write), self.format, partitionBy=list(self.partition_by)
        )
        commit = replace(
            base,
            version=version,
            schema=df.schema.jsonValue(),
            partition_by=self.partition_by,
            writes=[*base.writes, write],
        )
        self._commit(commit)
        return self._scan(commit, [write]).drop(WRITE_COLUMN)

    def _commit(self, commit: Commit) -> None:
        if self.before_commit:
            self.before_commit()
        commit_path = f"{self.path}/{COMMITS_FOLDER}/{commit.version:08d}.json"
        filesystem.create_text_file_atomically(
            self.spark, commit_path, json.dumps(asdict(commit))
        )

    def _date_folders(self, column: str) -> dict[datetime.date | None, list[str]]:
        """Map each value of a date partition column to its active folders."""
        commit = self.commit()
        folders_by_date = defaultdict(list)
        if column not in commit.partition_by:
            return {}
        wildcards = "/*" * commit.partition_by.index(column)
        for write in commit.writes:
            for day in write.replaced_dates:
                folders_by_date.pop(datetime.date.fromisoformat(day), None)
            for folder in filesystem.glob(
                self.spark, f"{self.folder(write)}{wildcards}/{column}=*"
            ):
                value = folder.rpartition("=")[2]
                day = (
                    None
                    if value == _NULL_FOLDER
                    else datetime.date.fromisoformat(value)
                )
                folders_by_date[day].append(folder)
        return folders_by_date

    def _scan(self, commit: Commit, writes: Sequence[TableWrite]) -> DataFrame:
        if not writes:
            raise FileNotFoundError(
                f"No such table, version or batch is published at {self.path}"
            )
        df = self._load(commit, [self.folder(write) for write in writes])
        overwrite_ids = {
            day: F.lit(write.id) for write in writes[1:] for day in write.replaced_dates
        }
        if not overwrite_ids:
            return df
        min_write_id = F.try_element_at(
            columns_to_map(overwrite_ids), F.expr("STRING(ingest_date)")
        )
        return df.filter(df[WRITE_COLUMN] >= F.coalesce(min_write_id, F.lit("")))

    def _load(self, commit: Commit, folders: list[str]) -> DataFrame:
        if not commit.version:
            raise FileNotFoundError(f"No table is published at {self.path}")
        schema = StructType.fromJson(commit.schema).add(WRITE_COLUMN, "string")
        escaped_paths = filesystem.escape_glob_paths(folders)
        reader = self.spark.read.options(
            basePath=self.path, ignoreInvalidPartitionPaths=True
        )
        df = reader.load(escaped_paths, self.format, schema)
        return df.select(*schema.names)
