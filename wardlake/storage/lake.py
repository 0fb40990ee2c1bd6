"""Data lake layout: three data zones, plus reports and logs."""

import functools
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import SparkSession

from wardlake.datasets import Dataset
from wardlake.storage import filesystem
from wardlake.storage.scratch import get_shared_folder
from wardlake.storage.table import COMMITS_FOLDER, Table

ZONES = ("raw", "refined", "consumption")


class RunStopped(RuntimeError):
    """Raised when a run stops on request before committing its next table."""


@dataclass(frozen=True)
class Lake:
    """Catalog of the tables under one root path.

    Attributes:
        should_stop: Called with the table name just before each commit. Returning true aborts the
            run with `RunStopped`, for example when a maintenance window closes.
    """

    spark: SparkSession
    root: str
    should_stop: Callable[[str], bool] | None = None

    @classmethod
    def at(cls, spark: SparkSession, root: str | None = None) -> "Lake":
        """Return the lake at `root`, defaulting to a new lake in the cluster's shared folder."""
        root = root or f"{get_shared_folder(spark)}/lakes/{uuid.uuid4().hex}"
        return cls(spark, filesystem.qualify_path(spark, str(root)))

    def table(self, name: str, partition_by: Sequence[str] = (), **options) -> Table:
        """Return a table by its path relative to the lake root."""
        path = f"{self.root}/{name}"
        check_stop = functools.partial(self._check_stop, name)
        return Table(
            self.spark, path, partition_by, before_commit=check_stop, **options
        )

    def tables_in(self, zone: str) -> list[Table]:
        """List the published tables in a zone."""
        pattern = f"{self.root}/{zone}/{{*,analytics/*,charts/*}}/{COMMITS_FOLDER}"
        commit_folders = filesystem.glob(self.spark, pattern)
        return [
            Table(self.spark, folder.rpartition("/")[0]) for folder in commit_folders
        ]

    @property
    def raw_records(self) -> Table:
        """Every ingested record as it was delivered. Write-once."""
        return self.table("raw/records", ("dataset", "ingest_date"), regroup=False)

    @property
    def ledger(self) -> Table:
        """Every file seen by ingestion, with its checksum, columns and status."""
        return self.table("raw/ledger")

    @property
    def merged_patients(self) -> Table:
        """Deduplicated patient registrations, one per person."""
        return self.table("refined/patients_unified")

    @property
    def unified(self) -> Table:
        """One wide row per person, with metrics aggregated from all their records."""
        return self.table("consumption/unified")

    @property
    def lab_quartiles(self) -> Table:
        """Per-test quartiles of the published lab results."""
        return self.table("statistics/lab_quartiles")

    @property
    def record_totals(self) -> Table:
        """Row count, duplicate count and latest arrival for each non-empty published dataset."""
        return self.table("statistics/record_totals")

    @property
    def orphan_ids(self) -> Table:
        """Patient IDs in published records with no matching patient, by dataset and file."""
        return self.table("statistics/orphan_ids")

    def refined(self, dataset: Dataset) -> Table:
        """Return the table of a dataset's cleaned, deduplicated and imputed rows."""
        return self.table(f"refined/{dataset.name}", dataset.layout)

    def consumption(self, dataset: Dataset) -> Table:
        """Return the analyst-facing table of observed values, partitioned like the refined one."""
        return self.table(f"consumption/{dataset.name}", dataset.layout, regroup=False)

    def analytics(self, name: str) -> Table:
        """Return an analytics table with one snapshot per ingest date it was computed on."""
        return self.table(
            f"consumption/analytics/{name}", ("ingest_date",), regroup=False
        )

    def chart(self, name: str) -> Table:
        """Return the source table for a chart."""
        return self.table(f"consumption/charts/{name}")

    def report(self, name: str) -> Table:
        """Return a data report table, stored as JSON Lines."""
        return self.table(f"reports/{name}", format="json")

    def log(self, name: str) -> Table:
        """Return a job's run log table, stored as JSON Lines."""
        return self.table(f"logs/{name}", format="json")

    def manifest(self, name: str) -> Table:
        """Return a zone's manifest, stored outside the zone so that it never lists itself."""
        return self.table(f"manifests/{name}", format="json")

    def progress(self, stage: str) -> Table:
        """Return a metadata-only table whose notes track a stage's last completed run."""
        return self.table(f"progress/{stage}")

    def _check_stop(self, name: str) -> None:
        if self.should_stop and self.should_stop(name):
            raise RunStopped(f"Stopped before publishing {name}")
