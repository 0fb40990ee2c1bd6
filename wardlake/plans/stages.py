"""The eight pipeline stages. Each reads only what upstream stages have written to the lake."""

import datetime
import logging
import time
from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from wardlake.datasets import (
    ALL_DATASETS,
    LABS,
    LINEAGE_COLUMNS,
    LINKED_DATASETS,
    PATIENTS,
    RECORD_DATASETS,
    VARIANTS,
    Dataset,
)
from wardlake.functions.dates import DEFAULT_AS_OF
from wardlake.plans import analytics, anomalies, charts, quality, reports
from wardlake.plans.consumption import (
    log_publication,
    read_records_with_outlier_flags,
    publish_lab_quartiles,
    publish_records,
    published_records,
    read_tracked_labs,
)
from wardlake.plans.ingestion import INGESTED_CONDITION, batch_id, ingest_folder
from wardlake.plans.manifests import write_zone_manifest
from wardlake.plans.patients import merge_registrations, patient_ids
from wardlake.plans.profiles import profile_files
from wardlake.plans.raw_cleaning import clean_raw_zone, standard_rows
from wardlake.plans.refinement import read_input_row_counts, store_cleaning_totals
from wardlake.plans.unified import publish_unified
from wardlake.session import run_concurrently, map_concurrently
from wardlake.sources.records import (
    get_ingest_dates,
    get_latest_ingest_date,
    union_datasets,
)
from wardlake.storage.lake import ZONES, Lake
from wardlake.storage.scratch import scratch_scope, with_known_size

STAGES = (
    "ingestion",
    "cleaning",
    "transformation",
    "analytics",
    "validation",
    "anomaly",
    "visualization",
    "manifest",
)

_log = logging.getLogger(__name__)


def stages_between(first: str = STAGES[0], last: str = STAGES[-1]) -> tuple[str, ...]:
    """Return the stages from `first` to `last`, inclusive.

    Raises:
        ValueError: If a stage is unknown, or `first` comes after `last`.
    """
    for name in (first, last):
        if name not in STAGES:
            raise ValueError(
                f"Unknown stage {name!r}; the stages are {', '.join(STAGES)}"
            )
    selected = STAGES[STAGES.index(first) : STAGES.index(last) + 1]
    if not selected:
        raise ValueError(f"Stage {first!r} comes after stage {last!r}")
    return selected


@dataclass(frozen=True)
class PipelineRun:
    """A pipeline run from a landing directory into a lake, with one method per stage in `STAGES`.

    Attributes:
        landing_dir: Directory of incoming files. Required only for ingestion.
        as_of: Reference date for computing ages.
        rebuild: Whether cleaning and transformation reprocess all ingest dates, e.g. after a rule
            change. Otherwise they process only the dates with new files.
        file_reports: Whether analytics publishes per-file reports as well as per-dataset reports.
    """

    lake: Lake
    landing_dir: str | None = None
    as_of: datetime.date = DEFAULT_AS_OF
    rebuild: bool = False
    file_reports: bool = False

    def execute(self, first: str = STAGES[0], last: str = STAGES[-1]) -> None:
        """Run a range of stages. A failure aborts the run, which can be resumed from that stage."""
        for stage in stages_between(first, last):
            start_time = time.monotonic()
            with scratch_scope(self.lake.spark):
                getattr(self, stage)()
            _log.info("Finished %s in %.1f s", stage, time.monotonic() - start_time)

    def ingestion(self) -> None:
        """Load new files into the raw zone, or record them as rejected."""
        if self.landing_dir is None:
            raise ValueError("Ingestion needs a landing folder")
        ingest_folder(self.lake, self.landing_dir)

    def cleaning(self) -> None:
        """Build the refined zone, the merged patient table and the cleaning metrics."""
        lake = self.lake
        ledger_version = self.lake.ledger.commit().version
        file_metrics = clean_raw_zone(lake, self._days_to_redo("cleaning"))
        jobs = [
            lambda: lake.log("cleaning_files").replace(file_metrics),
            lambda: lake.merged_patients.replace(
                merge_registrations(self._observed(PATIENTS))
            ),
        ]
        store_cleaning_totals(lake, *run_concurrently(lake.spark, jobs))
        lake.progress("cleaning").annotate(batches=ledger_version)

    def transformation(self) -> None:
        """Build the consumption zone and the unified patient table from observed values only.

        Also writes the lab quartiles, orphan ids and record totals for reuse by downstream stages.
        """
        lake = self.lake
        patients = self.lake.merged_patients.read()
        refined = map_concurrently(lake.spark, RECORD_DATASETS, self._with_all_columns)
        published = publish_records(lake, refined, self._days_to_redo("transformation"))

        def publish_quartiles_and_unified() -> None:
            publish_lab_quartiles(lake)
            publish_unified(
                lake, patients, read_records_with_outlier_flags(lake, LINKED_DATASETS)
            )

        run_concurrently(
            lake.spark,
            [
                publish_quartiles_and_unified,
                partial(quality.publish_orphan_ids, lake, published, patients),
                partial(
                    log_publication,
                    lake,
                    read_input_row_counts(lake, RECORD_DATASETS),
                    published,
                ),
            ],
        )
        lake.progress("transformation").annotate(
            **lake.progress("cleaning").commit().notes
        )

    def analytics(self) -> None:
        """Publish the five analytics tables and the dataset reports."""
        lake, as_of = self.lake, self.as_of
        records = read_records_with_outlier_flags(lake, RECORD_DATASETS)
        unified = lake.unified.read()
        registrations = self._observed(PATIENTS)
        lineage = self._arrivals()
        latest_date = get_latest_ingest_date(lineage)
        by_file = self._published(RECORD_DATASETS if self.file_reports else ())

        def publish_report(dataset: Dataset) -> None:
            header = reports.published_header(lake, dataset)
            reports.publish_dataset_report(
                lake, dataset, records[dataset], header=header
            )

        run_concurrently(
            lake.spark,
            [
                partial(
                    analytics.publish_all_analytics,
                    lake,
                    unified,
                    records,
                    latest_date,
                    as_of,
                ),
                *(
                    partial(reports.publish_file_reports, lake, d, by_file[d])
                    for d in by_file
                ),
                *(partial(publish_report, dataset) for dataset in records),
                partial(reports.publish_patient_report, lake, registrations, as_of),
                partial(reports.publish_unified_report, lake, unified, lineage, as_of),
            ],
        )

    def validation(self) -> None:
        """Publish the data quality report."""
        profile = profile_files(
            map_concurrently(self.lake.spark, ALL_DATASETS, self._observed)
        )
        orphans = self.lake.orphan_ids.read()
        quality.publish_quality_report(self.lake, profile, orphans, self._arrivals())

    def anomaly(self) -> None:
        """Detect anomalies and publish the anomaly table."""
        lake = self.lake
        labs = published_records(self.lake, LABS)
        orphan_ids = with_known_size(patient_ids(lake.orphan_ids.read()))
        flagged_labs = anomalies.flag_labs(labs, lake.lab_quartiles.read())
        other_records = self._published(anomalies.ORPHAN_CHECK_ONLY_DATASETS)
        other_records = anomalies.mark_listed_orphans(
            union_datasets(other_records, "patient_id"), orphan_ids
        )
        anomalies_df = anomalies.find_anomalies(
            lake.unified.read(),
            anomalies.mark_listed_orphans(flagged_labs, orphan_ids, sample_from=labs),
            other_records.filter("is_orphan"),
            self.as_of,
        )
        latest_date = get_latest_ingest_date(self._arrivals())
        analytics.publish_analytics(
            lake, "anomaly_detection", anomalies_df, latest_date
        )

    def visualization(self) -> None:
        """Publish the source tables for the charts."""
        lake = self.lake
        unified = self.lake.unified.read()
        report = lake.report("data_quality").read()
        sections = ("cleaning", "orphan_records", "schema_mismatches")
        builders = {
            "age_histogram": lambda: charts.age_histogram(unified, self.as_of),
            "lab_histograms": lambda: charts.lab_histograms(read_tracked_labs(lake)),
            "variant_scatter": lambda: charts.variant_points(
                published_records(lake, VARIANTS)
            ),
            "bar_series": lambda: charts.bar_series(
                unified,
                lake.analytics("diagnosis_frequency").read_batch(),
                lake.analytics("high_risk_patients").read_batch(),
            ),
            "quality_overview": lambda: quality.summarize_quality(
                *(quality.report_section(report, name) for name in sections)
            ),
        }
        map_concurrently(
            lake.spark,
            builders,
            lambda name: lake.chart(name).replace(builders[name]()),
        )

    def manifest(self) -> None:
        """Write a manifest for each zone."""
        map_concurrently(
            self.lake.spark, ZONES, partial(write_zone_manifest, self.lake)
        )

    def _days_to_redo(self, stage: str) -> list[datetime.date] | None:
        """Return the ingest dates of a stage's unprocessed batches, or None for a full rebuild."""
        last_batch = self.lake.progress(stage).commit().notes.get("batches")
        if self.rebuild or last_batch is None:
            return None
        return get_ingest_dates(
            self._arrivals().filter(f"batch_id > '{batch_id(last_batch)}'")
        )

    def _with_all_columns(self, dataset: Dataset) -> DataFrame:
        return standard_rows(self.lake.refined(dataset).read(), dataset)

    def _observed(self, dataset: Dataset) -> DataFrame:
        df = self._with_all_columns(dataset)
        return df.select(*dataset.columns, *LINEAGE_COLUMNS, "file_id", "copies")

    def _published(self, datasets: Iterable[Dataset]) -> dict[Dataset, DataFrame]:
        return map_concurrently(
            self.lake.spark, datasets, partial(published_records, self.lake)
        )

    def _arrivals(self) -> DataFrame:
        ingested = self.lake.ledger.read().filter(INGESTED_CONDITION)
        return ingested.selectExpr(
            "modified_at AS received_at", "ingest_date", "batch_id"
        )
