"""Schemas, imputation rules and partitioning for the six clinical datasets."""

from collections.abc import Mapping
from dataclasses import dataclass, field

LINEAGE_COLUMNS = ("source_file", "received_at", "ingest_date")


@dataclass(frozen=True, eq=False)
class Dataset:
    """Definition of a clinical dataset.

    Attributes:
        name: Dataset name used in the lake and in reports.
        columns: Standard column names mapped to their data types after cleaning.
        record_id: Record identifier column. Values may be null or duplicated.
        event_date: Column holding the date the event occurred or started.
        never_filled: Columns excluded from imputation because they identify a record or person.
        aliases: Alternative source names for each standard column, in priority order.
        median_within: Per-column grouping keys for median imputation, besides the source file.
        layout: Partition columns, in directory order.
    """

    name: str
    columns: Mapping[str, str]
    record_id: str
    event_date: str
    never_filled: tuple[str, ...]
    aliases: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    median_within: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    layout: tuple[str, ...] = ("ingest_date",)

    @property
    def fillable(self) -> list[str]:
        """Columns eligible for imputation, sorted by name."""
        return sorted(set(self.columns) - set(self.never_filled))

    @property
    def median_keys(self) -> list[str]:
        """All additional grouping keys used for median imputation."""
        return sorted({key for keys in self.median_within.values() for key in keys})

    @property
    def known_names(self) -> list[str]:
        """All standard column names and their aliases."""
        return [name for column in self.columns for name in self.spellings(column)]

    def spellings(self, column: str) -> tuple[str, ...]:
        """Return a standard column name followed by its aliases."""
        return (column, *self.aliases.get(column, ()))


PATIENTS = Dataset(
    name="patients",
    columns={
        "patient_id": "string",
        "first_name": "string",
        "last_name": "string",
        "date_of_birth": "date",
        "sex": "string",
        "blood_group": "string",
        "admission_dt": "date",
        "discharge_dt": "date",
        "contact_phone": "string",
        "contact_email": "string",
        "site": "string",
    },
    record_id="patient_id",
    event_date="admission_dt",
    never_filled=("patient_id", "date_of_birth"),
    aliases={
        "first_name": ("firstname", "given_name", "name_given"),
        "last_name": ("lastname", "surname", "family_name", "name_family"),
        "date_of_birth": ("birthdate", "dob"),
        "sex": ("gender",),
        "blood_group": ("bloodtype",),
        "admission_dt": ("encounter_admissiondate",),
        "discharge_dt": ("encounter_dischargedate",),
        "site": ("encounter_facility",),
    },
)

LABS = Dataset(
    name="labs",
    columns={
        "lab_result_id": "string",
        "patient_id": "string",
        "test_name": "string",
        "test_value": "double",
        "test_unit": "string",
        "collection_date": "date",
        "ordering_physician": "string",
        "site_name": "string",
    },
    record_id="lab_result_id",
    event_date="collection_date",
    never_filled=("lab_result_id", "patient_id"),
    median_within={"test_value": ("test_name",)},
    layout=("test_partition", "ingest_date"),
)

DIAGNOSES = Dataset(
    name="diagnoses",
    columns={
        "diagnosis_id": "string",
        "patient_id": "string",
        "icd10_code": "string",
        "description": "string",
        "diagnosis_date": "date",
        "diagnosing_physician": "string",
        "is_primary": "string",
        "severity": "string",
        "status": "string",
    },
    record_id="diagnosis_id",
    event_date="diagnosis_date",
    never_filled=("diagnosis_id", "patient_id"),
)

MEDICATIONS = Dataset(
    name="medications",
    columns={
        "medication_id": "string",
        "patient_id": "string",
        "medication_name": "string",
        "dosage": "string",
        "route": "string",
        "frequency": "string",
        "start_date": "date",
        "end_date": "date",
        "prescribing_physician": "string",
        "status": "string",
    },
    record_id="medication_id",
    event_date="start_date",
    never_filled=("medication_id", "patient_id"),
)

VARIANTS = Dataset(
    name="variants",
    columns={
        "variant_id": "string",
        "patient_id": "string",
        "gene": "string",
        "chromosome": "string",
        "position": "bigint",
        "ref_allele": "string",
        "alt_allele": "string",
        "variant_type": "string",
        "allele_frequency": "double",
        "read_depth": "bigint",
        "clinical_significance": "string",
        "sample_date": "date",
        "sequencing_platform": "string",
    },
    record_id="variant_id",
    event_date="sample_date",
    never_filled=("variant_id", "patient_id"),
)

NOTES = Dataset(
    name="notes",
    columns={
        "note_id": "string",
        "patient_id": "string",
        "note_category": "string",
        "expected_category": "string",
        "note_date": "date",
        "author": "string",
        "word_count": "bigint",
        "is_addendum": "string",
    },
    record_id="note_id",
    event_date="note_date",
    never_filled=("note_id", "patient_id"),
)

# Datasets that are joined to patients and therefore checked for orphan records.
LINKED_DATASETS = (LABS, DIAGNOSES, MEDICATIONS, VARIANTS)
RECORD_DATASETS = (*LINKED_DATASETS, NOTES)
ALL_DATASETS = (PATIENTS, *RECORD_DATASETS)

NUMERIC_COLUMNS = tuple(
    column
    for dataset in ALL_DATASETS
    for column, data_type in dataset.columns.items()
    if data_type in ("double", "bigint")
)
