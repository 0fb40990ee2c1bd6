"""Slow, file-by-file reference implementation of landing file ingestion for checking Spark jobs."""

import datetime
import functools
import hashlib
import io
import json
import math
import re
from dataclasses import dataclass, field
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.awkward_tables import write_empty_tables
from tests.support import get_expected_rows
from wardlake.datasets import PATIENTS
from wardlake.sources.records import SOURCE_TABLES

NUMERIC_COLUMNS = {
    "test_value",
    "allele_frequency",
    "position",
    "read_depth",
    "word_count",
}
DATE_FORMATS = {
    r"\d{4}-\d\d-\d\d": "%Y-%m-%d",
    r"\d{4}/\d\d/\d\d": "%Y/%m/%d",
    r"\d\d/\d\d/\d{4}": "%m/%d/%Y",
    r"\d\d-\d\d-\d{4}": "%d-%m-%Y",
    r"\d{4}-\d\d-\d\dT\d\d:\d\d:[0-5]\dZ": "%Y-%m-%dT%H:%M:%SZ",
}
CSV_FIELD = re.compile(r'(?:"((?:[^"]|"")*+)"|(?!")([^,\n]*?))(,|\r?\n|\Z)')


@dataclass
class File:
    file_id: int
    file_name: str
    modified_at: datetime.datetime
    content: bytes
    file_format: str | None
    dataset: str | None
    ingest_date: datetime.date
    safe_name: str
    status: str = ""
    records: list[dict] = field(default_factory=list)
    columns: dict[str, str] = field(default_factory=dict)

    @property
    def sha256(self) -> str:
        return hashlib.sha256(self.content).hexdigest()

    @property
    def encoding_fixed(self) -> int:
        is_valid_utf8 = self.content.decode(errors="replace").encode() == self.content
        return int(self.file_format in ("csv", "json") and not is_valid_utf8)

    @property
    def text(self) -> str:
        return self.content.decode("latin-1" if self.encoding_fixed else "utf-8-sig")

    @functools.cached_property
    def cleaned(self) -> list[dict]:
        return distinct(
            [
                {name: clean_value(name, row[name]) for name in row}
                for row in self.records
            ]
        )


def distinct(rows: list[dict]) -> list[dict]:
    return list({tuple(row.items()): row for row in rows}.values())


def plain(header: str) -> str:
    return re.sub("[ .-]", "_", header.strip().lower())


def to_number(value) -> float | None:
    text = str(value).strip()
    if re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text) and math.isfinite(
        float(text)
    ):
        return float(text)
    return None


def to_date(text: str | None) -> datetime.date | None:
    for pattern, date_format in DATE_FORMATS.items():
        if re.fullmatch(pattern, text or "", re.ASCII):
            try:
                return datetime.datetime.strptime(text, date_format).date()
            except ValueError:
                return None
    return None


def clean_value(column: str, value):
    if column in NUMERIC_COLUMNS:
        return to_number(value)
    text = str(value).strip()
    if text in ("", "NA", "N/A", "null", "None"):
        return None
    if "date" in column or column.endswith("_dt"):
        return to_date(text)
    return text.lower() if re.search("category|status|severity", column) else text


def as_patient(record: dict) -> dict:
    record = {**record, "dob": to_date(record.get("dob"))}
    return {
        column: next(filter(None, map(record.get, PATIENTS.spellings(column))), None)
        for column in PATIENTS.columns
    }


def _flatten(entry: dict, prefix: str = "") -> dict:
    flattened = {}
    for key, value in entry.items():
        is_nested = isinstance(value, dict)
        flattened |= (
            _flatten(value, f"{prefix}{key}.") if is_nested else {prefix + key: value}
        )
    return flattened


def _read_csv(text: str) -> tuple[list[str], list[dict]]:
    lines, fields, offset = [], [], 0
    while offset < len(text) or fields:
        match = CSV_FIELD.match(text, offset)
        if not match:
            raise ValueError("broken quoting")
        quoted, unquoted, delimiter = match.groups()
        fields.append(unquoted if quoted is None else quoted.replace('""', '"'))
        offset = match.end()
        if delimiter != ",":
            if len(fields) > 1 or unquoted != "":
                lines.append(fields)
            fields = []
    headers, *rows = lines or [[]]
    if any(len(row) > len(headers) for row in rows):
        raise ValueError("too many fields")
    return headers, [
        {header: value or None for header, value in zip(headers, row)} for row in rows
    ]


def _read_json(text: str) -> list[dict]:
    try:
        objects = [json.loads(line) for line in text.split("\n") if line.strip()]
    except ValueError:
        objects = [None]
    if not all(isinstance(entry, dict) for entry in objects):
        document = json.loads(text)
        objects = document if isinstance(document, list) else [document]
    if not all(isinstance(entry, dict) for entry in objects):
        raise ValueError("not objects")
    json.dumps(objects, ensure_ascii=False).encode()

    def stringify(value):
        is_string_or_null = value is None or isinstance(value, str)
        return value if is_string_or_null else json.dumps(value, separators=(",", ":"))

    return [
        {key: stringify(value) for key, value in _flatten(entry).items()}
        for entry in objects
    ]


def _read_parquet(content: bytes) -> list[dict]:
    rows = map(_flatten, pq.read_table(io.BytesIO(content)).to_pylist())
    return [
        {key: value if value == value else None for key, value in row.items()}
        for row in rows
    ]


def _load(file: File) -> None:
    if file.file_format == "csv":
        headers, rows = _read_csv(file.text)
    else:
        rows = (
            _read_json(file.text)
            if file.file_format == "json"
            else _read_parquet(file.content)
        )
        headers = list({header: None for row in rows for header in row})
    column_names = [
        re.sub("^patient(_ref|id|)$", "patient_id", plain(header)) for header in headers
    ]
    if len(set(column_names)) < len(column_names):
        raise ValueError("clashing names")
    pairs = zip(column_names, headers)
    file.columns = {
        n: h for n, h in pairs if any(row.get(h) is not None for row in rows)
    }
    file.records = [{n: row.get(h) for n, h in file.columns.items()} for row in rows]


def _get_ingestion_status(file: File, seen_files: set) -> str:
    if not file.file_format:
        return "ignored"
    if file.content:
        try:
            _load(file)
        except (ValueError, OSError):
            return "unreadable"
    if not file.records:
        return "empty"
    if not file.dataset:
        return "unrouted"
    return "skipped" if (file.file_name, file.content) in seen_files else "ingested"


def count_imputed_cells(file: File, column: str) -> int:
    """Count the null values that the refine step imputes in one column of a file."""
    rows = file.cleaned
    null_rows = [row for row in rows if row.get(column) is None]
    if column.endswith("_id") or column in ("date_of_birth", "birthdate", "dob"):
        return 0
    if column in NUMERIC_COLUMNS or "date" in column or column.endswith("_dt"):
        group_column = "test_name" if column == "test_value" else None
        groups_with_values = {
            row.get(group_column) for row in rows if row.get(column) is not None
        }
        return sum(row.get(group_column) in groups_with_values for row in null_rows)
    return len(null_rows)


def read_files(data_dir: str) -> list[File]:
    """Parse all archived landing files in arrival order and assign each an ingestion status."""
    routes = {
        row["file_id"]: row
        for row in get_expected_rows(data_dir, "route_landing_files")
    }
    landing_rows = pq.read_table(f"{data_dir}/landing_files.parquet").to_pylist()
    files = [File(**row | routes[row["file_id"]]) for row in landing_rows]
    files.sort(key=lambda file: (file.modified_at, file.file_id))
    seen_files = set()
    for file in files:
        file.status = _get_ingestion_status(file, seen_files)
        seen_files.add((file.file_name, file.content))
    return files


def write_record_tables(files: list[File], output_dir: Path) -> str:
    """Write the cleaned, deduplicated records of ingested files as input for the SQL definitions.

    Each record gets a unique `source_file` so that it is not deduplicated a second time.
    """
    write_empty_tables(output_dir)
    for dataset, (table, *_) in SOURCE_TABLES.items():
        rows = []
        for file in files:
            if (file.status, file.dataset) != ("ingested", dataset.name):
                continue
            for record in (
                map(as_patient, file.cleaned) if dataset is PATIENTS else file.cleaned
            ):
                dates = {
                    k: str(v) for k, v in record.items() if isinstance(v, datetime.date)
                }
                lineage = {
                    "source_file": str(len(rows)),
                    "received_at": file.modified_at,
                }
                rows.append(
                    record | dates | lineage | {"patient_ref": record.get("patient_id")}
                )
        path = output_dir / f"{table}.parquet"
        pq.write_table(pa.Table.from_pylist(rows, pq.read_schema(path)), path)
    return str(output_dir)
