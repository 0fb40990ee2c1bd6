"""Build a test data directory from the smallest fixture tables plus edge-case rows and files.

All patients, results and corrupt files are synthetic. Values are sampled from short lists so that
ties, duplicates and key collisions are frequent.
"""

import datetime
import io
import json
import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import get_fixture_dir
from wardlake.sources.records import SOURCE_SCHEMAS, SOURCE_TABLES

NULL_LIKE_VALUES = [None, "", " ", "NA", " N/A\t", "null", "None"]
PADDING = [" ", "\t", "\r\n", "\N{NO-BREAK SPACE}", "\N{IDEOGRAPHIC SPACE}", "\x85"]

DATES = [
    *["2025-03-09", "03/09/2025", "09-03-2025", "2025/03/09", "2025-03-09T02:30:00Z"],
    *["2024-02-29", "2025-12-31T23:59:59Z", "2026-06-01", "1969-12-31", "1582-10-10"],
    *[
        "0001-01-01",
        "9999-12-31",
        "0000-01-01",
        "2025-02-30",
        "13/01/2025",
        "2025-1-05",
    ],
    *[
        "2025-01-05T24:00:00Z",
        "2025-01-05 10:00:00",
        "2025-01/05",
        "20250105",
        "soon",
        "--",
    ],
]
PATIENT_IDS = [*["P0"] * 10, *(f"P{n}" for n in range(1, 20)), "p1", "n/a", "~"]
FLAGS = ["Y", "N", "Y", "N", "y", "n", "yes"]

VALUES = {
    **dict.fromkeys(["patient_id", "patientid", "patient_ref"], PATIENT_IDS),
    **dict.fromkeys(
        ["first_name", "given"], ["Ann", "ANN", "Anna", "Änn", "An", "A|n", "A😀n"]
    ),
    **dict.fromkeys(["last_name", "family"], ["Ek", "ek", "Ék", "E", 'O"Ek']),
    **dict.fromkeys(
        ["date_of_birth", "birthdate"],
        [
            *["1900-01-01"] * 6,
            "01/01/1906",
            "1905-12-31",
            "2026-01-01",
            "2026-01-02",
            "2008-01-01",
        ],
    ),
    **dict.fromkeys(
        ["sex", "gender"], ["F", "female", "Female", "M", "male", "unknown"]
    ),
    **dict.fromkeys(
        ["contact_email", "email"], [f"{user}@x.example" for user in "aAbcdefghijk"]
    ),
    **dict.fromkeys(["is_primary", "is_addendum"], FLAGS),
    "test_name": [
        *[
            "hba1c",
            "hba1c",
            "HbA1c",
            "hba1c/creatinine",
            "vitamin d",
            "vitamin-d",
            "unknown",
        ],
        *[
            "a=b:c%20",
            "β-hcg",
            "long " * 80,
            "1",
            "a*[b]{c}",
            "..",
            "_x",
            "a\\b",
            "2025-01-01",
        ],
    ],
    "test_value": [
        *[7.0, 7.0, 7.5, 5.0, 6.25, 0.0, -0.0, -1.0, 9999.0],
        *[math.nan, math.inf, -math.inf],
    ],
    "icd10_code": [
        "D48",
        "d49.1",
        "D7",
        "D",
        "H59",
        "h6x0",
        "H",
        "U07",
        "4A1",
        "E11.9",
        "É11",
    ],
    "severity": ["Mild", "SEVERE", "unknown"],
    "status": ["active", "ACTIVE", "on-hold", "unknown"],
    "clinical_significance": [
        "Pathogenic",
        "likely pathogenic",
        "likely benign",
        "not pathogenic",
    ],
    "allele_frequency": [0.1, 0.5, 0.5, 47.0, math.nan],
    "note_category": [
        "Morning Round",
        "D/C",
        "lab review",
        "Follow-up",
        "unknown",
        "zzz",
        "x",
    ],
    "expected_category": ["nursing", "Discharge", "other", "misc"],
}

# The second file is delivered twice, first during the DST gap of the test session's time zone.
FILE_ARRIVALS = [
    ("Odd File (1).v2.CSV", datetime.datetime(2025, 2, 2, 23, 59, 59, 999999)),
    (" NA ", datetime.datetime(2025, 3, 9, 2, 30)),
    (" NA ", datetime.datetime(2026, 1, 2)),
]
NULL_ROW_ARRIVAL = ("vacant.csv", datetime.datetime(2025, 6, 2, 12))


def parquet_bytes(table: pa.Table) -> bytes:
    buffer = io.BytesIO()
    pq.write_table(table, buffer)
    return buffer.getvalue()


def _corrupt_parquet_bytes() -> bytes:
    content = parquet_bytes(pa.table({"patient": [f"P{n}" for n in range(50)]}))
    return content[:4] + b"\xff" * 40 + content[44:]


_PATIENTS_CSV = "Patient,Surname,Last Name,firstname,dob\nL1,Ek,,Ann,01/02/1980\nL1,Ek,,Ann,1980-01-02\n"
_EDGE_CASE_HEADER = "imputed,Source File,file id,,a`b 'c',größe,update"
_JSON_DOCUMENT = {
    "patientId": "L2",
    "name": {"given": "Zoë", "family": {"x": 1}},
    "tags": [1, "a"],
}

FILES = [
    ("patients a+b%20.csv", _PATIENTS_CSV.encode()),
    ("patients a+b%20.csv", _PATIENTS_CSV.encode()),
    ("patients a+b%20.csv", _PATIENTS_CSV.encode() + b"L3,Ek,Oak,Bo,NA\n,,,,\n"),
    ("_patients: ü/[x]*.CSV", _PATIENTS_CSV.encode()),
    ("patients " + "ж" * 120 + ".csv", b"sex,remark\nF,one\nF,two\n F ,two\n"),
    (
        "patient.json",
        json.dumps(_JSON_DOCUMENT, indent=2, ensure_ascii=False).encode("latin-1"),
    ),
    (
        "patient lines.json",
        b'{"patient":"L4","name":null}\r\n\n{"name":{"given":""},"sex":true}',
    ),
    ("patient array.json", b'[{"patient_id": 7, "contact": {"phone": 5.5}}, {}]'),
    ("patient none.json", b"[]"),
    ("patient blank.json", b" \n"),
    ("patient scalars.json", b"[1, 2]"),
    ("patient broken.json", b'{"patient": "L5"}\n{"patient"'),
    ("patient two arrays.json", b'[{"patient": "L5"}]\n[{"patient": "L6"}]'),
    ("patient surrogate.json", rb'{"patient": "\ud800"}'),
    (
        "icd bom.csv",
        b'\xef\xbb\xbfpatient_id,description\r\nL1,"a,""b""\r\nc"\r\n\r\n""\r\nL2',
    ),
    ("icd latin.csv", "patient_id,description\nL1,caf\xe9 \x85\rx\n".encode("latin-1")),
    ("icd clash.csv", b"patient,Patient-ID\nL1,L1\n"),
    ("icd long.csv", b"patient_id\nL1,\n"),
    ("icd quote.csv", b'patient_id\n"L1"x\n'),
    ("icd open.csv", b'patient_id\n"L1\n'),
    ("icd header.csv", b"patient_id,status\n"),
    ("icd huge field.csv", b"patient_id,description\nL1," + b"x" * 200_000),
    (
        "labs.csv",
        b"patient_ref,test_name,test_value,spare\n"
        + b"".join(
            b'L1,hba1c,"%s",\n' % raw_value
            for raw_value in b"8|8.0| +8e0 |.5|5.|-0|0|<0.1|6,4|1e999|NaN|1d|0x10|NA".split(
                b"|"
            )
        ),
    ),
    (
        "lab.parquet",
        parquet_bytes(
            pa.table(
                {
                    "Patient": ["L1", "", None],
                    "test_value": [math.nan, math.inf, 0.1 + 0.2],
                    "site": [{"name": "North"}, None, {"name": None}],
                }
            )
        ),
    ),
    ("lab no rows.parquet", parquet_bytes(pa.table({"a": pa.array([], pa.int64())}))),
    ("lab damaged.PARQUET", _corrupt_parquet_bytes()),
    ("lab cut.parquet", _corrupt_parquet_bytes()[:60]),
    (
        "variants.csv",
        b"patient,clinical_significance,gene,position\nL1,Pathogenic,G1,12\n",
    ),
    ("notes odd names.csv", f"{_EDGE_CASE_HEADER}\n1,2,,,5,,x\n,,3,4,,6,".encode()),
    ("notes.csv", b""),
    ("notes.txt", b""),
    ("upload.csv", b"a\n1\n"),
    ("manifest.json", b"{}"),
    (".csv", b"a\n1\n"),
    ("", b"a"),
]


def _random_value(field: pa.Field, rng: random.Random):
    if pa.types.is_struct(field.type):
        struct_value = {child.name: _random_value(child, rng) for child in field.type}
        return struct_value if rng.random() < 0.9 else None
    is_string = pa.types.is_string(field.type)
    if rng.random() < 0.12:
        return rng.choice(NULL_LIKE_VALUES) if is_string else None
    is_date = "date" in field.name or field.name.endswith("_dt")
    defaults = (
        DATES if is_date else ["a", "A", "b", "é"] if is_string else [1, 2, 5, 10**12]
    )
    value = rng.choice(VALUES.get(field.name, defaults))
    if is_string and rng.random() < 0.1:
        return rng.choice(["", *PADDING]) + value + rng.choice(["", *PADDING])
    return value


def _generate_edge_case_records(schema: pa.Schema, rng: random.Random) -> list[dict]:
    lineage_cols = ("source_file", "received_at")
    fields = [field for field in schema if field.name not in lineage_cols]
    rows = [
        {field.name: _random_value(field, rng) for field in fields} for _ in range(150)
    ]
    rows = [
        row | dict(zip(lineage_cols, rng.choice(FILE_ARRIVALS)))
        for row in rows + rows[:40]
    ]
    return rows + 2 * [dict(zip(lineage_cols, NULL_ROW_ARRIVAL))]


def _read_fixture_table(table: str) -> pa.Table:
    return pq.read_table(f"{get_fixture_dir('sf0.001')}/{table}.parquet")


def write_edge_case_tables(output_dir: Path) -> str:
    rng = random.Random(7)
    record_tables = [table for tables in SOURCE_TABLES.values() for table in tables]
    extra_rows = {
        table: _generate_edge_case_records(_read_fixture_table(table).schema, rng)
        for table in record_tables
    }
    extra_rows["landing_files"] = [
        {
            "file_id": -n,
            "file_name": name,
            "modified_at": FILE_ARRIVALS[n % 3][1],
            "content": content,
        }
        for n, (name, content) in enumerate(FILES, start=1)
    ]
    extra_rows["category_overrides"] = [
        {
            "phrase": phrase,
            "category": category,
            "updated_at": datetime.datetime(2025, month, 1),
        }
        for phrase, category, month in [
            (" ZZZ ", "Progress", 2),
            ("zzz", "nursing", 2),
            ("zzz", "admission", 1),
            ("zzz", "NA", 3),
            ("x", "made up", 1),
        ]
    ]
    for table in SOURCE_SCHEMAS:
        base_table = _read_fixture_table(table)
        extra_table = pa.Table.from_pylist(extra_rows.get(table, []), base_table.schema)
        pq.write_table(
            pa.concat_tables([base_table, extra_table]), output_dir / f"{table}.parquet"
        )
    return str(output_dir)


def write_empty_tables(output_dir: Path) -> str:
    for table in SOURCE_SCHEMAS:
        pq.write_table(
            _read_fixture_table(table).schema.empty_table(),
            output_dir / f"{table}.parquet",
        )
    return str(output_dir)
