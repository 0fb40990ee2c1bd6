"""Parsed records do not depend on split boundaries. All files, valid or corrupt, are synthetic."""

import codecs
import datetime
import io
import json
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import local_path, collect_rows, collect_sorted_tuples
from wardlake.sources.contents import PARSE_ERRORS
from wardlake.sources.csv_records import read_csv
from wardlake.sources.json_records import read_json
from wardlake.sources.landing import PIECE_BYTES, read_landing_folder
from wardlake.sources.pieces import (
    resolve_split_ranges,
    read_split,
    scan_range,
    survey_file,
)

UNREADABLE = None


def make_single_row_group_parquet(**columns) -> bytes:
    buffer = io.BytesIO()
    pq.write_table(pa.table(columns), buffer, row_group_size=1)
    return buffer.getvalue()


CASES = {
    "two objects on a line.json": (b'{"patient":"A"}{"patient":"B"}\n', UNREADABLE),
    "two objects late.json": (b'{"a":1}\n{"patient":"A"}{"patient":"B"}\n', UNREADABLE),
    "two arrays.json": (b'[{"a":1}]\n  [{"a":2}]', UNREADABLE),
    "single quotes.json": (b"{\"a\":1}\n{'a':2}", UNREADABLE),
    "bare NaN.json": (b'{"a":1}\n{"a":NaN}', UNREADABLE),
    "trailing comma.json": (b'[{"a":1},{"a":2},]', UNREADABLE),
    "late clash.json": (b'{"a":{"b":1}}\n{"c":2}\n{"a.b":3}', UNREADABLE),
    "object or text.json": (
        b'{"name":{"given":"Al"}}\n{"name":null}\n{"name":"Bo"}',
        [{"name_given": "Al"}, {}, {"name": "Bo"}],
    ),
    "only objects.json": (b'{"name":{"given":"Al"}}\n' * 2, [{"name_given": "Al"}] * 2),
    "spelling.json": (
        b'[{"a":555.10,"b":[1.50,"\\\\\\",{"]},{"a":1e5,"b":-0}]',
        [{"a": "555.10", "b": '[1.50,"\\\\\\",{"]'}, {"a": "1e5", "b": "-0"}],
    ),
    "inch and break.csv": (
        b'patient,text\nA,5" wound\nB,"two\nC,lines"\r\nD',
        [
            {"patient_id": "A", "text": '5" wound'},
            {"patient_id": "B", "text": "two\nC,lines"},
            {"patient_id": "D"},
        ],
    ),
    "text after quote.csv": (b'patient\nA\n"a"x\n', UNREADABLE),
    "open quote.csv": (b'patient\nA\n"a\nB\n', UNREADABLE),
    "late latin byte.csv": (
        "site\nSüd\n".encode() + b"\xe9",
        [{"site": "SÃ¼d"}, {"site": "é"}],
    ),
    "nanoseconds.parquet": (
        make_single_row_group_parquet(
            at=pa.array([1_999_999_999, -1, None], pa.timestamp("ns"))
        ),
        [{"at": "1970-01-01T00:00:01Z"}, {"at": "1969-12-31T23:59:59Z"}, {}],
    ),
    "typed.parquet": (
        make_single_row_group_parquet(
            day=[datetime.date(2025, 1, 2)], ok=[True], n=[7], tags=[["a"]]
        ),
        [{"day": "2025-01-02", "ok": "true", "n": "7", "tags": '["a"]'}],
    ),
}


@pytest.fixture(scope="module", params=[PIECE_BYTES, 7], ids=["whole", "in pieces"])
def outcomes(request, spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("landing")
    for name, (content, _) in CASES.items():
        (folder / name).write_bytes(content)
    parsed = read_landing_folder(spark, str(folder), piece_bytes=request.param)
    errors = dict(collect_sorted_tuples(parsed.files.select("file_name", "error")))
    records_by_file = {
        name: UNREADABLE if error else [] for name, error in errors.items()
    }
    for record in collect_rows(parsed.records.orderBy("record_number")):
        records_by_file[record["file_name"]].append(record["fields"])
    return records_by_file


@pytest.mark.parametrize("name", CASES)
def test_file_is_parsed_or_rejected(outcomes, name):
    assert outcomes[name] == CASES[name][1]


def extract_records(blocks):
    blocks = [block[0].as_py() for block in blocks]
    if not blocks or any(block["error"] for block in blocks):
        return UNREADABLE
    return [
        {
            (h["key"], h["original_name"]): v
            for h, v in zip(block["headers"], row)
            if v is not None
        }
        for block in blocks
        for row in block["records"]
    ]


def read_in_splits(content, file_format, split_size):
    file = pa.BufferReader(content)
    metadata = survey_file(file, file_format)
    scans = [
        scan_range(file, metadata, offset, offset + split_size)
        for offset in range(0, len(content), split_size)
    ]
    splits = resolve_split_ranges(metadata, len(content), scans)
    return extract_records(
        b for split in splits for b in read_split(file, file_format, metadata, *split)
    )


def random_csv(draw):
    fields = ["", "a", 'b"', '"c\n,d"', '""', '"""\n"""', '"\r\n\n"', "é\r"]
    lines = (",".join(draw.choices(fields, k=draw.randint(0, 3))) for _ in range(6))
    return (
        draw.choice(["", "\n"])
        + '"x\n",y,z\n'
        + draw.choice(["\n", "\r\n"]).join(lines)
    )


def random_json(draw):
    values = [1, None, "é\\", '"},{', [{"a": 1}, ","], {"b": {"c": "]"}, "d": 2}]
    records = [
        {key: draw.choice(values) for key in draw.sample("xyz", 2)} for _ in range(4)
    ]
    lines = "\n".join(map(json.dumps, records))
    documents = [
        json.dumps(records),
        *(json.dumps(x, indent=1) for x in (records, records[0])),
    ]
    return draw.choice(["", " \n"]) + draw.choice([lines, *documents])


@pytest.mark.parametrize(
    "file_format, make, read",
    [("csv", random_csv, read_csv), ("json", random_json, read_json)],
)
def test_fuzzed_input_parses_identically_at_any_split_size(file_format, make, read):
    rng, readable_count = random.Random(0), 0
    for _ in range(300):
        text = make(rng)
        if rng.random() < 0.5:
            offset = rng.randrange(len(text))
            text = (
                text[:offset]
                + rng.choice(["", *'",\n\\[]{}'])
                + text[offset + rng.randrange(2) :]
            )
        try:
            expected = extract_records([read(text).to_arrow()])
        except PARSE_ERRORS:
            expected = UNREADABLE
        readable_count += expected is not UNREADABLE
        content = rng.choice([b"", codecs.BOM_UTF8]) + text.encode()
        for split_size in (rng.randint(1, 6), rng.randint(7, 40)):
            assert read_in_splits(content, file_format, split_size) == expected, (
                text,
                split_size,
            )
    assert 150 < readable_count < 300


def test_tasks_decode_splits_in_bounded_batches(spark, tmp_path):
    row_count = 2000 * spark.sparkContext.defaultParallelism
    (tmp_path / "labs.csv").write_text(
        "patient\n" + "".join(f"{n:09d}\n" for n in range(row_count))
    )
    records = read_landing_folder(spark, str(tmp_path), piece_bytes=1000).records

    parquet_files = [pq.ParquetFile(local_path(file)) for file in records.inputFiles()]
    batch_sizes = [
        sum(file.read_row_group(row_group)["record_count"].to_pylist())
        for file in parquet_files
        if "split" in file.schema_arrow.names
        for row_group in range(file.num_row_groups)
    ]
    assert sum(batch_sizes) == row_count and max(batch_sizes) < 500
    ordered_rows = collect_sorted_tuples(
        records.selectExpr("record_number", "INT(fields['patient_id'])")
    )
    assert ordered_rows == [(n + 1, n) for n in range(row_count)]
