import datetime
import sys

import pytest
from pyspark.sql import functions as F

from wardlake.functions import clinical, dates, naming, text, values

MARCH_9 = datetime.date(2025, 3, 9)


@pytest.fixture
def check(spark):
    """Return a helper that asserts the result of an expression on column `x` for each input."""

    def assert_expression_results(expression, expected: dict, input_type="string"):
        column = F.expr(expression) if isinstance(expression, str) else expression
        input_df = spark.range(1).select(
            F.explode(F.lit(list(expected)).cast(f"array<{input_type}>"))
        )
        results = [row[0] for row in input_df.toDF("x").select(column).collect()]
        assert dict(zip(expected, results)) == expected

    return assert_expression_results


def test_whitespace_matches_unicode_definition():
    separators = set("\x1c\x1d\x1e\x1f")
    spaces = {
        chr(code_point)
        for code_point in range(sys.maxunicode)
        if chr(code_point).isspace()
    }
    assert set(values.WHITE_SPACE) == spaces - separators


def test_clean_text_trims_before_matching_null_markers(check):
    null_cases = dict.fromkeys([None, "", " \t", "NA", " N/A\n", "null", "\xa0None"])
    unchanged_cases = {word: word for word in ["n/a", "NULL", "a b", "~", "à", "\x00"]}
    padded_cases = {f"{space}é{space}": "é" for space in values.WHITE_SPACE}
    check(values.clean_text("x"), null_cases | unchanged_cases | padded_cases)


def test_parses_and_detects_all_supported_date_formats(check):
    date_strings = [
        "2025-03-09",
        "2025/03/09",
        "03/09/2025",
        "09-03-2025",
        "2025-03-09T02:30:00Z",
    ]
    check(
        values.parse_date("x"),
        dict.fromkeys([*date_strings, "\xa02025-03-09\n"], MARCH_9),
    )
    check(
        values.detect_date_format("x"),
        dict(zip(date_strings, values.DATE_FORMATS)) | {"soon": None},
    )


def test_parse_date_returns_null_for_malformed_or_invalid_dates(check):
    invalid = [
        "2025-02-29",
        "2025-3-09",
        "25-03-09",
        "0000-01-01",
        "2025-03/09",
        "2025-03-09 x",
    ]
    invalid += [
        "2025-03-09T24:00:00Z",
        "2025-03-09T10:00:00",
        "２０２５-03-09",
        "",
        "--",
        None,
    ]
    check(
        values.parse_date("x"),
        dict.fromkeys(invalid) | {"0001-01-01": datetime.date.min},
    )


def test_parse_number_accepts_only_well_formed_finite_decimals(check):
    invalid = dict.fromkeys(
        ["<0.1", "6,4", "NaN", "Infinity", "1e999", "1d", "0x1p3", ".", "", None]
    )
    check(
        values.parse_number("x"),
        invalid | {" +1.5e1\xa0": 15.0, ".5": 0.5, "-5.": -5.0},
    )


def test_parse_flag_maps_y_and_n_to_booleans(check):
    check(
        text.parse_flag("x"),
        {"Y": True, "y": True, "n": False, "yes": None, None: None},
    )


def test_icd10_chapter_boundaries_within_a_letter_prefix(check):
    expected = {
        **dict.fromkeys(["C00", "D48.9", "d7", "D-4x8"], "Neoplasms"),
        **dict.fromkeys(["D49", "D"], "Blood/immune"),
        **{"H59": "Eye", "h60": "Ear", "H": "Ear", "W1": "External causes"},
        **dict.fromkeys(["U07.1", "410", "É11", "ı10", "", None], "unknown"),
    }
    check(clinical.icd10_chapter(clinical.icd10_block("x")), expected)


def test_note_category_uses_first_matching_rule(check):
    expected = {
        "Morning Round": "nursing",
        "discharge evaluation": "admission",
        None: "other",
    }
    check(
        clinical.categorize_note_title("x"),
        expected | {"d/c": "discharge", "follow up": "other"},
    )


def test_age_bucket_lower_bounds_are_inclusive(check):
    expected = {
        -0.01: None,
        0.0: "0-17",
        17.99: "0-17",
        18.0: "18-29",
        75.0: "75+",
        120.0: None,
    }
    check(dates.age_bucket(F.col("x")), expected, "double")


def test_parses_and_sanitizes_file_names(check):
    expected_datasets = {
        "patient_medications.csv": "patients",
        "LATEST.csv": "labs",
        "export.csv": None,
    }
    check(naming.infer_dataset("x"), expected_datasets)
    check(
        naming.file_format("x"), {"a.b.CSV": "csv", "a.json.tmp": None, "parquet": None}
    )
    check(
        naming.safe_name("x"),
        {" Lab (1).v2.CSV": "lab_1__v2_csv", "é": "", "a-b": "a-b"},
    )


def test_headers_and_column_names_are_standardized_consistently(check):
    expected = {
        " Name.Given\t": "name_given",
        "Patient-Ref": "patient_id",
        "a  b": "a__b",
    }
    check(naming.standard_header(F.col("x")), expected)
    assert {name: naming.standardize_column_name(name) for name in expected} == expected


def test_timestamps_round_trip_in_daylight_saving_gap(check):
    round_trip = dates.format_seconds(dates.utc_from_micros(dates.utc_to_micros("x")))
    check(round_trip, {"2025-03-09 02:30:00.9": "2025-03-09 02:30:00"}, "timestamp_ntz")
