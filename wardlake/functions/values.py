"""SQL expression builders for cleaning and parsing raw values.

Each builder takes a SQL expression, such as a column name, and returns another. SQL strings work
both on columns and in lambda bodies, and cleaning a wide table takes only a few JVM calls to plan.

Some conditions deliberately repeat an expensive expression so that subexpression elimination
evaluates it once, in a separate generated method. Otherwise all columns share a single method,
which the JVM is slow to compile.
"""

import re

# The code points with the Unicode White_Space property, which is what `(?U)\s` matches.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Null placeholders used by source systems. Case-sensitive: "n/a" is not treated as null.
NULL_TOKENS = ("NA", "N/A", "null", "None")

# Source date formats. They are mutually exclusive, so day and month order is never ambiguous.
DATE_FORMATS = (
    "yyyy-MM-dd",
    "yyyy/MM/dd",
    "MM/dd/yyyy",
    "dd-MM-yyyy",
    "yyyy-MM-ddTHH:mm:ssZ",
)

_DATE_FIELDS = {"yyyy": "(?!0000)[0-9]{4}", "MM": "[0-9]{2}", "dd": "[0-9]{2}"}
_TIME = "(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_DECIMAL = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"


def _full_match_pattern(pattern: str) -> str:
    """Anchor a regex to match the entire string, ignoring surrounding whitespace."""
    return rf"(?U)\A\s*+(?:{pattern})\s*+\z"


def _date_format_pattern(layout: str) -> str:
    """Convert a date format to a regex with capture groups for year, month and day."""
    pattern = layout.replace("HH:mm:ss", _TIME)
    for field, field_pattern in _DATE_FIELDS.items():
        pattern = pattern.replace(field, f"({field_pattern})")
    return pattern


def trim_whitespace(expr: str) -> str:
    """Trim leading and trailing Unicode whitespace. Spark's `trim` only removes spaces.

    Trimming a character set would dominate the cleaning time, so a fast path skips strings that
    start and end with a visible ASCII character.
    """
    last = f"substr(BINARY({expr}), -1)"
    is_trimmed = f"{expr} >= '!' AND {expr} < '~' AND {last} >= BINARY('!') AND {last} < BINARY('~')"
    return f"IF({is_trimmed}, {expr}, btrim({expr}, '{WHITE_SPACE}'))"


def clean_text(expr: str) -> str:
    """Trim a string and convert blanks and `NULL_TOKENS` to null."""
    expr = trim_whitespace(expr)
    return (
        f"IF({expr} = '' OR array_contains(array{NULL_TOKENS}, {expr}), NULL, {expr})"
    )


def finite_or_null(expr: str) -> str:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return f"IF(abs({expr}) < DOUBLE('Infinity'), {expr}, NULL)"


def parse_number(expr: str) -> str:
    """Parse an entire string as a finite double. Values like `<0.1` or `6,4` become null."""
    parsed = f"TRY_CAST({trim_whitespace(expr)} AS DOUBLE)"
    return f"IF({expr} RLIKE r'{_full_match_pattern(_DECIMAL)}', {finite_or_null(parsed)}, NULL)"


def parse_date(expr: str) -> str:
    """Parse a date in any of `DATE_FORMATS`, returning null for anything else.

    A single regex rewrites every supported format to ISO order and reduces other input to `--`.
    Trying each formatter in turn would incur an exception for every mismatch.
    """
    pattern = _full_match_pattern(
        "|".join(map(_date_format_pattern, DATE_FORMATS)) + "|(?s:.*)"
    )
    groups = list(
        enumerate(re.findall("|".join(_DATE_FIELDS), " ".join(DATE_FORMATS)), start=1)
    )
    backrefs = (
        "".join(f"${n}" for n, name in groups if name == field)
        for field in _DATE_FIELDS
    )
    iso = f"regexp_replace({expr}, r'{pattern}', '{'-'.join(backrefs)}')"
    return f"TRY_CAST(IF({iso} IS NULL OR {iso} = '--', NULL, {iso}) AS DATE)"


def detect_date_format(expr: str) -> str:
    """Return the date format that a string matches, without checking that the date is valid."""
    cases = (
        f"WHEN {expr} RLIKE r'{_full_match_pattern(_date_format_pattern(fmt))}' THEN '{fmt}'"
        for fmt in DATE_FORMATS
    )
    return f"CASE {' '.join(cases)} END"
