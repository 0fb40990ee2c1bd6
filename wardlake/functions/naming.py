"""Classification and normalization of column, file and partition names."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardlake.functions.keywords import first_matching_label
from wardlake.functions.text import fill_unknown
from wardlake.functions.values import WHITE_SPACE

# Alternative names that source systems use for `patient_id`.
PATIENT_KEY_ALIASES = ("patient_ref", "patientid", "patient")

# Matches the names of categorical columns, whose values are case-insensitive.
CATEGORY_NAME_PATTERN = "category|status|severity"

# Matches the names of date columns.
DATE_NAME_PATTERN = "date|_dt$"

SPREADSHEET_FORMATS = ("xlsx", "xls")
FILE_FORMATS = ("csv", "json", "parquet", *SPREADSHEET_FORMATS)

# File name keywords that route a file to a dataset. The first matching dataset takes precedence.
ROUTING_KEYWORDS = {
    "notes": ("note",),
    "diagnoses": ("diagnos", "icd"),
    "variants": ("variant", "genomic"),
    "labs": ("lab", "test"),
    "patients": ("patient",),
    "medications": ("medication",),
}

_NAME_SEPARATORS = " -."
_PARTITION_SEPARATORS = " /-"

# File systems limit names to 255 bytes. Spark percent-encodes these characters as three bytes each.
_MAX_NAME_BYTES = 255
_PARTITION_ESCAPE_PATTERN = r"""[\x01-\x1F"#%'*/:=?\\\x7F{\[\]^]"""


def standardize_column_name(name: str) -> str:
    """Normalize a column name and map patient key aliases to `patient_id`."""
    normalized = (
        name.strip(WHITE_SPACE)
        .lower()
        .translate(str.maketrans(_NAME_SEPARATORS, "___"))
    )
    return "patient_id" if normalized in PATIENT_KEY_ALIASES else normalized


def is_date_column(name: str) -> bool:
    """Return whether a standardized name denotes a date column."""
    return bool(re.search(DATE_NAME_PATTERN, name))


def is_category_column(name: str) -> bool:
    """Return whether a standardized name denotes a categorical column."""
    return bool(re.search(CATEGORY_NAME_PATTERN, name))


def normalize_header(header: Column) -> Column:
    """Trim and lowercase a source header, and replace its separators with underscores."""
    return F.translate(
        F.lower(F.btrim(header, F.lit(WHITE_SPACE))), _NAME_SEPARATORS, "___"
    )


def standard_header(header: Column) -> Column:
    """Apply the `standardize_column_name` rules to column values, such as source file headers."""
    normalized = normalize_header(header)
    return F.when(normalized.isin(*PATIENT_KEY_ALIASES), "patient_id").otherwise(
        normalized
    )


def file_format(file_name: Column | str) -> Column:
    """Infer the file format from the extension, or return null if it is unsupported."""
    name = F.lower(file_name)
    return F.coalesce(
        *(F.when(F.endswith(name, F.lit(f".{fmt}")), fmt) for fmt in FILE_FORMATS)
    )


def infer_dataset(file_name: Column | str) -> Column:
    """Infer the dataset from a file name, or return null if no keyword matches."""
    return first_matching_label(F.lower(file_name), ROUTING_KEYWORDS)


def safe_name(file_name: Column | str) -> Column:
    """Sanitize a file name to characters that every storage backend accepts."""
    sanitized = F.regexp_replace(F.lower(file_name), r"[^a-z0-9_.-]+|\.", "_")
    return F.btrim(sanitized, F.lit("_"))


def partition_value(text: Column | str) -> Column:
    """Convert cleaned text to a partition value. Distinct inputs may share a partition."""
    return F.translate(F.lower(fill_unknown(text)), _PARTITION_SEPARATORS, "___")


def partition_dir_name(column: str, value: Column) -> Column:
    """Return a `partition_value` unchanged, or its hash if the directory name would be too long."""
    escape_overhead = 2 * F.regexp_count(value, F.lit(_PARTITION_ESCAPE_PATTERN))
    within_limit = (
        len(f"{column}=") + F.octet_length(value) + escape_overhead <= _MAX_NAME_BYTES
    )
    return F.when(within_limit, value).otherwise(F.sha1(value))


def partition_may_contain(column: str, keywords: Iterable[str]) -> Column:
    """Check whether the source text of a `partition_dir_name` may contain any of `keywords`.

    Keywords must be lowercase. Hashed names always match, since their source text is unknown.
    """
    patterns = (
        re.escape(kw.translate(str.maketrans(_PARTITION_SEPARATORS, "___")))
        for kw in keywords
    )
    return F.col(column).rlike("|".join([*patterns, "^[0-9a-f]{40}$"]))
