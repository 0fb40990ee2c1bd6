"""Expressions for decoding text, parsing flags and filling missing categories."""

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "unknown"

_BYTE_ORDER_MARK = "\ufeff"


def fill_unknown(text: Column | str) -> Column:
    """Replace nulls with `UNKNOWN`, the label that all outputs use for a missing category."""
    return F.coalesce(text, F.lit(UNKNOWN))


def parse_flag(text: Column | str) -> Column:
    """Parse a case-insensitive Y/N flag as a boolean. Any other value becomes null."""
    flag_map = F.create_map(F.lit("Y"), F.lit(True), F.lit("N"), F.lit(False))
    return F.try_element_at(flag_map, F.upper(text))


def is_utf8(content: Column) -> Column:
    """Check whether binary content is valid UTF-8."""
    return F.is_valid_utf8(content.cast("string"))


def decode_text(content: Column) -> Column:
    """Decode bytes as UTF-8 and strip any byte order mark, falling back to Latin-1 if invalid."""
    utf8 = content.cast("string")
    return (
        F.when(~is_utf8(content), F.decode(content, "ISO-8859-1"))
        .when(utf8.startswith(_BYTE_ORDER_MARK), F.substr(utf8, F.lit(2)))
        .otherwise(utf8)
    )
