"""Standard cleaning rules for source values.

Strings are trimmed, and placeholders such as `NA` become null. Further rules depend on the column
name: categories are lower-cased, and dates and measurements are parsed, with invalid values set to
null. The same rules apply to typed DataFrames and to raw records, which store fields in a map.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlake.datasets import LINEAGE_COLUMNS, NUMERIC_COLUMNS, Dataset
from wardlake.functions.naming import is_category_column, is_date_column
from wardlake.functions.values import (
    clean_text,
    finite_or_null,
    parse_date,
    parse_number,
)
from wardlake.operators.schema import quote_identifier, standardize_columns


def clean_values(df: DataFrame) -> DataFrame:
    """Standardise the columns, clean every value and add `ingest_date`. No rows are dropped.

    This is only a projection, so it also works on streaming DataFrames.
    """
    df = standardize_columns(df)
    dtypes = {name: dtype for name, dtype in df.dtypes if name not in LINEAGE_COLUMNS}
    cleaned = {
        name: F.expr(_cleaning_expr(name, dtype, quote_identifier(name)))
        for name, dtype in dtypes.items()
    }
    return df.withColumns({**cleaned, "ingest_date": F.to_date("received_at")})


def _cleaning_expr(name: str, dtype: str, value_sql: str) -> str:
    if dtype in ("double", "float"):
        return finite_or_null(value_sql)
    if dtype != "string":
        return value_sql
    if is_date_column(name):
        return parse_date(value_sql)
    if name in NUMERIC_COLUMNS:
        return parse_number(value_sql)
    if is_category_column(name):
        return f"lower({clean_text(value_sql)})"
    return clean_text(value_sql)


def clean_fields(records: DataFrame, aliases: Mapping[str, str]) -> DataFrame:
    """Extract cleaned, typed columns from the `fields` map. `aliases` maps keys to column names."""
    values = (
        F.try_element_at("fields", F.lit(key)).alias(name)
        for key, name in aliases.items()
    )
    extracted_df = records.select(*records.drop("fields").columns, *values)
    exprs = (
        _cleaning_expr(key, "string", quote_identifier(name))
        for key, name in aliases.items()
    )
    return extracted_df.withColumns(dict(zip(aliases.values(), map(F.expr, exprs))))


def conform_to_schema(
    cleaned_df: DataFrame,
    dataset: Dataset,
    passthrough_columns: Sequence[str] = LINEAGE_COLUMNS,
) -> DataFrame:
    """Project cleaned rows onto the dataset's schema, followed by `passthrough_columns`.

    Each column is coalesced from its aliases, and is null if none of them has a value.
    Counts parsed from strings remain doubles to avoid silently truncating fractions.
    """
    dtypes = dict(cleaned_df.dtypes)

    def cast_column(name: str, dtype: str) -> str:
        match dtypes[name], dtype:
            case "string", "date":
                return parse_date(name)
            case "double", "bigint":
                return name
            case _:
                return f"TRY_CAST({name} AS {dtype})"

    def coalesce_aliases(column: str, dtype: str) -> str:
        values = [
            cast_column(name, dtype)
            for name in dataset.spellings(column)
            if name in dtypes
        ]
        return f"coalesce({', '.join(values) or f'CAST(NULL AS {dtype})'}) AS {column}"

    columns = (
        coalesce_aliases(column, dtype) for column, dtype in dataset.columns.items()
    )
    return cleaned_df.selectExpr(*columns, *passthrough_columns)
