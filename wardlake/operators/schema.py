"""Align DataFrames with different structures and column names to a common schema."""

import functools
from collections import Counter
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardlake.functions.naming import standardize_column_name


class FlatColumn(NamedTuple):
    """A leaf (non-struct) field with its dotted path, SQL expression and data type."""

    header: str
    sql: str
    kind: str


def quote_identifier(*path: str) -> str:
    """Backtick-quote a column name or nested field path for use in SQL."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in path)


def flatten_schema(schema: StructType, parents: Sequence[str] = ()) -> list[FlatColumn]:
    """Recursively list a schema's non-struct fields, joining nested names with dots."""
    columns = []
    for field in schema:
        path = (*parents, field.name)
        if isinstance(field.dataType, StructType):
            columns.extend(flatten_schema(field.dataType, path))
        else:
            columns.append(
                FlatColumn(
                    ".".join(path),
                    quote_identifier(*path),
                    field.dataType.simpleString(),
                )
            )
    return columns


def standardize_names(headers: Iterable[str]) -> list[str]:
    """Return the standard column name for each header.

    Raises:
        ValueError: If two columns would get the same name.
    """
    names = [standardize_column_name(header) for header in headers]
    duplicates = sorted(name for name, count in Counter(names).items() if count > 1)
    if duplicates:
        raise ValueError(f"Several columns would be named {', '.join(duplicates)}")
    return names


def standardize_columns(df: DataFrame) -> DataFrame:
    """Recursively flatten structs and rename the columns with `standardize_names`.

    `Name.Given` becomes `name_given`, and any alias of the patient key becomes `patient_id`.
    """
    columns = flatten_schema(df.schema)
    names = standardize_names(column.header for column in columns)
    return df.selectExpr(
        *(f"{old.sql} AS {quote_identifier(new)}" for old, new in zip(columns, names))
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return functools.reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs
    )


def null_pattern(columns: Iterable[str]) -> Column:
    """Build a null mask string with one digit per column: 1 if null, otherwise 0."""
    digits = ", ".join(f"nvl2({quote_identifier(name)}, '0', '1')" for name in columns)
    return F.expr(f"concat({digits})")


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer knows is empty."""
    return (
        spark.range(0)
        .selectExpr(f"CAST(NULL AS STRUCT<{schema}>) AS row")
        .select("row.*")
    )


def columns_to_map(values: dict[str, Column | str]) -> Column:
    """Build a map from names to columns of the same type. Explode it to unpivot those columns."""
    return F.create_map(
        *(part for name, value in values.items() for part in (F.lit(name), value))
    )
