"""Column selection, null filtering and column transformations."""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType

from creektally.functions import stored_column
from creektally.functions.text import remove_braces


class AssignmentRule(NamedTuple):
    """A rule that sets ``column`` to ``value`` (a literal or Column) where ``test`` is true."""

    test: Column
    column: str
    value: object


def columns_of_type(df: DataFrame, *types: type[DataType]) -> list[str]:
    """Return the names of columns matching any of the given types, in schema order."""
    return [field.name for field in df.schema if isinstance(field.dataType, types)]


def select_types(df: DataFrame, *types: type[DataType]) -> DataFrame:
    """Select the columns matching any of the given types."""
    return df.select(*map(stored_column, columns_of_type(df, *types)))


def drop_null_rows(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any given column. Unlike ``dropna``, supports predicate pushdown."""
    return df.filter(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))


def apply_rules(df: DataFrame, rules: Iterable[AssignmentRule]) -> DataFrame:
    """Apply conditional assignments in a single projection.

    Rules are evaluated against the input row, null conditions count as false, and later rules take
    precedence. Where no rule matches, existing columns keep their value and new columns are null.
    """
    assignments: dict[str, Column] = {}
    for condition, column, value in rules:
        if column not in assignments:
            assignments[column] = (
                stored_column(column) if column in df.columns else F.lit(None)
            )
        assignments[column] = F.when(condition, value).otherwise(assignments[column])
    return df.withColumns(assignments)


def strip_braces(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Remove braces from the given columns (default: all string columns)."""
    names = columns_of_type(df, StringType) if columns is None else columns
    return df.withColumns({name: remove_braces(stored_column(name)) for name in names})


def unpack_position(df: DataFrame, point_column: str = "SHAPE") -> DataFrame:
    """Flatten a point struct into its ``x`` and ``y`` fields, preserving column order."""
    return df.select(
        *(f"{name}.*" if name == point_column else name for name in df.columns)
    )
