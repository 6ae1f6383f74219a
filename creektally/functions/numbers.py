"""Null-safe arithmetic that treats missing counts as zero."""

from collections.abc import Iterable
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from creektally.functions import ColumnOrName, as_column


def or_zero(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def row_sum(*values: ColumnOrName) -> Column:
    """Sum columns row-wise, treating null as 0."""
    return reduce(add, map(or_zero, values))


def total(value: ColumnOrName) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return or_zero(F.sum(value))


def ratio_or_zero(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide two columns, returning 0 if the denominator is 0 or either value is null."""
    return or_zero(F.try_divide(numerator, denominator))


def deterministic_sum(value: ColumnOrName) -> Column:
    """Sum a column as decimals with 15 places, so the result does not depend on row order."""
    return total(as_column(value).cast("decimal(36,15)")).cast("double")


def fractions(values: Iterable[float]) -> Column:
    """Build an ``array<double>`` literal, such as the coefficients of a fitted model."""
    sql_literals = ", ".join(f"{float(value)!r}D" for value in values)
    return F.expr(f"CAST(array({sql_literals}) AS array<double>)")
