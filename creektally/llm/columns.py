"""Column expressions and naming helpers shared by the text operators."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creektally.functions import ColumnOrName, as_column, stored_column


def document_key() -> Column:
    """Return the key that identifies and sorts documents: id (nulls last), then text hash.

    Rows with the same id and text are duplicates of one document.
    """
    return F.struct(
        F.isnull("doc_id").alias("unnamed"),
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
    )


def utf8(text: ColumnOrName) -> Column:
    """Encode text as valid UTF-8. Null becomes empty, and malformed sequences become U+FFFD."""
    return F.make_valid_utf8(F.coalesce(as_column(text), F.lit(""))).cast("binary")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any in ``df``, ignoring case."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add every field of a struct as a column, computing the struct once."""
    temp_col = unique_column_name(df, "_record")
    with_struct = df.withColumn(temp_col, struct_col)
    names = with_struct.schema[temp_col].dataType.names
    return with_struct.withColumns(
        {name: F.col(temp_col)[name] for name in names}
    ).drop(temp_col)


def transform_texts(
    documents: DataFrame, func: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``func`` to filter rows or modify ``text``, preserving all other columns."""
    other_columns = F.struct(
        *(stored_column(name) for name in documents.columns if name != "text")
    )
    transformed = func(
        documents.select("doc_id", "text", other_columns.alias("_given"))
    )
    columns = {name: F.col("_given")[name] for name in documents.columns} | {
        "text": F.col("text")
    }
    return transformed.select(*(value.alias(name) for name, value in columns.items()))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    Spark would otherwise re-evaluate it for every array element when a lambda references it.
    """
    return F.transform(F.array(value), lambda x: func(x))[0]


def long_array(values: Sequence[int]) -> Column:
    """Build an array literal, sending all values to the JVM in a single call."""
    return F.expr(f"array({', '.join(f'{value}L' for value in values)})").cast(
        "array<long>"
    )


def range_index(key: Column, starts: Sequence[int]) -> Column:
    """Binary search ascending ``starts`` for the last index with a value <= ``key``, else 0."""
    bounds = long_array(starts)
    steps = [2**power for power in reversed(range(len(starts).bit_length()))]

    def advance(index: Column, step: Column) -> Column:
        return F.when(F.get(bounds, index + step) <= key, index + step).otherwise(index)

    return F.aggregate(long_array(steps).cast("array<int>"), F.lit(0), advance)
