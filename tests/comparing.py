"""Helpers for order-insensitive result comparison, with a small floating-point tolerance."""

import math
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from creektally.statements import with_shared_ctes


def collect_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as plain tuples, preserving their order."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def run_sql(folder: str, sql: str) -> pa.Table:
    """Run a DuckDB statement over the tables of a data folder."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def fetch_sql_rows(folder: str, sql: str) -> list[tuple]:
    """Run a SQL statement with the shared CTEs available and return its rows."""
    return collect_rows(run_sql(folder, with_shared_ctes(sql)))


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
):
    """Assert that both inputs have the same rows, including duplicates, in any order."""
    actual_rows, expected_rows = (
        sorted(
            collect_rows(data) if isinstance(data, DataFrame) else map(tuple, data),
            key=_sort_key,
        )
        for data in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_same_table(actual: DataFrame, expected: pa.Table):
    """Assert that both tables have the same column names, types and rows."""
    table = actual.toArrow()
    assert _get_column_types(table) == _get_column_types(
        expected
    ), f"{_get_column_types(table)} != {_get_column_types(expected)}"
    assert_same_rows(collect_rows(table), collect_rows(expected))


def get_file_mtimes(folder: str) -> dict[str, int]:
    """Return the modification time of every file under a folder, for detecting changes."""
    return {
        str(p): p.stat().st_mtime_ns for p in Path(folder).rglob("*") if p.is_file()
    }


def count_jobs(spark: SparkSession, action: Callable) -> int:
    """Run an action and return the number of Spark jobs it triggered."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setJobGroup(job_group, "counted")
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return len(sc.statusTracker().getJobIdsForGroup(job_group))


def count_shuffled_rows(df: DataFrame) -> list[int]:
    """Execute a DataFrame and return the number of rows written by each shuffle."""

    def iter_shuffle_counts(node) -> Iterator[int]:
        name = node.nodeName()
        if name == "Exchange":
            yield node.metrics().apply("shuffleRecordsWritten").value()
        if name == "AdaptiveSparkPlan":
            yield from iter_shuffle_counts(node.executedPlan())
        elif name.endswith("QueryStage"):
            yield from iter_shuffle_counts(node.plan())
        for index in range(node.children().size()):
            yield from iter_shuffle_counts(node.children().apply(index))

    df.collect()
    return list(iter_shuffle_counts(df._jdf.queryExecution().executedPlan()))


@contextmanager
def settings(spark: SparkSession, changes: dict[str, str | None]) -> Iterator[None]:
    """Temporarily override session config. A value of None resets the key to Spark's default."""

    def apply_conf(conf: dict[str, str | None]) -> None:
        for key, value in conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)

    original_conf = {key: spark.conf.get(key, None) for key in changes}
    apply_conf(changes)
    try:
        yield
    finally:
        apply_conf(original_conf)


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]


def _sort_key(row: tuple) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [f"{value:.5g}" for value in row if isinstance(value, float)]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-8, abs_tol=1e-7)
    if isinstance(left, dict) and isinstance(right, dict):
        return left.keys() == right.keys() and all(
            map(_values_match, left.values(), right.values())
        )
    return left == right
