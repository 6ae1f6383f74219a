"""Idempotent writes and validated reads for datasets and dataset bundles.

A dataset is a directory of files, and a bundle is a directory of datasets. Either is complete once
it has a ``_SUCCESS`` marker. Writing to a complete dataset is a no-op, which makes every job in
this package safe to restart.
"""

import logging
import uuid
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from creektally.execution import run_concurrently
from creektally.functions import stored_column
from creektally.operators.columns import columns_of_type
from creektally.sources import folders
from creektally.sources.footers import read_parquet_schema

log = logging.getLogger(__name__)

FILE_FORMATS = ("parquet", "orc", "json", "csv")
SUCCESS_MARKER = "_SUCCESS"
SUCCESS_MARKER_OPTION = "mapreduce.fileoutputcommitter.marksuccessfuljobs"

# Use RFC 4180 quoting so that padding, backslashes and line breaks survive a round trip.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class UnfinishedOutputError(RuntimeError):
    """Raised when an output is missing or only partially written."""


def read_table(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    file_format: str = "parquet",
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Read a Parquet, ORC, JSON or CSV table, optionally selecting only ``columns``.

    For CSV, struct columns in ``schema`` are parsed from JSON, and empty strings are read as null.
    """
    if file_format == "csv":
        df = _read_csv(spark, path, schema)
    else:
        df = spark.read.load(path, file_format, schema)
    return df if columns is None else df.select(*columns)


def is_finished(spark: SparkSession, path: str) -> bool:
    """Return whether a dataset or bundle has a success marker."""
    return folders.exists(spark, f"{path}/{SUCCESS_MARKER}")


def mark_finished(spark: SparkSession, folder: str) -> None:
    """Add a success marker to a directory that was not produced by a single Spark write."""
    folders.touch(spark, f"{folder}/{SUCCESS_MARKER}")


def require_finished(spark: SparkSession, path: str) -> None:
    """Raise ``UnfinishedOutputError`` if a dataset or bundle is missing or incomplete."""
    if not is_finished(spark, path):
        raise UnfinishedOutputError(f"{path} is missing or was not written to its end")


def require_empty_path(spark: SparkSession, path: str) -> None:
    """Raise if ``path`` is not empty, so a write cannot reuse or modify existing data."""
    if folders.list_names(spark, path):
        raise FileExistsError(f"{path} already exists and is not an empty folder")


def read_dataset(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Read a dataset written by ``write_dataset``, after checking that it is complete."""
    require_finished(spark, path)
    if schema is None and file_format == "parquet":
        schema = read_parquet_schema(spark, path)
    return read_table(spark, folders.literally(path), schema, file_format)


def write_dataset(
    rows: DataFrame,
    path: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
) -> None:
    """Write a dataset unless it is already complete, archiving any partial output first."""
    spark = rows.sparkSession
    if is_finished(spark, path):
        log.info("Keeping finished %s", path)
        return
    output_prefixes = (
        "part-",
        "_temporary",
        ".",
        *(f"{name}=" for name in partition_by),
    )
    if not all(
        name.startswith(output_prefixes) for name in folders.list_names(spark, path)
    ):
        raise FileExistsError(f"{path} holds files that no stopped run has left there")
    move_to_archive(spark, path, "_unfinished")

    options = {SUCCESS_MARKER_OPTION: True}
    if file_format == "csv":
        struct_columns = columns_of_type(rows, StructType)
        rows = rows.withColumns(
            {name: F.to_json(stored_column(name)) for name in struct_columns}
        )
        options |= _CSV_OPTIONS
    rows.write.save(path, file_format, partitionBy=list(partition_by), **options)
    log.info("Wrote %s", path)


def write_bundle(
    datasets: Mapping[str, DataFrame],
    folder: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
) -> None:
    """Write datasets concurrently under ``folder``, adding a success marker once all complete."""
    spark = next(iter(datasets.values())).sparkSession
    run_concurrently(
        spark,
        (
            partial(write_dataset, df, f"{folder}/{name}", file_format, partition_by)
            for name, df in datasets.items()
        ),
    )
    mark_finished(spark, folder)


def move_to_archive(spark: SparkSession, path: str, archive_dir: str) -> None:
    """Move ``path``, if it exists, into the hidden sibling directory ``archive_dir``."""
    if folders.exists(spark, path):
        parent, sep, name = path.rstrip("/").rpartition("/")
        folders.move(
            spark, path, f"{parent}{sep}{archive_dir}/{uuid.uuid4().hex}/{name}"
        )


def _read_csv(spark: SparkSession, path: str, schema: StructType | None) -> DataFrame:
    if schema is None:
        return spark.read.csv(path, **_CSV_OPTIONS)
    structs = {f.name: f.dataType for f in schema if isinstance(f.dataType, StructType)}
    flat_fields = [
        StructField(f.name, StringType()) if f.name in structs else f for f in schema
    ]
    return spark.read.csv(path, StructType(flat_fields), **_CSV_OPTIONS).withColumns(
        {
            name: F.from_json(stored_column(name), data_type)
            for name, data_type in structs.items()
        }
    )
