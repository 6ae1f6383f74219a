"""Helpers for running this package's Python code inside Spark tasks."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2 * 2**20


def prepare_workers(spark: SparkSession) -> None:
    """Add this package to the Python workers' ``PYTHONPATH`` and limit the Arrow batch size.

    Remote workers need the package installed or shipped with ``--py-files``. Several copies of each
    batch are held outside the JVM heap, so a small limit is applied unless the session already
    configures one.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    import_root = str(Path(__file__).parents[2])
    environment = spark.sparkContext.environment
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if import_root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, import_root])


def make_arrow_udf(
    spark: SparkSession, func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Wrap a function over Arrow arrays as a UDF.

    The UDF is marked nondeterministic only to stop Spark from inlining it into a downstream filter,
    which would evaluate it twice.
    """
    prepare_workers(spark)
    return F.arrow_udf(func, return_type).asNondeterministic()


def each(values: pa.Array) -> Iterator:
    """Lazily convert Arrow values to Python objects to avoid holding a second copy of the batch."""
    return (value.as_py() for value in values)
