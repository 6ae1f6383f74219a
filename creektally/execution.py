"""Execution helpers: materialization to shared storage, caching and concurrent actions."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache, partial
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from creektally.functions import ColumnOrName
from creektally.sources import folders

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_ROW_GROUP_BYTES = 128 * 2**20
_MIN_TASK_BYTES = 2**20
_PROCESS_TEMP_DIR_LOCK = threading.Lock()
_MATERIALIZED_PATHS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_SCOPED_TABLES: ContextVar[list[DataFrame]] = ContextVar("working_tables")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """A new path below ``spark.checkpoint.dir``.

    Only a local session may leave that unset. It then gets a temporary folder that lasts as long
    as the Python process.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        with _PROCESS_TEMP_DIR_LOCK:
            root = f"file://{_get_process_temp_dir().name}"
    return f"{root.rstrip('/')}/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, **write_options) -> DataFrame:
    """Compute a DataFrame once by writing it to shared storage and reading it back.

    This truncates the lineage in a way that tolerates executor loss, and gives the planner the
    actual size of the result.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "stage")
    rows.write.save(path, "parquet", **write_options)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    _MATERIALIZED_PATHS[materialized_df] = path
    _SCOPED_TABLES.get([]).append(materialized_df)
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by ``materialize``. Call after their last read.

    Other DataFrames are ignored, so only directories created by this process are ever deleted.
    """
    for df in dfs:
        if path := _MATERIALIZED_PATHS.pop(df, None):
            file_system, hadoop_path = folders.resolve_path(df.sparkSession, path)
            file_system.delete(hadoop_path, True)


@contextmanager
def releasing_working_tables() -> Iterator[None]:
    """Release the tables materialized in this context on exit. Write any results before exiting."""
    scoped_tables = []
    token = _SCOPED_TABLES.set(scoped_tables)
    try:
        yield
    finally:
        _SCOPED_TABLES.reset(token)
        release(*scoped_tables)


def materialize_with_cleanup(build_fn: Callable[..., DataFrame], *args) -> DataFrame:
    """Materialize ``build_fn(*args)`` and release the intermediate tables it created."""
    with releasing_working_tables():
        materialize(build_fn(*args))
        result = _SCOPED_TABLES.get().pop()
    _SCOPED_TABLES.get([]).append(result)
    return result


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, (partial(materialize, df) for df in dfs)
    )


def materialize_for_join(agg_df: DataFrame) -> DataFrame:
    """Materialize an aggregate before joining it back to its input, unless already broadcastable.

    Spark estimates an aggregate at about the size of its input, so it would otherwise shuffle the
    large side of the join before detecting that the aggregate is small enough to broadcast.
    """
    return agg_df if is_broadcastable(agg_df) else materialize(agg_df)


def run_concurrently(spark: SparkSession, actions: Iterable[Callable]) -> list:
    """Run independent Spark actions concurrently to improve cluster utilization.

    Waits for all actions to finish before returning their results or raising the first failure.
    """
    with ThreadPoolExecutor() as pool:
        thread_targets = (
            inheritable_thread_target(spark)(action) for action in actions
        )
        futures = [pool.submit(copy_context().run, target) for target in thread_targets]
    return [future.result() for future in futures]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of the context. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether the estimated output or total input size is within the broadcast threshold."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    plan = rows._jdf.queryExecution().optimizedPlan()
    return min(_estimate_plan_bytes(plan), _estimate_input_bytes(plan)) <= threshold


def repartition_if_needed(
    rows: DataFrame, partition_key: ColumnOrName, effort: int = 1
) -> DataFrame:
    """Repartition a DataFrame with low read parallelism before expensive per-row work.

    Parquet files split only at row group boundaries, so a modest single-file table is read by one
    task. A DataFrame with enough parallelism is returned unchanged. ``partition_key`` should have
    high cardinality. ``effort`` is the relative cost per input byte; higher values target more
    partitions.
    """
    input_bytes = _estimate_input_bytes(rows._jdf.queryExecution().analyzed())
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(parallelism, input_bytes * effort // _MIN_TASK_BYTES)
    if (
        2 * (input_bytes // _ROW_GROUP_BYTES) >= num_partitions
        or 2 * len(rows.inputFiles()) >= num_partitions
    ):
        return rows
    return rows.repartition(num_partitions, partition_key)


def get_input_roots(rows: DataFrame) -> set[str]:
    """Return the root paths of a DataFrame's file sources, without listing their contents."""
    leaves = _scala_seq_to_list(rows._jdf.queryExecution().analyzed().collectLeaves())
    relations = (
        leaf.relation() for leaf in leaves if leaf.nodeName() == "LogicalRelation"
    )
    fs_relations = (
        r for r in relations if r.getClass().getSimpleName() == "HadoopFsRelation"
    )
    return {
        root.toString()
        for r in fs_relations
        for root in _scala_seq_to_list(r.location().rootPaths())
    }


def _scala_seq_to_list(sequence) -> list:
    return [sequence.apply(index) for index in range(sequence.size())]


def _estimate_input_bytes(plan) -> int:
    return sum(map(_estimate_plan_bytes, _scala_seq_to_list(plan.collectLeaves())))


def _estimate_plan_bytes(plan) -> int:
    return int(str(plan.stats().sizeInBytes()))


@cache
def _get_process_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="creektally-", ignore_cleanup_errors=True)
