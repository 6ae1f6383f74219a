"""Incrementally updated tables stored as versioned Parquet datasets.

Each batch writes only its changed rows, as one new version. A version becomes visible once it is
complete and is never rewritten, so retrying a batch after a failure is idempotent. Each table
supports one writer at a time.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from creektally.execution import materialize, release
from creektally.operators.aggregates import get_latest_by_key
from creektally.operators.joins import join_on
from creektally.sources import folders
from creektally.sources.datasets import is_finished, write_dataset

REMOVED_COLUMN = "removed"


class AppendOnlyTable:
    """An append-only table in which ``<folder>/version=<n>`` holds the rows added by version n."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.folder = folder
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.partition_by = partition_by

    def append(self, df: DataFrame, version: int) -> None:
        """Write ``df`` as the given version, unless that version is already committed."""
        df = df.repartition(*self.partition_by) if self.partition_by else df
        path = self._path(version)
        write_dataset(
            df.select(*self.schema.names), path, partition_by=self.partition_by
        )

    def has(self, version: int) -> bool:
        """Return whether a version is committed."""
        return is_finished(self.spark, self._path(version))

    def versions(self) -> list[int]:
        """List committed versions, ascending. With one writer, only the last can be incomplete."""
        names = folders.list_names(self.spark, self.folder)
        versions = sorted(
            int(n.removeprefix("version=")) for n in names if n.startswith("version=")
        )
        return versions if versions and self.has(versions[-1]) else versions[:-1]

    def newest_version(self) -> int:
        """Return the latest committed version, or -1 if there is none."""
        return max(self.versions(), default=-1)

    def read(self) -> DataFrame:
        """Read the rows of all committed versions."""
        return self.read_versions(self.versions()).drop("version")

    def read_versions(self, versions: Sequence[int]) -> DataFrame:
        """Read the given versions, including the ``version`` partition column."""
        schema = StructType(self.schema.fields[:]).add("version", "long")
        if not versions:
            return self.spark.createDataFrame([], schema).limit(0)
        reader = self.spark.read.schema(schema).option("basePath", self.folder)
        return reader.parquet(*map(self._path, versions)).select(*schema.names)

    def _path(self, version: int) -> str:
        return f"{self.folder}/version={version}"


class KeyedTable:
    """A merge-on-read table with one row per key and null-safe key matching.

    ``<folder>/full`` holds full snapshots and ``<folder>/changes`` holds each version's upserts and
    deletes. Reads apply the changes on top of the preceding snapshot, and compaction writes a new
    snapshot every ``compact_every`` versions. Reading a given version therefore scans a bounded
    number of directories, regardless of the table's age.

    ``block`` optionally names a key column with at most a few thousand distinct values. Snapshots
    are then partitioned by that column, which lets ``rows_for`` prune partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        keys: Sequence[str],
        compact_every: int = 50,
        block: str | None = None,
    ):
        self.keys = list(keys)
        self.compact_every = compact_every
        self.block = block
        self._copies = AppendOnlyTable(
            spark, f"{folder}/full", schema, [block] if block else []
        )
        self.columns = self._copies.schema.names
        change_schema = StructType(self._copies.schema.fields[:]).add(
            REMOVED_COLUMN, "boolean"
        )
        self.changes = AppendOnlyTable(spark, f"{folder}/changes", change_schema)

    def initialize(self, df: DataFrame) -> None:
        """Write the initial snapshot as version 0, unless it is already committed."""
        self._copies.append(df, 0)

    def next_version(self) -> int:
        """Return the version number for the next commit."""
        return max(self.changes.newest_version(), 0) + 1

    def read(self, through: int | None = None) -> DataFrame:
        """Read the current rows, or the rows as of version ``through``."""
        snapshot_versions, change_versions = self._versions(through)
        snapshot_df = self._copies.read_versions(snapshot_versions).drop("version")
        if not change_versions:
            return snapshot_df
        changes_df = self.changes.read_versions(change_versions)
        unchanged_df = join_on(
            snapshot_df, changes_df.select(*self.keys), self.keys, "left_anti"
        )
        return unchanged_df.unionByName(self._newest(changes_df, len(change_versions)))

    def rows_for(self, keys_df: DataFrame, through: int | None = None) -> DataFrame:
        """Look up the rows whose keys occur in ``keys_df``, deduplicating only the matches."""
        snapshot_versions, change_versions = self._versions(through)
        snapshot_df = self._copies.read_versions(snapshot_versions).withColumn(
            REMOVED_COLUMN, F.lit(False)
        )
        history_df = snapshot_df.unionByName(
            self.changes.read_versions(change_versions)
        )
        if self.block:
            partition_values = keys_df.agg(F.collect_set(self.block)).first()[0]
            history_df = history_df.filter(F.col(self.block).isin(partition_values))
        matched_df = join_on(
            history_df, keys_df.select(*self.keys), self.keys, "left_semi"
        )
        return self._newest(matched_df, len(snapshot_versions + change_versions))

    def commit(
        self, version: int, df: DataFrame, removed: Column | bool = False
    ) -> None:
        """Atomically upsert the rows of ``df``, or delete their keys where ``removed`` is true.

        Versions start at 1, and keys must be unique within a commit.
        """
        self.changes.append(df.withColumn(REMOVED_COLUMN, F.lit(removed)), version)
        if version - max(self._last_copy(version), 0) >= self.compact_every:
            self._copies.append(self.read(through=version), version)

    def replace(self, version: int, before: DataFrame, after: DataFrame) -> None:
        """Replace the stored rows in ``before`` with ``after``, committing only the diff."""
        old_df, new_df = (
            df.select(
                F.struct(*self.keys).alias("key"), F.struct(*self.columns).alias(alias)
            )
            for alias, df in (("old", before), ("new", after))
        )
        diff_df = old_df.join(new_df, "key", "full").filter(
            ~F.col("old").eqNullSafe(F.col("new"))
        )
        df = diff_df.select(F.coalesce("new", "old").alias("row"), "new").select(
            "row.*", "new"
        )
        self.commit(version, df, removed=F.col("new").isNull())

    def absorb(
        self,
        version: int,
        incoming_df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        removed: Column | bool = False,
    ) -> None:
        """Union a batch with the stored rows for its keys, reduce with ``merge_fn`` and commit."""
        batch_df = materialize(incoming_df.select(*self.columns))
        existing_df = self.rows_for(batch_df, through=version - 1)
        self.commit(version, merge_fn(existing_df.unionByName(batch_df)), removed)
        release(batch_df)

    def _last_copy(self, through: int) -> int:
        return next(filter(self._copies.has, range(through, -1, -1)), -1)

    def _versions(self, through: int | None) -> tuple[list[int], list[int]]:
        """Return the latest snapshot version, if any, and the change versions after it."""
        through = self.next_version() - 1 if through is None else through
        snapshot_version = self._last_copy(through)
        change_versions = filter(
            self.changes.has, range(snapshot_version + 1, through + 1)
        )
        return [snapshot_version] if snapshot_version >= 0 else [], list(
            change_versions
        )

    def _newest(self, history_df: DataFrame, num_versions: int) -> DataFrame:
        latest_df = (
            get_latest_by_key(history_df, self.keys, "version")
            if num_versions > 1
            else history_df
        )
        return latest_df.filter(~F.col(REMOVED_COLUMN)).select(*self.columns)
