"""Streaming jobs that consume the edit feeds."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from creektally import schemas
from creektally.edits.merging import EditedTable
from creektally.execution import (
    materialize,
    release,
    run_concurrently,
    new_scratch_path,
)
from creektally.functions.times import local_day, seconds_between
from creektally.operators.aggregates import sum_by
from creektally.plans.carcasses import COUNTED_COLUMNS, aggregate_carcasses
from creektally.sources.snapshot import load
from creektally.sources.stored_tables import KeyedTable
from creektally.streaming.job import StreamJob

_CARCASS_GROUP_KEYS = ("parentglobalid", "strCarcassSpecies")
_CARCASS_METRICS = ("finds", "intNumCarcasses", "intCountedLast", "intNewNumCarcasses")

_ACTIVITY_KEYS = ("sync_day", "edit_type")
_EDIT_COUNT_COLUMNS = ("edits", "delayed_edits", "clock_ahead_edits")
_ACTIVITY_SCHEMA = """
    sync_day date, edit_type string, edits bigint, delayed_edits bigint, clock_ahead_edits bigint
"""

_SEEN_BITMAP_SCHEMA = "block bigint, word bigint, bits bigint"
_BITMAP_WORD_KEYS = ["block", "word"]
# Ranges of 2**24 consecutive ids are assigned round-robin to this many blocks.
_BLOCK_BITS, _BLOCKS = 24, 1024

# An edit that takes longer than this to reach the server was queued on an offline device.
DELAY_THRESHOLD_SECONDS = 24 * 3600


class CarcassTotals(StreamJob):
    """Incrementally maintains carcass totals per survey id and species as edits arrive.

    The job also stores the carcass records, so it can retract a changed record's old contribution.
    """

    feeds = {"carcass_edits": ("edit_id", "edit_type", *COUNTED_COLUMNS)}

    def __init__(self, folder: str, carcasses: DataFrame):
        """Open the job's tables, initializing new ones from the snapshot's carcass records."""
        super().__init__(carcasses.sparkSession, folder)
        carcass_schema = StructType(
            [schemas.CARCASSES[name] for name in COUNTED_COLUMNS]
        )
        initial_totals = _compute_signed_totals(carcasses)
        self.finds = EditedTable(self.spark, f"{folder}/finds", carcass_schema)
        self.totals = KeyedTable(
            self.spark, f"{folder}/totals", initial_totals.schema, _CARCASS_GROUP_KEYS
        )
        run_concurrently(
            self.spark,
            [
                partial(self.finds.initialize, carcasses),
                partial(self.totals.initialize, initial_totals),
            ],
        )

    def process(self, batch: DataFrame, version: int) -> None:
        self.finds.merge(batch, version)
        old_rows, new_rows = self.finds.effect_of(version)
        deltas = _compute_signed_totals(old_rows, sign=-1).unionByName(
            _compute_signed_totals(new_rows)
        )
        sum_totals = partial(sum_by, keys=_CARCASS_GROUP_KEYS)
        self.totals.absorb(version, deltas, sum_totals, removed=F.col("finds") == 0)

    def result(self) -> DataFrame:
        return self.totals.read()


def _compute_signed_totals(carcasses: DataFrame, sign: int = 1) -> DataFrame:
    signed_metrics = ((sign * F.col(name)).alias(name) for name in _CARCASS_METRICS)
    return aggregate_carcasses(carcasses).select(*_CARCASS_GROUP_KEYS, *signed_metrics)


class SyncActivity(StreamJob):
    """Counts distinct sighting edits per local day and type: total, delayed and clock-ahead.

    A duplicate may arrive at any time, so every edit id must be tracked. Spark's streaming
    ``dropDuplicates`` would keep them all in executor state and send all copies of an edit to one
    task. This job deduplicates before the shuffle and stores each id as one bit in a bitmap table
    of 64-bit words. A batch reads only the blocks containing its ids, so a late edit costs one
    block read.
    """

    feeds = {"live_fish_edits": ("edit_id", "edit_type", "synced_at", "EditDate")}

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.seen = KeyedTable(
            spark,
            f"{folder}/seen",
            _SEEN_BITMAP_SCHEMA,
            _BITMAP_WORD_KEYS,
            block="block",
        )
        self.activity = KeyedTable(
            spark, f"{folder}/activity", _ACTIVITY_SCHEMA, _ACTIVITY_KEYS
        )

    def prepare(self, edits: DataFrame) -> DataFrame:
        delay_seconds = seconds_between("EditDate", "synced_at")
        edit_id = F.col("edit_id")
        one = F.lit(1).cast("long")
        return edits.select(
            F.pmod(F.shiftright(edit_id, _BLOCK_BITS), F.lit(_BLOCKS)).alias("block"),
            F.shiftright(edit_id, 6).alias("word"),
            F.call_function("shiftleft", one, edit_id.bitwiseAND(63).cast("int")).alias(
                "bits"
            ),
            local_day("synced_at").alias("sync_day"),
            "edit_type",
            one.alias("edits"),
            (delay_seconds > DELAY_THRESHOLD_SECONDS)
            .cast("long")
            .alias("delayed_edits"),
            (delay_seconds < 0).cast("long").alias("clock_ahead_edits"),
        )

    def process(self, batch: DataFrame, version: int) -> None:
        edits = materialize(batch.distinct())
        seen_bitmap = self.seen.rows_for(edits, version - 1).withColumnRenamed(
            "bits", "seen"
        )
        joined = edits.join(seen_bitmap, _BITMAP_WORD_KEYS, "left").fillna(0, ["seen"])
        new_edits = materialize(joined.filter("bits & seen = 0"))
        bitmap_updates = new_edits.groupBy(*_BITMAP_WORD_KEYS).agg(
            F.expr("bit_or(bits | seen) AS bits")
        )
        sum_counts = partial(sum_by, keys=_ACTIVITY_KEYS, measures=_EDIT_COUNT_COLUMNS)
        commits = [
            partial(self.seen.commit, version, bitmap_updates),
            partial(self.activity.absorb, version, sum_counts(new_edits), sum_counts),
        ]
        run_concurrently(self.spark, commits)
        release(edits, new_edits)

    def result(self) -> DataFrame:
        return self.activity.read()


def stream_carcass_totals_with_edits(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Load the folder's carcass records, stream their edits, and return the current totals."""
    carcasses = load(spark, folder, "carcasses")
    return CarcassTotals(
        out or new_scratch_path(spark, "carcass-totals"), carcasses
    ).replay(folder)


def stream_daily_sync_activity(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Stream the folder's sighting edits and return daily sync activity counts."""
    return SyncActivity(spark, out or new_scratch_path(spark, "sync-activity")).replay(
        folder
    )
