"""Sessionize uploads per account, to distinguish field syncs from bulk loads and late additions."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creektally.execution import new_scratch_path
from creektally.functions.times import to_epoch_ms
from creektally.operators.columns import drop_null_rows
from creektally.sources.stored_tables import KeyedTable
from creektally.streaming.job import StreamJob

_SESSION_SCHEMA = """
    Creator string, session_start timestamp_ntz, session_end timestamp_ntz,
    sightings bigint, unnamed_sightings bigint
"""


class EntrySessions(StreamJob):
    """Sessionizes each account's sightings by creation time, splitting on gaps longer than ``gap``.

    A late sighting may extend a stored session or merge two. Sightings are pre-aggregated into time
    buckets of length ``gap``, so an account contributes at most one row per bucket to the window
    that merges them, regardless of upload size.
    """

    feeds = {"live_fish": ("Creator", "CreationDate", "strLiveSpecies")}

    def __init__(
        self, spark: SparkSession, folder: str, gap: timedelta = timedelta(minutes=30)
    ):
        super().__init__(spark, folder)
        self.gap = gap
        keys = ["Creator", "session_start"]
        self.sessions = KeyedTable(spark, f"{folder}/sessions", _SESSION_SCHEMA, keys)

    def prepare(self, live_fish: DataFrame) -> DataFrame:
        return drop_null_rows(live_fish, "Creator", "CreationDate").select(
            "Creator",
            F.col("CreationDate").alias("session_start"),
            F.col("CreationDate").alias("session_end"),
            F.lit(1).alias("sightings"),
            F.col("strLiveSpecies").isNull().cast("int").alias("unnamed_sightings"),
        )

    def process(self, batch: DataFrame, version: int) -> None:
        time_bucket = F.floor(
            to_epoch_ms("session_start") / (self.gap / timedelta(milliseconds=1))
        )
        candidate_sessions = self._within_reach(self.sessions.read(version - 1), batch)
        merged = self._merged(
            candidate_sessions.unionByName(_merge_sessions(batch, time_bucket))
        )
        self.sessions.replace(version, candidate_sessions, merged)

    def _within_reach(
        self, stored_sessions: DataFrame, intervals: DataFrame
    ) -> DataFrame:
        time_bounds = intervals.groupBy(F.col("Creator").alias("account")).agg(
            (F.min("session_start") - F.lit(self.gap)).alias("earliest"),
            (F.max("session_end") + F.lit(self.gap)).alias("latest"),
        )
        overlap_condition = (
            "Creator = account AND session_end >= earliest AND session_start <= latest"
        )
        return stored_sessions.join(time_bounds, F.expr(overlap_condition), "left_semi")

    def _merged(self, intervals: DataFrame) -> DataFrame:
        account_window = Window.partitionBy("Creator").orderBy("session_start")
        preceding_window = account_window.rowsBetween(Window.unboundedPreceding, -1)
        idle_time = F.col("session_start") - F.max("session_end").over(preceding_window)
        flagged = intervals.withColumn("opens", idle_time > F.lit(self.gap))
        return _merge_sessions(flagged, F.count_if("opens").over(account_window))

    def result(self) -> DataFrame:
        return self.sessions.read()


def _merge_sessions(intervals: DataFrame, group_key: Column) -> DataFrame:
    grouped = intervals.withColumn("pool", group_key).groupBy("Creator", "pool")
    return grouped.agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("sightings").alias("sightings"),
        F.sum("unnamed_sightings").alias("unnamed_sightings"),
    ).drop("pool")


def stream_entry_sessions(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Stream the folder's sightings into upload sessions per account."""
    return EntrySessions(spark, out or new_scratch_path(spark, "sessions")).replay(
        folder
    )
