"""Join the survey and sighting streams, regardless of arrival order."""

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creektally.codes import PROTOCOL_CUTOVER
from creektally.execution import (
    cached,
    materialize,
    materialize_for_join,
    release,
    run_concurrently,
    new_scratch_path,
)
from creektally.functions.times import seconds_between
from creektally.operators.aggregates import get_latest_by_key
from creektally.operators.columns import drop_null_rows
from creektally.operators.joins import union_by_name
from creektally.plans.live_fish import protocol_name
from creektally.plans.visits import to_visits
from creektally.sources.stored_tables import AppendOnlyTable, KeyedTable
from creektally.streaming.job import StreamJob

_SURVEY_SCHEMA = (
    "globalid_x string, strStream string, protocol string, survey_created timestamp_ntz"
)
_SIGHTING_SCHEMA = (
    "globalid_y string, globalid_x string, strLiveSpecies string, created timestamp_ntz"
)
_MATCH_SCHEMA = """
    globalid_y string, globalid_x string, strStream string, strLiveSpecies string,
    protocol string, lag_ms bigint
"""


class SightingMatcher(StreamJob):
    """Appends each sighting created within ``max_lag`` of its survey, enriched with survey fields.

    A stream-stream join would either drop late records at a watermark or keep every sighting in
    state indefinitely, with a bulk upload skewed into one partition. This job buffers a sighting
    only until its survey arrives. If a survey is redelivered, its first delivery is kept.
    A sighting must be delivered only once.
    """

    feeds = {
        "surveys": ("globalid", "strStream", "dtmDate", "CreationDate"),
        "live_fish": ("globalid", "parentglobalid", "strLiveSpecies", "CreationDate"),
    }

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        max_lag: timedelta = timedelta(hours=24),
        cutover: datetime = PROTOCOL_CUTOVER,
    ):
        super().__init__(spark, folder)
        self.max_lag = max_lag
        self.cutover = cutover
        self.surveys = KeyedTable(
            spark, f"{folder}/surveys", _SURVEY_SCHEMA, ["globalid_x"]
        )
        self.waiting = KeyedTable(
            spark, f"{folder}/waiting", _SIGHTING_SCHEMA, ["globalid_y"]
        )
        self.matches = AppendOnlyTable(spark, f"{folder}/matches", _MATCH_SCHEMA)

    def prepare(self, surveys: DataFrame, live_fish: DataFrame) -> DataFrame:
        visits = to_visits(surveys, cutover=self.cutover).select(
            F.col("globalid").alias("globalid_x"),
            "strStream",
            protocol_name(F.col("new_protocol")).alias("protocol"),
            F.col("CreationDate").alias("survey_created"),
        )
        sightings = drop_null_rows(
            live_fish, "globalid", "parentglobalid", "CreationDate"
        ).select(
            F.col("globalid").alias("globalid_y"),
            F.col("parentglobalid").alias("globalid_x"),
            "strLiveSpecies",
            F.col("CreationDate").alias("created"),
        )
        return union_by_name([visits, sightings])

    def process(self, batch: DataFrame, version: int) -> None:
        is_survey = F.col("globalid_y").isNull()
        survey_keys = materialize_for_join(batch.select("globalid_x").distinct())
        existing_surveys = materialize(self.surveys.rows_for(survey_keys, version - 1))
        batch_surveys = batch.filter(is_survey).select(*self.surveys.columns)
        deduplicated = get_latest_by_key(
            batch_surveys, ["globalid_x"], F.struct(*batch_surveys.columns)
        )
        self.surveys.commit(
            version, deduplicated.join(existing_surveys, "globalid_x", "left_anti")
        )
        new_surveys = self.surveys.changes.read_versions([version]).select(
            *existing_surveys.columns
        )

        parent_surveys = existing_surveys.unionByName(new_surveys).withColumn(
            "found", F.lit(True)
        )
        batch_sightings = batch.filter(~is_survey).select(*self.waiting.columns)
        # Buffered sightings can only match surveys that are new in this batch.
        buffered_matches = self.waiting.read(version - 1).join(
            new_surveys, "globalid_x"
        )
        buffered_matches = buffered_matches.withColumns(
            {"found": F.lit(True), "waited": F.lit(True)}
        )
        joined = union_by_name(
            [
                buffered_matches,
                batch_sightings.join(parent_surveys, "globalid_x", "left"),
            ]
        )
        with cached(joined.fillna(False, ["found", "waited"])) as joined_sightings:
            self._commit(joined_sightings, version)
        release(survey_keys, existing_surveys)

    def _commit(self, joined_sightings: DataFrame, version: int) -> None:
        lag = seconds_between("survey_created", "created")
        within_max_lag = joined_sightings.filter(
            F.abs(lag) <= self.max_lag.total_seconds()
        )
        matches = within_max_lag.withColumn("lag_ms", (lag * 1000).cast("long"))
        buffer_changes = joined_sightings.filter(F.col("found") == F.col("waited"))
        commits = [
            partial(self.matches.append, matches, version),
            partial(self.waiting.commit, version, buffer_changes, F.col("found")),
        ]
        run_concurrently(self.spark, commits)

    def result(self) -> DataFrame:
        return self.matches.read()


def stream_survey_sighting_match(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Stream the folder's surveys and sightings together, and return the matched sightings."""
    return SightingMatcher(spark, out or new_scratch_path(spark, "matches")).replay(
        folder
    )
