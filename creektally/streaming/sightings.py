"""Running aggregates per creek, year and species, from a stream of sightings.

Both jobs reload the stored visits for every batch, so they pick up newly added surveys. A sighting
whose survey is not stored by then is dropped as an orphan and is never reprocessed.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creektally.execution import new_scratch_path
from creektally.operators.columns import drop_null_rows
from creektally.plans.live_fish import RUN_KEYS, count_fish_by_species
from creektally.plans.visits import (
    filter_countable_visits,
    load_visits,
    filter_located_visits,
)
from creektally.sources.stored_tables import KeyedTable
from creektally.streaming.job import StreamJob

_RUN_SCHEMA = "strStream string, survey_year int, strLiveSpecies string"


def make_visits_loader(spark: SparkSession, folder: str) -> Callable[[], DataFrame]:
    """Return a function that reloads a data folder's visits on each call."""
    return lambda: load_visits(spark, folder)[0]


class RunTotals(StreamJob):
    """Maintains sighting counts, live fish totals and the latest sighting day for stored visits."""

    feeds = {
        "live_fish": ("parentglobalid", "strLiveSpecies", "strLiveSex", "ysnPairs")
    }

    def __init__(
        self, spark: SparkSession, folder: str, visits_loader: Callable[[], DataFrame]
    ):
        super().__init__(spark, folder)
        self.open_visits = visits_loader
        schema = f"{_RUN_SCHEMA}, sightings bigint, live_total bigint, latest_day date"
        self.totals = KeyedTable(self.spark, f"{folder}/totals", schema, RUN_KEYS)

    def process(self, batch: DataFrame, version: int) -> None:
        visit_counts = count_fish_by_species(
            filter_countable_visits(self.open_visits()), batch
        ).withColumnsRenamed({"fish": "live_total", "survey_day": "latest_day"})
        self.totals.absorb(
            version, _aggregate_run_totals(visit_counts), _aggregate_run_totals
        )

    def result(self) -> DataFrame:
        return self.totals.read()


def _aggregate_run_totals(parts: DataFrame) -> DataFrame:
    return parts.groupBy(*RUN_KEYS).agg(
        F.sum("sightings").alias("sightings"),
        F.sum("live_total").alias("live_total"),
        F.max("latest_day").alias("latest_day"),
    )


class FirstArrivals(StreamJob):
    """Tracks the first sighting per creek, year and species, updated when an earlier one syncs."""

    feeds = {"live_fish": ("parentglobalid", "strLiveSpecies", "objectid", "globalid")}

    def __init__(
        self, spark: SparkSession, folder: str, visits_loader: Callable[[], DataFrame]
    ):
        super().__init__(spark, folder)
        self.open_visits = visits_loader
        sighting_type = "struct<first_day: date, objectid: bigint, globalid_y: string, globalid_x: string>"
        schema = f"{_RUN_SCHEMA}, first {sighting_type}"
        self.arrivals = KeyedTable(self.spark, f"{folder}/arrivals", schema, RUN_KEYS)

    def prepare(self, live_fish: DataFrame) -> DataFrame:
        return drop_null_rows(live_fish, "strLiveSpecies")

    def process(self, batch: DataFrame, version: int) -> None:
        first_per_visit = batch.groupBy(
            F.col("parentglobalid").alias("visit"), "strLiveSpecies"
        ).agg(F.min(F.struct("objectid", "globalid")).alias("sighting"))
        sighting = F.struct(
            F.col("survey_day").alias("first_day"),
            F.col("sighting.objectid"),
            F.col("sighting.globalid").alias("globalid_y"),
            F.col("visit").alias("globalid_x"),
        )
        visit_sightings = filter_located_visits(self.open_visits()).join(
            first_per_visit, F.col("globalid") == F.col("visit")
        )
        candidates = visit_sightings.groupBy(*RUN_KEYS).agg(
            F.min(sighting).alias("first")
        )
        previous_arrivals = self.arrivals.read(version - 1).withColumnRenamed(
            "first", "announced"
        )
        joined = candidates.join(previous_arrivals, list(RUN_KEYS), "left")
        self.arrivals.commit(
            version, joined.filter("announced IS NULL OR first < announced")
        )

    def announcements(self, version: int) -> DataFrame:
        """Return the first arrivals inserted or updated in the given version."""
        return _flatten_arrivals(self.arrivals.changes.read_versions([version]))

    def result(self) -> DataFrame:
        return _flatten_arrivals(self.arrivals.read())


def _flatten_arrivals(arrivals: DataFrame) -> DataFrame:
    return arrivals.select(
        *RUN_KEYS, "first.first_day", "first.globalid_x", "first.globalid_y"
    )


def stream_live_fish_totals(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Stream the folder's sightings into in-season live counts per creek, year and species."""
    out = out or new_scratch_path(spark, "run-totals")
    return RunTotals(spark, out, make_visits_loader(spark, folder)).replay(folder)


def stream_first_arrivals(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Stream the folder's sightings and return the first arrival per creek, year and species."""
    out = out or new_scratch_path(spark, "arrivals")
    return FirstArrivals(spark, out, make_visits_loader(spark, folder)).replay(folder)
