"""Incremental refresh and restatement of previously computed totals after edits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creektally.edits.merging import apply_edits
from creektally.execution import materialize, release, new_scratch_path
from creektally.operators.aggregates import get_latest_by_key, sum_by
from creektally.operators.joins import union_by_name
from creektally.plans.carcasses import COUNTED_COLUMNS, carcasses_by_species
from creektally.plans.live_fish import count_fish_by_species
from creektally.plans.visits import to_visits, load_visits, filter_located_visits
from creektally.sources.stored_tables import KeyedTable

_VISIT_COLUMNS = ("globalid", "strStream", "dtmDate", "survey_year", "new_protocol")
_SIGHTING_COLUMNS = (
    "globalid",
    "parentglobalid",
    "strLiveSpecies",
    "strLiveSex",
    "ysnPairs",
)
_PROTOCOL_COLUMNS = ("globalid", "new_protocol")
_RECORD_KEYS = ["of_survey", "globalid"]
_APPLIED_EDITS_SCHEMA = """
    of_survey boolean, globalid string, edit_id bigint, edit_type string, new_protocol boolean,
    parentglobalid string, strLiveSpecies string, strLiveSex string, ysnPairs string
"""


class LiveTotals:
    """Persisted sighting and live fish counts per survey and species, refreshed incrementally.

    Each edited record's latest edit is stored with the totals, so a refresh can detect new edits.
    """

    def __init__(self, folder: str, visits: DataFrame, live_fish: DataFrame):
        """Open the tables for a snapshot and compute its initial totals if none are stored yet."""
        spark = visits.sparkSession
        self._visits = visits.select(*_PROTOCOL_COLUMNS)
        self._sightings = live_fish.select(*_SIGHTING_COLUMNS)
        totals = _count_live_fish(self._visits, self._sightings)
        keys = ["globalid_x", "strLiveSpecies"]
        self.table = KeyedTable(spark, f"{folder}/totals", totals.schema, keys)
        self._applied = KeyedTable(
            spark, f"{folder}/applied", _APPLIED_EDITS_SCHEMA, _RECORD_KEYS
        )
        self.table.initialize(totals)

    def refresh(self, visit_edits: DataFrame, sighting_edits: DataFrame) -> int:
        """Recompute totals for the surveys affected by new edits and return the survey count.

        The feeds may contain only the latest batches. Already applied and stale edits are ignored.
        """
        totals_version = self.table.next_version() - 1
        version = self._applied.next_version()
        self._applied.commit(version, self._new_edits(visit_edits, sighting_edits))
        affected_ids = materialize(self._touched(totals_version, version))

        def filter_affected(df: DataFrame, survey_key: str) -> DataFrame:
            return df.join(affected_ids.toDF(survey_key), survey_key, "left_semi")

        def get_current_records(
            records: DataFrame, edits: DataFrame, survey_key: str
        ) -> DataFrame:
            return filter_affected(
                apply_edits(filter_affected(records, survey_key), edits), survey_key
            )

        applied_edits = self._applied.read(version)
        visits = get_current_records(
            self._visits, applied_edits.filter("of_survey"), "globalid"
        )
        sightings = get_current_records(
            self._sightings, applied_edits.filter("NOT of_survey"), "parentglobalid"
        )
        stale_totals = filter_affected(self.table.read(), "globalid_x")
        self.table.replace(version, stale_totals, _count_live_fish(visits, sightings))
        survey_count = affected_ids.count()
        release(affected_ids)
        return survey_count

    def _new_edits(
        self, visit_edits: DataFrame, sighting_edits: DataFrame
    ) -> DataFrame:
        feeds = (
            (visit_edits, _PROTOCOL_COLUMNS, True),
            (sighting_edits, _SIGHTING_COLUMNS, False),
        )
        incoming = union_by_name(
            edits.select(
                F.lit(is_survey).alias("of_survey"), "edit_id", "edit_type", *columns
            )
            for edits, columns, is_survey in feeds
        )
        applied = self._applied.rows_for(incoming).select(
            *_RECORD_KEYS, F.col("edit_id").alias("known")
        )
        joined = get_latest_by_key(incoming, _RECORD_KEYS, "edit_id").join(
            applied, _RECORD_KEYS, "left"
        )
        return joined.filter("known IS NULL OR edit_id > known")

    def _touched(self, totals_version: int, version: int) -> DataFrame:
        """Return the IDs of surveys that were edited or had sighting changes since the last refresh.

        This spans multiple versions if a previous refresh stopped before writing its totals.
        """
        changes = self._applied.changes.read_versions(
            range(totals_version + 1, version + 1)
        )
        prior_edits = self._applied.rows_for(changes, totals_version)
        first_edits = changes.filter("NOT of_survey").join(
            prior_edits, _RECORD_KEYS, "left_anti"
        )
        originals = self._sightings.join(first_edits, "globalid", "left_semi")
        surveys = changes.filter("of_survey").select(
            F.col("globalid").alias("parentglobalid")
        )
        parent_ids = (
            df.select("parentglobalid")
            for df in (surveys, changes, prior_edits, originals)
        )
        return union_by_name(parent_ids).dropna().distinct()


def _count_live_fish(visits: DataFrame, sightings: DataFrame) -> DataFrame:
    return count_fish_by_species(visits, sightings).select(
        F.col("globalid").alias("globalid_x"),
        "strLiveSpecies",
        "sightings",
        F.col("fish").alias("intLiveFish"),
    )


def compute_carcass_restatements(
    visits: DataFrame,
    carcasses: DataFrame,
    visit_edits: DataFrame,
    carcass_edits: DataFrame,
) -> DataFrame:
    """Return pre- and post-edit new-carcass counts per creek, year and species where they differ."""
    keys = ["strStream", "survey_year", "strCarcassSpecies"]
    visits = visits.select(*_VISIT_COLUMNS)
    carcass_records = carcasses.select(*COUNTED_COLUMNS)
    snapshots = {
        "new_before": (visits, carcass_records),
        "new_after": (
            apply_edits(visits, visit_edits),
            apply_edits(carcass_records, carcass_edits),
        ),
    }
    counts = union_by_name(
        carcasses_by_species(
            filter_located_visits(snapshot_visits), snapshot_carcasses
        ).select(*keys, F.col("intNewNumCarcasses").alias(name))
        for name, (snapshot_visits, snapshot_carcasses) in snapshots.items()
    )
    difference = F.col("new_after") - F.col("new_before")
    return (
        sum_by(counts, keys)
        .withColumn("difference", difference)
        .filter("difference != 0")
    )


def live_totals_incremental_refresh(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Store the snapshot's live fish totals, refresh them from both feeds, and return the table."""
    visits, live_fish, survey_edits, sighting_edits = load_visits(
        spark, folder, "live_fish", "survey_edits", "live_fish_edits"
    )
    totals = LiveTotals(
        out or new_scratch_path(spark, "live-totals"), visits, live_fish
    )
    totals.refresh(to_visits(survey_edits), sighting_edits)
    return totals.table.read()


def carcass_totals_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Return the published per-creek totals of new carcasses that were changed by later edits."""
    visits, carcasses, survey_edits, carcass_edits = load_visits(
        spark, folder, "carcasses", "survey_edits", "carcass_edits"
    )
    return compute_carcass_restatements(
        visits, carcasses, to_visits(survey_edits), carcass_edits
    )
