"""Detect records resubmitted under new ids. The record with the lowest objectid is the original."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creektally.execution import materialize, materialize_for_join
from creektally.functions.geo import is_usable
from creektally.operators.aggregates import with_group_aggregates
from creektally.operators.columns import drop_null_rows, unpack_position
from creektally.operators.joins import skew_safe_join
from creektally.operators.ordering import with_running_total
from creektally.quality.links import with_child_counts
from creektally.sources.snapshot import load, load_all

VISIT_DEDUP_KEYS = (
    "strStream",
    "dtmDate",
    "dtmManualTimeStart",
    "dtmManualTimeEnd",
    "Creator",
)
SIGHTING_DEDUP_KEYS = (
    "parentglobalid",
    "x",
    "y",
    "strLiveSpecies",
    "strLiveSex",
    "ysnPairs",
    "ysnReddBuilding",
    "intNumRedds",
    "strLiveFishRedd",
    "strReddID",
)


def find_duplicate_records(records: DataFrame, dedup_keys: Sequence[str]) -> DataFrame:
    """Return all records with duplicate ``dedup_keys``, adding ``original_id`` and ``copies``.

    Nearly all records are unique, so a first pass shuffles only a hash of the keys. Records with a
    repeated hash are then grouped by the keys themselves, treating nulls as equal.
    """
    hashed = records.select(
        "globalid", "objectid", *dedup_keys, F.xxhash64(*dedup_keys).alias("hash")
    )
    duplicate_hashes = materialize_for_join(
        hashed.groupBy("hash").count().filter(F.col("count") > 1)
    )
    candidates = materialize(
        skew_safe_join(
            hashed,
            duplicate_hashes,
            ["hash"],
            "left_semi",
            spread_by="globalid",
            row_counts="count",
        )
    )
    grouped = with_group_aggregates(
        candidates,
        dedup_keys,
        F.min_by("globalid", F.struct("objectid", "globalid")).alias("original_id"),
        F.count("*").alias("copies"),
        spread_by="globalid",
    )
    return grouped.filter("copies > 1").drop("hash")


def find_duplicate_visits(
    surveys: DataFrame, live_fish: DataFrame, carcasses: DataFrame
) -> DataFrame:
    """Return all surveys that share creek, date, times and creator, with their child row counts."""
    duplicates = find_duplicate_records(
        drop_null_rows(surveys, "strStream", "dtmDate"), VISIT_DEDUP_KEYS
    )
    duplicate_ids = duplicates.select("globalid", "original_id", "copies")
    return with_child_counts(duplicate_ids, live_fish, carcasses)


def find_duplicate_sightings(live_fish: DataFrame) -> DataFrame:
    """Return sightings that match an earlier one on survey, exact position and all entered values."""
    valid_sightings = unpack_position(
        drop_null_rows(live_fish, "parentglobalid").filter(is_usable())
    )
    id_cols = ("globalid", "objectid", "parentglobalid", "original_id")
    duplicates = find_duplicate_records(valid_sightings, SIGHTING_DEDUP_KEYS).select(
        *id_cols
    )
    ranked = with_running_total(duplicates, ["original_id"], ["objectid", "globalid"])
    return ranked.filter("running_total > 1").select(
        "globalid",
        "parentglobalid",
        "original_id",
        F.col("running_total").alias("copy_no"),
    )


def duplicate_surveys(spark: SparkSession, folder: str) -> DataFrame:
    """Report visits that were submitted more than once."""
    return find_duplicate_visits(
        *load_all(spark, folder, "surveys", "live_fish", "carcasses")
    )


def duplicate_sightings(spark: SparkSession, folder: str) -> DataFrame:
    """Report sightings resubmitted under new ids, which inflate the live counts."""
    return find_duplicate_sightings(load(spark, folder, "live_fish"))
