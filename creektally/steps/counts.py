"""Steps that derive, aggregate and join counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creektally.codes import DECOMPOSED, FRESH, NO, YES
from creektally.functions.numbers import row_sum
from creektally.operators.aggregates import sum_by
from creektally.operators.columns import AssignmentRule, apply_rules
from creektally.operators.joins import attach_lookup, attach_totals, join_children
from creektally.plans.carcasses import (
    COUNTERS,
    NEW_BY_SEX,
    classify_carcasses,
    counted_last,
)
from creektally.plans.roster import rosters
from creektally.sources.snapshot import load, load_all

_CARCASS_GROUP_KEYS = ("parentglobalid", "strCarcassSpecies")


def impute_recount_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Impute missing carcass recount flags from decay state, marking the imputed rows."""
    is_missing = F.col("ysnCountedLast").isNull()
    decay = F.col("strDecomposedFresh")
    rules = [
        AssignmentRule(is_missing & (decay == DECOMPOSED), "ysnCountedLast", YES),
        AssignmentRule(is_missing & (decay == FRESH), "ysnCountedLast", NO),
        AssignmentRule(is_missing, "gap", "open"),
        AssignmentRule(is_missing & decay.isin(DECOMPOSED, FRESH), "gap", "filled"),
    ]
    carcasses = apply_rules(load(spark, folder, "carcasses"), rules)
    return carcasses.select("globalid", "strDecomposedFresh", "ysnCountedLast", "gap")


def split_counts_by_recount_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Copy each carcass count to ``recounted`` or ``first_seen``, or to neither if unknown."""
    count = F.col("intNumCarcasses")
    rules = [
        AssignmentRule(counted_last() == YES, "recounted", count),
        AssignmentRule(counted_last() == NO, "first_seen", count),
    ]
    carcasses = apply_rules(load(spark, folder, "carcasses"), rules)
    return carcasses.select("globalid", count, "recounted", "first_seen")


def fill_missing_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Fill null carcass counts with 0, preserving nulls in ``intCountedLast``."""
    carcasses = classify_carcasses(load(spark, folder, "carcasses")).fillna(
        0, ["intNumCarcasses"]
    )
    return carcasses.select("globalid", "intNumCarcasses", "intCountedLast")


def sum_new_carcasses_of_known_sex(spark: SparkSession, folder: str) -> DataFrame:
    """Sum the four per-sex counters of each carcass record, treating null as 0."""
    carcasses = classify_carcasses(load(spark, folder, "carcasses"))
    return carcasses.select(
        "globalid", row_sum(*NEW_BY_SEX.values()).alias("new_by_sex")
    )


def subtract_recounted_carcasses(spark: SparkSession, folder: str) -> DataFrame:
    """Subtract recounts from carcass totals per survey ID and species, propagating null sums."""
    groups = classify_carcasses(load(spark, folder, "carcasses")).groupBy(
        *_CARCASS_GROUP_KEYS
    )
    found = F.sum("intNumCarcasses")
    recounted = F.sum("intCountedLast")
    return groups.agg(
        found.alias("found"),
        recounted.alias("recounted"),
        (found - recounted).alias("remaining"),
    )


def sum_raw_redds(spark: SparkSession, folder: str) -> DataFrame:
    """Sum raw redd counts per survey ID and species, including groups with null keys."""
    keys = ["parentglobalid", "strLiveSpecies"]
    return sum_by(
        load(spark, folder, "live_fish"), keys, ["intNumRedds"], keep_null_keys=True
    )


def sum_raw_carcasses(spark: SparkSession, folder: str) -> DataFrame:
    """Sum raw carcass counts per survey ID and species, excluding rows with null keys."""
    carcasses = load(spark, folder, "carcasses")
    return sum_by(
        carcasses, _CARCASS_GROUP_KEYS, ["intNumCarcasses"], keep_null_keys=False
    )


def sum_all_carcass_counters(spark: SparkSession, folder: str) -> DataFrame:
    """Sum every numeric column of the classified carcasses, matching the 2022 edition."""
    carcasses = classify_carcasses(load(spark, folder, "carcasses"))
    return sum_by(
        carcasses.select("globalid", *_CARCASS_GROUP_KEYS, *COUNTERS),
        _CARCASS_GROUP_KEYS,
        None,
        False,
    )


def join_surveys_with_rosters(spark: SparkSession, folder: str) -> DataFrame:
    """Left join surveys to their rosters. The roster is null for surveys with no observers."""
    surveys, observers = load_all(spark, folder, "surveys", "observers")
    parents = surveys.select("globalid", "strStream")
    return attach_lookup(parents, rosters(observers), "globalid", "parentglobalid")


def join_sightings_with_surveys(spark: SparkSession, folder: str) -> DataFrame:
    """Join each sighting's creation time and creator (``_y``) to those of its survey (``_x``)."""
    surveys, live_fish = load_all(spark, folder, "surveys", "live_fish")
    shared_columns = ("globalid", "CreationDate", "Creator")
    return join_children(
        surveys.select(*shared_columns, "strStream"),
        live_fish.select(*shared_columns, "parentglobalid", "strLiveSpecies"),
    )


def join_surveys_with_raw_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Left join surveys to per-species record and carcass counts. ``finds`` is 0 if unmatched."""
    surveys, carcasses = load_all(spark, folder, "surveys", "carcasses")
    carcass_records = carcasses.withColumn("finds", F.lit(1))
    totals = sum_by(carcass_records, _CARCASS_GROUP_KEYS, ["finds", "intNumCarcasses"])
    parents = surveys.select("globalid", "ysnCarcasses")
    return attach_totals(parents, totals, "globalid", "parentglobalid", ["finds"])
