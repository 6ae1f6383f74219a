"""Counting rules for live fish sightings.

Under the old protocol each sighting is one fish, so a paired sighting counts as half a pair. Under
the new protocol a sighting can also be a redd or a whole pair. A whole pair counts as one male and
one female regardless of the recorded sex.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creektally.codes import FEMALE, MALE, REDD_LABELS, UNKNOWN_SEX, YES
from creektally.functions.numbers import row_sum
from creektally.operators.aggregates import sum_by
from creektally.operators.columns import drop_null_rows
from creektally.plans.visits import (
    checked_total,
    filter_countable_visits,
    load_visits,
    join_to_visits,
    try_total,
)

FISH_COUNTERS = ("intMales", "intFemales", "intUnknown")
COUNTERS = ("intNumRedds", "intReddBuilding", "dblPairs", *FISH_COUNTERS)
BY_SPECIES = ("strLiveSpecies",)
# A run is the return of one species to one creek in one year.
RUN_KEYS = ("strStream", "survey_year", "strLiveSpecies")


def counters(new_protocol: Column) -> dict[str, Column]:
    """Build a sighting's six counter expressions for its protocol, null where no rule applies."""
    one = F.lit(1).cast("long")
    sex = F.col("strLiveSex")
    is_paired = F.col("ysnPairs") == YES
    is_whole_pair = new_protocol & is_paired
    has_redd_label = new_protocol & F.col("strLiveFishRedd").isin(*REDD_LABELS)
    return {
        "intNumRedds": F.when(has_redd_label, one).otherwise(F.col("intNumRedds")),
        "intReddBuilding": F.when(F.col("ysnReddBuilding") == YES, one),
        "dblPairs": F.when(is_whole_pair, 1.0).when(is_paired, 0.5),
        "intMales": F.when(is_whole_pair | (sex == MALE), one),
        "intFemales": F.when(is_whole_pair | (sex == FEMALE), one),
        "intUnknown": F.when(sex == UNKNOWN_SEX, one),
    }


def protocol_name(new_protocol: Column) -> Column:
    """Return ``new``, ``old``, or null if the protocol is unknown."""
    return F.when(new_protocol, "new").when(~new_protocol, "old")


def with_counters(sightings: DataFrame) -> DataFrame:
    """Add counter columns based on ``new_protocol``. All are null where the protocol is null."""
    new_protocol = F.col("new_protocol")
    has_protocol = new_protocol.isNotNull()
    return sightings.withColumns(
        {
            name: F.when(has_protocol, value)
            for name, value in counters(new_protocol).items()
        }
    )


def live_totals(
    visits: DataFrame, live_fish: DataFrame, how: str = "inner"
) -> DataFrame:
    """Sum the counters and ``intLiveFish`` per visit and species, including null species.

    A left join keeps visits with no counted sightings, with 0 fish and null counters.
    """
    totals = sum_per_visit(visits, live_fish, counters, BY_SPECIES, how)
    return totals.withColumn("intLiveFish", row_sum(*FISH_COUNTERS))


def count_fish_by_species(
    visits: DataFrame, live_fish: DataFrame, how: str = "inner"
) -> DataFrame:
    """Count ``sightings`` and ``fish`` per visit and species.

    ``old_fish`` and ``new_fish`` hold the count that each protocol would produce.
    """
    return sum_per_visit(visits, live_fish, fish_measure, BY_SPECIES, how)


def count_fish_by_visit(visits: DataFrame, live_fish: DataFrame) -> DataFrame:
    """Return one row per visit with its total ``fish`` across all species, or 0 if it had none."""
    return sum_per_visit(visits, live_fish, fish_measure, (), "left").fillna(
        0, ["fish"]
    )


def count_daily_fish(visits: DataFrame, live_fish: DataFrame) -> DataFrame:
    """Sum ``fish`` per run and ``survey_day``, excluding null species and days with no fish."""
    positive_counts = count_fish_by_species(
        filter_countable_visits(visits), drop_null_rows(live_fish, *BY_SPECIES)
    ).filter("fish > 0")
    return sum_by(positive_counts, [*RUN_KEYS, "survey_day"], ["fish"])


def fish_measure(new_protocol: Column) -> dict[str, Column]:
    """Return the ``fish`` count (0 to 3) that a sighting represents under its protocol."""
    counter_exprs = counters(new_protocol)
    return {"fish": row_sum(*(counter_exprs[name] for name in FISH_COUNTERS))}


def sum_per_visit(
    visits: DataFrame,
    live_fish: DataFrame,
    measures: Callable[[Column], dict[str, Column]],
    group_columns: Sequence[str],
    how: str,
) -> DataFrame:
    """Aggregate protocol-dependent measures *before* joining to visits, which hold the protocol.

    Sightings are summed under both protocols, then the sums for each visit's protocol are selected.
    Only sums are shuffled, so a bulk upload under one survey ID does not cause skew. An overflowing
    sum raises an error only if it is selected for a visit.
    """
    old_measures = measures(F.lit(False))
    new_measures = measures(F.lit(True))
    sums = live_fish.groupBy("parentglobalid", *group_columns).agg(
        F.count("*").alias("sightings"),
        *(
            try_total(value).alias(f"old_{name}")
            for name, value in old_measures.items()
        ),
        *(
            try_total(value).alias(f"new_{name}")
            for name, value in new_measures.items()
        ),
    )
    join_condition = F.expr("globalid = parentglobalid AND new_protocol IS NOT NULL")

    def select_total(name: str) -> Column:
        return checked_total(
            f"if(new_protocol, new_{name}, old_{name})", name, "sightings"
        )

    joined = visits.join(sums, join_condition, how)
    return joined.withColumns({name: select_total(name) for name in old_measures}).drop(
        "parentglobalid"
    )


def live_fish_counters(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sightings from all years with their survey's protocol and derived counters."""
    visits, live_fish = load_visits(spark, folder, "live_fish")
    return with_counters(join_to_visits(live_fish, visits, "new_protocol")).select(
        F.col("parentglobalid").alias("globalid_x"),
        F.col("globalid").alias("globalid_y"),
        protocol_name(F.col("new_protocol")).alias("protocol"),
        *COUNTERS,
    )


def live_fish_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Sum live fish, pairs and redds per survey and species, for all years and both protocols."""
    return live_totals(*load_visits(spark, folder, "live_fish")).select(
        F.col("globalid").alias("globalid_x"), *BY_SPECIES, *COUNTERS, "intLiveFish"
    )
