"""Detect observers listed on two creeks at once, which indicates a wrong date, time or crew.

A placeholder name can appear on thousands of surveys in one day, so surveys are never compared
pairwise. Each observer's day is aggregated by minute, which bounds its size regardless of the
number of surveys, and each survey is then compared with that aggregate.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creektally.execution import materialize
from creektally.functions.clocks import clock_minutes
from creektally.operators.aggregates import with_group_aggregates
from creektally.operators.joins import skew_safe_join
from creektally.plans.roster import get_crew_members
from creektally.plans.visits import load_visits, filter_located_visits

_OBSERVER_DAY_KEYS = ("observer_name", "survey_day")


def find_overlapping_shifts(visits: DataFrame, observers: DataFrame) -> DataFrame:
    """Return the conflict count and longest overlap for each double-booked observer and survey."""
    shifts = materialize(_find_multi_creek_shifts(visits, observers))
    overlap_counts = _with_overlap_count(shifts, shifts, _OBSERVER_DAY_KEYS, "anywhere")
    overlap_counts = _with_overlap_count(
        overlap_counts, shifts, [*_OBSERVER_DAY_KEYS, "strStream"], "on_own_creek"
    )
    conflicts = overlap_counts.withColumn(
        "clashes", F.expr("anywhere - on_own_creek")
    ).filter("clashes > 0")

    def overlap_minutes(other: Column) -> Column:
        minutes = F.least("end", other["end"]) - F.greatest("start", other["start"])
        return F.when(other["strStream"] != F.col("strStream"), minutes)

    return skew_safe_join(
        conflicts,
        _find_latest_shift_ends(shifts),
        _OBSERVER_DAY_KEYS,
        spread_by="globalid",
    ).select(
        "observer_name",
        "globalid",
        "survey_day",
        "clashes",
        F.array_max(F.transform("longest", overlap_minutes)).alias(
            "max_overlap_minutes"
        ),
    )


def _find_multi_creek_shifts(visits: DataFrame, observers: DataFrame) -> DataFrame:
    timed_visits = filter_located_visits(visits).withColumns(
        {
            "start": clock_minutes("dtmManualTimeStart"),
            "end": clock_minutes("dtmManualTimeEnd"),
        }
    )
    valid_visits = timed_visits.filter(F.col("end") > F.col("start"))
    crews = get_crew_members(
        valid_visits, observers, "strStream", "survey_day", "start", "end"
    )
    shifts = materialize(crews.withColumnRenamed("parentglobalid", "globalid"))
    has_multiple_creeks = (F.min("strStream") != F.max("strStream")).alias("travelled")
    return with_group_aggregates(
        shifts, _OBSERVER_DAY_KEYS, has_multiple_creeks, spread_by="globalid"
    ).filter("travelled")


def _with_overlap_count(
    df: DataFrame, shifts: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Count the group's shifts that start before each row ends, minus those ended by its start."""
    events_by_minute = (
        shifts.unpivot(list(keys), ["start", "end"], "event", "minute")
        .groupBy(*keys, "event", "minute")
        .count()
    )
    timelines = events_by_minute.groupBy(*keys).agg(
        F.collect_list(F.struct("event", "minute", "count")).alias("timeline")
    )

    def accumulate_overlaps(acc: Column, entry: Column) -> Column:
        has_started = (entry["event"] == "start") & (entry["minute"] < F.col("end"))
        has_ended = (entry["event"] == "end") & (entry["minute"] <= F.col("start"))
        return acc + F.when(has_started, entry["count"]).when(
            has_ended, -entry["count"]
        ).otherwise(0)

    overlap_count = F.aggregate("timeline", F.lit(0).cast("long"), accumulate_overlaps)
    joined = skew_safe_join(df, timelines, keys, spread_by="globalid")
    return joined.withColumn(output_col, overlap_count).drop("timeline")


def _find_latest_shift_ends(shifts: DataFrame) -> DataFrame:
    """Collect the two latest-ending creeks per observer, day and start minute.

    Keeping two ensures that one differs from the creek of the shift being compared.
    """
    latest_ends = shifts.groupBy(*_OBSERVER_DAY_KEYS, "start", "strStream").agg(
        F.max("end").alias("end")
    )
    rank = F.row_number().over(
        Window.partitionBy(*_OBSERVER_DAY_KEYS, "start").orderBy(F.desc("end"))
    )
    top_two = latest_ends.withColumn("place", rank).filter("place <= 2")
    return top_two.groupBy(*_OBSERVER_DAY_KEYS).agg(
        F.collect_list(F.struct("start", "end", "strStream")).alias("longest")
    )


def observer_double_booking(spark: SparkSession, folder: str) -> DataFrame:
    """Report surveys with an observer who was listed on another creek at the same time."""
    return find_overlapping_shifts(*load_visits(spark, folder, "observers"))
