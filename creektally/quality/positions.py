"""Detect positions that are missing, invalid, or far from the other records of their creek."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creektally.execution import materialize, materialize_for_join
from creektally.functions.geo import distance_m, is_usable
from creektally.operators.columns import drop_null_rows
from creektally.operators.joins import skew_safe_join, union_by_name
from creektally.operators.medians import compute_exact_medians
from creektally.plans.observations import union_observations
from creektally.plans.visits import join_to_visits
from creektally.sources.snapshot import load_all


def flag_misplaced_records(
    surveys: DataFrame,
    live_fish: DataFrame,
    carcasses: DataFrame,
    min_distance_m: float = 2_000,
    median_multiple: float = 5,
) -> DataFrame:
    """Flag live fish and carcass positions as ``unusable``, or as ``far`` from their creek's centre.

    The centre is the median position. A record is far if its distance exceeds both
    ``min_distance_m`` and a multiple of the creek's median distance, which allows for long rivers.
    """
    observations = join_to_visits(
        union_observations(live_fish, carcasses),
        drop_null_rows(surveys, "strStream"),
        "strStream",
    )
    records = materialize(
        observations.select(
            "layer", "globalid", "strStream", "SHAPE.*", is_usable().alias("usable")
        )
    )
    usable_records = records.filter("usable")
    distances = skew_safe_join(
        usable_records,
        _compute_creek_centres(usable_records),
        ["strStream"],
        spread_by="globalid",
    ).withColumn("distance_m", distance_m("centre_x", "centre_y", "x", "y"))
    median_distances = materialize_for_join(
        compute_exact_medians(
            distances, ["strStream"], "distance_m", spread_by="globalid"
        )
    )
    candidates = distances.filter(F.col("distance_m") > min_distance_m)
    outliers = skew_safe_join(
        candidates, median_distances, ["strStream"], spread_by="globalid"
    ).filter(F.col("distance_m") > median_multiple * F.col("median"))
    records_by_problem = {"far": outliers, "unusable": records.filter("NOT usable")}
    flagged = union_by_name(
        df.withColumn("problem", F.lit(problem))
        for problem, df in records_by_problem.items()
    )
    return flagged.select("layer", "globalid", "strStream", "problem", "distance_m")


def _compute_creek_centres(usable_records: DataFrame) -> DataFrame:
    coordinates = usable_records.unpivot(
        ["strStream", "globalid"], ["x", "y"], "axis", "degrees"
    )
    medians = compute_exact_medians(
        coordinates, ["strStream", "axis"], "degrees", spread_by="globalid"
    )
    centres = medians.groupBy("strStream").pivot("axis", ["x", "y"]).max("median")
    return materialize(centres.toDF("strStream", "centre_x", "centre_y"))


def position_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Report live fish and carcass records whose positions should be reviewed before mapping."""
    return flag_misplaced_records(
        *load_all(spark, folder, "surveys", "live_fish", "carcasses")
    )
