"""Fast monitoring queries on the sightings table, using mergeable sketches and aggregates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creektally.analytics.redds import get_flagged_sightings
from creektally.functions.times import seconds_between
from creektally.operators.aggregates import sum_by
from creektally.operators.columns import drop_null_rows
from creektally.operators.joins import union_by_name
from creektally.plans.visits import load_visits, filter_located_visits, join_to_visits
from creektally.sources.snapshot import load

# 2**14 buckets give distinct counts a standard error of 0.8 percent.
_HLL_BUCKET_BITS = 14
# Approximate quantiles have a relative rank error of at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
_LAG_PERCENTILES = (50, 90, 99)


def estimate_distinct_redds(visits: DataFrame, live_fish: DataFrame) -> DataFrame:
    """Estimate distinct flagged redds per year and species, per year, and overall.

    Subtotals merge the HyperLogLog sketches, so they count a redd reported under two species once.
    """
    keys = ["survey_year", "strLiveSpecies"]
    flagged_sightings = get_flagged_sightings(
        drop_null_rows(live_fish, "strLiveSpecies")
    )
    redd_hash = F.xxhash64("strStream", "survey_year", "redd_id")
    sketches = (
        join_to_visits(
            flagged_sightings, filter_located_visits(visits), "strStream", "survey_year"
        )
        .groupBy(*keys)
        .agg(
            F.count("*").alias("rows"),
            F.hll_sketch_agg(redd_hash, _HLL_BUCKET_BITS).alias("sketch"),
        )
    )
    rollup = sketches.rollup(*keys).agg(
        F.sum("rows").alias("sightings"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("redds_estimate"),
    )
    # A rollup on empty input has no grand total, so add a zero row to guarantee one.
    return sum_by(
        union_by_name([rollup, visits.sparkSession.sql("SELECT 0 AS sightings")]), keys
    )


def compute_entry_lag_quantiles(visits: DataFrame, live_fish: DataFrame) -> DataFrame:
    """Estimate yearly quantiles of the hours between a visit and the creation of its sightings."""
    timestamped_sightings = drop_null_rows(live_fish, "CreationDate")
    lag_micros = (seconds_between("dtmDate", "CreationDate") * 1_000_000).cast("long")
    lag_hours = lag_micros / 3_600_000_000
    probabilities = [percent / 100 for percent in _LAG_PERCENTILES]
    quantiles = F.percentile_approx(lag_hours, probabilities, _QUANTILE_ACCURACY)
    return (
        join_to_visits(
            timestamped_sightings,
            drop_null_rows(visits, "dtmDate"),
            "survey_year",
            "dtmDate",
        )
        .groupBy("survey_year")
        .agg(
            F.count("*").alias("sightings"),
            *(
                quantiles[i].alias(f"lag_p{percent}")
                for i, percent in enumerate(_LAG_PERCENTILES)
            ),
        )
    )


def find_heavy_hitter_surveys(
    live_fish: DataFrame, min_percent: float = 1
) -> DataFrame:
    """Return the survey ids that account for at least ``min_percent`` percent of sightings.

    Sightings arrive clustered by survey, so partial aggregation reduces them to about one row per
    survey before the shuffle. This makes exact counts cheap enough that no sketch is needed.
    """
    sightings = drop_null_rows(live_fish, "parentglobalid")
    total_sightings = sightings.select(F.count("*")).scalar()
    return (
        sightings.groupBy("parentglobalid")
        .agg(F.count("*").alias("sightings_estimate"))
        .withColumn("total_sightings", total_sightings)
        .filter(
            100 * F.col("sightings_estimate") >= min_percent * F.col("total_sightings")
        )
    )


def approx_distinct_redds(spark: SparkSession, folder: str) -> DataFrame:
    """Report approximate distinct counts of flagged redds per year and species, with subtotals."""
    return estimate_distinct_redds(*load_visits(spark, folder, "live_fish"))


def approx_entry_lag_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Report approximate data entry lag for sightings, to judge when a year's report is final."""
    return compute_entry_lag_quantiles(*load_visits(spark, folder, "live_fish"))


def approx_heavy_surveys(spark: SparkSession, folder: str) -> DataFrame:
    """Report survey ids with a disproportionate share of all sightings, such as bulk uploads."""
    return find_heavy_hitter_surveys(load(spark, folder, "live_fish"))
