"""Redd (gravel nest) analytics: tracking by flag id and spatial proximity joins."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creektally.codes import REDD_LABELS
from creektally.execution import materialize_for_join
from creektally.functions.geo import is_usable
from creektally.functions.numbers import or_zero
from creektally.functions.text import ascii_upper
from creektally.operators.aggregates import sum_by
from creektally.operators.columns import drop_null_rows
from creektally.operators.joins import skew_safe_join
from creektally.operators.proximity import RadiusSearch
from creektally.plans.carcasses import carcasses_by_species
from creektally.plans.visits import load_visits, filter_located_visits, join_to_visits

_CREEK_YEAR_KEYS = ("strStream", "survey_year")


def get_flagged_sightings(live_fish: DataFrame) -> DataFrame:
    """Return sightings that have a redd flag id, adding the normalized id as ``redd_id``."""
    flag_id = F.trim("strReddID")
    return live_fish.filter(flag_id != "").withColumn("redd_id", ascii_upper(flag_id))


def get_geolocated_redds(
    visits: DataFrame, live_fish: DataFrame, *visit_cols: str
) -> DataFrame:
    """Return redd sightings with valid coordinates, joined to the given visit columns."""
    has_redd_count = F.col("intNumRedds") > 0
    has_redd_label = F.col("strLiveFishRedd").isin(*REDD_LABELS)
    candidates = live_fish.filter((has_redd_count | has_redd_label) & is_usable())
    joined = join_to_visits(candidates, visits, "new_protocol", *visit_cols)
    return joined.filter(has_redd_count | (has_redd_label & F.col("new_protocol")))


def build_flag_histories(visits: DataFrame, live_fish: DataFrame) -> DataFrame:
    """Summarize sighting dates, counts and species per flagged redd, creek and year."""
    species = F.col("strLiveSpecies")
    per_visit = (
        get_flagged_sightings(live_fish)
        .groupBy("parentglobalid", "redd_id")
        .agg(
            F.count("*").alias("sightings"),
            F.min(species).alias("least_species"),
            F.max(species).alias("greatest_species"),
            F.max(F.when(species.isNotNull(), F.struct("objectid", species))).alias(
                "last_named"
            ),
        )
    )
    dated_species = F.when(
        F.col("last_named").isNotNull(), F.struct("survey_day", "last_named")
    )
    has_species_conflict = ~F.min("least_species").eqNullSafe(F.max("greatest_species"))
    return (
        join_to_visits(
            per_visit, filter_located_visits(visits), *_CREEK_YEAR_KEYS, "survey_day"
        )
        .groupBy(*_CREEK_YEAR_KEYS, "redd_id")
        .agg(
            F.min("survey_day").alias("first_day"),
            F.max("survey_day").alias("last_day"),
            F.sum("sightings").alias("sightings"),
            F.count("*").alias("survey_count"),
            F.max(dated_species)["last_named"]["strLiveSpecies"].alias("species"),
            has_species_conflict.alias("species_conflict"),
        )
    )


def estimate_spawners_from_redds(
    visits: DataFrame,
    live_fish: DataFrame,
    carcasses: DataFrame,
    prior_pairs: float = 10,
) -> DataFrame:
    """Estimate spawners per creek, year and species as distinct flagged redds times fish per redd.

    Each redd represents one female, plus males according to the sex ratio of that year's new
    carcasses across all creeks. ``prior_pairs`` is a pseudocount added to each sex, which smooths
    the ratio toward 1:1 when few carcasses were sexed.
    """
    regional_keys = ["survey_year", "species"]
    histories = drop_null_rows(build_flag_histories(visits, live_fish), "species")
    redd_counts = histories.groupBy("strStream", *regional_keys).agg(
        F.count("*").alias("redds")
    )
    carcass_counts = carcasses_by_species(
        filter_located_visits(visits), carcasses.filter("intNumCarcasses > 0")
    )
    sex_counts = sum_by(
        carcass_counts.withColumnRenamed("strCarcassSpecies", "species"),
        regional_keys,
        ["intNewMales", "intNewFemales"],
    )
    males, females = (
        or_zero(name) + prior_pairs for name in ("intNewMales", "intNewFemales")
    )
    return (
        skew_safe_join(
            redd_counts,
            materialize_for_join(sex_counts),
            regional_keys,
            "left",
            spread_by="strStream",
        )
        .select(*redd_counts.columns, (1 + males / females).alias("fish_per_redd"))
        .withColumn("spawners", F.col("redds") * F.col("fish_per_redd"))
    )


def find_superimposed_redds(
    visits: DataFrame, live_fish: DataFrame, radius_m: float = 5
) -> DataFrame:
    """Find redds within ``radius_m`` of another species' earlier redds in the same creek and year."""
    redds = _build_redd_targets(visits, live_fish)
    probes = redds.withColumnRenamed("label", "own").withColumn(
        "day", F.date_sub("day", 1)
    )
    search = RadiusSearch(
        _CREEK_YEAR_KEYS, radius_m, other_kinds=True, count_matches=True
    )
    return drop_null_rows(search.run(probes, redds), "matches").select(
        "own.globalid",
        *_CREEK_YEAR_KEYS,
        F.col("matches").alias("earlier_sightings"),
        F.col("distance_m").alias("nearest_m"),
    )


def find_nearest_redds(
    visits: DataFrame, live_fish: DataFrame, carcasses: DataFrame, radius_m: float = 50
) -> DataFrame:
    """Match each carcass record to the nearest redd within ``radius_m``, if any.

    The redd must match on species, creek and year, and have been seen on or before the same day.
    """
    geolocated_carcasses = drop_null_rows(carcasses, "strCarcassSpecies").filter(
        is_usable()
    )
    carcass_records = join_to_visits(
        geolocated_carcasses,
        filter_located_visits(visits),
        *_CREEK_YEAR_KEYS,
        "survey_day",
    )
    probes = _select_spatial_join_columns(
        carcass_records, "strCarcassSpecies", F.col("globalid")
    )
    search = RadiusSearch([*_CREEK_YEAR_KEYS, "species"], radius_m)
    return search.run(probes, _build_redd_targets(visits, live_fish)).select(
        "globalid", F.col("label.globalid").alias("redd_sighting"), "distance_m"
    )


def _build_redd_targets(visits: DataFrame, live_fish: DataFrame) -> DataFrame:
    sightings_with_species = drop_null_rows(live_fish, "strLiveSpecies")
    redds = get_geolocated_redds(
        filter_located_visits(visits),
        sightings_with_species,
        *_CREEK_YEAR_KEYS,
        "survey_day",
    )
    return _select_spatial_join_columns(
        redds, "strLiveSpecies", F.struct("objectid", "globalid").alias("label")
    )


def _select_spatial_join_columns(
    records: DataFrame, species_col: str, id_col: Column
) -> DataFrame:
    return records.select(
        id_col,
        *_CREEK_YEAR_KEYS,
        F.col(species_col).alias("species"),
        F.col(species_col).alias("kind"),
        F.col("survey_day").alias("day"),
        "SHAPE.*",
    )


def redd_histories(spark: SparkSession, folder: str) -> DataFrame:
    """Track each flagged redd across a year's visits so that repeat sightings count as one redd."""
    return build_flag_histories(*load_visits(spark, folder, "live_fish"))


def escapement_from_redds(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate spawners from redds, as a cross-check on live counts unaffected by water clarity."""
    return estimate_spawners_from_redds(
        *load_visits(spark, folder, "live_fish", "carcasses")
    )


def redd_superimposition(spark: SparkSession, folder: str) -> DataFrame:
    """Report redds dug on top of another species' earlier redds, where egg loss is likely."""
    return find_superimposed_redds(*load_visits(spark, folder, "live_fish"))


def carcass_nearest_redd(spark: SparkSession, folder: str) -> DataFrame:
    """Match each carcass record to the nearest known redd, relating spawned-out fish to nests."""
    return find_nearest_redds(*load_visits(spark, folder, "live_fish", "carcasses"))
