"""Referential integrity and consistency checks for surveys, child records and consecutive visits."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creektally.codes import NO, YES
from creektally.execution import materialize
from creektally.functions.numbers import or_zero
from creektally.functions.text import ascii_lower, remove_braces
from creektally.operators.aggregates import sum_by
from creektally.operators.joins import attach_totals, skew_safe_join, union_by_name
from creektally.plans.carcasses import carcasses_by_species
from creektally.plans.visits import load_visits, filter_located_visits
from creektally.sources.snapshot import load_all


def with_child_counts(
    surveys: DataFrame, live_fish: DataFrame, carcasses: DataFrame
) -> DataFrame:
    """Add each survey's ``live_rows`` and ``carcass_rows``."""
    children = union_by_name(
        df.select("parentglobalid", F.lit(1).alias(count_col))
        for count_col, df in (("live_rows", live_fish), ("carcass_rows", carcasses))
    )
    counts = sum_by(children, ["parentglobalid"])
    return attach_totals(
        surveys, counts, "globalid", "parentglobalid", counts.columns[1:]
    )


def survey_join_key(layer: str) -> Column:
    """Return the key that joins this layer's records to their surveys."""
    return (
        remove_braces("parentglobalid")
        if layer == "observers"
        else F.col("parentglobalid")
    )


def find_dangling_links(surveys: DataFrame, records: DataFrame) -> DataFrame:
    """Return each ``link`` that matches no survey id, with its ``likely_survey`` if any."""
    survey_ids = surveys.select(F.col("globalid").alias("link"))
    unmatched_links = (
        records.groupBy("link").count().join(survey_ids, "link", "left_anti")
    )
    normalized_ids = surveys.groupBy(_normalize_id("globalid").alias("loose")).agg(
        F.min("globalid").alias("likely_survey")
    )
    return unmatched_links.join(
        normalized_ids, _normalize_id("link") == F.col("loose"), "left"
    ).drop("loose")


def find_orphans(
    surveys: DataFrame, live_fish: DataFrame, carcasses: DataFrame, observers: DataFrame
) -> DataFrame:
    """Return records with no matching survey, with the reason and the likely intended survey.

    Each distinct parent id is checked once, and only the few unmatched ids are joined back.
    """
    parent_id = F.col("parentglobalid")
    layers = {"live_fish": live_fish, "carcasses": carcasses, "observers": observers}
    records = union_by_name(
        df.select(
            F.lit(layer).alias("layer"),
            "globalid",
            parent_id,
            survey_join_key(layer).alias("link"),
        )
        for layer, df in layers.items()
    )
    dangling_links = materialize(find_dangling_links(surveys, records))
    reason = (
        F.when(parent_id.isNull(), "null_parent")
        .when(F.col("likely_survey").isNotNull(), "misspelled")
        .otherwise("unknown_parent")
    )
    orphans = skew_safe_join(
        records,
        dangling_links,
        ["link"],
        spread_by="globalid",
        match_nulls=True,
        row_counts="count",
    )
    return orphans.select(
        "layer", "globalid", parent_id, reason.alias("reason"), "likely_survey"
    )


def _normalize_id(id_col: str) -> Column:
    return ascii_lower(remove_braces(id_col))


def find_flag_conflicts(
    surveys: DataFrame, live_fish: DataFrame, carcasses: DataFrame
) -> DataFrame:
    """Return each survey and layer whose presence flag is not supported by its child records."""
    flag_structs = [
        F.struct(
            F.lit(layer).alias("layer"),
            F.col(flag_col).alias("flag"),
            F.col(count_col).alias("child_rows"),
        )
        for layer, flag_col, count_col in (
            ("live_fish", "ysnLiveFish", "live_rows"),
            ("carcasses", "ysnCarcasses", "carcass_rows"),
        )
    ]
    layer_flags = with_child_counts(surveys, live_fish, carcasses).select(
        "globalid", "strStream", F.inline(F.array(*flag_structs))
    )
    flag = F.col("flag")
    is_empty = F.col("child_rows") == 0
    problem = (
        F.when(flag == NO, F.when(~is_empty, "no_but_recorded"))
        .when(flag == YES, F.when(is_empty, "yes_but_empty"))
        .when(is_empty, "unconfirmed_zero")
    )
    checked = layer_flags.select(
        "globalid", "layer", "strStream", "flag", "child_rows", problem.alias("problem")
    )
    return checked.filter(F.col("problem").isNotNull())


def compute_recount_excess(visits: DataFrame, carcasses: DataFrame) -> DataFrame:
    """Compare recounted carcasses with the previous survey day's total, per creek, day and species."""
    keys = ["strStream", "survey_day", "strCarcassSpecies"]
    species_counts = carcasses_by_species(
        filter_located_visits(visits), carcasses, "left"
    )
    daily_totals = sum_by(species_counts, keys, ["intCountedLast", "intNumCarcasses"])

    # Both windows hold at most one row per calendar day and species.
    creek_window = Window.partitionBy("strStream").orderBy(F.unix_date("survey_day"))
    previous_day = F.max("survey_day").over(
        creek_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    species_window = Window.partitionBy("strStream", "strCarcassSpecies").orderBy(
        "survey_day"
    )
    found_last_visit = F.lag("survey_day").over(species_window) == F.col("previous_day")
    previous_total = or_zero(
        F.when(found_last_visit, F.lag("found").over(species_window))
    )
    excess = F.greatest(F.col("counted_last") - F.col("previous_total"), F.lit(0))
    return (
        daily_totals.toDF(*keys, "counted_last", "found")
        .withColumn("previous_day", previous_day)
        .withColumn("previous_total", previous_total)
        .filter("counted_last > 0")
        .select(
            *keys,
            "counted_last",
            "previous_day",
            "previous_total",
            excess.alias("excess")
        )
    )


def orphan_records(spark: SparkSession, folder: str) -> DataFrame:
    """List the live fish, carcass and observer records that the report's joins drop."""
    return find_orphans(
        *load_all(spark, folder, "surveys", "live_fish", "carcasses", "observers")
    )


def presence_flag_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Report surveys whose fish or carcass flags contradict their records, such as false zeros."""
    return find_flag_conflicts(
        *load_all(spark, folder, "surveys", "live_fish", "carcasses")
    )


def carcass_recount_check(spark: SparkSession, folder: str) -> DataFrame:
    """Show where more carcasses were marked as already counted than the last visit found."""
    return compute_recount_excess(*load_visits(spark, folder, "carcasses"))
