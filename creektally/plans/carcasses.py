"""Counting rules for carcass records.

Carcasses remain for weeks, so crews flag those counted on the previous visit. If the flag is null,
a decomposed carcass is treated as previously counted and a fresh one as new.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creektally.codes import (
    DECOMPOSED,
    FEMALE,
    FRESH,
    JUVENILE,
    MALE,
    NO,
    UNKNOWN_SEX,
    YES,
)
from creektally.functions.numbers import or_zero
from creektally.operators.aggregates import sum_by
from creektally.operators.columns import AssignmentRule, apply_rules, drop_null_rows
from creektally.plans.visits import checked_total, load_visits, try_total
from creektally.sources.snapshot import load

# Maps each sex code to its counter column for new carcasses.
NEW_BY_SEX = {
    MALE: "intNewMales",
    FEMALE: "intNewFemales",
    JUVENILE: "intNewJuveniles",
    UNKNOWN_SEX: "intNewUnknown",
}
COUNTERS = ("intNumCarcasses", "intCountedLast", *NEW_BY_SEX.values())

# Input columns required to count carcasses.
COUNTED_COLUMNS = (
    "globalid",
    "parentglobalid",
    "strCarcassSpecies",
    "strCarcassSex",
    "strDecomposedFresh",
    "intNumCarcasses",
    "ysnCountedLast",
)


def counted_last() -> Column:
    """Return the ``ysnCountedLast`` flag, inferring it from the decay state when null."""
    decay = F.col("strDecomposedFresh")
    return F.coalesce(
        "ysnCountedLast", F.when(decay == DECOMPOSED, YES).when(decay == FRESH, NO)
    )


def new_carcasses() -> Column:
    """Return a record's carcass count, or 0 if it was previously counted. Never null."""
    return F.when(counted_last() == YES, 0).otherwise(or_zero("intNumCarcasses"))


def classify_carcasses(carcasses: DataFrame) -> DataFrame:
    """Assign each record's count to at most one counter: previously counted, or new by sex."""
    flag = counted_last()
    sex = F.col("strCarcassSex")
    count = F.col("intNumCarcasses")
    recount_rule = AssignmentRule(flag == YES, "intCountedLast", count)
    new_carcass_rules = (
        AssignmentRule((flag == NO) & (sex == code), name, count)
        for code, name in NEW_BY_SEX.items()
    )
    return apply_rules(carcasses, [recount_rule, *new_carcass_rules])


def aggregate_carcasses(carcasses: DataFrame) -> DataFrame:
    """Count records (``finds``) and sum counters by ``parentglobalid`` and non-null species.

    ``intNewNumCarcasses`` covers all carcasses not previously counted. It includes records with a
    missing or unrecognised sex or flag, so it can exceed the sum of the four per-sex counters.
    """
    classified = classify_carcasses(carcasses).withColumn("finds", F.lit(1))
    keys = ["parentglobalid", "strCarcassSpecies"]
    return _with_new_carcasses(
        sum_by(classified, keys, ["finds", *COUNTERS], keep_null_keys=False)
    )


def carcasses_by_species(
    visits: DataFrame,
    carcasses: DataFrame,
    how: str = "inner",
    keep_unnamed: bool = False,
) -> DataFrame:
    """Join visits to the totals described in ``aggregate_carcasses``.

    Null species are included if ``keep_unnamed`` is set. Records are aggregated before the join, so
    only sums are shuffled and a bulk upload under one survey does not cause skew. An overflowing
    sum raises an error only if its visit is in ``visits``.
    """
    filtered = (
        carcasses if keep_unnamed else drop_null_rows(carcasses, "strCarcassSpecies")
    )
    sums = (
        classify_carcasses(filtered)
        .groupBy("parentglobalid", "strCarcassSpecies")
        .agg(
            F.count("*").alias("finds"),
            *(try_total(name).alias(name) for name in COUNTERS)
        )
    )
    return (
        visits.join(sums, F.expr("globalid = parentglobalid"), how)
        .withColumns({name: checked_total(name, name, "finds") for name in COUNTERS})
        .transform(_with_new_carcasses)
        .drop("parentglobalid")
    )


def _with_new_carcasses(sums: DataFrame) -> DataFrame:
    return sums.withColumn(
        "intNewNumCarcasses", F.expr("intNumCarcasses - intCountedLast")
    )


def carcass_classify(spark: SparkSession, folder: str) -> DataFrame:
    """Classify every record, with or without a survey, as previously counted or new by sex."""
    classified = classify_carcasses(load(spark, folder, "carcasses"))
    return classified.select("globalid", "parentglobalid", *COUNTERS)


def carcass_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return total, recounted and new carcasses per survey and non-null species, for all years."""
    return carcasses_by_species(*load_visits(spark, folder, "carcasses")).select(
        F.col("globalid").alias("globalid_x"),
        "strCarcassSpecies",
        *COUNTERS,
        "intNewNumCarcasses"
    )
