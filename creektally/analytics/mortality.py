"""Carcass analytics: spawner sex ratios and reconciliation of carcass counts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creektally.codes import NO, YES
from creektally.execution import materialize
from creektally.functions.numbers import total
from creektally.operators.aggregates import sum_by, with_group_aggregates
from creektally.plans.carcasses import NEW_BY_SEX, carcasses_by_species, counted_last
from creektally.plans.visits import load_visits, filter_located_visits


def compute_female_shares(visits: DataFrame, carcasses: DataFrame) -> DataFrame:
    """Count new male and female carcasses and compute the female share per creek, year and species."""

    def female_share(males: Column, females: Column) -> Column:
        return females / (males + females)

    regional_keys = ["survey_year", "strCarcassSpecies"]
    sexed_carcasses = (
        carcasses_by_species(
            filter_located_visits(visits), carcasses.filter("intNumCarcasses > 0")
        )
        .withColumnsRenamed({"intNewMales": "males", "intNewFemales": "females"})
        .filter("males + females > 0")
    )
    creek_totals = materialize(
        sum_by(sexed_carcasses, ["strStream", *regional_keys], ["males", "females"])
    )
    return with_group_aggregates(
        creek_totals.withColumn(
            "female_share", female_share(F.col("males"), F.col("females"))
        ),
        regional_keys,
        female_share(F.sum("males"), F.sum("females")).alias("regional_share"),
        spread_by="strStream",
    )


def count_carcass_outcomes(visits: DataFrame, carcasses: DataFrame) -> DataFrame:
    """Count records and carcasses per year and outcome. The counts sum to the table's totals."""
    counted_last_flag = counted_last()
    record_outcome = (
        F.when(F.col("strCarcassSpecies").isNull(), "no_species")
        .when(counted_last_flag == YES, "counted_last")
        .when(
            (counted_last_flag == NO) & F.col("strCarcassSex").isin(*NEW_BY_SEX),
            "new_by_sex",
        )
        .when(counted_last_flag == NO, "new_without_sex")
        .otherwise("unclassified")
    )
    outcome_counts = carcasses.groupBy(
        "parentglobalid", record_outcome.alias("outcome")
    ).agg(F.count("*").alias("finds"), total("intNumCarcasses").alias("carcass_total"))
    outcome = (
        F.when(F.col("globalid").isNull(), "no_survey")
        .when(F.col("survey_year").isNull(), "no_date")
        .otherwise(F.col("outcome"))
    )
    joined = outcome_counts.join(
        visits, F.col("parentglobalid") == F.col("globalid"), "left"
    )
    keys = ["survey_year", "outcome"]
    return sum_by(
        joined.withColumn("outcome", outcome), keys, ["finds", "carcass_total"]
    )


def carcass_sex_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Report the female share of new carcasses per creek, year and species, with the regional share."""
    return compute_female_shares(*load_visits(spark, folder, "carcasses"))


def carcass_count_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile all entered carcasses with the summary, giving the reason for any exclusions."""
    return count_carcass_outcomes(*load_visits(spark, folder, "carcasses"))
