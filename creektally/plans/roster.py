"""Build the observer roster for each survey."""

from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creektally.functions.text import full_name, remove_braces
from creektally.operators.aggregates import concat_by
from creektally.operators.columns import drop_null_rows, strip_braces
from creektally.operators.joins import attach_lookup
from creektally.plans.visits import join_to_visits
from creektally.sources.snapshot import load

_NAME_PARTS = ("strFirstName", "strLastName")


def rosters(
    observers: DataFrame, on_null: Literal["error", "skip"] = "skip"
) -> DataFrame:
    """Aggregate observers by survey into ``strFullName`` (source order) and ``observer_count``."""
    return _concat_names(_strip_parent_id_braces(observers), on_null)


def with_roster(
    visits: DataFrame, observers: DataFrame, braced_ids: bool = False
) -> DataFrame:
    """Add ``strFullName``. Set ``braced_ids`` if the surveys' own ids are also wrapped in braces."""
    join_key = remove_braces("globalid") if braced_ids else F.col("globalid")
    survey_ids = visits.select(join_key.alias("parentglobalid"))
    matched_observers = _strip_parent_id_braces(observers).join(
        survey_ids, "parentglobalid", "left_semi"
    )
    names_by_survey = _concat_names(matched_observers, "skip").drop("observer_count")
    return attach_lookup(visits, names_by_survey, join_key, "parentglobalid")


def get_crew_members(
    visits: DataFrame, observers: DataFrame, *columns: str
) -> DataFrame:
    """Return distinct (``parentglobalid``, ``observer_name``) pairs with the given visit columns."""
    valid_observers = _strip_parent_id_braces(
        drop_null_rows(observers, "parentglobalid", *_NAME_PARTS)
    )
    observer_names = valid_observers.select(
        "parentglobalid", full_name(*_NAME_PARTS).alias("observer_name")
    )
    return join_to_visits(observer_names.distinct(), visits, *columns)


def _strip_parent_id_braces(observers: DataFrame) -> DataFrame:
    """Strip braces from ``parentglobalid`` to match survey ids, which are stored without them."""
    return strip_braces(observers, ["parentglobalid"])


def _concat_names(observers: DataFrame, on_null: Literal["error", "skip"]) -> DataFrame:
    with_names = observers.withColumn("strFullName", full_name(*_NAME_PARTS))
    return concat_by(
        with_names,
        "parentglobalid",
        "strFullName",
        "objectid",
        ", ",
        on_null,
        "observer_count",
    )


def observer_roster(spark: SparkSession, folder: str) -> DataFrame:
    """Return each survey's cleaned observer names as a comma-separated string in source order.

    Duplicate names are kept and rows missing a name part are skipped. The survey need not exist.
    """
    return rosters(load(spark, folder, "observers"))
