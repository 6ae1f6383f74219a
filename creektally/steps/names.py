"""Steps that build a roster from observer records."""

from pyspark.sql import DataFrame, SparkSession

from creektally.functions.text import full_name, strip
from creektally.operators.aggregates import concat_by
from creektally.operators.columns import strip_braces
from creektally.sources.snapshot import load

_NAME_COLUMNS = ("strFirstName", "strLastName")


def trim_name_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Trim surrounding whitespace from each observer's first and last name."""
    trimmed_columns = (strip(column).alias(column) for column in _NAME_COLUMNS)
    return load(spark, folder, "observers").select("objectid", *trimmed_columns)


def build_full_names(spark: SparkSession, folder: str) -> DataFrame:
    """Return each observer's raw name parts and full name, which is null if a part is missing."""
    name = full_name(*_NAME_COLUMNS).alias("strFullName")
    return load(spark, folder, "observers").select("objectid", *_NAME_COLUMNS, name)


def remove_observer_braces(spark: SparkSession, folder: str) -> DataFrame:
    """Remove braces from all string columns of the observer table."""
    return strip_braces(load(spark, folder, "observers"))


def collect_raw_last_names(spark: SparkSession, folder: str) -> DataFrame:
    """Concatenate raw last names in source order, grouped by raw survey ID."""
    observers = load(spark, folder, "observers")
    return concat_by(
        observers, "parentglobalid", "strLastName", "objectid", on_null="skip"
    )
