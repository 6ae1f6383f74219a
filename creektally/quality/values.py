"""Column-level checks for completeness, invalid codes and spelling variants."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from creektally.functions import ColumnOrName, stored_column
from creektally.functions.text import ascii_lower
from creektally.operators.aggregates import with_group_aggregates
from creektally.operators.columns import columns_of_type, drop_null_rows
from creektally.operators.joins import union_by_name
from creektally.sources.snapshot import load, read_snapshot, read_verified

CODED_LAYERS = ("surveys", "live_fish", "carcasses")


def profile_columns(layer: str, df: DataFrame) -> DataFrame:
    """Profile columns in one scan: row and null counts, plus blanks and max length for strings."""
    string_cols = columns_of_type(df, StringType)

    def profile_column(name: str) -> Column:
        value = stored_column(name)
        is_string = name in string_cols
        return F.struct(
            F.lit(layer).alias("layer"),
            F.lit(name).alias("field_name"),
            F.count("*").alias("row_count"),
            F.count_if(value.isNull()).alias("null_count"),
            (F.count_if(F.trim(value) == "") if is_string else F.lit(None)).alias(
                "blank_count"
            ),
            (F.max(F.length(value)) if is_string else F.lit(None)).alias("max_length"),
        )

    profiles = df.agg(F.array(*map(profile_column, df.columns)).alias("profiles"))
    return profiles.select(F.inline("profiles"))


def find_invalid_codes(
    layers: Mapping[str, DataFrame], coded_values: DataFrame
) -> DataFrame:
    """Return values outside their field's allowed codes, with a suggested correction if any."""
    field_keys = ["layer", "field_name"]
    entries = union_by_name(
        _unpivot_coded_fields(layer, df, coded_values) for layer, df in layers.items()
    )
    value_counts = entries.groupBy(*field_keys, "bad_value").agg(
        F.count("*").alias("row_count"), F.min("objectid").alias("first_objectid")
    )
    allowed_codes = coded_values.select(*field_keys, F.col("code").alias("bad_value"))
    suggestions = coded_values.groupBy(
        *field_keys, normalize_case_and_spaces("code").alias("loose")
    ).agg(F.min("code").alias("suggested_code"))
    return (
        value_counts.join(allowed_codes, [*field_keys, "bad_value"], "left_anti")
        .withColumn("loose", normalize_case_and_spaces("bad_value"))
        .join(suggestions, [*field_keys, "loose"], "left")
        .select(*value_counts.columns, "suggested_code")
    )


def _unpivot_coded_fields(
    layer: str, df: DataFrame, coded_values: DataFrame
) -> DataFrame:
    """Unpivot to one row per record and non-null coded field, without reading free-text columns."""
    is_string_field = F.col("field_name").isin(columns_of_type(df, StringType))
    layer_codes = coded_values.filter((F.col("layer") == layer) & is_string_field)
    # The collected set is bounded by the number of columns in the table.
    field_names = sorted(layer_codes.agg(F.collect_set("field_name")).first()[0])
    map_args = [
        arg for name in field_names for arg in (F.lit(name), stored_column(name))
    ]
    entries = F.explode(F.create_map(*map_args).cast("map<string,string>"))
    unpivoted = df.select(
        F.lit(layer).alias("layer"),
        "objectid",
        entries.alias("field_name", "bad_value"),
    )
    return drop_null_rows(unpivoted, "bad_value")


def normalize_case_and_spaces(text: ColumnOrName) -> Column:
    """Trim leading and trailing spaces and lowercase ASCII letters."""
    return ascii_lower(F.trim(text))


def find_creek_name_variants(surveys: DataFrame) -> DataFrame:
    """Return creek names that differ only in case or spacing, with their most frequent spelling."""
    spellings = (
        drop_null_rows(surveys, "strStream")
        .groupBy("strStream")
        .agg(F.count("*").alias("survey_count"))
        .withColumn(
            "creek", F.regexp_replace(normalize_case_and_spaces("strStream"), " +", " ")
        )
    )
    most_frequent_name = F.min_by(
        "strStream", F.struct(-F.col("survey_count"), "strStream")
    )
    grouped = with_group_aggregates(
        spellings,
        ["creek"],
        most_frequent_name.alias("canonical_name"),
        F.count("*").alias("variants"),
        spread_by="strStream",
    )
    return grouped.filter("variants > 1").select(
        "strStream", "survey_count", "canonical_name"
    )


def snapshot_load_check(spark: SparkSession, folder: str) -> DataFrame:
    """Validate a snapshot's schemas and report the completeness of each column."""
    layers = read_snapshot(spark, folder).layers()
    return union_by_name(profile_columns(layer, df) for layer, df in layers.items())


def coded_value_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Report values outside the allowed codes, which the exact-match counting rules silently miss."""
    layers = dict(zip(CODED_LAYERS, read_verified(spark, folder, *CODED_LAYERS)))
    return find_invalid_codes(layers, load(spark, folder, "coded_values"))


def creek_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Map creek name variants to a canonical spelling, since variants split a creek's rows."""
    return find_creek_name_variants(load(spark, folder, "surveys"))
