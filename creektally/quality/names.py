"""Entity resolution for misspelled observer names, since the forms have no person id."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creektally.execution import materialize
from creektally.functions.text import ascii_lower, full_name
from creektally.operators.aggregates import with_group_aggregates
from creektally.operators.columns import drop_null_rows
from creektally.operators.components import with_components
from creektally.sources.snapshot import load


def find_single_edit_links(texts: DataFrame) -> DataFrame:
    """Build ``id`` edges that connect distinct ``text`` values one edit apart, possibly indirectly.

    Two strings are one edit apart if and only if they share a prefix and suffix around a gap of at
    most one character. Each string gets one blocking key per gap and is linked to the lowest id in
    that block, so the work scales with total string length and avoids pairwise comparisons.
    """
    text = F.col("text")
    offset = F.col("cut")
    gap = F.col("gap")
    splits = (
        texts.withColumn("cut", F.explode(F.sequence(F.lit(0), F.length(text))))
        .withColumn("gap", F.explode(F.lit([0, 1])))
        .filter(offset + gap <= F.length(text))
    )
    prefix = F.left(text, offset)
    suffix = F.substr(text, offset + gap + 1)
    # Hash the prefix and suffix to 128 bits to avoid shuffling a long string once per character.
    blocking_keys = splits.select(
        "id",
        *(
            F.xxhash64(F.lit(seed), prefix, suffix).alias(f"key_{seed}")
            for seed in (0, 1)
        ),
    )
    # Each block holds at most one string per character that can fill its gap.
    min_id = F.min("id").over(Window.partitionBy("key_0", "key_1"))
    return blocking_keys.select(min_id.alias("first"), "id").filter(
        F.col("first") != F.col("id")
    )


def resolve_names(observers: DataFrame) -> DataFrame:
    """Cluster names linked by case or single edits, and map each to its most frequent spelling."""
    named_observers = drop_null_rows(observers, "strFirstName", "strLastName")
    names = (
        named_observers.groupBy("strFirstName", "strLastName")
        .count()
        .groupBy(full_name("strFirstName", "strLastName").alias("observer_name"))
        .agg(F.sum("count").alias("row_count"))
        .withColumn("text", ascii_lower("observer_name"))
    )
    names = materialize(names.withColumn("id", F.unhex(F.md5("text"))))
    edges = materialize(find_single_edit_links(names.select("id", "text").distinct()))
    most_frequent_name = F.min_by(
        "observer_name", F.struct(-F.col("row_count"), "observer_name")
    )
    resolved = with_group_aggregates(
        with_components(names, "id", edges),
        ["component"],
        most_frequent_name.alias("canonical_name"),
        F.count("*").alias("spellings"),
        spread_by="observer_name",
    )
    return resolved.select("observer_name", "row_count", "canonical_name", "spellings")


def observer_name_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """Map every observer name, including those on orphan records, to a canonical spelling."""
    return resolve_names(load(spark, folder, "observers"))
