"""Apply the corrections suggested by the quality checks and measure their impact on the totals.

Only unambiguous repairs are made: case and padding of codes and creek names, case and braces of
survey ids, and duplicate sightings. The report itself never applies them.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from creektally.analytics.abundance import count_live_and_dead
from creektally.execution import materialize, materialize_all, materialize_with_cleanup
from creektally.functions import stored_column
from creektally.operators.aggregates import sum_by
from creektally.operators.columns import columns_of_type, drop_null_rows
from creektally.operators.joins import union_by_name
from creektally.plans.visits import to_visits
from creektally.quality.duplicates import SIGHTING_DEDUP_KEYS, find_duplicate_sightings
from creektally.quality.links import find_dangling_links, survey_join_key
from creektally.quality.values import (
    CODED_LAYERS,
    find_creek_name_variants,
    normalize_case_and_spaces,
    find_invalid_codes,
)
from creektally.sources.snapshot import Snapshot, load, read_snapshot

# Maximum number of codes to inline in the query plan. Above this, a join gives the same result.
CODES_IN_PLAN = 10_000

_DEDUP_COLUMNS = (
    "globalid",
    "objectid",
    "SHAPE",
    *(key for key in SIGHTING_DEDUP_KEYS if key not in ("x", "y")),
)


def repair_snapshot(snapshot: Snapshot, coded_values: DataFrame) -> Snapshot:
    """Apply value corrections to the snapshot, then deduplicate its sightings.

    Each layer needs one projection for all its codes, and one join for its creeks or survey ids.
    """
    child_layers = _with_corrected_codes(snapshot, coded_values).layers()
    surveys = child_layers.pop("surveys")
    links = union_by_name(
        df.select(survey_join_key(layer).alias("link"))
        for layer, df in child_layers.items()
    )
    creek_corrections, id_corrections = materialize_all(
        find_creek_name_variants(surveys)
        .filter("strStream != canonical_name")
        .drop("survey_count"),
        drop_null_rows(find_dangling_links(surveys, links), "likely_survey").drop(
            "count"
        ),
    )
    repaired = Snapshot(
        _replace_values(surveys, "strStream", F.col("strStream"), creek_corrections),
        *(
            _replace_values(
                df, "parentglobalid", survey_join_key(layer), id_corrections
            )
            for layer, df in child_layers.items()
        ),
    )

    duplicate_ids = materialize_with_cleanup(
        _find_duplicate_sighting_ids, repaired.live_fish
    )
    return repaired._replace(
        live_fish=repaired.live_fish.join(duplicate_ids, "globalid", "left_anti")
    )


def _find_duplicate_sighting_ids(live_fish: DataFrame) -> DataFrame:
    return find_duplicate_sightings(
        materialize(live_fish.select(*_DEDUP_COLUMNS))
    ).select("globalid")


def _with_corrected_codes(snapshot: Snapshot, coded_values: DataFrame) -> Snapshot:
    allowed_codes = drop_null_rows(coded_values, "code").filter(
        F.col("layer").isin(*CODED_LAYERS)
    )
    code_rows = allowed_codes.withColumn(
        "loose", normalize_case_and_spaces("code")
    ).take(CODES_IN_PLAN + 1)
    if len(code_rows) > CODES_IN_PLAN:
        return Snapshot._make(
            _join_to_codes(layer, df, allowed_codes)
            for layer, df in snapshot.layers().items()
        )

    def correct_code(layer: str, field: str) -> Column:
        field_codes = sorted(
            (row.code, row.loose)
            for row in code_rows
            if (row.layer, row.field_name) == (layer, field)
        )
        # If codes differ only in case or padding, use the first in sort order.
        code_by_normalized = {
            normalized: code for code, normalized in reversed(field_codes)
        }
        code_map = F.create_map(
            *(F.lit(text) for pair in code_by_normalized.items() for text in pair)
        )
        raw_value = stored_column(field)
        is_invalid = ~raw_value.isin([code for code, _ in field_codes])
        return F.coalesce(
            F.when(is_invalid, code_map[normalize_case_and_spaces(raw_value)]),
            raw_value,
        )

    coded_fields = {(row.layer, row.field_name) for row in code_rows}
    return Snapshot._make(
        df.withColumns(
            {
                field: correct_code(layer, field)
                for field in columns_of_type(df, StringType)
                if (layer, field) in coded_fields
            }
        )
        for layer, df in snapshot.layers().items()
    )


def _join_to_codes(layer: str, df: DataFrame, codes: DataFrame) -> DataFrame:
    corrections = materialize(
        drop_null_rows(find_invalid_codes({layer: df}, codes), "suggested_code")
    )
    for field in sorted(corrections.agg(F.collect_set("field_name")).first()[0]):
        replacements = corrections.filter(F.col("field_name") == field).select(
            "bad_value", "suggested_code"
        )
        df = _replace_values(df, field, stored_column(field), replacements)
    return df


def _replace_values(
    records: DataFrame, field: str, join_key: Column, replacements: DataFrame
) -> DataFrame:
    joined = records.join(
        replacements.toDF("_entered", "_meant"), join_key == F.col("_entered"), "left"
    )
    replaced = joined.withColumn(field, F.coalesce("_meant", stored_column(field)))
    return replaced.drop("_entered", "_meant")


def repair_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Compare live fish and new carcass totals per year and species, before and after repairs."""
    original = read_snapshot(spark, folder).declared()
    repaired = repair_snapshot(original, load(spark, folder, "coded_values"))
    keys = ["survey_year", "species"]
    counts = union_by_name(
        count_live_and_dead(
            to_visits(snapshot.surveys), snapshot.live_fish, snapshot.carcasses
        ).select(
            *keys,
            F.col("live_total").alias(f"live_{suffix}"),
            F.col("new_carcasses").alias(f"carcasses_{suffix}"),
        )
        for suffix, snapshot in (("entered", original), ("repaired", repaired))
    )
    return sum_by(counts, keys)
