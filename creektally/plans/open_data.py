"""Publish all survey years as an open biodiversity dataset of events and occurrences.

An *event* is a visit with a creek, a date and a protocol. An *occurrence* records the presence
(live fish or carcass) or absence of a listed species at an event. Personal names, accounts and
comments are excluded, and coordinates are generalized to protect redd locations.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creektally.codes import YES
from creektally.execution import run_concurrently, new_scratch_path
from creektally.functions.geo import grid_cell, is_usable
from creektally.operators.columns import drop_null_rows
from creektally.operators.joins import attach_lookup, union_by_name
from creektally.plans.carcasses import counted_last
from creektally.plans.live_fish import fish_measure
from creektally.plans.visits import filter_countable_visits, load_visits, join_to_visits
from creektally.sources.darwin_core import (
    ArchiveTable,
    Field,
    read_archive_table,
    write_archive,
)
from creektally.sources.datasets import require_empty_path, write_dataset

ARCHIVE, WITHHELD = "archive", "withheld"
# Coordinates are snapped to the south-west corner of a grid cell about a kilometre wide.
CELLS_PER_DEGREE = 100

EVENTS = ArchiveTable(
    "Event",
    (
        Field("event_id", "string", "eventID"),
        Field("strStream", "string", "waterBody"),
        Field("event_date", "date", "eventDate"),
    ),
)
OCCURRENCES = ArchiveTable(
    "Occurrence",
    (
        Field("event_id", "string", "eventID"),
        Field("occurrence_id", "string", "occurrenceID"),
        Field("status", "string", "occurrenceStatus"),
        Field("species", "string", "vernacularName"),
        Field("kind", "string", "occurrenceRemarks"),
        Field("record_id", "string", "recordNumber"),
        Field("individuals", "bigint", "individualCount"),
        Field("x", "double", "decimalLongitude"),
        Field("y", "double", "decimalLatitude"),
    ),
    (
        ("basisOfRecord", "HumanObservation"),
        ("coordinatePrecision", str(1 / CELLS_PER_DEGREE)),
    ),
)

_SPECIES_FIELDS = {"live_fish": "strLiveSpecies", "carcasses": "strCarcassSpecies"}
_ABSENT = "absent"


def publish_open_data(spark: SparkSession, snapshot_path: str, out: str) -> None:
    """Write the archive to ``out/archive``, and excluded ids with reasons to ``out/withheld``."""
    tables = load_visits(spark, snapshot_path, "live_fish", "carcasses", "coded_values")
    visits, *record_dfs, coded_values = tables
    require_empty_path(spark, out)
    events = filter_countable_visits(visits)
    species = get_listed_species(coded_values)
    archive_tables = {
        EVENTS: events.withColumnsRenamed(
            {"globalid": "event_id", "survey_day": "event_date"}
        ),
        OCCURRENCES: occurrences(events, *record_dfs, species),
    }
    write_tasks = [
        partial(write_archive, archive_tables, f"{out}/{ARCHIVE}"),
        partial(
            write_dataset, withheld(visits, *record_dfs, species), f"{out}/{WITHHELD}"
        ),
    ]
    run_concurrently(spark, write_tasks)


def read_open_data(spark: SparkSession, out: str) -> DataFrame:
    """Read the published occurrences joined to their events."""
    archive_path = f"{out}/{ARCHIVE}"
    events, records = (
        read_archive_table(spark, archive_path, table)
        for table in (EVENTS, OCCURRENCES)
    )
    # Only the record ids of absences were written as null. Other null strings were originally empty.
    record_id = F.when(F.col("kind") != _ABSENT, F.col("record_id")).alias("record_id")
    return (
        events.fillna("")
        .join(records.fillna(""), "event_id")
        .select(*events.columns, "species", "kind", record_id, "individuals", "x", "y")
    )


def get_listed_species(coded_values: DataFrame) -> list[str]:
    """Return the sorted, distinct species codes from the live fish and carcass forms."""
    species_codes = coded_values.filter(
        F.col("field_name").isin(*_SPECIES_FIELDS.values())
    )
    return sorted(species_codes.agg(F.collect_set("code")).first()[0])


def occurrences(
    events: DataFrame,
    live_fish: DataFrame,
    carcasses: DataFrame,
    species: Sequence[str],
) -> DataFrame:
    """Build each event's presence and confirmed absence records for the listed species."""
    carcass_count = F.col("intNumCarcasses")
    live_records = _build_presence_records(
        join_to_visits(live_fish, events, "new_protocol"),
        "live_fish",
        kind=F.lit("live"),
        individuals=fish_measure(F.col("new_protocol"))["fish"],
    )
    carcass_records = _build_presence_records(
        join_to_visits(carcasses, events),
        "carcasses",
        kind=F.when(counted_last() == YES, "recount").otherwise("carcass"),
        individuals=F.when(carcass_count >= 0, carcass_count),
    )
    presences = live_records.union(carcass_records).filter(
        F.col("species").isin(*species)
    )
    return union_by_name(
        [
            presences,
            _build_absence_records(
                events, _union_species_records(live_fish, carcasses), species
            ),
        ]
    )


def withheld(
    visits: DataFrame,
    live_fish: DataFrame,
    carcasses: DataFrame,
    species: Sequence[str],
) -> DataFrame:
    """Return the ``layer``, ``globalid`` and first matching ``reason`` of each excluded record."""
    survey_reason = (
        F.when(F.isnull("strStream"), "no_creek")
        .when(F.isnull("dtmDate"), "no_date")
        .when(F.isnull("CreationDate"), "no_protocol")
    )
    record_reason = (
        F.when(F.isnull("is_event"), "no_survey")
        .when(~F.col("is_event"), "survey_withheld")
        .when(F.isnull("species"), "no_species")
        .when(~F.col("species").isin(*species), "unlisted_species")
    )
    flagged_visits = visits.withColumn("is_event", survey_reason.isNull())
    records = join_to_visits(
        _union_species_records(live_fish, carcasses),
        flagged_visits,
        "is_event",
        how="left",
    )
    surveys = visits.select(
        F.lit("surveys").alias("layer"), "globalid", survey_reason.alias("reason")
    )
    return drop_null_rows(
        surveys.union(records.select("layer", "globalid", record_reason)), "reason"
    )


def _union_species_records(*layer_dfs: DataFrame) -> DataFrame:
    return union_by_name(
        df.selectExpr(
            f"'{layer}' AS layer", "globalid", "parentglobalid", f"{field} AS species"
        )
        for df, (layer, field) in zip(layer_dfs, _SPECIES_FIELDS.items())
    )


def _build_presence_records(
    records: DataFrame, layer: str, kind: Column, individuals: Column
) -> DataFrame:
    cell_corner = (
        F.when(is_usable(), cell / CELLS_PER_DEGREE)
        for cell in grid_cell(CELLS_PER_DEGREE)
    )
    return records.select(
        F.col("parentglobalid").alias("event_id"),
        F.concat(F.lit(f"{layer}:"), "globalid").alias("occurrence_id"),
        F.lit("present").alias("status"),
        F.col(_SPECIES_FIELDS[layer]).alias("species"),
        kind.alias("kind"),
        F.col("globalid").alias("record_id"),
        individuals.alias("individuals"),
        *(coordinate.alias(axis) for coordinate, axis in zip(cell_corner, "xy")),
    )


def _build_absence_records(
    events: DataFrame, records: DataFrame, species: Sequence[str]
) -> DataFrame:
    """Build an absence record for each listed species not recorded at an event.

    Events with a null or unlisted species are skipped, since that record could be any species.
    """
    listed_species = F.when(F.col("species").isin(*species), F.col("species"))
    species_by_survey = records.groupBy("parentglobalid").agg(
        F.collect_set(listed_species).alias("recorded"),
        F.bool_or(listed_species.isNull()).alias("doubtful"),
    )
    events_with_species = attach_lookup(
        events, species_by_survey, "globalid", "parentglobalid"
    )
    eligible_events = events_with_species.filter("doubtful IS NOT TRUE")
    absent_species = F.array_except(
        F.lit(list(species)), F.coalesce("recorded", F.array())
    )
    return eligible_events.withColumn("species", F.explode(absent_species)).select(
        F.col("globalid").alias("event_id"),
        F.concat_ws(":", F.lit(_ABSENT), "globalid", "species").alias("occurrence_id"),
        F.lit(_ABSENT).alias("status"),
        "species",
        F.lit(_ABSENT).alias("kind"),
        F.lit(0).alias("individuals"),
    )


def open_data_archive(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Publish all years as a Darwin Core Archive and read back its occurrences."""
    out = out or new_scratch_path(spark, "open-data")
    publish_open_data(spark, folder, out)
    return read_open_data(spark, out)
