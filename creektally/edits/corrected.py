"""Apply edit feeds to a snapshot, build its season report and summarize field changes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creektally.edits.merging import (
    apply_edits,
    get_latest_edits,
    get_deleted_ids,
    is_delete,
)
from creektally.execution import materialize_for_join, new_scratch_path
from creektally.functions.text import remove_braces
from creektally.operators.joins import union_by_name
from creektally.plans.outputs import RunOutputs
from creektally.plans.receipts import build_survey_receipts
from creektally.plans.season import run_season
from creektally.plans.visits import LAST_FULL_YEAR
from creektally.sources.snapshot import (
    Snapshot,
    load_all,
    read_snapshot,
    read_verified,
    write_snapshot,
)

# Maps layer names to edit feed tables. Not every layer has a feed.
EDIT_FEEDS = {
    "surveys": "survey_edits",
    "live_fish": "live_fish_edits",
    "carcasses": "carcass_edits",
}


def corrected_snapshot(spark: SparkSession, folder: str) -> Snapshot:
    """Read the snapshot in ``folder`` and apply all three edit feeds, preserving all columns.

    The feeds do not cascade survey deletes to child records, so those are removed here.
    """
    layers = read_snapshot(spark, folder).layers()
    feeds = dict(zip(EDIT_FEEDS, read_verified(spark, folder, *EDIT_FEEDS.values())))
    edited = Snapshot(
        **layers | {name: apply_edits(layers[name], feeds[name]) for name in feeds}
    )
    deleted_survey_ids = materialize_for_join(get_deleted_ids(feeds["surveys"])).toDF(
        "_deleted"
    )

    def cascade_deletes(records: DataFrame, survey_id: Column) -> DataFrame:
        return records.join(
            deleted_survey_ids, survey_id == F.col("_deleted"), "left_anti"
        )

    parent_id = F.col("parentglobalid")
    return edited._replace(
        live_fish=cascade_deletes(edited.live_fish, parent_id),
        carcasses=cascade_deletes(edited.carcasses, parent_id),
        observers=cascade_deletes(edited.observers, remove_braces(parent_id)),
    )


def count_field_corrections(records: DataFrame, edits: DataFrame) -> DataFrame:
    """For each field, count the records whose value was filled, cleared or replaced by edits."""
    field_names = [name for name in records.columns if name != "globalid"]
    upserts = get_latest_edits(edits).filter(~is_delete())
    joined = records.alias("old").join(upserts.alias("new"), "globalid")

    def count_changes(name: str) -> Column:
        old = F.col(f"old.{name}")
        new = F.col(f"new.{name}")
        return F.struct(
            F.lit(name).alias("field_name"),
            F.count("*").alias("edited_records"),
            F.count_if(old.isNull() & new.isNotNull()).alias("filled"),
            F.count_if(old.isNotNull() & new.isNull()).alias("cleared"),
            F.count_if(old != new).alias("replaced"),
        )

    return joined.agg(
        F.array(*map(count_changes, field_names)).alias("tallies")
    ).select(F.inline("tallies"))


def season_report_with_edits(
    spark: SparkSession, folder: str, year: int = LAST_FULL_YEAR, out: str | None = None
) -> DataFrame:
    """Run the season job on the corrected snapshot and return one receipt per survey."""
    outputs = RunOutputs(out or new_scratch_path(spark, "season"))
    write_snapshot(corrected_snapshot(spark, folder), outputs.loaded_layers)
    run_season(read_snapshot(spark, outputs.loaded_layers), year, outputs)
    return build_survey_receipts(spark, outputs, year)


def edit_field_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Count corrections per layer and field to identify gaps in form design or training."""
    return union_by_name(
        count_field_corrections(*load_all(spark, folder, layer, feed)).select(
            F.lit(layer).alias("layer"), "*"
        )
        for layer, feed in EDIT_FEEDS.items()
    )
