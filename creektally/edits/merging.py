"""Merge edits into a layer, either at query time or in a persisted table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from creektally import schemas
from creektally.codes import DELETE
from creektally.execution import new_scratch_path
from creektally.functions import stored_column
from creektally.operators.aggregates import get_latest_by_key
from creektally.operators.columns import drop_null_rows
from creektally.operators.joins import skew_safe_join
from creektally.sources.deliveries import split_into_deliveries
from creektally.sources.snapshot import load
from creektally.sources.stored_tables import KeyedTable

# Record statuses: active, deleted by an edit, or withdrawn because the parent survey is deleted.
ACTIVE = "active"
DELETED = "deleted"
WITHDRAWN = "withdrawn"


def is_delete() -> Column:
    """Return whether an edit is a delete. The result is never null."""
    return F.col("edit_type").eqNullSafe(DELETE)


def get_latest_edits(edits: DataFrame) -> DataFrame:
    """Return the edit with the highest ``edit_id`` for each record."""
    return get_latest_by_key(edits, ["globalid"], "edit_id")


def apply_edits(records: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply upserts and deletes to the records. Columns missing from the feed keep their values."""
    unedited = records.join(
        edits.select("globalid").distinct(), "globalid", "left_anti"
    )
    feed_cols = [
        stored_column(name) for name in records.columns if name in edits.columns
    ]
    preserved_cols = [
        stored_column(name) for name in records.columns if name not in edits.columns
    ]
    versions = edits.select(
        "globalid", "edit_id", "edit_type", F.struct(*feed_cols).alias("record")
    )
    upserts = get_latest_edits(versions).filter(~is_delete()).select("record.*")
    if preserved_cols:
        upserts = upserts.join(
            records.select("globalid", *preserved_cols), "globalid", "left"
        )
    return unedited.unionByName(upserts).select(*map(stored_column, records.columns))


def get_deleted_ids(edits: DataFrame) -> DataFrame:
    """Return the ``globalid`` of every record whose latest edit is a delete."""
    latest_edits = get_latest_edits(edits.select("globalid", "edit_id", "edit_type"))
    return latest_edits.filter(is_delete()).select("globalid")


class EditedTable:
    """A persisted layer that merges edit batches of any size, in any order.

    A deleted record is retained as a tombstone with its ``last_edit_id``, so a late-arriving older
    edit cannot restore it.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: StructType):
        self.columns = schema.names
        metadata_fields = schemas.fields(
            last_edit_id=schemas.INTEGER, status=schemas.TEXT
        )
        self.stored = KeyedTable(
            spark, folder, StructType(schema.fields + metadata_fields), ["globalid"]
        )

    def initialize(self, records: DataFrame) -> None:
        """Write the initial snapshot that edits are merged into."""
        initial_metadata = {
            "last_edit_id": F.lit(None).cast("long"),
            "status": F.lit(ACTIVE),
        }
        self.stored.initialize(records.withColumns(initial_metadata))

    def merge(self, edits: DataFrame, version: int | None = None) -> None:
        """Commit the edits that are newer than the stored records."""
        version = version or self.stored.next_version()
        # Only previously edited records can supersede an edit, so the scan skips most of the table.
        applied_edits = drop_null_rows(
            self.stored.read(version - 1), "last_edit_id"
        ).select(F.col("globalid").alias("applied_to"), "last_edit_id")
        is_stale = F.expr("applied_to = globalid AND last_edit_id >= edit_id")
        incoming_edits = get_latest_edits(
            edits.select("edit_id", "edit_type", *self.columns)
        )
        new_edits = incoming_edits.join(
            applied_edits, is_stale, "left_anti"
        ).withColumns(
            {
                "last_edit_id": F.col("edit_id"),
                "status": F.when(is_delete(), DELETED).otherwise(ACTIVE),
            }
        )
        self.stored.commit(version, new_edits)

    def follow_surveys(self, survey_edits: DataFrame) -> None:
        """Cascade survey deletes and restores by withdrawing or reactivating child records.

        ``survey_edits`` must be the full survey feed to date. Call this after ``merge``, which
        ignores parent surveys and marks every upserted record as active.
        """
        deleted_surveys = get_deleted_ids(survey_edits).select(
            F.col("globalid").alias("parentglobalid"), F.lit(WITHDRAWN).alias("due")
        )
        records = self.stored.read().filter(F.col("status") != DELETED)
        joined = skew_safe_join(
            records, deleted_surveys, ["parentglobalid"], "left", spread_by="globalid"
        )
        target_status = F.coalesce("due", F.lit(ACTIVE))
        changed = joined.filter(target_status != F.col("status")).withColumn(
            "status", target_status
        )
        self.stored.commit(self.stored.next_version(), changed)

    def read(self, through: int | None = None) -> DataFrame:
        """Return the active records with their ``last_edit_id``, which is null if unedited."""
        return _filter_active_records(self.stored.read(through))

    def effect_of(self, version: int) -> tuple[DataFrame, DataFrame]:
        """Return the active pre-images and post-images of the records changed in ``version``."""
        changed = self.stored.changes.read_versions([version])
        return _filter_active_records(
            self.stored.rows_for(changed, version - 1)
        ), _filter_active_records(changed)


def _filter_active_records(records: DataFrame) -> DataFrame:
    return records.filter(F.col("status") == ACTIVE).drop("status")


def survey_edits_upsert(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Store the surveys, merge their edit feed batch by batch, and return the current table."""
    table = EditedTable(
        spark, out or new_scratch_path(spark, "surveys"), schemas.SURVEYS
    )
    table.initialize(load(spark, folder, "surveys"))
    for batch in split_into_deliveries(spark, folder, "survey_edits"):
        table.merge(batch)
    return table.read().select(
        "globalid",
        "objectid",
        "strStream",
        "dtmDate",
        "dtmManualTimeStart",
        "dtmManualTimeEnd",
        "ysnLiveFish",
        "ysnCarcasses",
        "strComments",
        "CreationDate",
        "EditDate",
        "last_edit_id",
    )


def live_fish_edits_upsert(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Store the sightings, merge their edit feed, and drop those whose survey was deleted.

    The feeds do not cascade survey deletes to sightings, so those are removed here.
    """
    table = EditedTable(
        spark, out or new_scratch_path(spark, "live-fish"), schemas.LIVE_FISH
    )
    table.initialize(load(spark, folder, "live_fish"))
    table.merge(load(spark, folder, "live_fish_edits"))
    table.follow_surveys(load(spark, folder, "survey_edits"))
    return table.read().select(
        "globalid",
        "objectid",
        "parentglobalid",
        "strLiveSpecies",
        "strLiveSex",
        "ysnPairs",
        "intNumRedds",
        "strLiveFishRedd",
        "strReddID",
        "SHAPE.*",
        "EditDate",
        "last_edit_id",
    )
