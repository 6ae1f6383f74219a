"""Record version history (SCD Type 2) for auditing past reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creektally.edits.merging import is_delete
from creektally.execution import new_scratch_path
from creektally.operators.joins import union_by_name
from creektally.operators.ordering import with_block_ids
from creektally.sources.datasets import read_dataset, require_empty_path, write_dataset
from creektally.sources.snapshot import load_all


def build_version_history(records: DataFrame, edits: DataFrame) -> DataFrame:
    """Return one row per record version, with its ``version_no`` and validity interval.

    The snapshot row comes first and has a null ``edit_id``. A delete closes an interval without
    creating a version. To avoid skew, changes are ordered within blocks of edits and then across
    blocks, so even a heavily edited record is distributed over many tasks.
    """
    edits_with_blocks = with_block_ids(
        edits.dropDuplicates(["edit_id"]), ["globalid", "edit_id"]
    )
    changes = union_by_name(
        [records.withColumn("block", F.lit(-1)), edits_with_blocks]
    ).withColumn("is_version", ~is_delete())

    block_keys = ["globalid", "block"]
    record_window = Window.partitionBy("globalid").orderBy("block")
    block_stats = changes.groupBy(*block_keys).agg(
        F.count_if("is_version").alias("versions"),
        F.min_by("synced_at", "edit_id").alias("opens"),
    )
    block_boundaries = block_stats.select(
        *block_keys,
        (F.sum("versions").over(record_window) - F.col("versions")).alias(
            "earlier_versions"
        ),
        F.lead("opens").over(record_window).alias("next_block_opens"),
    )

    block_window = Window.partitionBy(*block_keys).orderBy("edit_id")
    version_no = F.col("earlier_versions") + F.count_if("is_version").over(block_window)
    valid_to = F.coalesce(F.lead("synced_at").over(block_window), "next_block_opens")
    versioned = changes.join(block_boundaries, block_keys).withColumns(
        {"version_no": version_no.cast("int"), "valid_to": valid_to}
    )
    return versioned.filter("is_version").select(
        "globalid",
        "version_no",
        "edit_id",
        F.col("synced_at").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
        *(name for name in records.columns if name != "globalid"),
    )


def survey_version_history(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Write the full survey version history to a new dataset and return its main columns."""
    out = out or new_scratch_path(spark, "survey-history")
    history = build_version_history(*load_all(spark, folder, "surveys", "survey_edits"))
    require_empty_path(spark, out)
    write_dataset(history, out)
    return read_dataset(spark, out, history.schema).select(
        "globalid",
        "version_no",
        "edit_id",
        "valid_from",
        "valid_to",
        "is_current",
        "strStream",
        "dtmDate",
        "ysnLiveFish",
        "ysnCarcasses",
    )
