"""Raw backup of all four layers for all years, uncleaned, with timestamps formatted as strings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creektally import schemas
from creektally.codes import LOCAL_SUFFIX, UTC
from creektally.execution import new_scratch_path, repartition_if_needed
from creektally.functions.times import parse_utc_text, to_epoch_ms
from creektally.operators.joins import union_by_name
from creektally.operators.timestamps import (
    decode_epoch_ms,
    format_timestamps,
    parse_timestamps,
    with_local_times,
)
from creektally.plans import layouts
from creektally.plans.outputs import RunOutputs, SeasonOptions
from creektally.sources.datasets import (
    read_dataset,
    require_finished,
    require_empty_path,
    write_bundle,
)
from creektally.sources.snapshot import Snapshot, read_snapshot, write_snapshot

_TIMESTAMP_COLUMNS = ("dtmDate", "CreationDate", "EditDate")
# The column in each layer that is hardest to round-trip without loss.
_FREE_TEXT_COLUMNS = {
    "surveys": "strComments",
    "live_fish": "strReddID",
    "carcasses": "strCarcassSpecies",
    "observers": "strLastName",
}


def write_backup(snapshot: Snapshot, outputs: RunOutputs) -> str:
    """Write every row and column of the four layers, and return the backup directory."""
    datasets = {
        layouts.BACKUP[name]: _with_formatted_timestamps(
            name, repartition_if_needed(df, "objectid"), outputs.options
        )
        for name, df in snapshot.layers().items()
    }
    write_bundle(datasets, outputs.backup)
    return outputs.backup


def _with_formatted_timestamps(
    layer: str, df: DataFrame, options: SeasonOptions
) -> DataFrame:
    """Format timestamps as strings and add local copies (for epoch columns, only in legacy mode).

    Epoch values outside the timestamp range are kept as numeric strings to avoid data loss.
    """
    epoch_columns = schemas.CARCASS_EPOCH_COLUMNS if layer == "carcasses" else ()
    raw_columns = {
        f"_entered_{name}": F.col(name).cast("string") for name in epoch_columns
    }
    decoded = decode_epoch_ms(df.withColumns(raw_columns), epoch_columns)
    formatted = format_timestamps(
        with_local_times(
            decoded, options.suffix, UTC, options.zone, include_zoned=options.legacy
        )
    )
    for name, raw_name in zip(epoch_columns, raw_columns):
        metadata = formatted.schema[name].metadata
        formatted = formatted.withColumn(name, F.coalesce(name, raw_name)).withMetadata(
            name, metadata
        )
    return formatted.drop(*raw_columns)


def read_backup(spark: SparkSession, backup_dir: str) -> Snapshot:
    """Read the four datasets of a completed backup as stored."""
    require_finished(spark, backup_dir)
    return Snapshot._make(
        read_dataset(spark, f"{backup_dir}/{n}") for n in layouts.BACKUP.values()
    )


def restore_backup(spark: SparkSession, backup_dir: str, target_dir: str) -> None:
    """Restore a usable snapshot to ``target_dir`` using only the backup.

    The result matches the original snapshot, except that fractional seconds are lost.
    """
    epoch_exprs = {
        name: F.coalesce(
            F.col(name).try_cast("long"), to_epoch_ms(parse_utc_text(name))
        )
        for name in schemas.CARCASS_EPOCH_COLUMNS
    }
    snapshot = read_backup(spark, backup_dir)
    snapshot = snapshot._replace(carcasses=snapshot.carcasses.withColumns(epoch_exprs))
    write_snapshot(Snapshot._make(map(parse_timestamps, snapshot)), target_dir)


def back_up_folder(spark: SparkSession, folder: str, out: str | None = None) -> str:
    """Back up the snapshot in ``folder`` to a new timestamped path under ``out``; return the path."""
    outputs = RunOutputs(out or new_scratch_path(spark, "backup"))
    require_empty_path(spark, outputs.backup)
    return write_backup(read_snapshot(spark, folder), outputs)


def raw_backup(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write a backup, read it back, and return each record's IDs and formatted timestamps."""
    layers = read_backup(spark, back_up_folder(spark, folder, out)).layers()
    timestamp_columns = (
        name + suffix for name in _TIMESTAMP_COLUMNS for suffix in ("", LOCAL_SUFFIX)
    )
    output_columns = ["globalid", "parentglobalid", *timestamp_columns]
    records = union_by_name(
        df.select(
            F.lit(layouts.BACKUP[name]).alias("dataset"),
            *_existing_columns(output_columns, df),
        )
        for name, df in layers.items()
    )
    return records.select("dataset", *output_columns)


def backup_restore(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Write and restore a backup as a round-trip check, and return the restored records."""
    backup_dir = back_up_folder(spark, folder, out)
    target_dir = f"{backup_dir}_restored"
    restore_backup(spark, backup_dir, target_dir)
    restored = read_snapshot(spark, target_dir).declared().with_decoded_times()
    records = union_by_name(
        df.withColumns(
            {"layer": F.lit(name), "free_text": F.col(_FREE_TEXT_COLUMNS[name])}
        )
        for name, df in restored.layers().items()
    )
    return records.select(
        "layer",
        "globalid",
        "objectid",
        "parentglobalid",
        "free_text",
        "dtmDate",
        "CreationDate",
        "EditDate",
        "SHAPE.*",
    )


def _existing_columns(columns: list[str], df: DataFrame) -> list[str]:
    return [name for name in columns if name in df.columns]
