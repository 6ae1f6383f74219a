"""Steps that read inputs and write outputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creektally import schemas
from creektally.execution import new_scratch_path
from creektally.operators.columns import unpack_position
from creektally.operators.joins import union_by_name
from creektally.plans import layouts
from creektally.plans.backup import back_up_folder, read_backup
from creektally.plans.outputs import RunOutputs
from creektally.plans.receipts import live_fish_csv_extract
from creektally.plans.season import read_report, season_rows, write_report
from creektally.plans.visits import LAST_FULL_YEAR
from creektally.sources.datasets import read_table
from creektally.sources.service import classify_lines, get_valid_records, read_download
from creektally.sources.snapshot import read_snapshot, table_path


def parse_downloaded_sightings(spark: SparkSession, folder: str) -> DataFrame:
    """Parse downloaded sightings into typed attributes and geometry, without deduplicating."""
    return unpack_position(
        get_valid_records(classify_lines(read_download(spark, folder)), "live_fish")
    )


def select_observer_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Read the nine declared columns of the observer table, ignoring any extra columns."""
    return read_table(
        spark, table_path(folder, "observers"), columns=schemas.OBSERVERS.names
    )


def list_snapshot_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read and validate the snapshot, and return each record's layer, IDs, creator and editor."""
    return union_by_name(
        df.select(
            F.lit(layer).alias("layer"), "globalid", "objectid", "Creator", "Editor"
        )
        for layer, df in read_snapshot(spark, folder).layers().items()
    )


def back_up_and_read_surveys(spark: SparkSession, folder: str) -> DataFrame:
    """Write only the backup, then read back its survey dataset with all columns."""
    return unpack_position(read_backup(spark, back_up_folder(spark, folder)).surveys)


def export_and_read_sightings(spark: SparkSession, folder: str) -> DataFrame:
    """Write only the CSV extract for the last full year, then read it back."""
    return live_fish_csv_extract(spark, folder, LAST_FULL_YEAR)


def publish_and_read_carcass_summary(
    spark: SparkSession, folder: str, year: int = LAST_FULL_YEAR
) -> DataFrame:
    """Write only the five report tables, then read back the Carcass Summary."""
    outputs = RunOutputs(new_scratch_path(spark, "report"))
    with season_rows(read_snapshot(spark, folder), year, outputs.options) as (
        report,
        _,
    ):
        write_report(report, outputs, year)
    return read_report(spark, outputs, year)[layouts.CARCASS_SUMMARY]
