"""Backfill the five report tables, partitioned as ``<out>/<table>/survey_year=<year>``."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creektally.execution import new_scratch_path
from creektally.operators.aggregates import sum_by
from creektally.operators.joins import union_by_name
from creektally.plans import layouts
from creektally.plans.outputs import SeasonOptions
from creektally.plans.season import season_rows
from creektally.plans.visits import DEFAULT_YEAR
from creektally.sources import folders
from creektally.sources.datasets import (
    SUCCESS_MARKER,
    is_finished,
    mark_finished,
    read_table,
    require_finished,
    move_to_archive,
    write_bundle,
)
from creektally.sources.snapshot import Snapshot, read_snapshot

_YEAR_COLUMN = "survey_year"
_ALL_YEARS = "all"


def backfill(
    snapshot: Snapshot,
    out: str,
    year: int | None = None,
    options: SeasonOptions = SeasonOptions(),
) -> None:
    """Rebuild one year, or all years in a single pass, and replace the existing partitions.

    All five tables are fully staged before any is committed. The output is marked incomplete during
    the commit, and the next call resumes an interrupted commit. Replaced partitions, and those for
    years that no longer have rows, are archived in ``_replaced``. Every run against the same output
    directory must use the same options.
    """
    spark = snapshot.surveys.sparkSession
    options.pin(spark, out)
    for run_id in folders.list_names(spark, f"{out}/_staging"):
        if is_finished(spark, f"{out}/_staging/{run_id}/new"):
            _commit_staged_partitions(spark, out, run_id)

    run_id = f"{_ALL_YEARS if year is None else year}_{uuid.uuid4().hex}"
    with season_rows(snapshot, year, options) as (report, _):
        staged = {
            name: options.publish(name, df, _YEAR_COLUMN) for name, df in report.items()
        }
        write_bundle(
            staged,
            f"{out}/_staging/{run_id}/new",
            options.report_format,
            [_YEAR_COLUMN],
        )
    _commit_staged_partitions(spark, out, run_id)


def _commit_staged_partitions(spark: SparkSession, out: str, run_id: str) -> None:
    """Replace outdated partitions with a run's staged ones. Safe to retry from any point."""
    staging_dir = f"{out}/_staging/{run_id}"
    year_filter = run_id.partition("_")[0]
    if is_finished(spark, out):
        move_to_archive(spark, f"{out}/{SUCCESS_MARKER}", f"_staging/{run_id}")
    if not is_finished(spark, f"{staging_dir}/old"):
        _move_year_partitions(spark, out, f"{staging_dir}/old", year_filter)
        mark_finished(spark, f"{staging_dir}/old")
    _move_year_partitions(spark, f"{staging_dir}/new", out, year_filter)
    mark_finished(spark, out)
    folders.move(spark, staging_dir, f"{out}/_replaced/{run_id}")


def _move_year_partitions(
    spark: SparkSession, source: str, target: str, year_filter: str
) -> None:
    for table in layouts.REPORT:
        for name in folders.list_names(spark, f"{source}/{table}"):
            column, _, year = name.partition("=")
            if column == _YEAR_COLUMN and year_filter in (year, _ALL_YEARS):
                folders.move(
                    spark, f"{source}/{table}/{name}", f"{target}/{table}/{name}"
                )
        folders.make_dirs(spark, f"{target}/{table}")


def read_backfilled(
    spark: SparkSession, out: str, table: str, options: SeasonOptions = SeasonOptions()
) -> DataFrame:
    """Read a backfilled table. Filtering on ``survey_year`` enables partition pruning."""
    schema = layouts.build_schema(options.report_headers(table)).add(
        _YEAR_COLUMN, "integer"
    )
    require_finished(spark, out)
    return read_table(spark, f"{out}/{table}", schema, options.report_format)


def all_years_backfill(
    spark: SparkSession,
    folder: str,
    rerun_year: int = DEFAULT_YEAR,
    out: str | None = None,
) -> DataFrame:
    """Backfill all years, rerun one, and aggregate the stored tables by year and creek."""
    out = out or new_scratch_path(spark, "backfill")
    snapshot = read_snapshot(spark, folder)
    backfill(snapshot, out)
    backfill(snapshot, out, rerun_year)

    one = F.lit(1)
    metrics_by_table = {
        layouts.METADATA: [
            one.alias("survey_rows"),
            F.col("strFullName").isNotNull().cast("int").alias("rostered"),
        ],
        layouts.LIVE_FISH: [one.alias("live_rows")],
        layouts.CARCASSES: [one.alias("carcass_rows")],
        layouts.LIVE_FISH_SUMMARY: [F.col("intLiveFish").alias("live_total")],
        layouts.CARCASS_SUMMARY: [F.col("intTotalCarcasses").alias("carcass_total")],
    }
    keys = [_YEAR_COLUMN, "strStream"]
    metrics = union_by_name(
        read_backfilled(spark, out, table).select(*keys, *columns)
        for table, columns in metrics_by_table.items()
    )
    return sum_by(metrics, keys)
