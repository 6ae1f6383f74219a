"""The season job: write a full backup, then one year's CSV extract and five-table report.

Each output is written once and gets a success marker. To resume an interrupted run, rerun it with
the same output folder and ``stamp``. Resuming fails if the options or input files have changed.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from creektally import schemas
from creektally.execution import cached, run_concurrently
from creektally.operators.columns import drop_null_rows
from creektally.operators.timestamps import filter_year
from creektally.plans import layouts, tables
from creektally.plans.backup import write_backup
from creektally.plans.blockers import find_blockers, impossible_times
from creektally.plans.outputs import RunOutputs, SeasonOptions, new_stamp, pin_input
from creektally.plans.roster import with_roster
from creektally.plans.service_load import load_download
from creektally.plans.visits import build_report_visits
from creektally.sources import folders
from creektally.sources.datasets import (
    is_finished,
    read_dataset,
    require_finished,
    write_bundle,
    write_dataset,
)
from creektally.sources.service import number_lines, open_feature_files
from creektally.sources.snapshot import Snapshot, read_snapshot


class BlockedSeasonError(ValueError):
    """Raised in strict mode when the input has values that are invalid for the report."""


@contextmanager
def season_rows(
    snapshot: Snapshot, year: int | None, options: SeasonOptions
) -> Iterator[tuple[dict[str, DataFrame], DataFrame]]:
    """Yield the five report DataFrames keyed by name, along with the joined sightings.

    The surveys with rosters and the year's joined records are reused by several tables, so they
    stay cached until the context exits.
    """
    surveys, live_fish, carcasses, observers = snapshot.declared()
    visits = build_report_visits(surveys, year, options.zone, options.cutover)
    with (
        cached(
            with_roster(visits, observers, options.braced_ids)
        ) as visits_with_roster,
        cached(tables.join_sightings_to_visits(visits, live_fish)) as sightings,
        cached(tables.find_rows(visits, carcasses)) as carcass_records,
    ):
        summary_sightings = (
            drop_null_rows(sightings, "strLiveSpecies") if options.legacy else sightings
        )
        report = {
            layouts.METADATA: visits_with_roster,
            layouts.LIVE_FISH: tables.build_detail_table(sightings),
            layouts.CARCASSES: tables.build_detail_table(carcass_records),
            layouts.LIVE_FISH_SUMMARY: tables.build_live_summary_table(
                visits_with_roster, summary_sightings
            ),
            layouts.CARCASS_SUMMARY: tables.build_carcass_summary_table(
                visits_with_roster, carcass_records
            ),
        }
        yield report, sightings


def write_report(report: dict[str, DataFrame], outputs: RunOutputs, year: int) -> None:
    """Write the five report tables as one bundle."""
    options = outputs.options
    output_tables = {name: options.publish(name, df) for name, df in report.items()}
    write_bundle(output_tables, outputs.report(year), options.report_format)


def read_report(
    spark: SparkSession, outputs: RunOutputs, year: int
) -> dict[str, DataFrame]:
    """Read the five tables of a completed report, keyed by name."""
    folder = outputs.report(year)
    options = outputs.options
    require_finished(spark, folder)
    return {
        name: read_dataset(
            spark,
            f"{folder}/{name}",
            layouts.build_schema(options.report_headers(name)),
            options.report_format,
        )
        for name in layouts.REPORT
    }


def write_extract(sightings: DataFrame, outputs: RunOutputs, year: int) -> None:
    """Write the new-protocol sightings and their count columns as CSV for manual review."""
    extract = tables.build_protocol_table(sightings).toDF(
        *outputs.options.headers(layouts.EXTRACT)
    )
    write_dataset(extract, outputs.extract(year), "csv")


def read_extract(spark: SparkSession, outputs: RunOutputs, year: int) -> DataFrame:
    """Read a completed CSV extract using its declared schema."""
    schema = layouts.build_schema(outputs.options.headers(layouts.EXTRACT))
    return read_dataset(spark, outputs.extract(year), schema, "csv")


def begin_season(
    snapshot: Snapshot, year: int, outputs: RunOutputs, pin: bool = True
) -> None:
    """Write the backup and the data quality problems for all years.

    In strict mode, raise ``BlockedSeasonError`` afterwards if ``year`` has blocking problems.
    """
    spark = snapshot.surveys.sparkSession
    surveys = snapshot.surveys
    observers = snapshot.observers
    outputs.options.pin(spark, outputs.backup)
    if pin:
        pin_input(outputs.backup, *snapshot)
    invalid_times = impossible_times(
        snapshot.carcasses, "carcasses", *schemas.CARCASS_EPOCH_COLUMNS
    )
    problems = find_blockers(surveys, observers).unionByName(invalid_times)
    write_tasks = [partial(write_dataset, problems, outputs.problems(year))]
    if not is_finished(spark, outputs.backup):
        write_tasks.append(partial(write_backup, snapshot, outputs))
    run_concurrently(spark, write_tasks)

    season_surveys = filter_year(surveys, "dtmDate", year)
    if (
        outputs.options.strict
        and not find_blockers(season_surveys, observers).isEmpty()
    ):
        raise BlockedSeasonError(
            f"Correct the values in {outputs.problems(year)}, then start a new run"
        )


def run_season(
    snapshot: Snapshot, year: int, outputs: RunOutputs, pin: bool = True
) -> None:
    """Write the outputs of a season run, skipping any that are already complete.

    The run is pinned to the snapshot's files. Pass ``pin=False`` if it is already pinned to their
    upstream source.
    """
    spark = snapshot.surveys.sparkSession
    options = outputs.options
    begin_season(snapshot, year, outputs, pin)
    if all(is_finished(spark, path) for path in outputs.all_paths(year)):
        return

    with season_rows(snapshot, year, options) as (report, sightings):
        write_tasks = [partial(write_report, report, outputs, year)]
        if not options.legacy:
            write_tasks.append(partial(write_extract, sightings, outputs, year))
        run_concurrently(spark, write_tasks)


def run_from_snapshot(
    spark: SparkSession,
    folder: str,
    year: int | str,
    out: str,
    stamp: str | None = None,
    options: SeasonOptions = SeasonOptions(),
) -> RunOutputs:
    """Run the season job on an offline snapshot, validating it before writing any output."""
    snapshot = read_snapshot(spark, folder)
    outputs = _open_run(spark, int(year), out, stamp, options)
    run_season(snapshot, int(year), outputs)
    return outputs


def run_from_download(
    lines: DataFrame,
    year: int | str,
    out: str,
    stamp: str | None = None,
    options: SeasonOptions = SeasonOptions(),
) -> RunOutputs:
    """Load a service download, quarantine invalid lines, and run the season job on the result."""
    outputs = _open_run(lines.sparkSession, int(year), out, stamp, options)
    pin_input(outputs.backup, lines)
    snapshot = load_download(lines, outputs.loaded_layers)
    run_season(snapshot.declared(), int(year), outputs, pin=False)
    return outputs


def run_from_feature_files(
    spark: SparkSession,
    folder: str,
    year: int | str,
    out: str,
    stamp: str | None = None,
    options: SeasonOptions = SeasonOptions(),
) -> RunOutputs:
    """Run the season job on a paginated JSON Lines export, recording each line's load status."""
    pages = open_feature_files(spark, folder)
    outputs = _open_run(spark, int(year), out, stamp, options)
    pin_input(outputs.backup, pages)
    snapshot = load_download(
        number_lines(pages), outputs.loaded_layers, with_ledger=True
    )
    run_season(snapshot.declared(), int(year), outputs, pin=False)
    return outputs


def _open_run(
    spark: SparkSession, year: int, out: str, stamp: str | None, options: SeasonOptions
) -> RunOutputs:
    """Resolve a run's output paths. Resuming requires an explicit ``stamp``.

    Without one, raise if any path already exists, to avoid reusing another run's outputs.
    """
    outputs = RunOutputs(out, stamp or new_stamp(), options)
    if stamp is None:
        for path in (outputs.loaded_layers, *outputs.all_paths(year)):
            if folders.exists(spark, path):
                raise FileExistsError(
                    f"{path} exists; give its stamp to resume, or wait a minute"
                )
    return outputs
