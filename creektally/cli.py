"""Command-line interface: ``python -m creektally <command>``."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Sequence
from dataclasses import fields
from datetime import datetime
from functools import partial

from pyspark.sql import SparkSession

from creektally.catalog import find_queries, get_query_summary
from creektally.edits.corrected import corrected_snapshot
from creektally.execution import releasing_working_tables
from creektally.plans.backfill import backfill
from creektally.plans.backup import restore_backup
from creektally.plans.comparison import compare_backups
from creektally.plans.open_data import publish_open_data
from creektally.plans.outputs import SeasonOptions
from creektally.plans.season import (
    BlockedSeasonError,
    run_from_download,
    run_from_feature_files,
    run_from_snapshot,
)
from creektally.quality.repairs import repair_snapshot
from creektally.session import build_session
from creektally.sources import folders
from creektally.sources.datasets import (
    FILE_FORMATS,
    UnfinishedOutputError,
    require_empty_path,
    write_dataset,
)
from creektally.sources.service import read_download
from creektally.sources.snapshot import (
    SnapshotError,
    load,
    read_snapshot,
    table_path,
    write_snapshot,
)
from creektally.streaming.corrections import CarcassTotals, SyncActivity
from creektally.streaming.ingest import ServiceIngest
from creektally.streaming.matching import SightingMatcher
from creektally.streaming.sessions import EntrySessions
from creektally.streaming.sightings import FirstArrivals, RunTotals, make_visits_loader

# Streaming job registries. Feed jobs need only their feeds; snapshot jobs also need a snapshot.
_FEED_JOBS = {
    "ingest": ServiceIngest,
    "matches": SightingMatcher,
    "sessions": EntrySessions,
    "sync-activity": SyncActivity,
}
_SNAPSHOT_JOBS = {
    "run-totals": lambda spark, out, data: RunTotals(
        spark, out, make_visits_loader(spark, data)
    ),
    "first-arrivals": (
        lambda spark, out, data: FirstArrivals(
            spark, out, make_visits_loader(spark, data)
        )
    ),
    "carcass-totals": lambda spark, out, data: CarcassTotals(
        out, load(spark, data, "carcasses")
    ),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, query in find_queries().items():
            print(f"{name:34} {get_query_summary(query)}")
        return 0
    if args.command == "stream" and args.job in _SNAPSHOT_JOBS and not args.data:
        parser.error(f"the job {args.job} needs --data")
    if args.command == "query":
        _, _, *accepted_params = inspect.signature(find_queries()[args.name]).parameters
        if unknown_params := dict(args.parameters).keys() - accepted_params:
            parser.error(
                f"{args.name} has no parameter {', '.join(sorted(unknown_params))}"
            )

    logging.basicConfig(format="%(message)s")
    logging.getLogger("creektally").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(args.master)
    try:
        with releasing_working_tables():
            args.run(spark, args)
    except (
        SnapshotError,
        BlockedSeasonError,
        UnfinishedOutputError,
        FileExistsError,
    ) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _run_season(spark: SparkSession, args: argparse.Namespace) -> None:
    run_args = (args.year, args.out, args.stamp, _build_season_options(args))
    if not args.from_service:
        outputs = run_from_snapshot(spark, args.data, *run_args)
    elif folders.exists(spark, table_path(args.data, "service_features")):
        outputs = run_from_download(read_download(spark, args.data), *run_args)
    else:
        outputs = run_from_feature_files(spark, args.data, *run_args)
    print(outputs.report(args.year))


def _run_backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    backfill(
        read_snapshot(spark, args.data),
        args.out,
        args.year,
        _build_season_options(args),
    )


def _run_restore(spark: SparkSession, args: argparse.Namespace) -> None:
    restore_backup(spark, args.backup, args.out)


def _run_compare(spark: SparkSession, args: argparse.Namespace) -> None:
    require_empty_path(spark, args.out)
    write_dataset(
        compare_backups(spark, args.earlier, args.later), args.out, args.format
    )


def _run_publish(spark: SparkSession, args: argparse.Namespace) -> None:
    publish_open_data(spark, args.data, args.out)


def _run_correct(spark: SparkSession, args: argparse.Namespace) -> None:
    snapshot = (corrected_snapshot if args.edits else read_snapshot)(spark, args.data)
    if args.repairs:
        snapshot = repair_snapshot(snapshot, load(spark, args.data, "coded_values"))
    write_snapshot(snapshot, args.out)


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    if args.job in _FEED_JOBS:
        job = _FEED_JOBS[args.job](spark, args.out)
    else:
        job = _SNAPSHOT_JOBS[args.job](spark, args.out, args.data)
    job.catch_up(args.every)
    job.result().show(truncate=40)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    query = partial(find_queries()[args.name], **dict(args.parameters))
    if args.out:
        require_empty_path(spark, args.out)
        write_dataset(query(spark, args.data), args.out, args.format)
    else:
        query(spark, args.data).show(truncate=40)


def _parse_parameter(text: str) -> tuple[str, float]:
    name, _, raw_value = text.partition("=")
    return name, json.loads(raw_value)


def _build_season_options(args: argparse.Namespace) -> SeasonOptions:
    option_names = {option.name for option in fields(SeasonOptions)}
    return SeasonOptions(
        **{name: value for name, value in vars(args).items() if name in option_names}
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "creektally", description="Spawning survey jobs on Spark."
    )
    parser.add_argument(
        "--master", help="the Spark master, if not started by spark-submit"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    season_cmd = subparsers.add_parser(
        "season", help="write a backup and one year's extract and report"
    )
    _add_report_arguments(season_cmd)
    season_cmd.add_argument("--year", type=int, required=True)
    season_cmd.add_argument(
        "--from-service",
        action="store_true",
        help="start from the table service_features or else from JSON lines in DATA/<layer>/",
    )
    season_cmd.add_argument(
        "--stamp", help="resume the run that has this YYYY-MM-DD_HHMM stamp"
    )
    season_cmd.add_argument(
        "--strict", action="store_true", help="stop at bad clocks and names"
    )
    season_cmd.set_defaults(run=_run_season)

    backfill_cmd = subparsers.add_parser(
        "backfill", help="write the report tables of all years"
    )
    _add_report_arguments(backfill_cmd)
    backfill_cmd.add_argument("--year", type=int, help="replace this year only")
    backfill_cmd.set_defaults(run=_run_backfill)

    restore_cmd = subparsers.add_parser(
        "restore", help="rebuild a snapshot from a backup"
    )
    restore_cmd.add_argument("backup", help="the backup's folder")
    restore_cmd.add_argument("out", help="the folder of the new snapshot")
    restore_cmd.set_defaults(run=_run_restore)

    compare_cmd = subparsers.add_parser(
        "compare", help="list the records that differ between backups"
    )
    compare_cmd.add_argument("earlier", help="the earlier backup's folder")
    compare_cmd.add_argument("later", help="the later backup's folder")
    compare_cmd.add_argument("out", help="the new folder that receives the list")
    compare_cmd.add_argument("--format", choices=FILE_FORMATS, default="parquet")
    compare_cmd.set_defaults(run=_run_compare)

    publish_cmd = subparsers.add_parser(
        "publish", help="write all years as an open data archive"
    )
    publish_cmd.add_argument("data", help="the folder of input tables")
    publish_cmd.add_argument(
        "out", help="the new folder for the archive and what it withholds"
    )
    publish_cmd.set_defaults(run=_run_publish)

    correct_cmd = subparsers.add_parser(
        "correct", help="write a corrected copy of a snapshot"
    )
    correct_cmd.add_argument("data", help="the folder of input tables")
    correct_cmd.add_argument("out", help="the folder of the new snapshot")
    correct_cmd.add_argument(
        "--edits", action="store_true", help="apply the three edit feeds"
    )
    correct_cmd.add_argument(
        "--repairs", action="store_true", help="apply what the checks suggest"
    )
    correct_cmd.set_defaults(run=_run_correct)

    stream_cmd = subparsers.add_parser(
        "stream", help="take in the new files in OUT/inbox/<table>"
    )
    stream_cmd.add_argument("job", choices=[*_FEED_JOBS, *_SNAPSHOT_JOBS])
    stream_cmd.add_argument("out", help="the job's own folder")
    stream_cmd.add_argument("--data", help="the snapshot that the job starts from")
    stream_cmd.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )
    stream_cmd.set_defaults(run=_run_stream)

    query_cmd = subparsers.add_parser(
        "query", help="show or save the result of a query"
    )
    query_cmd.add_argument("name", choices=list(find_queries()), metavar="name")
    query_cmd.add_argument("data", help="the folder of input tables")
    query_cmd.add_argument(
        "parameters", nargs="*", type=_parse_parameter, help="such as year=2024"
    )
    query_cmd.add_argument("--out", help="write all rows to this new folder")
    query_cmd.add_argument("--format", choices=FILE_FORMATS, default="parquet")
    query_cmd.set_defaults(run=_run_query)

    subparsers.add_parser("list", help="list the queries")
    return parser


def _add_report_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("data", help="the folder of input tables")
    parser.add_argument("out", help="the folder that receives the outputs")
    options = parser.add_argument_group(
        "report options", argument_default=argparse.SUPPRESS
    )
    options.add_argument("--prefix", help="begins the name of every output")
    options.add_argument("--zone", help="the local time zone")
    options.add_argument("--suffix", help="marks the columns in local time")
    options.add_argument(
        "--cutover", type=datetime.fromisoformat, help="of the protocol, in UTC"
    )
    options.add_argument("--format", dest="report_format", choices=FILE_FORMATS)
    options.add_argument("--legacy", action="store_true", help="build the 2022 edition")
    options.add_argument(
        "--braced-ids", action="store_true", help="survey ids are in braces"
    )
