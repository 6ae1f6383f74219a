"""Entry points that run the season job and read back its outputs for reconciliation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creektally.execution import new_scratch_path
from creektally.functions.numbers import total
from creektally.operators.aggregates import sum_by
from creektally.operators.columns import unpack_position
from creektally.operators.joins import attach_totals, union_by_name
from creektally.plans import layouts, tables
from creektally.plans.backup import read_backup
from creektally.plans.outputs import RunOutputs, SeasonOptions
from creektally.plans.season import (
    begin_season,
    read_extract,
    read_report,
    run_from_download,
    run_from_snapshot,
    run_season,
    season_rows,
    write_extract,
)
from creektally.plans.service_load import LEDGER
from creektally.plans.visits import DEFAULT_YEAR, LAST_FULL_YEAR, load_season
from creektally.sources.datasets import (
    SUCCESS_MARKER_OPTION,
    read_dataset,
    require_empty_path,
    write_dataset,
)
from creektally.sources.service import read_download
from creektally.sources.snapshot import Snapshot, read_snapshot


def build_survey_receipts(
    spark: SparkSession, outputs: RunOutputs, year: int
) -> DataFrame:
    """Build a receipt per survey: its output row counts and its live fish and carcass totals."""
    report = read_report(spark, outputs, year)
    survey_id = F.col("globalid").alias("globalid_x")
    row_count = F.lit(1)
    metrics = union_by_name(
        [
            report[layouts.LIVE_FISH].select(
                "globalid_x", row_count.alias("live_rows")
            ),
            report[layouts.CARCASSES].select(
                "globalid_x", row_count.alias("carcass_rows")
            ),
            read_extract(spark, outputs, year).select(
                "globalid_x", row_count.alias("csv_rows")
            ),
            report[layouts.LIVE_FISH_SUMMARY].select(
                survey_id, F.col("intLiveFish").alias("live_total")
            ),
            report[layouts.CARCASS_SUMMARY].select(
                survey_id, F.col("intTotalCarcasses").alias("carcass_total")
            ),
        ]
    )
    survey_columns = [
        "globalid",
        "strStream",
        "dtmDate_Pacific",
        "strFullName",
        "dtmManualTimeTotal",
    ]
    surveys = report[layouts.METADATA].select(*outputs.options.headers(survey_columns))
    totals = sum_by(metrics, ["globalid_x"])
    return attach_totals(surveys, totals, "globalid", "globalid_x", totals.columns[1:])


def build_line_receipts(
    spark: SparkSession, outputs: RunOutputs, year: int
) -> DataFrame:
    """Return the load status of each export line, with receipts joined for reported surveys."""
    ledger = read_dataset(spark, f"{outputs.loaded_layers}/{LEDGER}")
    is_loaded_survey = F.expr("layer = 'surveys' AND status = 'loaded'")
    receipts = build_survey_receipts(spark, outputs, year)
    survey_lines = ledger.filter(is_loaded_survey).join(receipts, "globalid", "left")
    other_lines = ledger.filter(~is_loaded_survey).select(
        "layer", "line_no", "status", "globalid"
    )
    return union_by_name([other_lines, survey_lines]).withColumnRenamed(
        "line_no", "line_position"
    )


def season_report_from_snapshot(
    spark: SparkSession, folder: str, year: int = LAST_FULL_YEAR, out: str | None = None
) -> DataFrame:
    """Run the full season job on the snapshot in ``folder`` and return a receipt per survey."""
    outputs = run_from_snapshot(
        spark, folder, year, out or new_scratch_path(spark, "season")
    )
    return build_survey_receipts(spark, outputs, year)


def season_report_from_service(
    spark: SparkSession, folder: str, year: int = LAST_FULL_YEAR, out: str | None = None
) -> DataFrame:
    """Run the full season job on the download in ``folder`` and return a receipt per survey."""
    lines = read_download(spark, folder)
    outputs = run_from_download(lines, year, out or new_scratch_path(spark, "season"))
    return build_survey_receipts(spark, outputs, year)


def season_report(
    spark: SparkSession, folder: str, year: int = DEFAULT_YEAR, out: str | None = None
) -> DataFrame:
    """Run the whole season job, and return the Live Fish Summary as it was written."""
    outputs = run_from_snapshot(
        spark, folder, year, out or new_scratch_path(spark, "season")
    )
    return read_report(spark, outputs, year)[layouts.LIVE_FISH_SUMMARY]


def season_report_legacy(
    spark: SparkSession,
    folder: str,
    year: int | str = DEFAULT_YEAR,
    out: str | None = None,
) -> DataFrame:
    """Rebuild a report in the 2022 edition and return the union of its two summaries."""
    out = out or new_scratch_path(spark, "season")
    outputs = run_from_snapshot(
        spark, folder, year, out, options=SeasonOptions(legacy=True)
    )
    report = read_report(spark, outputs, int(year))
    summary_columns = {
        layouts.LIVE_FISH_SUMMARY: "strLiveSpecies intLiveFish intMales intFemales intUnknown",
        layouts.CARCASS_SUMMARY: (
            "strCarcassSpecies intTotalCarcasses intNewMales intNewFemales intNewUnknown"
        ),
    }
    return union_by_name(
        report[name]
        .select(F.lit(name), "globalid", *columns.split())
        .toDF(
            "dataset", "globalid", "species", "total", "males", "females", "unknown_sex"
        )
        for name, columns in summary_columns.items()
    )


def season_report_restart(
    spark: SparkSession, folder: str, year: int = DEFAULT_YEAR, out: str | None = None
) -> DataFrame:
    """Simulate a failure while writing the report, resume the run, and summarize its outputs.

    The run is resumed twice. The second attempt is a no-op because all outputs are complete.
    """
    outputs = RunOutputs(out or new_scratch_path(spark, "season"))
    snapshot = read_snapshot(spark, folder)
    _simulate_interrupted_run(snapshot, year, outputs)
    for _ in range(2):
        run_season(snapshot, year, outputs)
    return summarize_outputs(spark, outputs, year)


def _simulate_interrupted_run(
    snapshot: Snapshot, year: int, outputs: RunOutputs
) -> None:
    """Start a run, complete one report table, and write another without its success marker."""
    complete_table = layouts.METADATA
    incomplete_table = layouts.CARCASS_SUMMARY
    folder = outputs.report(year)
    publish = outputs.options.publish
    begin_season(snapshot, year, outputs)
    with season_rows(snapshot, year, outputs.options) as (report, _):
        write_dataset(
            publish(complete_table, report[complete_table]),
            f"{folder}/{complete_table}",
        )
        writer = publish(incomplete_table, report[incomplete_table]).write.option(
            SUCCESS_MARKER_OPTION, False
        )
        writer.parquet(f"{folder}/{incomplete_table}")


def summarize_outputs(spark: SparkSession, outputs: RunOutputs, year: int) -> DataFrame:
    """Return the row count of each dataset in a completed run, plus grand totals for summaries."""
    backup = read_backup(spark, outputs.backup).layers()
    bundles = {
        "backup": {layouts.BACKUP[layer]: df for layer, df in backup.items()},
        "report": read_report(spark, outputs, year),
        "extract": {layouts.LIVE_FISH: read_extract(spark, outputs, year)},
    }
    total_exprs = {
        layouts.LIVE_FISH_SUMMARY: total("intLiveFish"),
        layouts.CARCASS_SUMMARY: total("intTotalCarcasses"),
    }
    return union_by_name(
        df.select(
            F.lit(bundle).alias("bundle"),
            F.lit(name).alias("dataset"),
            F.count("*").alias("row_count"),
            total_exprs.get(name, F.lit(None).cast("long")).alias("total"),
        )
        for bundle, datasets in bundles.items()
        for name, df in datasets.items()
    )


def live_fish_csv_extract(
    spark: SparkSession, folder: str, year: int = DEFAULT_YEAR, out: str | None = None
) -> DataFrame:
    """Write only the CSV extract for a year and read it back."""
    outputs = RunOutputs(out or new_scratch_path(spark, "extract"))
    require_empty_path(spark, outputs.extract(year))
    sightings = tables.join_sightings_to_visits(
        *load_season(spark, folder, year, "live_fish")
    )
    write_extract(sightings, outputs, year)
    return unpack_position(read_extract(spark, outputs, year))
