"""Tests for the jobs that write output: season runs and restarts, backups, and backfills."""

import csv
import math
import re
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from creektally import schemas
from creektally.plans import layouts, receipts, season, tables
from creektally.plans.backfill import backfill, read_backfilled
from creektally.plans.backup import (
    back_up_folder,
    read_backup,
    restore_backup,
    write_backup,
)
from creektally.plans.comparison import compare_backups
from creektally.plans.outputs import RunOutputs, SeasonOptions
from creektally.sources import folders
from creektally.sources.datasets import UnfinishedOutputError, read_dataset
from creektally.sources.snapshot import SnapshotError, read_snapshot
from creektally.statements import get_query_sql
from tests.awkward_data import generate_edge_case_tables, feature_json
from tests.comparing import (
    assert_same_rows,
    assert_same_table,
    get_file_mtimes,
    collect_rows,
    run_sql,
)
from tests.records import (
    create_arrow_table,
    at,
    find,
    observer,
    point,
    sighting,
    survey,
    write_data_folder,
)
from tests.worked_example import SEASON

RUN_TIMESTAMP = "2025-02-10_0930"


def assert_in_report_order(rows):
    keys = [
        (r["strStream"] is None, r["strStream"] or "", r["dtmDate_Pacific"])
        for r in rows
    ]
    assert keys and keys == sorted(keys)


def read_dataset_rows(folder):
    """Read a dataset's rows in part-file order."""
    files = sorted(Path(folder).glob("part-*"))
    return [row for path in files for row in pq.ParquetFile(path).read().to_pylist()]


def test_run_writes_all_outputs_with_same_timestamp(
    spark, sample_folder, tmp_path, as_if_large
):
    outputs = season.run_from_snapshot(spark, sample_folder, "2021", str(tmp_path))

    assert re.fullmatch(r"\d{4}-\d\d-\d\d_\d{4}", outputs.stamp)
    names = ["BKUP_{}", "2021_{}", "2021_{}.csv", "2021_{}_problems"]
    expected = {"Spawning_Survey_" + name.format(outputs.stamp) for name in names}
    assert {path.name for path in tmp_path.iterdir()} == expected
    for name, columns in layouts.REPORT.items():
        rows = read_dataset_rows(f"{outputs.report(2021)}/{name}")
        assert list(rows[0]) == columns
        if name != layouts.METADATA:
            assert_in_report_order(rows)

    extract = []
    for path in sorted(Path(outputs.extract(2021)).glob("part-*")):
        with path.open(newline="", encoding="utf-8") as csv_file:
            extract += [
                {k: v or None for k, v in row.items()}
                for row in csv.DictReader(csv_file)
            ]
    assert list(extract[0]) == layouts.EXTRACT
    assert_in_report_order(extract)


def test_download_report_matches_snapshot_report(spark, tmp_path):
    def truncate_to_millis(value):
        is_timestamp = isinstance(value, datetime)
        return (
            value.replace(microsecond=value.microsecond // 1000 * 1000)
            if is_timestamp
            else value
        )

    records = {
        table: [
            {name: truncate_to_millis(value) for name, value in row.items()}
            for row in rows
        ]
        for table, rows in generate_edge_case_tables(seed=2).items()
    }
    folder = write_data_folder(tmp_path, **records)
    expected = run_sql(folder, get_query_sql(receipts.season_report_from_snapshot))
    assert expected.num_rows > 20
    assert_same_table(receipts.season_report_from_service(spark, folder), expected)


def test_downloaded_features_are_deduplicated(spark, tmp_path):
    fish = ("live_fish", sighting("s1", globalid="f1"))
    records = [fish, ("surveys", survey("s1", "2024-10-01 20:00")), fish]
    lines = [
        {"layer": layer, "feature_json": feature_json(record)}
        for layer, record in records
    ]
    folder = write_data_folder(tmp_path, service_features=lines)
    expected = [("s1", "Alder", "10/01/2024", None, "NaT", 1, 0, 1, 1, 0)]
    assert collect_rows(receipts.season_report_from_service(spark, folder)) == expected


def write_export_pages(folder, *pages):
    for layer in schemas.LAYERS:
        (folder / layer / "later").mkdir(parents=True, exist_ok=True)
        (folder / layer / "_SUCCESS").touch()
    for name in pages:
        (folder / "surveys" / name).write_text(
            feature_json(survey(name, "2024-10-01")) + "\n"
        )
    return str(folder)


def test_page_paths_may_contain_glob_characters(spark, tmp_path):
    pages = ["later/page*.jsonl", "page%201.jsonl", "page[1].jsonl", "page{1}.jsonl"]
    args = (
        write_export_pages(tmp_path / "export{1}", *pages),
        2024,
        f"{tmp_path}/out[1]",
        RUN_TIMESTAMP,
    )
    lines_df = receipts.build_line_receipts(
        spark, season.run_from_feature_files(spark, *args), 2024
    )
    assert_same_rows(lines_df.select("line_position", "globalid"), enumerate(pages, 1))

    write_export_pages(tmp_path / "export{1}", "page[2].jsonl")
    with pytest.raises(FileExistsError, match="other input files"):
        season.run_from_feature_files(spark, *args)


@pytest.mark.parametrize(
    "name", ["_page1.jsonl", "later/.page1.jsonl", "page1.jsonl._COPYING_"]
)
def test_hidden_page_file_fails_before_writing_output(spark, tmp_path, name):
    export_dir = write_export_pages(tmp_path, "page0.jsonl", name)
    with pytest.raises(SnapshotError, match=f"surveys/{name} has a hidden name"):
        season.run_from_feature_files(spark, export_dir, 2024, f"{tmp_path}/out")
    assert not (tmp_path / "out").exists()


def test_invalid_snapshot_fails_before_writing_output(spark, tmp_path):
    with pytest.raises(SnapshotError):
        season.run_from_snapshot(spark, str(tmp_path), 2021, f"{tmp_path}/out")
    assert not (tmp_path / "out").exists()


def test_year_without_surveys_writes_empty_tables_with_all_columns(
    spark, example_folder, tmp_path
):
    outputs = season.run_from_snapshot(spark, example_folder, 1999, str(tmp_path))
    for name, columns in layouts.REPORT.items():
        report_df = spark.read.parquet(f"{outputs.report(1999)}/{name}")
        assert report_df.columns == columns and report_df.isEmpty()


def test_strict_run_writes_backup_and_problems_before_failing(spark, tmp_path):
    surveys = [
        survey("s1", dtmManualTimeStart="25:00"),
        survey("other-year", "2020-10-01", dtmManualTimeEnd="noon"),
    ]
    folder = write_data_folder(
        tmp_path, surveys=surveys, observers=[observer("s1", "Al", None)]
    )
    outputs = RunOutputs(f"{tmp_path}/out", RUN_TIMESTAMP, SeasonOptions(strict=True))
    with pytest.raises(season.BlockedSeasonError):
        season.run_season(read_snapshot(spark, folder), 2022, outputs)

    problems_df = read_dataset(spark, outputs.problems(2022)).select(
        "field_name", "bad_value"
    )
    expected = [
        ("dtmManualTimeStart", "25:00"),
        ("dtmManualTimeEnd", "noon"),
        ("strLastName", None),
    ]
    assert_same_rows(problems_df, expected)
    assert read_backup(spark, outputs.backup).surveys.count() == 2
    assert not Path(outputs.report(2022)).exists()


def test_invalid_time_in_other_year_does_not_block_strict_run(spark, tmp_path):
    folder = write_data_folder(
        tmp_path, surveys=[survey("s1", "2020-10-01", dtmManualTimeEnd="noon")]
    )
    outputs = RunOutputs(f"{tmp_path}/out", RUN_TIMESTAMP, SeasonOptions(strict=True))
    season.begin_season(read_snapshot(spark, folder), 2022, outputs)
    assert read_dataset(spark, outputs.problems(2022)).count() == 1


def test_failed_run_resumes_without_rewriting_completed_outputs(
    spark, example_folder, tmp_path, monkeypatch
):
    def run():
        return season.run_from_snapshot(
            spark, example_folder, 2021, str(tmp_path), RUN_TIMESTAMP
        )

    find_rows = tables.find_rows
    failing_predicate = F.assert_true(F.col("globalid_y") != "c09").isNull()
    with monkeypatch.context() as patch, pytest.raises(PySparkException):
        patch.setattr(
            tables,
            "find_rows",
            lambda *args: find_rows(*args).filter(failing_predicate),
        )
        run()
    outputs = RunOutputs(str(tmp_path), RUN_TIMESTAMP)
    with pytest.raises(UnfinishedOutputError):
        season.read_report(spark, outputs, 2021)
    mtimes_before = get_file_mtimes(outputs.backup) | get_file_mtimes(
        f"{outputs.report(2021)}/{layouts.LIVE_FISH}"
    )

    run()
    mtimes_after = get_file_mtimes(tmp_path)
    assert mtimes_before and mtimes_before.items() <= mtimes_after.items()
    expected = run_sql(example_folder, get_query_sql(receipts.season_report_restart))
    assert_same_table(receipts.summarize_outputs(spark, outputs, 2021), expected)

    run()
    assert get_file_mtimes(tmp_path) == mtimes_after


@pytest.mark.parametrize("label", ["2021", "BKUP", "LOAD"])
def test_new_run_rejects_existing_output_with_same_timestamp(
    spark, example_folder, tmp_path, monkeypatch, label
):
    monkeypatch.setattr(season, "new_stamp", lambda: RUN_TIMESTAMP)
    (tmp_path / f"Spawning_Survey_{label}_{RUN_TIMESTAMP}").mkdir()
    with pytest.raises(FileExistsError):
        season.run_from_snapshot(spark, example_folder, 2021, str(tmp_path))


def test_resume_rejects_changed_options(spark, example_folder, tmp_path):
    snapshot = read_snapshot(spark, example_folder)
    outputs = RunOutputs(str(tmp_path), RUN_TIMESTAMP)
    for folder in (outputs.backup, f"{tmp_path}/years"):
        SeasonOptions(report_format="csv").pin(spark, folder)
        SeasonOptions(report_format="csv", strict=True).pin(spark, folder)
    with pytest.raises(FileExistsError, match="other report options"):
        season.run_season(snapshot, 2021, outputs)
    with pytest.raises(FileExistsError, match="other report options"):
        backfill(snapshot, f"{tmp_path}/years", 2021)


def test_resume_rejects_changed_input(spark, tmp_path):
    folder = write_data_folder(tmp_path / "my data", surveys=[survey("s1")])
    output_dir = f"{tmp_path}/out"
    season.begin_season(
        read_snapshot(spark, folder), 2022, RunOutputs(output_dir, RUN_TIMESTAMP)
    )
    updated_surveys = create_arrow_table("surveys", [survey("s1"), survey("s2")])
    pq.write_table(updated_surveys, f"{folder}/surveys.parquet")
    with pytest.raises(FileExistsError, match="other input files"):
        season.run_from_snapshot(spark, folder, 2022, output_dir, RUN_TIMESTAMP)


def test_run_in_legacy_mode(spark, example_folder, tmp_path):
    options = SeasonOptions(legacy=True)
    outputs = season.run_from_snapshot(
        spark, example_folder, "2021", str(tmp_path), None, options
    )
    assert (
        list(read_dataset_rows(f"{outputs.report(2021)}/Carcasses")[0])[-1]
        == "CreationDate_Pacific_x"
    )
    assert "EditDate_Pacific" in read_backup(spark, outputs.backup).carcasses.columns
    assert not Path(outputs.extract(2021)).exists()
    report = season.read_report(spark, outputs, 2021)
    assert report[layouts.LIVE_FISH].filter("strLiveSpecies IS NULL").count() == 2
    assert report[layouts.LIVE_FISH_SUMMARY].filter("globalid = 's1'").count() == 1


def test_run_with_custom_region_and_csv_format(spark, example_folder, tmp_path):
    options = SeasonOptions("Lakes", "US/Eastern", "_Eastern", at("2021-01-01"), "csv")
    outputs = season.run_from_snapshot(
        spark, example_folder, 2021, str(tmp_path), RUN_TIMESTAMP, options
    )
    assert list(tmp_path.glob(f"Lakes_2021_{RUN_TIMESTAMP}/Metadata/part-*.csv"))
    report = season.read_report(spark, outputs, 2021)
    metadata_row = report[layouts.METADATA].filter("globalid = 's1'").first()
    assert metadata_row.CreationDate_Eastern == "10/20/2021 16:00:00 EDT-0400"
    receipt = (
        receipts.build_survey_receipts(spark, outputs, 2021)
        .filter("globalid = 's1'")
        .first()
    )
    assert (receipt.csv_rows, receipt.live_total) == (4, 7)


@pytest.mark.parametrize(
    "options",
    [SeasonOptions(), SeasonOptions(zone="US/Alaska", suffix="_AK", legacy=True)],
)
def test_backup_round_trips_at_second_precision(
    spark, awkward_folder, tmp_path, options
):
    def truncate_to_seconds(name, value):
        if value is None or not name.endswith("Date"):
            return value
        return (
            value // 1000 * 1000
            if isinstance(value, int)
            else value.replace(microsecond=0)
        )

    outputs = RunOutputs(str(tmp_path), options=options)
    backup = write_backup(read_snapshot(spark, awkward_folder), outputs)
    restore_backup(spark, backup, f"{tmp_path}/new")
    for name in schemas.LAYERS:
        source = pq.read_table(f"{awkward_folder}/{name}.parquet")
        restored = pq.read_table(f"{tmp_path}/new/{name}.parquet")
        assert restored.schema.types == source.schema.types
        assert restored.column_names == source.column_names
        expected = [
            map(truncate_to_seconds, source.column_names, row)
            for row in collect_rows(source)
        ]
        assert_same_rows(collect_rows(restored), expected)


def test_extreme_epoch_values_round_trip_and_overflows_are_reported(spark, tmp_path):
    epochs = [1_636_095_600_000_000, 2**62, -(2**63), None]
    folder = write_data_folder(
        tmp_path, carcasses=[find("s1", CreationDate=epoch) for epoch in epochs]
    )
    outputs = RunOutputs(f"{tmp_path}/out", RUN_TIMESTAMP, SeasonOptions(legacy=True))
    season.begin_season(read_snapshot(spark, folder), 2022, outputs)
    restore_backup(spark, outputs.backup, f"{tmp_path}/new")
    restored_df = read_snapshot(spark, f"{tmp_path}/new").carcasses
    assert_same_rows(restored_df, read_snapshot(spark, folder).carcasses)
    problems_df = read_dataset(spark, outputs.problems(2022)).select(
        "problem", "bad_value"
    )
    assert_same_rows(
        problems_df, [("impossible_time", str(epoch)) for epoch in epochs[1:3]]
    )


def test_compare_backups_diffs_stored_values(spark, tmp_path):
    def create_backup(name, surveys, depths, **child_tables):
        folder = write_data_folder(tmp_path / name, **child_tables)
        table = create_arrow_table("surveys", surveys).append_column(
            "depth.m", pa.array(depths)
        )
        pq.write_table(table, f"{folder}/surveys.parquet")
        return back_up_folder(spark, folder)

    earlier = create_backup(
        "earlier",
        [survey("same", "2022-11-01 20:00:00.1"), survey("moved"), survey("gone")],
        [math.nan, 1.0, 1.0],
        live_fish=[sighting("gone")],
        observers=[observer("gone", "Jo", "Ash")],
    )
    later = create_backup(
        "later",
        [
            survey("same"),
            survey("moved", dtmDate=at("2023-01-01"), SHAPE=point(None, None)),
        ],
        [math.nan, None],
        live_fish=[sighting("moved"), sighting(None)],
    )
    expected = [
        ("Metadata", "moved", "changed", "SHAPE,depth.m,dtmDate", 2022, 2023),
        ("Metadata", "gone", "removed", None, 2022, None),
        ("Live Fish", "live_fish-1", "changed", "parentglobalid", 2022, 2023),
        ("Live Fish", "live_fish-2", "added", None, None, None),
        ("Observers", "observers-1", "removed", None, 2022, None),
    ]
    assert_same_rows(compare_backups(spark, earlier, later), expected)

    incomplete = read_snapshot(spark, f"{tmp_path}/later")
    incomplete = incomplete._replace(live_fish=incomplete.live_fish.drop("ysnPairs"))
    with pytest.raises(SnapshotError, match="column ysnPairs of Live Fish is missing"):
        compare_backups(
            spark, earlier, write_backup(incomplete, RunOutputs(f"{tmp_path}/partial"))
        )


def test_compare_backups_handles_undeclared_columns_of_any_type(spark, tmp_path):
    unchanged = {
        "retyped": ("7", "'7'"),
        "widened": ("array(1, 2)", "array(1L, 2L)"),
        "reordered": ("map('a', 1, 'b', 2)", "map('b', 2, 'a', 1)"),
        "nested": (
            "array(struct(map(1, 2, 3, 4) AS m))",
            "array(struct(map(3, 4, 1, 2) AS m))",
        ),
        "variant": ("parse_json('[1, 2]')", "parse_json('[1,2]')"),
    }
    changed = {
        "a_in_words": ("7", "'seven'"),
        "b_padded": ("7", "'07'"),
        "c_entry": ("map('a', 1)", "map('a', CAST(NULL AS int))"),
        "d_flattened": ("map('a', 1)", "1"),
        "e_dropped": ("map('a', 1)", None),
    }
    snapshot = read_snapshot(spark, write_data_folder(tmp_path, surveys=[survey("s1")]))

    def create_backup(side):
        extra_cols = {
            name: F.expr(sql[side])
            for name, sql in (unchanged | changed).items()
            if sql[side]
        }
        extended = snapshot._replace(surveys=snapshot.surveys.withColumns(extra_cols))
        return write_backup(extended, RunOutputs(f"{tmp_path}/{side}"))

    earlier = create_backup(0)
    later = create_backup(1)
    expected = [("Metadata", "s1", "changed", ",".join(changed), 2022, 2022)]
    assert collect_rows(compare_backups(spark, earlier, later)) == expected
    assert compare_backups(spark, earlier, earlier).isEmpty()


def test_backup_and_restore_preserve_undeclared_columns(spark, tmp_path):
    folder = write_data_folder(tmp_path / "data")
    surveys = create_arrow_table("surveys", [survey("s1")])
    surveys = surveys.append_column("checked.at", pa.array([at("2021-11-05 07:00")]))
    surveys = surveys.append_column("depth_Pacific", pa.array(["not a copy"]))
    pq.write_table(
        surveys.append_column("depth", pa.array([1.5])), f"{folder}/surveys.parquet"
    )

    backup = back_up_folder(spark, folder, str(tmp_path))
    backup_row = read_backup(spark, backup).surveys.first()
    assert (
        backup_row["checked.at"] == "11/05/2021 07:00:00 UTC+0000"
        and backup_row.depth == 1.5
    )
    assert backup_row["checked.at_Pacific"] == "11/05/2021 00:00:00 PDT-0700"
    restore_backup(spark, backup, f"{tmp_path}/new")
    restored = read_snapshot(spark, f"{tmp_path}/new")
    assert_same_rows(restored.surveys, read_snapshot(spark, folder).surveys)


def test_backfill_writes_partitions_in_report_order(
    spark, awkward_folder, tmp_path, as_if_large
):
    backfill(read_snapshot(spark, awkward_folder), str(tmp_path))
    for name in set(layouts.REPORT) - {layouts.METADATA}:
        assert_in_report_order(read_dataset_rows(tmp_path / name / "survey_year=2021"))
    summary_df = read_backfilled(spark, str(tmp_path), layouts.LIVE_FISH_SUMMARY)
    year_df = summary_df.filter("survey_year = 2021").drop("survey_year")
    assert_same_rows(year_df, tables.live_fish_summary(spark, awkward_folder))


def test_backfill_rerun_overwrites_only_target_partition(
    spark, example_folder, tmp_path
):
    output_dir = f"{tmp_path}/out"
    backfill(read_snapshot(spark, example_folder), output_dir)
    mtimes_2022 = {
        path: mtime
        for path, mtime in get_file_mtimes(output_dir).items()
        if "survey_year=2022" in path
    }

    corrected_dir = write_data_folder(
        tmp_path / "corrected", surveys=SEASON["surveys"][:2]
    )
    backfill(read_snapshot(spark, corrected_dir), output_dir, 2021)

    def count_rows_by_year(name):
        return dict(
            spark.read.parquet(f"{output_dir}/{name}")
            .groupBy("survey_year")
            .count()
            .collect()
        )

    assert count_rows_by_year(layouts.METADATA) == {2021: 2, 2022: 1}
    assert count_rows_by_year(layouts.LIVE_FISH) == {2022: 1}
    assert mtimes_2022 and mtimes_2022.items() <= get_file_mtimes(output_dir).items()
    assert list(
        Path(output_dir).glob("_replaced/2021_*/old/Live Fish/survey_year=2021/part-*")
    )


@pytest.mark.parametrize("moves_before_crash", [3, 8])
def test_interrupted_partition_swap_blocks_reads_until_next_backfill(
    spark, example_folder, tmp_path, monkeypatch, moves_before_crash
):
    def read_report_tables():
        table_rows = (
            collect_rows(read_backfilled(spark, output_dir, name))
            for name in layouts.REPORT
        )
        return [sorted(rows, key=repr) for rows in table_rows]

    snapshot = read_snapshot(spark, example_folder)
    output_dir = str(tmp_path)
    backfill(snapshot, output_dir)
    expected = read_report_tables()

    moves = iter([folders.move] * moves_before_crash)
    with monkeypatch.context() as patch, pytest.raises(StopIteration):
        patch.setattr(folders, "move", lambda *args: next(moves)(*args))
        backfill(snapshot, output_dir, 2021)
    with pytest.raises(UnfinishedOutputError):
        read_report_tables()

    backfill(snapshot, output_dir, 2022)
    assert read_report_tables() == expected
