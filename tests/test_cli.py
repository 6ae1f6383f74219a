"""Tests for the command-line interface."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from creektally.catalog import find_queries
from creektally.cli import main
from creektally.sources.snapshot import read_snapshot
from tests.awkward_data import feature_json
from tests.comparing import get_file_mtimes
from tests.records import (
    create_arrow_table,
    edit,
    point,
    sighting,
    survey,
    write_data_folder,
)

pytestmark = pytest.mark.usefixtures("spark")


def test_list_prints_query_descriptions(capsys):
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert any(
        line.startswith("live_fish_summary ") and "main table" in line for line in lines
    )


def test_query_guide_lists_all_queries():
    guide = (Path(__file__).parents[1] / "QUERIES.md").read_text(encoding="utf-8")
    assert set(re.findall(r"^\| `(\w+)`", guide, re.MULTILINE)) == set(find_queries())


def test_season_writes_report_and_restorable_backup(
    spark, example_folder, tmp_path, capsys
):
    assert (
        main(
            [
                "season",
                example_folder,
                str(tmp_path),
                "--year",
                "2021",
                "--prefix",
                "Bay",
            ]
        )
        == 0
    )
    report_dir = Path(capsys.readouterr().out.strip())
    assert (
        report_dir.name.startswith("Bay_2021_")
        and (report_dir / "Live Fish Summary").is_dir()
    )

    (backup_dir,) = tmp_path.glob("Bay_BKUP_*")
    assert main(["restore", str(backup_dir), f"{tmp_path}/restored"]) == 0
    assert read_snapshot(spark, f"{tmp_path}/restored").live_fish.count() == 15
    assert (
        main(["compare", str(backup_dir), str(backup_dir), f"{tmp_path}/changes"]) == 0
    )
    assert pq.read_table(tmp_path / "changes").num_rows == 0


def test_season_from_service_export_keeps_last_duplicate(tmp_path, capsys):
    old_json, new_json = (
        feature_json(survey("s1", strStream=name)) for name in ("Old", "New")
    )
    export_dir = tmp_path / "export"
    for layer in ("surveys", "live_fish", "carcasses"):
        (export_dir / layer).mkdir(parents=True)
    for page, text in {
        "1": old_json,
        "2": f"{old_json}\n" * 50 + "cut off",
        "3": new_json,
    }.items():
        (export_dir / "surveys" / f"{page}.jsonl").write_text(text)
    command = [
        "season",
        str(export_dir),
        f"{tmp_path}/out",
        "--year=2022",
        "--from-service",
    ]
    assert main(command) == 1 and not (tmp_path / "out").exists()
    assert "no folder for observers" in capsys.readouterr().err

    (export_dir / "observers").mkdir()
    assert main(command) == 0
    report_dir = capsys.readouterr().out.strip()
    assert pq.read_table(f"{report_dir}/Metadata")["strStream"].to_pylist() == ["New"]
    (bad_row,) = pq.read_table(*tmp_path.glob("out/*_LOAD_*/quarantine")).to_pylist()
    assert (bad_row["feature_json"], bad_row["line_no"], bad_row["file_line"]) == (
        "cut off",
        52,
        51,
    )
    assert bad_row["file"].endswith("/surveys/2.jsonl")


def test_backfill_writes_only_requested_year(example_folder, tmp_path):
    assert (
        main(["backfill", example_folder, str(tmp_path), "--year=2022", "--format=csv"])
        == 0
    )
    assert [path.name for path in tmp_path.glob("Metadata/survey_year=*")] == [
        "survey_year=2022"
    ]


def test_query_fails_if_output_exists(example_folder, tmp_path, capsys):
    command = [
        "query",
        "observer_roster",
        example_folder,
        "--out",
        f"{tmp_path}/rosters",
    ]
    assert main(command) == 0
    assert pq.read_table(tmp_path / "rosters").num_rows == 3
    assert main(command) == 1
    assert "already" in capsys.readouterr().err


def test_stream_ingests_inbox_files(example_folder, tmp_path, capsys):
    inbox = tmp_path / "inbox" / "live_fish"
    inbox.mkdir(parents=True)
    pq.write_table(
        create_arrow_table("live_fish", [sighting("s1")]), inbox / "monday.parquet"
    )
    assert main(["stream", "run-totals", str(tmp_path), "--data", example_folder]) == 0
    assert "2021-10-20" in capsys.readouterr().out


def test_missing_snapshot_reports_clear_error(tmp_path, capsys):
    assert main(["season", str(tmp_path), f"{tmp_path}/out", "--year", "2021"]) == 1
    assert "table surveys is missing" in capsys.readouterr().err


def test_correct_applies_edits_and_then_repairs(spark, tmp_path):
    location = point(-123.5, 46.25)
    folder = write_data_folder(
        tmp_path / "data",
        surveys=[survey("s1"), survey("s2"), survey("s3", strStream=" alder")],
        live_fish=[sighting("s1", SHAPE=location)],
        live_fish_edits=[
            edit(1, "add", sighting("{S1}", strLiveSpecies="CHUM ", SHAPE=location))
        ],
        coded_values=[
            {"layer": "live_fish", "field_name": "strLiveSpecies", "code": "Chum"}
        ],
    )
    assert main(["correct", folder, f"{tmp_path}/new", "--edits", "--repairs"]) == 0
    corrected = read_snapshot(spark, f"{tmp_path}/new")
    (row,) = corrected.live_fish.select(
        "globalid", "parentglobalid", "strLiveSpecies"
    ).collect()
    assert row == ("live_fish_edits-1", "s1", "Chum")
    assert corrected.surveys.filter("strStream = 'Alder'").count() == 3


def test_correct_refuses_to_overwrite_input_snapshot(example_folder):
    mtimes_before = get_file_mtimes(example_folder)
    assert main(["correct", example_folder, example_folder, "--edits"]) == 1
    assert get_file_mtimes(example_folder) == mtimes_before


def test_query_accepts_only_declared_parameters(example_folder, capsys):
    assert main(["query", "surveys_of_year", example_folder, "year=2022"]) == 0
    assert "s6" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        main(["query", "surveys_of_year", example_folder, "month=11"])
    assert "no parameter month" in capsys.readouterr().err
