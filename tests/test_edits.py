"""Tests for applying late, duplicate and out-of-order edits to stored tables."""

import random
from collections import Counter

import pyarrow.parquet as pq
import pytest

from creektally import schemas
from creektally.edits.corrected import (
    EDIT_FEEDS,
    corrected_snapshot,
    edit_field_changes,
    season_report_with_edits,
)
from creektally.edits.history import survey_version_history
from creektally.edits.merging import EditedTable, apply_edits
from creektally.edits.totals import LiveTotals
from creektally.plans.receipts import season_report_from_snapshot
from creektally.plans.visits import to_visits
from creektally.statements import get_query_sql, with_shared_ctes
from tests.awkward_data import generate_edge_case_tables
from tests.comparing import assert_same_rows, assert_same_table, collect_rows, run_sql
from tests.records import (
    create_arrow_table,
    edit,
    find,
    records_to_df,
    observer,
    sighting,
    survey,
    write_data_folder,
)


def read_latest_changes(table):
    return table.changes.read_versions([table.next_version() - 1])


def test_stale_edits_do_not_overwrite_updates_or_undo_deletes(spark, tmp_path):
    table = EditedTable(spark, str(tmp_path), schemas.SURVEYS)
    table.initialize(
        records_to_df(
            spark, "surveys", [survey("kept"), survey("moved"), survey("gone")]
        )
    )
    newer_edits = [
        edit(5, "update", survey("moved", strStream=None)),
        edit(6, "delete", {"globalid": "gone"}),
        edit(7, "delete", {"globalid": "not-yet-added"}),
    ]
    older_edits = [
        edit(1, "update", survey("moved", strStream="Birch")),
        edit(2, "update", survey("gone")),
        edit(3, "add", survey("not-yet-added")),
        edit(4, "update", survey("unknown")),
    ]
    for batch in (newer_edits, older_edits, newer_edits):
        table.merge(records_to_df(spark, "survey_edits", batch))

    current_df = table.read().select("globalid", "strStream", "last_edit_id")
    expected = [("kept", "Alder", None), ("moved", None, 5), ("unknown", "Alder", 4)]
    assert_same_rows(current_df, expected)
    assert read_latest_changes(table.stored).isEmpty()
    assert table.read().columns == [*schemas.SURVEYS.names, "last_edit_id"]


def test_merge_result_is_independent_of_batching(spark, tmp_path):
    records = generate_edge_case_tables(seed=3)
    snapshot_df = records_to_df(spark, "carcasses", records["carcasses"])
    feed = records["carcass_edits"]
    table = EditedTable(spark, str(tmp_path), schemas.CARCASSES)
    table.stored.compact_every = 2
    table.initialize(snapshot_df)
    random.Random(1).shuffle(feed)
    for batch in (feed[:1], feed[1:90], [], feed[70:], feed[:40]):
        table.merge(records_to_df(spark, "carcass_edits", batch))
    single_batch_df = apply_edits(
        snapshot_df, records_to_df(spark, "carcass_edits", feed)
    )
    assert_same_rows(table.read().drop("last_edit_id"), single_batch_df)


def test_survey_delete_and_reinsert_cascade_to_sightings(spark, tmp_path):
    table = EditedTable(spark, str(tmp_path), schemas.LIVE_FISH)
    table.initialize(
        records_to_df(
            spark, "live_fish", [sighting("s1"), sighting("s2"), sighting(None)]
        )
    )
    feed = [edit(1, "delete", {"globalid": "s1"})]
    for _ in range(2):
        table.follow_surveys(records_to_df(spark, "survey_edits", feed))
        assert_same_rows(table.read().select("parentglobalid"), [("s2",), (None,)])
    assert read_latest_changes(table.stored).isEmpty()

    table.follow_surveys(
        records_to_df(spark, "survey_edits", [*feed, edit(2, "add", survey("s1"))])
    )
    assert table.read().count() == 3


def test_refresh_rewrites_only_changed_rows(spark, tmp_path):
    visits_df = to_visits(
        records_to_df(spark, "surveys", [survey(key) for key in "abcde"])
    )
    live_fish = [
        sighting(parent, globalid=f"on-{parent}", ysnPairs="yes") for parent in "ade"
    ]
    totals = LiveTotals(
        str(tmp_path), visits_df, records_to_df(spark, "live_fish", live_fish)
    )
    backdating_edits = [edit(1, "update", survey("d", "2020-10-01"))]
    reparent_edits = [
        edit(n, "update", sighting(parent, globalid="on-a"))
        for n, parent in enumerate("bc", 1)
    ]

    def refresh(sighting_edits):
        visit_edits_df = to_visits(
            records_to_df(spark, "survey_edits", backdating_edits)
        )
        totals.refresh(
            visit_edits_df, records_to_df(spark, "live_fish_edits", sighting_edits)
        )
        return {
            key
            for (key,) in collect_rows(
                read_latest_changes(totals.table).select("globalid_x")
            )
        }

    assert refresh(reparent_edits[:1]) == {"a", "b", "d"}
    assert refresh(reparent_edits) == {"b", "c"}
    assert refresh(reparent_edits) == set()
    expected = [("c", "Chum", 1, 1), ("d", "Chum", 1, 1), ("e", "Chum", 1, 2)]
    assert_same_rows(totals.table.read(), expected)


def test_refresh_recomputes_only_surveys_affected_by_new_edits(
    spark, tmp_path, monkeypatch
):
    visits_df = to_visits(
        records_to_df(spark, "surveys", [survey(key) for key in "abcd"])
    )
    live_fish_df = records_to_df(
        spark, "live_fish", [sighting(key, globalid=f"on-{key}") for key in "ad"]
    )

    def refresh(edit_id, sighting_id, parent):
        reparent_edit = edit(edit_id, "update", sighting(parent, globalid=sighting_id))
        feed_df = records_to_df(spark, "live_fish_edits", [reparent_edit])
        return totals.refresh(
            to_visits(records_to_df(spark, "survey_edits", [])), feed_df
        )

    totals = LiveTotals(str(tmp_path), visits_df, live_fish_df)
    assert refresh(5, "on-a", "b") == 2
    assert refresh(6, "on-d", "d") == 1
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(totals.table, "replace", None)
        refresh(7, "on-a", "c")
    assert refresh(4, "on-a", "d") == 2
    assert_same_rows(totals.table.read(), [("c", "Chum", 1, 1), ("d", "Chum", 1, 1)])


def test_corrected_snapshot_preserves_extra_columns_and_cascades_deletes(
    spark, tmp_path
):
    parent_ids = ["edited", "deleted", None]
    folder = write_data_folder(
        tmp_path,
        live_fish=[sighting(parent) for parent in parent_ids],
        carcasses=[find(parent) for parent in parent_ids],
        observers=[observer(parent, "Jo", "Ash") for parent in parent_ids],
        survey_edits=[
            edit(1, "update", survey("edited", strStream="Birch")),
            edit(2, "delete", {"globalid": "deleted"}),
            edit(3, "add", survey("new")),
        ],
    )
    surveys = create_arrow_table(
        "surveys", [survey(key) for key in ("edited", "deleted", "same")]
    )
    pq.write_table(
        surveys.append_column("depth.m", [[1, 2, 3]]), tmp_path / "surveys.parquet"
    )

    surveys, *child_dfs = corrected_snapshot(spark, folder)
    expected = [("edited", "Birch", 1), ("same", "Alder", 3), ("new", "Alder", None)]
    assert_same_rows(surveys.select("globalid", "strStream", "`depth.m`"), expected)
    for child_df in child_dfs:
        assert_same_rows(child_df.select("objectid"), [(1,), (3,)])


def test_report_with_edits_matches_report_from_edited_tables(
    spark, awkward_folder, tmp_path
):
    def read_records(table_name):
        return run_sql(
            awkward_folder, with_shared_ctes(f"FROM {table_name}")
        ).to_pylist()

    edited_tables = {layer: read_records(f"edited_{layer}") for layer in EDIT_FEEDS}
    folder = write_data_folder(
        tmp_path, observers=read_records("observers"), **edited_tables
    )
    expected = run_sql(folder, get_query_sql(season_report_from_snapshot))
    assert_same_table(season_report_with_edits(spark, awkward_folder), expected)


def test_field_changes_count_only_latest_edit_of_existing_records(spark, tmp_path):
    surveys = [
        survey("a"),
        survey("b", strWeather="Fog"),
        survey("c"),
        survey("unedited"),
    ]
    feed = [
        edit(1, "update", survey("a", strStream="Undone", strComments="undone")),
        *[edit(2, "update", survey("a", strWeather="Snow", objectid=1))] * 2,
        edit(3, "update", survey("b", strStream="Birch", objectid=2)),
        edit(4, "delete", {"globalid": "c"}),
        edit(5, "add", survey("new")),
    ]
    changes_df = edit_field_changes(
        spark, write_data_folder(tmp_path, surveys=surveys, survey_edits=feed)
    )
    expected = [
        ("surveys", "strStream", 2, 0, 0, 1),
        ("surveys", "strWeather", 2, 1, 1, 0),
    ]
    assert_same_rows(changes_df.filter("filled + cleared + replaced > 0"), expected)
    assert changes_df.count() == sum(
        len(schemas.LAYERS[layer]) - 1 for layer in EDIT_FEEDS
    )


def test_field_changes_match_row_by_row_counts(spark, awkward_folder):
    def normalize(value):
        if isinstance(value, dict):
            return [
                None if coord is None else repr(coord + 0.0) for coord in value.values()
            ]
        return value

    records = generate_edge_case_tables(seed=1)
    expected = []
    for layer, feed in EDIT_FEEDS.items():
        latest = {
            e["globalid"]: e for e in sorted(records[feed], key=lambda e: e["edit_id"])
        }
        edited = [
            (old, latest[old["globalid"]])
            for old in records[layer]
            if old["globalid"] in latest
        ]
        updated = [(old, new) for old, new in edited if new["edit_type"] != "delete"]
        for field in set(schemas.LAYERS[layer].names) - {"globalid"}:
            pairs = [
                (normalize(old.get(field)), normalize(new.get(field)))
                for old, new in updated
            ]
            counts = Counter(
                (old is None, new is None) for old, new in pairs if old != new
            )
            filled = counts[True, False]
            cleared = counts[False, True]
            replaced = counts[False, False]
            expected.append((layer, field, len(pairs), filled, cleared, replaced))
    assert_same_rows(edit_field_changes(spark, awkward_folder), expected)


def test_version_history_handles_hot_key_spanning_blocks(spark, tmp_path, as_if_large):
    rng = random.Random(2)
    feed = [edit(n, rng.choice(["update", "delete"]), survey("s1")) for n in range(600)]
    folder = write_data_folder(
        tmp_path, surveys=[survey("s1")], survey_edits=feed + feed[::3]
    )
    expected = run_sql(folder, get_query_sql(survey_version_history))
    assert_same_table(survey_version_history(spark, folder), expected)
