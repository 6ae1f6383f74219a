"""Tests for streaming jobs with late-arriving records, restarts and replayed batches."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from creektally.plans.visits import to_visits
from creektally.sources import folders
from creektally.sources.snapshot import load
from creektally.sources.stored_tables import AppendOnlyTable, KeyedTable
from creektally.statements import get_query_sql
from creektally.streaming import corrections, ingest, matching, sessions, sightings
from creektally.streaming.job import read_inbox_stream
from creektally.streaming.sightings import make_visits_loader
from tests.awkward_data import generate_edge_case_tables
from tests.comparing import assert_same_rows, assert_same_table, collect_rows, run_sql
from tests.records import (
    create_arrow_table,
    at,
    edit,
    records_to_df,
    sighting,
    survey,
    write_data_folder,
)

JOBS = {
    ingest.stream_service_ingest: lambda spark, data_dir, output_dir: ingest.ServiceIngest(
        spark, output_dir
    ),
    sessions.stream_entry_sessions: lambda spark, data_dir, output_dir: sessions.EntrySessions(
        spark, output_dir
    ),
    sightings.stream_live_fish_totals: (
        lambda spark, data_dir, output_dir: sightings.RunTotals(
            spark, output_dir, make_visits_loader(spark, data_dir)
        )
    ),
    sightings.stream_first_arrivals: (
        lambda spark, data_dir, output_dir: sightings.FirstArrivals(
            spark, output_dir, make_visits_loader(spark, data_dir)
        )
    ),
    corrections.stream_carcass_totals_with_edits: (
        lambda spark, data_dir, output_dir: corrections.CarcassTotals(
            output_dir, load(spark, data_dir, "carcasses")
        )
    ),
    corrections.stream_daily_sync_activity: (
        lambda spark, data_dir, output_dir: corrections.SyncActivity(spark, output_dir)
    ),
    matching.stream_survey_sighting_match: (
        lambda spark, data_dir, output_dir: matching.SightingMatcher(spark, output_dir)
    ),
}


def deliver_and_process(job, **feeds):
    """Write a new file to each given feed's inbox, then process all available input."""
    for feed, records in feeds.items():
        inbox = Path(job.inbox(feed))
        inbox.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            create_arrow_table(feed, records),
            inbox / f"{len(list(inbox.iterdir()))}.parquet",
        )
    job.catch_up()


@pytest.mark.parametrize("query", JOBS)
def test_crash_after_commit_preserves_exactly_once_results(
    spark, awkward_folder, tmp_path, query
):
    def create_job():
        return JOBS[query](spark, awkward_folder, str(tmp_path))

    def slice_feeds(start, stop):
        return {feed: records[feed][start:stop] for feed in job.feeds}

    job, records = create_job(), generate_edge_case_tables(seed=1)
    for feed in job.feeds:
        random.Random(7).shuffle(records[feed])
    deliver_and_process(job, **slice_feeds(0, 60))

    def commit_then_crash(batch_df, version, process=job.process):
        process(batch_df, version)
        raise OSError("lost before the checkpoint was written")

    job.process = commit_then_crash
    with pytest.raises(StreamingQueryException, match="lost before the checkpoint"):
        deliver_and_process(job, **slice_feeds(60, 120))

    job = create_job()
    deliver_and_process(job, **slice_feeds(120, None))
    assert_same_table(job.result(), run_sql(awkward_folder, get_query_sql(query)))
    if isinstance(job, ingest.ServiceIngest):
        assert job.quarantine.read().count() == 5 * 90
        assert (
            job.snapshot().observers.schema
            == load(spark, awkward_folder, "observers").schema
        )


def test_late_sighting_merges_two_sessions(spark, tmp_path):
    def make_sightings(*times):
        return [
            sighting("s1", Creator="crew", CreationDate=at(f"2022-11-01 {t}"))
            for t in times
        ]

    job = sessions.EntrySessions(spark, str(tmp_path))
    deliver_and_process(
        job, live_fish=make_sightings("10:00", "11:00", "11:30:00.000001")
    )
    assert job.result().count() == 3
    deliver_and_process(job, live_fish=make_sightings("10:30", "09:30"))
    session_counts = [
        (row[1].strftime("%H:%M"), row[3]) for row in collect_rows(job.result())
    ]
    assert sorted(session_counts) == [("09:30", 4), ("11:30", 1)]


def test_first_arrival_is_emitted_once_and_corrected_by_late_data(spark, tmp_path):
    surveys = [survey("early", "2022-10-01 20:00"), survey("late", "2022-10-20 20:00")]
    visits_df = to_visits(records_to_df(spark, "surveys", surveys))
    job = sightings.FirstArrivals(spark, str(tmp_path), lambda: visits_df)
    for i, survey_id in enumerate(["late", "late", "early"]):
        deliver_and_process(
            job, live_fish=[sighting(survey_id, globalid=f"f{i}", objectid=i)]
        )
    announcements = [
        collect_rows(job.announcements(v).select("globalid_y")) for v in (1, 2, 3)
    ]
    assert announcements == [[("f0",)], [], [("f2",)]]


def test_sighting_is_buffered_until_its_survey_arrives(spark, tmp_path):
    job = matching.SightingMatcher(spark, str(tmp_path))
    created_at = {
        "in-time": "2022-11-02 20:00",
        "too-late": "2022-11-02 20:00:00.000001",
    }
    early_sightings = [
        sighting("s1", globalid=name, CreationDate=at(t))
        for name, t in created_at.items()
    ]
    deliver_and_process(job, live_fish=early_sightings)
    assert job.waiting.read().count() == 2 and job.result().isEmpty()
    deliver_and_process(job, surveys=[survey("s1")])
    assert job.waiting.read().isEmpty()
    assert_same_rows(
        job.result(), [("in-time", "s1", "Alder", "Chum", "new", 86_400_000)]
    )


def test_running_job_ingests_new_files(spark, tmp_path):
    visits_df = to_visits(records_to_df(spark, "surveys", [survey("s1")]))
    job = sightings.RunTotals(spark, f"{tmp_path}/job", lambda: visits_df)
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    query = job.start(
        read_inbox_stream(spark, str(inbox), "live_fish"), every="100 milliseconds"
    )
    try:
        for file_count in (1, 2):
            pq.write_table(
                create_arrow_table("live_fish", [sighting("s1")]), tmp_path / "upload"
            )
            (tmp_path / "upload").rename(inbox / f"{file_count}.parquet")
            query.processAllAvailable()
            assert job.result().first().live_total == file_count
    finally:
        query.stop()


@pytest.mark.parametrize("kind", [sightings.RunTotals, sightings.FirstArrivals])
def test_survey_added_after_job_start_is_included(spark, tmp_path, kind):
    data_dir = write_data_folder(tmp_path / "data", surveys=[survey("s1")])
    job = kind(spark, f"{tmp_path}/job", make_visits_loader(spark, data_dir))
    deliver_and_process(job, live_fish=[sighting("s1")])
    write_data_folder(
        tmp_path / "data", surveys=[survey("s1"), survey("s2", strStream="Birch")]
    )
    deliver_and_process(job, live_fish=[sighting("s2", globalid="later")])
    assert_same_rows(job.result().select("strStream"), [("Alder",), ("Birch",)])


def test_redelivered_survey_does_not_duplicate_matches(spark, tmp_path):
    job = matching.SightingMatcher(spark, str(tmp_path))
    for sighting_id in ("f1", "f2"):
        fish = sighting("s1", globalid=sighting_id, CreationDate=at("2022-11-01 21:00"))
        deliver_and_process(job, surveys=[survey("s1")] * 2, live_fish=[fish])
    assert_same_rows(job.result().select("globalid_y"), [("f1",), ("f2",)])


@pytest.mark.parametrize("kind", [matching.SightingMatcher, corrections.SyncActivity])
def test_io_per_batch_does_not_grow_with_history(spark, tmp_path, monkeypatch, kind):
    def track_io(func, count_ops):
        return lambda *args: io_counts.append(count_ops(args[-1])) or func(*args)

    job = kind(spark, str(tmp_path))
    io_counts = []
    io_per_batch = []
    for table in vars(job).values():
        if isinstance(table, KeyedTable):
            table.compact_every = 2
    monkeypatch.setattr(folders, "exists", track_io(folders.exists, bool))
    monkeypatch.setattr(
        AppendOnlyTable, "read_versions", track_io(AppendOnlyTable.read_versions, len)
    )
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    working_tables = set(checkpoint_dir.iterdir())

    for n in range(6):
        fish = sighting(f"s{n}", globalid=f"f{n}", CreationDate=at("2022-11-01 21:00"))
        edits = [
            edit(1, "add", fish) | {"edit_id": edit_id}
            for edit_id in (-1, 63, n * 2**40)
        ]
        feeds = {
            "surveys": [survey(f"s{n}")],
            "live_fish": [fish],
            "live_fish_edits": edits,
        }
        io_counts.clear()
        deliver_and_process(job, **{feed: feeds[feed] for feed in job.feeds})
        io_per_batch.append(sum(io_counts))

    assert (
        io_per_batch[4:] == io_per_batch[2:4]
        and set(checkpoint_dir.iterdir()) == working_tables
    )
    result_df = job.result()
    record_count = (
        result_df.first().edits - 2
        if kind is corrections.SyncActivity
        else result_df.count()
    )
    assert record_count == 6
