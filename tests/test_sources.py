"""Tests for reading snapshots and downloads, and for writing datasets and stored tables."""

import json
import random
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from creektally import execution, schemas
from creektally.execution import (
    materialize,
    materialize_all,
    materialize_with_cleanup,
    release,
    releasing_working_tables,
    new_scratch_path,
)
from creektally.operators.aggregates import sum_by
from creektally.plans.service_load import (
    get_latest_features,
    get_line_statuses,
    load_download,
)
from creektally.plans.tables import live_fish_summary
from creektally.sources.datasets import (
    UnfinishedOutputError,
    read_dataset,
    read_table,
    write_dataset,
)
from creektally.sources.deliveries import split_into_deliveries
from creektally.sources.service import (
    get_invalid_lines,
    classify_lines,
    get_valid_records,
    number_lines,
    open_feature_files,
    read_download,
)
from creektally.sources.snapshot import SnapshotError, load, read_snapshot
from creektally.sources.stored_tables import AppendOnlyTable, KeyedTable
from creektally.steps.transfer import parse_downloaded_sightings
from tests.awkward_data import NOTES, feature_json
from tests.comparing import (
    assert_same_rows,
    count_jobs,
    get_file_mtimes,
    collect_rows,
    settings,
)
from tests.records import (
    create_arrow_table,
    at,
    records_to_df,
    point,
    survey,
    rows_to_df,
    write_data_folder,
)


def test_read_snapshot_reports_all_validation_errors(spark, tmp_path):
    pq.write_table(
        create_arrow_table("surveys", []).drop_columns("dtmDate"),
        tmp_path / "surveys.parquet",
    )
    pq.write_table(create_arrow_table("carcasses", []), tmp_path / "carcasses.parquet")
    wrong_type_table = create_arrow_table("live_fish", []).drop_columns("intNumRedds")
    wrong_type_table = wrong_type_table.append_column(
        "intNumRedds", pa.array([], pa.string())
    )
    pq.write_table(wrong_type_table, tmp_path / "live_fish.parquet")
    with pytest.raises(SnapshotError) as exc_info:
        read_snapshot(spark, str(tmp_path))
    assert "column surveys.dtmDate is missing" in str(exc_info.value)
    assert "column live_fish.intNumRedds is string, not bigint" in str(exc_info.value)
    assert "table observers is missing" in str(exc_info.value)


def test_query_fails_on_missing_column_instead_of_reading_nulls(spark, tmp_path):
    folder = write_data_folder(tmp_path)
    incomplete_table = create_arrow_table("live_fish", []).drop_columns("strLiveSex")
    pq.write_table(incomplete_table, tmp_path / "live_fish.parquet")
    with pytest.raises(SnapshotError, match="column live_fish.strLiveSex is missing"):
        live_fish_summary(spark, folder)


def test_schema_validation_runs_no_spark_jobs_and_lists_files_once(spark, tmp_path):
    folder = write_data_folder(tmp_path)
    assert count_jobs(spark, lambda: read_snapshot(spark, folder)) == 0
    # A threshold of 0 makes every file listing run as a Spark job.
    with settings(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.threshold": "0"}
    ):
        assert count_jobs(spark, lambda: load(spark, folder, "surveys")) == 1


def test_loads_partitioned_table_from_path_with_glob_characters(spark, tmp_path):
    surveys_df = records_to_df(
        spark, "surveys", [survey("s1"), survey("s2", strStream="Birch")]
    )
    surveys_df.write.partitionBy("strStream").parquet(
        f"{tmp_path}/data[1]/surveys.parquet"
    )
    assert_same_rows(load(spark, f"{tmp_path}/data[1]", "surveys"), surveys_df)


def test_timezone_aware_timestamps_are_read_as_utc(spark, tmp_path):
    folder = write_data_folder(tmp_path)
    dst_overlap_time = at("2021-11-07 06:30")
    utc_timestamps = pa.array([dst_overlap_time], pa.timestamp("us", "UTC"))
    surveys = create_arrow_table("surveys", [survey("s1")]).drop_columns("dtmDate")
    pq.write_table(
        surveys.append_column("dtmDate", utc_timestamps), tmp_path / "surveys.parquet"
    )
    assert collect_rows(read_snapshot(spark, folder).surveys.select("dtmDate")) == [
        (dst_overlap_time,)
    ]
    assert collect_rows(load(spark, folder, "surveys").select("dtmDate")) == [
        (dst_overlap_time,)
    ]


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json", "csv"])
def test_edge_case_text_and_points_round_trip(spark, tmp_path, file_format):
    schema = "note string, n long, SHAPE struct<x: double, y: double>"
    shapes = [point(-123.123456789, 1e-7), point(None, 2.0), None]
    notes = [*NOTES, "\r", "\n", "ends\r", "note", "\ufeffmark", "long " * 9_000]
    rows = [(note, n, shapes[n % 3]) for n, note in enumerate(notes)]
    df = rows_to_df(spark, rows, schema)
    write_dataset(df.coalesce(2), f"{tmp_path}/out", file_format)
    if file_format == "csv":
        rows = [(note or None, *rest) for note, *rest in rows]
    assert_same_rows(
        read_dataset(spark, f"{tmp_path}/out", df.schema, file_format), rows
    )
    projected_df = read_table(
        spark, f"{tmp_path}/out", df.schema, file_format, columns=["n"]
    )
    assert_same_rows(projected_df, [(n,) for n in range(len(notes))])


def test_failed_write_is_unreadable_and_completed_write_is_not_overwritten(
    spark, tmp_path
):
    path = f"{tmp_path}/out"
    failing_df = spark.range(0, 8, 1, 4).filter(F.assert_true(F.col("id") < 7).isNull())
    with pytest.raises(PySparkException):
        write_dataset(failing_df, path)
    with pytest.raises(UnfinishedOutputError):
        read_dataset(spark, path)

    write_dataset(spark.range(3), path)
    mtimes_before = get_file_mtimes(path)
    write_dataset(spark.range(99), path)
    assert (
        get_file_mtimes(path) == mtimes_before
        and read_dataset(spark, path).count() == 3
    )


def test_partial_output_is_archived_not_deleted(spark, tmp_path):
    (tmp_path / "out").mkdir()
    (tmp_path / "out" / "part-0.parquet").write_text("half a file")
    write_dataset(spark.range(3), f"{tmp_path}/out")
    assert read_dataset(spark, f"{tmp_path}/out").count() == 3
    (archived_file,) = tmp_path.glob("_unfinished/*/out/part-0.parquet")
    assert archived_file.read_text() == "half a file"


@pytest.mark.parametrize("target", ["", "notes.txt"])
def test_unrelated_files_are_not_treated_as_partial_output(spark, tmp_path, target):
    (tmp_path / "notes.txt").write_text("keep me")
    mtimes_before = get_file_mtimes(tmp_path)
    with pytest.raises(FileExistsError):
        write_dataset(spark.range(3), str(tmp_path / target))
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path for path in materialize(spark.range(3)).inputFiles()
    )


def test_job_releases_only_its_own_working_tables(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/input")
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            input_df = spark.read.parquet(f"{tmp_path}/input")
            existing_df = materialize(spark.range(3))
            mtimes_before = get_file_mtimes(tmp_path)
            with releasing_working_tables():
                release(input_df, materialize(input_df))
                assert get_file_mtimes(tmp_path) == mtimes_before
                copy_df = materialize_with_cleanup(
                    lambda: materialize_all(existing_df, input_df)[0]
                )
                assert len(list(tmp_path.iterdir())) == 3 and copy_df.count() == 3
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_checkpoint_dir_is_required_outside_local_mode():
    def make_fake_session(master):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(conf={}, sparkContext=context)

    assert new_scratch_path(make_fake_session("local[2]"), "stage").startswith(
        "file://"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(make_fake_session("yarn"), "stage")


def test_split_into_deliveries_preserves_rows_and_order(spark, awkward_folder):
    batches = split_into_deliveries(spark, awkward_folder, "survey_edits", 4)
    delivered_rows = [
        row for batch in batches for row in collect_rows(batch.select("edit_id"))
    ]
    assert delivered_rows == collect_rows(
        load(spark, awkward_folder, "survey_edits").select("edit_id")
    )
    assert not any(batch.isEmpty() for batch in batches)


def download(spark, *raw_lines, layer="live_fish"):
    lines = [{"layer": layer, "feature_json": text} for text in raw_lines]
    return classify_lines(records_to_df(spark, "service_features", lines))


def test_invalid_lines_are_classified_by_reason(spark):
    # Synthetic, deliberately malformed lines.
    valid = '{"attributes": {"globalid": "a"}}'
    malformed = [
        None,
        "",
        "7",
        valid[:-1],
        valid + "}",
        valid * 2,
        f"[{valid}]",
        valid.replace('"', "'"),
    ]
    malformed += [valid + '],"fields":[', valid + "]}", f"{valid},{valid}"]
    malformed += [
        valid + ',{"end_of_downloaded_line":true}',
        valid.replace("}}", ', "n": NaN}}'),
    ]
    no_id = [
        '{"error": {}}',
        valid.replace('"a"', "7"),
        valid.replace("globalid", "GLOBALID"),
    ]
    lines_df = download(spark, f" {valid}\n", *malformed, *no_id)
    reasons_df = get_invalid_lines(lines_df).select("feature_json", "reason")
    expected = [(t, "not_a_json_object") for t in malformed] + [
        (t, "no_globalid") for t in no_id
    ]
    assert_same_rows(reasons_df, expected)
    for layer in ("photos", None):
        assert (
            get_invalid_lines(download(spark, valid, layer=layer)).first().reason
            == "unknown_layer"
        )


def test_json_injection_lines_are_quarantined(spark, tmp_path):
    # Synthetic lines that try to close the JSON array they are parsed in and open another.
    feature = '{"attributes":{"globalid":"z"}}'
    keys = "features", "list"
    payloads = [
        f'{prefix}],"{key}":[{feature}' for prefix in ("null", "") for key in keys
    ]
    raw_lines = [feature.replace("z", "a"), *payloads]
    lines = [{"layer": "live_fish", "feature_json": text} for text in raw_lines]
    folder = write_data_folder(tmp_path, service_features=lines)
    assert collect_rows(
        parse_downloaded_sightings(spark, folder).select("globalid")
    ) == [("a",)]
    assert (
        load_download(read_download(spark, folder), f"{tmp_path}/out").live_fish.count()
        == 1
    )
    quarantine_df = read_dataset(spark, f"{tmp_path}/out/quarantine").drop(
        "line_no", "layer"
    )
    assert_same_rows(quarantine_df, [(text, "not_a_json_object") for text in payloads])


def test_coordinates_parse_as_plain_numbers_or_null(spark):
    cases = {-1.5: -1.5, 1e-7: 1e-7, 3: 3.0, "2.5": 2.5}
    cases |= dict.fromkeys(
        ["1d", "1f", "0x1p3", " 1", "1\n", "NaN", "inf", "Infinity", ""]
    )
    raw_lines = (
        json.dumps({"attributes": {"globalid": "a"}, "geometry": {"x": x}})
        for x in cases
    )
    parsed_df = get_valid_records(download(spark, *raw_lines), "live_fish")
    assert collect_rows(parsed_df.select("SHAPE.x")) == [(x,) for x in cases.values()]


def test_validation_matches_strict_json_parser_on_fuzzed_lines(spark):
    def is_valid(text):
        try:
            return isinstance(json.loads(text)["attributes"]["globalid"], str)
        except (ValueError, KeyError, TypeError):
            return False

    # Corrupt a synthetic line at one or two random positions.
    original = json.dumps(
        {
            "attributes": {
                "globalid": "a",
                "objectid": 7,
                "strReddID": "x",
                "other": [1, {}],
            },
            "geometry": {"x": -1.5, "y": None},
        }
    )
    rng, lines = random.Random(1), set()
    for _ in range(6_000):
        text = original
        for pos in rng.choices(range(len(original) + 1), k=rng.randint(1, 2)):
            replacement = rng.choice(["", *'{}[],:"\\0x'])
            text = text[:pos] + replacement + text[pos + rng.randrange(3) :]
        lines.add(text)

    df = download(spark, *lines)
    valid_lines = set(filter(is_valid, lines))
    assert {
        text for (text,) in collect_rows(get_invalid_lines(df).select("feature_json"))
    } == lines - valid_lines
    valid_df = get_valid_records(df, "live_fish").select("line_no")
    ordered_lines = list(lines)
    assert {
        ordered_lines[line_no - 1] for (line_no,) in collect_rows(valid_df)
    } == valid_lines


def test_invalid_value_becomes_null_without_affecting_other_fields(spark):
    invalid_values = ["several", "3", 2.0, 1e3, True, [1], {"n": 1}, 10**30]
    ids = {"globalid": "a", "objectid": 2**40}
    lines = [
        json.dumps(
            {"attributes": {"intNumRedds": v, "EditDate": v, **ids}, "geometry": v}
        )
        for v in invalid_values
    ]
    parsed_df = get_valid_records(download(spark, *lines), "live_fish")
    actual_df = parsed_df.select(
        "globalid", "objectid", "intNumRedds", "EditDate", "SHAPE.x"
    )
    assert collect_rows(actual_df) == [("a", 2**40, None, None, None)] * len(
        invalid_values
    )


def test_unusual_keys_and_values_preserve_record_and_coordinates(spark):
    # Synthetic lines with duplicate keys and a key that resembles the end-of-line sentinel.
    raw_lines = [
        '{"attributes":{"intNumRedds":{"k":1,"k":2},"globalid":"a","objectid":1}}',
        '{"end_of_downloaded_line":"x","attributes":{"globalid":"b","objectid":2}}',
        '{"attributes":{"globalid":"c"},"geometry":{"x":1.5,"z":1,"z":2,"y":-2}}',
        '{"attributes":{"globalid":"d","CreationDate":1636095600000000}}',
    ]
    parsed_df = get_valid_records(download(spark, *raw_lines), "live_fish")
    actual_df = parsed_df.select(
        "globalid", "objectid", "intNumRedds", "SHAPE", F.year("CreationDate")
    )
    assert collect_rows(actual_df) == [
        ("a", 1, None, None, None),
        ("b", 2, None, None, None),
        ("c", None, None, point(1.5, -2.0), None),
        ("d", None, None, None, 53815),
    ]


def test_every_line_is_loaded_superseded_or_bad(spark, awkward_folder):
    lines_df = read_download(spark, awkward_folder)
    classified_df = classify_lines(lines_df)
    statuses_df = get_line_statuses(classified_df).select("line_no", "status")
    expected = {
        line_no: "superseded" for (line_no,) in collect_rows(lines_df.select("line_no"))
    }
    loaded = [
        (get_latest_features(classified_df, layer), "loaded")
        for layer in schemas.LAYERS
    ]
    for df, status in [*loaded, (get_invalid_lines(classified_df), "bad")]:
        expected |= {
            line_no: status for (line_no,) in collect_rows(df.select("line_no"))
        }
    assert_same_rows(statuses_df, expected.items())


def test_parsing_is_not_repeated_for_each_field(spark, sample_folder):
    parsed_df = get_valid_records(
        classify_lines(read_download(spark, sample_folder)), "surveys"
    )
    plan = parsed_df._jdf.queryExecution().optimizedPlan().toString()
    assert (
        plan.count("from_json") == 2 and plan.count("ELSE exists(array(from_json") == 1
    )


def test_line_numbers_follow_filename_order_regardless_of_size_and_splits(
    spark, tmp_path
):
    old, new = (feature_json(survey("s1", strStream=name)) for name in ("Old", "New"))
    pages = {
        "page 1.jsonl": [old, ""],
        "page+2.jsonl": [old] * 300,
        "page-3.jsonl": ["", new],
    }
    for layer in schemas.LAYERS:
        (tmp_path / layer).mkdir()
    for name, lines in reversed(pages.items()):
        (tmp_path / "surveys" / name).write_text("".join(f"{text}\n" for text in lines))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "5000"}):
        lines_df = number_lines(open_feature_files(spark, str(tmp_path)))

    file_rows = [
        (name, n, text)
        for name, lines in pages.items()
        for n, text in enumerate(lines, 1)
    ]
    actual_df = lines_df.select(
        "line_no", F.substring_index("file", "/", -1), "file_line", "feature_json"
    )
    assert_same_rows(
        actual_df, [(line_no, *row) for line_no, row in enumerate(file_rows, 1)]
    )
    latest_df = get_latest_features(classify_lines(lines_df), "surveys").select(
        "strStream", "dtmDate"
    )
    assert collect_rows(latest_df) == [("New", at("2022-11-01 20:00"))]


def test_load_download_writes_snapshot_with_declared_columns(
    spark, awkward_folder, tmp_path
):
    load_download(read_download(spark, awkward_folder), str(tmp_path))
    for name, layer in read_snapshot(spark, str(tmp_path)).layers().items():
        assert layer.columns == [*schemas.LAYERS[name].names, "line_no"]
    assert read_dataset(spark, f"{tmp_path}/quarantine").count() == 5 * 90


def test_load_download_reports_out_of_range_timestamps(spark, tmp_path):
    text = json.dumps({"attributes": {"globalid": "s1", "dtmDate": 2**62}})
    lines_df = records_to_df(
        spark, "service_features", [{"layer": "surveys", "feature_json": text}]
    )
    assert load_download(lines_df, str(tmp_path)).surveys.count() == 1
    expected = [("surveys", "s1", "dtmDate", "impossible_time", str(2**62))]
    assert collect_rows(read_dataset(spark, f"{tmp_path}/impossible_times")) == expected


@pytest.mark.parametrize("compact_every", [2, 50])
def test_keyed_table_versioning_and_compaction(spark, tmp_path, compact_every):
    def make_df(*pairs):
        return rows_to_df(spark, pairs, "k string, n long")

    table = KeyedTable(spark, str(tmp_path), "k string, n long", ["k"], compact_every)
    assert table.read().isEmpty()
    table.initialize(make_df(("a", 1), ("b", 1), (None, 1)))
    table.commit(1, make_df(("a", 2), ("b", 0), ("c", 2)), removed=F.col("n") == 0)
    table.absorb(
        2,
        make_df((None, 10), ("b", 10)),
        lambda combined_df: sum_by(combined_df, ["k"]),
    )
    table.replace(
        3, before=make_df(("a", 2), ("c", 2)), after=make_df(("a", 2), ("d", 4))
    )
    table.commit(3, make_df(("ignored", 9)))

    assert table.next_version() == 4
    assert_same_rows(table.read(), [("a", 2), ("b", 10), ("d", 4), (None, 11)])
    assert_same_rows(table.read(through=1), [("a", 2), ("c", 2), (None, 1)])
    assert_same_rows(table.changes.read_versions([3]).select("k"), [("c",), ("d",)])
    assert (tmp_path / "full" / "version=2").exists() == (compact_every == 2)


def test_uncommitted_version_is_ignored_and_rewritten(spark, tmp_path):
    table = AppendOnlyTable(spark, str(tmp_path), "id long")
    table.append(spark.range(2), 1)
    (tmp_path / "version=2").mkdir()
    pq.write_table(pa.table({"id": [7]}), tmp_path / "version=2" / "part-0.parquet")
    assert table.newest_version() == 1 and table.read().count() == 2
    table.append(spark.range(7, 9), 2)
    assert_same_rows(table.read(), [(0,), (1,), (7,), (8,)])


def test_repartitions_only_when_table_has_too_few_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(execution, "_MIN_TASK_BYTES", 1)
    num_cores = spark.sparkContext.defaultParallelism
    for num_files in {1, num_cores}:
        spark.range(0, 100, 1, num_files).write.parquet(f"{tmp_path}/{num_files}")
        df = spark.read.parquet(f"{tmp_path}/{num_files}")
        result_df = execution.repartition_if_needed(df, "id")
        assert (result_df is df) == (2 * num_files >= num_cores)
        assert_same_rows(result_df, df)
