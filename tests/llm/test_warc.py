"""Test the WARC format, data source and page round trip. All pages are synthetic."""

import gzip
import hashlib
import io
import re
from types import SimpleNamespace
from unittest.mock import Mock

import pyarrow as pa
import pytest
from pyarrow import fs
from pyspark.sql import datasource as api
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from creektally.llm import warc, warc_files
from creektally.llm.queries import archived_pages
from creektally.llm.warc import archive_pages, read_warc, restore_pages
from creektally.llm.warc_records import encode_record, read_records
from creektally.llm.warc_source import WarcReader, WarcWriter
from tests.comparing import assert_same_rows, collect_rows, count_shuffled_rows
from tests.llm import corpora
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_dicts, generate_text
from tests.records import rows_to_df

PAGES_SCHEMA = "page_id long, url string, html string"
BLOCKS = [
    b"",
    b"\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n",
    bytes(range(256)) * 900,
    b"last",
]
ENCODINGS = {
    "sized members": lambda records: b"".join(
        encode_record(*record) for record in records
    ),
    "plain": lambda records: b"".join(
        encode_record(*record, False) for record in records
    ),
    "members": lambda records: b"".join(
        gzip.compress(encode_record(*record, False)) for record in records
    ),
    "one member": lambda records: gzip.compress(ENCODINGS["plain"](records)),
}


def make_numbered_records(blocks):
    return [
        ({"WARC-Type": "resource", "N": str(n)}, block)
        for n, block in enumerate(blocks)
    ]


def read_locally(path, columns, *filters):
    reader = WarcReader({"path": str(path)}, from_arrow_schema(pa.schema(columns)))
    assert reader.pushFilters(list(filters)) == []
    batches = [
        batch for partition in reader.partitions() for batch in reader.read(partition)
    ]
    return [tuple(row.values()) for batch in batches for row in batch.to_pylist()]


@pytest.mark.parametrize("encoding", ENCODINGS)
@pytest.mark.parametrize("wanted", ["0123", "13", "02"])
def test_blocks_are_read_or_skipped(encoding, wanted):
    records = read_records(
        io.BytesIO(ENCODINGS[encoding](make_numbered_records(BLOCKS)))
    )
    actual = [
        read_block() if headers["n"] in wanted else None
        for headers, read_block, _ in records
    ]
    assert actual == [
        block if str(n) in wanted else None for n, block in enumerate(BLOCKS)
    ]


def test_output_is_standard_gzip():
    records = make_numbered_records(BLOCKS)
    assert gzip.decompress(ENCODINGS["sized members"](records)) == ENCODINGS["plain"](
        records
    )


def test_parses_folded_mixed_case_headers_with_lf_line_endings():
    record = (
        b"WARC/1.0\nwarc-TYPE:response\nNote: one\n\ttwo\ncontent-length: 2\n\nhi\n\n"
    )
    headers, read_block, _ = next(read_records(io.BytesIO(record)))
    assert (headers["warc-type"], headers["note"], read_block()) == (
        "response",
        "one two",
        b"hi",
    )


def test_very_long_header_is_not_truncated():
    target_uri = "x" * (2**24 + 9)
    (record,) = read_records(
        io.BytesIO(encode_record({"WARC-Target-URI": target_uri}, b""))
    )
    assert record.headers == {"warc-target-uri": target_uri, "content-length": "0"}


@pytest.mark.parametrize("encoding", ENCODINGS)
@pytest.mark.parametrize("column", [{"n": pa.string()}, {"payload": pa.binary()}])
def test_truncated_file_error_includes_file_name(tmp_path, encoding, column):
    (tmp_path / "cut.warc").write_bytes(
        ENCODINGS[encoding](make_numbered_records(BLOCKS[:3]))[:-40]
    )
    with pytest.raises(OSError, match="cut.warc"):
        read_locally(tmp_path, column)


def test_filtered_or_pruned_payload_is_not_decompressed(tmp_path):
    first, second = (
        encode_record(*rec)
        for rec in make_numbered_records([generate_text(9_000, 1).encode(), b"ok"])
    )
    # Deliberately corrupt the first record's payload, well past its headers.
    (tmp_path / "a.warc.gz").write_bytes(
        first[:9_000] + bytes(500) + first[9_500:] + second
    )
    columns = {"n": pa.int64(), "payload": pa.binary()}
    assert read_locally(tmp_path, columns, api.GreaterThan(("n",), 0)) == [(1, b"ok")]
    assert read_locally(tmp_path, {"n": pa.int64()}) == [(0,), (1,)]
    with pytest.raises(OSError):
        read_locally(tmp_path, columns)


def test_partitions_include_each_visible_archive_once(tmp_path):
    sizes = {
        "big.warc": 250,
        "deep/a.warc.gz": 60,
        "b.warc": 40,
        "c.warc": 30,
        "d.warc": 0,
    }
    for name, size in (
        sizes | {".part.warc": 9, "_old/e.warc": 9, "notes.txt": 9}
    ).items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(bytes(size))
    reader = WarcReader(
        {"path": str(tmp_path), "max_partition_bytes": "100"}, StructType()
    )
    partition_paths = [
        [p.removeprefix(f"{tmp_path}/") for p in partition.paths]
        for partition in reader.partitions()
    ]
    assert partition_paths == [
        ["big.warc"],
        ["deep/a.warc.gz", "b.warc"],
        ["c.warc", "d.warc"],
    ]


def test_task_retry_does_not_duplicate_records(tmp_path):
    ids = [str(n) for n in range(20)]
    batch = pa.record_batch(
        dict.fromkeys(["warc_type", "warc_record_id", "warc_date"], ids)
    )
    options = {"path": str(tmp_path), "max_file_bytes": "500"}
    writer = WarcWriter(options, from_arrow_schema(batch.schema))
    writer.write(iter([batch]))
    commit_message = writer.write(iter([batch]))
    assert read_locally(tmp_path, {"warc_record_id": pa.string()}) == []
    writer.commit([commit_message])
    assert len(commit_message.paths) > 2
    assert_same_rows(read_locally(tmp_path, {"warc_record_id": pa.string()}), zip(ids))


def test_commit_file_system_calls_do_not_grow_with_file_count(tmp_path, monkeypatch):
    def count_commit_calls(num_files):
        ids = list(map(str, range(num_files)))
        batch = pa.record_batch(
            dict.fromkeys(["warc_type", "warc_record_id", "warc_date"], ids)
        )
        options = {"path": str(tmp_path), "max_file_bytes": "1"}
        writer = WarcWriter(options, from_arrow_schema(batch.schema))
        commit_message = writer.write(iter([batch]))
        fs_spy.reset_mock()
        writer.commit([commit_message])
        return len(fs_spy.method_calls)

    fs_spy = Mock(wraps=fs.LocalFileSystem())
    monkeypatch.setattr(warc_files, "file_system_of", lambda uri: (fs_spy, uri))
    assert 0 < count_commit_calls(1) == count_commit_calls(50)
    assert len(read_locally(tmp_path, {"warc_record_id": pa.string()})) == 51


def test_maps_hadoop_object_store_uri_schemes(monkeypatch):
    monkeypatch.setattr(
        warc_files.fs, "FileSystem", SimpleNamespace(from_uri=lambda uri: uri)
    )
    assert warc_files.file_system_of("s3a://example/s3a") == "s3://example/s3a"
    assert warc_files.file_system_of("hdfs://example/a") == "hdfs://example/a"


def test_filter_pushdown_matches_spark_filtering(spark, tmp_path):
    rows = [
        (record_type, n)
        for record_type in ("response", "revisit", "", None)
        for n in (1, 2, None)
    ]
    header_items = (zip(("WARC-Type", "N"), row) for row in rows)
    headers = [
        {name: str(value) for name, value in items if value is not None}
        for items in header_items
    ]
    (tmp_path / "a.warc.gz").write_bytes(
        b"".join(encode_record(header, b"x") for header in headers)
    )
    schema = "warc_type string, n long"
    for condition in [
        "warc_type != 'revisit' AND n IN (1, NULL)",
        "warc_type LIKE 're%' AND warc_type NOT LIKE '%sit' AND NOT (n <=> 2)",
        "warc_type IS NULL AND (n >= 2 OR n IS NULL)",
    ]:
        filtered_df = read_warc(spark, str(tmp_path), schema, where=condition)
        assert_same_rows(filtered_df, rows_to_df(spark, rows, schema).where(condition))
        plan = filtered_df._jdf.queryExecution().executedPlan().toString()
        assert "BatchScan warc" in plan and not re.search(r"Filter .*warc_type", plan)


def test_dataframe_can_be_reused_with_different_filters(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(ENCODINGS["plain"](make_numbered_records(BLOCKS)))
    records_df = read_warc(spark, str(tmp_path), "n long")
    assert_same_rows(
        records_df.where("n = 1").union(records_df.where("n = 2")), [(1,), (2,)]
    )
    assert records_df.count() == len(BLOCKS)


def test_page_round_trip_is_lossless(spark, tmp_path, as_if_large):
    payloads = [
        *EDGE_CASE_TEXTS,
        "é" * 49 + "x",
        "é" * 50,
        generate_text(200_000, 1),
        "\r\n\r\nWARC/1.1" * 20,
    ]
    rows = [(n, f"http://example.org/{n}", html) for n, html in enumerate(payloads * 2)]
    rows += [(100 + n, None, "hot " * 30) for n in range(40)]
    pages_df = corpora.add_conflicting_columns(
        rows_to_df(spark, rows, PAGES_SCHEMA), "payload", "digest", "row"
    )
    output_path = f"{tmp_path}/my archive"
    archive_pages(pages_df, output_path)

    expected, first_id_by_payload = [], {}
    for page_id, url, html in rows:
        payload = (html or "").encode()
        refers_to = first_id_by_payload.get(payload) if len(payload) >= 100 else None
        first_id_by_payload.setdefault(payload, page_id)
        record_type = "response" if refers_to is None else "revisit"
        expected.append((page_id, url, record_type, refers_to, payload))
    assert_same_rows(restore_pages(spark, output_path), expected)

    records = collect_dicts(read_warc(spark, output_path))
    assert len({record["warc_record_id"] for record in records}) == len(rows)
    for record in records:
        digest = f"sha256:{hashlib.sha256(record['payload']).hexdigest()}"
        assert (record["warc_payload_digest"] == digest) == (
            record["warc_type"] == "response"
        )
        assert record["http_headers"].startswith("HTTP/1.1 200")
    with pytest.raises(FileExistsError):
        archive_pages(pages_df, output_path)


def test_ties_duplicates_null_ids_and_urls_with_line_breaks(spark, tmp_path):
    html = "<p>" * 40
    rows = [
        (None, "n", html),
        (4, "b", html),
        *[(4, "a", html)] * 2,
        *[(5, "x\r\nA: b", "")] * 2,
    ]
    archive_pages(rows_to_df(spark, rows, PAGES_SCHEMA), str(tmp_path))
    expected = [(4, "a", "response", None), *[(5, "x%0D%0AA: b", "response", None)] * 2]
    expected += [
        (4, "a", "revisit", 4),
        (4, "b", "revisit", 4),
        (None, "n", "revisit", 4),
    ]
    assert_same_rows(restore_pages(spark, str(tmp_path)).drop("payload"), expected)


def test_only_duplicate_payloads_are_shuffled(spark, tmp_path, monkeypatch):
    shuffled_row_counts = []
    texts = [generate_text(30, n) for n in [*range(300), 0, 0, 1]]
    monkeypatch.setattr(
        warc,
        "write_warc",
        lambda df, _: shuffled_row_counts.extend(count_shuffled_rows(df)),
    )
    pages_df = rows_to_df(
        spark, [(n, None, text) for n, text in enumerate(texts)], PAGES_SCHEMA
    )
    archive_pages(pages_df, str(tmp_path))
    assert 2 <= max(shuffled_row_counts) <= 5


@pytest.mark.parametrize("encoding", ENCODINGS)
def test_resolves_revisit_payloads_for_all_encodings(spark, tmp_path, encoding):
    def make_record(page_id, refers_to=None, block=b""):
        revisit_headers = (
            {"WARC-Type": "revisit", "WARC-Refers-To": refers_to} if refers_to else {}
        )
        base_headers = {
            "WARC-Type": "response",
            "WARC-Record-ID": f"id{page_id}",
            "Page-ID": str(page_id),
        }
        return base_headers | revisit_headers, block

    records = [make_record(n, block=block) for n, block in enumerate(BLOCKS)]
    records += [
        make_record(4, "id3"),
        make_record(5, "id1"),
        make_record(6, "id3"),
        make_record(7, "lost"),
    ]
    (tmp_path / "a.warc").write_bytes(ENCODINGS[encoding](records))
    revisits_df = restore_pages(spark, str(tmp_path)).where("record_type = 'revisit'")
    expected = [
        (4, 3, BLOCKS[3]),
        (5, 1, BLOCKS[1]),
        (6, 3, BLOCKS[3]),
        (7, None, None),
    ]
    assert_same_rows(revisits_df.select("page_id", "refers_to", "payload"), expected)


def test_empty_input(spark, tmp_path):
    archive_pages(rows_to_df(spark, [], PAGES_SCHEMA), f"{tmp_path}/none")
    assert collect_rows(
        restore_pages(spark, f"{tmp_path}/none").select(F.count("*"))
    ) == [(0,)]


def test_sample_matches_sql_reference(spark, sample_folder):
    corpora.assert_matches_sql(spark, archived_pages, sample_folder)
