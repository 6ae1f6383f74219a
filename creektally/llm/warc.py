"""Archive web pages as WARC files with payload deduplication, and restore them."""

from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from creektally.execution import materialize, release
from creektally.llm.columns import utf8
from creektally.llm.key_filter import split_by_bloom_filter
from creektally.llm.tasks import prepare_workers
from creektally.llm.warc_files import file_system_of, open_archive
from creektally.llm.warc_records import read_records, split_http
from creektally.llm.warc_source import DEFAULT_COLUMNS, WarcSource, to_arrow_batches
from creektally.operators.joins import skew_safe_join, union_by_name
from creektally.sources import folders

# The standard WARC profile for a revisit whose payload is identical to an earlier record's.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEADERS = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)
_PAGE_HEADERS_SCHEMA = "page_id long, warc_target_uri string, warc_type string"
_LINKS_SCHEMA = "warc_record_id string, warc_refers_to string, file string, offset long"
_RESTORED_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, payload binary"
)


def read_warc(
    spark: SparkSession,
    path: str,
    columns: str = DEFAULT_COLUMNS,
    where: Column | str = "true",
) -> DataFrame:
    """Read records from a WARC file or directory. See ``warc_source`` for the columns.

    Header predicates in ``where`` are pushed down and evaluated before any payload is read. Pushdown
    of later filters is blocked, because Spark 4.1 would apply the last pushed filter to every use of
    the DataFrame.
    """
    _register_data_source(spark)
    reader = spark.read.format("warc").schema(columns)
    min_partitions = spark.sparkContext.defaultParallelism
    records = reader.load(
        folders.qualified_uri(spark, path), min_partitions=min_partitions
    )
    pushdown_barrier = F.spark_partition_id() >= 0
    return records.filter(where).filter(pushdown_barrier)


def write_warc(records: DataFrame, path: str, **options) -> None:
    """Append records to a directory of WARC files. See ``warc_source`` for columns and options."""
    _register_data_source(records.sparkSession)
    uri = folders.qualified_uri(records.sparkSession, path)
    records.write.format("warc").mode("append").save(uri, **options)


def archive_pages(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 100,
    captured_at: datetime | None = None,
) -> None:
    """Write one WARC record per ``page_id, url, html`` row to a new directory.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest ID becomes
    a response record and the others become revisits of it. Null IDs sort last, and tied or duplicate
    rows produce exactly one response. Null HTML becomes an empty payload, and the header for a null
    ID or URL is omitted. Control characters in URLs are percent-encoded, and leading and trailing
    spaces are not preserved. Other columns are ignored.

    Only duplicated payloads are shuffled. The rest are written from their input partitions.
    """
    if folders.list_names(pages.sparkSession, path):
        raise FileExistsError(path)
    payload = utf8("html")
    hashed_pages = pages.select(
        F.struct(F.isnull("page_id").alias("unnamed"), "page_id", "url").alias("page"),
        F.sha2(payload, 256).alias("digest"),
        F.length(payload).alias("size"),
        payload.alias("payload"),
    )
    is_small = F.col("size") < min_revisit_bytes
    # Materialize so that the generated row IDs are stable and can distinguish duplicate rows.
    entries = materialize(
        hashed_pages.withColumns(
            {
                "payload": F.when(is_small, F.col("payload")),
                "row": F.monotonically_increasing_id(),
            }
        )
    )
    duplicate_digests = materialize(
        entries.filter(~is_small)
        .groupBy("digest")
        .agg(
            F.min(F.struct("page", "row")).alias("original"),
            F.count("*").alias("copies"),
        )
        .filter("copies > 1")
    )
    duplicates = skew_safe_join(
        entries, duplicate_digests, ["digest"], spread_by="row", row_counts="copies"
    )
    first_page = F.min(F.struct("page", "size", "payload")).alias("first")
    candidates, unique = split_by_bloom_filter(
        hashed_pages.filter(~is_small), duplicate_digests, "digest"
    )
    originals = candidates.groupBy("digest").agg(first_page).select("digest", "first.*")
    output = union_by_name(
        [
            unique,
            originals,
            entries.filter(is_small),
            duplicates.filter("row != original.row"),
        ]
    )
    write_warc(_build_records(output, captured_at or datetime.now(UTC)), path)
    release(entries, duplicate_digests)


def restore_pages(spark: SparkSession, path: str) -> DataFrame:
    """Return ``page_id``, ``url``, ``record_type``, ``refers_to`` and ``payload`` per archived page.

    A revisit gets the payload of the response it references, and that page's ID as ``refers_to``.
    Both are null if the response is not in the directory. Revisits are joined using headers only and
    their payloads are then fetched by offset, so no payload is shuffled and only referenced payloads
    are decoded more than once.
    """
    is_response, is_revisit = (
        F.col("warc_type") == warc_type for warc_type in ("response", "revisit")
    )
    page_cols = "page_id", "warc_target_uri AS url", "warc_type AS record_type"
    index = materialize(
        read_warc(spark, path, f"{_PAGE_HEADERS_SCHEMA}, {_LINKS_SCHEMA}")
    )
    originals = index.filter(is_response).selectExpr(
        "warc_record_id AS original", "page_id AS refers_to", "file", "offset"
    )
    revisits = index.filter(is_revisit).selectExpr(
        *page_cols, "warc_record_id", "warc_refers_to AS original"
    )
    joined = skew_safe_join(
        revisits, originals, ["original"], "left", spread_by="warc_record_id"
    )
    uri = folders.qualified_uri(spark, path)
    schema = StructType.fromDDL(_RESTORED_SCHEMA)

    def fetch_payloads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        return to_arrow_batches(_load_revisit_payloads(uri, rows), schema)

    # Including the record ID in the sort key spreads revisits of one response across partitions.
    ordered = joined.orderBy("file", "offset", "original", "warc_record_id")
    responses = read_warc(
        spark, path, f"{_PAGE_HEADERS_SCHEMA}, payload binary", where=is_response
    )
    return union_by_name(
        [
            ordered.mapInArrow(fetch_payloads, schema),
            responses.selectExpr(*page_cols, "payload"),
        ]
    )


def _load_revisit_payloads(uri: str, revisits: Iterable[dict]) -> Iterator[dict]:
    file_system, _ = file_system_of(uri)
    for path, file_revisits in groupby(revisits, itemgetter("file")):
        if path is None:
            yield from file_revisits
            continue
        with open_archive(file_system, path) as file:
            for (offset, record_id), rows in groupby(
                file_revisits, itemgetter("offset", "original")
            ):
                file.seek(offset)
                record = next(
                    r
                    for r in read_records(file)
                    if r.headers["warc-record-id"] == record_id
                )
                _, payload = split_http(record.headers, record.read_block())
                yield from (row | {"payload": payload} for row in rows)


def _register_data_source(spark: SparkSession) -> None:
    prepare_workers(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def _build_records(pages: DataFrame, captured_at: datetime) -> DataFrame:
    """Build the WARC record columns for each page.

    Originals have a null ``row``, so their IDs depend only on the capture time and payload digest.
    """
    date = F.lit(captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%S.%fZ"))
    is_revisit = F.isnotnull("original")
    return pages.select(
        F.when(is_revisit, "revisit").otherwise("response").alias("warc_type"),
        _record_id(date, F.col("digest"), F.col("row")).alias("warc_record_id"),
        date.alias("warc_date"),
        F.col("page.url").alias("warc_target_uri"),
        F.concat(F.lit("sha256:"), "digest").alias("warc_payload_digest"),
        F.when(is_revisit, _IDENTICAL_PAYLOAD_PROFILE).alias("warc_profile"),
        F.when(is_revisit, _record_id(date, F.col("digest"))).alias("warc_refers_to"),
        F.col("original.page.url").alias("warc_refers_to_target_uri"),
        F.when(is_revisit, date).alias("warc_refers_to_date"),
        "page.page_id",
        F.lit("application/http; msgtype=response").alias("content_type"),
        F.format_string(_HTTP_HEADERS, "size").alias("http_headers"),
        "payload",
    )


def _record_id(*parts: Column) -> Column:
    """Build a deterministic, name-based UUID so that task retries write the same ID."""
    digest = F.md5(F.concat_ws(" ", *parts))
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return F.regexp_replace(digest, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")
