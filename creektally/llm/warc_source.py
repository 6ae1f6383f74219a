"""Python data source implementing the ``warc`` format for ``spark.read`` and ``DataFrame.write``.

Columns map to WARC headers by name, such as ``warc_target_uri`` to ``WARC-Target-URI``, and may be
strings or integers. These columns are special:

- ``payload``: the record's raw content, excluding HTTP headers.
- ``http_headers``: the HTTP status line and headers, if present.
- ``headers`` (read-only): all WARC headers as a map.
- ``file`` and ``offset`` (read-only): the record's location.

Filters on header columns are pushed down and evaluated before a block is read. If the schema has
neither ``payload`` nor ``http_headers``, no blocks are read. Files are opened with PyArrow, so paths
may be local or on HDFS, S3 or GCS. ``creektally.llm.warc`` registers the format and is the safe way
to use it.
"""

import operator
import re
import zlib
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import pyarrow as pa
from pyspark.sql import datasource as api
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegralType, StructType

from creektally.llm.warc_files import (
    AtomicWrite,
    file_system_of,
    list_archives,
    open_archive,
)
from creektally.llm.warc_records import (
    Headers,
    encode_record,
    join_http,
    read_records,
    split_http,
)

DEFAULT_COLUMNS = (
    "warc_type string, warc_record_id string, warc_date string, warc_target_uri string, "
    "warc_payload_digest string, warc_refers_to string, content_type string, content_length long, "
    "headers map<string,string>, http_headers string, payload binary, file string"
)

_BLOCK_COLUMNS = ("http_headers", "payload")
_NON_WRITABLE_COLUMNS = ("headers", "file", "offset", "content_length")
_REQUIRED_COLUMNS = ("warc_type", "warc_record_id", "warc_date")
# Words that are uppercased in header names.
_ACRONYMS = ("warc", "id", "ip", "uri")
_DEFAULT_MAX_BYTES = 128 * 2**20
_BATCH_BYTES = 4 * 2**20
_BATCH_ROWS = 4096

_COMPARISONS = {
    api.EqualTo: operator.eq,
    api.GreaterThan: operator.gt,
    api.GreaterThanOrEqual: operator.ge,
    api.LessThan: operator.lt,
    api.LessThanOrEqual: operator.le,
    api.StringStartsWith: str.startswith,
    api.StringEndsWith: str.endswith,
    api.StringContains: operator.contains,
}


class WarcSource(api.DataSource):
    """Reads a file or all ``.warc`` and ``.warc.gz`` files under a directory, and appends to a directory.

    Read options: ``max_partition_bytes`` and ``min_partitions``. Files are never split.
    Write options: ``max_file_bytes`` and ``compression`` (``gzip`` or ``none``).
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return DEFAULT_COLUMNS

    def reader(self, schema: StructType) -> "WarcReader":
        return WarcReader(self.options, schema)

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError(
                "Archives are never overwritten; append, or take a new folder"
            )
        return WarcWriter(self.options, schema)


@dataclass
class TaskFiles(api.InputPartition, api.WriterCommitMessage):
    """The files read or written by a single task."""

    paths: list[str]


class WarcReader(api.DataSourceReader):
    """Bin-packs whole files into partitions and reads the records matching the pushed filters."""

    def __init__(self, options: dict, schema: StructType):
        self.options = options
        self.schema = schema
        self.filters = []

    def pushFilters(self, filters: list[api.Filter]) -> Iterable[api.Filter]:
        self.filters = [
            predicate for predicate in filters if _is_header_filter(predicate)
        ]
        return [predicate for predicate in filters if not _is_header_filter(predicate)]

    def partitions(self) -> Sequence[TaskFiles]:
        archives = sorted(
            list_archives(self.options["path"]), key=lambda f: (-f.size, f.path)
        )
        min_partitions = int(self.options.get("min_partitions", 1))
        target_bytes = sum(file.size for file in archives) / min_partitions
        max_bytes = min(
            int(self.options.get("max_partition_bytes", _DEFAULT_MAX_BYTES)),
            target_bytes,
        )
        partitions, current_bytes = [TaskFiles([])], 0
        for file in archives:
            if current_bytes and current_bytes + file.size > max_bytes:
                partitions.append(TaskFiles([]))
                current_bytes = 0
            partitions[-1].paths.append(file.path)
            current_bytes += file.size
        return partitions

    def read(self, partition: TaskFiles) -> Iterator[pa.RecordBatch]:
        return to_arrow_batches(
            chain.from_iterable(map(self._rows, partition.paths)), self.schema
        )

    def _rows(self, path: str) -> Iterator[dict]:
        needs_block = any(name in _BLOCK_COLUMNS for name in self.schema.names)
        with open_archive(file_system_of(self.options["path"])[0], path) as file:
            try:
                for headers, read_block, offset in read_records(file):
                    row = self._header_values(headers)
                    row.update(headers=headers, file=path, offset=offset)
                    if all(
                        _evaluate_filter(predicate, row) for predicate in self.filters
                    ):
                        if needs_block:
                            row.update(
                                zip(_BLOCK_COLUMNS, split_http(headers, read_block()))
                            )
                        yield row
            except (ValueError, EOFError, OSError, zlib.error) as error:
                raise OSError(f"Cannot read the archive {path}: {error}") from error

    def _header_values(self, headers: Headers) -> dict:
        values = {}
        for field in self.schema.fields:
            value = headers.get(field.name.lower().replace("_", "-"))
            if value is not None and isinstance(field.dataType, IntegralType):
                value = int(value) if re.fullmatch(r"-?[0-9]+", value) else None
            values[field.name] = value
        return values


class WarcWriter(api.DataSourceArrowWriter):
    """Writes files to their final location and commits only those from accepted task attempts."""

    def __init__(self, options: dict, schema: StructType):
        if missing := [name for name in _REQUIRED_COLUMNS if name not in schema.names]:
            raise ValueError(f"WARC records need the columns {missing}")
        self.max_file_bytes = int(options.get("max_file_bytes", _DEFAULT_MAX_BYTES))
        self.suffix = {"gzip": ".warc.gz", "none": ".warc"}[
            options.get("compression", "gzip")
        ]
        reserved_columns = _BLOCK_COLUMNS + _NON_WRITABLE_COLUMNS
        header_columns = (name for name in schema.names if name not in reserved_columns)
        self.header_names = {name: _to_header_name(name) for name in header_columns}
        self.files = AtomicWrite(options["path"])
        self.files.publish([])

    def write(self, iterator: Iterator[pa.RecordBatch]) -> TaskFiles:
        rows = (row.as_py() for batch in iterator for row in batch.to_struct_array())
        records, file_names = map(self._record, rows), []
        for first_record in records:
            file_name, file = self.files.create(self.suffix)
            file_names.append(file_name)
            with file:
                for record in chain([first_record], records):
                    file.write(record)
                    if file.tell() >= self.max_file_bytes:
                        break
        return TaskFiles(file_names)

    def commit(self, messages: list[TaskFiles]) -> None:
        self.files.publish([name for message in messages for name in message.paths])
        file_system, directory = file_system_of(self.files.uri)
        file_system.open_output_stream(f"{directory}/_SUCCESS").close()

    def _record(self, row: dict) -> bytes:
        mappings = self.header_names.items()
        headers = {
            header: str(row[column])
            for column, header in mappings
            if row[column] is not None
        }
        block = join_http(row.get("http_headers"), row.get("payload") or b"")
        return encode_record(headers, block, compress=self.suffix.endswith(".gz"))


def to_arrow_batches(
    rows: Iterable[dict], schema: StructType
) -> Iterator[pa.RecordBatch]:
    """Convert rows to Arrow record batches bounded by payload size and row count."""
    arrow_schema = to_arrow_schema(schema)
    batch = []
    payload_bytes = 0
    for row in rows:
        batch.append(row)
        payload_bytes += len(row.get("payload") or b"")
        if payload_bytes >= _BATCH_BYTES or len(batch) >= _BATCH_ROWS:
            yield pa.RecordBatch.from_pylist(batch, arrow_schema)
            batch, payload_bytes = [], 0
    if batch:
        yield pa.RecordBatch.from_pylist(batch, arrow_schema)


def _to_header_name(column: str) -> str:
    words = column.lower().split("_")
    return "-".join(
        word.upper() if word in _ACRONYMS else word.capitalize() for word in words
    )


def _is_header_filter(predicate: api.Filter) -> bool:
    if isinstance(predicate, api.Not):
        return _is_header_filter(predicate.child)
    supported = (*_COMPARISONS, api.In, api.IsNull, api.IsNotNull, api.EqualNullSafe)
    return isinstance(predicate, supported) and predicate.attribute[0] not in (
        *_BLOCK_COLUMNS,
        "headers",
    )


def _evaluate_filter(predicate: api.Filter, row: dict) -> bool | None:
    """Evaluate a filter using SQL three-valued logic, where comparing with null returns ``None``."""
    if isinstance(predicate, api.Not):
        result = _evaluate_filter(predicate.child, row)
        return None if result is None else not result
    value = row[predicate.attribute[0]]
    match predicate:
        case api.IsNull():
            return value is None
        case api.IsNotNull():
            return value is not None
        case api.EqualNullSafe():
            return value == predicate.value
        case _ if value is None or predicate.value is None:
            return None
        case api.In():
            return value in predicate.value or (
                None if None in predicate.value else False
            )
    return _COMPARISONS[type(predicate)](value, predicate.value)
