"""The ``warc`` Python data source, for directories of web archives on any filesystem that PyArrow supports.

The reader packs whole files into partitions. Records are parsed in three stages: WARC header, HTTP header, payload.
Pushed-down filters are evaluated after each header, and stages that no column or filter needs are skipped.
"""

import io
import operator
import re
import uuid
import zlib
from collections.abc import Iterator, Sequence
from contextlib import suppress
from dataclasses import dataclass
from itertools import chain
from typing import Any

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import datasource as source
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from firmlake.llm.batches import BATCH_BYTES, limit_arrow_batch_size
from firmlake.llm.warc_format import (
    IDENTICAL_PAYLOAD_PROFILE,
    ContentBlock,
    CorruptArchiveError,
    compress_record,
    encode_headers,
    payload_digest,
    read_fields,
    scan,
    decode_chunked_body,
)
from firmlake.sources.files import resolve_uri

# Columns that map directly to a WARC header field.
FIELD_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "content_type": "Content-Type",
}
_WARC_COLUMNS = {
    "file": "string",
    **dict.fromkeys(FIELD_COLUMNS, "string"),
    "content_length": "bigint",
}
_HTTP_COLUMNS = {
    "http_status": "int",
    "mime_type": "string",
    "http_headers": "map<string,string>",
}
COLUMNS = (
    _WARC_COLUMNS
    | {"headers": "map<string,string>"}
    | _HTTP_COLUMNS
    | {"payload": "binary"}
)

_COMPARISONS = {
    source.EqualTo: operator.eq,
    source.GreaterThan: operator.gt,
    source.GreaterThanOrEqual: operator.ge,
    source.LessThan: operator.lt,
    source.LessThanOrEqual: operator.le,
    source.In: lambda value, allowed: value in allowed
    or (None if None in allowed else False),
    source.StringStartsWith: str.startswith,
    source.StringEndsWith: str.endswith,
    source.StringContains: operator.contains,
}
_ARCHIVE_SUFFIXES = (".warc", ".warc.gz")
_BATCH_ROWS, _FILE_BUFFER = 4096, 2**20


def _pushdown_column(predicate: source.Filter) -> str | None:
    """Return the header column that a filter references, or None if the filter cannot be pushed down."""
    if isinstance(predicate, source.Not):
        return _pushdown_column(predicate.child)
    if (
        isinstance(predicate, (*_COMPARISONS, source.IsNull, source.IsNotNull))
        and len(predicate.attribute) == 1
    ):
        return (
            predicate.attribute[0]
            if predicate.attribute[0] in _WARC_COLUMNS | _HTTP_COLUMNS
            else None
        )
    return None


def _evaluate_filter(predicate: source.Filter, row: dict[str, Any]) -> bool | None:
    """Evaluate a filter against a row using SQL three-valued logic."""
    if isinstance(predicate, source.Not):
        child_result = _evaluate_filter(predicate.child, row)
        return None if child_result is None else not child_result
    value = row[predicate.attribute[0]]
    if isinstance(predicate, (source.IsNull, source.IsNotNull)):
        return (value is None) == isinstance(predicate, source.IsNull)
    return (
        None if value is None else _COMPARISONS[type(predicate)](value, predicate.value)
    )


def _parse_http_columns(fields: dict[str, str], block: ContentBlock) -> dict[str, Any]:
    if (
        not fields.get("content-type", "").lower().startswith("application/http")
        or not block.left
    ):
        return dict.fromkeys(_HTTP_COLUMNS)
    status = (block.readline().split() + [b"", b""])[1]
    headers = read_fields(block)
    return {
        "http_status": int(status) if status.isdigit() and len(status) == 3 else None,
        "mime_type": headers.get("content-type", "").partition(";")[0].strip().lower()
        or None,
        "http_headers": headers,
    }


class WarcReader(source.DataSourceReader):
    """Read WARC files as Arrow batches.

    Options: ``path``; ``partitionBytes``; ``skipDamaged``, to skip the rest of a corrupt file instead of failing.
    """

    def __init__(self, schema: StructType, options: dict[str, str]) -> None:
        if unknown_columns := set(schema.names) - set(COLUMNS):
            raise ValueError(f"A WARC record has no columns {sorted(unknown_columns)}")
        self._schema = to_arrow_schema(schema)
        self._uri = options["path"]
        self._partition_bytes = int(options.get("partitionBytes", 128 * 2**20))
        self._skips_damage = options.get("skipDamaged", "false").lower() == "true"
        self._warc_conditions = []
        self._http_conditions = []

    def pushFilters(self, filters: list[source.Filter]) -> list[source.Filter]:
        self._warc_conditions = [
            predicate
            for predicate in filters
            if _pushdown_column(predicate) in _WARC_COLUMNS
        ]
        self._http_conditions = [
            predicate
            for predicate in filters
            if _pushdown_column(predicate) in _HTTP_COLUMNS
        ]
        return [
            predicate for predicate in filters if _pushdown_column(predicate) is None
        ]

    def partitions(self) -> list[source.InputPartition]:
        filesystem, root = fs.FileSystem.from_uri(self._uri)
        files = [filesystem.get_file_info(root)]
        if not files[0].is_file:
            entries = filesystem.get_file_info(fs.FileSelector(root, recursive=True))
            files = [
                file
                for file in entries
                if file.is_file and file.path.endswith(_ARCHIVE_SUFFIXES)
            ]
        file_groups = [[]]
        remaining_bytes = self._partition_bytes
        for file in sorted(files, key=lambda file: (-file.size, file.path)):
            if file_groups[-1] and file.size > remaining_bytes:
                file_groups.append([])
                remaining_bytes = self._partition_bytes
            file_groups[-1].append(file.path)
            remaining_bytes -= file.size
        return [source.InputPartition(paths) for paths in file_groups]

    def read(self, partition: source.InputPartition) -> Iterator[pa.RecordBatch]:
        filesystem, _ = fs.FileSystem.from_uri(self._uri)
        rows, buffered_bytes = [], 0
        for row in chain.from_iterable(
            self._rows(filesystem, path) for path in partition.value
        ):
            rows.append(row)
            buffered_bytes += len(row.get("payload", b""))
            if buffered_bytes >= BATCH_BYTES or len(rows) >= _BATCH_ROWS:
                yield pa.RecordBatch.from_pylist(rows, self._schema)
                rows, buffered_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self._schema)

    def _rows(self, filesystem: fs.FileSystem, path: str) -> Iterator[dict[str, Any]]:
        needs_payload = "payload" in self._schema.names
        needs_http = (
            needs_payload
            or self._http_conditions
            or not _HTTP_COLUMNS.keys().isdisjoint(self._schema.names)
        )
        try:
            with io.BufferedReader(
                filesystem.open_input_file(path), _FILE_BUFFER
            ) as file:
                for fields, block in scan(file):
                    row = {
                        column: fields.get(field.lower())
                        for column, field in FIELD_COLUMNS.items()
                    }
                    row |= {
                        "file": path,
                        "content_length": block.left,
                        "headers": fields,
                    }
                    if not all(
                        _evaluate_filter(predicate, row)
                        for predicate in self._warc_conditions
                    ):
                        continue
                    if needs_http:
                        row |= _parse_http_columns(fields, block)
                    if not all(
                        _evaluate_filter(predicate, row)
                        for predicate in self._http_conditions
                    ):
                        continue
                    if needs_payload:
                        body = block.read(block.left)
                        transfer_encoding = (row["http_headers"] or {}).get(
                            "transfer-encoding", ""
                        )
                        row["payload"] = (
                            decode_chunked_body(body)
                            if "chunked" in transfer_encoding.lower()
                            else body
                        )
                    yield row
        except (CorruptArchiveError, zlib.error) as error:
            if not self._skips_damage:
                raise CorruptArchiveError(f"{path}: {error}") from error


@dataclass
class _WarcCommitMessage(source.WriterCommitMessage):
    paths: list[str]


def _serialize_record(row: dict[str, Any], compression_level: int) -> bytes:
    """Serialize a row as a response or revisit record. A revisit keeps the HTTP header, including payload length."""
    payload = row["payload"] or b""
    is_revisit = row.get("refers_to") is not None
    enriched_row = row | {
        "record_type": "revisit" if is_revisit else "response",
        "target_uri": row["target_uri"] or "about:blank",
        "payload_digest": payload_digest(payload),
        "content_type": "application/http; msgtype=response",
    }
    fields = {
        field: enriched_row.get(column) for column, field in FIELD_COLUMNS.items()
    }
    fields |= {
        "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE if is_revisit else None,
        **dict(row.get("headers") or ()),
    }
    header = encode_headers(
        "HTTP/1.1 200 OK",
        {"Content-Type": row.get("mime_type"), "Content-Length": len(payload)},
    )
    return compress_record(
        fields, header if is_revisit else header + payload, compression_level
    )


class WarcWriter(source.DataSourceArrowWriter):
    """Write Arrow batches to gzipped WARC files.

    Options: ``path``; ``fileBytes``, the size at which a task rolls over to a new file; the gzip ``level``.

    Tasks write temporary files that readers ignore. Only files from committed attempts are renamed, so task
    retries do not duplicate records. A failed write deletes the files of its completed tasks.
    """

    _PENDING = ".pending"

    def __init__(self, options: dict[str, str]) -> None:
        self._uri = options["path"]
        self._file_bytes = int(options.get("fileBytes", 128 * 2**20))
        self._level = int(options.get("level", 6))

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _WarcCommitMessage:
        filesystem, root = fs.FileSystem.from_uri(self._uri)
        filesystem.create_dir(root)
        records = (
            _serialize_record(row, self._level)
            for batch in iterator
            for row in batch.to_pylist()
        )
        paths = []
        for first_record in records:
            paths.append(f"{root}/{uuid.uuid4().hex}.warc.gz")
            with filesystem.open_output_stream(
                paths[-1] + self._PENDING, None, _FILE_BUFFER
            ) as file:
                bytes_written = file.write(first_record)
                while bytes_written < self._file_bytes and (
                    record := next(records, None)
                ):
                    bytes_written += file.write(record)
        return _WarcCommitMessage(paths)

    def commit(self, messages: list[_WarcCommitMessage]) -> None:
        filesystem, _ = fs.FileSystem.from_uri(self._uri)
        for path in chain.from_iterable(message.paths for message in messages):
            filesystem.move(path + self._PENDING, path)

    def abort(self, messages: list[_WarcCommitMessage | None]) -> None:
        filesystem, _ = fs.FileSystem.from_uri(self._uri)
        for path in chain.from_iterable(
            message.paths for message in messages if message
        ):
            # A partially failed commit may already have renamed some files.
            for candidate_path in (path + self._PENDING, path):
                with suppress(FileNotFoundError):
                    filesystem.delete_file(candidate_path)


class WarcDataSource(source.DataSource):
    """Data source for ``read_warc`` and ``write_warc``. If used directly, call ``load`` again for each filter."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return ", ".join(f"{name} {data_type}" for name, data_type in COLUMNS.items())

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(schema, self.options)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError(
                "Archives are only ever added to; write to a new folder instead"
            )
        return WarcWriter(self.options)


def register(spark: SparkSession) -> None:
    """Register the ``warc`` format with the session and enable filter pushdown for Python data sources."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


def read_warc(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] = tuple(COLUMNS),
    where: Column | str = "true",
    **options: str | int | bool,
) -> DataFrame:
    """Read the records under ``path`` that match ``where``. Header names in both map columns are lowercased.

    Spark does not prune columns for Python data sources, so pass the ``columns`` you need: omitting ``payload``
    skips payload decompression. ``where`` may reference any column, whether or not it is returned.

    Only ``where`` is pushed down. Spark 4.1 caches the filters last pushed into a loaded Python data source and
    applies them to other queries on it too. Pushdown of later filters is blocked so the result is safe to reuse.
    """
    register(spark)
    # A token mistaken for a column name only reads an extra column; it cannot change the result.
    filter_columns = [
        token for token in re.findall(r"\w+", str(where).lower()) if token in COLUMNS
    ]
    schema = ", ".join(
        f"{name} {COLUMNS[name]}" for name in dict.fromkeys([*columns, *filter_columns])
    )
    records_df = (
        spark.read.format("warc")
        .schema(schema)
        .options(**options)
        .load(resolve_uri(spark, path))
    )
    # The nondeterministic filter is a pushdown barrier: Spark cannot move later filters past it.
    return records_df.where(where).where(spark_partition_id() >= 0).select(*columns)


def write_warc(df: DataFrame, path: str, **options: str | int) -> None:
    """Append one WARC record per row to the directory ``path``.

    ``record_id``, ``date``, ``target_uri`` and ``payload`` are required. ``mime_type``, extra ``headers`` and
    ``refers_to`` are optional. A row with ``refers_to`` becomes a revisit record, which stores payload metadata but
    not the payload. A null payload is written as empty, and a null URI as ``about:blank``.
    """
    register(df.sparkSession)
    limit_arrow_batch_size(df.sparkSession)
    df.write.format("warc").options(**options).mode("append").save(
        resolve_uri(df.sparkSession, path)
    )
