"""The ``warc`` data source. Files are accessed through PyArrow, so paths may be local, HDFS, S3 or GCS.
A path without a scheme is treated as local here; ``read_warc`` and ``archive_pages`` resolve it as Spark does.

Read options:

``path``                a file, or a directory to search recursively for ``.warc`` and ``.warc.gz`` files
``payload``             ``false`` to read headers only; ``http_status`` and ``payload`` are then null
``headers``             comma-separated extra headers to expose as columns; ``WARC-IP-Address`` becomes ``warc_ip_address``
``maxPartitionBytes``   maximum size of a partition when combining small files

Predicates on any header column are pushed down. They are evaluated once a record's headers are parsed, so the
blocks of non-matching records are never decoded. A corrupt file raises an error that includes its path.

Spark 4.1 caches one reader per ``load()`` of a Python data source, along with the most recently pushed predicates.
Use each ``load()`` in a single scan only, or call ``read_warc``, which guards against this.
"""

import io
import operator
import os
import re
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark import TaskContext
from pyspark.sql import datasource
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallybook.llm.warc.records import (
    CorruptArchiveError,
    gzip_member,
    read_records,
    record_bytes,
    parse_http_message,
)

# Maps column names to standard WARC headers.
HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
    "content_type": "Content-Type",
}
_OTHER_COLUMNS = "content_length bigint, headers map<string,string>, file string, offset bigint, http_status int, payload binary"

PARTITION_BYTES = 32 << 20
FILE_BYTES = 128 << 20
_OPEN_COST_BYTES = 64 << 10
_BATCH_BYTES = 4 << 20

_COMPARISONS = {
    datasource.EqualTo: operator.eq,
    datasource.GreaterThan: operator.gt,
    datasource.GreaterThanOrEqual: operator.ge,
    datasource.LessThan: operator.lt,
    datasource.LessThanOrEqual: operator.le,
    datasource.StringStartsWith: str.startswith,
    datasource.StringEndsWith: str.endswith,
    datasource.StringContains: operator.contains,
}


class WarcDataSource(datasource.DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return (
            "".join(f"`{column}` string, " for column in _header_columns(self.options))
            + _OTHER_COLUMNS
        )

    def reader(self, schema: StructType) -> datasource.DataSourceReader:
        return WarcReader(self.options, schema)

    def writer(
        self, schema: StructType, overwrite: bool
    ) -> datasource.DataSourceWriter:
        if overwrite:
            raise ValueError("archives are never overwritten; use mode 'append'")
        return WarcWriter(self.options)


@dataclass
class WarcPartition(datasource.InputPartition, datasource.WriterCommitMessage):
    paths: list[str]


class WarcReader(datasource.DataSourceReader):
    def __init__(self, options: dict[str, str], schema: StructType):
        self._location = _absolute_path(options["path"])
        self._partition_bytes = int(options.get("maxPartitionBytes", PARTITION_BYTES))
        self._wants_payload = options.get("payload", "true").lower() != "false"
        self._columns = _header_columns(options)
        self._schema = to_arrow_schema(schema)
        self._predicates: list[tuple[str, datasource.Filter]] = []

    def pushFilters(
        self, filters: list[datasource.Filter]
    ) -> Iterator[datasource.Filter]:
        supported = (
            *_COMPARISONS,
            datasource.In,
            datasource.EqualNullSafe,
            datasource.IsNull,
            datasource.IsNotNull,
        )
        for predicate in filters:
            unwrapped = (
                predicate.child if isinstance(predicate, datasource.Not) else predicate
            )
            column = (
                ".".join(unwrapped.attribute)
                if isinstance(unwrapped, supported)
                else None
            )
            if column in (*self._columns, "content_length"):
                self._predicates.append((column, predicate))
            else:
                yield predicate

    def partitions(self) -> list[WarcPartition]:
        """Pack whole files into partitions, largest first.

        Files are not splittable, because a record boundary is indistinguishable from a record embedded in a payload.
        """
        fs, root = FileSystem.from_uri(self._location)
        files = [fs.get_file_info(root)]
        if files[0].type != FileType.File:
            listing = fs.get_file_info(FileSelector(root, recursive=True))
            files = [
                file
                for file in listing
                if file.is_file
                and re.fullmatch(r"[^_.].*\.warc(\.gz)?", file.base_name)
            ]
        partitions, current_bytes = [WarcPartition([])], 0
        for file in sorted(files, key=lambda file: (-file.size, file.path)):
            if current_bytes and current_bytes + file.size > self._partition_bytes:
                partitions.append(WarcPartition([]))
                current_bytes = 0
            partitions[-1].paths.append(file.path)
            current_bytes += file.size + _OPEN_COST_BYTES
        return partitions

    def read(self, partition: WarcPartition) -> Iterator[pa.RecordBatch]:
        fs, _ = FileSystem.from_uri(self._location)
        rows = chain.from_iterable(self._rows(fs, path) for path in partition.paths)
        for batch in _batch_by_size(
            rows, lambda row: len(row.get("payload", b"")) + 1024, _BATCH_BYTES
        ):
            yield pa.RecordBatch.from_struct_array(
                pa.array(list(batch), pa.struct(self._schema))
            )

    def _rows(self, fs: FileSystem, path: str) -> Iterator[dict]:
        with io.BufferedReader(fs.open_input_file(path), 1 << 20) as file:
            try:
                for offset, headers, read_block in read_records(file):
                    row = {
                        column: headers.get(name)
                        for column, name in self._columns.items()
                    }
                    row.update(
                        content_length=int(headers["content-length"]),
                        headers=headers,
                        file=path,
                        offset=offset,
                    )
                    if all(
                        _evaluate_predicate(predicate, row[column])
                        for column, predicate in self._predicates
                    ):
                        yield (
                            row | _decode_block(read_block(), row["content_type"])
                            if self._wants_payload
                            else row
                        )
            except (CorruptArchiveError, zlib.error) as error:
                raise CorruptArchiveError(
                    f"{path}, near byte {file.tell()}: {error}"
                ) from error


class WarcWriter(datasource.DataSourceArrowWriter):
    """Writes one record per row of ``headers`` (a map) and ``block``. Options: ``compression`` and ``maxFileBytes``.

    Tasks write hidden staging files that are renamed only when the job commits, so readers never see output from
    failed or duplicate task attempts.
    """

    def __init__(self, options: dict[str, str]):
        self._location = _absolute_path(options["path"])
        self._file_bytes = int(options.get("maxFileBytes", FILE_BYTES))
        codecs = {"gzip": (".warc.gz", gzip_member), "none": (".warc", bytes)}
        self._suffix, self._pack = codecs[options.get("compression", "gzip")]

    def write(self, batches: Iterator[pa.RecordBatch]) -> WarcPartition:
        fs, root = FileSystem.from_uri(self._location)
        rows = chain.from_iterable(
            zip(batch["headers"].to_pylist(), batch["block"].to_pylist())
            for batch in batches
        )
        records = (
            self._pack(record_bytes(headers or [], block or b""))
            for headers, block in rows
        )
        commit_message = WarcPartition([])
        partition_id = TaskContext.get().partitionId()
        for file_records in _batch_by_size(records, len, self._file_bytes):
            fs.create_dir(root)
            commit_message.paths.append(
                f"{root}/_part-{partition_id:05d}-{uuid.uuid4().hex}{self._suffix}"
            )
            with fs.open_output_stream(
                commit_message.paths[-1], compression=None, buffer_size=1 << 20
            ) as file:
                file.writelines(file_records)
        return commit_message

    def commit(self, messages: list[WarcPartition]) -> None:
        fs, root = FileSystem.from_uri(self._location)
        fs.create_dir(root)
        for path in chain.from_iterable(message.paths for message in messages):
            fs.move(path, f"{root}/{path.rpartition('/_')[2]}")

    def abort(self, messages: list[WarcPartition | None]) -> None:
        """Delete the staging files written by this job's completed tasks."""
        fs, _ = FileSystem.from_uri(self._location)
        for staged_file in fs.get_file_info(
            [path for message in messages if message for path in message.paths]
        ):
            if staged_file.is_file:
                fs.delete_file(staged_file.path)


def _header_columns(options: dict[str, str]) -> dict[str, str]:
    """Map each header column to its lowercase header name."""
    extra_headers = filter(
        None, (name.strip().lower() for name in options.get("headers", "").split(","))
    )
    columns = {column: name.lower() for column, name in HEADER_COLUMNS.items()}
    return columns | {
        re.sub(r"\W", "_", name): name
        for name in extra_headers
        if name != "content-length"
    }


def _absolute_path(path: str) -> str:
    return path if re.match(r"\w+:/", path) else os.path.abspath(path)


def _evaluate_predicate(
    predicate: datasource.Filter, value: str | int | None
) -> bool | None:
    """Evaluate the predicate using SQL three-valued logic, where None means unknown."""
    match predicate:
        case datasource.Not():
            result = _evaluate_predicate(predicate.child, value)
            return None if result is None else not result
        case datasource.IsNull():
            return value is None
        case datasource.IsNotNull():
            return value is not None
        case datasource.EqualNullSafe():
            return value == predicate.value
        case _ if value is None or predicate.value is None:
            return None
        case datasource.In():
            return value in predicate.value or (
                None if None in predicate.value else False
            )
        case _:
            return _COMPARISONS[type(predicate)](value, predicate.value)


def _decode_block(block: bytes, content_type: str | None) -> dict:
    is_http = (content_type or "").lower().startswith("application/http")
    status, payload = parse_http_message(block) if is_http else (None, block)
    return {"http_status": status, "payload": payload}


def _batch_by_size(
    items: Iterable, size_of: Callable, limit: int
) -> Iterator[Iterator]:
    """Split items into lazy batches that each end once their total size reaches ``limit``.

    Each batch must be fully consumed before the next is requested.
    """
    items = iter(items)

    def iter_batch(first) -> Iterator:
        batch_size = 0
        for item in chain([first], items):
            yield item
            if (batch_size := batch_size + size_of(item)) >= limit:
                return

    return map(iter_batch, items)
