"""Tests for WARC reading and writing. All pages and archives, including the corrupt ones, are synthetic."""

import gzip
import hashlib
import io
import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.datasource import EqualTo, IsNotNull
from pyspark.sql.types import StructType

from tallybook.llm import sql
from tallybook.llm.warc.archives import archive_pages, read_page_inventory, read_warc
from tallybook.llm.warc.records import (
    CorruptArchiveError,
    gzip_member,
    read_records,
    record_bytes,
)
from tallybook.llm.warc.source import WarcPartition, WarcDataSource, WarcWriter
from tests.builders import make_df
from tests.comparing import assert_same_rows
from tests.llm.corpus import assert_matches_sql, with_conflicting_columns

HTTP_CONTENT_TYPE = ("Content-Type", "application/http; msgtype=response")
RANDOM_BYTES = random.Random(0).randbytes(200_000)
BLOCKS = [
    b"software: none",
    b"HTTP/1.1 200 OK\r\n\r\n" + RANDOM_BYTES,
    b"HTTP/1.1 404 Gone\r\nTransfer-Encoding: chunked\r\n\r\n2\r\nno\r\n3;x\r\nt\r\n\r\n0\r\n\r\n",
    b"",
    record_bytes([("WARC-Type", "quoted")], b"inner"),
]
HEADERS = [
    [("WARC-Type", "warcinfo")],
    [
        ("WARC-Type", "response"),
        ("WARC-Target-URI", "http://a.example/"),
        ("WARC-IP-Address", "192.0.2.1"),
        HTTP_CONTENT_TYPE,
    ],
    [
        ("warc-type", "response"),
        ("WARC-Target-URI", "https://b.example/é"),
        HTTP_CONTENT_TYPE,
    ],
    [("WARC-Type", "metadata"), ("WARC-Target-URI", "http://a.example/")],
    [("WARC-Type", "resource")],
]
RECORDS = list(map(record_bytes, HEADERS, BLOCKS))
ARCHIVES = {
    "plain.warc": b"".join(RECORDS),
    "sized.warc.gz": b"".join(map(gzip_member, RECORDS)),
    "members.warc.gz": b"".join(map(gzip.compress, RECORDS)),
    "whole.warc.gz": gzip.compress(b"".join(RECORDS)),
}


@pytest.fixture
def archives(tmp_path):
    for name, content in {
        **ARCHIVES,
        "empty.warc": b"",
        "_part-lost.warc": b"half",
        "notes.txt": b"x",
    }.items():
        (tmp_path / name).write_bytes(content)
    return str(tmp_path)


class CountingFile(io.BytesIO):
    bytes_read = 0

    def read(self, size=-1):
        content = super().read(size)
        self.bytes_read += len(content)
        return content


def test_archives_edge_case_ids_and_urls_across_uncompressed_files(spark, tmp_path):
    html = "p" * 100
    rows = [
        (5, None, html),
        (5, None, html),
        (None, "a\r\nWARC-Type: x", html),
        (6, "", html),
    ]
    pages_df = with_conflicting_columns(
        make_df(spark, "page_id bigint, url string, html string", rows),
        "digest",
        "payload",
    )
    archive_pages(pages_df, str(tmp_path), compression="none", maxFileBytes=1)
    assert [path.suffix for path in tmp_path.iterdir()] == [".warc"] * 4
    size_and_digest = 100, hashlib.sha256(html.encode()).hexdigest()
    expected = [
        (None, *size_and_digest, "revisit", 5, "a%0D%0AWARC-Type: x"),
        (6, *size_and_digest, "revisit", 5, ""),
    ]
    assert_same_rows(
        read_page_inventory(spark, str(tmp_path)),
        expected + [(5, *size_and_digest, "response", None, None)] * 2,
    )


def test_aborted_write_removes_only_its_own_files(spark, tmp_path):
    (tmp_path / "earlier.warc").write_bytes(ARCHIVES["plain.warc"])
    (tmp_path / "_part-00000-own.warc").write_bytes(b"")
    commit_message = WarcPartition(
        [f"{tmp_path}/_part-00000-own.warc", f"{tmp_path}/_part-00000-renamed.warc"]
    )
    WarcWriter({"path": str(tmp_path)}).abort([commit_message, None])
    assert [path.name for path in tmp_path.iterdir()] == ["earlier.warc"]


@pytest.mark.parametrize("name", ARCHIVES)
@pytest.mark.parametrize("wanted", [(), (0, 2, 4), (1, 3), range(5)])
def test_blocks_can_be_selectively_read_or_skipped(name, wanted):
    file = CountingFile(ARCHIVES[name])
    actual = [
        read_block() if i in wanted else None
        for i, (_, _, read_block) in enumerate(read_records(file))
    ]
    assert actual == [block if i in wanted else None for i, block in enumerate(BLOCKS)]
    if name.startswith(("plain", "sized")) and 1 not in wanted:
        assert file.bytes_read < len(RANDOM_BYTES) / 10


def test_sized_members_are_valid_gzip_and_offsets_point_to_records():
    assert gzip.decompress(ARCHIVES["sized.warc.gz"]) == ARCHIVES["plain.warc"]
    for content in list(ARCHIVES.values())[:3]:
        for offset, headers, _ in read_records(io.BytesIO(content)):
            assert next(read_records(io.BytesIO(content[offset:])))[1] == headers


@pytest.mark.parametrize(
    "content",
    [*(content[:5000] for content in ARCHIVES.values()), b"hello\r\n\r\n", b"WARC/1"],
)
def test_detects_corruption_even_when_blocks_are_skipped(content):
    with pytest.raises(CorruptArchiveError):
        list(read_records(io.BytesIO(content)))


def test_predicate_pushdown_matches_spark_filtering(spark, archives):
    def read_filtered(predicate):
        return read_warc(spark, archives, predicate, ["WARC-IP-Address"]).drop(
            "headers"
        )

    records_df = read_filtered("true")
    baseline_df = spark.createDataFrame(records_df.toArrow())
    payloads = {(row.http_status, bytes(row.payload)) for row in baseline_df.collect()}
    assert payloads == {
        (None, BLOCKS[0]),
        (200, RANDOM_BYTES),
        (404, b"not\r\n"),
        (None, b""),
        (None, BLOCKS[4]),
    }
    for predicate in [
        "record_type IN ('response', 'metadata') AND target_uri LIKE 'http://%' AND content_length < 99",
        "target_uri NOT LIKE '%é' AND NOT warc_ip_address <=> '192.0.2.1'",
        "record_type != 'warcinfo' AND (http_status = 404 OR target_uri IS NULL)",
        "true",
    ]:
        assert_same_rows(read_filtered(predicate), baseline_df.filter(predicate))
        assert_same_rows(records_df.filter(predicate), baseline_df.filter(predicate))
    union_df = records_df.filter("record_type = 'response'").union(
        records_df.filter("record_type != 'response'")
    )
    assert_same_rows(union_df, baseline_df)


def test_filtered_out_payload_is_not_decompressed(spark, tmp_path):
    content = bytearray(ARCHIVES["sized.warc.gz"])
    content[100_000] ^= 1
    (tmp_path / "flipped.warc.gz").write_bytes(content)
    assert read_warc(spark, str(tmp_path), "record_type = 'resource'").count() == 1
    with pytest.raises(PySparkException, match="flipped.warc.gz"):
        read_warc(spark, str(tmp_path)).collect()


def test_reader_packs_files_into_partitions_and_pushes_down_only_header_filters(
    spark, archives
):
    source = WarcDataSource({"path": archives, "maxPartitionBytes": "500000"})
    reader = source.reader(StructType.fromDDL(source.schema()))
    assert [len(partition.paths) for partition in reader.partitions()] == [2, 2, 1]
    payload_filter = IsNotNull(("payload",))
    assert list(
        reader.pushFilters([EqualTo(("record_type",), "response"), payload_filter])
    ) == [payload_filter]
