"""Serialize and parse WARC records, either uncompressed or with one gzip member per record."""

import io
import struct
import zlib
from collections.abc import Callable, Iterable, Iterator
from typing import BinaryIO

WARC_VERSION = b"WARC/1.1"
MAX_HEADER_BYTES = 16 << 20

_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
# Gzip header with the "sl" (skip length) extra field, which stores the member's sizes so readers can seek past it.
_GZIP_MEMBER_HEADER = struct.Struct("<4s6s6sII")
_SIZED_START = _GZIP_MAGIC + b"\x08\x04"
_SIZED_FIELD = b"\x0c\x00sl\x08\x00"
_GZIP_DEFAULT_HEADER_FIELDS = b"\0\0\0\0\0\xff"
_HEADER_STEP, _BLOCK_STEP = 1 << 10, 1 << 16


class CorruptArchiveError(ValueError):
    """Raised when a file is truncated or is not a valid WARC file."""


def record_bytes(headers: Iterable[tuple[str, str | None]], block: bytes) -> bytes:
    """Serialize one record, omitting null headers and adding ``Content-Length``."""
    lines = [
        _escape_newlines(f"{name}: {value}")
        for name, value in [*headers, ("Content-Length", len(block))]
        if value is not None
    ]
    return b"".join(
        [
            WARC_VERSION,
            b"\r\n",
            "\r\n".join(lines).encode(),
            _BLANK_LINE,
            block,
            _BLANK_LINE,
        ]
    )


def gzip_member(content: bytes, level: int = 3) -> bytes:
    deflated = zlib.compress(content, level, wbits=-15)
    trailer = struct.pack("<II", zlib.crc32(content), len(content))
    size = _GZIP_MEMBER_HEADER.size + len(deflated) + len(trailer)
    return (
        _GZIP_MEMBER_HEADER.pack(
            _SIZED_START, _GZIP_DEFAULT_HEADER_FIELDS, _SIZED_FIELD, size, len(content)
        )
        + deflated
        + trailer
    )


def read_records(
    file: BinaryIO,
) -> Iterator[tuple[int, dict[str, str], Callable[[], bytes]]]:
    """Yield each record's file offset, its headers keyed by lowercase name, and a callable that reads its block.

    A block that has not been read when the iterator advances is skipped. Skipping is a seek in uncompressed files
    and in gzip members that declare their size. Other members must be decompressed incrementally to find their end.
    """
    is_compressed = file.read(2) == _GZIP_MAGIC
    file_size = file.seek(0, io.SEEK_END)
    file.seek(0)
    while file.tell() < file_size:
        reader = (
            _GzipMemberReader(file, file_size)
            if is_compressed
            else _PlainFileReader(file, file_size)
        )
        while raw_header := reader.read_head():
            headers = _parse_record_header(raw_header)
            reader.unread = int(headers["content-length"])
            yield reader.offset, headers, reader.read_block
            reader.skip_block()


def parse_http_message(block: bytes) -> tuple[int | None, bytes]:
    """Return the HTTP status code (None for a request) and the body with any chunked transfer encoding decoded."""
    raw_header, _, body = block.partition(_BLANK_LINE)
    start_line, _, fields = raw_header.decode("latin-1").partition("\r\n")
    status = start_line.partition(" ")[2][:3]
    if "chunked" in _parse_fields(fields).get("transfer-encoding", "").lower():
        body = _decode_chunked(body)
    return (
        int(status) if start_line.startswith("HTTP/") and status.isdecimal() else None
    ), body


class _PlainFileReader:
    """Reads records from an uncompressed file. ``unread`` is the number of bytes left in the current block."""

    def __init__(self, file: BinaryIO, file_size: int):
        self._file, self._file_size = file, file_size
        self._buffer = bytearray()
        self.offset = file.tell()
        self.unread = 0

    def read_head(self) -> bytes:
        """Return the next record's version and header lines, or empty bytes at the end of the input."""
        search_start = 0
        while True:
            if self._buffer[:1] in (b"\r", b"\n"):
                self._buffer = self._buffer.lstrip(b"\r\n")
            if (end := self._buffer.find(_BLANK_LINE, search_start)) >= 0:
                self._note_start()
                return self._take(end + len(_BLANK_LINE))[:end]
            search_start = max(len(self._buffer) - len(_BLANK_LINE), 0)
            chunk = self._read(_HEADER_STEP)
            if not chunk and not self._buffer:
                return b""
            if not chunk or search_start > MAX_HEADER_BYTES:
                raise CorruptArchiveError("a record's headers do not end")
            self._buffer += chunk

    def read_block(self) -> bytes:
        while len(self._buffer) < self.unread:
            self._buffer += self._read_within_block(self.unread - len(self._buffer))
        block, self.unread = self._take(self.unread), 0
        return block

    def skip_block(self) -> None:
        if remaining := self.unread - len(self._take(self.unread)):
            self._skip(remaining)

    def _take(self, size: int) -> bytes:
        chunk = bytes(self._buffer[:size])
        del self._buffer[:size]
        return chunk

    def _read_within_block(self, size: int) -> bytes:
        if chunk := self._read(min(size, _BLOCK_STEP)):
            return chunk
        raise CorruptArchiveError("a record is shorter than its Content-Length")

    def _seek(self, position: int) -> None:
        if position > self._file_size:
            raise CorruptArchiveError("the file ends within a record")
        self._file.seek(position)

    def _note_start(self) -> None:
        self.offset = self._file.tell() - len(self._buffer)

    def _read(self, limit: int) -> bytes:
        return self._file.read(limit)

    def _skip(self, size: int) -> None:
        self._seek(self._file.tell() + size)


class _GzipMemberReader(_PlainFileReader):
    """Reads records from one gzip member, decompressing lazily. Every record reports the member's offset."""

    def __init__(self, file: BinaryIO, file_size: int):
        super().__init__(file, file_size)
        self._inflater = zlib.decompressobj(wbits=31)
        self._pending = file.read(_HEADER_STEP)
        self._inflated, self._is_over = 0, False
        prefix, _, extra_field, *sizes = _GZIP_MEMBER_HEADER.unpack_from(
            self._pending.ljust(_GZIP_MEMBER_HEADER.size)
        )
        self._stated_sizes = (
            sizes if (prefix, extra_field) == (_SIZED_START, _SIZED_FIELD) else None
        )

    def _note_start(self) -> None:
        pass

    def _read(self, limit: int) -> bytes:
        content = b""
        while not content and not self._is_over:
            compressed = self._pending or self._file.read(max(limit, _HEADER_STEP))
            content = self._inflater.decompress(compressed, limit)
            self._pending, self._is_over = (
                self._inflater.unconsumed_tail,
                self._inflater.eof,
            )
            if self._is_over:
                self._file.seek(-len(self._inflater.unused_data), io.SEEK_CUR)
            elif not compressed and not content:
                raise CorruptArchiveError("the file ends within a gzip member")
        self._inflated += len(content)
        return content

    def _skip(self, size: int) -> None:
        if self._stated_sizes and self._stated_sizes[1] == self._inflated + size + len(
            _BLANK_LINE
        ):
            self._seek(
                self.offset + max(self._stated_sizes[0], _GZIP_MEMBER_HEADER.size)
            )
            self._is_over = True
            return
        while size:
            size -= len(self._read_within_block(size))


def _escape_newlines(header: str) -> str:
    return header.replace("\r", "%0D").replace("\n", "%0A")


def _parse_record_header(raw_header: bytes) -> dict[str, str]:
    version, _, fields = raw_header.decode(errors="replace").partition("\r\n")
    headers = _parse_fields(fields)
    if (
        not version.startswith("WARC/")
        or not headers.get("content-length", "").isdecimal()
    ):
        raise CorruptArchiveError(
            "a record lacks its version line or its Content-Length"
        )
    return headers


def _parse_fields(header_text: str) -> dict[str, str]:
    """Parse header fields, unfolding continuation lines and joining the values of repeated fields with commas."""
    fields: dict[str, str] = {}
    for line in header_text.replace("\r\n ", " ").replace("\r\n\t", " ").split("\r\n"):
        name, _, value = line.partition(":")
        name, value = name.lower(), value.strip(" \t")
        fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields


def _decode_chunked(body: bytes) -> bytes:
    """Decode a chunked HTTP body.

    Some crawlers store the decoded body but keep the header, so a body that is not chunked is returned unchanged.
    """
    stream, chunks = io.BytesIO(body), []
    try:
        while (size := int(stream.readline().partition(b";")[0], 16)) > 0:
            chunks.append(stream.read(size))
            stream.readline()
    except (ValueError, OverflowError):
        return body
    return b"".join(chunks)
