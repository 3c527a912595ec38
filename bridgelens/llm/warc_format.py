"""Serialization and parsing of WARC records (ISO 28500).

A record consists of a version line, named fields, a content block and a terminator. In a compressed
file, each record is a separate gzip member.
"""

import re
import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa

GZIP_SUFFIX = ".gz"

# Longer headers are not recognised, which bounds the reader's lookahead.
MAX_HEADER_BYTES = 1 << 20

_BLANK_LINE = b"\r\n\r\n"
_MAGIC = re.compile(rb"WARC/1\.[01]\r\n")
_GZIP_MAGIC = re.compile(b"\x1f\x8b\x08")
_DECOMPRESS_CHUNK_BYTES = 1 << 14
_CONTENT_LENGTH = re.compile(
    rb"\r\ncontent-length:[ \t]*(\d{1,18})[ \t]*\r\n", re.IGNORECASE
)
_FIELDS = re.compile(_MAGIC.pattern + rb"(?:(?:[\w-]+:|[ \t])[^\r\n]*+\r\n)++\r\n")
_HEADER_CONTINUATION = re.compile(r"\r\n[ \t]+")


class RecordSize(NamedTuple):
    """The sizes of a record's header and content block, in bytes."""

    header: int
    block: int

    @property
    def total(self) -> int:
        """The total record size in bytes, including the terminator."""
        return self.header + self.block + len(_BLANK_LINE)


def serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a complete record, omitting fields whose value is None."""
    headers = {**fields, "Content-Length": len(block)}
    lines = (f"{name}: {value}" for name, value in headers.items() if value is not None)
    return _BLANK_LINE.join(["\r\n".join(["WARC/1.1", *lines]).encode(), block, b""])


def parse_record_size(data: bytes, offset: int) -> RecordSize | None:
    """Return the record size declared at `offset`, or None if no valid header starts there."""
    header = _FIELDS.match(data, offset, offset + MAX_HEADER_BYTES)
    length_match = header and _CONTENT_LENGTH.search(data, offset, header.end())
    return (
        RecordSize(header.end() - offset, int(length_match[1]))
        if length_match
        else None
    )


def parse(record: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a complete record into fields keyed by lowercase name and a block without HTTP headers."""
    header, _, block = record[: -len(_BLANK_LINE)].partition(_BLANK_LINE)
    lines = _HEADER_CONTINUATION.sub(" ", header.decode(errors="replace")).split("\r\n")
    parts = (line.partition(":") for line in lines[1:])
    fields = {name.lower(): value.strip() for name, _, value in parts}
    is_http = fields.get("content-type", "").lower().startswith("application/http")
    return fields, block.partition(_BLANK_LINE)[2] if is_http else block


class FileSplit:
    """A byte range of an open file. Records that start in the split may extend past its end."""

    def __init__(
        self, source: pa.NativeFile, start: int, end: int, is_compressed: bool
    ):
        self.start = start
        self.end = min(end, source.size())
        self._source = source
        self._is_compressed = is_compressed
        self._data = b""
        self._data = self._read(start, end - start + MAX_HEADER_BYTES)

    def candidates(self) -> Iterator[tuple[int, int]]:
        """Yield the offset of each candidate record and the implied offset of the next record."""
        for match in (_GZIP_MAGIC if self._is_compressed else _MAGIC).finditer(
            self._data
        ):
            if (offset := self.start + match.start()) >= self.end:
                break
            if self._is_compressed:
                if member := self._member_at(offset):
                    yield offset, member[1]
            elif size := parse_record_size(self._data, match.start()):
                yield offset, offset + size.total

    def record_at(self, offset: int) -> tuple[bytes, int] | None:
        """Return the record at `offset` and the next offset, or None if the record is corrupt."""
        if self._is_compressed:
            return self._member_at(offset)
        size = parse_record_size(self._data, offset - self.start)
        if size is None or offset + size.total > self._source.size():
            return None
        record = self._read(offset, size.total)
        return (record, offset + size.total) if record.endswith(_BLANK_LINE) else None

    def _member_at(self, offset: int) -> tuple[bytes, int] | None:
        decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
        record = bytearray()
        size = None
        while not decompressor.eof:
            offset += len(chunk := self._read(offset, _DECOMPRESS_CHUNK_BYTES))
            try:
                record += decompressor.decompress(chunk)
            except zlib.error:
                return None
            size = size or parse_record_size(record, 0)
            if not chunk or len(record) > (size.total if size else MAX_HEADER_BYTES):
                return None
        is_complete = size and len(record) == size.total
        return (
            (bytes(record), offset - len(decompressor.unused_data))
            if is_complete
            else None
        )

    def _read(self, offset: int, length: int) -> bytes:
        length = min(length, self._source.size() - offset)
        buffered = self._data[offset - self.start : offset - self.start + length]
        return (
            buffered
            if len(buffered) >= length
            else self._source.read_at(length, offset)
        )
