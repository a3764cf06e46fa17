"""Read individual WARC records by byte offset from uncompressed or per-record gzipped archives."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

MAGIC, GZIP_MAGIC = b"WARC/1.", b"\x1f\x8b\x08"
BLANK_LINE = b"\r\n\r\n"
HEADER_PATTERN = re.compile(
    rb"WARC/1\.[01]\r\n((?:[\w-]+:[^\r\n]*\r\n(?:[ \t][^\r\n]*\r\n)*)*)"
)
READ_BYTES = 1 << 12


class Header(NamedTuple):
    """A parsed header: fields keyed by lowercase name, header size and declared record size."""

    fields: dict[str, str]
    size: int
    record_size: int


class Record(NamedTuple):
    """A record's header fields and exclusive end offset.

    The content block starts at file offset `block_start`, or is held in `inflated` if gzipped.
    """

    fields: dict[str, str]
    end: int
    block_start: int
    inflated: bytes | None = None


class Archive:
    """An open archive with one byte range buffered in memory. Other reads go to the file."""

    def __init__(self, file: pa.NativeFile, start: int, stop: int):
        self.size = file.size()
        self._file = file
        self._start = start
        self._stop = stop
        self._held = file.read_at(min(stop + READ_BYTES, self.size) - start, start)
        self._gzipped = file.read_at(len(GZIP_MAGIC), 0) == GZIP_MAGIC

    def magic_offsets(self) -> Iterator[int]:
        """Return every candidate record offset in the range, including matches inside payloads."""
        matches = re.finditer(
            re.escape(GZIP_MAGIC if self._gzipped else MAGIC), self._held
        )
        offsets = (self._start + match.start() for match in matches)
        return (offset for offset in offsets if offset < self._stop)

    def record_at(self, offset: int) -> Record | None:
        """Return the record at `offset`, or None if no complete, well-formed one starts there."""
        return (
            self._gzipped_record(offset)
            if self._gzipped
            else self._plain_record(offset)
        )

    def block_of(self, record: Record) -> bytes:
        if record.inflated is not None:
            return record.inflated
        return self._read(
            record.block_start, record.end - len(BLANK_LINE) - record.block_start
        )

    def _plain_record(self, offset: int) -> Record | None:
        prefix = self._read(offset, READ_BYTES)
        while _is_partial_header(prefix) and offset + len(prefix) < self.size:
            prefix = self._read(offset, 2 * len(prefix))
        if not (header := _parse_header(prefix)):
            return None
        end = offset + header.record_size
        if self._read(end - len(BLANK_LINE), len(BLANK_LINE)) != BLANK_LINE:
            return None
        return Record(header.fields, end, offset + header.size)

    def _gzipped_record(self, offset: int) -> Record | None:
        """Decompress the gzip member at `offset`, stopping early if it is not a single record."""
        decompressor = zlib.decompressobj(wbits=16 + zlib.MAX_WBITS)
        content = bytearray()
        end = offset
        while not decompressor.eof:
            chunk = self._read(end, READ_BYTES)
            try:
                content += decompressor.decompress(chunk)
            except zlib.error:
                return None
            header = _parse_header(content)
            is_valid_prefix = (
                len(content) <= header.record_size
                if header
                else _is_partial_header(content)
            )
            if not (chunk and is_valid_prefix):
                return None
            end += len(chunk) - len(decompressor.unused_data)
        if (
            not header
            or len(content) < header.record_size
            or not content.endswith(BLANK_LINE)
        ):
            return None
        return Record(
            header.fields, end, offset, bytes(content[header.size : -len(BLANK_LINE)])
        )

    def _read(self, offset: int, size: int) -> bytes:
        size = min(size, self.size - offset)
        buffer_offset = offset - self._start
        if size <= 0:
            return b""
        if 0 <= buffer_offset <= len(self._held) - size:
            return self._held[buffer_offset : buffer_offset + size]
        return self._file.read_at(size, offset)


def extract_payload(fields: dict[str, str], block: bytes) -> bytes:
    """Return the content block, stripping the HTTP header if it is an HTTP message."""
    is_http = fields.get("content-type", "").startswith("application/http")
    return block.partition(BLANK_LINE)[2] if is_http else block


def _is_partial_header(data: bytes) -> bool:
    """Return whether `data` is a valid but incomplete header."""
    match = HEADER_PATTERN.match(data)
    return bool(match) and data.find(b"\n", match.end()) < 0


def _parse_header(data: bytes) -> Header | None:
    match = HEADER_PATTERN.match(data)
    if not match or not data.startswith(b"\r\n", match.end()):
        return None
    unfolded = re.sub(r"\r\n[ \t]+", " ", match[1].decode(errors="replace"))
    lines = (line.partition(":") for line in unfolded.split("\r\n")[:-1])
    fields = {name.lower(): value.strip(" \t") for name, _, value in lines}
    header_size = match.end() + 2
    block_size = fields.get("content-length", "")
    if not re.fullmatch("[0-9]{1,18}", block_size):
        return None
    return Header(fields, header_size, header_size + int(block_size) + len(BLANK_LINE))
