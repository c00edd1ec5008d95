"""Serialize WARC records as gzip members and read the records that start in a byte range."""

import gzip
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

# The two gzip ID bytes, followed by its only compression method (deflate).
GZIP_MAGIC = b"\x1f\x8b\x08"
VERSION_PREFIX = b"WARC/"
BLANK_LINE = b"\r\n\r\n"

# Maximum size of a deflate stored block: the longest run of payload bytes copied verbatim.
_STORED_BLOCK_BYTES = 65_535
_READ_BYTES = 8 << 10


class CorruptArchiveError(ValueError):
    """Raised when an archive does not contain exactly one complete WARC record per gzip member."""


class WarcRecord(NamedTuple):
    """A WARC record and its byte range in the file. Header names are lowercased."""

    start: int
    end: int
    headers: dict[str, str]
    block: bytes


def format_head(start_line: str, headers: Mapping[str, object]) -> bytes:
    """Serialize a WARC or HTTP start line and headers, omitting headers whose value is None."""
    lines = (f"{name}: {value}" for name, value in headers.items() if value is not None)
    return "\r\n".join([start_line, *lines]).encode() + BLANK_LINE


def split_head(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a WARC record or HTTP message into its parsed headers and body."""
    head, _, body = message.partition(BLANK_LINE)
    fields = (
        line.partition(":") for line in head.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in fields}, body


def parse_int_header(text: str | None) -> int | None:
    """Parse a header value as a signed 64-bit integer, or return None if it is not one."""
    is_integer = text and re.fullmatch(r"-?[0-9]{1,19}", text)
    return int(text) if is_integer and -(2**63) <= int(text) < 2**63 else None


def gzip_member(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize one WARC record as a standalone gzip member."""
    head = format_head("WARC/1.1", {**headers, "Content-Length": len(block)})
    return gzip.compress(head + block + BLANK_LINE, compresslevel=4, mtime=0)


class ArchiveReader:
    """Random-access reader for the records of one compressed WARC file."""

    def __init__(self, name: str, stream: BinaryIO, size: int):
        self._name = name
        self._stream = stream
        self._size = size

    def records(self, start: int, end: int) -> Iterator[WarcRecord]:
        """Yield the records that start in [start, end). The last may extend well past `end`.

        Also verifies that the next range will resume where this one stops. Ranges that cover a
        file therefore yield each record exactly once, or one of them raises `CorruptArchiveError`.
        """
        offset = (
            next(filter(self._begins_chain, self._magic_in(start, end)), None)
            if start
            else 0
        )
        if offset is None:
            return
        while offset < min(end, self._size) and (record := self._record_at(offset)):
            yield record
            offset = record.end
        if not self._begins_chain(offset):
            raise CorruptArchiveError(
                f"{self._name} is damaged at or shortly after byte {offset}"
            )

    def _magic_in(self, start: int, end: int) -> Iterator[int]:
        for offset in range(start, end, _READ_BYTES):
            self._stream.seek(offset)
            chunk = self._stream.read(
                min(_READ_BYTES, end - offset) + len(GZIP_MAGIC) - 1
            )
            index = -1
            while (index := chunk.find(GZIP_MAGIC, index + 1)) >= 0:
                yield offset + index

    def _begins_chain(self, offset: int) -> bool:
        """Check that consecutive valid records from `offset` exceed a stored block or reach EOF.

        This rejects archives nested in a payload, whose records look valid but cannot continue
        beyond one stored block.
        """
        target_offset = min(offset + _STORED_BLOCK_BYTES + 1, self._size)
        while offset < target_offset and (record := self._record_at(offset)):
            offset = record.end
        return offset >= target_offset

    def _record_at(self, start: int) -> WarcRecord | None:
        """Read the record at `start`, or return None on a bad checksum, version line or length.

        Invalid members are rejected early, so a gzip file nested in a payload is never fully
        decompressed, and a record is never decompressed far beyond its declared length.
        """
        self._stream.seek(start)
        decompressor = zlib.decompressobj(wbits=31)
        content = bytearray()

        def decompress_next_chunk() -> bool:
            chunk = b"" if decompressor.eof else self._stream.read(_READ_BYTES)
            content.extend(decompressor.decompress(chunk))
            return bool(chunk)

        try:
            while BLANK_LINE not in content and decompress_next_chunk():
                if not VERSION_PREFIX.startswith(content[: len(VERSION_PREFIX)]):
                    return None
            block_start = content.find(BLANK_LINE) + len(BLANK_LINE)
            headers, _ = split_head(content[:block_start])
            length = parse_int_header(headers.get("content-length"))
            if "warc-type" not in headers or length is None:
                return None
            while (
                len(content) <= block_start + length + len(BLANK_LINE)
                and decompress_next_chunk()
            ):
                pass
        except zlib.error:
            return None
        block = bytes(memoryview(content)[block_start:]).removesuffix(BLANK_LINE)
        if not decompressor.eof or len(block) != length:
            return None
        return WarcRecord(
            start, self._stream.tell() - len(decompressor.unused_data), headers, block
        )
