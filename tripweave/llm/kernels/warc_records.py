"""Serialization and parsing of WARC records (ISO 28500), uncompressed or as one gzip member per record."""

import re
import zlib
from collections.abc import Iterator, Mapping

import pyarrow as pa

MAX_HEADER_BYTES = 1 << 20

_END_OF_RECORD = b"\r\n\r\n"
_PLAIN_MAGIC = re.compile(rb"WARC/1\.[01]\r\n")
_GZIP_MAGIC = re.compile(rb"\x1f\x8b\x08")
_HEADER_PATTERN = re.compile(
    _PLAIN_MAGIC.pattern + rb"((?:(?:[\w.-]+:|[ \t])[^\r\n]*\r\n)*+)\r\n"
)
_CONTENT_LENGTH_PATTERN = re.compile(
    rb"^content-length:[ \t]*(\d{1,18})[ \t]*\r$", re.IGNORECASE | re.MULTILINE
)
_FOLDED_LINE_PATTERN = re.compile(r"\r\n[ \t]+")

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_INFLATE_CHUNK_BYTES = 1 << 13


def format_record(
    fields: Mapping[str, object], block: bytes, compressed: bool
) -> bytes:
    """Serialize a WARC record, omitting header fields whose value is None."""
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    header = f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode()
    if len(header) > MAX_HEADER_BYTES:
        raise ValueError(f"a WARC header may not exceed {MAX_HEADER_BYTES} bytes")
    record = header + block + _END_OF_RECORD
    return zlib.compress(record, 1, _GZIP_WBITS) if compressed else record


def parse_record(
    data: bytes | memoryview, compressed: bool
) -> tuple[dict[str, str], bytes]:
    """Parse a serialized record into its header fields, keyed by lowercase name, and its content block."""
    record = zlib.decompress(data, _GZIP_WBITS) if compressed else bytes(data)
    if _record_length(record) != len(record):
        raise OSError("a gzip member of a WARC file must hold exactly one record")
    header = _HEADER_PATTERN.match(record)
    lines = _FOLDED_LINE_PATTERN.sub(" ", header[1].decode(errors="replace")).split(
        "\r\n"
    )
    fields = {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }
    return fields, record[header.end() : -len(_END_OF_RECORD)]


def _record_length(data: bytes | memoryview) -> int | None:
    header = _HEADER_PATTERN.match(data)
    length_match = header and _CONTENT_LENGTH_PATTERN.search(header[1])
    return (
        header.end() + int(length_match[1]) + len(_END_OF_RECORD)
        if length_match
        else None
    )


class ArchiveSplit:
    """A byte range of an archive, read once and buffered. Records that start in the split may extend past its end."""

    def __init__(self, file: pa.NativeFile, start: int, end: int, compressed: bool):
        self._file, self._size = file, file.size()
        self._start = start
        self._end = end
        self._compressed = compressed
        self._held = memoryview(
            file.read_at(min(end + MAX_HEADER_BYTES, self._size) - start, start)
        )

    def read(self, offset: int, length: int) -> memoryview:
        """Read up to ``length`` bytes from a file offset within or after the split."""
        start = offset - self._start
        end = min(offset + length, self._size) - self._start
        if end <= len(self._held) or start >= end:
            return self._held[start:end]
        return memoryview(self._file.read_at(end - start, offset))

    def candidates(self) -> Iterator[tuple[int, int]]:
        """Yield the start and end offsets of each candidate record that starts in the split.

        A record embedded in another record's payload is a false positive that cannot be detected from the split alone.
        """
        magic, find_end = (
            (_GZIP_MAGIC, self._member_end)
            if self._compressed
            else (_PLAIN_MAGIC, self._record_end)
        )
        for match in magic.finditer(self._held):
            offset = self._start + match.start()
            if offset >= self._end:
                return
            if (end_offset := find_end(offset)) is not None:
                yield offset, end_offset

    def _record_end(self, offset: int) -> int | None:
        length = _record_length(self.read(offset, MAX_HEADER_BYTES))
        terminated = (
            length
            and self.read(offset + length - len(_END_OF_RECORD), len(_END_OF_RECORD))
            == _END_OF_RECORD
        )
        return offset + length if terminated else None

    def _member_end(self, offset: int) -> int | None:
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        while not decompressor.eof:
            data = self.read(offset, _INFLATE_CHUNK_BYTES)
            if not data:
                return None
            try:
                decompressor.decompress(data)
            except zlib.error:
                return None
            offset += len(data)
        return offset - len(decompressor.unused_data)
