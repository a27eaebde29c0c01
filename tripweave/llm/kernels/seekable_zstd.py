"""The Zstandard seekable format: independent frames followed by a skippable frame containing the seek table.

Any zstd tool can decompress the whole file; the seek table allows random access to individual frames.
"""

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from xxhash import xxh64_intdigest

from tripweave.llm.kernels.arrays import lengths_to_offsets, run_start_mask

# The format's magic numbers and the flag indicating that the seek table has checksums.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_CHECKSUM_FLAG = 0x80

# Seek table layout: header (magic, size), entries (compressed size, decompressed size, checksum) and
# footer (frame count, flags, magic).
_HEADER = struct.Struct("<II")
_ENTRY = struct.Struct("<III")
_FOOTER = struct.Struct("<IBI")

_READ_BUFFER_BYTES = 4 << 20


class CorruptFileError(OSError):
    """Raised when a file's seek table is missing or does not match its content."""


def _checksum(content: bytes) -> int:
    return xxh64_intdigest(content) & 0xFFFFFFFF


class FrameWriter:
    """Appends frames to a stream."""

    def __init__(self, stream: pa.NativeFile):
        self._stream = stream
        self._compressor = zstandard.ZstdCompressor(level=1)
        self._entries = bytearray()

    def add(self, content: bytes) -> None:
        """Compress ``content`` and write it as one frame."""
        frame = self._compressor.compress(content)
        self._stream.write(frame)
        self._entries += _ENTRY.pack(len(frame), len(content), _checksum(content))

    def finish(self) -> None:
        """Write the seek table."""
        table = self._entries + _FOOTER.pack(
            len(self._entries) // _ENTRY.size, _CHECKSUM_FLAG, _SEEKABLE_MAGIC
        )
        self._stream.write(_HEADER.pack(_SKIPPABLE_MAGIC, len(table)) + table)


class FrameReader:
    """Reads selected frames from a file. ``sizes`` holds the decompressed size of each frame."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        table_end = file.size() - _FOOTER.size
        n_frames, flags, magic = (
            _FOOTER.unpack(file.read_at(_FOOTER.size, table_end))
            if table_end > 0
            else (0, 0, 0)
        )
        table_start = table_end - n_frames * _ENTRY.size
        if (flags, magic) != (
            _CHECKSUM_FLAG,
            _SEEKABLE_MAGIC,
        ) or table_start < _HEADER.size:
            raise CorruptFileError(
                "the file does not end in a seek table with checksums"
            )
        entries = np.frombuffer(
            file.read_at(table_end - table_start, table_start), "<u4"
        ).reshape(-1, 3)
        self._offsets = lengths_to_offsets(entries[:, 0])
        self.sizes = entries[:, 1]
        self._checksums = entries[:, 2]
        if self._offsets[-1] != table_start - _HEADER.size:
            raise CorruptFileError(
                "the frames in the seek table do not add up to the file"
            )

    def read(self, frame_ids: np.ndarray) -> Iterator[tuple[np.ndarray, list[bytes]]]:
        """Yield batches of frame IDs and their decompressed, checksum-verified contents.

        ``frame_ids`` must be ascending. Adjacent frames are coalesced into batches that take one read each.
        """
        decompressor = zstandard.ZstdDecompressor()
        is_batch_start = run_start_mask(
            frame_ids - np.arange(len(frame_ids)),
            self._offsets[frame_ids] // _READ_BUFFER_BYTES,
        )
        for batch in np.split(frame_ids, np.flatnonzero(is_batch_start))[1:]:
            offsets = self._offsets[batch[0] : batch[-1] + 2]
            data = self._file.read_at(offsets[-1] - offsets[0], offsets[0])
            bounds = (offsets - offsets[0]).tolist()
            try:
                contents = [
                    decompressor.decompress(data[start:end])
                    for start, end in zip(bounds, bounds[1:])
                ]
            except zstandard.ZstdError as error:
                raise CorruptFileError(
                    f"one of frames {batch[0]} to {batch[-1]} cannot be decompressed"
                ) from error
            expected = zip(self.sizes[batch].tolist(), self._checksums[batch].tolist())
            if [(len(content), _checksum(content)) for content in contents] != list(
                expected
            ):
                raise CorruptFileError(
                    f"one of frames {batch[0]} to {batch[-1]} fails its checksum"
                )
            yield batch, contents
