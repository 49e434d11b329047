"""Read and write the Zstandard seekable format: independent frames followed by a seek table.

The table is stored in a skippable frame, so any Zstandard reader can decompress the whole file.
"""

import struct

import numpy as np
import pyarrow as pa
import zstandard

from ludolake.llm.words import sizes_to_offsets

# Magic numbers of the skippable frame and the seek table, and the flag for entries with checksums.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_CHECKSUM_FLAG = 0x80
# Footer fields: frame count, flags and the seek table's magic number.
_FOOTER_FORMAT = "<IBI"
_FOOTER_BYTES = struct.calcsize(_FOOTER_FORMAT)


class SeekableWriter:
    """Groups records into frames of about ``frame_bytes``. No record spans two frames."""

    def __init__(self, sink: pa.NativeFile, frame_bytes: int, level: int):
        self._sink, self._frame_bytes = sink, frame_bytes
        self._compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self._frame = bytearray()
        self._entries: list[bytes] = []

    def append(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and its offset in the decompressed frame."""
        if len(self._frame) + len(record) > self._frame_bytes:
            self._end_frame()
        self._frame += record
        return len(self._entries), len(self._frame) - len(record)

    def finish(self) -> None:
        self._end_frame()
        footer = struct.pack(_FOOTER_FORMAT, len(self._entries), 0, _SEEKABLE_MAGIC)
        seek_table = b"".join([*self._entries, footer])
        self._sink.write(
            struct.pack("<II", _SKIPPABLE_MAGIC, len(seek_table)) + seek_table
        )

    def _end_frame(self) -> None:
        if self._frame:
            compressed_size = self._sink.write(self._compressor.compress(self._frame))
            self._entries.append(struct.pack("<II", compressed_size, len(self._frame)))
            self._frame.clear()


class SeekableReader:
    """Provides random access by frame, caching the last frame read for sequential access."""

    def __init__(self, source: pa.NativeFile):
        self._source = source
        footer_offset = source.size() - _FOOTER_BYTES
        footer = (
            source.read_at(_FOOTER_BYTES, footer_offset)
            if footer_offset >= 0
            else bytes(_FOOTER_BYTES)
        )
        self.frames, flags, magic = struct.unpack(_FOOTER_FORMAT, footer)
        if magic != _SEEKABLE_MAGIC:
            raise ValueError("This file does not end in a Zstandard seek table")
        n_fields = 3 if flags & _CHECKSUM_FLAG else 2
        seek_table = source.read_at(
            4 * n_fields * self.frames, footer_offset - 4 * n_fields * self.frames
        )
        self._offsets = sizes_to_offsets(np.frombuffer(seek_table, "<u4")[::n_fields])
        self._decompressor = zstandard.ZstdDecompressor()
        self._latest = (None, b"")

    def read(self, frame: int, offset: int, length: int) -> bytes:
        if self._latest[0] != frame:
            start, end = self._offsets[frame : frame + 2]
            compressed = self._source.read_at(end - start, start)
            self._latest = (frame, self._decompressor.decompress(compressed))
        return self._latest[1][offset : offset + length]
