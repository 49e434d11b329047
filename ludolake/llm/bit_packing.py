"""A bit-packed file format for token ids, using the minimum bit width for the vocabulary.

A file contains blocks of ids, a table of block byte offsets, and a trailer, all little-endian.
Id ``i`` of a block starts at bit ``i * width``, so eight ids occupy ``width`` bytes. Every block
except the last has the same number of ids, so any id can be fetched with two small reads.
"""

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Trailer fields: id count, ids per block, bits per id, magic bytes.
_TRAILER_FORMAT = "<QII8s"
_TRAILER_BYTES = struct.calcsize(_TRAILER_FORMAT)
_MAGIC = b"BITPACK1"


def bits_per_id(vocabulary_size: int) -> int:
    return max((vocabulary_size - 1).bit_length(), 1)


def pack(ids: np.ndarray, width: int) -> bytes:
    if len(ids) and int(ids.max()) >> width:
        raise ValueError(f"Id {ids.max()} does not fit in {width} bits")
    groups = np.pad(ids.astype(np.uint32), (0, -len(ids) % 8)).reshape(-1, 8)
    packed = np.zeros((len(groups), width), np.uint8)
    for lane, byte_idx, shift in _iter_byte_overlaps(width):
        bits = groups[:, lane] >> shift if shift >= 0 else groups[:, lane] << -shift
        packed[:, byte_idx] |= bits.astype(np.uint8)
    return packed.tobytes()[: (len(ids) * width + 7) // 8]


def unpack(data: bytes, width: int, count: int) -> np.ndarray:
    packed = np.frombuffer(data + bytes(-len(data) % width), np.uint8).reshape(
        -1, width
    )
    groups = np.zeros((len(packed), 8), "<u4")
    for lane, byte_idx, shift in _iter_byte_overlaps(width):
        bits = packed[:, byte_idx].astype(np.uint32)
        groups[:, lane] |= bits << shift if shift >= 0 else bits >> -shift
    return groups.reshape(-1)[:count] & np.uint32(2**width - 1)


def _iter_byte_overlaps(width: int) -> Iterator[tuple[int, int, int]]:
    """Yield ``(lane, byte_idx, shift)`` for every byte spanned by each id in a group of eight.

    ``shift`` is the bit offset of the byte relative to the start of the id, and can be negative.
    """
    for lane in range(8):
        for byte_idx in range(lane * width // 8, (lane * width + width + 7) // 8):
            yield lane, byte_idx, 8 * byte_idx - lane * width


class PackedWriter:
    """Appends bit-packed ids to a stream, buffering less than one block between calls."""

    def __init__(self, sink: pa.NativeFile, width: int, block_ids: int):
        self._sink = sink
        self._width = width
        self._block_ids = block_ids
        self._waiting = np.zeros(0, np.uint32)
        self._offsets = [0]
        self.count = 0

    def append(self, ids: np.ndarray) -> None:
        self.count += len(ids)
        self._waiting = np.concatenate([self._waiting, ids])
        while len(self._waiting) >= self._block_ids:
            self._write_block()

    def finish(self) -> None:
        if len(self._waiting):
            self._write_block()
        self._sink.write(np.array(self._offsets, "<u8").tobytes())
        self._sink.write(
            struct.pack(
                _TRAILER_FORMAT, self.count, self._block_ids, self._width, _MAGIC
            )
        )

    def _write_block(self) -> None:
        block, self._waiting = np.split(self._waiting, [self._block_ids])
        self._offsets.append(
            self._offsets[-1] + self._sink.write(pack(block, self._width))
        )


class PackedReader:
    """Random-access reader for a packed file. Caches the last block read for sequential access."""

    def __init__(self, source: pa.NativeFile):
        self._source = source
        trailer_offset = source.size() - _TRAILER_BYTES
        trailer = (
            source.read_at(_TRAILER_BYTES, trailer_offset)
            if trailer_offset >= 0
            else b""
        )
        if not trailer.endswith(_MAGIC):
            raise ValueError("This is not a complete file of packed ids")
        self.count, self._block_ids, self.width, _ = struct.unpack(
            _TRAILER_FORMAT, trailer
        )
        self._table_at = trailer_offset - 8 * (-(-self.count // self._block_ids) + 1)
        self._latest = (None, None)

    def read(self, start: int, count: int) -> np.ndarray:
        if not 0 <= start <= start + count <= self.count:
            raise IndexError(
                f"{count} ids from {start} on lie outside the file's {self.count}"
            )
        chunks = [np.zeros(0, "<u4")]
        while count:
            block_idx, offset = divmod(start, self._block_ids)
            chunks.append(self._block(block_idx)[offset : offset + count])
            start = start + len(chunks[-1])
            count = count - len(chunks[-1])
        return np.concatenate(chunks)

    def _block(self, index: int) -> np.ndarray:
        if self._latest[0] != index:
            start, end = struct.unpack(
                "<QQ", self._source.read_at(16, self._table_at + 8 * index)
            )
            data = self._source.read_at(end - start, start)
            self._latest = (index, unpack(data, self.width, self._block_ids))
        return self._latest[1]
