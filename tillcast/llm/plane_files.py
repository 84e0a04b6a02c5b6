"""Binary token id file format: chunks are transposed into byte or bit planes, each compressed with zstandard.

The high bits of token ids are far more predictable than the low bits. Storing each byte or bit position in a
separate plane lets the compressor model them independently. All numbers are little-endian.

    chunk 0: plane 0, plane 1, ...      one zstandard frame per plane, least significant bits first
    chunk 1: ...                        every chunk but the last holds ``chunk_ids`` ids
    chunk index                         uint64 offset of every frame, then the end offset of the last frame
    trailer                             uint64 ids, uint32 chunk_ids, uint8 id_bytes, uint8 plane_bits, "TPL1"
"""

import struct
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard

_TRAILER = struct.Struct("<QIBB4s")
_MAGIC = b"TPL1"


@dataclass(frozen=True)
class PlaneLayout:
    """Chunk layout of a token file: ids per chunk, bytes per id and bits per plane (1 or 8)."""

    chunk_ids: int
    id_bytes: int
    plane_bits: int

    def __post_init__(self):
        if (
            self.chunk_ids < 1
            or self.id_bytes not in (1, 2, 3, 4)
            or self.plane_bits not in (1, 8)
        ):
            raise ValueError(
                f"a chunk needs ids of 1 to 4 bytes, in planes of 1 or 8 bits, unlike {self}"
            )

    @property
    def planes(self) -> int:
        """The number of planes in a chunk."""
        return 8 * self.id_bytes // self.plane_bits

    def to_planes(self, ids: np.ndarray) -> np.ndarray:
        """Transpose ids into a byte matrix with one row per plane."""
        byte_planes = ids.astype("<u4").view(np.uint8).reshape(-1, 4).T
        if byte_planes[self.id_bytes :].any():
            raise ValueError(f"an id does not fit into {self.id_bytes} bytes")
        byte_planes = np.ascontiguousarray(byte_planes[: self.id_bytes])
        if self.plane_bits == 8:
            return byte_planes
        return np.packbits(
            np.unpackbits(byte_planes, axis=0, bitorder="little"),
            axis=1,
            bitorder="little",
        )

    def to_ids(self, planes: np.ndarray, count: int) -> np.ndarray:
        """Reconstruct ``count`` ids from their planes. This is the inverse of ``to_planes``."""
        if self.plane_bits == 1:
            bits = np.unpackbits(planes, axis=1, count=count, bitorder="little")
            planes = np.packbits(bits, axis=0, bitorder="little")
        ids = np.zeros(count, "<u4")
        for byte_idx, plane in enumerate(planes):
            ids |= plane.astype(np.uint32) << (8 * byte_idx)
        return ids


class PlaneWriter:
    """Writes token ids to a stream, buffering less than one chunk between calls."""

    def __init__(self, stream: pa.NativeFile, layout: PlaneLayout, level: int = 3):
        self.count = 0
        self._stream, self._layout = stream, layout
        self._compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self._waiting = np.empty(0, np.uint32)
        self._offsets = [0]

    def append(self, ids: np.ndarray) -> None:
        """Buffer the ids and flush any complete chunks."""
        self.count += len(ids)
        self._waiting = np.concatenate([self._waiting, ids])
        while len(self._waiting) >= self._layout.chunk_ids:
            self._write_chunk()

    def finish(self) -> None:
        """Flush the remaining ids, then write the chunk index and the trailer."""
        if len(self._waiting):
            self._write_chunk()
        layout = self._layout
        self._stream.write(np.array(self._offsets, "<u8").tobytes())
        self._stream.write(
            _TRAILER.pack(
                self.count, layout.chunk_ids, layout.id_bytes, layout.plane_bits, _MAGIC
            )
        )

    def _write_chunk(self) -> None:
        chunk, self._waiting = np.split(self._waiting, [self._layout.chunk_ids])
        for plane in self._layout.to_planes(chunk):
            self._offsets.append(
                self._offsets[-1]
                + self._stream.write(self._compressor.compress(plane.tobytes()))
            )


class PlaneReader:
    """Random-access token file reader that decompresses only the chunks covering the requested range."""

    def __init__(self, file: pa.NativeFile):
        index_end = file.size() - _TRAILER.size
        if index_end < 0 or not (
            trailer := file.read_at(_TRAILER.size, index_end)
        ).endswith(_MAGIC):
            raise ValueError("this is not a complete token file")
        self.count, *layout_fields, _ = _TRAILER.unpack(trailer)
        self.layout = PlaneLayout(*layout_fields)
        index_bytes = 8 * (
            -(-self.count // self.layout.chunk_ids) * self.layout.planes + 1
        )
        self._offsets = np.frombuffer(
            file.read_at(index_bytes, index_end - index_bytes), "<u8"
        ).tolist()
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        self._last_number = -1
        self._last_chunk = np.empty(0, "<u4")

    def read(self, start: int, count: int) -> np.ndarray:
        """Read ``count`` ids starting at position ``start``."""
        if start < 0 or count < 1 or start + count > self.count:
            raise IndexError(
                f"the file has {self.count} ids, not {count} from {start} on"
            )
        size = self.layout.chunk_ids
        indices = range(start // size, (start + count - 1) // size + 1)
        return np.concatenate(
            [
                self._chunk(i)[max(start - i * size, 0) : start + count - i * size]
                for i in indices
            ]
        )

    def _chunk(self, chunk_idx: int) -> np.ndarray:
        if chunk_idx != self._last_number:
            layout = self.layout
            offsets = self._offsets[
                chunk_idx * layout.planes : (chunk_idx + 1) * layout.planes + 1
            ]
            compressed = self._file.read_at(offsets[-1] - offsets[0], offsets[0])
            frames = (
                compressed[start - offsets[0] : end - offsets[0]]
                for start, end in pairwise(offsets)
            )
            planes = np.stack(
                [
                    np.frombuffer(self._decompressor.decompress(frame), np.uint8)
                    for frame in frames
                ]
            )
            count = min(layout.chunk_ids, self.count - chunk_idx * layout.chunk_ids)
            self._last_number, self._last_chunk = chunk_idx, layout.to_ids(
                planes, count
            )
        return self._last_chunk
