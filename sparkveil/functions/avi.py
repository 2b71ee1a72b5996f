"""Uncompressed AVI files, written front to back.

The number of frames and their size are known before the first byte, so every length and index
position is worked out up front and no part of the file is written twice.  Files over one gigabyte
continue in further RIFF parts, each with its own 64-bit index.
"""

from __future__ import annotations

import struct

import numpy as np

PART_BYTES = 1_000_000_000
CHUNK_HEADER = 8
#: Bytes from which :meth:`AviLayout.read` knows a file's layout.
HEAD_BYTES = 256


def _chunk(kind: bytes, body: bytes) -> bytes:
    return kind + struct.pack("<I", len(body)) + body


def _list(kind: bytes, body: bytes) -> bytes:
    return _chunk(b"LIST", kind + body)


class AviLayout:
    """The bytes of one video: :meth:`start`, :meth:`frame` for each frame in order, :meth:`end`."""

    def __init__(self, width: int, height: int, frames: int, fps: int, part_bytes: int = PART_BYTES):
        self.width, self.height, self.frames, self.fps = width, height, frames, fps
        self.row = (width * 3 + 3) & ~3
        self.size = self.row * height
        self.per_part = max(1, part_bytes // (self.size + CHUNK_HEADER))
        self.parts = [min(self.per_part, frames - i) for i in range(0, frames, self.per_part)]
        self.done = 0
        header = len(self._header([0] * len(self.parts)))
        self.movi, position = [], 0  # where each part's frames begin in the file
        for i, count in enumerate(self.parts):
            position += 12 + (header if i == 0 else 0) + 12
            self.movi.append(position)
            position += self._movi_bytes(count)
        self.header = self._header([m + n * (self.size + CHUNK_HEADER) for m, n in zip(self.movi, self.parts)])

    def _index_bytes(self, count: int) -> int:
        return 32 + 8 * count

    def _movi_bytes(self, count: int) -> int:
        return count * (self.size + CHUNK_HEADER) + self._index_bytes(count)

    def _header(self, index_positions: list[int]) -> bytes:
        first = self.parts[0]
        avih = struct.pack("<14I", 1_000_000 // self.fps, self.size * self.fps, 0, 0, first, 0, 1, self.size,
                           self.width, self.height, 0, 0, 0, 0)
        strh = b"vidsDIB " + struct.pack("<IHHIIIIIIII4h", 0, 0, 0, 0, 1, self.fps, 0, self.frames, self.size,
                                         0xFFFFFFFF, 0, 0, 0, self.width, self.height)
        strf = struct.pack("<IiiHHIIiiII", 40, self.width, self.height, 1, 24, 0, self.size, 0, 0, 0, 0)
        indx = struct.pack("<HBBI4s3I", 4, 0, 0, len(self.parts), b"00db", 0, 0, 0) + b"".join(
            struct.pack("<QII", at, self._index_bytes(n), n) for at, n in zip(index_positions, self.parts)
        )
        strl = _list(b"strl", _chunk(b"strh", strh) + _chunk(b"strf", strf) + _chunk(b"indx", indx))
        odml = _list(b"odml", _chunk(b"dmlh", struct.pack("<I", self.frames)))
        return _list(b"hdrl", _chunk(b"avih", avih) + strl + odml)

    def _part_start(self, part: int) -> bytes:
        header = self.header if part == 0 else b""
        movi = 4 + self._movi_bytes(self.parts[part])
        riff = struct.pack("<4sI4s", b"RIFF", 4 + len(header) + 8 + movi, b"AVI " if part == 0 else b"AVIX")
        return riff + header + struct.pack("<4sI4s", b"LIST", movi, b"movi")

    def _part_index(self, part: int) -> bytes:
        count, step = self.parts[part], self.size + CHUNK_HEADER
        entries = np.empty((count, 2), dtype="<u4")
        entries[:, 0] = np.arange(count, dtype=np.int64) * step + CHUNK_HEADER
        entries[:, 1] = self.size
        return _chunk(b"ix00", struct.pack("<HBBI4sQI", 2, 0, 1, count, b"00db", self.movi[part], 0) + entries.tobytes())

    def start(self) -> bytes:
        return self._part_start(0)

    def frame(self, bgr: np.ndarray) -> list[bytes]:
        """The next frame's bytes; rows are stored from the bottom up, padded to four bytes."""
        if bgr.shape != (self.height, self.width, 3) or self.done == self.frames:
            raise ValueError(f"frame {self.done} does not fit a video of {self.frames} frames, {self.width} x {self.height}")
        out = []
        if self.done and self.done % self.per_part == 0:
            part = self.done // self.per_part
            out += [self._part_index(part - 1), self._part_start(part)]
        rows = np.zeros((self.height, self.row), dtype=np.uint8)
        rows[:, : self.width * 3] = bgr[::-1].reshape(self.height, -1)
        self.done += 1
        return out + [_chunk(b"00db", rows.tobytes())]

    def end(self) -> bytes:
        if self.done != self.frames:
            raise ValueError(f"{self.done} of {self.frames} frames were written")
        return self._part_index(len(self.parts) - 1)

    def frame_at(self, frame: int) -> int:
        """Where a frame's pixels begin in the file."""
        part, place = divmod(frame, self.per_part)
        return self.movi[part] + place * (self.size + CHUNK_HEADER) + CHUNK_HEADER

    def pixels(self, stored: bytes) -> np.ndarray:
        """BGR pixels of a stored frame."""
        return np.frombuffer(stored, dtype=np.uint8).reshape(self.height, self.row)[::-1, : self.width * 3].reshape(self.height, self.width, 3)

    @classmethod
    def read(cls, start: bytes) -> AviLayout:
        """The layout of a file that this class wrote, from its first ``HEAD_BYTES`` bytes."""
        width, height = struct.unpack_from("<2I", start, 64)
        scale, rate, _, frames = struct.unpack_from("<4I", start, 128)
        if start[:4] != b"RIFF" or start[100:104] != b"strh" or not scale:
            raise ValueError("not a video that this library wrote")
        return cls(width, height, frames, rate // scale)
