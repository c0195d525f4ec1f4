"""A wavelet matrix over token ids: one compressed file per shard that answers questions without unpacking it all.

Plane k holds bit k of every id (highest first), after the ids were stably
sorted by the higher bits. With the number of ones before each block of a
plane at hand, one id, the count of an id in a range, and the place of its
n-th occurrence each need one or two blocks per plane.
"""

from __future__ import annotations

import json
import struct
from collections.abc import Sequence
from functools import lru_cache
from typing import BinaryIO

import numpy as np
import zstandard

MAGIC = b"WVM1"
BLOCK_BITS = 1 << 16


def write_wavelet(out: BinaryIO, ids: np.ndarray, starts: Sequence[int], docs: Sequence[int | None]) -> int:
    """Write ``ids`` with the first position and the id of each document; returns the bytes written.

    Layout: magic, length of the JSON head, head, then the compressed blocks.
    The head holds the number of ids, the documents, and for each plane its
    zeros and each block's length and the ones before it.
    """
    n, pack = len(ids), zstandard.ZstdCompressor(level=1)
    width = int(ids.max()).bit_length() if n else 0
    planes, blocks = [], []
    seq = ids.astype(np.uint16 if width <= 16 else np.uint32)
    for k in reversed(range(width)):
        bits = (seq & (1 << k)).astype(bool)
        packed = np.packbits(bits)
        step = BLOCK_BITS // 8
        parts = [pack.compress(packed[i:i + step].tobytes()) for i in range(0, len(packed), step)]
        ones = np.add.reduceat(np.bitwise_count(packed), np.arange(0, len(packed), step), dtype=np.int64)
        planes.append({"zeros": n - int(ones.sum()), "sizes": [len(p) for p in parts],
                       "ones": [0, *np.cumsum(ones)[:-1].tolist()]})
        blocks += parts
        # Taking by position is several times faster than by a mask.
        seq = seq.take(np.concatenate([np.flatnonzero(~bits), np.flatnonzero(bits)]))
    table = pack.compress(np.asarray(starts, np.int64).tobytes())
    names = pack.compress(json.dumps(list(docs)).encode())
    head = json.dumps({"n": n, "planes": planes, "starts": len(table), "docs": len(names)}).encode()
    size = 0
    for part in (MAGIC, struct.pack("<I", len(head)), head, table, names, *blocks):
        out.write(part)
        size += len(part)
    return size


class WaveletShard:
    """Reader of one file; ``source`` is a seekable binary file that stays open while it is used."""

    def __init__(self, source: BinaryIO) -> None:
        self.source = source
        source.seek(0)
        if source.read(4) != MAGIC:
            raise ValueError("not a wavelet shard")
        (length,) = struct.unpack("<I", source.read(4))
        head = json.loads(source.read(length))
        self.n, self.planes = head["n"], head["planes"]
        unpack = zstandard.ZstdDecompressor()
        self.starts = np.frombuffer(unpack.decompress(source.read(head["starts"])), np.int64)
        self.docs: list[int | None] = json.loads(unpack.decompress(source.read(head["docs"])))
        at = 8 + length + head["starts"] + head["docs"]
        for plane in self.planes:
            plane["at"] = at + np.cumsum([0, *plane["sizes"]])
            at = int(plane["at"][-1])
        self._block = lru_cache(maxsize=64)(self._read_block)

    def _read_block(self, plane: int, block: int) -> np.ndarray:
        p = self.planes[plane]
        self.source.seek(int(p["at"][block]))
        raw = zstandard.ZstdDecompressor().decompress(self.source.read(p["sizes"][block]))
        return np.unpackbits(np.frombuffer(raw, np.uint8), count=min(BLOCK_BITS, self.n - block * BLOCK_BITS))

    def _ones(self, plane: int, i: int) -> int:
        """Ones among the first ``i`` bits of a plane."""
        block, rest = divmod(i, BLOCK_BITS)
        if not rest:
            ones = self.planes[plane]["ones"]
            return ones[block] if block < len(ones) else self.n - self.planes[plane]["zeros"]
        return self.planes[plane]["ones"][block] + int(self._block(plane, block)[:rest].sum())

    def token(self, i: int) -> int:
        """The id at position ``i``."""
        if not 0 <= i < self.n:
            raise IndexError(i)
        value = 0
        for k, plane in enumerate(self.planes):
            bit = int(self._block(k, i // BLOCK_BITS)[i % BLOCK_BITS])
            ones = self._ones(k, i)
            value = 2 * value + bit
            i = plane["zeros"] + ones if bit else i - ones
        return value

    def _range(self, token: int, start: int, end: int) -> tuple[int, int]:
        """Where the occurrences of ``token`` among positions [start, end) lie after the last plane."""
        if token >> len(self.planes):
            return 0, 0
        for k, plane in enumerate(self.planes):
            a, b = self._ones(k, start), self._ones(k, end)
            if token >> (len(self.planes) - 1 - k) & 1:
                start, end = plane["zeros"] + a, plane["zeros"] + b
            else:
                start, end = start - a, end - b
        return start, end

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """How often ``token`` stands at positions [start, end)."""
        a, b = self._range(token, start, self.n if end is None else end)
        return b - a

    def find(self, token: int, nth: int = 0) -> int:
        """Position of occurrence ``nth`` of ``token`` (0 is the first); -1 when there are fewer."""
        a, b = self._range(token, 0, self.n)
        i = a + nth
        if not a <= i < b:
            return -1
        for k in reversed(range(len(self.planes))):
            plane, one = self.planes[k], token >> (len(self.planes) - 1 - k) & 1
            nth = i - plane["zeros"] if one else i
            ones = np.asarray(plane["ones"])
            before = ones if one else np.arange(len(ones)) * BLOCK_BITS - ones
            block = int(np.searchsorted(before, nth, "right")) - 1
            i = block * BLOCK_BITS + int(np.flatnonzero(self._block(k, block) == one)[nth - before[block]])
        return i

    def tokens(self) -> np.ndarray:
        """All ids, rebuilt plane by plane from the last."""
        kind = np.uint16 if len(self.planes) <= 16 else np.uint32
        seq = np.zeros(self.n, kind)
        for k in reversed(range(len(self.planes))):
            bits = np.concatenate([self._read_block(k, b) for b in range(len(self.planes[k]["sizes"]))]).view(bool)
            zeros, out = self.planes[k]["zeros"], np.empty(self.n, kind)
            out[np.flatnonzero(~bits)] = seq[:zeros]
            out[np.flatnonzero(bits)] = seq[zeros:] | kind(1 << (len(self.planes) - 1 - k))
            seq = out
        return seq.astype(np.uint32)
