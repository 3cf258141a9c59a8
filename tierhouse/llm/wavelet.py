"""A wavelet matrix: a sequence of integers as one bit-plane per binary digit.

The top plane holds each value's highest bit in sequence order. Below it, values
with a 0 there come first, those with a 1 after them, both in their old order, and
so on down (Claude, Navarro and Ordonez, "The wavelet matrix", 2015). A rank on
each plane then answers access, counting and lookup without unpacking the rest.
Only the planes are stored; the running counts that rank needs are rebuilt on load.
All methods take and return arrays.
"""

from __future__ import annotations

import numpy as np


class WaveletMatrix:
    def __init__(self, planes: np.ndarray, size: int):
        """``planes``: one row of 64-bit words per digit, highest digit first."""
        self.planes, self.size = planes, size
        counts = np.bitwise_count(planes).astype(np.int64)
        self.before = np.zeros((len(planes), planes.shape[1] + 1), np.int64)
        np.cumsum(counts, axis=1, out=self.before[:, 1:])
        self.zeros = size - self.before[:, -1]

    @classmethod
    def build(cls, values: np.ndarray) -> WaveletMatrix:
        width = max(1, int(values.max()).bit_length()) if len(values) else 1
        planes = np.zeros((width, len(values) // 64 + 1), np.uint64)
        values = values.astype(np.min_scalar_type((1 << width) - 1))  # narrow values move faster
        for row, digit in enumerate(range(width - 1, -1, -1)):
            ones = (values >> values.dtype.type(digit)) & values.dtype.type(1) != 0
            packed = np.packbits(ones, bitorder="little")
            planes[row].view(np.uint8)[:len(packed)] = packed
            values = np.concatenate([values[np.flatnonzero(~ones)], values[np.flatnonzero(ones)]])
        return cls(planes, len(values))

    def to_bytes(self) -> bytes:
        return self.planes.astype("<u8").tobytes()

    @classmethod
    def from_bytes(cls, data: bytes, size: int) -> WaveletMatrix:
        words = np.frombuffer(data, "<u8")
        return cls(words.reshape(-1, size // 64 + 1), size)

    def _ones(self, row: int, at: np.ndarray) -> np.ndarray:
        """Set bits of a plane before position ``at``."""
        word = at >> 6
        below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[row][word] + np.bitwise_count(self.planes[row][word] & below)

    def _bit(self, row: int, at: np.ndarray) -> np.ndarray:
        return (self.planes[row][at >> 6] >> (at & 63).astype(np.uint64)) & np.uint64(1) != 0

    def access(self, at: np.ndarray) -> np.ndarray:
        """The values at the given positions."""
        return self.access_rank(at)[0]

    def access_rank(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The values at the given positions, and how often each occurs before its position."""
        value, low = np.zeros(len(at), np.int64), np.zeros(len(at), np.int64)
        for row in range(len(self.planes)):
            bit, ones, low_ones = self._bit(row, at), self._ones(row, at), self._ones(row, low)
            at = np.where(bit, self.zeros[row] + ones, at - ones)
            low = np.where(bit, self.zeros[row] + low_ones, low - low_ones)
            value = value << 1 | bit
        return value, at - low

    def rank(self, value: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often ``value`` occurs before position ``at``."""
        low = np.zeros(len(at), np.int64)
        width = len(self.planes)
        for row in range(width):
            bit = (value >> (width - 1 - row)) & 1 != 0
            ones, low_ones = self._ones(row, at), self._ones(row, low)
            at = np.where(bit, self.zeros[row] + ones, at - ones)
            low = np.where(bit, self.zeros[row] + low_ones, low - low_ones)
        return np.where(value >> width == 0, at - low, 0)

    def select(self, value: int) -> np.ndarray:
        """Every position of ``value``, ascending."""
        width = len(self.planes)
        if value >> width:
            return np.zeros(0, np.int64)
        low, high = np.zeros(1, np.int64), np.full(1, self.size)
        for row in range(width):
            one = value >> (width - 1 - row) & 1
            low, high = (self.zeros[row] + self._ones(row, x) if one else x - self._ones(row, x) for x in (low, high))
        at = np.arange(low[0], high[0])
        for row in range(width - 1, -1, -1):
            ones = self._unpacked(row)
            at = np.flatnonzero(ones)[at - self.zeros[row]] if value >> (width - 1 - row) & 1 else np.flatnonzero(~ones)[at]
        return at

    def _unpacked(self, row: int) -> np.ndarray:
        return np.unpackbits(self.planes[row].view(np.uint8), count=self.size, bitorder="little").view(bool)

    def values(self) -> np.ndarray:
        """The whole sequence, rebuilt from the lowest plane upwards."""
        out = np.zeros(self.size, np.min_scalar_type((1 << len(self.planes)) - 1))
        for digit, row in enumerate(range(len(self.planes) - 1, -1, -1)):
            ones, above, zeros = self._unpacked(row), np.empty_like(out), self.zeros[row]
            out[zeros:] |= out.dtype.type(1 << digit)
            above[np.flatnonzero(~ones)] = out[:zeros]
            above[np.flatnonzero(ones)] = out[zeros:]
            out = above
        return out.astype(np.uint32)
