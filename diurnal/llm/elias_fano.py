"""Elias-Fano coding of rising integers, with selection of any of them.

Of n integers up to u, the lower log2(u / n) bits stand packed; the upper bits
are a bit vector in which the i-th one stands at ``upper + i``. That takes about
2 + log2(u / n) bits each. The ones before every 512 bits of the vector are
counted, so that the i-th integer is found by looking at one such block.
"""

from __future__ import annotations

import json

import numpy as np

BLOCK_BYTES = 64


class EliasFano:
    """A rising (not necessarily strictly) sequence of integers from 0."""

    def __init__(self, count: int, width: int, low: np.ndarray, high: np.ndarray, ones: np.ndarray):
        self.count, self.width, self.low, self.high, self.ones = count, width, low, high, ones

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.uint64)
        count = len(values)
        if count and np.any(values[1:] < values[:-1]):
            raise ValueError("values must rise")
        width = max(0, (int(values[-1]) // count).bit_length() - 1) if count else 0
        shifts = np.arange(width, dtype=np.uint64)
        low = np.packbits((values[:, None] >> shifts & np.uint64(1)).astype(np.uint8).ravel(), bitorder="little")
        at = (values >> np.uint64(width)).astype(np.int64) + np.arange(count)
        size = (int(at[-1]) // 8 // BLOCK_BYTES + 1) * BLOCK_BYTES if count else 0
        high = np.zeros(size, np.uint8)
        np.bitwise_or.at(high, at >> 3, (1 << (at & 7)).astype(np.uint8))
        ones = np.bitwise_count(high).reshape(-1, BLOCK_BYTES).sum(axis=1, dtype=np.int64)
        return cls(count, width, low, high, (np.cumsum(ones) - ones).astype("<u4"))

    def select(self, i: int) -> int:
        """The i-th integer, counted from 0."""
        if not 0 <= i < self.count:
            raise IndexError(i)
        return int(self.select_range(i, i + 1)[0])

    def select_range(self, first: int, last: int) -> np.ndarray:
        """The integers from the one at ``first`` up to that before ``last``;
        only the blocks that hold them are unpacked."""
        first, last = max(0, first), min(last, self.count)
        if first >= last:
            return np.empty(0, np.uint64)
        block, end = int(np.searchsorted(self.ones, first, "right")) - 1, int(np.searchsorted(self.ones, last - 1, "right"))
        bits = np.flatnonzero(np.unpackbits(self.high[block * BLOCK_BYTES : end * BLOCK_BYTES], bitorder="little"))
        before = int(self.ones[block])
        upper = bits[first - before : last - before] + block * BLOCK_BYTES * 8 - np.arange(first, last)
        start, stop = first * self.width, last * self.width
        packed = np.unpackbits(self.low[start // 8 : stop // 8 + 1], bitorder="little")[start % 8 :]
        low = packed[: stop - start].reshape(last - first, self.width)
        weights = np.uint64(1) << np.arange(self.width, dtype=np.uint64)
        return (upper.astype(np.uint64) << np.uint64(self.width)) + low.astype(np.uint64) @ weights

    def values(self) -> np.ndarray:
        """All integers."""
        return self.select_range(0, self.count)

    def to_bytes(self) -> bytes:
        parts = [self.low.tobytes(), self.high.tobytes(), self.ones.tobytes()]
        head = json.dumps([self.count, self.width, *map(len, parts)]).encode()
        return len(head).to_bytes(4, "little") + head + b"".join(parts)

    @classmethod
    def from_bytes(cls, data: bytes) -> EliasFano:
        start = 4 + int.from_bytes(data[:4], "little")
        count, width, low, high, ones = json.loads(data[4:start])
        cut = [start, start + low, start + low + high, start + low + high + ones]
        low, high, ones = (np.frombuffer(data[a:b], kind) for a, b, kind in zip(cut[:-1], cut[1:], ("u1", "u1", "<u4"), strict=True))
        return cls(count, width, low, high, ones)
