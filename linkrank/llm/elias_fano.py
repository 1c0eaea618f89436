"""Rising integer sequences in near-minimal space, with direct access.

Each value is cut in two: its low bits stand packed side by side, its high part
is a set bit at ``high + index`` of one bit row.  Finding the i-th set bit gives
value i back, so no plain table of 64-bit numbers is kept.
"""

from __future__ import annotations

import numpy as np

#: Words of the high row between two entries of its count directory.
STEP = 8


def _pack(values: np.ndarray, width: int) -> np.ndarray:
    """``width`` bits of each value side by side, with a word to spare for unaligned reads."""
    out = []
    for i in range(0, len(values) if width else 0, 1 << 18):  # a multiple of 64, so parts end on whole words
        part = values[i : i + (1 << 18), None] >> np.arange(width, dtype=np.uint64)
        out.append(np.packbits((part & np.uint64(1)).astype(np.uint8), bitorder="little").tobytes())
    joined = b"".join(out)
    return np.frombuffer(joined + bytes(16 - len(joined) % 8), "<u8")


class EliasFano:
    """An unfalling sequence of unsigned integers."""

    def __init__(self, n: int, width: int, low: np.ndarray, high: np.ndarray, counts: np.ndarray):
        self.n, self.width, self.low, self.high, self.counts = n, width, low, high, counts

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.uint64)
        n, top = len(values), int(values[-1]) if len(values) else 0
        width = max(0, (top // max(n, 1)).bit_length() - 1)
        places = (values >> np.uint64(width)) + np.arange(n, dtype=np.uint64)
        words = int(places[-1] >> np.uint64(6)) + 1 if n else 1
        high = np.zeros(words, "<u8")
        if n:
            word = (places >> np.uint64(6)).astype(np.int64)
            first = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            high[word[first]] = np.bitwise_or.reduceat(np.uint64(1) << (places & np.uint64(63)), first)
        ones = np.bitwise_count(high).astype(np.int64)
        counts = np.r_[0, np.cumsum(np.add.reduceat(ones, np.arange(0, words, STEP)))].astype("<u4")
        return cls(n, width, _pack(values & np.uint64((1 << width) - 1), width), high, counts)

    def parts(self) -> list[np.ndarray]:
        """The arrays to store; ``EliasFano(n, width, *parts)`` reads them back."""
        return [self.low, self.high, self.counts]

    def _place(self, index: np.ndarray, bit: int = 1) -> np.ndarray:
        """Place of the ``bit`` number ``index`` in the high row."""
        counts, flip = self.counts, np.uint64(0)
        if not bit:
            counts, flip = np.arange(len(counts), dtype=np.int64) * 64 * STEP - counts, ~flip
        block = np.searchsorted(counts, index, "right") - 1
        word = block * STEP
        left = (index - counts[block]).astype(np.int64)
        bits = self.high[word] ^ flip
        ones = np.bitwise_count(bits)
        todo = np.flatnonzero(left >= ones)
        while len(todo):
            left[todo] -= ones[todo]
            word[todo] += 1
            bits[todo] = self.high[word[todo]] ^ flip
            ones[todo] = np.bitwise_count(bits[todo])
            todo = todo[left[todo] >= ones[todo]]
        place = word.astype(np.uint64) << np.uint64(6)
        left = left.astype(np.uint8)
        for half in (32, 16, 8, 4, 2, 1):
            below = np.bitwise_count(bits & np.uint64((1 << half) - 1))
            over = left >= below
            left -= below * over
            move = over.astype(np.uint64) * np.uint64(half)
            bits >>= move
            place += move
        return place

    def _low(self, index: np.ndarray) -> np.ndarray:
        if not self.width:
            return np.zeros(len(index), np.uint64)
        bit = index * self.width
        word, shift = bit >> 6, (bit & 63).astype(np.uint64)
        low = self.low[word] >> shift
        low |= (self.low[word + 1] << (np.uint64(63) - shift)) << np.uint64(1)
        return low & np.uint64((1 << self.width) - 1)

    def __getitem__(self, index: np.ndarray) -> np.ndarray:
        """The values at ``index``, an array of positions."""
        index = np.asarray(index, np.int64)
        return ((self._place(index) - index.astype(np.uint64)) << np.uint64(self.width)) | self._low(index)

    def find(self, values: np.ndarray) -> np.ndarray:
        """The first position of each value, or -1.

        Values with the same high part stand between two zeros of the high row;
        only those few are compared.
        """
        found = np.full(len(values), -1)
        if not self.n:
            return found
        ask = np.flatnonzero(values <= self[np.array([self.n - 1])])
        high, low = (values[ask] >> np.uint64(self.width)).astype(np.int64), values[ask] & np.uint64((1 << self.width) - 1)
        at = np.where(high > 0, self._place(np.maximum(high - 1, 0), 0).astype(np.int64) + 1 - high, 0)
        last = high == int(self[np.array([self.n - 1])][0]) >> self.width
        end = np.where(last, self.n, self._place(np.where(last, 0, high), 0).astype(np.int64) - high) if self._zeros() else np.full(len(at), self.n)
        while len(ask):
            inside = at < end
            ask, at, end, low = ask[inside], at[inside], end[inside], low[inside]
            here = self._low(at)
            found[ask[here == low]] = at[here == low]
            more = here < low
            ask, at, end, low = ask[more], at[more] + 1, end[more], low[more]
        return found

    def _zeros(self) -> bool:
        """Whether the high row has a zero at all."""
        return bool(len(self.high) * 64 > self.n)
