"""Rising integers in little more than two bits each besides their low bytes, searched in place.

Values are cut into a low part of whole bytes and a high part. High parts are written in unary: a one
for each value, a zero at the end of each high part. The values of one high part are found by looking for
two zeros.
"""

from __future__ import annotations

import mmap

import numpy as np

_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")
_ZEROS = (8 - _BITS.sum(axis=1)).astype(np.int64)
_PLACE = np.zeros((256, 8), np.int64)  # where the k-th zero of a byte is
for _byte in range(256):
    _PLACE[_byte, : _ZEROS[_byte]] = np.flatnonzero(_BITS[_byte] == 0)


def mapped(array: np.ndarray) -> np.ndarray:
    """A copy of ``array`` in memory-mapped pages of its own, given back as soon as it isn't used."""
    if not array.nbytes:
        return array
    copy = np.frombuffer(mmap.mmap(-1, array.nbytes), array.dtype)
    copy[:] = array
    return copy


class RisingIntegers:
    """A strictly rising sequence of integers from 0 on."""

    def __init__(self, values: np.ndarray):
        self._count = len(values)
        top = int(values[-1]) + 1 if len(values) else 1
        self._width = next(w for w in (1, 2, 4) if top >> 8 * w <= 4 * len(values) + 1 or w == 4)
        shift = 8 * self._width
        high = values >> shift
        self._buckets = (top >> shift) + 1
        unary = np.zeros(self._count + self._buckets, np.uint8)
        unary[high + np.arange(self._count)] = 1
        self._high = mapped(np.packbits(unary, bitorder="little"))
        self._low = mapped((values & ((1 << shift) - 1)).astype(f"<u{self._width}"))
        self._before = mapped((np.cumsum(_ZEROS[self._high]) - _ZEROS[self._high]).astype(np.uint32))  # zeros before each byte

    def _start(self, bucket: np.ndarray) -> np.ndarray:
        """How many values lie below each high part: the ones before the zero that ends the one before."""
        rank = np.maximum(bucket - 1, 0)  # of that zero
        byte = np.searchsorted(self._before, rank.astype(np.uint32), "right") - 1
        place = 8 * byte + _PLACE[self._high[byte], rank - self._before[byte]]
        return np.where(bucket > 0, place - rank, 0)

    def find(self, values: np.ndarray) -> np.ndarray:
        """The index of each value, or -1 if it isn't there."""
        found = np.full(len(values), -1)
        high = values >> 8 * self._width
        asked = np.flatnonzero(high < self._buckets)
        low = (values[asked] & ((1 << 8 * self._width) - 1)).astype(self._low.dtype)
        at, stop = self._start(high[asked]), self._start(high[asked] + 1)
        while len(asked):  # halve each stretch of equal high parts
            open_ = at < stop
            asked, low, at, stop = asked[open_], low[open_], at[open_], stop[open_]
            middle = (at + stop) >> 1
            seen = self._low[middle]
            found[asked[seen == low]] = middle[seen == low]
            at, stop = np.where(seen < low, middle + 1, at), np.where(seen < low, stop, middle)
        return found
