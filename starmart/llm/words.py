"""Words and their 64-bit hashes for whole Arrow text columns, without Python objects.

A word is a run of bytes other than ASCII white space. Hashes come from running sums over
the column's UTF-8 buffer, so the cost is a few vector operations a byte. The same sums over
word hashes give the hash of every window of consecutive words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_WHITE = b" \t\n\v\f\r"
_BASE = 0x9E3779B97F4A7C15
_SLICE_BYTES = 1 << 20

_IS_WORD = np.ones(256, bool)
_IS_WORD[list(_WHITE)] = False
_SMALL = np.zeros(256, bool)
_SMALL[ord("a") : ord("z") + 1] = True
_BYTE = np.random.default_rng(0x5EED).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def _series(ratio: int, n: int) -> np.ndarray:
    out = np.full(n, ratio, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def _tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, at least ``n`` of each."""
    global _powers, _inverses
    if len(_powers) < n:
        size = max(n, _SLICE_BYTES + 2)
        _powers, _inverses = _series(_BASE, size), _series(pow(_BASE, -1, 2**64), size)
    return _powers, _inverses


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


class Words(NamedTuple):
    """The words of consecutive texts, in order."""

    texts: int  # number of texts
    data: np.ndarray  # their UTF-8 bytes
    hashes: np.ndarray  # one uint64 a word
    begin: np.ndarray  # first byte of each word in data
    stop: np.ndarray  # one past its last byte
    ends: np.ndarray  # for each text, the number of words up to its end

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.ends, prepend=0)

    def text_of(self) -> np.ndarray:
        """For each word, the index of its text."""
        return np.repeat(np.arange(self.texts), self.counts)


def _buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and bytes of a string column; null texts are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return offsets, np.frombuffer(data, np.uint8) if data and data.size else np.zeros(0, np.uint8)


def _split(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray, marks: bytes = b"") -> Words:
    n = len(data)
    powers, inverses = _tables(n + 1)
    inside = is_word[data]
    new_text = np.zeros(n + 1, bool)
    new_text[offsets] = True
    first = inside.copy()
    first[1:] &= ~inside[:-1] | new_text[1:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:] | new_text[1:-1]
    if marks:
        at = np.flatnonzero(last & ~first)
        at = at[np.isin(data[at], list(marks)) & _SMALL[data[at - 1]]]
        first[at], last[at - 1] = True, True
    begin, stop = np.flatnonzero(first), np.flatnonzero(last) + 1
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE[data] * powers[:n], out=sums[1:])
    hashes = mix((sums[stop] - sums[begin]) * inverses[begin])
    return Words(len(offsets) - 1, data, hashes, begin, stop, np.searchsorted(begin, offsets[1:], "left"))


def slices(column: pa.Array, is_word: np.ndarray = _IS_WORD, marks: bytes = b"") -> Iterator[tuple[int, Words]]:
    """The words of ``column``, some texts at a time: (index of the first text, words).

    Texts are taken together up to about a megabyte, so working arrays stay small; a longer
    text comes alone and whole. ``is_word`` says which of the 256 byte values form words. One of
    ``marks`` that ends a word after a small ASCII letter is a word of its own.
    """
    offsets, data = _buffers(column)
    at, n = 0, len(offsets) - 1
    while at < n:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + _SLICE_BYTES, "right")) - 1)
        yield at, _split(data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at], is_word, marks)
        at = to


def distinct(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Index of one occurrence of each distinct word, and for every word its place among these.

    Words are taken as equal only if their bytes are; one that shares its hash with another word is
    listed at each occurrence.
    """
    every, length = np.arange(len(words.hashes)), words.stop - words.begin
    same_as, left = every.copy(), every
    slots = np.uint64((1 << max(1, 2 * len(every)).bit_length()) - 1)
    table = np.empty(int(slots) + 1, np.int64)
    while len(left):  # words of one slot: those equal to the last one written are done
        hashes = words.hashes[left]
        slot = hashes & slots
        table[slot] = left
        last = table[slot]
        equal = words.hashes[last] == hashes
        same_as[left[equal]] = last[equal]
        left = left[~equal]
    same_as = np.where(length[same_as] == length, same_as, every)
    place = np.repeat(words.begin - (np.cumsum(length) - length), length) + np.arange(int(length.sum()))
    differs = words.data[place] != words.data[place + np.repeat(words.begin[same_as] - words.begin, length)]
    if differs.any():
        odd = np.repeat(every, length)[differs]
        same_as[odd] = odd
    first = np.flatnonzero(same_as == every)
    rank = np.empty(len(every), np.int64)
    rank[first] = np.arange(len(first))
    return first, rank[same_as]


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Index of the first word and hash of every window of ``size`` words within one text."""
    n = len(words.hashes)
    if n < size:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    powers, inverses = _tables(n + 1)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(words.hashes * powers[:n], out=sums[1:])
    whole = np.ones(n - size + 1, bool)
    for end in np.unique(words.ends[:-1]):  # windows that start just before a text's end run over it
        whole[max(0, end - size + 1) : end] = False
    first = np.flatnonzero(whole)
    return first, mix((sums[first + size] - sums[first]) * inverses[first])


# Letters only: ASCII letters and every byte of other characters.
LETTERS = np.zeros(256, bool)
LETTERS[[*range(ord("a"), ord("z") + 1), *range(ord("A"), ord("Z") + 1), *range(128, 256)]] = True


def beginnings(words: Words, size: int) -> np.ndarray:
    """Hash of the first ``size`` bytes of every word (of the whole word, if it is shorter)."""
    out, length = np.zeros(len(words.hashes), np.uint64), words.stop - words.begin
    for i in range(size):
        byte = words.data[np.minimum(words.begin + i, words.stop - 1)].astype(np.uint64) + np.uint64(1)
        out = out * np.uint64(_BASE) + np.where(i < length, byte, 0)
    return mix(out)
