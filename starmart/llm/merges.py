"""Byte-pair merges of many words at once.

Words are rows of symbols. Each step merges the first pair of the lowest rank in every row, so its
cost is a few vector operations for all words together.
"""

from __future__ import annotations

import json

import numpy as np

from starmart.llm.tokens import BYTE_CHARS, packed

LONGEST = 32  # bytes of a word; a longer one is left to the tokenizer
_ROWS = 4096  # words at a time, of similar length
_SLOT_BITS = 18  # of the table of pairs, at least four times as many as pairs
_NO_PAIR = np.int32(2**31 - 1)

# Small Latin letters as UTF-8: a to z, and 0xC3 with one of these bytes (capitals among them are lowered).
_SMALL = np.zeros(256, bool)
_SMALL[ord("a") : ord("z") + 1] = True
_LATIN = np.zeros(256, bool)
_LATIN[[b for b in range(0x80, 0xC0) if b not in (0x97, 0xB7)]] = True
_LEAD = 0xC3


class Merges:
    """The merges of a byte-level BPE ``tokenizer.json`` whose words end in a suffix of the vocabulary."""

    def __init__(self, model: str):
        with open(model) as file:
            spec = json.load(file)["model"]
        vocabulary, suffix = spec["vocab"], spec.get("end_of_word_suffix") or ""
        pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in spec["merges"]]
        keys = np.array([vocabulary[a] << 32 | vocabulary[b] for a, b in pairs], np.int64)
        self._keys, self._bits = np.append(keys, -1), max(_SLOT_BITS, (4 * len(keys)).bit_length())
        self._table = np.full(1 << self._bits, len(keys), np.int32)  # ranks by slot; a taken slot's pairs go to the next
        slot, left = self._slot(keys), np.arange(len(keys))
        while len(left):
            free = left[self._table[slot[left]] == len(keys)]
            self._table[slot[free]] = free
            left = left[self._table[slot[left]] != left]
            slot[left] = (slot[left] + 1) % len(self._table)
        self._merged = np.array([vocabulary[a + b] for a, b in pairs], np.int32)
        self._inner = np.array([vocabulary[BYTE_CHARS[b]] for b in range(256)], np.int32)
        self._last = np.array([vocabulary[BYTE_CHARS[b] + suffix] for b in range(256)], np.int32)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self._bits)).astype(np.int64)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) << 32 | right
        slot, none = self._slot(keys), len(self._keys) - 1
        ranks = self._table[slot]
        left = np.flatnonzero((self._keys[ranks] != keys) & (ranks != none))
        while len(left):
            slot[left] = (slot[left] + 1) % len(self._table)
            ranks[left] = self._table[slot[left]]
            left = left[(self._keys[ranks[left]] != keys[left]) & (ranks[left] != none)]
        return np.where(ranks == none, _NO_PAIR, ranks)

    def _merge(self, symbols: np.ndarray) -> np.ndarray:
        """The rows after all merges; -1 fills them up."""
        out, rows = np.full_like(symbols, -1), np.arange(len(symbols))
        ranks = np.full(symbols.shape, _NO_PAIR)
        held = symbols[:, 1:] >= 0
        ranks[:, :-1][held] = self._rank(symbols[:, :-1][held], symbols[:, 1:][held])
        column = np.arange(symbols.shape[1] - 1)
        while len(rows):
            every = np.arange(len(rows))
            at = ranks.argmin(axis=1)
            best = ranks[every, at]
            more = best != _NO_PAIR
            if not more.all():
                out[rows[~more]] = symbols[~more]
                rows, symbols, ranks, at, best = rows[more], symbols[more], ranks[more], at[more], best[more]
                every = every[: len(rows)]
            after = column > at[:, None]
            symbols[:, :-1] = np.where(after, symbols[:, 1:], symbols[:, :-1])
            ranks[:, :-1] = np.where(after, ranks[:, 1:], ranks[:, :-1])
            symbols[:, -1], ranks[:, -1] = -1, _NO_PAIR
            symbols[every, at] = self._merged[best]
            right = np.minimum(at + 1, symbols.shape[1] - 1)
            ranks[every, at] = np.where(right > at, self._rank(symbols[every, at], symbols[every, right]), _NO_PAIR)
            inner = np.flatnonzero(at)
            ranks[inner, at[inner] - 1] = self._rank(symbols[inner, at[inner] - 1], symbols[inner, at[inner]])
        return out

    def __call__(self, words: list[bytes], marks: bytes = b"") -> list[bytes | None]:
        """The ids of each word of small Latin letters, with one of ``marks`` at its end or without;
        None for other words."""
        out: list[bytes | None] = [None] * len(words)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        order = np.argsort(sizes, kind="stable")
        order = order[(sizes[order] > 0) & (sizes[order] <= LONGEST)]
        tail = {mark: packed([int(self._last[mark])]) for mark in marks} | {0: b""}
        for at in range(0, len(order), _ROWS):
            rows = order[at : at + _ROWS]
            simple, ids, end = self._rows(b"".join([words[i] for i in rows.tolist()]), sizes[rows], marks)
            used = ids >= 0
            data, ends = ids[used].astype("<u4").tobytes(), (4 * np.cumsum(used.sum(axis=1))).tolist()
            for i, a, b, mark in zip(rows[simple].tolist(), [0, *ends], ends, end.tolist()):
                out[i] = data[a:b] + tail[mark]
        return out

    def _rows(self, data: bytes, size: np.ndarray, marks: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Which of the words in ``data`` are simple, and for each of these its ids and its mark, or 0."""
        every, column = np.arange(len(size)), np.arange(int(size.max()))
        letters = np.zeros((len(size), len(column)), np.uint8)
        letters[column < size[:, None]] = np.frombuffer(data, np.uint8)
        end = letters[every, size - 1]
        end[~np.isin(end, list(marks)) | (size == 1)] = 0
        size = size - (end > 0)
        inside, follows = column < size[:, None], np.zeros(letters.shape, bool)
        follows[:, 1:] = letters[:, :-1] == _LEAD
        simple = (~inside | _SMALL[letters] | (letters == _LEAD) | follows & _LATIN[letters]).all(axis=1)
        letters[follows & (letters < 0x9F)] |= 0x20
        symbols = np.where(inside, self._inner[letters], -1)
        symbols[every, size - 1] = self._last[letters[every, size - 1]]
        return simple, self._merge(symbols[simple]), end[simple]
