"""Counts of phrases in a burst trie.

A phrase is a 64-bit key whose leading bits name its first word and whose other bits name the whole
phrase. Keys are kept in containers under a shallow trie of their leading bytes. A container that
outgrows its size bursts into 256 smaller ones, and when the trie is full, whole subtrees leave it as
sorted runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

BURST_KEYS = 1 << 16
MOST_KEYS = 1 << 21

Run = tuple[np.ndarray, np.ndarray]  # sorted keys and how often each occurs


def merge(runs: list[Run]) -> Run:
    """One run with the counts of all."""
    keys, times = (np.concatenate(part) for part in zip(*runs))
    order = np.argsort(keys, kind="stable")
    keys, times = keys[order], times[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)])
    return keys[first], np.add.reduceat(times, first) if len(first) else times


class _Node:
    """A container of runs or, once it has burst, the parent of 256 nodes by the byte at ``shift``."""

    def __init__(self, shift: int):
        self.shift, self.size, self.runs, self.children = shift, 0, [], None

    def add(self, keys: np.ndarray, times: np.ndarray) -> None:
        self.size += len(keys)
        if self.children is not None:
            self._deal(keys, times)
            return
        self.runs.append((keys, times))
        if self.size > BURST_KEYS:
            keys, times = merge(self.runs)
            self.runs, self.size = [(keys, times)], len(keys)
            if 2 * self.size > BURST_KEYS and self.shift >= 0:
                self.runs, self.children = [], {}
                self._deal(keys, times)

    def _deal(self, keys: np.ndarray, times: np.ndarray) -> None:
        digits = (keys >> np.uint64(self.shift)) & np.uint64(255)
        edges = np.flatnonzero(np.diff(digits)) + 1
        for a, b in zip([0, *edges], [*edges, len(keys)]):
            if a < b:
                digit = int(digits[a])
                if digit not in self.children:
                    self.children[digit] = _Node(self.shift - 8)
                self.children[digit].add(keys[a:b], times[a:b])

    def all_runs(self) -> Iterator[Run]:
        """Everything below this node in order of keys."""
        if self.children is None:
            yield merge(self.runs)
        else:
            for digit in sorted(self.children):
                yield from self.children[digit].all_runs()


class PhraseTrie:
    """Counts keys within bounded memory."""

    def __init__(self):
        self._root = _Node(56)
        self._root.children = {}

    def add(self, keys: np.ndarray) -> Iterator[Run]:
        """Count ``keys``; yields the subtrees that leave to make room."""
        self._root.add(*np.unique(keys, return_counts=True))
        children = self._root.children
        if sum(node.size for node in children.values()) > MOST_KEYS:
            for digit in sorted(children, key=lambda d: -children[d].size)[: 1 + len(children) // 2]:
                yield self._run(children.pop(digit))

    def rest(self) -> Iterator[Run]:
        """The subtrees still held."""
        for digit in sorted(self._root.children):
            yield self._run(self._root.children.pop(digit))

    @staticmethod
    def _run(node: _Node) -> Run:
        keys, times = zip(*node.all_runs())
        return np.concatenate(keys), np.concatenate(times)
