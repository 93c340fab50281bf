"""A minimal acyclic transducer from words to token ids, kept in one flat file.

Words that end alike share their last states, so a lexicon takes a few bytes a word. Each edge
carries a number; their sum along a word is its place in the list of id sequences. The file
is memory-mapped, so all processes of a machine share one copy, and many words are looked up
together, a letter at a time.
"""

from __future__ import annotations

from array import array

import numpy as np


def compile_lexicon(words: dict[bytes, list[int]], path: str) -> None:
    """Write the lexicon of ``words`` (each not empty) and their token ids to ``path``."""
    # A finished state is a tuple: whether a word ends there, then for each letter that follows the
    # letter's state and, in the last 8 bits, the letter. States with equal futures are one.
    register: dict[tuple[int, ...], int] = {}

    def close(depth: int) -> None:
        while len(open_states) > depth + 1:
            done = tuple(open_states.pop())
            open_states[-1].append(register.setdefault(done, len(register)) << 8 | letters.pop())

    open_states, letters, last = [[0]], [], b""
    ordered = sorted(words)
    for word in ordered:
        shared = next((i for i, (a, b) in enumerate(zip(word, last)) if a != b), min(len(word), len(last)))
        close(shared)
        for letter in word[shared:]:
            letters.append(letter)
            open_states.append([0])
        open_states[-1][0] = 1
        last = word
    close(0)
    root = register.setdefault(tuple(open_states[0]), len(register))

    accepted = np.zeros(len(register), np.int64)  # words that end at or after each state
    keys, targets, numbers = array("q"), array("q"), array("q")
    for state, (final, *edges) in enumerate(register):  # targets come before the states that use them
        before = final
        for edge in edges:
            keys.append(state << 8 | edge & 255)
            targets.append(edge >> 8)
            numbers.append(before)
            before += int(accepted[edge >> 8])
        accepted[state] = before
    finals = np.fromiter((state[0] for state in register), np.int64, len(register))
    ids = [words[word] for word in ordered]
    parts = [np.array(keys, np.int64), np.array(targets, np.int64), np.array(numbers, np.int64),
             finals,
             np.cumsum([0, *map(len, ids)]).astype(np.int64), np.array([i for x in ids for i in x], np.int64)]
    with open(path, "wb") as out:
        np.array([root, *map(len, parts)], np.int64).tofile(out)
        for part in parts:
            part.tofile(out)


class Lexicon:
    """Read access to a compiled lexicon."""

    def __init__(self, path: str):
        flat = np.memmap(path, np.int64, "r")
        self._root = int(flat[0])
        self._keys, self._targets, self._numbers, self._final, self._offsets, self._ids = np.split(
            flat[7:], np.cumsum(flat[1:6]))

    def find(self, words: list[bytes]) -> list[bytes | None]:
        """The token ids of each word, as little-endian 32-bit integers; None if it isn't there."""
        if not len(self._keys) or not words:
            return [None] * len(words)
        lengths = np.array([len(w) for w in words])
        starts = np.cumsum(lengths) - lengths
        data = np.frombuffer(b"".join(words), np.uint8)
        state, number = np.full(len(words), self._root), np.zeros(len(words), np.int64)
        alive = np.flatnonzero(lengths > 0)
        found = np.zeros(len(words), bool)
        depth = 0
        while len(alive):
            key = state[alive] << 8 | data[starts[alive] + depth]
            edge = np.minimum(np.searchsorted(self._keys, key), len(self._keys) - 1)
            there = self._keys[edge] == key
            alive, edge = alive[there], edge[there]
            state[alive] = self._targets[edge]
            number[alive] += self._numbers[edge]
            depth += 1
            ended = lengths[alive] == depth
            found[alive[ended]] = self._final[state[alive[ended]]] == 1
            alive = alive[~ended]
        out: list[bytes | None] = [None] * len(words)
        for i in np.flatnonzero(found).tolist():
            a, b = self._offsets[number[i] : number[i] + 2]
            out[i] = self._ids[a:b].astype("<u4").tobytes()
        return out
