"""Static range asymmetric numeral coding of token ids with numpy.

A block is coded by ``LANES`` interleaved coders that share one frequency table and one stream
of 32-bit words; each step codes the next id of every lane, so the work is vectorised. Blocks
don't depend on each other: each begins with the states its decoder starts from.
"""

from __future__ import annotations

import numpy as np

LANES = 1024
_BITS = 20
_LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)
_SCALE = np.uint64(_BITS)
_MASK = np.uint64((1 << _BITS) - 1)


def frequency_table(counts: np.ndarray) -> np.ndarray:
    """Scale counts by symbol to frequencies that sum to 2**20; each symbol that occurs keeps one at least."""
    total, used = int(counts.sum()), counts > 0
    if not total:
        return np.zeros(len(counts), np.uint32)
    if int(used.sum()) > 1 << _BITS:
        raise ValueError("more distinct ids than the table has slots")
    share = np.where(used, np.maximum(1, counts.astype(np.float64) * (1 << _BITS) / total), 0).astype(np.int64)
    spare = (1 << _BITS) - int(share.sum())
    for symbol in np.argsort(-share, kind="stable"):  # the rounding rest goes to, or comes from, the commonest
        step = max(spare, 1 - int(share[symbol]))
        share[symbol] += step
        spare -= step
        if not spare:
            break
    return share.astype(np.uint32)


def encode(ids: np.ndarray, table: np.ndarray) -> bytes:
    """One block: the lanes' final states, then the words in the order the decoder reads them."""
    starts = (np.cumsum(table, dtype=np.uint64) - table).astype(np.uint64)
    wide, lanes = table.astype(np.uint64), min(LANES, len(ids))
    state, chunks = np.full(lanes, _LOW), []
    for at in range((len(ids) - 1) // LANES * LANES, -1, -LANES) if lanes else ():
        symbols = ids[at : at + LANES]
        x, often = state[: len(symbols)], wide[symbols]
        full = x >= often << np.uint64(63 - _BITS)
        chunks.append((x[full] & np.uint64(0xFFFFFFFF)).astype("<u4"))
        x = np.where(full, x >> _WORD, x)
        whole, rest = np.divmod(x, often)
        state[: len(symbols)] = (whole << _SCALE) + rest + starts[symbols]
    return state.astype("<u8").tobytes() + b"".join(c.tobytes() for c in reversed(chunks))


class Decoder:
    """Decodes blocks that share one frequency table."""

    def __init__(self, table: np.ndarray):
        self._symbol = np.repeat(np.arange(len(table), dtype=np.uint32), table)
        self._often = table.astype(np.uint64)
        self._starts = np.cumsum(table, dtype=np.uint64) - self._often

    def __call__(self, block: bytes, n: int) -> np.ndarray:
        """The ``n`` ids of a block."""
        lanes, out, read = min(LANES, n), np.empty(n, np.uint32), 0
        state = np.frombuffer(block, "<u8", lanes).astype(np.uint64)
        words = np.frombuffer(block, "<u4", offset=8 * lanes).astype(np.uint64)
        for at in range(0, n, LANES):
            x = state[: min(LANES, n - at)]
            slot = x & _MASK
            symbols = self._symbol[slot]
            out[at : at + LANES] = symbols
            x = self._often[symbols] * (x >> _SCALE) + slot - self._starts[symbols]
            empty = np.flatnonzero(x < _LOW)
            x[empty] = x[empty] << _WORD | words[read : read + len(empty)]
            read += len(empty)
            state[: len(x)] = x
        return out
