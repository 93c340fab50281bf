"""Find benchmark items inside training texts, also when the copy was edited or paraphrased.

1. Every run of three words of an item is a seed, and all seeds are looked up in every text. So a copy
   is found by any three words in a row that its edits left alone.
2. Around each hit the passage is aligned with the item word by word (Smith-Waterman), which forgives
   changed, added and missing words. The score is the alignment's share of a perfect copy's. Most hits
   are phrases that everyone uses; where the passage has too few of the item's words for the least
   score, whatever their order, the alignment is left out.

This is a scan: texts are never shuffled. Items go to the tasks in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.words import LETTERS, Words, slices, windows
from starmart.session import free_name

ITEM_BYTES = 16 << 20
SEED_WORDS = 3
_MATCH, _OTHER, _GAP = 2, -1, -1
_CELLS = 1 << 22  # of the alignment table at a time
_HITS = 1 << 20  # places of seeds in items at a time

_WORD_BYTES = LETTERS.copy()
_WORD_BYTES[ord("0") : ord("9") + 1] = True


class Items(NamedTuple):
    """Benchmark items and where their seeds lie."""

    ids: list
    words: list[np.ndarray]
    seeds: np.ndarray  # sorted distinct hashes
    seed: np.ndarray  # for each occurrence, in the order of seeds: its seed, item and offset
    item: np.ndarray
    offset: np.ndarray


def _items(rows: pa.Table) -> Items:
    words, seeds, item, offset = [], [], [], []
    for _, found in slices(rows["text"], _WORD_BYTES):
        first, hashes = windows(found, SEED_WORDS)
        owner = np.searchsorted(found.ends, first, "right")
        seeds.append(hashes)
        item.append(owner + len(words))
        offset.append(first - (found.ends - found.counts)[owner])
        words += np.split(found.hashes, found.ends[:-1])
    distinct, seed = np.unique(np.concatenate(seeds), return_inverse=True)
    order = np.argsort(seed, kind="stable")
    return Items(rows["id"].to_pylist(), words, distinct, seed[order], np.concatenate(item)[order],
                 np.concatenate(offset)[order])


def _look_up(seeds: np.ndarray, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which grams are seeds, and which seeds they are."""
    place = np.minimum(np.searchsorted(seeds, grams), len(seeds) - 1)
    there = np.flatnonzero(seeds[place] == grams)
    return there, place[there]


def align(passages: np.ndarray, items: np.ndarray) -> np.ndarray:
    """Best local alignment score of each passage (rows of word hashes) with the item in its row."""
    fall = -_GAP * np.arange(passages.shape[1] + 1)
    row = np.zeros((len(passages), passages.shape[1] + 1), np.int64)
    best = np.zeros(len(passages), np.int64)
    for word in items.T:
        score = np.zeros_like(row)
        score[:, 1:] = np.maximum(row[:, :-1] + np.where(passages == word[:, None], _MATCH, _OTHER), row[:, 1:] + _GAP)
        row = np.maximum.accumulate(np.maximum(score, 0) + fall, axis=1) - fall  # gaps along the passage
        best = np.maximum(best, row.max(axis=1))
    return best


def _common(passages: np.ndarray, items: np.ndarray) -> np.ndarray:
    """How many words of the item in its row each passage has, in any order."""
    return sum((passages == word[:, None]).any(axis=1).astype(np.int64) for word in items.T)


def _candidates(items: Items, words: Words, length: np.ndarray) -> Iterator[np.ndarray]:
    """Rows of text, item and the word where its copy may begin."""
    first = np.searchsorted(items.seed, np.arange(len(items.seeds) + 1))
    start, grams = windows(words, SEED_WORDS)
    hit, seed = _look_up(items.seeds, grams)
    ends = np.cumsum(first[seed + 1] - first[seed])
    for low in range(0, int(ends[-1]) if len(ends) else 0, _HITS):
        each = np.arange(low, min(low + _HITS, ends[-1]))
        of = np.searchsorted(ends, each, "right")
        entry = first[seed[of] + 1] - (ends[of] - each)
        position, item = start[hit[of]], items.item[entry]
        # A copy begins near the hit's position less its offset; hits that agree on it to half an
        # item's length are one candidate, looked at with half a length to spare on either side.
        half = np.maximum(length[item] // 2, 1)
        begin = (position - items.offset[entry]) // half * half - half
        yield np.unique(np.column_stack([np.searchsorted(words.ends, position, "right"), item, begin]), axis=0)


def _matches(items: Items, texts: pa.Array, least: float) -> dict[int, dict[int, float]]:
    """For texts with a copy of an item: score by item."""
    found: dict[int, dict[int, float]] = {}
    length = np.array([len(w) for w in items.words])
    for at, words in slices(texts, _WORD_BYTES):
        for tried in _candidates(items, words, length):
            while len(tried):
                wide = 5 * (int(length[tried[:, 1]].max()) // 2 + 1)
                text, item, begin = tried[: max(1, _CELLS // wide)].T
                tried = tried[len(text) :]
                spot = begin[:, None] + np.arange(wide)
                inside = (spot >= (words.ends - words.counts)[text][:, None]) & (spot < words.ends[text][:, None])
                inside &= np.arange(wide) < 5 * (length[item] // 2 + 1)[:, None]
                passages = np.where(inside, words.hashes[np.clip(spot, 0, len(words.hashes) - 1)], np.uint64(0))
                wanted = np.ones((len(item), int(length[item].max())), np.uint64)
                for i, x in enumerate(item.tolist()):
                    wanted[i, : length[x]] = items.words[x]
                able = _common(passages, wanted) / length[item] >= least
                text, item = text[able], item[able]
                score = align(passages[able], wanted[able]) / (_MATCH * length[item])
                for t, x, s in zip((at + text).tolist(), item.tolist(), score.tolist()):
                    if s >= least:
                        own = found.setdefault(t, {})
                        own[x] = max(s, own.get(x, 0))
    return found


def find_leaks(docs: DataFrame, items: DataFrame, least: float = 0.5, text_col: str = "text",
               item_id_col: str = "item_id", item_text_col: str = "text", leaks_col: str = "leaks") -> DataFrame:
    """``docs`` with ``leaks_col``: an array of the benchmark items whose copy a text holds, each
    with ``item_id`` and ``score`` (1 for a perfect copy, at least ``least``), best first.

    Words are compared in lower case without punctuation. Null and empty texts hold no items; items
    with null texts or fewer than three words are never found, nor are copies without three words in a
    row unchanged; repeated items count once. A
    column of ``docs`` named ``leaks_col`` is replaced.
    """
    fields = [f for f in docs.schema if f.name != leaks_col]
    names = [f.name for f in fields]
    kind = items.schema[item_id_col].dataType.simpleString()
    shape = f"array<struct<item_id:{kind},score:double>>"
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in fields), f"`{leaks_col}` {shape}"])
    wanted = items.where(F.col(item_text_col).isNotNull()).select(
        F.col(item_id_col).alias("id"), F.lower(F.col(item_text_col)).alias("text")).distinct()
    size = wanted.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // ITEM_BYTES))
    out = docs.select(*(F.col(f"`{n}`") for n in names), F.array().cast(shape).alias(leaks_col))
    for block in range(blocks):
        own = _items(wanted.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).toArrow()) if size else None
        if own is None or not len(own.seeds):
            continue

        def run(batches: Iterator[pa.RecordBatch], own: Items = own) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = _matches(own, batch.column(batch.num_columns - 1), least)
                leaks = [before + [{"item_id": own.ids[i], "score": s} for i, s in found.get(t, {}).items()]
                         for t, before in enumerate(batch.column(leaks_col).to_pylist())]
                leaks = [sorted(x, key=lambda leak: -leak["score"]) for x in leaks]
                yield pa.record_batch([*batch.columns[:-2], pa.array(leaks, batch.schema.field(leaks_col).type)],
                                      [*names, leaks_col])

        out = out.withColumn(free_name(out.columns, "lower"), F.lower(F.col(text_col).cast("string"))).mapInArrow(run, schema)
    return out
