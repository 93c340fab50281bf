"""Substring de-duplication: remove word passages that occur earlier in the corpus.

A passage is a run of at least ``window`` words. Any such run contains a whole reference
block: ``window // 2`` words that start at a multiple of that length in their text. So:

1. every text is cut into non-overlapping blocks, which are indexed by hash, and every
   rolling window of block length probes that index;
2. around the hits, repeats are extended to windows of full length. Of each distinct window
   the earliest occurrence stays; the later ones are copies, and the union of overlapping
   copies is the maximal repeat, of any length and offset;
3. the covered words are deleted from their texts.

Texts are shuffled once, in groups of bounded size, and read again in each step. Only packed
arrays of hashes travel between the groups: a value that repeats within a group is sent once,
so neither a passage nor a word that fills a third of the corpus reaches one task as that many
rows. Nothing passes through the driver but the corpus size.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.words import slices, windows

GROUP_BYTES = 8 << 20
LAST = np.iinfo(np.int64).max

_PROBES = "bucket long, batch long, grams binary, indexed binary, repeated binary"
_HITS = "bucket long, batch long, hits binary"
_RUNS = "bucket long, batch long, grams binary, ids binary, at binary, known boolean"
_COPIES = "batch long, at binary"


def _in_order(texts: pa.Table) -> pa.Table:
    return texts.sort_by([("id", "ascending"), ("text", "ascending")])


def _grams(texts: pa.Table, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every window of ``size`` words in a group of texts: the index of its first word in the
    group, its offset in its text and its hash."""
    at, offset, grams, before = [], [], [], 0
    for _, words in slices(texts["text"]):
        first, hashes = windows(words, size)
        start = words.ends - words.counts
        at.append(first + before)
        offset.append(first - start[np.searchsorted(words.ends, first, "right")])
        grams.append(hashes)
        before += len(words.hashes)
    join = lambda parts, kind: np.concatenate(parts) if parts else np.zeros(0, kind)
    return join(at, np.int64), join(offset, np.int64), join(grams, np.uint64)


def _bucket(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """A bucket for each hash by its upper half; it rises with the hash."""
    return ((hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


def _cuts(bucket: np.ndarray) -> Iterator[tuple[int, slice]]:
    """The stretches of equal values in a sorted array."""
    edges = np.flatnonzero(np.diff(bucket, prepend=-1, append=-1))
    for a, b in zip(edges[:-1], edges[1:]):
        yield int(bucket[a]), slice(a, b)


def _table(schema: str, rows: list[tuple]) -> pa.Table:
    kinds = {"long": pa.int64(), "binary": pa.binary(), "boolean": pa.bool_(), "string": pa.string()}
    fields = [pa.field(name, kinds[kind]) for name, kind in (x.split() for x in schema.split(", "))]
    columns = zip(*rows) if rows else [[] for _ in fields]
    return pa.table([pa.array(c, f.type) for c, f in zip(columns, fields)], schema=pa.schema(fields))


def _read(column: pa.ChunkedArray, kind: type) -> list[np.ndarray]:
    return [np.frombuffer(x, kind) for x in column.to_pylist()]


def _flags(column: pa.ChunkedArray, lengths: list[int]) -> np.ndarray:
    parts = [np.unpackbits(np.frombuffer(x, np.uint8), count=n) for x, n in zip(column.to_pylist(), lengths)]
    return np.concatenate(parts).astype(bool)


def _probe(block: int, buckets: int):
    def run(key: tuple[pa.Scalar, ...], texts: pa.Table) -> pa.Table:
        _, offset, grams = _grams(_in_order(texts), block)
        distinct, where, count = np.unique(grams, return_inverse=True, return_counts=True)
        indexed = np.zeros(len(distinct), bool)
        indexed[where[offset % block == 0]] = True
        repeated, low = count > 1, distinct.astype(np.uint32)
        return _table(_PROBES, [
            (b, key[0].as_py(), low[s].tobytes(), np.packbits(indexed[s]).tobytes(), np.packbits(repeated[s]).tobytes())
            for b, s in _cuts(_bucket(distinct, buckets))])

    return run


def _match(key: tuple[pa.Scalar, ...], probes: pa.Table) -> pa.Table:
    """Which of the grams sent to one bucket are both in the index and seen again."""
    grams = _read(probes["grams"], np.uint32)
    lengths = [len(x) for x in grams]
    distinct, where = np.unique(np.concatenate(grams), return_inverse=True)
    count = lambda flags: np.bincount(where, flags, len(distinct)) > 0
    hit = count(_flags(probes["indexed"], lengths))
    hit &= (np.bincount(where) > 1) | count(_flags(probes["repeated"], lengths))
    parts = np.split(hit[where], np.cumsum(lengths)[:-1])
    return _table(_HITS, [(key[0].as_py(), batch, np.packbits(x).tobytes())
                          for batch, x in zip(probes["batch"].to_pylist(), parts)])


def _extend(block: int, window: int, buckets: int):
    def run(key: tuple[pa.Scalar, ...], texts: pa.Table, hits: pa.Table) -> pa.Table:
        batch, texts = key[0].as_py(), _in_order(texts)
        at, _, grams = _grams(texts, block)
        distinct, where = np.unique(grams, return_inverse=True)
        replies = dict(zip(hits["bucket"].to_pylist(), hits["hits"].to_pylist()))
        hit = np.zeros(len(distinct), bool)
        for b, s in _cuts(_bucket(distinct, buckets)):
            hit[s] = np.unpackbits(np.frombuffer(replies[b], np.uint8), count=s.stop - s.start)
        n = int(at[-1]) + 1 if len(at) else 0
        lead = np.zeros(n, np.uint64)
        lead[at] = grams
        hits_before = np.zeros(n + 1, np.int64)
        hits_before[at + 1] = hit[where]
        np.cumsum(hits_before, out=hits_before)
        at, _, grams = _grams(texts, window)
        near = hits_before[at + window - block + 1] > hits_before[at]
        at, grams = at[near], grams[near]
        _, first = np.unique(grams, return_index=True)
        again = np.ones(len(at), bool)
        again[first] = False
        rows = [(batch, batch, b"", b"", at[again].astype(np.uint32).tobytes(), True)] if again.any() else []
        at, grams = at[~again], grams[~again]
        ids = pc.fill_null(texts["id"], LAST).to_numpy()
        counts = np.concatenate([words.counts for _, words in slices(texts["text"])] or [np.zeros(0, np.int64)])
        ids = ids[np.searchsorted(np.cumsum(counts), at, "right")]
        bucket = _bucket(lead[at], buckets)  # by the window's first block, so it adds to the hash's bits
        order = np.argsort(bucket, kind="stable")
        for b, s in _cuts(bucket[order]):
            o = order[s]
            rows.append((b, batch, grams[o].tobytes(), np.diff(ids[o], prepend=0).tobytes(),
                         at[o].astype(np.uint32).tobytes(), False))
        return _table(_RUNS, rows)

    return run


def _copies(key: tuple[pa.Scalar, ...], runs: pa.Table) -> pa.Table:
    """All but the earliest occurrence of each window, where ``known`` ones are copies already."""
    known = runs["known"].to_pylist()
    out = [(b, x) for b, x, k in zip(runs["batch"].to_pylist(), runs["at"].to_pylist(), known) if k]
    runs = runs.filter(pc.invert(runs["known"]))
    if runs.num_rows:
        grams = _read(runs["grams"], np.uint64)
        lengths = [len(x) for x in grams]
        grams = np.concatenate(grams)
        ids = np.concatenate([np.cumsum(x) for x in _read(runs["ids"], np.int64)])
        order = np.lexsort((ids, grams))
        copy = np.zeros(len(grams), bool)
        copy[order[1:]] = grams[order[1:]] == grams[order[:-1]]
        at = _read(runs["at"], np.uint32)
        out += [(b, x[c].tobytes()) for b, x, c in
                zip(runs["batch"].to_pylist(), at, np.split(copy, np.cumsum(lengths)[:-1])) if c.any()]
    return _table(_COPIES, out)


def _delete(window: int):
    def run(key: tuple[pa.Scalar, ...], texts: pa.Table, copies: pa.Table) -> pa.Table:
        texts = _in_order(texts)
        words = [(x or b"").split() for x in texts["text"].cast(pa.large_binary()).to_pylist()]
        counts = np.array([len(x) for x in words], np.int64)
        change = np.zeros(int(counts.sum()) + window + 1, np.int64)
        for at in _read(copies["at"], np.uint32):
            change[at] += 1
            change[at.astype(np.int64) + window] -= 1
        keep = np.cumsum(change) == 0
        kept, removed, before = [], [], 0
        for x, n in zip(words, counts.tolist()):
            mask = keep[before : before + n]
            gone = n - int(mask.sum())
            kept.append(b" ".join(compress(x, mask.tolist()) if gone else x))
            removed.append(gone)
            before += n
        return pa.table({"id": texts["id"], "text": pa.array(kept, pa.binary()).cast(pa.string()),
                         "n_words": pa.array(counts), "n_removed": pa.array(removed, pa.int64())})

    return run


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 20) -> DataFrame:
    """Delete from every text the words of each ``window``-word passage that starts earlier in
    the corpus: in a text with a smaller id, or earlier in the same text.

    Returns one row per row of ``docs``: the id, ``text`` (kept words joined by one space),
    ``n_words`` and ``n_removed``. Words are runs of anything but ASCII white space. Passages
    are judged on the input, not on what is left of it. A null or empty text gives an empty
    text and zeros; a null id counts as the largest; rows with equal ids are separate texts in
    the order of their text. Ids are integers. Other columns are ignored.
    """
    if window < 2:
        raise ValueError("window must be at least 2 words")
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    groups = max(1, -(-size // GROUP_BYTES))
    block = window // 2 if window % 2 == 0 else (window + 1) // 2
    texts = docs.select(F.pmod(F.xxhash64(F.col(id_col)), F.lit(groups)).alias("batch"),
                        F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    by_batch = texts.groupBy("batch")
    hits = by_batch.applyInArrow(_probe(block, groups), _PROBES).groupBy("bucket").applyInArrow(_match, _HITS)
    runs = by_batch.cogroup(hits.groupBy("batch")).applyInArrow(_extend(block, window, groups), _RUNS)
    copies = runs.groupBy("bucket").applyInArrow(_copies, _COPIES)
    return (by_batch.cogroup(copies.groupBy("batch"))
            .applyInArrow(_delete(window), "id long, text string, n_words long, n_removed long")
            .withColumnRenamed("id", id_col))
