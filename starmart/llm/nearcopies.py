"""Join documents whose sets of five-word shingles have a Jaccard similarity of 0.8 or more.

1. Texts with the same words are collapsed to one. Each distinct text gets a sketch: the smallest
   hash of its shingles under each of 64 functions, which two texts share as often as they are similar.
2. Chosen paths: starting from a run's root, a text follows a few sampled sketch entries to child
   buckets, from there again, and so on. Similar texts make the same choices and so meet. Buckets that
   are still large are split further. A run finds a pair at the threshold with a known chance, and
   as many runs are made as the target recall needs. Splitting further lowers that chance, so texts of
   large buckets take part in more runs.
3. Texts that meet in a bucket are compared by brute force on their whole shingle sets, so every
   reported link is exact. Large buckets are cut into blocks, and pairs of blocks are compared in
   separate tasks; links are counted there, not emitted.
4. Linked texts, directly or through others, form a class.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.components import components
from starmart.llm.words import Words, mix, slices, windows
from starmart.session import shared_dir

SHINGLE, SIMILARITY, RECALL = 5, 0.8, 0.99
ENTRIES = 64
DEPTH, DEEPER, ROUNDS = 3, 2, 2  # first split, each further split, and how many of those
BUCKET, BLOCK = 500, 500
_CELLS = 1 << 24

_FACTORS = np.random.default_rng(7).integers(1, 2**63, ENTRIES, np.uint64) * np.uint64(2) + np.uint64(1)
_SKETCH = "id long, h1 long, h2 long, sketch binary"


def shingles(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Text and hash of every shingle; a text with fewer words is one shingle."""
    first, hashes = windows(words, SHINGLE)
    text = np.searchsorted(words.ends, first, "right")
    short = np.flatnonzero((words.counts > 0) & (words.counts < SHINGLE))
    whole = [mix(np.cumsum(mix(words.hashes[words.ends[t] - words.counts[t] : words.ends[t]]))[-1:]) for t in short]
    text, hashes = np.concatenate([text, short]), np.concatenate([hashes, *whole])
    order = np.argsort(text, kind="stable")
    return text[order], hashes[order]


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Two hashes of each text's words, in order, and its sketch; null for texts without words."""
    for batch in batches:
        for at, words in slices(batch.column(1)):
            text, hashes = shingles(words)
            some, start = np.unique(text, return_index=True)
            if not len(some):
                sketch = np.zeros((0, ENTRIES), np.uint32)
            else:
                sketch = np.stack([np.minimum.reduceat(hashes * f >> np.uint64(32), start) for f in _FACTORS], 1)
            place = np.arange(len(words.hashes)) - np.repeat(words.ends - words.counts, words.counts)
            sums = []
            for salt in (1, 2):
                each = mix(words.hashes * np.uint64(salt) + mix(place.astype(np.uint64) + np.uint64(salt << 40)))
                total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(each, dtype=np.uint64)])
                sums.append((total[words.ends[some]] - total[(words.ends - words.counts)[some]]).view(np.int64))
            rows = dict(zip(some.tolist(), range(len(some))))
            own = pa.array([rows.get(i) for i in range(words.texts)], pa.int64())
            data = pa.array([x.tobytes() for x in sketch.astype("<u4")], pa.binary())
            yield pa.record_batch([batch.column(0).slice(at, words.texts), *(pa.array(s).take(own) for s in sums),
                                   data.take(own)], ["id", "h1", "h2", "sketch"])


def _runs(depth: int) -> int:
    """Runs after which at most half of the allowed misses haven't met at ``depth``, among pairs at the
    threshold.

    A text follows 1 / SIMILARITY entries on average, and a similar one shares that share of
    them, so a pair's common paths are a branching process with one child on average. All runs
    use the same sketch, of which a pair may share less than its similarity."""
    shared = np.arange(ENTRIES + 1)
    pairs = np.array([math.comb(ENTRIES, k) * SIMILARITY**k * (1 - SIMILARITY) ** (ENTRIES - k) for k in shared.tolist()])
    meet, runs = np.ones(ENTRIES + 1), 1
    for _ in range(depth):
        meet = 1 - np.exp(-meet * shared / (ENTRIES * SIMILARITY))
    while pairs @ (1 - meet) ** runs > (1 - RECALL) / 2:
        runs += 1
    return runs


def _follow(levels: int):
    """Each row's buckets ``levels`` further down."""
    rate = np.uint64(int(2**64 / (SIMILARITY * ENTRIES)))
    salts = mix(np.arange(1, ENTRIES + 1, dtype=np.uint64) << np.uint64(20))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                part = batch.slice(at, 2000)
                sketch = np.frombuffer(b"".join(part.column(2).to_pylist()), "<u4").reshape(-1, ENTRIES).astype(np.uint64)
                row, path = np.arange(part.num_rows), part.column(1).to_numpy().view(np.uint64)
                for _ in range(levels):
                    node, entry = np.nonzero(mix(path[:, None] ^ salts[None, :]) < rate)
                    row, path = row[node], mix(path[node] + mix(sketch[row[node], entry] ^ salts[entry]))
                yield pa.record_batch([part.column(0).take(pa.array(row)), pa.array(path.view(np.int64))], ["rep", "path"])

    return run


def _start(texts: DataFrame, first: int, last: int, levels: int) -> DataFrame:
    """Each text's buckets ``levels`` below the roots of the runs from ``first`` to ``last``."""
    roots = F.explode(F.transform(F.sequence(F.lit(first), F.lit(last)), lambda i: F.xxhash64(i)))
    return texts.select("rep", roots.alias("path"), "sketch").mapInArrow(_follow(levels), "rep long, path long")


def _buckets(texts: DataFrame) -> DataFrame:
    """``rep`` and ``hub`` (the smallest text) of every bucket that holds two texts or more."""
    runs, found = _runs(DEPTH), []
    nodes = _start(texts, 1, runs, DEPTH)
    for more in range(ROUNDS + 1):
        nodes = nodes.distinct()
        sizes = nodes.groupBy("path").agg(F.min("rep").alias("hub"), F.count("*").alias("size")).where("size > 1")
        placed = nodes.join(sizes, "path").checkpoint()
        if more == ROUNDS:
            found.append(placed.select("rep", "hub"))
            break
        found.append(placed.where(F.col("size") <= BUCKET).select("rep", "hub"))
        large = placed.where(F.col("size") > BUCKET).select("rep", "path")
        if large.isEmpty():
            break
        nodes = large.join(texts, "rep").select("rep", "path", "sketch").mapInArrow(_follow(DEEPER), "rep long, path long")
        if not more:
            nodes = nodes.union(_start(texts.join(large, "rep", "left_semi"), runs + 1, _runs(DEPTH + ROUNDS * DEEPER),
                                       DEPTH + DEEPER))
    out = found[0]
    for other in found[1:]:
        out = out.union(other)
    return out.distinct().checkpoint()


def _groups(buckets: DataFrame) -> DataFrame:
    """Buckets joined where their hubs meet again, so that a text is compared in few groups."""
    for _ in range(2):
        upper = buckets.groupBy(F.col("rep").alias("hub")).agg(F.min("hub").alias("upper"))
        buckets = buckets.join(upper, "hub").select("rep", F.col("upper").alias("hub")).distinct().checkpoint()
    return buckets


def _overlaps(group: np.ndarray, value: np.ndarray, n: int) -> np.ndarray:
    """For each two of ``n`` sets, given as (set, value) pairs, the number of common values."""
    _, column, times = np.unique(value, return_inverse=True, return_counts=True)
    shared = times > 1
    keep = shared[column]
    group, column = group[keep], (np.cumsum(shared) - 1)[column[keep]]
    total, width = np.zeros((n, n), np.float32), max(1, _CELLS // n)
    for low in range(0, int(shared.sum()), width):
        there = (column >= low) & (column < low + width)
        table = np.zeros((n, min(width, int(shared.sum()) - low)), np.float32)
        table[group[there], column[there] - low] = 1
        total += table @ table.T
    return total


def _compare(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
    """Links of the texts in each pair of blocks: how many documents each is linked to, and the
    smallest text of its connected part."""
    out = {"rep": [], "links": [], "root": []}
    task = np.array([rows["hub"].to_numpy(), rows["a"].to_numpy(), rows["b"].to_numpy()])
    order = np.lexsort(task)
    cuts = np.flatnonzero(np.any(np.diff(task[:, order], axis=1) != 0, axis=0)) + 1
    for own in np.split(order, cuts):
        hub, a, b = task[:, own[0]].tolist()
        own = own[np.unique(rows["rep"].to_numpy()[own], return_index=True)[1]]  # repeated rows
        part = rows.take(pa.array(own))
        n, reps, block, copies = len(own), part["rep"].to_numpy(), part["block"].to_numpy(), part["copies"].to_numpy()
        if n < 2:
            continue
        text, hashes, sizes = [], [], np.zeros(n)
        for at, words in slices(part["text"]):
            t, h = shingles(words)
            ends = np.searchsorted(t, np.arange(words.texts + 1))
            for i in range(words.texts):
                one = np.unique(h[ends[i] : ends[i + 1]])
                sizes[at + i] = len(one)
                hashes.append(one)
                text.append(np.full(len(one), at + i))
        common = _overlaps(np.concatenate(text), np.concatenate(hashes), n)
        linked = common * (1 + SIMILARITY) + 1e-3 >= SIMILARITY * (sizes[:, None] + sizes[None, :])
        np.fill_diagonal(linked, False)
        if a != b:
            linked &= block[:, None] != block[None, :]
        root = reps.copy()
        while True:  # the smallest text that each is connected to here
            low = np.minimum(root, np.where(linked, root[None, :], root.max()).min(axis=1))
            if (low == root).all():
                break
            root = low
        # A pair that also meets in a group with a smaller hub is counted there.
        hubs = part["hubs"].to_pylist()
        for other in {h for x in hubs for h in x if h < hub}:
            there = np.array([other in x for x in hubs])
            linked &= ~(there[:, None] & there[None, :])
        out["rep"].append(reps)
        out["links"].append((linked * copies[None, :]).sum(axis=1))
        out["root"].append(root)
    return pa.table({k: pa.array(np.concatenate(v) if v else np.zeros(0), pa.int64()) for k, v in out.items()})


def _block_pairs(source: DataFrame, texts: DataFrame, groups: DataFrame) -> DataFrame:
    """The texts of every two blocks of a group, and the ``task`` that compares them. A task has a few
    pairs of blocks, however large their group is."""
    sizes = groups.groupBy("hub").agg(F.count("*").alias("size")).withColumn("blocks", F.ceil(F.col("size") / BLOCK))
    lists = groups.groupBy("rep").agg(F.sort_array(F.collect_list("hub")).alias("hubs"))
    rows = sizes.agg(F.sum(F.col("size") * F.col("blocks"))).first()[0] or 0  # each text once for every block
    parts = max(64, rows // (2 * BLOCK))
    own = F.pmod(F.xxhash64("rep"), F.col("blocks"))
    pairs = F.explode(F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1),
                                  lambda i: F.struct(F.least(i, "block").alias("a"), F.greatest(i, "block").alias("b"))))
    return (lists.join(texts.select("rep", "copies"), "rep")
            .join(source.withColumnRenamed("id", "rep"), "rep")
            .withColumn("hub", F.explode("hubs")).join(sizes.drop("size"), "hub").withColumn("block", own)
            .withColumn("pair", pairs).select("hub", "pair.a", "pair.b", "block", "rep", "copies", "hubs", "text")
            .withColumn("task", F.pmod(F.xxhash64("hub", "a", "b"), F.lit(parts))))


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every row of ``docs``: the id, ``class_id`` (the smallest id among the documents it is
    linked to, directly or through others, and its own) and ``n_links`` (how many other documents
    have a similarity of 0.8 or more).

    Words are split at ASCII white space and compared as they are. Texts with the same words are
    linked whatever their length; a text with fewer than five words is linked to those only. Null
    texts and texts without words have no links. Ids are integers; a null id counts as the smallest. Repeated rows are copies of each other.
    """
    shared_dir(docs.sparkSession)
    known = F.coalesce(F.col(id_col).cast("long"), F.lit(-(2**63)))
    source = docs.select(known.alias("id"), F.col(text_col).cast("string").alias("text"))
    sketches = source.mapInArrow(_sketches, _SKETCH).checkpoint()
    texts = (sketches.where("sketch is not null").groupBy("h1", "h2")
             .agg(F.min("id").alias("rep"), F.count("*").alias("copies"), F.first("sketch").alias("sketch"))
             .checkpoint())
    groups = _groups(_buckets(texts.select("rep", "sketch")))
    links = _block_pairs(source, texts, groups).groupBy("task").applyInArrow(_compare, "rep long, links long, root long").checkpoint()
    classes = components(links.where("root < rep").select(F.col("rep").alias("node"), F.col("root").alias("hub")))
    counts = links.groupBy("rep").agg(F.sum("links").alias("links"))
    result = (texts.select("h1", "h2", "rep", "copies").join(counts, "rep", "left")
              .join(classes.withColumnRenamed("node", "rep"), "rep", "left"))
    return (sketches.select("id", "h1", "h2").join(result, ["h1", "h2"], "left").select(
        F.nullif("id", F.lit(-(2**63))).alias(id_col),
        F.coalesce("component", "rep", "id").alias("class_id"),
        (F.coalesce("links", F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))).alias("n_links")))
