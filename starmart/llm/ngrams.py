"""Score texts with an n-gram model of the corpus they come from.

The model knows the words, pairs and triples of the training texts. Texts are kept in groups of bounded
size. Each group asks for the counts of the n-grams that it holds, the counts of all groups are added up
where equal n-grams meet, and each group gets its answers back. So the model grows with the corpus, but
no task holds more than what its own texts can touch, and a word that fills a third of the corpus is
one number in each group.

A group's part of the model is a trie in memory-mapped pages: for each word its known successors, and
for each pair of words the known successors of that pair, written as their places among the successors
of its second word. Both levels are Elias-Fano sequences beside quantised log-probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.eliasfano import RisingIntegers, mapped
from starmart.llm.phrasetrie import PhraseTrie
from starmart.llm.words import mix, slices

GROUP_BYTES = 8 << 20
TASK_KEYS = 1 << 22
PRIOR = (2000.0, 20.0)  # weight of the shorter context's estimate, in occurrences, for pairs and triples
_STEPS = 2048  # quantisation steps for a factor of ten
_END = mix(np.array([0xE0F], np.uint64))[0]
_TURN = np.uint64(0x9E3779B97F4A7C15)

_ASKS = "length int, task long, batch long, keys binary, times binary"
_ANSWERS = "length int, task long, batch long, counts binary"


class Corpus(NamedTuple):
    """What the model says of a text it hasn't seen depends on these."""

    tokens: int
    types: int


class _Grams(NamedTuple):
    """The distinct n-grams of a group of texts for one n, in the order of the trie."""

    of_token: np.ndarray  # for each token, the n-gram that ends there, or -1
    keys: np.ndarray  # 64-bit names that are the same in all groups
    shorter: np.ndarray  # the n-gram without its first word
    context: np.ndarray  # the n-gram without its last word
    path: np.ndarray  # the context and the last word's place among the successors of the shorter context


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Every token's name, ends of texts included, and the number of its text."""
    names, owners = [], []
    for at, words in slices(pc.ascii_lower(texts)):
        names.append(np.insert(words.hashes, words.ends, _END))
        owners.append(at + np.repeat(np.arange(words.texts), words.counts + 1))
    return (np.concatenate(names), np.concatenate(owners)) if names else (np.zeros(0, np.uint64), np.zeros(0, np.int64))


def _grams(tokens: np.ndarray, owner: np.ndarray) -> list[_Grams]:
    """Words, pairs and triples."""
    names, word = np.unique(tokens, return_inverse=True)
    none = np.zeros(len(names), np.int64)
    levels = [_Grams(word, names, none, none, np.arange(len(names)))]
    for n in (2, 3):
        last = levels[-1]
        ends = np.flatnonzero(owner[n - 1 :] == owner[: len(owner) - n + 1]) + n - 1 if len(owner) >= n else np.zeros(0, np.int64)
        context, shorter = last.of_token[ends - 1], last.of_token[ends]
        # successors of a context follow each other, so a place among them is a small number
        first = np.searchsorted(last.context, np.arange(len(names) + 1)) if n == 3 else np.zeros(1, np.int64)
        place = shorter - first[last.context[shorter]]
        path, at, which = np.unique(context * len(names) + place, return_index=True, return_inverse=True)
        of_token = np.full(len(tokens), -1)
        of_token[ends] = which
        context, shorter = context[at], shorter[at]
        keys = mix(last.keys[context] * _TURN + tokens[ends[at]])
        levels.append(_Grams(of_token, keys, shorter, context, path))
    return levels


def _dealt(keys: np.ndarray, tasks: int) -> tuple[np.ndarray, list[tuple[int, slice]]]:
    """An order of ``keys`` by the task that counts them and their lower halves, and each task's stretch of it."""
    task = (keys >> np.uint64(32)) * np.uint64(tasks) >> np.uint64(32)
    order = np.argsort(task << np.uint64(32) | keys & np.uint64(0xFFFFFFFF))
    task = task[order].astype(np.int64)
    edges = np.flatnonzero(np.diff(task, prepend=-1, append=-1))
    return order, [(int(task[a]), slice(a, b)) for a, b in zip(edges[:-1], edges[1:])]


def _pack(numbers: np.ndarray) -> bytes:
    """32-bit numbers as all their first bytes, then all their second ones, and so on. Small numbers then
    compress well."""
    return np.ascontiguousarray(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T).tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(4, -1).T).view("<u4").ravel()


def _in_order(texts: pa.Table) -> pa.Table:
    return texts.sort_by([("id", "ascending"), ("text", "ascending"), ("train", "ascending")])


def _ask(tasks: int):
    def run(key: tuple[pa.Scalar, ...], texts: pa.Table) -> pa.Table:
        texts, rows = _in_order(texts), []
        tokens, owner = _tokens(texts["text"])
        learned = texts["train"].to_numpy()[owner]
        for n, grams in enumerate(_grams(tokens, owner), 1):
            own = grams.of_token[learned & (grams.of_token >= 0)]
            times = np.bincount(own, minlength=len(grams.keys)).astype(np.uint32)
            order, parts = _dealt(grams.keys, tasks)
            keys, times = grams.keys[order], times[order]
            spell = np.ndarray.tobytes if n == 1 else lambda x: _pack(np.diff(x.astype(np.uint32), prepend=np.uint32(0)))
            rows += [(n, task, key[0].as_py(), spell(keys[s]), _pack(times[s])) for task, s in parts]
        return _rows(rows, pa.schema([("length", pa.int32()), ("task", pa.int64()), ("batch", pa.int64()),
                                      ("keys", pa.binary()), ("times", pa.binary())]))

    return run


def _rows(rows: list[tuple], schema: pa.Schema) -> pa.Table:
    columns = zip(*rows) if rows else [[] for _ in schema]
    return pa.table([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def _count(key: tuple[pa.Scalar, ...], asks: pa.Table) -> pa.Table:
    """Add up the times of equal n-grams and give every group the sums for its own.

    Words are told apart by 64 bits. Of longer n-grams 32 bits are sent, besides those that chose the task.
    """
    read = (lambda x: np.frombuffer(x, np.uint64)) if key[0].as_py() == 1 else lambda x: np.cumsum(_unpack(x), dtype=np.uint32)
    keys = [read(x) for x in asks["keys"].to_pylist()]
    times = np.concatenate([_unpack(x) for x in asks["times"].to_pylist()])
    _, which = np.unique(np.concatenate(keys), return_inverse=True)
    sums = np.bincount(which, times).astype(np.uint64).clip(max=2**32 - 1).astype(np.uint32)[which]
    parts = np.split(sums, np.cumsum([len(x) for x in keys])[:-1])
    return pa.table({"length": asks["length"], "task": asks["task"], "batch": asks["batch"],
                     "counts": pa.array([_pack(x) for x in parts], pa.binary())})


class _Level:
    """N-grams of one length that occur in the training texts: paths and quantised log-probabilities."""

    def __init__(self, grams: _Grams, counts: np.ndarray, chance: np.ndarray):
        known = np.flatnonzero(counts)
        self._paths = RisingIntegers(grams.path[known])
        self._chances = mapped(np.rint(-_STEPS * np.log10(chance[known])).astype(np.uint16))

    def look_up(self, paths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether each path is known and its log-probability."""
        at = self._paths.find(paths)
        known = at >= 0
        out = np.zeros(len(paths))
        out[known] = self._chances[at[known]] / -_STEPS
        return known, out


def _score(tasks: int, corpus: Corpus, prior: tuple[float, float]):
    def run(key: tuple[pa.Scalar, ...], texts: pa.Table, answers: pa.Table) -> pa.Table:
        texts = _in_order(texts)
        tokens, owner = _tokens(texts["text"])
        replies = {(n, task): x for n, task, x in zip(*(answers[c].to_pylist() for c in ("length", "task", "counts")))}
        levels, counts = _grams(tokens, owner), []
        for n, grams in enumerate(levels, 1):
            order, parts = _dealt(grams.keys, tasks)
            own = np.zeros(len(grams.keys))
            for task, s in parts:
                own[order[s]] = _unpack(replies[n, task])
            counts.append(own)
        words = levels[0]
        chance = (counts[0] + 1) / (corpus.tokens + corpus.types + 1)
        base = np.log10(chance)[words.of_token]
        score = base.copy()
        for n in (2, 3):
            grams, own, weight = levels[n - 1], counts[n - 1], prior[n - 2]
            before = counts[n - 2][grams.context]
            longer = (own + weight * chance[grams.shorter]) / (before + weight)
            level = _Level(grams, own, longer)
            known, found = level.look_up(grams.path)
            less = np.log10(weight / (before + weight))  # an unknown one keeps the shorter context's share
            ends = np.flatnonzero(grams.of_token >= 0)
            which = grams.of_token[ends]
            score[ends] = np.where(known[which], found[which], score[ends] + less[which])
            chance = longer
        add = lambda values: pa.array(np.bincount(owner, values, texts.num_rows))
        known = np.bincount(owner, counts[0][words.of_token] > 0, texts.num_rows).astype(np.int64)
        return pa.table({"id": texts["id"], "train": texts["train"], "n_tokens": np.bincount(owner, minlength=texts.num_rows),
                         "n_known": known, "base_score": add(base), "score": add(score)})

    return run


def _word_runs(tasks: int):
    """The training texts' distinct words in runs for the tasks that count them, and numbers of tokens."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = PhraseTrie()

        def rows(runs: Iterator[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
            for keys, times in runs:
                order, parts = _dealt(keys, tasks)
                keys, times = keys[order], times[order]
                yield pa.record_batch([pa.array([t for t, _ in parts], pa.int64()), pa.array([keys[s].tobytes() for _, s in parts], pa.binary()),
                                       pa.array([int(times[s].sum()) for _, s in parts], pa.int64())], ["task", "keys", "tokens"])

        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                yield from rows(trie.add(_tokens(batch.column(0)[at : at + 500])[0]))
        yield from rows(trie.rest())

    return run


def _distinct(key: tuple[pa.Scalar, ...], runs: pa.Table) -> pa.Table:
    keys = np.concatenate([np.frombuffer(x, np.uint64) for x in runs["keys"].to_pylist()])
    return pa.table({"types": [len(np.unique(keys))], "tokens": [pc.sum(runs["tokens"]).as_py()]})


def score_texts(docs: DataFrame, train: Column, id_col: str = "doc_id", text_col: str = "text",
                prior: tuple[float, float] = PRIOR) -> tuple[DataFrame, Corpus]:
    """The log10 probability of every text under a trigram model of the texts where ``train`` holds, and
    the size of these.

    Returns one row per row of ``docs``: the id, ``train``, ``n_tokens``, ``n_known`` (tokens that occur in
    the training texts), ``base_score`` (by the counts of single words alone, plus one) and ``score``. Tokens
    are the words, with ASCII letters in lower case, and one end for each text; a null or empty text has
    just the end. A null ``train`` is false. Ids are integers; they may be null or repeat. Other columns
    are ignored. Without training texts all tokens are unknown.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(train, F.lit(False)).alias("train"),
                        F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
    tasks, groups = 1 + size // (8 * TASK_KEYS), 1 + size // GROUP_BYTES
    runs = texts.where("train").select("text").mapInArrow(_word_runs(tasks), "task long, keys binary, tokens long")
    totals = runs.groupBy("task").applyInArrow(_distinct, "types long, tokens long").agg(F.sum("tokens"), F.sum("types")).first()
    corpus = Corpus(*(x or 0 for x in totals))
    batches = texts.select(F.pmod(F.xxhash64("id", F.when(F.col("id").isNull(), F.col("text"))), F.lit(groups)).alias("batch"), "*").groupBy("batch")
    answers = batches.applyInArrow(_ask(tasks), _ASKS).groupBy("length", "task").applyInArrow(_count, _ANSWERS)
    scored = batches.cogroup(answers.groupBy("batch")).applyInArrow(
        _score(tasks, corpus, prior), "id long, train boolean, n_tokens long, n_known long, base_score double, score double")
    return scored.withColumnRenamed("id", id_col), corpus
