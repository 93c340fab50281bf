"""Phrases whose words occur together far more often than apart.

1. Frequent words, then frequent pairs, then frequent longer phrases are found by their keys. Each step
   counts only phrases whose parts were frequent in the step before, in a burst trie in every task;
   the sorted runs that leave it are merged by the phrase's first word (by the whole phrase, if that word
   alone would fill a task).
2. Keys only rule phrases out, through a bit set of fixed size. What they leave is counted again as text,
   so counts are exact.
3. Every cut of a phrase in two is judged by the counts of its parts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.phrasetrie import PhraseTrie, merge
from starmart.llm.words import Words, mix, slices, windows
from starmart.session import new_work_dir

LONGEST = 4
FILTER_BITS = 1 << 26  # 8 MB; more phrases than fit only make the last count longer
TASK_KEYS = 1 << 22

_SEPARATORS = np.zeros(256, bool)
_SEPARATORS[list(b".,;:!?\n\v\f\r")] = True
_WORD_BYTES = ~_SEPARATORS
_WORD_BYTES[list(b" \t")] = False
_PREFIX = np.uint64(0xFFFFFF << 40)  # bits of a key that tell the first word


class _Known:
    """Phrases that may be frequent, and words so frequent that their phrases need several tasks."""

    def __init__(self):
        self.bits, self.hot = np.zeros(FILTER_BITS // 8, np.uint8), np.zeros(0, np.uint64)

    def place(self, keys: np.ndarray) -> np.ndarray:
        return mix(keys) % np.uint64(8 * len(self.bits))

    def has(self, keys: np.ndarray) -> np.ndarray:
        place = self.place(keys)
        return (self.bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _phrases(words: Words, languages: np.ndarray, longest: int, known: _Known,
             unsure: tuple[int, ...] = ()) -> list[tuple[np.ndarray, np.ndarray]]:
    """First word and key of every known phrase of 1, 2, ... ``longest`` words within a piece of text.
    Phrases of ``unsure`` lengths need only have known parts."""
    breaks = np.concatenate([[0], np.cumsum(_SEPARATORS[words.data])])
    piece, language = breaks[words.begin], languages[words.text_of()]
    found: list[tuple[np.ndarray, np.ndarray]] = []
    for n in range(1, longest + 1):
        first, hashes = windows(words, n)
        if n == 1:
            keys = leads = mix(hashes ^ language)
        else:
            parts = np.zeros(len(leads), bool)
            parts[found[-1][0]] = True
            likely = (piece[first] == piece[first + n - 1]) & parts[first] & parts[first + 1]
            first, hashes = first[likely], hashes[likely]
            keys, lead = mix(hashes ^ language[first] ^ np.uint64(n)), leads[first]
            keys = np.where(np.isin(lead, known.hot), keys, lead) & _PREFIX | keys >> np.uint64(24)
        if n not in unsure:
            likely = known.has(keys)
            first, keys = first[likely], keys[likely]
        found.append((first, keys))
    return found


def _slices(batch: pa.RecordBatch) -> Iterator[tuple[pa.Array, np.ndarray, Words]]:
    """Languages, their hashes and the words of some texts at a time, from columns lang, hash and text."""
    hashes = batch.column(1).to_numpy().view(np.uint64)
    for at, words in slices(pc.ascii_lower(batch.column(2)), _WORD_BYTES):
        own = slice(at, at + words.texts)
        yield batch.column(0)[own], hashes[own], words


def _runs(lengths: tuple[int, ...], known: _Known, tasks: int):
    """Runs of counted keys of phrases of ``lengths``, cut at the borders of the merging tasks."""

    def rows(runs: Iterator[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        for keys, times in runs:
            task = ((keys >> np.uint64(32)) * np.uint64(tasks) >> np.uint64(32)).astype(np.int64)
            edges = [0, *(np.flatnonzero(np.diff(task)) + 1), len(task)]
            cuts = [slice(a, b) for a, b in zip(edges[:-1], edges[1:])]
            yield pa.record_batch([pa.array([int(task[c.start]) for c in cuts], pa.int64()),
                                   pa.array([keys[c].tobytes() for c in cuts], pa.binary()),
                                   pa.array([times[c].tobytes() for c in cuts], pa.binary())], ["task", "keys", "times"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = PhraseTrie()
        for batch in batches:
            for _, languages, words in _slices(batch):
                found = _phrases(words, languages, max(lengths), known, lengths)
                for n in lengths:
                    yield from rows(trie.add(found[n - 1][1]))
        yield from rows(trie.rest())

    return run


def _frequent(known: _Known, least: int):
    def run(key: tuple[pa.Scalar, ...], runs: pa.Table) -> pa.Table:
        keys, times = merge([(np.frombuffer(k, np.uint64), np.frombuffer(t, np.int64))
                             for k, t in zip(runs["keys"].to_pylist(), runs["times"].to_pylist())])
        often = times >= least
        return pa.table({"key": keys[often].view(np.int64), "place": known.place(keys[often]).astype(np.int64),
                         "times": times[often]})

    return run


def _learn(texts: DataFrame, lengths: tuple[int, ...], known: _Known, least: int, tasks: int) -> None:
    """Add the phrases of ``lengths`` that occur ``least`` times to ``known``."""
    found = (texts.mapInArrow(_runs(lengths, known, tasks), "task long, keys binary, times binary").groupBy("task")
             .applyInArrow(_frequent(known, least), "key long, place long, times long"))
    path = f"{new_work_dir(texts.sparkSession, 'phrases')}/keys"
    found.write.parquet(path)
    found = texts.sparkSession.read.parquet(path)
    place = F.col("place") + 1  # Spark's first bucket of bits begins at 1
    parts = found.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    bits = known.bits.copy()
    for part, own in parts.collect():
        bits[(part - 1) * len(own) : part * len(own)] |= np.frombuffer(own, np.uint8)
    known.bits = bits
    if lengths == (1,):
        hot = found.where(F.col("times") > TASK_KEYS).select("key").collect()  # at most one for each merging task
        known.hot = np.array([r.key for r in hot], np.int64).view(np.uint64)


def _texts(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """All words, each followed by one space, and where each begins (and the last ends)."""
    lengths = words.stop - words.begin
    begin = np.concatenate([[0], np.cumsum(lengths + 1)])
    source = np.repeat(words.begin - begin[:-1], lengths + 1) + np.arange(begin[-1])
    data = words.data[np.minimum(source, len(words.data) - 1)]
    data[begin[1:] - 1] = ord(" ")
    return data, begin


def _strings(data: np.ndarray, begin: np.ndarray, stop: np.ndarray) -> pa.Array:
    """The stretches of ``data`` from ``begin`` to ``stop``."""
    offsets = np.concatenate([[0], np.cumsum(stop - begin)])
    picked = data[np.repeat(begin - offsets[:-1], stop - begin) + np.arange(offsets[-1])]
    return pa.Array.from_buffers(pa.large_string(), len(begin), [None, pa.py_buffer(offsets), pa.py_buffer(picked)]).cast(pa.string())


def _spelled(longest: int, known: _Known):
    """The known phrases as text, and for each language an empty phrase that stands for all words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for languages, hashes, words in _slices(batch):
                data, begin = _texts(words)
                text = words.text_of()
                for n, (first, keys) in enumerate(_phrases(words, hashes, longest, known), 1):
                    _, at, times = np.unique(keys, return_index=True, return_counts=True)
                    at = first[at]
                    yield pa.record_batch([languages.take(pa.array(text[at])), _strings(data, begin[at], begin[at + n] - 1),
                                           pa.array(np.full(len(at), n, np.int32)), pa.array(times)], ["lang", "phrase", "words", "times"])
                yield pa.record_batch([languages, pa.array([""] * words.texts), pa.array(np.zeros(words.texts, np.int32)),
                                       pa.array(words.counts)], ["lang", "phrase", "words", "times"])

    return run


def phrase_counts(docs: DataFrame, least: int = 30, longest: int = LONGEST, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Every phrase of one to ``longest`` words that occurs ``least`` times or more in the texts of its
    language: ``lang``, ``phrase`` (words joined by a space), ``words`` and ``times``. The empty phrase
    (0 words) has the number of all words of the language.

    ASCII letters count as lower case. Words end at spaces and tabs, phrases also at ``. , ; : ! ?`` and
    line breaks. A null text is empty; texts without a language count as ``und``. Other columns are ignored.
    """
    spark = docs.sparkSession
    lang = F.coalesce(F.col(lang_col).cast("string"), F.lit("und"))
    texts = docs.select(lang.alias("lang"), F.xxhash64(lang).alias("hash"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    known, tasks = _Known(), 1 + size // (8 * TASK_KEYS)
    for lengths in ((1,), (2,), tuple(range(3, longest + 1))):
        if lengths and lengths[-1] <= longest:
            _learn(texts, lengths, known, least, tasks)
    counted = (texts.mapInArrow(_spelled(longest, known), "lang string, phrase string, words int, times long")
               .groupBy("lang", "phrase", "words").agg(F.sum("times").alias("times"))
               .where((F.col("times") >= least) | (F.col("words") == 0)))
    path = f"{new_work_dir(spark, 'phrases')}/counts"
    counted.write.parquet(path)
    return spark.read.parquet(path)


def _joined(words: Column, start: Column | int, length: Column | int) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def collocations(counts: DataFrame, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language whose words belong together, from ``phrase_counts``.

    A phrase that occurs ``a`` times and is cut into parts that occur ``l`` and ``r`` times scores
    2,000,000 * a / (l + r), rounded down; its worst cut counts, and of equal ones the first. Phrases that
    stand in one longer phrase at least four times in five are left out. Ties go to the more frequent
    phrase, then to the first by code point. ``n`` is the number of words of the language.
    """
    exact = lambda x: F.col(x).cast("decimal(20,0)")
    phrases = counts.where(F.col("words") > 1).select("lang", "phrase", "words", F.col("times").alias("a"), F.split("phrase", " ").alias("w"))
    part = lambda text, times: counts.select("lang", F.col("phrase").alias(text), F.col("times").alias(times))
    cuts = phrases.select("lang", "phrase", "w", "words", "a", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", _joined(F.col("w"), 1, F.col("k")).alias("left"), _joined(F.col("w"), F.col("k") + 1, F.col("words")).alias("right"))
    scored = cuts.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"]).withColumn(
        "score", F.expr("(2000000 * cast(a as decimal(20,0))) div (cast(l as decimal(20,0)) + cast(r as decimal(20,0)))"))
    worst = scored.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r")).alias("cut"))
    inside = phrases.where(F.col("words") > 2).select(
        "lang", "w", "words", "a", F.explode(F.sequence(F.lit(2), F.col("words") - 1)).alias("size")).select(
        "lang", "w", "a", "size", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("size") + 1)).alias("start")).groupBy(
        "lang", _joined(F.col("w"), F.col("start"), F.col("size")).alias("phrase")).agg(F.max("a").alias("longer"))
    left = (worst.select("lang", "phrase", "cut.*").join(inside, ["lang", "phrase"], "left")
            .where(F.col("longer").isNull() | (5 * exact("longer") < 4 * exact("a"))))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    words = counts.where(F.col("words") == 0).select("lang", F.col("times").alias("n"))
    return (left.withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= top).join(words, "lang")
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
