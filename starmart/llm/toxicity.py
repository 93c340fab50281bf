"""Toxicity grades by ordinal regression on sparse text features.

One set of feature weights gives a text a position on a single scale, and ordered thresholds on
that scale separate the grades: P(grade <= k) = sigmoid(threshold_k - position). A text's expected
severity is the mean grade under these probabilities.

Features are the words of a text and the beginnings of its words, each counted as present or not,
so inflected and compound forms of an insult share a weight.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.words import LETTERS, beginnings, slices
from starmart.session import free_name, shared_dir

SAMPLE_ROWS = 8_000
_BEGINNING = 5
_TELLING = 4.5  # standard deviations


class Grader(NamedTuple):
    features: np.ndarray  # sorted hashes of the features that have a weight
    weights: np.ndarray
    thresholds: np.ndarray  # ascending, one fewer than grades

    def positions(self, texts: pa.Array) -> np.ndarray:
        """Each text's position on the severity scale."""
        out, n = np.zeros(len(texts)), len(self.features)
        for at, text, feature in _features(texts):
            place = np.searchsorted(self.features, feature)
            there = np.append(self.features, 0)[place] == feature
            once = np.unique(text[there] * n + place[there])
            if len(once):
                np.add.at(out, at + once // n, self.weights[once % n])
        return out

    def at_least(self, positions: np.ndarray) -> np.ndarray:
        """P(grade > k) for each text (rows) and threshold k (columns)."""
        return 1 / (1 + np.exp(np.clip(self.thresholds[None, :] - positions[:, None], -50, 50)))


def _features(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Slices of texts: the index of the first, then text (within the slice) and feature pairs,
    repeated ones included. A feature is a 32-bit hash."""
    for at, words in slices(texts, LETTERS):
        hashes = np.concatenate([words.hashes, beginnings(words, _BEGINNING)])
        yield at, np.tile(words.text_of(), 2), (hashes >> np.uint64(32)).astype(np.int64)


def _fit(rows: np.ndarray, columns: np.ndarray, n: int, grades: np.ndarray, rounds: int = 60,
         rate: float = 0.3, sparsity: float = 2e-4) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds that make the grades likely, by adaptive proximal gradient steps."""
    levels, total = int(grades.max()) + 1, len(grades)
    share = np.array([(grades <= k).mean() for k in range(levels - 1)])
    thresholds = np.log(share / (1 - share))
    weights, steps, threshold_steps = np.zeros(n), np.full(n, 1e-8), np.full(levels - 1, 1e-8)
    each = np.arange(total)
    for _ in range(rounds):
        position = np.bincount(rows, weights[columns], total)
        below = 1 / (1 + np.exp(np.clip(position[:, None] - thresholds[None, :], -50, 50)))
        edges = np.column_stack([np.zeros(total), below, np.ones(total)])
        upper, lower = edges[each, grades + 1], edges[each, grades]
        chance = np.maximum(upper - lower, 1e-9)  # of the true grade
        gradient = np.bincount(columns, ((1 - upper - lower) / total)[rows], n)
        steps += gradient**2
        step = rate / np.sqrt(steps)
        weights -= step * gradient
        weights = np.sign(weights) * np.maximum(0, np.abs(weights) - step * sparsity)
        rise = np.array([np.sum(((grades == k) * upper * (1 - upper) - (grades == k + 1) * lower * (1 - lower)) / chance)
                         for k in range(levels - 1)]) / total
        threshold_steps += rise**2
        thresholds = np.maximum.accumulate(thresholds + rate * rise / np.sqrt(threshold_steps))
    return weights, thresholds


def fit_grader(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               toxic_col: str = "toxic", sample_rows: int = SAMPLE_ROWS) -> Grader:
    """Fit on a bounded sample: at most ``sample_rows`` labelled documents, chosen by a hash of
    their id. Labels say 0 or 1; rows with null labels or ids take no part.

    The grades are 0 for harmless texts, and 1 and 2 for the milder and the harsher half of the
    toxic ones, as a first fit with two grades orders them. Without labels of both kinds every
    text gets grade 0.
    """
    chosen = (labels.where(F.col(id_col).isNotNull() & F.col(toxic_col).isNotNull())
              .select(F.col(id_col).alias("id"), F.col(toxic_col).cast("int").alias("toxic"))
              .orderBy(F.xxhash64("id"), "id", "toxic").limit(sample_rows))
    rows = docs.select(F.col(id_col).alias("id"), F.lower(F.col(text_col).cast("string")).alias("text")).join(
        F.broadcast(chosen), "id").select("toxic", "text")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = [np.unique((at + text) << 32 | feature) for at, text, feature in _features(batch.column(1))]
            pairs = np.concatenate(pairs or [np.zeros(0, np.int64)])
            cuts = np.searchsorted(pairs, np.arange(1, batch.num_rows) << 32)
            cuts = np.concatenate([[0], cuts, [len(pairs)]])[: batch.num_rows + 1].astype(np.int32)
            own = pa.ListArray.from_arrays(pa.array(cuts), pa.array(pairs & 0xFFFFFFFF))
            yield pa.record_batch([batch.column(0), own], ["toxic", "features"])

    shared_dir(docs.sparkSession)
    sample = rows.mapInArrow(extract, "toxic int, features array<long>").checkpoint()
    none = Grader(np.zeros(0, np.int64), np.zeros(0), np.array([50.0, 51.0]))
    total, share = sample.agg(F.count("*"), F.avg("toxic")).first()
    if not total or share in (0, 1):
        return none
    # Only features that toxic texts have far oftener, or more rarely, than by chance get a weight.
    surplus = F.sum("toxic") - F.count("*") * share
    telling = (sample.select("toxic", F.explode("features").alias("feature")).groupBy("feature")
               .agg(F.count("*").alias("times"), F.abs(surplus).alias("surplus"))
               .where((F.col("times") >= 3) & (F.col("surplus") >= _TELLING * F.sqrt(F.col("times") * share * (1 - share))))
               .select("feature"))
    known = np.sort(telling.toArrow()["feature"].to_numpy())
    if not len(known):
        return none

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [np.flatnonzero(np.isin(known, x.values.to_numpy())) for x in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(own, pa.list_(pa.int64()))], ["toxic", "features"])

    sample = sample.mapInArrow(keep, "toxic int, features array<long>").toArrow()
    toxic, own = sample["toxic"].to_numpy(), sample["features"].combine_chunks()
    text, column = np.repeat(np.arange(len(own)), np.asarray(own.value_lengths())), np.asarray(own.flatten())
    weights, _ = _fit(text, column, len(known), toxic)
    position = np.bincount(text, weights[column], len(own))
    harsh = position > np.median(position[toxic == 1])
    grades = np.where(toxic == 1, 1 + harsh, 0)
    if len(np.unique(grades)) < 3:
        grades = toxic
    weights, thresholds = _fit(text, column, len(known), grades)
    used = weights != 0
    return Grader(known[used].astype(np.int64), weights[used], thresholds)


def grade_texts(docs: DataFrame, grader: Grader, text_col: str = "text", severity_col: str = "severity",
                toxic_col: str = "toxic") -> DataFrame:
    """``docs`` with the expected severity grade of each text and whether it is toxic (grade 1 or
    more is likelier than not). Null and empty texts are graded as texts without features.
    Columns of ``docs`` with these two names are replaced."""
    fields = [f for f in docs.schema if f.name not in (severity_col, toxic_col)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            above = grader.at_least(grader.positions(batch.column(batch.num_columns - 1)))
            yield pa.record_batch([*batch.columns[:-1], pa.array(above.sum(axis=1)), pa.array(above[:, 0] > 0.5)],
                                  [*(f.name for f in fields), severity_col, toxic_col])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in fields),
                        f"`{severity_col}` double", f"`{toxic_col}` boolean"])
    return docs.select(*(F.col(f"`{f.name}`") for f in fields),
                       F.lower(F.col(text_col).cast("string")).alias(free_name(docs.columns, "lower"))).mapInArrow(run, schema)
