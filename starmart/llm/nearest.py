"""Exact search for the vectors with the largest inner product.

Vectors are cut into segments. The means and deviations of two vectors' segments bound their inner
product from above (equivalently, their distance from below): over a segment of n components it is
at most n * (mean * mean + deviation * deviation). Few long segments rule out most pairs, more and
shorter ones most of the rest, and only the survivors are multiplied in full.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GROUP_ROWS = 4096
SEGMENTS = (4, 16)
_QUERIES, _PAIRS = 128, 1 << 15  # at a time, to bound a task's memory

_PAIR = "query_id long, vec_id long, score long"


def _statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Segment means and deviations, scaled so that a product of two rows is the bound."""
    parts = np.array_split(vectors.astype(np.float64), min(segments, vectors.shape[1]), axis=1)
    return np.stack([f(p, axis=1) * p.shape[1] ** 0.5 for p in parts for f in (np.mean, np.std)], axis=1)


def _best(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
          k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Index of the query, index of the vector and score of each query's ``k`` best vectors."""
    def product(q: np.ndarray, v: np.ndarray) -> np.ndarray:
        parts = [slice(i, i + _PAIRS) for i in range(0, len(q), _PAIRS)]
        return np.concatenate([np.zeros(0, np.int64), *(np.einsum("ij,ij->i", queries[q[p]], vectors[v[p]]) for p in parts)])

    levels = [(_statistics(queries, s), _statistics(vectors, s)) for s in SEGMENTS]
    size = lambda x: np.sqrt(np.einsum("ij,ij->i", *[x.astype(np.float64)] * 2))
    slack = 0.5 + 1e-9 * size(queries) * (size(vectors).max() if len(vectors) else 0)
    bound = levels[0][0] @ levels[0][1].T
    bound[query_ids[:, None] == ids[None, :]] = -np.inf  # a query isn't its own neighbour
    first = min(4 * k, len(ids))
    likely = np.argpartition(-bound, first - 1, axis=1)[:, :first]
    q = np.repeat(np.arange(len(queries)), first)
    scores = product(q, likely.ravel()).astype(np.float64).reshape(likely.shape)
    scores[np.take_along_axis(bound, likely, 1) == -np.inf] = -np.inf
    least = np.sort(scores, axis=1)[:, -k] if first >= k else np.full(len(queries), -np.inf)
    left = (bound > -np.inf) & (bound >= (least - slack)[:, None])
    for of_query, of_vector in levels[1:]:
        left &= of_query @ of_vector.T >= (least - slack)[:, None]
    q, v = np.nonzero(left)
    score = product(q, v)
    order = np.lexsort((ids[v], -score, q))
    q, v, score = q[order], v[order], score[order]
    rank = np.arange(len(q)) - np.searchsorted(q, q, "left")
    return q[rank < k], v[rank < k], score[rank < k]


def _search(k: int):
    def run(key: tuple[pa.Scalar, ...], queries: pa.Table, vectors: pa.Table) -> pa.Table:
        found = []
        sides = [(t["id"].to_numpy(), t["vector"].combine_chunks()) for t in (queries, vectors)]
        lengths = [np.asarray(v.value_lengths()) for _, v in sides]
        for n in np.intersect1d(*lengths) if all(len(x) for x in lengths) else ():  # vectors of one length only
            (qi, q), (vi, v) = [
                (ids[own == n], np.asarray(x.filter(pa.array(own == n)).flatten(), np.int64).reshape(-1, n) if n
                 else np.zeros((int((own == n).sum()), 1), np.int64)) for (ids, x), own in zip(sides, lengths)]
            for at in range(0, len(q), _QUERIES):
                a, b, score = _best(q[at : at + _QUERIES], qi[at : at + _QUERIES], v, vi, k)
                found.append((qi[at + a], vi[b], score))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * 3
        return pa.table([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

    return run


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256,
                    id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """For every row where ``is_query`` holds, the ``k`` other rows with the largest inner product:
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to the smaller id.

    Components are first turned into the integers floor(``scale`` * x), so scores are exact. Null
    vectors and ids and vectors with null or non-finite components take no part; vectors are
    compared with those of equal length. A repeated row counts once; different vectors under one id are
    compared on their own, but never with each other. Queries and vectors meet in blocks of bounded size, each
    pair of blocks in a task of its own, and only each block's best rows are shuffled.
    """
    scaled = F.transform(F.col(vector_col), lambda x: F.floor(F.lit(float(scale)) * x.cast("double")))
    odd = F.exists(F.col(vector_col), lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    fit = vectors.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull()).where(~odd)
    rows = fit.select(F.col(id_col).cast("long").alias("id"), scaled.alias("vector"), is_query.alias("asks")).distinct()
    total, asked = rows.agg(F.count("*"), F.count_if("asks")).first()
    blocks = lambda n: max(1, -(-n // GROUP_ROWS))
    own = lambda n: F.pmod(F.xxhash64("id"), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    n_vectors, n_queries = blocks(total), blocks(asked)
    queries = rows.where("asks").select("id", "vector", own(n_queries).alias("q"), every(n_vectors).alias("v"))
    others = rows.select("id", "vector", every(n_queries).alias("q"), own(n_vectors).alias("v"))
    found = queries.groupBy("q", "v").cogroup(others.groupBy("q", "v")).applyInArrow(_search(k), _PAIR)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
