"""Measure registry and the generic breakdown: filter keys, group, aggregate, order, cut.

Every measure is an ordinary Spark aggregate, so each breakdown runs as a partial
aggregate next to the scan, a shuffle of one row per group and partition, and a
final aggregate. Hot groups (one customer, one product) are combined map-side
before anything moves.

Conventions shared by all reports:

* a sum skips nulls and is 0 when nothing is summed; a mean skips nulls and is null
  when nothing is averaged;
* a row whose grouping key is null belongs to no group;
* group values are compared exactly (no trimming, case folding or normalisation).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _sum(col: str, zero) -> Column:
    return F.coalesce(F.sum(col), F.lit(zero))


MEASURES = {
    "total_revenue": lambda: _sum("revenue", 0.0).cast("double"),
    "total_profit": lambda: _sum("profit", 0.0).cast("double"),
    "total_cost": lambda: _sum("cost", 0.0).cast("double"),
    "units": lambda: _sum("quantity", 0).cast("bigint"),
    "transactions": lambda: F.count(F.lit(1)).cast("bigint"),
    "avg_margin_pct": lambda: F.avg("margin_pct").cast("double"),
    "avg_ticket": lambda: F.avg("revenue").cast("double"),
    "avg_discount": lambda: F.avg("discount").cast("double"),
}


def measure(name: str) -> Column:
    return MEASURES[name]().alias(name)


def check_top_n(n: int | None) -> None:
    if n is not None and n < 0:
        raise ValueError(f"n must be zero or positive, got {n}")


def breakdown(df: DataFrame, keys: Sequence[str], measures: Sequence[str],
              order: Sequence[Column] | None = None, n: int | None = None,
              sort: bool = True) -> DataFrame:
    """Group ``df`` by ``keys`` (rows with any null key are dropped) and aggregate.

    ``order`` defaults to the keys ascending. With ``n`` the result is the first n
    rows of that order (a distributed top-k, never a full sort). ``sort=False`` leaves
    the groups unordered, for results that feed another step.
    """
    check_top_n(n)
    filtered = df
    for k in keys:
        filtered = filtered.where(F.col(k).isNotNull())
    out = filtered.groupBy(*keys).agg(*[measure(m) for m in measures])
    if not sort and n is None:
        return out
    out = out.orderBy(*(order if order is not None else [F.col(k).asc() for k in keys]))
    if n is not None:
        out = out.limit(n)
    return out


def by_revenue(keys: Sequence[str]) -> list[Column]:
    """Largest revenue first, ties by the keys ascending."""
    return [F.col("total_revenue").desc()] + [F.col(k).asc() for k in keys]
