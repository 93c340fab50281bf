"""Streaming results equal the batch results, whatever the micro-batch split, across a
stop and restart with the same folders."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from oracle import compare
from starmart.operators import kpis
from starmart.operators.wide import sales_wide
from starmart.plans import upsert
from starmart.operators.quality import dedupe_sales
from starmart.schema import FACT_SALES
from starmart.sources.star import read_star
from starmart.streaming import jobs


@pytest.fixture(scope="module")
def landing(spark, data_dir):
    """The sf0.001 fact split into four files, and a second folder holding only two."""
    import tempfile
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    star = read_star(spark, f"{data_dir}/sf0.001")
    part = F.pmod(F.xxhash64("sale_id"), F.lit(4))
    for i in range(4):
        star.sales.where(part == i).coalesce(1).write.parquet(f"{root}/all/part{i}")
    return root, star


def _files(root):
    return f"{root}/part*"


def test_stream_sales_wide_equals_batch(spark, landing, scratch):
    root, star = landing
    got = jobs.stream_sales_wide(spark, _files(f"{root}/all"), star, f"{scratch}/w", f"{scratch}/ck",
                                 max_files_per_trigger=1)
    want = sales_wide(star)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0


def _restart(spark, landing, scratch, run):
    """Run once on two of the four files, then again on all four with the same folders."""
    import os
    import shutil
    root, star = landing
    src = f"{scratch}/landing"
    os.makedirs(src)
    for i in range(2):
        shutil.copytree(f"{root}/all/part{i}", f"{src}/part{i}")
    run(_files(src), star, f"{scratch}/state")
    for i in range(2, 4):
        shutil.copytree(f"{root}/all/part{i}", f"{src}/part{i}")
    return run(_files(src), star, f"{scratch}/state"), star


def test_monthly_trend_across_restart(spark, landing, scratch):
    got, star = _restart(spark, landing, scratch, lambda src, dims, state: jobs.stream_monthly_trend(
        spark, src, dims, state, max_files_per_trigger=1))
    ok, msg = compare(got.collect(), kpis.monthly_trend(sales_wide(star)).collect(), ordered=True)
    assert ok, msg


def test_headline_kpis_across_restart(spark, landing, scratch):
    got, star = _restart(spark, landing, scratch, lambda src, dims, state: jobs.stream_headline_kpis(
        spark, src, dims, state, max_files_per_trigger=1))
    ok, msg = compare(got.collect(), kpis.headline_kpis(sales_wide(star)).collect())
    assert ok, msg


def test_top_products_across_restart(spark, landing, scratch):
    got, star = _restart(spark, landing, scratch, lambda src, dims, state: jobs.stream_top_products(
        spark, src, dims, state, n=5, max_files_per_trigger=1))
    ok, msg = compare(got.collect(), kpis.top_products(sales_wide(star), 5).collect(), ordered=True)
    assert ok, msg


def test_quality_counts(spark, landing, scratch):
    root, star = landing
    got = dict(jobs.stream_quality_counts(spark, _files(f"{root}/all"), star, scratch,
                                          max_files_per_trigger=2).collect())
    assert list(got) == list(jobs.QUALITY_RULES)
    s = star.sales
    assert got["revenue_negative"] == s.where("revenue < 0").count()
    assert got["null_customer"] == s.where("customer_id IS NULL").count()
    known = star.customers.select("customer_id").distinct()
    assert got["unknown_customer"] == s.where("customer_id IS NOT NULL").join(known, "customer_id", "left_anti").count()


def test_upsert_independent_of_split_order_and_repeats(spark, landing, scratch):
    _, star = landing
    sales = star.sales
    want_rows, want_conflicts = dedupe_sales(sales)
    part = F.pmod(F.xxhash64(*sales.columns), F.lit(3))
    for i in (2, 0, 2, 1, 0):
        upsert.merge_batch(sales.where(part == i), f"b{i}", f"{scratch}/a")
    halves = F.pmod(F.xxhash64("sale_id", "quantity"), F.lit(2))
    for i in (1, 0):
        upsert.merge_batch(sales.where(halves == i), f"h{i}", f"{scratch}/b")
    for root in (f"{scratch}/a", f"{scratch}/b"):
        got = upsert.current_sales(spark, root)
        assert got.exceptAll(want_rows).count() == 0 and want_rows.exceptAll(got).count() == 0
        conflicts = upsert.conflicts(spark, root)
        assert conflicts.exceptAll(want_conflicts).count() == 0
        assert want_conflicts.exceptAll(conflicts).count() == 0
    assert upsert.merge_batch(sales, "b0", f"{scratch}/a") is False


def test_upsert_and_dedupe_with_null_and_hot_ids(spark, scratch):
    # Made-up rows: a null sale id in three versions, one id in 40 versions, exact repeats.
    def row(sale_id, q, revenue=10.0):
        profit = None if revenue is None else revenue - 4.0
        return (sale_id, 20240101, 1, 2, 3, q, 5.0, None, 4.0, revenue, profit)
    rows = [row(None, 1), row(None, 2), row(None, 2), row(None, 3, None)]
    rows += [row(7, q) for q in range(40)] + [row(7, 0)] * 5
    rows += [row(i, 1) for i in range(100, 110)] * 2 + [row(200, None, None)] * 3
    sales = spark.createDataFrame(rows, FACT_SALES.raw_schema())

    versions: dict = {}
    for r in set(rows):
        versions.setdefault(r[0], set()).add(r)

    def key(r):
        return tuple((x is None, x if x is not None else 0) for x in r)

    def as_sorted(df):
        return sorted((tuple(r) for r in df.collect()), key=key)

    want_clean = sorted((next(iter(v)) for v in versions.values() if len(v) == 1), key=key)
    want_conflicts = sorted((r for v in versions.values() if len(v) > 1 for r in v), key=key)
    clean, conflicts = dedupe_sales(sales)
    assert as_sorted(clean) == want_clean
    assert as_sorted(conflicts) == want_conflicts
    for i, half in enumerate((F.col("quantity") % 2 == 0, ~(F.col("quantity") % 2 == 0)
                              | F.col("quantity").isNull())):
        upsert.merge_batch(sales.where(half), f"p{i}", f"{scratch}/hot")
    assert as_sorted(upsert.current_sales(spark, f"{scratch}/hot")) == want_clean
    assert as_sorted(upsert.conflicts(spark, f"{scratch}/hot")) == want_conflicts
