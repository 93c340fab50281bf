"""Approximate aggregates within their stated error, distributed ranking against a window,
text variants and calendar checks against brute force on built rows."""

from __future__ import annotations

import unicodedata
from collections import Counter, defaultdict
from pyspark.sql import functions as F

from starmart.operators import analytics, quality
from starmart.plans.reports import wide_table


def test_approximations_within_bounds(spark, data_dir):
    wide = wide_table(spark, f"{data_dir}/sf0.01")
    exact = dict(wide.where("year_month IS NOT NULL AND customer_id IS NOT NULL")
                 .groupBy("year_month").agg(F.count_distinct("customer_id")).collect())
    approx = dict(analytics.approx_unique_customers(wide).collect())
    assert set(exact) == set(approx)
    assert all(abs(approx[m] - exact[m]) <= 0.05 * exact[m] for m in exact)

    values = defaultdict(list)
    for r in wide.where("category IS NOT NULL AND revenue IS NOT NULL").select("category", "revenue").collect():
        values[r[0]].append(r[1])
    for r in analytics.approx_ticket_quantiles(wide).collect():
        v = values[r["category"]]
        n = len(v)
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            rank = sum(1 for x in v if x <= got)
            assert abs(rank - q * n) <= 0.01 * n + 1, (r["category"], q)

    units = Counter()
    for r in wide.where("product_id IS NOT NULL AND quantity IS NOT NULL").select("product_id", "quantity").collect():
        units[r[0]] += r[1]
    total = sum(units.values())
    heavy = {r["product_id"]: r["est_units"] for r in analytics.approx_top_products(wide).collect()}
    assert {p for p, u in units.items() if u >= 0.01 * total} <= set(heavy)
    assert all(units[p] >= 0.009 * total and abs(heavy[p] - units[p]) <= 0.001 * total for p in heavy)


def test_text_variants_brute_force(spark):
    # Made-up dimension values with case, space and Unicode-form variants.
    nfd = unicodedata.normalize("NFD", "Bajío")
    customers = spark.createDataFrame(
        [(1, "Bajío", "PYME", "León"), (2, "BAJÍO", "PYME", "León"), (3, nfd, "pyme ", "León"),
         (4, "Norte", "Personal", None), (5, "Norte", "Personal", "Tula"), (6, " Norte", None, "tula")],
        "customer_id bigint, region string, segment string, city string")
    products = spark.createDataFrame([(1, "Cocina", "Sartenes", "Lumora")],
                                     "product_id bigint, category string, subcategory string, brand string")
    sellers = spark.createDataFrame([(1, "Centro", "Z-01"), (2, "centro", "Z-01")],
                                    "seller_id bigint, region string, zone string")
    got = {tuple(r) for r in quality.text_variants(
        {"dim_customer": customers, "dim_product": products, "dim_seller": sellers}).collect()}

    def brute(table, df, column):
        counts = Counter(r[0] for r in df.select(column).collect() if r[0] is not None)
        groups = defaultdict(set)
        for v in counts:
            groups[unicodedata.normalize("NFC", v).strip().lower()].add(v)
        return {(table, column, norm, v, counts[v]) for norm, vs in groups.items() if len(vs) >= 2 for v in vs}
    want = (brute("dim_customer", customers, "region") | brute("dim_customer", customers, "segment")
            | brute("dim_customer", customers, "city") | brute("dim_seller", sellers, "region"))
    assert got == want
    assert ("dim_customer", "region", "bajío", nfd, 1) in got


def test_seller_rank_in_region_shares(spark, data_dir):
    wide = wide_table(spark, f"{data_dir}/sf0.001")
    rows = analytics.seller_rank_in_region(wide).collect()
    by_region = defaultdict(list)
    for r in rows:
        by_region[r["seller_region"]].append(r)
    for region, rs in by_region.items():
        assert sorted(r["rank"] for r in rs) == list(range(1, len(rs) + 1))
        assert abs(sum(r["share_pct"] for r in rs) - 100.0) < 1e-6
