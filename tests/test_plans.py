"""Physical plan shapes: pruned scans, bounded broadcasts, distributed top-k, no Python UDFs."""

from __future__ import annotations

import contextlib
import io
import re

from starmart.operators import analytics, kpis
from starmart.operators.wide import sales_wide, within_bound
from starmart.sources.star import read_star


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def nodes(text: str, name: str) -> int:
    """How many operators called ``name`` the physical plan has."""
    return len(re.findall(rf"^\(\d+\) {name}\b", text, flags=re.M))


def fact_read_schema(text: str) -> str:
    for block in text.split("\n("):
        if "fact_sales.parquet" in block:
            return re.search(r"ReadSchema: (.*)", block).group(1)
    raise AssertionError("no fact scan")


def test_report_plan_is_pruned_broadcast_and_jvm_only(spark, data_dir):
    wide = sales_wide(read_star(spark, f"{data_dir}/sf0.001"))
    text = plan(kpis.sales_by_category(wide))
    schema = fact_read_schema(text)
    assert "revenue" in schema and "profit" in schema and "quantity" in schema
    assert "unit_price" not in schema and "discount" not in schema and "sale_id" not in schema
    assert nodes(text, "BroadcastHashJoin") == 4
    assert "PushedFilters: [IsNotNull(product_id)]" in text
    for t in (text, plan(kpis.headline_kpis(wide)), plan(analytics.customer_value_table(wide))):
        assert "PythonUDF" not in t and "ArrowEvalPython" not in t and "BatchEvalPython" not in t


def test_top_n_is_distributed(spark, data_dir):
    wide = sales_wide(read_star(spark, f"{data_dir}/sf0.001"))
    assert "TakeOrderedAndProject" in plan(kpis.top_products(wide))
    assert "WindowGroupLimit" in plan(analytics.top_products_per_category(wide))


def test_broadcast_only_within_bound(spark, data_dir):
    star = read_star(spark, f"{data_dir}/sf0.001")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        bounded = plan(kpis.sales_by_region(sales_wide(star, max_rows=1)))
        assert "BroadcastHashJoin" not in bounded and "SortMergeJoin" in bounded
        assert nodes(plan(kpis.sales_by_region(sales_wide(star))), "BroadcastHashJoin") == 4
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_broadcast_bound_counts_bytes(spark, data_dir):
    star = read_star(spark, f"{data_dir}/sf0.001")
    sellers = star.sellers.select("seller_id", "name")
    # Two sellers of id (8 bytes) and name (its length plus 4) each.
    two = sellers.orderBy("seller_id").limit(2)
    expected = sum(8 + len((r["name"] or "").encode()) + 4 for r in two.collect())
    assert within_bound({"s": two}, 2, expected)["s"]
    assert not within_bound({"s": two}, 2, expected - 1)["s"]
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("starmart.broadcast.maxBytes", "16")
    try:
        assert "BroadcastHashJoin" not in plan(kpis.sales_by_region(sales_wide(star)))
    finally:
        spark.conf.unset("starmart.broadcast.maxBytes")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_shuffle_join_path_gives_same_results(spark, data_dir):
    from oracle import compare
    star = read_star(spark, f"{data_dir}/odd")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = sales_wide(star, max_rows=1)
        broadcast = sales_wide(star)
        for build in (kpis.headline_kpis, kpis.sales_by_region, kpis.top_customers, analytics.customer_value_table):
            ok, msg = compare(build(shuffled).collect(), build(broadcast).collect())
            assert ok, (build.__name__, msg)
        assert shuffled.count() == broadcast.count()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
