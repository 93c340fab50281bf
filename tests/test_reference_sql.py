"""Every report job against its reference SQL run in DuckDB, on the sf0.01 star and on
the small star with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest

from oracle import compare, duckdb_rows
from starmart.plans import reference_sql, reports, warehouse

JOBS = {name: getattr(reports, name) for name in reference_sql.available() if hasattr(reports, name)}
JOBS["dedupe_sales"] = warehouse.dedupe_sales_job

# Jobs whose row order is part of their result.
ORDERED = {"monthly_trend", "annual_comparison", "sales_by_region", "sales_by_category",
           "sales_by_segment", "top_products", "top_sellers", "top_customers", "sales_by_brand",
           "sales_by_subcategory", "sales_by_seller_region", "sales_by_seller_zone",
           "sales_by_quarter", "sales_by_weekday", "discount_vs_full_price",
           "category_region_matrix", "segment_region_matrix", "monthly_trend_by_category",
           "executive_summary", "dq_null_profile"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, data_dir, folder, name):
    star_dir = f"{data_dir}/{folder}"
    if not os.path.exists(f"{star_dir}/fact_sales.parquet"):
        pytest.skip(f"no star in {star_dir}")
    got = JOBS[name](spark, star_dir).collect()
    _, expected = duckdb_rows(star_dir, reference_sql.reference_sql(name))
    ok, msg = compare(got, expected, ordered=name in ORDERED)
    assert ok, msg


def test_every_sql_has_a_job():
    missing = [n for n in reference_sql.available() if n != "sales_wide" and n not in JOBS]
    assert missing == []
