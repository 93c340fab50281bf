"""Schema creation, all-or-nothing and row-level loads, refresh safety and CSV round trips."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from starmart.plans.publish import publish, read_current
from starmart.plans.warehouse import (create_star_schema, full_refresh,
                                      load_star_with_quarantine, read_sales_wide, store_sales_wide)
from starmart.plans.reports import wide_table
from starmart.schema import STAR
from starmart.sources.star import read_star


def _tables(star):
    return {"dim_customer": star.customers, "dim_product": star.products, "dim_seller": star.sellers,
            "dim_date": star.dates, "fact_sales": star.sales}


def test_create_star_schema_is_repeatable(spark, scratch):
    first = [tuple(r) for r in create_star_schema(spark, "starmart_test", f"{scratch}/db").collect()]
    second = [tuple(r) for r in create_star_schema(spark, "starmart_test", f"{scratch}/db").collect()]
    assert first == second and len(first) == 41
    assert ("dim_customer", 2, "name", "string", 100, False) in first
    assert ("fact_sales", 8, "discount", "decimal(5,2)", None, True) in first
    assert {t.name for t in spark.catalog.listTables("starmart_test")} == {s.name for s in STAR}


def test_quarantine_accounts_for_every_row(spark, data_dir, scratch):
    raw = _tables(read_star(spark, f"{data_dir}/odd"))
    report = load_star_with_quarantine(raw, scratch).collect()
    for r in report:
        assert r["rows_read"] == r["repeats_dropped"] + r["rows_loaded"] + r["rows_quarantined"]
    quarantine = read_current(spark, scratch, "quarantine")
    rules = {r[0] for r in quarantine.select("rule").distinct().collect()}
    assert rules <= {"not_null", "width", "precision", "duplicate_key", "foreign_key"}
    by_table = dict(quarantine.groupBy("table_name").count().collect())
    assert all(by_table.get(r["table_name"], 0) == r["rows_quarantined"] for r in report)
    # Accepted fact rows only refer to accepted dimension rows.
    fact = read_current(spark, scratch, "fact_sales")
    customers = read_current(spark, scratch, "dim_customer").select("customer_id")
    assert fact.where("customer_id IS NOT NULL").join(customers, "customer_id", "left_anti").count() == 0


def test_full_refresh_replaces_and_survives_failure(spark, data_dir, scratch):
    sellers = read_star(spark, f"{data_dir}/odd").sellers
    publish({"dim_seller": sellers.limit(2)}, scratch)
    refreshed = full_refresh(sellers, scratch, "dim_seller")
    assert refreshed.exceptAll(sellers).count() == 0 and sellers.exceptAll(refreshed).count() == 0

    def failing(df):
        return df.withColumn("name", F.when(F.col("seller_id") > 0, F.raise_error("boom")).otherwise(F.col("name")))
    with pytest.raises(Exception):
        full_refresh(sellers, scratch, "dim_seller", transform=failing)
    after = read_current(spark, scratch, "dim_seller")
    assert after.exceptAll(sellers).count() == 0 and sellers.exceptAll(after).count() == 0

    upper = full_refresh(sellers, scratch, "dim_seller", transform=lambda df: df.withColumn("name", F.upper("name")))
    assert upper.where(F.col("name") != F.upper("name")).count() == 0


def test_stored_wide_table_round_trip(spark, data_dir, scratch):
    wide = wide_table(spark, f"{data_dir}/sf0.001")
    found = store_sales_wide(wide, f"{scratch}/sw")
    back = read_sales_wide(spark, f"{scratch}/sw")
    assert back.columns == wide.columns
    assert found["row_count"] == wide.count() == back.count()
    assert back.exceptAll(wide).count() == 0
