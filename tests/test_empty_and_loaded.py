"""A star without sales, reports on a loaded star, and measured broadcast bounds."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import DataFrame
from starmart.operators.wide import within_bound
from starmart.plans.warehouse import ( read_sales_wide,
                                      store_sales_wide)


def _tables(s):
    return {"dim_customer": s.customers, "dim_product": s.products, "dim_seller": s.sellers,
            "dim_date": s.dates, "fact_sales": s.sales}


def test_unchanged_files_are_measured_once(spark, scratch, monkeypatch):
    spark.range(5).write.parquet(f"{scratch}/a b")
    frames = lambda: {"t": spark.read.parquet(f"{scratch}/a b"), "u": spark.read.parquet(f"{scratch}/a b").where("id > 1")}
    assert within_bound(frames(), 4) == {"t": False, "u": True}
    monkeypatch.setattr(DataFrame, "collect", None)  # no further job
    assert within_bound(frames(), 4) == {"t": False, "u": True}
    assert within_bound(frames(), 2) == {"t": False, "u": False}


def test_a_replaced_file_is_measured_again(spark, scratch):
    def small(rows):
        spark.range(rows).write.mode("overwrite").parquet(f"{scratch}/t")
        return within_bound({"t": spark.read.parquet(f"{scratch}/t")}, 10)["t"]
    assert small(5) and not small(50)
