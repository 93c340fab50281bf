"""Jobs that are stopped between their steps, or run again over other data."""

from __future__ import annotations

import pytest

from starmart.plans import upsert, warehouse
from starmart.schema import FACT_SALES, wide_schema


def sales(spark, ids):
    return spark.createDataFrame([(i, 20240101, 1, 2, 3, 1, 5.0, 0.0, 4.0, 5.0, 1.0) for i in ids], FACT_SALES.raw_schema())


def stored_ids(spark, root):
    return sorted(r.sale_id for r in upsert.current_sales(spark, root).collect())


def test_upsert_stopped_after_staging_keeps_later_batches(spark, scratch):
    upsert.stage_batch(sales(spark, [1, 2, 3]), "a", scratch)  # stopped before its buckets are replaced
    assert upsert.merge_batch(sales(spark, [4, 5, 6]), "b", scratch)
    assert stored_ids(spark, scratch) == [1, 2, 3, 4, 5, 6]
    assert not upsert.merge_batch(sales(spark, [1, 2, 3]), "a", scratch)  # delivered again
    assert stored_ids(spark, scratch) == [1, 2, 3, 4, 5, 6]


def test_upsert_stopped_before_its_last_log_entry(spark, scratch, monkeypatch):
    record = upsert._record

    def stop(spark, root, name, *entry):
        if name == "processed":
            raise KeyboardInterrupt
        record(spark, root, name, *entry)

    monkeypatch.setattr(upsert, "_record", stop)
    with pytest.raises(KeyboardInterrupt):
        upsert.merge_batch(sales(spark, [1, 2]), "a", scratch)
    monkeypatch.setattr(upsert, "_record", record)
    assert upsert.merge_batch(sales(spark, [2, 3]), "b", scratch)
    assert not upsert.merge_batch(sales(spark, [1, 2]), "a", scratch)
    assert stored_ids(spark, scratch) == [1, 2, 3]


def test_a_batch_rewrites_only_its_range_of_ids(spark, scratch):
    upsert.merge_batch(sales(spark, [1, 2, 11, 12]), "a", scratch, bucket_ids=10)
    before = {r[0] for r in spark.read.parquet(f"{scratch}/versions").where("bucket = 0").selectExpr("input_file_name()").collect()}
    upsert.merge_batch(sales(spark, [13, 21]), "b", scratch, bucket_ids=10)
    after = {r[0] for r in spark.read.parquet(f"{scratch}/versions").where("bucket = 0").selectExpr("input_file_name()").collect()}
    assert before == after and stored_ids(spark, scratch) == [1, 2, 11, 12, 13, 21]


def test_storing_the_wide_table_replaces_all_years(spark, scratch):
    def wide(years):
        return spark.createDataFrame([tuple(y if f.name == "year" else None for f in wide_schema()) for y in years], wide_schema())

    warehouse.store_sales_wide(wide([2023, 2024]), scratch)
    warehouse.store_sales_wide(wide([2024]), scratch)
    assert [r.year for r in warehouse.read_sales_wide(spark, scratch).collect()] == [2024]
    warehouse.store_sales_wide(wide([]), scratch)
    empty = warehouse.read_sales_wide(spark, scratch)
    assert empty.count() == 0 and len(empty.columns) == 31
