"""Rows that share their key are told from the others without moving these."""

from __future__ import annotations

from pyspark.sql.readwriter import DataFrameWriter

from starmart.operators import repeated
from starmart.operators.quality import dedupe_sales
from starmart.plans import publish, upsert
from starmart.schema import FACT_SALES


def sales(spark, rows):
    return spark.createDataFrame([(i, 20240101, 1, 2, 3, n, 5.0, 0.0, 4.0, 5.0, 1.0) for i, n in rows], FACT_SALES.raw_schema())


def test_rows_alone_with_their_key_are_not_shuffled(spark):
    once, shared = repeated.split_repeated(sales(spark, [(1, 1), (2, 1), (2, 2), (None, 1), (None, 1), (3, 1)]), "sale_id")
    assert sorted(r.sale_id for r in once.collect()) == [1, 3]
    assert [r.sale_id for r in shared.orderBy("sale_id").collect()] == [None, None, 2, 2]
    assert "hashpartitioning" not in once._jdf.queryExecution().executedPlan().toString()


def test_too_many_repeated_keys_to_broadcast_give_the_same_rows(spark, monkeypatch):
    monkeypatch.setattr(repeated, "KEY_SET_MAX_ROWS", 0)
    clean, conflicts = dedupe_sales(sales(spark, [(1, 1), (2, 1), (2, 2), (None, 1), (None, 1), (3, 1), (3, 1)]))
    assert sorted((r.sale_id or 0, r.quantity) for r in clean.collect()) == [(0, 1), (1, 1), (3, 1)]
    assert sorted((r.sale_id, r.quantity) for r in conflicts.collect()) == [(2, 1), (2, 2)]


def test_a_merge_writes_only_new_versions(spark, scratch):
    files = lambda: {r[0] for r in spark.read.parquet(f"{scratch}/versions").selectExpr("input_file_name()").collect()}
    upsert.merge_batch(sales(spark, [(1, 1), (2, 1)]), "a", scratch)
    before = files()
    upsert.merge_batch(sales(spark, [(1, 1), (2, 2), (2, 2), (3, 1)]), "b", scratch)
    assert before <= files()
    assert sorted((r.sale_id, r.quantity) for r in spark.read.parquet(f"{scratch}/versions").collect()) == [(1, 1), (2, 1), (2, 2), (3, 1)]


def test_partitioned_tables_are_written_without_a_sort(spark, scratch, monkeypatch):
    """A sort of wide rows before the write would spill."""
    seen, write = [], DataFrameWriter.parquet
    option = "spark.sql.maxConcurrentOutputFileWriters"
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, path, *a: (seen.append(int(spark.conf.get(option))), write(self, path, *a))[1])
    before = spark.conf.get(option)
    publish.publish({"t": spark.range(100).selectExpr("id", "id % 30 as year")}, scratch, {"t": ["year"]})
    assert seen[0] > 0 and spark.conf.get(option) == before
    assert publish.read_current(spark, scratch, "t").where("id % 30 = year").count() == 100
