"""A dimension with its past: every version of every row, with the dates between which it held."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.plans.publish import current_version, publish, read_published
from starmart.schema import DIM_CUSTOMER, TableSpec


def one_row_per_key(rows: DataFrame, spec: TableSpec, largest: bool = False) -> DataFrame:
    """Of each non-null key's rows the smallest (or largest), comparing column by column in declared
    order, nulls first and text by code point."""
    pick = F.max if largest else F.min
    return (rows.where(F.col(spec.key).isNotNull()).groupBy(F.col(spec.key).alias("_key"))
            .agg(pick(F.struct(*spec.names)).alias("row")).select("row.*"))


def apply_extract(extract: DataFrame, on: dt.date, root: str, spec: TableSpec = DIM_CUSTOMER) -> bool:
    """Bring the history under ``root`` up to the complete extract of day ``on``.

    Rows that differ from the current version in any column, nulls and letter case included, start a new
    version on that day; rows missing from the extract end. A key that comes several times counts with
    its smallest row; rows without a key are ignored. An extract of a day that was already applied
    changes nothing (returns False), and one older than the last applied raises ``ValueError``.
    """
    spark, version = extract.sparkSession, current_version(extract.sparkSession, root)
    day, fields = F.lit(on), spec.raw_schema().add("valid_from", "date")
    current = spark.createDataFrame([], fields)
    if version:
        applied = {r.day for r in read_published(spark, root, "extracts", version).collect()}  # one row an extract
        if on in applied:
            return False
        if on < max(applied):
            raise ValueError(f"an extract of {max(applied)} was already applied; {on} is older")
        current = read_published(spark, root, "current", version, fields)
    others = spec.names[1:]
    old = current.select(F.struct(*fields.names).alias("old"), F.col(spec.key).alias("old_key"))
    new = one_row_per_key(extract, spec).select(F.struct(*spec.names).alias("new"), F.col(spec.key).alias("new_key"))
    both = old.join(new, F.col("old_key") == F.col("new_key"), "full")
    same = F.struct(*[f"old.{c}" for c in others]).eqNullSafe(F.struct(*[f"new.{c}" for c in others]))
    kept = F.col("old_key").isNotNull() & F.col("new_key").isNotNull() & same
    publish({"current": both.where(F.col("new_key").isNotNull()).select("new.*", F.when(kept, F.col("old.valid_from")).otherwise(day).alias("valid_from")),
             "closed": both.where(F.col("old_key").isNotNull() & ~kept).select("old.*", day.alias("valid_to")),
             "extracts": spark.createDataFrame([(on,)], "day date").coalesce(1)}, root, onto=version, extend=("closed", "extracts"))
    return True


def read_history(spark: SparkSession, root: str, spec: TableSpec = DIM_CUSTOMER) -> DataFrame:
    """All versions: the dimension's columns, ``valid_from``, ``valid_to`` (the day of the extract that
    changed or dropped it, else null) and ``is_current``."""
    fields = spec.raw_schema().add("valid_from", "date")
    current = read_published(spark, root, "current", schema=fields).withColumn("valid_to", F.lit(None).cast("date"))
    closed = read_published(spark, root, "closed", schema=spec.raw_schema().add("valid_from", "date").add("valid_to", "date"))
    return current.unionByName(closed).withColumn("is_current", F.col("valid_to").isNull())
