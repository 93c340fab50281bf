"""Telling rows that share their key with others from the rest.

Few rows of a fact share their id, and only they need to be grouped or compared. Counting keys
shuffles nothing but the keys, so the other rows, however wide, stay where they are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.wide import within_bound
from starmart.session import new_work_dir

KEY_SET_MAX_ROWS = 2_000_000


def repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """The values of ``key``, null included, that more than one row holds; kept in the shared folder."""
    path = f"{new_work_dir(df.sparkSession, 'repeated_keys')}/{key}"
    found = df.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).select(F.col(key).alias("_key"))
    found.write.parquet(path)
    return df.sparkSession.read.schema(found.schema).parquet(path)


def split_by_keys(df: DataFrame, key: str, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows of ``df`` whose key isn't in ``keys``, the others). Null equals null. ``keys`` is broadcast
    if a count proves it small; otherwise adaptive execution splits hot keys in the join."""
    found = F.broadcast(keys) if within_bound({key: keys}, KEY_SET_MAX_ROWS)[key] else keys
    same = df[key].eqNullSafe(found["_key"])
    return df.join(found, same, "left_anti"), df.join(found, same, "left_semi")


def split_repeated(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """(rows that are alone with their key, rows that share it with others)."""
    return split_by_keys(df, key, repeated_keys(df, key))
