"""The 31-column analysis table: every sale with its dimension attributes.

Each sale is left-joined on its four keys. An unmatched sale keeps null attributes;
a key held by k dimension rows repeats the sale k times (the star is not trusted
to have unique keys, so no join is ever removed).

Join strategy. A dimension is broadcast only after a count proves it has at most
``max_rows`` rows holding at most ``max_bytes`` of column data (one job measures all
four). A larger dimension is left to the planner: a sort-merge join whose hot keys (one corporate customer can hold a large share of
sales) adaptive query execution splits across tasks.
"""

from __future__ import annotations

from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions.calendar import year_month
from starmart.functions.numeric import ratio_pct, round_half_even
from starmart.schema import WIDE_NAMES
from starmart.sources.star import Star

BROADCAST_MAX_ROWS_CONF = "starmart.broadcast.maxRows"
DEFAULT_BROADCAST_MAX_ROWS = 1_000_000
BROADCAST_MAX_BYTES_CONF = "starmart.broadcast.maxBytes"
DEFAULT_BROADCAST_MAX_BYTES = 64 * 1024 * 1024


def broadcast_max_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_MAX_ROWS_CONF, str(DEFAULT_BROADCAST_MAX_ROWS)))


def broadcast_max_bytes(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_MAX_BYTES_CONF, str(DEFAULT_BROADCAST_MAX_BYTES)))


def _row_bytes(df: DataFrame):
    """Bytes of column data in a row: text and binary by length, other values 8 bytes."""
    parts = [F.coalesce(F.octet_length(F.col(f.name)), F.lit(0)) + 4
             if isinstance(f.dataType, (T.StringType, T.BinaryType)) else F.lit(8)
             for f in df.schema.fields]
    total = parts[0] if parts else F.lit(0)
    for p in parts[1:]:
        total = total + p
    return total.cast("bigint")


_MOST_FILES = 100  # more aren't looked up one by one; such a frame is measured each time
_MOST_SIZES = 10_000
_sizes: dict[tuple, tuple[int, int]] = {}  # rows and bytes of frames measured before


def _state(df: DataFrame) -> tuple | None:
    """What ``df`` computes and the length and modification time of every file it reads; None if
    it reads none, too many, or some that are gone."""
    spark, files = df.sparkSession, df.inputFiles()
    if not 0 < len(files) <= _MOST_FILES:
        return None
    try:
        found = []
        for name in sorted(files):
            path = spark._jvm.org.apache.hadoop.fs.Path(spark._jvm.java.net.URI(name))
            status = path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path)
            found.append((name, status.getLen(), status.getModificationTime()))
    except Py4JJavaError:
        return None
    return df.semanticHash(), *df.columns, *found


def within_bound(frames: dict[str, DataFrame], max_rows: int,
                 max_bytes: int | None = None) -> dict[str, bool]:
    """For each frame, whether it has at most ``max_rows`` rows and at most
    ``max_bytes`` of column data (default: the session's broadcast byte bound).

    One job measures all frames: each task counts its own rows and bytes, and only these sums
    are shuffled. Sizes are remembered while a frame's files stay as they are; replaced files are
    measured again.
    """
    if not frames:
        return {}
    if max_bytes is None:
        max_bytes = broadcast_max_bytes(next(iter(frames.values())).sparkSession)
    states = {name: _state(df) for name, df in frames.items()}
    sizes = {name: _sizes[state] for name, state in states.items() if state in _sizes}
    new = [df.agg(F.lit(name).alias("frame"), F.count(F.lit(1)).alias("n"), F.sum(_row_bytes(df)).alias("b"))
           for name, df in frames.items() if name not in sizes]
    if new:
        measured = {r["frame"]: (r["n"], r["b"] or 0) for r in reduce(DataFrame.unionByName, new).collect()}
        sizes |= measured
        if len(_sizes) > _MOST_SIZES:
            _sizes.clear()
        _sizes.update((states[name], size) for name, size in measured.items() if states[name])
    return {name: rows <= max_rows and size <= max_bytes for name, (rows, size) in sizes.items()}


def dimension_attributes(star: Star) -> dict[str, DataFrame]:
    """Join key -> the dimension columns the wide table takes, renamed."""
    return {
        "customer_id": star.customers.select(
            "customer_id",
            F.col("name").alias("customer_name"),
            F.col("region").alias("customer_region"),
            F.col("segment").alias("customer_segment")),
        "product_id": star.products.select(
            "product_id", F.col("name").alias("product_name"), "category", "subcategory", "brand"),
        "seller_id": star.sellers.select(
            "seller_id",
            F.col("name").alias("seller_name"),
            F.col("region").alias("seller_region"),
            F.col("zone").alias("seller_zone")),
        "date_id": star.dates.select(
            "date_id", "calendar_date", "year", "quarter", "month", "month_name", "day_name",
            "is_weekend"),
    }


def join_dimensions(sales: DataFrame, dims: dict[str, DataFrame],
                    broadcastable: dict[str, bool]) -> DataFrame:
    """Left-join ``sales`` to each dimension on its key, broadcasting the proven-small ones."""
    out = sales
    for key, dim in dims.items():
        right = F.broadcast(dim) if broadcastable.get(key, False) else dim
        out = out.join(right, on=key, how="left")
    return out


def add_derived_columns(df: DataFrame) -> DataFrame:
    """Row margin (half-even to cents), discount flag and year-month."""
    return df.withColumns({
        "margin_pct": round_half_even(ratio_pct(F.col("profit"), F.col("revenue"))),
        "had_discount": F.coalesce(F.col("discount") > 0, F.lit(False)),
        "year_month": year_month(F.col("calendar_date")),
    })


def sales_wide(star: Star, max_rows: int | None = None) -> DataFrame:
    """Flatten ``star`` into the 31-column analysis table (lazy; nothing is read yet
    beyond the check of the dimensions' sizes)."""
    spark = star.sales.sparkSession
    bound = broadcast_max_rows(spark) if max_rows is None else max_rows
    dims = dimension_attributes(star)
    small = within_bound(dims, bound)
    return flatten(star.sales, dims, small)


def flatten(sales: DataFrame, dims: dict[str, DataFrame], broadcastable: dict[str, bool]) -> DataFrame:
    """Join + derive + fix the column order. Works on batch and streaming ``sales``."""
    joined = join_dimensions(sales, dims, broadcastable)
    return add_derived_columns(joined).select(*WIDE_NAMES)
