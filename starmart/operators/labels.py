"""One standard spelling for values that differ only in case, outer white space or Unicode form."""

from __future__ import annotations

import unicodedata
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.operators.quality import normalise_text

# Wide-table attribute: the dimension table and column it comes from.
LABELLED = {
    "customer_region": ("dim_customer", "region"), "customer_segment": ("dim_customer", "segment"),
    "category": ("dim_product", "category"), "subcategory": ("dim_product", "subcategory"), "brand": ("dim_product", "brand"),
    "seller_region": ("dim_seller", "region"), "seller_zone": ("dim_seller", "zone"),
}


@F.pandas_udf(T.StringType())
def _tidy(values: pd.Series) -> pd.Series:
    """Unicode NFC without outer white space."""
    return values.map(lambda v: None if v is None else unicodedata.normalize("NFC", v).strip())


def spellings(dimensions: dict[str, DataFrame]) -> DataFrame:
    """``attribute``, ``value`` and its standard ``label``, for every value of the labelled attributes.

    Of the spellings of one value, the one in most rows of its dimension becomes the label (ties: the
    smallest by code point), in composed Unicode form and without outer white space.
    """
    values = reduce(DataFrame.union, [
        dimensions[table].where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(attribute).alias("attribute"), "value", "rows") for attribute, (table, column) in LABELLED.items()])
    best = Window.partitionBy("attribute", "form").orderBy(F.desc("rows"), "value")
    return (values.withColumn("form", normalise_text("value")).withColumn("label", F.first("value").over(best))
            .select("attribute", "value", _tidy("label").alias("label")))


def standard_dimensions(dimensions: dict[str, DataFrame], standard: DataFrame) -> dict[str, DataFrame]:
    """The dimensions of the labelled attributes with standard spellings, all else unchanged."""
    out = {table: dimensions[table] for table, _ in LABELLED.values()}
    for attribute, (table, column) in LABELLED.items():
        own = standard.where((F.col("attribute") == attribute) & ~F.col("value").eqNullSafe(F.col("label"))).select(
            F.col("value").alias(column), F.col("label").alias("_label"))
        names = out[table].columns
        out[table] = out[table].join(own, column, "left").withColumn(column, F.coalesce("_label", column)).select(*names)
    return out


def sales_by_label(wide: DataFrame, standard: DataFrame) -> DataFrame:
    """For each attribute and label the number of spellings it unites, and revenue and transactions of
    the sales that have any of them."""
    pairs = F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).alias("value")) for a in LABELLED])
    sold = (wide.select("revenue", F.inline(pairs)).where(F.col("value").isNotNull()).groupBy("attribute", "value")
            .agg(F.sum("revenue").alias("revenue"), F.count(F.lit(1)).alias("n")))
    return standard.join(sold, ["attribute", "value"], "left").groupBy("attribute", "label").agg(
        F.count(F.lit(1)).alias("spellings"), F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("total_revenue"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("transactions"))
