"""Sales whose quantity is out of all proportion to what their product usually sells."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

OUTLIER_FACTOR = 100.0


def typical_quantities(sales: DataFrame) -> DataFrame:
    """``product_id`` and ``typical_quantity``, the exact median of the absolute quantity of its sales.

    Equal quantities are counted before the shuffle, and the median is read off the running counts. So
    a product that holds a third of all sales takes as many rows as it has different quantities.
    """
    counts = (sales.where(F.col("product_id").isNotNull() & F.col("quantity").isNotNull())
              .groupBy("product_id", F.abs(F.col("quantity").cast("bigint")).alias("q")).agg(F.count(F.lit(1)).alias("n")))
    product = Window.partitionBy("product_id")
    running = counts.select("product_id", "q", F.sum("n").over(product.orderBy("q")).alias("upto"), F.sum("n").over(product).alias("total"))
    middle = lambda rank: F.min(F.when(F.col("upto") >= rank, F.col("q")))
    return running.groupBy("product_id").agg(
        ((middle(F.ceil(F.col("total") / 2)) + middle(F.floor(F.col("total") / 2) + 1)) / 2).alias("typical_quantity"))


def _excessive(factor: float):
    return (F.col("typical_quantity") > 0) & (F.abs(F.col("quantity").cast("bigint")) > factor * F.col("typical_quantity"))


def outlier_sales(sales: DataFrame, factor: float = OUTLIER_FACTOR) -> DataFrame:
    """Every sale whose absolute quantity is more than ``factor`` times its product's median, with its
    share of the product's revenue in percent. Repeated rows are reported as often as they occur."""
    revenue = sales.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.sum("revenue").alias("product_revenue"), F.max(F.abs(F.col("quantity").cast("bigint"))).alias("largest"))
    # only products that have such a sale are joined to the fact
    products = typical_quantities(sales).join(revenue, "product_id").where(F.col("largest") > factor * F.col("typical_quantity"))
    share = F.col("revenue") / F.when(F.col("product_revenue") != 0, F.col("product_revenue")) * 100
    return sales.join(products, "product_id").where(_excessive(factor)).select(
        "sale_id", "product_id", "quantity", "typical_quantity", "revenue", share.alias("revenue_share_pct"))


def without_outliers(rows: DataFrame, sales: DataFrame, factor: float = OUTLIER_FACTOR) -> DataFrame:
    """``rows`` (with product and quantity) but for those that ``outlier_sales`` finds, medians taken over ``sales``."""
    kept = rows.join(typical_quantities(sales), "product_id", "left")
    return kept.where(~F.coalesce(_excessive(factor), F.lit(False))).select(*rows.columns)
