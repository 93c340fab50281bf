"""Business KPIs over the wide analysis table: headline figures, trends, breakdowns, top-n.

All functions take the 31-column wide table and return a small result DataFrame
with the declared column types. Only the headline figures are rounded (half to
even, to cents, as the report shows them); grouped values are left unrounded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.calendar import day_order
from starmart.functions.numeric import round_half_even
from starmart.operators.measures import breakdown, by_revenue, measure

# Headline KPIs in report order; the money-valued ones are flagged as currency.
HEADLINE_KPIS = ("total_revenue", "total_profit", "total_cost", "avg_margin_pct", "avg_ticket",
                 "units", "transactions", "unique_customers", "products_sold")
CURRENCY_KPIS = ("total_revenue", "total_profit", "total_cost", "avg_ticket")
_ROUNDED = ("total_revenue", "total_profit", "total_cost", "avg_margin_pct", "avg_ticket")


def headline_kpis(wide: DataFrame) -> DataFrame:
    """One row of the nine headline KPIs over every wide row (null keys included)."""
    raw = wide.agg(
        *[measure(m) for m in ("total_revenue", "total_profit", "total_cost", "avg_margin_pct",
                               "avg_ticket", "units", "transactions")],
        F.count_distinct("customer_id").cast("bigint").alias("unique_customers"),
        F.count_distinct("product_id").cast("bigint").alias("products_sold"),
    )
    return raw.select(*[
        round_half_even(F.col(c)).alias(c) if c in _ROUNDED else F.col(c) for c in HEADLINE_KPIS
    ])


def executive_summary(headline: DataFrame) -> DataFrame:
    """The headline row as nine labelled rows (position, kpi, value, is_currency)."""
    as_double = headline.select(*[F.col(k).cast("double").alias(k) for k in HEADLINE_KPIS])
    long = as_double.unpivot([], list(HEADLINE_KPIS), "kpi", "value")
    positions = F.create_map(*[x for i, k in enumerate(HEADLINE_KPIS, 1) for x in (F.lit(k), F.lit(i))])
    return long.select(
        positions[F.col("kpi")].cast("int").alias("position"),
        F.col("kpi"),
        F.col("value").cast("double").alias("value"),
        F.col("kpi").isin(*CURRENCY_KPIS).alias("is_currency"),
    ).orderBy("position")


# --- trends -------------------------------------------------------------------------

def monthly_trend(wide: DataFrame) -> DataFrame:
    return breakdown(wide, ["year_month"],
                     ["total_revenue", "total_profit", "units", "transactions"])


def annual_comparison(wide: DataFrame) -> DataFrame:
    return breakdown(wide, ["year"], ["total_revenue", "total_profit", "units", "transactions"])


def sales_by_quarter(wide: DataFrame) -> DataFrame:
    return breakdown(wide, ["year", "quarter"],
                     ["total_revenue", "total_profit", "units", "transactions"])


def monthly_trend_by_category(wide: DataFrame) -> DataFrame:
    return breakdown(wide, ["year_month", "category"], ["total_revenue", "total_profit", "units"])


# --- breakdowns by one attribute ----------------------------------------------------

def sales_by_region(wide: DataFrame) -> DataFrame:
    keys = ["customer_region"]
    return breakdown(wide, keys, ["total_revenue", "total_profit", "transactions"], by_revenue(keys))


def sales_by_category(wide: DataFrame) -> DataFrame:
    keys = ["category"]
    return breakdown(wide, keys, ["total_revenue", "total_profit", "avg_margin_pct", "units"],
                     by_revenue(keys))


def sales_by_segment(wide: DataFrame) -> DataFrame:
    keys = ["customer_segment"]
    return breakdown(wide, keys, ["total_revenue", "total_profit", "transactions", "avg_discount"],
                     by_revenue(keys))


def sales_by_brand(wide: DataFrame) -> DataFrame:
    keys = ["brand"]
    return breakdown(wide, keys, ["total_revenue", "total_profit", "units", "avg_margin_pct"],
                     by_revenue(keys))


def sales_by_subcategory(wide: DataFrame) -> DataFrame:
    keys = ["category", "subcategory"]
    order = [F.col("category").asc(), F.col("total_revenue").desc(), F.col("subcategory").asc()]
    return breakdown(wide, keys, ["total_revenue", "total_profit", "units"], order)


def sales_by_seller_region(wide: DataFrame) -> DataFrame:
    keys = ["seller_region"]
    return breakdown(wide, keys, ["total_revenue", "total_profit", "transactions"], by_revenue(keys))


def sales_by_seller_zone(wide: DataFrame) -> DataFrame:
    return breakdown(wide, ["seller_region", "seller_zone"],
                     ["total_revenue", "total_profit", "transactions"])


def sales_by_weekday(wide: DataFrame) -> DataFrame:
    keys = ["day_name", "is_weekend"]
    return breakdown(wide, keys, ["total_revenue", "transactions", "avg_ticket"],
                     [day_order(F.col("day_name")), F.col("day_name"), F.col("is_weekend")])


def discount_vs_full_price(wide: DataFrame) -> DataFrame:
    return breakdown(wide, ["had_discount"],
                     ["total_revenue", "total_profit", "transactions", "avg_margin_pct"])


def category_region_matrix(wide: DataFrame) -> DataFrame:
    return breakdown(wide, ["category", "customer_region"],
                     ["total_revenue", "total_profit", "units"])


def segment_region_matrix(wide: DataFrame) -> DataFrame:
    return breakdown(wide, ["customer_segment", "customer_region"],
                     ["total_revenue", "transactions", "avg_discount"])


# --- top-n rankings -----------------------------------------------------------------

def top_products(wide: DataFrame, n: int = 10) -> DataFrame:
    keys = ["product_id", "product_name", "category"]
    return breakdown(wide, keys, ["total_revenue", "total_profit", "units"], by_revenue(keys), n)


def top_sellers(wide: DataFrame, n: int = 10) -> DataFrame:
    keys = ["seller_id", "seller_name", "seller_region"]
    return breakdown(wide, keys, ["total_revenue", "total_profit", "transactions"],
                     by_revenue(keys), n)


def top_customers(wide: DataFrame, n: int = 10) -> DataFrame:
    keys = ["customer_id", "customer_name", "customer_segment"]
    return breakdown(wide, keys, ["total_revenue", "transactions"], by_revenue(keys), n)

