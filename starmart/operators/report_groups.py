"""All report aggregates in one pass over the wide table.

The nine report sections group the same rows by eight different keys (plus the
grand total and two distinct-key counts). Instead of scanning the wide table once
per section, one ``GROUPING SETS`` aggregation computes additive partial measures
for every grouping at once; Spark expands each row once per grouping set and
combines map-side, so the shuffle carries one row per group and task. Sections are
then cheap selections over the (much smaller) grouped table.

Means are carried as sums and counts and divided at the end, which is how Spark's
``avg`` computes them too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.numeric import round_half_even
from starmart.operators.kpis import HEADLINE_KPIS
from starmart.operators.measures import by_revenue, check_top_n

# Grouping sets by name; "customer_key" and "product_key" give exact distinct counts.
GROUPINGS: dict[str, tuple[str, ...]] = {
    "total": (),
    "year_month": ("year_month",),
    "year": ("year",),
    "customer_region": ("customer_region",),
    "category": ("category",),
    "customer_segment": ("customer_segment",),
    "product": ("product_id", "product_name", "category"),
    "seller": ("seller_id", "seller_name", "seller_region"),
    "customer": ("customer_id", "customer_name", "customer_segment"),
    "customer_key": ("customer_id",),
    "product_key": ("product_id",),
}

GROUP_COLUMNS: tuple[str, ...] = tuple(dict.fromkeys(c for keys in GROUPINGS.values() for c in keys))


def _grouping_id(keys: tuple[str, ...]) -> int:
    """Spark's grouping_id(): one bit per grouping column, set when it is not grouped."""
    n = len(GROUP_COLUMNS)
    return sum(1 << (n - 1 - i) for i, c in enumerate(GROUP_COLUMNS) if c not in keys)


def report_groups(wide: DataFrame) -> DataFrame:
    """One row per group of every grouping set: ``grouping`` name, keys, partial measures."""
    sets = [[F.col(c) for c in keys] for keys in GROUPINGS.values()]
    grouped = wide.groupingSets(sets, *GROUP_COLUMNS).agg(
        F.grouping_id().alias("_gid"),
        F.sum("revenue").alias("revenue_sum"), F.count("revenue").alias("revenue_n"),
        F.sum("profit").alias("profit_sum"), F.sum("cost").alias("cost_sum"),
        F.sum("quantity").cast("bigint").alias("units_sum"), F.count(F.lit(1)).alias("rows"),
        F.sum("margin_pct").alias("margin_sum"), F.count("margin_pct").alias("margin_n"),
        F.sum("discount").alias("discount_sum"), F.count("discount").alias("discount_n"),
    )
    names = F.create_map(*[x for name, keys in GROUPINGS.items()
                           for x in (F.lit(_grouping_id(keys)), F.lit(name))])
    return grouped.withColumn("grouping", names[F.col("_gid")]).drop("_gid")


_MEASURES = {
    "total_revenue": lambda: F.coalesce(F.col("revenue_sum"), F.lit(0.0)),
    "total_profit": lambda: F.coalesce(F.col("profit_sum"), F.lit(0.0)),
    "total_cost": lambda: F.coalesce(F.col("cost_sum"), F.lit(0.0)),
    "units": lambda: F.coalesce(F.col("units_sum"), F.lit(0)).cast("bigint"),
    "transactions": lambda: F.coalesce(F.col("rows"), F.lit(0)).cast("bigint"),
    "avg_margin_pct": lambda: F.try_divide(F.col("margin_sum"), F.col("margin_n").cast("double")),
    "avg_ticket": lambda: F.try_divide(F.col("revenue_sum"), F.col("revenue_n").cast("double")),
    "avg_discount": lambda: F.try_divide(F.col("discount_sum"), F.col("discount_n").cast("double")),
}


def _m(name: str) -> Column:
    return _MEASURES[name]().alias(name)


def section(groups: DataFrame, grouping: str, measures: list[str],
            order: list[Column] | None = None, n: int | None = None) -> DataFrame:
    """The rows of one grouping (null keys dropped) with the named measures."""
    check_top_n(n)
    keys = list(GROUPINGS[grouping])
    rows = groups.where(F.col("grouping") == grouping)
    for k in keys:
        rows = rows.where(F.col(k).isNotNull())
    out = rows.select(*keys, *[_m(m) for m in measures])
    out = out.orderBy(*(order if order is not None else [F.col(k).asc() for k in keys]))
    return out.limit(n) if n is not None else out


def headline(groups: DataFrame) -> DataFrame:
    """One row, also for an empty wide table, whose groups hold no grand total."""
    partial = [c for c in groups.columns if c not in GROUP_COLUMNS and c != "grouping"]
    total = groups.where(F.col("grouping") == "total").agg(*[F.sum(c).alias(c) for c in partial]).select(
        *[_m(m) for m in ("total_revenue", "total_profit", "total_cost", "avg_margin_pct",
                          "avg_ticket", "units", "transactions")])
    distinct = groups.where(F.col("grouping").isin("customer_key", "product_key")).agg(
        F.count_if((F.col("grouping") == "customer_key") & F.col("customer_id").isNotNull())
        .cast("bigint").alias("unique_customers"),
        F.count_if((F.col("grouping") == "product_key") & F.col("product_id").isNotNull())
        .cast("bigint").alias("products_sold"))
    rounded = ("total_revenue", "total_profit", "total_cost", "avg_margin_pct", "avg_ticket")
    # Two single-row results side by side.
    both = total.withColumn("_k", F.lit(1)).join(distinct.withColumn("_k", F.lit(1)), "_k")
    return both.select(*[round_half_even(F.col(c)).alias(c) if c in rounded else F.col(c)
                         for c in HEADLINE_KPIS])


def monthly_trend(groups: DataFrame) -> DataFrame:
    return section(groups, "year_month", ["total_revenue", "total_profit", "units", "transactions"])


def annual_comparison(groups: DataFrame) -> DataFrame:
    return section(groups, "year", ["total_revenue", "total_profit", "units", "transactions"])


def sales_by_region(groups: DataFrame) -> DataFrame:
    return section(groups, "customer_region", ["total_revenue", "total_profit", "transactions"],
                   by_revenue(["customer_region"]))


def sales_by_category(groups: DataFrame) -> DataFrame:
    return section(groups, "category", ["total_revenue", "total_profit", "avg_margin_pct", "units"],
                   by_revenue(["category"]))


def sales_by_segment(groups: DataFrame) -> DataFrame:
    return section(groups, "customer_segment",
                   ["total_revenue", "total_profit", "transactions", "avg_discount"],
                   by_revenue(["customer_segment"]))


def top_products(groups: DataFrame, n: int = 10) -> DataFrame:
    return section(groups, "product", ["total_revenue", "total_profit", "units"],
                   by_revenue(list(GROUPINGS["product"])), n)


def top_sellers(groups: DataFrame, n: int = 10) -> DataFrame:
    return section(groups, "seller", ["total_revenue", "total_profit", "transactions"],
                   by_revenue(list(GROUPINGS["seller"])), n)


def top_customers(groups: DataFrame, n: int = 10) -> DataFrame:
    return section(groups, "customer", ["total_revenue", "transactions"],
                   by_revenue(list(GROUPINGS["customer"])), n)
