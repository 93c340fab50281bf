"""Comparisons over time, per-group rankings, customer summaries and approximate aggregates.

Every function aggregates first (partial aggregation next to the scan, so a hot
customer or product is combined before the shuffle) and only then applies windows
or self-joins, which therefore run over one row per group, never over raw sales.
Windows without a partition key are used only on results bounded by the calendar
(one row per month or year).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.calendar import previous_month
from starmart.operators.indexing import count_below, rank_within
from starmart.operators.measures import breakdown, measure

PRODUCT_KEYS = ["product_id", "product_name", "category"]
SELLER_KEYS = ["seller_id", "seller_name", "seller_region"]


def _pct_change(current: str, prior: str):
    return F.try_divide(F.col(current) - F.col(prior), F.col(prior)) * F.lit(100.0)


def annual_growth(wide: DataFrame) -> DataFrame:
    """Yearly revenue with the prior year's revenue and the growth against it."""
    yearly = breakdown(wide, ["year"], ["total_revenue"], sort=False)
    prior = yearly.select((F.col("year") + 1).alias("year"), F.col("total_revenue").alias("prior_revenue"))
    return (yearly.join(prior, "year", "left")
            .select("year", "total_revenue", "prior_revenue",
                    _pct_change("total_revenue", "prior_revenue").alias("growth_pct"))
            .orderBy("year"))


def month_over_month(wide: DataFrame) -> DataFrame:
    """Monthly revenue against the previous calendar month ('2024-01' follows '2023-12')."""
    monthly = breakdown(wide, ["year_month"], ["total_revenue"], sort=False)
    prev = monthly.select(F.col("year_month").alias("prev_month"),
                          F.col("total_revenue").alias("prev_revenue"))
    return (monthly.withColumn("prev_month", previous_month(F.col("year_month")))
            .join(prev, "prev_month", "left")
            .select("year_month", "total_revenue", "prev_revenue",
                    _pct_change("total_revenue", "prev_revenue").alias("change_pct"))
            .orderBy("year_month"))


def running_revenue(wide: DataFrame) -> DataFrame:
    """Monthly revenue with its year-to-date and all-time running totals."""
    monthly = breakdown(wide, ["year_month"], ["total_revenue"], sort=False)
    upto = Window.unboundedPreceding, Window.currentRow
    in_year = Window.partitionBy(F.substring("year_month", 1, 4)).orderBy("year_month").rowsBetween(*upto)
    # One row per calendar month: bounded by the calendar, not by the data.
    all_time = Window.orderBy("year_month").rowsBetween(*upto)
    return monthly.select(
        "year_month", "total_revenue",
        F.sum("total_revenue").over(in_year).alias("ytd_revenue"),
        F.sum("total_revenue").over(all_time).alias("cumulative_revenue"),
    ).orderBy("year_month")


def seasonality_profile(wide: DataFrame) -> DataFrame:
    """Each calendar month's share of dated sales and revenue, pooled over the years."""
    monthly = (wide.where(F.col("month").isNotNull()).groupBy("month")
               .agg(F.min("month_name").alias("month_name"), measure("transactions"),
                    measure("total_revenue")))
    # At most twelve rows.
    everything = Window.partitionBy()
    return monthly.select(
        F.col("month").cast("int").alias("month"), "month_name", "transactions", "total_revenue",
        (F.col("transactions") / F.sum("transactions").over(everything) * 100.0)
        .alias("share_transactions_pct"),
        (F.try_divide(F.col("total_revenue"), F.sum("total_revenue").over(everything)) * 100.0)
        .alias("share_revenue_pct"),
    ).orderBy("month")


def customer_value_table(wide: DataFrame) -> DataFrame:
    """One row per customer id: spend, transactions, distinct products, first and last day."""
    return (wide.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
            .agg(measure("total_revenue"), measure("transactions"),
                 F.count_distinct("product_id").cast("bigint").alias("distinct_products"),
                 F.min("calendar_date").alias("first_purchase"),
                 F.max("calendar_date").alias("last_purchase")))


def customer_rfm_scores(wide: DataFrame, buckets: int = 5) -> DataFrame:
    """Recency, frequency and monetary scores of every customer id, 1 (lowest) to ``buckets``.

    Per customer: the latest dated purchase, the number of sales and the revenue (to
    cents). A customer's score on a measure is ``floor(buckets * below / n) + 1``, where
    ``below`` is the number of customers with a smaller value and ``n`` the number with a
    value, so equal values share a score. A customer with no dated sale has no recency
    score. ``rfm_score`` joins the three digits.

    The customer table is cut from the fact once (checkpointed in the shared folder).
    Each measure is reduced to one row per distinct value before its running count, and
    that count is range-partitioned, so no step gathers all customers into one task.
    """
    if buckets < 1:
        raise ValueError(f"buckets must be positive, got {buckets}")
    per_customer = (wide.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
                    .agg(F.max("calendar_date").alias("last_purchase"), measure("transactions"),
                         measure("total_revenue"))
                    .withColumn("_monetary", F.round("total_revenue", 2))
                    .checkpoint(eager=True))
    measures = (("last_purchase", "recency_score"), ("transactions", "frequency_score"),
                ("_monetary", "monetary_score"))
    totals = per_customer.agg(*[F.count(c).alias(c) for c, _ in measures]).first()
    out = per_customer
    for value_col, score_col in measures:
        values = (per_customer.where(F.col(value_col).isNotNull())
                  .groupBy(value_col).agg(F.count(F.lit(1)).alias("_n")))
        total = totals[value_col]
        scores = count_below(values, value_col, "_n", "_below").select(
            value_col,
            (F.floor(F.lit(buckets) * F.col("_below") / F.lit(max(total, 1))) + 1).cast("int").alias(score_col))
        out = out.join(scores, value_col, "left")
    return (out.select("customer_id", "last_purchase", "transactions", "total_revenue",
                       "recency_score", "frequency_score", "monetary_score",
                       F.concat_ws("", "recency_score", "frequency_score", "monetary_score")
                       .alias("rfm_score"))
            .withColumn("rfm_score", F.when(F.col("recency_score").isNotNull(), F.col("rfm_score")))
            .orderBy("customer_id"))


def new_customers_by_month(wide: DataFrame) -> DataFrame:
    """Customers whose first dated purchase falls in each month, and their revenue there."""
    per_month = (wide.where(F.col("customer_id").isNotNull() & F.col("calendar_date").isNotNull())
                 .groupBy("customer_id", "year_month").agg(measure("total_revenue")))
    # At most one row per customer and calendar month, so even the busiest customer's
    # window is small.
    first = Window.partitionBy("customer_id").orderBy("year_month")
    firsts = per_month.withColumn("nth", F.row_number().over(first)).where(F.col("nth") == 1)
    return (firsts.groupBy("year_month")
            .agg(F.count(F.lit(1)).cast("bigint").alias("new_customers"),
                 F.sum("total_revenue").cast("double").alias("their_revenue"))
            .orderBy("year_month"))


def customer_retention_by_cohort(wide: DataFrame) -> DataFrame:
    """For each first-purchase month (cohort) and each later month, how many of the
    cohort's customers bought again, and their share of the cohort.

    Everything is aggregated to one row per customer and month before the customer-level
    join, so the busiest customer contributes at most one row per calendar month.
    """
    active = (wide.where(F.col("customer_id").isNotNull() & F.col("calendar_date").isNotNull())
              .select("customer_id", "year_month").distinct())
    cohorts = active.groupBy("customer_id").agg(F.min("year_month").alias("cohort_month"))
    joined = active.join(cohorts, "customer_id")
    per_month = joined.groupBy("cohort_month", "year_month").agg(
        F.count(F.lit(1)).cast("bigint").alias("active_customers"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).cast("bigint").alias("cohort_size"))

    def month_start(c: str):
        return F.to_date(F.concat(F.col(c), F.lit("-01")))
    return (per_month.join(sizes, "cohort_month")
            .select("cohort_month", "year_month",
                    F.months_between(month_start("year_month"), month_start("cohort_month")).cast("int")
                    .alias("months_since"),
                    "active_customers", "cohort_size",
                    (F.col("active_customers") / F.col("cohort_size") * 100.0).alias("retention_pct"))
            .orderBy("cohort_month", "year_month"))


def loss_making_products(wide: DataFrame) -> DataFrame:
    """Product groups whose total profit is negative."""
    groups = breakdown(wide, PRODUCT_KEYS, ["total_revenue", "total_profit", "transactions"], sort=False)
    return groups.where(F.col("total_profit") < 0).orderBy(*PRODUCT_KEYS)


def top_products_per_category(wide: DataFrame, n: int = 3) -> DataFrame:
    """The n best-selling product groups of each category, numbered from 1.

    Spark applies the ``rank <= n`` limit per category before the shuffle, so a
    category with many products sends at most n rows per map task.
    """
    if n < 0:
        raise ValueError(f"n must be zero or positive, got {n}")
    groups = breakdown(wide, PRODUCT_KEYS, ["total_revenue", "units"], sort=False)
    order = Window.partitionBy("category").orderBy(
        F.col("total_revenue").desc(), F.col("product_id").asc(), F.col("product_name").asc())
    return (groups.withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= n)
            .select("category", F.col("rank").cast("int").alias("rank"), "product_id",
                    "product_name", "total_revenue", "units")
            .orderBy("category", "rank"))


def seller_rank_in_region(wide: DataFrame) -> DataFrame:
    """Every seller group ranked by revenue within its seller region, with its share.

    Ranks come from a range-partitioned numbering rather than a window per region, so
    a region holding most sellers is still ranked by many tasks. Region totals are one
    row per region.
    """
    groups = breakdown(wide, SELLER_KEYS, ["total_revenue", "transactions"], sort=False)
    ranked = rank_within(groups, "seller_region",
                         [F.col("total_revenue").desc(), F.col("seller_id").asc(), F.col("seller_name").asc()])
    totals = ranked.groupBy("seller_region").agg(F.sum("total_revenue").alias("_region_revenue"))
    return (ranked.join(totals, "seller_region")
            .select("seller_region", "seller_id", "seller_name", "total_revenue", "transactions",
                    F.col("rank").cast("int").alias("rank"),
                    (F.try_divide(F.col("total_revenue"), F.col("_region_revenue")) * 100.0).alias("share_pct"))
            .orderBy("seller_region", "rank"))


# --- approximate aggregates ---------------------------------------------------------

def approx_unique_customers(wide: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers per month (about 1 % standard error)."""
    return (wide.where(F.col("year_month").isNotNull() & F.col("customer_id").isNotNull())
            .groupBy("year_month")
            .agg(F.approx_count_distinct("customer_id", rsd).cast("bigint").alias("approx_customers"))
            .orderBy("year_month"))


def approx_ticket_quantiles(wide: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of revenue per sale in each category.

    The quantile sketch has a rank error of at most N / accuracy per category.
    """
    q = F.percentile_approx("revenue", [0.5, 0.9, 0.99], accuracy)
    return (wide.where(F.col("category").isNotNull() & F.col("revenue").isNotNull())
            .groupBy("category").agg(q.alias("q"))
            .select("category", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99"))
            .orderBy("category"))


def approx_top_products(wide: DataFrame, share: float = 0.01) -> DataFrame:
    """Products holding at least ``share`` of all units sold.

    Units per product are summed exactly with map-side combining, which is both
    cheaper and tighter than a frequency sketch on Spark; the grand total, a single row, is
    added up from the products' sums.
    """
    rows = wide.where(F.col("product_id").isNotNull() & F.col("quantity").isNotNull())
    per_product = rows.groupBy("product_id").agg(F.sum("quantity").cast("bigint").alias("est_units"))
    total = per_product.agg(F.sum("est_units").alias("_total")).withColumn("_k", F.lit(1))
    return (per_product.withColumn("_k", F.lit(1)).join(F.broadcast(total), "_k")
            .where(F.col("est_units") >= F.lit(share) * F.col("_total"))
            .select("product_id", "est_units")
            .orderBy(F.col("est_units").desc(), "product_id"))
