"""Report jobs over the wide analysis table built from a star folder.

Every job builds the wide table lazily from the five landings (so Spark prunes each
scan to the columns the report needs) and applies one operator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.operators import analytics, cube, kpis, labels, outliers, planning, pricing, quality
from starmart.operators.wide import sales_wide as _flatten
from starmart.plans.publish import publish, read_current
from starmart.session import new_work_dir
from starmart.sources.star import read_star


def wide_table(spark: SparkSession, star_dir: str) -> DataFrame:
    """The 31-column analysis table of the star in ``star_dir`` (not stored)."""
    return _flatten(read_star(spark, star_dir))


# --- headline and the report breakdowns ----------------------------------------------

def headline_kpis(spark: SparkSession, star_dir: str) -> DataFrame:
    return kpis.headline_kpis(wide_table(spark, star_dir))


def executive_summary(spark: SparkSession, star_dir: str) -> DataFrame:
    return kpis.executive_summary(kpis.headline_kpis(wide_table(spark, star_dir)))


def monthly_trend(spark: SparkSession, star_dir: str) -> DataFrame:
    return kpis.monthly_trend(wide_table(spark, star_dir))


def annual_comparison(spark: SparkSession, star_dir: str) -> DataFrame:
    return kpis.annual_comparison(wide_table(spark, star_dir))


def sales_by_region(spark: SparkSession, star_dir: str) -> DataFrame:
    return kpis.sales_by_region(wide_table(spark, star_dir))


def sales_by_category(spark: SparkSession, star_dir: str) -> DataFrame:
    return kpis.sales_by_category(wide_table(spark, star_dir))


def sales_by_segment(spark: SparkSession, star_dir: str) -> DataFrame:
    return kpis.sales_by_segment(wide_table(spark, star_dir))


def top_products(spark: SparkSession, star_dir: str, n: int = 10) -> DataFrame:
    return kpis.top_products(wide_table(spark, star_dir), n)


def top_sellers(spark: SparkSession, star_dir: str, n: int = 10) -> DataFrame:
    return kpis.top_sellers(wide_table(spark, star_dir), n)


def top_customers(spark: SparkSession, star_dir: str, n: int = 10) -> DataFrame:
    return kpis.top_customers(wide_table(spark, star_dir), n)


# --- further breakdowns ---------------------------------------------------------------

def sales_by_brand(spark: SparkSession, star_dir: str) -> DataFrame:
    return kpis.sales_by_brand(wide_table(spark, star_dir))


def sales_by_subcategory(spark: SparkSession, star_dir: str) -> DataFrame:
    return kpis.sales_by_subcategory(wide_table(spark, star_dir))


def sales_by_seller_region(spark: SparkSession, star_dir: str) -> DataFrame:
    return kpis.sales_by_seller_region(wide_table(spark, star_dir))


def sales_by_seller_zone(spark: SparkSession, star_dir: str) -> DataFrame:
    return kpis.sales_by_seller_zone(wide_table(spark, star_dir))


def sales_by_quarter(spark: SparkSession, star_dir: str) -> DataFrame:
    return kpis.sales_by_quarter(wide_table(spark, star_dir))


def sales_by_weekday(spark: SparkSession, star_dir: str) -> DataFrame:
    return kpis.sales_by_weekday(wide_table(spark, star_dir))


def discount_vs_full_price(spark: SparkSession, star_dir: str) -> DataFrame:
    return kpis.discount_vs_full_price(wide_table(spark, star_dir))


def category_region_matrix(spark: SparkSession, star_dir: str) -> DataFrame:
    return kpis.category_region_matrix(wide_table(spark, star_dir))


def segment_region_matrix(spark: SparkSession, star_dir: str) -> DataFrame:
    return kpis.segment_region_matrix(wide_table(spark, star_dir))


def monthly_trend_by_category(spark: SparkSession, star_dir: str) -> DataFrame:
    return kpis.monthly_trend_by_category(wide_table(spark, star_dir))


# --- comparisons, rankings, customers ---------------------------------------------------

def annual_growth(spark: SparkSession, star_dir: str) -> DataFrame:
    return analytics.annual_growth(wide_table(spark, star_dir))


def month_over_month(spark: SparkSession, star_dir: str) -> DataFrame:
    return analytics.month_over_month(wide_table(spark, star_dir))


def running_revenue(spark: SparkSession, star_dir: str) -> DataFrame:
    return analytics.running_revenue(wide_table(spark, star_dir))


def seasonality_profile(spark: SparkSession, star_dir: str) -> DataFrame:
    return analytics.seasonality_profile(wide_table(spark, star_dir))


def top_products_per_category(spark: SparkSession, star_dir: str, n: int = 3) -> DataFrame:
    return analytics.top_products_per_category(wide_table(spark, star_dir), n)


def seller_rank_in_region(spark: SparkSession, star_dir: str) -> DataFrame:
    return analytics.seller_rank_in_region(wide_table(spark, star_dir))


def customer_value_table(spark: SparkSession, star_dir: str) -> DataFrame:
    return analytics.customer_value_table(wide_table(spark, star_dir))


def customer_rfm_scores(spark: SparkSession, star_dir: str) -> DataFrame:
    return analytics.customer_rfm_scores(wide_table(spark, star_dir))


def new_customers_by_month(spark: SparkSession, star_dir: str) -> DataFrame:
    return analytics.new_customers_by_month(wide_table(spark, star_dir))


def customer_retention_by_cohort(spark: SparkSession, star_dir: str) -> DataFrame:
    return analytics.customer_retention_by_cohort(wide_table(spark, star_dir))


def loss_making_products(spark: SparkSession, star_dir: str) -> DataFrame:
    return analytics.loss_making_products(wide_table(spark, star_dir))


def customers_without_sales(spark: SparkSession, star_dir: str) -> DataFrame:
    star = read_star(spark, star_dir)
    return quality.customers_without_sales(star.customers, star.sales)


def approx_unique_customers(spark: SparkSession, star_dir: str) -> DataFrame:
    return analytics.approx_unique_customers(wide_table(spark, star_dir))


def approx_ticket_quantiles(spark: SparkSession, star_dir: str) -> DataFrame:
    return analytics.approx_ticket_quantiles(wide_table(spark, star_dir))


def approx_top_products(spark: SparkSession, star_dir: str) -> DataFrame:
    return analytics.approx_top_products(wide_table(spark, star_dir))


# --- planning -----------------------------------------------------------------------------

def outlier_sales(spark: SparkSession, star_dir: str) -> DataFrame:
    return outliers.outlier_sales(read_star(spark, star_dir).sales)


def category_forecast(spark: SparkSession, star_dir: str) -> DataFrame:
    star = read_star(spark, star_dir)
    return planning.category_forecast(_flatten(star), star.sales, star.dates)


def revenue_change_drivers(spark: SparkSession, star_dir: str) -> DataFrame:
    star = read_star(spark, star_dir)
    return planning.revenue_change_drivers(_flatten(star), star.sales)


def dashboard_cube(spark: SparkSession, star_dir: str) -> DataFrame:
    """Store the cube of the star's wide table and read it back."""
    root = new_work_dir(spark, "dashboard_cube")
    publish({"dashboard_cube": cube.dashboard_cube(wide_table(spark, star_dir))}, root)
    return read_current(spark, root, "dashboard_cube")


def standard_labels(spark: SparkSession, star_dir: str) -> DataFrame:
    """Store the dimensions with standard spellings, and report the sales of each."""
    root, tables = new_work_dir(spark, "standard_labels"), _tables(spark, star_dir)
    publish({"spellings": labels.spellings(tables)}, root)
    standard = read_current(spark, root, "spellings")
    publish(labels.standard_dimensions(tables, standard), root)
    return labels.sales_by_label(wide_table(spark, star_dir), standard)


# --- pricing rules ------------------------------------------------------------------------

def price_lines(spark: SparkSession, star_dir: str) -> DataFrame:
    star = read_star(spark, star_dir, spread_sales=True)
    return pricing.price_lines(star.sales, star.products)


def amount_reconciliation(spark: SparkSession, star_dir: str) -> DataFrame:
    star = read_star(spark, star_dir, spread_sales=True)
    return pricing.amount_reconciliation(star.sales, star.products)


def unit_price_drift(spark: SparkSession, star_dir: str) -> DataFrame:
    star = read_star(spark, star_dir)
    return pricing.unit_price_drift(star.sales, star.products)


def price_drift_by_product(spark: SparkSession, star_dir: str) -> DataFrame:
    star = read_star(spark, star_dir)
    return pricing.price_drift_by_product(star.sales, star.products)


def discount_band_check(spark: SparkSession, star_dir: str) -> DataFrame:
    return pricing.discount_band_check(wide_table(spark, star_dir))


def markup_band_check(spark: SparkSession, star_dir: str) -> DataFrame:
    return pricing.markup_band_check(read_star(spark, star_dir).products)


# --- quality ------------------------------------------------------------------------------

def dq_shape(spark: SparkSession, star_dir: str) -> DataFrame:
    return quality.dq_shape(wide_table(spark, star_dir))


def dq_null_profile(spark: SparkSession, star_dir: str) -> DataFrame:
    return quality.dq_null_profile(wide_table(spark, star_dir))


def dq_negative_revenue(spark: SparkSession, star_dir: str) -> DataFrame:
    return quality.dq_negative_revenue(wide_table(spark, star_dir))


def dq_nonpositive_quantity(spark: SparkSession, star_dir: str) -> DataFrame:
    return quality.dq_nonpositive_quantity(wide_table(spark, star_dir))


def _tables(spark: SparkSession, star_dir: str) -> dict[str, DataFrame]:
    star = read_star(spark, star_dir)
    return {"fact_sales": star.sales, "dim_customer": star.customers, "dim_product": star.products,
            "dim_seller": star.sellers, "dim_date": star.dates}


def check_primary_keys(spark: SparkSession, star_dir: str) -> DataFrame:
    return quality.check_primary_keys(_tables(spark, star_dir))


def check_foreign_keys(spark: SparkSession, star_dir: str) -> DataFrame:
    return quality.check_foreign_keys(_tables(spark, star_dir))


def check_column_rules(spark: SparkSession, star_dir: str) -> DataFrame:
    return quality.check_column_rules(_tables(spark, star_dir))


def duplicate_sales(spark: SparkSession, star_dir: str) -> DataFrame:
    return quality.duplicate_sales(read_star(spark, star_dir, spread_sales=True).sales)


def late_sales_profile(spark: SparkSession, star_dir: str) -> DataFrame:
    star = read_star(spark, star_dir)
    return quality.late_sales_profile(star.sales, star.dates)


def text_variants(spark: SparkSession, star_dir: str) -> DataFrame:
    return quality.text_variants(_tables(spark, star_dir))


def calendar_consistency(spark: SparkSession, star_dir: str) -> DataFrame:
    return quality.calendar_consistency(read_star(spark, star_dir).dates)
