"""Delivery jobs: the nine-section report bundle, the console KPI set and raw CSV exports."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starmart.operators import kpis
from starmart.operators import report_groups as groups_op
from starmart.operators.wide import sales_wide
from starmart.plans.warehouse import read_sales_wide, store_sales_wide
from starmart.schema import STAR
from starmart.session import new_work_dir, run_stamp, shared_dir
from starmart.sources.csv import export_summary, write_raw_table
from starmart.sources.star import read_star

Section = Callable[[DataFrame], DataFrame]

# The report's sections in sheet order, built from the one-pass report groups;
# rankings show the top ten.
REPORT_SECTIONS: tuple[tuple[str, Section], ...] = (
    ("executive_summary", lambda g: kpis.executive_summary(groups_op.headline(g))),
    ("monthly_trend", groups_op.monthly_trend),
    ("annual_comparison", groups_op.annual_comparison),
    ("top_products", lambda g: groups_op.top_products(g, 10)),
    ("top_sellers", lambda g: groups_op.top_sellers(g, 10)),
    ("top_customers", lambda g: groups_op.top_customers(g, 10)),
    ("sales_by_region", groups_op.sales_by_region),
    ("sales_by_category", groups_op.sales_by_category),
    ("sales_by_segment", groups_op.sales_by_segment),
)

# The console's sections; rankings show the top five and there is no monthly trend.
CONSOLE_SECTIONS: tuple[tuple[str, Section], ...] = (
    ("headline_kpis", groups_op.headline),
    ("annual_comparison", groups_op.annual_comparison),
    ("top_products", lambda g: groups_op.top_products(g, 5)),
    ("top_sellers", lambda g: groups_op.top_sellers(g, 5)),
    ("top_customers", lambda g: groups_op.top_customers(g, 5)),
    ("sales_by_region", groups_op.sales_by_region),
    ("sales_by_category", groups_op.sales_by_category),
    ("sales_by_segment", groups_op.sales_by_segment),
)


def _write_groups(groups: DataFrame, out_root: str, minute: dt.datetime) -> str:
    """Write ``groups`` into the folder of the first free minute; return that folder."""
    while True:
        base = f"{out_root.rstrip('/')}/{run_stamp(minute)}"
        try:
            groups.write.mode("errorifexists").parquet(f"{base}/_groups")
            return base
        except AnalysisException as error:
            if error.getCondition() != "PATH_ALREADY_EXISTS":
                raise
        minute += dt.timedelta(minutes=1)


def report_bundle(spark: SparkSession, wide_path: str, out_root: str,
                  now: dt.datetime | None = None) -> DataFrame:
    """Write the nine sections from one stored wide table under ``<out_root>/<stamp>/``.

    The wide table is read once: a single grouping-sets pass writes every section's
    groups to ``<stamp>/_groups``, and each section is selected from that. The stamp
    (``yyyyMMdd_HHmm``) is taken once, at the start: the current minute, or the first later one
    that no run has. Older runs are left alone. Returns (position, section, row_count).
    """
    base = _write_groups(groups_op.report_groups(read_sales_wide(spark, wide_path)), out_root,
                         now or dt.datetime.now(dt.timezone.utc))
    groups = spark.read.parquet(f"{base}/_groups")

    def write(position: int, name: str, build: Section) -> tuple[int, str, int]:
        rows = Observation(f"report_{name}")
        (build(groups).observe(rows, F.count(F.lit(1)).alias("n")).coalesce(1)
         .write.mode("errorifexists").parquet(f"{base}/{name}"))
        return position, name, int(rows.get["n"])

    # The sections are independent small jobs over the grouped table; submit them together.
    with ThreadPoolExecutor(max_workers=len(REPORT_SECTIONS)) as pool:
        written = list(pool.map(lambda item: write(item[0], *item[1]), enumerate(REPORT_SECTIONS, 1)))
    return spark.createDataFrame(written, "position int, section string, row_count bigint")


def report_bundle_job(spark: SparkSession, star_dir: str) -> DataFrame:
    work = new_work_dir(spark, "report_bundle")
    wide_path = f"{work}/sales_wide"
    store_sales_wide(sales_wide(read_star(spark, star_dir, spread_sales=True)), wide_path)
    return report_bundle(spark, wide_path, f"{work}/reports")


def kpi_console(wide: DataFrame) -> DataFrame:
    """The console KPI set as (position, section, row): one JSON row per result line.

    The groups of all sections are computed in one pass and checkpointed in the
    shared folder, so the eight sections do not rescan the wide table.
    """
    shared_dir(wide.sparkSession)
    groups = groups_op.report_groups(wide).checkpoint(eager=True)
    parts = [build(groups).select(F.lit(pos).cast("int").alias("position"), F.lit(name).alias("section"),
                                F.to_json(F.struct("*")).alias("row"))
             for pos, (name, build) in enumerate(CONSOLE_SECTIONS, 1)]
    return reduce(DataFrame.unionByName, parts)


def kpi_console_job(spark: SparkSession, star_dir: str) -> DataFrame:
    return kpi_console(sales_wide(read_star(spark, star_dir)))


def export_raw_star(tables: dict[str, DataFrame], out_root: str) -> DataFrame:
    """Write the five raw tables as headered CSV folders (original headers), replacing
    older exports; return (table_name, header, data_rows) read back from disk."""
    spark = next(iter(tables.values())).sparkSession
    rows = []
    for spec in STAR:
        path = f"{out_root.rstrip('/')}/{spec.name}"
        write_raw_table(tables[spec.name], spec, path)
        header, count = export_summary(spark, path)
        rows.append((spec.name, header, count))
    return spark.createDataFrame(rows, "table_name string, header string, data_rows bigint")


def csv_sink_raw_job(spark: SparkSession, star_dir: str) -> DataFrame:
    star = read_star(spark, star_dir, spread_sales=True)
    tables = {"dim_customer": star.customers, "dim_product": star.products,
              "dim_seller": star.sellers, "dim_date": star.dates, "fact_sales": star.sales}
    return export_raw_star(tables, f"{new_work_dir(spark, 'csv_sink_raw')}/raw")
