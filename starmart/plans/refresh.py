"""The whole refresh as one job: load the raw star, store the wide table of what was loaded and publish
the reports. Each finished step of a run is recorded, so a run that was stopped goes on where it was."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.wide import sales_wide
from starmart.plans.delivery import report_bundle
from starmart.plans.publish import current_version, new_version_id, read_published
from starmart.plans.warehouse import OUTCOMES, _star_tables, load_star_with_quarantine, read_loaded_star, store_sales_wide
from starmart.session import new_work_dir
from starmart.sources.star import read_star


def _once(spark: SparkSession, run_dir: str, step: str, action: Callable[[], str | None]) -> str | None:
    """Do a step of a run unless it is recorded as done; returns the result it had."""
    path = f"{run_dir}/{step}"
    try:
        done = spark.read.schema("result string").parquet(path).first()
    except AnalysisException:
        done = None
    if done:
        return done["result"]
    result = action()
    spark.createDataFrame([(result,)], "result string").coalesce(1).write.mode("append").parquet(path)
    return result


def refresh_reports(raw: dict[str, DataFrame], root: str, run: str | None = None) -> DataFrame:
    """Refresh everything under ``root`` from the raw tables and account for every raw sale.

    ``star`` receives the accepted rows and the quarantine, ``sales_wide`` the wide table of the
    accepted rows, and ``reports`` the nine report sections under one new stamp. Each is replaced
    only once its successor is complete. Returns rows, revenue and profit of the raw sales by outcome:
    ``loaded``, ``repeat`` or the load rule that failed.

    ``run`` names the run. Calling it again with the same name after a stop skips the steps that were
    finished, and gives the same tables. Without a name, every call is a new run.
    """
    spark, root = next(iter(raw.values())).sparkSession, root.rstrip("/")
    run_dir = f"{root}/runs/{run or new_version_id()}"
    star, wide = f"{root}/star", f"{root}/sales_wide"

    def load() -> str | None:
        load_star_with_quarantine(raw, star)
        return current_version(spark, star)

    def flatten() -> str | None:
        store_sales_wide(sales_wide(read_loaded_star(spark, star, loaded)), wide)
        return current_version(spark, wide)

    loaded = _once(spark, run_dir, "load", load)
    _once(spark, run_dir, "sales_wide", flatten)
    _once(spark, run_dir, "reports", lambda: str(report_bundle(spark, wide, f"{root}/reports").agg(F.sum("row_count")).first()[0]))
    return read_published(spark, star, "sales_outcomes", loaded, OUTCOMES)


def refresh_reports_job(spark: SparkSession, star_dir: str) -> DataFrame:
    return refresh_reports(_star_tables(read_star(spark, star_dir, spread_sales=True)), new_work_dir(spark, "refresh_reports"))
