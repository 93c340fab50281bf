"""Read the five raw star tables from a folder of Parquet landings.

Each table lands as ``<star_dir>/<table>.parquet`` (a file or a folder of parts).
Columns are selected by name, so extra landing columns are ignored and Spark prunes
everything a query does not use down to the Parquet scan.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from starmart.schema import DIM_CUSTOMER, DIM_DATE, DIM_PRODUCT, DIM_SELLER, FACT_SALES, TableSpec

SPREAD_TASKS_CONF = "starmart.spread.tasks"


class Star(NamedTuple):
    sales: DataFrame
    customers: DataFrame
    products: DataFrame
    sellers: DataFrame
    dates: DataFrame


def table_path(star_dir: str, table: str) -> str:
    return f"{star_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, star_dir: str, spec: TableSpec) -> DataFrame:
    return spark.read.parquet(table_path(star_dir, spec.name)).select(*spec.names)


def spread(df: DataFrame) -> DataFrame:
    """Hash ``df`` to as many tasks as the session setting ``starmart.spread.tasks`` names; without
    it, read it as it is.

    A landing written as one file with one row group is read by a single task. Whoever loads such
    a landing can set this; one written in parts needs no such shuffle.
    """
    tasks = df.sparkSession.conf.get(SPREAD_TASKS_CONF, None)
    return df.repartition(int(tasks), df.columns[0]) if tasks else df


def read_star(spark: SparkSession, star_dir: str, spread_sales: bool = False) -> Star:
    """The five tables of a star.

    ``spread_sales`` lets the session's setting spread the fact (see ``spread``). Use it
    for jobs that carry every fact column anyway: columns are not pruned below the
    spreading shuffle, so aggregations that read a few columns are better off without.
    """
    sales = read_table(spark, star_dir, FACT_SALES)
    return Star(
        sales=spread(sales) if spread_sales else sales,
        customers=read_table(spark, star_dir, DIM_CUSTOMER),
        products=read_table(spark, star_dir, DIM_PRODUCT),
        sellers=read_table(spark, star_dir, DIM_SELLER),
        dates=read_table(spark, star_dir, DIM_DATE),
    )
