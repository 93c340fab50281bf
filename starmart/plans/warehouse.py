"""Warehouse jobs: declare the star, load it (all-or-nothing or row by row), refresh a
table, store the wide analysis table and de-duplicate sales.

Jobs that write take an explicit output root. The ``*_job`` variants take
``(spark, star_dir)`` and write into a fresh folder below the cluster's shared
folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starmart.operators import quality
from starmart.operators.load_rules import check_rows, to_declared
from starmart.operators.repeated import split_repeated
from starmart.operators.wide import sales_wide
from starmart.plans.publish import (current_version, new_version_id, publish, read_current, read_published, version_path,
                                    write_partitioned)
from starmart.schema import STAR, WIDE_NAMES, TableSpec, wide_schema
from starmart.session import new_work_dir
from starmart.sources.star import Star, read_star

log = logging.getLogger("starmart")


def _star_tables(star: Star) -> dict[str, DataFrame]:
    return {"dim_customer": star.customers, "dim_product": star.products,
            "dim_seller": star.sellers, "dim_date": star.dates, "fact_sales": star.sales}


# --- declared schema ------------------------------------------------------------------

def declared_schema(spark: SparkSession) -> DataFrame:
    """One row per declared column of the five tables, in load order."""
    rows = []
    for spec in STAR:
        for pos, c in enumerate(spec.columns, 1):
            rows.append((spec.name, pos, c.name, c.declared, c.width, c.nullable))
    return spark.createDataFrame(
        rows, "table_name string, position int, column_name string, data_type string, "
              "max_length int, nullable boolean")


def create_star_schema(spark: SparkSession, database: str = "starmart",
                       location: str | None = None) -> DataFrame:
    """Create the database and its five empty tables if absent (existing tables and
    their rows are left alone) and return the declared schema."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}{where}")
    for spec in STAR:
        cols = ", ".join(
            f"{c.name} {c.declared.upper()}{'' if c.nullable else ' NOT NULL'}" for c in spec.columns)
        spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.{spec.name} ({cols}) USING parquet")
    return declared_schema(spark)


def create_star_schema_job(spark: SparkSession, star_dir: str) -> DataFrame:
    """Declare the schema for the star in ``star_dir``; fails if one of its tables or columns is missing."""
    read_star(spark, star_dir)
    return create_star_schema(spark, location=new_work_dir(spark, "warehouse"))


# --- all-or-nothing load ------------------------------------------------------------------

def load_star(raw: dict[str, DataFrame], target_root: str) -> DataFrame:
    """Check every rule on all five raw tables; publish the typed star only if none fails.

    Output per table in load order: position, table_name, rows_read, violations, status
    ('loaded', or 'rejected' / 'not_loaded' when any table has violations).
    """
    spark = next(iter(raw.values())).sparkSession
    dims = {s.name: raw[s.name].select(s.key) for s in STAR if s.name != "fact_sales"}
    # All five tables are checked in one job: one aggregate row per table.
    per_table = [check_rows(raw[spec.name], spec, dims if spec.foreign_keys else None)
                 .agg(F.lit(spec.name).alias("table_name"), F.count(F.lit(1)).alias("n"),
                      F.count_if(F.col("failed_rule").isNotNull()).alias("bad"))
                 for spec in STAR]
    counted = {r["table_name"]: (int(r["n"]), int(r["bad"]))
               for r in reduce(DataFrame.unionByName, per_table).collect()}
    stats = [(spec.name, *counted[spec.name]) for spec in STAR]
    clean = all(bad == 0 for _, _, bad in stats)
    if clean:
        publish({s.name: to_declared(raw[s.name], s) for s in STAR}, target_root)
    return spark.createDataFrame(
        [(i, name, n, bad, "loaded" if clean else ("rejected" if bad else "not_loaded"))
         for i, (name, n, bad) in enumerate(stats, 1)],
        "position int, table_name string, rows_read bigint, violations bigint, status string")


def load_star_job(spark: SparkSession, star_dir: str) -> DataFrame:
    return load_star(_star_tables(read_star(spark, star_dir, spread_sales=True)),
                     new_work_dir(spark, "load_star"))


def read_loaded_star(spark: SparkSession, target_root: str, version: str | None = None) -> Star:
    """The star that a load published under ``target_root`` (last, unless ``version`` names another),
    in the column types that the wide table and the reports use."""
    version = version or current_version(spark, target_root)
    if version is None:
        raise FileNotFoundError(f"no star loaded under {target_root}")
    tables = {s.name: read_published(spark, target_root, s.name, version, s.declared_schema())
              .select(*[F.col(c.name).cast(c.raw).alias(c.name) for c in s.columns]) for s in STAR}
    return Star(sales=tables["fact_sales"], customers=tables["dim_customer"], products=tables["dim_product"],
                sellers=tables["dim_seller"], dates=tables["dim_date"])


# --- row-level load with quarantine ---------------------------------------------------

QUARANTINE = "table_name string, raw_row string, rule string"
OUTCOMES = "outcome string, rows bigint, total_revenue double, total_profit double"


def quarantine_rows(failed: DataFrame, spec: TableSpec) -> DataFrame:
    """Rows of ``spec`` with their ``failed_rule`` as the quarantine table keeps them."""
    return failed.select(F.lit(spec.name).alias("table_name"),
                         F.to_json(F.struct(*spec.names), {"ignoreNullFields": "false"}).alias("raw_row"),
                         F.col("failed_rule").alias("rule"))


def sales_outcomes(checked: DataFrame) -> DataFrame:
    """What became of the raw sales: rows, revenue and profit by outcome. ``checked`` has one row for
    equal sales, their number in ``_copies`` and the ``failed_rule``, if any. Copies beyond the first
    are repeats; the first is loaded or fails its rule."""
    parts = F.array(F.struct(F.lit("repeat").alias("outcome"), (F.col("_copies") - 1).alias("n")),
                    F.struct(F.coalesce("failed_rule", F.lit("loaded")).alias("outcome"), F.lit(1).cast("bigint").alias("n")))
    total = lambda amount: F.coalesce(F.sum(F.col(amount) * F.col("n")), F.lit(0.0))
    return (checked.select("revenue", "profit", F.inline(parts)).where(F.col("n") > 0).groupBy("outcome")
            .agg(F.sum("n").alias("rows"), total("revenue").alias("total_revenue"), total("profit").alias("total_profit")))


def _count_copies(rows: DataFrame, spec: TableSpec) -> DataFrame:
    return rows.groupBy(*spec.names).agg(F.count(F.lit(1)).alias("_copies"))


def load_star_with_quarantine(raw: dict[str, DataFrame], target_root: str) -> DataFrame:
    """Publish rows that pass the load rules and quarantine the others with their first
    failing rule. Exact repeats are kept once; dimensions are checked before the fact,
    whose keys must exist among the accepted dimension rows. Everything is published
    as one version, after all five tables are checked: the star, ``quarantine`` and
    ``sales_outcomes``.

    Each table's rules are evaluated once: the checked rows are staged (partitioned by
    outcome, accepted or quarantined) with their number of copies, and the row counts, the
    accepted rows, the quarantine and the fact's key lookups all read the staged rows.
    """
    spark = next(iter(raw.values())).sparkSession
    staging = f"{target_root.rstrip('/')}/staging/{new_version_id()}"
    accepted_keys: dict[str, DataFrame] = {}
    staged: dict[str, DataFrame] = {}
    for spec in STAR:
        if spec.foreign_keys:  # few of the fact's many rows share their key with others
            once, shared = split_repeated(raw[spec.name].select(*spec.names), spec.key)
            checked = check_rows(once.withColumn("_copies", F.lit(1).cast("bigint")), spec, accepted_keys, unique=True).unionByName(
                check_rows(_count_copies(shared, spec), spec, accepted_keys))
        else:
            checked = check_rows(_count_copies(raw[spec.name], spec), spec)
        outcome = F.when(F.col("failed_rule").isNull(), "accepted").otherwise("quarantined")
        write_partitioned(checked.withColumn("outcome", outcome), f"{staging}/{spec.name}", ["outcome"])
        # An explicit schema: an empty table stages a folder without data files.
        staged_schema = checked.schema.add("outcome", "string")
        staged[spec.name] = spark.read.schema(staged_schema).parquet(f"{staging}/{spec.name}")
        if not spec.foreign_keys:
            accepted_keys[spec.name] = staged[spec.name].where(F.col("outcome") == "accepted").select(spec.key)
    outputs = {s.name: to_declared(staged[s.name].where(F.col("outcome") == "accepted"), s) for s in STAR}
    outputs["quarantine"] = reduce(DataFrame.unionByName, [
        quarantine_rows(staged[spec.name].where(F.col("outcome") == "quarantined"), spec) for spec in STAR])
    outputs["sales_outcomes"] = sales_outcomes(staged["fact_sales"]).coalesce(1)
    publish(outputs, target_root)
    good = F.col("outcome") == "accepted"
    counted = {r["table_name"]: r for r in reduce(DataFrame.unionByName, [
        staged[spec.name].agg(F.lit(spec.name).alias("table_name"), F.coalesce(F.sum("_copies"), F.lit(0)).alias("read"),
                              F.count_if(good).alias("ok"), F.count_if(~good).alias("bad"))
        for spec in STAR]).collect()}
    rows = [(s.name, r["read"], r["read"] - r["ok"] - r["bad"], r["ok"], r["bad"])
            for s in STAR for r in [counted[s.name]]]
    return spark.createDataFrame(
        rows, "table_name string, rows_read bigint, repeats_dropped bigint, rows_loaded bigint, "
                "rows_quarantined bigint")


def load_star_with_quarantine_job(spark: SparkSession, star_dir: str) -> DataFrame:
    return load_star_with_quarantine(_star_tables(read_star(spark, star_dir, spread_sales=True)),
                                     new_work_dir(spark, "load_star_with_quarantine"))


def loaded_star_wide_job(spark: SparkSession, star_dir: str) -> DataFrame:
    """The wide table of the star as loaded: accepted rows only, read from the published tables."""
    root = new_work_dir(spark, "loaded_star_wide")
    load_star_with_quarantine(_star_tables(read_star(spark, star_dir, spread_sales=True)), root)
    return sales_wide(read_loaded_star(spark, root))


# --- full refresh -------------------------------------------------------------------------

def full_refresh(source: DataFrame, target_root: str, table: str,
                 transform: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Replace ``table`` under ``target_root`` with ``transform(source)`` in one step.

    The transform sees the whole source. The new contents become visible only once
    completely written; a failure leaves the previous contents readable.
    """
    staged = source.transform(transform) if transform else source
    publish({table: staged}, target_root)
    return read_current(source.sparkSession, target_root, table)


# --- wide table ----------------------------------------------------------------------------

def store_sales_wide(wide: DataFrame, path: str) -> dict[str, int]:
    """Write the wide table partitioned by year, replacing the previous one as a whole once
    it is complete, and report the advisory quality checks measured during the same pass
    (never blocking)."""
    metrics = Observation("sales_wide_quality")
    observed = wide.observe(
        metrics, *quality.advisory_metrics(),
        *[F.count_if(quality.is_missing(wide, c)).alias(f"nulls:{c}") for c in wide.columns])
    publish({"sales_wide": observed}, path, {"sales_wide": ["year"]})
    found = {k: int(v) for k, v in metrics.get.items()}
    nulls = {k[6:]: v for k, v in found.items() if k.startswith("nulls:") and v > 0}
    log.warning("sales_wide: %d rows x %d columns", found["row_count"], len(wide.columns))
    if nulls:
        log.warning("sales_wide: columns with nulls: %s", nulls)
    if found["revenue_negative"]:
        log.warning("sales_wide: %d rows with negative revenue", found["revenue_negative"])
    if found["quantity_nonpositive"]:
        log.warning("sales_wide: %d rows with quantity <= 0", found["quantity_nonpositive"])
    return found


def read_sales_wide(spark: SparkSession, path: str) -> DataFrame:
    """The stored wide table, columns in declared order (the year partition included)."""
    version = current_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"no wide table stored under {path}")
    return spark.read.schema(wide_schema()).parquet(version_path(path, version, "sales_wide")).select(*WIDE_NAMES)


def sales_wide_job(spark: SparkSession, star_dir: str) -> DataFrame:
    path = f"{new_work_dir(spark, 'sales_wide')}/sales_wide"
    store_sales_wide(sales_wide(read_star(spark, star_dir, spread_sales=True)), path)
    return read_sales_wide(spark, path)


# --- de-duplication -----------------------------------------------------------------------

def dedupe_sales(sales: DataFrame, conflicts_path: str) -> DataFrame:
    """One row per sale id whose rows all agree; conflicting ids' distinct rows are
    written to ``conflicts_path``."""
    clean, conflicts = quality.dedupe_sales(sales)
    conflicts.write.mode("overwrite").parquet(conflicts_path)
    return clean


def dedupe_sales_job(spark: SparkSession, star_dir: str) -> DataFrame:
    sales = read_star(spark, star_dir, spread_sales=True).sales
    return dedupe_sales(sales, f"{new_work_dir(spark, 'dedupe_sales')}/conflicts").orderBy("sale_id")

