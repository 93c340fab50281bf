"""Data-quality checks: advisory warnings on the wide table and integrity rules on the star.

Advisory checks (shape, null profile, negative revenue, non-positive quantity) never
block anything; they report. Integrity checks (primary keys, foreign keys, column
rules) find the rows a warehouse would refuse, since Parquet tables enforce none
of these constraints themselves.

Each check is one aggregation (or an aggregation plus an anti-join), so a check over
the whole fact costs one scan and a shuffle of pre-aggregated rows.
"""

from __future__ import annotations

import unicodedata
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions.calendar import calendar_attributes, date_key, year_month
from starmart.operators.repeated import split_repeated
from starmart.schema import FACT_SALES, STAR, TableSpec


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


# --- advisory checks on the wide table ----------------------------------------------

def dq_shape(wide: DataFrame) -> DataFrame:
    return wide.agg(F.count(F.lit(1)).cast("bigint").alias("row_count"),
                    F.lit(len(wide.columns)).cast("int").alias("column_count"))


def is_missing(df: DataFrame, name: str) -> Column:
    col = F.col(name)
    if isinstance(df.schema[name].dataType, (T.DoubleType, T.FloatType)):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def dq_null_profile(wide: DataFrame) -> DataFrame:
    """Null (or NaN) count of every column that has any, in column order."""
    names = wide.columns
    counts = wide.agg(*[F.count_if(is_missing(wide, c)).cast("bigint").alias(c) for c in names])
    long = counts.unpivot([], names, "column_name", "null_count")
    position = F.array_position(F.array(*[F.lit(c) for c in names]), F.col("column_name"))
    return long.where(F.col("null_count") > 0).orderBy(position).select("column_name", "null_count")


def _rule(df: DataFrame, rule: str, violated: Column) -> DataFrame:
    return df.agg(F.count_if(violated).cast("bigint").alias("violations")).select(
        F.lit(rule).alias("rule"), "violations", (F.col("violations") == 0).alias("passed"))


def dq_negative_revenue(wide: DataFrame) -> DataFrame:
    return _rule(wide, "revenue_negative", F.col("revenue") < 0)


def dq_nonpositive_quantity(wide: DataFrame) -> DataFrame:
    return _rule(wide, "quantity_nonpositive", F.col("quantity") <= 0)


def advisory_metrics() -> list[Column]:
    """The four advisory checks as aggregate columns, for ``DataFrame.observe``."""
    return [
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.col("revenue") < 0).alias("revenue_negative"),
        F.count_if(F.col("quantity") <= 0).alias("quantity_nonpositive"),
    ]


# --- integrity rules of the star ----------------------------------------------------

def check_primary_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Key values held by more than one row, and the null key if any row has it."""
    parts = []
    for spec in STAR:
        counts = tables[spec.name].groupBy(F.col(spec.key).alias("key_value")).agg(
            F.count(F.lit(1)).cast("bigint").alias("rows"))
        parts.append(counts.where((F.col("rows") > 1) | F.col("key_value").isNull())
                     .select(F.lit(spec.name).alias("table_name"),
                             F.col("key_value").cast("bigint").alias("key_value"), "rows"))
    return _union_all(parts).orderBy("table_name", "key_value")


def check_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Non-null fact keys with no row in their dimension, with the fact rows holding them."""
    sales = tables[FACT_SALES.name]
    parts = []
    for fk, dim_name in FACT_SALES.foreign_keys.items():
        dim_spec = next(s for s in STAR if s.name == dim_name)
        used = (sales.where(F.col(fk).isNotNull()).groupBy(F.col(fk).alias("key_value"))
                .agg(F.count(F.lit(1)).cast("bigint").alias("rows")))
        known = tables[dim_name].select(F.col(dim_spec.key).alias("key_value")).distinct()
        parts.append(used.join(known, "key_value", "left_anti")
                     .select(F.lit(fk).alias("fk_column"), "key_value", "rows"))
    return _union_all(parts).orderBy("fk_column", "key_value")


def _decimal_bounds(declared: str) -> tuple[int, int]:
    precision, scale = declared[len("decimal("):-1].split(",")
    return int(precision), int(scale)


def decimal_misfit(col: Column, declared: str) -> Column:
    """True when a double is not exactly representable in ``declared`` decimal type:
    more decimals than the scale in its shortest text, or too many integer digits.

    Pure double arithmetic: x has at most s decimals in its shortest text exactly when
    ``rint(x * 10**s) / 10**s == x``, because IEEE division returns the double nearest
    to k / 10**s, which is the double whose shortest text is that decimal. NaN and
    infinities fail the integer-digit bound.
    """
    precision, scale = _decimal_bounds(declared)
    unit = F.lit(float(10 ** scale))
    fits_scale = (F.rint(col * unit) / unit) == col
    fits_digits = F.abs(col) < F.lit(float(10 ** (precision - scale)))
    return col.isNotNull() & ~(fits_scale & fits_digits)


def column_rule_columns(spec: TableSpec) -> list[tuple[str, str, Column]]:
    """(column, rule, violated) for every declared rule of a table."""
    rules = []
    for c in spec.columns:
        col = F.col(c.name)
        if not c.nullable:
            rules.append((c.name, "not_null", col.isNull()))
        if c.width is not None:
            rules.append((c.name, "max_length", F.char_length(col) > c.width))
        if c.declared.startswith("decimal"):
            rules.append((c.name, "decimal_fit", decimal_misfit(col, c.declared)))
    return rules


def check_column_rules(tables: dict[str, DataFrame]) -> DataFrame:
    """Violations per table, column and rule (not-null, width, decimal fit); only rules broken."""
    parts = []
    for spec in STAR:
        rules = column_rule_columns(spec)
        names = [f"{c}|{r}" for c, r, _ in rules]
        counts = tables[spec.name].agg(
            *[F.count_if(v).cast("bigint").alias(n) for n, (_, _, v) in zip(names, rules)])
        long = counts.unpivot([], names, "rule_key", "violations")
        parts.append(long.where(F.col("violations") > 0).select(
            F.lit(spec.name).alias("table_name"),
            F.split("rule_key", r"\|")[0].alias("column_name"),
            F.split("rule_key", r"\|")[1].alias("rule"),
            "violations"))
    return _union_all(parts).orderBy("table_name", "column_name", "rule")


# --- repeated sales -----------------------------------------------------------------

def duplicate_sales(sales: DataFrame) -> DataFrame:
    """Sale ids held by more than one row: copies and distinct versions."""
    distinct_rows = sales.groupBy(*FACT_SALES.names).agg(F.count(F.lit(1)).alias("copies"))
    return (distinct_rows.groupBy("sale_id")
            .agg(F.sum("copies").cast("bigint").alias("copies"),
                 F.count(F.lit(1)).cast("bigint").alias("versions"))
            .where(F.col("copies") > 1)
            .orderBy("sale_id"))


def dedupe_sales(sales: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(one row per sale id whose rows all agree, every distinct row of conflicting ids).

    Only rows that share their id are compared; the others are kept as they are read. Null sale
    ids are one id.
    """
    once, shared = split_repeated(sales.select(*FACT_SALES.names), "sale_id")
    versions = shared.distinct()
    agreed, conflicts = split_repeated(versions, "sale_id")
    return once.unionByName(agreed), conflicts


# --- text variants ------------------------------------------------------------------

@F.pandas_udf(T.StringType())
def normalise_text(values: pd.Series) -> pd.Series:
    """Unicode NFC, surrounding white space removed, lower case."""
    return values.map(
        lambda v: None if v is None else unicodedata.normalize("NFC", v).strip().lower())


# Grouping columns checked for spelling variants, per table.
TEXT_GROUP_COLUMNS = {
    "dim_customer": ("region", "segment", "city"),
    "dim_product": ("category", "subcategory", "brand"),
    "dim_seller": ("region", "zone"),
}


def text_variants(tables: dict[str, DataFrame]) -> DataFrame:
    """Raw values that share a normalised form with another raw value of their column.

    Values are counted first, so the normaliser runs once per distinct raw value.
    """
    parts = []
    for table, columns in TEXT_GROUP_COLUMNS.items():
        for column in columns:
            values = (tables[table].where(F.col(column).isNotNull())
                      .groupBy(F.col(column).alias("variant"))
                      .agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
                      .withColumn("normalised", normalise_text(F.col("variant"))))
            spread = Window.partitionBy("normalised")
            parts.append(values.withColumn("n_variants", F.count(F.lit(1)).over(spread))
                         .where(F.col("n_variants") >= 2)
                         .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                                 "normalised", "variant", "rows"))
    return _union_all(parts).orderBy("table_name", "column_name", "normalised", "variant")


# --- calendar -----------------------------------------------------------------------

CALENDAR_CHECKED = ("date_id", "year", "quarter", "month", "month_name", "iso_week", "day_name",
                    "is_weekend")


def calendar_consistency(dates: DataFrame) -> DataFrame:
    """Calendar rows whose attributes disagree with their date, and missing days."""
    expected = calendar_attributes(F.col("calendar_date"))
    checks = [
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("stored"),
                 expected[c].cast("string").alias("expected"),
                 (~F.col(c).eqNullSafe(expected[c])).alias("bad"))
        for c in CALENDAR_CHECKED
    ]
    mismatches = (dates.select(F.col("date_id").cast("bigint").alias("date_id"),
                               F.explode(F.array(*checks)).alias("c"))
                  .where("c.bad")
                  .select("date_id", "c.column_name", "c.stored", "c.expected"))
    span = dates.agg(F.min("calendar_date").alias("lo"), F.max("calendar_date").alias("hi"))
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("calendar_date"))
    present = dates.select("calendar_date").distinct()
    missing = days.join(present, "calendar_date", "left_anti").select(
        date_key(F.col("calendar_date")).alias("date_id"),
        F.lit("calendar_date").alias("column_name"),
        F.lit(None).cast("string").alias("stored"),
        F.date_format("calendar_date", "yyyy-MM-dd").alias("expected"))
    return mismatches.unionByName(missing).orderBy("date_id", "column_name")


def customers_without_sales(customers: DataFrame, sales: DataFrame) -> DataFrame:
    """Distinct customer ids that no sale refers to."""
    buyers = sales.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    return (customers.select("customer_id").distinct()
            .join(buyers, "customer_id", "left_anti").orderBy("customer_id"))


_BEFORE_ALL_DAYS = -10_000_000  # days since 1970


def late_sales_profile(sales: DataFrame, dates: DataFrame) -> DataFrame:
    """Sales whose day is earlier than the latest day of any sale with a smaller id, per
    month of their day: how many, and how many days late on average and at most. Each fact row
    counts once, also where the calendar repeats its day; sales without an id take no part.

    The latest day so far only changes at the first sale of some day. Those are one row per
    calendar day, so each sale looks its place up among them and the fact is never sorted.
    """
    days = dates.groupBy("date_id").agg(F.min("calendar_date").alias("calendar_date"))
    dated = (sales.where(F.col("sale_id").isNotNull()).select("sale_id", "date_id").join(days, "date_id")
             .where(F.col("calendar_date").isNotNull())
             .select("sale_id", F.unix_date("calendar_date").alias("day"),
                     year_month(F.col("calendar_date")).alias("year_month")))
    firsts = dated.groupBy("day").agg(F.min("sale_id").alias("first_id")).toPandas().astype("int64")
    firsts = firsts.sort_values("first_id")
    first_ids = firsts["first_id"].to_numpy()
    latest = np.concatenate([[_BEFORE_ALL_DAYS], firsts["day"].cummax().to_numpy()])

    @F.pandas_udf("int")
    def latest_before(sale_id: pd.Series) -> pd.Series:
        return pd.Series(latest[np.searchsorted(first_ids, sale_id.to_numpy())])

    late = dated.withColumn("days_late", latest_before("sale_id") - F.col("day")).where(F.col("days_late") > 0)
    return (late.groupBy("year_month")
            .agg(F.count(F.lit(1)).cast("bigint").alias("late_sales"),
                 F.avg("days_late").alias("mean_days_late"),
                 F.max("days_late").cast("int").alias("max_days_late"))
            .orderBy("year_month"))
