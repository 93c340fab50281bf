"""Measures for every combination of the dashboard's filters, subtotals included.

Distinct customers can't be added up, so two passes are made. The first sums the sales of each combination
of all four attributes and numbers the attributes' values; a combination becomes one integer with a field
for each attribute, and clearing fields gives its subtotals. The second gathers the combinations of each
customer and product, of which each subtotal counts once.
"""

from __future__ import annotations

from functools import reduce
from itertools import product
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.wide import broadcast_max_rows, within_bound
from starmart.session import shared_dir

CUBE_ATTRIBUTES = ("year_month", "customer_region", "customer_segment", "category")
ROWS_PER_TASK = 1_000_000
_SUMS = {"total_revenue": "revenue", "total_profit": "profit", "units": "quantity"}


def _number_combinations(finest: DataFrame) -> tuple[DataFrame, list[int]]:
    """``finest`` with each row's ``code``, and the bits of each attribute in it. A null's field is 0."""
    values = finest.agg(*[F.array_sort(F.collect_set(c)).alias(f"_{c}") for c in CUBE_ATTRIBUTES])
    widths = [int(n).bit_length() for n in values.select(*[F.size(f"_{c}") for c in CUBE_ATTRIBUTES]).first()]
    if sum(widths) > 63:
        raise ValueError(f"too many different values of {', '.join(CUBE_ATTRIBUTES)}")
    code, fields, shift = F.lit(0).cast("bigint"), [], 0
    for c, width in zip(CUBE_ATTRIBUTES, widths):
        number = F.coalesce(F.array_position(f"_{c}", F.col(c)), F.lit(0)).cast("bigint")
        code, shift = code + F.shiftleft(number, shift), shift + width
        fields.append(((1 << width) - 1) << (shift - width))
    return finest.crossJoin(F.broadcast(values)).select(*finest.columns, code.alias("code")), fields


def _members(wide: DataFrame, coded: DataFrame, tasks: int) -> DataFrame:
    """Each customer and product (``kind``, ``id``) with the ``codes`` of its sales. Rows are dealt by id and
    code first, so that a customer with a large share of the sales doesn't fill one task."""
    known = coded.select("code", *[F.col(c).alias(f"_{c}") for c in CUBE_ATTRIBUTES])
    known = F.broadcast(known) if within_bound({"codes": known}, broadcast_max_rows(wide.sparkSession))["codes"] else known
    rows = wide.join(known, reduce(and_, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in CUBE_ATTRIBUTES])).select(
        "code", F.inline(F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(key).cast("bigint").alias("id"))
                                   for kind, key in enumerate(("customer_id", "product_id"))]))).where(F.col("id").isNotNull())
    once = rows.repartition(tasks, "kind", "id", "code").distinct()
    return once.repartition(tasks, "kind", "id").groupBy("kind", "id").agg(F.collect_list("code").alias("codes"))


def dashboard_cube(wide: DataFrame) -> DataFrame:
    """One row for each subset of the four attributes and each combination of their non-null values:
    sums, transactions and exact numbers of distinct customers and products. An attribute that isn't in
    the subset is null, which means all. The row over everything is there even without sales."""
    shared_dir(wide.sparkSession)
    finest = wide.groupBy(*CUBE_ATTRIBUTES).agg(
        *[F.sum(c).alias(c) for c in _SUMS.values()], F.count(F.lit(1)).alias("transactions")).checkpoint()
    coded, fields = _number_combinations(finest)
    sales = finest.agg(F.coalesce(F.sum("transactions"), F.lit(0))).first()[0]
    masks = [sum(f for f, kept in zip(fields, subset) if kept) for subset in product((False, True), repeat=len(fields))]

    def subtotals(code: Column) -> Column:
        """A null's field is 0 already, so clearing it gives a subtotal that is there anyway."""
        return F.array(*[code.bitwiseAND(F.lit(m).cast("bigint")) for m in masks])

    sums = coded.select("*", F.explode(F.array_distinct(subtotals(F.col("code")))).alias("at")).groupBy("at").agg(
        *[F.max(F.when(F.col("at").bitwiseAND(F.lit(f).cast("bigint")) != 0, F.col(c))).alias(c) for c, f in zip(CUBE_ATTRIBUTES, fields)],
        *[F.sum(c).alias(c) for c in _SUMS.values()], F.sum("transactions").alias("transactions"))
    tasks = max(wide.sparkSession.sparkContext.defaultParallelism, 1 + 2 * sales // ROWS_PER_TASK)
    distinct = _members(wide, coded, tasks).select(
        "kind", F.explode(F.array_distinct(F.flatten(F.transform("codes", subtotals)))).alias("at")).groupBy("at").agg(
        F.count_if(F.col("kind") == 0).alias("unique_customers"), F.count_if(F.col("kind") == 1).alias("products_sold"))
    nothing = wide.sparkSession.range(1).select(F.col("id").alias("at"))
    counts = ("transactions", "unique_customers", "products_sold")
    return (sums.unionByName(distinct, allowMissingColumns=True).unionByName(nothing, allowMissingColumns=True).groupBy("at").agg(
        *[F.max(c).alias(c) for c in CUBE_ATTRIBUTES],
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint" if c == "quantity" else "double").alias(name) for name, c in _SUMS.items()],
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts]).select(*CUBE_ATTRIBUTES, *_SUMS, *counts))
