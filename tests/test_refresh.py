"""Refreshes that account for every sale and survive stops, replayed sales, and a dimension's history."""

from __future__ import annotations

import datetime as dt

import pytest

from fixtures import SALES
from starmart.plans import history
from starmart.plans.publish import publish, read_current, read_published
from starmart.plans.warehouse import loaded_star_wide_job, read_sales_wide
from starmart.schema import DIM_CUSTOMER


def tables(s):
    return {"dim_customer": s.customers, "dim_product": s.products, "dim_seller": s.sellers, "dim_date": s.dates, "fact_sales": s.sales}


# Sale 1 comes three times, 4 in two versions, 7 has an unknown customer and comes twice, 10 half a
# cent, 11 an unknown seller and customer, 12 nulls.
ROWS = [*SALES, SALES[0], SALES[0], (4, 20240229, 3, 3, 2, 5, 30.0, 0.0, 80.0, 150.0, 70.0), SALES[6],
        (10, 20240101, 1, 1, 1, 1, 1.0, 0.0, 1.0, 2.005, 1.0), (11, 20240101, 98, 1, 77, 1, 1.0, 0.0, 1.0, 1.0, 0.0),
        (12, None, None, None, None, None, None, None, None, None, None)]
OUTCOMES = {("repeat", 3, 270.0 + 270.0 + 12.0, 70.0 + 70.0 - 8.0), ("duplicate_key", 2, 270.0, 110.0), ("precision", 1, 2.005, 1.0),
            ("foreign_key", 2, 13.0, -8.0), ("loaded", 8, 270.0 + 114 + 48 + 147 + 30 + 0 - 150, 70.0 + 14 - 2 + 47 + 10 + 0 - 250)}


def outcomes(df):
    return {(r["outcome"], r["rows"], round(r["total_revenue"], 6), round(r["total_profit"], 6)) for r in df.collect()}


def new_rows(spark, spec, *rows):
    return spark.createDataFrame([(*row, *[None] * (len(spec.columns) - len(row))) for row in rows], spec.raw_schema())


def test_history_keeps_every_version(spark, scratch):
    days = [dt.date(2023, 1, 1), dt.date(2023, 6, 1), dt.date(2024, 1, 1)]
    extract = lambda *rows: new_rows(spark, DIM_CUSTOMER, *rows)
    first = extract((1, "Ana"), (2, "Luis"), (2, "Luis"), (3, "Eva"), (3, None), (None, "Nobody"))
    assert history.apply_extract(first, days[0], scratch)
    assert history.apply_extract(extract((1, "Ana"), (3, "eva"), (4, "Noa")), days[1], scratch)
    assert history.apply_extract(extract((1, "Ana", "a@example.com"), (2, "Luis"), (4, "Noa")), days[2], scratch)
    want = {(1, "Ana", None, days[0], days[2], False), (1, "Ana", "a@example.com", days[2], None, True), (2, "Luis", None, days[0], days[1], False),
            (2, "Luis", None, days[2], None, True), (3, None, None, days[0], days[1], False), (3, "eva", None, days[1], days[2], False),
            (4, "Noa", None, days[1], None, True)}
    read = lambda: [(r.customer_id, r.name, r.email, r.valid_from, r.valid_to, r.is_current) for r in history.read_history(spark, scratch).collect()]
    assert set(read()) == want and len(read()) == 7
    assert not history.apply_extract(first, days[0], scratch) and not history.apply_extract(extract(), days[2], scratch)
    assert set(read()) == want
    with pytest.raises(ValueError):
        history.apply_extract(first, dt.date(2023, 3, 1), scratch)
    assert history.apply_extract(extract(), dt.date(2024, 2, 1), scratch) and not any(r[-1] for r in read())


def test_a_version_can_keep_tables_of_another(spark, scratch):
    one = publish({"a": spark.range(2), "b": spark.range(3)}, scratch)
    two = publish({"a": spark.range(5, 6)}, scratch, onto=one, extend=("a",))
    count = lambda name, version: read_published(spark, scratch, name, version).count()
    assert [count("a", one), count("a", two), count("b", two)] == [2, 3, 3]
