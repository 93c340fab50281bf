"""Run a Spark job and its reference SQL in DuckDB over the same star, and compare."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

STAR_TABLES = ("fact_sales", "dim_customer", "dim_product", "dim_seller", "dim_date")


def duckdb_rows(star_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in STAR_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{star_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def _norm(v, places: int):
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        # Sums of doubles depend on addition order; compare to a relative precision.
        if v == 0:
            return 0.0
        mag = math.floor(math.log10(abs(v)))
        return round(v, max(places - mag, 0)) if mag < places else float(f"{v:.{places}e}")
    if isinstance(v, dt.datetime):
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def normalise(rows, places: int = 6) -> list[tuple]:
    return [tuple(_norm(v, places) for v in r) for r in rows]


def _close(x, y, rel: float = 1e-9, abs_tol: float = 1e-6) -> bool:
    if isinstance(x, decimal.Decimal):
        x = float(x)
    if isinstance(y, decimal.Decimal):
        y = float(y)
    if isinstance(x, float) and isinstance(y, float):
        if math.isnan(x) or math.isnan(y):
            return math.isnan(x) and math.isnan(y)
        return math.isclose(x, y, rel_tol=rel, abs_tol=abs_tol)
    if isinstance(x, (dt.date, dt.datetime)) and isinstance(y, (dt.date, dt.datetime)):
        return x.isoformat() == y.isoformat()
    if isinstance(x, (int, float)) and isinstance(y, (int, float)) and not isinstance(x, bool):
        return math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol)
    return x == y


def _rows_close(a, b) -> bool:
    return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))


def compare(spark_rows, sql_rows, ordered: bool = False) -> tuple[bool, str]:
    """Rows equal as a multiset (or in order); doubles to a relative 1e-9, because sums of
    doubles depend on the order of addition."""
    a = [tuple(r) for r in spark_rows]
    b = [tuple(r) for r in sql_rows]
    if len(a) != len(b):
        return False, f"row counts {len(a)} != {len(b)}"
    if not ordered:
        def key(r):
            return repr(tuple(_norm(v, 6) for v in r))
        a, b = sorted(a, key=key), sorted(b, key=key)
    for i, (x, y) in enumerate(zip(a, b)):
        if not _rows_close(x, y):
            return False, f"row {i}: spark {x} != sql {y}"
    return True, ""
