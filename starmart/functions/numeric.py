"""Rounding and exact-decimal helpers.

Two rounding rules are in play:

* Report figures (row margins, headline KPIs) are doubles rounded the way the
  original pandas reports rounded them: scale by 10**places, round half to even,
  unscale. Neither ``round`` (half up) nor ``bround`` (half even on the decimal
  text) reproduces that on doubles, ``rint`` does.
* Money recomputed from its inputs (price lines) is exact decimal arithmetic with
  half-up rounding to cents.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal types used to recompute amounts. Six places hold usual inputs (prices to the
# cent, list prices with a third decimal, discounts as fractions or percents) exactly,
# and keep the product quantity x price x (1 - discount) inside 38 digits, so Spark never
# drops scale mid-computation. Larger or finer inputs are taken as LONG_DECIMAL.
PRICE_DECIMAL = "decimal(16,6)"
RATE_DECIMAL = "decimal(9,6)"
QUANTITY_DECIMAL = "decimal(10,0)"
AMOUNT_DECIMAL = "decimal(20,2)"
LONG_DECIMAL = "decimal(38,20)"


def round_half_even(col: Column, places: int = 2) -> Column:
    """``rint(x * 10**places) / 10**places`` on doubles (12.345 -> 12.34, 8.345 -> 8.35)."""
    scale = float(10 ** places)
    return F.rint(col * F.lit(scale)) / F.lit(scale)


def ratio_pct(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator * 100`` as a double; null on a zero or null denominator."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double")) * F.lit(100.0)


def exact(col: Column, decimal_type: str = PRICE_DECIMAL) -> Column:
    """A double taken at the decimal value of its shortest text; null if ``decimal_type`` can't
    hold that value exactly."""
    value = col.try_cast(decimal_type)
    return F.when(value.cast("double") == col.cast("double"), value)


def round_half_up(col: Column, places: int = 2) -> Column:
    """Half-up rounding of an exact decimal."""
    return F.round(col, places)
