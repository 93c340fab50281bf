"""Looking ahead and back by category: expected units of coming months, and why revenue changed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.outliers import without_outliers


def _month(text: Column) -> Column:
    """A ``yyyy-MM`` text as a number of months."""
    return F.substring(text, 1, 4).cast("int") * 12 + F.substring(text, 6, 2).cast("int") - 1


def category_forecast(wide: DataFrame, sales: DataFrame, dates: DataFrame, cutoff: str = "2024-09", horizon: int = 3) -> DataFrame:
    """Units that each category is expected to sell in the ``horizon`` months after ``cutoff``, beside
    those it sold (null after the calendar's end).

    A month is expected to sell what the same month sold a year before, times the growth since: the
    last months up to ``cutoff`` against the same months a year earlier. Both are taken over all categories,
    whose seasons are alike, and dealt by each category's share of the last twelve months. Without
    a year of history, it is the mean of the last three months. Sales after ``cutoff`` shape neither the forecast nor
    the limit above which a sale is left out as an outlier.
    """
    last = int(cutoff[:4]) * 12 + int(cutoff[5:7]) - 1
    dated = F.floor(F.col("date_id") / 100) <= int(cutoff.replace("-", ""))
    rows = wide.where(F.col("category").isNotNull() & F.col("year_month").isNotNull() & F.col("quantity").isNotNull())
    known = rows.where(F.col("year_month") <= cutoff)
    units = (without_outliers(known.select("category", "year_month", "product_id", "quantity"), sales.where(dated))
             .groupBy("category", _month(F.col("year_month")).alias("month")).agg(F.sum("quantity").alias("units")))
    months = {r.month: r.units for r in units.groupBy("month").agg(F.sum("units").alias("units")).collect()}  # one row a month
    past = [m for m in range(last - 11, last + 1) if m in months and m - 12 in months]
    before = sum(months[m - 12] for m in past)
    growth = sum(months[m] for m in past) / before if before > 0 else None
    level = sum(months.get(m, 0) for m in range(last - 2, last + 1)) / 3
    ahead = []
    for m in range(last + 1, last + horizon + 1):
        years = -(-(m - last) // 12)
        base = months.get(m - 12 * years)
        total = base * growth ** years if base is not None and growth is not None else level
        ahead.append((f"{m // 12:04d}-{m % 12 + 1:02d}", float(max(total, 0))))
    recent = F.coalesce(F.sum(F.when(F.col("month") > last - 12, F.col("units"))), F.lit(0))
    categories = known.select("category").distinct().join(units.groupBy("category").agg(recent.alias("own")), "category", "left")
    all_units = sum(months.get(m, 0) for m in range(last - 11, last + 1))
    share = F.coalesce(F.greatest(F.col("own"), F.lit(0)), F.lit(0)) / F.lit(float(all_units) if all_units > 0 else 1.0)
    expected = categories.select("category", share.alias("share"), F.explode(F.array(*[
        F.struct(F.lit(m).alias("year_month"), F.lit(total).alias("total")) for m, total in ahead])).alias("m")).select(
        "category", "m.year_month", (F.col("share") * F.col("m.total")).alias("forecast_units"))
    later = rows.where((F.col("year_month") > cutoff) & (F.col("year_month") <= ahead[-1][0]))
    sold = (without_outliers(later.select("category", "year_month", "product_id", "quantity"), sales)
            .groupBy("category", "year_month").agg(F.sum("quantity").alias("sold")))
    end = dates.agg(F.date_format(F.max("calendar_date"), "yyyy-MM")).first()[0] or ""
    return expected.join(sold, ["category", "year_month"], "left").select(
        "category", "year_month", "forecast_units", F.when(F.col("year_month") <= end, F.coalesce("sold", F.lit(0))).cast("bigint").alias("actual_units"))


def revenue_change_drivers(wide: DataFrame, sales: DataFrame, year: int | None = None) -> DataFrame:
    """How much of each category's change in revenue against the year before comes from more or fewer
    units, from other prices of its products and from another mix of them. Outlier sales are left out.
    ``year`` defaults to the latest one with sales."""
    year = year if year is not None else wide.agg(F.max("year")).first()[0]
    rows = wide.where(F.col("year").isin(year or 0, (year or 0) - 1)).select("category", "product_id", "year", "quantity", "revenue").dropna()
    now = F.col("year") == F.lit(year)
    total = lambda column, when: F.coalesce(F.sum(F.when(when, F.col(column))), F.lit(0))
    products = without_outliers(rows, sales).groupBy("category", "product_id").agg(
        total("quantity", now).alias("u"), total("quantity", ~now).alias("u0"),
        total("revenue", now).cast("double").alias("r"), total("revenue", ~now).cast("double").alias("r0"))
    price = F.when((F.col("u") > 0) & (F.col("u0") > 0), (F.col("r") / F.col("u") - F.col("r0") / F.col("u0")) * F.col("u"))
    categories = products.groupBy("category").agg(F.sum("u").alias("u"), F.sum("u0").alias("u0"), F.sum("r").alias("revenue"),
                                                  F.sum("r0").alias("prior_revenue"), F.coalesce(F.sum(price), F.lit(0.0)).alias("price"))
    volume = F.when(F.col("u0") > 0, (F.col("u") - F.col("u0")) * F.col("prior_revenue") / F.col("u0"))
    return categories.withColumn("volume", volume).select(
        "category", "prior_revenue", "revenue", F.round("volume", 2).alias("volume_effect"), F.round("price", 2).alias("price_effect"),
        F.round(F.col("revenue") - F.col("prior_revenue") - F.col("volume") - F.col("price"), 2).alias("mix_effect"))
