"""Calendar attributes of a date, as the day-grain date dimension stores them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spanish month names, January to December.
MONTH_NAMES = ("Enero", "Febrero", "Marzo", "Abril", "Mayo", "Junio", "Julio", "Agosto",
               "Septiembre", "Octubre", "Noviembre", "Diciembre")

# Spanish day names, Monday to Sunday.
DAY_NAMES = ("Lunes", "Martes", "Miércoles", "Jueves", "Viernes", "Sábado", "Domingo")


def _names(values) -> Column:
    return F.array(*[F.lit(v) for v in values])


def date_key(d: Column) -> Column:
    """``yyyymmdd`` integer key of a date."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("bigint")


def month_name(d: Column) -> Column:
    return F.element_at(_names(MONTH_NAMES), F.month(d))


def day_name(d: Column) -> Column:
    # weekday(): Monday = 0 ... Sunday = 6
    return F.element_at(_names(DAY_NAMES), F.weekday(d) + 1)


def is_weekend(d: Column) -> Column:
    return F.weekday(d) >= 5


def day_order(name: Column) -> Column:
    """Position 1..7 of a Spanish day name (Monday first); unknown names sort last."""
    pos = F.array_position(_names(DAY_NAMES), name)
    return F.when(pos > 0, pos).otherwise(F.lit(8))


def calendar_attributes(d: Column) -> dict[str, Column]:
    """The nine date-dimension columns of a date, in declared order.

    The ISO week is kept beside the calendar year, so 2023-01-01 is year 2023, week 52.
    """
    return {
        "date_id": date_key(d),
        "calendar_date": d,
        "year": F.year(d),
        "quarter": F.quarter(d),
        "month": F.month(d),
        "month_name": month_name(d),
        "iso_week": F.weekofyear(d),
        "day_name": day_name(d),
        "is_weekend": is_weekend(d),
    }


def year_month(d: Column) -> Column:
    return F.date_format(d, "yyyy-MM")


def previous_month(ym: Column) -> Column:
    """'yyyy-MM' of the calendar month before ``ym`` ('2023-12' for '2024-01')."""
    return F.date_format(F.add_months(F.to_date(F.concat(ym, F.lit("-01"))), -1), "yyyy-MM")
