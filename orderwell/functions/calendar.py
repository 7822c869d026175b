"""Calendar attributes of a date column."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Named double-day sale events (month = day); every other double day is "N.N Sale".
SALE_EVENT_NAMES = {
    1: "1.1 New Year Sale",
    6: "6.6 Mid-Year Sale",
    9: "9.9 Super Shopping Day",
    11: "11.11 Singles Day",
    12: "12.12 Birthday Sale",
}

# Fixed-date public holidays as (month, day): New Year, Reunification Day, Labour Day,
# National Day. Lunar holidays are not covered.
FIXED_HOLIDAYS = [(1, 1), (4, 30), (5, 1), (9, 2)]

NAME_WIDTH = 9


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_key(d: Column | str) -> Column:
    """``yyyyMMdd`` as an int."""
    d = _col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def day_of_week_sunday0(d: Column | str) -> Column:
    """Sunday = 0 ... Saturday = 6."""
    return (F.dayofweek(_col(d)) - 1).cast("int")


def is_double_day(d: Column | str) -> Column:
    d = _col(d)
    return F.month(d) == F.dayofmonth(d)


def sale_event_name(d: Column | str) -> Column:
    """Name of the double-day sale on ``d``, NULL on other days."""
    d = _col(d)
    m = F.month(d)
    named = None
    for month, name in SALE_EVENT_NAMES.items():
        named = (F.when(m == month, F.lit(name)) if named is None
                 else named.when(m == month, F.lit(name)))
    generic = F.concat(m.cast("string"), F.lit("."), m.cast("string"), F.lit(" Sale"))
    return F.when(is_double_day(d), named.otherwise(generic))


def is_holiday(d: Column | str) -> Column:
    d = _col(d)
    md = F.month(d) * 100 + F.dayofmonth(d)
    return md.isin([m * 100 + day for m, day in FIXED_HOLIDAYS])


def date_parts(d: Column | str) -> dict[str, Column]:
    """Key, calendar parts, padded names, flags and period bounds, in table order."""
    d = _col(d)
    dow = day_of_week_sunday0(d)
    return {
        "date_key": date_key(d),
        "full_date": d,
        "year": F.year(d).cast("int"),
        "quarter": F.quarter(d).cast("int"),
        "month": F.month(d).cast("int"),
        "week_of_year": F.weekofyear(d).cast("int"),
        "day_of_month": F.dayofmonth(d).cast("int"),
        "day_of_week": dow,
        "month_name": F.rpad(F.date_format(d, "MMMM"), NAME_WIDTH, " "),
        "day_name": F.rpad(F.date_format(d, "EEEE"), NAME_WIDTH, " "),
        "month_abbr": F.date_format(d, "MMM"),
        "day_abbr": F.date_format(d, "EEE"),
        "is_weekend": dow.isin(0, 6),
        "is_weekday": ~dow.isin(0, 6),
        "is_double_day_sale": is_double_day(d),
        "sale_event_name": sale_event_name(d),
        "is_vn_holiday": is_holiday(d),
        "first_day_of_month": F.trunc(d, "month"),
        "last_day_of_month": F.last_day(d),
        "first_day_of_week": F.trunc(d, "week"),
    }


def relative_flags(d: Column | str, as_of: dt.date) -> dict[str, Column]:
    """Flags relative to the run date. Current month and year have no upper bound."""
    d = _col(d)
    today = F.lit(as_of)
    return {
        "is_today": d == today,
        "is_yesterday": d == F.date_sub(today, 1),
        "is_current_month": d >= F.trunc(today, "month"),
        "is_current_year": d >= F.trunc(today, "year"),
    }
