"""Typed reads of export text: money, quantities and the two export time formats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderwell.schema import MONEY, WEIGHT

#: Text that starts with a month-first slash date such as ``1/4/2022``.
SLASH_DATE = r"^\d{1,2}/\d{1,2}/\d{4}"
SLASH_TIME_FORMAT = "M/d/yyyy H:mm[:ss]"
SLASH_DATE_FORMAT = "M/d/yyyy"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cast_or_null(c: Column | str, to: str, strict: bool = True) -> Column:
    """Strict casts fail the job on malformed text; lenient ones give NULL."""
    c = _col(c)
    return c.cast(to) if strict else c.try_cast(to)


def money(c: Column | str, strict: bool = True, default: int = 0) -> Column:
    """Amount text as decimal(18,2); NULL reads as ``default``."""
    return F.coalesce(cast_or_null(c, MONEY, strict), F.lit(default).cast(MONEY))


def weight(c: Column | str, strict: bool = True) -> Column:
    """Weight text as decimal(18,4); NULL reads as 0."""
    return F.coalesce(cast_or_null(c, WEIGHT, strict), F.lit(0).cast(WEIGHT))


def quantity(c: Column | str, strict: bool = True) -> Column:
    """Quantity text as int; NULL reads as 1."""
    return F.coalesce(cast_or_null(c, "int", strict), F.lit(1))


def export_time(c: Column | str, strict: bool = True) -> Column:
    """Export time text as timestamp_ntz.

    ``yyyy-MM-dd HH:mm[:ss]`` is cast directly; text starting with a slash date is read
    month first (``M/d/yyyy H:mm[:ss]``). Outer spaces don't matter.
    """
    c = F.trim(_col(c))
    if strict:
        slash = F.to_timestamp_ntz(c, F.lit(SLASH_TIME_FORMAT))
        iso = c.cast("timestamp_ntz")
    else:
        slash = F.try_to_timestamp(c, F.lit(SLASH_TIME_FORMAT)).cast("timestamp_ntz")
        iso = F.try_to_timestamp(c, F.lit("yyyy-MM-dd HH:mm[:ss]")).cast("timestamp_ntz")
    return F.when(c.rlike(SLASH_DATE), slash).otherwise(iso)


def export_day(c: Column | str) -> Column:
    """Calendar day of export time text: a leading slash date's first token is read month
    first, anything else is cast as an ISO date."""
    c = F.trim(_col(c))
    first_token = F.split_part(c, F.lit(" "), F.lit(1))
    return (F.when(c.rlike(SLASH_DATE), F.to_date(first_token, SLASH_DATE_FORMAT))
            .otherwise(c.cast("date")))
