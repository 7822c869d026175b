"""Derived money, rate and time measures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderwell.schema import MONEY


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rate_pct(part: Column | str, whole: Column | str) -> Column:
    """100 x part / whole with 2 places, halves away from zero; 0 unless whole is positive.

    Both are counts or amounts of up to 2 places. The quotient is taken in whole
    hundredths and remainders, so it is rounded once and never through a longer fraction.
    """
    n = F.abs(_col(part).cast("decimal(22,2)") * 100).cast("decimal(24,0)") * F.lit(20000)
    d = F.nullif((_col(whole).cast("decimal(22,2)") * 100).cast("decimal(24,0)"), F.lit(0))
    doubled = n.cast("decimal(30,0)") + d
    hundredths = ((doubled - doubled % (d * 2)) / (d * 2)).cast("decimal(20,0)")
    signed = F.when(_col(part) < 0, -hundredths).otherwise(hundredths)
    return F.when(d > 0, signed / 100).otherwise(F.lit(0)).cast(MONEY)


def net_revenue(total_paid="total_paid", fixed_fee="fixed_fee", service_fee="service_fee",
                payment_fee="payment_fee") -> Column:
    """What the seller keeps: total paid less the fixed, service and payment fees."""
    return (_col(total_paid) - _col(fixed_fee) - _col(service_fee) - _col(payment_fee)).cast(MONEY)


def profit_margin(net: Column | str, original_price="original_price", quantity="quantity") -> Column:
    """100 x net revenue / list value, 2 places; 0 unless the list price is positive and
    NULL when the quantity is 0. Revenue over list value: there is no cost term."""
    net, price, qty = _col(net), _col(original_price), _col(quantity)
    ratio = F.try_divide(net, price * qty)
    return (F.when(price > 0, F.round(ratio * F.lit(100), 2))
            .otherwise(F.lit(0))).cast(MONEY)


def delivery_days(order_time="order_date", delivered="actual_delivery_date") -> Column:
    """Whole 24-hour periods from order to delivery, truncated toward zero."""
    o, a = _col(order_time), _col(delivered)
    return F.when(o.isNotNull() & a.isNotNull(),
                  F.timestamp_diff("DAY", o, a)).cast("int")


def delivery_status(expected="expected_delivery_date", delivered="actual_delivery_date") -> Column:
    e, a = _col(expected), _col(delivered)
    return (F.when(e.isNull() | a.isNull(), F.lit("Unknown"))
            .when(a <= e, F.lit("On Time")).otherwise(F.lit("Late")))


def discount_pct(list_price: Column | str, sale_price: Column | str) -> Column:
    """100 x (1 - sale / list), rounded once to 2 places; 0 unless the list price is positive."""
    return rate_pct(_col(list_price) - _col(sale_price), list_price)
