"""Declared data checks of the warehouse and the freshness check of the landing table.

A check returns failing rows (not-null) or repeated values (unique); ``run_checks``
turns the declared list into one report row per check with one aggregate per table
and one grouped count per unique key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Declared checks: (table, check, column). 19 not-null and 11 unique.
DECLARED_CHECKS = [
    ("bronze_orders", "not_null", "order_id"),
    ("silver_orders", "not_null", "order_id"),
    ("silver_orders", "not_null", "order_date"),
    ("silver_orders", "not_null", "order_total_vnd"),
    ("silver_customers", "not_null", "customer_id"),
    ("silver_customers", "not_null", "buyer_username"),
    ("silver_customers", "unique", "customer_id"),
    ("silver_products", "not_null", "product_id"),
    ("silver_products", "unique", "product_id"),
    ("silver_dates", "not_null", "date_key"),
    ("silver_dates", "unique", "date_key"),
    ("dim_customer", "not_null", "customer_id"),
    ("dim_customer", "not_null", "buyer_username"),
    ("dim_customer", "unique", "customer_id"),
    ("dim_product", "not_null", "product_id"),
    ("dim_product", "unique", "product_id"),
    ("dim_date", "not_null", "date_key"),
    ("dim_date", "unique", "date_key"),
    ("dim_shipping", "not_null", "shipping_id"),
    ("dim_shipping", "unique", "shipping_id"),
    ("dim_payment", "not_null", "payment_method_id"),
    ("dim_payment", "unique", "payment_method_id"),
    ("fact_orders", "not_null", "order_id"),
    ("fact_orders", "not_null", "order_total_vnd"),
    ("daily_sales", "not_null", "order_date"),
    ("daily_sales", "unique", "order_date"),
    ("customer_summary", "not_null", "buyer_username"),
    ("customer_summary", "unique", "buyer_username"),
    ("product_performance", "not_null", "product_name"),
    ("product_performance", "unique", "product_name"),
]


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """The rows where ``column`` is NULL."""
    return df.filter(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Each repeated non-NULL value with its count (``unique_field``, ``n_records``)."""
    return (df.filter(F.col(column).isNotNull()).groupBy(F.col(column).alias("unique_field"))
            .agg(F.count(F.lit(1)).alias("n_records")).filter(F.col("n_records") > 1))


def run_checks(tables: dict[str, DataFrame],
               checks: list[tuple[str, str, str]] | None = None) -> DataFrame:
    """One row per check: failures (NULL rows, or repeated values) and the warn/error
    flags, which are set whenever failures is not 0."""
    checks = checks or DECLARED_CHECKS
    parts = []
    by_table: dict[str, list[tuple[str, str]]] = {}
    for table, kind, column in checks:
        by_table.setdefault(table, []).append((kind, column))
    for table, items in by_table.items():
        df = tables[table]
        nn = [c for k, c in items if k == "not_null"]
        if nn:
            wide = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in nn])
            stacked = F.explode(F.array(*[
                F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("failures"))
                for c in nn]))
            parts.append(wide.select(stacked.alias("s")).select(
                F.lit(table).alias("table_name"), F.lit("not_null").alias("check_name"),
                "s.column_name", "s.failures"))
        for c in [c for k, c in items if k == "unique"]:
            parts.append(check_unique(df, c).agg(F.count(F.lit(1)).cast("bigint").alias("failures"))
                         .select(F.lit(table).alias("table_name"), F.lit("unique").alias("check_name"),
                                 F.lit(c).alias("column_name"), "failures"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "check_name", "column_name", "failures",
                      (F.col("failures") != 0).alias("should_warn"),
                      (F.col("failures") != 0).alias("should_error"))


def check_freshness(landed: DataFrame, now: dt.datetime | None = None, warn_hours: float = 24,
                    error_hours: float = 48, column: str = "loaded_at") -> DataFrame:
    """Age of the newest load in hours: pass up to ``warn_hours``, warn up to
    ``error_hours``, error beyond."""
    now_col = F.current_timestamp() if now is None else F.lit(now).cast("timestamp")
    newest = landed.agg(F.max(column).alias("newest_loaded_at"))
    age = (F.unix_micros(now_col) - F.unix_micros(F.col("newest_loaded_at"))) / 3.6e9
    return newest.select(
        "newest_loaded_at", age.cast("double").alias("age_hours")
    ).select("newest_loaded_at", "age_hours",
             F.when(F.col("age_hours") <= warn_hours, "pass")
             .when(F.col("age_hours") <= error_hours, "warn")
             .when(F.col("age_hours") > error_hours, "error").alias("status"))
