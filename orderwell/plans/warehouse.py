"""The order warehouse: every table from landed export rows, built lazily in call order.

``Warehouse`` composes the layer functions; each table is built at most once per
instance. A report or mart builds and reads only the columns it needs. Where many tables are
taken from one instance, order lines and the fact can be written once below
``spark.checkpoint.dir`` and re-read (``materialize_lines`` / ``materialize_fact``) instead of
repeating the de-duplication for every consumer. Where only marts are taken, the columns that
they read are written once for all of them (``share_mart_input``). ``whole_lines`` says that
all columns of the order lines are wanted, not only those that other tables read, and
``written_lines`` that the caller writes the lines before other tables read them.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderwell.functions import casting
from orderwell.functions.rules import RuleBook
from orderwell.operators.dedupe import first_per_key
from orderwell.operators.materialize import materialize
from orderwell.plans import gold, layers

#: Tables in build order, named as published.
TABLES = [
    "bronze_orders", "silver_orders", "silver_customers", "silver_products", "silver_dates",
    "dim_customer", "dim_product", "dim_date", "dim_shipping", "dim_payment", "fact_orders",
    "daily_sales", "customer_summary", "product_performance",
]


def default_as_of(raw: DataFrame) -> dt.date:
    """The day after the newest order time in the landed rows (a deterministic run date
    for reports over a closed export window)."""
    placed = raw.filter(F.trim("ngay_dat_hang") != "")
    newest = placed.select(F.max(casting.export_day(F.col("ngay_dat_hang"))).alias("d")).first()["d"]
    return (newest or dt.date.today()) + dt.timedelta(days=1)


class Warehouse:
    """Builds the bronze, silver and gold tables from a landing DataFrame."""

    def __init__(self, raw: DataFrame, rules: RuleBook, as_of: dt.date | None = None,
                 run_ts: dt.datetime | None = None, materialize_lines: bool = False,
                 materialize_fact: bool = False, share_mart_input: bool = False, whole_lines: bool = False,
                 written_lines: bool = False):
        self.raw = raw
        self.rules = rules
        self._as_of = as_of
        self.run_ts = run_ts
        self.materialize_lines = materialize_lines
        self.materialize_fact = materialize_fact
        self.share_mart_input = share_mart_input
        self.whole_lines = whole_lines
        self.written_lines = written_lines

    @cached_property
    def as_of(self) -> dt.date:
        """Run date for recency and relative flags (computed only when a table needs it)."""
        return self._as_of or default_as_of(self.raw)

    def table(self, name: str) -> DataFrame:
        if name not in TABLES:
            raise KeyError(name)
        return getattr(self, name)

    def use(self, name: str, df: DataFrame) -> None:
        """Let later layers read ``df`` (for example the written copy) for ``name``."""
        if name not in TABLES:
            raise KeyError(name)
        self.__dict__[name] = df

    @cached_property
    def bronze_orders(self) -> DataFrame:
        return layers.bronze_orders(self.raw, self.run_ts)

    @cached_property
    def silver_orders(self) -> DataFrame:
        lines = layers.silver_orders(self.bronze_orders, self.rules, self.run_ts, whole=self.whole_lines,
                                     written=self.materialize_lines or self.written_lines)
        return materialize(lines, "silver-orders") if self.materialize_lines else lines

    @cached_property
    def silver_customers(self) -> DataFrame:
        return layers.silver_customers(self.bronze_orders, self.rules, self.run_ts)

    @cached_property
    def silver_products(self) -> DataFrame:
        return layers.silver_products(self.bronze_orders, self.rules, self.run_ts)

    @cached_property
    def silver_dates(self) -> DataFrame:
        return layers.silver_dates(self.bronze_orders, self.run_ts)

    @cached_property
    def dim_customer(self) -> DataFrame:
        return gold.dim_customer(self.silver_customers, self.silver_orders, self.rules,
                                 self.as_of, self.run_ts)

    @cached_property
    def dim_product(self) -> DataFrame:
        return gold.dim_product(self.silver_products, self.silver_orders, self.rules, self.run_ts)

    @cached_property
    def dim_date(self) -> DataFrame:
        return gold.dim_date(self.silver_dates, self.as_of, self.run_ts)

    @cached_property
    def dim_shipping(self) -> DataFrame:
        return gold.dim_shipping(self.silver_orders, self.rules, self.run_ts)

    @cached_property
    def dim_payment(self) -> DataFrame:
        return gold.dim_payment(self.silver_orders, self.rules, self.run_ts)

    def _found_by(self, key: str, wanted: list[str]) -> DataFrame:
        """A table that is unique on ``key`` and has the wanted columns. Ids, keys, region and
        category come straight from silver, so nothing waits for the scores of a dimension;
        without ids, nothing is ranked."""
        if key == "buyer_username":
            return (self.silver_customers if "customer_id" in wanted or "silver_customers" in self.__dict__
                    else layers.customers(self.bronze_orders, self.rules))
        if key == "product_name":
            numbered = "product_id" in wanted or "silver_products" in self.__dict__
            rows = self.silver_products if numbered else layers.products(self.bronze_orders, self.rules)
            return first_per_key(rows, [key], [F.col("product_id" if numbered else "_raw_name").asc()])
        if key == "order_id":
            return gold.order_sequence(self.silver_orders)
        return self.dim_shipping if key == "shipping_carrier" else self.dim_payment

    def facts(self, *found: str) -> DataFrame:
        """Order lines with the fact's measures and flags, and of its looked-up columns only
        those named. Nothing is written, and columns that the reader leaves out cost nothing."""
        if "fact_orders" in self.__dict__:
            return self.fact_orders
        lines = gold.measured_lines(self.silver_orders, self.rules, self.run_ts)
        return gold.with_lookups(lines, found, self._found_by)

    def _mart_input(self, columns: list[str]) -> DataFrame:
        """The fact's columns that a mart reads, written once, since marts read them often."""
        if "fact_orders" in self.__dict__:
            return self.fact_orders.select(*columns)
        if self.share_mart_input:
            return self._shared_mart_input.select(*columns)
        return self._written_mart_input(columns)

    @cached_property
    def _shared_mart_input(self) -> DataFrame:
        """The columns that any of the marts reads, for all of them."""
        return self._written_mart_input(list(dict.fromkeys(
            [*gold.DAILY_SALES_READS, *gold.CUSTOMER_SUMMARY_READS, *gold.PRODUCT_PERFORMANCE_READS])))

    def _written_mart_input(self, columns: list[str]) -> DataFrame:
        sequence = ["customer_order_seq"] if "new_vs_repeat" in columns else []
        facts = self.facts(*columns, *sequence)
        if sequence:
            facts = facts.withColumn("new_vs_repeat", gold.new_vs_repeat())
        return materialize(facts.select(*columns), "mart-input")

    @cached_property
    def fact_orders(self) -> DataFrame:
        fact = gold.fact_orders(self.silver_orders, self._found_by, self.rules, self.run_ts)
        return materialize(fact, "fact-orders") if self.materialize_fact else fact

    @cached_property
    def daily_sales(self) -> DataFrame:
        return gold.daily_sales(self._mart_input(gold.DAILY_SALES_READS), self.run_ts)

    @cached_property
    def customer_summary(self) -> DataFrame:
        return gold.customer_summary(self._mart_input(gold.CUSTOMER_SUMMARY_READS), self.rules, self.as_of, self.run_ts)

    @cached_property
    def product_performance(self) -> DataFrame:
        return gold.product_performance(self._mart_input(gold.PRODUCT_PERFORMANCE_READS), self.rules, self.as_of,
                                        self.run_ts)
