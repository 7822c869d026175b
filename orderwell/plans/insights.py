"""Analyses of order lines for the people who run the shop: what is bought together, what
will be needed, what each product earned, and how lines and days changed."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderwell.functions import casting
from orderwell.functions.text import strip_spaces
from orderwell.operators.dedupe import first_per_key
from orderwell.operators.materialize import materialize
from orderwell.operators.ranking import dense_ids
from orderwell.operators.versions import versions
from orderwell.schema import MONEY, TOTAL


# ---------------------------------------------------------------- order line history

def order_line_history(bronze: DataFrame) -> DataFrame:
    """Every version of an order line's status, return and delivery, as later exports
    changed it. A line is an order id and an untrimmed product name; its current version is
    the line in the silver table."""
    seen = _seen_lines(bronze, strip_spaces("order_status").alias("order_status"),
                       strip_spaces("return_status").alias("return_status"),
                       casting.export_time("actual_delivery_date").alias("actual_delivery_date"))
    return versions(seen, ["order_id", "product_name"], ["order_status", "return_status", "actual_delivery_date"],
                    "loaded_at")


def _seen_lines(bronze: DataFrame, *values: Column) -> DataFrame:
    """What each load said about an order line: of its rows, the one that silver would take."""
    line = ["order_id", "product_name", "loaded_at"]
    rows = first_per_key(bronze.filter(F.col("order_id").isNotNull()), line,
                         [F.col("source_file").desc_nulls_last(), F.col("source_row").asc_nulls_last()])
    return rows.select(*line, *values)


# ---------------------------------------------------------------- products bought together

def products_bought_together(lines: DataFrame, block: int = 500) -> DataFrame:
    """How often two products are in one order, and how much more often than by chance.

    Products go by number until the end, in byte order of their names. An order of more
    than ``block`` products is dealt out to blocks; each two of them are a group of their
    own, so no task has to pair all products of a huge order.
    """
    bought = lines.filter(F.col("product_name").isNotNull()).select("order_id", "product_name").distinct()
    products = dense_ids(bought.groupBy("product_name").agg(F.count("*").alias("orders")),
                         [F.col("product_name").asc()], "product", label="product-numbers")
    baskets = materialize(bought.join(products, "product_name").select("order_id", "product"), "baskets")
    blocks = F.ceil(F.count("*") / block).cast("int")
    large = baskets.groupBy("order_id").agg(blocks.alias("blocks")).filter("blocks > 1")
    dealt = (baskets.join(large, "order_id", "left").na.fill(1, ["blocks"])
             .withColumn("own", F.pmod(F.xxhash64("product"), "blocks").cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("order_id", "product", "own", F.least("own", "other").alias("low"),
                     F.greatest("own", "other").alias("high")))
    a, b = dealt.alias("a"), dealt.alias("b")
    together = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in ("order_id", "low", "high")]
    # Products of one block meet in the group of that block alone.
    once = (F.col("a.own") != F.col("b.own")) | (F.col("a.low") == F.col("a.high"))
    pairs = (a.join(b, [*together, F.col("a.product") < F.col("b.product"), once])
             .groupBy(F.col("a.product").alias("a"), F.col("b.product").alias("b"))
             .agg(F.count("*").alias("orders_together")))
    n = baskets.select("order_id").distinct().agg(F.count("*")).scalar()
    for side in ("a", "b"):
        pairs = pairs.join(products.select(F.col("product").alias(side), F.col("product_name").alias(f"product_{side}"),
                                           F.col("orders").alias(f"orders_{side}")), side)
    return pairs.select(
        "product_a", "product_b", "orders_together", "orders_a", "orders_b",
        (F.col("orders_together") / F.col("orders_a")).alias("confidence_a_to_b"),
        (F.col("orders_together") / F.col("orders_b")).alias("confidence_b_to_a"),
        (F.col("orders_together") * n / (F.col("orders_a") * F.col("orders_b"))).alias("lift"))


# ---------------------------------------------------------------- demand forecast

#: Days of a forecast; thirteen such periods are a year, weekdays kept.
PERIOD_DAYS, YEAR = 28, 13
#: Past periods that the forecast's weights are fitted on.
FITTED_PERIODS = 12


_SIGNALS = ["last", "last_three", "last_year", "year_ago"]


def _signals(units: Column, period: int) -> list[Column]:
    """What a period's units are forecast from: those of the period before it, of the three
    and of the thirteen before it, and of the same days a year earlier."""
    before = [F.get(units, F.lit(k)) for k in range(period + 1, period + 1 + YEAR)]
    return [before[0], sum(before[1:3], before[0]), sum(before[1:], before[0]), before[-1]]


def _named(units: Column, period: int) -> list[Column]:
    """A period's signals and the units that came, as decimals, so that their products add up exactly."""
    columns = zip((*_SIGNALS, "came"), (*_signals(units, period), F.get(units, F.lit(period))))
    return [c.cast("decimal(18,0)").alias(name) for name, c in columns]


def forecast_product_demand(lines: DataFrame) -> DataFrame:
    """Units of every product on the 28 days after the newest order day, with a test: what
    the same method gives for the last 28 days from the days before them.

    A forecast weighs a product's recent and its last year's units. The weights are those
    that would have been best (least squares over all products) for the twelve periods
    before the forecast, so later orders never influence it.
    """
    daily = materialize(
        lines.filter(F.col("order_date").isNotNull() & F.col("product_name").isNotNull())
        .groupBy("product_name", F.to_date("order_date").alias("day")).agg(F.sum("quantity").alias("units")), "daily-units")
    ago = F.floor(F.datediff(F.lit(daily.agg(F.max("day")).first()[0]).cast("date"), "day") / PERIOD_DAYS)
    periods = FITTED_PERIODS + 1 + YEAR
    per_product = materialize(daily.groupBy("product_name").agg(F.array(*[
        F.coalesce(F.sum(F.when(ago == k, F.col("units"))), F.lit(0)) for k in range(periods)]).alias("units")),
        "period-units")
    past = [F.struct(F.lit(k).alias("period"), *_named(F.col("units"), k)) for k in range(FITTED_PERIODS + 1)]
    # Sums over all products of each two signals' product, and of each signal's with the units that came.
    names = [*_SIGNALS, "came"]
    sums = (per_product.select(F.explode(F.array(*past)).alias("p")).groupBy("p.period")
            .agg(*[F.sum(F.col(f"p.{a}") * F.col(f"p.{b}")) for a in _SIGNALS for b in names]).collect())
    fitted = {period: np.array(own, float).reshape(len(_SIGNALS), -1) for period, *own in sums}

    def forecast(period: int) -> Column:
        known = sum(own for k, own in fitted.items() if period < k <= period + FITTED_PERIODS)
        weights = np.linalg.lstsq(known[:, :-1], known[:, -1], rcond=None)[0] if fitted else np.zeros(len(_SIGNALS))
        parts = [signal * F.lit(float(w)) for signal, w in zip(_signals(F.col("units"), period), weights)]
        return F.greatest(sum(parts[1:], parts[0]), F.lit(0.0))

    return per_product.select("product_name", forecast(-1).alias("forecast_units"),
                              F.get("units", F.lit(0)).alias("actual_units"),
                              F.get("units", F.lit(1)).alias("previous_units"), forecast(0).alias("backtest_units"))


# ---------------------------------------------------------------- revisions of a day's figures

def daily_gmv_revisions(bronze: DataFrame) -> DataFrame:
    """How each day's orders and GMV changed as later exports arrived: one row per day and
    load that changed them, with the figures from then on.

    An order's figures can change only at loads that have lines of it, so each order is
    followed over those: what it adds to a day holds until its next load.
    """
    seen = _seen_lines(bronze, F.to_date(casting.export_time("order_date")).alias("day"),
                       casting.money("order_total_vnd").alias("total"))
    held = materialize(versions(seen, ["order_id", "product_name"], ["day", "total"], "loaded_at"), "line-versions")
    following = F.lead("at").over(Window.partitionBy("order_id").orderBy("at"))
    times = held.select("order_id", F.col("valid_from").alias("at")).distinct().withColumn("until", following)
    in_force = (F.col("at") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("at") < F.col("valid_to")))
    adds = (held.filter("day IS NOT NULL").join(times, "order_id").filter(in_force)
            .groupBy("order_id", "day", "at", "until").agg(F.max("total").alias("total")))
    change = lambda at, sign: F.struct(F.col(at).alias("loaded_at"), F.lit(sign).alias("orders"),
                                       (F.col("total") * sign).alias("gmv"))
    changes = (adds.select("day", F.explode(F.array(change("at", 1), change("until", -1))).alias("c"))
               .filter("c.loaded_at IS NOT NULL").groupBy("day", "c.loaded_at")
               .agg(F.sum("c.orders").alias("orders"), F.sum("c.gmv").cast(TOTAL).alias("gmv"))
               .filter("orders != 0 OR gmv != 0"))
    so_far = Window.partitionBy("day").orderBy("loaded_at")  # a day has at most a row per load
    return changes.select(F.col("day").alias("order_date"), F.row_number().over(so_far).cast("long").alias("revision"),
                          "loaded_at", F.sum("orders").over(so_far).alias("orders"),
                          F.sum("gmv").over(so_far).cast(TOTAL).alias("gmv"), F.col("gmv").alias("gmv_change"))


# ---------------------------------------------------------------- order amounts by product

def allocate_order_amounts(facts: DataFrame) -> DataFrame:
    """Split each order's total and net revenue over its products by their line totals, to
    the hundredth, so that the shares add up exactly to the order's amounts."""
    order = Window.partitionBy("order_id")
    rows = facts.groupBy("order_id", "product_name").agg(
        F.sum("total_product_price").cast(MONEY).alias("line_total"), F.max("order_total_vnd").alias("total"),
        F.max("net_revenue").alias("net"))
    weight = F.greatest(F.col("line_total") * 100, F.lit(0)).cast("decimal(18,0)")
    rows = rows.withColumn("weight", weight).withColumn("all", F.sum("weight").over(order).cast("decimal(20,0)"))
    rows = (rows.withColumn("weight", F.when(F.col("all") > 0, F.col("weight")).otherwise(F.lit(1)))
            .withColumn("all", F.when(F.col("all") > 0, F.col("all")).otherwise(F.count("*").over(order))))
    for amount, share in (("total", "gmv_share"), ("net", "net_revenue_share")):
        hundredths = (F.max(amount).over(order) * 100).cast("decimal(18,0)")
        rows = rows.withColumn("whole", hundredths).withColumn("part", F.col("whole") * F.col("weight"))
        # What rounding down loses, in parts of the order's weight; never negative.
        rows = rows.withColumn("lost", F.pmod("part", "all")).withColumn(
            "down", ((F.col("part") - F.col("lost")) / F.col("all")).cast("decimal(18,0)"))
        missing = F.col("whole") - F.sum("down").over(order)
        most_lost = order.orderBy(F.desc("lost"), F.col("product_name").asc_nulls_last())
        more = F.when(F.row_number().over(most_lost) <= missing, 1).otherwise(0)
        rows = rows.withColumn(share, ((F.col("down") + more) / 100).cast(MONEY))
    return rows.select("order_id", "product_name", "line_total", "gmv_share", "net_revenue_share")
