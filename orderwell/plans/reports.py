"""Business reports over the warehouse: GMV, headline figures, shares and mixes.

GMV counts each order's total once (the maximum over its lines), unlike the marts.
Result sets keyed by a category, region, segment, month or sale event are bounded by
those vocabularies, so the final rank and share windows over them run on a handful of
rows; all work on lines and orders is grouped and combined map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderwell.functions import calendar, measures
from orderwell.functions.text import compose_accents, strip_all_spaces
from orderwell.operators.aggregates import any_true
from orderwell.operators.ranking import with_global_rank
from orderwell.schema import MONEY, TOTAL
from orderwell.sources.workbooks import write_csv


def _order_grain(lines: DataFrame, extra: dict | None = None) -> DataFrame:
    """One row per order id: its total (max over lines) and earliest order time."""
    aggs = [F.max("order_total_vnd").alias("order_total"), F.min("order_date").alias("order_time")]
    aggs += [v.alias(k) for k, v in (extra or {}).items()]
    return lines.filter(F.col("order_id").isNotNull()).groupBy("order_id").agg(*aggs)


def gmv_summary(lines: DataFrame) -> DataFrame:
    """GMV with each order's total counted once, orders, average order value, lines."""
    per_order = (lines.groupBy("order_id")
                 .agg(F.max("order_total_vnd").alias("order_total"), F.count(F.lit(1)).alias("n")))
    return per_order.agg(
        F.sum(F.when(F.col("order_id").isNotNull(), F.col("order_total"))).cast(TOTAL).alias("gmv"),
        F.count("order_id").alias("orders"),
        F.sum("n").cast("bigint").alias("lines"),
    ).select(
        F.coalesce("gmv", F.lit(0).cast(TOTAL)).alias("gmv"), "orders",
        F.when(F.col("orders") > 0, (F.col("gmv") / F.col("orders")).cast("double")).alias("aov"),
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
    )


def orders_from_lines(fact: DataFrame) -> DataFrame:
    """Collapse lines to one row per order with buyer, time, amounts, counts and flags.

    The buyer is the one on the earliest line (ties: smallest username, NULL last).
    Summing ``order_total`` over this table gives the GMV.
    """
    first_line = F.min(F.struct(F.col("order_date").isNull(), F.col("order_date"),
                                F.col("buyer_username").isNull(), F.col("buyer_username")))
    return (fact.filter(F.col("order_id").isNotNull()).groupBy("order_id")
            .agg(first_line.alias("_first"),
                 F.max("order_total_vnd").cast(MONEY).alias("order_total"),
                 F.max("net_revenue").cast(MONEY).alias("net_revenue"),
                 F.count(F.lit(1)).alias("lines"),
                 F.sum("quantity").cast("bigint").alias("units"),
                 any_true("is_completed").alias("is_completed"),
                 any_true("is_cancelled").alias("is_cancelled"),
                 any_true("is_returned").alias("is_returned"))
            .select("order_id", F.col("_first.buyer_username").alias("buyer_username"),
                    F.col("_first.order_date").alias("order_time"), "order_total", "net_revenue",
                    F.col("lines").cast("bigint").alias("lines"), "units", "is_completed",
                    "is_cancelled", "is_returned"))


def headline_kpis(fact: DataFrame) -> DataFrame:
    """GMV, net revenue, AOV, orders, customers, completion and return rates (order grain)."""
    per_order = _order_grain(fact, {
        "net": F.max("net_revenue"),
        "completed": any_true("is_completed"),
        "returned": any_true("is_returned"),
    })
    customers = (fact.filter(F.col("buyer_username").isNotNull()).select("buyer_username")
                 .distinct().agg(F.count(F.lit(1)).alias("customers")))
    totals = per_order.agg(
        F.coalesce(F.sum("order_total"), F.lit(0)).cast(TOTAL).alias("gmv"),
        F.coalesce(F.sum("net"), F.lit(0)).cast(TOTAL).alias("net_revenue"),
        F.count(F.lit(1)).alias("orders"),
        F.count_if("completed").alias("completed"),
        F.count_if("returned").alias("returned"),
    )
    return totals.select(
        "gmv", "net_revenue",
        F.when(F.col("orders") > 0, (F.col("gmv") / F.col("orders")).cast("double")).alias("aov"),
        "orders", customers.scalar().alias("customers"),
        measures.rate_pct("completed", "orders").alias("completion_rate_pct"),
        measures.rate_pct("returned", "orders").alias("return_rate_pct"),
    )


def category_share(fact: DataFrame) -> DataFrame:
    """Line revenue per category (NULL is its own group), its share and its rank."""
    per_cat = (fact.groupBy("main_category")
               .agg(F.coalesce(F.sum("total_product_price"), F.lit(0)).cast(TOTAL).alias("revenue")))
    everything = Window.partitionBy()
    ranked = Window.orderBy(F.col("revenue").desc(), F.col("main_category").asc_nulls_last())
    return per_cat.select(
        "main_category", "revenue",
        measures.rate_pct(F.col("revenue"), F.sum("revenue").over(everything)).alias("share_pct"),
        F.row_number().over(ranked).cast("int").alias("rank"),
    )


def monthly_gmv(fact: DataFrame) -> DataFrame:
    """Order-grain GMV per calendar month, share of its year and the year's peak month."""
    orders = _order_grain(fact).filter(F.col("order_time").isNotNull())
    per_month = (orders.groupBy(F.year("order_time").cast("int").alias("year"),
                                F.month("order_time").cast("int").alias("month"))
                 .agg(F.count(F.lit(1)).alias("orders"),
                      F.sum("order_total").cast(TOTAL).alias("gmv")))
    year = Window.partitionBy("year")
    peak = Window.partitionBy("year").orderBy(F.col("gmv").desc(), F.col("month").asc())
    return per_month.select(
        "year", "month", "orders", "gmv",
        measures.rate_pct(F.col("gmv"), F.sum("gmv").over(year)).alias("share_of_year_pct"),
        (F.row_number().over(peak) == 1).alias("is_peak_month"),
    )


def region_share(dim_customer: DataFrame) -> DataFrame:
    """Customers with orders per region and their share of all such customers."""
    per_region = (dim_customer.filter(F.col("total_orders") > 0).groupBy("region")
                  .agg(F.count(F.lit(1)).alias("customers")))
    return per_region.select(
        "region", "customers",
        measures.rate_pct(F.col("customers"), F.sum("customers").over(Window.partitionBy()))
        .alias("share_pct"))


def sale_event_revenue(fact: DataFrame) -> DataFrame:
    """Orders, GMV and GMV per active day for each double-day sale event and for
    ordinary days ('Regular Day'), at order grain."""
    orders = (_order_grain(fact).filter(F.col("order_time").isNotNull())
              .withColumn("day", F.to_date("order_time")))
    orders = orders.withColumn("sale_event_name",
                               F.coalesce(calendar.sale_event_name("day"), F.lit("Regular Day")))
    per_event = (orders.groupBy("sale_event_name")
                 .agg(F.count(F.lit(1)).alias("orders"),
                      F.sum("order_total").cast(TOTAL).alias("gmv"),
                      F.count_distinct("day").alias("active_days")))
    return per_event.select("sale_event_name", "orders", "gmv",
                            F.col("active_days").cast("bigint").alias("active_days"),
                            (F.col("gmv") / F.col("active_days")).cast("double").alias("gmv_per_active_day"))


def payment_mix_by_region(fact: DataFrame) -> DataFrame:
    """Share of orders paid cash on delivery versus online, per customer region."""
    per_order = (fact.groupBy("region", "order_id")
                 .agg(any_true(F.col("payment_group") == "COD").alias("cod"),
                      any_true(F.col("payment_group").isNotNull() & (F.col("payment_group") != "COD"))
                      .alias("online")))
    per_region = (per_order.filter(F.col("order_id").isNotNull()).groupBy("region")
                  .agg(F.count(F.lit(1)).alias("orders"), F.count_if("cod").alias("cod_orders"),
                       F.count_if("online").alias("online_orders")))
    return per_region.select("region", "orders", "cod_orders", "online_orders",
                             measures.rate_pct("cod_orders", "orders").alias("cod_share_pct"))


def segment_summary(dim_customer: DataFrame) -> DataFrame:
    """Customers, share and spend per RFM segment."""
    per_seg = (dim_customer.groupBy("customer_segment")
               .agg(F.count(F.lit(1)).alias("customers"),
                    F.coalesce(F.sum("total_spent"), F.lit(0)).cast(TOTAL).alias("total_spent")))
    return per_seg.select(
        "customer_segment", "customers",
        measures.rate_pct(F.col("customers"), F.sum("customers").over(Window.partitionBy()))
        .alias("share_pct"),
        "total_spent",
        (F.col("total_spent") / F.col("customers")).cast("double").alias("avg_spent"))


def carrier_delivery_performance(fact: DataFrame) -> DataFrame:
    """Delivery speed and punctuality per carrier group (NULL is its own group)."""
    per_order = (fact.groupBy("carrier_group", "order_id")
                 .agg(any_true(F.col("delivery_status") == "On Time").alias("on_time"),
                      any_true(F.col("delivery_status") == "Late").alias("late"),
                      any_true(F.col("delivery_status") == "Unknown").alias("unknown"),
                      F.sum("delivery_days").alias("_dd_sum"), F.count("delivery_days").alias("_dd_n")))
    per_group = (per_order.filter(F.col("order_id").isNotNull()).groupBy("carrier_group")
                 .agg(F.count(F.lit(1)).alias("orders"), F.count_if("on_time").alias("on_time_orders"),
                      F.count_if("late").alias("late_orders"), F.count_if("unknown").alias("unknown_orders"),
                      F.sum("_dd_sum").alias("_dd_sum"), F.sum("_dd_n").alias("_dd_n")))
    return per_group.select(
        "carrier_group", "orders", "on_time_orders", "late_orders", "unknown_orders",
        F.when(F.col("_dd_n") > 0, F.col("_dd_sum") / F.col("_dd_n")).cast("double").alias("avg_delivery_days"),
        measures.rate_pct(F.col("on_time_orders"), F.col("on_time_orders") + F.col("late_orders"))
        .alias("on_time_pct"))


def delivery_by_province(facts: DataFrame) -> DataFrame:
    """On-time share and median delivery days per province and carrier group, to find slow
    routes. Provinces that look the same are one; NULL is a group of its own in both."""
    province = F.nullif(strip_all_spaces(compose_accents("_spelled")), F.lit(""))
    # Python sees each spelling of a province once.
    spelled = facts.select(F.col("province").alias("_spelled")).distinct().select("_spelled", province.alias("_province"))
    per_order = (facts.join(spelled, facts["province"] == spelled["_spelled"], "left")
                 .groupBy(F.col("_province").alias("province"), "carrier_group", "order_id")
                 .agg(any_true(F.col("delivery_status") == "Late").alias("late"),
                      any_true(F.col("delivery_status") == "On Time").alias("on_time"),
                      F.max("delivery_days").alias("days")))
    per_route = per_order.groupBy("province", "carrier_group").agg(
        F.count("*").alias("orders"), F.count_if(F.col("on_time") & ~F.col("late")).alias("on_time_orders"),
        F.count_if("late").alias("late_orders"), F.count_if(~F.col("on_time") & ~F.col("late")).alias("unknown_orders"),
        F.median("days").alias("median_delivery_days"))  # days are few different numbers
    return per_route.select(
        "province", "carrier_group", "orders", "on_time_orders", "late_orders", "unknown_orders",
        measures.rate_pct(F.col("on_time_orders"), F.col("on_time_orders") + F.col("late_orders")).alias("on_time_pct"),
        "median_delivery_days")


def approx_daily_distinct(lines: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct buyers and products per order day from mergeable HLL
    sketches (relative standard error about 0.8% at the default size; small counts are
    held exactly in the sketch's list mode)."""
    per_day = (lines.filter(F.col("order_date").isNotNull())
               .groupBy(F.to_date("order_date").alias("order_date"))
               .agg(F.hll_sketch_agg("buyer_username", lg_config_k).alias("_b"),
                    F.hll_sketch_agg("product_name", lg_config_k).alias("_p")))
    return per_day.select("order_date",
                          F.hll_sketch_estimate("_b").cast("bigint").alias("approx_buyers"),
                          F.hll_sketch_estimate("_p").cast("bigint").alias("approx_products"))


def sorted_report(df: DataFrame, by: str) -> DataFrame:
    """Rows ordered by ``by`` descending with NULLs first (a range-partitioned sort)."""
    return df.orderBy(F.col(by).desc_nulls_first())


def preview(landed: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` landed rows in load order (file name, then row in the file); the
    limit is the feature, and Spark keeps only the top ``n`` per task before merging."""
    return landed.orderBy("source_file", "source_row").limit(n)


def customer_cohorts(fact: DataFrame, windows: tuple[int, ...] = (30, 60, 90)) -> DataFrame:
    """Buyers grouped by the month of their first order, with how many placed a second
    order within each number of days of the first (per-buyer order sequence of the fact;
    buyers whose first order has no time are left out)."""
    firsts = (fact.filter(F.col("customer_order_seq").isin(1, 2))
              .groupBy("buyer_username")
              .agg(F.min(F.when(F.col("customer_order_seq") == 1, F.col("order_date"))).alias("first"),
                   F.min(F.when(F.col("customer_order_seq") == 2, F.col("order_date"))).alias("second"))
              .filter(F.col("first").isNotNull()))
    gap = F.datediff(F.to_date("second"), F.to_date("first"))
    per_cohort = (firsts.groupBy(F.trunc(F.to_date("first"), "month").alias("cohort_month"))
                  .agg(F.count(F.lit(1)).alias("customers"),
                       *[F.count_if(gap <= d).alias(f"repeat_{d}d") for d in windows]))
    return per_cohort.select(
        "cohort_month", "customers", *[F.col(f"repeat_{d}d").cast("bigint") for d in windows],
        *[measures.rate_pct(f"repeat_{d}d", "customers").alias(f"repeat_{d}d_pct") for d in windows])


#: The marts as reports: the column they are sorted by (the highest first) and the one that
#: names an entry.
REPORT_ORDER = {
    "daily_sales": ("order_date", "order_date"),
    "customer_summary": ("total_spent", "buyer_username"),
    "product_performance": ("total_revenue", "product_name"),
}


def write_report(mart: DataFrame, by: str, entry: str, path: str) -> DataFrame:
    """Write ``mart`` as headed CSV files in a new folder, highest ``by`` first (NULL before
    all, ties by ``entry``), so that the files in name order give the rows in that order.
    Returns the rows with their ``position``. Tasks write the files side by side."""
    ranked = with_global_rank(mart, [F.col(by).desc_nulls_first(), F.col(entry).asc()], "position", label="report")
    write_csv(ranked.repartitionByRange("position").sortWithinPartitions("position").drop("position"), path)
    return ranked


def export_mart_reports(marts: dict[str, DataFrame], path: str) -> DataFrame:
    """Write each mart below ``path`` in its report order; every row's place and amount."""
    amounts = {"daily_sales": "gross_revenue"}
    out = None
    for name, mart in marts.items():
        by, entry = REPORT_ORDER[name]
        rows = write_report(mart, by, entry, f"{path}/{name}").select(
            F.lit(name).alias("report"), "position", F.col(entry).cast("string").alias("entry"),
            F.col(amounts.get(name, by)).alias("amount"))
        out = rows if out is None else out.unionByName(rows)
    return out
