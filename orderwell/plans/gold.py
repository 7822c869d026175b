"""Gold layer: five dimensions, the order-line fact and three marts.

Grain notes kept on purpose:

* The fact has one row per order **line**; ``order_total_vnd`` repeats on every line.
* The dimensions reduce lines to orders before summing totals, so their spend is true.
* The marts sum and average the order total over **lines**, so a two-line order counts
  twice there (``daily_sales.gross_revenue``, ``customer_summary.total_spent``,
  ``product_performance.total_revenue``). Use the reports for true order-grain figures.

Distinct counts are computed at order, buyer or product grain and joined back at the
output grain instead of many ``count(DISTINCT ...)`` in one aggregate, which Spark would
plan as an ``Expand`` that copies every line once per distinct expression.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderwell.functions import calendar, keys, measures
from orderwell.functions.rules import RuleBook
from orderwell.operators.aggregates import any_true, mean_double, most_frequent, sequence_within
from orderwell.operators.dedupe import first_per_key
from orderwell.operators.ranking import dense_ids, with_ntiles
from orderwell.plans.layers import run_stamp
from orderwell.schema import MONEY

NO_ORDER_RECENCY = 999


# ---------------------------------------------------------------- RFM and bands

def rfm_segment(r: Column | str = "r_score", f: Column | str = "f_score",
                m: Column | str = "m_score") -> Column:
    r, f, m = (F.col(x) if isinstance(x, str) else x for x in (r, f, m))
    return (F.when((r >= 4) & (f >= 4) & (m >= 4), "Champions")
            .when((r >= 4) & (f >= 3), "Loyal Customers")
            .when((r >= 4) & (f <= 2), "Recent Customers")
            .when((r >= 3) & (f >= 3) & (m >= 3), "Potential Loyalists")
            .when((r <= 2) & (f >= 4), "At Risk")
            .when((r <= 2) & (f >= 2), "Hibernating")
            .when((r <= 2) & (f <= 2), "Lost")
            .otherwise("Other"))


def customer_lifecycle(orders: Column | str = "total_orders", default: str | None = "Prospect") -> Column:
    o = F.col(orders) if isinstance(orders, str) else orders
    return (F.when(o == 1, "New").when(o.between(2, 3), "Returning")
            .when(o.between(4, 10), "Regular").when(o > 10, "VIP")
            .otherwise(F.lit(default).cast("string")))


def rfm_columns(recency: str, frequency: str, monetary: str, key: str,
                recency_nulls_last: bool = True) -> dict[str, list[Column]]:
    """Total orders for the three quintile scores, so that 5 is best; ties by ``key``."""
    tie = F.col(key).asc_nulls_last()
    rec = F.col(recency).desc_nulls_last() if recency_nulls_last else F.col(recency).desc()
    return {
        "r_score": [rec, tie],
        "f_score": [F.col(frequency).asc_nulls_first(), tie],
        "m_score": [F.col(monetary).asc_nulls_first(), tie],
    }


# ---------------------------------------------------------------- dimensions

def customer_order_stats(lines: DataFrame, as_of: dt.date) -> DataFrame:
    """Per buyer from order grain: orders, spend, mean order value, first and last order."""
    orders = (lines.groupBy("buyer_username", "order_id")
              .agg(F.max("order_total_vnd").alias("order_total"),
                   F.max("order_date").alias("order_time")))
    return (orders.groupBy("buyer_username")
            .agg(F.count("order_id").alias("total_orders"),
                 F.sum("order_total").cast(MONEY).alias("total_spent"),
                 mean_double("order_total").alias("avg_order_value"),
                 F.min("order_time").alias("first_order_date"),
                 F.max("order_time").alias("last_order_date"))
            .withColumn("days_since_last_order",
                        F.datediff(F.lit(as_of), F.to_date("last_order_date"))))


def dim_customer(customers: DataFrame, lines: DataFrame, rules: RuleBook, as_of: dt.date,
                 run_ts: dt.datetime | None = None) -> DataFrame:
    """Every silver customer with order-grain spend, recency, RFM quintiles, segment,
    lifecycle and value tier. Customers without orders get 0 spend and recency 999."""
    stats = customer_order_stats(lines, as_of)
    joined = customers.join(stats, "buyer_username", "left").select(
        *[c for c in customers.columns if c not in ("_source_system", "_silver_loaded_at")],
        F.coalesce("total_orders", F.lit(0)).cast("bigint").alias("total_orders"),
        F.coalesce("total_spent", F.lit(0).cast(MONEY)).alias("total_spent"),
        F.coalesce("avg_order_value", F.lit(0.0)).alias("avg_order_value"),
        "first_order_date", "last_order_date",
        F.coalesce("days_since_last_order", F.lit(NO_ORDER_RECENCY)).cast("int")
        .alias("days_since_last_order"),
    )
    # The identity of one customer can be NULL, so the scores are joined by the id.
    scored = with_ntiles(joined, rfm_columns("days_since_last_order", "total_orders",
                                             "total_spent", "buyer_username"), "customer_id",
                         ["buyer_username", "days_since_last_order", "total_orders", "total_spent"],
                         label="dim-customer-rfm")
    return scored.select(
        "customer_id", "raw_buyer_username", "buyer_username", "is_guest_customer",
        "recipient_name", "phone_number", "province", "district", "ward", "shipping_address",
        "country", "region", "customer_key", "total_orders", "total_spent", "avg_order_value",
        "first_order_date", "last_order_date", "days_since_last_order",
        "r_score", "f_score", "m_score",
        (F.col("r_score") * 100 + F.col("f_score") * 10 + F.col("m_score")).cast("int").alias("rfm_score"),
        rfm_segment().alias("customer_segment"),
        customer_lifecycle().alias("customer_lifecycle"),
        rules.label("customer_value_tier", F.col("total_spent")).alias("customer_value_tier"),
        run_stamp(run_ts).alias("_gold_loaded_at"),
    )


def dim_product(products: DataFrame, lines: DataFrame, rules: RuleBook,
                run_ts: dt.datetime | None = None) -> DataFrame:
    """Every silver product with line-grain sales joined on the trimmed name."""
    orders = (lines.filter(F.col("product_name").isNotNull())
              .select("product_name", "order_id").distinct()
              .groupBy("product_name").agg(F.count(F.lit(1)).alias("total_orders")))
    sums = (lines.filter(F.col("product_name").isNotNull()).groupBy("product_name")
            .agg(F.sum("quantity").cast("bigint").alias("total_quantity_sold"),
                 F.sum("total_product_price").cast(MONEY).alias("total_revenue"),
                 mean_double("total_product_price").alias("avg_line_revenue"),
                 F.min("order_date").alias("first_sold_date"),
                 F.max("order_date").alias("last_sold_date")))
    stats = sums.join(orders, "product_name", "left")
    joined = products.join(stats, "product_name", "left")
    return joined.select(
        "product_id", "product_name", "product_sku", "variant_name", "variant_sku",
        "main_category", "original_price", "discounted_price",
        measures.discount_pct("original_price", "discounted_price").alias("discount_percentage"),
        "product_weight", "product_key",
        F.coalesce("total_orders", F.lit(0)).cast("bigint").alias("total_orders"),
        F.coalesce("total_quantity_sold", F.lit(0)).cast("bigint").alias("total_quantity_sold"),
        F.coalesce("total_revenue", F.lit(0).cast(MONEY)).alias("total_revenue"),
        F.coalesce("avg_line_revenue", F.lit(0.0)).alias("avg_line_revenue"),
        "first_sold_date", "last_sold_date",
        rules.label("product_tier_dimension", F.coalesce("total_revenue", F.lit(0).cast(MONEY)))
        .alias("product_tier"),
        rules.label("velocity_band", F.coalesce("total_quantity_sold", F.lit(0)))
        .alias("sales_velocity"),
        run_stamp(run_ts).alias("_gold_loaded_at"),
    )


DIM_DATE_COLUMNS = [
    "date_key", "date", "year", "quarter", "month", "week_of_year", "day_of_month",
    "day_of_week", "month_name", "day_name", "month_abbr", "day_abbr", "is_weekend",
    "is_weekday", "is_double_day_sale", "sale_event_name", "is_vn_holiday",
    "first_day_of_month", "last_day_of_month", "first_day_of_week", "year_month_key",
    "year_month", "is_today", "is_yesterday", "is_current_month", "is_current_year",
    "_gold_loaded_at",
]


def dim_date(dates: DataFrame, as_of: dt.date, run_ts: dt.datetime | None = None) -> DataFrame:
    """The observed order-day calendar with year-month keys and run-date flags."""
    d = dates.withColumnRenamed("full_date", "date")
    extra = {
        "year_month_key": (F.col("year") * 100 + F.col("month")).cast("int"),
        "year_month": F.date_format("date", "yyyy-MM"),
        **calendar.relative_flags("date", as_of),
        "_gold_loaded_at": run_stamp(run_ts),
    }
    return d.select(*[extra[c].alias(c) if c in extra else F.col(c) for c in DIM_DATE_COLUMNS])


def carrier_group(rules: RuleBook) -> Column:
    return rules.label("carrier_group", F.col("shipping_carrier"), "Other")


def payment_group(rules: RuleBook) -> Column:
    return rules.label("payment_group", F.col("payment_method"), "Other")


def dim_shipping(lines: DataFrame, rules: RuleBook, run_ts: dt.datetime | None = None) -> DataFrame:
    """One row per carrier (a blank carrier is a value) with its smallest shipping method."""
    carriers = (lines.filter(F.col("shipping_carrier").isNotNull())
                .groupBy("shipping_carrier").agg(F.min("shipping_method").alias("shipping_method")))
    ided = dense_ids(carriers, [F.col("shipping_carrier").asc()], "shipping_id", label="shipping-ids")
    return ided.select(
        "shipping_id", "shipping_carrier", "shipping_method",
        carrier_group(rules).alias("carrier_group"),
        rules.label("carrier_type", F.col("shipping_carrier"), "Third Party Logistics").alias("carrier_type"),
        keys.hash_key("shipping_carrier", null_as="unknown").alias("shipping_key"),
        run_stamp(run_ts).alias("_gold_loaded_at"),
    )


def dim_payment(lines: DataFrame, rules: RuleBook, run_ts: dt.datetime | None = None) -> DataFrame:
    """One row per payment method with group, type and a digital flag (anything not COD)."""
    methods = lines.filter(F.col("payment_method").isNotNull()).select("payment_method").distinct()
    ided = dense_ids(methods, [F.col("payment_method").asc()], "payment_method_id",
                     label="payment-ids")
    group = payment_group(rules)
    return ided.select(
        "payment_method_id", "payment_method",
        group.alias("payment_group"),
        rules.label("payment_type", F.col("payment_method"), "Other").alias("payment_type"),
        F.coalesce(group != F.lit("COD"), F.lit(True)).alias("is_digital_payment"),
        keys.hash_key("payment_method", null_as="unknown").alias("payment_key"),
        run_stamp(run_ts).alias("_gold_loaded_at"),
    )


# ---------------------------------------------------------------- fact

def order_sequence(lines: DataFrame) -> DataFrame:
    """Each order's position among its buyer's orders by time (cancelled orders count).

    The order's time and buyer come from its earliest line (ties: smallest buyer).
    """
    first_line = F.min(F.struct(F.col("order_date").isNull(), F.col("order_date"),
                                F.col("buyer_username").isNull(), F.col("buyer_username")))
    # A struct with text is compared by sorting, so lines are reduced to buyers first.
    buyers = lines.groupBy("order_id", "buyer_username").agg(F.min("order_date").alias("order_date"))
    orders = (buyers.groupBy("order_id").agg(first_line.alias("_first"))
              .select("order_id", F.col("_first.order_date").alias("order_date"),
                      F.col("_first.buyer_username").alias("buyer_username")))
    seq = sequence_within(orders, ["buyer_username"],
                          [F.col("order_date").asc_nulls_last(), F.col("order_id").asc()],
                          "customer_order_seq", label="order-sequence")
    return seq.select("order_id", "customer_order_seq")


FACT_COLUMNS = [
    "order_id", "customer_id", "product_id", "order_date_key", "shipping_id",
    "payment_method_id", "customer_key", "product_key", "shipping_key", "payment_key",
    "package_id", "tracking_number", "buyer_username", "order_date", "expected_delivery_date",
    "actual_delivery_date", "order_completed_date", "payment_date", "delivery_days",
    "delivery_status", "order_status", "order_type", "return_status", "product_name",
    "variant_name", "product_weight", "main_category", "quantity", "original_price",
    "discount_price", "total_product_price", "order_total_vnd", "seller_discount",
    "shopee_discount", "shop_voucher", "shopee_voucher", "coins_cashback", "total_discount",
    "shipping_fee_estimated", "shipping_fee_paid", "shipping_subsidy", "total_paid",
    "payment_method", "fixed_fee", "service_fee", "payment_fee", "deposit", "net_revenue",
    "profit_margin_pct", "order_value_tier", "province", "district", "region",
    "shipping_carrier", "carrier_group", "payment_group", "customer_order_seq",
    "new_vs_repeat", "is_double_day_sale", "sale_event_name", "is_bestseller", "is_returned",
    "is_completed", "is_cancelled", "source_file", "source_loaded_at", "_gold_loaded_at",
]


#: What an order line doesn't say itself: the line's column it is looked up by, and what is found.
LOOKUPS = {
    "buyer_username": ["customer_id", "customer_key", "region"],
    "product_name": ["product_id", "product_key", "main_category"],
    "shipping_carrier": ["shipping_id"],
    "payment_method": ["payment_method_id"],
    "order_id": ["customer_order_seq"],
}
#: Tells order lines apart: the landed row that each was taken from.
LINE_KEY = ["loaded_at", "source_file", "source_row"]


def measured_lines(lines: DataFrame, rules: RuleBook, run_ts: dt.datetime | None = None) -> DataFrame:
    """Silver order lines with all measures, groups and flags of the fact that need no other
    table. Nothing is moved, and columns that a reader leaves out are never computed."""
    day = F.to_date("order_date")
    made = {
        "order_date_key": calendar.date_key(day),
        "is_double_day_sale": calendar.is_double_day(day),
        "sale_event_name": calendar.sale_event_name(day),
        "carrier_group": F.when(F.col("shipping_carrier").isNotNull(), carrier_group(rules)),
        "shipping_key": F.when(F.col("shipping_carrier").isNotNull(), keys.hash_key("shipping_carrier")),
        "payment_group": F.when(F.col("payment_method").isNotNull(), payment_group(rules)),
        "payment_key": F.when(F.col("payment_method").isNotNull(), keys.hash_key("payment_method")),
        "delivery_days": measures.delivery_days(),
        "delivery_status": measures.delivery_status(),
        "net_revenue": measures.net_revenue(),
        "profit_margin_pct": measures.profit_margin(measures.net_revenue()),
        "order_value_tier": rules.label("order_value_tier", F.col("order_total_vnd")),
        "is_returned": F.coalesce(F.col("return_status").isNotNull() & (F.col("return_status") != ""),
                                  F.lit(False)),
        "is_completed": rules.matches("order_completed", F.col("order_status")),
        "is_cancelled": rules.matches("order_cancelled", F.col("order_status")),
        "_gold_loaded_at": run_stamp(run_ts),
    }
    return lines.select(*[c for c in lines.columns if c not in made], *[v.alias(k) for k, v in made.items()])


def with_lookups(lines: DataFrame, found: Sequence[str], table: Callable[[str, list[str]], DataFrame]) -> DataFrame:
    """Add columns of other tables (``LOOKUPS``) to order lines; a miss gives NULL.

    ``table`` gives, for a key, a table with the wanted columns that is unique on it, so the
    line count is kept. Only tables that are needed are built. Sides are left to adaptive
    execution, which broadcasts them only below its measured size.
    """
    for key, columns in LOOKUPS.items():
        wanted = [c for c in columns if c in found]
        if wanted:
            lines = lines.join(table(key, wanted).select(key, *wanted), key, "left")
    return lines


def new_vs_repeat() -> Column:
    """Whether a line belongs to its buyer's first order."""
    return F.when(F.col("customer_order_seq") == 1, "New").otherwise("Repeat").alias("new_vs_repeat")


def fact_orders(lines: DataFrame, table: Callable[[str, list[str]], DataFrame], rules: RuleBook,
                run_ts: dt.datetime | None = None) -> DataFrame:
    """One row per silver order line with dimension keys, measures and flags.

    Keys are looked up on narrow rows that only say which line they belong to; the wide
    lines are shuffled once, to be joined with what was found. Measures are added after
    that, so that they are not moved.
    """
    found = [c for columns in LOOKUPS.values() for c in columns]
    keyed = with_lookups(lines.select(*LINE_KEY, *LOOKUPS), found, table).select(*LINE_KEY, *found)
    return (measured_lines(lines.join(keyed, LINE_KEY), rules, run_ts).withColumn("new_vs_repeat", new_vs_repeat())
            .select(*FACT_COLUMNS))


# ---------------------------------------------------------------- marts

#: Columns of the fact that each mart reads.
DAILY_SALES_READS = [
    "order_id", "order_date", "buyer_username", "product_name", "quantity", "order_total_vnd", "net_revenue",
    "total_discount", "shipping_fee_paid", "fixed_fee", "service_fee", "payment_fee", "delivery_days",
    "order_value_tier", "new_vs_repeat", "is_completed", "is_cancelled", "is_returned",
]
CUSTOMER_SUMMARY_READS = [
    "order_id", "order_date", "buyer_username", "customer_id", "region", "product_name", "main_category", "quantity",
    "order_total_vnd", "net_revenue", "carrier_group", "payment_group", "is_completed", "is_returned",
]
PRODUCT_PERFORMANCE_READS = [
    "order_id", "order_date", "buyer_username", "region", "product_name", "product_id", "main_category", "quantity",
    "order_total_vnd", "net_revenue", "original_price", "discount_price", "total_discount", "new_vs_repeat",
    "is_double_day_sale", "is_completed", "is_returned",
]


def _join_on_day(left: DataFrame, right: DataFrame) -> DataFrame:
    """Left join on ``order_day`` where the NULL day matches itself."""
    r = right.withColumnRenamed("order_day", "_right_day")
    return left.join(r, left["order_day"].eqNullSafe(r["_right_day"]), "left").drop("_right_day")


def daily_sales(fact: DataFrame, run_ts: dt.datetime | None = None) -> DataFrame:
    """Per order day: distinct order, customer and product counts, line-grain sums and
    means (order totals repeat per line), tier counts and rates. Lines without an order
    time form one row with NULL day columns."""
    f = fact.withColumn("order_day", F.to_date("order_date"))
    line = (f.groupBy("order_day")
            .agg(F.sum("quantity").cast("bigint").alias("total_quantity"),
                 F.sum("order_total_vnd").cast(MONEY).alias("gross_revenue"),
                 F.sum("net_revenue").cast(MONEY).alias("net_revenue"),
                 F.sum("total_discount").cast(MONEY).alias("total_discount"),
                 F.sum("shipping_fee_paid").cast(MONEY).alias("total_shipping"),
                 F.sum("fixed_fee").cast(MONEY).alias("total_fixed_fee"),
                 F.sum("service_fee").cast(MONEY).alias("total_service_fee"),
                 F.sum("payment_fee").cast(MONEY).alias("total_payment_fee"),
                 mean_double("order_total_vnd").alias("avg_order_value"),
                 F.avg(F.col("quantity").cast("double")).alias("avg_items_per_order"),
                 F.avg(F.col("delivery_days").cast("double")).alias("avg_delivery_days")))
    orders = (f.groupBy("order_day", "order_id")
              .agg(any_true("is_completed").alias("c"), any_true("is_cancelled").alias("x"),
                   any_true("is_returned").alias("r"),
                   any_true(F.col("order_value_tier") == "Premium (1M+)").alias("p"),
                   any_true(F.col("order_value_tier") == "Micro (<100K)").alias("m"))
              .groupBy("order_day")
              .agg(F.count(F.lit(1)).alias("total_orders"), F.count_if("c").alias("completed_orders"),
                   F.count_if("x").alias("cancelled_orders"), F.count_if("r").alias("returned_orders"),
                   F.count_if("p").alias("premium_orders"), F.count_if("m").alias("micro_orders")))
    buyers = (f.filter(F.col("buyer_username").isNotNull())
              .groupBy("order_day", "buyer_username")
              .agg(any_true(F.col("new_vs_repeat") == "New").alias("n"),
                   any_true(F.col("new_vs_repeat") == "Repeat").alias("rp"))
              .groupBy("order_day")
              .agg(F.count(F.lit(1)).alias("unique_customers"), F.count_if("n").alias("new_customers"),
                   F.count_if("rp").alias("repeat_customers")))
    products = (f.filter(F.col("product_name").isNotNull())
                .select("order_day", "product_name").distinct()
                .groupBy("order_day").agg(F.count(F.lit(1)).alias("unique_products")))
    j = line
    for part in (orders, buyers, products):
        j = _join_on_day(j, part)
    def zero(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint")

    return j.select(
        F.col("order_day").alias("order_date"), calendar.date_key("order_day").alias("order_date_key"),
        calendar.is_double_day("order_day").alias("is_double_day_sale"),
        calendar.sale_event_name("order_day").alias("sale_event_name"), zero("total_orders").alias("total_orders"),
        zero("completed_orders").alias("completed_orders"),
        zero("cancelled_orders").alias("cancelled_orders"),
        zero("returned_orders").alias("returned_orders"),
        zero("unique_customers").alias("unique_customers"),
        zero("new_customers").alias("new_customers"),
        zero("repeat_customers").alias("repeat_customers"),
        zero("unique_products").alias("unique_products"),
        "total_quantity", "gross_revenue", "net_revenue", "total_discount", "total_shipping",
        "total_fixed_fee", "total_service_fee", "total_payment_fee", "avg_order_value",
        "avg_items_per_order", "avg_delivery_days",
        zero("premium_orders").alias("premium_orders"), zero("micro_orders").alias("micro_orders"),
        measures.rate_pct("completed_orders", "total_orders").alias("completion_rate_pct"),
        measures.rate_pct("cancelled_orders", "total_orders").alias("cancellation_rate_pct"),
        measures.rate_pct("returned_orders", "total_orders").alias("return_rate_pct"),
        measures.rate_pct("new_customers", "unique_customers").alias("new_customer_rate_pct"),
        run_stamp(run_ts).alias("_gold_loaded_at"),
    )


def customer_summary(fact: DataFrame, rules: RuleBook, as_of: dt.date,
                     run_ts: dt.datetime | None = None) -> DataFrame:
    """Per buying customer: counts, line-grain spend (order totals repeat per line),
    tenure, variety, preferred carrier and payment, its own RFM quintiles over buyers
    only, lifecycle, value tier and return rate."""
    f = fact.filter(F.col("buyer_username").isNotNull())
    # The region is the customer's, so it is one for each buyer.
    line = (f.groupBy("buyer_username", "region")
            .agg(F.max("customer_id").alias("customer_id"),
                 F.sum("quantity").cast("bigint").alias("total_items_purchased"),
                 F.sum("order_total_vnd").cast(MONEY).alias("total_spent"),
                 F.sum("net_revenue").cast(MONEY).alias("total_net_revenue"),
                 mean_double("order_total_vnd").alias("avg_order_value"),
                 F.min("order_date").alias("first_order_date"),
                 F.max("order_date").alias("last_order_date")))
    orders = (f.groupBy("buyer_username", "order_id")
              .agg(any_true("is_completed").alias("c"), any_true("is_returned").alias("r"))
              .groupBy("buyer_username")
              .agg(F.count(F.lit(1)).alias("total_orders"), F.count_if("c").alias("completed_orders"),
                   F.count_if("r").alias("returned_orders")))
    prods = (f.filter(F.col("product_name").isNotNull()).select("buyer_username", "product_name")
             .distinct().groupBy("buyer_username").agg(F.count(F.lit(1)).alias("unique_products_ordered")))
    cats = (f.filter(F.col("main_category").isNotNull()).select("buyer_username", "main_category")
            .distinct().groupBy("buyer_username").agg(F.count(F.lit(1)).alias("unique_categories")))
    j = (line.join(orders, "buyer_username", "inner")
         .join(prods, "buyer_username", "left").join(cats, "buyer_username", "left")
         .join(most_frequent(f, "buyer_username", "carrier_group", "preferred_carrier"), "buyer_username", "left")
         .join(most_frequent(f, "buyer_username", "payment_group", "preferred_payment"), "buyer_username", "left")
         .filter(F.col("total_orders") > 0))
    recency = F.datediff(F.lit(as_of), F.to_date("last_order_date"))
    tenure = F.datediff(F.lit(as_of), F.to_date("first_order_date"))
    j = (j.withColumn("days_since_last_order", recency.cast("int"))
         .withColumn("customer_tenure_days", tenure.cast("int")))
    scored = with_ntiles(j, rfm_columns("days_since_last_order", "total_orders", "total_spent",
                                        "buyer_username"),
                         "buyer_username", ["days_since_last_order", "total_orders", "total_spent"],
                         label="customer-summary-rfm")
    per_month = F.when(F.col("customer_tenure_days") > 30,
                       F.round(F.col("total_orders").cast("decimal(20,0)") * 30
                               / F.col("customer_tenure_days").cast("decimal(20,0)"), 2)
                       ).otherwise(F.col("total_orders")).cast(MONEY)
    return scored.select(
        "buyer_username", "customer_id", "region", "total_orders", "completed_orders",
        "returned_orders", "total_items_purchased", "total_spent", "total_net_revenue",
        "avg_order_value", "first_order_date", "last_order_date", "days_since_last_order",
        "customer_tenure_days", per_month.alias("orders_per_month"),
        F.coalesce("unique_products_ordered", F.lit(0)).cast("bigint").alias("unique_products_ordered"),
        F.coalesce("unique_categories", F.lit(0)).cast("bigint").alias("unique_categories"),
        "preferred_carrier", "preferred_payment", "r_score", "f_score", "m_score",
        (F.col("r_score") * 100 + F.col("f_score") * 10 + F.col("m_score")).cast("int").alias("rfm_score"),
        rfm_segment().alias("customer_segment"),
        customer_lifecycle(default=None).alias("customer_lifecycle"),
        rules.label("customer_value_tier", F.col("total_spent")).alias("customer_value_tier"),
        measures.rate_pct("returned_orders", "total_orders").alias("return_rate_pct"),
        run_stamp(run_ts).alias("_gold_loaded_at"),
    )


def product_performance(fact: DataFrame, rules: RuleBook, as_of: dt.date,
                        run_ts: dt.datetime | None = None) -> DataFrame:
    """Per sold product name: orders, buyers, units, revenue as the line-grain sum of
    order totals, pricing, velocity, top region, sale-event share and tiers."""
    f = fact.filter(F.col("product_name").isNotNull())
    # The category is the product's, so it is one for each name.
    line = (f.groupBy("product_name", "main_category")
            .agg(F.max("product_id").alias("product_id"),
                 F.sum("quantity").cast("bigint").alias("total_quantity_sold"),
                 F.avg(F.col("quantity").cast("double")).alias("avg_quantity_per_order"),
                 F.sum("order_total_vnd").cast(MONEY).alias("total_revenue"),
                 F.sum("net_revenue").cast(MONEY).alias("total_net_revenue"),
                 mean_double("order_total_vnd").alias("avg_order_value"),
                 mean_double("original_price").alias("avg_original_price"),
                 mean_double("discount_price").alias("avg_discount_price"),
                 F.sum("original_price").alias("_sum_list"),
                 F.sum("discount_price").alias("_sum_sale"),
                 F.sum("total_discount").cast(MONEY).alias("total_discount_given"),
                 F.min("order_date").alias("first_sold_date"),
                 F.max("order_date").alias("last_sold_date")))
    orders = (f.groupBy("product_name", "order_id")
              .agg(any_true("is_completed").alias("c"), any_true("is_returned").alias("r"),
                   any_true("is_double_day_sale").alias("s"))
              .groupBy("product_name")
              .agg(F.count(F.lit(1)).alias("total_orders"), F.count_if("c").alias("completed_orders"),
                   F.count_if("r").alias("returned_orders"), F.count_if("s").alias("sale_event_orders")))
    buyers = (f.filter(F.col("buyer_username").isNotNull())
              .groupBy("product_name", "buyer_username")
              .agg(any_true(F.col("new_vs_repeat") == "New").alias("n"))
              .groupBy("product_name")
              .agg(F.count(F.lit(1)).alias("unique_customers"), F.count_if("n").alias("new_customers")))
    j = (line.join(orders, "product_name", "inner").join(buyers, "product_name", "left")
         .join(most_frequent(f, "product_name", "region", "top_region"), "product_name", "left"))
    period = F.datediff(F.to_date("last_sold_date"), F.to_date("first_sold_date"))
    j = (j.withColumn("days_since_last_sale", F.datediff(F.lit(as_of), F.to_date("last_sold_date")).cast("int"))
         .withColumn("selling_period_days", period.cast("int")))
    velocity = (F.when(F.col("selling_period_days") > 0,
                       F.round(F.col("total_quantity_sold").cast("decimal(20,0)")
                               / (F.col("selling_period_days") + 1).cast("decimal(20,0)"), 2))
                .otherwise(F.col("total_quantity_sold"))).cast(MONEY)
    return j.select(
        "product_name", "product_id", "main_category", "total_orders", "completed_orders",
        "returned_orders", F.coalesce("unique_customers", F.lit(0)).cast("bigint").alias("unique_customers"),
        F.coalesce("new_customers", F.lit(0)).cast("bigint").alias("new_customers"),
        "total_quantity_sold", "avg_quantity_per_order", "total_revenue", "total_net_revenue",
        "avg_order_value", "avg_original_price", "avg_discount_price", "total_discount_given",
        measures.discount_pct("_sum_list", "_sum_sale").alias("avg_discount_pct"), "first_sold_date", "last_sold_date",
        "days_since_last_sale", "selling_period_days", velocity.alias("daily_sales_velocity"),
        "top_region", "sale_event_orders",
        measures.rate_pct("sale_event_orders", "total_orders").alias("sale_event_order_pct"),
        measures.rate_pct("returned_orders", "total_orders").alias("return_rate_pct"),
        measures.rate_pct("new_customers", "unique_customers").alias("new_customer_pct"),
        rules.label("product_tier_mart", F.col("total_revenue")).alias("product_tier"),
        rules.label("velocity_band", F.col("total_quantity_sold")).alias("sales_velocity_category"),
        run_stamp(run_ts).alias("_gold_loaded_at"),
    )
