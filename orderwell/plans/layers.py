"""Bronze and silver layers: renamed landing rows, cleaned order lines, customers,
products and the order-day calendar.

Every function maps DataFrames to a DataFrame; nothing is collected. The silver tables
read the untrimmed bronze values where the published semantics depend on them (region,
categories, hash keys and de-duplication keys) and trim everything they output.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderwell.functions import calendar, casting, keys
from orderwell.functions.rules import RuleBook
from orderwell.functions.text import blank_to_null, is_blank, strip_spaces
from orderwell.operators.dedupe import first_per_key, latest_first, latest_of_repeated, latest_per_key, latest_wide_rows
from orderwell.operators.ranking import dense_ids
from orderwell.schema import (DISCOUNT_PARTS, EXPORT_COLUMNS, MONEY, MONEY_COLUMNS,
                              SILVER_ORDER_COLUMNS, SOURCE_SYSTEM, TIME_COLUMNS)


def run_stamp(run_ts: dt.datetime | None) -> Column:
    """Load stamp of a build: the given time, else the query's current timestamp."""
    return F.current_timestamp() if run_ts is None else F.lit(run_ts).cast("timestamp")


def bronze_orders(raw: DataFrame, run_ts: dt.datetime | None = None) -> DataFrame:
    """Landing rows with English column names, load columns and audit stamps; nothing cast.

    A missing export header is an error; columns outside the layout are dropped.
    """
    cols = [F.col(f"`{raw_name}`").alias(name) for raw_name, name in EXPORT_COLUMNS]
    return raw.select(
        *cols,
        F.col("source_file"), F.col("loaded_at"), F.col("source_row"),
        F.lit(SOURCE_SYSTEM).alias("_source_system"),
        run_stamp(run_ts).alias("_bronze_loaded_at"),
    )


def silver_orders(bronze: DataFrame, rules: RuleBook, run_ts: dt.datetime | None = None,
                  strict: bool = True, whole: bool = False, written: bool = False) -> DataFrame:
    """One typed, cleaned row per (order id, untrimmed product name), the latest landed.

    Rows without an order id are dropped. Two variants of one product in one order
    therefore keep only one line. Text is trimmed of spaces, amounts default to 0 and
    quantity to 1. ``strict`` casts fail the job on malformed text; ``strict=False``
    turns it into NULL (and then the default). Say ``whole`` where all columns are read, and
    ``written`` where they are written for later steps.
    """
    latest = (latest_of_repeated if written else latest_wide_rows if whole else latest_per_key)(
        bronze.filter(F.col("order_id").isNotNull()), ["order_id", "product_name"], row_num="_row_num")
    c = F.col
    out: dict[str, Column] = {
        "order_id": c("order_id"),
        "package_id": c("package_id"),
        "tracking_number": c("tracking_number"),
    }
    for t in TIME_COLUMNS:
        out[t] = casting.export_time(t, strict)
    out.update({
        "order_status": strip_spaces("order_status"),
        "order_type": strip_spaces("order_type"),
        "return_status": strip_spaces("return_status"),
        "order_type_clean": F.coalesce(
            rules.label("order_type", c("order_type")),
            F.when(is_blank("order_type"), F.lit("Standard")).otherwise(F.lit("Other"))),
        "return_status_clean": F.when(is_blank("return_status"), F.lit("No Return"))
            .otherwise(rules.label("return_status", c("return_status"), c("return_status"))),
        "product_sku": strip_spaces("product_sku"),
        "product_name": strip_spaces("product_name"),
        "variant_sku": strip_spaces("variant_sku"),
        "variant_name": strip_spaces("variant_name"),
        "product_weight": casting.weight("product_weight", strict),
    })
    for m in MONEY_COLUMNS:
        out[m] = casting.money(m, strict)
    out["quantity"] = casting.quantity("quantity", strict)
    out.update({
        "shipping_carrier": strip_spaces("shipping_carrier"),
        "shipping_method": strip_spaces("shipping_method"),
        "buyer_username": keys.customer_identity(),
        "recipient_name": strip_spaces("recipient_name"),
        "phone_number": strip_spaces("phone_number"),
        "province": strip_spaces("province"),
        "district": strip_spaces("district"),
        "ward": strip_spaces("ward"),
        "shipping_address": strip_spaces("shipping_address"),
        "country": F.coalesce(strip_spaces("country"), F.lit("VN")),
        "payment_method": strip_spaces("payment_method"),
        "is_bestseller": rules.matches("bestseller", c("is_bestseller")),
        "buyer_review": c("buyer_review"),
        "note": c("note"),
        "_source_system": c("_source_system"),
        "source_loaded_at": c("_bronze_loaded_at"),
        "total_discount": sum((casting.money(p, strict) for p in DISCOUNT_PARTS[1:]),
                              casting.money(DISCOUNT_PARTS[0], strict)).cast(MONEY),
        "_silver_loaded_at": run_stamp(run_ts),
        "_row_num": c("_row_num").cast("int"),
        "source_file": c("source_file"),
        "loaded_at": c("loaded_at"),
        "source_row": c("source_row"),
    })
    return latest.select(*[out[name].alias(name) for name in SILVER_ORDER_COLUMNS])


def customers(bronze: DataFrame, rules: RuleBook, run_ts: dt.datetime | None = None) -> DataFrame:
    """One row per resolved buyer identity, from its row with the smallest untrimmed
    recipient name (NULL last; ties go to the latest landed row).

    Every landed row counts, NULL order ids included; a row with no username, phone or
    order id has a NULL identity and forms its own group. Region and hash key read the
    untrimmed province and phone.
    """
    with_identity = bronze.withColumn("_identity", keys.customer_identity())
    picked = first_per_key(with_identity, ["_identity"],
                           [F.col("recipient_name").asc_nulls_last(), *latest_first()])
    return picked.select(
        blank_to_null("buyer_username").alias("raw_buyer_username"),
        F.col("_identity").alias("buyer_username"),
        keys.is_guest().alias("is_guest_customer"),
        strip_spaces("recipient_name").alias("recipient_name"),
        strip_spaces("phone_number").alias("phone_number"),
        strip_spaces("province").alias("province"),
        strip_spaces("district").alias("district"),
        strip_spaces("ward").alias("ward"),
        strip_spaces("shipping_address").alias("shipping_address"),
        F.coalesce(strip_spaces("country"), F.lit("VN")).alias("country"),
        rules.label("province_region", F.col("province"), "Other").alias("region"),
        keys.hash_key("_identity", "phone_number").alias("customer_key"),
        F.lit(SOURCE_SYSTEM).alias("_source_system"),
        run_stamp(run_ts).alias("_silver_loaded_at"),
    )


def silver_customers(bronze: DataFrame, rules: RuleBook,
                     run_ts: dt.datetime | None = None) -> DataFrame:
    """``customers``, numbered by identity."""
    rows = customers(bronze, rules, run_ts)
    ided = dense_ids(rows, [F.col("buyer_username").asc_nulls_last()], "customer_id", label="customer-ids")
    return ided.select("customer_id", *rows.columns)


def products(bronze: DataFrame, rules: RuleBook, run_ts: dt.datetime | None = None) -> DataFrame:
    """One row per untrimmed product name, from its row with the greatest list-price
    text (compared as text, NULL first; ties go to the latest landed row).

    Names and SKUs are trimmed on output, so two rows can show the same name; their
    untrimmed name and variant are in ``_raw_name`` and ``_raw_variant``.
    """
    named = bronze.filter(F.col("product_name").isNotNull())
    picked = first_per_key(named, ["product_name"],
                           [F.col("original_price").desc_nulls_first(), *latest_first()])
    return picked.select(
        F.col("product_name").alias("_raw_name"),
        F.col("variant_name").alias("_raw_variant"),
        strip_spaces("product_name").alias("product_name"),
        strip_spaces("product_sku").alias("product_sku"),
        strip_spaces("variant_name").alias("variant_name"),
        strip_spaces("variant_sku").alias("variant_sku"),
        rules.label("product_category", F.col("product_name"), "Other").alias("main_category"),
        casting.money("original_price").alias("original_price"),
        casting.money("discount_price").alias("discounted_price"),
        casting.weight("product_weight").alias("product_weight"),
        keys.hash_key("product_name", "product_sku").alias("product_key"),
        F.lit(SOURCE_SYSTEM).alias("_source_system"),
        run_stamp(run_ts).alias("_silver_loaded_at"),
    )


def silver_products(bronze: DataFrame, rules: RuleBook,
                    run_ts: dt.datetime | None = None) -> DataFrame:
    """``products``, numbered by untrimmed name."""
    rows = products(bronze, rules, run_ts)
    ided = dense_ids(rows, [F.col("_raw_name").asc_nulls_last(), F.col("_raw_variant").asc_nulls_last()],
                     "product_id", label="product-ids")
    return ided.select("product_id", *[c for c in rows.columns if not c.startswith("_raw")])


def silver_dates(bronze: DataFrame, run_ts: dt.datetime | None = None) -> DataFrame:
    """One calendar row per distinct day on which an order was placed."""
    days = (bronze.select(F.col("order_date").alias("_text"))
            .filter(F.col("_text").isNotNull() & (F.trim("_text") != ""))
            .select(casting.export_day("_text").alias("_day"))
            .distinct())
    parts = calendar.date_parts("_day")
    return days.select(*[col.alias(name) for name, col in parts.items()],
                       F.lit(SOURCE_SYSTEM).alias("_source_system"),
                       run_stamp(run_ts).alias("_silver_loaded_at"))
