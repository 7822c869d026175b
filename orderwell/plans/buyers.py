"""Analyses of buyers: who is the same person, how often they come back, and who will."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderwell.functions.text import compose_accents, strip_all_spaces
from orderwell.operators.components import connected_components
from orderwell.operators.materialize import materialize
from orderwell.operators.ranking import with_global_rank


def match_guest_buyers(lines: DataFrame) -> DataFrame:
    """Buyers known only by phone, with the buyer who uses the same phone. A phone that
    several known buyers share matches none of them."""
    phone = F.col("phone_number")
    named = lines.filter(phone.isNotNull()).withColumn(
        "is_guest", F.col("buyer_username") == F.concat(F.lit("phone_"), phone))
    guests = (named.filter("is_guest").select("buyer_username", "phone_number", "order_id").distinct()
              .groupBy("buyer_username", "phone_number").agg(F.count("*").alias("guest_orders")))
    known = (named.filter("NOT is_guest").select("phone_number", strip_all_spaces("buyer_username").alias("buyer"))
             .distinct().groupBy("phone_number").agg(F.count("*").alias("known_buyers"), F.min("buyer").alias("buyer")))
    return guests.join(known, "phone_number", "left").select(
        F.col("buyer_username").alias("guest_username"), "phone_number", "guest_orders",
        F.coalesce("known_buyers", F.lit(0)).cast("long").alias("known_buyers"),
        F.when(F.col("known_buyers") == 1, F.col("buyer")).alias("matched_buyer"))


def link_buyer_accounts(lines: DataFrame) -> DataFrame:
    """Accounts in groups that share phones or addresses, directly or through others, with
    the orders that used a voucher. An account without links is a group of its own."""
    voucher = F.coalesce((F.col("shop_voucher") > 0) | (F.col("shopee_voucher") > 0), F.lit(False))
    shared = F.explode(F.array(F.struct(F.lit("phone").alias("kind"), F.col("phone_number").alias("value")),
                               F.struct(F.lit("address").alias("kind"), F.col("shipping_address").alias("value"))))
    used = (lines.select("buyer_username", shared.alias("s")).select("buyer_username", "s.*").distinct()
            .withColumn("value", strip_all_spaces(compose_accents("value"))).filter("value != ''"))
    used = materialize(used.distinct(), "account-traits")
    # Linking every account with the first one that has the trait connects them all.
    first = used.groupBy("kind", "value").agg(F.min("buyer_username").alias("b"), F.count("*").alias("n")).filter("n > 1")
    links = used.join(first, ["kind", "value"]).select(F.col("buyer_username").alias("a"), "b")
    groups = connected_components(links).select(F.col("node").alias("buyer_username"), F.col("component").alias("group_name"))
    orders = lines.groupBy("buyer_username", "order_id").agg(F.max(voucher).alias("voucher"))
    orders = materialize(orders.join(groups, "buyer_username", "left")
                         .withColumn("group_name", F.coalesce("group_name", "buyer_username")), "account-orders")
    accounts = orders.groupBy("group_name", "buyer_username").agg(
        F.count("*").alias("orders"), F.count_if("voucher").alias("voucher_orders"))
    sizes = accounts.groupBy("group_name").agg(F.count("*").alias("group_accounts"))
    vouchers = (orders.filter("voucher").select("group_name", "order_id").distinct()
                .groupBy("group_name").agg(F.count("*").alias("group_voucher_orders")))
    return accounts.join(sizes, "group_name").join(vouchers, "group_name", "left").select(
        "buyer_username", "group_name", "group_accounts", "orders", "voucher_orders",
        F.coalesce("group_voucher_orders", F.lit(0)).cast("long").alias("group_voucher_orders"))


def repeat_purchase_interval(orders: DataFrame, segments: DataFrame) -> DataFrame:
    """Quartiles of the days between a buyer's consecutive orders, per buyer segment.

    ``orders`` is one row per order, ``segments`` says each buyer's ``customer_segment``.
    Neighbours are found by their place among all orders, so a buyer with very many orders
    is dealt out to many tasks.
    """
    timed = orders.filter("order_time IS NOT NULL AND buyer_username IS NOT NULL").select(
        "buyer_username", "order_time", "order_id")
    ranked = with_global_rank(timed, [F.col(c).asc() for c in timed.columns], "place", label="buyer-orders")
    earlier = ranked.select(F.col("buyer_username").alias("buyer"), F.col("order_time").alias("before"),
                            (F.col("place") + 1).alias("place"))
    days = F.datediff(F.to_date("order_time"), F.to_date("before"))
    gaps = ranked.join(earlier, "place").filter("buyer = buyer_username").groupBy("buyer_username", days.alias("days")).agg(
        F.count("*").alias("n"))
    quartile = lambda p: F.percentile("days", F.lit(p), F.col("n"))  # days are few different numbers
    return gaps.join(segments.select("buyer_username", "customer_segment"), "buyer_username").groupBy("customer_segment").agg(
        F.count_distinct("buyer_username").alias("repeat_buyers"), F.sum("n").alias("intervals"),
        quartile(0.25).alias("p25_days"), quartile(0.5).alias("median_days"), quartile(0.75).alias("p75_days"))


#: Days ahead that a repeat order is predicted for, and the number of earlier days of
#: judgement, as far apart, that it is learned from.
AHEAD_DAYS, LEARNED_FROM = 90, 3
#: Buyers that a group's share counts for before its own are seen, with everyone's share.
PRIOR = 5
_HABIT = ["ordered", "quiet", "guest"]


def predict_repeat_buyers(orders: DataFrame) -> DataFrame:
    """How likely each buyer is to order in the 90 days after the newest order day, with a
    test: what the same method gives for the 90 days before it, and what came.

    Buyers are grouped by how many orders they have placed (in doubling steps), how many
    quarters they have been quiet, and whether they are guests. The probability is the share
    of such buyers who ordered again, seen from three earlier days, each 90 days before the
    next; nothing after the day of judgement is used.
    """
    placed = materialize(orders.filter("buyer_username IS NOT NULL AND order_time IS NOT NULL")
                         .select("buyer_username", F.to_date("order_time").alias("day")), "order-days")
    newest = placed.agg(F.max("day")).first()[0]
    ago = F.datediff(F.lit(newest).cast("date"), "day")

    def judged(k: int) -> Column:
        """A buyer as seen ``k`` times 90 days before the newest order day."""
        then = k * AHEAD_DAYS
        return F.struct(F.lit(k).alias("seen_from"), F.count_if(ago >= then).alias("n"),
                        F.min(F.when(ago >= then, ago - then)).alias("since"),
                        F.coalesce(F.bool_or((ago < then) & (ago >= then - AHEAD_DAYS)), F.lit(False)).alias("again"))

    views = F.array(*map(judged, range(LEARNED_FROM + 2)))
    buyers = placed.groupBy("buyer_username").agg(views.alias("views")).select("buyer_username", F.inline("views"))
    buyers = materialize(buyers.filter("n > 0").select(
        "buyer_username", "seen_from", "again", F.least(F.floor(F.log2("n")), F.lit(6)).alias("ordered"),
        F.least(F.floor(F.col("since") / AHEAD_DAYS), F.lit(4)).alias("quiet"),
        F.col("buyer_username").rlike("^(guest|phone)_").alias("guest")), "judged-buyers")

    applies = F.explode(F.filter(F.transform(F.sequence(F.lit(1), F.lit(LEARNED_FROM)), lambda k: F.col("seen_from") - k),
                                 lambda k: k.between(0, 1)))
    learned = (buyers.select(applies.alias("seen_from"), "again", *_HABIT).groupBy("seen_from", *_HABIT)
               .agg(F.count("*").alias("n"), F.count_if("again").alias("came")))
    everyone = learned.groupBy("seen_from").agg((F.sum("came") / F.sum("n")).alias("share"))
    own = (F.coalesce("came", F.lit(0)) + PRIOR * F.col("share")) / (F.coalesce("n", F.lit(0)) + PRIOR)
    predicted = (buyers.filter("seen_from < 2").join(learned, ["seen_from", *_HABIT], "left")
                 .join(everyone, "seen_from", "left").withColumn("p", F.coalesce(own, F.lit(0.0))))
    at = lambda k, column: F.max(F.when(F.col("seen_from") == k, F.col(column)))
    return predicted.groupBy("buyer_username").agg(at(0, "p").alias("repeat_probability"),
                                                   at(1, "p").alias("test_probability"), at(1, "again").alias("ordered_again"))
