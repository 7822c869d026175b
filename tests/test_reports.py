"""Reports against brute-force pandas over the same order lines, and grain invariants."""

from __future__ import annotations

from pyspark.sql import functions as F

from decimal import Decimal

import pytest

from orderwell import jobs
from orderwell.plans import reports


@pytest.fixture(scope="module")
def lines(spark, sf_mid):
    return jobs.silver_orders(spark, sf_mid)


@pytest.fixture(scope="module")
def fact(spark, sf_mid):
    return jobs.fact_orders(spark, sf_mid)


def test_approx_daily_distinct_within_bounds(lines):
    pdf = lines.select("order_date", "buyer_username", "product_name").toPandas()
    pdf = pdf[pdf["order_date"].notna()]
    pdf["day"] = pdf["order_date"].dt.date
    exact = pdf.groupby("day").agg(b=("buyer_username", "nunique"), p=("product_name", "nunique"))
    got = {r.order_date: r for r in reports.approx_daily_distinct(lines).collect()}
    assert set(got) == set(exact.index)
    for day, row in exact.iterrows():
        for est, true in [(got[day].approx_buyers, row.b), (got[day].approx_products, row.p)]:
            if true < 20:
                assert est == true
            else:
                assert abs(est - true) <= 0.05 * true


def test_orders_from_lines_sum_to_gmv(fact, lines):
    orders = reports.orders_from_lines(fact)
    total = orders.agg({"order_total": "sum"}).first()[0]
    assert Decimal(total) == reports.gmv_summary(lines).first().gmv
    assert orders.count() == orders.select("order_id").distinct().count()


def test_headline_kpis_brute_force(fact):
    pdf = fact.select("order_id", "order_total_vnd", "net_revenue", "is_completed", "is_returned",
                      "buyer_username").toPandas()
    per = pdf.groupby("order_id").agg(t=("order_total_vnd", "max"), n=("net_revenue", "max"),
                                      c=("is_completed", "any"), r=("is_returned", "any"))
    row = reports.headline_kpis(fact).first()
    assert row.gmv == sum(per.t) and row.net_revenue == sum(per.n)
    assert row.orders == len(per) and row.customers == pdf["buyer_username"].dropna().nunique()
    want = Decimal(100 * int(per.c.sum())) / len(per)
    assert row.completion_rate_pct == want.quantize(Decimal("0.01"), rounding="ROUND_HALF_UP")


def test_category_share_ranks_and_shares(fact):
    rows = sorted(reports.category_share(fact).collect(), key=lambda r: r["rank"])
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    assert all(a.revenue >= b.revenue for a, b in zip(rows, rows[1:]))
    assert abs(sum(r.share_pct for r in rows) - Decimal(100)) <= Decimal("0.01") * len(rows)


def test_fact_keeps_silver_grain(fact, lines):
    assert fact.count() == lines.count()
    assert fact.filter("customer_id is null").count() == 0


def test_customer_cohorts_brute_force(fact):
    pdf = fact.select("buyer_username", "order_id", "order_date").toPandas()
    orders = (pdf.groupby(["buyer_username", "order_id"]).order_date.min().reset_index()
              .sort_values(["buyer_username", "order_date", "order_id"], na_position="last"))
    want = {}
    for _, g in orders.groupby("buyer_username"):
        first = g.order_date.iloc[0]
        if first is None or first != first:
            continue
        second = g.order_date.iloc[1] if len(g) > 1 else None
        month = first.date().replace(day=1)
        gap = (second.date() - first.date()).days if second is not None and second == second else None
        c = want.setdefault(month, [0, 0, 0, 0])
        c[0] += 1
        for i, d in enumerate((30, 60, 90)):
            c[i + 1] += int(gap is not None and gap <= d)
    got = {r.cohort_month: [r.customers, r.repeat_30d, r.repeat_60d, r.repeat_90d]
           for r in reports.customer_cohorts(fact).collect()}
    assert got == want


def test_rates_are_rounded_once(spark):
    from decimal import Decimal
    from orderwell.functions.measures import discount_pct, rate_pct
    cases = [("1234499999.60", "10000000000.00", "12.34"), ("12345", "100000", "12.35"), ("-12345", "100000", "-12.35"),
             ("1", "3", "33.33"), ("5", "0", "0.00"), ("5", None, "0.00")]
    df = spark.createDataFrame([(Decimal(a), b and Decimal(b)) for a, b, _ in cases], "a decimal(18,2), b decimal(18,2)")
    assert [str(r[0]) for r in df.select(rate_pct("a", "b")).collect()] == [c for _, _, c in cases]
    assert spark.range(1).select(discount_pct(F.lit(300), F.lit(200))).first()[0] == Decimal("33.33")


def test_blank_order_times_do_not_stop_the_default_run_date(spark):
    import datetime as dt
    from orderwell.plans.warehouse import default_as_of
    rows = spark.createDataFrame([(" ",), ("",), (None,), ("2024-03-01 10:00",)], "ngay_dat_hang string")
    assert default_as_of(rows) == dt.date(2024, 3, 2)


def test_number_text_ends_with_its_last_digit(spark):
    from orderwell.plans.profiling import NUMBER_TEXT
    rows = spark.createDataFrame([("12",), ("12\n",), ("-1.50",)], "v string")
    assert [r[0] for r in rows.select(F.col("v").rlike(NUMBER_TEXT)).collect()] == [True, False, True]
