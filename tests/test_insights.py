"""Analyses of order lines against small cases worked out by hand or in plain loops. All
rows are made up for the tests."""

from __future__ import annotations

import csv
import datetime as dt
import glob
import random
import uuid
from collections import Counter
from decimal import Decimal
from fractions import Fraction
from itertools import combinations
from math import floor

import pytest
from pyspark.sql import functions as F

from orderwell import jobs
from orderwell.operators.versions import versions
from orderwell.plans import buyers, insights, quarantine, reports
from orderwell.plans.warehouse import Warehouse
from orderwell.session import workspace_root


def test_value_that_comes_back_starts_a_new_version(spark):
    seen = [(None, 1, "a"), (None, 2, "a"), (None, 3, None), (None, 4, None), (None, 5, "a"), ("k", 9, None)]
    df = spark.createDataFrame(seen, "key string, at long, value string")
    got = [tuple(r) for r in versions(df, ["key"], ["value"], "at").orderBy("key", "version").collect()]
    assert got == [(None, 1, "a", 1, 3, False), (None, 2, None, 3, 5, False), (None, 3, "a", 5, None, True),
                   ("k", 1, None, 9, None, True)]


def test_current_versions_are_the_silver_lines(spark, odd_dir):
    columns = ["order_id", F.trim("product_name"), "order_status", "return_status", "actual_delivery_date"]
    current = jobs.order_line_history(spark, odd_dir).filter("is_current").select(*columns)
    silver = jobs.silver_orders(spark, odd_dir).select(*columns)
    assert current.count() > 0 and current.exceptAll(silver).isEmpty() and silver.exceptAll(current).isEmpty()


@pytest.mark.parametrize("block", [500, 3])
def test_pairs_in_orders_equal_plain_counts(spark, block):
    """Also with orders dealt out to many blocks, one of them holding every product."""
    rng = random.Random(4)
    names = [f"p{k}" for k in range(30)]
    orders = {f"o{k}": set(rng.sample(names, rng.randint(1, 6))) for k in range(60)} | {"huge": set(names)}
    lines = [(o, p) for o, own in orders.items() for p in own] + [("o1", sorted(orders["o1"])[0]), ("o2", None), ("o99", None)]
    sold = Counter(p for own in orders.values() for p in own)
    pairs = Counter(pair for own in orders.values() for pair in combinations(sorted(own), 2))
    df = spark.createDataFrame(lines, "order_id string, product_name string")
    got = insights.products_bought_together(df, block=block).collect()
    assert {(r.product_a, r.product_b): r.orders_together for r in got} == pairs and len(got) == len(pairs)
    for r in got:
        a, b = sold[r.product_a], sold[r.product_b]
        assert (r.orders_a, r.orders_b, r.confidence_a_to_b, r.confidence_b_to_a) == (
            a, b, r.orders_together / a, r.orders_together / b)
        assert r.lift == pytest.approx(r.orders_together * len(orders) / (a * b))


def test_forecast_beats_repeating_the_last_period(spark, sf_mid):
    rows = jobs.forecast_product_demand(spark, sf_mid).collect()
    error = lambda name: sum((r[name] - r.actual_units) ** 2 for r in rows)
    assert len({r.product_name for r in rows}) == len(rows) > 50
    assert error("backtest_units") <= 0.9 * error("previous_units")
    assert all(r.forecast_units >= 0 and r.backtest_units >= 0 for r in rows)


def test_later_orders_never_influence_the_backtest(spark):
    newest, rng = dt.date(2024, 6, 30), random.Random(8)
    lines = [(f"p{rng.randint(0, 9)}", newest - dt.timedelta(days=rng.randint(0, 700)), rng.randint(0, 3))
             for _ in range(2000)] + [("p1", newest, 1)]
    later = [(p, d, q * 50 if (newest - d).days < 28 else q) for p, d, q in lines]
    schema = "product_name string, order_date date, quantity int"
    first, second = ({r.product_name: r for r in insights.forecast_product_demand(spark.createDataFrame(x, schema)).collect()}
                     for x in (lines, later))
    assert {p: r.backtest_units for p, r in first.items()} == {p: r.backtest_units for p, r in second.items()}
    assert {p: r.forecast_units for p, r in first.items()} != {p: r.forecast_units for p, r in second.items()}
    for p, r in first.items():
        ago = [((newest - d).days, q) for name, d, q in lines if name == p]
        assert (r.actual_units, r.previous_units) == (sum(q for a, q in ago if a < 28), sum(q for a, q in ago if 28 <= a < 56))
    assert insights.forecast_product_demand(spark.createDataFrame([], schema)).count() == 0


def test_guests_match_one_known_buyer_only(spark):
    rows = [("phone_1", "1", "a"), ("phone_1", "1", "a"), ("phone_1", "1", "b"), ("An", "1", "c"), (" An\t", "1", "d"),
            ("phone_2", "2", "e"), ("An", "2", "f"), ("an", "2", "g"), ("phone_3", "3", "h"), ("Bo", "30", "i"), ("guest_j", None, "j")]
    df = spark.createDataFrame(rows, "buyer_username string, phone_number string, order_id string")
    got = sorted(tuple(r) for r in buyers.match_guest_buyers(df).collect())
    assert got == [("phone_1", "1", 2, 1, "An"), ("phone_2", "2", 1, 2, None), ("phone_3", "3", 1, 0, None)]


def test_report_files_in_name_order_give_the_rows_in_order(spark, sf_small):
    path = f"{workspace_root(spark)}/test-reports-{uuid.uuid4().hex}"
    rows = jobs.export_mart_reports(spark, sf_small, path).collect()
    for report, (by, entry) in reports.REPORT_ORDER.items():
        own = sorted((r for r in rows if r.report == report), key=lambda r: r.position)
        assert [r.position for r in own] == list(range(1, len(own) + 1)) and own
        filed = []
        for name in sorted(glob.glob(f"{path.removeprefix('file:')}/{report}/part-*.csv")):
            with open(name, newline="", encoding="utf-8") as file:
                filed += list(csv.DictReader(file, escapechar="\\"))
        assert [f[entry] for f in filed] == [r.entry or "" for r in own]
        if report != "daily_sales":
            assert [r.amount for r in own] == sorted((r.amount for r in own), reverse=True)


def some_rows() -> list[tuple]:
    """(order_id, product_name, loaded_at, source_file, source_row, order_date, order_total_vnd)"""
    rng, start = random.Random(2), dt.datetime(2024, 1, 1)
    day = lambda: rng.choice(["2024-01-01 10:00", "1/2/2024 9:30", "2024-01-03 00:00", None])
    return [(rng.choice(["a", "b", "c", "d"]), rng.choice(["p", "q", None]), start + dt.timedelta(hours=rng.randint(0, 9)),
             rng.choice(["f", "g"]), k, day(), rng.choice(["10", "20.5", None])) for k in range(120)]


def test_revisions_equal_rebuilding_at_every_load(spark):
    rows = some_rows()
    bronze = spark.createDataFrame(rows, "order_id string, product_name string, loaded_at timestamp_ntz, source_file string, "
                                         "source_row long, order_date string, order_total_vnd string")
    days = {"2024-01-01 10:00": 1, "1/2/2024 9:30": 2, "2024-01-03 00:00": 3}
    before, want = {}, []
    for load in sorted({r[2] for r in rows}):
        lines = {}
        for r in sorted((r for r in rows if r[2] <= load), key=lambda r: (r[2], r[3], -r[4])):
            lines[r[:2]] = (days.get(r[5]), float(r[6] or 0))
        totals = {}
        for (order, _), (day, total) in lines.items():
            if day:
                totals[day, order] = max(total, totals.get((day, order), 0))
        now = {d: (sum(1 for day, _ in totals if day == d), sum(t for (day, _), t in totals.items() if day == d)) for d in (1, 2, 3)}
        want += [(d, load, *now[d], now[d][1] - before.get(d, (0, 0))[1]) for d in now if now[d] != before.get(d, (0, 0))]
        before = now
    got = insights.daily_gmv_revisions(bronze).orderBy("order_date", "revision").collect()
    assert [(r.order_date.day, r.loaded_at, r.orders, float(r.gmv), float(r.gmv_change)) for r in got] == sorted(want)
    assert all(r.revision == 1 or r.revision == got[k - 1].revision + 1 for k, r in enumerate(got))


def test_shares_add_up_to_the_order(spark):
    rng = random.Random(6)
    money = lambda low, high: Decimal(rng.randint(low, high)) / 100
    orders = {f"o{k}": (money(0, 99999), money(-999, 99999)) for k in range(60)}
    lines = [(o, rng.choice(["p", "q", "r", None]), money(-200, 9000) * rng.choice([0, 1, 1]), *amounts)
             for o, amounts in orders.items() for _ in range(rng.randint(1, 6))]
    lines.append(("huge", "p", Decimal("9999999999999999.99"), Decimal("9999999999999999.99"), Decimal("0.01")))
    got = insights.allocate_order_amounts(spark.createDataFrame(
        lines, "order_id string, product_name string, total_product_price decimal(18,2), order_total_vnd decimal(18,2), "
               "net_revenue decimal(18,2)")).collect()
    by_order = {}
    for r in got:
        by_order.setdefault(r.order_id, []).append(r)
    assert set(by_order) == {line[0] for line in lines}
    for order, rows in by_order.items():
        own = [line for line in lines if line[0] == order]
        assert {(r.product_name, r.line_total) for r in rows} == {
            (p, sum(line[2] for line in own if line[1] == p)) for p in {line[1] for line in own}}
        weights = {r.product_name: max(r.line_total, 0) for r in rows}
        if not any(weights.values()):
            weights = dict.fromkeys(weights, 1)
        for amount, share in ((own[0][3], "gmv_share"), (own[0][4], "net_revenue_share")):
            exact = {p: Fraction(amount) * 100 * Fraction(w) / Fraction(sum(weights.values())) for p, w in weights.items()}
            down = {p: floor(x) for p, x in exact.items()}
            missing = int(amount * 100) - sum(down.values())
            for p in sorted(exact, key=lambda p: (down[p] - exact[p], p is None, p or ""))[:missing]:
                down[p] += 1
            assert {r.product_name: int(r[share] * 100) for r in rows} == down


def test_bad_cells_are_set_aside_and_the_rest_builds(spark, sf_small):
    path = f"{workspace_root(spark)}/test-quarantine-{uuid.uuid4().hex}"
    exports = jobs.tables.export_rows(spark, sf_small)
    rows = exports.filter("ma_don_hang IS NOT NULL").limit(8)
    cases = [("gia_goc", "12,5", "not a number"), ("so_luong", "1.0", "not a number"), ("so_luong", "99999999999", "not a number"),
             ("ngay_dat_hang", "2024-02-30 10:00", "not a time"), ("ngay_dat_hang", " ", "not a time"),
             ("ma_don_hang", None, "missing"), ("gia_goc", " +12.5 ", None), ("ngay_dat_hang", " 1/4/2022 9:05:07", None)]
    frames = [rows.limit(1).withColumn("source_row", F.lit(k).cast("long")).withColumn(column, F.lit(value).cast("string"))
              for k, (column, value, _) in enumerate(cases)]
    made = frames[0].union(frames[0])
    for frame in frames[1:]:
        made = made.union(frame)
    got = sorted((r.source_row, r.column_name, r.value, r.reason) for r in quarantine.quarantine_bad_exports(made, path).collect())
    assert got == [(k, *case) for k, case in enumerate(cases) if case[2]]
    assert spark.read.parquet(f"{path}/quarantine").count() == 7
    clean = spark.read.parquet(f"{path}/clean")
    assert clean.count() == 2
    built = Warehouse(clean, jobs.load_rules(spark, sf_small)).silver_orders
    assert [r.order_date for r in built.filter("source_row = 7").collect()] in ([], [dt.datetime(2022, 1, 4, 9, 5, 7)])
