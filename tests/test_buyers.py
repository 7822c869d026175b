"""Analyses of buyers against plain loops. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import numpy as np

from orderwell import jobs
from orderwell.plans import buyers


def some_orders(newest: dt.date) -> list[tuple]:
    rng = random.Random(12)
    at = lambda: dt.datetime.combine(newest, dt.time(12)) - dt.timedelta(days=rng.randint(0, 600), minutes=rng.randint(0, 700))
    orders = [(f"o{k}", f"b{int(rng.paretovariate(0.8)) % 80}", at()) for k in range(1500)]
    return orders + [("n1", "b1", None), ("n2", None, at()), ("n3", "b1", dt.datetime.combine(newest, dt.time(9)))]


def test_intervals_equal_plain_quartiles(spark):
    orders = some_orders(dt.date(2024, 6, 30))
    segment = lambda buyer: f"s{int(buyer[1:]) % 3}"
    got = buyers.repeat_purchase_interval(
        spark.createDataFrame(orders, "order_id string, buyer_username string, order_time timestamp_ntz"),
        spark.createDataFrame([(f"b{k}", f"s{k % 3}") for k in range(80)], "buyer_username string, customer_segment string"))
    times = defaultdict(list)
    for _, buyer, time in orders:
        if buyer and time:
            times[buyer].append(time)
    days = defaultdict(list)
    for buyer, own in times.items():
        own.sort()
        days[segment(buyer)].append([(b.date() - a.date()).days for a, b in zip(own, own[1:])])
    for r in got.collect():
        own = days.pop(r.customer_segment)
        every = [d for gaps in own for d in gaps]
        assert (r.repeat_buyers, r.intervals) == (sum(map(bool, own)), len(every))
        assert np.allclose([r.p25_days, r.median_days, r.p75_days], np.percentile(every, [25, 50, 75]))
    assert not days


def test_prediction_knows_only_earlier_orders(spark):
    newest, schema = dt.date(2024, 6, 30), "order_id string, buyer_username string, order_time timestamp_ntz"
    orders = some_orders(newest)
    is_late = lambda o: o[2] is not None and (newest - o[2].date()).days < 90
    fewer = [o for o in orders if not is_late(o) or o[0] == "n3"]
    first, second = ({r.buyer_username: r for r in buyers.predict_repeat_buyers(spark.createDataFrame(x, schema)).collect()}
                     for x in (orders, fewer))
    assert {b: r.test_probability for b, r in second.items()} == {b: first[b].test_probability for b in second}
    assert set(first) == {b for _, b, t in orders if b and t}
    for buyer, r in first.items():
        own = [o for o in orders if o[1] == buyer and o[2]]
        assert 0 <= r.repeat_probability <= 1
        assert r.ordered_again == (any(map(is_late, own)) if not all(map(is_late, own)) else None)
        assert (r.test_probability is None) == (r.ordered_again is None)
    assert buyers.predict_repeat_buyers(spark.createDataFrame([], schema)).count() == 0


def test_prediction_beats_the_overall_share(spark, sf_mid):
    tested = [r for r in jobs.predict_repeat_buyers(spark, sf_mid).collect() if r.ordered_again is not None]
    share = np.mean([r.ordered_again for r in tested])
    error = np.mean([(r.test_probability - r.ordered_again) ** 2 for r in tested])
    assert len(tested) > 1000 and error <= 0.87 * share * (1 - share)
