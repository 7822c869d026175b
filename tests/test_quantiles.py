"""Exact percentiles from combined value counts equal a brute-force computation."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from orderwell.operators.quantiles import exact_percentiles

PROBS = [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0]


def _rows(n=600):
    rows = []
    for i in range(n):
        if i % 3 == 0:
            # One hot group holds a third of the rows, mostly one repeated value.
            rows.append(("hot", 5.0 if i % 4 else float(i % 17)))
        elif i % 3 == 1:
            rows.append(("spread", None if i % 10 == 1 else float((i * 7919) % 1000) / 10))
        else:
            rows.append(("ties", float(i % 5)))
    rows.append(("single", 42.5))
    rows.append(("only_null", None))
    return rows


def test_exact_percentiles_match_brute_force(spark):
    spark.conf.set("spark.sql.shuffle.partitions", "5")
    try:
        rows = _rows()
        df = spark.createDataFrame(rows, "g string, v double")
        got = {r["g"]: r for r in exact_percentiles(df, "g", "v", PROBS, label="test-pct").collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    groups = {g for g, v in rows if v is not None}
    assert set(got) == groups
    for g in groups:
        values = np.array([v for k, v in rows if k == g and v is not None])
        assert got[g]["n"] == len(values)
        for p in PROBS:
            want = float(np.percentile(values, p * 100))
            assert math.isclose(got[g][f"p{int(round(p * 100))}"], want, rel_tol=1e-12, abs_tol=1e-12), (g, p)


def test_exact_percentiles_ignore_nulls_and_empty_input(spark):
    df = spark.createDataFrame([("a", None)], "g string, v double")
    assert exact_percentiles(df, "g", "v", [0.5], label="test-pct-empty").collect() == []
    df = spark.createDataFrame([("a", 1.0), ("a", None), ("a", 3.0)], "g string, v double")
    (row,) = exact_percentiles(df.filter(F.lit(True)), "g", "v", [0.5], label="test-pct-null").collect()
    assert row["n"] == 2 and row["p50"] == 2.0
