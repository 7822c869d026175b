"""Distributed ranks and quintiles equal Spark's single-partition row_number and ntile."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from orderwell.operators.aggregates import sequence_within
from orderwell.operators.ranking import ntile_from_rank, with_global_rank, with_ntiles


def _skewed(spark, n=500):
    # One hot value holds a third of the rows; NULL keys and ties are included.
    rows = [(i, None if i % 37 == 0 else ("hot" if i % 3 == 0 else f"k{i % 11}"), i % 7) for i in range(n)]
    return spark.createDataFrame(rows, "id long, key string, score int")


def test_global_rank_equals_row_number(spark):
    df = _skewed(spark)
    order = [F.col("key").asc_nulls_last(), F.col("score").desc(), F.col("id").asc()]
    got = {r.id: r.rank for r in with_global_rank(df, order, out="rank").collect()}
    want = {r.id: r.rn for r in df.select("id", F.row_number().over(Window.orderBy(*order)).alias("rn")).collect()}
    assert got == want


@pytest.mark.parametrize("n", [1, 3, 5, 7, 23, 100])
def test_ntile_matches_spark(spark, n):
    df = spark.range(n).withColumn("v", (F.col("id") * 7) % 5)
    order = [F.col("v").asc(), F.col("id").asc()]
    got = {r.id: r.q for r in with_ntiles(df, {"q": order}, "id", ["v"]).collect()}
    want = {r.id: r.q for r in df.select("id", F.ntile(5).over(Window.orderBy(*order)).alias("q")).collect()}
    assert got == want


def test_ntile_bucket_sizes(spark):
    ks = spark.range(1, 8).select(ntile_from_rank(F.col("id"), F.lit(7)).alias("b")).collect()
    assert [r.b for r in ks] == [1, 1, 2, 2, 3, 4, 5]


def test_sequence_within_groups(spark):
    df = _skewed(spark)
    order = [F.col("score").asc(), F.col("id").asc()]
    got = {r.id: r.seq for r in sequence_within(df, ["key"], order, "seq").collect()}
    w = Window.partitionBy("key").orderBy(*order)
    want = {r.id: r.seq for r in df.select("id", F.row_number().over(w).alias("seq")).collect()}
    assert got == want


def test_distributed_plan_has_no_single_partition_window(spark):
    df = _skewed(spark)
    ranked = with_global_rank(df, [F.col("id").asc()])
    plan = ranked._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in plan
