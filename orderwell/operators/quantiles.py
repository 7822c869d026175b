"""Exact, linearly interpolated percentiles per group without collecting a group.

Spark's exact ``percentile`` keeps every distinct value of a group in one aggregation
buffer. Here duplicates are first combined map-side into ``(group, value, count)``;
the distinct values are range-partitioned and given cumulative positions (a running
count inside each partition plus the counts of all earlier partitions); then only the
two order statistics around each requested rank are looked up.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderwell.operators.materialize import materialize


def cumulative_positions(counts: DataFrame, group: str, value: str, weight: str = "count",
                         label: str = "positions") -> DataFrame:
    """Add ``_pos_start`` and ``_pos_end`` (1-based, within the group) to rows of
    ``(group, value, weight)`` that are unique on ``(group, value)``."""
    spark = counts.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col(group).asc(), F.col(value).asc()]
    staged = (counts.repartitionByRange(n, *order)
              .withColumn("_part", F.spark_partition_id()))
    staged = materialize(staged, label)
    in_part = Window.partitionBy("_part", group).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    running = staged.withColumn("_run", F.sum(weight).over(in_part))
    # Totals per (partition, group): one small row per partition and group.
    sums = (staged.groupBy("_part", group).agg(F.sum(weight).alias("_w"))
            .collect())
    offsets: dict[tuple, int] = {}
    seen: dict = {}
    for row in sorted(sums, key=lambda r: (r["_part"],)):
        g = row[group]
        offsets[(row["_part"], g)] = seen.get(g, 0)
        seen[g] = seen.get(g, 0) + row["_w"]
    offset_df = spark.createDataFrame(
        [(p, g, o) for (p, g), o in offsets.items()] or [(0, None, 0)],
        f"_part int, {group} string, _offset long")
    out = running.join(F.broadcast(offset_df),
                       (running["_part"] == offset_df["_part"])
                       & running[group].eqNullSafe(offset_df[group]), "inner")
    out = out.select(running["*"], "_offset")
    return (out.withColumn("_pos_end", F.col("_offset") + F.col("_run"))
            .withColumn("_pos_start", F.col("_pos_end") - F.col(weight) + 1)
            .drop("_offset", "_run", "_part"))


def exact_percentiles(values: DataFrame, group: str, value: str, probs: list[float],
                      label: str = "percentiles") -> DataFrame:
    """Per group: ``n`` and one column ``p<k>`` per probability, interpolated between
    order statistics as ``h = (n - 1) p``. ``values`` holds one row per observation."""
    counts = (values.filter(F.col(value).isNotNull())
              .groupBy(group, value).agg(F.count(F.lit(1)).alias("count")))
    return percentiles_from_counts(counts, group, value, probs, label=label)


def percentiles_from_counts(counts: DataFrame, group: str, value: str, probs: list[float],
                            label: str = "percentiles") -> DataFrame:
    """``exact_percentiles`` over rows ``(group, value, count)`` unique on (group, value)."""
    pos = cumulative_positions(counts, group, value, label=label)
    pos = materialize(pos, label + "-pos")
    sizes = pos.groupBy(group).agg(F.max("_pos_end").alias("n")).collect()
    wanted = []
    for row in sizes:
        n = int(row["n"])
        for p in probs:
            h = (n - 1) * p
            lo, hi = math.floor(h), math.ceil(h)
            wanted.append((row[group], float(p), lo + 1, hi + 1, float(h - lo), n))
    spark = counts.sparkSession
    want = spark.createDataFrame(
        wanted or [(None, 0.0, 0, 0, 0.0, 0)],
        f"{group} string, _p double, _k_lo long, _k_hi long, _frac double, n long")
    if not wanted:
        want = want.limit(0)
    lo = pos.alias("lo").join(F.broadcast(want.alias("w")),
                              (F.col(f"lo.{group}") == F.col(f"w.{group}"))
                              & (F.col("w._k_lo") >= F.col("lo._pos_start"))
                              & (F.col("w._k_lo") <= F.col("lo._pos_end")))
    lo = lo.select(F.col(f"w.{group}").alias(group), "w._p", "w._frac", "w.n",
                   F.col(f"lo.{value}").alias("_v_lo"))
    hi = pos.alias("hi").join(F.broadcast(want.alias("w")),
                              (F.col(f"hi.{group}") == F.col(f"w.{group}"))
                              & (F.col("w._k_hi") >= F.col("hi._pos_start"))
                              & (F.col("w._k_hi") <= F.col("hi._pos_end")))
    hi = hi.select(F.col(f"w.{group}").alias(group), "w._p", F.col(f"hi.{value}").alias("_v_hi"))
    both = lo.join(hi, [group, "_p"], "inner").withColumn(
        "_q", F.col("_v_lo") + F.col("_frac") * (F.col("_v_hi") - F.col("_v_lo")))
    pivot = {f"p{int(round(p * 100))}": F.max(F.when(F.col("_p") == p, F.col("_q"))) for p in probs}
    return both.groupBy(group).agg(F.max("n").alias("n"),
                                   *[v.alias(k) for k, v in pivot.items()])
