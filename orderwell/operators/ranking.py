"""Exact global ranks, dense ids and ``ntile`` buckets without a single-partition window.

A window with an ``ORDER BY`` but no ``PARTITION BY`` moves every row into one task. The
global position of each row is computed in a distributed way instead, at any size:

1. range-partition on the full, tie-broken sort key (ties and hot values are split
   across partitions because the key is total),
2. sort inside each partition and number the rows locally,
3. write the rows once, because range bounds are sampled and could change on recomputation,
4. count rows per partition (one small row per partition, collected) and shift each
   local number by the rows of all earlier partitions, which the plan holds as an array.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderwell.operators.materialize import materialize

_PART, _LOCAL = "_rank_part", "_rank_local"


def with_global_rank(df: DataFrame, order: list[Column], out: str = "rank",
                     total: str | None = None, partitions: int | None = None,
                     label: str = "rank") -> DataFrame:
    """Add ``out`` = 1..N, the row's position in the total order ``order``.

    ``order`` must be total (end it with a unique key); rows that compare equal get
    distinct but arbitrary positions. With ``total`` set, N is added as that column.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    staged = materialize(df.repartitionByRange(n, *order)
                         .sortWithinPartitions(*order)
                         .withColumn(_PART, F.spark_partition_id())
                         .withColumn(_LOCAL, F.monotonically_increasing_id()
                                     - F.shiftleft(F.col(_PART).cast("long"), 33)), label)
    sizes = dict(tuple(r) for r in staged.groupBy(_PART).count().collect())
    *before, rows = accumulate((sizes.get(p, 0) for p in range(n)), initial=0)
    offset = F.element_at(F.lit(before), F.col(_PART) + 1)
    ranked = staged.withColumn(out, (offset + F.col(_LOCAL) + 1).cast("long")).drop(_PART, _LOCAL)
    return ranked.withColumn(total, F.lit(rows).cast("long")) if total else ranked


def dense_ids(df: DataFrame, order: list[Column], out: str, label: str = "ids") -> DataFrame:
    """Ids 1..N in sort order (the same numbers ``row_number()`` over ``order`` gives)."""
    return with_global_rank(df, order, out=out, label=label)


def ntile_from_rank(rank: Column | str, total: Column | str, buckets: int = 5) -> Column:
    """``ntile(buckets)`` of a 1-based rank among ``total`` rows.

    With q = N div b and r = N mod b, the first r buckets hold q + 1 rows and the rest
    hold q.
    """
    k = F.col(rank) if isinstance(rank, str) else rank
    n = F.col(total) if isinstance(total, str) else total
    q = F.floor(n / buckets)
    r = n - q * buckets
    big = r * (q + 1)
    return (F.when(k <= big, F.floor((k - 1) / (q + 1)) + 1)
            .otherwise(r + F.floor((k - big - 1) / F.greatest(q, F.lit(1))) + 1)).cast("int")


def with_ntiles(df: DataFrame, specs: dict[str, list[Column]], key: str, measures: list[str],
                buckets: int = 5, label: str = "ntile") -> DataFrame:
    """Add one ``ntile(buckets)`` column per spec name, each over its own total order.

    ``key`` is unique and never NULL. Only it and the ``measures`` that the orders use are
    ranked and written; the other columns are joined to the finished scores once.
    """
    df = materialize(df, f"{label}-input")
    scores = df.select(key, *measures)
    for name, order in specs.items():
        scores = (with_global_rank(scores, order, out="_rank", total="_n", label=f"{label}-{name}")
                  .withColumn(name, ntile_from_rank("_rank", "_n", buckets)).drop("_rank", "_n"))
    return df.join(scores.select(key, *specs), key)
