"""Aggregation helpers that stay partial (map-side combined) under hot keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderwell.operators.dedupe import first_per_key
from orderwell.operators.ranking import with_global_rank


def any_true(c: Column | str) -> Column:
    """True when any row of the group is true (NULL counts as false)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.bool_or(F.coalesce(c, F.lit(False))), F.lit(False))


def most_frequent(df: DataFrame, key: str, value: str, out: str) -> DataFrame:
    """(``key``, ``out``): each key's most frequent non-NULL ``value``, the lowest on ties.
    Keys without a value are left out. Rows are counted map-side, so only one row per key
    and value is ever sorted."""
    counts = df.filter(F.col(value).isNotNull()).groupBy(key, value).agg(F.count(F.lit(1)).alias("_n"))
    return first_per_key(counts, [key], [F.col("_n").desc(), F.col(value).asc()]).select(key, F.col(value).alias(out))


def mean_double(c: Column | str) -> Column:
    """Mean of non-NULL values as a double, computed from an exact decimal sum."""
    c = F.col(c) if isinstance(c, str) else c
    return (F.sum(c) / F.count(c)).cast("double")


def sequence_within(df: DataFrame, groups: list[str], order: list[Column], out: str,
                    label: str = "sequence") -> DataFrame:
    """``row_number()`` within each group, computed without sending a group to one task.

    A global rank over (groups, order) is computed with range partitioning; the
    group's first rank (a map-side combined ``min``) is subtracted. One buyer holding a
    third of all orders is spread over many tasks instead of one.
    """
    keyed = [F.col(g).asc_nulls_last() for g in groups]
    ranked = with_global_rank(df, [*keyed, *order], out="_seq_rank", label=label)
    firsts = ranked.groupBy(*groups).agg(F.min("_seq_rank").alias("_seq_first"))
    joined = ranked.join(firsts, [ranked[g].eqNullSafe(firsts[g]) for g in groups], "inner")
    joined = joined.select(ranked["*"], "_seq_first")
    return (joined.withColumn(out, (F.col("_seq_rank") - F.col("_seq_first") + 1).cast("int"))
            .drop("_seq_rank", "_seq_first"))
