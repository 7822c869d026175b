"""Keep one row per key, chosen by an explicit order.

``row_number() == 1`` over a keyed window is planned by Spark as a partial
``WindowGroupLimit`` before the shuffle and a final one after it, so a hot key (one
product on a third of all lines, a file landed many times) is cut down to one row per
map task before it is moved. ``dropDuplicates`` would keep an arbitrary row instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: "Latest" version of a landed row: newest load, then the later file name, then the
#: earliest row within the file.
def latest_first() -> list[Column]:
    return [F.col("loaded_at").desc_nulls_last(), F.col("source_file").desc_nulls_last(),
            F.col("source_row").asc_nulls_last()]


def first_per_key(df: DataFrame, keys: list[str | Column], order: list[Column],
                  row_num: str | None = None) -> DataFrame:
    """The first row of each key group under ``order`` (NULL keys form their own group)."""
    rn = row_num or "_first_per_key_rn"
    w = Window.partitionBy(*keys).orderBy(*order)
    out = df.withColumn(rn, F.row_number().over(w)).filter(F.col(rn) == 1)
    return out if row_num else out.drop(rn)


def latest_per_key(df: DataFrame, keys: list[str | Column], row_num: str | None = None) -> DataFrame:
    """The most recently landed row of each key group."""
    return first_per_key(df, keys, latest_first(), row_num)


def latest_wide_rows(df: DataFrame, keys: list[str], row_num: str) -> DataFrame:
    """``latest_per_key`` for rows of many columns that are all wanted.

    Which row is the latest is found on the keys and load columns alone. Whole rows are not
    sorted as they are read, where one task may hold a large part of a file, but once they
    are dealt out by key. Rows that are equal in their load columns are copies, of which
    any one is kept.
    """
    age = F.struct("loaded_at", "source_file", -F.col("source_row"))
    # Structs are equal where the same fields are NULL, and both sides are dealt out by them.
    rows = df.withColumn("_key", F.struct(*keys))
    newest = latest_per_key(rows.select("_key", "loaded_at", "source_file", "source_row"), ["_key"])
    newest = newest.select("_key", age.alias("_newest")).hint("merge")
    # Not an equality, by which Spark would deal out the rows as well.
    latest = rows.join(newest, "_key").filter(age >= F.col("_newest")).drop("_newest")
    return latest.dropDuplicates(["_key"]).drop("_key").withColumn(row_num, F.lit(1))


#: Words of 64 bits in the filter that tells which keys may be repeated: few enough for every
#: task to have them all. From some ten million repeated keys on, it also names many others.
FILTER_WORDS = 2 ** 20


def latest_of_repeated(df: DataFrame, keys: list[str], row_num: str) -> DataFrame:
    """``latest_per_key`` for wide rows of which most have a key of their own.

    Only digests of the keys are moved to find those that are repeated. These set bits in a
    filter of a bounded size. Rows whose keys are not in it are the only ones of their keys
    and stay where they are; the others are compared as whole rows. A key that is in the
    filter by chance costs a move, and never changes the result.
    """
    digest = F.xxhash64(*keys)
    word = F.pmod("_digest", F.lit(FILTER_WORDS).cast("long"))
    bit = F.pmod(F.shiftright("_digest", 32), F.lit(64).cast("long")).cast("int")
    repeated = df.groupBy(digest.alias("_digest")).agg(F.count("*").alias("n")).filter("n > 1")
    words = (repeated.groupBy(word.alias("_word"))
             .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("_bits")))
    marked = df.withColumn("_digest", digest).join(F.broadcast(words), word == F.col("_word"), "left")
    again = F.coalesce(F.getbit("_bits", bit), F.lit(0)) == 1
    moved = latest_per_key(marked.filter(again).select(*df.columns), keys, row_num)
    return moved.unionByName(marked.filter(~again).select(*df.columns, F.lit(1).alias(row_num)))
