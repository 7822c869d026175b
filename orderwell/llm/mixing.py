"""Mix the sources of a corpus to target weights, with a limit on repetition.

Every source asks for its weight's share of the token budget. A source may be repeated
at most ``max_epochs`` times; what it can't take is shared out again among the others by
weight, until no source is above its limit (capped water-filling). Each document is then
taken as often as its source's target says: whole repetitions for all documents, and one
more for a seeded selection that makes up the fractional one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from orderwell.operators.materialize import materialize

#: Documents that one selection group holds on average. A source is dealt over as many
#: groups as it needs, so that a source with a third of all documents is no single task.
GROUP_DOCS = 4096


def fill_to_targets(sources: DataFrame, budget: float, max_epochs: float = 2.0) -> DataFrame:
    """Add ``target`` to a table of sources (``source_size``, ``weight``).

    Each round clamps the sources that the current level per unit of weight puts above
    ``max_epochs`` times their size, and shares the rest by weight. Only three sums per
    round reach the driver. A weight of 0 or NULL takes nothing. If all sources are
    clamped, the targets add up to less than ``budget``.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    weight = F.coalesce(F.col("weight").cast("double"), F.lit(0.0))
    level, clamped = 0.0, -1
    while True:
        above = (weight > 0) & (cap <= weight * F.lit(level))
        taken, free, n = sources.agg(F.sum(F.when(above, cap)), F.sum(F.when(~above, weight)),
                                     F.count(F.when(above, 1))).first()
        if n == clamped or not free:
            break
        clamped, level = n, max(0.0, budget - (taken or 0.0)) / free
    if not free:
        return sources.withColumn("target", F.when(weight > 0, cap).otherwise(0.0))
    return sources.withColumn("target", F.least(cap, weight * F.lit(level)))


def mix_sources(docs: DataFrame, weights: DataFrame, budget_share: float = 1.0,
                max_epochs: float = 2.0, seed: int = 0, doc_id: str = "doc_id",
                source: str = "source", size: Column | str = "size") -> DataFrame:
    """Add to ``docs`` how often the mix takes each document.

    ``weights`` has one row per source (``source``, ``weight``); NULL is a source like
    any other, and a source without a weight takes nothing. ``size`` is the number of
    words or tokens of a document; NULL counts as 0. The budget is ``budget_share`` times
    the size of all documents.

    Added columns: ``size``, ``source_size``, ``target`` (of the document's source) and
    ``copies`` (0 to ``max_epochs``, rounded up). Reruns with the same seed agree. Rows that
    share an id are taken equally often. A source's taken size differs from its target by
    about half a document for each ``GROUP_DOCS`` documents. An empty table stays empty.

    Only id, source and size are shuffled: the selection comes back as one boundary per
    group, and the documents, which may carry long texts, are compared with it in place.
    """
    size = F.col(size) if isinstance(size, str) else size
    size = F.coalesce(size.cast("long"), F.lit(0).cast("long"))
    narrow = materialize(docs.select(F.col(doc_id).alias("_id"), F.col(source).alias("_source"),
                                     size.alias("_size")), "mix-sizes")
    sums = narrow.groupBy("_source").agg(F.sum("_size").alias("source_size"), F.count("*").alias("_docs"))
    weights = weights.select(F.col("source").alias("_weighted"), "weight")
    sums = materialize(sums.join(weights, F.col("_source").eqNullSafe(F.col("_weighted")), "left")
                       .drop("_weighted"), "mix-sources")
    total = sums.agg(F.sum("source_size")).first()[0] or 0
    plan = fill_to_targets(sums, budget_share * total, max_epochs).select(
        F.col("_source").alias("_planned"), "source_size", "target",
        F.ceil(F.col("_docs") / GROUP_DOCS).alias("_groups"),
        F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size"))
        .otherwise(0.0).alias("_epochs"))

    group = F.pmod(F.xxhash64(F.lit(seed), "_id"), F.col("_groups"))
    place = F.struct(F.xxhash64(F.lit(seed + 1), "_id").alias("order"), F.col("_id").alias("id"))
    placed = (narrow.join(plan, F.col("_source").eqNullSafe(F.col("_planned")))
              .withColumn("_group", group).withColumn("_place", place))
    within = Window.partitionBy("_source", "_group")
    so_far = F.sum("_size").over(within.orderBy("_place").rowsBetween(Window.unboundedPreceding, 0))
    quota = F.sum("_size").over(within) * (F.col("_epochs") - F.floor("_epochs"))
    last = (placed.withColumn("_taken", so_far - F.col("_size") / 2 < quota)
            .filter("_taken").groupBy("_source", "_group").agg(F.max("_place").alias("_last"))
            .select(F.col("_source").alias("_cut_source"), F.col("_group").alias("_cut"), "_last"))

    own = docs.drop("size", "source_size", "target", "copies").columns
    out = docs.select(*[docs[c] for c in own], docs[doc_id].alias("_id"), docs[source].alias("_source"),
                      size.alias("size"))
    out = out.join(plan, F.col("_source").eqNullSafe(F.col("_planned"))).withColumn("_group", group)
    out = out.join(last, F.col("_source").eqNullSafe(F.col("_cut_source"))
                   & (F.col("_group") == F.col("_cut")), "left")
    extra = F.coalesce(place <= F.col("_last"), F.lit(False)).cast("long")
    return out.select(*own, "size", "source_size", "target",
                      (F.floor("_epochs") + extra).alias("copies"))


def repeat_by_copies(mixed: DataFrame) -> DataFrame:
    """One row for each time a document is taken; documents not taken have none."""
    return (mixed.filter("copies > 0")
            .withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies"))))
            .drop("_copy"))
