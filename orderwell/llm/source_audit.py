"""Compare the vocabularies of a corpus's sources: which differ, and by which words.

A term's weight in a group of documents depends only on how often the group has it, its
count level. What two groups differ by is therefore known from their joint table: how many
terms have level i in the one and level j in the other. Over all groups of a language, these
tables are one matrix product: a row for each term, a column for each (group, level) that
holds 1 where the term has that level there, multiplied by its own transpose. The product is
taken over blocks of terms with similar counts, which have few levels, and blocks of groups.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderwell.operators.materialize import materialize

#: Terms in a block, and the columns from which a block is halved (down to ``FEW_TERMS``) and
#: its groups are multiplied a few at a time.
BLOCK_TERMS, FEW_TERMS, MOST_COLUMNS = 4096, 128, 2048
#: Different terms that a task counts before it hands them on.
HELD_TERMS = 500_000
#: Weights are parts of so many.
SCALE = 1_000_000_000
# ASCII letters in lower case and all bytes of other characters; the rest separates terms.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c > 127 else 32 for c in range(256))


def term_counts(docs: DataFrame) -> DataFrame:
    """(``lang``, ``source``, ``term``, ``n``, ``docs``): occurrences and documents of each
    term in each group, added up in parts where the documents are."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = defaultdict(dict), 0
        for batch in batches:
            for lang, source, text in zip(*(column.to_pylist() for column in batch.columns)):
                own = held[lang, source]
                n -= len(own)
                for term, times in Counter((text or b"").translate(_FOLD).split()).items():
                    seen = own.get(term)
                    if seen is None:
                        own[term] = [times, 1]
                    else:
                        seen[0] += times
                        seen[1] += 1
                n += len(own)
                if n > HELD_TERMS:
                    yield from _count_batches(held)
                    held, n = defaultdict(dict), 0
        yield from _count_batches(held)

    return docs.select("lang", "source", F.col("text").cast("binary")).mapInArrow(
        count, "lang string, source string, term string, n long, docs long")


def _count_batches(held: dict) -> Iterator[pa.RecordBatch]:
    for (lang, source), terms in held.items():
        names, counts = list(terms), np.array(list(terms.values()), np.int64).reshape(-1, 2)
        for k in range(0, len(names), 50_000):
            own = pa.array(names[k:k + 50_000], pa.binary()).cast(pa.string())
            yield pa.record_batch([pa.repeat(pa.scalar(lang, pa.string()), len(own)),
                                   pa.repeat(pa.scalar(source, pa.string()), len(own)), own,
                                   pa.array(counts[k:k + 50_000, 0]), pa.array(counts[k:k + 50_000, 1])],
                                  ["lang", "source", "term", "n", "docs"])


def weight(count: Column, total: Column, terms: Column) -> Column:
    """1 + floor(SCALE * (count + 1) / (total + terms)), exactly."""
    part = (count + 1).cast("decimal(20,0)") * F.lit(SCALE).cast("decimal(10,0)")
    whole = (total + terms).cast("decimal(20,0)")
    return ((part - part % whole) / whole + 1).cast("long")


def divergence(p: Column, q: Column) -> Column:
    """floor((p - q)^2 / q), exactly."""
    square = (p - q) * (p - q)
    return ((square - square % q).cast("decimal(20,0)") / q.cast("decimal(20,0)")).cast("long")


def joint_tables(levels: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Every pair of groups' joint table over a block of terms, as its cells that aren't 0:
    the first group and its level, the second group and its level, and the number of terms.

    ``levels`` has a row for each term and a column for each group.
    """
    terms, groups = levels.shape
    found = [np.unique(levels[:, g], return_inverse=True) for g in range(groups)]
    if sum(len(own) for own, _ in found) > MOST_COLUMNS and terms > FEW_TERMS:
        yield from joint_tables(levels[:terms // 2])
        yield from joint_tables(levels[terms // 2:])
        return
    blocks, width = [[]], 0
    for g, (own, _) in enumerate(found):
        if width + len(own) > MOST_COLUMNS and blocks[-1]:
            blocks.append([])
            width = 0
        blocks[-1].append(g)
        width += len(own)
    made = [_indicators([found[g] for g in block], block, terms) for block in blocks]
    for left, left_group, left_level in made:
        for right, right_group, right_level in made:
            joint = left.T @ right  # exact: a block has fewer terms than 2^24
            i, j = np.nonzero(joint)
            yield left_group[i], left_level[i], right_group[j], right_level[j], joint[i, j].astype(np.int64)


def _indicators(found: list, block: list[int], terms: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The one-hot columns of some groups, with each column's group and level."""
    sizes = [len(own) for own, _ in found]
    hot, first = np.zeros((terms, sum(sizes)), np.float32), 0
    for size, (_, at) in zip(sizes, found):
        hot[np.arange(terms), first + at.reshape(-1)] = 1
        first += size
    return hot, np.repeat(block, sizes), np.concatenate([own for own, _ in found])


def _weights(group: np.ndarray, level: np.ndarray, totals: list[int]) -> np.ndarray:
    """The weight of each (group, level); ``totals`` are the groups' divisors."""
    pairs, at = np.unique(np.stack([group, level]), axis=1, return_inverse=True)
    known = [1 + SCALE * (int(c) + 1) // totals[g] for g, c in zip(*pairs.tolist())]
    return np.array(known, np.int64)[at.reshape(-1)]


def pair_divergence(kept: DataFrame, groups: list[tuple]) -> DataFrame:
    """The divergence of each pair of sources of one language, in parts to be added up.

    ``kept`` has ``lang`` and ``counts`` (``source``, ``n``) of each term, ``groups`` the
    rows (language, source, its total and the number of terms).
    """
    known = defaultdict(list)
    for lang, source, total, terms in groups:
        known[lang].append((source, total + terms))

    def price(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            langs = np.array(batch.column(0).to_pylist(), object)
            for lang in set(langs.tolist()):
                own = batch.column(1).filter(pa.array(langs == lang))
                code = {source: k for k, (source, _) in enumerate(known[lang])}
                totals = [total for _, total in known[lang]]
                total = sums.setdefault(lang, np.zeros((len(code), len(code)), np.int64))
                for start in range(0, len(own), BLOCK_TERMS):
                    part = own.slice(start, BLOCK_TERMS)
                    counts = part.flatten()
                    levels = np.zeros((len(part), len(code)), np.int64)
                    row = np.repeat(np.arange(len(part)), part.value_lengths().to_numpy(zero_copy_only=False))
                    levels[row, [code[s] for s in counts.field(0).to_pylist()]] = counts.field(1).to_numpy()
                    for a, i, b, j, n in joint_tables(levels):
                        p, q = _weights(a, i, totals), _weights(b, j, totals)
                        np.add.at(total, (a, b), (p - q) * (p - q) // q * n)
        for lang, total in sums.items():
            names = pa.array([source for source, _ in known[lang]], pa.string())
            for k, source in enumerate(names):
                yield pa.record_batch([pa.repeat(pa.scalar(lang, pa.string()), len(names)),
                                       pa.repeat(source, len(names)), names, pa.array(total[k])],
                                      ["lang", "source", "item", "value"])

    return kept.select("lang", "counts").mapInArrow(price, "lang string, source string, item string, value long")


def audit_sources(docs: DataFrame, least_docs: int = 3, top_terms: int = 200, lang: str = "lang",
                  source: str = "source", text: str = "text") -> DataFrame:
    """How much each source's vocabulary differs from the other sources of its language, and
    the terms that it uses more than the language does.

    Terms are runs of letters, ASCII case not counted, found in at least ``least_docs``
    documents of their language. A term's weight in a group is its share of the group's
    terms with one occurrence added to each, in parts of a billion. Two weights p and q
    differ by floor((p - q)^2 / q). Result: ``lang``, ``source``, ``part``, ``item``,
    ``value``, ``rank``. In part ``pair``, the item is another source and the value is
    summed over all terms; in part ``term`` it is a term that the source has and uses more
    than its language, to rank ``top_terms``. Ranks go by value, the highest first, then by
    item. NULL languages, sources and texts are empty ones. A group without terms has its
    pairs too; no documents give no rows. Other columns are not used.

    Terms are counted before they are shuffled, so a source with a third of all documents
    sends no more than its vocabulary. The groups are held by the driver and every task:
    languages and sources name collections, and every pair of them is in the result.
    """
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name)
                         for c, name in ((lang, "lang"), (source, "source"), (text, "text"))])
    per_group = (term_counts(docs).repartition("lang", "term").groupBy("lang", "term", "source")
                 .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))
    terms = (per_group.groupBy("lang", "term")
             .agg(F.sum("docs").alias("docs"), F.sum("n").alias("total"), F.collect_list(F.struct("source", "n")).alias("counts"))
             .filter(F.col("docs") >= least_docs))
    # Terms with similar counts next to each other have few different levels.
    kept = materialize(terms.drop("docs").sortWithinPartitions("lang", "total"), "audited-terms")
    lang_totals = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("total").alias("lang_n"))
    totals = kept.select("lang", F.explode("counts").alias("c")).groupBy("lang", "c.source").agg(F.sum("c.n").alias("n"))
    groups = materialize(docs.select("lang", "source").distinct().join(lang_totals, "lang", "left")
                         .join(totals, ["lang", "source"], "left").na.fill(0), "audited-groups")
    listed = sorted(tuple(r) for r in groups.select("lang", "source", "n", "terms").collect())

    others = groups.groupBy("lang").agg(F.collect_list("source").alias("items"))
    pairs = (groups.join(others, "lang").select("lang", "source", F.explode("items").alias("item"))
             .filter("source != item").withColumn("value", F.lit(0).cast("long")))
    pairs = (pairs.unionByName(pair_divergence(kept, listed).filter("source != item"))
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")).withColumn("part", F.lit("pair")))

    used = kept.select("lang", "term", "total", F.explode("counts").alias("c")).select(
        "lang", "term", "total", "c.source", F.col("c.n").alias("count"))
    p, q = weight(F.col("count"), F.col("n"), F.col("terms")), weight(F.col("total"), F.col("lang_n"), F.col("terms"))
    own = (used.join(groups, ["lang", "source"]).withColumn("p", p).withColumn("q", q).filter("p > q")
           .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                   divergence(F.col("p"), F.col("q")).alias("value")))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    ranked = lambda rows: rows.withColumn("rank", F.row_number().over(order))
    both = ranked(pairs).unionByName(ranked(own).filter(F.col("rank") <= top_terms))
    return both.select("lang", "source", "part", "item", "value", "rank")
