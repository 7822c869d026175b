"""Group near-duplicate documents by the exact Jaccard similarity of their word shingles.

1. Each text's set of shingle hashes is summed up by its ``k`` smallest values, the
   bottom-k sketch; one hash function serves all. Documents with equal sets are one class,
   and only its first document goes on.
2. Inverted lists of the smallest few values bring together documents that may be similar.
   Where a phrase is in so many documents that its lists are long, the documents are listed
   under the rarest values of their sketches instead.
3. Within a list, the sketches' overlap estimates the similarity of all members at once,
   and members that are like no other go.
4. The rest are compared on their full sets, and each list hands on which members are
   linked, as one row per document; connected components join the lists.

Two documents at the threshold share none of their ``LISTED`` smallest values, or have an
estimate below ``ESTIMATE`` of it, about once in a million pairs; nothing else loses a link.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from orderwell.operators.components import connected_components
from orderwell.llm.groups import bounds, runs
from orderwell.llm.words import shingle_set
from orderwell.operators.materialize import materialize

#: Values in a sketch, and how many of them have inverted lists.
SKETCH, LISTED = 64, 8
#: Share of the threshold that a sketch's estimate must reach: five standard deviations less.
ESTIMATE = 0.7
#: Members of a list that one comparison takes. A longer list is replaced by lists of rarer
#: values. If its members are near copies, which have no rarer values in common, they are
#: dealt out to blocks, and each two blocks are compared.
BLOCK = 1000
#: How likely two documents at the threshold may be to have none of their rarest values in common.
MISSED = 1e-6
_END = np.iinfo(np.uint64).max


def overlaps(sets: list[np.ndarray]) -> Iterator[np.ndarray]:
    """For each set, how many values it has in common with every set."""
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, n = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    postings = owner[np.argsort(column, kind="stable")]
    starts = np.cumsum(n) - n
    for own in np.split(column, np.cumsum(sizes)[:-1]):
        lengths = n[own]
        before = np.cumsum(lengths) - lengths
        at = np.repeat(starts[own] - before, lengths) + np.arange(lengths.sum())
        yield np.bincount(postings[at], minlength=len(sets))


def similar_by_sketch(sketches: list[np.ndarray], sizes: np.ndarray, least: float) -> np.ndarray:
    """Which sketches have another whose estimated similarity is at least ``least``.

    Up to the smaller of two sketches' largest values, both are complete, so together they
    are a sketch of the union; the share of it that both have estimates the similarity.
    """
    ends = np.array([s[-1] if n > len(s) else _END for s, n in zip(sketches, sizes)], np.uint64)
    padded = np.full((len(sketches), max(map(len, sketches))), _END, np.uint64)
    for row, sketch in zip(padded, sketches):
        row[:len(sketch)] = sketch
    lengths, found = np.fromiter(map(len, sketches), np.int64), np.zeros(len(sketches), bool)
    for k, shared in enumerate(overlaps(sketches)):
        own = np.searchsorted(sketches[k], ends, side="right")
        other = np.minimum((padded <= ends[k]).sum(axis=1), lengths)
        like = shared >= least * (own + other - shared)
        like[k] = False
        found |= like
        found[k] |= like.any()
    return found


def link_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the place of the first set that links of at least ``percent`` lead to."""
    sizes, label = np.fromiter(map(len, sets), np.int64, len(sets)), np.arange(len(sets))
    for k, shared in enumerate(overlaps(sets)):
        linked = np.unique(label[100 * shared >= percent * (sizes + sizes[k] - shared)])
        if len(linked) > 1:
            label[np.isin(label, linked)] = linked[0]
    return label


def _hashes(column: pa.ChunkedArray) -> list[np.ndarray]:
    return [np.frombuffer(v, "<u8") for v in column.to_pylist()]


def _sketches(shingle_words: int) -> Callable:
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(t, shingle_words) for t in batch.column(1).to_pylist()]
            yield pa.record_batch([batch.column(0), pa.array([len(s) for s in sets], pa.int64()),
                                   pa.array([xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                                   pa.array([s[:SKETCH].tobytes() for s in sets], pa.binary()),
                                   pa.array([s[:LISTED].view(np.int64) for s in sets], pa.list_(pa.int64()))],
                                  ["doc_id", "n_shingles", "digest", "sketch", "listed"])
    return sketch


def rarest_needed(similarity: float) -> int:
    """How many of a sketch's rarest values to list, so that similar sets share a list.

    Of the ``SKETCH`` smallest values of their union, similar sets have at least ``shared``
    in common. Leaving out fewer than that many of the most frequent ones leaves one.
    """
    chances = [comb(SKETCH, k) * similarity ** k * (1 - similarity) ** (SKETCH - k) for k in range(SKETCH + 1)]
    shared = int(np.searchsorted(np.cumsum(chances), MISSED))
    return min(SKETCH, SKETCH - shared + 1)


def _distinct_lists(postings: DataFrame) -> DataFrame:
    """(``value``, ``n``) of lists with several members. Copies with few edits share all their
    lists; one of the lists with the same members will do."""
    return (postings.groupBy("value")
            .agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("doc_id")).alias("a"),
                 F.bit_xor(F.xxhash64(F.lit(1), "doc_id")).alias("b")).filter("n > 1")
            .groupBy("n", "a", "b").agg(F.min("value").alias("value")).select("value", "n"))


def _value_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many of a batch's sketches have each value."""
    for batch in batches:
        sketches = [np.frombuffer(s, "<i8") for s in batch.column(0).to_pylist()]
        values, n = np.unique(np.concatenate([np.zeros(0, "<i8"), *sketches]), return_counts=True)
        yield pa.record_batch([pa.array(values), pa.array(n)], ["value", "n"])


def _rarest(frequent: pa.Table, needed: int) -> Callable:
    """Pick the ``needed`` rarest values of each sketch: first those that aren't ``frequent``,
    in the sketch's order, then the others by their ``n``. ``met`` is the sum of these."""
    frequent = frequent.sort_by("value")
    values, n = np.append(frequent["value"].to_numpy(), 0), np.append(frequent["n"].to_numpy(), 0)

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rarest, met = [], []
            for sketch in batch.column(1).to_pylist():
                own = np.frombuffer(sketch, "<i8")
                at = np.searchsorted(values[:-1], own)
                counts = np.where(values[at] == own, n[at], 0)
                first = np.argsort(counts, kind="stable")[:needed]
                rarest.append(own[first])
                met.append(counts[first].sum())
            yield pa.record_batch([batch.column(0), pa.array(met, pa.int64()), pa.array(rarest, pa.list_(pa.int64()))],
                                  ["doc_id", "met", "rarest"])
    return pick


def _by_rarest(firsts: DataFrame, crowded: DataFrame, similarity: float) -> tuple[DataFrame, DataFrame]:
    """Replace long lists: the postings (``doc_id``, ``value``) of their members' rarest values,
    and the ``value`` of each list that these replace.

    ``crowded`` has the postings of long lists. A list of ``n`` stays as it is if its members
    would meet even more others under their rarest values. Only values in more than ``BLOCK``
    sketches are counted one by one. There are few of them, at most one for each ``BLOCK``
    values, so every task gets them all and no sketch is taken apart to look them up.
    """
    sketches = firsts.join(crowded.select("doc_id").distinct(), "doc_id", "left_semi").select("doc_id", "sketch")
    frequent = (sketches.select("sketch").mapInArrow(_value_counts, "value long, n long")
                .groupBy("value").agg(F.sum("n").alias("n")).filter(F.col("n") > BLOCK).toArrow())
    rarest = materialize(sketches.mapInArrow(_rarest(frequent, rarest_needed(similarity)),
                                             "doc_id long, met long, rarest array<long>"), "near-rarest")
    replaced = materialize(crowded.join(rarest.select("doc_id", "met"), "doc_id").groupBy("value")
                           .agg(F.avg("met").alias("met"), F.first("n").alias("n")).filter("met < n").select("value"),
                           "near-replaced")
    members = crowded.join(replaced, "value", "left_semi").select("doc_id").distinct()
    return rarest.join(members, "doc_id", "left_semi").select("doc_id", F.explode("rarest").alias("value")), replaced


def _in_blocks(postings: DataFrame, kind: str) -> DataFrame:
    """Name the comparisons that each member of a list of ``n`` takes part in."""
    postings = postings.withColumn("blocks", F.ceil(F.col("n") / BLOCK))
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    others = F.filter(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda o: (o != block) | (F.col("blocks") == 1))
    pair = F.transform(others, lambda o: F.concat_ws("-", F.lit(kind), "value", F.least(o, block), F.greatest(o, block)))
    return postings.select("doc_id", F.explode(pair).alias("list"))


def list_members(firsts: DataFrame, similarity: float) -> DataFrame:
    """(``doc_id``, ``list``): which documents to compare. Any two that are similar share a list."""
    postings = firsts.select("doc_id", F.explode("listed").alias("value"))
    lists = materialize(_distinct_lists(postings), "near-values")
    crowded = materialize(postings.join(lists.filter(F.col("n") > BLOCK), "value"), "near-crowded")
    rare, replaced = _by_rarest(firsts, crowded, similarity)
    return (_in_blocks(postings.join(lists.join(replaced, "value", "left_anti"), "value"), "small")
            .union(_in_blocks(rare.join(_distinct_lists(rare), "value"), "rare")))


def candidate_lists(firsts: DataFrame, similarity: float) -> DataFrame:
    """(``list``, ``doc_id``) for documents that look similar to another one in the list."""
    members, least = list_members(firsts, similarity), ESTIMATE * similarity

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in runs(batches, "list", least=BLOCK):
            sketches, sizes, at = _hashes(table["sketch"]), table["n_shingles"].to_numpy(), bounds(table, "list")
            keep = np.concatenate([similar_by_sketch(sketches[a:b], sizes[a:b], least) if b - a > 1 else [False]
                                   for a, b in zip(at[:-1], at[1:])]).astype(bool)
            yield from table.select(["list", "doc_id"]).filter(pa.array(keep)).combine_chunks().to_batches()

    return (members.join(firsts.select("doc_id", "n_shingles", "sketch"), "doc_id")
            .repartition("list").sortWithinPartitions("list").select("list", "doc_id", "n_shingles", "sketch")
            .mapInArrow(compare, "list string, doc_id long"))


def near_duplicates(docs: DataFrame, percent: int = 80, shingle_words: int = 5, doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` and ``component_id``.

    Documents are linked if the sets of their ``shingle_words``-word shingles (ASCII
    lower-cased, whole texts) have a Jaccard similarity of at least ``percent`` hundredths.
    ``component_id`` is the smallest id that links lead to, the document's own included. A
    text of fewer words is one shingle. NULL, empty and blank texts are linked with nothing.
    ``doc_id`` must be a unique whole number.

    Exact copies are merged before anything is compared, however many there are. A phrase
    that many otherwise different documents share costs no more than they do. A list of
    near copies costs time with the square of its different members, spread over tasks of
    two ``BLOCK`` s; what it hands on is one row for each member and task.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("binary").alias("text"))
    sketched = materialize(docs.mapInArrow(
        _sketches(shingle_words), "doc_id long, n_shingles long, digest binary, sketch binary, listed array<long>"),
        "near-sketches")
    classes = (sketched.filter("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("first")))
    firsts = sketched.join(classes.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
    lists = materialize(candidate_lists(firsts, percent / 100), "near-lists")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [shingle_set(t, shingle_words).tobytes() for t in batch.column(1).to_pylist()]
            yield pa.record_batch([batch.column(0), pa.array(own, pa.binary()), batch.column(2)],
                                  ["doc_id", "shingles", "lists"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in runs(batches, "list"):
            ids, shingles, at = table["doc_id"].to_numpy(), _hashes(table["shingles"]), bounds(table, "list")
            first = np.concatenate([a + link_sets(shingles[a:b], percent) for a, b in zip(at[:-1], at[1:])])
            linked = first != np.arange(len(first))
            yield pa.record_batch([pa.array(ids[linked]), pa.array(ids[first[linked]])], ["a", "b"])

    # Both sides grow with the corpus, so the join is one that holds at any size.
    wanted = lists.groupBy("doc_id").agg(F.collect_list("list").alias("lists")).hint("merge")
    links = (docs.join(wanted, "doc_id").select("doc_id", "text", "lists")
             .mapInArrow(sets, "doc_id long, shingles binary, lists array<string>")
             .select("doc_id", "shingles", F.explode("lists").alias("list"))
             .repartition("list").sortWithinPartitions("list").mapInArrow(link, "a long, b long"))
    joined = connected_components(links)
    return (sketched.select("doc_id", "n_shingles", "digest")
            .join(classes, "digest", "left").join(joined, F.col("first") == F.col("node"), "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("n_shingles") == 0, F.col("doc_id"))
                    .otherwise(F.coalesce("component", "first")).alias("component_id")))
