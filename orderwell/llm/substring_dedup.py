"""Remove passages that an earlier document has, word by word, with FM-indexes.

A passage is a window of consecutive words. Every window has an anchor: of the short word
runs in it, the one with the least hash. Equal windows have equal anchors, so a document is
cut into segments of neighbouring windows with one anchor, and only segments whose anchor
several documents have can hold a repeat. Those are dealt out by anchor; each task indexes
its segments and streams them through the index, to find for every window the first
document that has it. An anchor in a widely shared passage has too many segments for one
index. They are dealt out to several, and windows that are new to their index are compared
between the indexes, by a digest of all their words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from orderwell.llm.fm_index import FMIndex
from orderwell.llm.groups import runs
from orderwell.llm.words import window_hashes, word_hashes
from orderwell.operators.materialize import materialize

#: Words of an anchor.
ANCHOR = 12
#: Segments that one index holds at least, if the task has as many.
INDEXED = 8000
#: Segments with one anchor that share an index. If there are more, they are dealt out to
#: shards of about so many.
CROWD = 1000


def segments(words: list[bytes], window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one anchor: anchor, digest of the words, first window, windows."""
    h = word_hashes(words)
    anchors = window_hashes(h, min(ANCHOR, window))
    count = len(words) - window + 1
    if count < 1:
        return tuple(np.empty(0, np.int64) for _ in range(4))
    width, span = 1, len(anchors) - count + 1
    while 2 * width <= span:
        anchors = np.minimum(anchors[:-width], anchors[width:])
        width *= 2
    least = np.minimum(anchors[:count], anchors[span - width:][:count])
    starts = np.concatenate([[0], np.flatnonzero(least[1:] != least[:-1]) + 1])
    windows = np.diff(np.append(starts, count))
    digests = np.fromiter((xxh3_64_intdigest(h[a:a + n + window - 1]) for a, n in zip(starts, windows)),
                          np.uint64, len(starts))
    return least[starts].view(np.int64), digests.view(np.int64), starts, windows


def _covered(first: np.ndarray, count: np.ndarray) -> list[int]:
    """Merge runs of places into flat [start, end, start, end, ...]."""
    spans: list[int] = []
    for a, n in zip(first.tolist(), count.tolist()):
        if spans and a <= spans[-1]:
            spans[-1] = max(spans[-1], a + n)
        else:
            spans += [a, a + n]
    return spans


def shared_segments(docs: DataFrame, window: int, crowd: int = CROWD) -> DataFrame:
    """Segments whose anchor several documents have, and the ``shards`` of that anchor."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [segments((t or b"").split(), window) for t in batch.column(1).to_pylist()]
            ids = np.repeat(batch.column(0).to_numpy(), [len(f[0]) for f in found])
            columns = [np.concatenate(c).astype(np.int64) for c in zip(*found)] or [np.empty(0, np.int64)] * 4
            yield pa.record_batch([pa.array(c) for c in (ids, *columns)], ["doc_id", "anchor", "digest", "start", "windows"])

    every = materialize(docs.mapInArrow(cut, "doc_id long, anchor long, digest long, start long, windows long"),
                        "text-segments")
    shared = (every.groupBy("anchor").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b"),
                                          F.ceil(F.count("*") / crowd).alias("shards")).filter("a < b"))
    return materialize(every.join(shared.select("anchor", "shards"), "anchor"), "shared-segments")


def first_segments(every: DataFrame) -> DataFrame:
    """Of equal segments the first document's, with the ``key`` of its anchor's shard."""
    key = F.xxhash64("anchor", F.pmod("digest", "shards"))
    return (every.groupBy("anchor", "digest", "shards").agg(F.min(F.struct("doc_id", "start", "windows")).alias("f"))
            .select("f.*", "anchor", "digest", (F.col("shards") > 1).alias("crowded"), key.alias("key")))


def repeated_spans(docs: DataFrame, window: int, crowd: int = CROWD) -> DataFrame:
    """(``doc_id``, ``start``, ``n``): runs of words that an earlier document has."""
    every = shared_segments(docs, window, crowd)
    firsts = first_segments(every)
    wanted = firsts.groupBy("doc_id").agg(
        F.collect_list(F.struct("key", "crowded", "anchor", "digest", "start", "windows")).alias("own"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text, own in zip(*(c.to_pylist() for c in batch.columns)):
                words = text.split()
                parts = [b" ".join(words[s["start"]:s["start"] + s["windows"] + window - 1]) for s in own]
                yield pa.record_batch([*(pa.array([s[k] for s in own], pa.int64()) for k in ("key", "anchor", "digest")),
                                       pa.array([s["crowded"] for s in own], pa.bool_()),
                                       pa.array([doc] * len(own), pa.int64()), pa.array(parts, pa.binary())],
                                      ["key", "anchor", "digest", "crowded", "first", "words"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in runs(batches, "key", least=INDEXED):
            texts, owners = table["words"].to_pylist(), table["first"].to_numpy()
            found, new = _earlier_windows(texts, owners, window)
            new = [starts if c else starts[:0] for starts, c in zip(new, table["crowded"].to_pylist())]
            digests = [d for t, starts in zip(texts, new) if len(starts) for d in _digests(t, starts, window)]
            spans = [np.stack([starts, np.full(len(starts), window)], axis=1) for starts in new]
            for parts, names in ((found, [None] * sum(map(len, found))), (spans, digests)):
                lengths = [len(p) for p in parts]
                yield pa.record_batch([*(pa.array(np.repeat(table[c].to_numpy(), lengths)) for c in ("anchor", "digest", "first")),
                                       *(pa.array(np.concatenate([p[:, k] for p in parts]).astype(np.int64)) for k in (0, 1)),
                                       pa.array(names, pa.binary())],
                                      ["anchor", "digest", "first", "at", "n", "window"])

    texts = (docs.join(wanted, "doc_id").select("doc_id", "text", "own")
             .mapInArrow(read, "key long, anchor long, digest long, crowded boolean, first long, words binary"))
    found = materialize(texts.repartition("key").sortWithinPartitions("key").mapInArrow(
        search, "anchor long, digest long, first long, at long, n long, window binary"), "found-windows")
    # Each shard has at most one document left with a window; the first of them all keeps it.
    new = found.filter("window IS NOT NULL")
    several = new.groupBy("window").agg(F.min("first").alias("a"), F.max("first").alias("b")).filter("a < b")
    earlier = (found.filter("window IS NULL").drop("window")
               .union(new.join(several, "window").filter("first > a").drop("window", "a", "b")))
    # The first document's own repeats are those found in yet earlier documents; each later
    # document with the segment repeats all of it.
    first = firsts.select("anchor", "digest", F.col("doc_id").alias("first"))
    later = (every.join(first, ["anchor", "digest"]).filter("doc_id > first")
             .select("doc_id", "start", (F.col("windows") + (window - 1)).alias("n")))
    own = (every.join(earlier, ["anchor", "digest"]).filter("doc_id = first")
           .select("doc_id", (F.col("start") + F.col("at")).alias("start"), "n"))
    return later.union(own)


def _digests(text: bytes, starts: np.ndarray, window: int) -> list[bytes]:
    h = word_hashes(text.split())
    return [xxh3_128_digest(h[a:a + window]) for a in starts.tolist()]


def _earlier_windows(texts: list[bytes], owners: np.ndarray, window: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """For each text, the runs of words that an earlier owner's text has: (start, words).
    Then for each text the starts of its windows that no earlier owner's text has."""
    split = [t.split() for t in texts]
    numbers: dict[bytes, int] = {}
    flat = [numbers.setdefault(w, len(numbers) + 1) for words in split for w in (*words, None)]
    end = numbers.get(None, 0)
    words = np.array(flat)
    words = np.where(words == end, 0, words - (words > end))
    lengths = np.fromiter((len(w) + 1 for w in split), np.int64, len(split))
    starts = np.cumsum(lengths) - lengths
    places = np.repeat(owners, lengths)
    first = FMIndex(words, places, window).first_owners(words, starts)
    earlier = first < places
    out, new = [], []
    for a, n in zip(starts, lengths):
        edges = np.flatnonzero(np.diff(earlier[a:a + n].astype(np.int8), prepend=0, append=0))
        out.append(np.stack([edges[::2], edges[1::2] - edges[::2] + window - 1], axis=1))
        new.append(np.flatnonzero(first[a:a + n] == places[a:a + n]))
    return out, new


def remove_repeats(docs: DataFrame, window: int = 50, doc_id: str = "doc_id", text: str = "text",
                   crowd: int = CROWD) -> DataFrame:
    """Remove every word inside a window that also starts in a document with a smaller id.

    Returns one row per document: ``doc_id``, ``kept`` (the other words, joined by a space),
    ``n_words`` and ``n_removed``. Words are compared as they are. Windows are judged on the
    input, so what one document loses makes no difference to another. Repeats within one
    document stay. NULL and blank texts have no words. ``doc_id`` must be a unique whole
    number, and ``window`` from 2 to 63.

    Equal segments are merged before they are compared, so many copies cost no more than
    one. Segments that differ but have one anchor, as in near copies, share a task in shards
    of about ``crowd``, however many documents have a passage.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"),
                       F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    spans = repeated_spans(docs, window, crowd).groupBy("doc_id").agg(
        F.sort_array(F.collect_set(F.struct("start", "n"))).alias("spans"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, counts, removed = [], [], []
            for value, spans in zip(*(batch.column(k).to_pylist() for k in (1, 2))):
                words = value.split()
                edges = _covered(*(np.array([s[k] for s in spans]) for k in ("start", "n"))) if spans else []
                stay = [w for a, b in zip([0, *edges[1::2]], [*edges[::2], len(words)]) for w in words[a:b]]
                kept.append(b" ".join(stay))
                counts.append(len(words))
                removed.append(len(words) - len(stay))
            yield pa.record_batch([batch.column(0), pa.array(kept, pa.binary()).cast(pa.string()),
                                   pa.array(counts, pa.int64()), pa.array(removed, pa.int64())],
                                  ["doc_id", "kept", "n_words", "n_removed"])

    return docs.join(spans, "doc_id", "left").select("doc_id", "text", "spans").mapInArrow(
        remove, "doc_id long, kept string, n_words long, n_removed long")
