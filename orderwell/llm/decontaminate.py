"""Find passages of benchmark items in a corpus, by a prefix-filtered set join.

An item is read as windows of ``size`` consecutive words. A document contains a window
only if it has all of the window's three-word shingles, so it is enough to join the two on
one of them: the one that is rarest in the corpus. The shingle's place in the document and
in the window says where the window would start, and the words there are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from orderwell.llm.words import window_hashes, word_hashes
from orderwell.operators.materialize import materialize

#: Words in a shingle; windows of fewer words are one shingle.
SHINGLE = 3
#: Size of the filter that keeps other shingles of the documents out of the joins: 16 MB. If a
#: benchmark is so large that it fills up, more shingles are shuffled; results are the same.
FILTER_BITS = 1 << 27
# ASCII letters in lower case, digits, and all bytes of other characters; the rest separates words.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32
              for c in range(256))
_IN_WORD = np.frombuffer(_FOLD, np.uint8) != ord(" ")


def item_words(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_FOLD).split()


def count_words(texts: pa.Array) -> pa.Array:
    """How many words each text has; NULL has none. All texts are looked at together."""
    _, offsets, data = texts.cast(pa.large_binary()).buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    filled = np.flatnonzero(np.diff(offsets))
    counts = np.zeros(len(texts), np.int64)
    if len(filled):
        inside = _IN_WORD[np.frombuffer(data, np.uint8)[:offsets[-1]]]
        starts = inside.copy()
        starts[1:] &= ~inside[:-1]
        starts[offsets[filled]] = inside[offsets[filled]]
        counts[filled] = np.add.reduceat(starts, offsets[filled], dtype=np.int64)
    return pa.array(counts)


def item_windows(items: DataFrame, size: int) -> DataFrame:
    """(``window``, ``items``): each distinct window, its words joined by spaces, with the
    sorted names of the items that have it. Shorter items are one window."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, text in zip(*(column.to_pylist() for column in batch.columns)):
                words = item_words(text)
                count = max(1, len(words) - size + 1) if words else 0
                for k in range(0, count, 10_000):
                    own = {b" ".join(words[j:j + size]) for j in range(k, min(k + 10_000, count))}
                    yield pa.record_batch([pa.array(own, pa.binary()).cast(pa.string()),
                                           pa.repeat(pa.scalar(item, pa.string()), len(own))], ["window", "item"])

    return (items.mapInArrow(cut, "window string, item string").groupBy("window")
            .agg(F.array_sort(F.collect_set("item")).alias("items")))


def window_shingles(windows: DataFrame) -> DataFrame:
    """(``window``, ``at``, ``width``, ``shingle``): the hashes of each window's shingles."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for window in batch.column(0).to_pylist():
                words = window.encode().split(b" ")
                width = min(SHINGLE, len(words))
                shingles = window_hashes(word_hashes(words), width).view(np.int64).tolist()
                rows += [(window, at, width, shingle) for at, shingle in enumerate(shingles)]
            kinds = [pa.string(), pa.int32(), pa.int32(), pa.int64()]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [[]] * 4, kinds)],
                                  ["window", "at", "width", "shingle"])

    return windows.select("window").mapInArrow(cut, "window string, at int, width int, shingle long")


class ShingleFilter:
    """Says of a hash that it may be one of many known ones, in a fixed amount of memory."""

    def __init__(self, shingles: DataFrame):
        self.widths = sorted(r.width for r in shingles.select("width").distinct().collect())
        bit = F.pmod("shingle", F.lit(FILTER_BITS))
        words = shingles.groupBy(F.shiftright(bit, 6).alias("word")).agg(
            F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (bit % 64).cast("int"))).alias("bits")).toArrow()
        self._words = np.zeros(FILTER_BITS // 64, np.uint64)
        self._words[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)

    def places(self, h: np.ndarray) -> np.ndarray:
        bit = h & np.uint64(64 * len(self._words) - 1)
        return np.flatnonzero(self._words[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1))


def shingle_counts(docs: DataFrame, wanted: ShingleFilter) -> DataFrame:
    """(``width``, ``shingle``, ``n``): how often shingles that pass the filter occur."""
    known = docs.sparkSession.sparkContext.broadcast(wanted)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = {width: [] for width in known.value.widths}
            for text in batch.column(0).to_pylist():
                h = word_hashes(item_words(text))
                for width, own in found.items():
                    shingles = window_hashes(h, width)
                    own.append(shingles[known.value.places(shingles)])
            for width, own in found.items():
                shingles, n = np.unique(np.concatenate(own or [np.empty(0, np.uint64)]), return_counts=True)
                yield pa.record_batch([pa.array(np.full(len(n), width, np.int32)), pa.array(shingles.view(np.int64)),
                                       pa.array(n.astype(np.int64))], ["width", "shingle", "n"])

    return (docs.select("text").mapInArrow(count, "width int, shingle long, n long")
            .groupBy("width", "shingle").agg(F.sum("n").alias("n")))


def _hits(docs: DataFrame, probes: ShingleFilter, size: int) -> DataFrame:
    """Where documents have a shingle that passes the filter, with the words around it."""
    known = docs.sparkSession.sparkContext.broadcast(probes)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.string(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.string()]
        names = ["text_key", "width", "shingle", "place", "first", "around"]
        for batch in batches:
            rows = []
            for key, text in zip(*(column.to_pylist() for column in batch.columns)):
                words = item_words(text)
                h = word_hashes(words)
                for width in known.value.widths:
                    shingles = window_hashes(h, width)
                    for p in known.value.places(shingles).tolist():
                        first = max(0, p - size + 1)
                        rows.append((key, width, int(shingles[p].view(np.int64)), p, first,
                                     b" ".join(words[first:p + size]).decode()))
                if len(rows) > 10_000:
                    yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)
                    rows = []
            if rows:
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)

    return docs.select("text_key", "text").mapInArrow(
        find, "text_key string, width int, shingle long, place long, first long, around string")


def find_benchmark_passages(docs: DataFrame, items: DataFrame, size: int = 13, item_id: str = "item_id",
                            text: str = "text") -> DataFrame:
    """Add to ``docs`` what it has of ``items``: windows of ``size`` words, exactly.

    Words are runs of letters and digits; ASCII case doesn't count, nor does anything
    between words. Added columns: ``n_words``; ``n_hit``, the words inside any occurrence
    of a window; ``items``, the ids (as text, sorted) of the items found. Columns of those
    names are replaced. NULL or empty texts have no words and hit nothing; items that share
    an id are one item, and an item without id goes by the name ``null``.

    The texts are read twice, once to count the items' shingles and once to join; of them,
    only the places that have a window's rarest shingle are shuffled. Neither table passes
    through the driver. Equal texts are known by one hash, and what was found is joined to
    them by it.
    """
    key = F.md5(F.col(text).cast("binary"))
    texts = docs.select(key.alias("text_key"), F.col(text).cast("binary").alias("text"))
    named = items.select(F.coalesce(F.col(item_id).cast("string"), F.lit("null")), F.col(text).cast("binary"))
    windows = materialize(item_windows(named, size), "benchmark-windows")
    shingles = materialize(window_shingles(windows), "benchmark-shingles")
    counts = shingle_counts(texts, ShingleFilter(shingles))
    n = F.coalesce("n", F.lit(0))
    rarest = F.min(F.struct(n.alias("n"), "at", "width", "shingle")).alias("r")
    probes = materialize(shingles.join(counts, ["width", "shingle"], "left").groupBy("window").agg(rarest)
                         .filter("r.n > 0").select("window", "r.at", "r.width", "r.shingle"), "benchmark-probes")

    length = F.regexp_count("window", F.lit(" ")) + 1
    there = F.slice(F.split("around", " "), (F.col("start") - F.col("first") + 1).cast("int"), F.col("length"))
    found = (_hits(texts, ShingleFilter(probes), size).join(probes.withColumn("length", length), ["width", "shingle"])
             .withColumn("start", F.col("place") - F.col("at")).filter("start >= 0")
             .filter(F.array_join(there, " ") == F.col("window")).select("text_key", "start", "length", "window").distinct())
    found = materialize(found, "benchmark-passages")
    covered = F.explode(F.sequence("start", F.col("start") + F.col("length") - 1))
    n_hit = found.select("text_key", covered.alias("word")).distinct().groupBy("text_key").agg(F.count("*").alias("n_hit"))
    hit_items = (found.select("text_key", "window").distinct().join(windows, "window")
                 .select("text_key", F.explode("items").alias("item")).groupBy("text_key")
                 .agg(F.array_sort(F.collect_set("item")).alias("items")))
    # Written first, so that its size decides how it is joined.
    result = materialize(n_hit.join(hit_items, "text_key"), "benchmark-results")
    own = [c for c in docs.columns if c not in ("n_words", "n_hit", "items")]
    none = F.array().cast("array<string>")
    return docs.select(*own, F.arrow_udf(count_words, LongType())(F.col(text).cast("binary")).alias("n_words"),
                       key.alias("_text_key")).join(result, F.col("_text_key") == F.col("text_key"), "left").select(
        *own, "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"), F.coalesce("items", none).alias("items"))
