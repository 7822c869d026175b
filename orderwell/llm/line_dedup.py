"""Drop lines that many documents share, such as menus, notices and footers.

Two Bloom filters find suspects without shuffling the lines: one marks every line seen,
the other every line seen again. Only lines that the second one knows are shuffled, to
count exactly in how many documents they occur.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest, xxh64_intdigest

from orderwell.llm.words import mix
from orderwell.operators.materialize import materialize

#: Bits of a filter for each line of the input, and bits set for each line.
BITS_PER_LINE, HASHES = 8, 2
#: Most bits of a filter, so that it fits every task. Beyond some hundred million lines the
#: filters suspect more lines than repeat, which costs shuffle but changes no result.
MOST_BITS = 1 << 30
_PAGE_BYTES = 1 << 16
_BLANK = b" \t\n\v\f\r"


def line_key(line: bytes) -> bytes:
    """What must be equal for two lines to be the same: no outer white space, no ASCII case."""
    return line.strip(_BLANK).lower()


def _bits(keys: list[bytes], n_bits: int) -> list[np.ndarray]:
    """For each hash function, the place of every key's bit."""
    h = np.fromiter(map(xxh64_intdigest, keys), np.uint64, len(keys))
    return [(mix(h + np.uint64(k)) % np.uint64(n_bits)).astype(np.int64) for k in range(HASHES)]


def _has(bitmap: np.ndarray, places: list[np.ndarray]) -> np.ndarray:
    return np.logical_and.reduce([bitmap[p >> 3] >> (p & 7).astype(np.uint8) & 1 for p in places]).astype(bool)


def _mark(bitmap: np.ndarray, places: list[np.ndarray]) -> None:
    for p in places:
        np.bitwise_or.at(bitmap, p >> 3, np.uint8(1) << (p & 7).astype(np.uint8))


def filter_bits(docs: DataFrame, text: str = "text") -> int:
    """Bits that filters for all lines of ``docs`` need, in whole pages."""
    breaks = F.regexp_count(text, F.lit("\n"))
    lines = docs.agg(F.sum(F.coalesce(breaks, F.lit(0)) + 1)).first()[0] or 0
    page = 8 * _PAGE_BYTES
    return min(MOST_BITS, -(-max(1, lines * BITS_PER_LINE) // page) * page)


def seen_twice(docs: DataFrame, text: str, n_bits: int) -> np.ndarray:
    """A Bloom filter of all line keys that occur in two documents or more.

    Every task marks its own lines in two filters and hands on the pages that it touched.
    A bit that two tasks have in the first filter counts as seen twice. Tasks are as many
    as the cluster runs at a time, so the pages moved don't grow with the number of input
    splits; what reaches the driver is one filter.
    """
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice = np.zeros(n_bits // 8, np.uint8), np.zeros(n_bits // 8, np.uint8)
        for batch in batches:
            keys = [k for t in batch.column(0).to_pylist()
                    for k in {line_key(line) for line in (t or b"").split(b"\n")} - {b""}]
            order = np.argsort(h := np.fromiter(map(xxh64_intdigest, keys), np.uint64, len(keys)), kind="stable")
            again = np.zeros(len(keys), bool)
            again[order[1:]] = h[order[1:]] == h[order[:-1]]
            places = _bits(keys, n_bits)
            again |= _has(once, places)
            _mark(twice, [p[again] for p in places])
            _mark(once, places)
        pages = once.reshape(-1, min(_PAGE_BYTES, len(once))), twice.reshape(-1, min(_PAGE_BYTES, len(once)))
        for page in np.flatnonzero(pages[0].any(axis=1)):
            yield pa.record_batch([pa.array([page], pa.int32()), *(pa.array([p[page].tobytes()], pa.binary())
                                                                    for p in pages)], ["page", "once", "twice"])

    def merge(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once = twice = None
        for batch in batches:
            for a, b in zip(*(batch.column(k).to_pylist() for k in (1, 2))):
                a, b = np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)
                once, twice = (a, b) if once is None else (once | a, twice | b | once & a)
        yield pa.record_batch([pa.array([key[0].as_py()], pa.int32()), pa.array([twice.tobytes()])], ["page", "twice"])

    tasks = docs.sparkSession.sparkContext.defaultParallelism
    pages = (docs.select(F.col(text).cast("binary")).coalesce(tasks)
             .mapInArrow(mark, "page int, once binary, twice binary")
             .groupBy("page").applyInArrow(merge, "page int, twice binary"))
    out = np.zeros(n_bits // 8, np.uint8)
    for page, twice in pages.collect():
        out[page * _PAGE_BYTES:][:len(twice)] = np.frombuffer(twice, np.uint8)
    return out


def drop_common_lines(docs: DataFrame, min_docs: int = 10, doc_id: str = "doc_id", text: str = "text",
                      n_bits: int | None = None, keep_first: bool = False) -> DataFrame:
    """Remove every line whose key occurs in at least ``min_docs`` (2 or more) documents.

    Returns one row per row of ``docs``: ``doc_id``, ``kept`` (the other lines, joined by a
    line break), ``n_lines`` and ``n_dropped``. A document counts once for a key, however
    often it has the line. Keys without a character are always kept. NULL and the empty
    text are one empty line. ``doc_id`` must be unique. With ``keep_first``, the first such
    line in the document with the smallest id stays. The filters have ``n_bits``, by default
    as many as the number of lines asks for; fewer only cost more shuffle.
    """
    if min_docs < 2:
        raise ValueError("min_docs must be at least 2")
    context = docs.sparkSession.sparkContext
    n_bits = n_bits or filter_bits(docs, text)
    repeated = context.broadcast(seen_twice(docs, text, n_bits))
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("binary").alias("text"))

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys = [], []
            for at, t in enumerate(batch.column(1).to_pylist()):
                own = {line_key(line) for line in (t or b"").split(b"\n")} - {b""}
                ids += [at] * len(own)
                keys += own
            known = np.flatnonzero(_has(repeated.value, _bits(keys, n_bits)))
            yield pa.record_batch([batch.column(0).take(pa.array(np.array(ids, np.int64)[known])),
                                   pa.array([xxh3_128_digest(keys[k]) for k in known], pa.binary())],
                                  ["doc_id", "key"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    lines = materialize(docs.mapInArrow(suspects, f"doc_id {id_type}, key binary"), "suspect-lines")
    counts = lines.groupBy("key").agg(F.count("*").alias("n"), *([F.min("doc_id").alias("first")] if keep_first else []))
    common = counts.filter(F.col("n") >= min_docs).drop("n")
    # Of each document's suspect lines only the common ones come back, as one list.
    own = F.when(F.col("doc_id") == F.col("first"), F.col("key")) if keep_first else F.lit(None).cast("binary")
    dropped = (lines.join(common, "key", "inner" if keep_first else "left_semi").groupBy("doc_id")
               .agg(F.collect_list("key").alias("keys"), F.collect_list(own).alias("once")))

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, counts = [], []
            for t, keys, once in zip(*(batch.column(k).to_pylist() for k in (1, 2, 3))):
                lines, stay, keys, once = (t or b"").split(b"\n"), [], set(keys or ()), set(once or ())
                for line in lines if keys else ():
                    key = xxh3_128_digest(line_key(line))
                    if key not in keys or key in once:
                        stay.append(line)
                        once.discard(key)
                stay = stay if keys else lines
                kept.append(b"\n".join(stay))
                counts.append((len(lines), len(lines) - len(stay)))
            yield pa.record_batch([batch.column(0), pa.array(kept, pa.binary()).cast(pa.string()),
                                   *(pa.array(c, pa.int64()) for c in zip(*counts))] if counts else
                                  [batch.column(0), pa.array([], pa.string()), pa.array([], pa.int64()),
                                   pa.array([], pa.int64())], ["doc_id", "kept", "n_lines", "n_dropped"])

    return docs.join(dropped, "doc_id", "left").select("doc_id", "text", "keys", "once").mapInArrow(
        rewrite, f"doc_id {id_type}, kept string, n_lines long, n_dropped long")
