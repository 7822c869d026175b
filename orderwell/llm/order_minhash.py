"""Order MinHash fingerprints, whose likeness follows the edit distance of texts.

A k-mer is a run of characters, numbered by how often it occurred before, so that repeats
count. For each of several hash functions, the few k-mers with the least hashes are taken
in the order they have in the text, and hashed together. Two texts agree in such a value if
they share those k-mers and have them in the same order.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from orderwell.llm.words import mix, window_hashes

#: Characters of a k-mer, hash functions, and k-mers taken by each.
KMER, FUNCTIONS, TAKEN = 8, 64, 2
#: K-mers hashed at a time, so that the values of all functions stay in a core's cache.
_CHUNK = 1 << 12
_MOST = np.iinfo(np.uint32).max
_MULTIPLIERS = (mix(np.arange(1, 257, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)


def numbered_kmers(text: str | None, k: int = KMER) -> np.ndarray:
    """A hash for each k-mer and its occurrence number, in text order.

    A text of fewer than ``k`` characters is one k-mer; an empty one, or None, has none.
    """
    codes = np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    if not len(codes):
        return codes
    h = window_hashes(codes, min(k, len(codes)))
    # Sort by hash, then place; the place in a group of equal hashes is the occurrence.
    shift = np.uint64(max(1, len(h).bit_length()))
    keyed = np.sort((h >> shift << shift) | np.arange(len(h), dtype=np.uint64))
    group, place = keyed >> shift, (keyed & ((np.uint64(1) << shift) - np.uint64(1))).astype(np.int64)
    first = np.concatenate([[True], group[1:] != group[:-1]])
    at = np.arange(len(h))
    occurrence = np.empty(len(h), np.uint64)
    occurrence[place] = at - np.maximum.accumulate(np.where(first, at, 0))
    return h + occurrence * np.uint64(0x9E3779B97F4A7C15)


def signature(text: str | None, functions: int = FUNCTIONS, taken: int = TAKEN, k: int = KMER) -> np.ndarray:
    """One 32-bit value per hash function. Empty texts have zeros."""
    h = (numbered_kmers(text, k) >> np.uint64(32)).astype(np.uint32)
    if not len(h):
        return np.zeros(functions, np.uint32)
    rows, found, at = np.arange(functions), [], []
    for start in range(0, len(h), _CHUNK):
        part = h[start:start + _CHUNK]
        values = np.multiply.outer(_MULTIPLIERS[:functions], part)
        for _ in range(min(taken, len(part))):
            best = values.argmin(axis=1)
            found.append(values[rows, best])
            at.append(best + start)
            values[rows, best] = _MOST
    least, places = np.array(found, np.uint64), np.array(at)
    if len(least) > taken:
        keep = np.argsort(least, axis=0, kind="stable")[:taken]
        least, places = np.take_along_axis(least, keep, 0), np.take_along_axis(places, keep, 0)
    in_order = np.take_along_axis(least, np.argsort(places, axis=0), 0)
    out = np.zeros(functions, np.uint64)
    for column in in_order:
        out = mix(out * np.uint64(0xC2B2AE3D27D4EB4F) + column)
    return (out >> np.uint64(32)).astype(np.uint32)


def likeness(a: np.ndarray, b: np.ndarray, taken: int = TAKEN) -> float:
    """From 0 to 1: the share of k-mers in common that the equal values speak for."""
    return float((a == b).mean() ** (1 / taken))


def fingerprint(text: Column | str) -> Column:
    """The whole text's signature, 4 bytes for each hash function.

    Equal texts have equal fingerprints; NULL counts as the empty text. Each row is worked
    on by itself, in memory that its text's length bounds.
    """
    @F.pandas_udf("binary")
    def signed(texts: pd.Series) -> pd.Series:
        return pd.Series([signature(t).astype(">u4").tobytes() for t in texts], dtype=object)

    return signed(text)


def fingerprint_likeness(a: Column | str, b: Column | str) -> Column:
    """``likeness`` of two fingerprints; NULL if either is."""
    @F.pandas_udf("double")
    def compared(left: pd.Series, right: pd.Series) -> pd.Series:
        read = lambda x: np.frombuffer(x, ">u4")
        return pd.Series([None if x is None or y is None else likeness(read(x), read(y))
                          for x, y in zip(left, right)], dtype="float64")

    return compared(a, b)
