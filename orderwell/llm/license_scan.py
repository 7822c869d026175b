"""Find license notices in a corpus, by an exact set-similarity join.

A template is the set of a notice's words. A document is cut into text blocks, twice as long
as the template and half overlapping, so that every run of the template's length lies within
one. A block matches if it has the stated share of the template's words. Few blocks have to
be compared: with words ordered by how rare they are in the corpus, a match must have one of
the template's first few (its prefix), and enough words after it.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import repeat
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderwell.llm.decontaminate import item_words

#: Words of all templates together, which every task holds.
MOST_TEMPLATE_WORDS = 1_000_000


@dataclass(frozen=True)
class Template:
    """A notice to look for. ``containment`` is the share of its distinct words that a text
    block must have. A ``phrase`` also needs its words to stand there one after the other."""

    label: str
    text: str
    containment: float = 0.8
    phrase: bool = False


class TemplateIndex:
    """Templates by the rare words that a match must have."""

    def __init__(self, templates: Sequence[Template], frequency: dict[bytes, int]):
        self.words = [item_words(t.text.encode()) for t in templates]
        # Words are known by their rank, rarest first.
        distinct = {word for words in self.words for word in words}
        self.rank = {w: k for k, w in enumerate(sorted(distinct, key=lambda w: (frequency.get(w, 0), w)))}
        self.sets, self.needed = [], []
        self.phrase = [t.phrase for t in templates]
        self.prefixes: dict[int, list[int]] = defaultdict(list)
        for k, (template, words) in enumerate(zip(templates, self.words)):
            own = sorted({self.rank[word] for word in words})
            needed = len(own) if template.phrase else max(1, ceil(round(template.containment * len(own), 6)))
            self.sets.append(own)
            self.needed.append(needed)
            for rank in own[:len(own) - needed + 1]:
                self.prefixes[rank].append(k)

    def ranks(self, words: list[bytes]) -> np.ndarray:
        """Each word's rank; -1 for words that no template has."""
        return np.fromiter(map(self.rank.get, words, repeat(-1)), np.int64, len(words))

    def matches(self, words: list[bytes]) -> Iterator[tuple[int, int, int, float]]:
        """(template, first word, word after the last, share of the template's words)."""
        ranks = self.ranks(words)
        places = np.flatnonzero(ranks >= 0)
        held = ranks[places]
        candidates = set()
        for rank in np.unique(held).tolist():
            for k in self.prefixes.get(rank, ()):
                block = places[held == rank] // len(self.words[k])
                candidates.update((k, b) for b in np.union1d(block, np.maximum(block - 1, 0)).tolist())
        for k, block in sorted(candidates):
            own, needed, size = self.sets[k], self.needed[k], len(self.words[k])
            start, end = block * size, min((block + 2) * size, len(words))
            low, high = np.searchsorted(places, (start, end))
            if high - low < needed:  # too few words that any template has
                continue
            there = np.unique(held[low:high])
            first = next((i for i, rank in enumerate(own) if rank in there), len(own))
            left = len(there) - np.searchsorted(there, own[first]) if first < len(own) else 0
            if min(len(own) - first, left) < needed:  # too few words from the first common one on
                continue
            common = len(np.intersect1d(there, own, assume_unique=True))
            if common < needed:
                continue
            if self.phrase[k]:
                for at in range(start, min(start + size, len(words) - size + 1)):
                    if words[at:at + size] == self.words[k]:
                        yield k, at, at + size, 1.0
            else:
                yield k, start, end, common / len(own)


def word_frequency(docs: DataFrame, text: str, wanted: Iterable[bytes]) -> dict[bytes, int]:
    """How often each wanted word occurs in the corpus."""
    place = {word: k for k, word in enumerate(sorted(set(wanted)))}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(place) + 1, np.int64)
        for batch in batches:
            for value in batch.column(0).to_pylist():
                words = item_words(value)
                at = np.fromiter(map(place.get, words, repeat(len(place))), np.int64, len(words))
                total += np.bincount(at, minlength=len(total))
        yield pa.record_batch([pa.array(range(len(place)), pa.int64()), pa.array(total[:-1])], ["word", "n"])

    counts = (docs.select(F.col(text).cast("binary")).mapInArrow(count, "word long, n long")
              .groupBy("word").agg(F.sum("n").alias("n")).collect())
    names = list(place)
    return {names[r.word]: r.n for r in counts}


_FOUND = "struct<n_words:long,matches:array<struct<template:int,label:string,start:long,end:long,containment:double>>>"


def find_templates(docs: DataFrame, templates: Sequence[Template], text: str = "text") -> DataFrame:
    """Add to ``docs`` every text block that has enough of a template's words.

    Words are runs of letters and digits; ASCII case doesn't count, nor does anything
    between words. Added columns (columns of those names are replaced): ``n_words``, and
    ``matches``, an array of ``template`` (its place in ``templates``), ``label``, ``start``,
    ``end`` (words, from 0) and ``containment``. A phrase is given at each place where it
    stands; of any other template every block that meets its threshold is. NULL and empty
    texts have no words and no matches. A template without words matches nothing.

    The corpus is read twice and never shuffled: once for the frequency of the templates'
    words, once to match. Tasks hold the templates, up to ``MOST_TEMPLATE_WORDS``.
    """
    templates = [t for t in templates if item_words(t.text.encode())]
    all_words = [word for t in templates for word in item_words(t.text.encode())]
    if len(all_words) > MOST_TEMPLATE_WORDS:
        raise ValueError(f"{len(all_words)} words in the templates; up to {MOST_TEMPLATE_WORDS} fit in a task")
    index = TemplateIndex(templates, word_frequency(docs, text, all_words) if templates else {})
    known = docs.sparkSession.sparkContext.broadcast(index)
    labels = [t.label for t in templates]

    @F.arrow_udf(_FOUND)
    def scan(texts: pa.Array) -> pa.Array:
        n_words, found = [], []
        for value in texts.to_pylist():
            words = item_words(value)
            n_words.append(len(words))
            found.append([dict(zip(("template", "label", "start", "end", "containment"), (k, labels[k], *rest)))
                          for k, *rest in known.value.matches(words)])
        match = pa.struct([("template", pa.int32()), ("label", pa.string()), ("start", pa.int64()),
                           ("end", pa.int64()), ("containment", pa.float64())])
        return pa.StructArray.from_arrays([pa.array(n_words, pa.int64()), pa.array(found, pa.list_(match))],
                                          ["n_words", "matches"])

    own = [c for c in docs.columns if c not in ("n_words", "matches")]
    return (docs.select(*own, scan(F.col(text).cast("binary")).alias("_found"))
            .select(*own, "_found.n_words", "_found.matches"))
