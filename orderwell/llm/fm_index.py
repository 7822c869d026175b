"""A compressed full-text index over words, searched backwards for many texts at once.

The Burrows-Wheeler transform of the indexed texts is held in a wavelet matrix: one bit
array for each bit of a word's number, with counts every 64 bits. Counting a word before a
place takes one step for each level. Suffixes are sorted by their first 64 words only,
which is enough for matches that are shorter than that.
"""

from __future__ import annotations

import numpy as np

#: Matches must be shorter than this.
DEPTH = 64


class WaveletMatrix:
    """Counts of each symbol before any place of a sequence."""

    def __init__(self, symbols: np.ndarray):
        self._levels = max(1, int(symbols.max(initial=0)).bit_length())
        self._words, self._before, self._zeros = [], [], []
        for level in reversed(range(self._levels)):
            bits = (symbols >> level & 1).astype(bool)
            padded = np.zeros(-(-(len(bits) + 1) // 64) * 64, bool)
            padded[:len(bits)] = bits
            words = np.packbits(padded, bitorder="little").view("<u8")
            self._words.append(words)
            counts = np.bitwise_count(words).astype(np.int64)
            self._before.append(np.cumsum(counts) - counts)
            self._zeros.append(len(bits) - int(counts.sum()))
            symbols = np.concatenate([symbols[~bits], symbols[bits]])
        # Where each symbol's run starts in the last order, to turn a place into a count.
        self._sorted = symbols

    def rank(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        start = np.zeros(len(symbol), np.int64)
        for k, level in enumerate(reversed(range(self._levels))):
            one = (symbol >> level & 1).astype(bool)
            ones_start, ones_place = self._ones(k, start), self._ones(k, place)
            start = np.where(one, self._zeros[k] + ones_start, start - ones_start)
            place = np.where(one, self._zeros[k] + ones_place, place - ones_place)
        return place - start

    def _ones(self, k: int, place: np.ndarray) -> np.ndarray:
        word = place >> 6
        below = (np.uint64(1) << (place & 63).astype(np.uint64)) - np.uint64(1)
        return self._before[k][word] + np.bitwise_count(self._words[k][word] & below).astype(np.int64)


class FMIndex:
    """An index of texts, each owned by a document.

    ``words`` holds all texts in a row as numbers from 1; 0 ends each text. ``owners`` has
    the document of each place.
    """

    def __init__(self, words: np.ndarray, owners: np.ndarray, length: int):
        if not 1 < length < DEPTH:
            raise ValueError(f"length must be from 2 to {DEPTH - 1}")
        order, ranks = _sort_suffixes(words)
        self.length = length
        self._wavelet = WaveletMatrix(words[order - 1])
        self._starts = np.searchsorted(words[order], np.arange(words.max(initial=0) + 2))
        # Suffixes with the same first words lie side by side: their bounds, for matches
        # one word shorter than ``length``, and their first document, for whole ones.
        change = _changes(order, ranks, length - 1)
        group = np.cumsum(change) - 1
        edges = np.append(np.flatnonzero(change), len(words))
        self._low, self._high = edges[group], edges[group + 1]
        change = _changes(order, ranks, length)
        self._first = np.minimum.reduceat(owners[order], np.flatnonzero(change))[np.cumsum(change) - 1]

    def first_owners(self, texts: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """For each place, the first document with the ``length`` words that start there.

        ``texts`` is laid out as in the index and starts of texts are in ``starts``; every
        text must be in the index. Places too near a text's end get the largest number.
        All texts are matched together, from their last words to their first: each step adds
        a word in front of the match and drops the one that makes it too long.
        """
        out = np.full(len(texts), np.iinfo(np.int64).max)
        ends = np.append(starts[1:], len(texts)) - 2
        lanes = np.argsort(starts - ends, kind="stable")  # longest first, so the live ones lead
        at, starts = ends[lanes], starts[lanes]
        low, high = np.zeros(len(at), np.int64), np.full(len(at), len(self._low))
        matched = 0
        while True:
            live = int(np.searchsorted(-(at - starts), 0, side="right"))
            if not live:
                return out
            at, starts, low, high = at[:live], starts[:live], low[:live], high[:live]
            if matched == self.length:
                low, high = self._low[low], self._high[low]
                matched -= 1
            word = texts[at]
            ranks = self._wavelet.rank(np.concatenate([word, word]), np.concatenate([low, high]))
            low, high = self._starts[word] + ranks[:live], self._starts[word] + ranks[live:]
            matched += 1
            if matched == self.length:
                out[at] = self._first[low]
            at = at - 1


def _sort_suffixes(words: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Suffixes in the order of their first ``DEPTH`` words, and their ranks by their first
    1, 2, 4, ... words."""
    ranks, width = [words.astype(np.int64)], 1
    while True:
        second = np.zeros(len(words), np.int64)
        second[:max(0, len(words) - width)] = ranks[-1][width:] + 1
        key = ranks[-1] * (int(second.max(initial=0)) + 1) + second
        order = np.argsort(key, kind="stable")
        ordered = key[order]
        rank = np.empty(len(words), np.int64)
        rank[order] = np.cumsum(np.concatenate([[0], ordered[1:] != ordered[:-1]]))
        width *= 2
        if width == DEPTH:
            return order, ranks
        ranks.append(rank)


def _changes(order: np.ndarray, ranks: list[np.ndarray], length: int) -> np.ndarray:
    """Where a suffix differs from the one before it in its first ``length`` words."""
    change = np.zeros(len(order), bool)
    change[:1] = True
    at = order.copy()
    for k in reversed(range(len(ranks))):
        if length >> k & 1:
            rank = np.append(ranks[k], -1)[np.minimum(at, len(order))]
            change[1:] |= rank[1:] != rank[:-1]
            at += 1 << k
    return change
