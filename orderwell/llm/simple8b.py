"""Simple-8b: pack a varying count of small integers into each 64-bit word.

The top 4 bits of a word select how many values its other 60 bits hold, all of one width.
Values are coded in blocks that start at a word of their own, so that blocks can be found
and decoded apart. A value over 60 bits is an escape: its word holds a place in a list of
such values. Encoder and decoder work on whole arrays, all blocks side by side.
"""

from __future__ import annotations

import numpy as np

#: (values in a word, bits of each) by selector. Selector 0 is the escape.
SELECTORS = ((1, 0), (120, 0), (60, 1), (30, 2), (20, 3), (15, 4), (12, 5), (10, 6),
             (8, 7), (7, 8), (6, 10), (5, 12), (4, 15), (3, 20), (2, 30), (1, 60))
BLOCK = 512
_COUNTS = np.array([n for n, _ in SELECTORS])
_SHIFT = np.uint64(60)


def encode(values: np.ndarray, block: int = BLOCK) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words, the place of each block's first word, and the escaped values."""
    values = np.asarray(values, np.uint64)
    if not len(values):
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.uint64)
    n_blocks, most = -(-len(values) // block), int(_COUNTS.max())
    padded = np.zeros((n_blocks, block + most), np.uint64)
    padded[:, :block].flat[:len(values)] = values
    select = _widest_fit(_bit_lengths(padded), block)

    # Walk all blocks at once, from the first value of a word to that of the next.
    at, lanes, steps = np.zeros(n_blocks, np.int64), np.arange(n_blocks), []
    ends = np.full(n_blocks, block)
    ends[-1] = len(values) - block * (n_blocks - 1)
    while len(lanes):
        steps.append(lanes * (block + most) + at[lanes])
        at[lanes] += _COUNTS[select[lanes, at[lanes]]]
        lanes = lanes[at[lanes] < ends[lanes]]
    starts = np.sort(np.concatenate(steps))
    chosen = select[starts // (block + most), starts % (block + most)]

    flat, words = padded.ravel(), chosen.astype(np.uint64) << _SHIFT
    for selector, (n, bits) in enumerate(SELECTORS):
        own = np.flatnonzero(chosen == selector)
        for k in range(n if bits else 0):
            words[own] |= flat[starts[own] + k] << np.uint64(k * bits)
    escaped = np.flatnonzero(chosen == 0)
    words[escaped] |= np.arange(len(escaped), dtype=np.uint64)
    return words, np.searchsorted(starts, np.arange(n_blocks) * (block + most)), flat[starts[escaped]]


def decode(words: np.ndarray, offsets: np.ndarray, escapes: np.ndarray, count: int,
           block: int = BLOCK) -> np.ndarray:
    """The ``count`` values that ``encode`` was given."""
    selectors = (words >> _SHIFT).astype(np.int64)
    counts = _COUNTS[selectors]
    before = np.cumsum(counts) - counts
    in_block = np.repeat(np.arange(len(offsets)), np.diff(np.append(offsets, len(words))))
    starts = before - before[offsets][in_block] + in_block * block if len(words) else before
    ends = np.minimum((in_block + 1) * block, count)
    out = np.zeros(count, np.uint64)
    for selector, (n, bits) in enumerate(SELECTORS):
        own = np.flatnonzero(selectors == selector)
        for k in range(n if bits else 0):
            there = own[starts[own] + k < ends[own]]
            out[starts[there] + k] = (words[there] >> np.uint64(k * bits)) & np.uint64((1 << bits) - 1)
    escaped = np.flatnonzero(selectors == 0)
    out[starts[escaped]] = escapes[(words[escaped] & np.uint64((1 << 60) - 1)).astype(np.int64)]
    return out


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    # A float's exponent is the bit length; rounding can only make it one too long above
    # 53 bits, where either answer is one value to a word.
    return np.frexp(values.astype(np.float64))[1].astype(np.uint8)


def _widest_fit(bits: np.ndarray, block: int) -> np.ndarray:
    """For each value, the selector that packs most values from there on."""
    width, most = bits.shape[1], {1: bits}
    while 2 * max(most) <= _COUNTS.max():
        n = max(most)
        longer = most[n].copy()
        np.maximum(most[n][:, :width - n], most[n][:, n:], out=longer[:, :width - n])
        most[2 * n] = longer
    select = np.zeros((len(bits), block), np.int8)
    for selector in range(len(SELECTORS) - 1, 0, -1):
        n, limit = SELECTORS[selector]
        half = 1 << (n.bit_length() - 1)
        highest = np.maximum(most[half][:, :block], most[half][:, n - half:n - half + block])
        select[highest <= limit] = selector
    return select
