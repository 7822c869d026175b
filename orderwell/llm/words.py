"""Words, hashes and windows of a text, computed in bulk inside executor tasks.

A word is a run of bytes other than ASCII white space (space, tab to carriage return);
``bytes.split`` cuts exactly there. Hashes are 64 bits wide and the same in every task.
"""

from __future__ import annotations

import numpy as np
from xxhash import xxh64_intdigest

_LEFT = np.uint64(0x9E3779B97F4A7C15)
_RIGHT = np.uint64(0xC2B2AE3D27D4EB4F)


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that their order looks random."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))


def window_hashes(h: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of ``size`` consecutive values of ``h``, in order.

    Runs are put together from runs of half the length, so the cost grows with the
    logarithm of ``size``. A sequence shorter than ``size`` has no window.
    """
    if len(h) < size:
        return np.empty(0, np.uint64)
    total, covered, out = len(h) - size + 1, 0, None
    part, width = h, 1
    while True:
        if size & width:
            piece = part[covered:covered + total]
            out = piece if out is None else _join(out, piece)
            covered += width
        width *= 2
        if width > size:
            return mix(out)
        part = _join(part[:-(width // 2)], part[width // 2:])


def _join(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    joined = left * _LEFT + right * _RIGHT
    return (joined ^ (joined >> np.uint64(29))) * _RIGHT


def shingle_set(text: bytes | None, size: int = 5) -> np.ndarray:
    """Sorted distinct hashes of the ``size``-word shingles of a lower-cased text.

    A text of fewer words is one shingle; a text without words, or None, has none.
    """
    h = word_hashes((text or b"").lower().split())
    return np.unique(window_hashes(h, min(size, max(len(h), 1))))
