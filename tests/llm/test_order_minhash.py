from __future__ import annotations

import random
from collections import Counter

import numpy as np

from orderwell.llm.order_minhash import _MULTIPLIERS, FUNCTIONS, KMER, TAKEN, fingerprint, fingerprint_likeness, likeness, numbered_kmers, signature


def test_repeated_kmers_are_numbered():
    assert len(np.unique(numbered_kmers("ab" * 50))) == 93
    assert len(numbered_kmers("short")) == 1 and len(numbered_kmers(None)) == 0


def plain_kmers(text: str) -> list[tuple[str, int]]:
    seen, out = Counter(), []
    for k in range(max(1, len(text) - KMER + 1) if text else 0):
        out.append((text[k:k + KMER], seen[text[k:k + KMER]]))
        seen[out[-1][0]] += 1
    return out


def test_equals_taking_the_least_kmers_in_text_order():
    """Two texts agree in a value if and only if a plain version takes the same k-mers."""
    rng = random.Random(6)
    base = "".join(rng.choices("abcé ", k=9000))
    texts = [base, base[:5000] + "!" + base[5000:], base[4000:] + base[:4000], base[::-1], "ab" * 700, "ab" * 900,
             "short", "shorter text", "", "x" * KMER]
    taken, names = [], {}
    for text in texts:
        kmers, hashes = plain_kmers(text), numbered_kmers(text)
        assert len(kmers) == len(hashes) and all(names.setdefault(h, k) == k for h, k in zip(hashes.tolist(), kmers))
        own = []
        for multiplier in _MULTIPLIERS[:FUNCTIONS].tolist():
            values = [(h >> 32) * multiplier % 2 ** 32 for h in hashes.tolist()]
            least = sorted(range(len(values)), key=lambda k: (values[k], k))[:TAKEN]
            own.append([values[k] for k in sorted(least)])
        taken.append(own)
    signatures = [signature(t) for t in texts]
    for a, left in enumerate(taken):
        for b, right in enumerate(taken):
            assert (signatures[a] == signatures[b]).tolist() == [x == y for x, y in zip(left, right)], (a, b)


def test_likeness_falls_with_edits_and_with_changed_order():
    rng = random.Random(2)
    text = "".join(rng.choices("abcdefgh ", k=6000))
    edited = [text[:k] + "#" + text[k + 1:] for k in (50,)] + [text[:4000] + text[:2000], text[:1000] + text[1000:][::-1]]
    near = [likeness(signature(text), signature(x)) for x in (text, *edited)]
    assert near[0] == 1.0 and near == sorted(near, reverse=True) and near[1] > 0.9 and near[-1] < 0.5
    moved = likeness(signature(text), signature(text[3000:] + text[:3000]))
    assert 0.4 < moved < 0.95  # the same k-mers, half of the pairs in another order


def test_columns(spark, documents):
    rows = documents.select("text", fingerprint("text").alias("own")).withColumn("near", fingerprint_likeness("own", "own"))
    by_text = {}
    for r in rows.collect():
        assert r.near == 1.0 and by_text.setdefault(r.text or "", bytes(r.own)) == bytes(r.own)
    assert len(set(by_text.values())) > 0.9 * len(by_text)  # a near copy may have the same
