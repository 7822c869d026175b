from __future__ import annotations

import random

import numpy as np
import pytest

from orderwell.llm.fm_index import FMIndex, WaveletMatrix
from orderwell.llm.substring_dedup import first_segments, remove_repeats, shared_segments
from tests.llm.conftest import prose


def expected(corpus, window: int) -> dict:
    words = {i: (t or "").encode().split() for i, t, _ in corpus}
    first: dict = {}
    for i in sorted(words):
        for k in range(len(words[i]) - window + 1):
            first.setdefault(tuple(words[i][k:k + window]), i)
    out = {}
    for i, own in words.items():
        gone = {p for k in range(len(own) - window + 1) if first[tuple(own[k:k + window])] < i for p in range(k, k + window)}
        out[i] = (b" ".join(w for p, w in enumerate(own) if p not in gone).decode(), len(own), len(gone))
    return out


@pytest.mark.parametrize("window", [50, 15, 5])
def test_equals_comparing_every_window(documents, corpus, window):
    want = expected(corpus, window)
    assert sum(n > 0 for _, _, n in want.values()) > 30
    got = remove_repeats(documents.withColumnRenamed("source", "start"), window).collect()
    assert {r.doc_id: (r.kept, r.n_words, r.n_removed) for r in got} == want


@pytest.mark.parametrize("window", [50, 15])
def test_a_phrase_in_every_document_is_dealt_out(spark, window):
    """Made-up texts that share a phrase, each among its own words or those of a neighbour."""
    rng = random.Random(2)
    phrase, own = prose(rng, 30), [prose(rng, 40) for _ in range(200)]
    corpus = [(k, f"{own[k]} {phrase} {own[k - k % 3]}", None) for k in range(200)]
    corpus += [(200 + k, f"{own[k]} {phrase} {own[0]}", None) for k in range(50)]
    docs = spark.createDataFrame(corpus, "doc_id long, text string, source string").repartition(5)
    segments = first_segments(shared_segments(docs.selectExpr("doc_id", "cast(text AS binary)"), window, crowd=20))
    assert segments.groupBy("anchor").count().agg({"count": "max"}).first()[0] > 60
    assert segments.groupBy("key").count().agg({"count": "max"}).first()[0] <= 40
    got = remove_repeats(docs, window, crowd=20).collect()
    want = expected(corpus, window)
    assert sum(n > 0 for _, _, n in want.values()) > 50
    assert {r.doc_id: (r.kept, r.n_words, r.n_removed) for r in got} == want


@pytest.mark.parametrize("crowd", [1, 3])
def test_crowded_anchors_change_no_result(documents, corpus, crowd):
    got = remove_repeats(documents, 15, crowd=crowd).collect()
    assert {r.doc_id: (r.kept, r.n_words, r.n_removed) for r in got} == expected(corpus, 15)


def test_no_documents(no_documents):
    assert remove_repeats(no_documents).count() == 0


def test_wavelet_ranks():
    symbols = np.random.default_rng(0).integers(0, 37, 1000)
    symbol, place = np.repeat(np.arange(37), 1001), np.tile(np.arange(1001), 37)
    counts = np.concatenate([np.concatenate([[0], np.cumsum(symbols == s)]) for s in range(37)])
    assert (WaveletMatrix(symbols).rank(symbol, place) == counts).all()


def test_index_finds_the_first_owner():
    texts = [[1, 2, 3, 4], [2, 3, 4, 1, 2, 3], [5], [3, 4, 1]]
    flat, starts = np.array([w for t in texts for w in (*t, 0)]), np.array([0, 5, 12, 14])
    owners = np.repeat([7, 4, 1, 9], [5, 7, 2, 4])
    most = np.iinfo(np.int64).max
    assert FMIndex(flat, owners, 3).first_owners(flat, starts).tolist() == [
        4, 4, most, most, most, 4, 4, 4, 4, most, most, most, most, most, 4, most, most, most]
