from __future__ import annotations

import re

import pyarrow as pa
import pytest

from orderwell.llm import decontaminate
from orderwell.llm.decontaminate import count_words, find_benchmark_passages


def words(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def expected(corpus, items, size: int) -> dict:
    out = {}
    for i, text, _ in corpus:
        own, hit, found = words(text), set(), set()
        for item, content in items:
            need = words(content)
            for k in range(max(1, len(need) - size + 1) if need else 0):
                window = need[k:k + size]
                for p in range(len(own) - len(window) + 1):
                    if own[p:p + len(window)] == window:
                        hit |= set(range(p, p + len(window)))
                        found.add(str(item) if item is not None else "null")
        out[i] = (len(own), len(hit), sorted(found))
    return out


@pytest.fixture(scope="module")
def items(corpus):
    """Made-up items: passages of documents, short ones, and odd ones."""
    long = [t for _, t, _ in corpus if t and len(t.split()) > 60]
    return [(k, " ".join(long[k].split()[5:5 + 8 * k])) for k in range(1, 6)] + [
        (10, "same word same WORD"), (9, "C, D"), (None, "漢字"), (11, None), (12, "..."), (3, "a b c"), (3, "a b c")]


@pytest.mark.parametrize("bits", [1 << 27, 64])
def test_equals_comparing_every_window(spark, documents, corpus, items, monkeypatch, bits):
    """Also with a filter that is full and lets every shingle pass."""
    monkeypatch.setattr(decontaminate, "FILTER_BITS", bits)
    table = spark.createDataFrame(items, "item_id long, text string")
    got = find_benchmark_passages(documents, table).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in got} == expected(corpus, items, 13)


def test_clashing_columns_and_empty_tables(spark, documents, no_documents):
    table = spark.createDataFrame([], "item_id long, text string")
    got = find_benchmark_passages(documents.selectExpr("*", "'x' AS items", "1 AS n_hit"), table)
    assert sorted(got.columns) == ["doc_id", "items", "n_hit", "n_words", "source", "text"]
    assert {r.n_hit for r in got.collect()} == {0}
    assert find_benchmark_passages(no_documents, table).count() == 0


def test_words_counted_over_whole_batches(corpus):
    texts = pa.array([t.encode() if t is not None else None for _, t, _ in corpus] + [b"a", b"", b"b c"], pa.binary())
    want = [len(words(t.decode() if t else t)) for t in texts.to_pylist()]
    assert count_words(texts).to_pylist() == want
    assert count_words(texts.slice(7, 50)).to_pylist() == want[7:57]
    assert count_words(texts[:0]).to_pylist() == []
