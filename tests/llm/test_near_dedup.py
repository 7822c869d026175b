from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from orderwell.llm import near_dedup
from orderwell.operators.components import connected_components
from orderwell.llm.groups import bounds, runs
from orderwell.llm.near_dedup import near_duplicates
from orderwell.operators.materialize import materialize


def shingles(text: str | None) -> set:
    words = (text or "").encode().lower().split()
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def smallest_reachable(nodes, links) -> dict:
    label = {n: n for n in nodes}
    while True:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
        if all(label[a] == label[b] for a, b in links):
            return label


@pytest.mark.parametrize("block", [1000, 8])
def test_equals_comparing_all_pairs(documents, corpus, monkeypatch, block):
    """Also with long lists dealt out to many blocks."""
    monkeypatch.setattr(near_dedup, "BLOCK", block)
    sets = {i: shingles(t) for i, t, _ in corpus}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a]
             and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    expected = smallest_reachable(sets, links)
    assert len(set(expected.values())) < len(expected) - 40
    got = near_duplicates(documents.withColumnRenamed("source", "digest")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(sets[i]), expected[i]) for i in sets}


def phrase_pages(n: int) -> list[tuple[int, str]]:
    """Made-up pages that are different but for one notice; each tenth has a near copy."""
    rng, notice = random.Random(n), " ".join(f"notice{k}" for k in range(25))
    pages = [(k, " ".join([notice, *(f"w{rng.randrange(10 ** 9)}" for _ in range(70))])) for k in range(n)]
    return pages + [(n + k, text + " edited") for k, text in pages[::10]]


def test_a_phrase_in_every_document_costs_no_more_than_the_documents(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK", 20)
    listed = []

    def members(*args):
        found = list_members(*args)
        listed.append(found.count())
        return found

    list_members = near_dedup.list_members
    monkeypatch.setattr(near_dedup, "list_members", members)
    for n in (200, 800):
        docs = spark.createDataFrame(phrase_pages(n), "doc_id long, text string")
        got = {r.doc_id: r.component_id for r in near_duplicates(docs).collect()}
        assert got == {k: k % n for k in got} and len(got) == n + n // 10
    assert listed[1] < 5 * listed[0], listed


def test_rare_values_are_found_without_a_joined_row_for_each(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK", 20)
    plans = {}

    def noted(df, label):
        plans[label] = df._jdf.queryExecution().optimizedPlan().toString()
        return materialize(df, label)

    monkeypatch.setattr(near_dedup, "materialize", noted)
    docs = spark.createDataFrame(phrase_pages(100), "doc_id long, text string")
    assert {r.doc_id % 100 == r.component_id for r in near_duplicates(docs).collect()} == {True}
    assert "near-rarest" in plans and "Join Inner, (value" not in plans["near-rarest"]


def test_rarest_values_are_the_last_to_be_frequent():
    frequent = pa.table({"value": [7, 3, 5], "n": [40, 30, 90]})
    sketches = pa.record_batch([pa.array([1, 2]), pa.array([np.array(s, "<i8").tobytes() for s in ([3, 4, 5, 7, 9], [5, 7])])],
                               ["doc_id", "sketch"])
    picked, = near_dedup._rarest(frequent, 3)(iter([sketches]))
    assert picked.to_pydict() == {"doc_id": [1, 2], "met": [30, 130], "rarest": [[4, 9, 3], [7, 5]]}


def test_no_documents(no_documents):
    assert near_duplicates(no_documents).count() == 0


def test_components_of_paths_stars_and_loops(spark):
    rng = random.Random(4)
    links = [(k, k + 1) for k in range(100, 160)] + [(500, k) for k in range(501, 540)] + [(9, 9), (7, 3), (3, 7)]
    links += [(rng.randint(1000, 1200), rng.randint(1000, 1200)) for _ in range(120)]
    expected = smallest_reachable({n for link in links for n in link}, links)
    linked = {n for a, b in links if a != b for n in (a, b)}
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {n: expected[n] for n in linked}


@pytest.mark.parametrize("least", [1, 4])
def test_runs_keep_groups_whole(least):
    keys = [1] * 3 + [2] + [3] * 6 + [4] * 2
    batches = [pa.record_batch([pa.array(keys[k:k + 2])], ["key"]) for k in range(0, len(keys), 2)]
    tables = list(runs(iter(batches), "key", least))
    assert [k for t in tables for k in t["key"].to_pylist()] == keys
    assert sum(len(set(t["key"].to_pylist())) for t in tables) == 4
    assert bounds(pa.Table.from_batches(batches), "key").tolist() == [0, 3, 4, 10, 12]
