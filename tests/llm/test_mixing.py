from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from orderwell.llm.mixing import fill_to_targets, mix_sources, repeat_by_copies
from orderwell.llm.queries import word_count

WEIGHTS = [("a", 3.0), ("b", 1.0), ("é", 2.0), (None, 3.0)]


def water_fill(sizes: dict, weights: dict, budget: float, most: float) -> dict:
    """By bisection of the level, unlike the operator's rounds."""
    low, high = 0.0, 1e12
    for _ in range(200):
        level = (low + high) / 2
        total = sum(min(most * sizes[s], level * weights[s]) for s in sizes)
        low, high = (level, high) if total < budget else (low, level)
    return {s: min(most * sizes[s], low * weights[s]) for s in sizes}


@pytest.mark.parametrize("share", [0.2, 1.0, 1.5, 1.99])
def test_targets(spark, share):
    sizes = {"a": 10, "b": 5000, "é": 300, None: 0}
    table = spark.createDataFrame([(s, sizes[s], w) for s, w in WEIGHTS], "source string, source_size long, weight double")
    budget = share * sum(sizes.values())
    got = {r.source: r.target for r in fill_to_targets(table, budget).collect()}
    assert got == pytest.approx(water_fill(sizes, dict(WEIGHTS), budget, 2.0), rel=1e-9)


def test_mix_is_near_its_targets_and_repeatable(spark, documents):
    weights = spark.createDataFrame(WEIGHTS, "source string, weight double")
    docs = documents.select("doc_id", "source", word_count("text").alias("size"), F.lit("x").alias("target"))
    mix = lambda table: sorted(mix_sources(table, weights, 1.5).select(
        "doc_id", "source", "size", "source_size", "target", "copies").collect(), key=lambda r: r.doc_id)
    rows = mix(docs)
    assert len(rows) == documents.count() and rows == mix(docs.repartition(3))
    taken, target, largest = defaultdict(int), {}, max(r.size for r in rows)
    for r in rows:
        assert 0 <= r.copies <= 2
        taken[r.source] += r.copies * r.size
        target[r.source] = r.target
    assert all(abs(taken[s] - target[s]) <= largest / 2 + 1 for s in target)


def test_repeats_unweighted_sources_and_no_documents(spark, documents, no_documents):
    weights = spark.createDataFrame([("a", 1.0)], "source string, weight double")
    sized = lambda table: table.withColumn("size", word_count("text"))
    mixed = mix_sources(sized(documents), weights, 0.1)
    assert {r.source for r in repeat_by_copies(mixed).collect()} == {"a"}
    assert repeat_by_copies(mixed).count() == mixed.agg(F.sum("copies")).first()[0]
    assert mix_sources(sized(no_documents), weights).count() == 0
