"""Documents for the corpus operators. All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

SYLLABLES = ["ka", "lo", "mi", "ter", "un", "sha", "ve", "ror", "qui", "an", "es", "bly"]


def prose(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="session")
def corpus() -> list[tuple]:
    """(doc_id, text, source): prose with copies, near copies, shared passages and odd texts."""
    rng = random.Random(5)
    texts = [prose(rng, rng.randint(1, 400)) for _ in range(150)]
    passage, notice = prose(rng, 90), "  All Rights Reserved\t"
    for k in range(40):
        words = texts[k].split(" ")
        edits = rng.randint(0, 6)
        for _ in range(edits):
            words[rng.randrange(len(words))] = prose(rng, 1)
        texts.append(" ".join(words))
    texts += [texts[3]] * 20
    texts += [prose(rng, 60) + " " + passage[rng.randint(0, 150):] + "\n" + prose(rng, 50) for _ in range(15)]
    texts += [prose(rng, 12) + "\n" + notice.upper() + "\n" + prose(rng, 9) for _ in range(12)]
    texts += ["same word " * 120, "same word " * 60, "a b c d", "A B  C\nD", "", None, " \t\n", "???", "é ü 漢字 ñ", "x" * 5000]
    texts += [texts[160] + " " + texts[161], prose(rng, 3000)]
    rng.shuffle(texts)
    return [(3 * k + 1, t, [None, "b", "a", "é", "b"][k % 5]) for k, t in enumerate(texts)]


@pytest.fixture(scope="session")
def documents(spark, corpus):
    return spark.createDataFrame(corpus, "doc_id long, text string, source string").repartition(5)


@pytest.fixture(scope="session")
def no_documents(documents):
    return documents.filter("false")
