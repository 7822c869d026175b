from __future__ import annotations

import random
import re
from math import ceil

import pytest

from orderwell.llm.license_scan import Template, find_templates
from tests.llm.conftest import prose

#: Made-up notices.
TEMPLATES = [Template("free", "Under the Free License", phrase=True), Template("by", "by-nc", phrase=True),
             Template("long", "this work may be copied by anyone who names the author and the work", 0.75),
             Template("none", "-- !"), Template("all", "free of charge for all", 1.0)]


def words_of(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def plain_matches(text: str | None) -> set[tuple]:
    """Every place of every phrase, and every block that has enough of a template's words."""
    words, out = words_of(text), set()
    for t in TEMPLATES:
        own = words_of(t.text)
        if t.phrase:
            out |= {(t.label, k, k + len(own), 1.0) for k in range(len(words)) if words[k:k + len(own)] == own}
        for start in range(0, len(words), len(own)) if own and not t.phrase else ():
            block = words[start:start + 2 * len(own)]
            common = len(set(block) & set(own))
            if common >= ceil(t.containment * len(set(own))):
                out.add((t.label, start, start + len(block), common / len(set(own))))
    return out


@pytest.fixture(scope="module")
def notices() -> list[tuple]:
    rng = random.Random(9)
    common = " ".join(t.text for t in TEMPLATES).split()
    texts = [None, "", "?!", "UNDER the free-license", "under the free", "by nc by nc by nc", "é under THE free license ü"]
    texts += [" ".join(rng.choices(common, k=rng.randint(1, 80))) for _ in range(100)]
    for t in TEMPLATES:
        for _ in range(10):
            words = t.text.split()
            if rng.random() < 0.5:
                words[rng.randrange(len(words))] = "other"
            texts.append(prose(rng, rng.randint(0, 50)) + " " + " ".join(words) + " " + prose(rng, rng.randint(0, 50)))
    texts += [prose(rng, 30) for _ in range(50)] + ["under the free license " * 3000]
    return list(enumerate(texts))


def test_equals_comparing_every_block(spark, notices):
    docs = spark.createDataFrame([(k, t, "old") for k, t in notices], "doc_id long, text string, matches string")
    got = {r.doc_id: r for r in find_templates(docs.repartition(4), TEMPLATES).collect()}
    assert len(got) == len(notices)
    for k, text in notices:
        assert got[k].n_words == len(words_of(text))
        matches = [(m.label, m.start, m.end, m.containment) for m in got[k].matches]
        assert len(matches) == len(set(matches))
        assert set(matches) == plain_matches(text), text[:200]
    assert sum(bool(r.matches) for r in got.values()) > 40


def test_no_documents_or_templates(spark, notices):
    docs = spark.createDataFrame(notices, "doc_id long, text string")
    assert find_templates(docs.filter("false"), TEMPLATES).count() == 0
    assert not any(r.matches for r in find_templates(docs, []).collect())
