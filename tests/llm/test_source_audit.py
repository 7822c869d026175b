from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from orderwell.llm import source_audit
from orderwell.llm.source_audit import audit_sources, joint_tables


def plain_audit(rows: list[tuple], least_docs: int, top: int) -> set[tuple]:
    """The same figures from whole numbers in plain loops."""
    groups, langs, docs = defaultdict(Counter), defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        terms = Counter(re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower))
        groups[lang or "", source or ""] += terms
        langs[lang or ""] += terms
        docs[lang or ""] += Counter(terms.keys())
    out = set()
    for (lang, source), counts in groups.items():
        kept = [t for t, n in docs[lang].items() if n >= least_docs]

        def weights(counts: Counter) -> dict:
            total = sum(counts[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (counts[t] + 1) // total for t in kept}

        p, whole = weights(counts), weights(langs[lang])
        pairs = []
        for (other_lang, other), theirs in groups.items():
            if other_lang == lang and other != source:
                q = weights(theirs)
                pairs.append((-sum((p[t] - q[t]) ** 2 // q[t] for t in kept), other.encode()))
        terms = [(-((p[t] - whole[t]) ** 2 // whole[t]), t.encode()) for t in kept if counts[t] and p[t] > whole[t]]
        for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
            out |= {(lang, source, part, item.decode(), -value, k) for k, (value, item) in enumerate(found, 1)}
    return out


@pytest.mark.parametrize("few, columns", [(128, 2048), (2, 5)])
def test_equals_plain_loops(spark, corpus, monkeypatch, few, columns):
    """Also with small blocks, and with counts that are handed on early."""
    monkeypatch.setattr(source_audit, "FEW_TERMS", few)
    monkeypatch.setattr(source_audit, "MOST_COLUMNS", columns)
    monkeypatch.setattr(source_audit, "HELD_TERMS", 300)
    rows = [(["en", None, "de"][k % 3], source, text) for k, (_, text, source) in enumerate(corpus)]
    rows += [("xx", "a", "1 2 3"), ("xx", "b", None), ("yy", "alone", "one one one")]
    docs = spark.createDataFrame([(*r, "extra") for r in rows], "lang string, source string, text string, term string")
    got = [tuple(r) for r in audit_sources(docs.repartition(5), least_docs=3, top_terms=20).collect()]
    assert len(got) == len(set(got))
    assert set(got) == plain_audit(rows, 3, 20)
    assert audit_sources(docs.filter("false")).count() == 0


def test_joint_tables_count_every_pair():
    levels = np.random.default_rng(1).integers(0, 9, (500, 7))
    got = Counter()
    for cells in joint_tables(levels):
        for a, i, b, j, n in zip(*(c.tolist() for c in cells)):
            got[a, i, b, j] += n
    assert got == Counter((a, i, b, j) for row in levels.tolist() for a, i in enumerate(row) for b, j in enumerate(row))
