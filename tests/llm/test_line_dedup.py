from __future__ import annotations

import re
from collections import Counter

import pytest

from orderwell.llm.line_dedup import MOST_BITS, drop_common_lines, filter_bits


def key(line: str) -> str:
    line = re.sub(r"^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$", "", line)
    return re.sub("[A-Z]+", lambda m: m[0].lower(), line)


def expected(corpus, least: int) -> dict:
    lines = {i: (t or "").split("\n") for i, t, _ in corpus}
    seen = Counter(k for own in lines.values() for k in {key(x) for x in own} if k)
    common = {k for k, n in seen.items() if n >= least}
    kept = {i: [x for x in own if key(x) not in common] for i, own in lines.items()}
    return {i: ("\n".join(kept[i]), len(own), len(own) - len(kept[i])) for i, own in lines.items()}


@pytest.mark.parametrize("least, n_bits", [(10, 1 << 20), (2, 1 << 20), (10, 1 << 9), (10, None)])
def test_equals_counting_every_line(documents, corpus, least, n_bits):
    """Also with filters so small that they suspect nearly every line."""
    got = drop_common_lines(documents, min_docs=least, n_bits=n_bits).collect()
    assert {r.doc_id: (r.kept, r.n_lines, r.n_dropped) for r in got} == expected(corpus, least)


def test_first_occurrence_can_stay(spark):
    """Made-up lines; the first document has the common one twice."""
    docs = spark.createDataFrame([(3, "x\nMenu"), (1, "a\nmenu\nMENU"), (2, " menu\nb")], "doc_id long, text string")
    got = drop_common_lines(docs, min_docs=2, n_bits=1 << 20, keep_first=True).collect()
    assert {r.doc_id: (r.kept, r.n_dropped) for r in got} == {1: ("a\nmenu", 1), 2: ("b", 1), 3: ("x", 1)}


def test_filters_grow_with_the_lines(spark):
    docs = lambda n: spark.range(n).selectExpr("repeat('x\\n', 999) AS text")
    few, more, most = (filter_bits(docs(n)) for n in (1, 1000, 200_000))
    assert few < more < most == MOST_BITS and more >= 8_000_000


def test_no_documents(no_documents):
    assert drop_common_lines(no_documents).count() == 0


def test_threshold_must_be_two_or_more(documents):
    with pytest.raises(ValueError):
        drop_common_lines(documents, min_docs=1)
