from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter

import pyarrow as pa
import pytest

from orderwell.llm import language
from orderwell.llm.language import UNDETERMINED, count_ngrams, identify_languages, learn_profiles, ngrams

#: Made-up word lists that stand for languages.
WORDS = {"en": ["the", "of", "then", "hand", "other"], "de": ["der", "und", "nicht", "über", "schön"],
         "fr": ["les", "été", "pour", "que", "mais"]}


def test_held_out_accuracy_and_odd_texts(spark):
    rng = random.Random(1)
    rows = [(k, lang, " ".join(rng.choices(WORDS[lang], k=rng.randint(3, 60)))) for k in range(300) for lang in WORDS]
    rows += [(-1, None, "1234 ?!"), (-2, "en", None), (-3, None, ""), (-4, None, "the OF then " * 5000)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    profiles = learn_profiles(docs.filter("doc_id % 4 != 2"))
    assert sorted(profiles) == sorted(WORDS)
    got = identify_languages(docs.selectExpr("*", "'x' AS score"), profiles).collect()
    tested = [r for r in got if r.doc_id % 4 == 2 and r.doc_id >= 0]
    assert sum(r.lang == r.lang_pred for r in tested) >= 0.98 * len(tested)
    assert all(0 <= r.score <= 1 for r in got)
    odd = {r.doc_id: r.lang_pred for r in got if r.doc_id < 0}
    assert odd == {-1: UNDETERMINED, -2: UNDETERMINED, -3: UNDETERMINED, -4: "en"}


def ranked(texts: list[str], size: int) -> list[str]:
    """The most frequent n-grams of letters, in plain Python."""
    counts = Counter()
    for text in texts:
        marked = " " + " ".join(re.findall(r"[^\W\d_]+", text.lower())) + " "
        counts.update(marked[k:k + n] for n in (1, 2, 3) for k in range(len(marked) - n + 1) if marked[k:k + n] != " ")
    number = lambda gram: sum(ord(c) << 21 * k for k, c in enumerate(reversed(gram)))
    return sorted(counts, key=lambda gram: (-counts[gram], number(gram)))[:size]


def test_equals_adding_up_how_far_each_ngram_is_out_of_place(spark):
    rng, size = random.Random(3), 25
    rows = [(k, lang, " ".join(rng.choices(WORDS[lang] + WORDS["en"], k=rng.randint(1, 30))) + "!7")
            for k in range(20) for lang in WORDS]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    profiles = {name: ranked([t for _, lang, t in rows if lang == name], size) for name in WORDS}
    expected = {}
    for _, _, text in rows:
        own = ranked([text], size)
        away = {name: sum(abs(known.index(g) - k) if g in known else size for k, g in enumerate(own))
                for name, known in profiles.items()}
        best = min(sorted(away), key=away.get)
        expected[text] = best, round(1 - away[best] / (size * len(own)), 9)
    got = identify_languages(docs, learn_profiles(docs, size=size), size=size).collect()
    assert {r.text: (r.lang_pred, round(r.score, 9)) for r in got} == expected


def test_nothing_learned(spark, documents, no_documents):
    assert learn_profiles(no_documents, lang="source") == {}
    assert {r.lang_pred for r in identify_languages(documents, {}).collect()} == {UNDETERMINED}


def made_up_batch(rows: int) -> pa.RecordBatch:
    rng = random.Random(rows)
    texts = ["".join(rng.choices("abcdefghijklmnop ", k=600)) for _ in range(rows)]
    return pa.record_batch([pa.array([("en", "de")[k % 2] for k in range(rows)]), pa.array(texts)], ["lang", "text"])


@pytest.mark.parametrize("held", [1000, 20_000])
def test_counts_are_whole_however_often_they_are_added_up(monkeypatch, held):
    monkeypatch.setattr(language, "HELD", held)
    batches, got, expected = [made_up_batch(60), made_up_batch(61)], Counter(), Counter()
    for part in count_ngrams(iter(batches)):
        for name, gram, n in zip(*(c.to_pylist() for c in part.columns)):
            got[name, gram] += n
    for batch in batches:
        for name, text in zip(*(c.to_pylist() for c in batch.columns)):
            for gram, n in zip(*ngrams(text)):
                expected[name, int(gram)] += int(n)
    assert got == expected


def test_memory_of_counting_does_not_grow_with_a_batch(monkeypatch):
    monkeypatch.setattr(language, "HELD", 50_000)
    peaks = []
    for rows in (500, 4000):
        batch = made_up_batch(rows)
        tracemalloc.start()
        for _ in count_ngrams(iter([batch])):
            pass
        peaks.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
    assert peaks[1] < 1.5 * peaks[0], peaks
