from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.conftest import data_root

needs_tokenizer = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


def test_documents_stay_if_none_names_its_language(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, "12 ?!", None), (3, None, None), (4, "漢字", None)],
                                 "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {1, 4}


def test_documents_like_no_known_language_go(spark):
    docs = spark.createDataFrame([(1, "some words of the text", "en"), (2, "other words", None), (3, "άλλη γλώσσα", None),
                                  (4, "12 ?!", "en")], "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()} == {1, 2}


def test_one_near_copy_stays_whatever_the_ids(spark):
    """Made-up texts: two without an id, a row that occurs twice, and an id that two texts have."""
    a, b, c, d, e = (" ".join(f"{name}{k}" for k in range(40)) for name in "abcde")
    rows = [(None, a), (None, b), (7, c), (7, c), (8, d), (8, e), (None, d), (9, d + " more"), (5, None), (5, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.keep_one_of_near_copies(spark, docs, "")
    assert kept.columns == docs.columns
    want = [(None, a), (None, b), (7, c), (8, d), (8, e), (5, None), (5, None)]
    assert sorted(map(str, map(tuple, kept.collect()))) == sorted(map(str, want))


@needs_tokenizer
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_all_stages(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    sizes, given = [docs.count()], docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, data_dir).cache()
        assert kept.columns == given.columns, name
        assert kept.join(given, "doc_id", "left_anti").count() == 0
        sizes.append(kept.count())
        docs = kept
    assert 0 < sizes[3] < sizes[2] < sizes[1] <= sizes[0]
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir)
    assert tokens.count() == sizes[4]
    last = tokens.orderBy(F.desc("start")).first()
    assert last.start + last.n_tokens == tokens.agg(F.sum("n_tokens")).first()[0]


@needs_tokenizer
def test_run(spark):
    result = corpus_pipeline.run(spark, os.path.join(data_root(), "sf0.001"))
    assert result.columns == ["doc_id", "start", "n_tokens", "ids_crc32"] and result.count() > 0


def test_documents_keep_columns_that_operators_add_too(spark):
    clashing = ["score", "lang_pred", "_row", "items", "n_words", "n_hit", "size", "target", "copies", "text_key"]
    texts = [" ".join(f"w{k}x{j}" for j in range(30)) for k in range(8)]
    docs = spark.createDataFrame([(k, text, "en", "a") for k, text in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string")
    docs = docs.withColumns({name: F.concat(F.lit(name), "doc_id") for name in clashing})
    for name, stage in corpus_pipeline.STAGES[:-1]:
        for given in (docs, docs.filter("false")):
            kept = stage(spark, given, os.path.join(data_root(), "sf0.001"))
            assert kept.columns == docs.columns, name
            rows = kept.collect()
            assert all(r[c] == f"{c}{r.doc_id}" for r in rows for c in clashing), name
            assert bool(rows) == (given is docs), name
