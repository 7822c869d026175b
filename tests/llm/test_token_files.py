from __future__ import annotations

import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from orderwell.llm import simple8b, token_files

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
needs_tokenizer = pytest.mark.skipif(not os.path.exists(PATH), reason="TOKENIZER_DIR has no byte_bpe_50k.json")


@settings(max_examples=60, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 3), st.integers(0, 60_000), st.integers(0, 2**64 - 1)), max_size=700),
       st.sampled_from([1, 7, 64, 512]))
def test_simple8b_round_trip(values, block):
    values = np.array(values, np.uint64)
    words, offsets, escapes = simple8b.encode(values, block)
    assert (simple8b.decode(words, offsets, escapes, len(values), block) == values).all()


@needs_tokenizer
@settings(max_examples=150, deadline=None)
@given(st.lists(st.sampled_from(["a", "Word", "don't", "é", "漢字", " ", "  ", "\n", "\t", " ", "　", "\x1c", "12",
                                 ".", "§", "'s", "?!", "Été", "ǀ", "\0", "ª", "\xad", "<|endoftext|>"]), max_size=25).map("".join))
def test_pieces_encode_like_the_whole_text(text):
    with open(PATH, encoding="utf-8") as file:
        spec = file.read()
    encoder = token_files._encoder(spec)
    whole = encoder._tokenizer.encode(text, add_special_tokens=False).ids
    assert next(encoder.encode([text])).tolist() == whole


@needs_tokenizer
def test_files_give_back_all_tokens_in_order(spark, documents, corpus, tmp_path, monkeypatch):
    path = str(tmp_path / "tokens")
    token_files.write_token_files(documents, PATH, path, end_id=2)
    got = sorted(token_files.read_token_files(spark, path).collect())
    tokenizer, start = Tokenizer.from_file(PATH), 0
    assert [r.doc_id for r in got] == sorted(i for i, _, _ in corpus)
    for row, (_, text, _) in zip(got, sorted(corpus, key=lambda d: d[0])):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert (row.start, row.n_tokens) == (start, len(ids))
        assert np.frombuffer(row.tokens, "<u4").tolist() == ids
        start += len(ids)


@needs_tokenizer
def test_no_documents(spark, no_documents, tmp_path):
    token_files.write_token_files(no_documents, PATH, str(tmp_path / "none"))
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0
