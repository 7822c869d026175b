from __future__ import annotations

import random
from hashlib import sha256

import pytest

from orderwell.llm import conversation_trie as trie
from orderwell.llm.conversation_trie import conversation_trie


def plain_trie(conversations: list[tuple]) -> set[tuple]:
    """The same nodes from a plain dictionary of all beginnings."""
    members: dict[tuple, list[int]] = {}
    ends: dict[tuple, list[int]] = {}
    for conv_id, turns in conversations:
        said = tuple((role or "", text or "") for role, text in turns or ())
        for depth in range(len(said) + 1):
            members.setdefault(said[:depth], []).append(conv_id)
        ends.setdefault(said, []).append(conv_id)
    children = {node: [m for m in members if m and m[:-1] == node] for node in members}
    out = set()
    for node in members:
        below = [m for m in members if m[:len(node)] == node]
        saved = sum((len(members[m]) - 1) * len(m[-1][1].split()) for m in below if m)
        ids = ",".join(map(str, sorted(ends.get(node, []))))
        out.add((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]),
                 len(children[node]), sum(not children[m] for m in below), saved, sha256(ids.encode()).hexdigest()))
    return out


@pytest.fixture(scope="module")
def conversations() -> list[tuple]:
    """Made-up turns from a small vocabulary, so that many conversations begin alike."""
    rng = random.Random(3)
    turn = lambda: (rng.choice(["user", "assistant"]), rng.choice(["yes", "no", "a b c", "é", ""]))
    out = [(k, [turn() for _ in range(rng.randint(0, 5))]) for k in range(300)]
    out += [(k, [("user", "hello there"), ("assistant", "hello")]) for k in range(500, 700)]
    return out + [(900, None), (901, []), (902, [(None, "x"), ("user", None)]), (902, [("", "x"), ("user", "")]),
                  (903, [("user", "long talk")] * 200), (-5, [("user", "hello there")])]


@pytest.mark.parametrize("rows", [20, 1_000_000])
def test_equals_dictionary_of_beginnings(spark, conversations, monkeypatch, rows):
    monkeypatch.setattr(trie, "PIECE", 7)
    schema = "conv_id long, turns array<struct<role:string,text:string>>, depth string"
    df = spark.createDataFrame([(*c, "not used") for c in conversations] + [(None, [("user", "no id")], "")], schema)
    got = [tuple(r) for r in conversation_trie(df, shard_rows=rows).collect()]
    assert len(got) == len(set(got))
    assert set(got) == plain_trie(conversations)
    assert conversation_trie(df.filter("false")).count() == 0
