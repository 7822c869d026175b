from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderwell.llm.url_filter import build_cascade, filter_by_list, in_cascade, judge_urls, link_farms

RULES = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block")]


@pytest.mark.parametrize("n_listed, n_others", [(0, 50), (1, 0), (300, 20_000), (20_000, 300)])
def test_cascade_is_exact_for_every_key(n_listed, n_others):
    keys = np.random.default_rng(3).integers(0, 2**63, n_listed + n_others).astype(np.uint64)
    levels = build_cascade(keys[:n_listed], keys[n_listed:])
    assert in_cascade(keys, levels).tolist() == [True] * n_listed + [False] * n_others


@pytest.mark.parametrize("limits", [{}, {"shard_keys": 100, "turn_bytes": 200}])
def test_list_membership(spark, limits):
    """Also with many shards, sent in many turns."""
    pages = spark.range(3000).select(F.when(F.col("id") > 5, F.concat(F.lit("h"), F.col("id") % 900)).alias("host"), "id")
    judged = filter_by_list(pages, "host", F.col("id") % 900 < 50, **limits)
    listed = {r.host for r in pages.filter("id % 900 < 50").collect()}
    assert all(r.listed == (r.host in listed) for r in judged.collect())


def test_rules_and_odd_urls(spark):
    urls = {"http://WWW.Example.org/en/12?x": ("www.example.org", "/en/12", "example.org/en/1", "block"),
            "https://example.org/en/2#top": ("example.org", "/en/2", "org/", "allow"),
            "https://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
            "https://ads.example.com?a=/b": ("ads.example.com", "", None, "block"),
            "https://example.com": ("example.com", "", None, "allow"),
            "example.org/es/": ("", "", None, "allow"), None: ("", "", None, "allow"), "": ("", "", None, "allow")}
    pages = spark.createDataFrame([(u, "clash") for u in urls], "url string, rule string")
    got = judge_urls(pages, RULES, F.col("host").startswith("ads.")).collect()
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in got} == urls
    assert judge_urls(pages.filter("false"), RULES, F.lit(None).cast("boolean")).count() == 0


def test_rules_and_list_together(spark):
    """Against a plain version, on made-up pages of which some hosts' have many links."""
    rng = np.random.default_rng(1)
    hosts = [f"{a}.{b}" for a in ("www.example", "es.example", "a", "b", "c", "d") for b in ("org", "com", "net")]
    rows = []
    for k in range(1500):
        host = hosts[rng.integers(len(hosts))]
        links = int(rng.integers(0, 9 if host[0] in "ac" else 5))
        html = None if k % 50 == 0 else '<A href="/">x</a><a\n>' * links + "<article><p>x</p><pre></pre><p class='a'>"
        rows.append((k, f"http://{host}{('/en/1', '/es/2', '')[k % 3]}?q" if k % 70 else None, html))
    of = {k: u.split("://")[1].split("?")[0].partition("/") if u else ("", "", "") for k, u, _ in rows}
    heavy = {}
    for k, _, html in rows:
        if html is not None and of[k][0]:
            heavy.setdefault(of[k][0], []).append(html.lower().count("<a ") + html.count("<a\n") > 2)
    every = [x for own in heavy.values() for x in own]
    farms = {h for h, own in heavy.items() if sum(own) / len(own) > sum(every) / len(every)}
    assert 3 < len(farms) < len(heavy)
    expected = {}
    for k, (host, slash, path) in of.items():
        fits = [(len(r), v) for r, v in RULES if ("." + host).endswith("." + r.partition("/")[0])
                and (slash + path).startswith("/" + r.partition("/")[2])]
        expected[k] = max(fits)[1] if fits else "block" if host in farms else "allow"
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert {r.host for r in link_farms(pages).collect()} == farms
    assert {r.page_id: r.verdict for r in judge_urls(pages, RULES, link_farms(pages)).collect()} == expected
    assert judge_urls(pages.filter("false"), RULES, link_farms(pages.filter("false"))).count() == 0
