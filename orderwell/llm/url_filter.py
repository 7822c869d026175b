"""Judge URLs by rules and, where no rule fits, by a list of blocked hosts.

The list is kept as a cascade of Bloom filters. The first level encodes the listed keys,
the second the keys of the corpus that the first takes for listed by mistake, the third the
listed keys that the second takes for mistakes, and so on until a level makes no mistake.
Since the levels cover every key of the corpus, the answer is exact for each of them, and
pages are judged where they are, without a join.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderwell.llm.words import mix, word_hashes
from orderwell.operators.materialize import materialize, materialize_counted

#: Keys that one cascade covers. More keys make more cascades, each built by one task.
SHARD_KEYS = 200_000
#: Bytes of filters sent to tasks at once. A larger list is applied in turns.
TURN_BYTES = 64 << 20
#: Bits for each encoded key of the first level and of later ones, and bits set for each key.
_BITS_PER_KEY = (10, 4)
_HASHES = (5, 2)


def url_host(url: Column) -> Column:
    """From after ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lower-cased; else empty."""
    rest = F.when(F.instr(url, "://") > 0, F.substr(url, F.instr(url, "://") + 3))
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    rest = F.when(F.instr(url, "://") > 0, F.substr(url, F.instr(url, "://") + 3))
    return F.coalesce(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_for(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest fitting rule (NULL if none) and its verdict.

    A rule is a host and the start of a path, as in ``example.org/en/``; it fits the host
    and its subdomains. ``rules`` holds (rule, verdict) pairs.
    """
    fits = []
    for rule, verdict in sorted(rules, key=lambda r: (-len(r[0]), r[0])):
        name, slash, start = rule.partition("/")
        own = (host == name) | F.endswith(host, F.lit("." + name))
        fits.append((own & F.startswith(path, F.lit(slash + start)), rule, verdict))
    pick = lambda k: reduce(lambda column, fit: column.when(fit[0], F.lit(fit[k])), fits, F.when(F.lit(False), ""))
    return pick(1), pick(2)


def _key_hashes(keys: list[str]) -> np.ndarray:
    return word_hashes([(k or "").encode("utf-8", "surrogatepass") for k in keys])


def _places(h: np.ndarray, level: int, n_bits: int) -> Iterator[np.ndarray]:
    for k in range(_HASHES[min(level, 1)]):
        yield (mix(h + np.uint64(64 * level + k)) % np.uint64(n_bits)).astype(np.int64)


def build_cascade(listed: np.ndarray, others: np.ndarray) -> list[bytes]:
    """Bloom filters, level by level, that tell ``listed`` from ``others`` without error.

    Both are arrays of distinct key hashes. A level without mistakes ends the cascade.
    """
    levels, inside, outside = [], listed, others
    while len(inside):
        level = len(levels)
        n_bits = -(-max(64, len(inside) * _BITS_PER_KEY[min(level, 1)]) // 8) * 8
        bits = np.zeros(n_bits, bool)
        for place in _places(inside, level, n_bits):
            bits[place] = True
        levels.append(np.packbits(bits, bitorder="little").tobytes())
        mistaken = outside[np.logical_and.reduce([bits[p] for p in _places(outside, level, n_bits)])]
        inside, outside = mistaken, inside
    return levels


def in_cascade(h: np.ndarray, levels: Sequence[bytes]) -> np.ndarray:
    """True for listed keys. A key that passes an odd number of levels in a row is listed."""
    passed, rest = np.zeros(len(h), np.int64), np.arange(len(h))
    for level, filter_bytes in enumerate(levels):
        bits = np.frombuffer(filter_bytes, np.uint8)
        rest = rest[np.logical_and.reduce([bits[p >> 3] >> (p & 7).astype(np.uint8) & 1
                                           for p in _places(h[rest], level, 8 * len(bits))]).astype(bool)]
        passed[rest] += 1
    return passed % 2 == 1


def build_cascades(keys: DataFrame, shard_keys: int = SHARD_KEYS) -> tuple[DataFrame, int]:
    """One cascade for each shard of the keys: (``shard``, ``levels``), and their number.

    ``keys`` has the whole key universe, with repeats, and whether a key is ``listed``; a
    key is on the list if any of its rows says so. Repeats are merged before the shuffle,
    so frequent keys don't matter, and no shard outgrows a task.
    """
    universe, n = materialize_counted(
        keys.groupBy(F.coalesce("key", F.lit("")).alias("key"))
        .agg(F.coalesce(F.bool_or("listed"), F.lit(False)).alias("listed")), "url-keys")
    shards = max(1, -(-n // shard_keys))

    @F.pandas_udf("long")
    def hashed(key: pd.Series) -> pd.Series:
        return pd.Series(_key_hashes(key.tolist()).view(np.int64))

    def build(shard: tuple, table: pa.Table) -> pa.Table:
        h = table["h"].to_numpy().view(np.uint64)
        listed = table["listed"].to_numpy()
        own = np.unique(h[listed])
        levels = build_cascade(own, np.setdiff1d(h[~listed], own))
        return pa.table({"shard": pa.array([shard[0].as_py()], pa.int64()),
                         "levels": pa.array([levels], pa.list_(pa.binary()))})

    cascades = (universe.select(hashed("key").alias("h"), "listed")
                .groupBy(F.pmod("h", F.lit(shards)).alias("shard"))
                .applyInArrow(build, "shard long, levels array<binary>"))
    return cascades, shards


def filter_by_list(pages: DataFrame, key: str, listed: Column | DataFrame, out: str = "listed",
                   shard_keys: int = SHARD_KEYS, turn_bytes: int = TURN_BYTES) -> DataFrame:
    """Add the boolean ``out``: whether the row's ``key`` is on the list.

    ``listed`` is a table whose first column has the listed keys, or says of each row of
    ``pages`` whether it puts its key on the list; NULL is no. A NULL key is the empty key.
    The answer is exact for every row of ``pages``. Filters are sent to the tasks in turns
    of at most ``turn_bytes`` (or one cascade). Between turns the pages are written, so
    that a task never holds the filters of two.
    """
    if isinstance(listed, Column):
        keys = pages.select(F.col(key).alias("key"), listed.alias("listed"))
    else:
        keys = (pages.select(F.col(key).alias("key"), F.lit(False).alias("listed"))
                .union(listed.select(listed[listed.columns[0]], F.lit(True))))
    cascades, shards = build_cascades(keys, shard_keys)
    found, turn, held = F.lit(False), {}, 0

    def judge(cascade_of: dict[int, list[bytes]]) -> Column:
        sent = pages.sparkSession.sparkContext.broadcast(cascade_of)

        @F.pandas_udf("boolean")
        def on_list(keys: pd.Series) -> pd.Series:
            codes, distinct = pd.factorize(keys.fillna(""))
            h = _key_hashes(distinct.tolist())
            shard, known = np.mod(h.view(np.int64), shards), np.zeros(len(h), bool)
            for s in np.unique(shard).tolist():
                if s in sent.value:
                    own = shard == s
                    known[own] = in_cascade(h[own], sent.value[s])
            return pd.Series(known[codes])

        return on_list(key)

    for shard, levels in cascades.toLocalIterator():
        size = sum(map(len, levels))
        if turn and held + size > turn_bytes:
            pages = materialize(pages.withColumn(out, found | judge(turn)), "judged-pages")
            found, turn, held = F.col(out), {}, 0
        turn[shard] = [bytes(x) for x in levels]
        held += size
    return pages.withColumn(out, found | judge(turn) if turn else found)


def link_farms(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """(``host``): hosts on which pages with more links than paragraphs are more common than
    on all pages together.

    Pages without a host or without HTML count for none. Pages are counted by host before
    the shuffle, so hosts with very many pages don't matter.
    """
    tags = lambda name: F.regexp_count(html, F.lit(rf"(?i)<{name}[\s>]"))
    hosts = materialize(pages.filter(F.col(html).isNotNull())
                        .select(url_host(F.col(url)).alias("host"), (tags("a") > tags("p")).cast("long").alias("links"))
                        .filter("host != ''").groupBy("host").agg(F.count("*").alias("n"), F.sum("links").alias("links")),
                        "page-hosts")
    links, n = hosts.agg(F.sum("links"), F.sum("n")).first()
    return hosts.filter(F.col("links") * F.lit(n or 0) > F.col("n") * F.lit(links or 0)).select("host")


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], blocked: Column | DataFrame,
               url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` (``allow`` or ``block``) to ``pages``.

    The longest rule that fits decides; without one, hosts on the list are blocked and the
    others allowed. ``blocked`` is a table of listed hosts, or true on rows that put their
    host on the list. A URL that is NULL or has no ``://`` has an empty host and path, which no rule fits. Columns of
    those names are replaced.
    """
    located = pages.withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))})
    rule, verdict = rule_for(F.col("host"), F.col("path"), rules)
    if isinstance(blocked, Column):
        located, blocked = located.withColumn("_listed", blocked), F.col("_listed")
    judged = filter_by_list(located.drop("rule", "verdict"), "host", blocked, "_blocked")
    return judged.withColumns({
        "rule": rule, "verdict": F.coalesce(verdict, F.when(F.col("_blocked"), "block").otherwise("allow")),
    }).drop("_listed", "_blocked")
