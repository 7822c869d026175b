"""Merge conversations that begin alike into one prefix trie, and sum up every node of it.

Conversations are compared by their paths: the hashes of their turns, one after the other.
Sorted by path, all conversations below a node stand together. They are dealt out to shards
at splitters, paths drawn from the data. Only a node on the way to a splitter can reach into
a second shard. These few nodes, the skeleton, are known to every task: a shard finishes all
its other nodes by itself and adds up its part of the skeleton's, which are combined at the end.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderwell.operators.materialize import materialize, materialize_counted

#: Characters of a path for each turn: a 128-bit hash in hex.
STEP = 32
#: Conversations in a shard, about. A shard's task holds the children of its open nodes.
SHARD_ROWS = 200_000
#: Drawn paths for each splitter, so that shards come out nearly equal.
DRAWN = 30
#: Ids of ended conversations that are handed on together.
PIECE = 50_000

_NODES = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
          "saved_tokens long, ends_sha256 string")
#: What shards find: finished nodes (some below a skeleton node), parts of skeleton nodes, and
#: pieces of the ids that end at one.
_FOUND = _NODES + ", skeleton_parent long, skeleton long, words long, shard long, piece long, ends string"
_COLUMNS = [field.split()[0] for field in _NODES.split(", ")]


class _Node:
    """An open node: what is known of it and of the finished nodes below it so far."""

    __slots__ = ("name", "words", "skeleton", "least", "n", "children", "leaves", "saved", "ends", "waiting")

    def __init__(self, name: str, words: int, skeleton: int | None):
        self.name, self.words, self.skeleton = name, words, skeleton
        self.least, self.n, self.children, self.leaves, self.saved = None, 0, 0, 0, 0
        # A skeleton node gathers its ids in pieces; any other hashes them as they come.
        self.ends = [] if skeleton is not None else None
        self.waiting: list[tuple] = []

    def count(self, conv_id: int, n: int = 1) -> None:
        self.n += n
        self.least = conv_id if self.least is None else min(self.least, conv_id)


def skeleton_of(paths: list[str]) -> dict[str, int]:
    """A number for every node on the way to one of the paths, the root included."""
    ways = {path[:k] for path in paths for k in range(0, len(path) + 1, STEP)} | {""}
    return {way: k for k, way in enumerate(sorted(ways))}


def finish_shard(rows: Iterator[tuple[int, str, list[int]]], skeleton: dict[str, int], shard: int) -> Iterator[tuple]:
    """The finished nodes of a sorted shard, and its part of each skeleton node."""
    stack = [_Node("", 0, skeleton[""])]
    pieces = 0

    def piece(node: _Node) -> tuple:
        nonlocal pieces
        pieces += 1
        ids, node.ends = ",".join(map(str, node.ends)), []
        return (*[None] * 9, node.skeleton, None, shard, pieces, ids)

    def close() -> Iterator[tuple]:
        node, depth = stack.pop(), len(stack)
        if node.skeleton is not None:
            if node.ends:
                yield piece(node)
            yield (node.least, depth, None, node.n, node.children, node.leaves, node.saved, None, None,
                   node.skeleton, node.words, None, None, None)
            if stack:
                stack[-1].count(node.least, node.n)
            return
        leaves, saved = node.leaves or 1, node.saved + (node.n - 1) * node.words
        done = node.n, node.children, leaves, saved, (node.ends or sha256()).hexdigest()
        above = stack[-1]
        above.count(node.least, node.n)
        above.children += 1
        above.leaves += leaves
        above.saved += saved
        if above.skeleton is None:
            above.waiting.append((node.least, depth, done))
        else:
            yield (node.least, depth, None, *done, above.skeleton, *[None] * 5)
        for least, below, own in node.waiting:
            yield (least, below, node.least, *own, *[None] * 6)

    for conv_id, path, words in rows:
        same, turns = 0, len(path) // STEP
        while same < min(turns, len(stack) - 1) and stack[same + 1].name == path[same * STEP:(same + 1) * STEP]:
            same += 1
        while len(stack) > same + 1:
            yield from close()
        for k in range(same, turns):
            known = skeleton.get(path[:(k + 1) * STEP]) if stack[-1].skeleton is not None else None
            stack.append(_Node(path[k * STEP:(k + 1) * STEP], words[k], known))
        node = stack[-1]
        node.count(conv_id)
        if node.skeleton is not None:
            node.ends.append(conv_id)
            if len(node.ends) == PIECE:
                yield piece(node)
        elif node.ends is None:
            node.ends = sha256(str(conv_id).encode())
        else:
            node.ends.update(b",%d" % conv_id)
    while stack:
        yield from close()


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 10_000) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema)
            held = []
    if held:
        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema)


_FOUND_ARROW = pa.schema([(name, pa.string() if kind == "string" else pa.int64())
                          for name, kind in (field.split() for field in _FOUND.split(", "))])


def _paths(conversations: DataFrame, conv_id: str, turns: str) -> DataFrame:
    """Each conversation's path and the words of its turns."""
    said = lambda turn, part: F.coalesce(turn[part], F.lit(""))
    step = lambda turn: F.md5(F.concat(F.char_length(said(turn, "role")).cast("string"), F.lit(":"),
                                       said(turn, "role"), said(turn, "text")))
    words = lambda turn: F.regexp_count(said(turn, "text"), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    return (conversations.filter(F.col(conv_id).isNotNull())
            .select(F.col(conv_id).cast("long").alias("conv_id"),
                    F.coalesce(F.array_join(F.transform(turns, step), ""), F.lit("")).alias("path"),
                    F.coalesce(F.transform(turns, words), F.array().cast("array<long>")).alias("words")))


def conversation_trie(conversations: DataFrame, conv_id: str = "conv_id", turns: str = "turns",
                      shard_rows: int = SHARD_ROWS) -> DataFrame:
    """One row for every distinct beginning of the conversations, from the empty one (the
    root) to whole conversations.

    ``turns`` is an array of turns (``role``, ``text``) in order; a NULL role or text is
    empty, and a NULL or empty array is a conversation that ends at the root. A conversation
    that begins with a node's turns is a member of it. Columns: ``conv_id``, the smallest
    member; ``depth`` in turns; ``parent_conv_id``; ``n_convs``, the members;
    ``n_children``; ``n_leaves``, nodes without children in the subtree; ``saved_tokens``,
    the words that training on the subtree as a trie spares; ``ends_sha256``, a hash of the
    ids that end at the node, ascending and joined by commas. Other columns are not used.
    Rows that share an id count as often as they occur; rows without an id are left out. No
    rows give no nodes.

    Texts stay where they are: only 32 characters and a word count for each turn are
    shuffled, once. Equal conversations are told apart by id, so they too are dealt out to
    many shards. The driver holds one path for each shard and the nodes on it.
    """
    spark = conversations.sparkSession
    paths, n = materialize_counted(_paths(conversations, conv_id, turns), "conversation-paths")
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), n // shard_rows) if n else 1
    drawn = sorted(tuple(r) for r in paths.select("path", "conv_id").orderBy(F.xxhash64("conv_id"), "conv_id")
                   .limit(DRAWN * shards).collect())
    cuts = sorted({drawn[k * len(drawn) // shards] for k in range(1, shards)}) if drawn else []
    known = spark.sparkContext.broadcast((cuts, skeleton_of([path for path, _ in cuts])))

    @F.arrow_udf("long")
    def shard_of(paths: pa.Array, ids: pa.Array) -> pa.Array:
        return pa.array([bisect_right(known.value[0], key) for key in zip(paths.to_pylist(), ids.to_pylist())], pa.int64())

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        yield from _batches(_each_shard(rows, known.value[1]), _FOUND_ARROW)

    found = materialize(paths.select(shard_of("path", "conv_id").alias("shard"), "conv_id", "path", "words")
                        .repartition(shards, "shard").sortWithinPartitions("shard", "path", "conv_id")
                        .mapInArrow(finish, _FOUND), "trie-nodes")
    skeleton = _skeleton_nodes(found, known.value[1])
    least = F.broadcast(skeleton.select(F.col("skeleton").alias("skeleton_parent"), F.col("conv_id").alias("_least")))
    others = found.filter("skeleton IS NULL").join(least, "skeleton_parent", "left").withColumn(
        "parent_conv_id", F.coalesce("parent_conv_id", "_least"))
    return others.select(*_COLUMNS).unionByName(skeleton.select(*_COLUMNS))


def _each_shard(rows: Iterator[tuple], skeleton: dict[str, int]) -> Iterator[tuple]:
    """``finish_shard`` for one shard after the other, as they stream past."""
    ahead = next(rows, None)
    while ahead is not None:
        shard = ahead[0]

        def own() -> Iterator[tuple]:
            nonlocal ahead
            while ahead is not None and ahead[0] == shard:
                yield ahead[1:]
                ahead = next(rows, None)

        yield from finish_shard(own(), skeleton, shard)


def _hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash the ids of each skeleton node piece by piece, in order."""
    node, digest = None, None
    done: list[tuple[int, str]] = []
    for batch in batches:
        for own, ids in zip(batch.column(0).to_pylist(), batch.column(3).to_pylist()):
            if own == node:
                digest.update(b"," + ids.encode())
                continue
            if digest:
                done.append((node, digest.hexdigest()))
            node, digest = own, sha256(ids.encode())
    if digest:
        done.append((node, digest.hexdigest()))
    yield pa.record_batch([pa.array([n for n, _ in done], pa.int64()), pa.array([d for _, d in done], pa.string())],
                          ["skeleton", "ends_sha256"])


def _skeleton_nodes(found: DataFrame, skeleton: dict[str, int]) -> DataFrame:
    """Combine the shards' parts of the skeleton nodes, from the deepest node up."""
    ends = dict(tuple(r) for r in found.filter("ends IS NOT NULL").select("skeleton", "shard", "piece", "ends")
                .repartition("skeleton").sortWithinPartitions("skeleton", "shard", "piece")
                .mapInArrow(_hash_ends, "skeleton long, ends_sha256 string").collect())
    parts = {r.skeleton: r for r in found.filter("skeleton IS NOT NULL AND ends IS NULL").groupBy("skeleton").agg(
        F.min("conv_id").alias("least"), F.sum("n_convs").alias("n"), F.sum("n_children").alias("children"),
        F.sum("n_leaves").alias("leaves"), F.sum("saved_tokens").alias("saved"), F.max("words").alias("words")).collect()}
    below = {k: [0, 0, 0] for k in parts}  # children, leaves and saved tokens that come from skeleton nodes
    rows = []
    for way in sorted(skeleton, key=len, reverse=True) if parts else ():
        part, (children, leaves, saved) = parts[skeleton[way]], below[skeleton[way]]
        above = skeleton[way[:-STEP]] if way else None
        leaves = part.leaves + leaves or 1
        saved += part.saved + (part.n - 1) * part.words
        rows.append((part.least, len(way) // STEP, parts[above].least if way else None, part.n, part.children + children,
                     leaves, saved, ends.get(skeleton[way], sha256().hexdigest()), skeleton[way]))
        if way:
            below[above] = [a + b for a, b in zip(below[above], (1, leaves, saved))]
    return found.sparkSession.createDataFrame(rows, _NODES + ", skeleton long")
