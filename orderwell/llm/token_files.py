"""Tokenize a corpus and keep the token ids in compact files, in document order.

The files are Parquet. Each row is a run of whole documents in ascending id order: their
ids and token counts, and all their tokens as Simple-8b words with the first word of every
block (see ``simple8b``). Spark writes and reads them, so they can be in any store.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orderwell.llm import simple8b

#: A row of a file is closed once it holds so many tokens; it always ends with a document.
ROW_TOKENS = 1 << 20
_SCHEMA = ("shard int, row long, doc_ids array<long>, doc_tokens array<long>, words binary, "
           "offsets array<long>, escapes array<decimal(20,0)>")
#: Characters of text that are tokenized together: each different part of them once.
BATCH_CHARS = 6_000_000
#: Unicode white space. Byte-level BPE never joins a visible character to white space after
#: it, so texts are cut there and each distinct piece is tokenized once.
_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_PIECES = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")
#: A space in the middle or at the end of longer white space: it may belong to what's before.
_RUN = re.compile(f"[{_SPACE}] (?:[{_SPACE}]|\\Z)")
_CUT = "\0"
#: Latin letters and ASCII marks. Byte-level BPE keeps each run of one kind apart; only an
#: apostrophe can join letters.
_LATIN, _MARKS = "[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f]+", r"[!-&(-/:-@\[-`{-~]+"
_PLAIN = rf"\A ?{_LATIN}(?:{_MARKS})?(?:\n{_LATIN}(?:{_MARKS})?)*\z"
#: Byte-level BPE writes a byte as the character of its number, or as the next one from 256
#: on where that character can't be seen.
_UNSEEN = dict(zip(map(chr, [*range(33), *range(127, 161), 173]), map(chr, range(256, 512))))


def cut(texts: list[str]) -> pa.ListArray:
    """The pieces of each text, cut where no token can span the cut."""
    if any(_CUT in text or _RUN.search(text) for text in texts):
        return pa.array([_PIECES.findall(text) for text in texts], pa.list_(pa.string()))
    return pc.split_pattern(pc.replace_substring(pa.array(texts, pa.string()), " ", _CUT + " "), _CUT)


class PieceEncoder:
    """Token ids of texts, equal to the tokenizer's own for each whole text."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer, spec = Tokenizer.from_str(tokenizer_json), json.loads(tokenizer_json)
        self._model = self._tokenizer.model
        self._special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        split = spec["pre_tokenizer"] or {}
        # Whether parts can go to the model directly, which spares most of the time.
        self._direct = (spec["normalizer"] is None and split.get("type") == "ByteLevel"
                        and split.get("use_regex", True) and not split["add_prefix_space"])

    def encode(self, texts: Iterable[str]) -> Iterator[np.ndarray]:
        """One array of ids per text. Texts are taken a few at a time, to bound memory."""
        held, size = [], 0
        for text in texts:
            held.append(text)
            size += len(text)
            if size > BATCH_CHARS:
                yield from self._encode(held)
                held, size = [], 0
        if held:
            yield from self._encode(held)

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        pieces = cut(texts)
        coded = pieces.flatten().dictionary_encode()
        ends, tokens = _values(self._piece_ids(coded.dictionary).take(coded.indices))
        return np.split(tokens, ends[pieces.offsets.to_numpy()[1:-1]])

    def _piece_ids(self, pieces: pa.StringArray) -> pa.BinaryArray:
        """Ids of distinct pieces. Plain ones are put together from their parts."""
        plain = pc.match_substring_regex(pieces, _PLAIN) if self._direct else pa.repeat(False, len(pieces))
        for token in self._special:
            plain = pc.and_not(plain, pc.match_substring(pieces, token))
        marked = pc.replace_substring_regex(pieces.filter(plain), f"({_MARKS})", _CUT + r"\1")
        parts = pc.split_pattern(pc.replace_substring(marked, "\n", f"{_CUT}\n{_CUT}"), _CUT)
        coded = parts.flatten().dictionary_encode()
        ids = pa.array(self._part_ids(coded.dictionary.to_pylist()), pa.binary()).take(coded.indices)
        # The parts of a piece are next to each other, so its ids are one stretch of theirs.
        stretches = np.frombuffer(ids.buffers()[1], np.int32, len(ids) + 1)[parts.offsets.to_numpy()]
        own = pa.Array.from_buffers(pa.binary(), len(parts), [None, pa.py_buffer(stretches), ids.buffers()[2]])
        others = pieces.filter(pc.invert(plain)).to_pylist()
        encoded = self._tokenizer.encode_batch_fast(others, add_special_tokens=False)
        rest = pa.array([_packed(e.ids) for e in encoded], pa.binary())
        is_plain = plain.to_numpy(zero_copy_only=False)
        place = np.where(is_plain, np.cumsum(is_plain) - 1, len(own) + np.cumsum(~is_plain) - 1)
        return pa.concat_arrays([own, rest]).take(pa.array(place))

    def _part_ids(self, parts: list[str]) -> list[bytes]:
        if not parts:
            return []
        seen = _CUT.join(parts).encode().decode("latin-1")
        for letter in _UNSEEN.keys() & set(seen) - {_CUT}:
            seen = seen.replace(letter, _UNSEEN[letter])
        tokenize = self._model.tokenize
        return [_packed([token.id for token in tokenize(part)]) if part else b"" for part in seen.split(_CUT)]


def _values(ids: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Where the ids of each entry end (after a first 0), and all ids."""
    _, offsets, data = ids.buffers()
    ends = np.frombuffer(offsets, np.int32, len(ids) + 1) // 4
    return ends, np.frombuffer(data, np.uint32, ends[-1]) if ends[-1] else np.empty(0, np.uint32)


def _packed(ids: list[int]) -> bytes:
    return array("I", ids).tobytes()


@cache
def _encoder(tokenizer_json: str) -> PieceEncoder:
    return PieceEncoder(tokenizer_json)


def write_token_files(docs: DataFrame, tokenizer_path: str, path: str, end_id: int | None = None,
                      doc_id: str = "doc_id", text: str = "text") -> None:
    """Tokenize every whole text and write the ids below ``path``, ordered by ``doc_id``.

    ``tokenizer_path`` is a byte-level BPE file of the tokenizers library, read here once.
    No special tokens are added but ``end_id``, which ends each document if given. A NULL
    text is empty. Rows that share an id are kept next to each other. An existing ``path``
    is an error.

    The texts are dealt out by ranges of the id, sorted and tokenized as they stream past;
    a task holds one row's tokens at a time.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        spec = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([] if end_id is None else [end_id], np.uint32)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, row = _encoder(spec.value), TaskContext.get().partitionId(), 0
        ids, counts, tokens, held = [], [], [], 0
        for batch in batches:
            texts = (t or "" for t in batch.column(1).to_pylist())
            for doc, own in zip(batch.column(0).to_pylist(), encoder.encode(texts)):
                ids.append(doc)
                counts.append(len(own) + len(end))
                tokens += [own, end]
                held += counts[-1]
                if held >= ROW_TOKENS:
                    yield _row(shard, row, ids, counts, np.concatenate(tokens))
                    ids, counts, tokens, held, row = [], [], [], 0, row + 1
        if ids:
            yield _row(shard, row, ids, counts, np.concatenate(tokens))

    (docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(rows, _SCHEMA).write.option("compression", "zstd").parquet(path))


def _row(shard: int, row: int, ids: list, counts: list, tokens: np.ndarray) -> pa.RecordBatch:
    words, offsets, escapes = simple8b.encode(tokens)
    wide = pa.array([[int(e) for e in escapes]], pa.list_(pa.decimal128(20, 0)))
    return pa.record_batch([pa.array([shard], pa.int32()), pa.array([row], pa.int64()),
                            pa.array([ids], pa.list_(pa.int64())), pa.array([counts], pa.list_(pa.int64())),
                            pa.array([words.astype("<u8").tobytes()], pa.binary()),
                            pa.array([offsets], pa.list_(pa.int64())), wide],
                           ["shard", "row", "doc_ids", "doc_tokens", "words", "offsets", "escapes"])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of token files: ``doc_id``, ``start`` (tokens of all documents before
    it), ``n_tokens`` and ``tokens``, its ids as little-endian unsigned 32-bit integers."""
    files = spark.read.schema(_SCHEMA).parquet(path)
    # One number per file row and nothing of its tokens: the documents' place in the whole.
    sizes = (files.select("shard", "row", F.aggregate("doc_tokens", F.lit(0).cast("long"), lambda a, x: a + x))
             .collect())
    starts, total = {}, 0
    for shard, row, n in sorted(tuple(r) for r in sizes):
        starts[shard, row] = total
        total += n
    starts = spark.sparkContext.broadcast(starts)

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                counts = np.array(r["doc_tokens"], np.int64)
                ends = np.cumsum(counts)
                tokens = simple8b.decode(np.frombuffer(r["words"], "<u8"), np.array(r["offsets"], np.int64),
                                         np.array([int(e) for e in r["escapes"]], np.uint64), int(ends[-1]))
                data, first = tokens.astype("<u4").tobytes(), starts.value[r["shard"], r["row"]]
                bounds = np.concatenate([[0], ends]).astype(np.int64)
                column = pa.Array.from_buffers(pa.large_binary(), len(counts), [
                    None, pa.py_buffer(4 * bounds), pa.py_buffer(data)]).cast(pa.binary())
                for k in range(0, len(counts), 1000):
                    yield pa.record_batch([pa.array(r["doc_ids"][k:k + 1000], pa.int64()),
                                           pa.array(first + bounds[k:-1][:1000]),
                                           pa.array(counts[k:k + 1000]), column[k:k + 1000]],
                                          ["doc_id", "start", "n_tokens", "tokens"])

    return files.mapInArrow(documents, "doc_id long, start long, n_tokens long, tokens binary")
