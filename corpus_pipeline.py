"""Prepare a corpus for training: from raw documents to token files, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents it keeps, with the
columns they came with; the last returns the documents of the token files it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderwell.llm.decontaminate import find_benchmark_passages
from orderwell.llm.language import UNDETERMINED, identify_languages, learn_profiles, with_letters
from orderwell.llm.mixing import mix_sources, repeat_by_copies
from orderwell.llm.near_dedup import near_duplicates
from orderwell.llm.queries import (END_OF_DOCUMENT, default_tokenizer, is_contaminated, source_weights, table,
                                   word_count)
from orderwell.llm.token_files import read_token_files, write_token_files
from orderwell.operators.materialize import materialize
from orderwell.session import scratch_path


def set_aside(docs: DataFrame, *needed: str) -> tuple[DataFrame, list]:
    """Give all columns but the needed ones names that no operator adds, and say how to get
    them back, so that documents keep their own columns whatever these are called."""
    names = {c: f"_own_{k}" for k, c in enumerate(docs.columns) if c not in needed}
    return docs.withColumnsRenamed(names), [F.col(names.get(c, c)).alias(c) for c in docs.columns]


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without any text in a known language: empty ones, those of marks and
    digits only, and those that have nothing in common with any language learned.

    Languages are learned from the documents that name theirs. If none does, all documents
    with letters stay. A document that names its language is in a known one, even if it is
    too short to have any of the language's frequent letters."""
    profiles = learn_profiles(docs)
    if not profiles:
        return with_letters(docs)
    docs, own = set_aside(docs, "text", "lang")
    found = identify_languages(docs, profiles)
    known = (F.col("lang_pred") != UNDETERMINED) & ((F.col("score") > 0) | F.col("lang").isNotNull())
    return found.filter(known).select(*own)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` of each group that is at least 80% alike.

    Rows are told apart by a number of their own, so ids may be missing or repeated; those
    without an id come last."""
    docs, own = set_aside(docs, "doc_id", "text")
    rows = materialize(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    groups = near_duplicates(rows, doc_id="_row").select(F.col("doc_id").alias("_row"), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row"))
    kept = rows.select("_row", "doc_id").join(groups, "_row").groupBy("component_id").agg(first.alias("first"))
    return rows.join(kept.select("first._row"), "_row", "left_semi").select(*own)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents of which benchmark passages make up 5% or more."""
    docs, own = set_aside(docs, "text")
    found = find_benchmark_passages(docs, table(spark, data_dir, "benchmark"))
    return found.filter(~is_contaminated()).select(*own)


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or thin out documents so that sources have their weights' shares of one and a
    half times the words, no source more than twice."""
    docs, own = set_aside(docs, "doc_id", "source", "text")
    mixed = mix_sources(docs, source_weights(spark, docs), budget_share=1.5, size=word_count("text"))
    return repeat_by_copies(mixed).select(*own)


def write_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the documents' token ids to files; tell each one's place and length in them."""
    path = scratch_path(spark, "token-files")
    write_token_files(docs, default_tokenizer(), path, END_OF_DOCUMENT)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("tokens").alias("ids_crc32"))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_near_copies),
    ("decontamination", drop_contaminated),
    ("source_mixing", mix_to_weights),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages over the documents of a data folder.

    Every stage's result is written as Parquet below the shared checkpoint folder and read
    again, so a lost executor never costs more than its own stage.
    """
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name}")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
