"""The corpus operators applied to the tables of a data folder.

Each function takes ``(spark, data_dir)``, reads whole tables and returns one row per
document or page with the operator's decision, texts given by their hashes.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderwell.llm.decontaminate import find_benchmark_passages
from orderwell.llm.language import identify_languages, learn_profiles
from orderwell.llm.license_scan import Template, find_templates
from orderwell.llm.line_dedup import drop_common_lines
from orderwell.llm.mixing import mix_sources
from orderwell.llm.near_dedup import near_duplicates
from orderwell.llm.source_audit import audit_sources
from orderwell.llm.substring_dedup import remove_repeats
from orderwell.llm.token_files import read_token_files, write_token_files
from orderwell.llm.url_filter import judge_urls, link_farms
from orderwell.operators.ranking import with_global_rank
from orderwell.session import scratch_path

URL_RULES = (("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"),
             ("com/fr/", "allow"), ("com/de/", "block"))
SOURCE_WEIGHTS = (3, 1, 2)
END_OF_DOCUMENT = 2
TOKENIZER_FILE = "byte_bpe_50k.json"

#: Names of licenses, which count wherever they stand, and the notices that go with licenses.
#: A Lesser or Affero notice has all words of the general one, so it counts as that.
LICENSE_NAMES = (
    Template("mit", "under the MIT License", phrase=True),
    Template("apache-2", "Apache License, Version 2", phrase=True),
    Template("cc-by-nc", "CC BY-NC", phrase=True),
)
LICENSE_NOTICES = (
    Template("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
                    "and associated documentation files"),
    Template("apache-2", "you may not use this file except in compliance with the License. You may obtain a copy of "
                         "the License at apache.org/licenses/LICENSE-2.0"),
    Template("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                    "provided that the following conditions are met"),
    Template("gpl", "licensed under the GNU General Public License, version"),
    Template("gpl", "redistribute it and/or modify it under the terms of the GNU General Public License as published "
                    "by the Free Software Foundation"),
    Template("mpl-2", "subject to the terms of the Mozilla Public License, v. 2.0"),
    Template("cc-by-nc", "licensed under a Creative Commons Attribution-NonCommercial International License"),
)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def word_count(text: Column | str) -> Column:
    """Runs of characters other than ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def default_tokenizer() -> str:
    """The tokenizer file in the folder that the variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's host, path, fitting rule and verdict. Without a rule, link farms are blocked."""
    pages = table(spark, data_dir, "pages")
    return judge_urls(pages.select("page_id", "url"), URL_RULES, link_farms(pages)).select("page_id", "host", "path", "rule", "verdict")


def token_checksums(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents as token files and tell each one's place, length and checksum,
    as read back from the files."""
    path = scratch_path(spark, "token-files")
    write_token_files(table(spark, data_dir, "documents"), tokenizer or default_tokenizer(), path, END_OF_DOCUMENT)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("tokens").alias("ids_crc32"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of near copies, and whether it is the one to keep."""
    found = near_duplicates(table(spark, data_dir, "documents"), percent=85)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def source_weights(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Weights 3, 1, 2, repeating, for the sources in code point order, NULL last."""
    ranked = with_global_rank(docs.select("source").distinct(), [F.col("source").asc_nulls_last()], "place")
    weight = F.element_at(F.array(*map(F.lit, SOURCE_WEIGHTS)), ((F.col("place") - 1) % len(SOURCE_WEIGHTS) + 1).cast("int"))
    return ranked.select("source", weight.cast("double").alias("weight"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of one and a half times the corpus takes."""
    docs = table(spark, data_dir, "documents").select("doc_id", "source", "text")
    mixed = mix_sources(docs.select("doc_id", "source", word_count("text").alias("size")),
                        source_weights(spark, docs), budget_share=1.5, max_epochs=2.0)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages of 50 words that an earlier one has."""
    kept = remove_repeats(table(spark, data_dir, "documents"), window=50)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language, learned from the three quarters that aren't held out."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2)
    profiles = learn_profiles(docs.filter(~F.col("held_out")))
    return identify_languages(docs.select("doc_id", "held_out", "text"), profiles).drop("text")


def documents_without_common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the lines that ten documents share."""
    kept = drop_common_lines(table(spark, data_dir, "documents"), min_docs=10)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which benchmark items each document repeats, and whether they make up 5% of it."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_benchmark_passages(docs, table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), is_contaminated())


def is_contaminated() -> Column:
    return ((F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))).alias("contaminated")


def licensed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which licenses each document names or quotes the notice of, and where it names them."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_templates(docs, [*LICENSE_NAMES, *LICENSE_NOTICES])
    named = F.filter("matches", lambda m: m["template"] < len(LICENSE_NAMES))
    labels = lambda matches: F.array_join(F.array_sort(F.array_distinct(matches["label"])), ",")
    return found.withColumn("named", named).select(
        "doc_id", "n_words", F.size("named").cast("long").alias("n_base"), F.array_min("named.start").alias("first_word"),
        F.array_max("named.start").alias("last_word"), labels(F.col("named")).alias("base_labels"),
        labels(F.col("matches")).alias("labels"), F.coalesce(F.array_max("matches.containment"), F.lit(0.0)).alias("score"))


def source_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much the vocabularies of a language's sources differ, and each source's own terms."""
    return audit_sources(table(spark, data_dir, "documents"))
