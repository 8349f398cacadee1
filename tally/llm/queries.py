"""The corpus operators applied to the stored tables, each as a function of (spark, tables_dir)."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tally.checkpoint import materialize
from tally.llm.decontamination import benchmark_matches
from tally.llm.factorization import quality
from tally.llm.language_id import identify_languages
from tally.llm.line_runs import repeated_runs
from tally.llm.mixing import mixing_rates
from tally.llm.personal_data import EXACT, listed, personal_data
from tally.llm.quality_rules import judge_documents
from tally.llm.sharding import shard_records
from tally.llm.simhash import near_duplicates
from tally.llm.token_counts import count_tokens
from tally.llm.toxicity import toxicity
from tally.sources.tables import read_table

SHARDS = 24


def quality_rules(spark, tables_dir):
    """Counts and verdict of the quality rules for every document."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text", "lang"])
    return judge_documents(docs, read_table(spark, tables_dir, "labels"), carried=["doc_id"]).select("doc_id", "quality.*")


def simhash_near_duplicates(spark, tables_dir):
    """SimHash fingerprint and near-duplicate component of every document."""
    found = near_duplicates(read_table(spark, tables_dir, "documents", ["doc_id", "text"]))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def balanced_shards(spark, tables_dir):
    """Shard and slot of every document, with shards of nearly equal bytes."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    text = F.col("text").cast("binary")
    records = docs.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit(b""))).alias("text_crc32"),
        F.xxhash64("text").alias("text_hash"),
    )
    placed = shard_records(records, key=[F.col("text_hash"), F.col("doc_id")], size=F.col("size"), shards=SHARDS)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def token_counts(spark, tables_dir):
    """Tokens of every document under the lower-casing word tokenizer."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    return count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def _not_held_out(folds: int, held_out: int):
    """Whether the checksum of a doc_id leaves another remainder than the held-out one; true without a doc_id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds != held_out, F.lit(True))


def toxicity_scores(spark, tables_dir):
    """Toxicity of every document, learned from the labels of three quarters of the ids."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    learn = _not_held_out(4, 2)
    scored = toxicity(docs, read_table(spark, tables_dir, "labels"), learn)
    return scored.select("doc_id", (~learn).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "sentences")


def quality_scores(spark, tables_dir):
    """Quality of every document, learned from the labels of two thirds of the ids."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    learn = _not_held_out(3, 1)
    scored = quality(docs, read_table(spark, tables_dir, "labels"), learn)
    return scored.select("doc_id", (~learn).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_languages(spark, tables_dir):
    """Language of every document, learned from two thirds of the ids."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text", "lang"])
    learn = _not_held_out(3, 1)
    return identify_languages(docs, learn).select("doc_id", (~learn).alias("held_out"), "lang_pred", "score", "familiar")


def benchmark_leaks(spark, tables_dir):
    """Benchmark items found in documents."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    return benchmark_matches(docs, read_table(spark, tables_dir, "benchmark"))


def personal_data_spans(spark, tables_dir):
    """Personal data found in every document."""
    found = personal_data(read_table(spark, tables_dir, "documents", ["doc_id", "text"]))
    of_kind = lambda k: F.size(F.filter("exact", lambda s: s["rank"] == k)).cast("long")
    counts = [of_kind(k).alias(f"n_{name}") for k, name in enumerate(EXACT)]
    return found.select(
        "doc_id", *counts, F.sha2(listed(F.col("exact")), 256).alias("base_sha256"), listed(F.concat("exact", "added")).alias("spans")
    )


#: Shares of tokens by language that the mix aims at.
LANGUAGE_TARGETS = {"en": 0.55, "de": 0.16, "fr": 0.16, "es": 0.13}


def language_mix(spark, tables_dir):
    """How often each document is wanted for the target shares of languages."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text", "lang"])
    return mixing_rates(docs, LANGUAGE_TARGETS, ["doc_id"]).select("doc_id", "mix.*")


def repeated_line_runs(spark, tables_dir):
    """Runs of lines in each document that repeat an earlier one."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    numbered = materialize(docs.withColumn("row", F.monotonically_increasing_id()), "numbered-documents")
    return repeated_runs(numbered).drop("row")
