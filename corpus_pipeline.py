"""The corpus pipeline: from raw documents to balanced shards of a clean, mixed training corpus.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame; all but the
last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.checkpoint import materialize
from tally.llm.decontamination import drop_contaminated
from tally.llm.mixing import mix_documents
from tally.llm.quality_rules import keep_documents
from tally.llm.queries import LANGUAGE_TARGETS, SHARDS
from tally.llm.sharding import shard_records
from tally.llm.simhash import drop_near_duplicates
from tally.sources.tables import read_table


def quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return keep_documents(docs, read_table(spark, tables_dir, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def mixing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document at least once, and more often in languages that fall short of their share."""
    return mix_documents(docs, LANGUAGE_TARGETS, least=1.0)


def sharding(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents with their shard and their place in it."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 8
    return shard_records(docs, key=[F.col("text"), F.col("doc_id")], size=size, shards=SHARDS)


STAGES = [
    ("quality rules", quality),
    ("near-duplicates", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("mixing", mixing),
    ("sharding", sharding),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages in turn over the stored documents, each written before the next reads it."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
