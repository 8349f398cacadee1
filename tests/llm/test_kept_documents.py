"""What filters keep where ids repeat or are missing, and where columns are named like the operators' own."""

import random

import pytest
from pyspark.sql import functions as F

from tally.llm.decontamination import benchmark_matches, drop_contaminated, unsearchable_items
from tally.llm.mixing import mix_documents
from tally.llm.quality_rules import keep_documents
from tally.llm.sharding import shard_records
from tally.llm.simhash import drop_near_duplicates

ITEM = "Which of these rivers runs north through the old town. The answer is the smaller one."


@pytest.fixture(scope="module")
def docs(spark):
    """Different made-up texts under one id and without an id, a copy of one of them, and a row that is there twice."""
    rng = random.Random(8)
    text = lambda: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(60))
    rows = [(1, text()), (1, text()), (None, text()), (None, text()), (None, text()), (2, text())]
    rows += [(3, rows[0][1]), (None, rows[5][1]), rows[5]]
    return spark.createDataFrame([(*r, i % 2) for i, r in enumerate(rows[:-1])] + [(*rows[-1], 1)], "doc_id long, text string, row_key int")


def test_one_document_of_each_group_stays(docs):
    kept = [(r.doc_id, r.text) for r in drop_near_duplicates(docs).collect()]
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    assert sorted(kept, key=str) == sorted(rows[:6], key=str)


def test_only_rows_with_an_item_go(spark, docs):
    leaked = docs.limit(1).select(F.lit(None).cast("long").alias("doc_id"), F.concat("text", F.lit(f" {ITEM} "), "text").alias("text"), "row_key")
    items = spark.createDataFrame([(1, ITEM)], "item_id long, text string")
    assert drop_contaminated(docs.union(leaked), items).count() == docs.count()


def test_short_items_are_not_searched_for(spark, docs):
    word = docs.first().text.split()[3]
    items = spark.createDataFrame([(1, word), (2, "Smaller river"), (3, ITEM), (4, None), (5, "Wie heißt der längste Fluß")], "item_id long, text string")
    assert drop_contaminated(docs, items).count() == docs.count()
    assert sorted(r.item_id for r in unsearchable_items(items).collect()) == [1, 2, 4]
    found = benchmark_matches(spark.createDataFrame([(9, "Also: wie heißt der längste Fluß der Welt?")], "doc_id long, text string"), items)
    assert [r.item_id for r in found.collect()] == [5]


def test_columns_keep_their_values(spark, docs):
    names = ["mix", "mix_rate", "place", "place_range", "place_rank", "place_before", "place_bytes", "stratum_key_of", "stratum_key_cutoffs", "quality", "shard"]
    given = docs.select("*", F.lit("en").alias("lang"), *(F.lit(f"own {n}").alias(n) for n in names))
    labels = spark.createDataFrame([(1, 1)], "doc_id long, quality int")
    whole = [
        keep_documents(given, labels), mix_documents(given, {"en": 1.0}, least=1.0), drop_near_duplicates(given),
        shard_records(given, [F.col("text"), F.col("doc_id")], F.octet_length("text"), 3),
    ]
    for kept in whole:
        assert {tuple(r) for r in kept.select(names).collect()} == {tuple(f"own {n}" for n in names)}
