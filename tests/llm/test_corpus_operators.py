"""Corpus operators on small made-up documents: brute force where possible, and odd rows everywhere."""

import itertools
import math
import os
import random

import pytest
from pyspark.sql import functions as F

from tally.llm import mixing
from tally.llm.decontamination import benchmark_matches
from tally.llm.factorization import quality
from tally.llm.mixing import mix_documents
from tally.llm.personal_data import ACCEPT, KINDS, _features, _voted, exact_spans, loose_spans, personal_data, train_classifier
from tally.llm.quality_rules import judge_documents, keep_documents
from tally.llm.sharding import shard_records
from tally.llm.simhash import drop_near_duplicates, near_duplicates, text_fingerprint
from tally.llm.token_counts import count_tokens
from tally.llm.toxicity import toxicity

TOKENIZER = "word_bpe_49k.json"


@pytest.fixture(scope="module")
def docs(spark):
    """Plain, repeated, empty, null and long texts, with columns that operators might want for themselves."""
    rng = random.Random(5)
    words = [f"{a}{b}" for a in ("ta", "re", "mi", "so") for b in ("lan", "der", "fos", "kim", "ru")]
    rows = [(i, " ".join(rng.choices(words, k=40)) + ".", "en" if i % 3 else "de") for i in range(60)]
    rows += [(100, None, None), (101, "", "en"), (102, " \n ", "de"), (103, "a" * 20_000, "en"), (None, rows[0][1], "en"), rows[1], rows[1]]
    return spark.createDataFrame([(*r, 1, 2.0) for r in rows], "doc_id long, text string, lang string, shard int, quality double")


@pytest.fixture(scope="module")
def labels(spark):
    rows = [(i, int(i % 5 > 0), int(i % 4 == 0)) for i in range(60)] + [(1, None, None)]
    return spark.createDataFrame(rows, "doc_id long, quality int, toxic int")


def test_every_row_gets_a_result(spark, docs, labels):
    n = docs.count()
    judged = judge_documents(docs, labels)
    assert judged.count() == n and judged.columns == [*docs.columns, "_quality"]
    assert keep_documents(docs, labels).columns == docs.columns
    for scored in (toxicity(docs, labels), quality(docs, labels)):
        scores = [r.score for r in scored.collect()]
        assert len(scores) == n and all(0 <= s <= 1 for s in scores)
    mixed = mix_documents(docs, {"en": 0.5, "de": 0.5}, least=1.0)
    assert mixed.columns == docs.columns and mixed.where("doc_id is not null").distinct().count() == docs.where("doc_id is not null").distinct().count()


def test_copies_of_a_text_are_sampled_one_by_one(spark, monkeypatch):
    sizes, map_texts = [], mixing.map_texts
    monkeypatch.setattr(mixing, "map_texts", lambda sample, *rest: sizes.append(sample.count()) or map_texts(sample, *rest))
    copies = spark.range(3000).selectExpr("id as doc_id", "'one text in many copies' as text", "'en' as domain")
    mixing.train_domains(copies, ["en", "de"], rows=100)
    assert 50 < sizes[0] < 150


def test_empty_tables(spark, docs, labels):
    none = docs.limit(0)
    assert judge_documents(none, labels.limit(0)).count() == 0
    assert toxicity(none, labels.limit(0)).count() == 0
    assert quality(none, labels.limit(0)).count() == 0
    assert mix_documents(none, {"en": 1.0}).count() == 0
    assert near_duplicates(none).count() == 0
    assert personal_data(none).count() == 0
    assert shard_records(none, [docs.text, docs.doc_id], docs.doc_id, 3).count() == 0
    assert benchmark_matches(docs, docs.limit(0).selectExpr("doc_id item_id", "text")).count() == 0


def test_components_same_as_brute_force(docs):
    rows = near_duplicates(docs, max_bits=12).collect()
    codes = {r.fingerprint for r in rows}
    group = {c: {c} for c in codes}
    for a in codes:
        for b in codes:
            if bin((a ^ b) & (2**64 - 1)).count("1") <= 12 and group[a] is not group[b]:
                both = group[a] | group[b]
                for c in both:
                    group[c] = both
    for r in rows:
        assert r.component_id == min(x.doc_id for x in rows if x.fingerprint in group[r.fingerprint] and x.doc_id is not None)
    kept = drop_near_duplicates(docs)
    assert kept.count() == kept.select("doc_id").distinct().count() and kept.columns == docs.columns


def test_fingerprint_of_short_texts():
    assert text_fingerprint(b" \n", 4) == 0
    assert text_fingerprint(b"One two", 4) == text_fingerprint(b"one\t TWO ", 4) != 0


def test_shards_are_even_and_gapless(docs):
    sizes = docs.selectExpr("*", "coalesce(octet_length(text), 0) + 8 as size").where("size < 10000")
    rows = shard_records(sizes, [sizes.text, sizes.doc_id], sizes["size"], 4).collect()
    total = [sum(r.size for r in rows if r["_shard"] == s) for s in range(4)]
    assert len(rows) == sizes.count() and max(total) - min(total) <= 2 * max(r.size for r in rows)
    for s in range(4):
        assert sorted(r.slot for r in rows if r["_shard"] == s) == list(range(sum(r["_shard"] == s for r in rows)))


def test_token_counts_match_whole_texts(spark, docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    whole = Tokenizer.from_file(path)
    odd = spark.createDataFrame([(1, "It's  a b <|endoftext|> é İx\n\n12"), (2, "ΑΣ ΑΣ")], "doc_id long, text string")
    for table in (docs, odd):
        for r in count_tokens(table, path).join(table.select("doc_id", "text"), "doc_id").collect():
            assert r.n_tokens == len(whole.encode(r.text or "", add_special_tokens=False).ids)


def test_personal_data_places(spark):
    # Made-up addresses and numbers.
    text = "é a@b.cd_c@d.ef, 1.2.3.4.5 999.1.1.1 +1 (212) 555-0100 x 4111 1111-1111 1111, " + "7" * 5000
    found = personal_data(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")).orderBy("doc_id").collect()
    got = [(KINDS[s["rank"]], text[s.start : s.end]) for s in found[0].exact]
    assert got == [("email", "a@b.cd"), ("email", "_c@d.ef"), ("ip", "1.2.3.4"), ("phone", "+1 (212) 555-0100"), ("card", "4111 1111-1111 1111")]
    assert found[1].exact == []


def test_verdicts_do_not_depend_on_the_number_of_spans(spark):
    # Made-up addresses for each combination of votes, with made-up rates at which labelers vote 1 on personal data and on the rest.
    rows, wanted = [], {}
    for votes in itertools.product((1, 0), repeat=3):
        exact, known, cue = votes
        yes, no = (math.prod(p if v else 1 - p for v, p in zip(votes, rates)) for rates in ((0.6, 0.9, 0.7), (0.05, 0.25, 0.03)))
        text = f"{'mail to' if cue else 'seen at'} ann@post{'' if exact else 'ü'}.{'com' if known else 'zz'}"
        rows.append((text, round(500 * (yes + no))))
        wanted[text] = yes / (yes + no) > ACCEPT
    texts = spark.createDataFrame(rows, "text string, n int")
    spans = texts.select("text", "n", _voted(F.get(loose_spans(F.col("text")), F.lit(0)), exact_spans(F.col("text"))).alias("span")).cache()
    for times in (1, 1000):
        *weights, intercept = train_classifier(spans.select("span", F.explode(F.sequence(F.lit(1), F.col("n") * times))).select("span"))
        score = sum((w * f for w, f in zip(weights, _features(F.col("span")))), F.lit(intercept))
        assert {r.text: r.found for r in spans.select("text", (score > math.log(ACCEPT / (1 - ACCEPT))).alias("found")).collect()} == wanted


def test_benchmark_items_are_found(spark, docs):
    item = "Which of these rivers runs north through the old town. The answer is the smaller one."
    items = spark.createDataFrame([(7, item), (8, None), (9, "")], "item_id long, text string")
    leaks = docs.select("doc_id", "text").union(spark.createDataFrame([(500, "Word " * 300 + item.upper() + " word" * 90)], "doc_id long, text string"))
    assert [(r.doc_id, r.item_id) for r in benchmark_matches(leaks, items).collect()] == [(500, 7)]


def test_items_with_a_short_question_are_found(spark):
    # Made-up items: first sentences of one and three words, and an item of five words.
    texts = ["Rivers. The smaller one runs north through the old town.", "Name the river. It runs north.", "Smaller rivers run north quietly"]
    items = spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")
    leaks = [(i, "Word " * 90 + text + " word" * 90) for i, text in enumerate(texts)] + [(9, "River smaller, word " * 9)]
    found = benchmark_matches(spark.createDataFrame(leaks, "doc_id long, text string"), items).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(i, i) for i in range(len(texts))]
