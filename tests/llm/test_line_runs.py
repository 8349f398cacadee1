import random

import pytest

from tally.llm import line_runs
from tally.llm.line_runs import delete_repeated_runs


def brute_force(texts, least):
    """Lines with words that remain without any run of ``least`` words or more that stands earlier."""
    docs = [[(i, tuple(x.split())) for i, x in enumerate(t.split("\n")) if x.split()] for t in texts]
    first = {}
    for d, lines in enumerate(docs):
        for a in range(len(lines)):
            for b in range(a + 1, len(lines) + 1):
                first.setdefault(tuple(w for _, w in lines[a:b]), (d, a))
    out = []
    for d, (text, lines) in enumerate(zip(texts, docs)):
        gone = set()
        for a in range(len(lines)):
            for b in range(a + 1, len(lines) + 1):
                run = tuple(w for _, w in lines[a:b])
                if sum(map(len, run)) >= least and first[run] < (d, a):
                    gone |= {i for i, _ in lines[a:b]}
        out.append([x for i, x in enumerate(text.split("\n")) if x.strip() and i not in gone])
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_same_as_brute_force(spark, seed):
    rng = random.Random(seed)
    lines = ["a", "b c", "d e f g", "", " ", "h i j k l m"]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(0, 9))) for _ in range(25)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string").repartition(3)
    kept = delete_repeated_runs(docs, least=7).orderBy("doc_id").collect()
    got = [[x for x in r.text.split("\n") if x.strip()] for r in kept]
    assert got == brute_force(texts, 7)


def test_odd_rows(spark):
    rows = [(1, None, 0), (2, "", 0), (3, "x y\nz w", 0), (3, "x y\nz w", 0), (None, "x y\nz w", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    got = sorted((r.doc_id or 0, r.text) for r in delete_repeated_runs(docs, least=4).where("text is not null").collect())
    assert got == [(0, "x y\nz w"), (2, ""), (3, ""), (3, "")]
    assert delete_repeated_runs(docs.limit(0)).count() == 0


def test_splits_intervals_of_very_common_lines(spark, monkeypatch):
    monkeypatch.setattr(line_runs, "LARGE_INTERVAL", 5)
    texts = ["common line\n" + tail for tail in ["a b c", "a b c", "d e f", "a b c\nd e f", ""] * 8]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kept = delete_repeated_runs(docs, least=5).orderBy("doc_id").collect()
    assert [[x for x in r.text.split("\n") if x.strip()] for r in kept] == brute_force(texts, 5)
