"""Suggested links against plain Python, with different shares of the work done through hubs."""

import random

import pytest

from tally.operators import suggestions


def brute_force(edges, k):
    near = {}
    for a, b in edges:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    rows = set()
    for v in near:
        common = [(-len(near[v] & near[w]), w) for w in near if w != v and w not in near[v] and near[v] & near[w]]
        rows |= {(v, i, w, -n) for i, (n, w) in enumerate(sorted(common)[:k], 1)}
    return rows


@pytest.mark.parametrize("hubs, min_chunk", [(0, 200_000), (3, 200_000), (6, 10)])
def test_same_as_brute_force(spark, monkeypatch, hubs, min_chunk):
    monkeypatch.setattr(suggestions, "BLOCK", 7)
    rng = random.Random(5)
    # vertices 1 to 4 are joined to most others, so their own suggestions lie behind many neighbours
    edges = {(h, v) for h in range(1, 5) for v in range(5, 90) if rng.random() < 0.9 - h / 10}
    edges |= {tuple(sorted(rng.sample(range(1, 90), 2))) for _ in range(120)}
    simple = spark.createDataFrame(sorted(edges), "src long, dst long")
    found = suggestions.link_suggestions(simple, k=4, hubs=hubs, hub_degree=5, min_chunk=min_chunk).collect()
    assert len(found) == len(set(found))
    assert set(map(tuple, found)) == brute_force(edges, 4)


def test_no_edges(spark):
    assert suggestions.link_suggestions(spark.createDataFrame([], "src long, dst long")).count() == 0
