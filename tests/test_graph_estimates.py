"""Wedge sampling to a chosen error, and communities, against brute force on small made-up graphs."""

import math
import random
from itertools import combinations

import pytest

from tally.operators import wedges
from tally.operators.communities import triangle_communities
from tally.operators.graph import simple_graph


def graph(spark, edges):
    return simple_graph(spark.createDataFrame(edges, "src long, dst long"))


@pytest.fixture(scope="module")
def dense(spark):
    """Overlapping dense groups and a hub on all vertices, with its number of triangles."""
    rng = random.Random(2)
    edges = {(0, v) for v in range(1, 1500)}
    for _ in range(60):
        edges |= {tuple(sorted(p)) for p in combinations(rng.sample(range(1, 1500), 28), 2) if rng.random() < 0.9}
    near = {}
    for a, b in edges:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    return graph(spark, sorted(edges)), sum(len(near[a] & near[b]) for a, b in edges) // 3


def test_estimates_keep_their_error(dense, monkeypatch):
    simple, exact = dense
    monkeypatch.setattr(wedges, "FIRST_SAMPLE", 20_000)
    sampled = 0
    for seed in range(6):
        for error, estimate, lower, upper in wedges.triangles_within(simple, [0.2, 0.1], seed):
            sampled += lower < upper
            assert abs(estimate - exact) <= error * exact
            assert lower <= exact <= upper and upper - lower <= 2 * error * exact
    assert sampled >= 6


def test_small_graphs_are_counted(spark):
    assert wedges.triangles_within(graph(spark, [(1, 2), (2, 3), (1, 3), (3, 4)]), [0.1]) == [(0.1, 1.0, 1.0, 1.0)]
    for edges in ([(1, 2), (2, 3)], [(None, 1)]):
        assert wedges.triangles_within(graph(spark, edges), [0.1, 0.02]) == [(0.1, 0.0, 0.0, 0.0), (0.02, 0.0, 0.0, 0.0)]


def test_interval_of_expected_hits():
    def at_most(hits, mean):
        return sum(math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) for k in range(hits + 1))

    for found in (0, 1, 12, 400):
        low, high = wedges.poisson_interval(found, 1e-3)
        assert low <= found < high and at_most(found, high) <= 1e-3
        assert found == 0 == low or 1 - at_most(found - 1, low) <= 1e-3


def communities_by_trial(edges, k):
    edges = {tuple(sorted(e)) for e in edges}
    third = lambda a, b: [v for v in {x for e in edges for x in e} if {tuple(sorted((a, v))), tuple(sorted((b, v)))} <= edges and v not in (a, b)]
    while weak := {e for e in edges if len(third(*e)) < k - 2}:
        edges -= weak
    group = {e: {e} for e in edges}
    for a, b in edges:
        for v in third(a, b):
            for other in (tuple(sorted((a, v))), tuple(sorted((b, v)))):
                if group[other] is not group[a, b]:
                    both = group[other] | group[a, b]
                    group |= dict.fromkeys(both, both)
    found = {}
    for e in edges:
        for v in e:
            key = (*min(group[e]), v)
            found[key] = found.get(key, 0) + 1
    return {(*key, n) for key, n in found.items()}


@pytest.mark.parametrize("k", [3, 4, 5])
def test_communities_same_as_brute_force(spark, k):
    rng = random.Random(k)
    # groups that share a vertex or an edge, and loose edges around them
    edges = [p for start in (0, 4, 8, 12, 20) for p in combinations(range(start, start + 6 - start % 3), 2)]
    edges += [(rng.randrange(30), rng.randrange(30)) for _ in range(40)]
    wanted = communities_by_trial({e for e in edges if e[0] != e[1]}, k)
    assert {tuple(r) for r in triangle_communities(graph(spark, edges), k).collect()} == wanted


def test_no_community_without_a_truss(spark):
    assert triangle_communities(graph(spark, [(1, 2), (2, 3), (1, 3)])).count() == 0
