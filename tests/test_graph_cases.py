"""Hand-checkable graphs, brute-force comparisons and skew-path equivalence."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from tally.functions.hashing import Coloring
from tally.operators import coloring as col
from tally.operators import estimates as est
from tally.operators import graph as g
from tally.operators import triangles as tri


def edges_df(spark, pairs):
    return spark.createDataFrame([(a, b) for a, b in pairs], "src BIGINT, dst BIGINT")


def brute_triangles(pairs):
    adj = {}
    for a, b in pairs:
        if a is None or b is None or a == b:
            continue
        adj.setdefault(a, set()).add(b)
        adj.setdefault(b, set()).add(a)
    out = set()
    for u in adj:
        for v in adj[u]:
            for w in adj[u] & adj[v]:
                out.add(tuple(sorted((u, v, w))))
    return out


def count(df, column):
    return df.select(column).first()[0]


COLORINGS = [Coloring(1237, 4513, 4), Coloring(5003, 911, 4), Coloring(7919, 2024, 4)]


def complete(n):
    return list(itertools.combinations(range(n), 2))


@pytest.mark.parametrize("n,expected", [(4, 4), (5, 10)])
def test_complete_graphs(spark, n, expected):
    s = g.simple_graph(edges_df(spark, complete(n)))
    assert count(tri.triangle_count(s), "triangles") == expected
    assert count(est.exact_by_colors(s, COLORINGS[0]), "triangles") == expected
    assert tri.triangle_listing(s).count() == expected


@pytest.mark.parametrize(
    "pairs",
    [
        [(1, 2), (2, 3), (3, 4)],
        [(0, i) for i in range(1, 6)],
        [(1, 2), (2, 3), (3, 4), (4, 1)],
        [],
    ],
    ids=["path", "star", "cycle4", "empty"],
)
def test_no_triangles_from_every_method(spark, pairs):
    s = g.simple_graph(edges_df(spark, pairs))
    assert count(tri.triangle_count(s), "triangles") == 0
    assert count(est.color_estimate(s, COLORINGS[0]), "estimate") == 0
    assert count(est.median_estimate(s, COLORINGS), "estimate") == 0.0
    assert count(est.partition_estimate(s, 4), "estimate") == 0
    assert count(est.exact_by_colors(s, COLORINGS[0]), "triangles") == 0
    runs = est.color_estimate_runs(s, COLORINGS).collect()
    assert sorted(r["run"] for r in runs) == [0, 1, 2] and all(r["estimate"] == 0 for r in runs)


def test_dirty_edges(spark):
    raw = edges_df(spark, [(1, 2), (2, 1), (2, 3), (1, 3), (1, 3), (3, 3), (None, 4), (5, None)])
    assert count(g.edge_count(raw), "n_edges") == 8
    s = g.simple_graph(raw)
    assert sorted(tuple(r) for r in s.collect()) == [(1, 2), (1, 3), (2, 3)]
    assert count(tri.triangle_count(s), "triangles") == 1
    q = g.edge_quality_report(raw).first()
    assert (q.n_rows, q.n_null, q.n_self_loops, q.n_simple_edges, q.n_extra_copies) == (8, 2, 1, 3, 2)


def test_extreme_ids(spark):
    s = g.simple_graph(edges_df(spark, [(-5, 0), (0, 2147483647), (2147483647, -5), (-(2**63), 2**63 - 1)]))
    assert count(tri.triangle_count(s), "triangles") == 1
    colors = [r["color"] for r in col.vertex_colors(s, COLORINGS[0]).collect()]
    assert all(0 <= c < 4 for c in colors)


def test_wheel_hub_bounded_lists(spark):
    rim = 50
    pairs = [(0, i) for i in range(1, rim + 1)] + [(i, i % rim + 1) for i in range(1, rim + 1)]
    s = g.simple_graph(edges_df(spark, pairs))
    assert count(tri.triangle_count(s), "triangles") == rim
    oriented, _, _ = tri.oriented_edges(s)
    longest = oriented.groupBy("u").count().agg(F.max("count")).first()[0]
    assert longest <= 3


def test_color_triple_filter(spark):
    s = g.simple_graph(edges_df(spark, [(0, 4), (4, 8), (0, 8)]))
    c = Coloring(1, 0, 4)
    rows = est.triangles_by_color_triple(s, c).collect()
    assert [(r.c1, r.c2, r.c3, r.triangles) for r in rows] == [(0, 0, 0, 1)]
    rep = est.triangles_by_color_triple_replicated(s, c).collect()
    assert [(r.c1, r.c2, r.c3, r.triangles) for r in rep] == [(0, 0, 0, 1)]
    assert col.color_triple_edges(s, c).count() == 3 * 4


def random_graph(seed, n=40, m=160):
    rnd = random.Random(seed)
    pairs = [(rnd.randrange(n), rnd.randrange(n)) for _ in range(m)]
    # a hub and odd rows: repeats, reversals, self-loops and NULL endpoints
    pairs += [(0, v) for v in range(1, n, 2)] + [(3, 3), (5, 2), (2, 5), (None, 1), (1, None)]
    return pairs


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_matches_brute_force_and_salting(spark, seed):
    pairs = random_graph(seed)
    want = brute_triangles(pairs)
    s = g.simple_graph(edges_df(spark, pairs))
    for min_chunk in (200_000, 1):
        got = {tuple(r) for r in tri.triangle_listing(s, min_chunk=min_chunk).collect()}
        assert got == want
        per_edge = {(r.src, r.dst): r.triangles for r in tri.triangles_per_edge(s, min_chunk=min_chunk).collect()}
        for (a, b), n in per_edge.items():
            assert n == sum(1 for t in want if a in t and b in t)
        per_vertex = {r.vertex: r.triangles for r in tri.triangles_per_vertex(s, min_chunk=min_chunk).collect()}
        for v, n in per_vertex.items():
            assert n == sum(1 for t in want if v in t)
    assert count(est.exact_by_colors(s, COLORINGS[1]), "triangles") == len(want)
    for parts in (1,):
        assert count(est.partition_estimate(s, parts), "estimate") == len(want)
    assert count(est.color_estimate(s, Coloring(17, 3, 1)), "estimate") == len(want)


def test_triple_counts_agree_between_methods(spark):
    s = g.simple_graph(edges_df(spark, random_graph(9, n=30, m=200)))
    a = sorted(tuple(r) for r in est.triangles_by_color_triple(s, COLORINGS[2]).collect())
    b = sorted(tuple(r) for r in est.triangles_by_color_triple_replicated(s, COLORINGS[2]).collect())
    assert a == b


def brute_trussness(pairs):
    edges = {tuple(sorted(p)) for p in pairs if None not in p and p[0] != p[1]}
    truss = {}
    k = 2
    remaining = set(edges)
    while remaining:
        changed = True
        while changed:
            changed = False
            adj = {}
            for a, b in remaining:
                adj.setdefault(a, set()).add(b)
                adj.setdefault(b, set()).add(a)
            weak = {e for e in remaining if len(adj[e[0]] & adj[e[1]]) < k - 1}
            if weak:
                for e in weak:
                    truss[e] = k
                remaining -= weak
                changed = True
        k += 1
    return truss


def test_trussness_matches_peeling(spark):
    pairs = random_graph(4, n=25, m=150) + complete(6)
    want = brute_trussness(pairs)
    s = g.simple_graph(edges_df(spark, pairs))
    got = {(r.src, r.dst): r.trussness for r in tri.edge_trussness(s).collect()}
    assert got == want


def test_trussness_with_values_written_into_the_triangles(spark):
    pairs = random_graph(6, n=25, m=150) + complete(6)
    for few in (0, 20):
        found = tri.edge_trussness(g.simple_graph(edges_df(spark, pairs)), few_edges=few).collect()
        assert {(r.src, r.dst): r.trussness for r in found} == brute_trussness(pairs)


def test_degrees_and_summary(spark):
    pairs = random_graph(5)
    s = g.simple_graph(edges_df(spark, pairs))
    deg = {r.vertex: r.degree for r in g.vertex_degrees(s).collect()}
    assert sum(deg.values()) == 2 * s.count()
    summ = g.graph_summary(s).first()
    assert summ.n_vertices == len(deg) and summ.max_degree == max(deg.values())
    empty = g.graph_summary(g.simple_graph(edges_df(spark, []))).first()
    assert (empty.n_vertices, empty.n_edges, empty.max_degree, empty.avg_degree) == (0, 0, 0, None)
    top = g.top_degree_vertices(s, 3).collect()
    third = sorted(deg.values(), reverse=True)[2]
    assert {r.vertex for r in top} == {v for v, d in deg.items() if d >= third}


def test_edge_sample_estimate(spark):
    from tally.operators.approx import approx_triangle_count

    pairs = random_graph(11, n=60, m=900)
    s = g.simple_graph(edges_df(spark, pairs))
    exact = len(brute_triangles(pairs))
    assert count(approx_triangle_count(s), "estimate") == float(exact)
    assert count(approx_triangle_count(s, fraction=1.0), "estimate") == float(exact)
    # the sample is a pure function of the seed
    a = count(approx_triangle_count(s, fraction=0.6, seed=3), "estimate")
    assert a == count(approx_triangle_count(s, fraction=0.6, seed=3), "estimate")
    with pytest.raises(ValueError):
        approx_triangle_count(s, fraction=0.0)


def test_results_ignore_row_order_and_partitioning(spark):
    from tally.operators import frequency as fq
    from tally.operators import sketch as sk
    from tally.functions.hashing import SketchSpec

    pairs = random_graph(13, n=50, m=400)
    base = edges_df(spark, pairs)
    shuffled = edges_df(spark, list(reversed(pairs))).repartition(11)
    a = sorted(tuple(r) for r in tri.triangle_listing(g.simple_graph(base)).collect())
    b = sorted(tuple(r) for r in tri.triangle_listing(g.simple_graph(shuffled)).collect())
    assert a == b
    assert count(est.median_estimate(g.simple_graph(base), COLORINGS), "estimate") == count(
        est.median_estimate(g.simple_graph(shuffled), COLORINGS), "estimate"
    )
    items = spark.createDataFrame([(v,) for v, _ in pairs if v is not None], "item BIGINT")
    spec = SketchSpec.from_seed(3, 3, 16)
    one = sorted(tuple(r) for r in sk.count_sketch(items.coalesce(1), spec).collect())
    many = sorted(tuple(r) for r in sk.count_sketch(items.repartition(9), spec).collect())
    assert one == many
    assert sorted(tuple(r) for r in fq.frequencies(items.coalesce(1)).collect()) == sorted(
        tuple(r) for r in fq.frequencies(items.repartition(5)).collect()
    )


def test_truss_summary_matches_peeling(spark):
    pairs = random_graph(4, n=25, m=150) + complete(6)
    truss = brute_trussness(pairs)
    want = []
    for k in sorted(set(truss.values())):
        inside = [e for e, t in truss.items() if t >= k]
        own = sum(t == k for t in truss.values())
        want.append((k, own, len(inside), len({v for e in inside for v in e}), k == max(truss.values())))
    got = tri.truss_summary(tri.edge_trussness(g.simple_graph(edges_df(spark, pairs))))
    assert sorted(tuple(r) for r in got.collect()) == want
    assert tri.truss_summary(tri.edge_trussness(g.simple_graph(edges_df(spark, [])))).count() == 0
