"""How many rows the graph operators handle, on small graphs with known answers."""

from itertools import combinations

from pyspark.sql import functions as F

from tally.checkpoint import materialize
from tally.operators import accuracy, communities, suggestions
from tally.operators import triangles as tri

CLIQUE = list(combinations(range(7), 2))
#: Triangles that hang on the clique by one vertex.
HANGING = [pair for i in range(7) for pair in ((i, 10 + i), (i, 20 + i), (10 + i, 20 + i))]


def graph(spark, pairs):
    return spark.createDataFrame(pairs, "src long, dst long")


def test_only_the_later_part_of_a_list_is_sent(spark, monkeypatch):
    sent = []

    def join(big, small, *args, **more):
        sent.append(big)
        return big.join(small, args[0])

    monkeypatch.setattr(tri, "salted_join", join)
    assert tri.triangle_count(graph(spark, CLIQUE)).first()[0] == 35
    lists = [c for c, kind in sent[-1].dtypes if kind.startswith("array")]
    assert sent[-1].agg(F.sum(sum(F.size(c) for c in lists))).first()[0] == 35


def test_settled_triangles_leave_the_trussness_rounds(spark):
    left = []

    def written(df):
        df = materialize(df)
        if "v3" in df.columns:
            left.append(df.count())
        return df

    found = tri.edge_trussness(graph(spark, CLIQUE + HANGING), checkpoint=written).collect()
    assert {(r.src, r.dst): r.trussness for r in found} == dict.fromkeys(CLIQUE, 7) | dict.fromkeys(HANGING, 3)
    assert left[:2] == [42, 35]


def test_later_trussness_rounds_leave_unchanged_edges_alone(spark):
    rows = []

    def written(df):
        df = materialize(df)
        rows.append(df.count())
        return df

    cliques = [(100 * i + a, 100 * i + b) for i in range(10) for a, b in CLIQUE]
    # a patch of triangles that comes apart from its rim, one ring a round
    steps = ((0, 1), (1, 0), (1, 1))
    patch = [(5000 + 10 * x + y, 5000 + 10 * (x + i) + y + j) for x in range(7) for y in range(7) for i, j in steps if x + i < 7 and y + j < 7]
    found = tri.edge_trussness(graph(spark, cliques + patch), checkpoint=written).collect()
    assert {(r.src, r.dst): r.trussness for r in found} == dict.fromkeys(cliques, 7) | dict.fromkeys(patch, 3)
    assert len(rows) > 8 and max(rows[4:]) < len(cliques)


def test_truss_summary_of_settled_edges(spark):
    found = tri.truss_summary(tri.edge_trussness(graph(spark, CLIQUE + HANGING + [(30, 31)]))).collect()
    assert sorted(tuple(r) for r in found) == [(2, 1, 43, 23, False), (3, 21, 42, 21, False), (7, 21, 21, 7, True)]


def test_accuracy_lists_the_triangles_once(spark, monkeypatch):
    rows = []

    def written(df, name="stage"):
        df = materialize(df, name)
        rows.append(df.count())
        return df

    for module in (tri, accuracy):
        monkeypatch.setattr(module, "materialize", written, raising=False)
    params = spark.createDataFrame([("color", i, 3 + i, 5, 1, 1, 2147483647) for i in range(5)], "family string, row_id int, a long, b long, ga long, gb long, prime long")
    found = accuracy.triangle_accuracy(graph(spark, CLIQUE), params, (1, 2)).collect()
    assert {r.exact for r in found} == {35} and len(found) == 4 and max(rows) == len(CLIQUE)


def test_communities_skip_vertices_outside_any_truss(spark, monkeypatch):
    rows = []

    def written(df, name="stage"):
        df = materialize(df, name)
        rows.append(df.count())
        return df

    monkeypatch.setattr(communities, "materialize", written)
    assert communities.truss_triangles(graph(spark, CLIQUE + HANGING), 4).count() == 35 and rows[0] == 35


def test_each_pair_of_neighbours_is_listed_once(spark):
    links = spark.createDataFrame([(1, 4, i, 0) for i in (5, 6, 7, 8)], "centre long, degree long, end long, hubs int")
    pairs = suggestions._neighbour_pairs(links, []).collect()
    assert sorted((r.vertex, r.suggested) for r in pairs) == list(combinations((5, 6, 7, 8), 2))
