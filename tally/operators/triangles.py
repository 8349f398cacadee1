"""Exact triangle enumeration on a simple graph, distributed.

Method (degree-ordered edge iteration):

1. Order vertices by ``(degree, id)`` and orient every edge from its lower to
   its higher endpoint.  A vertex then has at most ``sqrt(2m)`` out-neighbours,
   because all of them have at least its degree and degrees sum to ``2m``; this
   bounds every adjacency list, hubs included.
2. Build out-adjacency lists ``N+(u)``, in that order, with one ``groupBy``.
3. For every oriented edge ``u -> v`` the triangles whose two lowest vertices
   are ``u`` and ``v`` are exactly ``N+(u) ∩ N+(v)``: each triangle is found once,
   at its lowest edge, without emitting any pair of neighbours.  All of ``N+(v)``
   comes after ``v``, so only the part of ``N+(u)`` after ``v`` is sent to ``v``.

The join that brings ``N+(v)`` to the edges is keyed by ``v``, whose in-degree is
unbounded for hubs, so it goes through ``salted_join``.  A list ``N+(u)`` is sent
once per entry, so lists whose work ``|N+(u)|^2`` is large are first dealt to
several tasks.  All steps take an
optional group key ``by``: vertices are then ``(*by, vertex)`` and each group is
an independent graph, which is how colour classes, edge parts and several
colourings are counted in one plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tally.operators.graph import vertex_degrees
from tally.checkpoint import materialize
from tally.operators.skew import DEFAULT_MIN_CHUNK, SALT, SALTS, hot_keys, rename_keys, salted_join


def oriented_edges(simple: DataFrame, by=(), min_chunk: int = DEFAULT_MIN_CHUNK, least_degree: int = 2):
    """``((*by, u, v, d_v), hot, max_degree)``: edges oriented by ``(degree, id)`` with the degree of
    their higher end, the hub list, and the largest degree when there is no hub (None otherwise).
    Edges with an end below ``least_degree`` are left out.

    The input edges and their degree table are written once to the checkpoint
    folder first: the edges feed the degrees and both endpoint joins, the
    degrees feed the hub list and both joins, and the deduplication (or the
    sampling hashes) upstream of them then runs once.
    """
    by = list(by)
    simple = materialize(simple, "edges")
    deg = materialize(vertex_degrees(simple, by), "degrees")
    hot = hot_keys(deg, by + ["vertex"], "degree", min_chunk)
    e = salted_join(
        simple,
        deg.select(*by, F.col("vertex").alias("src"), F.col("degree").alias("d_src")),
        by + ["src"],
        rename_keys(hot, {"vertex": "src"}),
        spread=["dst"],
    )
    e = salted_join(
        e,
        deg.select(*by, F.col("vertex").alias("dst"), F.col("degree").alias("d_dst")),
        by + ["dst"],
        rename_keys(hot, {"vertex": "dst"}),
        spread=["src"],
    )
    # an edge with an end of degree 1 closes no triangle
    e = e.where((F.col("d_src") >= least_degree) & (F.col("d_dst") >= least_degree))
    src_first = (F.col("d_src") < F.col("d_dst")) | (
        (F.col("d_src") == F.col("d_dst")) & (F.col("src") < F.col("dst"))
    )
    oriented = e.select(
        *by,
        F.when(src_first, F.col("src")).otherwise(F.col("dst")).alias("u"),
        F.when(src_first, F.col("dst")).otherwise(F.col("src")).alias("v"),
        F.greatest("d_src", "d_dst").alias("d_v"),
    )
    # with no hub the largest degree is below the chunk; it is only looked up in that case
    max_degree = deg.agg(F.coalesce(F.max("degree"), F.lit(0))).first()[0] if hot is None else None
    return oriented, hot, max_degree


def closing_vertices(simple: DataFrame, by=(), min_chunk: int = DEFAULT_MIN_CHUNK, least_degree: int = 2) -> DataFrame:
    """``(*by, u, v, common)``: for each oriented edge, the vertices closing a triangle on it.

    Every triangle appears exactly once, as ``(u, v, w)`` with ``w`` in ``common``.
    Edges closing no triangle may be missing or have an empty ``common``: a filter
    here would make Spark intersect the lists twice.  Triangles with a vertex
    below ``least_degree`` are left out.
    """
    by = list(by)
    oriented, hot, max_degree = oriented_edges(simple, by, min_chunk, least_degree)
    ordered = F.sort_array(F.collect_list(F.struct("d_v", "v")))
    # the lists are both sent and looked up: write them once
    adj = materialize(oriented.groupBy(*by, "u").agg(ordered["v"].alias("nu")), "out-lists")
    lists, size = adj, F.size("nu")
    # out-degrees never exceed degrees, so without a degree of min_chunk no list can be hot
    hot_u = None
    if max_degree is None or max_degree >= min_chunk:
        work = adj.select(*by, "u", (size.cast("bigint") * size).alias("work"))
        hot_u = hot_keys(work, by + ["u"], "work", min_chunk * min_chunk)
    if hot_u is not None:
        shares = F.coalesce(F.col(SALTS), F.lit(1))
        lists = adj.join(F.broadcast(hot_u), by + ["u"], "left").withColumn(SALT, F.explode(F.sequence(F.lit(0), shares - 1)))
        lists = lists.repartition(*by, "u", SALT)
    sent = lists.select("*", F.posexplode("nu").alias("place", "v")).where(F.col("place") < size - 1)
    if hot_u is not None:
        sent = sent.where(F.pmod("place", shares) == F.col(SALT))
    found = salted_join(
        sent.select(*by, "u", "v", F.slice("nu", F.col("place") + 2, size).alias("later")),
        adj.select(*by, F.col("u").alias("v"), F.col("nu").alias("nv")),
        by + ["v"],
        rename_keys(hot, {"vertex": "v"}),
        spread=["u"],
    )
    return found.select(*by, "u", "v", F.array_intersect("later", "nv").alias("common"))


def triangle_count(simple: DataFrame, min_chunk: int = DEFAULT_MIN_CHUNK) -> DataFrame:
    """``(triangles)``: exact count, 0 for a graph without triangles."""
    return closing_vertices(simple, min_chunk=min_chunk).agg(
        F.coalesce(F.sum(F.size("common").cast("bigint")), F.lit(0)).cast("bigint").alias("triangles")
    )


def triangles_by_group(simple: DataFrame, by, groups: DataFrame = None, min_chunk: int = DEFAULT_MIN_CHUNK):
    """``(*by, triangles)``: triangles inside each group; ``groups`` lists groups to keep at 0."""
    by = list(by)
    counts = (
        closing_vertices(simple, by, min_chunk)
        .groupBy(*by)
        .agg(F.sum(F.size("common").cast("bigint")).alias("triangles"))
    )
    if groups is None:
        return counts
    return groups.join(counts, by, "left").select(*by, F.coalesce("triangles", F.lit(0)).alias("triangles"))


def triangle_listing(simple: DataFrame, min_chunk: int = DEFAULT_MIN_CHUNK, least_degree: int = 2) -> DataFrame:
    """``(v1, v2, v3)``, ``v1 < v2 < v3``: every triangle once, but for those with a vertex below ``least_degree``."""
    t = F.sort_array(F.array("u", "v", "w"))
    closed = closing_vertices(simple, min_chunk=min_chunk, least_degree=least_degree).select("u", "v", F.explode("common").alias("w"))
    return closed.select(t[0].alias("v1"), t[1].alias("v2"), t[2].alias("v3"))


def triangles_per_vertex(simple: DataFrame, min_chunk: int = DEFAULT_MIN_CHUNK) -> DataFrame:
    """``(vertex, triangles)`` for every vertex with an edge, zeros included."""
    return _vertex_triangles(simple, min_chunk).select("vertex", "triangles")


def _vertex_triangles(simple: DataFrame, min_chunk: int) -> DataFrame:
    """``(vertex, degree, triangles)`` for every vertex with an edge."""
    simple = materialize(simple, "edges")
    n = F.size("common").cast("bigint")
    hit = lambda vertex, times: F.struct(vertex.alias("vertex"), times.alias("t"))
    ends = F.array(hit(F.col("u"), n), hit(F.col("v"), n))
    closing = F.transform("common", lambda w: hit(w, F.lit(1).cast("bigint")))
    hits = (
        closing_vertices(simple, min_chunk=min_chunk)
        .select(F.inline(F.concat(ends, closing)))
        .groupBy("vertex")
        .agg(F.sum("t").alias("triangles"))
    )
    return (
        vertex_degrees(simple)
        .join(hits, "vertex", "left")
        .select("vertex", "degree", F.coalesce("triangles", F.lit(0)).alias("triangles"))
    )


def triangles_per_edge(simple: DataFrame, min_chunk: int = DEFAULT_MIN_CHUNK) -> DataFrame:
    """``(src, dst, triangles)``: the support (common neighbours) of every edge."""
    simple = materialize(simple, "edges")
    u, v, one = F.col("u"), F.col("v"), F.lit(1).cast("bigint")

    def hit(a, b, times):
        return F.struct(F.least(a, b).alias("src"), F.greatest(a, b).alias("dst"), times.alias("t"))

    closed = F.array(hit(u, v, F.size("common").cast("bigint")))
    sides = F.transform("common", lambda w: hit(u, w, one)), F.transform("common", lambda w: hit(v, w, one))
    hits = (
        closing_vertices(simple, min_chunk=min_chunk)
        .select(F.inline(F.concat(closed, *sides)))
        .groupBy("src", "dst")
        .agg(F.sum("t").alias("triangles"))
    )
    return simple.join(hits, ["src", "dst"], "left").select(
        "src", "dst", F.coalesce("triangles", F.lit(0)).alias("triangles")
    )


def local_clustering(simple: DataFrame, min_chunk: int = DEFAULT_MIN_CHUNK) -> DataFrame:
    """``(vertex, degree, triangles, clustering)``; clustering is NULL below degree 2."""
    d = F.col("degree")
    return (
        _vertex_triangles(simple, min_chunk)
        .select(
            "vertex",
            "degree",
            "triangles",
            F.when(d >= 2, F.col("triangles").cast("double") / (d * (d - 1) / 2)).alias("clustering"),
        )
    )


def global_transitivity(simple: DataFrame, min_chunk: int = DEFAULT_MIN_CHUNK) -> DataFrame:
    """``(triangles, wedges, transitivity)``: ``3 * triangles / wedges``, NULL without wedges."""
    from tally.operators.graph import wedge_count

    t = triangle_count(simple, min_chunk).scalar()
    return wedge_count(simple).select(
        t.alias("triangles"),
        "wedges",
        F.when(F.col("wedges") > 0, (3 * t).cast("double") / F.col("wedges").cast("double")).alias("transitivity"),
    )


#: The sides of a triangle ``(v1, v2, v3)``.
SIDES = (("v1", "v2"), ("v1", "v3"), ("v2", "v3"))


#: Up to this many fallen edges are looked up beside the stored triangles instead of written into them.
FEW_EDGES = 200_000


def edge_trussness(simple: DataFrame, checkpoint=None, min_chunk: int = DEFAULT_MIN_CHUNK, few_edges: int = FEW_EDGES):
    """``(src, dst, trussness)``: the largest ``k`` whose k-truss holds the edge.

    Uses the local h-index iteration (Sariyüce et al.): start from each edge's
    support and repeatedly replace it by the h-index of
    ``min(value of the other two edges)`` over the edge's triangles.  Values only
    fall, and the fixed point is ``trussness - 2``.

    A triangle is one row with the values of its sides.  No value can fall below
    the smallest support, so a triangle with a side that low can't lift another
    edge and is set aside.  After the first round only edges that share a triangle
    with an edge that has just fallen below them are computed again, so a round
    moves data for the edges it may change, not for the whole graph.  Rounds
    stop when no value falls.  ``checkpoint`` is a function that materialises a
    DataFrame and cuts its lineage (by default a written table in the checkpoint
    folder); it keeps the plan size constant across rounds.
    """
    cp = checkpoint or materialize
    simple = cp(simple)
    triangles = cp(triangle_listing(simple, min_chunk))
    ends = F.array(*[F.struct(F.col(a).alias("src"), F.col(b).alias("dst")) for a, b in SIDES])
    values = cp(triangles.select(F.inline(ends)).groupBy("src", "dst").agg(F.count(F.lit(1)).alias("value")))
    least = values.agg(F.min("value")).first()[0]
    known = simple.select("src", "dst", F.lit(0).cast("bigint").alias("value"))
    if least is not None:
        rising = values.where(F.col("value") > least)
        for i, (a, b) in enumerate(SIDES):
            triangles = triangles.join(rising.toDF(a, b, f"t{i}"), [a, b])
        lasting = _settled_sides(cp(triangles), least, cp, few_edges)
        known = known.unionByName(values.withColumn("value", F.lit(least))).unionByName(lasting)
    return known.groupBy("src", "dst").agg((F.max("value") + 2).cast("int").alias("trussness"))


def _settled_sides(triangles: DataFrame, least: int, cp, few_edges: int) -> DataFrame:
    """``(src, dst, value)``: final values of the edges above ``least``, once per triangle that they are in.

    ``triangles`` has the sides' first values in ``t0`` to ``t2``.
    """
    sides = F.inline(
        F.array(*[F.struct(F.col(a).alias("src"), F.col(b).alias("dst"), F.col(f"t{i}").alias("value")) for i, (a, b) in enumerate(SIDES)])
    )
    low = F.least("t0", "t1", "t2")
    down = Window.partitionBy("src", "dst").orderBy(F.col("low").desc()).rowsBetween(Window.unboundedPreceding, 0)
    current, fallen, shaken = triangles, None, None
    while True:
        given = current.where(low > least).select(sides, low.alias("low"))
        given = given.repartition("src", "dst") if shaken is None else given.join(shaken, ["src", "dst"], "left_semi")
        counted = given.groupBy("src", "dst", "value", "low").agg(F.count(F.lit(1)).alias("n"))
        reached = counted.select("src", "dst", "value", F.least("low", F.sum("n").over(down)).alias("h"))
        reached = reached.groupBy("src", "dst", "value").agg(F.greatest(F.max("h"), F.lit(least)).alias("h"))
        moved = cp(reached.where(F.col("h") < F.col("value")).select("src", "dst", F.col("h").alias("value"), F.lit(True).alias("now")))
        if moved.isEmpty():
            return current.where(low > least).select(sides)
        if fallen is not None:
            both = moved.unionByName(fallen.withColumn("now", F.lit(False)))
            moved = cp(both.groupBy("src", "dst").agg(F.min("value").alias("value"), F.bool_or("now").alias("now")))
        fallen = moved
        current = triangles.where(low > least)
        for i, (a, b) in enumerate(SIDES):
            current = current.join(fallen.toDF(a, b, f"f{i}", f"now{i}"), [a, b], "left")
        fell = [F.when(F.col(f"now{i}"), F.col(f"f{i}")).alias(f"fell{i}") for i in range(3)]
        current = current.select("v1", "v2", "v3", *[F.coalesce(f"f{i}", f"t{i}").alias(f"t{i}") for i in range(3)], *fell)
        if fallen.count() > few_edges:
            triangles = current = cp(current)
            fallen = None
        # an edge may follow a side that has just fallen below it
        lowest = F.least("fell0", "fell1", "fell2")
        touched = current.where(lowest.isNotNull()).select(sides, lowest.alias("lowest"))
        shaken = cp(touched.where(F.col("value") > F.col("lowest")).select("src", "dst").distinct())


def truss_summary(trussness: DataFrame) -> DataFrame:
    """``(trussness, n_edges, truss_edges, truss_vertices, is_largest)`` from ``(src, dst, trussness)``.

    A k-truss holds the edges of trussness k or more, and a vertex is in it when
    its highest edge is.  Both are therefore running sums, from the top, over
    counts with one row per trussness value.
    """
    trussness = materialize(trussness, "trussness")
    edges = trussness.groupBy("trussness").agg(F.count(F.lit(1)).alias("n_edges"))
    highest = (
        trussness.select(F.explode(F.array("src", "dst")).alias("vertex"), "trussness")
        .groupBy("vertex")
        .agg(F.max("trussness").alias("trussness"))
    )
    vertices = highest.groupBy("trussness").agg(F.count(F.lit(1)).alias("n_vertices"))
    down = Window.orderBy(F.col("trussness").desc()).rowsBetween(Window.unboundedPreceding, 0)
    return edges.join(vertices, "trussness", "left").select(
        "trussness",
        "n_edges",
        F.sum("n_edges").over(down).alias("truss_edges"),
        F.sum(F.coalesce("n_vertices", F.lit(0))).over(down).alias("truss_vertices"),
        (F.count(F.lit(1)).over(down) == 1).alias("is_largest"),
    )
