"""Overlapping communities of a graph: edges linked through shared triangles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.checkpoint import materialize
from tally.operators.components import connected_components
from tally.operators.skew import DEFAULT_MIN_CHUNK
from tally.operators.triangles import triangle_listing

SIDES = {"v1v2": ("v1", "v2"), "v1v3": ("v1", "v3"), "v2v3": ("v2", "v3")}


def _edge(side: str):
    src, dst = SIDES[side]
    return F.struct(F.col(src).alias("src"), F.col(dst).alias("dst"))


def truss_triangles(simple: DataFrame, k: int, min_chunk: int = DEFAULT_MIN_CHUNK) -> DataFrame:
    """``(v1, v2, v3)``: the triangles of the ``k``-truss, in which every edge has at least ``k - 2`` of them.

    Edges with too few triangles are taken out, with their triangles, until none is left.
    """
    if k < 3:
        raise ValueError(f"every edge is in the 2-truss, with or without triangles; k must be at least 3, got {k}")
    # a vertex of the truss has k - 1 neighbours or more
    triangles = materialize(triangle_listing(simple, min_chunk, least_degree=k - 1), "triangles")
    while True:
        support = triangles.select(F.explode(F.array(*map(_edge, SIDES))).alias("edge")).groupBy("edge").count()
        weak = materialize(support.where(F.col("count") < k - 2).select("edge"), "weak-edges")
        if weak.isEmpty():
            return triangles
        for side in SIDES:
            triangles = triangles.join(weak, _edge(side) == F.col("edge"), "left_anti")
        triangles = materialize(triangles, "triangles")


def triangle_communities(simple: DataFrame, k: int = 4, min_chunk: int = DEFAULT_MIN_CHUNK) -> DataFrame:
    """``(community_src, community_dst, vertex, degree)``: the members of each community of the ``k``-truss.

    Two edges are in one community if a chain of triangles of the truss leads
    from one to the other, each sharing an edge with the next.  A community is
    named by its smallest edge; ``degree`` counts its edges at the vertex.
    """
    first, *others = map(_edge, SIDES)
    links = truss_triangles(simple, k, min_chunk).select(first.alias("a"), F.explode(F.array(*others)).alias("b"))
    found = connected_components(links, "communities")
    ends = found.select("component", F.explode(F.array("node.src", "node.dst")).alias("vertex"))
    members = ends.groupBy("component", "vertex").agg(F.count("*").alias("degree"))
    return members.select(F.col("component.src").alias("community_src"), F.col("component.dst").alias("community_dst"), "vertex", "degree")
