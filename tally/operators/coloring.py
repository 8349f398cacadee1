"""Vertex colourings and edge parts: the sampling steps of the estimators.

A colouring maps every vertex to one of C colours with the modular hash of
``tally.functions.hashing``; an edge part assigns every edge to one of C parts
with a seeded MD5 of the edge.  Both are pure column expressions, so sampling
costs no shuffle: the hashes run inside the scan's code-generated stage.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.functions.hashing import Coloring, color_of, edge_part, mod_hash


def vertex_colors(simple: DataFrame, coloring: Coloring) -> DataFrame:
    """``(vertex, color)`` for every endpoint of the simple graph."""
    return (
        simple.select(F.explode(F.array("src", "dst")).alias("vertex"))
        .distinct()
        .select("vertex", color_of(F.col("vertex"), coloring).alias("color"))
    )


def monochromatic_edges(simple: DataFrame, coloring: Coloring) -> DataFrame:
    """``(color, src, dst)`` for the edges whose endpoints share a colour."""
    cs, cd = color_of(F.col("src"), coloring), color_of(F.col("dst"), coloring)
    return simple.where(cs == cd).select(cs.alias("color"), "src", "dst")


def monochromatic_edges_runs(simple: DataFrame, colorings: Sequence[Coloring]) -> DataFrame:
    """``(run, color, src, dst)``: the same-colour edges of several colourings in one pass.

    The coefficients are an inline array literal, exploded per edge, so the R
    colourings share one scan and no join.
    """
    runs = F.array(
        *[
            F.struct(
                F.lit(j).alias("run"),
                F.lit(c.a).cast("bigint").alias("a"),
                F.lit(c.b).cast("bigint").alias("b"),
                F.lit(c.colors).cast("bigint").alias("m"),
                F.lit(c.prime).cast("bigint").alias("p"),
            )
            for j, c in enumerate(colorings)
        ]
    )
    x = simple.select("src", "dst", F.explode(runs).alias("r"))
    cs = mod_hash(F.col("src"), F.col("r.a"), F.col("r.b"), F.col("r.m"), F.col("r.p")).cast("int")
    cd = mod_hash(F.col("dst"), F.col("r.a"), F.col("r.b"), F.col("r.m"), F.col("r.p")).cast("int")
    return x.where(cs == cd).select(F.col("r.run").cast("int").alias("run"), cs.alias("color"), "src", "dst")


def color_triple_edges(simple: DataFrame, coloring: Coloring) -> DataFrame:
    """``(c1, c2, c3, src, dst)``: each edge under the C sorted triples ``(h(src), h(dst), i)``."""
    t = F.array_sort(
        F.array(color_of(F.col("src"), coloring), color_of(F.col("dst"), coloring), F.col("i"))
    )
    return simple.select(
        "src", "dst", F.explode(F.sequence(F.lit(0), F.lit(coloring.colors - 1))).alias("i")
    ).select(t[0].alias("c1"), t[1].alias("c2"), t[2].alias("c3"), "src", "dst")


def edge_partitions(simple: DataFrame, parts: int, seed: int = 42) -> DataFrame:
    """``(part, src, dst)``: every edge in exactly one of ``parts`` seeded parts."""
    if parts < 1:
        raise ValueError(f"the number of parts C must be at least 1, got {parts}")
    return simple.select(edge_part(F.col("src"), F.col("dst"), parts, seed).alias("part"), "src", "dst")


def color_class_balance(simple: DataFrame, coloring: Coloring) -> DataFrame:
    """``(color, n_vertices, n_edges)`` for every colour, empty ones included."""
    spark = simple.sparkSession
    colors = spark.range(coloring.colors).select(F.col("id").cast("int").alias("color"))
    nv = vertex_colors(simple, coloring).groupBy("color").agg(F.count(F.lit(1)).alias("n_vertices"))
    ne = monochromatic_edges(simple, coloring).groupBy("color").agg(F.count(F.lit(1)).alias("n_edges"))
    return (
        colors.join(nv, "color", "left")
        .join(ne, "color", "left")
        .select("color", F.coalesce("n_vertices", F.lit(0)).alias("n_vertices"), F.coalesce("n_edges", F.lit(0)).alias("n_edges"))
    )


def partition_balance(simple: DataFrame, parts: int, seed: int = 42) -> DataFrame:
    """``(part, n_edges)`` for every part, empty ones included."""
    spark = simple.sparkSession
    all_parts = spark.range(parts).select(F.col("id").cast("int").alias("part"))
    counts = edge_partitions(simple, parts, seed).groupBy("part").agg(F.count(F.lit(1)).alias("n_edges"))
    return all_parts.join(counts, "part", "left").select("part", F.coalesce("n_edges", F.lit(0)).alias("n_edges"))
