"""Triangle counts restricted to colour classes, edge parts and colour triples.

These are the sampling estimators and the exact colour-triple count.  Each is
one plan: the sample is a column expression (``tally.operators.coloring``), the
per-group counts come from the grouped triangle enumeration of
``tally.operators.triangles``, and the final sum, scale or median is a global
aggregate over at most C (or R) rows.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.functions.hashing import Coloring, color_of
from tally.operators.coloring import color_triple_edges, edge_partitions, monochromatic_edges, monochromatic_edges_runs
from tally.operators.skew import DEFAULT_MIN_CHUNK
from tally.operators.triangles import closing_vertices, triangles_by_group


def _ids(spark, n: int, name: str) -> DataFrame:
    return spark.range(n).select(F.col("id").cast("int").alias(name))


def triangles_by_color(simple: DataFrame, coloring: Coloring, min_chunk: int = DEFAULT_MIN_CHUNK) -> DataFrame:
    """``(color, triangles)``: triangles whose three vertices all have that colour, zeros kept.

    Edges of different colour classes share no vertex, so the same-colour
    subgraph is counted with the colour as the group key.
    """
    mono = monochromatic_edges(simple, coloring)
    groups = _ids(simple.sparkSession, coloring.colors, "color")
    return triangles_by_group(mono, ["color"], groups, min_chunk)


def color_estimate(simple: DataFrame, coloring: Coloring, min_chunk: int = DEFAULT_MIN_CHUNK) -> DataFrame:
    """``(estimate)``: ``C^2`` times the same-colour triangles; exact when C = 1."""
    c2 = coloring.colors * coloring.colors
    return triangles_by_color(simple, coloring, min_chunk).agg(
        (F.coalesce(F.sum("triangles"), F.lit(0)) * F.lit(c2)).cast("bigint").alias("estimate")
    )


def color_estimate_runs(simple: DataFrame, colorings: Sequence[Coloring], min_chunk: int = DEFAULT_MIN_CHUNK) -> DataFrame:
    """``(run, estimate)`` for R colourings counted together, runs without triangles at 0."""
    if not colorings:
        raise ValueError("the number of runs R must be at least 1")
    sizes = {c.colors for c in colorings}
    if len(sizes) != 1:
        raise ValueError("all runs must use the same number of colours")
    c2 = sizes.pop() ** 2
    mono = monochromatic_edges_runs(simple, colorings).select("run", "src", "dst")
    runs = _ids(simple.sparkSession, len(colorings), "run")
    return triangles_by_group(mono, ["run"], runs, min_chunk).select(
        "run", (F.col("triangles") * F.lit(c2)).cast("bigint").alias("estimate")
    )


def triangles_by_color_runs(simple: DataFrame, colorings: Sequence[Coloring], min_chunk: int = DEFAULT_MIN_CHUNK) -> DataFrame:
    """``(run, color, triangles)``: the same-colour triangles of every colour of every run, zeros kept."""
    if not colorings:
        raise ValueError("the number of runs R must be at least 1")
    colors = colorings[0].colors
    spark = simple.sparkSession
    mono = monochromatic_edges_runs(simple, colorings)
    # every (run, colour) pair, numbered densely
    groups = spark.range(len(colorings) * colors).select(
        (F.col("id") / F.lit(colors)).cast("int").alias("run"),
        F.pmod(F.col("id"), F.lit(colors)).cast("int").alias("color"),
    )
    return triangles_by_group(mono, ["run", "color"], groups, min_chunk)


def median_estimate(simple: DataFrame, colorings: Sequence[Coloring], min_chunk: int = DEFAULT_MIN_CHUNK) -> DataFrame:
    """``(runs, estimate)``: the median of the run estimates (mean of the middle two for even R)."""
    return color_estimate_runs(simple, colorings, min_chunk).agg(
        F.lit(len(colorings)).cast("int").alias("runs"),
        F.median(F.col("estimate").cast("double")).alias("estimate"),
    )


def triangles_by_partition(simple: DataFrame, parts: int, seed: int = 42, min_chunk: int = DEFAULT_MIN_CHUNK) -> DataFrame:
    """``(part, triangles)``: triangles whose three edges lie in one seeded part, zeros kept."""
    tagged = edge_partitions(simple, parts, seed)
    groups = _ids(simple.sparkSession, parts, "part")
    return triangles_by_group(tagged, ["part"], groups, min_chunk)


def partition_estimate(simple: DataFrame, parts: int, seed: int = 42, min_chunk: int = DEFAULT_MIN_CHUNK) -> DataFrame:
    """``(estimate)``: ``C^2`` times the triangles inside parts; exact when C = 1."""
    return triangles_by_partition(simple, parts, seed, min_chunk).agg(
        (F.coalesce(F.sum("triangles"), F.lit(0)) * F.lit(parts * parts)).cast("bigint").alias("estimate")
    )


def layout_partition_estimate(simple: DataFrame, parts: int, freeze=None, min_chunk: int = DEFAULT_MIN_CHUNK) -> DataFrame:
    """``(colors, estimate)`` using Spark's own physical partitions as the random parts.

    The edges are dealt round-robin into a multiple of ``parts`` physical
    partitions (about as many as a shuffle makes) and tagged with their
    partition id modulo ``parts``.  Each part is thus a union of
    partitions filled by Spark's own round-robin, and the answer depends on the
    row layout, as a per-partition count does; but no part is squeezed into a
    single task, and the per-part counts run as one grouped, distributed
    triangle count.  ``freeze`` materialises the tagged table (for example a
    reliable checkpoint) so that recomputing a stage cannot move edges between
    parts.
    """
    if parts < 1:
        raise ValueError(f"the number of parts C must be at least 1, got {parts}")
    per_part = max(1, int(simple.sparkSession.conf.get("spark.sql.shuffle.partitions")) // parts)
    tagged = simple.repartition(parts * per_part).select(
        F.pmod(F.spark_partition_id(), F.lit(parts)).alias("part"), "src", "dst"
    )
    if freeze is not None:
        tagged = freeze(tagged)
    counts = triangles_by_group(tagged, ["part"], None, min_chunk)
    return counts.agg(
        F.lit(parts).cast("int").alias("colors"),
        (F.coalesce(F.sum("triangles"), F.lit(0)) * F.lit(parts * parts)).cast("bigint").alias("estimate"),
    )


def triangles_by_color_triple(simple: DataFrame, coloring: Coloring, min_chunk: int = DEFAULT_MIN_CHUNK) -> DataFrame:
    """``(c1, c2, c3, triangles)``: triangles by the sorted colours of their vertices.

    Each triangle is listed once and tagged with its colours (a hash, no join),
    so nothing is replicated; triples without triangles give no row.
    """
    closed = closing_vertices(simple, min_chunk=min_chunk).select("u", "v", F.explode("common").alias("w"))
    t = F.array_sort(F.array(*[color_of(F.col(x), coloring) for x in ("u", "v", "w")]))
    return (
        closed.select(t[0].alias("c1"), t[1].alias("c2"), t[2].alias("c3"))
        .groupBy("c1", "c2", "c3")
        .agg(F.count(F.lit(1)).alias("triangles"))
    )


def triangles_by_color_triple_replicated(simple: DataFrame, coloring: Coloring, min_chunk: int = DEFAULT_MIN_CHUNK) -> DataFrame:
    """The same counts by the two-round replication method.

    Every edge is sent to the C triples it can belong to; inside each triple's
    edge set only triangles whose sorted vertex colours equal the triple are
    counted, so a triangle is counted under exactly one key.  This costs C
    copies of the edge table and is kept to cross-check the direct method.
    """
    rep = color_triple_edges(simple, coloring)
    closed = closing_vertices(rep, ["c1", "c2", "c3"], min_chunk).select(
        "c1", "c2", "c3", "u", "v", F.explode("common").alias("w")
    )
    t = F.array_sort(F.array(*[color_of(F.col(x), coloring) for x in ("u", "v", "w")]))
    match = (t[0] == F.col("c1")) & (t[1] == F.col("c2")) & (t[2] == F.col("c3"))
    return closed.where(match).groupBy("c1", "c2", "c3").agg(F.count(F.lit(1)).alias("triangles"))


def exact_by_colors(simple: DataFrame, coloring: Coloring, min_chunk: int = DEFAULT_MIN_CHUNK) -> DataFrame:
    """``(triangles)``: the sum over colour triples, the exact count for any colouring."""
    return triangles_by_color_triple(simple, coloring, min_chunk).agg(
        F.coalesce(F.sum("triangles"), F.lit(0)).cast("bigint").alias("triangles")
    )
