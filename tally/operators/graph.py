"""Graph cleaning and degree statistics.

An edge table is any DataFrame with two BIGINT endpoint columns.  Input may be
dirty: NULL endpoints, self-loops, repeats and both orientations of one edge.
``simple_graph`` is the one place that cleans it; every graph operator works on
its output, a set of undirected edges ``src < dst``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tally.checkpoint import materialize


def edge_count(edges: DataFrame) -> DataFrame:
    """``(n_edges)``: raw rows, counting NULLs, self-loops and repeats alike."""
    return edges.agg(F.count(F.lit(1)).alias("n_edges"))


def simple_graph(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(src, dst)`` with ``src < dst``: each undirected edge once.

    Rows with a NULL endpoint and self-loops are dropped; orientation and
    repeats are forgotten.  The ``distinct`` runs as a partial aggregate before
    its shuffle, so an edge repeated many times costs one row per task.
    """
    s, d = F.col(src), F.col(dst)
    return (
        edges.where(s.isNotNull() & d.isNotNull() & (s != d))
        .select(F.least(s, d).alias("src"), F.greatest(s, d).alias("dst"))
        .distinct()
    )


def edge_quality_report(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """One row: rows, NULL-endpoint rows, self-loops, simple edges and extra copies."""
    s, d = F.col(src), F.col(dst)
    has_null = s.isNull() | d.isNull()
    raw = edges.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(has_null).alias("n_null"),
        F.count_if(~has_null & (s == d)).alias("n_self_loops"),
        F.count_if(~has_null & (s != d)).alias("n_proper"),
    )
    n_simple = simple_graph(edges, src, dst).agg(F.count(F.lit(1))).scalar()
    return raw.select(
        "n_rows",
        "n_null",
        "n_self_loops",
        n_simple.alias("n_simple_edges"),
        (F.col("n_proper") - n_simple).alias("n_extra_copies"),
    )


def vertex_degrees(simple: DataFrame, by=()) -> DataFrame:
    """``(*by, vertex, degree)`` of a simple graph; hubs are pre-aggregated per task."""
    by = list(by)
    return (
        simple.select(*by, F.explode(F.array("src", "dst")).alias("vertex"))
        .groupBy(*by, "vertex")
        .agg(F.count(F.lit(1)).alias("degree"))
    )


def graph_summary(simple: DataFrame) -> DataFrame:
    """One row: vertices, edges, maximum and mean degree (NULL mean when empty)."""
    deg = vertex_degrees(simple)
    return deg.agg(
        F.count(F.lit(1)).alias("n_vertices"),
        F.expr("coalesce(sum(degree), 0) div 2").alias("n_edges"),
        F.coalesce(F.max("degree"), F.lit(0)).cast("bigint").alias("max_degree"),
        F.try_divide(F.sum("degree").cast("double"), F.count(F.lit(1)).cast("double")).alias("avg_degree"),
    )


def degree_distribution(simple: DataFrame) -> DataFrame:
    """``(degree, n_vertices)``: how many vertices have each degree."""
    return vertex_degrees(simple).groupBy("degree").agg(F.count(F.lit(1)).alias("n_vertices"))


def top_with_ties(df: DataFrame, value: str, k: int, rank_col: str = "rank") -> DataFrame:
    """Rows whose ``value`` is at least the ``k``-th largest, with a shared rank.

    ``rank = 1 + (rows with a strictly larger value)``.  The threshold comes
    from a top-``k`` scan (each task keeps ``k`` rows); ranks are computed on the
    histogram of the at most ``k`` distinct qualifying values, so no task ever
    holds the tied rows together, however many there are.  ``df`` is read
    three times: pass a written table when it is costly to compute.
    """
    if k < 1:
        raise ValueError(f"K must be at least 1, got {k}")
    kth = df.select(value).orderBy(F.col(value).desc()).limit(k).agg(F.min(value)).scalar()
    top = df.where(F.col(value) >= kth)
    hist = top.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    ranks = hist.select(
        value,
        (
            F.coalesce(
                F.sum("_n").over(
                    Window.orderBy(F.col(value).desc()).rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            )
            + 1
        ).alias(rank_col),
    )
    return top.join(F.broadcast(ranks), value)


def top_degree_vertices(simple: DataFrame, k: int = 20) -> DataFrame:
    """``(vertex, degree, rank)`` for vertices at or above the ``k``-th largest degree.

    The degree table is read three times, so it is written once first.
    """
    degrees = materialize(vertex_degrees(simple), "degrees")
    return top_with_ties(degrees, "degree", k).select("vertex", "degree", "rank")


def wedge_count(simple: DataFrame) -> DataFrame:
    """``(wedges)``: sum of ``d * (d - 1) / 2`` over vertices."""
    return vertex_degrees(simple).agg(
        F.expr("coalesce(sum(cast(degree * (degree - 1) div 2 as decimal(38, 0))), 0)").cast("bigint").alias("wedges")
    )
