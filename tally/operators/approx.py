"""Quick answers within a stated margin: triangles from an edge sample, and frequent items."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.checkpoint import materialize
from tally.functions.hashing import edge_digest
from tally.operators.triangles import triangle_count

#: Values that a frequent-items sketch tracks: its counts are too high by 0.03 % of the items at most.
TRACKED = 10_000


def triangle_sample_estimate(simple: DataFrame, fraction: float, seed: int = 42) -> DataFrame:
    """``(n_edges, n_sampled, sample_triangles, estimate)`` from a seeded sample of the edges.

    An edge is kept when its seeded digest lies in the lowest ``fraction`` of all
    32-bit numbers, so every triangle survives with probability ``fraction^3``
    and the scaled count is unbiased.  A fraction of 1 keeps all edges and is
    exact; how far a smaller one may stray depends on the number of triangles.
    """
    if not 0.0 < fraction <= 1.0:
        raise ValueError(f"the sample fraction must lie in (0, 1], got {fraction}")
    sampled = edge_digest("src", "dst", seed) < F.lit(fraction * 2**32)
    edges = materialize(simple.withColumn("sampled", sampled), "sampled-edges")
    found = triangle_count(edges.where("sampled").select("src", "dst")).scalar()
    return edges.agg(F.count(F.lit(1)).alias("n_edges"), F.count_if("sampled").alias("n_sampled")).select(
        "n_edges",
        "n_sampled",
        found.alias("sample_triangles"),
        (found.cast("double") / F.lit(fraction**3)).alias("estimate"),
    )


def approx_triangle_count(simple: DataFrame, fraction: float = 1.0, seed: int = 42) -> DataFrame:
    """``(estimate)``: the triangle count from a ``fraction`` of the edges; exact by default."""
    if fraction == 1.0:
        return triangle_count(simple).select(F.col("triangles").cast("double").alias("estimate"))
    return triangle_sample_estimate(simple, fraction, seed).select("estimate")


def frequent_items(items: DataFrame, phi: float = 0.01) -> DataFrame:
    """``(item)``: the items that make up ``phi`` of the rows with an item, and none with less than half of that.

    The counts come from a frequent-items sketch, so the work after the scan
    doesn't grow with the number of different items.  ``phi`` must be 0.001 or
    more, the least that the sketch can tell apart.
    """
    if not 0.001 <= phi <= 1.0:
        raise ValueError(f"phi must lie in [0.001, 1], got {phi}")
    return frequent_values(item_sketch(items), 0.75 * phi).select("item")


def item_sketch(items: DataFrame) -> DataFrame:
    """``(n, sketch)``: number and frequent-items sketch of the non-null ``items`` (item, a BIGINT).

    Every task builds a sketch of fixed size, and the sketches are merged.
    """
    return items.where("item is not null").agg(F.count("*").alias("n"), F.expr(f"approx_top_k_accumulate(item, {TRACKED})").alias("sketch"))


def frequent_values(sketched: DataFrame, share: float) -> DataFrame:
    """``(item, est_freq)`` of the values that make up about ``share`` of the items in a sketch or more."""
    most = min(TRACKED, int(2 / share) + 1)
    counted = sketched.select("n", F.inline(F.expr(f"approx_top_k_estimate(sketch, {most})")))
    return counted.where(F.col("count") >= share * F.col("n")).select("item", F.col("count").cast("double").alias("est_freq"))
