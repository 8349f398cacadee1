"""The triangle count to a chosen error, from a sample of wedges.

A wedge is a pair of edges that leave one vertex; with every edge pointing to the
end with the higher degree, each triangle is exactly one closed wedge.  A first
small sample tells how common closed wedges are.  From that follows the share of
wedges that an error needs: about ``20 / error^2`` closed ones, whatever the size
of the graph.  Where that is more work than the exact count, the graph is counted.

Each drawn wedge is closed or not, independently of the others.  The interval
holds the true count by Chernoff's bound for such sums, which needs no assumption
about the graph.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.checkpoint import materialize
from tally.operators.skew import DEFAULT_MIN_CHUNK
from tally.operators.triangles import oriented_edges, triangle_count

#: Wedges of the first sample.
FIRST_SAMPLE = 50_000
#: Samples of up to so many wedges, 16 bytes each, are sent to all edges; larger ones are shuffled.
SENT_WEDGES = 2_000_000


def poisson_interval(found: int, failure: float) -> tuple[float, float]:
    """Bounds on the expected number of hits when ``found`` were seen; each is wrong with probability ``failure`` at most."""
    surprise = lambda mean: mean - found + (found * math.log(found / mean) if found else 0.0)
    limit = -math.log(failure)

    def cross(inside: float, outside: float) -> float:
        for _ in range(100):
            middle = (inside + outside) / 2
            inside, outside = (middle, outside) if surprise(middle) <= limit else (inside, middle)
        return outside

    return (cross(found, 1e-300) if found else 0.0), cross(max(found, 1e-300), 2 * found + 4 * limit)


def _closed(lists: DataFrame, edges: DataFrame, share: float, wedges: float, seed: int) -> int:
    """How many of a ``share`` of all ``wedges`` in ``lists`` (u, nu) are closed by one of ``edges``."""
    draw = lambda *parts: F.shiftrightunsigned(F.xxhash64(F.lit(seed), "u", *parts), 11) / float(1 << 53)
    size = F.size("nu")
    wanted = share * size * (size - 1) / 2
    times = (F.floor(wanted) + (draw(F.lit(0)) < wanted - F.floor(wanted)).cast("long")).alias("times")
    drawn = lists.select("u", "nu", times).where("times > 0").withColumn("draw", F.explode(F.sequence(F.lit(1).cast("long"), "times")))
    first = F.floor(draw(F.lit(1), "draw") * size).cast("int")
    second = F.floor(draw(F.lit(2), "draw") * (size - 1)).cast("int")
    pairs = drawn.select("nu", first.alias("i"), second.alias("j")).select(
        F.get("nu", F.col("i")).alias("a"), F.get("nu", F.col("j") + (F.col("j") >= F.col("i")).cast("int")).alias("b")
    )
    ends = pairs.select(F.least("a", "b").alias("src"), F.greatest("a", "b").alias("dst"))
    return edges.join(F.broadcast(ends) if share * wedges <= SENT_WEDGES else ends, ["src", "dst"]).count()


def triangles_within(simple: DataFrame, errors: list[float], seed: int = 42, failure: float = 0.001, min_chunk: int = DEFAULT_MIN_CHUNK) -> list[tuple]:
    """``(error, estimate, lower, upper)`` for each relative error in ``errors``.

    All estimates lie within their error of the true count, and all intervals
    hold it and are at most twice the error wide, with probability
    ``1 - failure``.  A graph without triangles gives zeros.
    """
    if any(not 0 < e < 1 for e in errors):
        raise ValueError(f"relative errors must lie between 0 and 1, got {errors}")
    oriented = materialize(oriented_edges(simple, min_chunk=min_chunk)[0].select("u", "v"), "oriented")
    edges = oriented.select(F.least("u", "v").alias("src"), F.greatest("u", "v").alias("dst"))
    lists = materialize(oriented.groupBy("u").agg(F.collect_list("v").alias("nu")).where(F.size("nu") > 1), "out-lists")
    size = F.size("nu").cast("long")
    n_edges, wedges = lists.agg(F.sum(size), F.sum(size * (size - 1) / 2)).first()
    tail = failure / (2 * len(errors) + 1)
    exact, found = None, []
    first = min(1.0, FIRST_SAMPLE / wedges) if wedges else 1.0
    least = poisson_interval(_closed(lists, edges, first, wedges, seed), tail)[0] / first if first < 1 else 0.0
    for i, error in enumerate(errors, 1):
        interval = None
        share = 1.2 * -2 * math.log(tail) / error**2 / least if least else 1.0
        if share * (wedges or 0) < (n_edges or 0):
            low, high = (x / share for x in poisson_interval(_closed(lists, edges, share, wedges, seed + i), tail))
            if high - low <= 2 * error * low:
                interval = (2 * low * high / (low + high), low, high)
        if interval is None:
            exact = float(triangle_count(simple, min_chunk).first()[0]) if exact is None else exact
            interval = (exact,) * 3
        found.append((error, *interval))
    return found
