"""Connected components of an edge table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.checkpoint import materialize


def connected_components(edges: DataFrame, name: str = "components") -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b), component being the smallest node reachable.

    Each pass points every neighbour of a node at the smallest node it knows
    of, first towards larger nodes, then towards smaller ones, and keeps at
    most one row per remaining link, so the table never grows.  It ends when
    every component is a star around its smallest node.  Rows with a null end
    are ignored; a self-loop makes a component of one node.
    """
    whole = edges.select("a", "b").where("a is not null and b is not null")
    alone = whole.where("a = b").select(F.col("a").alias("node"), F.col("a").alias("component"))
    links = materialize(whole.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), name)
    mark = _mark(links)
    while True:
        both = links.union(links.select("b", "a"))
        nearest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        outward = both.join(nearest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        outward = materialize(outward.distinct(), name)
        lowest = outward.groupBy("a").agg(F.min("b").alias("low"))
        inward = outward.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = materialize(inward.union(lowest).distinct(), name)
        last, mark = mark, _mark(links)
        if mark == last:
            break
    stars = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    centres = links.select(F.col("b").alias("node"), F.col("b").alias("component"))
    return stars.union(centres).union(alone).groupBy("node").agg(F.min("component").alias("component"))


def _mark(links: DataFrame) -> tuple:
    """A count and a checksum that change when the set of links does."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
