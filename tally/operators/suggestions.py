"""New links that would close the most triangles.

The number of triangles that a link would close is the number of common
neighbours of its ends.  Pairs of neighbours are listed for every vertex but the
few largest hubs, whose pairs would be too many.  What hubs add to a pair follows
from which of them each end is joined to.  There are at most ``2 ** HUBS`` such
sets, so each gets one list of all vertices in order of shared hubs, and a vertex
reads only the beginning of the list of its set: its own neighbours may stand
there, so as many entries as it has neighbours, itself and the wanted ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tally.checkpoint import materialize
from tally.operators.graph import vertex_degrees
from tally.operators.skew import DEFAULT_MIN_CHUNK, hot_keys, rename_keys, salted_join

#: How many vertices at most are treated as hubs, and from which degree on.
HUBS, HUB_DEGREE = 6, 1000
#: Neighbours, or entries of a list, that one row holds.
BLOCK = 256


def _with_hub_sets(simple: DataFrame, degrees: DataFrame, hubs: list[int]) -> DataFrame:
    """``degrees`` with ``hubs``: the set of hubs that each vertex is joined to, as bits."""
    if not hubs:
        return degrees.withColumn("hubs", F.lit(0))
    place = lambda c: F.array_position(F.array(*map(F.lit, hubs)), F.col(c)).cast("int")
    ends = F.array(F.struct(F.col("src").alias("hub_no"), F.col("dst").alias("vertex")), F.struct(F.col("dst").alias("hub_no"), F.col("src").alias("vertex")))
    joined = simple.where((place("src") > 0) | (place("dst") > 0)).select(F.inline(ends)).where(place("hub_no") > 0)
    bit = F.element_at(F.array(*[F.lit(1 << i) for i in range(len(hubs))]), place("hub_no"))
    sets = joined.groupBy("vertex").agg(F.bit_or(bit).alias("hubs"))
    return degrees.join(sets, "vertex", "left").withColumn("hubs", F.coalesce("hubs", F.lit(0)))


def _neighbour_pairs(links: DataFrame, hubs: list[int]) -> DataFrame:
    """``(vertex, suggested, near, shared)`` for every two neighbours of a vertex that is no hub, ``vertex`` being the smaller id.

    The neighbours of a vertex are split into blocks, and each pair of blocks is one row.
    """
    parts = F.ceil(F.col("degree") / BLOCK).cast("int")
    part = F.pmod(F.xxhash64("end"), parts).cast("int")
    centres = links.where((F.col("degree") > 1) & ~F.col("centre").isin(hubs))
    blocks = materialize(
        centres.groupBy("centre", part.alias("part"), parts.alias("parts")).agg(F.collect_list(F.struct(F.col("end").alias("id"), "hubs")).alias("ends")),
        "neighbour-blocks",
    )
    others = blocks.select("centre", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.col("ends").alias("others"))
    pairs = others.join(blocks.drop("parts"), ["centre", "part"]).select(F.explode("ends").alias("a"), "others").select("a", F.explode("others").alias("b"))
    shared = F.bit_count(F.col("a.hubs").bitwiseAND(F.col("b.hubs")))
    return pairs.where("a.id < b.id").select(F.col("a.id").alias("vertex"), F.col("b.id").alias("suggested"), F.lit(1).alias("near"), shared.alias("shared"))


def _hub_partners(vertices: DataFrame, k: int, min_chunk: int) -> DataFrame:
    """``(vertex, suggested, near, shared)``: for each vertex, enough of those that share the most hubs with it."""
    members = vertices.where("hubs > 0")
    # at most 2 ** HUBS sets
    sets = [F.lit(r["hubs"]) for r in members.select("hubs").distinct().collect()]
    shared = F.bit_count(F.col("hubs").bitwiseAND(F.col("other_hubs")))
    ranked = members.select(F.col("vertex").alias("suggested"), F.col("hubs").alias("other_hubs"), F.explode(F.array(*sets)).alias("hubs")).where(shared > 0)
    order = ["hubs", "unshared", "suggested"]
    lists = ranked.select("hubs", (-shared).alias("unshared"), "suggested").repartitionByRange(*order).sortWithinPartitions(*order)
    lists = materialize(lists.withColumn("number", F.monotonically_increasing_id()), "hub-partners")
    # numbers are gapless within a partition: add what earlier partitions hold of the same list
    task = F.shiftright("number", 33).alias("task")
    held = lists.groupBy("hubs", task).agg(F.count("*").alias("n"), F.min("number").alias("first"))
    earlier = F.sum("n").over(Window.partitionBy("hubs").orderBy("task")) - F.col("n")
    placed = lists.withColumn("task", task).join(F.broadcast(held.select("hubs", "task", "first", earlier.alias("earlier"))), ["hubs", "task"])
    place = F.col("number") - F.col("first") + F.col("earlier")
    entry = F.struct(place.alias("place"), "suggested", (-F.col("unshared")).alias("shared"))
    blocks = placed.groupBy("hubs", F.floor(place / BLOCK).alias("block")).agg(F.collect_list(entry).alias("entries"))
    wanted = F.col("degree") + k + 1
    readers = members.select("vertex", "hubs", wanted.alias("wanted"), F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((wanted - 1) / BLOCK))).alias("block"))
    hot = hot_keys(materialize(readers.groupBy("hubs", "block").count(), "readers"), ["hubs", "block"], "count", min_chunk)
    read = salted_join(readers, blocks, ["hubs", "block"], hot, spread=["vertex"])
    return read.select("vertex", "wanted", F.inline("entries")).where("place < wanted").select("vertex", "suggested", F.lit(0).alias("near"), "shared")


def link_suggestions(simple: DataFrame, k: int = 10, hubs: int = HUBS, hub_degree: int = HUB_DEGREE, min_chunk: int = DEFAULT_MIN_CHUNK) -> DataFrame:
    """``(vertex, rank, suggested, n_common)``: the ``k`` vertices, not yet joined to it, with which each has most neighbours in common.

    Ties go to the smaller id.  All common neighbours count, hubs included.  At
    most ``hubs`` vertices, of ``hub_degree`` neighbours or more, are treated as
    hubs; this changes the work and never the result.
    """
    simple = materialize(simple, "edges")
    degrees = materialize(vertex_degrees(simple), "degrees")
    largest = degrees.where(F.col("degree") >= hub_degree).orderBy(F.desc("degree"), "vertex").limit(hubs)
    hub_ids = [r["vertex"] for r in largest.collect()]
    vertices = materialize(_with_hub_sets(simple, degrees, hub_ids), "hub-sets")
    hot = hot_keys(degrees, ["vertex"], "degree", min_chunk)
    of = lambda end: vertices.select(F.col("vertex").alias(end), F.col("degree").alias(f"{end}_degree"), F.col("hubs").alias(f"{end}_hubs"))
    known = salted_join(simple, of("src"), ["src"], rename_keys(hot, {"vertex": "src"}), spread=["dst"])
    known = salted_join(known, of("dst"), ["dst"], rename_keys(hot, {"vertex": "dst"}), spread=["src"])
    link = lambda a, b: F.struct(F.col(a).alias("centre"), F.col(f"{a}_degree").alias("degree"), F.col(b).alias("end"), F.col(f"{b}_hubs").alias("hubs"))
    links = known.select(F.inline(F.array(link("src", "dst"), link("dst", "src"))))
    pairs = _neighbour_pairs(links, hub_ids)
    if hub_ids:
        partners = _hub_partners(vertices, k, min_chunk).where("vertex != suggested")
        pairs = pairs.unionByName(partners.select(F.least("vertex", "suggested").alias("vertex"), F.greatest("vertex", "suggested").alias("suggested"), "near", "shared"))
    # joined pairs are marked and left out after counting, which saves a join
    joined = simple.select(F.col("src").alias("vertex"), F.col("dst").alias("suggested"), F.lit(0).alias("near"), F.lit(0).alias("shared"), F.lit(1).alias("joined"))
    marked = pairs.withColumn("joined", F.lit(0)).unionByName(joined)
    counted = marked.groupBy("vertex", "suggested").agg((F.sum("near") + F.max("shared")).alias("n_common"), F.max("joined").alias("joined"))
    # a pair is counted once and suggested to both of its ends
    to = lambda a, b: F.struct(F.col(a).alias("vertex"), F.col(b).alias("suggested"), "n_common")
    offered = counted.where("joined = 0").select(F.inline(F.array(to("vertex", "suggested"), to("suggested", "vertex"))))
    rank = F.row_number().over(Window.partitionBy("vertex").orderBy(F.desc("n_common"), "suggested"))
    best = offered.withColumn("rank", rank).where(F.col("rank") <= k)
    return best.select("vertex", "rank", "suggested", "n_common")
