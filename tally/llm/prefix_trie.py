"""The trie of conversation prefixes, built from vertical bitmaps.

Conversations that open with the same turns share a path from the root.  A shard
holds some conversations with neighbouring ids.  Its index gives for each
(position, turn) the set of conversations that have this turn there, as one
bitmap.  A depth-first walk intersects the bitmap of a node with those of the
next position: each non-empty result is a child, its set bits are the members.

A node gets the same name in every shard, a hash of its turns, so that the
shards' counts add up.  The smallest member of a node owns it, and owns all nodes
below that it is a member of.  What must be counted once per node, such as
leaves, is therefore counted for the owner in a second walk.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from hashlib import blake2b
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.checkpoint import materialize
from tally.llm.expressions import words_of
from tally.llm.ordered_hash import EMPTY, hash_in_order
from tally.operators.skew import hot_keys, salted_join

#: Conversations of a shard, and turns after which it is closed.
SHARD_CONVERSATIONS, SHARD_TURNS = 4096, 500_000
ROOT = b"\0" * 16
#: The depth from which a conversation owns its nodes, if there is none.
NEVER = 2**31 - 1


def _bits(bitmap: int) -> Iterator[int]:
    while bitmap:
        low = bitmap & -bitmap
        yield low.bit_length() - 1
        bitmap ^= low


def walk(paths: list[list[bytes]]) -> Iterator[tuple[int, int, int, int]]:
    """(depth, members, ends, first member) of every node of the trie of ``paths``, parents before children.

    Members and ends are bitmaps over ``paths``: those that pass the node and those that end there.
    """
    postings, ending = defaultdict(int), defaultdict(int)
    for i, path in enumerate(paths):
        ending[len(path)] |= 1 << i
        for at in enumerate(path):
            postings[at] |= 1 << i
    open_nodes = [(0, (1 << len(paths)) - 1)] if paths else []
    while open_nodes:
        depth, members = open_nodes.pop()
        ends = members & ending.get(depth, 0)
        yield depth, members, ends, (members & -members).bit_length() - 1
        rest = members ^ ends
        while rest:
            first = (rest & -rest).bit_length() - 1
            child = members & postings[depth, paths[first][depth]]
            open_nodes.append((depth + 1, child))
            rest &= ~child


def _names(path: list[bytes]) -> list[bytes]:
    """The names of the nodes on a path, the root first."""
    names = [ROOT]
    for turn in path:
        names.append(blake2b(names[-1] + turn, digest_size=16).digest())
    return names


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
    """Conversations shard by shard, each in the order of conv_id: its first member of a node is then the smallest."""
    shard, turns = [], 0
    for batch in batches:
        for row in batch.to_pylist():
            shard.append(row)
            turns += len(row["path"])
            if len(shard) >= SHARD_CONVERSATIONS or turns >= SHARD_TURNS:
                yield sorted(shard, key=itemgetter("conv_id"))
                shard, turns = [], 0
    if shard:
        yield sorted(shard, key=itemgetter("conv_id"))


def _nodes(shard: list[dict]) -> Iterator[tuple]:
    """(node, parent, depth, conv_id, n_convs, ends) of the nodes of one shard, with the list of ids that end there."""
    ids, names = [r["conv_id"] for r in shard], {}
    for depth, members, ends, first in walk([r["path"] for r in shard]):
        if first not in names:
            names[first] = _names(shard[first]["path"])
        parent = names[first][depth - 1] if depth else None
        yield names[first][depth], parent, depth, ids[first], members.bit_count(), [ids[i] for i in _bits(ends)]


def _sums(shard: list[dict]) -> Iterator[tuple]:
    """(node, n_leaves, saved_tokens) that the conversations of one shard add to each node."""
    found = list(walk([r["path"] for r in shard]))
    names, sums, above = {}, [], []
    for depth, members, ends, first in found:
        # members that are not the owner of the node hold its last text once more
        saved = members.bit_count() - (shard[first]["owned_from"] <= depth)
        words = shard[first]["words"][depth - 1] if depth else 0
        sums.append([sum(shard[i]["is_leaf"] for i in _bits(ends)), saved * words])
    # parents come before their children, so a stack of open nodes tells the parent of each
    for i, (depth, *_) in enumerate(found):
        del above[depth:]
        found[i] = (*found[i], above[-1] if above else None)
        above.append(i)
    for i in range(len(found) - 1, -1, -1):
        if (parent := found[i][-1]) is not None:
            sums[parent] = [a + b for a, b in zip(sums[parent], sums[i])]
    for (depth, _, _, first, _), (leaves, saved) in zip(found, sums):
        if first not in names:
            names[first] = _names(shard[first]["path"])
        yield names[first][depth], leaves, saved


def _per_shard(conversations: DataFrame, rows_of, schema: str, kinds: list[pa.DataType]) -> DataFrame:
    names = [f.split()[0] for f in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _shards(batches):
            made = list(zip(*rows_of(shard)))
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(made, kinds)], names)

    return conversations.mapInArrow(run, schema)


def paths_of(turns: DataFrame, ids: DataFrame) -> DataFrame:
    """(conv_id, path, words) in the order of conv_id: a 128-bit hash and the number of words of each turn."""
    position = F.struct("turn", "role", "text_order")
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    named = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), role.alias("role"),
        F.xxhash64(text).alias("text_order"),
        F.unhex(F.concat(*[F.lpad(F.hex(F.xxhash64(F.lit(k), role, F.lit(0), text)), 16, "0") for k in (1, 2)])).alias("name"),
        F.size(words_of(text)).alias("n"),
    )
    gathered = named.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct(position.alias("at"), "name", "n"))).alias("t"))
    known = ids.select(F.col("conv_id").cast("long").alias("conv_id")).where("conv_id is not null").distinct()
    none = lambda kind: F.array().cast(f"array<{kind}>")
    return known.join(gathered, "conv_id", "left").select(
        "conv_id", F.coalesce("t.name", none("binary")).alias("path"), F.coalesce("t.n", none("int")).alias("words")
    ).repartitionByRange("conv_id").sortWithinPartitions("conv_id")


def prefix_trie(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """One row per distinct opening of the conversations in ``turns`` (conv_id, turn, role, text).

    Turns follow by ``turn``, null first; a null role or text counts as empty,
    and repeated rows are turns of their own.  ``ids`` (conv_id) may name
    further conversations, which have no turns.  Turns without a conv_id belong
    to no conversation and are left out.  Without conversations there is no row.
    The hashes of one conversation's turns are held together in one row, its
    texts never.

    Returns conv_id (the smallest member), depth, parent_conv_id, n_convs
    (members), n_children, n_leaves (nodes without children below or at the
    node), saved_tokens (words that need not be read again when members share
    the node and those below) and ends_sha256 (hash of the ids of the
    conversations that end here, ascending, joined by commas).
    """
    paths = materialize(paths_of(turns, turns if ids is None else ids), "conversation-paths")
    schema = "node binary, parent binary, depth int, conv_id bigint, n_convs bigint, ends array<bigint>"
    kinds = [pa.binary(), pa.binary(), pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64())]
    parts = materialize(_per_shard(paths, _nodes, schema, kinds), "shard-nodes")
    nodes = materialize(
        parts.groupBy("node", "parent", "depth").agg(F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs")), "trie-nodes"
    )
    children = materialize(nodes.where("parent is not null").groupBy("parent").agg(F.count("*").alias("n_children")), "trie-children")
    nodes = nodes.join(children.withColumnRenamed("parent", "node"), "node", "left").fillna(0, ["n_children"])

    owners = nodes.groupBy("conv_id").agg(F.min("depth").alias("owned_from"), F.max((F.col("n_children") == 0).cast("int")).alias("is_leaf"))
    owned = paths.join(owners, "conv_id", "left").fillna({"owned_from": NEVER, "is_leaf": 0})
    added = _per_shard(owned, _sums, "node binary, n_leaves bigint, saved_tokens bigint", [pa.binary(), pa.int64(), pa.int64()])
    sums = added.groupBy("node").agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))

    ends = hash_in_order(parts.select("node", F.explode("ends").alias("end")), ["node"], ["end"], "end", ",")
    parents = children.join(nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id")), "parent")
    hot = hot_keys(children, ["parent"], "n_children")
    found = salted_join(nodes, parents.drop("n_children"), ["parent"], hot, "left", ["node"])
    return found.join(sums, "node").join(ends, "node", "left").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("sha256", F.lit(EMPTY)).alias("ends_sha256"),
    )
