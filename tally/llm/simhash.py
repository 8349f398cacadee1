"""Near-duplicate documents by SimHash fingerprints and BK-trees.

Equal fingerprints are merged first.  Two fingerprints that differ in at most
r bits agree on at least two of r + 2 blocks of their bits, so each fingerprint
is sent to one shard per pair of blocks and every link is found within some
shard.  A shard is a BK-tree that is built and searched in one task.  The trees
reach their queries through a shuffle and not through the driver, because
together they hold every fingerprint.  A shard with too many different
fingerprints is cut into parts, and each pair of parts gets a tree of its own.
Trees return one link per fingerprint, which keeps components whole without
listing all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.checkpoint import materialize
from tally.llm.bk_forest import linked_groups
from tally.llm.expressions import row_key, unused_name
from tally.operators.components import connected_components

SEED = 42
#: Different fingerprints in one part of a shard; a tree holds two parts at most.
PART = 4096
#: Shingles whose bits are summed at once.
BLOCK = 65536
#: Rows of whole shards that a task gathers before it builds their trees.
GATHER = 100_000


def text_fingerprint(text: bytes, shingle_words: int) -> int:
    """The SimHash of a UTF-8 text as a signed 64-bit integer: each bit is 1 if set in over half the shingle hashes."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    k = min(shingle_words, len(words))
    last = ends[k - 1 :].tolist()
    first = [0, *(ends[: len(words) - k] + 1).tolist()]
    ones, digest = np.zeros(64, np.int64), xxhash.xxh64_intdigest
    for i in range(0, len(last), BLOCK):
        hashes = [digest(joined[a:b], SEED) for a, b in zip(first[i : i + BLOCK], last[i : i + BLOCK])]
        ones += np.unpackbits(np.array(hashes, ">u8").view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(last)).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """(doc_id, fingerprint) for every row of ``docs``; a null text counts as an empty one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = [text_fingerprint(t.as_py() or b"", shingle_words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(codes, pa.int64())], ["doc_id", "fingerprint"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(run, f"doc_id {id_type}, fingerprint bigint")


def _block_masks(radius: int) -> list[int]:
    """Masks over each pair of radius + 2 blocks of the 64 bits, as signed integers."""
    cuts = np.linspace(0, 64, radius + 3).round().astype(int).tolist()
    blocks = [((1 << b) - (1 << a)) for a, b in zip(cuts, cuts[1:])]
    return [m - (1 << 64) if m >> 63 else m for m in (x | y for x, y in combinations(blocks, 2))]


def fingerprint_links(codes: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that connect all of ``codes`` (distinct, column code) within ``max_bits`` of each other."""
    masks = F.array(*(F.lit(m).cast("long") for m in _block_masks(max_bits)))
    keyed = codes.select("code", F.posexplode(masks).alias("pair", "mask")).select(
        "code", F.xxhash64("pair", F.col("code").bitwiseAND(F.col("mask"))).alias("shard")
    )
    shared = keyed.groupBy("shard").count().where("count > 1")
    parts = F.ceil(F.col("count") / PART).cast("int")
    part = F.pmod(F.xxhash64("code"), parts).cast("int")
    placed = (
        keyed.join(shared, "shard")
        .select("code", "shard", part.alias("part"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("other"))
        .select("code", F.xxhash64("shard", F.least("part", "other"), F.greatest("part", "other")).alias("shard"))
    )

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links_of(shard: np.ndarray, code: np.ndarray) -> pa.RecordBatch:
            first = linked_groups(shard, code.view(np.uint64), max_bits)
            linked = first != np.arange(len(first))
            return pa.RecordBatch.from_arrays([pa.array(code[linked]), pa.array(code[first[linked]])], ["a", "b"])

        shard, code = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            shard = np.r_[shard, batch.column(0).to_numpy()]
            code = np.r_[code, batch.column(1).to_numpy()]
            if len(shard) >= GATHER:  # the last shard may go on in the next batch
                whole = int(np.searchsorted(shard, shard[-1]))
                yield links_of(shard[:whole], code[:whole])
                shard, code = shard[whole:], code[whole:]
        yield links_of(shard, code)

    by_shard = placed.select("shard", "code").repartition("shard").sortWithinPartitions("shard")
    return by_shard.mapInArrow(link, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs`` (doc_id, text).

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked,
    and component_id is the smallest doc_id reachable over links, the document
    itself included.  Texts without words have fingerprint 0 and are linked like
    any other.  Repeated rows are returned as often as they occur.  A row with a
    null doc_id takes part, but its id is no component_id unless no other is
    reachable.
    """
    coded = materialize(fingerprints(docs, shingle_words), "fingerprints")
    codes = materialize(coded.groupBy(F.col("fingerprint").alias("code")).agg(F.min("doc_id").alias("first_id")), "codes")
    linked = connected_components(fingerprint_links(codes.select("code"), max_bits), "near-duplicates")
    rooted = codes.join(linked.withColumnRenamed("node", "code"), "code", "left").select(
        "code", "first_id", F.coalesce("component", "code").alias("component")
    )
    rooted = materialize(rooted, "rooted-codes")
    smallest = rooted.groupBy("component").agg(F.min("first_id").alias("component_id"))
    by_code = rooted.join(smallest, "component").select(F.col("code").alias("fingerprint"), "component_id")
    return coded.join(by_code, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates: the one with the smallest doc_id.

    Rows are compared one by one: different texts under one doc_id, or without
    one, are documents of their own.  A null doc_id counts as the largest.  Of
    rows that share the smallest doc_id one is kept, whichever comes first by a
    hash of its columns.
    """
    key = unused_name(docs.columns, "row_key")
    keyed = docs.withColumn(key, row_key(docs))
    found = near_duplicates(keyed.select(F.col(key).alias("doc_id"), "text"), shingle_words, max_bits)
    kept = materialize(found.where("doc_id = component_id").groupBy(F.col("doc_id").alias(key)).count(), "kept-rows")
    repeated = kept.where("count > 1").select(key)
    chosen = keyed.join(kept.select(key), key, "left_semi")
    if not repeated.isEmpty():
        # rows that are equal in all columns share their key
        once = chosen.join(repeated, key, "left_semi").dropDuplicates([key])
        chosen = chosen.join(repeated, key, "left_anti").unionByName(once)
    return chosen.select(*(F.col(f"`{c}`") for c in docs.columns))
