"""Shards of nearly equal size by range partitioning with sampled splitters.

Records are ordered by a key.  A size-weighted sample of keys gives quantile
boundaries, ranges that turn out too heavy are sampled again and subdivided,
and exact range totals then place every record: its shard follows from the
bytes that come before it in key order.  No range, shard or group of equal keys
passes through one task, and shards differ by less than the largest record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tally.checkpoint import materialize
from tally.llm.expressions import unused_name, unused_prefix

#: Sampled keys per range; more make the ranges more even.
SAMPLES_PER_RANGE = 24


def _range_of(key: Column, splitters: list) -> Column:
    """How many splitters are at most ``key``, found by binary search."""
    if not splitters:
        return F.lit(0)
    bounds = F.expr(f"array({', '.join(f'struct({a}L, {b}L)' for a, b in splitters)})")
    steps = F.lit([1 << b for b in reversed(range(len(splitters).bit_length()))])
    passed = lambda at: F.coalesce(F.get(bounds, at - 1) <= key, F.lit(False))
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(passed(at + step), at + step).otherwise(at))


def _sampled_splitters(keys: DataFrame, mean: float, density: int) -> list:
    """Keys that cut ``keys`` into pieces of about ``mean`` bytes, from a sample of ``density`` keys per piece.

    A row is drawn with a probability in proportion to its size; one too large
    for that is drawn for certain and weighs more.
    """
    share = F.col("size") * density / mean
    draw = F.xxhash64("k1", "k2", F.lit(density)).bitwiseAND((1 << 52) - 1) / float(1 << 52)
    drawn = keys.where(draw < share).groupBy("k1", "k2").agg(F.max(F.greatest(share, F.lit(1.0)))).collect()
    splitters, weight = [], 0.0
    for k1, k2, w in sorted(map(tuple, drawn)):
        if weight and weight + w / 2 > density:
            splitters.append((k1, k2))
            weight = 0.0
        weight += w
    return splitters


def range_splitters(keys: DataFrame, ranges: int) -> tuple[list, DataFrame]:
    """Splitters of ``keys`` (k1, k2, size) into even ranges, and the totals (range, size, rows) of those ranges.

    A range whose keys, without the heaviest, come to over twice the mean is
    sampled again more densely and subdivided, until none is left.
    """
    mean = max(1.0, (keys.agg(F.sum("size")).first()[0] or 0) / ranges)
    density = SAMPLES_PER_RANGE
    splitters = _sampled_splitters(keys, mean, density)
    while True:
        placed = keys.withColumn("range", _range_of(F.struct("k1", "k2"), splitters))
        totals = materialize(placed.groupBy("range").agg(F.sum("size").alias("size"), F.count("*").alias("rows")), "range-totals")
        heavy = [r["range"] for r in totals.where(F.col("size") > 2 * mean).collect()]
        within = placed.where(F.col("range").isin(heavy))
        per_key = within.groupBy("range", "k1", "k2").agg(F.sum("size").alias("size")).groupBy("range")
        rest = per_key.agg((F.sum("size") - F.max("size")).alias("rest")).where(F.col("rest") > 2 * mean)
        overfull = [r["range"] for r in rest.collect()] if heavy else []
        if not overfull:
            return splitters, totals
        density *= 2
        splitters = sorted({*splitters, *_sampled_splitters(within.where(F.col("range").isin(overfull)), mean, density)})


def shard_records(records: DataFrame, key: list[Column], size: Column, shards: int, rows_per_range: int = 2_000_000) -> DataFrame:
    """Add ``shard`` (0 to shards - 1) and ``slot`` (0, 1, ... within the shard) to ``records``.

    Records are laid out in the order of a hash of ``key[0]``, so that equal
    values lie side by side, then by the other key columns; a value heavier
    than a shard runs on into the next.  ``size`` is a record's positive weight
    (null counts as 1).  Rows equal in all columns are placed one after
    another.  Existing columns named shard or slot keep their names, and the
    new ones get underscores in front.  An empty table gives an empty result.
    """
    taken = records.columns
    shard, slot = unused_name(taken, "shard"), unused_name(taken, "slot")
    place = unused_prefix(taken, "place")
    first, rest = F.xxhash64(key[0]), F.xxhash64(*key[1:], *(F.col(f"`{c}`") for c in taken))
    placed = records.withColumn(
        place, F.struct(first.alias("k1"), rest.alias("k2"), F.greatest(F.lit(1), F.coalesce(size, F.lit(1))).cast("long").alias("size"))
    )
    keys = materialize(placed.select(f"{place}.*"), "shard-keys")
    count = keys.count()
    splitters, totals = range_splitters(keys, max(8 * shards, count // rows_per_range))
    # One row per range, a number that follows from the parameters above.
    by_range = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = materialize(
        totals.select(
            F.col("range").alias(f"{place}_range"),
            "size",
            F.coalesce(F.sum("size").over(by_range), F.lit(0)).alias(f"{place}_bytes"),
            F.coalesce(F.sum("rows").over(by_range), F.lit(0)).alias(f"{place}_rows"),
        ),
        "range-offsets",
    )
    total = max(1, offsets.agg(F.sum("size")).first()[0] or 1)

    def laid_out(df: DataFrame) -> DataFrame:
        """Bytes and rows that come before each record in key order."""
        at = F.col(f"{place}_range")
        in_order = Window.partitionBy(at).orderBy(f"{place}.k1", f"{place}.k2").rowsBetween(Window.unboundedPreceding, 0)
        ranged = df.withColumn(f"{place}_range", _range_of(F.struct(f"{place}.k1", f"{place}.k2"), splitters))
        before = ranged.select(
            "*",
            (F.sum(f"{place}.size").over(in_order) - F.col(f"{place}.size")).alias(f"{place}_before"),
            (F.count("*").over(in_order) - 1).alias(f"{place}_rank"),
        ).join(F.broadcast(offsets.drop("size")), f"{place}_range")
        number = F.floor((F.col(f"{place}_before") + F.col(f"{place}_bytes")).cast("decimal(38,0)") * shards / total)
        return before.withColumns({shard: F.least(F.lit(shards - 1), number).cast("int"), f"{place}_rank": F.col(f"{place}_rank") + F.col(f"{place}_rows")})

    only_keys = laid_out(keys.select(F.struct("k1", "k2", "size").alias(place)))
    starts = materialize(only_keys.groupBy(shard).agg(F.min(f"{place}_rank").alias(f"{place}_start")), "shard-starts")
    return (
        laid_out(placed)
        .join(F.broadcast(starts), shard)
        .select(*(F.col(f"`{c}`") for c in taken), shard, (F.col(f"{place}_rank") - F.col(f"{place}_start")).alias(slot))
    )
