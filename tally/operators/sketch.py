"""Count sketches as DataFrames, and the estimates built on them.

A D x W sketch is the table ``(row_id, bucket, counter)``; a cell that no item
reached is 0.  Building is linear: cell ``(j, h_j(x))`` receives
``g_j(x) * freq(x)``, so the sketch of a union of inputs is the cell-wise sum of
their sketches, and it can be built from raw items, from frequencies or from
per-batch deltas with the same result.

Scale: the build is one grouped sum over at most D x W keys, pre-aggregated in
every task, so its shuffle carries at most D x W rows per task whatever the
input size.  The finished sketch has exactly D x W rows, a bound fixed by the
spec, which is why the lookups below broadcast it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.functions.hashing import SketchSpec, sketch_bucket, sketch_sign
from tally.operators.frequency import stream_length, sum_of_squares, top_k_items, top_k_listing
from tally.operators.graph import top_with_ties


def _hashed(df: DataFrame, spec: SketchSpec, item: str = "item") -> DataFrame:
    """Adds ``row_id, bucket, sign`` for every sketch row (D output rows per input row)."""
    r = F.col("_r")
    x = F.col(item)
    return (
        df.withColumn("_r", F.explode(spec.coefficient_rows()))
        .withColumn("row_id", r["row_id"])
        .withColumn("bucket", sketch_bucket(x, r["a"], r["b"], spec.width, spec.prime))
        .withColumn("sign", sketch_sign(x, r["ga"], r["gb"], spec.prime))
        .drop("_r")
    )


def sketch_grid(spark, spec: SketchSpec) -> DataFrame:
    """All D x W cells ``(row_id, bucket)``."""
    w = spec.width
    return spark.range(spec.depth * w).select(
        (F.col("id") / F.lit(w)).cast("int").alias("row_id"), F.pmod(F.col("id"), F.lit(w)).cast("int").alias("bucket")
    )


def count_sketch(items: DataFrame, spec: SketchSpec, weight: str = None, item: str = "item") -> DataFrame:
    """``(row_id, bucket, counter)``, all D x W cells, from items or weighted items.

    With ``weight`` (for example ``freq``) each row counts that many times; without
    it each row counts once, and items are counted before they are hashed.  NULL
    items are ignored.
    """
    src = items.where(F.col(item).isNotNull()).select(F.col(item).alias("item"), *([F.col(weight).cast("bigint").alias("_w")] if weight else []))
    if not weight:
        src = src.groupBy("item").agg(F.count(F.lit(1)).alias("_w"))
    cells = (
        _hashed(src, spec)
        .groupBy("row_id", "bucket")
        .agg(F.sum(F.col("sign").cast("bigint") * F.col("_w")).alias("counter"))
    )
    return (
        sketch_grid(items.sparkSession, spec)
        .join(cells, ["row_id", "bucket"], "left")
        .select("row_id", "bucket", F.coalesce("counter", F.lit(0)).cast("bigint").alias("counter"))
    )


def sketch_cells(freqs: DataFrame, spec: SketchSpec, by=()) -> DataFrame:
    """``(*by, row_id, bucket, counter)`` from ``freqs`` (*by, item, freq): one sketch per group, without the cells no item reached."""
    counter = F.sum(F.col("sign").cast("bigint") * F.col("freq")).alias("counter")
    return _hashed(freqs, spec).groupBy(*by, "row_id", "bucket").agg(counter)


def merge_sketches(sketches, specs) -> DataFrame:
    """Cell-wise sum of sketches; refuses sketches built under different specs."""
    sketches, specs = list(sketches), list(specs)
    if not sketches:
        raise ValueError("nothing to merge")
    if len(specs) != len(sketches):
        raise ValueError("every sketch needs its spec")
    first = specs[0]
    for s in specs[1:]:
        if s != first:
            raise ValueError(
                "cannot merge count sketches with different coefficients or shape: "
                f"{first.to_dict()} != {s.to_dict()}"
            )
    union = sketches[0]
    for s in sketches[1:]:
        union = union.unionByName(s)
    return union.groupBy("row_id", "bucket").agg(F.sum("counter").cast("bigint").alias("counter"))


def estimate_frequencies(keys: DataFrame, sketch: DataFrame, spec: SketchSpec) -> DataFrame:
    """``(item, est_freq)``: median over rows of ``sign * cell``, not clamped.

    ``keys`` may carry other columns; they are kept.  The sketch side has D x W
    rows by construction and is broadcast.
    """
    cells = F.broadcast(sketch.select("row_id", "bucket", "counter"))
    per_row = (
        _hashed(keys.select("item").distinct(), spec)
        .join(cells, ["row_id", "bucket"], "left")
        .select("item", (F.col("sign") * F.coalesce(F.col("counter"), F.lit(0))).cast("double").alias("e"))
    )
    est = per_row.groupBy("item").agg(F.median("e").alias("est_freq"))
    return keys.join(est, "item")


def join_size(left: DataFrame, right: DataFrame, spec: SketchSpec) -> DataFrame:
    """How many row pairs a join of two streams on item gives, exactly and from their sketches.

    ``left`` and ``right`` are frequency tables ``(item, freq)``.  One row:
    ``n_left, n_right, n_common, join_size, join_size_estimate, rel_error``.  The
    estimate is the median over sketch rows of the inner product of the two
    sketches' cells; ``rel_error`` is NULL when nothing joins.
    """
    wide = lambda column: column.cast("decimal(19,0)")
    pairs = left.select("item", wide(F.col("freq")).alias("f")).join(right.select("item", wide(F.col("freq")).alias("g")), "item")
    exact = pairs.agg(
        F.count(F.lit(1)).alias("n_common"),
        F.coalesce(F.sum(F.col("f") * F.col("g")), F.lit(0)).cast("decimal(38,0)").alias("join_size"),
    )
    cells = [
        count_sketch(freqs, spec, weight="freq").select("row_id", "bucket", wide(F.col("counter")).alias(name))
        for freqs, name in ((left, "f"), (right, "g"))
    ]
    per_row = cells[0].join(cells[1], ["row_id", "bucket"]).groupBy("row_id").agg(F.sum(F.col("f") * F.col("g")).cast("double").alias("product"))
    size, estimate = F.col("join_size").cast("double"), F.col("join_size_estimate")
    return exact.withColumn("join_size_estimate", per_row.agg(F.median("product")).scalar()).select(
        stream_length(left).alias("n_left"),
        stream_length(right).alias("n_right"),
        "n_common",
        "join_size",
        "join_size_estimate",
        F.when(size > 0, F.abs(estimate - size) / size).alias("rel_error"),
    )


def largest_changes(changes: DataFrame, spec: SketchSpec, k: int) -> DataFrame:
    """The rows of ``changes`` (item, change) with the ``k`` largest absolute changes, ties kept, and ``est_change``.

    Sketches are linear, so the sketch of the changes is the difference of the
    sketches of the two periods.  ``changes`` is read several times.
    """
    top = top_with_ties(changes.withColumn("size", F.abs("change")), "size", k).drop("size", "rank")
    return estimate_frequencies(top, count_sketch(changes, spec, weight="change"), spec).withColumnRenamed("est_freq", "est_change")


def row_moments(sketch: DataFrame, n) -> DataFrame:
    """``(row_id, sum_sq, f2_row)``: squared counters per row, exact, and over ``N^2``.

    ``n`` is a column (typically a scalar subquery) holding the stream length.
    """
    nd = n.cast("double")
    return (
        sketch.groupBy("row_id")
        .agg(sum_of_squares(sketch, "counter").cast("decimal(38,0)").alias("sum_sq"))
        .select("row_id", "sum_sq", F.when(n > 0, F.col("sum_sq").cast("double") / (nd * nd)).alias("f2_row"))
    )


def second_moment_estimate(sketch: DataFrame, n) -> DataFrame:
    """``(f2_estimate)``: the median of the per-row values, NULL when N = 0."""
    return row_moments(sketch, n).agg(F.median("f2_row").alias("f2_estimate"))


def item_errors(freqs: DataFrame, sketch: DataFrame, spec: SketchSpec) -> DataFrame:
    """``(item, freq, est_freq, abs_error, rel_error)`` for every item."""
    est = estimate_frequencies(freqs.select("item", "freq"), sketch, spec)
    err = F.abs(F.col("freq").cast("double") - F.col("est_freq"))
    return est.select("item", "freq", "est_freq", err.alias("abs_error"), (err / F.col("freq").cast("double")).alias("rel_error"))


def top_k_error(freqs: DataFrame, sketch: DataFrame, spec: SketchSpec, k: int) -> DataFrame:
    """``(n_top, avg_rel_error)`` over the top-``k`` items with ties; ``0, NULL`` when empty."""
    top = top_k_items(freqs, k)
    errs = item_errors(top, sketch, spec)
    return errs.agg(F.count(F.lit(1)).alias("n_top"), F.avg("rel_error").alias("avg_rel_error"))


def top_k_report(freqs: DataFrame, sketch: DataFrame, spec: SketchSpec, k: int) -> DataFrame:
    """``(rank, item, freq, est_freq)``: exactly the first ``k`` items, ties by ascending item."""
    listing = top_k_listing(freqs, k)
    return estimate_frequencies(listing, sketch, spec).select("rank", "item", "freq", "est_freq")


def sketch_report(freqs: DataFrame, n_items, spec: SketchSpec, lo: int, hi: int, k: int, sketch: DataFrame = None) -> DataFrame:
    """One row of parameters, totals, top-``k`` error and both second moments.

    ``freqs`` holds the in-range frequencies; ``n_items`` is a column with the
    number of items before the range filter.
    """
    if k < 1:
        raise ValueError(f"K must be at least 1, got {k}")
    if sketch is None:
        sketch = count_sketch(freqs, spec, weight="freq")
    n = stream_length(freqs)
    nd = n.cast("double")
    exact = freqs.agg(
        F.count(F.lit(1)).alias("n_distinct"),
        sum_of_squares(freqs).alias("sq"),
    )
    f2 = F.when(n > 0, F.col("sq").cast("double") / (nd * nd))
    err = top_k_error(freqs, sketch, spec, k).select("avg_rel_error").scalar()
    f2e = second_moment_estimate(sketch, n).select("f2_estimate").scalar()
    return exact.select(
        F.lit(spec.depth).cast("int").alias("d"),
        F.lit(spec.width).cast("int").alias("w"),
        F.lit(lo).cast("bigint").alias("lo"),
        F.lit(hi).cast("bigint").alias("hi"),
        F.lit(k).cast("int").alias("k"),
        n_items.cast("bigint").alias("n_items"),
        n.alias("n_in_range"),
        F.col("n_distinct").cast("bigint").alias("n_distinct"),
        F.when(n > 0, err).alias("avg_rel_error"),
        f2.alias("f2"),
        F.when(n > 0, f2e).alias("f2_estimate"),
    )
