"""Accuracy studies: every setting of a parameter sweep computed in one plan.

The settings form a small literal table.  Data rows are tagged with every
setting they belong to (a broadcast range join), and the setting id joins the
group key of each aggregate, so a sweep costs one scan and one set of shuffles
instead of one job per setting.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tally.functions.hashing import SketchSpec, mod_hash, sketch_sign
from tally.operators.coloring import edge_part
from tally.operators.triangles import SIDES, triangle_listing
from tally.sources.params import load_colorings

# (hi, W, K) settings of the sketch accuracy sweep, lo = 1.
SWEEP_SETTINGS = (
    (1000, 100, 10),
    (5000, 100, 10),
    (10000, 100, 10),
    (15000, 100, 10),
    (10000, 15, 10),
    (10000, 20, 10),
    (10000, 50, 10),
    (10000, 100, 50),
    (10000, 100, 100),
    (10000, 100, 200),
)


def triangle_accuracy(simple: DataFrame, params: DataFrame, colors_list: Sequence[int], seed: int = 42) -> DataFrame:
    """``(method, colors, estimate, exact, rel_error)`` for both estimators and each C.

    A triangle lies in a sample if its vertices share a colour, or its edges a
    part.  The exact count needs every triangle anyway, so the triangles are
    listed once and each is counted in all the samples that hold it.
    """
    sampled = {("color", 1): F.lit(True), ("partition", 1): F.lit(True)}
    for c in colors_list:
        if c > 1:
            col = load_colorings(params, c, 1)[0]
            first, *others = [mod_hash(F.col(v), col.a, col.b, c, col.prime) for v in ("v1", "v2", "v3")]
            sampled["color", c] = (first == others[0]) & (first == others[1])
            first, *others = [edge_part(F.col(src), F.col(dst), c, seed) for src, dst in SIDES]
            sampled["partition", c] = (first == others[0]) & (first == others[1])
    grid = [(m, c) for m in ("color", "partition") for c in colors_list]
    counts = triangle_listing(simple).agg(F.count(F.lit(1)).alias("exact"), *[F.count_if(sampled[x]).alias(f"{x[0]}_{x[1]}") for x in dict.fromkeys(grid)])
    rows = [F.struct(F.lit(m).alias("method"), F.lit(c).alias("colors"), (F.col(f"{m}_{c}") * c * c).alias("estimate")) for m, c in grid]
    error = (F.col("estimate") - F.col("exact")).cast("double") / F.col("exact").cast("double")
    return counts.select("exact", F.inline(F.array(*rows))).select(
        "method", "colors", "estimate", "exact", F.when(F.col("exact") != 0, error).alias("rel_error")
    )


def _settings_literal(settings: Sequence[tuple]):
    return F.array(
        *[
            F.struct(
                F.lit(i).cast("int").alias("sid"),
                F.lit(int(h)).cast("bigint").alias("hi"),
                F.lit(int(w)).cast("int").alias("w"),
                F.lit(int(k)).cast("int").alias("k"),
            )
            for i, (h, w, k) in enumerate(settings)
        ]
    )


def _hashed(df: DataFrame, spec: SketchSpec) -> DataFrame:
    """D rows per input row with ``row_id, bucket, sign``; the width comes from column ``w``."""
    r = F.col("_r")
    x = df.withColumn("_r", F.explode(spec.coefficient_rows()))
    return (
        x.withColumn("row_id", r["row_id"])
        .withColumn("bucket", mod_hash(F.col("item"), r["a"], r["b"], F.col("w"), spec.prime).cast("int"))
        .withColumn("sign", sketch_sign(F.col("item"), r["ga"], r["gb"], spec.prime))
        .drop("_r")
    )


def _per_setting(freqs: DataFrame, spec: SketchSpec, settings: Sequence[tuple]) -> DataFrame:
    """Per setting id: n, exact squares, median row squares, top-set size and mean error."""
    arr = _settings_literal(settings)
    # each frequency row joins the settings whose range holds its item: no join, one explode
    tagged = freqs.select(
        "item", "freq", F.explode(F.filter(arr, lambda s: s["hi"] >= F.col("item"))).alias("s")
    ).select(F.col("s.sid").alias("sid"), F.col("s.w").alias("w"), F.col("s.k").alias("k"), "item", "freq")
    cells = (
        _hashed(tagged, spec)
        .groupBy("sid", "row_id", "bucket")
        .agg(F.sum(F.col("sign").cast("bigint") * F.col("freq")).alias("counter"))
    )
    exact = tagged.groupBy("sid").agg(
        F.sum("freq").alias("n"),
        F.sum(F.col("freq").cast("decimal(38,0)") * F.col("freq").cast("decimal(38,0)")).alias("sq"),
    )
    row_sq = cells.groupBy("sid", "row_id").agg(
        F.sum(F.col("counter").cast("decimal(38,0)") * F.col("counter").cast("decimal(38,0)")).alias("rsq")
    )
    msq = row_sq.groupBy("sid").agg(F.median(F.col("rsq").cast("double")).alias("msq"))
    # ranks come from the histogram of frequencies, so tied items never meet in one task
    above = Window.partitionBy("sid").orderBy(F.col("freq").desc()).rowsBetween(Window.unboundedPreceding, -1)
    kth = (
        tagged.groupBy("sid", "k", "freq")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("ahead", F.coalesce(F.sum("n").over(above), F.lit(0)))
        .where("ahead < k")
        .groupBy("sid")
        .agg(F.min("freq").alias("kth"))
    )
    top = tagged.join(F.broadcast(kth), "sid").where("freq >= kth")
    # the cells table has at most sum(D * W) rows over the settings
    est = (
        _hashed(top, spec)
        .join(F.broadcast(cells), ["sid", "row_id", "bucket"], "left")
        .select("sid", "item", "freq", (F.col("sign") * F.coalesce("counter", F.lit(0))).cast("double").alias("e"))
        .groupBy("sid", "item", "freq")
        .agg(F.median("e").alias("est"))
    )
    errs = est.groupBy("sid").agg(
        F.count(F.lit(1)).alias("n_top"),
        F.avg(F.abs(F.col("freq").cast("double") - F.col("est")) / F.col("freq").cast("double")).alias("avg_rel_error"),
    )
    spark = freqs.sparkSession
    sets = spark.createDataFrame(
        [(i, int(h), int(wd), int(k)) for i, (h, wd, k) in enumerate(settings)], "sid INT, hi BIGINT, w INT, k INT"
    )
    return sets.join(exact, "sid", "left").join(msq, "sid", "left").join(errs, "sid", "left")


def sketch_accuracy(rows: DataFrame, spec: SketchSpec, settings: Sequence[tuple] = SWEEP_SETTINGS, lo: int = 1) -> DataFrame:
    """``(hi, w, k, n_in_range, n_top, avg_rel_error, f2, f2_estimate, f2_rel_error)`` per setting.

    ``rows`` holds items; each setting ``(hi, W, K)`` uses the items in
    ``[lo, hi]``, a sketch of width ``W`` with the spec's rows and the top ``K``
    items with ties.
    """
    max_hi = max(h for h, _, _ in settings)
    freqs = (
        rows.where(F.col("item").isNotNull() & F.col("item").between(F.lit(lo), F.lit(max_hi)))
        .groupBy("item")
        .agg(F.count(F.lit(1)).alias("freq"))
    )
    per = _per_setting(freqs, spec, settings)
    n = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    nd = F.col("n").cast("double")
    out = per.select(
        "sid",
        "hi",
        "w",
        "k",
        n.alias("n_in_range"),
        F.coalesce("n_top", F.lit(0)).cast("bigint").alias("n_top"),
        F.when(n > 0, F.col("avg_rel_error")).alias("avg_rel_error"),
        F.when(n > 0, F.col("sq").cast("double") / (nd * nd)).alias("f2"),
        F.when(n > 0, F.col("msq") / (nd * nd)).alias("f2_estimate"),
    )
    return out.withColumn(
        "f2_rel_error", F.when(F.col("f2") > 0, F.abs(F.col("f2_estimate") - F.col("f2")) / F.col("f2"))
    ).drop("sid")


def width_search(freqs: DataFrame, spec: SketchSpec, widths: Sequence[int], k: int, target: float) -> DataFrame:
    """``(w, avg_rel_error, n_tried)``: the narrowest width whose top-``k`` error meets ``target``.

    All candidate widths are evaluated in one plan; ``n_tried`` counts the
    candidates up to and including the chosen one (all of them if none meets it).
    """
    widths = sorted(int(w) for w in widths)
    if not widths or widths[0] < 1:
        raise ValueError("candidate widths must be positive")
    # every item of freqs is in range: use an upper end no item can exceed
    settings = [(2**63 - 1, w, k) for w in widths]
    per = _per_setting(freqs, spec, settings)
    ok = per.where(F.col("avg_rel_error") <= F.lit(target))
    best = ok.agg(F.min("w").alias("w"))
    chosen = best.join(per.select("w", "avg_rel_error"), "w", "left")
    pos = F.create_map(*[x for i, w in enumerate(widths) for x in (F.lit(w), F.lit(i + 1))])
    n_tried = F.coalesce(F.element_at(pos, F.col("w")), F.lit(len(widths)))
    return chosen.select(F.col("w").cast("int"), "avg_rel_error", n_tried.cast("int").alias("n_tried"))
