"""Triangles among the edges seen lately, minute by minute.

An edge that arrives in some minute is alive at the end of that minute and of the
``window - 1`` minutes after it.  Only arrivals that can still matter are kept
between micro-batches.  A batch reports the minutes that its rows can change
anew, from the spans of minutes in which each edge is alive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tally.checkpoint import materialize
from tally.operators.skew import DEFAULT_MIN_CHUNK
from tally.streaming.growing_graph import changed_triangles
from tally.streaming.progress import kept_tables, record_tables, start_batches, store, stored

ARRIVALS = "src bigint, dst bigint, minute bigint"
REPORT = "minute bigint, n_edges bigint, n_triangles bigint"
MINUTE_US = 60_000_000


def alive_spans(arrivals: DataFrame, window: int) -> DataFrame:
    """``(src, dst, spans)``: the spans (first, last) of minutes at whose end each edge is alive."""
    order = Window.partitionBy("src", "dst").orderBy("minute")
    opens = F.coalesce(F.col("minute") - F.lag("minute").over(order) > window, F.lit(True))
    numbered = arrivals.withColumn("opens", opens).withColumn("span", F.count_if("opens").over(order))
    spans = numbered.groupBy("src", "dst", "span").agg(F.min("minute").alias("first"), (F.max("minute") + window - 1).alias("last"))
    return spans.groupBy("src", "dst").agg(F.collect_list(F.struct("first", "last")).alias("spans"))


def _alive(spans: DataFrame, minutes: DataFrame, first: int, name: str) -> DataFrame:
    """``(minute, name)``: how many of ``spans`` (first, last) hold each of ``minutes``, the earliest being ``first``."""
    steps = F.array(F.struct(F.greatest("first", F.lit(first)).alias("minute"), F.lit(1).alias("n")), F.struct((F.col("last") + 1).alias("minute"), F.lit(-1).alias("n")))
    changes = spans.where(F.col("last") >= first).select(F.inline(steps)).groupBy("minute").agg(F.sum("n").alias("n"))
    # one row per minute of the report, so one ordered window holds them all
    so_far = F.sum(F.coalesce("n", F.lit(0))).over(Window.orderBy("minute"))
    return minutes.join(changes, "minute", "left").select("minute", so_far.alias(name))


def follow_batch(rows: DataFrame, batch: int, out_dir: str, window: int, late: int, min_chunk: int = DEFAULT_MIN_CHUNK) -> None:
    """Take one micro-batch of ``rows`` (src, dst, received_at) into the report under ``out_dir``."""
    spark = rows.sparkSession
    tables = kept_tables(spark, out_dir, batch)
    minute = F.floor(F.unix_micros("received_at") / MINUTE_US).cast("long").alias("minute")
    new = materialize(
        rows.where("src is not null and dst is not null and src <> dst")
        .select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst"), minute)
        .distinct(),
        "arrivals",
    )
    first, last = new.agg(F.min("minute"), F.max("minute")).first()
    if first is None:
        record_tables(spark, out_dir, batch, tables)
        return
    report = stored(spark, tables, "report", REPORT)
    newest = report.agg(F.max("minute")).first()[0]
    if newest is not None:
        if first < newest - late:
            raise ValueError(f"an edge arrived {newest - first} minutes after later ones; only arrivals up to {late} minutes late are kept")
        first, last = min(first, newest + 1), max(last, newest)
    arrivals = stored(spark, tables, "arrivals", ARRIVALS).union(new).where(F.col("minute") > first - window).distinct()
    edges = materialize(alive_spans(arrivals, window).withColumn("changed", F.lit(True)), "alive-edges")
    minutes = spark.range(first, last + 1).withColumnRenamed("id", "minute")
    n_edges = _alive(edges.select(F.inline("spans")), minutes, first, "n_edges")
    closed = changed_triangles(edges, min_chunk)
    for part in ("edge", "side", "closing"):
        closed = closed.withColumn(part, F.explode(f"{part}.spans"))
    common = closed.select(
        F.greatest("edge.first", "side.first", "closing.first").alias("first"), F.least("edge.last", "side.last", "closing.last").alias("last")
    )
    n_triangles = _alive(common.where("first <= last"), minutes, first, "n_triangles")
    counted = n_edges.join(n_triangles, "minute").unionByName(report.where(F.col("minute") < first))
    kept = arrivals.where(F.col("minute") > last - late - window)
    made = {"report": [store(counted.coalesce(1), out_dir, "report")], "arrivals": [store(kept, out_dir, "arrivals")]}
    record_tables(spark, out_dir, batch, made)


def start_recent_triangles(
    edges: DataFrame, out_dir: str, window: int = 15, late: int = 5, trigger: dict | None = None, min_chunk: int = DEFAULT_MIN_CHUNK
) -> StreamingQuery:
    """Follow a stream of ``edges`` (src, dst, received_at), which are forgotten ``window`` minutes after their last arrival.

    Rows may come up to ``late`` minutes after rows that were received later;
    the stream fails on older ones.  Started again with the same folder it goes
    on where it stopped.
    """
    if window < 1 or late < 0:
        raise ValueError("the window must be at least one minute, and the lateness not negative")
    return start_batches(edges, out_dir, lambda rows, batch: follow_batch(rows, batch, out_dir, window, late, min_chunk), trigger)


def recent_triangles(spark: SparkSession, out_dir: str) -> DataFrame:
    """``(minute_start, n_edges, n_triangles)`` at the end of every minute from the first arrival to the last."""
    report = stored(spark, kept_tables(spark, out_dir), "report", REPORT)
    return report.select(F.timestamp_micros(F.col("minute") * MINUTE_US).alias("minute_start"), "n_edges", "n_triangles")
