"""Streaming item statistics over a stream of item lines.

Stateful aggregates keep their state in the checkpoint, where it is read back
as a table with Spark's state store reader:

* ``item_counts`` keys lines by ``(kind, item)``: at most the range's size plus
  two keys, enough for exact frequencies, totals, top-K and second moments;
* ``second_counts`` keys lines by arrival second: the batch ledger and running
  length;
* ``arrival_deltas`` keys lines by both, for stored per-batch item counts that
  let any prefix of batches be replayed exactly;
* ``count_sketch_cells`` keeps a count sketch directly in at most D x W cells,
  for streams whose exact frequencies are too many to keep.

``kind`` is ``in_range``, ``other`` (a valid item outside the range) or ``bad``
(a malformed line); ``item`` is kept for in-range items only.  No watermark is
set: it would discard rows that files out of arrival order bring late.

``start_item_ingest`` is the stateless alternative: typed items and malformed
lines land together through the file sink, which commits each micro-batch
exactly once, and batch jobs aggregate what landed.  It suits jobs that
consume a bounded prefix and report once.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tally.functions.hashing import SketchSpec, sketch_bucket, sketch_sign
from tally.operators.frequency import check_range
from tally.sources.item_text import parse_item_lines
from tally.streaming.source import arrival_second, floor_to, path_status

HOUR_US = 3_600_000_000


def _start(df: DataFrame, checkpoint: str, trigger: dict = None) -> StreamingQuery:
    """Keep an aggregate up to date in the state of ``checkpoint``; nothing else is written."""
    stream = df.writeStream.outputMode("update").format("noop").option("checkpointLocation", checkpoint)
    return stream.trigger(**(trigger or {"availableNow": True})).start()


def stored_state(spark: SparkSession, checkpoint: str, keys: str, values: str) -> DataFrame:
    """The state of an aggregate started by ``_start``, as columns ``keys`` and ``values`` (both in DDL form)."""
    state = spark.read.format("statestore").load(checkpoint)
    named = lambda column, ddl: F.col(column).cast(f"struct<{ddl}>").alias(column)
    return state.select(named("key", keys), named("value", values)).select("key.*", "value.*")


def _kinds(lines: DataFrame, lo: int, hi: int) -> DataFrame:
    """``(received_at, kind, item)``: ``item`` is kept only for in-range items."""
    check_range(lo, hi)
    parsed = parse_item_lines(lines)
    kind = (
        F.when(F.col("reason").isNotNull(), F.lit("bad"))
        .when(F.col("item").between(F.lit(lo), F.lit(hi)), F.lit("in_range"))
        .otherwise(F.lit("other"))
    )
    return parsed.select("received_at", kind.alias("kind"), F.when(kind == "in_range", F.col("item")).alias("item"))


def item_counts(lines: DataFrame, lo: int, hi: int) -> DataFrame:
    """Streaming ``(kind, item, n)``: running counts per in-range item plus one row per other kind.

    The state holds at most ``hi - lo + 3`` keys, whatever the stream's length.
    """
    return _kinds(lines, lo, hi).groupBy("kind", "item").agg(F.count(F.lit(1)).alias("n"))


def start_item_counts(lines: DataFrame, out_dir: str, lo: int, hi: int, trigger: dict = None) -> StreamingQuery:
    return _start(item_counts(lines, lo, hi), f"{out_dir}/progress/items", trigger)


def read_item_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """``(kind, item, n)`` as stored so far; the same shape as summed deltas."""
    return stored_state(spark, f"{out_dir}/progress/items", "kind: string, item: bigint", "n: bigint")


def second_counts(lines: DataFrame) -> DataFrame:
    """Streaming ``(batch_start, n)``: rows per arrival second."""
    return lines.groupBy(arrival_second(F.col("received_at")).alias("batch_start")).agg(F.count(F.lit(1)).alias("n"))


def start_second_counts(lines: DataFrame, out_dir: str, trigger: dict = None) -> StreamingQuery:
    return _start(second_counts(lines), f"{out_dir}/progress/seconds", trigger)


def read_second_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """``(batch_start, n)`` as stored so far."""
    return stored_state(spark, f"{out_dir}/progress/seconds", "batch_start: timestamp", "n: bigint")


def arrival_deltas(lines: DataFrame, lo: int, hi: int) -> DataFrame:
    """Streaming ``(batch_start, kind, item, n)`` counts per arrival second."""
    second = arrival_second(F.col("received_at")).alias("batch_start")
    return _kinds(lines, lo, hi).groupBy(second, "kind", "item").agg(F.count(F.lit(1)).alias("n"))


def start_arrival_deltas(lines: DataFrame, out_dir: str, lo: int, hi: int, trigger: dict = None) -> StreamingQuery:
    return _start(arrival_deltas(lines, lo, hi), f"{out_dir}/progress/deltas", trigger)


def read_deltas(spark: SparkSession, out_dir: str) -> DataFrame:
    """``(batch_start, kind, item, n)`` as stored so far."""
    keys = "batch_start: timestamp, kind: string, item: bigint"
    return stored_state(spark, f"{out_dir}/progress/deltas", keys, "n: bigint")


def running_total(df: DataFrame, order: str, value: str, out: str) -> DataFrame:
    """Adds the running sum of ``value`` in ``order`` (a timestamp), computed per hour plus hour offsets.

    Each hour's rows are summed in their own window partition; a second window
    over the (few) hour totals supplies the offsets, so no task sees the whole
    ledger.
    """
    hour = floor_to(F.col(order), HOUR_US)
    within = Window.partitionBy("_hour").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    x = df.withColumn("_hour", hour).withColumn("_in", F.sum(value).over(within))
    hours = x.groupBy("_hour").agg(F.sum(value).alias("_h"))
    before = Window.orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    offsets = hours.select("_hour", F.coalesce(F.sum("_h").over(before), F.lit(0)).alias("_off"))
    return x.join(F.broadcast(offsets), "_hour").withColumn(out, F.col("_off") + F.col("_in")).drop("_hour", "_in", "_off")


def batch_ledger(deltas: DataFrame) -> DataFrame:
    """``(batch_start, n_items, running_total)``: every row of every non-empty arrival second."""
    per = deltas.groupBy("batch_start").agg(F.sum("n").cast("bigint").alias("n_items"))
    return running_total(per, "batch_start", "n_items", "running_total").select(
        "batch_start", "n_items", F.col("running_total").cast("bigint")
    )


def admitted_batches(ledger: DataFrame, threshold: int) -> DataFrame:
    """Batches admitted while the earlier batches total fewer than ``threshold`` rows."""
    if threshold < 0:
        raise ValueError(f"the threshold must not be negative, got {threshold}")
    return ledger.where((F.col("running_total") - F.col("n_items")) < F.lit(threshold))


def batch_item_counts(deltas: DataFrame) -> DataFrame:
    """``(batch_start, item, freq)`` for in-range items."""
    return deltas.where(F.col("kind") == "in_range").select("batch_start", "item", F.col("n").alias("freq"))


def stream_frequencies(counts: DataFrame, batches: DataFrame = None) -> DataFrame:
    """``(item, freq)`` from deltas or item counts; with ``batches``, only over those arrival seconds."""
    d = counts.where(F.col("kind") == "in_range")
    if batches is not None:
        d = d.join(batches.select("batch_start"), "batch_start", "left_semi")
    return d.groupBy("item").agg(F.sum("n").cast("bigint").alias("freq"))


def stream_totals(deltas: DataFrame) -> DataFrame:
    """``(n_lines, n_valid, n_in_range, n_distinct)`` from deltas or item counts."""
    k = F.col("kind")
    return deltas.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_lines"),
        F.coalesce(F.sum(F.when(k != "bad", F.col("n"))), F.lit(0)).cast("bigint").alias("n_valid"),
        F.coalesce(F.sum(F.when(k == "in_range", F.col("n"))), F.lit(0)).cast("bigint").alias("n_in_range"),
        F.count_distinct(F.when(k == "in_range", F.col("item"))).alias("n_distinct"),
    )


def count_sketch_cells(lines: DataFrame, spec: SketchSpec, lo: int, hi: int) -> DataFrame:
    """Streaming ``(row_id, bucket, counter)``: state is at most D x W cells."""
    check_range(lo, hi)
    items = parse_item_lines(lines).where(F.col("reason").isNull() & F.col("item").between(F.lit(lo), F.lit(hi)))
    r = F.col("_r")
    return (
        items.select("item", F.explode(spec.coefficient_rows()).alias("_r"))
        .select(
            r["row_id"].cast("bigint").alias("row_id"),
            sketch_bucket(F.col("item"), r["a"], r["b"], spec.width, spec.prime).cast("bigint").alias("bucket"),
            sketch_sign(F.col("item"), r["ga"], r["gb"], spec.prime).cast("bigint").alias("sign"),
        )
        .groupBy("row_id", "bucket")
        .agg(F.sum("sign").alias("counter"))
    )


def check_spec(spark: SparkSession, out_dir: str, spec: SketchSpec) -> None:
    """Store the sketch spec beside the sketch on the first run; refuse a different one later."""
    path = f"{out_dir}/spec"
    text = json.dumps(spec.to_dict(), sort_keys=True)
    saved = [r["spec"] for r in spark.read.schema("spec STRING").json(path).collect()] if path_status(spark, path) else []
    if saved:
        if saved[0] != text:
            raise ValueError(f"the sketch in {out_dir} was built with {saved[0]}, not {text}; refusing to resume")
        return
    spark.createDataFrame([(text,)], "spec STRING").coalesce(1).write.mode("errorifexists").json(path)


def start_count_sketch(spark: SparkSession, lines: DataFrame, out_dir: str, spec: SketchSpec, lo: int, hi: int, trigger: dict = None) -> StreamingQuery:
    """Run the bounded-state sketch, its cells in the state of ``out_dir/progress/sketch``; checks the stored spec first."""
    check_spec(spark, out_dir, spec)
    return _start(count_sketch_cells(lines, spec, lo, hi), f"{out_dir}/progress/sketch", trigger)


def read_sketch(spark: SparkSession, out_dir: str, spec: SketchSpec) -> DataFrame:
    """All D x W cells of the stored sketch, zeros included."""
    from tally.operators.sketch import sketch_grid

    cells = stored_state(spark, f"{out_dir}/progress/sketch", "row_id: bigint, bucket: bigint", "counter: bigint")
    return (
        sketch_grid(spark, spec)
        .join(cells.select(F.col("row_id").cast("int"), F.col("bucket").cast("int"), "counter"), ["row_id", "bucket"], "left")
        .select("row_id", "bucket", F.coalesce("counter", F.lit(0)).cast("bigint").alias("counter"))
    )


def start_item_ingest(lines: DataFrame, out_dir: str, trigger: dict = None) -> StreamingQuery:
    """Append every line to ``out_dir/lines``: typed if valid, else with its text and the reason.

    One stateless file-sink query reads the source once: the sink's own log
    makes each micro-batch land exactly once, and the checkpoint lets a stopped
    ingest resume where it left off.
    """
    text = F.when(F.col("reason").isNotNull(), F.col("line")).alias("line")
    return (
        parse_item_lines(lines)
        .select("seq", "received_at", "item", text, "reason")
        .writeStream.format("parquet")
        .option("path", f"{out_dir}/lines")
        .option("checkpointLocation", f"{out_dir}/progress/lines")
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def landed_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """What ``start_item_ingest`` has landed so far, possibly nothing."""
    schema = "seq bigint, received_at timestamp, item bigint, line string, reason string"
    return spark.read.schema(schema).parquet(f"{out_dir}/lines")


def admitted_end(lines: DataFrame, threshold: int) -> tuple:
    """Where the arrival seconds of stored ``lines`` that are admitted under ``threshold`` end, and the lines before that.

    The end is in microseconds since the epoch; ``(None, 0)`` if no second is admitted.
    """
    admitted = admitted_batches(batch_ledger(second_counts(lines)), threshold)
    after = F.unix_micros(F.max("batch_start")) + 1_000_000
    return tuple(admitted.agg(after, F.coalesce(F.max("running_total"), F.lit(0))).first())


def prefix_is_complete(spark: SparkSession, out_dir: str, threshold: int, end: tuple = None) -> bool:
    """Whether every line of the seconds admitted under ``threshold`` has landed.

    Files may land in any order, so ``end``, the ``admitted_end`` of the stored
    lines that are streamed, says how many lines to wait for.  Without it the
    lines must arrive in order of time, as from a socket: then the admitted
    seconds are whole once the lines before the last landed second number
    ``threshold`` or more.  Only what landed counts, so the answer is the same
    after a restart.
    """
    if not path_status(spark, f"{out_dir}/lines/_spark_metadata"):
        return False
    if end is not None:
        after, n = end
        return n == 0 or landed_lines(spark, out_dir).where(F.unix_micros("received_at") < after).count() >= n
    per = second_counts(landed_lines(spark, out_dir))
    total, last = per.agg(F.sum("n"), F.max_by("n", "batch_start")).first()
    return (total or 0) - (last or 0) >= threshold


def await_all(queries, enough=None, poll_seconds: float = 1.0) -> None:
    """Wait for queries to finish; with ``enough``, stop them once it returns True.

    The stop is decided by the caller, never inside a micro-batch.
    """
    queries = list(queries)
    while any(q.isActive for q in queries):
        for q in queries:
            if q.isActive:
                q.awaitTermination(poll_seconds)
        if enough is not None and any(q.isActive for q in queries) and enough():
            for q in queries:
                if q.isActive:
                    q.stop()
    for q in queries:
        if q.exception() is not None:
            raise RuntimeError(f"streaming query {q.name} failed: {q.exception()}")
