"""A running report of a stream whose lines come only once, such as a socket.

Each micro-batch is read once and written down; malformed lines, counts and the
report all come from what was written.  Counts are kept per minute and item, so
the report is the same however the stream is cut.  Minutes that are long over are
merged, which bounds what is kept; their lines of the report stay as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tally.checkpoint import materialize
from tally.functions.hashing import SketchSpec
from tally.operators.frequency import check_range
from tally.operators.sketch import sketch_cells
from tally.sources.item_text import parse_item_lines
from tally.streaming.items import check_spec
from tally.streaming.progress import appended, kept_tables, record_tables, start_batches, store, stored
from tally.streaming.source import minute_of

COUNTS = "minute_start timestamp, kind string, item bigint, n bigint"
REPORT = (
    "minute_start timestamp, n_lines bigint, n_malformed bigint, n_in_range bigint, n_distinct bigint, f2 double, f2_estimate double"
)
QUARANTINE = "seq bigint, received_at timestamp, line string, reason string"


def running_report(counts: DataFrame, spec: SketchSpec) -> DataFrame:
    """One row of totals since the beginning per minute of ``counts`` (minute_start, kind, item, n).

    The sum of squares is built up from what each minute adds to it: a value
    that grows by d to s adds d * (2s - d).
    """
    wide = lambda c: F.col(c).cast("decimal(19,0)")

    def squares(values: DataFrame, keys: list[str], value: str) -> DataFrame:
        so_far = F.sum(value).over(Window.partitionBy(*keys).orderBy("minute_start"))
        grown = values.withColumn("so_far", so_far)
        return grown.withColumn("squares", (wide(value) * (2 * wide("so_far") - wide(value))).cast("decimal(38,0)"))

    freqs = counts.where("kind = 'in_range'").select("minute_start", "item", F.col("n").alias("freq"))
    of_items = squares(freqs, ["item"], "freq").groupBy("minute_start").agg(
        F.count_if(F.col("so_far") == F.col("freq")).alias("n_distinct"), F.sum("squares").alias("item_squares")
    )
    rows = [f"row_{j}" for j in range(spec.depth)]
    of_cells = squares(sketch_cells(freqs, spec, ["minute_start"]), ["row_id", "bucket"], "counter").groupBy("minute_start").agg(
        *[F.sum(F.when(F.col("row_id") == j, F.col("squares"))).alias(name) for j, name in enumerate(rows)]
    )
    kind = F.col("kind")
    totals = counts.groupBy("minute_start").agg(
        F.sum("n").alias("n_lines"), F.sum(F.when(kind == "bad", F.col("n"))).alias("n_malformed"), F.sum(F.when(kind == "in_range", F.col("n"))).alias("n_in_range")
    )
    joined = totals.join(of_items, "minute_start", "left").join(of_cells, "minute_start", "left")
    # one row per minute is left, and each needs all before it
    before = Window.orderBy("minute_start")
    summed = joined.select("minute_start", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(c) for c in joined.columns[1:]])
    n = F.col("n_in_range").cast("double")
    in_order = F.array_sort(F.array(*[F.col(r).cast("double") for r in rows]))
    median = (in_order[(spec.depth - 1) // 2] + in_order[spec.depth // 2]) / 2
    long = lambda c: F.col(c).cast("bigint").alias(c)
    return summed.select(
        "minute_start", *map(long, ["n_lines", "n_malformed", "n_in_range", "n_distinct"]),
        F.when(n > 0, F.col("item_squares").cast("double") / (n * n)).alias("f2"), F.when(n > 0, median / (n * n)).alias("f2_estimate"),
    )


def report_batch(lines: DataFrame, batch: int, out_dir: str, spec: SketchSpec, lo: int, hi: int, settled: int) -> None:
    """Take one micro-batch of ``lines`` (seq, received_at, line) into the quarantine and the report under ``out_dir``."""
    spark = lines.sparkSession
    tables = kept_tables(spark, out_dir, batch)
    read = materialize(parse_item_lines(lines.select("seq", "received_at", "line")), "live-lines")
    kind = F.when(F.col("reason").isNotNull(), "bad").when(F.col("item").between(lo, hi), "in_range").otherwise("other")
    counted = read.select(minute_of(F.col("received_at")).alias("minute_start"), kind.alias("kind"), "item")
    new = counted.groupBy("minute_start", "kind", F.when(F.col("kind") == "in_range", F.col("item")).alias("item")).agg(F.count("*").alias("n"))
    old = stored(spark, tables, "counts", COUNTS)
    oldest = old.agg(F.min("minute_start")).first()[0]
    if stored(spark, tables, "report", REPORT).where(F.col("minute_start") < F.lit(oldest)).count() and new.where(F.col("minute_start") < F.lit(oldest)).count():
        raise ValueError(f"lines of minutes before {oldest} came more than {settled} minutes late")
    counts = materialize(old.union(new).groupBy("minute_start", "kind", "item").agg(F.sum("n").alias("n")), "minute-counts")
    report = running_report(counts, spec)
    if oldest is not None:
        report = report.union(stored(spark, tables, "report", REPORT).where(F.col("minute_start") < F.lit(oldest)))
    # minutes that are over merge into the last of them
    newest = counts.agg(F.max("minute_start")).scalar()
    over = counts.where(F.col("minute_start") < newest - F.make_dt_interval(mins=F.lit(settled))).agg(F.max("minute_start")).first()[0]
    if over is not None:
        merged = F.greatest("minute_start", F.lit(over)).alias("minute_start")
        counts = counts.groupBy(merged, "kind", "item").agg(F.sum("n").alias("n"))
    bad = read.where("reason is not null").select("seq", "received_at", "line", "reason")
    made = {
        "quarantine": appended(tables, out_dir, "quarantine", bad, lambda: stored(spark, tables, "quarantine", QUARANTINE).union(bad)),
        "counts": [store(counts, out_dir, "counts")],
        "report": [store(report.coalesce(1), out_dir, "report")],
    }
    record_tables(spark, out_dir, batch, made)


def start_live_report(
    lines: DataFrame, out_dir: str, spec: SketchSpec, lo: int, hi: int, settled: int = 60, trigger: dict | None = None
) -> StreamingQuery:
    """Report on a stream of ``lines`` (seq, received_at, line) under ``out_dir`` while it runs.

    The count sketch covers items in [``lo``, ``hi``].  Lines may come up to
    ``settled`` minutes after later ones; the stream fails on older ones.
    """
    check_range(lo, hi)
    check_spec(lines.sparkSession, out_dir, spec)
    return start_batches(lines, out_dir, lambda rows, batch: report_batch(rows, batch, out_dir, spec, lo, hi, settled), trigger)


def live_report(spark: SparkSession, out_dir: str) -> DataFrame:
    """The report so far: one row per minute with a line, each covering the stream up to the end of that minute."""
    return stored(spark, kept_tables(spark, out_dir), "report", REPORT)


def live_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """``(seq, received_at, line, reason)`` of all malformed lines so far."""
    return stored(spark, kept_tables(spark, out_dir), "quarantine", QUARANTINE)
