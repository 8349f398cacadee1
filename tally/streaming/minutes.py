"""Counts per minute of sending over an endless stream, keeping only minutes that are still open.

A minute is open until its lateness bound: later rows of it are late, and are
counted apart.  Each micro-batch adds its counts to the open minutes and moves
those past their bound to the results.  Late rows, and rows of files that come
out of order, are added to the results of their minute without opening it again,
so no row is lost and the counts are the same however the stream is cut.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tally.checkpoint import materialize
from tally.operators.frequency import check_range
from tally.streaming.progress import appended, kept_tables, record_tables, start_batches, store, stored
from tally.streaming.source import minute_of

COUNTS = "minute_start timestamp, n_items bigint, n_in_range bigint, n_late bigint"


def _summed(counts: DataFrame) -> DataFrame:
    return counts.groupBy("minute_start").agg(*[F.sum(c).alias(c) for c in ("n_items", "n_in_range", "n_late")])


def _count_batch(items: DataFrame, batch: int, out_dir: str, lo: int, hi: int, grace_minutes: int) -> None:
    spark = items.sparkSession
    tables = kept_tables(spark, out_dir, batch)
    bound = F.col("minute_start") + F.make_dt_interval(mins=F.lit(grace_minutes + 1))
    late, inside = F.col("received_at") >= bound, F.col("item").between(lo, hi)
    new = (
        items.where("item is not null")
        .withColumn("minute_start", minute_of(F.col("sent_at")))
        .groupBy("minute_start")
        .agg(F.count_if(~late).alias("n_items"), F.count_if(~late & inside).alias("n_in_range"), F.count_if(late).alias("n_late"), F.max("received_at").alias("latest"))
    )
    new = materialize(new, "minute-counts")
    latest = new.agg(F.max("latest")).first()[0]
    counts = _summed(stored(spark, tables, "open", COUNTS).unionByName(new.drop("latest")))
    over = F.coalesce(bound <= F.lit(latest), F.lit(False))
    closed = counts.where(over)
    made = {
        "open": [store(counts.where(~over).coalesce(1), out_dir, "open")],
        "closed": appended(tables, out_dir, "closed", closed.coalesce(1), lambda: _summed(stored(spark, tables, "closed", COUNTS).unionByName(closed))),
    }
    record_tables(spark, out_dir, batch, made)


def start_minute_counts(items: DataFrame, out_dir: str, lo: int, hi: int, grace_minutes: int = 2, trigger: dict | None = None) -> StreamingQuery:
    """Count a stream of ``items`` (sent_at, received_at, item) per minute of ``sent_at`` under ``out_dir``.

    A row is late when it arrives at or after its minute's end plus
    ``grace_minutes``.  Rows without an item are left out.
    """
    check_range(lo, hi)
    return start_batches(items, out_dir, lambda rows, batch: _count_batch(rows, batch, out_dir, lo, hi, grace_minutes), trigger)


def open_minutes(spark: SparkSession, out_dir: str) -> DataFrame:
    """What the stream keeps from one micro-batch to the next: the counts of minutes that can still get rows in time."""
    return stored(spark, kept_tables(spark, out_dir), "open", COUNTS)


def minute_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """``(minute_start, n_items, n_in_range, n_late)`` so far: rows in time, those of them in range, and late rows."""
    return _summed(open_minutes(spark, out_dir).unionByName(stored(spark, kept_tables(spark, out_dir), "closed", COUNTS)))
