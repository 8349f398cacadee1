"""Queries that follow the stored item tables as live streams and answer from what they kept."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tally.checkpoint import fresh_folder
from tally.plans.streams import DEPTH, FILES_PER_BATCH, HI, LO, THRESHOLD, TOP_K, WIDTH
from tally.sources.item_text import valid_items
from tally.sources.params import load_sketch_spec
from tally.sources.tables import read_table
from tally.streaming import heavy_hitters as hitters
from tally.streaming import live_report as live
from tally.streaming import time_ranges
from tally.streaming.items import await_all
from tally.streaming.sketch_runs import run_sketch_job
from tally.streaming.source import ITEM_LINE_SCHEMA, STREAM_ITEM_SCHEMA, stored_table_stream

#: Share of the stream from which on a value is reported.  Values of twice the lower bound of 0.1 % are never missed.
HEAVY_SHARE = 0.0015
#: Arrival seconds after which the first run of the sketch job stops.
FIRST_RUN = 30
#: Times of 3 November 2026, UTC, that are asked for.
RANGES = [(datetime(2026, 11, 3, *a), datetime(2026, 11, 3, *b)) for a, b in (((9, 7), (9, 8)), ((9, 13), (9, 41)), ((9, 30), (10, 20)), ((9, 0), (10, 20)))]


def _lines(spark: SparkSession, tables_dir: str, files: int | None = None) -> DataFrame:
    return stored_table_stream(spark, tables_dir, "item_lines", ITEM_LINE_SCHEMA, files)


def _spec(spark: SparkSession, tables_dir: str):
    return load_sketch_spec(read_table(spark, tables_dir, "hash_params"), DEPTH, WIDTH)


def live_stream_report(spark, tables_dir):
    """Running totals and second moments of a line stream that is read once, minute by minute."""
    out = fresh_folder(spark, "live-report")
    await_all([live.start_live_report(_lines(spark, tables_dir), out, _spec(spark, tables_dir), LO, HI)])
    return live.live_report(spark, out)


def time_range_frequencies(spark, tables_dir):
    """Estimated frequency of every item from 1 to 10,000 in four time ranges, from stored sketches."""
    out, spec = fresh_folder(spark, "range-sketches"), _spec(spark, tables_dir)
    items = stored_table_stream(spark, tables_dir, "stream_items", STREAM_ITEM_SCHEMA)
    await_all([time_ranges.start_range_sketches(items, out, spec, LO, HI)])
    return time_ranges.range_frequencies(spark, out, spec, RANGES, spark.range(LO, HI + 1).withColumnRenamed("id", "item"))


def stream_heavy_hitters(spark, tables_dir):
    """The most frequent values of the line stream, of any size, with approximate counts."""
    out = fresh_folder(spark, "heavy-hitters")
    await_all([hitters.start_heavy_hitters(valid_items(_lines(spark, tables_dir)), out)])
    return hitters.heavy_hitters(spark, out, HEAVY_SHARE)


def stream_sketch_job_resume(spark, tables_dir):
    """The sketch job over ``item_lines``, stopped after 30 arrival seconds and started again, with a report of each run."""
    out, spec = fresh_folder(spark, "sketch-runs"), _spec(spark, tables_dir)
    source = read_table(spark, tables_dir, "item_lines")
    run = lambda most: run_sketch_job(_lines(spark, tables_dir, FILES_PER_BATCH), source, out, spec, LO, HI, TOP_K, THRESHOLD, most)
    return run(FIRST_RUN).union(run(None))
