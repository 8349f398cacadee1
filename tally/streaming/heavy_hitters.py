"""The most frequent values of a stream, in memory that doesn't grow with the number of different values.

Spark's frequent-items sketch tracks a fixed number of values and overestimates a
count by a bounded share of the stream.  Sketches of parts merge, so each task
builds one and each micro-batch adds one to what is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tally.operators.approx import TRACKED, frequent_values, item_sketch
from tally.streaming.progress import kept_tables, record_tables, start_batches, store, stored

SKETCH = "n bigint, sketch struct<sketch: binary, maxItemsTracked: int, itemDataType: bigint, itemDataTypeDDL: string>"


def sketch_batch(items: DataFrame, batch: int, out_dir: str) -> None:
    """Add one micro-batch of ``items`` (item) to the sketch under ``out_dir``."""
    spark = items.sparkSession
    parts = stored(spark, kept_tables(spark, out_dir, batch), "sketch", SKETCH).union(item_sketch(items))
    # two rows at most; Spark can't combine sketches where a task has none
    merged = parts.coalesce(1).agg(F.sum("n").alias("n"), F.expr(f"approx_top_k_combine(sketch, {TRACKED})").alias("sketch"))
    record_tables(spark, out_dir, batch, {"sketch": [store(merged, out_dir, "sketch")]})


def start_heavy_hitters(items: DataFrame, out_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep a frequent-items sketch of a stream of ``items`` (item) under ``out_dir``."""
    return start_batches(items, out_dir, lambda rows, batch: sketch_batch(rows, batch, out_dir), trigger)


def heavy_hitters(spark: SparkSession, out_dir: str, share: float) -> DataFrame:
    """``(item, est_freq)`` of the values that make up about ``share`` of the stream so far or more."""
    return frequent_values(stored(spark, kept_tables(spark, out_dir), "sketch", SKETCH), share)
