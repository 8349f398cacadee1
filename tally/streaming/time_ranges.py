"""Item frequencies of any past time range of a stream, from stored sketches.

Sketches add up.  One is kept for every minute, every pair of minutes, every four
and so on, aligned to powers of two.  A range of n minutes is then the sum of at
most 2 log2(n) stored sketches, whatever the stream's length.
"""

from __future__ import annotations

from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tally.functions.hashing import SketchSpec
from tally.operators.frequency import check_range
from tally.operators.sketch import estimate_frequencies, sketch_cells
from tally.streaming.items import check_spec
from tally.streaming.progress import appended, kept_tables, record_tables, start_batches, stored

CELLS = "level int, block bigint, row_id int, bucket int, counter bigint"
#: The longest interval with a sketch of its own has 2 to this power minutes, about two years.
TOP_LEVEL = 20
MINUTE_US = 60_000_000


def intervals(first: int, end: int) -> list[tuple[int, int]]:
    """The fewest (level, block) intervals that make up the minutes from ``first`` to before ``end``."""
    found = []
    while first < end:
        level = 0
        while level < TOP_LEVEL and first % (2 << level) == 0 and first + (2 << level) <= end:
            level += 1
        found.append((level, first >> level))
        first += 1 << level
    return found


def sketch_batch(items: DataFrame, batch: int, out_dir: str, spec: SketchSpec, lo: int, hi: int) -> None:
    """Add one micro-batch of ``items`` (received_at, item) to the sketches under ``out_dir``."""
    spark = items.sparkSession
    tables = kept_tables(spark, out_dir, batch)
    minute = F.floor(F.unix_micros("received_at") / MINUTE_US).cast("long").alias("minute")
    freqs = items.where(F.col("item").between(lo, hi)).groupBy(minute, "item").agg(F.count("*").alias("freq"))
    levels = F.explode(F.sequence(F.lit(0), F.lit(TOP_LEVEL))).alias("level")
    cells = sketch_cells(freqs, spec, ["minute"]).select("*", levels).withColumn("block", F.expr("shiftright(minute, level)"))
    added = lambda found: (
        found.groupBy("level", "block", "row_id", "bucket").agg(F.sum("counter").alias("counter")).repartitionByRange("level", "block").sortWithinPartitions("level", "block")
    )
    columns = ["level", "block", "row_id", "bucket", "counter"]
    new = added(cells)
    whole = lambda: added(stored(spark, tables, "sketches", CELLS).union(new.select(columns)))
    record_tables(spark, out_dir, batch, {"sketches": appended(tables, out_dir, "sketches", new, whole)})


def start_range_sketches(items: DataFrame, out_dir: str, spec: SketchSpec, lo: int, hi: int, trigger: dict | None = None) -> StreamingQuery:
    """Keep sketches of a stream of ``items`` (received_at, item), those in [``lo``, ``hi``], by time interval."""
    check_range(lo, hi)
    check_spec(items.sparkSession, out_dir, spec)
    return start_batches(items, out_dir, lambda rows, batch: sketch_batch(rows, batch, out_dir, spec, lo, hi), trigger)


def range_frequencies(spark: SparkSession, out_dir: str, spec: SketchSpec, ranges: list[tuple[datetime, datetime]], keys: DataFrame) -> DataFrame:
    """``(range_start, range_end, item, est_freq)`` for each item of ``keys`` (item) and each time range.

    Ranges are pairs of whole minutes, the end exclusive; times without a zone
    are UTC.  Fails if the stored sketches have other coefficients than ``spec``.
    """
    check_spec(spark, out_dir, spec)
    cells = stored(spark, kept_tables(spark, out_dir), "sketches", CELLS)
    answers = []
    for start, end in ranges:
        first, last = (_minute(t) for t in (start, end))
        parts = [(F.col("level") == level) & (F.col("block") == block) for level, block in intervals(first, last)]
        chosen = cells.where(reduce(lambda a, b: a | b, parts, F.lit(False)))
        sketch = chosen.groupBy("row_id", "bucket").agg(F.sum("counter").alias("counter"))
        named = [F.timestamp_micros(F.lit(t * MINUTE_US)).alias(name) for t, name in ((first, "range_start"), (last, "range_end"))]
        answers.append(estimate_frequencies(keys, sketch, spec).select(*named, "item", "est_freq"))
    return reduce(DataFrame.union, answers)


def _minute(at: datetime) -> int:
    seconds = (at if at.tzinfo else at.replace(tzinfo=timezone.utc)).timestamp()
    if seconds % 60:
        raise ValueError(f"time ranges begin and end at whole minutes, not at {at}")
    return int(seconds) // 60
