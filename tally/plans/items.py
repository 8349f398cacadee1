"""Item queries over the stored tables ``stream_items``, ``item_lines`` and ``hash_params``.

``stream_items`` is a typed item stream stored as a table: rows with a NULL
item are dropped and every other row counts, repeats and redeliveries included.
Fixed parameters: range [1, 10000], D = 5 sketch rows, W = 100 buckets,
K = 10, heavy-hitter share 1%.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.checkpoint import materialize
from tally.operators import frequency as fq
from tally.operators import sketch as sk
from tally.sources.item_text import item_line_quarantine as quarantine
from tally.sources.item_text import valid_items
from tally.sources.params import load_sketch_spec
from tally.sources.tables import read_table

LO, HI = 1, 10000
DEPTH, WIDTH = 5, 100
TOP_K = 10
PHI = 0.01
# the instant that splits the stream into two halves for the merge query
SPLIT_AT = datetime(2026, 11, 3, 9, 30, 0, tzinfo=timezone.utc)


def at_instant(ts: datetime):
    """A TIMESTAMP literal for an aware datetime, independent of the session time zone."""
    micros = int(ts.timestamp()) * 1_000_000 + ts.microsecond
    return F.timestamp_micros(F.lit(micros))


def stream_rows(spark: SparkSession, tables_dir: str, columns=("seq", "received_at", "item")) -> DataFrame:
    """Rows of ``stream_items`` with a non-NULL item."""
    return fq.present(read_table(spark, tables_dir, "stream_items", list(columns)))


def range_rows(spark, tables_dir, hi: int = HI, columns=("item",)) -> DataFrame:
    return fq.in_range(stream_rows(spark, tables_dir, columns), LO, hi)


def range_freqs(spark, tables_dir, hi: int = HI, reuse: bool = True) -> DataFrame:
    """In-range frequencies; written once when the caller reads them several times."""
    freqs = fq.frequencies(range_rows(spark, tables_dir, hi))
    return materialize(freqs, "frequencies") if reuse else freqs


def spec(spark, tables_dir, width: int = WIDTH):
    return load_sketch_spec(read_table(spark, tables_dir, "hash_params"), DEPTH, width)


def items_in_range(spark, tables_dir):
    """Stream rows whose item lies in [1, 10000]."""
    return range_rows(spark, tables_dir, columns=("seq", "received_at", "item"))


def item_frequencies(spark, tables_dir):
    """Exact occurrences of every item, no range."""
    return fq.frequencies(stream_rows(spark, tables_dir, ("item",)))


def item_totals(spark, tables_dir):
    """All items, in-range items and distinct in-range items."""
    return fq.item_totals(stream_rows(spark, tables_dir, ("item",)), LO, HI)


def frequency_spectrum(spark, tables_dir):
    """How many in-range items occur exactly f times."""
    return fq.frequency_spectrum(range_freqs(spark, tables_dir, reuse=False))


def heavy_hitters_exact(spark, tables_dir):
    """In-range items holding at least 1% of the in-range stream."""
    return fq.heavy_hitters(range_freqs(spark, tables_dir), PHI)


def top_k_items(spark, tables_dir):
    """The 10 most frequent in-range items, ties kept."""
    return fq.top_k_items(range_freqs(spark, tables_dir), TOP_K)


def second_moment_exact(spark, tables_dir):
    """Exact F2 of the in-range items over N^2."""
    return fq.second_moment(range_freqs(spark, tables_dir))


def approx_distinct_items(spark, tables_dir):
    """HyperLogLog estimate of the distinct in-range items."""
    return fq.approx_distinct(stream_rows(spark, tables_dir, ("item",)), LO, HI)


def approx_heavy_hitters(spark, tables_dir):
    """Items above 1% of the in-range stream."""
    from tally.operators.approx import frequent_items

    return frequent_items(range_rows(spark, tables_dir), PHI)


def count_sketch_build(spark, tables_dir):
    """The 5 x 100 count sketch of the in-range items."""
    return sk.count_sketch(range_rows(spark, tables_dir), spec(spark, tables_dir))


def count_sketch_merge(spark, tables_dir):
    """Sketches of the two halves of the stream (split at 09:30 UTC), merged cell by cell."""
    s = spec(spark, tables_dir)
    rows = range_rows(spark, tables_dir, columns=("received_at", "item"))
    early = rows.where(F.col("received_at") < at_instant(SPLIT_AT))
    late = rows.where(~(F.col("received_at") < at_instant(SPLIT_AT)))
    return sk.merge_sketches([sk.count_sketch(early, s), sk.count_sketch(late, s)], [s, s])


def count_sketch_estimate(spark, tables_dir):
    """Sketch estimate of every distinct in-range item."""
    s = spec(spark, tables_dir)
    freqs = range_freqs(spark, tables_dir)
    return sk.estimate_frequencies(freqs.select("item"), sk.count_sketch(freqs, s, weight="freq"), s)


def second_moment_estimate(spark, tables_dir):
    """Median over sketch rows of the squared counters over N^2."""
    s = spec(spark, tables_dir)
    freqs = range_freqs(spark, tables_dir)
    return sk.second_moment_estimate(sk.count_sketch(freqs, s, weight="freq"), fq.stream_length(freqs))


def sketch_row_moments(spark, tables_dir):
    """Per sketch row: the exact sum of squared counters and its value over N^2."""
    s = spec(spark, tables_dir)
    freqs = range_freqs(spark, tables_dir)
    return sk.row_moments(sk.count_sketch(freqs, s, weight="freq"), fq.stream_length(freqs))


def sketch_item_errors(spark, tables_dir):
    """Exact against estimated frequency of every in-range item."""
    s = spec(spark, tables_dir)
    freqs = range_freqs(spark, tables_dir)
    return sk.item_errors(freqs, sk.count_sketch(freqs, s, weight="freq"), s)


def top_k_error(spark, tables_dir):
    """Mean relative sketch error over the top 10 items with ties."""
    s = spec(spark, tables_dir)
    freqs = range_freqs(spark, tables_dir)
    return sk.top_k_error(freqs, sk.count_sketch(freqs, s, weight="freq"), s, TOP_K)


def top_k_report(spark, tables_dir):
    """Exactly 10 top items with exact and estimated frequency."""
    s = spec(spark, tables_dir)
    freqs = range_freqs(spark, tables_dir)
    return sk.top_k_report(freqs, sk.count_sketch(freqs, s, weight="freq"), s, TOP_K)


def sketch_accuracy_sweep(spark, tables_dir):
    """Top-K and F2 error of the sketch as the range end, W and K vary."""
    from tally.operators.accuracy import SWEEP_SETTINGS, sketch_accuracy

    rows = stream_rows(spark, tables_dir, ("item",))
    return sketch_accuracy(rows, spec(spark, tables_dir), SWEEP_SETTINGS, lo=LO)


def sketch_width_search(spark, tables_dir):
    """The narrowest width in 10, 20, ..., 200 with top-10 error at most 0.05."""
    from tally.operators.accuracy import width_search

    return width_search(range_freqs(spark, tables_dir), spec(spark, tables_dir), list(range(10, 201, 10)), TOP_K, 0.05)


def stream_join_size(spark, tables_dir):
    """Row pairs that a join of the two item streams on item would give, exact and from sketches."""
    lines = valid_items(read_table(spark, tables_dir, "item_lines", ["line"]), keep=())
    left = materialize(fq.frequencies(fq.in_range(lines, LO, HI)), "frequencies")
    return sk.join_size(left, range_freqs(spark, tables_dir), spec(spark, tables_dir))


def trending_items(spark, tables_dir):
    """The 10 items whose frequency changed most between the two halves of the stream, ties kept."""
    before = F.col("received_at") < at_instant(SPLIT_AT)
    halves = (
        range_rows(spark, tables_dir, columns=("received_at", "item"))
        .groupBy("item")
        .agg(F.count_if(before).alias("freq_before"), F.count_if(~before).alias("freq_after"))
        .withColumn("change", F.col("freq_after") - F.col("freq_before"))
    )
    return sk.largest_changes(materialize(halves, "changes"), spec(spark, tables_dir), TOP_K)


def stream_redeliveries(spark, tables_dir):
    """Sequence numbers delivered more than once, with the span of their arrivals."""
    lines = read_table(spark, tables_dir, "item_lines", ["seq", "received_at"])
    return (
        lines.groupBy("seq")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("received_at").alias("n_arrivals"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
        )
        .where(F.col("n_rows") >= 2)
    )


def item_line_quarantine(spark, tables_dir):
    """Malformed item lines with the reason, for inspection and replay."""
    return quarantine(read_table(spark, tables_dir, "item_lines", ["seq", "received_at", "line"]))


def frequency_report(spark, tables_dir):
    """One row of parameters, totals, top-K error and both F2 values, written as a table."""
    from tally.plans.jobs import write_frequency_report

    return write_frequency_report(spark, tables_dir)
