"""Streaming queries: the stored item tables replayed as streams.

Each query reads its table as a file stream (the table's file in the tables
folder), consumes everything available with an ``availableNow`` trigger into a
fresh run folder, and returns the result read from what the stream stored.  A
live deployment starts the same streaming functions with a processing-time
trigger on a landing folder instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions.hashing import SketchSpec
from tally.operators import frequency as fq
from tally.operators import sketch as sk
from tally.checkpoint import fresh_folder
from tally.sources.params import load_sketch_spec
from tally.sources.tables import read_table
from tally.streaming import items as st
from tally.streaming import minutes
from tally.streaming.source import ITEM_LINE_SCHEMA, STREAM_ITEM_SCHEMA, arrival_second, stored_table_stream

LO, HI = 1, 10000
DEPTH, WIDTH = 5, 100
TOP_K = 10
THRESHOLD = 10_000_000
#: Files of a bounded job's micro-batch, so that it stops soon after the threshold.
FILES_PER_BATCH = 8


def _lines(spark: SparkSession, tables_dir: str, max_files_per_trigger: int = None) -> DataFrame:
    return stored_table_stream(spark, tables_dir, "item_lines", ITEM_LINE_SCHEMA, max_files_per_trigger)


def _spec(spark, tables_dir, width: int = WIDTH) -> SketchSpec:
    return load_sketch_spec(read_table(spark, tables_dir, "hash_params"), DEPTH, width)


def consume_item_counts(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Run the item-count stream over ``item_lines`` and return the stored counts."""
    out = fresh_folder(spark, name)
    st.await_all([st.start_item_counts(_lines(spark, tables_dir), out, LO, HI)])
    return st.read_item_counts(spark, out)


def item_stream_scan(spark, tables_dir):
    """Typed items of the line stream; malformed lines land beside them with a reason."""
    out = fresh_folder(spark, "item-ingest")
    st.await_all([st.start_item_ingest(_lines(spark, tables_dir), out)])
    return valid_landed(spark, out)


def stream_batch_sizes(spark, tables_dir):
    """Rows per arrival second and the running stream length."""
    out = fresh_folder(spark, "batch-sizes")
    st.await_all([st.start_second_counts(_lines(spark, tables_dir), out)])
    return st.batch_ledger(st.read_second_counts(spark, out))


def batch_item_deltas(spark, tables_dir):
    """Occurrences of each in-range item per arrival second, stored so any prefix replays exactly.

    The stream lands typed items once through the file sink; the per-second
    counts are then one grouped aggregate over the landed rows, written as a
    table keyed by ``(batch_start, item)``.
    """
    out = fresh_folder(spark, "item-deltas")
    st.await_all([st.start_item_ingest(_lines(spark, tables_dir), out)])
    items = fq.in_range(valid_landed(spark, out), LO, HI)
    deltas = items.groupBy(arrival_second(F.col("received_at")).alias("batch_start"), "item").agg(
        F.count(F.lit(1)).alias("freq")
    )
    deltas.write.parquet(f"{out}/deltas")
    return spark.read.parquet(f"{out}/deltas")


def stream_bounded_prefix(spark, tables_dir):
    """In-range frequencies of the whole arrival seconds admitted under 10,000,000 rows."""
    out = fresh_folder(spark, "bounded-prefix")
    end = st.admitted_end(read_table(spark, tables_dir, "item_lines"), THRESHOLD)
    ingest = st.start_item_ingest(_lines(spark, tables_dir, FILES_PER_BATCH), out)
    st.await_all([ingest], lambda: st.prefix_is_complete(spark, out, THRESHOLD, end))
    ledger, freqs = landed_prefix(spark, out, LO, HI, THRESHOLD)
    st.admitted_batches(ledger, THRESHOLD).write.parquet(f"{out}/ledger")
    return freqs


def stream_frequencies(spark, tables_dir):
    """Exact in-range frequencies over the whole stream."""
    return st.stream_frequencies(consume_item_counts(spark, tables_dir, "stream-frequencies"))


def stream_item_totals(spark, tables_dir):
    """Lines, valid lines, in-range items and distinct in-range items of the stream."""
    return st.stream_totals(consume_item_counts(spark, tables_dir, "stream-totals"))


def stream_top_k_items(spark, tables_dir):
    """The 10 most frequent in-range items of the stream, ties kept."""
    return fq.top_k_items(st.stream_frequencies(consume_item_counts(spark, tables_dir, "stream-top-k")), TOP_K)


def stream_second_moments(spark, tables_dir):
    """Exact and sketch-estimated F2 of the in-range stream."""
    freqs = st.stream_frequencies(consume_item_counts(spark, tables_dir, "stream-moments"))
    spec = _spec(spark, tables_dir)
    n = fq.stream_length(freqs)
    f2 = fq.second_moment(freqs)
    f2e = sk.second_moment_estimate(sk.count_sketch(freqs, spec, weight="freq"), n).select("f2_estimate").scalar()
    return f2.select("n_in_range", "f2", F.when(F.col("n_in_range") > 0, f2e).alias("f2_estimate"))


def stream_count_sketch(spark, tables_dir):
    """The 5 x 100 sketch of the in-range stream, kept in bounded state."""
    spec = _spec(spark, tables_dir)
    out = fresh_folder(spark, "stream-sketch")
    st.await_all([st.start_count_sketch(spark, _lines(spark, tables_dir), out, spec, LO, HI)])
    return st.read_sketch(spark, out, spec)


def minute_item_counts(spark, tables_dir):
    """Per minute of sending: on-time rows, on-time in-range rows and late rows."""
    out = fresh_folder(spark, "minute-counts")
    items = stored_table_stream(spark, tables_dir, "stream_items", STREAM_ITEM_SCHEMA)
    st.await_all([minutes.start_minute_counts(items, out, LO, HI)])
    return minutes.minute_counts(spark, out)


def valid_landed(spark: SparkSession, out_dir: str) -> DataFrame:
    """``(seq, received_at, item)`` of the valid lines that ``start_item_ingest`` landed."""
    return st.landed_lines(spark, out_dir).where("reason is null").select("seq", "received_at", "item")


def landed_prefix(spark: SparkSession, out_dir: str, lo: int, hi: int, threshold: int):
    """``(ledger, frequencies)`` of the whole arrival seconds admitted under ``threshold``.

    Reads what ``start_item_ingest`` landed under ``out_dir``: the ledger counts
    all lines per arrival second, the frequencies count the in-range items of the
    admitted seconds.
    """
    items = valid_landed(spark, out_dir)
    per = st.second_counts(st.landed_lines(spark, out_dir))
    ledger = st.batch_ledger(per)
    admitted = st.admitted_batches(ledger, threshold)
    kept = fq.in_range(items, lo, hi).withColumn("batch_start", arrival_second(F.col("received_at")))
    # the admitted seconds form one prefix of the ledger: compare with its last second
    last = admitted.agg(F.max("batch_start")).scalar()
    freqs = fq.frequencies(kept.where(F.col("batch_start") <= last))
    return ledger, freqs


def run_stream_sketch_job(
    spark: SparkSession,
    lines: DataFrame,
    out_dir: str,
    spec: SketchSpec,
    lo: int,
    hi: int,
    k: int,
    threshold: int,
    trigger: dict = None,
    stored: DataFrame = None,
) -> DataFrame:
    """Consume a line stream up to ``threshold`` rows and write its statistics under ``out_dir``.

    The stream part is stateless: all lines land with the file sink, whose log
    commits each micro-batch exactly once, and the query stops once the admitted
    seconds have landed whole.  Where ``lines`` come from files, pass the same
    files as the table ``stored``, since they need not land in order of time;
    without it, lines must arrive in that order.  The statistics are
    then batch jobs over the landed rows: the ledger and the exact frequencies
    of the admitted whole seconds, the sketch with its spec, the
    top-``k`` listing with estimates and the one-row report, which it returns.
    Restarting with the same ``out_dir`` resumes from the saved progress.
    """
    if spec.depth < 1 or spec.width < 1 or k < 1:
        raise ValueError("D, W and K must be at least 1")
    fq.check_range(lo, hi)
    st.check_spec(spark, out_dir, spec)
    end = None if stored is None else st.admitted_end(stored, threshold)
    if not st.prefix_is_complete(spark, out_dir, threshold, end):
        ingest = st.start_item_ingest(lines, out_dir, trigger)
        st.await_all([ingest], lambda: st.prefix_is_complete(spark, out_dir, threshold, end))
    ledger, freqs = landed_prefix(spark, out_dir, lo, hi, threshold)
    # seconds after the admitted ones may have landed in part
    st.admitted_batches(ledger, threshold).write.mode("overwrite").parquet(f"{out_dir}/ledger")
    ledger = spark.read.parquet(f"{out_dir}/ledger")
    freqs.write.mode("overwrite").parquet(f"{out_dir}/frequencies")
    freqs = spark.read.parquet(f"{out_dir}/frequencies")
    sketch = sk.count_sketch(freqs, spec, weight="freq")
    sketch.write.mode("overwrite").parquet(f"{out_dir}/sketch")
    sketch = spark.read.parquet(f"{out_dir}/sketch")
    sk.top_k_report(freqs, sketch, spec, k).write.mode("overwrite").parquet(f"{out_dir}/top_k")
    n_items = ledger.agg(F.coalesce(F.sum("n_items"), F.lit(0))).scalar()
    report = sk.sketch_report(freqs, n_items, spec, lo, hi, k, sketch=sketch)
    report.write.mode("overwrite").parquet(f"{out_dir}/report")
    return spark.read.parquet(f"{out_dir}/report")


def stream_sketch_job(spark, tables_dir):
    """The end-to-end stream job over ``item_lines`` with D = 5, W = 100, K = 10, T = 10,000,000."""
    out = fresh_folder(spark, "stream-sketch-job")
    lines, stored = _lines(spark, tables_dir, FILES_PER_BATCH), read_table(spark, tables_dir, "item_lines")
    return run_stream_sketch_job(spark, lines, out, _spec(spark, tables_dir), LO, HI, TOP_K, THRESHOLD, stored=stored)


# the whole stream pipeline under its report name
stream_frequency_report = stream_sketch_job
