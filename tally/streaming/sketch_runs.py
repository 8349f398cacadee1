"""The sketch job in several runs: each goes on where the last one stopped, from saved counts.

Lines are taken in batches of one arrival second.  A run saves the ledger of
batches, the frequencies and the sketch; the next one counts only the batches
after the last saved one and adds them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.functions.hashing import SketchSpec
from tally.operators import frequency as fq
from tally.operators import sketch as sk
from tally.streaming import items as st
from tally.streaming.progress import appended, kept_tables, record_tables, store, stored

LEDGER = "run int, batch_start timestamp, n_items bigint"
FREQUENCIES = "item bigint, freq bigint"
CELLS = "row_id int, bucket int, counter bigint"


def run_sketch_job(
    lines: DataFrame, source: DataFrame, out_dir: str, spec: SketchSpec, lo: int, hi: int, k: int, threshold: int, most_batches: int | None = None
) -> DataFrame:
    """Take the next ``most_batches`` arrival seconds of a stream of ``lines``, or all that are left, and report on all so far.

    ``source`` is the table that is streamed: its files may land in any order,
    so it tells where a batch ends.  A batch is admitted while those before it,
    in all runs, hold fewer than ``threshold`` lines.  Malformed lines land with
    a reason in ``out_dir/lines``.  Returns one row (run, n_batches, n_items,
    n_in_range, n_distinct, avg_rel_error, f2, f2_estimate).  Raises ValueError
    if the saved sketch has other coefficients than ``spec``.
    """
    if k < 1 or (most_batches is not None and most_batches < 0):
        raise ValueError("K must be at least 1, and the number of batches not negative")
    fq.check_range(lo, hi)
    spark = lines.sparkSession
    st.check_spec(spark, out_dir, spec)
    tables = kept_tables(spark, out_dir)
    ledger = stored(spark, tables, "ledger", LEDGER)
    run, last = ledger.agg(F.coalesce(F.max("run"), F.lit(0)) + 1, F.max("batch_start")).first()
    run = max(run, len(tables.get("ledger") or []) + 1)

    admitted = st.admitted_batches(st.batch_ledger(st.second_counts(source)), threshold)
    after = admitted if last is None else admitted.where(F.col("batch_start") > F.lit(last))
    chosen = after if most_batches is None else after.orderBy("batch_start").limit(most_batches)
    end, n = chosen.agg(F.unix_micros(F.max("batch_start")) + 1_000_000, F.coalesce(F.max("running_total"), F.lit(0))).first()
    enough = lambda: st.prefix_is_complete(spark, out_dir, threshold, (end, n))
    if n and not enough():
        st.await_all([st.start_item_ingest(lines, out_dir)], enough)

    landed = st.landed_lines(spark, out_dir) if n else stored(spark, {}, "lines", "received_at timestamp, item bigint")
    new = landed.where(F.unix_micros("received_at") < F.lit(end or 0))
    if last is not None:
        new = new.where(st.arrival_second(F.col("received_at")) > F.lit(last))
    batches = st.second_counts(new).select(F.lit(run).alias("run"), "batch_start", F.col("n").alias("n_items"))
    added = fq.frequencies(fq.in_range(new.where("item is not null").select("item"), lo, hi))
    freqs = stored(spark, tables, "frequencies", FREQUENCIES).unionByName(added.select("item", F.col("freq").cast("bigint")))
    made = {"ledger": appended(tables, out_dir, "ledger", batches.coalesce(1))}
    made["frequencies"] = [store(freqs.groupBy("item").agg(F.sum("freq").alias("freq")), out_dir, "frequencies")]
    cells = stored(spark, tables, "sketch", CELLS).unionByName(sk.count_sketch(added, spec, weight="freq"))
    made["sketch"] = [store(cells.groupBy("row_id", "bucket").agg(F.sum("counter").alias("counter")), out_dir, "sketch")]
    record_tables(spark, out_dir, run, made)

    taken = stored(spark, made, "ledger", LEDGER).agg(F.count("*").alias("n_batches"), F.coalesce(F.sum("n_items"), F.lit(0)).alias("n_items"))
    n_batches, n_items = taken.first()
    report = sk.sketch_report(stored(spark, made, "frequencies", FREQUENCIES), F.lit(n_items), spec, lo, hi, k, stored(spark, made, "sketch", CELLS))
    counts = ["n_items", "n_in_range", "n_distinct", "avg_rel_error", "f2", "f2_estimate"]
    return report.select(F.lit(run).alias("run"), F.lit(n_batches).cast("bigint").alias("n_batches"), *counts)
