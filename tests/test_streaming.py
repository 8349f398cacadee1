"""Streams equal their batch answers whatever the batching, after a restart and after a replay."""

import os
import tempfile
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tally.functions.hashing import SketchSpec
from tally.operators import frequency as fq
from tally.operators import sketch as sk
from tally.sources.item_text import valid_items
from tally.streaming import items as st
from tally.streaming.source import item_line_stream

SPEC = SketchSpec(((1237, 4513, 6007, 77), (5003, 911, 349, 5120), (7919, 2024, 2903, 6400)), 50)
T0 = datetime(2026, 11, 3, 9, 0, 0, tzinfo=timezone.utc)


def make_lines():
    """Invented stream lines: valid, padded, malformed, out of range, repeated."""
    rows = []
    shapes = ["5", " 7 ", "+0012", "bad", "", "20000", "-3", "1e3", "99999999999999999999", "7\r"]
    for i in range(600):
        line = shapes[i % len(shapes)] if i % 3 else str(1 + (i * 37) % 50)
        at = T0 + timedelta(milliseconds=137 * i)
        rows.append((i, at, line))
        if i % 50 == 0:
            rows.append((i, at, line))
    return rows


def write_files(folder, rows, n_files):
    size = (len(rows) + n_files - 1) // n_files
    for k in range(n_files):
        chunk = rows[k * size : (k + 1) * size]
        table = pa.table(
            {
                "seq": pa.array([r[0] for r in chunk], pa.int64()),
                "received_at": pa.array([r[1] for r in chunk], pa.timestamp("us", tz="UTC")),
                "line": pa.array([r[2] for r in chunk], pa.string()),
            }
        )
        path = os.path.join(folder, f"part-{k:03d}.parquet")
        pq.write_table(table, path)
        os.utime(path, (1_000_000 + k, 1_000_000 + k))


def batch_answer(spark, rows):
    df = spark.createDataFrame(rows, "seq BIGINT, received_at TIMESTAMP, line STRING")
    items = valid_items(df)
    return {r.item: r.freq for r in fq.frequencies(fq.in_range(items, 1, 100)).collect()}, df


@pytest.mark.parametrize("n_files", [1, 4, 9])
def test_stream_equals_batch(spark, n_files):
    rows = make_lines()
    src = tempfile.mkdtemp(prefix="tally-src-")
    write_files(src, rows, n_files)
    out = tempfile.mkdtemp(prefix="tally-out-")
    stream = item_line_stream(spark, src, max_files_per_trigger=1)
    st.await_all([st.start_arrival_deltas(stream, out, 1, 100)])
    deltas = st.read_deltas(spark, out)
    want, df = batch_answer(spark, rows)
    got = {r.item: r.freq for r in st.stream_frequencies(deltas).collect()}
    assert got == want
    ledger = st.batch_ledger(deltas).orderBy("batch_start").collect()
    assert ledger[-1].running_total == len(rows)
    seconds = df.groupBy(F.date_trunc("second", "received_at").alias("s")).count().count()
    assert len(ledger) == seconds
    tot = st.stream_totals(deltas).first()
    assert tot.n_lines == len(rows) and tot.n_in_range == sum(want.values()) and tot.n_distinct == len(want)
    counts_out = tempfile.mkdtemp(prefix="tally-out-")
    st.await_all([st.start_item_counts(item_line_stream(spark, src, max_files_per_trigger=1), counts_out, 1, 100)])
    counts = st.read_item_counts(spark, counts_out)
    assert {r.item: r.freq for r in st.stream_frequencies(counts).collect()} == want
    assert tuple(st.stream_totals(counts).first()) == tuple(tot)
    sec_out = tempfile.mkdtemp(prefix="tally-out-")
    st.await_all([st.start_second_counts(item_line_stream(spark, src, max_files_per_trigger=1), sec_out)])
    assert sorted(tuple(r) for r in st.batch_ledger(st.read_second_counts(spark, sec_out)).collect()) == sorted(
        tuple(r) for r in ledger
    )


def test_restart_and_replay(spark):
    rows = make_lines()
    src = tempfile.mkdtemp(prefix="tally-src-")
    out = tempfile.mkdtemp(prefix="tally-out-")
    first, second = rows[:300], rows[300:]
    write_files(src, first, 3)
    st.await_all([st.start_arrival_deltas(item_line_stream(spark, src, max_files_per_trigger=1), out, 1, 100)])
    # new files arrive while the query is stopped
    more = tempfile.mkdtemp(prefix="tally-more-")
    write_files(more, second, 3)
    for k, name in enumerate(sorted(os.listdir(more))):
        os.replace(os.path.join(more, name), os.path.join(src, f"late-{name}"))
        os.utime(os.path.join(src, f"late-{name}"), (2_000_000 + k, 2_000_000 + k))
    st.await_all([st.start_arrival_deltas(item_line_stream(spark, src, max_files_per_trigger=1), out, 1, 100)])
    want, _ = batch_answer(spark, rows)
    got = {r.item: r.freq for r in st.stream_frequencies(st.read_deltas(spark, out)).collect()}
    assert got == want
    # forget the last commit: the last micro-batch runs again and must not count twice
    commits = os.path.join(out, "progress", "deltas", "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    st.await_all([st.start_arrival_deltas(item_line_stream(spark, src, max_files_per_trigger=1), out, 1, 100)])
    again = {r.item: r.freq for r in st.stream_frequencies(st.read_deltas(spark, out)).collect()}
    assert again == want


def test_sketch_stream_and_spec_guard(spark):
    rows = make_lines()
    src = tempfile.mkdtemp(prefix="tally-src-")
    write_files(src, rows, 5)
    out = tempfile.mkdtemp(prefix="tally-out-")
    st.await_all([st.start_count_sketch(spark, item_line_stream(spark, src, max_files_per_trigger=2), out, SPEC, 1, 100)])
    got = sorted(tuple(r) for r in st.read_sketch(spark, out, SPEC).collect())
    df = spark.createDataFrame(rows, "seq BIGINT, received_at TIMESTAMP, line STRING")
    want = sorted(tuple(r) for r in sk.count_sketch(fq.in_range(valid_items(df), 1, 100), SPEC).collect())
    assert got == want
    with pytest.raises(ValueError):
        st.start_count_sketch(spark, item_line_stream(spark, src), out, SPEC.with_width(51), 1, 100)


def test_threshold_admits_whole_batches(spark):
    ledger = spark.createDataFrame(
        [(datetime(2026, 1, 1, 0, 0, s, tzinfo=timezone.utc), 4) for s in range(4)], "batch_start TIMESTAMP, n_items BIGINT"
    )
    ledger = st.running_total(ledger, "batch_start", "n_items", "running_total")
    admitted = st.admitted_batches(ledger, 10)
    assert admitted.agg(F.sum("n_items")).first()[0] == 12
    assert st.admitted_batches(ledger, 8).agg(F.sum("n_items")).first()[0] == 8


def test_text_files_as_a_stream(spark):
    from tally.streaming.source import text_line_stream

    src = tempfile.mkdtemp(prefix="tally-text-")
    # made-up item lines, some malformed
    for k, body in enumerate(["5\n7\n x \n", "7\r\n+12\n\n", "99999999999999999999\n3\n"]):
        path = os.path.join(src, f"lines-{k}.txt")
        with open(path, "w") as fh:
            fh.write(body)
        os.utime(path, (1_700_000_000 + k, 1_700_000_000 + k))
    out = tempfile.mkdtemp(prefix="tally-out-")
    st.await_all([st.start_item_counts(text_line_stream(spark, src, max_files_per_trigger=1), out, 1, 100)])
    counts = st.read_item_counts(spark, out)
    assert {r.item: r.freq for r in st.stream_frequencies(counts).collect()} == {5: 1, 7: 2, 12: 1, 3: 1}
    tot = st.stream_totals(counts).first()
    assert (tot.n_lines, tot.n_valid, tot.n_in_range) == (8, 5, 5)


def test_landed_prefix_admits_whole_seconds(spark):
    from tally.plans.streams import landed_prefix

    rows = make_lines()
    src = tempfile.mkdtemp(prefix="tally-src-")
    write_files(src, rows, 4)
    out = tempfile.mkdtemp(prefix="tally-out-")
    st.await_all([st.start_item_ingest(item_line_stream(spark, src, max_files_per_trigger=1), out)])
    df = spark.createDataFrame(rows, "seq BIGINT, received_at TIMESTAMP, line STRING")
    per_second = sorted(
        (r.s, r["count"]) for r in df.groupBy(F.date_trunc("second", "received_at").alias("s")).count().collect()
    )
    threshold = 250
    admitted, total = [], 0
    for second, n in per_second:
        if total >= threshold:
            break
        admitted.append(second)
        total += n
    last = admitted[-1]
    kept = [r for r in rows if r[1].replace(microsecond=0) <= last.replace(tzinfo=timezone.utc)]
    want, _ = batch_answer(spark, kept)
    ledger, freqs = landed_prefix(spark, out, 1, 100, threshold)
    assert {r.item: r.freq for r in freqs.collect()} == want
    assert ledger.count() == len(per_second)


def test_stop_and_resume_give_whole_seconds(spark):
    from tally.plans.streams import run_stream_sketch_job

    rows = make_lines()
    src, out = tempfile.mkdtemp(prefix="tally-src-"), tempfile.mkdtemp(prefix="tally-out-")
    write_files(src, rows, 12)
    stream = lambda: item_line_stream(spark, src, max_files_per_trigger=1)
    partial = st.start_item_ingest(stream(), out)
    st.await_all([partial], lambda: st.prefix_is_complete(spark, out, 60), poll_seconds=0.1)
    first = run_stream_sketch_job(spark, stream(), out, SPEC, 1, 100, 5, 250).first()
    whole = tempfile.mkdtemp(prefix="tally-out-")
    assert run_stream_sketch_job(spark, stream(), whole, SPEC, 1, 100, 5, 250).first() == first


def test_folder_tables_stream_like_single_files(spark):
    from tally.plans import streams

    rows = make_lines()
    single, parts = tempfile.mkdtemp(prefix="tally-one-"), tempfile.mkdtemp(prefix="tally-many-")
    write_files(single, rows, 1)
    os.replace(os.path.join(single, "part-000.parquet"), os.path.join(single, "item_lines.parquet"))
    os.mkdir(os.path.join(parts, "item_lines.parquet"))
    write_files(os.path.join(parts, "item_lines.parquet"), rows, 12)
    for query in (streams.item_stream_scan, streams.stream_batch_sizes, streams.stream_item_totals, streams.stream_bounded_prefix):
        one, many = (sorted(map(tuple, query(spark, d).collect())) for d in (single, parts))
        assert one and one == many


def test_bounded_jobs_wait_for_early_seconds_in_late_files(spark, monkeypatch):
    from tally.plans import streams

    rows, threshold = make_lines(), 100
    tables = tempfile.mkdtemp(prefix="tally-newest-first-")
    folder = os.path.join(tables, "item_lines.parquet")
    os.mkdir(folder)
    write_files(folder, rows, 24)
    for k in range(24):
        os.utime(os.path.join(folder, f"part-{k:03d}.parquet"), (1_000_000 - k, 1_000_000 - k))
    per_second = {}
    for _, at, _ in rows:
        second = at.replace(microsecond=0)
        per_second[second] = per_second.get(second, 0) + 1
    admitted = set()
    for second in sorted(per_second):
        if sum(per_second[s] for s in admitted) < threshold:
            admitted.add(second)
    want, _ = batch_answer(spark, [r for r in rows if r[1].replace(microsecond=0) in admitted])

    # look for the end of the prefix as often as possible, so that a job that may stop early does
    await_all = st.await_all
    monkeypatch.setattr(st, "await_all", lambda queries, enough=None: await_all(queries, enough, 0.01))
    monkeypatch.setattr(streams, "THRESHOLD", threshold)
    monkeypatch.setattr(streams, "HI", 100)
    monkeypatch.setattr(streams, "_spec", lambda *_: SPEC)
    assert {r.item: r.freq for r in streams.stream_bounded_prefix(spark, tables).collect()} == want
    out = tempfile.mkdtemp(prefix="tally-out-")
    monkeypatch.setattr(streams, "fresh_folder", lambda *_: out)
    streams.stream_sketch_job(spark, tables).collect()
    assert {r.item: r.freq for r in spark.read.parquet(f"{out}/frequencies").collect()} == want
    ledger = spark.read.parquet(f"{out}/ledger").agg(F.count("*"), F.sum("n_items")).first()
    assert tuple(ledger) == (len(admitted), sum(per_second[s] for s in admitted))
