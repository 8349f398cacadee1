"""Reports of item streams: the same for every cut into batches, and after a stop."""

import math
import os
from collections import Counter
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tally.functions.hashing import SketchSpec
from tally.operators import frequency as fq
from tally.operators import sketch as sk
from tally.streaming import heavy_hitters as hitters
from tally.streaming import live_report as live
from tally.streaming import time_ranges
from tally.streaming.sketch_runs import run_sketch_job
from tally.streaming.source import ITEM_LINE_SCHEMA, table_stream

START = datetime(2026, 11, 3, 9, tzinfo=timezone.utc)
SPEC = SketchSpec(((1237, 4513, 6007, 77), (5003, 911, 349, 5120), (7919, 2024, 2903, 6400)), 20)
SHAPES = ["5", " 7 ", "+0012", "bad", "", "20000", "-3", "99999999999999999999"]


@pytest.fixture(scope="module")
def lines():
    """Made-up lines over some minutes, valid, malformed and out of range, with a gap and repeated rows."""
    rows = []
    for i in range(400):
        text = SHAPES[i // 3 % len(SHAPES)] if i % 3 else str(1 + i * 37 % 50)
        rows += [(i, START + timedelta(seconds=0.7 * i + (300 if i > 250 else 0)), text)] * (2 if i % 50 == 0 else 1)
    return rows


def streamed(spark, folder, rows, files):
    os.makedirs(folder, exist_ok=True)
    size = -(-len(rows) // files)
    for k in range(files):
        columns = zip(*rows[k * size : (k + 1) * size])
        kinds = [pa.int64(), pa.timestamp("us", tz="UTC"), pa.string()]
        path = os.path.join(folder, f"part-{k}.parquet")
        pq.write_table(pa.table({f.name: pa.array(c, t) for f, c, t in zip(ITEM_LINE_SCHEMA, columns, kinds)}), path)
        os.utime(path, (1_000_000 + k,) * 2)
    return table_stream(spark, str(folder), ITEM_LINE_SCHEMA, max_files_per_trigger=1)


def value(line):
    return int(line) if line.strip().lstrip("+-").isdigit() and len(line) < 19 else None


@pytest.mark.parametrize("files, settled", [(1, 60), (7, 60), (7, 2)])
def test_live_report_same_as_brute_force(spark, tmp_path, lines, files, settled):
    out = str(tmp_path / "out")
    live.start_live_report(streamed(spark, tmp_path / "in", lines, files), out, SPEC, 1, 40, settled).awaitTermination()
    found = live.live_report(spark, out).orderBy("minute_start").collect()
    ends = sorted({at.replace(second=0, microsecond=0) for _, at, _ in lines})
    assert [r.minute_start for r in found] == [m.replace(tzinfo=None) for m in ends]
    for r, end in zip(found, ends):
        seen = [value(x) for _, at, x in lines if at < end + timedelta(minutes=1)]
        items = Counter(x for x in seen if x is not None and 1 <= x <= 40)
        n = sum(items.values())
        assert (r.n_lines, r.n_malformed, r.n_in_range, r.n_distinct) == (len(seen), seen.count(None), n, len(items))
        assert math.isclose(r.f2, sum(f * f for f in items.values()) / n**2)
    items = spark.createDataFrame([(k, v) for k, v in items.items()], "item long, freq long")
    n = items.agg({"freq": "sum"}).scalar()
    assert math.isclose(found[-1].f2_estimate, sk.second_moment_estimate(sk.count_sketch(items, SPEC, weight="freq"), n).first()[0])
    assert sorted(r.line for r in live.live_quarantine(spark, out).collect()) == sorted(x for _, _, x in lines if value(x) is None)


def test_lines_older_than_merged_minutes_are_refused(spark, tmp_path, lines):
    with pytest.raises(Exception, match="minutes late"):
        live.start_live_report(streamed(spark, tmp_path / "in", lines[300:] + lines[:100], 4), str(tmp_path / "out"), SPEC, 1, 40, 0).awaitTermination()


@pytest.mark.parametrize("files, first", [(1, 30), (5, 30), (3, 0), (3, 10_000)])
def test_stopped_job_ends_like_the_unstopped_one(spark, tmp_path, lines, files, first):
    source = spark.createDataFrame(lines, ITEM_LINE_SCHEMA)
    run = lambda out, most, spec=SPEC: run_sketch_job(streamed(spark, tmp_path / "in", lines, files), source, str(tmp_path / out), spec, 1, 40, 3, 350, most).first()
    stopped, resumed, whole = run("a", first), run("a", None), run("b", None)
    seconds = Counter(int(at.timestamp()) for _, at, _ in lines)
    assert stopped.n_items == sum(seconds[s] for s in sorted(seconds)[:first] if sum(n for t, n in seconds.items() if t < s) < 350)
    assert (stopped.run, resumed.run) == (1, 2) and tuple(resumed)[1:] == tuple(whole)[1:]
    assert 350 <= whole.n_items < len(lines)
    with pytest.raises(ValueError, match="refusing to resume"):
        run("a", None, SPEC.with_width(21))


def test_intervals_cover_a_range_once():
    for first, end in [(0, 1), (7, 7), (5, 38), (29_700_000, 29_700_080), (3, 4096)]:
        found = time_ranges.intervals(first, end)
        assert [m for level, block in found for m in range(block << level, (block + 1) << level)] == list(range(first, end))
        assert len(found) <= 2 * max(1, end - first).bit_length()


@pytest.mark.parametrize("batches", [1, 3])
def test_heavy_hitters_keep_their_bounds(spark, tmp_path, monkeypatch, batches):
    monkeypatch.setattr("tally.operators.approx.TRACKED", 1000)
    monkeypatch.setattr(hitters, "TRACKED", 1000)
    counts = {-(2**63): 900, 0: 400, 17: 150, 2**63 - 1: 70} | {10**6 + i: 1 for i in range(20_000)}
    items = spark.createDataFrame([(x, n) for x, n in counts.items()], "item long, n int").selectExpr("item", "explode(sequence(1, n))").select("item")
    for batch, part in enumerate(items.randomSplit([1.0] * batches, seed=1)):
        hitters.sketch_batch(part, batch, str(tmp_path / "out"))
        hitters.sketch_batch(part, batch, str(tmp_path / "out"))
    n = sum(counts.values())
    found = {r.item: r.est_freq for r in hitters.heavy_hitters(spark, str(tmp_path / "out"), 0.005).collect()}
    assert set(found) == {x for x, f in counts.items() if f >= 0.006 * n}
    assert all(abs(found[x] - counts[x]) <= 0.004 * n for x in found)
    assert hitters.heavy_hitters(spark, str(tmp_path / "none"), 0.005).count() == 0
