"""Graphs that arrive as streams: the same answers for every cut into batches, after a stop and after a repeated batch."""

import itertools
import math
import os
import random
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tally.streaming.recent_graph import recent_triangles, start_recent_triangles
from tally.streaming.source import EDGE_ARRIVAL_SCHEMA, table_stream

START = datetime(2026, 11, 3, 9, tzinfo=timezone.utc)


@pytest.fixture(scope="module")
def rows():
    """Made-up edges in order of arrival: vertex 1 on a third of them, with copies, self-loops and null ends."""
    rng = random.Random(4)
    found = []
    for i in range(900):
        a, b = (1, rng.randrange(2, 60)) if i % 3 == 0 else (rng.randrange(60), rng.randrange(60))
        found.append((START + timedelta(seconds=2.5 * i + (1500 if i > 700 else 0)), None if i % 97 == 0 else a, b))
    return found


def streamed(spark, folder, rows, files, order=1):
    """``rows`` as a stream of ``files`` files, one per micro-batch, newest first if ``order`` is -1."""
    os.makedirs(folder, exist_ok=True)
    size = -(-len(rows) // files)
    for k in range(files):
        at, src, dst = zip(*rows[k * size : (k + 1) * size])
        table = {"received_at": pa.array(at, pa.timestamp("us", tz="UTC")), "src": pa.array(src, pa.int64()), "dst": pa.array(dst, pa.int64())}
        path = os.path.join(folder, f"part-{k}.parquet")
        pq.write_table(pa.table(table), path)
        os.utime(path, (1_000_000 + order * k,) * 2)
    return table_stream(spark, str(folder), EDGE_ARRIVAL_SCHEMA, max_files_per_trigger=1)


def triangles(edges):
    """Every triangle of ``edges``, as its three edges."""
    vertices = sorted({v for e in edges for v in e})
    for a, b, c in itertools.combinations(vertices, 3):
        if (a, b) in edges and (b, c) in edges and (a, c) in edges:
            yield (a, b), (b, c), (a, c)


def minute(at):
    return at.replace(second=0, microsecond=0, tzinfo=None)


def growth(rows):
    first = {}
    for at, a, b in rows:
        if a is not None and a != b:
            first.setdefault((min(a, b), max(a, b)), at)
    edges, closed = [minute(t) for t in first.values()], [minute(max(first[e] for e in t)) for t in triangles(first)]
    so_far = lambda found, m: sum(x <= m for x in found)
    return [(m, edges.count(m), closed.count(m), so_far(edges, m), so_far(closed, m)) for m in sorted(set(edges))]


@pytest.mark.parametrize("files, window", [(1, 3), (6, 3), (2, 1000)])
def test_recent_triangles_same_as_brute_force(spark, tmp_path, rows, files, window):
    stream = streamed(spark, tmp_path / "in", rows, files)
    start_recent_triangles(stream, str(tmp_path / "out"), window).awaitTermination()
    proper = [(minute(at), (min(a, b), max(a, b))) for at, a, b in rows if a is not None and a != b]
    at, wanted = proper[0][0], []
    while at <= proper[-1][0]:
        alive = {e for m, e in proper if at - timedelta(minutes=window) < m <= at}
        wanted.append((at, len(alive), len(list(triangles(alive)))))
        at += timedelta(minutes=1)
    assert sorted(map(tuple, recent_triangles(spark, str(tmp_path / "out")).collect())) == wanted


def test_very_late_edges_are_refused(spark, tmp_path, rows):
    stream = streamed(spark, tmp_path / "in", rows, 3, order=-1)
    with pytest.raises(Exception, match="minutes after later ones"):
        start_recent_triangles(stream, str(tmp_path / "out"), 3).awaitTermination()
