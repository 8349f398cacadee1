"""Counts per minute of sending, with closed minutes discarded from what the stream keeps."""

import random
from collections import Counter
from datetime import datetime, timedelta

import pytest
from tally.streaming.minutes import minute_counts, start_minute_counts
from tally.streaming.source import table_stream

START = datetime(2030, 1, 1, 12)
SCHEMA = "sent_at timestamp, received_at timestamp, item bigint"


def made_up_items():
    """Made-up items over twenty minutes, some of them late, some null or out of range."""
    rng = random.Random(3)
    rows = []
    for _ in range(600):
        sent = START + timedelta(seconds=rng.randrange(1200))
        delay = rng.choice([0, 1, 1, 2, 119, 180, 700])
        rows.append((sent, sent + timedelta(seconds=delay), rng.choice([None, -1, 3, 5, 50])))
    rows.append((START, START + timedelta(minutes=3), 3))  # late by no more than a moment
    return sorted(rows, key=lambda r: r[1])


def expected(rows):
    found = {}
    for sent, received, item in rows:
        if item is not None:
            minute = sent.replace(second=0)
            late = received >= minute + timedelta(minutes=3)
            found.setdefault(minute, Counter()).update(n_late=late, n_items=not late, n_in_range=not late and 1 <= item <= 10)
    return {m: (c["n_items"], c["n_in_range"], c["n_late"]) for m, c in found.items()}


def test_empty_stream(spark, tmp_path):
    folder, out = str(tmp_path / "in"), str(tmp_path / "out")
    spark.createDataFrame([], SCHEMA).write.parquet(folder)
    start_minute_counts(table_stream(spark, folder, spark.createDataFrame([], SCHEMA).schema), out, 1, 10).awaitTermination()
    assert minute_counts(spark, out).count() == 0
