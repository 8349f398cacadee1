"""Structured Streaming versions of the item statistics.

A stream of item lines is consumed in micro-batches.  The logical batch is the
arrival second (``received_at`` floored to the second), so results never depend
on how the engine happens to cut micro-batches.  Stateful aggregates keep their
state in the checkpoint and are read from there, so a stopped query resumes from
saved progress and a replayed micro-batch doesn't count twice.
"""

from tally.streaming.source import ITEM_LINE_SCHEMA, STREAM_ITEM_SCHEMA, item_line_stream, table_stream

__all__ = [
    "ITEM_LINE_SCHEMA",
    "STREAM_ITEM_SCHEMA",
    "item_line_stream",
    "table_stream",
]
