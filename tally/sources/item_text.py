"""Item-line text: one integer per line, parsed strictly, malformed lines quarantined."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.functions.parsing import line_problem, strict_long


def parse_item_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Adds ``item`` (NULL when malformed) and ``reason`` (NULL when valid)."""
    return lines.withColumn("item", strict_long(F.col(line))).withColumn("reason", line_problem(F.col(line)))


def valid_items(lines: DataFrame, keep=("seq", "received_at")) -> DataFrame:
    """``(*keep, item)`` for every valid line; repeats stay repeated."""
    return parse_item_lines(lines).where(F.col("reason").isNull()).select(*keep, "item")


def item_line_quarantine(lines: DataFrame) -> DataFrame:
    """``(seq, received_at, line, reason)`` for every malformed line, as received."""
    return parse_item_lines(lines).where(F.col("reason").isNotNull()).select("seq", "received_at", "line", "reason")
