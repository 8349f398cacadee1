"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Runs of ASCII white space; everything between them is a word.
WORD_GAP = r"[\x20\x09-\x0D]+"


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def words_of(text: Column) -> Column:
    """The words of a text; a null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WORD_GAP), "")


def unused_name(taken: list[str], name: str) -> str:
    """``name``, with underscores in front until no column in ``taken`` has it in any letter case."""
    lower = {c.lower() for c in taken}
    while name.lower() in lower:
        name = f"_{name}"
    return name


def unused_prefix(taken: list[str], name: str) -> str:
    """``name``, with underscores in front until no column in ``taken`` begins with it in any letter case."""
    while any(c.lower().startswith(name.lower()) for c in taken):
        name = f"_{name}"
    return name


def row_key(rows: DataFrame) -> Column:
    """A value that tells different rows apart, also where they share a doc_id or have none; ordered by doc_id, null last."""
    named = [F.col(f"`{c}`") for c in rows.columns]
    return F.struct(F.col("doc_id").isNull().alias("without_id"), F.col("doc_id").alias("doc_id"), F.xxhash64(*named).alias("row"))
