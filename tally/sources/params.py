"""Hash coefficients stored in a parameter table.

The table has columns ``family, row_id, a, b, ga, gb, prime``: family
``color`` holds one ``(a, b)`` pair per colouring run, family ``sketch`` one
``(a, b, ga, gb)`` tuple per count-sketch row.  It is a fixed handful of rows
that does not grow with the data, so reading it to the driver is cheap and
lets the coefficients enter the plans as literals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.functions.hashing import Coloring, SketchSpec


def _rows(params: DataFrame, family: str, count: int):
    if count < 1:
        raise ValueError(f"at least one {family} row is needed, got {count}")
    rows = (
        params.where((F.col("family") == family) & (F.col("row_id") >= 0) & (F.col("row_id") < count))
        .select("row_id", "a", "b", "ga", "gb", "prime")
        .dropDuplicates(["row_id"])
        .collect()
    )
    by_id = {r["row_id"]: r for r in rows}
    missing = [j for j in range(count) if j not in by_id]
    if missing:
        raise ValueError(f"hash parameters lack {family} rows {missing}")
    return [by_id[j] for j in range(count)]


def load_colorings(params: DataFrame, colors: int, runs: int = 1) -> list[Coloring]:
    """The first ``runs`` colourings of family ``color`` with ``colors`` colours."""
    if colors < 1:
        raise ValueError(f"the number of colours C must be at least 1, got {colors}")
    if runs < 1:
        raise ValueError(f"the number of runs R must be at least 1, got {runs}")
    return [Coloring(int(r["a"]), int(r["b"]), colors, int(r["prime"])) for r in _rows(params, "color", runs)]


def load_sketch_spec(params: DataFrame, depth: int, width: int) -> SketchSpec:
    """A ``depth`` x ``width`` sketch spec from family ``sketch``."""
    if width < 1:
        raise ValueError(f"the sketch width W must be at least 1, got {width}")
    rows = _rows(params, "sketch", depth)
    for r in rows:
        missing = [c for c in ("a", "b", "ga", "gb") if r[c] is None]
        if missing:
            raise ValueError(
                f"sketch row {r['row_id']} lacks coefficients {missing}: its bucket or sign is undefined"
            )
    primes = {int(r["prime"]) for r in rows}
    if len(primes) != 1:
        raise ValueError(f"sketch rows disagree on the prime: {sorted(primes)}")
    return SketchSpec(
        tuple((int(r["a"]), int(r["b"]), int(r["ga"]), int(r["gb"])) for r in rows), width, primes.pop()
    )
