"""Modular hash functions as Spark column expressions.

Every hash here is ``h(x; a, b, m) = ((a * x + b) mod p) mod m`` with
non-negative remainders.  ``x`` is reduced modulo ``p`` before the multiply so
that no BIGINT product can overflow for any 64-bit input, which gives the same
value as the unreduced formula because ``(a * x) mod p = (a * (x mod p)) mod p``.

The coefficients travel as literals (or as columns of a small parameter table
when several colourings run in one plan), so the hashes stay inside whole-stage
code generation and need no Python on the executors.
"""

from __future__ import annotations

import random
from dataclasses import dataclass
from typing import Union

from pyspark.sql import Column
from pyspark.sql import functions as F

# The prime of the hash family: 2**13 - 1.
DEFAULT_PRIME = 8191

ColumnOrValue = Union[Column, int, str]


def _as_col(value: ColumnOrValue) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        return F.col(value)
    return F.lit(int(value))


def _as_lit(value: Union[Column, int]) -> Column:
    return value if isinstance(value, Column) else F.lit(int(value))


def mod_hash(x: ColumnOrValue, a, b, modulus, prime=DEFAULT_PRIME) -> Column:
    """``((a * x + b) mod prime) mod modulus`` with non-negative remainders, as BIGINT."""
    p = _as_lit(prime)
    inner = F.pmod(_as_lit(a) * F.pmod(_as_col(x), p) + _as_lit(b), p)
    return F.pmod(inner, _as_lit(modulus))


def _check_coefficients(a: int, b: int, prime: int) -> None:
    if not 2 <= prime <= 2**31 - 1:
        raise ValueError(f"prime must lie in [2, 2^31 - 1], got {prime}")
    if not 1 <= a <= prime - 1:
        raise ValueError(f"coefficient a must lie in [1, {prime - 1}], got {a}")
    if not 0 <= b <= prime - 1:
        raise ValueError(f"coefficient b must lie in [0, {prime - 1}], got {b}")


@dataclass(frozen=True)
class Coloring:
    """One vertex colouring ``v -> ((a*v + b) mod prime) mod colors``."""

    a: int
    b: int
    colors: int
    prime: int = DEFAULT_PRIME

    def __post_init__(self):
        if self.colors < 1:
            raise ValueError(f"the number of colours C must be at least 1, got {self.colors}")
        _check_coefficients(self.a, self.b, self.prime)

    def color(self, vertex: ColumnOrValue) -> Column:
        return color_of(vertex, self)

    @classmethod
    def from_seed(cls, seed: int, colors: int, runs: int = 1, prime: int = DEFAULT_PRIME) -> list:
        """``runs`` reproducible colourings: ``a`` drawn from [1, p-1], ``b`` from [0, p-1]."""
        rnd = random.Random(seed)
        return [cls(rnd.randint(1, prime - 1), rnd.randint(0, prime - 1), colors, prime) for _ in range(runs)]


def color_of(vertex: ColumnOrValue, coloring: Coloring) -> Column:
    """The INT colour of ``vertex`` under ``coloring``."""
    return mod_hash(vertex, coloring.a, coloring.b, coloring.colors, coloring.prime).cast("int")


@dataclass(frozen=True)
class SketchSpec:
    """Shape and coefficients of a count sketch.

    ``rows[j] = (a, b, ga, gb)``: row ``j`` puts item ``x`` in bucket
    ``((a*x + b) mod prime) mod width`` with sign
    ``2 * (((ga*x + gb) mod prime) mod 2) - 1``.  A sketch is only meaningful
    together with its spec, so the spec is stored beside every saved sketch.
    """

    rows: tuple
    width: int
    prime: int = DEFAULT_PRIME

    def __post_init__(self):
        rows = tuple(tuple(int(v) for v in r) for r in self.rows)
        object.__setattr__(self, "rows", rows)
        if len(rows) < 1:
            raise ValueError("a count sketch needs at least one row (D >= 1)")
        if self.width < 1:
            raise ValueError(f"the sketch width W must be at least 1, got {self.width}")
        for a, b, ga, gb in rows:
            _check_coefficients(a, b, self.prime)
            _check_coefficients(ga, gb, self.prime)

    @property
    def depth(self) -> int:
        return len(self.rows)

    @classmethod
    def from_seed(cls, seed: int, depth: int, width: int, prime: int = DEFAULT_PRIME) -> "SketchSpec":
        """A reproducible spec: every coefficient ``a`` from [1, p-1] and ``b`` from [0, p-1]."""
        rnd = random.Random(seed)
        rows = tuple(
            (rnd.randint(1, prime - 1), rnd.randint(0, prime - 1), rnd.randint(1, prime - 1), rnd.randint(0, prime - 1))
            for _ in range(depth)
        )
        return cls(rows, width, prime)

    def with_width(self, width: int) -> "SketchSpec":
        return SketchSpec(self.rows, width, self.prime)

    def to_dict(self) -> dict:
        return {"rows": [list(r) for r in self.rows], "width": self.width, "prime": self.prime}

    @classmethod
    def from_dict(cls, d: dict) -> "SketchSpec":
        return cls(tuple(tuple(r) for r in d["rows"]), int(d["width"]), int(d["prime"]))

    def coefficient_rows(self) -> Column:
        """ARRAY<STRUCT<row_id, a, b, ga, gb>> literal, one element per sketch row."""
        return F.array(
            *[
                F.struct(
                    F.lit(j).cast("int").alias("row_id"),
                    F.lit(a).cast("bigint").alias("a"),
                    F.lit(b).cast("bigint").alias("b"),
                    F.lit(ga).cast("bigint").alias("ga"),
                    F.lit(gb).cast("bigint").alias("gb"),
                )
                for j, (a, b, ga, gb) in enumerate(self.rows)
            ]
        )


def sketch_bucket(x: ColumnOrValue, a, b, width, prime=DEFAULT_PRIME) -> Column:
    return mod_hash(x, a, b, width, prime).cast("int")


def sketch_sign(x: ColumnOrValue, ga, gb, prime=DEFAULT_PRIME) -> Column:
    return (F.lit(2) * mod_hash(x, ga, gb, 2, prime) - F.lit(1)).cast("int")


def edge_digest(src: ColumnOrValue, dst: ColumnOrValue, seed: int = 42) -> Column:
    """A seeded 32-bit number for an undirected edge ``src < dst``.

    It is the first 8 hex digits of ``md5('<seed>:<src>:<dst>')``, read as an
    unsigned number.  It depends only on the edge, never on file layout or
    partitioning, so every run and every engine agrees.
    """
    text = F.concat_ws(":", F.lit(str(int(seed))), _as_col(src).cast("string"), _as_col(dst).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def edge_part(src: ColumnOrValue, dst: ColumnOrValue, parts, seed: int = 42) -> Column:
    """Seeded pseudo-random part of an undirected edge ``src < dst``: its digest modulo ``parts``."""
    return F.pmod(edge_digest(src, dst, seed), _as_lit(parts)).cast("int")
